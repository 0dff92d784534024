"""Mixing sources to target weights with a temperature, in built-in functions only.

Each source's share of all tokens is raised to an exponent between 0 (all sources
equal) and 1 (as they come). The exponent is searched that just meets a limit on
repetition, or a wanted entropy. The weights are then realised as blocks with a token
budget, each a permutation of documents from all sources in the wanted proportion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepay.session import checkpoint_folder

#: Exponents tried at once; each round narrows the bracket by this factor.
_STEPS = 32


#: Rows of a few numbers that may be broadcast: some 50 MB.
BROADCAST_ROWS = 1_000_000


def count_tokens(text: Column) -> Column:
    """Words, as the measure of a document's length; 1 at least, so that every document takes part."""
    return F.greatest(F.coalesce(F.regexp_count(text, F.lit("\\S+")), F.lit(0)), F.lit(1)).cast("long")


def source_weights(
    totals: DataFrame, max_repeats: float | None = None, target_entropy: float | None = None, rounds: int = 6
) -> DataFrame:
    """Adds ``share``, ``exponent``, ``weight`` and ``repeats`` to rows of (``source``, ``tokens``).

    Give one limit. ``max_repeats``: no source is repeated more often than this.
    ``target_entropy``: the entropy of the weights reaches this part (0 to 1) of that
    of equal weights. Both fall as the exponent grows; the one searched is the least
    that keeps to ``max_repeats``, or the greatest that has ``target_entropy``.
    The mixture is sized so that the source with the most tokens for its weight is
    seen exactly once; every other source is seen at least once. All sources are
    weighed where they lie: one row with the bracket reaches the driver in each round.
    """
    if (max_repeats is None) == (target_entropy is None):
        raise ValueError("give either max_repeats or target_entropy")
    whole = totals.agg(F.sum("tokens").alias("all"), F.max("tokens").alias("most"), F.count("*").alias("n")).first()
    if not whole["n"]:
        return totals.select("*", *[F.lit(None).cast("double").alias(c) for c in ("share", "exponent", "weight", "repeats")])
    share = F.col("tokens") / F.lit(float(whole["all"]))
    low, high = 0.0, 1.0
    for _ in range(rounds):
        tried = [low + (high - low) * i / _STEPS for i in range(_STEPS + 1)]
        powers = totals.select(share.alias("share"), F.explode(F.array(*map(F.lit, tried))).alias("t"))
        powers = powers.withColumn("p", F.pow("share", "t"))
        # With z the sum of p, the entropy is ln z - sum(p ln p) / z.
        measured = powers.groupBy("t").agg(
            (F.log(F.sum("p")) - F.sum(F.col("p") * F.log("p")) / F.sum("p")).alias("entropy"),
            F.max(F.pow(F.col("share") / F.lit(whole["most"] / whole["all"]), F.col("t") - 1)).alias("repeats"),
        )
        if max_repeats is not None:
            fits = F.col("repeats") <= max_repeats
            found = measured.agg(F.min(F.when(fits, F.col("t"))).alias("fit")).first()["fit"]
            high = 1.0 if found is None else found
            low = max([t for t in tried if t < high], default=low)
        else:
            fits = F.col("entropy") >= target_entropy * F.log(F.lit(float(whole["n"]))) - 1e-12
            found = measured.agg(F.max(F.when(fits, F.col("t"))).alias("fit")).first()["fit"]
            low = 0.0 if found is None else found
            high = min([t for t in tried if t > low], default=high)
    exponent = high if max_repeats is not None else low
    scale = totals.agg(F.sum(F.pow(share, F.lit(exponent)))).first()[0]
    return totals.withColumns({
        "share": share,
        "exponent": F.lit(exponent),
        "weight": F.pow(share, F.lit(exponent)) / F.lit(scale),
        "repeats": F.greatest(F.pow(F.col("tokens") / F.lit(float(whole["most"])), F.lit(exponent - 1)), F.lit(1.0)),
    })


def mix_sources(
    docs: DataFrame,
    source: str = "source",
    text: str = "text",
    max_repeats: float | None = 2.0,
    target_entropy: float | None = None,
    block_tokens: int = 1 << 20,
    bins: int = 16,
    seed: int = 0,
) -> DataFrame:
    """The rows in the wanted proportion, with ``epoch``, ``block`` and ``place``.

    Every document appears once for each whole pass over its source and, by a hash, in
    the last partial pass; none is left out. ``block`` counts blocks of about
    ``block_tokens`` tokens, ``place`` is a random number that orders a block. Read in
    the order (block, place), any stretch has the sources in proportion to their weights.

    A source's documents are put in random order and cut into ``bins`` for each block;
    exact token sums of the bins before a document's own decide its block, and whether
    the budget reaches it in the last pass. So a block misses its budget by a bin of each
    source at most, however many blocks there are. Only token counts and sums are
    shuffled while the sums are few enough to be broadcast, a source of any size is spread
    over all tasks, and equal rows go their way together. Null is a source like any other.
    """
    checkpoint_folder(docs.sparkSession)
    named = docs.withColumn("_source", F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")))
    named = named.withColumn("_hash", F.xxhash64(F.lit(seed), *[F.col(c) for c in docs.columns if c != source]))
    counted = named.select("_source", "_hash", count_tokens(F.col(text)).alias("n")).checkpoint()
    totals = counted.groupBy("_source").agg(F.sum("n").alias("tokens")).checkpoint()
    weights = source_weights(totals, max_repeats, target_entropy)
    budget = weights.agg(F.max(F.col("tokens") * F.col("repeats") / F.col("weight"))).first()[0] or 1.0
    blocks = max(1, round(budget / block_tokens))
    # The upper bits choose the bin, so the order in a bin can come from the others.
    in_bin = F.floor((F.col("_hash") / F.lit(float(2**64)) + F.lit(0.5)) * (blocks * bins))
    sums = counted.groupBy("_source", in_bin.alias("_bin")).agg(F.sum("n").alias("sum"))
    before = F.sum("sum").over(Window.partitionBy("_source").orderBy("_bin")) - F.col("sum")
    plan = sums.withColumn("_before", before).join(weights, "_source")
    plan = plan.select("_source", "_bin", "_before", F.col("tokens").alias("_tokens"), F.col("repeats").alias("_repeats")).checkpoint()
    if plan.count() <= BROADCAST_ROWS:
        plan = F.broadcast(plan)
    # How far the source's passes are when the bin comes up, from 0 to 1.
    progress = (F.col("epoch") + F.col("_before") / F.col("_tokens")) / F.col("_repeats")
    passes = F.sequence(F.lit(0), F.ceil(F.col("_repeats")).cast("int") - 1)
    out = named.withColumn("_bin", in_bin).join(plan, ["_source", "_bin"])
    out = out.withColumn("epoch", F.explode(passes)).withColumn("_progress", progress).where("_progress < 1")
    return out.select(
        *[F.col(c) for c in docs.columns if c not in ("epoch", "block", "place")],
        "epoch",
        F.floor(F.col("_progress") * blocks).alias("block"),
        F.xxhash64("_hash", "epoch").alias("place"),
    )
