"""Phrases whose words occur together more often than apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepay.llm.phrase_counts import count_phrases
from carepay.operators import stored, top_k_per_group
from carepay.operators.ranking import asc, desc


def _joined(first: Column | int, size: Column) -> Column:
    return F.array_join(F.slice("words", first, size), " ")


def mine_phrases(
    docs: DataFrame,
    group: str = "lang",
    text: str = "text",
    longest: int = 4,
    min_count: int = 30,
    covered_percent: int = 80,
    keep: int = 2000,
) -> DataFrame:
    """The ``keep`` best phrases of 2 to ``longest`` words in each language.

    ``a`` is how often a phrase occurs, and ``l`` and ``r`` how often its two parts do, wherever
    the phrase is cut. ``score`` is a million times ``a`` over the mean of ``l`` and ``r``, rounded
    down, at the cut where that is lowest (the first such one); ``n`` is the number of words in the
    language. A phrase is left out if a longer one that contains it occurs ``covered_percent`` of a
    hundred as often. Equal scores go by ``a``, then by the phrase. Which texts and words count, and
    what null, empty and repeated rows do, is as in ``count_phrases``.

    Every part of a frequent phrase is at least as frequent, so the parts are looked up by
    composing the phrases with the counts themselves: a join on the words of a part.
    """
    counts = stored(count_phrases(docs, group, text, longest, min_count))
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("count").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _joined(1, F.col("k")).alias("left"), _joined(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.where("size > 0").select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    # Products may pass 64 bits, so they are decimals; div rounds down.
    cuts = cuts.withColumn("score", F.expr("cast(a as decimal(20,0)) * 2000000 div cast(l + r as decimal(20,0))"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = phrases.where("size > 2").select("lang", "a", "size", "words", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("m"))
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("m") + 1)).alias("at"))
    longer = inner.groupBy("lang", _joined(F.col("at"), F.col("m")).alias("phrase")).agg(F.max("a").alias("longer"))
    covered = F.expr(f"cast(longer as decimal(20,0)) * 100 >= cast(a as decimal(20,0)) * {covered_percent}")
    left = scored.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))

    left = left.join(counts.where("size = 0").select("lang", F.col("count").alias("n")), "lang")
    left = left.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    best = top_k_per_group(left, ["lang"], [desc("score"), desc("a"), asc("phrase")], keep)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
