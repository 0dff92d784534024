"""Feed quality: messages that arrive out of publication order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepay.operators import median_per_group

# Offsets per chunk of a topic partition; bounds the rows any window holds.
CHUNK_OFFSETS = 1 << 20


def late_messages(messages: DataFrame, chunk: int = CHUNK_OFFSETS) -> DataFrame:
    """Messages published earlier than some message at a lower offset of the
    same topic partition, with the latest earlier publication time and the
    lateness in seconds.

    The running maximum of publication time along the offsets is a prefix
    scan. To keep every window bounded, offsets are cut into chunks of
    ``chunk`` offsets: a running maximum inside each chunk, the maximum of
    each chunk, and a running maximum over the chunk maxima (one row per
    chunk) together give, for every message, the latest publication time
    before it. A topic partition holding a large share of all messages is
    thereby spread over many tasks instead of one.
    """
    keyed = messages.select(
        "topic", "partition", "offset", "published_at", F.floor(F.col("offset") / chunk).alias("_chunk")
    )
    part = ["topic", "partition"]
    inside = Window.partitionBy(*part, "_chunk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    with_inside = keyed.withColumn("_before_in_chunk", F.max("published_at").over(inside))
    chunk_max = keyed.groupBy(*part, "_chunk").agg(F.max("published_at").alias("_chunk_max"))
    earlier_chunks = Window.partitionBy(*part).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunk_max.select(*part, "_chunk", F.max("_chunk_max").over(earlier_chunks).alias("_before_chunk"))
    joined = with_inside.join(carried, [*part, "_chunk"], "left")
    latest_before = F.greatest("_before_in_chunk", "_before_chunk")
    return (
        joined.select("topic", "partition", "offset", "published_at", latest_before.alias("latest_before"))
        .where(F.col("published_at") < F.col("latest_before"))
        .withColumn(
            "lateness_seconds",
            (F.unix_micros("latest_before") - F.unix_micros("published_at")) / F.lit(1_000_000.0),
        )
    )


def load_delays(messages: DataFrame, loads: DataFrame, width: int = 10_000) -> DataFrame:
    """Per run of a micro-batch: messages loaded, and their middle and greatest delay in seconds.

    ``loads`` has offset ranges by (batch_id, loaded_at, topic, partition). A run
    is a (batch_id, loaded_at); a message in several of its ranges counts once,
    and a run without messages has null delays.

    Offsets are cut into blocks of ``width``, and ranges and messages are joined
    by block: an equality join, where comparing offsets alone would pair every
    message with every range. Ranges of a run that overlap are merged first, so
    no message has to be counted out again.
    """
    run = ["batch_id", "loaded_at"]
    part = Window.partitionBy(*run, "topic", "partition").orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(part.rowsBetween(Window.unboundedPreceding, -1))
    # Each range keeps only the offsets that no earlier one of its run has reached.
    fresh = loads.withColumn("first_offset", F.greatest("first_offset", F.coalesce(reached + 1, "first_offset")))
    fresh = fresh.where("first_offset <= last_offset")
    block = lambda c: F.floor(F.col(c) / width)
    ranges = fresh.withColumn("block", F.explode(F.sequence(block("first_offset"), block("last_offset"))))
    sent = messages.select("topic", "partition", "offset", "published_at", block("offset").alias("block"))
    loaded = ranges.join(sent, ["topic", "partition", "block"]).where("offset between first_offset and last_offset")
    delay = (F.unix_micros("loaded_at") - F.unix_micros("published_at")) / 1e6
    delays = median_per_group(
        loaded.select(*run, delay.alias("delay")),
        run,
        "delay",
        "median_delay_seconds",
        F.count(F.lit(1)).alias("messages"),
        F.max("delay").alias("max_delay_seconds"),
    )
    runs = loads.select(*run).distinct()
    return runs.join(delays, run, "left").withColumn("messages", F.coalesce("messages", F.lit(0).cast("long"))).select(
        *run, "messages", "median_delay_seconds", "max_delay_seconds"
    )


def _covered(loads: DataFrame) -> DataFrame:
    """The offset ranges of a load log, merged until none touch, per topic partition.

    Each has the offset ``until`` which no later range begins, null for the last one. A range
    before all offsets comes first, so that every message has one at or before it.
    """
    part = ["topic", "partition"]
    ordered = Window.partitionBy(*part).orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first_offset") > reached + 1, F.lit(True)).cast("int")
    numbered = loads.select(*part, "first_offset", "last_offset", begins.alias("begins")).withColumn("n", F.sum("begins").over(ordered))
    merged = numbered.groupBy(*part, "n").agg(F.min("first_offset").alias("start"), F.max("last_offset").alias("end"))
    return merged.withColumn("until", F.lead("start").over(Window.partitionBy(*part).orderBy("n")))


def with_load_state(messages: DataFrame, loads: DataFrame, width: int = 10_000) -> DataFrame:
    """Messages with ``loaded``, whether a range of the log holds them, and ``n``, the number of
    the merged range at or before them (0 before the first one).

    As in ``load_delays`` ranges and messages meet by blocks of offsets, so each message is
    compared with the few ranges of its block only.
    """
    part = ["topic", "partition"]
    block = lambda c: F.floor(F.col(c) / width)
    last = messages.groupBy(*part).agg(F.max("offset").alias("last"))
    covered = _covered(loads)
    first = last.join(covered.where("n = 1").select(*part, F.col("start").alias("until")), part, "left")
    first = first.select(*part, F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("start"), F.lit(-1).cast("long").alias("end"), "until", "last")
    ranges = covered.join(last, part).select(*first.columns).unionByName(first)
    ranges = ranges.withColumn("until", F.least(F.coalesce("until", F.col("last") + 1), F.col("last") + 1)).where("start < until")
    ranges = ranges.withColumn("block", F.explode(F.sequence(block("start"), F.floor((F.col("until") - 1) / width)))).drop("last")
    placed = messages.withColumn("block", block("offset")).join(ranges, [*part, "block"]).where("offset >= start and offset < until")
    return placed.select(*messages.columns, (F.col("offset") <= F.col("end")).alias("loaded"), "n")


def missing_stretches(placed: DataFrame) -> DataFrame:
    """The longest runs of messages that no load took in, from ``with_load_state``.

    ``state`` is ``skipped`` if a later message of the partition was loaded, else ``waiting``.
    Messages are counted per range first, so only a row or two for each range is put in order.
    """
    part = ["topic", "partition"]
    runs = placed.groupBy(*part, "n", "loaded").agg(F.count("*").alias("messages"), F.min("offset").alias("first"), F.max("offset").alias("last"))
    in_order = Window.partitionBy(*part).orderBy("first")
    every = Window.partitionBy(*part)
    runs = runs.withColumns({
        "stretch": F.count_if("loaded").over(in_order),
        "loaded_to": F.max(F.when(F.col("loaded"), F.col("last"))).over(every),
    })
    found = runs.where("not loaded").groupBy(*part, "stretch", "loaded_to").agg(
        F.min("first").alias("first_offset"), F.max("last").alias("last_offset"), F.sum("messages").alias("messages")
    )
    skipped = F.coalesce(F.col("loaded_to") > F.col("last_offset"), F.lit(False))
    return found.select(*part, "first_offset", "last_offset", "messages", F.when(skipped, "skipped").otherwise("waiting").alias("state"))
