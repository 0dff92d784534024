"""Tailing topics: a running count of messages per topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carepay.streaming.ingest import trigger_options


def message_counts(messages: DataFrame) -> DataFrame:
    """Messages and the latest publication time per topic, valid or not."""
    return messages.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.max("published_at").alias("last_published_at"),
    )


def start_message_counts(
    messages: DataFrame, out: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Streams ``message_counts`` in complete mode; the running totals (one
    small state row per topic) are rewritten to ``out`` every micro-batch."""

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    return (
        message_counts(messages)
        .writeStream.outputMode("complete")
        .foreachBatch(store)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .start()
    )
