"""A look at the parsed records while a stream runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carepay.streaming.ingest import trigger_options


def start_preview(
    messages: DataFrame,
    parser: Callable[[DataFrame], DataFrame],
    out: str,
    checkpoint: str,
    rows: int = 3,
    trigger: str | None = None,
    show: bool = False,
) -> StreamingQuery:
    """Keeps ``rows`` accepted records of every micro-batch (the limit is the
    feature: a preview), appended to ``out`` with their batch id and
    printed when ``show`` is set."""

    def sample(batch: DataFrame, batch_id: int) -> None:
        parsed = parser(batch).where(F.col("reason").isNull()).drop("reason", "_version", "value")
        head = parsed.limit(rows)
        # Written to the batch's own folder, so a batch without accepted records leaves the schema there.
        head.write.mode("overwrite").parquet("{}/batch={}".format(out, batch_id))
        if show:
            head.show(rows, truncate=False)

    return (
        messages.writeStream.foreachBatch(sample)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .start()
    )
