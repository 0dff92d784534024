"""Streaming ingest into keyed tables.

Each micro-batch's
rejects are written beside the table and its best row per key is written
as the batch's own partition. The partition is named by the streaming
query's id, which the checkpoint keeps across restarts: a retried or
restarted batch overwrites its own partition, while a fresh checkpoint
(a replay from the earliest offset) writes new partitions whose rows
resolve to the same current table.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carepay import tables

Parser = Callable[[DataFrame], DataFrame]
AfterBatch = Callable[[DataFrame, int], None]


def stream_run_id(batch: DataFrame) -> str:
    """Id of the streaming query running the current micro-batch; it stays
    the same across restarts from one checkpoint and changes with a fresh
    checkpoint. Without it two streams could overwrite each other's batches,
    so a batch outside a stream is an error."""
    qid = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    if not qid:
        raise RuntimeError("the id of the streaming query is not known")
    return "stream-" + qid


def trigger_options(trigger: str | None) -> dict:
    """``None`` or ``"available_now"`` runs to the end of the input and
    stops; any other text is a processing-time interval such as ``2 seconds``."""
    if trigger in (None, "available_now"):
        return {"availableNow": True}
    return {"processingTime": trigger}


class Target(NamedTuple):
    """A keyed table and how messages become its rows; ``topics`` are those it takes, None for all.

    ``parser`` gives a row for every message, rejected ones included, with its topic, partition and offset.
    """

    table: str
    parser: Parser
    row_columns: list[str]
    topics: list[str] | None = None
    key: str | list[str] = "_id"


def start_ingest(
    messages: DataFrame,
    targets: list[Target],
    checkpoint: str,
    trigger: str | None = None,
    after_batch: AfterBatch | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Starts one stream that keeps several keyed tables current.

    Each table stores the rows and rejects of its own topics, then logs which messages these
    were. A message of a topic that no table takes stops the stream, so none is lost.
    ``after_batch`` runs once a batch is stored (for example to refresh a report).

    Each read of a micro-batch fetches all of it from the source again, whatever is filtered
    or selected. So each table reads and parses it once, and its parsed messages stay on the
    executors' disks until they are stored.
    """
    topic = F.col("topic")
    everything = any(target.topics is None for target in targets)
    known = F.lit(True) if everything else topic.isin([t for target in targets for t in target.topics])
    stop = F.raise_error(F.concat(F.lit("no table takes messages of topic "), F.coalesce(topic, F.lit("None"))))

    def store(batch: DataFrame, batch_id: int) -> None:
        run = stream_run_id(batch)
        for target in targets:
            own = batch if target.topics is None else batch.where(F.when(known, topic.isin(target.topics)).otherwise(stop))
            parsed = tables.stored_columns(target.parser(own), target.row_columns).persist(StorageLevel.DISK_ONLY)
            try:
                tables.load_batch(parsed, target.table, target.key, target.row_columns, run, batch_id)
                tables.log_load(parsed, target.table, run, batch_id)
            finally:
                parsed.unpersist()
        if after_batch is not None:
            after_batch(batch, batch_id)

    writer = messages.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.trigger(**trigger_options(trigger)).start()


def start_keyed_ingest(
    messages: DataFrame,
    parser: Parser,
    table: str,
    checkpoint: str,
    row_columns: list[str],
    key: str | list[str] = "_id",
    trigger: str | None = None,
    after_batch: AfterBatch | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Starts a stream that keeps ``table`` current from ``messages``.

    ``parser`` turns messages into rows with ``reason`` and ``_version``; the rest is as
    in ``start_ingest``. Returns the running query.
    """
    return start_ingest(messages, [Target(table, parser, row_columns, key=key)], checkpoint, trigger, after_batch, query_name)
