"""Topic messages as DataFrames: (topic, partition, offset, published_at, value).

Messages come either from Kafka or from a landed topic table, a Parquet
dataset with those five columns (one file or a folder of files). Both
readers return the same columns, so every job downstream is the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepay.schemas import FEED_SCHEMA


def table_path(folder: str, name: str) -> str:
    """Location of the table ``name`` stored as ``<folder>/<name>.parquet``."""
    return folder.rstrip("/") + "/" + name + ".parquet"


def _only_topics(df: DataFrame, topics: Sequence[str] | None) -> DataFrame:
    if topics is None:
        return df
    return df.where(F.col("topic").isin(sorted(set(topics))))


def parse_topic_list(topics: str | Sequence[str] | None) -> list[str] | None:
    """A comma-separated topic list (or a sequence), de-duplicated."""
    if topics is None:
        return None
    items = topics.split(",") if isinstance(topics, str) else list(topics)
    return sorted({t.strip() for t in items if t.strip()})


def read_feed(
    spark: SparkSession, path: str, topics: str | Sequence[str] | None = None, partitions: int | None = None
) -> DataFrame:
    """All messages of a landed topic table, optionally only some topics.

    The topic filter is pushed to the Parquet scan. A table stored as a single
    row group is read, and then parsed, by one task: ``partitions`` deals its
    rows out to that many, at the price of a shuffle.
    """
    df = _only_topics(spark.read.schema(FEED_SCHEMA).parquet(path), parse_topic_list(topics))
    return df.repartition(partitions) if partitions else df


def read_feed_stream(
    spark: SparkSession,
    path: str,
    topics: str | Sequence[str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A landed topic table as a stream; new files are new messages.

    ``path`` is a folder of Parquet files, or a pattern such as ``/feeds/x.parque[t]``,
    which finds a table stored as one file as well as one stored as a folder.
    ``max_files_per_trigger`` bounds the size of each micro-batch.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _only_topics(reader.parquet(path), parse_topic_list(topics))


def from_broker(df: DataFrame) -> DataFrame:
    """Messages as a broker delivers them, with ``timestamp`` and a ``value`` of UTF-8 bytes, in the columns of a feed."""
    return df.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("published_at"),
        F.col("value").cast("string").alias("value"),
    )


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str | Sequence[str],
    options: dict[str, str] | None = None,
) -> DataFrame:
    """All messages of Kafka topics from the earliest offset, as a batch.

    Needs the Spark Kafka connector on the classpath.
    """
    reader = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(parse_topic_list(topics) or []))
        .option("startingOffsets", "earliest")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return from_broker(reader.load())


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str | Sequence[str],
    max_offsets_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Kafka topics as a stream from the earliest offset.

    Offsets are tracked in the streaming checkpoint, never committed to
    the broker, so a fresh checkpoint replays the topics from the start;
    keyed writes absorb the repeats. Needs the Spark Kafka connector.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(parse_topic_list(topics) or []))
        .option("startingOffsets", "earliest")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return from_broker(reader.load())


def write_kafka(lines: DataFrame, bootstrap_servers: str, topic: str, options: dict[str, str] | None = None) -> None:
    """Publishes the ``value`` column, unkeyed, to a Kafka topic.

    Needs the Spark Kafka connector on the classpath.
    """
    writer = (
        lines.select(F.col("value").cast("string").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
    )
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
