"""Keyed tables on plain Parquet: upsert by key without a table format.

Layout of a keyed table at ``<path>``::

    <path>/rows/run=<run>/batch=<n>/part-*.parquet     candidate rows with _version
    <path>/rejects/run=<run>/batch=<n>/part-*.parquet  quarantined messages
    <path>/loads/run=<run>/batch=<n>/part-*.parquet    which messages each run of a micro-batch loaded

Every load or micro-batch writes the best row per key of its own input
into its own ``run``/``batch`` partition and replaces what that holds, so retrying a batch rewrites the same partition and never duplicates it.
The current table is the row with the greatest ``_version`` per key over
all partitions; since that choice depends only on the rows, a replay or a
late message in any batch cannot make an older version win.

``compact`` folds all partitions into a single new table (written to a
new location, never over its input); ``read_compacted`` scans it without
the per-key resolution, and ``read_current`` works on both.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepay.operators import latest_per_key
from carepay.session import checkpoint_folder
from carepay.schemas import LOAD_LOG_SCHEMA, REJECT_SCHEMA

ROWS = "rows"
COMPACTED = "compacted"
REJECTS = "rejects"
LOADS = "loads"


def workspace(spark: SparkSession) -> str:
    """The shared folder jobs use for tables and stream checkpoints when the
    caller passes no location: the session's checkpoint folder."""
    return checkpoint_folder(spark)


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder under the workspace for one run of a job."""
    return "{}/carepay/{}-{}".format(workspace(spark), name, uuid.uuid4().hex[:12])


def input_run(spark: SparkSession, path: str) -> str:
    """The run name of a batch load, made from the names, sizes and times of the files at ``path``.

    Unchanged files rewrite their partition. Once a file is added, changed or taken away the
    load adds a partition, so what the table has from files that are gone stays.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    each = F.xxhash64("path", "length", "modificationTime")  # contents aren't read
    found = files.agg(F.count("*"), F.bit_xor(each), F.sum(each.cast("decimal(38,0)"))).first()
    return "load-" + hashlib.sha1(":".join(map(str, found)).encode()).hexdigest()[:16]


def write_partition(df: DataFrame, folder: str, run: str, batch: int, mode: str = "overwrite") -> None:
    """Replaces one partition, also by no rows: the folder then holds a file with the schema alone."""
    df.write.mode(mode).parquet("{}/run={}/batch={}".format(folder, run, batch))


def create_keyed_table(spark: SparkSession, path: str, row_schema: T.StructType, version_type: T.DataType) -> None:
    """Creates the keyed table's folders if missing; an existing table is left as is."""
    rows = T.StructType(list(row_schema.fields) + [T.StructField("_version", version_type)])
    loads = T.StructType(LOAD_LOG_SCHEMA.fields[:-2])  # without the folders
    for sub, schema in ((ROWS, rows), (REJECTS, REJECT_SCHEMA), (LOADS, loads)):
        write_partition(spark.createDataFrame([], schema), path + "/" + sub, "init", 0, "ignore")


def write_rows(rows: DataFrame, path: str, key: str | list[str], run: str, batch: int) -> None:
    """Writes the best row per key of ``rows`` (which carry ``_version``) as
    partition ``run``/``batch``; rewriting the same partition is idempotent."""
    write_partition(latest_per_key(rows, key), path + "/" + ROWS, run, batch)


def write_rejects(rejects: DataFrame, path: str, run: str, batch: int) -> None:
    """Writes quarantined messages beside the table's rows."""
    write_partition(rejects, path + "/" + REJECTS, run, batch)


def _row_schema(row_schema: T.StructType, version_type: T.DataType) -> T.StructType:
    return T.StructType(
        list(row_schema.fields)
        + [
            T.StructField("_version", version_type),
            T.StructField("run", T.StringType()),
            T.StructField("batch", T.LongType()),
        ]
    )


def read_versions(spark: SparkSession, path: str, row_schema: T.StructType, version_type: T.DataType) -> DataFrame:
    """Every stored candidate row, read with the declared schema."""
    return spark.read.schema(_row_schema(row_schema, version_type)).parquet(path + "/" + ROWS)


def read_current(
    spark: SparkSession,
    path: str,
    row_schema: T.StructType,
    version_type: T.DataType,
    key: str | list[str] = "_id",
    keep_version: bool = False,
) -> DataFrame:
    """The current rows: one per key, the greatest ``_version`` winning."""
    latest = latest_per_key(read_versions(spark, path, row_schema, version_type), key)
    cols = [f.name for f in row_schema.fields] + (["_version"] if keep_version else [])
    return latest.select(*cols)


def read_compacted(
    spark: SparkSession, path: str, row_schema: T.StructType, version_type: T.DataType, key: str = "_id"
) -> DataFrame:
    """The current rows of a table written by ``compact``, loads since then included.

    Compacted rows are one per key already. Only those whose key came again in
    a later load are compared with it; the others are read as they are.
    """
    versions = read_versions(spark, path, row_schema, version_type)
    compacted, later = versions.where(F.col("run") == COMPACTED), versions.where(F.col("run") != COMPACTED)
    columns = [f.name for f in row_schema.fields]
    if later.isEmpty():  # nothing to compare: no shuffle either
        return compacted.select(*columns)
    keys = later.select(key).distinct()
    changed = latest_per_key(later.unionByName(compacted.join(keys, key, "left_semi")), key)
    return compacted.join(keys, key, "left_anti").unionByName(changed).select(*columns)


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined messages of a keyed table, each once, however often it was loaded.

    Messages that a load rejected stay when its input is gone or has been mended.
    """
    schema = T.StructType(
        list(REJECT_SCHEMA.fields)
        + [T.StructField("run", T.StringType()), T.StructField("batch", T.LongType())]
    )
    return spark.read.schema(schema).parquet(path + "/" + REJECTS).select(*REJECT_SCHEMA.fieldNames()).distinct()


def log_load(messages: DataFrame, path: str, run: str, batch: int) -> None:
    """Adds to the table's log what a micro-batch has loaded, once it is stored.

    One row for each topic partition and block of offsets: the first and last offset, and a
    map with a bit for each message. A batch that runs again after a failure adds rows with a
    later time. Only the messages' coordinates are read.
    """
    place = F.col("offset") + 1  # bits are numbered from 1
    loads = messages.groupBy("topic", "partition", F.bitmap_bucket_number(place).alias("block")).agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("seen"),
    )
    at = F.timestamp_micros(F.lit(time.time_ns() // 1000))
    write_partition(loads.withColumn("loaded_at", at), path + "/" + LOADS, run, batch, "append")


def _read_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOAD_LOG_SCHEMA).parquet(path + "/" + LOADS)


def read_loads(spark: SparkSession, path: str) -> DataFrame:
    """The log of a streamed table: for each run of a micro-batch the offsets it loaded from every topic partition.

    (batch_id, topic, partition, first_offset, last_offset, loaded_at), the offsets included.
    """
    log = _read_log(spark, path).groupBy(F.col("batch").alias("batch_id"), "run", "topic", "partition", "loaded_at")
    ranges = log.agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"))
    return ranges.select("batch_id", "topic", "partition", "first_offset", "last_offset", "loaded_at")


def count_loaded(spark: SparkSession, path: str) -> DataFrame:
    """(``topic``, ``messages``) that a streamed table has taken in, each counted once, however often it was loaded."""
    seen = _read_log(spark, path).groupBy("topic", "partition", "block").agg(F.bitmap_count(F.bitmap_or_agg("seen")).alias("n"))
    return seen.groupBy("topic").agg(F.sum("n").alias("messages"))


def compact(
    spark: SparkSession,
    path: str,
    out: str,
    row_schema: T.StructType,
    version_type: T.DataType,
    key: str = "_id",
) -> None:
    """Folds a keyed table into one partition at a new location ``out``,
    range-partitioned and sorted by key so key lookups and prefix filters
    skip most files and row groups."""
    current = read_current(spark, path, row_schema, version_type, key, keep_version=True)
    clustered = current.repartitionByRange(key).sortWithinPartitions(key)
    write_partition(clustered, out + "/" + ROWS, COMPACTED, 0)
    rejects = read_rejects(spark, path)
    write_partition(rejects, out + "/" + REJECTS, COMPACTED, 0)


def stored_columns(parsed: DataFrame, row_columns: list[str]) -> DataFrame:
    """What ``load_batch`` reads of a parsed input; only rejected messages keep their text."""
    needed = parsed.select(*dict.fromkeys([*row_columns, "_version", *REJECT_SCHEMA.fieldNames()]))
    if "value" in row_columns:
        return needed
    return needed.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))


def load_batch(
    parsed: DataFrame,
    path: str,
    key: str | list[str],
    row_columns: list[str],
    run: str,
    batch: int = 0,
) -> None:
    """Stores one parsed input as partition ``run``/``batch``: its accepted
    rows (best per key) and its rejects.

    The input is scanned and parsed for each of the two writes: keeping it
    would fill the executors' memory and disks with an input of any size. A
    stream, whose source can limit the size of a micro-batch, keeps what it parsed.
    """
    ok = parsed.where(F.col("reason").isNull()).select(*row_columns, "_version")
    bad = parsed.where(F.col("reason").isNotNull()).select(*REJECT_SCHEMA.fieldNames())
    write_rows(ok, path, key, run, batch)
    write_rejects(bad, path, run, batch)


def create_view(spark: SparkSession, name: str, path: str, columns: list[str], key: str = "_id") -> None:
    """A stored catalog view over a keyed table's current rows.

    The view holds SQL over the table's files, so each read lists them
    again and sees rows written after the view was created. Creating it
    again replaces it.
    """
    cols = ", ".join("`{}`".format(c) for c in columns)
    location = (path + "/" + ROWS).replace("`", "``")
    spark.sql(
        "CREATE OR REPLACE VIEW {name} AS SELECT {cols} FROM ("
        "SELECT *, row_number() OVER (PARTITION BY `{key}` ORDER BY `_version` DESC) AS _row "
        "FROM parquet.`{loc}`) WHERE _row = 1".format(name=name, cols=cols, key=key, loc=location)
    )
