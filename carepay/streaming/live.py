"""Reports kept current while messages stream in.

A report of sums isn't computed anew for each micro-batch. What a batch has changed in the
keyed table is stored as signed rows: the old values of a replaced row are taken from its
group, the new ones are added. The sum over all changes is the report, exact to the cent,
as money is summed in decimals. So a refresh costs as much as the batch is large, whatever
the size of the table, and a reader always finds a complete report.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepay import tables
from carepay.functions import add_partial_sums, partial_sum
from carepay.operators import latest_per_key
from carepay.streaming.ingest import stream_run_id


class LiveSums(NamedTuple):
    """Sums of ``measures`` per group, kept beside a keyed table under ``name``."""

    name: str
    groups: list[str]
    measures: list[str]
    row_schema: T.StructType
    version_type: T.DataType
    key: str = "_id"


def signed_changes(fresh: DataFrame, held: DataFrame, sums: LiveSums) -> DataFrame:
    """How the rows ``fresh``, one per key, change the groups of a table that holds the versions ``held``.

    One row per group that changes: ``rows`` is how many table rows it gains or loses, and each
    measure a partial sum. Fresh rows that aren't newer than the table's own change nothing.
    """
    values = [*sums.groups, *sums.measures]
    touched = held.join(fresh.select(sums.key), sums.key, "left_semi")
    row = F.struct("_version", *values)
    before = latest_per_key(touched, sums.key).select(sums.key, row.alias("_old"))
    newer = fresh.select(sums.key, row.alias("_new")).join(before, sums.key, "left")
    newer = newer.where(F.col("_old").isNull() | (F.col("_new._version") > F.col("_old._version")))
    sides = F.array(F.struct(F.lit(1).alias("sign"), F.col("_new").alias("row")), F.struct(F.lit(-1).alias("sign"), F.col("_old").alias("row")))
    signed = newer.select(F.inline(sides)).where(F.col("row").isNotNull()).select("sign", *[f"row.{v}" for v in values])
    changes = signed.groupBy(*sums.groups).agg(
        F.sum("sign").alias("rows"), *[partial_sum(F.col(m) * F.col("sign")).alias(m) for m in sums.measures]
    )
    moved = F.col("rows") != 0
    for m in sums.measures:
        moved = moved | (F.col(m)["exact"] != 0) | (F.col(m)["rest"] != 0)
    return changes.where(moved)


def _folder(table: str, sums: LiveSums) -> str:
    return f"{table}/changes/{sums.name}"


def change_recorder(spark: SparkSession, table: str, sums: LiveSums) -> Callable[[DataFrame, int], None]:
    """A callback for a streaming ingest into ``table`` that stores what each batch changed.

    Attach it from the table's first batch on. A batch that runs again replaces its own changes.
    """

    def changes(own: F.Column) -> DataFrame:
        versions = tables.read_versions(spark, table, sums.row_schema, sums.version_type)
        return signed_changes(versions.where(own), versions.where(~own), sums)

    tables.write_partition(changes(F.lit(False)), _folder(table, sums), "init", 0, "ignore")

    def record(batch: DataFrame, batch_id: int) -> None:
        run = stream_run_id(batch)
        own = (F.col("run") == run) & (F.col("batch") == batch_id)
        tables.write_partition(changes(own), _folder(table, sums), run, batch_id)

    return record


def read_live_sums(spark: SparkSession, table: str, sums: LiveSums) -> DataFrame:
    """The groups as they are now: ``rows`` and each measure as a partial sum; groups without rows are gone."""
    changes = spark.read.parquet(_folder(table, sums))
    now = changes.groupBy(*sums.groups).agg(F.sum("rows").alias("rows"), *[add_partial_sums(m).alias(m) for m in sums.measures])
    return now.where("rows > 0")
