"""Looking at the previous row of the same key, in a given order, at scale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepay.session import checkpoint_folder


def with_previous(df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Adds ``prefix + c`` for each column in ``carry``: its value on the
    previous row of the same ``key`` in ``order`` (null on a key's first row).

    A window partitioned by key would hold a key's rows in one task, and a
    key may hold a large share of all rows. Instead the rows are sorted by
    (key, order) with range partitioning, so a large key spans several
    balanced partitions; each row records its partition and place during the
    sort and the result is checkpointed. Inside a partition the previous row
    comes from a window over that partition (bounded by the partition size);
    the first row of a partition takes the last row of the nearest earlier
    non-empty partition, from one row per partition.
    """
    checkpoint_folder(df.sparkSession)
    sort_cols = [F.col(key).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in order]
    ordered = (
        df.orderBy(*sort_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    last_of_part = ordered.groupBy("_part").agg(
        F.max_by(F.struct(F.col(key).alias("k"), *[F.col(c) for c in carry]), "_pos").alias("_tail")
    )
    previous_tail = last_of_part.select(
        "_part", F.lag("_tail").over(Window.orderBy("_part")).alias("_tail_before")
    )
    inside = Window.partitionBy("_part").orderBy("_pos")
    staged = ordered.join(F.broadcast(previous_tail), "_part", "left").select(
        "*",
        F.lag(F.struct(F.col(key).alias("k"), *[F.col(c) for c in carry])).over(inside).alias("_lag"),
    )
    before = F.when(F.col("_lag").isNotNull(), F.col("_lag")).otherwise(F.col("_tail_before"))
    same_key = before.getField("k").eqNullSafe(F.col(key))
    out = staged.select(
        *df.columns,
        *[F.when(same_key, before.getField(c)).alias(prefix + c) for c in carry],
    )
    return out


def changed(a: Column, b: Column) -> Column:
    """True when two values differ, nulls compared as values."""
    return ~a.eqNullSafe(b)
