"""Ordering, top-k and ranking operators.

Rankings order by a measure descending and break ties by the group key
ascending with nulls last, so every result is fully determined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepay.session import checkpoint_folder


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    ``orderBy(...).limit(k)`` is planned as ``TakeOrderedAndProject``: each
    task keeps its own k best rows and only those reach the final merge, so
    no full sort happens. The rank is then numbered over at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group, ranked within the group.

    Spark plans the ``row_number() <= k`` filter with a partial
    ``WindowGroupLimit`` ahead of the shuffle, so a hot group sends at most
    k rows per map task, not all of its rows.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Numbers every row 1..n (a bigint) in ``order`` without moving all rows to one task.

    The rows are range-partitioned and sorted; in the same pass each row
    records its partition and its place inside the partition (the lower bits
    of ``monotonically_increasing_id``, read right after the sort), and the
    result is checkpointed so those positions are fixed. A row's rank is the
    number of rows in earlier partitions plus its place: only one count per
    partition is broadcast, a size bounded by the partition count, and no
    further shuffle or sort is needed.
    """
    checkpoint_folder(df.sparkSession)
    ordered = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_start"),
    )
    place = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33)
    ranked = ordered.join(F.broadcast(starts), "_part").withColumn(
        rank_col, F.col("_start") + place + F.lit(1)
    )
    return ranked.drop("_part", "_pos", "_start")


def median_per_group(df: DataFrame, group: Sequence[str], value: str, name: str, *more: Column) -> DataFrame:
    """One row per group with the exact median of ``value`` (nulls left out) and the aggregates ``more``.

    Median functions hold a group's values in one task. Here all rows are ranked
    in one range-partitioned sort, and the middle one or two of each group are
    looked up by their rank, so a group may hold any share of the rows.
    """
    ranked = rank_all(df, [*map(asc, group), asc(value)], "_at").checkpoint()
    groups = ranked.groupBy(*group).agg(*more, F.min("_at").alias("_first"), F.count(value).alias("_n"))
    names = [f"_group{i}" for i in range(len(group))]
    middle = groups.where("_n > 0").select(
        *[F.col(g).alias(n) for g, n in zip(group, names)],
        F.explode(F.array(F.expr("_first + (_n - 1) div 2"), F.expr("_first + _n div 2"))).alias("_at"),
    )
    medians = middle.join(ranked.select("_at", F.col(value).alias("_value")), "_at").groupBy(*names).agg(F.avg("_value").alias(name))
    same = F.lit(True)
    for g, n in zip(group, names):
        same = same & F.col(g).eqNullSafe(F.col(n))
    return groups.join(medians, same, "left").drop("_first", "_n", *names)


def desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()
