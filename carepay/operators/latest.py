"""Keeping one current row per key: the core of every keyed write.

A row's version is a struct of its message coordinates; the greatest
version of a key wins, whatever order the rows arrive in. Because the
choice depends only on the rows, re-running or replaying a load cannot
change the result, and merging the same update twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], version: str = "_version") -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    Planned as a ``row_number() = 1`` filter, which Spark turns into a
    partial ``WindowGroupLimit`` before the shuffle: each map task keeps
    only its best row per key, so a key holding a third of all rows still
    sends one row per task across the network.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc_nulls_last())
    return df.withColumn("_row", F.row_number().over(w)).where(F.col("_row") == 1).drop("_row")


def merge_keyed(existing: DataFrame, updates: DataFrame, key: str | Sequence[str], version: str = "_version") -> DataFrame:
    """Upsert: for each key keep the newer of the existing and updated rows.

    Keys absent from ``updates`` keep their row. An update replaces the
    existing row unless the existing row carries a greater version, so
    applying the same update twice is a no-op.
    """
    return latest_per_key(existing.unionByName(updates), key, version)
