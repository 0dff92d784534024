"""Connected groups of a graph whose edges are rows, in built-in functions only."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepay.session import checkpoint_folder


def stored(rows: DataFrame) -> DataFrame:
    """The rows, written to the checkpoint folder and read again.

    A checkpoint keeps the size that Spark guessed for its plan, and a join multiplies the
    guesses of both sides. In a loop they soon have millions of digits; files tell their size.
    """
    spark = rows.sparkSession
    path = f"{checkpoint_folder(spark)}/rows-{uuid.uuid4()}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def connected_groups(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(``node``, ``root``) for every node of an edge; nodes that are connected share a root.

    Nodes are ranked by a hash of themselves. In each pass every node merges into the
    lowest of itself and its neighbours, and the edges between what is left go on to
    the next pass, so the graph shrinks by a constant factor in each. A hub with a
    large share of all edges sends one row per map task, not all of them. Edges with
    a null end are left out.
    """
    left = stored(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct())
    ranked = lambda c: F.struct(F.xxhash64(c).alias("rank"), F.col(c).alias("node"))
    roots = None
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min(ranked("b")).alias("low"))
        merged = stored(lowest.select(F.col("a").alias("node"), F.least("low", ranked("a"))["node"].alias("root")))
        if roots is None:
            roots = merged
        else:
            later = merged.select(F.col("node").alias("root"), F.col("root").alias("_next"))
            roots = roots.join(later, "root", "left").select("node", F.coalesce("_next", "root").alias("root"))
        for end in ("a", "b"):
            left = left.join(merged.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("root", end)
        left = stored(left.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    return stored(roots) if roots is not None else left.select(F.col("a").alias("node"), F.col("b").alias("root"))
