"""Placing rows in shards by a hierarchical weighted hash tree, in built-in functions only.

A tree has regions, their racks and the racks' shards, each shard with a weight.
A row descends it: at every level each child draws ``-ln(u) / weight`` with ``u``
hashed from the row's key and the child's path, and the least draw wins, so a
child gets rows in proportion to its weight. A weight that grows only pulls rows
into its own subtree, one that shrinks only pushes rows out of it, and all other
rows stay where they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepay.llm.numbering import with_running_total
from carepay.session import checkpoint_folder

#: Weights of shards, by region and rack.
Tree = Sequence[Sequence[Sequence[float]]]


def even_tree(regions: int, racks: int, shards: int) -> Tree:
    return [[[1.0] * shards for _ in range(racks)] for _ in range(regions)]


def with_region(tree: Tree, region: Sequence[Sequence[float]]) -> Tree:
    """The tree with one more region. Its shards get the last numbers, and only they gain rows."""
    return [*tree, region]


def _draw(key: Column, path: Sequence[Column], weights: Column) -> Column:
    """The index of the child with the least weighted draw; weights of 0 or less never win."""
    # 53 bits, as many as a double holds, moved off 0 so that the logarithm is finite.
    u = lambda i: (F.shiftrightunsigned(F.xxhash64(key, *path, i), 11) + F.lit(0.5)) / F.lit(float(2**53))
    score = lambda w, i: F.when(w > 0, F.struct((-F.log(u(i)) / w).alias("draw"), i.alias("child")))
    return F.array_min(F.transform(weights, score))["child"]


def _array(values: Sequence) -> Column:
    return F.array(*[_array(v) if isinstance(v, Sequence) else F.lit(float(v)) for v in values])


def place(rows: DataFrame, key: str, tree: Tree, prefix: str = "") -> DataFrame:
    """Adds ``region``, ``rack`` and ``shard`` (numbered through the tree from 0).

    Only the key and the tree decide, so the rows need no shuffle. Null is a key
    like any other, and equal keys share a shard.
    """
    sums = [[sum(w for w in rack if w > 0) for rack in region] for region in tree]
    if not any(map(any, sums)):
        raise ValueError("the tree has no shard with a weight above 0")
    first, at = [], 0
    for region in tree:
        first.append([])
        for rack in region:
            first[-1].append(at)
            at += len(rack)
    region, rack, shard = prefix + "region", prefix + "rack", prefix + "shard"
    # An array literal needs as many entries in each row: access is by position, never past a child that exists.
    choose = lambda table, *path: F.get(table, path[0]) if len(path) == 1 else F.get(F.get(table, path[0]), path[1])
    level = lambda n: F.lit(n)
    out = rows.withColumn(region, _draw(F.col(key), [level(0)], _array([sum(r) for r in sums])))
    out = out.withColumn(rack, _draw(F.col(key), [level(1), F.col(region)], choose(_array(sums), F.col(region))))
    out = out.withColumn(
        shard,
        _draw(F.col(key), [level(2), F.col(region), F.col(rack)], choose(_array(tree), F.col(region), F.col(rack)))
        + choose(_array(first), F.col(region), F.col(rack)).cast("int"),
    )
    return out


def shard_rows(rows: DataFrame, key: str, tree: Tree, grown: Tree | None = None) -> DataFrame:
    """Places every row and numbers the rows of each shard from 0 without gaps (``slot``).

    With ``grown``, another tree, ``grown_shard`` tells where the row would go in
    it. The order inside a shard is that of a hash of the whole row, so it doesn't
    depend on how Spark splits the input; equal rows are interchangeable. Pass
    narrow rows: they are written to the checkpoint folder and shuffled once.
    """
    checkpoint_folder(rows.sparkSession)
    placed = place(rows.withColumn("_order", F.xxhash64(*rows.columns)), key, tree)
    if grown is not None:
        placed = place(placed, key, grown, "grown_").drop("grown_region", "grown_rack")
    slots = with_running_total(placed.checkpoint(), ["shard"], "_order", F.lit(1).cast("long"), "slot")
    return slots.drop("_order")
