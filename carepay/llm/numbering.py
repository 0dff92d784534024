"""Running totals inside groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_total(
    rows: DataFrame, group: Sequence[str], order: str, amount: Column, name: str, rows_per_chunk: int = 100_000
) -> DataFrame:
    """Adds the sum of ``amount`` over the rows before this one in its group.

    ``order`` is a column of evenly spread 64-bit hashes. Their range is cut into
    chunks of about ``rows_per_chunk`` rows; totals run inside a chunk, and one row
    per chunk gives what came before it. A group that holds a third of all rows is
    thus spread over many tasks. ``rows`` is read three times: pass a checkpoint.
    """
    chunks = max(1, -(-rows.count() // rows_per_chunk))
    share = F.col(order) / F.lit(float(2**64)) + F.lit(0.5)
    cut = rows.withColumns({"_chunk": F.least(F.floor(share * chunks), F.lit(chunks - 1)), "_amount": amount})
    inside = Window.partitionBy(*group, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, 0)
    totals = cut.groupBy(*group, "_chunk").agg(F.sum("_amount").alias("_sum"))
    totals = totals.select(
        *[F.col(g).alias(f"_{i}") for i, g in enumerate(group)],
        F.col("_chunk").alias("_at"),
        (F.sum("_sum").over(before) - F.col("_sum")).alias("_start"),
    )
    same = F.col("_chunk") == F.col("_at")
    for i, g in enumerate(group):
        same = same & F.col(g).eqNullSafe(F.col(f"_{i}"))
    out = cut.withColumn(name, F.sum("_amount").over(inside) - F.col("_amount")).join(totals, same)
    return out.withColumn(name, F.col(name) + F.col("_start")).select(*rows.columns, name)
