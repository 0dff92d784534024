"""Document-style lookups: a condition, a field list and an optional limit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def find_documents(
    df: DataFrame,
    where: Column | None = None,
    fields: Sequence[str] | None = None,
    limit: int | None = None,
    order_by: str = "_id",
) -> DataFrame:
    """Rows matching ``where`` with only ``fields``; with ``limit``, the first
    rows in ``order_by`` order (a bounded top-k, never a full sort).

    Equality, range and prefix conditions on plain columns reach the
    Parquet scan as pushed filters.
    """
    out = df if where is None else df.where(where)
    if limit is not None:
        out = out.orderBy(F.col(order_by).asc_nulls_last()).limit(limit)
    if fields is not None:
        out = out.select(*fields)
    return out


def count_matches(df: DataFrame, **conditions: Column) -> DataFrame:
    """One row with, per named condition, the number of rows matching it,
    computed in a single scan."""
    return df.agg(
        *[F.count(F.when(cond, F.lit(1))).alias(name) for name, cond in conditions.items()]
    )


def conform(df: DataFrame, schema) -> DataFrame:
    """Binds columns by name to a record type: one cast per field of
    ``schema``, in its order; a field the input lacks reads as null."""
    return df.select(
        *[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields]
    )
