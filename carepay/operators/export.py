"""Document export and clustered copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_documents(df: DataFrame, key: str = "_id", fields: Sequence[str] | None = None, pretty: bool = False) -> DataFrame:
    """One JSON object text per row (``doc``) beside its key; null fields are
    left out of the object, text keeps its Unicode."""
    cols = list(fields) if fields is not None else df.columns
    options = {"ignoreNullFields": "true"}
    if pretty:
        options["pretty"] = "true"
    return df.select(F.col(key), F.to_json(F.struct(*cols), options).alias("doc"))


def write_documents(docs: DataFrame, path: str) -> None:
    """Writes the ``doc`` column as a JSON-lines folder."""
    docs.select("doc").write.mode("overwrite").text(path)


def clustered_copy(df: DataFrame, column: str, path: str, tie: str | None = None) -> None:
    """Writes a copy range-partitioned and sorted on ``column`` so each value
    lives in few files and row groups; Parquet min/max statistics then let
    an equality filter on ``column`` skip the rest.

    With ``tie`` (a unique column) the range partitioning runs on
    ``(column, tie)``, so a value holding a large share of all rows is cut
    into several contiguous partitions instead of filling one task.
    """
    order = [column] + ([tie] if tie else [])
    df.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").parquet(path)
