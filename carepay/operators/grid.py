"""Copies of a table that serve lookups by several columns.

Rows lie in a grid of folders, one number for each column, made from a hash of its value.
A lookup by any one of the columns reads one strip of the grid and skips the rest, which
sorting can give for one column only. Beside it lies a small list of the values of each
column, so a search for part of a value finds the whole ones first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Folders for each column; a lookup reads one in so many.
PARTS = 16


def _part(value: Column) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(PARTS)).cast("int")


def _name(column: str) -> str:
    return f"_part_of_{column}"


def write_grid(df: DataFrame, columns: Sequence[str], path: str) -> None:
    """Writes the copy to the new folder ``path``; null is a value like any other.

    Spark splits folders that hold much more than others, such as those of a frequent value, over several tasks.
    """
    names = [_name(c) for c in columns]
    rows = df.withColumns({name: _part(F.col(c)) for name, c in zip(names, columns, strict=True)})
    rows.hint("rebalance", *names).write.partitionBy(*names).parquet(path + "/rows")
    for c in columns:
        df.select(c).distinct().withColumn(_name(c), _part(F.col(c))).write.parquet(f"{path}/values/{c}")


def read_grid(spark: SparkSession, path: str, schema: T.StructType, columns: Sequence[str]) -> DataFrame:
    """All rows of the copy, with the numbers of their folders."""
    return spark.read.schema(T.StructType([*schema.fields, *[T.StructField(_name(c), T.IntegerType()) for c in columns]])).parquet(path + "/rows")


def find_equal(rows: DataFrame, column: str, value) -> DataFrame:
    """Rows of ``read_grid`` whose column has the value, read from its folders only."""
    return rows.where((F.col(_name(column)) == _part(F.lit(value))) & (F.col(column) == value)).drop(*_names(rows))


def find_values(rows: DataFrame, path: str, column: str, wanted: Column) -> DataFrame:
    """Rows of ``read_grid`` whose column has one of the values for which ``wanted`` holds.

    The list of values is searched first; Spark then reads the folders of those that were found.
    """
    values = rows.sparkSession.read.parquet(f"{path}/values/{column}").where(wanted)
    return rows.join(values, [_name(column), column], "left_semi").drop(*_names(rows))


def _names(rows: DataFrame) -> list[str]:
    return [c for c in rows.columns if c.startswith(_name(""))]
