"""Landed CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepay.schemas import FILE_LINE_SCHEMA


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """A table of landed file lines: (file_name, line_no, line)."""
    return spark.read.schema(FILE_LINE_SCHEMA).parquet(path)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of text files as (file_name, line_no, line), numbered from 1 in every file.

    ``path`` is a file, a folder or a pattern. Large files are read in blocks by many tasks. The
    lines of each block are counted first, and a line's number is its place in the block plus
    the lines of the blocks before it, so only one small row for each block is moved. A carriage
    return stays part of its line. Later jobs know a file by its name, so names should differ
    between folders.
    """
    block = {"_path": "_metadata.file_path", "_start": "_metadata.file_block_start"}
    text = spark.read.option("lineSep", "\n").text(path)
    # Ids rise by one along a block, and the same files are always dealt to tasks in the same way.
    lines = text.select(
        F.col("_metadata.file_name").alias("file_name"),
        *[F.col(source).alias(name) for name, source in block.items()],
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    counts = lines.groupBy("file_name", *block).agg(F.min("_id").alias("_first"), F.count("*").alias("_lines"))
    earlier = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    places = counts.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + F.lit(1))
    numbered = lines.join(places.drop("_first", "_lines"), ["file_name", *block])
    return numbered.select("file_name", (F.col("_id") + F.col("_before")).cast("int").alias("line_no"), "line")


def read_text_lines(spark: SparkSession, path: str, header: str | None = None) -> DataFrame:
    """Raw lines of text files as ``value`` with the source file name.

    Lines equal to ``header`` are dropped, which removes the header of every
    file when many files are read at once.
    """
    df = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value")
    )
    return df if header is None else df.where(F.col("value") != header)


def read_csv_with_header(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file with a header; every column is a string, quotes escaped by doubling."""
    return spark.read.csv(path, header=True, escape='"', inferSchema=False)
