"""Running SQL over DataFrames registered as session views."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, views: Mapping[str, DataFrame], text: str, args: Mapping[str, Any] | None = None) -> DataFrame:
    """Registers (or replaces) each DataFrame as a temporary view under its
    name and runs ``text``; ``args`` are bound as named parameters
    (``:name`` in the text), never spliced into the SQL."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=dict(args or {}))
