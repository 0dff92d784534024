"""JSON documents stored one per line."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_documents(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Reads JSON-lines documents; a field missing from a document reads as null.

    Without ``schema`` the field types are discovered from all documents
    (integers as long, decimals as double), which reads them twice.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.json(path)


def read_variants(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines documents of any shape: ``doc``, a variant in which every value keeps its own type, and ``value``, the text.

    Nothing is declared or discovered first, so documents are read once, and a field may be a
    number in one and an object in the next. ``doc`` is null for text that isn't JSON or
    repeats a key in one object. Blank lines are no documents.
    """
    lines = spark.read.text(path).where(F.trim("value") != "")
    return lines.select(F.try_parse_json("value").alias("doc"), "value")


def variant_fields(docs: DataFrame, fields: Mapping[str, tuple[str, str]]) -> DataFrame:
    """The fields of ``read_variants`` by name, each given as its path (``$.address.city``, ``$.tags[0]``) and type.

    A field that a document lacks, or whose value can't be read as the type, is null.
    """
    return docs.select(*[F.try_variant_get("doc", where, kind).alias(name) for name, (where, kind) in fields.items()])


def variant_schema(docs: DataFrame) -> str:
    """The type that fits all documents, found in one pass; fields of mixed types are ``VARIANT``."""
    return docs.agg(F.schema_of_variant_agg("doc")).first()[0]
