"""From raw documents to packed training rows.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which ``run``
writes as Parquet and reads again for the next one. All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carepay.llm import decontaminate, jaccard, language, mixing, packing
from carepay.session import checkpoint_folder


def _on_rows(docs: DataFrame, operator: Callable[[DataFrame, dict[str, str]], DataFrame]) -> DataFrame:
    """Applies an operator with the columns numbered, so that none can clash with one that it adds."""
    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    return operator(docs.toDF(*names.values()), names).select(*names.values()).toDF(*names)


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is known; those without a letter, or between two languages, go.

    The predicted language replaces the given one.
    """
    model = language.train(docs)

    def known(rows: DataFrame, c: dict[str, str]) -> DataFrame:
        found = language.identify(rows, model, c["text"], keep=tuple(rows.columns))
        return found.where(~found["ambiguous"] & (found["lang_pred"] != language.UNKNOWN)).withColumn(c["lang"], found["lang_pred"])

    return _on_rows(docs, known)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return _on_rows(docs, lambda rows, c: jaccard.keep_first(rows, c["doc_id"], c["text"]))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _on_rows(docs, lambda rows, c: decontaminate.find_passages(rows, benchmark, c["text"]).where("size(hits) = 0"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, those of small sources up to twice, in blocks that mix the sources."""

    def mixed(rows: DataFrame, c: dict[str, str]) -> DataFrame:
        order = ["block", "place"]
        return mixing.mix_sources(rows, c["source"], c["text"]).repartitionByRange(*order).sortWithinPartitions(*order)

    return _on_rows(docs, mixed)


def pack_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Rows of 2,048 token ids."""
    return packing.pack_documents(docs)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("source_mixing", mix_sources),
    ("token_packing", pack_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; what they write lies in the session's checkpoint folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4()}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
