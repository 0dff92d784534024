"""The operators applied to a folder of tables.

Each function takes ``(spark, folder)`` with ``documents.parquet``,
``benchmark.parquet`` and ``pages.parquet`` in the folder, and works on whole
tables and whole texts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepay.llm import bpe, collocations, credentials, decontaminate, jaccard, language, mixing, packing, quality, resampling, sharding, warc
from carepay.session import checkpoint_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by known format, and all spans, random strings included."""
    found = credentials.find_secrets(_table(spark, folder, "documents"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        of("assign").alias("n_assign"),
        of("access").alias("n_access"),
        of("hex").alias("n_hex"),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
        of("random").alias("n_random"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in 40 shards of 5 regions with 2 racks each, and where they would go with one shard more."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(16)).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    tree = sharding.even_tree(5, 2, 4)
    placed = sharding.shard_rows(rows, "doc_id", tree, grown=sharding.with_region(tree, [[1.0]]))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard", "region", "rack"
    )


def held_out() -> Column:
    """True for the quarter of documents whose labels are kept for measuring accuracy."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    model = language.train(docs.where(~held_out()))
    found = language.identify(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in passages of ten words that a benchmark item has too."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, _table(spark, folder, "benchmark"))
    hit = decontaminate.hit_words()
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition measures of every document, and whether it is worth keeping."""
    judged = quality.clean_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_chars"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as rows of 2,048 token ids."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its class of near copies and the number of documents linked to it."""
    return jaccard.similar_documents(_table(spark, folder, "documents")).select("doc_id", "class_id", "n_links")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """A training order in which small sources are repeated up to twice against large ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select("doc_id", "source", "epoch", "block", "place")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives, read back, and indexed by address and time.

    Pages carry no capture time: ids stand in for it, one second apart.
    """
    pages = _table(spark, folder, "pages").select(
        "page_id", "url", F.timestamp_seconds(F.coalesce("page_id", F.lit(0))).alias("captured_at"), F.coalesce("html", F.lit("")).alias("payload")
    )
    archives = f"{checkpoint_folder(spark)}/archives-{uuid.uuid4()}"
    mark = warc.write_archives(warc.capture_roles(pages), archives)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return warc.merge_index(warc.read_archives(spark, archives, mark), columns).select(*columns, "url_key", "captured_at")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words are those of the benchmark."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    weighed = resampling.weigh_documents(docs, _table(spark, folder, "benchmark"), longest=1)
    return resampling.draw_documents(weighed)


def collocations_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of two to four words that hold together best in each language."""
    return collocations.mine_phrases(_table(spark, folder, "documents").select("lang", "text"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text decoded from them."""
    encoded = bpe.encode_documents(_table(spark, folder, "documents"))
    found = encoded.select(
        F.struct("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256")).alias("row"), "ids"
    )
    decoded = bpe.decode_documents(found, keep=("row",))
    return decoded.select("row.*", F.sha2("decoded", 256).alias("decoded_sha256"))
