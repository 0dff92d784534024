"""Joining documents whose word n-grams overlap, by MinHash bands and exact comparison.

1. Every document gets a digest of its words and one hash for each band of its
   MinHash signature. Documents with the same words form one class, which is compared
   once, however many copies it has.
2. Classes that share a band are candidates. Bands with the same classes in them are
   looked at once.
3. The full n-gram sets of candidates meet in tiles of bounded size, where all pairs
   are compared at once as a product of matrices. A tile returns a number of links and
   a local group for each class, never a row for each pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepay.llm.decontaminate import split_words
from carepay.operators import connected_groups
from carepay.session import checkpoint_folder


def choose_bands(threshold: float, recall: float, most: int = 64) -> tuple[int, int]:
    """(bands, rows): the most rows in a band with which pairs at the threshold are found with
    the wanted chance, ``1 - (1 - threshold ** rows) ** bands``, by at most ``most`` hashes."""
    best = None
    for rows in range(1, most + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows)) if threshold < 1 else 1
        if bands * rows <= most:
            best = (bands, rows)
    if best is None:
        raise ValueError(f"{most} hashes can't reach a recall of {recall} at {threshold}")
    return best


def ngram_hashes(words: list[bytes], n: int) -> np.ndarray:
    """A 64-bit hash for each run of ``n`` words; fewer words are one run."""
    import xxhash

    one = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(n, len(words))
    out = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        out = (out ^ one[k : len(out) + k]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def hash_functions(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and offsets of ``n`` functions ``x * factor + offset`` on 32 bits."""
    rng = np.random.default_rng(1)
    return rng.integers(0, 1 << 31, (n, 1), np.uint32) * np.uint32(2) + np.uint32(1), rng.integers(0, 1 << 32, (n, 1), np.uint32)


def band_hashes(grams: np.ndarray, bands: int, functions: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """A hash for each band of the MinHash signature, which holds the number of the band too."""
    factors, offsets = functions
    rows = len(factors) // bands
    small, least = (grams >> np.uint64(32)).astype(np.uint32), None
    for at in range(0, len(small), 4096):
        part = (small[None, at : at + 4096] * factors + offsets).min(1)
        least = part if least is None else np.minimum(least, part)
    signature = least.astype(np.uint64).reshape(bands, rows)
    out = np.arange(1, bands + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    for row in range(rows):
        out = (out ^ signature[:, row]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(31)
    return out.view(np.int64)


def shared_counts(sets: list[np.ndarray], features_at_once: int = 4096) -> np.ndarray:
    """How many elements each two of the sets have in common, as a matrix."""
    values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    column = np.cumsum(np.concatenate([[0], values[1:] != values[:-1]])) if len(values) else np.zeros(0, int)
    common = np.bincount(column)[column] > 1 if len(values) else np.zeros(0, bool)
    column, owners = column[common], owners[common]
    out = np.zeros((len(sets), len(sets)), np.float32)
    if len(column):
        column = np.cumsum(np.concatenate([[0], column[1:] != column[:-1]]))
        for first in range(0, int(column[-1]) + 1, features_at_once):
            a, b = np.searchsorted(column, [first, first + features_at_once])
            has = np.zeros((len(sets), min(features_at_once, int(column[-1]) + 1 - first)), np.float32)
            has[owners[a:b], column[a:b] - first] = 1
            out += has @ has.T
    return out


def local_groups(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the least row that it is connected to."""
    own = np.arange(len(linked))
    while True:
        near = np.where(linked, own[None, :], len(own)).min(1, initial=len(own))
        new = np.minimum(own, near)
        new = new[new]
        if (new == own).all():
            return own
        own = new


def similar_documents(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    tile: int = 512,
) -> DataFrame:
    """(``doc_id``, ``row_key``, ``class_id``, ``n_links``, ``first``) for every row.

    Two documents are linked if the Jaccard similarity of their sets of ``n`` words is
    ``threshold`` or more; words are compared in lower case without punctuation.
    ``class_id`` is the least id among all documents connected by links, ``n_links``
    the number of other rows linked to this one. ``first`` marks the document of each
    class that stands for it: the one with the least id. ``row_key`` is a hash of id and
    text by which the result can be joined with the documents.

    Documents without a word, null texts among them, are linked to nothing. Rows with
    equal id and text share a ``row_key`` and are linked copies.
    """
    checkpoint_folder(docs.sparkSession)
    bands, rows = choose_bands(threshold, recall)
    functions = hash_functions(bands * rows)
    id_type = docs.schema[doc_id].dataType.simpleString()
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(doc_id, text).alias("row_key"), F.col(text).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            digests, hashes = [], []
            for value in batch.column(2):
                words = split_words(value.as_py())
                digests.append(xxhash.xxh3_128_digest(b" ".join(words)) if words else None)
                hashes.append(band_hashes(ngram_hashes(words, n), bands, functions) if words else [])
            arrays = [*batch.columns[:2], pa.array(digests, pa.binary()), pa.array(hashes, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "row_key", "words", "bands"])

    signed = keyed.mapInArrow(sign, f"doc_id {id_type}, row_key long, words binary, bands array<long>").checkpoint()
    classes = signed.where("words is not null").groupBy("words").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "row_key")).alias("lead"), F.first("bands").alias("bands")
    )
    classes = classes.checkpoint()

    # Bands that two or more classes share, one for each different set of classes.
    spread = classes.select("words", F.explode("bands").alias("band"))
    shared = spread.groupBy("band").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("words")).alias("who")).where("size > 1")
    kept = shared.groupBy("size", "who").agg(F.min("band").alias("band")).select("band", "size")
    found = spread.join(kept, "band").groupBy("words").agg(F.sort_array(F.collect_list(F.struct("band", "size"))).alias("meets"))
    candidates = found.join(classes.select("words", "copies", F.col("lead.row_key").alias("row_key")), "words").checkpoint()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [np.unique(ngram_hashes(split_words(t.as_py()), n)).tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(grams, pa.binary())], names=["words", "copies", "meets", "grams"])

    texts = keyed.select("row_key", "text").join(candidates, "row_key").select("text", "words", "copies", "meets")
    sets = texts.mapInArrow(gather, "words binary, copies long, meets array<struct<band:long,size:long>>, grams binary")

    # A large band is cut into blocks of classes, and each two blocks meet in a tile of their own.
    met = sets.withColumn("meet", F.explode("meets")).withColumn("blocks", F.ceil(F.col("meet.size") / tile).cast("int"))
    met = met.withColumn("block", F.pmod(F.xxhash64("words"), F.col("blocks")).cast("int"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select(
        F.col("meet.band").alias("band"), F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        "block", "words", "copies", F.col("meets.band").alias("bands"), "grams",
    )

    def compare(table: pa.Table) -> pa.Table:
        names = table["words"].to_pylist()
        order = list({w: row for row, w in enumerate(names)}.values())  # a repeated row is one class
        table = table.take(pa.array(order))
        names, copies = table["words"].to_pylist(), table["copies"].to_numpy()
        grams = [np.frombuffer(g, np.uint64) for g in table["grams"].to_pylist()]
        size = np.array([len(g) for g in grams], np.float64)
        both = shared_counts(grams).astype(np.float64)  # rounded to 32 bits, pairs right at the threshold would fall short of it
        linked = both * (1 + threshold) >= threshold * (size[:, None] + size[None, :]) - 1e-6
        np.fill_diagonal(linked, False)
        block, i, j = table["block"].to_numpy(), table["i"][0].as_py(), table["j"][0].as_py()
        if i != j:
            linked &= block[:, None] != block[None, :]
        # Pairs that share an earlier band are counted there.
        band = table["band"][0].as_py()
        linked &= shared_counts([np.array([b for b in bs if b < band], np.int64) for bs in table["bands"].to_pylist()]) == 0
        root = local_groups(linked)
        some = np.flatnonzero(linked.any(1))
        return pa.table({
            "words": pa.array([names[k] for k in some], pa.binary()),
            "root": pa.array([names[root[k]] for k in some], pa.binary()),
            "links": pa.array((linked @ copies)[some], pa.int64()),
        })

    links = met.groupBy("band", "i", "j").applyInArrow(compare, "words binary, root binary, links long").checkpoint()
    groups = connected_groups(links, "words", "root")
    counts = links.groupBy("words").agg(F.sum("links").alias("links"))
    linked = counts.join(groups, F.col("words") == F.col("node")).select("words", "root", "links")
    members = classes.select("words", "copies", "lead").join(linked, "words", "left").withColumn("root", F.coalesce("root", "words"))
    leads = members.groupBy("root").agg(F.min("lead").alias("class_lead"))
    result = members.join(leads, "root").select("words", "class_lead", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = signed.select("doc_id", "row_key", "words").join(result, "words", "left")
    alone = F.col("words").isNull()
    return out.select(
        "doc_id",
        "row_key",
        F.when(alone, F.col("doc_id")).otherwise(F.col("class_lead.doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        (alone | (F.col("row_key") == F.col("class_lead.row_key"))).alias("first"),
    )


def keep_first(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents without near copies: of each class the one with the least id stays, once.

    Rows with equal id and text are one document; those without a word are no copies of others.
    """
    found = similar_documents(docs, doc_id, text, **options)
    keyed = docs.withColumn("_key", F.xxhash64(doc_id, text))
    # Rows to drop: all that don't stand for their class, and all repeats of those that do.
    per_key = found.groupBy(F.col("row_key").alias("_key")).agg(F.first("first").alias("_first"), F.count("*").alias("_n"))
    out = keyed.join(per_key.where("not _first or _n > 1"), "_key", "left").where("_first is null or _first")
    again = Window.partitionBy("_key").orderBy(F.lit(0))
    repeated = out.where("_n > 1").withColumn("_row", F.row_number().over(again)).where("_row = 1").drop("_row")
    return out.where("_n is null").unionByName(repeated).select(*docs.columns)
