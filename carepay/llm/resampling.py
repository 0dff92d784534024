"""Drawing the documents that look most like a target collection.

Word sequences are hashed into buckets by their CRC-32. A bucket gains by how much more
common it is in the target than in the corpus, a document weighs the sum of its gains, and
with noise from an extreme-value distribution added, the highest scores are a sample
without replacement in proportion to the exponential of the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepay.llm import crc
from carepay.operators import rank_all
from carepay.operators.ranking import asc, desc

#: Gains and scores are integers in this many parts of a unit.
SCALE = 1000
#: Lower-cases A-Z; all other ASCII characters but digits and a-z become spaces.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)
)
#: Bytes of text whose words are held as Python objects at once.
_SLICE = 1 << 20


def separated(text: str | None) -> bytes:
    """The words of a text in lower case with one space between them."""
    data = (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).strip()
    while b"  " in data:
        data = data.replace(b"  ", b" ")
    return data


def running_checksums(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Checksum and length of the text up to the end of every word, from one scan."""
    c, at, sums, sizes = 0, 0, [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
    while at < len(data):
        cut = data.find(b" ", at + _SLICE)
        cut = cut if cut >= 0 else len(data)
        # Every word but the first begins with the space before it.
        words = data[at:cut].replace(b" ", b"\0 ").split(b"\0")
        words = words[1:] if at else words
        sums.append(np.fromiter((c := crc32(w, c) for w in words), np.uint32, len(words)))
        sizes.append(np.fromiter(map(len, words), np.int64, len(words)))
        at = cut
    return np.concatenate(sums), np.cumsum(np.concatenate(sizes))


def sequence_checksums(data: bytes, shortest: int, longest: int) -> np.ndarray:
    """CRC-32 of every run of ``shortest`` to ``longest`` words, each from two running checksums."""
    ends, upto = running_checksums(data)
    if not len(ends):
        return ends
    starts = np.concatenate((np.zeros(1, np.uint32), crc.after_byte(ends[:-1], 0x20)))
    begins = np.concatenate((np.zeros(1, np.int64), upto[:-1] + 1))
    runs = range(shortest, min(longest, len(ends)) + 1)
    found = [crc.part(starts[: len(ends) - n + 1], ends[n - 1 :], upto[n - 1 :] - begins[: len(ends) - n + 1]) for n in runs]
    return np.concatenate([ends[:0], *found])


def bucket_counts(texts: DataFrame, text: str, shortest: int, longest: int, buckets: int) -> np.ndarray:
    """How many word sequences of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                found = sequence_checksums(separated(value.as_py()), shortest, longest)
                total += np.bincount(found % np.uint32(buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    rows = texts.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(buckets, np.int64)
    for row in rows:
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The logarithm of each bucket's share in the target over that in the corpus, one added to every bucket."""
    buckets, s, t = len(corpus), float(corpus.sum()), float(target.sum())
    share = lambda a, b: (b + 1.0) * (s + buckets) / ((a + 1.0) * (t + buckets))
    return np.array([math.floor(SCALE * math.log(share(a, b))) for a, b in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def weigh_documents(
    docs: DataFrame,
    target: DataFrame,
    text: str = "text",
    target_text: str = "text",
    shortest: int = 1,
    longest: int = 2,
    buckets: int = 10_000,
) -> DataFrame:
    """``n_words``, ``n_features`` (its word sequences) and ``weight``, their summed gains, for every row, in place of its text.

    Words are lower-cased in A-Z and made of digits, letters and anything that isn't ASCII.
    Sequences of ``shortest`` to ``longest`` words count as often as they occur. A null or
    empty text has none and weighs 0, as does every text if both collections are empty;
    equal rows count each. The other columns of ``docs`` stay, but for ones of these three names.

    Both collections are counted in full. Only one number for each bucket comes to the driver
    and goes to the tasks, whatever the size of the corpus.
    """
    gains = bucket_gains(
        bucket_counts(docs, text, shortest, longest, buckets), bucket_counts(target, target_text, shortest, longest, buckets)
    )
    new = ["n_words", "n_features", "weight"]
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in (*new, text)], text)
    schema = T.StructType([*kept.schema[:-1], *[T.StructField(name, T.LongType()) for name in new]])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list[int]] = [[], [], []]
            for value in batch.column(batch.num_columns - 1):
                data = separated(value.as_py())
                found = sequence_checksums(data, shortest, longest)
                measures = (data.count(b" ") + 1 if data else 0, len(found), int(gains[found % np.uint32(buckets)].sum()))
                for column, measure in zip(out, measures, strict=True):
                    column.append(measure)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *[pa.array(c, pa.int64()) for c in out]], names=schema.names)

    return kept.mapInArrow(weigh, schema)


def noise(key: Column, seed: int) -> Column:
    """Extreme-value noise that depends only on ``key`` and ``seed``, so that a repeated draw is the same."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-float(SCALE)) * F.log(-F.log((h + 0.5) / F.lit(float(1 << 32)))))


def draw_documents(weighed: DataFrame, doc_id: str = "doc_id", percent: int = 10, min_words: int = 20, seed: int = 2024) -> DataFrame:
    """(``doc_id``, ``n_features``, ``weight``, ``score``, ``rank``) of every row of ``weigh_documents``.

    Of the documents with at least ``min_words`` words the ``percent`` of a hundred with the
    highest scores are drawn and ranked from 1; the rank of all others is null. Ties go to the
    smaller id, a missing id last. Rows with equal ids share their noise.
    """
    scored = weighed.select(
        F.col(doc_id).alias("doc_id"),
        "n_features",
        "weight",
        (F.col("weight") + noise(F.col(doc_id), seed)).alias("score"),
        (F.col("n_words") >= min_words).alias("_able"),
    )
    ranked = rank_all(scored, [desc("_able"), desc("score"), asc("doc_id")], "_place")
    size = ranked.where("_able").count() * percent // 100
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("_place") <= size, F.col("_place")).alias("rank"))
