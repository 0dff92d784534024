"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit a binary classifier over
character trigrams tells languages with a 1 from those with a 0; a text gets the
language whose codeword is nearest to the predicted bits, each bit weighted by
how well its classifier separates. A wrong bit or two is thereby outvoted, and
two codewords at nearly the same distance mark the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
UNKNOWN = "und"
#: ASCII characters that are no letters all count as a space, so digits, marks and layout carry no signal.
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))
#: Texts are taken together up to about this many bytes, which bounds the arrays of a task.
_BLOCK = 1 << 20


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every trigram of the joined texts, and where each text starts; bucket 0 is for blanks."""
    parts = [b" " + t.lower().encode("utf-8", "replace").translate(_LETTERS) + b"  " for t in texts]
    starts = np.cumsum([0, *map(len, parts[:-1])])
    a = np.frombuffer(b"".join(parts) + b"  ", np.uint8).astype(np.uint32)
    grams = (a[:-2] * np.uint32(0x9E3779B1)) ^ (a[1:-1] * np.uint32(0x85EBCA77)) ^ (a[2:] * np.uint32(0xC2B2AE3D))
    buckets = (grams >> np.uint32(15)) & np.uint32(BUCKETS - 1)
    buckets[(a[:-2] == 0x20) & (a[1:-1] == 0x20)] = 0
    return buckets, starts


def _blocks(texts: Iterator[str | None]) -> Iterator[list[str]]:
    block, size = [], 0
    for t in texts:
        block.append(t or "")
        size += len(block[-1])
        if size >= _BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """A row of -1 and 1 for each of ``n`` languages, without equal or opposite columns.

    Up to 5 languages get every way to split them in two; more get random splits,
    12 for each doubling of their number, drawn until all rows differ.
    """
    if n < 2:
        return np.ones((n, 0), np.float32)
    if n <= 5:
        splits = np.arange(1, 2 ** (n - 1))
        return (((splits[None, :] >> np.arange(n)[:, None]) & 1) * 2 - 1).astype(np.float32)
    rng, bits = np.random.default_rng(seed), 12 * int(np.ceil(np.log2(n)))
    while True:
        code = rng.choice(np.float32([-1, 1]), (n, bits))
        code = np.unique(code * code[0], axis=1)
        code = code[:, np.abs(code.sum(0)) < n]
        if len(np.unique(code, axis=0)) == n:
            return code


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # language x bit
    weights: np.ndarray  # bit x bucket: log odds of the bit for each trigram
    power: np.ndarray  # of each bit; sums to 1

    def distances(self, texts: list[str]) -> np.ndarray:
        """Loss of each language's codeword for each text."""
        buckets, starts = _trigrams(texts)
        used = np.maximum(np.add.reduceat((buckets != 0).astype(np.float32), starts), 1)
        out = np.zeros((len(texts), len(self.languages)), np.float64)
        for bit, weights in enumerate(self.weights):
            evidence = np.add.reduceat(weights[buckets], starts, dtype=np.float64) / used
            margin = 8 * evidence[:, None] * self.code[None, :, bit]
            out += self.power[bit] * np.logaddexp(0, -margin)
        return out

    def predict(self, texts: list[str], margin: float) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and ambiguity of each text. The score is the nearest codeword's share of exp(-loss)."""
        known = np.array([_has_letter(t) for t in texts]) & bool(self.languages)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        loss = self.distances(texts)
        near = np.exp(4 * (loss.min(1, keepdims=True) - loss))
        score = np.where(known, 1 / near.sum(1), 0.0)
        order = np.sort(loss, axis=1)
        close = (order[:, 1] - order[:, 0] < margin) & known if len(self.languages) > 1 else np.zeros(len(texts), bool)
        best = loss.argmin(1)
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)], score, close


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", max_docs: int = 4000) -> LanguageModel:
    """Fits the bit classifiers on about ``max_docs`` whole documents of each language.

    The sample is chosen by a hash of the text, in one pass without a shuffle. Spark
    adds up the trigram counts; what reaches the driver has at most one row for each
    language and bucket. Rows without a text or a language are left out.
    """
    labelled = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], codewords(0), np.zeros((0, BUCKETS), np.float32), np.zeros(0))
    shares = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, max_docs / n))])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < shares[F.col("lang")] * (1 << 20)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column(0), batch.column(1).to_pylist()
            for name in set(langs):
                own = (texts[i].as_py() for i, x in enumerate(langs) if x == name)
                for block in _blocks(own):
                    totals[name] = totals.get(name, 0) + np.bincount(_trigrams(block)[0], minlength=BUCKETS)
        for name, n in totals.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(at), "bucket": at.astype(np.int32), "n": n[at].astype(np.int64)})

    summed = labelled.where(drawn).mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = summed.toArrow()
    counts = np.zeros((len(languages), BUCKETS))
    rows = np.searchsorted(np.array(languages, object), np.array(table["lang"].to_pylist(), object)) if len(table) else []
    counts[rows, table["bucket"].to_numpy()] = table["n"].to_numpy()
    counts[:, 0] = 0
    chances = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)
    code = codewords(len(languages))
    weights, power = np.zeros((code.shape[1], BUCKETS), np.float32), np.zeros(code.shape[1])
    for bit in range(code.shape[1]):
        yes, no = chances[code[:, bit] > 0].mean(0), chances[code[:, bit] < 0].mean(0)
        weights[bit] = np.log(yes / no)
        power[bit] = ((yes - no) * weights[bit]).sum()
    weights[:, 0] = 0
    return LanguageModel(languages, code, weights, power / max(power.sum(), 1e-12))


def identify(
    docs: DataFrame, model: LanguageModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",), margin: float = 0.02
) -> DataFrame:
    """``keep`` and the prediction for the whole text of every row.

    Adds ``lang_pred`` (``und`` for a null text or one without a letter), ``score``
    from 0 to 1 and ``ambiguous``: the losses of the two nearest codewords differ by
    less than ``margin``. Equal losses go to the first language by name.
    """
    added = [("lang_pred", pa.string(), "string"), ("score", pa.float64(), "double"), ("ambiguous", pa.bool_(), "boolean")]
    kept = docs.select(*keep, F.col(text).alias("_text"))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema[:-1]] + [f"{n} {t}" for n, _, t in added])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores, close = [], [], []
            for block in _blocks(x.as_py() for x in batch.column(batch.num_columns - 1)):
                found = model.predict(block, margin)
                langs += found[0]
                scores.append(found[1])
                close.append(found[2])
            new = [langs, np.concatenate(scores or [[]]), np.concatenate(close or [[]])]
            arrays = [*batch.columns[:-1], *[pa.array(v, t) for v, (_, t, _) in zip(new, added, strict=True)]]
            yield pa.RecordBatch.from_arrays(arrays, names=[*keep, *[n for n, _, _ in added]])

    return kept.mapInArrow(apply, schema)
