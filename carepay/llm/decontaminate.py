"""Finding benchmark passages in documents by Wu and Manber's multi-pattern search.

Texts are searched word by word, not byte by byte: patterns are windows of
consecutive benchmark words, and a table tells for each block of words how far the
search may jump because no pattern holds that block any nearer to its end. Only
where the jump is 0 are the patterns with that ending compared in full.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepay.session import checkpoint_folder

#: Lower-cases A-Z; all other ASCII characters but digits and a-z become spaces.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)
)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


_FACTOR, _MASK = 0x9E3779B97F4A7C15, (1 << 64) - 1


def _hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` words in a row, by where they start; ``WordPatterns.search`` takes the same one."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = (out + words[k : k + n].astype(np.uint64)) * np.uint64(_FACTOR)
    return out


class WordPatterns:
    """Patterns of one length, with their shift table and the buckets by last block.

    Words are numbers from 1 and patterns are places in ``words``, the texts of all
    items one after the other, so a pattern takes some 20 bytes, whatever its length.
    ``owner`` has the item of each word.
    """

    def __init__(self, number: dict[bytes, int], words: np.ndarray, owner: np.ndarray, starts: np.ndarray, length: int, block: int):
        self.number, self.words, self.length, self.block = number, words, length, min(block, length)
        self.most = length - self.block + 1
        self.bits = min(24, max(8, int(4 * len(starts)).bit_length()))
        low = np.uint64(64 - self.bits)
        blocks = _hashes(words, self.block)
        shift = np.full(1 << self.bits, self.most, np.uint8)
        for end in range(self.block, length + 1):  # the last block comes last, so the least shift stays
            shift[blocks[starts + (end - self.block)] >> low] = length - end
        self.shift = shift.tobytes()
        # A key is the bucket of the last block, then the hash of the whole pattern.
        keys = blocks[starts + (length - self.block)] >> low << low | _hashes(words, length)[starts] >> np.uint64(self.bits)
        order = np.lexsort((owner[starts], keys))
        keys, starts = keys[order], starts[order]
        same = keys[1:] == keys[:-1]
        for k in range(length):
            same &= words[starts[1:] + k] == words[starts[:-1] + k]
        first = np.flatnonzero(np.append(True, ~same))
        self.keys, self.starts = keys[first], starts[first].astype(np.int32)
        self.items, self.ends = owner[starts], np.append(first, len(starts)).astype(np.int32)

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set[int]]]:
        """(start, items) of every occurrence of a pattern, from left to right."""
        end, n, size, shift, number, low = self.length, len(words), self.block, self.shift, self.number.get, 64 - self.bits
        while end <= n:
            last = 0
            for word in words[end - size : end]:
                known = number(word)
                if known is None:
                    break
                last = (last + known) * _FACTOR & _MASK
            jump = self.most if known is None else shift[last >> low]
            if jump:
                end += jump
                continue
            items = self._items([number(word, 0) for word in words[end - self.length : end]], last >> low << low)
            if items:
                yield end - self.length, items
            end += 1

    def _items(self, window: list[int], bucket: int) -> set[int]:
        """The items that have exactly these words in a row."""
        whole = 0
        for word in window:
            whole = (whole + word) * _FACTOR & _MASK
        key, found = np.uint64(bucket | whole >> self.bits), set()
        at = int(self.keys.searchsorted(key))
        while at < len(self.keys) and self.keys[at] == key:
            start = self.starts[at]
            if self.words[start : start + self.length].tolist() == window:
                found.update(self.items[self.ends[at] : self.ends[at + 1]].tolist())
            at += 1
        return found


def build_patterns(texts: Iterable[str], window: int, block: int) -> list[WordPatterns]:
    """Windows of all items, by length: items shorter than a window are one pattern of their own length."""
    number: dict[bytes, int] = {}
    words, sizes = array("i"), array("q")
    for text in texts:
        found = split_words(text)
        words.extend(number.setdefault(word, len(number) + 1) for word in found)
        sizes.append(len(found))
    words, sizes = np.array(words, np.int32), np.array(sizes, np.int64)
    owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    begin = np.cumsum(sizes) - sizes
    tables = []
    for size in range(1, window + 1):
        starts = begin[sizes == size] if size < window else np.flatnonzero(owner[: 1 - size or None] == owner[size - 1 :])
        if len(starts):
            tables.append(WordPatterns(number, words, owner, starts, size, block))
    return tables


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    block: int = 3,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Adds to every document what it shares with the benchmark.

    ``n_words``; ``hits``, the ranges of words inside occurrences of benchmark
    windows, as (start, end) with the end exclusive, apart from each other and in
    order; ``items``, the ids of the items they come from, as sorted distinct strings.

    Tasks hold patterns of about ``block_bytes`` bytes of benchmark text, which take some
    ten times as much memory: a larger benchmark is searched in parts, one pass after the
    other, each adding its hits.
    Null texts have no words, items without words no window; hits of an item without
    an id count, but name no item. The documents' other columns stay.
    """
    named = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).where("text is not null")
    total = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // block_bytes) or 1
    part = F.pmod(F.xxhash64("id", "text"), F.lit(parts))
    span, span_type = "array<struct<start:int,end:int>>", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    own = ["_text", "_n", "_hits", "_items"]
    out = docs.withColumns({
        "_text": F.col(text),
        "_n": F.lit(0).cast("long"),
        "_hits": F.array().cast(span),
        "_items": F.array().cast("array<string>"),
    })

    def searched(frame: DataFrame, tables: list[WordPatterns], item_names: list[str | None]) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, hits, names = batch.column("_text"), batch.column("_hits").to_pylist(), batch.column("_items").to_pylist()
                counts = []
                for row, value in enumerate(texts):
                    words = split_words(value.as_py())
                    counts.append(len(words))
                    ranges, ids = [(h["start"], h["end"]) for h in hits[row]], set()
                    for table in tables:
                        for start, items in table.search(words):
                            ids |= items
                            if ranges and ranges[-1][0] <= start <= ranges[-1][1]:
                                ranges[-1] = (ranges[-1][0], max(ranges[-1][1], start + table.length))
                            else:
                                ranges.append((start, start + table.length))
                    hits[row], names[row] = merged(ranges), sorted({*names[row], *(item_names[i] for i in ids)} - {None})
                new = {"_n": pa.array(counts, pa.int64()), "_hits": pa.array(hits, span_type), "_items": pa.array(names, pa.list_(pa.string()))}
                arrays = [new.get(name, batch.column(i)) for i, name in enumerate(batch.schema.names)]
                yield pa.RecordBatch.from_arrays(arrays, names=batch.schema.names)

        return frame.mapInArrow(search, frame.schema)

    for k in range(parts):
        if k:  # one part's tables at a time in a task's memory
            checkpoint_folder(docs.sparkSession)
            out = out.checkpoint()
        rows = named.where(part == k).distinct().collect()
        out = searched(out, build_patterns((r["text"] for r in rows), window, block), [r["id"] for r in rows])
    return out.withColumns({"n_words": F.col("_n"), "hits": F.col("_hits"), "items": F.col("_items")}).drop(*own)


def merged(ranges: list[tuple[int, int]]) -> list[dict]:
    out: list[dict] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


def hit_words(hits: str = "hits"):
    """The number of words inside the ranges of ``hits``."""
    return F.aggregate(hits, F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])
