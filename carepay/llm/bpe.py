"""Byte-pair encoding of texts of any length, and decoding, both as streams.

Merging is a global affair: what follows can change tokens that came before. But a change
travels backwards only from merge to later merge, each time by one token. The longest such
chain in a merge list bounds how far it gets, so every token further back than that is
final and can leave at once.
"""

from __future__ import annotations

import codecs
import heapq
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How byte-level vocabularies split text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The split of a cut text may differ from that of the whole in this many pieces before the cut.
_UNSURE = 3
#: Characters of text split at once, and bytes merged at once.
_SLICE = 1 << 16
_CHUNK = 1 << 12
#: Pieces whose tokens a task remembers, and their greatest length.
_REMEMBERED, _SHORT = 1 << 19, 64
#: A merge is its rank, then 32 bits for the id that it makes.
_ID, _NONE = (1 << 32) - 1, 1 << 63


def _byte_letters() -> dict[str, int]:
    """The characters that stand for bytes in vocabulary files: printable ones for themselves, then those from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens as bytes, merges by the ids they join, and special tokens, from a tokenizer's JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        letters, ids = _byte_letters(), data["model"]["vocab"]
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.tokens = {i: as_bytes(token) for token, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.tokens |= {i: content.encode() for content, i in self.special.items()}
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in data["model"]["merges"]]
        self.merges = {(ids[a], ids[b]): rank << 32 | ids[a + b] for rank, (a, b) in enumerate(pairs)}
        byte_ids = {as_bytes(token): i for token, i in ids.items() if len(token) == 1}
        self.byte_ids = [byte_ids.get(bytes([b])) for b in range(256)]
        self.lookahead = sufficient_lookahead([(as_bytes(a), as_bytes(b)) for a, b in pairs])


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """How many bytes after a token settle it, whatever follows them.

    Take two texts that begin alike. Their tokens differ for the first time where the last common
    token is taken by a merge with what follows, in one of them only. The token before it is then the
    last common one, and the next difference is a later merge of that one with a token beginning where
    the lost one did. So chains of merges of rising rank are followed, in which the right side of each
    begins with the left side of the one before; the left sides are the bytes affected.
    """
    made = {a + b: rank for rank, (a, b) in enumerate(merges)}
    if len(made) < len(merges) or any(made.get(side, -1) >= rank for rank, pair in enumerate(merges) for side in pair):
        raise ValueError("every token must have one merge, after those of its two sides")
    furthest: dict[bytes, int] = {}
    most = 0
    for left, right in reversed(merges):
        reach = len(left) + furthest.get(left, 0)
        most = max(most, reach)
        for end in range(1, len(right) + 1):
            beginning = right[:end]
            if furthest.get(beginning, 0) < reach:
                furthest[beginning] = reach
    return most


def merge_bytes(data: bytes, vocabulary: Vocabulary) -> list[int]:
    """Token ids of ``data`` as a whole: merges by rank, equal ones from the left."""
    ids = [vocabulary.byte_ids[b] for b in data]
    return _merge_few(ids, vocabulary.merges.get) if len(ids) <= _SHORT else _merge_many(ids, vocabulary.merges)


def _merge_few(ids: list[int], merge) -> list[int]:
    """Looks for the next merge among all neighbours, which is quickest in a word."""
    found = [merge(pair, _NONE) for pair in zip(ids, ids[1:], strict=False)]
    while found:
        best = min(found)
        if best == _NONE:
            break
        at = found.index(best)
        ids[at] = best & _ID
        del ids[at + 1], found[at]
        if at:
            found[at - 1] = merge((ids[at - 1], ids[at]), _NONE)
        if at < len(found):
            found[at] = merge((ids[at], ids[at + 1]), _NONE)
    return ids


def _merge_many(ids: list[int | None], merges: dict[tuple, int]) -> list[int]:
    """Keeps the next merges in a heap, so that time grows little faster than length."""
    before, after = list(range(-1, len(ids) - 1)), list(range(1, len(ids) + 1))
    heap = [(merges[pair], at) for at, pair in enumerate(zip(ids, ids[1:], strict=False)) if pair in merges]
    heapq.heapify(heap)
    while heap:
        merge, at = heapq.heappop(heap)
        right = after[at]
        if ids[at] is None or right >= len(ids) or merges.get((ids[at], ids[right])) != merge:
            continue  # one of the two has gone into another merge
        ids[at], ids[right] = merge & _ID, None
        after[at] = after[right]
        if after[at] < len(ids):
            before[after[at]] = at
        for a in (before[at], at):
            b = after[a] if a >= 0 else len(ids)
            if b < len(ids) and (ids[a], ids[b]) in merges:
                heapq.heappush(heap, (merges[ids[a], ids[b]], a))
    return [i for i in ids if i is not None]


def merge_stream(chunks: Iterable[bytes], vocabulary: Vocabulary) -> Iterator[list[int]]:
    """The same ids for bytes that come in parts; holds no more than a part and the lookahead."""
    held = b""
    for chunk in chunks:
        held += chunk
        final, count, ids = 0, 0, merge_bytes(held, vocabulary)
        for i in ids:
            end = final + len(vocabulary.tokens[i])
            if end > len(held) - vocabulary.lookahead:
                break
            final, count = end, count + 1
        yield ids[:count]
        held = held[final:]
    yield merge_bytes(held, vocabulary)


class Encoder(dict):
    """Ids of pieces of text, as bytes of 32-bit integers, remembered for short ones."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary, self.split = vocabulary, regex.compile(SPLIT_PATTERN)
        special = sorted(vocabulary.special, key=len, reverse=True)
        self.apart = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def __missing__(self, piece: str) -> bytes:
        found = array("i", merge_bytes(piece.encode("utf-8", "replace"), self.vocabulary)).tobytes()
        if len(piece) <= _SHORT:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[piece] = found
        return found

    def encode(self, text: str) -> Iterator[bytes]:
        for part in self.apart.split(text) if self.apart else [text]:
            if part in self.vocabulary.special:
                yield array("i", [self.vocabulary.special[part]]).tobytes()
            else:
                yield from self._ordinary(part)

    def _ordinary(self, text: str) -> Iterator[bytes]:
        at = 0
        while at < len(text):
            pieces = self.split.findall(text[at : at + _SLICE])
            if at + _SLICE < len(text):
                if len(pieces) <= _UNSURE:  # a piece about as long as the slice
                    end = self.split.match(text, at).end()
                    chunks = (text[i : min(i + _CHUNK, end)].encode("utf-8", "replace") for i in range(at, end, _CHUNK))
                    for ids in merge_stream(chunks, self.vocabulary):
                        yield array("i", ids).tobytes()
                    at = end
                    continue
                del pieces[-_UNSURE:]
            yield b"".join(map(self.__getitem__, pieces))
            at += sum(map(len, pieces))


def decode_stream(ids: np.ndarray, tokens: list[bytes], at_once: int = 1 << 16) -> Iterator[str]:
    """Text of token ids, a part at a time; characters may be spread over tokens and parts.

    Bytes that are no UTF-8 become U+FFFD, one for each sequence that breaks off.
    """
    state = codecs.getincrementaldecoder("utf-8")("replace")
    for at in range(0, len(ids), at_once):
        yield state.decode(b"".join(map(tokens.__getitem__, ids[at : at + at_once].tolist())))
    yield state.decode(b"", final=True)


def load_vocabulary(path: str | None) -> Vocabulary:
    """The vocabulary at ``path`` on the driver, by default ``byte_bpe_50k.json`` in the folder named by ``TOKENIZER_DIR``."""
    return Vocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _with_column(rows: DataFrame, source: str, name: str, kind: T.DataType, convert, keep: tuple[str, ...]) -> DataFrame:
    """The columns ``keep`` and a new one, made from the Arrow column ``source`` of each batch."""
    kept = rows.select(*[c for c in keep if c != name], F.col(source).alias("_source"))
    schema = T.StructType([*kept.schema[:-1], T.StructField(name, kind)])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], convert(batch.column(batch.num_columns - 1))], names=schema.names)

    return kept.mapInArrow(apply, schema)


def encode_documents(docs: DataFrame, vocabulary: str | None = None, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``ids``, the token ids of every row's text, beside the columns ``keep``.

    Texts of special tokens, such as that for the end of a text, become those tokens. A null or
    empty text has no ids; every row is encoded by itself, repeated ones too. See ``load_vocabulary``
    for the file.
    """
    words, made = load_vocabulary(vocabulary), []

    def convert(texts: pa.Array) -> pa.Array:
        if not made:  # one for all batches of a task
            made.append(Encoder(words))
        found = [b"".join(made[0].encode(value.as_py() or "")) for value in texts]
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))

    return _with_column(docs, text, "ids", T.ArrayType(T.IntegerType()), convert, keep)


def decode_documents(encoded: DataFrame, vocabulary: str | None = None, ids: str = "ids", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``decoded``, the text of every row's token ids, beside the columns ``keep``.

    A null list is an empty text, and ids that are null or not in the vocabulary stand for nothing.
    """
    known = load_vocabulary(vocabulary).tokens
    tokens = [known.get(i, b"") for i in range(max(known) + 2)]

    def convert(column: pa.Array) -> pa.Array:
        texts = []
        for value in column:
            # Straight from Arrow: as Python numbers, the ids took longer to read than to decode.
            found = value.values.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64) if value.is_valid else np.empty(0, np.int64)
            found[(found < 0) | (found >= len(tokens))] = len(tokens) - 1
            texts.append("".join(decode_stream(found, tokens)))
        return pa.array(texts, pa.string())

    return _with_column(encoded, ids, "decoded", T.StringType(), convert, keep)
