"""Packing tokenised documents into rows of a fixed length, as binary id matrices.

Documents are tokenised and packed where they lie: each task gathers a few million
tokens, packs them by best fit, longest pieces first, and writes the rows. Nothing is
shuffled, a task's memory doesn't depend on its input, and a lost task is repeated
alone with the same outcome.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the .tiktoken rank files split text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: The tokenizer's pattern goes back over white space and runs out of memory on longer stretches.
_GAP = re.compile(r"\s{4096}")


def without_long_gaps(text: str) -> Iterator[str]:
    """The text in parts, cut inside stretches of white space that are too long to tokenise at once."""
    at = 0
    for gap in _GAP.finditer(text):
        yield text[at : gap.end()]
        at = gap.end()
    yield text[at:]


class Capacities:
    """Open rows by free space, with a search tree for the tightest one that fits.

    The leaves stand for 0 to ``length`` free places, and each inner node tells
    whether a leaf below it has a row.
    """

    def __init__(self, length: int):
        self.base = 1 << length.bit_length()
        self.tree = bytearray(2 * self.base)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, free: int, row: int) -> None:
        self.rows[free].append(row)
        node = free + self.base
        while node and not self.tree[node]:
            self.tree[node] = 1
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """(free places, row) of the row with the least free places that has ``need``; the row is taken out."""
        node, tree = need + self.base, self.tree
        if not tree[node]:
            while node > 1 and (node & 1 or not tree[node + 1]):  # up to where a right neighbour has a row
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.base:
                node = 2 * node if tree[2 * node] else 2 * node + 1
        free = node - self.base
        row = self.rows[free].pop()
        if not self.rows[free]:
            tree[node] = 0
            node >>= 1
            while node and not (tree[2 * node] or tree[2 * node + 1]):
                tree[node] = 0
                node >>= 1
        return free, row


def best_fit(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Rows of piece numbers: longest pieces first, each into the fullest row that still holds it."""
    order = np.argsort(-sizes, kind="stable").tolist()
    size, rows, open_rows = sizes.tolist(), [], Capacities(length)
    for piece in order:
        found = open_rows.take(size[piece]) if size[piece] < length else None
        free, row = found or (length, len(rows))
        if found is None:
            rows.append([])
        rows[row].append(piece)
        if free > size[piece]:
            open_rows.add(free - size[piece], row)
    return rows


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def pack_documents(
    docs: DataFrame,
    vocabulary: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    length: int = 2048,
    tokens_at_once: int = 1 << 22,
) -> DataFrame:
    """One row for each packed row of ``length`` token ids.

    * ``input_ids``: the ids as unsigned little-endian integers of 2 bytes (4 for a
      vocabulary over 65,535), filled up with the end id;
    * ``position_ids``: as many integers of the same size, from 0 in every segment;
    * ``cu_seqlens``: where segments begin, then where the last one ends;
    * ``doc_ids`` and ``doc_offsets``: for each segment its document, and the token of
      the document that it begins with.

    Every document ends with the end id, so an empty or null text is one token and
    appears too. Longer documents are cut into pieces of ``length`` tokens; laid side by
    side in the order of their offsets the pieces are the whole document. Equal rows are
    packed as often as they occur. ``vocabulary`` is a rank file on the driver, by default
    ``byte_bpe_multi_50k.tiktoken`` in the folder named by ``TOKENIZER_DIR``.
    """
    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    end = max(ranks.values()) + 1
    kind = np.dtype("<u2" if max(end, length) < 1 << 16 else "<u4")
    id_type = docs.schema[doc_id].dataType.simpleString()
    schema = (
        "input_ids binary, position_ids binary, cu_seqlens array<int>, "
        f"doc_ids array<{id_type}>, doc_offsets array<int>"
    )

    def packed(ids: list, tokens: list[np.ndarray], id_kind: pa.DataType) -> Iterator[pa.RecordBatch]:
        pieces = [(d, at) for d, t in enumerate(tokens) for at in range(0, len(t), length)]
        sizes = np.array([min(length, len(tokens[d]) - at) for d, at in pieces])
        rows = best_fit(sizes, length)
        count = np.arange(length, dtype=kind)
        for first in range(0, len(rows), 1024):
            out: list[list] = [[], [], [], [], []]
            for row in rows[first : first + 1024]:
                line, places, starts = np.full(length, end, kind), np.zeros(length, kind), [0]
                for p in row:
                    (d, at), a, b = pieces[p], starts[-1], starts[-1] + int(sizes[p])
                    line[a:b], places[a:b] = tokens[d][at : at + length], count[: b - a]
                    starts.append(b)
                for column, value in zip(out, (line.tobytes(), places.tobytes(), starts, [ids[pieces[p][0]] for p in row], [pieces[p][1] for p in row]), strict=True):
                    column.append(value)
            kinds = (pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(id_kind), pa.list_(pa.int32()))
            names = ["input_ids", "position_ids", "cu_seqlens", "doc_ids", "doc_offsets"]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out, kinds, strict=True)], names=names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encode = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        ids, tokens, held, id_kind = [], [], 0, pa.int64()
        for batch in batches:
            id_kind = batch.column(0).type
            for i, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids.append(i)
                found = [np.array(encode(part), kind) for part in without_long_gaps(value.as_py() or "")]
                tokens.append(np.concatenate([*found, np.array([end], kind)]))
                held += len(tokens[-1])
                if held >= tokens_at_once:
                    yield from packed(ids, tokens, id_kind)
                    ids, tokens, held = [], [], 0
        if ids:
            yield from packed(ids, tokens, id_kind)

    return docs.select(F.col(doc_id), F.col(text)).mapInArrow(pack, schema)
