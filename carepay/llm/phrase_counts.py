"""How often word sequences occur, counted in weighted acyclic automata.

Each task numbers its words in byte order, sorts all windows of a few words and builds an
automaton from them, level by level: a path from the root spells a sequence, and the weight
below a state is how often it occurs. One automaton thus holds the counts of the sequences of
every length. The automata are cut at common bounds, so that each task of the next step gets
one range of prefixes from all of them, unites them and adds up their weights.
"""

from __future__ import annotations

import pickle
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lower-cases A-Z, turns tabs into spaces and every mark that ends a piece of text into a full stop.
_BYTES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz .........")
#: Bytes of text whose words are held as Python objects at once.
_SLICE = 1 << 20
#: Bytes of a word that tell where a range begins.
_BOUND_BYTES = 24


class Numbers(dict):
    """Words numbered as they come; 0 is the end of a piece."""

    def __init__(self):
        super().__init__({b".": 0})

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


class Windows:
    """Different windows of word numbers in byte order of their words, with their counts."""

    def __init__(self, columns: list[np.ndarray], counts: np.ndarray, words: Sequence[bytes]):
        self.columns, self.counts, self.words = columns, counts, words

    @classmethod
    def summed(cls, columns: list[np.ndarray], counts: np.ndarray, numbers: Numbers) -> Windows:
        """Sorts windows of any order and adds up the counts of equal ones."""
        words = [b"", *sorted(list(numbers)[1:])]
        ranks = np.zeros(len(words), np.int64)
        ranks[[numbers[w] for w in words[1:]]] = np.arange(1, len(words))
        columns = [ranks[c] for c in columns]
        keys, room = [], 0
        for c in columns:  # as many words in a 64-bit key as fit
            if room < len(words):
                keys.append(c)
                room = 1 << 62
            else:
                keys[-1] = keys[-1] * len(words) + c
            room //= len(words)
        order = np.lexsort(keys[::-1])
        new = np.zeros(len(order), bool)
        new[:1] = True
        for key in keys:
            key = key[order]
            new[1:] |= key[1:] != key[:-1]
        at = np.flatnonzero(new)
        total = np.add.reduceat(counts[order], at) if len(at) else counts
        return cls([c[order[at]].astype(np.int32) for c in columns], total, words)

    def states(self) -> Iterator[tuple[int, np.ndarray]]:
        """For each number of words, where the windows of every new beginning of that length start."""
        new = np.zeros(len(self.counts), bool)
        new[:1] = True
        for size, column in enumerate(self.columns, 1):
            new[1:] |= column[1:] != column[:-1]
            yield size, np.flatnonzero(new)

    def cut(self, bounds: list[tuple]) -> Iterator[tuple[int, Windows]]:
        """The windows from each bound to the next, with the number of the range."""
        spelled = lambda i: tuple(self.words[c[i]] for c in self.columns)
        ends = [bisect_left(range(len(self.counts)), b, key=spelled) for b in bounds] + [len(self.counts)]
        for part, (a, b) in enumerate(zip([0, *ends], ends, strict=False)):
            if a < b:
                yield part, Windows([c[a:b] for c in self.columns], self.counts[a:b], self.words)


def build(windows: Windows) -> bytes:
    """The automaton of sorted windows: for each level the words and the numbers of states below, then the counts."""
    used = np.unique(np.concatenate([np.zeros(1, np.int32), *windows.columns]))
    levels, before = [], None
    for column, (_, at) in zip(windows.columns, windows.states(), strict=True):
        if before is not None:
            levels.append(_narrow(np.diff(np.append(np.searchsorted(at, before), len(at)))))
        levels.append(_narrow(np.searchsorted(used, column[at])))
        before = at
    return pickle.dumps((b" ".join(windows.words[i] for i in used[1:]), levels, _narrow(windows.counts)), 5)


def _narrow(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def unite(automata: Iterator[bytes]) -> Windows:
    """The union of automata, with the weights of equal paths added."""
    numbers, parts, counts = Numbers(), [], []
    for data in automata:
        words, levels, weights = pickle.loads(data)
        own = np.array([0, *[numbers[w] for w in words.split(b" ") if w]], np.int32)
        columns = [own[levels[0]]]
        for below, labels in zip(levels[1::2], levels[2::2], strict=True):
            columns = [np.repeat(c, below) for c in columns] + [own[labels]]
        parts.append(columns)
        counts.append(weights.astype(np.int64))
    return Windows.summed([np.concatenate(c) for c in zip(*parts, strict=True)], np.concatenate(counts), numbers)


def word_numbers(text: str | None, numbers: Numbers) -> Iterator[np.ndarray]:
    """The numbers of a text's words, with a 0 wherever a piece ends and after the text."""
    data, at = (text or "").encode("utf-8", "replace").translate(_BYTES), 0
    while at < len(data):
        cut = data.find(b" ", at + _SLICE)
        cut = cut if cut >= 0 else len(data)
        words = data[at:cut].replace(b".", b" . ").split()
        yield np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
        at = cut
    yield np.zeros(1, np.int32)


def windows_of(numbers: np.ndarray, longest: int) -> list[np.ndarray]:
    """The word at each place and those that follow it in its piece, up to ``longest`` in all; 0 beyond the end."""
    padded = np.concatenate((numbers, np.zeros(longest, np.int32)))
    columns = [numbers]
    for k in range(1, longest):
        columns.append(np.where(columns[-1] == 0, 0, padded[k : k + len(numbers)]))
    return [c[numbers != 0] for c in columns]


def _range_bounds(rows: DataFrame, longest: int, range_bytes: int, max_ranges: int) -> dict[str, list[tuple]]:
    """Where ranges of windows begin, for each group: cuts through a sample, so that ranges are of like size.

    They decide only which task counts what. About 16 windows for each range come to the driver.
    """
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = min(max_ranges, total // range_bytes)
    if not ranges:
        return {}
    step = 1000
    share = min(1.0, 16 * ranges * step / (total / 6))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            groups, found = [], []
            for group, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                numbers = Numbers()
                columns = windows_of(np.concatenate(list(word_numbers(value.as_py(), numbers))), longest)
                words = [b"", *list(numbers)[1:]]
                for i in range(-seen % step, len(columns[0]), step):
                    groups.append(group)
                    found.append([words[c[i]][:_BOUND_BYTES] for c in columns])
                seen += len(columns[0])
            yield pa.RecordBatch.from_arrays([pa.array(groups, pa.string()), pa.array(found, pa.list_(pa.binary()))], names=["group", "window"])

    picked = defaultdict(list)
    for row in rows.sample(share, seed=1).mapInArrow(pick, "group string, window array<binary>").collect():
        picked[row["group"]].append(tuple(map(bytes, row["window"])))
    return {group: sorted(set(sorted(found)[8::16])) for group, found in picked.items()}


def count_phrases(
    docs: DataFrame,
    group: str = "lang",
    text: str = "text",
    longest: int = 4,
    min_count: int = 30,
    words_at_once: int = 2_000_000,
    range_bytes: int = 12 << 20,
    max_ranges: int = 100_000,
) -> DataFrame:
    """(``lang``, ``size``, ``phrase``, ``count``) of all sequences of 1 to ``longest`` words that occur ``min_count`` times.

    Texts are lower-cased in A-Z and end a piece at line breaks and ``.,;:!?``; words are what
    lies between spaces and tabs. Every occurrence inside a piece counts, overlaps included. The
    row with size 0 and an empty phrase has the number of all words. Each value of ``group`` is
    counted by itself, null as ``und``. Null and empty texts have no words; equal rows count each.

    A task holds ``words_at_once`` words, or one longer text, and then the windows of one range:
    about ``range_bytes`` of text for a corpus of up to ``max_ranges`` ranges, more beyond.
    """
    rows = docs.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("group"), F.col(text).alias("text"))
    bounds = _range_bounds(rows, longest, range_bytes, max_ranges)

    def built(held: dict[str, list[np.ndarray]], numbers: Numbers) -> Iterator[pa.RecordBatch]:
        for name, arrays in held.items():
            columns = windows_of(np.concatenate(arrays), longest)
            windows = Windows.summed(columns, np.ones(len(columns[0]), np.int64), numbers)
            for part, inside in windows.cut(bounds.get(name, [])):
                yield pa.RecordBatch.from_pydict({"group": [name], "part": pa.array([part], pa.int32()), "automaton": [build(inside)]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, held, size = Numbers(), defaultdict(list), 0
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for found in word_numbers(value.as_py(), numbers):
                    held[name].append(found)
                    size += len(found)
                if size >= words_at_once:
                    yield from built(held, numbers)
                    numbers, held, size = Numbers(), defaultdict(list), 0
        yield from built(held, numbers)

    def frequent(key: tuple, table: pa.Table) -> pa.Table:
        windows = unite(a.as_py() for a in table.column("automaton"))
        sizes, phrases, counts = [0], [""], [int(windows.counts.sum())]
        for size, at in windows.states():
            totals = np.add.reduceat(windows.counts, at)
            # What a range begins or ends with may go on in the next one, so it is kept whatever its count.
            kept = totals >= min_count
            kept[[0, -1]] = True
            kept &= windows.columns[size - 1][at] != 0
            for i, total in zip(at[kept].tolist(), totals[kept].tolist(), strict=True):
                sizes.append(size)
                phrases.append(b" ".join(windows.words[c[i]] for c in windows.columns[:size]).decode("utf-8", "replace"))
                counts.append(total)
        return pa.table({"lang": [key[0].as_py()] * len(sizes), "size": pa.array(sizes, pa.int32()), "phrase": phrases, "count": counts})

    automata = rows.mapInArrow(count, "group string, part int, automaton binary")
    found = automata.groupBy("group", "part").applyInArrow(frequent, "lang string, size int, phrase string, count long")
    return found.groupBy("lang", "size", "phrase").agg(F.sum("count").alias("count")).where((F.col("count") >= min_count) | (F.col("size") == 0))
