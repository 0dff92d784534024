"""Finding credentials in text: known formats, and strings that test as random.

Known formats are assignments (``token = ...``), access key ids and long runs of
hexadecimal digits. Keys without such a mark are found by their randomness: every
long unbroken string is tested against ordinary writing in the alphabet it seems
to use, and a rule for many tests at once decides which strings stand out. In base 64
the mix of upper case, lower case and digits gives keys away; the smaller alphabets
lack it, so there the letters themselves are weighed too.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
#: Lower-cased texts without any of these hold no assignment.
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
#: Alphabets by name: the characters and their number, smallest first.
ENCODINGS = (
    ("hex", re.compile(r"[0-9a-f]+|[0-9A-F]+"), 16),
    ("base32", re.compile(r"[A-Z2-7]+|[a-z2-7]+"), 32),
    ("base64", re.compile(r".+", re.DOTALL), 64),
)
#: Chance that two letters of running text are equal; for random base 32 it is 1/32, for base 64 1/64.
TEXT_REPEAT = 0.066
#: Chance that neighbouring characters of a written identifier differ in kind (upper, lower, digit, mark).
TEXT_SWITCH = 0.15
#: Correlation of neighbouring letter codes in writing, where vowels and consonants take turns.
TEXT_SERIAL = -0.15
#: Bits that a letter takes more or less than on average after another one: (vowel before, vowel now).
#: In writing 58 in 100 letters after a consonant are vowels and 15 after a vowel, 40 overall.
TURNS = {(a, b): -math.log2(x) for (a, b), x in {(0, 0): 0.42 / 0.6, (0, 1): 0.58 / 0.4, (1, 0): 0.85 / 0.6, (1, 1): 0.15 / 0.4}.items()}
#: How often the letters a to z are written, in thousandths: English, French, German, Spanish, Italian, Polish.
LETTERS = (
    (82, 15, 28, 43, 127, 22, 20, 61, 70, 2, 8, 40, 24, 67, 75, 19, 1, 60, 63, 91, 28, 10, 24, 2, 20, 1),
    (76, 9, 33, 37, 147, 11, 9, 7, 75, 6, 1, 55, 30, 71, 58, 25, 14, 67, 79, 72, 63, 18, 1, 4, 1, 3),
    (65, 19, 27, 51, 164, 17, 30, 46, 66, 3, 14, 34, 25, 98, 26, 7, 1, 70, 73, 62, 42, 8, 19, 1, 1, 11),
    (115, 22, 40, 50, 122, 7, 18, 7, 62, 5, 1, 50, 32, 67, 87, 25, 9, 69, 80, 46, 29, 11, 1, 2, 10, 5),
    (117, 9, 45, 37, 118, 12, 16, 6, 101, 1, 1, 65, 25, 69, 98, 31, 5, 64, 50, 56, 30, 21, 1, 1, 1, 12),
    (105, 17, 39, 37, 74, 1, 17, 10, 83, 18, 28, 26, 25, 62, 67, 24, 1, 52, 52, 25, 21, 1, 58, 1, 32, 49),
)
#: Bits that each letter or digit takes in each language; names and foreign words bring in the rare letters.
LETTER_BITS = tuple(
    {c: -math.log2(max(x, 3) / 1000) for c, x in zip("abcdefghijklmnopqrstuvwxyz", of, strict=True)} | dict.fromkeys("0123456789", math.log2(10))
    for of in LETTERS
)


def _lower_tail(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2))


def inferred_encoding(s: str) -> tuple[str, int]:
    return next((name, size) for name, pattern, size in ENCODINGS if pattern.fullmatch(s))


def one_case_p_value(s: str, size: int) -> float:
    """A bound on the chance that writing in one case and digits looks as random as ``s``.

    Something that writing produces with chance p and random characters with chance q
    is seen in writing at most p / q as often as in keys, so p / q bounds the p-value.
    Writing is in one of several languages, all as likely, in which letters and digits
    come in runs and vowels and consonants take turns; or it repeats its own characters,
    as a pattern does.
    """
    low = s.lower()
    switches = sum(a.isdigit() != b.isdigit() for a, b in zip(low, low[1:], strict=False))
    runs = 1 - switches * math.log2(TEXT_SWITCH) - (len(s) - 1 - switches) * math.log2(1 - TEXT_SWITCH)
    turns = sum(TURNS[a in "aeiou", b in "aeiou"] for a, b in zip(low, low[1:], strict=False) if a.isalpha() and b.isalpha())
    languages = [sum(map(bits.__getitem__, low)) for bits in LETTER_BITS]
    least = min(languages)
    written = runs + turns + least - math.log2(sum(2.0 ** (least - bits) for bits in languages) / len(languages))
    seen: dict[str, int] = {}
    repeated = 0.0
    for i, c in enumerate(low):
        repeated -= math.log2((seen.get(c, 0) + 1 / 36) / (i + 1))
        seen[c] = seen.get(c, 0) + 1
    # One bit for the choice between two alphabets.
    return 2.0 ** min(0.0, len(s) * math.log2(size) + 1 - min(written, repeated))


def p_value(s: str) -> float:
    """The chance that ordinary writing of this length looks as random as ``s``.

    For hexadecimal and base 32 see ``one_case_p_value``. For base 64, three statistics, each with its mean and spread in ordinary writing: the
    chi-squared distance of the letter counts from an even use of the inferred
    alphabet (low for keys), the runs of one kind of character (many for keys), and
    the serial correlation of character codes (nearer to 0 for keys). Stouffer's
    rule joins them, with weights for their power: 2, 2 and 1.
    """
    s = s.rstrip("=")
    n = len(s)
    name, size = inferred_encoding(s)
    if name != "base64":
        return one_case_p_value(s, size)
    counts: dict[str, int] = {}
    for c in s:
        counts[c] = counts.get(c, 0) + 1
    # sum(c * (c - 1)) counts equal pairs; chi-squared is size / n * sum(c * c) - n.
    chi = size / n * sum(c * c for c in counts.values()) - n
    mean = size * (1 + (n - 1) * TEXT_REPEAT) - n
    spread = size * math.sqrt(2 * TEXT_REPEAT) * 1.2
    z_chi = (mean - chi) / spread
    kinds = [0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3 for c in s]
    switches = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False))
    z_runs = (switches - (n - 1) * TEXT_SWITCH) / math.sqrt((n - 1) * TEXT_SWITCH * (1 - TEXT_SWITCH))
    codes = [ord(c) for c in s]
    middle = sum(codes) / n
    var = sum((c - middle) ** 2 for c in codes) or 1.0
    serial = sum((a - middle) * (b - middle) for a, b in zip(codes, codes[1:], strict=False)) / var
    z_serial = (serial - TEXT_SERIAL) * math.sqrt(n) if abs(serial) < 0.5 else -3.0
    return _lower_tail(-(2 * z_chi + 2 * z_runs + min(z_serial, 3.0)) / 3.0)


def discoveries(found: list[tuple[int, float]], rate: float) -> list[bool]:
    """Benjamini and Hochberg's rule over the strings of one text, weighted by length.

    Long strings carry more evidence and are rarer in writing, so each p-value is
    divided by a weight in proportion to its length; weights have a mean of 1, which
    keeps the expected share of false discoveries at ``rate``.
    """
    mean = sum(n for n, _ in found) / max(1, len(found))
    weighted = [p * mean / n for n, p in found]
    limit = 0.0
    for rank, p in enumerate(sorted(weighted), 1):
        if p <= rate * rank / len(weighted):
            limit = p
    return [p <= limit for p in weighted] if limit or 0.0 in weighted else [False] * len(weighted)


def find_spans(text: str, rate: float = 1e-6) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every secret, by start and then kind in the order of ``KINDS``."""
    spans = []
    low = text.lower()
    if any(h in low for h in ASSIGN_HINTS):
        spans += [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    # Of letters in one case alone nothing is random in writing that can be told from a long word.
    loose = [m for m in CANDIDATE.finditer(text) if not m[0].isalpha() or not (m[0][1:].islower() or m[0].isupper())]
    if spans and loose:
        starts, ends = [], []  # of what is taken, apart from each other
        for a, b in sorted((a, b) for a, _, b in spans):
            if ends and a <= ends[-1]:
                ends[-1] = max(b, ends[-1])
            else:
                starts.append(a)
                ends.append(b)
        free = lambda m, i: i == len(ends) or m.end() <= starts[i]
        loose = [m for m in loose if free(m, bisect_right(ends, m.start()))]
    if loose:
        chosen = discoveries([(len(m[0]), p_value(m[0])) for m in loose], rate)
        spans += [(m.start(), "random", m.end()) for m, yes in zip(loose, chosen, strict=True) if yes]
    return sorted(spans, key=lambda x: (x[0], KINDS.index(x[1])))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text: str = "text", rate: float = 1e-6) -> DataFrame:
    """One row per document with ``spans``: an array of (kind, start, end) in code points, end exclusive.

    Spans of one known format never overlap each other; random strings are only
    sought outside of all known ones. A null text is an empty one and has none.
    ``rate`` bounds the expected share of false discoveries among random strings.
    """
    schema = f"{id_col} {docs.schema[id_col].dataType.simpleString()}, spans array<struct<kind:string,start:int,end:int>>"
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value in batch.column(1):
                found = find_spans(value.as_py() or "", rate)
                out.append([{"kind": k, "start": a, "end": b} for a, k, b in found])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, kind)], names=[id_col, "spans"])

    return docs.select(id_col, text).mapInArrow(search, schema)


