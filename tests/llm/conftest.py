"""Small invented documents with odd rows: nulls, empty and repeated texts, clashing column names."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int, letters: str = "abcdefgh") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n)) + "."


@pytest.fixture(scope="session")
def texts() -> list[tuple]:
    rows = [(i, prose(i, 60 + i), "aa", "big") for i in range(30)]
    rows += [(100 + i, prose(i, 40, "pqrstuvé"), "bb", f"small{i % 3}") for i in range(12)]
    base = prose(500, 120).split()
    for i in range(40):  # near copies, each with one other word
        rows.append((200 + i, " ".join([*base[: 3 * i], f"edit{i}", *base[3 * i + 1 :]]), "aa", "big"))
    rows += [(300 + i, prose(700, 50), "aa", "copies") for i in range(10)]
    rows += [(400, None, None, None), (401, "", "aa", None), (402, "1234 !!", "bb", "big"), (403, "ab", "aa", "big")]
    rows += [(0, prose(0, 60), "aa", "big")] * 2 + [(None, prose(3, 30), None, "big"), (None, prose(4, 30), "aa", "big")]
    rows += [(404, prose(900, 30) + "\n" + prose(901, 20) + "\n" + prose(900, 30), "aa", "big"), (405, prose(902, 9000), "aa", "big")]
    return [(*r, len(r[1] or "")) for r in rows]


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
