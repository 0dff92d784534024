"""Operators that judge each document, against plain Python versions."""

from __future__ import annotations

import pickle
import random
import time
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from carepay.llm import credentials, decontaminate, language, quality
from tests.llm.conftest import prose

#: Credentials made up for these tests.
KEY = "q7Zp0XvL2mKc9RtB4nWs8YdF1hGj6UaE3oIiTx5V"


def test_quality_measures_equal_a_plain_count(docs, texts):
    def measure(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        real = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(real) - len(set(real)), len(inside), failed

    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    found = quality.clean_lines(docs.withColumn("kept", F.lit("old"))).collect()
    assert Counter(tuple(r[c] for c in columns) for r in found) == Counter(measure(r[1]) for r in texts)
    assert all(r.kept != r.base_failed for r in found)  # invented prose has no line that fails


def test_failing_lines_are_removed_and_reject_a_document_that_loses_most(spark):
    good, menu = prose(1, 30), " | ".join(["Home", "News", "About", "Contact"] * 2)
    rows = [(1, f"{good}\n{menu}\nWe use cookies.\n### *** $$$"), (2, "\n".join([prose(2, 12), *[prose(k, 9).replace(" ", " | ") for k in range(3, 6)]]))]
    one, two = quality.clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert one.clean_text == good and one.kept and not two.kept and not two.base_failed


def test_known_formats_and_random_strings_are_found(spark):
    text = f"é my Token: '{KEY[:12]}' AKIA{'X7' * 8} " + "0123456789abcdef" * 2 + f" and {KEY} but notASecretCamelCaseIdentifierName"
    rows = [(1, text), (2, None), (3, "token = ab, secret: token = abcdef"), (4, ""), (None, "api_key=ſecretſ")]
    found = {r.doc_id: r.spans for r in credentials.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s.kind, text[s.start : s.end]) for s in found[1]] == [
        ("assign", f"Token: '{KEY[:12]}"), ("access", "AKIA" + "X7" * 8), ("hex", "0123456789abcdef" * 2), ("random", KEY),
    ]
    assert found[2] == [] and found[3] == [] and found[4] == [] and found[None] == []


def test_random_strings_are_told_from_writing():
    rng = random.Random(5)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=36)) for _ in range(200)]
    names = ["_".join("".join(rng.choices("etaoinshrdlu", weights=range(12, 0, -1), k=6)) for _ in range(5)) for _ in range(200)]
    assert sum(bool(credentials.find_spans(f"see {k} here")) for k in keys) > 195
    assert not any(credentials.find_spans(f"see {k} here") for k in names)


@pytest.mark.parametrize("alphabet", ["0123456789ABCDEF", string.ascii_uppercase + "234567", string.ascii_lowercase + "234567", string.ascii_letters + string.digits + "+/"])
def test_random_keys_of_every_alphabet_are_found(alphabet):
    # These keys are made up for the test.
    rng = random.Random(6)
    for length, least in ((32, 0.9), (40, 0.95), (64, 0.99)):
        keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(500)]
        assert sum(bool(credentials.find_spans(f"see {k} here")) for k in keys) >= least * len(keys), length


def test_writing_in_one_case_with_numbers_is_no_key():
    words = "the annual report of our regional water office shows how prices changed between spring and winter for small firms".split()
    rng = random.Random(7)
    names = ["".join([*rng.choices(words, k=5), str(rng.randint(22, 77)), *rng.choices(words, k=2)]) for _ in range(300)]
    names += ["".join(rng.choices(["FACADE", "DECADE", "2024", "CAFE", "1999", "BED", "000000"], k=8)) for _ in range(300)]
    names += ["A1" * 16, "0000000000000000000A", "20240115103000123456", "0123456789ABCDEF0123456789ABCDEF", "ABCD2345" * 4]
    assert not [k for n in names for k in (n, n.upper()) if any(kind == "random" for _, kind, _ in credentials.find_spans(f"see {k} here"))]


def test_benchmark_words_equal_a_plain_search(spark, docs, texts):
    items = [(1, " ".join((texts[3][1]).split()[5:30])), (2, " ".join(texts[8][1].split()[:12]).upper()), (3, "ab"), (4, None), (5, "!"), (None, " ".join(texts[5][1].split()[:11])), (2, " ".join(texts[9][1].split()[:10]))]
    words = decontaminate.split_words

    def search(text):
        own, hit, ids = words(text), set(), set()
        for item, passage in items:
            whole = words(passage)
            size = min(10, len(whole))
            windows = {tuple(whole[i : i + size]) for i in range(len(whole) - size + 1)} if size else set()
            for i in range(len(own)):
                if tuple(own[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    ids |= {str(item)} - {"None"}
        return len(own), len(hit), tuple(sorted(ids))

    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = Counter(search(r[1]) for r in texts)
    for block_bytes in (1 << 20, 150):  # all at once, and in several passes
        found = decontaminate.find_passages(docs.withColumn("hits", F.lit(0)), benchmark, block_bytes=block_bytes)
        assert Counter((r.n_words, r.n, tuple(r["items"])) for r in found.withColumn("n", decontaminate.hit_words()).collect()) == expected


def test_pattern_tables_stay_near_the_size_of_the_benchmark():
    texts = [prose(i, 200) for i in range(500)]
    tables = decontaminate.build_patterns(texts, 10, 3)
    assert len(pickle.dumps(tables)) < 15 * sum(map(len, texts))  # nearly every word of this prose is a new one
    shared = decontaminate.split_words(f"{prose(9000, 7)} {texts[7]}")
    assert [start for start, items in tables[-1].search(shared) if items == {7}] == list(range(7, 198))


def test_held_out_languages_are_predicted(spark):
    letters = {"aa": "abcdefgh", "bb": "pqrstuvé", "cc": "aeioulmn", "dd": "xyzwkjhg", "ee": "абвгдежз", "ff": "dorsetab"}
    rows = [(i, prose(i, 30, chars), lang) for k, (lang, chars) in enumerate(letters.items()) for i in range(1000 * k, 1000 * k + 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for n in (6, 4, 2, 1):  # random and exhaustive codewords, a single bit, none
        some = docs.where(F.col("lang").isin(list(letters)[:n]))
        model = language.train(some.where("doc_id % 4 <> 2"))
        held = language.identify(some.where("doc_id % 4 = 2"), model, keep=("lang",)).collect()
        assert sum(r.lang == r.lang_pred for r in held) >= 0.98 * len(held) and all(0 <= r.score <= 1 for r in held)


def test_texts_without_letters_have_no_language(spark, empty, docs):
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !! ٣"), (4, "b")], "doc_id long, text string")
    found = {r.doc_id: r for r in language.identify(odd, language.train(docs)).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and found[4].lang_pred == "aa"
    assert {r.lang_pred for r in language.identify(odd, language.train(empty)).collect()} == {"und"}
    assert language.identify(empty, language.train(docs)).count() == 0


def test_a_long_list_of_checksums_is_searched_once(monkeypatch):
    # Made-up checksums and names; random strings inside or beside a known format are told apart.
    rng = random.Random(9)
    key = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=40))
    text = "\n".join(rng.choice([f"token={key()}", key(), f"{rng.getrandbits(128):032x}", f"x{rng.getrandbits(128):032x}Y{key()}"]) for _ in range(300))
    found = credentials.find_spans(text)
    known = [(a, b) for a, kind, b in found if kind != "random"]
    loose = [m for m in credentials.CANDIDATE.finditer(text) if not any(a < m.end() and m.start() < b for a, b in known)]
    assert 50 < len(loose) and {(a, b) for a, kind, b in found if kind == "random"} <= {m.span() for m in loose}
    start = time.perf_counter()
    credentials.find_spans("\n".join(f"{i:064x}  file{i}NameX.tar" for i in range(80_000)))
    assert time.perf_counter() - start < 20
