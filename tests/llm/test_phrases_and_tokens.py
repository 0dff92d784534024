"""Byte-pair encoding, phrase mining and drawing by a target, against libraries and plain versions."""

from __future__ import annotations

import functools
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from carepay.llm import bpe, collocations, phrase_counts, resampling
from tests.llm.conftest import prose

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary(None)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def odd_texts() -> list[str]:
    """Made-up texts that split and merge in unusual ways."""
    rng = random.Random(3)
    letters = ["ab", "=-", "aeiou rst", "é中 \n\t'", "thisandhe", "0123456789", "'re 's'll ", "​\x85\x1c x"]
    texts = ["".join(rng.choices(rng.choice(letters), k=rng.randint(0, 900))) for _ in range(60)]
    texts += ["a" + " " * 3000 + "b", "=" * 5000, "ab<|endoftext|> c", "<|endoftext|>", "it's 'r", "", "x" * 63 + " " + "y" * 65]
    return texts


@pytest.mark.parametrize("split_at, merge_at", [(1 << 16, 1 << 12), (40, 16), (9, 5)])
def test_ids_are_those_of_the_library(vocabulary, library, monkeypatch, split_at, merge_at):
    monkeypatch.setattr(bpe, "_SLICE", split_at)
    monkeypatch.setattr(bpe, "_CHUNK", merge_at)
    encoder = bpe.Encoder(vocabulary)
    tokens = [vocabulary.tokens[i] for i in range(len(vocabulary.tokens))]
    for text in odd_texts():
        ids = np.frombuffer(b"".join(encoder.encode(text)), np.int32)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert "".join(bpe.decode_stream(ids, tokens, merge_at)) == text


def test_broken_characters_decode_as_in_the_library(vocabulary, library):
    rng, tokens = random.Random(8), [vocabulary.tokens[i] for i in range(len(vocabulary.tokens))]
    for _ in range(200):
        ids = [rng.randrange(256) if rng.random() < 0.7 else rng.randrange(50_000) for _ in range(40)]
        assert "".join(bpe.decode_stream(np.array(ids), tokens, 3)) == library.decode(ids, skip_special_tokens=False)


def test_lookahead_follows_chains_of_merges():
    assert bpe.sufficient_lookahead([(b"a", b"b")]) == 1
    # In "abc", taking c away lets b join a instead.
    assert bpe.sufficient_lookahead([(b"b", b"c"), (b"a", b"b")]) == 2
    assert bpe.sufficient_lookahead([(b"a", b"b"), (b"b", b"c")]) == 1
    assert bpe.sufficient_lookahead([]) == 0
    with pytest.raises(ValueError):
        bpe.sufficient_lookahead([(b"ab", b"c"), (b"a", b"b")])


def test_documents_survive_encoding(docs, texts, empty):
    clash = docs.withColumnRenamed("source", "ids")
    encoded = bpe.encode_documents(clash, keep=("doc_id", "text", "lang"))
    decoded = bpe.decode_documents(encoded, keep=("text",)).collect()
    assert sorted(r.decoded for r in decoded) == sorted(r[1] or "" for r in texts)
    assert all(r.decoded == (r.text or "") for r in decoded)
    assert bpe.decode_documents(bpe.encode_documents(empty)).count() == 0


def test_ids_without_a_token_decode_to_nothing(spark, vocabulary):
    a, b = vocabulary.byte_ids[ord("a")], vocabulary.byte_ids[ord("b")]
    rows = [(1, [a, None, b]), (2, [-1, b, 10**9]), (3, None), (4, []), (5, [a])]
    found = bpe.decode_documents(spark.createDataFrame(rows, "doc_id long, ids array<int>").coalesce(1)).collect()
    assert {r.doc_id: r.decoded for r in found} == {1: "ab", 2: "b", 3: "", 4: "", 5: "a"}


def phrases(rows, min_count, keep, longest=4, covered=80):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for (lang, *words), a in counts.items():
        if len(words) < 2 or a < min_count:
            continue
        inside = lambda other: any(other[i : i + len(words)] == tuple(words) for i in range(1, len(other)))
        if any(o[0] == lang and len(o) - 1 > len(words) and n >= min_count and 100 * n >= covered * a and inside(o) for o, n in counts.items()):
            continue
        parts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(parts))
        out.append((lang, -score, -a, " ".join(words).encode(), left, right))
    ranks, rows = Counter(), []
    for lang, score, a, phrase, left, right in sorted(out):
        ranks[lang] += 1
        if ranks[lang] <= keep:
            rows.append((lang, ranks[lang], phrase.decode(), -a, left, right, total[lang], -score))
    return rows


@pytest.mark.parametrize("limits", [{}, {"words_at_once": 300, "range_bytes": 2000}])
def test_phrases_equal_a_plain_count(spark, monkeypatch, limits):
    monkeypatch.setattr(collocations, "count_phrases", functools.partial(phrase_counts.count_phrases, **limits))
    monkeypatch.setattr(phrase_counts, "_SLICE", 100)
    rng = random.Random(4)
    marks = [" ", " ", " ", " ", "  ", "\t", ". ", ", ", "\n", "?", "\r\n"]
    text = lambda n: "".join(rng.choice(["The", "of", "new york", "é", "don't", "\x00", "a"]) + rng.choice(marks) for _ in range(n))
    rows = [(lang, text(rng.randint(0, 120))) for lang in ("en", "fr", None) for _ in range(25)]
    rows += [("en", None), ("en", ""), (None, " . "), ("de", "the the the the the the"), ("en", text(2000))]
    rows += rows[:3]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    assert sorted(map(tuple, collocations.mine_phrases(docs, min_count=5, keep=40).collect())) == phrases(rows, 5, 40)


def test_no_phrases_without_texts(spark, docs, empty):
    assert collocations.mine_phrases(empty).count() == 0
    assert collocations.mine_phrases(docs.withColumnsRenamed({"source": "phrase", "n_chars": "count"}), min_count=20).count() > 0


def test_checksums_of_parts_equal_direct_ones(monkeypatch):
    for text in ("", " ,", "One two, THREE é five!", " ".join("w" * n for n in (1, 300, 2, 70_000, 5))):
        for size in (1 << 20, 7):
            monkeypatch.setattr(resampling, "_SLICE", size)
            data = resampling.separated(text)
            words = data.split()
            direct = [zlib.crc32(b" ".join(words[i : i + n])) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
            assert resampling.sequence_checksums(data, 1, 3).tolist() == direct


def test_drawn_documents_equal_a_plain_draw(spark, docs, texts, empty):
    target = [(prose(i, 50),) for i in (1, 2)] + [(None,), ("",)]
    buckets, longest = 50, 2

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    corpus, wanted = Counter(), Counter()
    for r in texts:
        corpus.update(features(r[1])[1])
    for (text,) in target:
        wanted.update(features(text)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((corpus[b] + 1) * (t + buckets))))
    rows = []
    for doc_id, text, *_ in texts:
        n, found = features(text)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        rows.append((n < 20, -(weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))), doc_id is None, doc_id or 0, len(found), weight))
    rows.sort()
    drawn = 30 * sum(not r[0] for r in rows) // 100
    plain = [(None if none else i, n, weight, -score, at if at <= drawn else None) for at, (_, score, none, i, n, weight) in enumerate(rows, 1)]
    clash = docs.withColumnRenamed("source", "weight")
    weighed = resampling.weigh_documents(clash, spark.createDataFrame(target, "text string"), longest=longest, buckets=buckets)
    found = list(map(tuple, resampling.draw_documents(weighed, percent=30).collect()))
    assert sorted(found, key=str) == sorted(plain, key=str)
    assert resampling.draw_documents(resampling.weigh_documents(empty, empty)).count() == 0
