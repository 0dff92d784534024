"""The operators applied to a folder of tables: every column against a plain version in Python."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

from carepay.llm import queries
from tests.llm.conftest import SCHEMA

#: Credentials and near misses made up for these tests.
SECRETS = [
    'é "password": "hunter2-hunter2", then token=abc and API_KEY = Zz9/+=._-x',
    f"id AKIA{'Q7' * 8} and AKIA{'Q7' * 7}A, AKIA{'Z' * 40}",
    "sum " + "0123456789abcdef" * 2 + "G" + "ab" * 11 + " " + "f" * 24,
    "secret: token: passwd=AKIA" + "B2" * 9 + "\nTOKEN='" + "0a" * 20 + "'",
    "😀 secretsecret=abcdef apikey:ghijkl api__key=mnopqr",
]
PAGES = [(1, "http://a.b/", "<p>é</p>"), (5, "http://c.d/x", "<p>é</p>"), (3, None, None), (4, "http://a.b/", ""), (7, "http://www.a.b/?q=1#top", "<i>one</i>")]


@pytest.fixture(scope="module")
def rows(texts) -> list[tuple]:
    return texts + [(600 + i, t, "aa", "big", len(t)) for i, t in enumerate(SECRETS)]


@pytest.fixture(scope="module")
def items(texts) -> list[tuple]:
    return [(str(i), " ".join(texts[i][1].split()[3:20])) for i in (2, 9, 11)] + [("none", "no such words here"), ("null", None)]


@pytest.fixture(scope="module")
def folder(spark, rows, items, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(path + "/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(path + "/benchmark.parquet")
    spark.createDataFrame(PAGES, "page_id long, url string, html string").write.parquet(path + "/pages.parquet")
    return path


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_secrets_of_known_formats_equal_plain_patterns(spark, folder, rows):
    patterns = {
        "assign": (r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", lambda m: len(m[2]) >= 6),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    }

    def expected(text: str) -> tuple:
        found = [(m.start(), k, kind, m.end()) for k, (kind, (p, ok)) in enumerate(patterns.items()) for m in re.finditer(p, text) if ok(m)]
        counts = Counter(kind for _, _, kind, _ in found)
        return *(counts[k] for k in patterns), sha256(",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(found)))

    found = queries.document_secrets(spark, folder).collect()
    assert Counter((r.doc_id, r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in found) == Counter((r[0], *expected(r[1] or "")) for r in rows)
    for r in found:
        known = [s for s in r.spans.split(",") if s and not s.startswith("random")]
        assert sha256(",".join(known)) == r.base_sha256 and r.n_random == r.spans.count("random")


def test_shards_hold_all_documents_and_growth_moves_them_only_into_the_new_one(spark, folder, rows):
    found = queries.document_shards(spark, folder).collect()
    measured = lambda text: (len((text or "").encode()) + 16, zlib.crc32((text or "").encode()))
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter((r[0], *measured(r[1])) for r in rows)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 40) and 0 <= r.shard < 40
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({(r.doc_id, r.shard, r.grown_shard) for r in found}) == len({r.doc_id for r in found})


def test_languages_are_learned_ones_and_a_quarter_is_held_out(spark, folder, rows):
    found = queries.document_languages(spark, folder).collect()
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 4 == 2
    assert Counter((r.doc_id, r.held_out) for r in found) == Counter((r[0], held(r[0])) for r in rows)
    without = {r[0] for r in rows if not any(c.isalpha() for c in r[1] or "")}
    assert all((r.lang_pred == "und") == (r.doc_id in without) and r.lang_pred in ("aa", "bb", "und") and 0 <= r.score <= 1 for r in found)


def test_benchmark_items_are_named(spark, folder, rows, items):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[i : i + 10])].add(item)

    def expected(text: str) -> tuple:
        own, hit, named = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if there := windows.get(tuple(own[i : i + size])):
                    hit |= set(range(i, i + size))
                    named |= there
        return len(own), len(hit), len(named), sha256(",".join(sorted(named))), bool(hit)

    found = queries.benchmark_overlap(spark, folder).collect()
    assert Counter(map(tuple, found)) == Counter((r[0], *expected(r[1])) for r in rows) and sum(r.contaminated for r in found) >= 3


def test_pages_come_back_from_archives(spark, folder):
    last = {html or "": max(i for i, _, other in PAGES if (other or "") == (html or "")) for _, _, html in PAGES}
    digest = lambda html: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    expected = {
        (i, len((h or "").encode()), digest(h), "response" if last[h or ""] == i else "revisit", None if last[h or ""] == i else last[h or ""]) for i, _, h in PAGES
    }
    assert {tuple(r)[:5] for r in queries.page_archives(spark, folder).collect()} == expected


def test_empty_tables_give_no_rows(spark, tmp_path):
    for name, schema in {"documents": SCHEMA, "benchmark": "item_id string, text string", "pages": "page_id long, url string, html string"}.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    for query in (queries.document_secrets, queries.document_languages, queries.benchmark_overlap, queries.document_quality, queries.page_archives, queries.document_shards):
        assert query(spark, str(tmp_path)).collect() == []
