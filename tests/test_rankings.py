"""Rankings and top-k against brute-force Python versions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from carepay.operators import rank_all, top_k, top_k_per_group
from carepay.operators.ranking import asc, desc


def _expected_order(rows):
    # measure descending, key ascending with nulls last
    return sorted(rows, key=lambda r: (-r[1], r[0] is None, r[0] or ""))


def _groups(spark, n, seed):
    rnd = random.Random(seed)
    keys = [None, ""] + ["k{:03d}".format(i) for i in range(n)]
    rows = [(k, rnd.choice([1, 2, 3, 5, 8])) for k in keys]
    return rows, spark.createDataFrame(rows, "key string, m long")


def test_top_k_breaks_ties_by_key_with_null_last(spark):
    rows = [("b", 5), ("a", 5), (None, 5), ("c", 7), ("d", 1)]
    df = spark.createDataFrame(rows, "key string, m long")
    got = [(r.key, r.m, r.rank) for r in top_k(df, [desc("m"), asc("key")], 3).collect()]
    assert got == [("c", 7, 1), ("a", 5, 2), ("b", 5, 3)]


def test_top_k_with_more_places_than_groups(spark):
    df = spark.createDataFrame([("a", 1), (None, 1)], "key string, m long")
    got = [(r.key, r.rank) for r in top_k(df, [desc("m"), asc("key")], 5).orderBy("rank").collect()]
    assert got == [("a", 1), (None, 2)]


def test_rank_all_matches_sorting(spark):
    rows, df = _groups(spark, 300, 7)
    ranked = rank_all(df.repartition(5), [desc("m"), asc("key")]).collect()
    got = sorted(((r.key, r.m, r.rank) for r in ranked), key=lambda t: t[2])
    want = [(k, m, i + 1) for i, (k, m) in enumerate(_expected_order(rows))]
    assert got == want


def test_rank_all_on_empty_input(spark):
    df = spark.createDataFrame([], "key string, m long")
    assert rank_all(df, [desc("m"), asc("key")]).count() == 0


def test_top_k_per_group_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["p1", "p2", "p3", None]), "d{}".format(rnd.randint(0, 40)), rnd.randint(0, 9)) for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, key string, m long")
    totals = df.groupBy("g", "key").agg(F.sum("m").alias("m"))
    got = {(r.g, r.key, r.m, r.rank) for r in top_k_per_group(totals, ["g"], [desc("m"), asc("key")], 3).collect()}
    sums = {}
    for g, k, m in rows:
        sums[(g, k)] = sums.get((g, k), 0) + m
    want = set()
    for g in {g for g, _ in sums}:
        ordered = _expected_order([(k, m) for (gg, k), m in sums.items() if gg == g])[:3]
        want |= {(g, k, m, i + 1) for i, (k, m) in enumerate(ordered)}
    assert got == want
