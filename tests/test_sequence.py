"""The previous row of a key, with a hot key spread over many partitions,
against a brute-force lag."""

from __future__ import annotations

import random

from carepay.operators import top_k_per_group
from carepay.operators.ranking import asc, desc
from carepay.operators.sequence import with_previous
from carepay.plans.feed_quality import late_messages
from carepay.schemas import FEED_SCHEMA


def brute_force(rows):
    out = {}
    last = {}
    for k, t, v in sorted(rows, key=lambda r: (r[0] is None, r[0] or "", r[1])):
        out[(k, t)] = last.get(k)
        last[k] = v
    return out


def test_previous_row_across_partitions(spark):
    rnd = random.Random(2)
    rows = [("hot", t, rnd.randint(0, 5)) for t in range(1200)]
    rows += [("k{}".format(i % 37), 10000 + i, rnd.randint(0, 5)) for i in range(300)]
    rows += [(None, 50000 + i, i) for i in range(3)]
    df = spark.createDataFrame(rows, "key string, t long, v long")
    saved = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r.key, r.t): r.prev_v for r in with_previous(df, "key", ["t"], ["v"]).collect()}
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert got == brute_force(rows)


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], "key string, t long, v long")
    assert with_previous(empty, "key", ["t"], ["v"]).count() == 0
    assert late_messages(spark.createDataFrame([], FEED_SCHEMA)).count() == 0
    assert top_k_per_group(empty, ["key"], [desc("v"), asc("t")], 3).count() == 0
