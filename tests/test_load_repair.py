"""Messages that a streaming load left out: found, loaded and logged."""

from __future__ import annotations

import random

from carepay import jobs, tables
from carepay.plans import feed_quality as FQ
from tests.rows import payment_line
from tests.test_streaming import write_slice


def stretches(messages, ranges):
    """A plain walk through every partition in the order of offsets."""
    found = []
    for part in sorted({m[:2] for m in messages}):
        state = [(o, any(r[:2] == part and r[2] <= o <= r[3] for r in ranges)) for t, p, o in sorted(messages) if (t, p) == part]
        before = True
        for i, (offset, loaded) in enumerate(state):
            if not loaded and before:
                found.append([*part, offset, offset, 0, "skipped" if any(x for _, x in state[i:]) else "waiting"])
            if not loaded:
                found[-1][3], found[-1][4] = offset, found[-1][4] + 1
            before = loaded
    return sorted(map(tuple, found))


def test_stretches_equal_a_plain_walk(spark):
    rng = random.Random(2)
    messages = {(t, p, rng.randrange(300)) for t in "ab" for p in (0, 1) for _ in range(120)}
    ranges = [(t, p, a, a + rng.choice([0, 3, 25])) for t in "ab" for p in (0, 2) for a in (rng.randrange(350) for _ in range(9))]
    ranges += ranges[:2] + [("b", 1, 0, 40), ("b", 1, 41, 50)]
    sent = spark.createDataFrame(sorted(messages), "topic string, partition int, offset long").repartition(3)
    log = spark.createDataFrame(ranges, "topic string, partition int, first_offset long, last_offset long")
    found = FQ.missing_stretches(FQ.with_load_state(sent, log, width=16))
    assert sorted(map(tuple, found.collect())) == stretches(messages, ranges)
    assert FQ.missing_stretches(FQ.with_load_state(sent, log.limit(0))).count() == 4
    assert FQ.missing_stretches(FQ.with_load_state(sent.limit(0), log)).count() == 0


def test_a_repaired_table_is_complete(spark, workdir):
    feed, topic = workdir + "/in/payment_feed.parquet", jobs.PAYMENT_TOPICS[0]
    write_slice(feed, "b.parquet", [(topic, 0, n, n, payment_line(f45=str(n))) for n in (4, 5)])
    table = jobs.ingest_payments_stream(spark, workdir + "/in", workdir + "/table")
    late = [(topic, 0, n, n, payment_line(f45=str(n))) for n in (1, 2, 9)] + [(topic, 0, 3, 3, "junk")]
    write_slice(feed, "a.parquet", late)
    found = jobs.payment_load_repair(spark, workdir + "/in", table)
    assert sorted(map(tuple, found.collect())) == [(topic, 0, 1, 3, 3, "skipped"), (topic, 0, 9, 9, 1, "waiting")]
    assert jobs.read_payments_table(spark, table).count() == 5 and tables.read_rejects(spark, table).count() == 1
    assert jobs.payment_load_repair(spark, workdir + "/in", table).count() == 0


def test_the_log_table_is_repaired_too(spark, sf0001, workdir):
    found = jobs.payment_load_repair(spark, sf0001, None)
    messages = [tuple(r) for r in jobs.payment_messages(spark, sf0001).select("topic", "partition", "offset").collect()]
    log = spark.read.parquet(sf0001 + "/payment_loads.parquet").select("topic", "partition", "first_offset", "last_offset")
    assert sorted(map(tuple, found.collect())) == stretches(messages, [tuple(r) for r in log.collect()])
