"""Streaming jobs: micro-batches, restarts, replays and failures end in the
same table as one batch load over all messages."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carepay import jobs, tables
from carepay.jobs import CHARGE_VERSION, PAYMENT_VERSION
from carepay.plans import charges as C
from carepay.plans import payments as P
from carepay.schemas import CHARGE_COLUMNS, CHARGES_SCHEMA, PAYMENT_COLUMNS, PAYMENTS_SCHEMA
from carepay.sources import read_feed, read_feed_stream
from carepay.streaming import message_counts, start_keyed_ingest, start_message_counts, start_preview
from tests.compare import normalized
from tests.rows import BASE_TIME, charge_line, payment_line

ARROW_FEED = pa.schema(
    [
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("published_at", pa.timestamp("us", tz="UTC")),
        ("value", pa.string()),
    ]
)


def write_slice(folder, name, rows):
    """Lands one file of messages (topic, partition, offset, minute, value)."""
    os.makedirs(folder, exist_ok=True)
    t0 = BASE_TIME.replace(tzinfo=dt.timezone.utc)
    cols = list(zip(*[(t, p, o, t0 + dt.timedelta(minutes=m), v) for t, p, o, m, v in rows]))
    table = pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, ARROW_FEED)], schema=ARROW_FEED)
    pq.write_table(table, os.path.join(folder, name))


# Made-up messages: a key replaced in a later file, a late message (earlier
# publication time, later file) that must not win, an exact re-send and junk.
SLICES = [
    [
        ("east", 0, 0, 10, charge_line(f8="1")),
        ("east", 0, 1, 11, charge_line(f1="20002")),
        ("west", 0, 0, 12, "not,a,charge"),
    ],
    [
        ("east", 0, 2, 20, charge_line(f8="2")),
        ("west", 0, 1, 21, charge_line(f1="30003", f0="7 - OTHER")),
        ("west", 0, 2, 22, charge_line(f1="30003", f0="7 - OTHER")),
    ],
    [
        ("east", 1, 0, 15, charge_line(f8="99")),
        ("west", 0, 3, 30, charge_line(f1="20002", f8="5")),
        ("east", 0, 3, 31, ""),
    ],
]


def _charges(df):
    return normalized([tuple(r) for r in df.select(*CHARGE_COLUMNS).collect()])


def _run(spark, source, table, checkpoint, after_batch=None):
    stream = read_feed_stream(spark, source, max_files_per_trigger=1)
    q = start_keyed_ingest(stream, C.parse_charge_messages, table, checkpoint, CHARGE_COLUMNS, after_batch=after_batch)
    q.awaitTermination()
    return q


def _expected(spark, source):
    return _charges(C.current_charges(C.parse_charge_messages(read_feed(spark, source))))


@pytest.fixture()
def landed(workdir):
    source = workdir + "/feed"
    for i, rows in enumerate(SLICES):
        write_slice(source, "part-{}.parquet".format(i), rows)
    return source


def test_micro_batches_equal_one_batch(spark, landed, workdir):
    table = workdir + "/charges"
    tables.create_keyed_table(spark, table, CHARGES_SCHEMA, CHARGE_VERSION)
    q = _run(spark, landed, table, workdir + "/ckpt")
    assert q.lastProgress is not None
    got = _charges(jobs.read_charges_table(spark, table))
    assert got == _expected(spark, landed)
    by_id = {r._id: r.total_discharges for r in jobs.read_charges_table(spark, table).collect()}
    assert by_id == {"10001_39": 2.0, "20002_39": 5.0, "30003_7": 91.0}
    assert tables.read_rejects(spark, table).count() == 2
    # One partition per micro-batch was written.
    assert tables.read_versions(spark, table, CHARGES_SCHEMA, CHARGE_VERSION).select("batch").distinct().count() == 3


def test_restart_resumes_without_loss(spark, workdir):
    source, table, ckpt = workdir + "/feed", workdir + "/charges", workdir + "/ckpt"
    tables.create_keyed_table(spark, table, CHARGES_SCHEMA, CHARGE_VERSION)
    for i, rows in enumerate(SLICES[:2]):
        write_slice(source, "part-{}.parquet".format(i), rows)
    _run(spark, source, table, ckpt)
    write_slice(source, "part-2.parquet", SLICES[2])
    _run(spark, source, table, ckpt)
    assert _charges(jobs.read_charges_table(spark, table)) == _expected(spark, source)


def test_replay_with_fresh_checkpoint_gives_same_table(spark, landed, workdir):
    table = workdir + "/charges"
    tables.create_keyed_table(spark, table, CHARGES_SCHEMA, CHARGE_VERSION)
    _run(spark, landed, table, workdir + "/ckpt1")
    first = _charges(jobs.read_charges_table(spark, table))
    _run(spark, landed, table, workdir + "/ckpt2")
    assert _charges(jobs.read_charges_table(spark, table)) == first


def test_failure_after_write_then_restart(spark, landed, workdir):
    table, ckpt = workdir + "/charges", workdir + "/ckpt"
    tables.create_keyed_table(spark, table, CHARGES_SCHEMA, CHARGE_VERSION)
    calls = []

    def fail_once_on_second_batch(batch, batch_id):
        calls.append(batch_id)
        if batch_id == 1 and calls.count(1) == 1:
            raise RuntimeError("simulated failure after the batch was written")

    with pytest.raises(Exception):
        _run(spark, landed, table, ckpt, after_batch=fail_once_on_second_batch)
    _run(spark, landed, table, ckpt, after_batch=fail_once_on_second_batch)
    assert calls.count(1) == 2
    assert _charges(jobs.read_charges_table(spark, table)) == _expected(spark, landed)


def test_late_payment_never_replaces_newer(spark, workdir):
    source, table = workdir + "/pay", workdir + "/payments"
    write_slice(source, "a.parquet", [("p", 0, 0, 50, payment_line(f30="20.00"))])
    write_slice(source, "b.parquet", [("p", 1, 0, 40, payment_line(f30="10.00"))])
    tables.create_keyed_table(spark, table, PAYMENTS_SCHEMA, PAYMENT_VERSION)
    stream = read_feed_stream(spark, source, max_files_per_trigger=1)
    start_keyed_ingest(stream, P.parse_payment_messages, table, workdir + "/ck", PAYMENT_COLUMNS).awaitTermination()
    assert [r.amount for r in jobs.read_payments_table(spark, table).collect()] == [20.0]


def test_running_counts(spark, landed, workdir):
    out = workdir + "/counts"
    stream = read_feed_stream(spark, landed, max_files_per_trigger=1)
    start_message_counts(stream, out, workdir + "/ck").awaitTermination()
    got = {(r.topic, r.messages, r.last_published_at) for r in spark.read.parquet(out).collect()}
    want = {(r.topic, r.messages, r.last_published_at) for r in message_counts(read_feed(spark, landed)).collect()}
    assert got == want and {t for t, _, _ in got} == {"east", "west"}


def test_preview_keeps_three_records_per_batch(spark, workdir):
    source = workdir + "/feed"
    write_slice(source, "a.parquet", [("east", 0, i, i, charge_line(f1=str(10000 + i))) for i in range(5)])
    write_slice(source, "b.parquet", [("east", 0, 10, 10, charge_line())])
    for i, name in enumerate(("a.parquet", "b.parquet")):  # a stream takes the oldest file first
        os.utime(os.path.join(source, name), (1_700_000_000 + i, 1_700_000_000 + i))
    stream = read_feed_stream(spark, source, max_files_per_trigger=1)
    start_preview(stream, C.parse_charge_messages, workdir + "/preview", workdir + "/ck").awaitTermination()
    per_batch = {r.batch: r["count"] for r in spark.read.parquet(workdir + "/preview").groupBy("batch").count().collect()}
    assert per_batch == {0: 3, 1: 1}


def test_interval_trigger_keeps_running_until_stopped(spark, sf0001, workdir):
    table = workdir + "/payments"
    jobs.ingest_payments_stream(spark, sf0001, table, trigger="1 second", query_name="payments_every_second")
    query = [q for q in spark.streams.active if q.name == "payments_every_second"][0]
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    got = normalized([tuple(r) for r in jobs.read_payments_table(spark, table).collect()])
    assert got == normalized([tuple(r) for r in jobs.payments(spark, sf0001).collect()])
