"""Keyed tables on Parquet: idempotent loads, merges, compaction and views."""

from __future__ import annotations

from pyspark.sql import functions as F

from carepay import jobs, tables
from carepay.jobs import CHARGE_VERSION
from carepay.operators import merge_keyed
from carepay.plans import charges as C
from carepay.schemas import CHARGE_COLUMNS, CHARGES_SCHEMA
from tests.compare import normalized
from tests.rows import charge_line, feed


def _rows(df):
    return normalized([tuple(r) for r in df.select(*CHARGE_COLUMNS).collect()])


def _sample(spark):
    return feed(
        spark,
        [
            ("east", 0, 0, 0, charge_line(f8="1")),
            ("east", 0, 1, 9, charge_line(f8="2")),
            ("east", 0, 2, 1, charge_line(f1="20002")),
            ("west", 1, 0, 4, charge_line(f1="20002", f8="7")),
            ("west", 1, 1, 5, "bad line"),
        ],
    )


def test_load_is_idempotent(spark, workdir):
    table = workdir + "/charges"
    tables.create_keyed_table(spark, table, CHARGES_SCHEMA, CHARGE_VERSION)
    parsed = C.parse_charge_messages(_sample(spark))
    tables.load_batch(parsed, table, "_id", CHARGE_COLUMNS, "load", 0)
    first = _rows(jobs.read_charges_table(spark, table))
    tables.load_batch(parsed, table, "_id", CHARGE_COLUMNS, "load", 0)
    assert _rows(jobs.read_charges_table(spark, table)) == first
    assert first == _rows(C.current_charges(parsed))
    assert tables.read_rejects(spark, table).count() == 1
    assert tables.read_versions(spark, table, CHARGES_SCHEMA, CHARGE_VERSION).count() == 2


def test_create_keeps_existing_rows(spark, workdir):
    table = workdir + "/charges"
    tables.create_keyed_table(spark, table, CHARGES_SCHEMA, CHARGE_VERSION)
    tables.load_batch(C.parse_charge_messages(_sample(spark)), table, "_id", CHARGE_COLUMNS, "load", 0)
    tables.create_keyed_table(spark, table, CHARGES_SCHEMA, CHARGE_VERSION)
    assert jobs.read_charges_table(spark, table).count() == 2


def test_empty_table_reads_empty(spark, workdir):
    table = workdir + "/empty"
    tables.create_keyed_table(spark, table, CHARGES_SCHEMA, CHARGE_VERSION)
    df = jobs.read_charges_table(spark, table)
    assert df.count() == 0 and df.columns == CHARGE_COLUMNS


def test_merge_keeps_newer_versions_and_is_idempotent(spark):
    msgs = _sample(spark)
    older = C.current_charges(C.parse_charge_messages(msgs.where("offset = 0 and topic = 'east'")), keep_version=True)
    newer = C.accepted(C.parse_charge_messages(msgs.where("not (offset = 0 and topic = 'east')")))
    merged = merge_keyed(older, newer, "_id")
    want = _rows(C.current_charges(C.parse_charge_messages(msgs)))
    assert _rows(merged) == want
    assert _rows(merge_keyed(merged, newer, "_id")) == want
    # An update older than the stored row does not replace it.
    assert _rows(merge_keyed(merged, older, "_id")) == want


def test_incremental_upsert_equals_full_load_for_any_cutoff(spark, sf0001, workdir):
    full = _rows(jobs.charges(spark, sf0001))
    for i, cutoff in enumerate(["2024-01-01 00:00:00", "2025-06-15 12:00:00", "2027-01-01 00:00:00"]):
        got = jobs.charge_incremental_upsert(spark, sf0001, cutoff, workdir + "/merge{}".format(i))
        assert _rows(got) == full


def test_compaction_keeps_current_rows(spark, workdir):
    table, out = workdir + "/charges", workdir + "/compacted"
    tables.create_keyed_table(spark, table, CHARGES_SCHEMA, CHARGE_VERSION)
    msgs = _sample(spark)
    tables.load_batch(C.parse_charge_messages(msgs.where("minute(published_at) < 3")), table, "_id", CHARGE_COLUMNS, "r", 0)
    tables.load_batch(C.parse_charge_messages(msgs.where("minute(published_at) >= 3")), table, "_id", CHARGE_COLUMNS, "r", 1)
    tables.compact(spark, table, out, CHARGES_SCHEMA, CHARGE_VERSION)
    assert _rows(jobs.read_charges_table(spark, out)) == _rows(jobs.read_charges_table(spark, table))
    assert _rows(jobs.read_charges_table(spark, out)) == _rows(C.current_charges(C.parse_charge_messages(msgs)))


def test_view_sees_later_writes(spark, workdir):
    table = workdir + "/charges"
    tables.create_keyed_table(spark, table, CHARGES_SCHEMA, CHARGE_VERSION)
    msgs = _sample(spark)
    tables.load_batch(C.parse_charge_messages(msgs.where("topic = 'east'")), table, "_id", CHARGE_COLUMNS, "r", 0)
    tables.create_view(spark, "charges_view_test", table, CHARGE_COLUMNS)
    assert spark.table("charges_view_test").count() == 2
    before = {r._id: r.total_discharges for r in spark.table("charges_view_test").collect()}
    tables.load_batch(C.parse_charge_messages(msgs.where("topic = 'west'")), table, "_id", CHARGE_COLUMNS, "r", 1)
    after = {r._id: r.total_discharges for r in spark.table("charges_view_test").collect()}
    assert before["20002_39"] == 91.0 and after["20002_39"] == 7.0
    tables.create_view(spark, "charges_view_test", table, CHARGE_COLUMNS)
    assert spark.table("charges_view_test").columns == CHARGE_COLUMNS
    assert spark.sql("SHOW VIEWS").where(F.col("viewName") == "charges_view_test").count() == 1


def test_payment_load_rerun_and_payer_copy(spark, sf0001, workdir):
    table, copy = workdir + "/payments", workdir + "/by_payer"
    jobs.ingest_payments(spark, sf0001, table, payer_copy=copy)
    first = normalized([tuple(r) for r in jobs.read_payments_table(spark, table).collect()])
    jobs.ingest_payments(spark, sf0001, table, payer_copy=copy)
    assert normalized([tuple(r) for r in jobs.read_payments_table(spark, table).collect()]) == first
    assert normalized([tuple(r) for r in jobs.payments(spark, sf0001).collect()]) == first
    payer = "Helixor Biologics, Inc."
    via_copy = jobs.find_payer(spark, sf0001, payer, clustered=copy)
    direct = jobs.find_payer(spark, sf0001, payer)
    assert normalized([tuple(r) for r in via_copy.collect()]) == normalized([tuple(r) for r in direct.collect()])


def test_compaction_jobs_keep_rows(spark, sf0001, workdir):
    charges_table = jobs.ingest_charges_stream(spark, sf0001, workdir + "/charges")
    compacted = jobs.compact_charges_table(spark, charges_table, workdir + "/charges-compact")
    assert _rows(jobs.read_charges_table(spark, compacted)) == _rows(jobs.read_charges_table(spark, charges_table))
    payments_table = jobs.ingest_payments(spark, sf0001, workdir + "/payments")
    compact_payments = jobs.compact_payments_table(spark, payments_table)
    want = normalized([tuple(r) for r in jobs.read_payments_table(spark, payments_table).collect()])
    assert normalized([tuple(r) for r in jobs.read_payments_table(spark, compact_payments).collect()]) == want
    fast = jobs.read_payments_table(spark, compact_payments, compacted=True)
    assert normalized([tuple(r) for r in fast.collect()]) == want
    plan = fast._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Window" not in plan
