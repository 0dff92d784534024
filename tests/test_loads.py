"""Loading in slices, folder tables, stored tables behind queries, and sums of any magnitude."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from carepay import jobs, tables
from carepay.functions import exact_sum, java_trim
from carepay.plans import charges as C
from carepay.plans import payments as P
from carepay.schemas import CHARGE_COLUMNS, CHARGES_SCHEMA
from tests.rows import charge_line, messages, payment_line


def rows_of(df) -> list[str]:
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize(
    "values, expected",
    [([1e33, 5.0], 1e33), ([4e-7, 4e-7], 8e-7), ([0.1] * 10, 1.0), ([1e16, 0.25, None], 1e16), ([None], None), ([], None)],
)
def test_sums_hold_values_of_any_size(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for n in (1, 3):
        got = df.repartition(n).agg(exact_sum("v")).first()[0]
        assert got == expected if expected is None else got == pytest.approx(expected, rel=1e-15)


def test_report_totals_hold_large_values(spark):
    rows = [("FL", "1", "A", "X", 1e33, 1.0, 1.0, 1.0), ("FL", "1", "A", "Y", 5.25, 1.0, 1.0, 1.0)]
    names = "provider_state string, provider_id string, provider_name string, drg_definition string, avg_covered_charges double, avg_total_payments double, avg_medicare_payments double, total_discharges double"
    from carepay.plans.report import provider_report

    got = {r.drg_definition: (r.provider_total, r.drg_total) for r in provider_report(spark.createDataFrame(rows, names)).collect()}
    assert got == {"X": (1e33, 1e33), "Y": (1e33, 5.25)}


def slices(spark, source: str, name: str, out: str) -> list[str]:
    """The table ``name`` in two folders, as halves that both hold some of its keys."""
    whole = spark.read.parquet(f"{source}/{name}.parquet")
    column = "offset" if "offset" in whole.columns else "file_name"
    part = F.pmod(F.xxhash64(column), F.lit(2))
    for k in (0, 1):
        whole.where(part == k).write.parquet(f"{out}/{k}/{name}.parquet")
    return [f"{out}/{k}" for k in (0, 1)]


@pytest.mark.parametrize(
    "name, load, direct",
    [
        ("payment_feed", jobs.payment_ingest, jobs.payments),
        ("charge_feed", lambda s, d, t: jobs.read_charges_table(s, jobs.ingest_charges(s, d, t)), jobs.charges),
        ("charge_files", jobs.charge_batch_etl, jobs.charge_batch_etl),
    ],
)
def test_slices_loaded_in_turn_equal_one_load(spark, sf0001, workdir, name, load, direct):
    halves, table = slices(spark, sf0001, name, workdir), workdir + "/table"
    for half in (*halves, halves[0]):  # repeating a slice changes nothing
        loaded = load(spark, half, table)
    assert rows_of(loaded) == rows_of(direct(spark, sf0001))


def test_what_was_rejected_stays_after_a_clean_reload(spark, workdir):
    source, table = workdir + "/in", workdir + "/table"
    for lines in (["junk", charge_line()], [charge_line()], [charge_line()]):
        frame = messages(spark, lines).withColumn("topic", F.lit(jobs.CHARGE_TOPICS[0]))
        frame.write.mode("overwrite").parquet(source + "/charge_feed.parquet")
        jobs.ingest_charges(spark, source, table)
        assert [r.value for r in tables.read_rejects(spark, table).collect()] == ["junk"]
        assert jobs.read_charges_table(spark, table).count() == 1


@pytest.mark.parametrize(
    "name, topic, lines, load",
    [
        ("charge_feed", jobs.CHARGE_TOPICS[0], [charge_line(f1="1"), charge_line(f1="2")], lambda s, d, t: jobs.read_charges_table(s, jobs.ingest_charges(s, d, t))),
        ("payment_feed", jobs.PAYMENT_TOPICS[0], [payment_line(f45="1"), payment_line(f45="2")], jobs.payment_ingest),
    ],
)
def test_a_folder_with_other_files_adds_to_the_table(spark, workdir, name, topic, lines, load):
    source, table = workdir + "/in", workdir + "/table"
    for n, line in enumerate(lines, 1):
        frame = messages(spark, ["junk", line]).withColumns({"topic": F.lit(topic), "partition": F.lit(n)})
        frame.write.mode("overwrite").parquet(f"{source}/{name}.parquet")
        for _ in range(2):  # loading the same files again changes nothing
            assert load(spark, source, table).count() == n
            assert tables.read_rejects(spark, table).count() == n
    runs = spark.read.parquet(table + "/rows").where("run <> 'init'").select("run").distinct().count()
    assert runs == 2


@pytest.mark.parametrize(
    "job",
    [
        jobs.charge_stream_ingest, jobs.charge_stream_ingest_exact, jobs.payment_stream_ingest, jobs.charges_view,
        jobs.feed_message_counts, jobs.live_provider_report, jobs.live_nature_totals,
    ],
)
def test_streams_read_a_table_stored_as_a_folder(spark, sf0001, workdir, job):
    for name in ("charge_feed", "payment_feed"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{workdir}/{name}.parquet")
        assert os.path.isdir(f"{workdir}/{name}.parquet")
    got = rows_of(job(spark, workdir))
    assert got and got == rows_of(job(spark, sf0001))


def test_preview_reads_a_folder_and_batches_without_records(spark, sf0001, workdir):
    spark.read.parquet(f"{sf0001}/charge_feed.parquet").repartition(2).write.parquet(workdir + "/full/charge_feed.parquet")
    assert jobs.stream_preview(spark, workdir + "/full").count() == 3
    messages(spark, ["junk"]).withColumn("topic", F.lit("x")).write.parquet(workdir + "/junk/charge_feed.parquet")
    assert jobs.stream_preview(spark, workdir + "/junk").count() == 0


def test_a_view_over_a_table_without_rows(spark, workdir):
    tables.create_keyed_table(spark, workdir + "/table", CHARGES_SCHEMA, jobs.CHARGE_VERSION)
    tables.create_view(spark, "charges_without_rows", workdir + "/table", CHARGE_COLUMNS)
    assert spark.table("charges_without_rows").count() == 0


def test_only_the_very_end_is_trimmed(spark):
    df = spark.createDataFrame([("ABC \x85",), (" \tA\n",)], "t string")
    assert [r[0] for r in df.select(java_trim("t")).collect()] == ["ABC \x85", "A"]
    legacy = C.parse_charge_messages_legacy(messages(spark, [charge_line(f0="39-\n"), charge_line(f0="39-")]))
    assert [r.reason for r in legacy.orderBy("offset").collect()] == [None, "drg"]


def test_queries_read_a_stored_table_with_later_loads(spark, sf0001, workdir):
    halves = slices(spark, sf0001, "payment_feed", workdir)
    table = jobs.compact_payments_table(spark, jobs.ingest_payments(spark, halves[0]), workdir + "/compacted")
    jobs.ingest_payments(spark, halves[1], table)
    for job in (jobs.top_nature_total, jobs.prefix_physician, jobs.payer_exact, jobs.specialty_summary):
        assert rows_of(job(spark, None, table=table)) == rows_of(job(spark, sf0001))


def test_filters_reach_the_scan_of_a_stored_table(spark, sf0001, workdir):
    table = jobs.compact_payments_table(spark, jobs.ingest_payments(spark, sf0001), workdir + "/compacted")
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "StartsWith(_id,48213)" in plan(jobs.prefix_physician(spark, None, table=table))
    assert f"EqualTo(payer,{jobs.DEFAULT_PAYER})" in plan(jobs.payer_exact(spark, None, table=table))


def test_ingest_takes_any_stream_of_messages(spark, sf0001, workdir):
    stream = jobs.read_feed_stream(spark, f"{sf0001}/payment_feed.parque[t]")
    table = jobs.ingest_payments_stream(spark, None, workdir + "/table", messages=stream, payer_copy=workdir + "/copy")
    assert rows_of(jobs.read_payments_table(spark, table)) == rows_of(jobs.payments(spark, sf0001))
    assert rows_of(jobs.find_payer(spark, None, clustered=workdir + "/copy")) == rows_of(jobs.find_payer(spark, sf0001))


def test_unreadable_measures_are_no_price_changes(spark):
    lines = [charge_line(f9="$10"), charge_line(f9="N/A"), charge_line(f9="N/A", f10="$7"), charge_line(f9="$12", f10="$7"), charge_line(f9="$13", f10="$7")]
    found = C.charge_release_changes(C.parse_charge_messages(messages(spark, lines))).orderBy("published_at").collect()
    assert [(r.avg_covered_charges_change, round(r.avg_total_payments_change, 2)) for r in found] == [(None, -5770.24), (1.0, 0.0)]


def test_a_missing_name_is_no_spelling(spark):
    rows = [("1", "A", None), ("1", None, None), ("2", "B", None), ("2", "b", None), (None, "C", None), ("3", "C", None)]
    found = P.payer_name_variants(spark.createDataFrame(rows, "payer_id string, payer string, reason string")).collect()
    assert sorted(r.payer for r in found) == ["B", "b"]
