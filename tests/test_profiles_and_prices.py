"""Physician profiles, hospital prices, parser differences and load delays, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from carepay import jobs
from carepay.plans import charges as C
from carepay.plans import payments as P
from carepay.plans.feed_quality import load_delays
from tests.rows import BASE_TIME, charge_line, messages, payment_line


def test_profile_takes_name_and_specialty_of_the_last_message(spark):
    lines = [
        payment_line(f45="1", f6="Ann", f8='"Lee, MD"', f30="10"),
        payment_line(f45="2", f6="Ann", f7="B.", f8="Lee", f19="", f30="5", f27="Other"),
        payment_line(f45="1", f6="", f8="", f30="12.5"),
        payment_line(f45="3", f5="7", f6="Bo", f27=""),
    ]
    parsed = P.parse_payment_messages(messages(spark, lines, minutes=[0, 5, 3, 1]))
    got = {r.physician_id: tuple(r)[1:] for r in P.physician_profiles(parsed).collect()}
    assert got["48213"] == ("Ann B. Lee", None, 2, 2, 17.5)
    assert got["7"] == ("Bo", "Allopathic & Osteopathic Physicians|Internal Medicine", 1, 0, 45.48)
    assert [r.physician_id for r in P.physician_profiles(parsed, "7").collect()] == ["7"]


def test_price_index_compares_the_same_mix(spark):
    rows = [("A", "1", 100.0, 10.0), ("B", "1", 300.0, 10.0), ("A", "2", 50.0, 2.0), ("C", "3", 9.0, 4.0), ("D", "1", 0.0, 5.0), ("B", "1", 7.0, 0.0)]
    df = spark.createDataFrame(rows, "provider_id string, drg_code string, avg_covered_charges double, total_discharges double")
    got = {r.provider_id: tuple(r)[1:] for r in C.hospital_price_index(df).collect()}
    assert got == {"A": (12.0, 1100.0, 2100.0, pytest.approx(1100 / 2100)), "B": (10.0, 3000.0, 2000.0, 1.5), "C": (4.0, 36.0, 36.0, 1.0)}


def test_sums_of_charges_and_expected_charges_agree(spark, sf0001):
    rows = jobs.hospital_price_index(spark, sf0001).collect()
    assert rows and sum(r.charges for r in rows) == pytest.approx(sum(r.expected_charges for r in rows))


def test_parser_differences_name_their_columns(spark):
    lines = [
        charge_line(),
        charge_line(f1="2", f3='"1 A ST, NORTH"'),
        charge_line(f1="3", f9='"$1,000.50"'),
        charge_line(f1="4") + ",extra",
        charge_line(f1="5", f4=""),
        charge_line(f1=""),
    ]
    sent = messages(spark, lines)
    clean, legacy = (C.current_charges(p(sent)) for p in (C.parse_charge_messages, C.parse_charge_messages_legacy))
    got = {r._id: (r.status, r.differing_columns) for r in C.charge_table_differences(clean, legacy).collect()}
    assert got == {
        "2_39": ("different", ["provider_address"]),
        "3_39": ("different", ["avg_covered_charges"]),
        "4_39": ("legacy_only", None),
        "_39": ("legacy_only", None),
    }


def test_delays_count_a_message_once_in_each_run(spark):
    sent = messages(spark, ["x"] * 30, topic="t")
    at = lambda minute: BASE_TIME + dt.timedelta(minutes=minute)
    loads = [
        (1, "t", 0, 0, 9, at(10)), (1, "t", 0, 5, 11, at(10)), (1, "t", 0, 2, 3, at(10)),  # overlapping
        (1, "t", 0, 0, 11, at(20)),  # the same batch again
        (2, "t", 0, 12, 14, at(12)), (3, "t", 0, 500, 900, at(50)), (3, "u", 0, 0, 9, at(50)),
    ]
    frame = spark.createDataFrame(loads, "batch_id long, topic string, partition int, first_offset long, last_offset long, loaded_at timestamp")
    for width in (4, 10_000):
        got = {(r.batch_id, r.loaded_at): tuple(r)[2:] for r in load_delays(sent, frame, width).collect()}
        assert got == {
            (1, at(10)): (12, 60 * 4.5, 600.0),
            (1, at(20)): (12, 60 * 14.5, 1200.0),
            (2, at(12)): (3, -60.0, 0.0),
            (3, at(50)): (0, None, None),
        }


def test_delays_of_the_whole_log(spark, sf0001):
    found = jobs.payment_stream_lag(spark, sf0001)
    log = spark.read.parquet(sf0001 + "/payment_loads.parquet")
    assert found.count() == log.select("batch_id", "loaded_at").distinct().count()
    assert found.where("messages > 0 and median_delay_seconds is null").count() == 0
