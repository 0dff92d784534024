"""Live reports after every micro-batch, against a full computation from the table."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from carepay import jobs, tables
from carepay.plans import charges as C
from carepay.plans import payments as P
from carepay.plans import report as R
from carepay.schemas import CHARGE_COLUMNS, CHARGES_SCHEMA
from carepay.streaming import change_recorder, start_keyed_ingest
from carepay.sources import read_feed_stream
from tests.rows import charge_line, payment_line
from tests.test_streaming import write_slice


def rows_of(df) -> list[str]:
    return sorted(map(str, df.collect()))


def test_the_report_equals_a_full_one_after_each_of_ten_batches(spark, workdir):
    rng, feed, table, at = random.Random(5), workdir + "/feed", workdir + "/table", 0
    for n in range(10):
        rows = []
        for _ in range(12):  # keys come again with other values, names and states, or late
            line = charge_line(f1=str(rng.randint(1, 6)), f2=rng.choice("AB"), f5=rng.choice(["AL", "FL"]), f9=f"${rng.randint(1, 999)}.07")
            rows.append(("east", 0, at, rng.randint(0, 300), line))
            at += 1
        write_slice(feed, f"part-{n}.parquet", rows)
    tables.create_keyed_table(spark, table, CHARGES_SCHEMA, jobs.CHARGE_VERSION)
    record, compared = change_recorder(spark, table, jobs.REPORT_CELLS), []

    def compare(batch, batch_id):
        record(batch, batch_id)
        if batch_id == 4 and batch_id not in compared:  # a batch that runs again counts once
            record(batch, batch_id)
        full = R.provider_report(jobs.read_charges_table(spark, table))
        assert rows_of(jobs.read_provider_report(spark, table)) == rows_of(full)
        compared.append(batch_id)

    for checkpoint in ("first", "replay"):
        stream = read_feed_stream(spark, feed, max_files_per_trigger=1 if checkpoint == "first" else None)
        start_keyed_ingest(stream, C.parse_charge_messages, table, f"{workdir}/{checkpoint}", CHARGE_COLUMNS, after_batch=compare).awaitTermination()
    assert compared == [*range(10), 0]
    # Nothing but the groups that a batch changed is stored for it.
    changes = spark.read.parquet(f"{table}/changes/provider_report")
    assert changes.where(F.col("run") != "init").groupBy("run", "batch").count().agg(F.max("count")).first()[0] <= 24


def test_the_map_moves_corrected_payments(spark, workdir):
    feed = workdir + "/in/payment_feed.parquet"
    pay = lambda record, state, amount, physician="1", payer="X": payment_line(f45=record, f13=state, f30=amount, f5=physician, f27=payer)
    topic = jobs.PAYMENT_TOPICS[0]
    write_slice(feed, "a.parquet", [(topic, 0, 0, 0, pay("1", "AL", "5.10")), (topic, 0, 1, 1, pay("2", "AL", "1")), (topic, 0, 2, 2, pay("3", '""', "2", "2"))])
    write_slice(feed, "b.parquet", [(topic, 0, 3, 3, pay("1", "FL", "7.25")), (topic, 0, 4, 4, pay("4", "AL", "1", "2")), (topic, 0, 5, 5, pay("3", "", "2", "2", "Y"))])
    found = jobs.payment_map_report(spark, workdir + "/in", workdir + "/table", max_files=1)
    assert sorted(map(tuple, found.collect()), key=str) == [("AL", "X", 2, 2, 2.0), ("FL", "X", 1, 1, 7.25), (None, "Y", 1, 1, 2.0)]


def test_the_map_adds_up_to_the_payments_table(spark, sf0001):
    parsed = P.parse_payment_messages(jobs.payment_messages(spark, sf0001)).where("reason is null")
    latest = jobs.latest_per_key(parsed, "_id").groupBy("recipient_state", "payer")
    plain = latest.agg(F.count("*"), F.countDistinct("physician_id"), F.round(F.sum("amount"), 2))
    found = jobs.payment_map_report(spark, sf0001).withColumn("total", F.round("total", 2))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, map(tuple, plain.collect())))
