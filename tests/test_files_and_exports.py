"""Landed files, JSON documents and the payer-clustered copy."""

from __future__ import annotations

import json
import os

import pytest

from carepay import jobs
from carepay.operators import clustered_copy, latest_per_key, to_documents, write_documents
from carepay.plans import charge_files as CF
from carepay.plans import payments as P
from carepay.schemas import PAYMENT_COLUMNS, PAYMENTS_SCHEMA
from carepay.sources import read_documents, read_variants, variant_fields, variant_schema
from tests.compare import normalized
from tests.rows import HEADER_LINE, charge_line, file_lines, messages, payment_line



def landed_rows():
    # Made-up files: a byte-order mark, carriage returns, a trailing empty
    # line, a key repeated within a file and across files.
    return [
        ("inpatient_charges_2023_00000.csv", 1, "\ufeff" + HEADER_LINE + "\r"),
        ("inpatient_charges_2023_00000.csv", 2, charge_line(f8="1") + "\r"),
        ("inpatient_charges_2023_00000.csv", 3, charge_line(f8="2") + "\r"),
        ("inpatient_charges_2023_00000.csv", 4, charge_line(f1="20002") + "\r"),
        ("inpatient_charges_2023_00000.csv", 5, ""),
        ("inpatient_charges_2024_00001.csv", 1, HEADER_LINE),
        ("inpatient_charges_2024_00001.csv", 2, charge_line(f8="3")),
        ("inpatient_charges_2024_00001.csv", 3, charge_line(f1="")),
        ("inpatient_charges_2024_00001.csv", 4, ",".join(charge_line().split(",")[:11])),
        ("inpatient_charges_2024_00001.csv", 5, charge_line(f7="")),
    ]


def test_batch_shape_and_winner(spark):
    parsed = CF.parse_charge_lines(file_lines(spark, landed_rows()))
    assert {r.reason for r in CF.line_rejects(parsed).collect()} == {"provider_id", "field_count"}
    cur = latest_per_key(parsed.where("reason is null"), "_id").collect()
    got = {r._id: r.total_discharges for r in cur}
    assert got == {
        "10001_AL - Dothan_39 - EXTRACRANIAL PROCEDURES W/O CC/MCC": 3.0,
        "20002_AL - Dothan_39 - EXTRACRANIAL PROCEDURES W/O CC/MCC": 91.0,
        "10001__39 - EXTRACRANIAL PROCEDURES W/O CC/MCC": 91.0,
    }
    row = [r for r in cur if r.provider_id == "20002"][0]
    assert row.avg_medicare_payments == 4763.73 and row.drg_definition == "39 - EXTRACRANIAL PROCEDURES W/O CC/MCC"


def test_header_check(spark):
    assert CF.header_problems(file_lines(spark, landed_rows())).count() == 0
    bad = landed_rows() + [("other.csv", 1, "DRG,Provider")]
    assert [r.file_name for r in CF.header_problems(file_lines(spark, bad)).collect()] == ["other.csv"]


def test_batch_etl_rerun_changes_nothing(spark, sf0001, workdir):
    table = workdir + "/batch"
    first = normalized([tuple(r) for r in jobs.charge_batch_etl(spark, sf0001, table).collect()])
    second = normalized([tuple(r) for r in jobs.charge_batch_etl(spark, sf0001, table).collect()])
    assert first == second and len(first) > 0


def test_published_lines(spark):
    out = CF.data_lines(file_lines(spark, landed_rows())).collect()
    assert len(out) == 7
    assert all(not r.value.endswith("\r") and r.line_no != 1 and r.value != "" for r in out)
    assert ",".join(charge_line().split(",")[:11]) in {r.value for r in out}


def test_publish_appends_to_topic_folder(spark, sf0001, workdir):
    topics = workdir + "/topics"
    first = jobs.publish_charge_files(spark, sf0001, topics, "charges.files")
    n = first.count()
    assert n > 0
    assert jobs.publish_charge_files(spark, sf0001, topics, "charges.files").count() == n
    assert spark.read.parquet(topics).count() == 2 * n
    assert os.path.isdir(os.path.join(topics, "topic=charges.files"))


def _payments(spark):
    lines = [
        payment_line(f45="1"),
        payment_line(f45="2", f19="", f30="10000"),
        payment_line(f45="3", f34='"Nature with ""quotes"" and ünïcode"'),
        payment_line(f45="4", f27="Orbel Therapeutics", f30="0.5"),
    ]
    return P.current_payments(P.parse_payment_messages(messages(spark, lines)))


def test_json_documents_round_trip(spark, workdir):
    pay = _payments(spark)
    docs = to_documents(pay, "_id", PAYMENT_COLUMNS)
    for r in docs.collect():
        parsed = json.loads(r.doc)
        assert parsed["_id"] == r._id
    write_documents(docs, workdir + "/docs")
    back = read_documents(spark, workdir + "/docs")
    assert "physician_specialty" in back.columns
    row2 = back.where("_id like '%_2'").collect()[0]
    assert row2.physician_specialty is None and row2.amount == 10000.0
    want = normalized([tuple(r) for r in pay.collect()])
    got = normalized([tuple(r) for r in back.select(*PAYMENT_COLUMNS).collect()])
    assert got == want


def test_clustered_copy_same_rows_fewer_files_read(spark, workdir):
    pay = _payments(spark)
    clustered_copy(pay.repartition(3), "payer", workdir + "/copy", tie="_id")
    copy = spark.read.schema(PAYMENTS_SCHEMA).parquet(workdir + "/copy")
    assert normalized([tuple(r) for r in copy.collect()]) == normalized([tuple(r) for r in pay.collect()])
    lookup = P.payer_exact(copy, "Orbel Therapeutics", ["_id", "payer", "amount", "nature_of_payment"])
    plan = lookup._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(payer,Orbel Therapeutics)" in plan
    assert [r._id for r in lookup.collect()] == [r._id for r in P.payer_exact(pay, "Orbel Therapeutics", ["_id"]).collect()]


def test_documents_of_changing_shape_are_read_once(spark, workdir):
    lines = [  # made up: an id of two types, a nested field that comes and goes, and text that is no document
        '{"id":1,"at":{"city":"Ulm","no":[4,5]},"sum":2.5}', '{"id":"b","at":"Ulm","sum":1e3}', '{"id":null,"more":true}', "", "{broken", '{"id":1,"id":2}',
    ]
    with open(workdir + "/docs.json", "w") as f:
        f.write("\n".join(lines))
    docs = read_variants(spark, workdir + "/docs.json")
    found = variant_fields(docs, {"id": ("$.id", "string"), "city": ("$.at.city", "string"), "second": ("$.at.no[1]", "int"), "sum": ("$.sum", "double")})
    assert [tuple(r) for r in found.collect()] == [("1", "Ulm", 5, 2.5), ("b", None, None, 1000.0), *[(None,) * 4] * 3]
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert [r.value for r in docs.where("doc is null").collect()] == lines[4:]
    schema = variant_schema(docs)
    assert "id: VARIANT" in schema and "more: BOOLEAN" in schema


def test_document_scan_fills_missing_fields(spark, workdir):
    path = workdir + "/docs"
    os.makedirs(path)
    with open(os.path.join(path, "part-0.json"), "w") as f:
        f.write('{"_id":"1_01/01/2024_9","physician_id":"1","amount":3}\n')
    out = jobs.document_scan(spark, "unused", path).collect()
    assert out[0].amount == 3.0 and out[0].payer is None


@pytest.mark.parametrize("name", ["payer_clustered_copy", "payment_json_export", "document_scan"])
def test_exports_keep_every_payment(spark, sf0001, name):
    assert getattr(jobs, name)(spark, sf0001).count() == jobs.payments(spark, sf0001).count()
