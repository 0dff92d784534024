"""Builders for small hand-made inputs. The charge line is a documented sample
row of the public inpatient-charges dataset; all other names, ids and amounts
are made up for the tests."""

from __future__ import annotations

import datetime as dt

from carepay.schemas import FEED_SCHEMA, FILE_LINE_SCHEMA

BASE_TIME = dt.datetime(2025, 3, 1, 12, 0, 0)

# A well-formed charge line; fields are replaced one at a time by the tests.
CHARGE_FIELDS = [
    "39 - EXTRACRANIAL PROCEDURES W/O CC/MCC",
    "10001",
    "SOUTHEAST ALABAMA MEDICAL CENTER",
    "1108 ROSS CLARK CIRCLE",
    "DOTHAN",
    "AL",
    "36301",
    "AL - Dothan",
    "91",
    "$32963.07",
    "$5777.24",
    "$4763.73",
]


HEADER_LINE = (
    "DRG Definition,Provider Id,Provider Name,Provider Street Address,Provider City,Provider State,"
    "Provider Zip Code,Hospital Referral Region Description, Total Discharges , Average Covered Charges ,"
    " Average Total Payments ,Average Medicare Payments"
)


def charge_line(**changes) -> str:
    fields = list(CHARGE_FIELDS)
    for pos, text in changes.items():
        fields[int(pos[1:])] = text
    return ",".join(fields)


def payment_fields() -> list[str]:
    f = [""] * 49
    f[0] = "NEW"
    f[1] = "Covered Recipient Physician"
    f[5] = "48213"
    f[19] = "Allopathic & Osteopathic Physicians|Internal Medicine"
    f[26] = "100000004410"
    f[27] = '"Helixor Biologics, Inc."'
    f[30] = "45.48"
    f[31] = "04/24/2025"
    f[34] = "Food and Beverage"
    f[45] = "500000295"
    return f


def payment_line(**changes) -> str:
    f = payment_fields()
    for pos, text in changes.items():
        f[int(pos[1:])] = text
    return ",".join(f)


def messages(spark, values, topic="t", start=None, minutes=None):
    """One message per value on ``topic`` partition 0, offsets 0..n-1,
    published a minute apart (or at the given minute offsets)."""
    start = start or BASE_TIME
    rows = []
    for i, v in enumerate(values):
        m = minutes[i] if minutes is not None else i
        rows.append((topic, 0, i, start + dt.timedelta(minutes=m), v))
    return spark.createDataFrame(rows, FEED_SCHEMA)


def feed(spark, rows):
    """Messages from (topic, partition, offset, minute, value) tuples."""
    return spark.createDataFrame(
        [(t, p, o, BASE_TIME + dt.timedelta(minutes=m), v) for t, p, o, m, v in rows], FEED_SCHEMA
    )


def file_lines(spark, rows):
    return spark.createDataFrame(rows, FILE_LINE_SCHEMA)
