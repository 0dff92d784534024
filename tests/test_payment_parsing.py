"""Parsing payment messages and the queries that read parsed messages."""

from __future__ import annotations

import pytest

from carepay.plans import payments as P
from tests.rows import feed, messages, payment_line


def parse_one(spark, line):
    return P.parse_payment_messages(messages(spark, [line])).collect()[0]


def test_well_formed_line(spark):
    r = parse_one(spark, payment_line())
    assert r.reason is None
    assert r._id == "48213_04/24/2025_500000295"
    assert (r.physician_id, r.date_payment, r.payer, r.amount) == ("48213", "04/24/2025", "Helixor Biologics, Inc.", 45.48)
    assert r.physician_specialty == "Allopathic & Osteopathic Physicians|Internal Medicine"
    assert r.nature_of_payment == "Food and Beverage"


@pytest.mark.parametrize(
    "change,column,value",
    [
        ({"f19": ""}, "physician_specialty", None),
        ({"f19": '""'}, "physician_specialty", ""),
        ({"f30": '"1,234.00"'}, "amount", 1234.0),
        ({"f30": "N/A"}, "amount", 0.0),
        ({"f30": ""}, "amount", 0.0),
        ({"f30": "2000"}, "amount", 2000.0),
        ({"f30": "10000"}, "amount", 10000.0),
        ({"f27": "HELIXOR BIOLOGICS, INC."}, "payer", None),
        ({"f27": '"HELIXOR BIOLOGICS, INC."'}, "payer", "HELIXOR BIOLOGICS, INC."),
        ({"f31": "2024-02-03"}, "_id", "48213_2024-02-03_500000295"),
        ({"f31": ""}, "_id", "48213__500000295"),
        ({"f34": '"Gift ‘curly’ — dash"'}, "nature_of_payment", "Gift ‘curly’ — dash"),
    ],
)
def test_field_values(spark, change, column, value):
    line = payment_line(**change)
    r = parse_one(spark, line)
    if column == "payer" and value is None:
        # An unquoted name with a comma spills into the next field.
        assert r.reason == "field_count"
    else:
        assert r.reason is None
        assert r[column] == value


@pytest.mark.parametrize(
    "line,reason",
    [
        (payment_line(f27='"Unclosed Pharma'), "quotes"),
        (",".join(payment_line().split(",")[:30]), "field_count"),
        (payment_line() + ",EXTRA", "field_count"),
        ("", "field_count"),
        (payment_line(f0="Change_Type"), "header"),
        (payment_line(f5=""), "physician_id"),
        (payment_line(f5='""'), "physician_id"),
        (payment_line(f45=""), "record_id"),
        (payment_line(f0="Change_Type", f5=""), "header"),
    ],
)
def test_reject_reasons(spark, line, reason):
    assert parse_one(spark, line).reason == reason


def test_correction_replaces_and_resend_changes_nothing(spark):
    first = payment_line(f30="10.00")
    corrected = payment_line(f0="CHANGED", f30="12.50")
    rows = [
        ("p", 0, 0, 0, first),
        ("p", 1, 0, 5, corrected),
        ("p", 0, 1, 7, first.replace("NEW", "NEW", 1)),
        ("p", 2, 3, 2, first),
    ]
    parsed = P.parse_payment_messages(feed(spark, rows))
    out = P.current_payments(parsed).collect()
    # The exact re-send published last (minute 7) is the current version.
    assert [(r._id, r.amount) for r in out] == [("48213_04/24/2025_500000295", 10.0)]
    corr = P.payment_corrections(parsed).collect()
    assert [(c.first_amount, c.final_amount, c.messages) for c in corr] == [(10.0, 10.0, 4)]


def test_corrections_only_for_changed_amounts(spark):
    a = payment_line(f45="1", f30="5")
    b = payment_line(f45="2", f30="5")
    b2 = payment_line(f45="2", f30="6")
    parsed = P.parse_payment_messages(feed(spark, [("p", 0, 0, 0, a), ("p", 0, 1, 1, a), ("p", 0, 2, 2, b), ("p", 0, 3, 3, b2)]))
    corr = P.payment_corrections(parsed).collect()
    assert [(c._id, c.first_amount, c.final_amount, c.messages) for c in corr] == [
        ("48213_04/24/2025_2", 5.0, 6.0, 2)
    ]


def test_monthly_totals_only_for_valid_dates(spark):
    dates = ["01/15/2024", "01/31/2024", "02/30/2024", "2024-01-15", "1/15/2024", "", "12/01/2023"]
    lines = [payment_line(f31=d, f45=str(i), f30="1.5") for i, d in enumerate(dates)]
    pay = P.current_payments(P.parse_payment_messages(messages(spark, lines)))
    got = {r.month: (r.cnt, r.total) for r in P.monthly_payment_totals(pay).collect()}
    assert got == {"2024-01": (2, 3.0), None: (4, 6.0), "2023-12": (1, 1.5)}


def test_rounding_is_half_even_before_summing(spark):
    lines = [payment_line(f45=str(i), f30=a) for i, a in enumerate(["0.5", "1.5", "2.5"])]
    pay = P.current_payments(P.parse_payment_messages(messages(spark, lines)))
    assert P.top_nature_rounded(pay).collect()[0].total == 4.0
    assert P.top_nature_total(pay).collect()[0].total == 4.5
