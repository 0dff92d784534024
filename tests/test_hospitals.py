"""Payments to hospitals beside their charges, with results worked out by hand."""

from __future__ import annotations

from carepay import jobs
from carepay.plans import charges as C
from carepay.plans import payments as P
from carepay.plans.hospitals import hospital_industry_payments, hospital_payments
from tests.rows import charge_line, messages, payment_line


def test_payments_and_charges_of_hospitals(spark):
    lines = [
        payment_line(f5="", f2="10001", f45="1", f30="10"),
        payment_line(f5="", f2="10001", f45="1", f30="12.5"),  # a correction
        payment_line(f5='""', f2='"10001"', f45="2", f30="5"),
        payment_line(f5="", f2="010001", f45="3", f30="7"),  # another id
        payment_line(f5="", f2="10001", f45="4", f30="1"),
        payment_line(f5="", f2="777", f45="4", f30="2"),  # the record moved to another hospital
        payment_line(f5="", f2="", f45="5"),
        payment_line(f5="", f2="10001", f45=""),
        payment_line(f2="10001", f45="6"),  # to a physician
    ]
    paid = hospital_payments(P.parse_payment_messages(messages(spark, lines)))
    sent = [charge_line(f8="2", f11="$10.50"), charge_line(f0="40 - B", f8="3", f11="$1.00"), charge_line(f1="9", f8="4", f11="?")]
    charges = C.current_charges(C.parse_charge_messages(messages(spark, sent)))
    found = hospital_industry_payments(paid, charges)
    assert [t for _, t in found.dtypes] == ["string", "bigint", "double", "bigint", "double", "double"]
    assert {r.hospital_id: tuple(r)[1:] for r in found.collect()} == {
        "10001": (2, 17.5, 2, 5.0, 24.0),
        "010001": (1, 7.0, 0, 0.0, 0.0),
        "777": (1, 2.0, 0, 0.0, 0.0),
        "9": (0, 0.0, 1, 4.0, 0.0),
    }


def test_every_charges_row_counts_once(spark, sf0001):
    found = jobs.hospital_industry_payments(spark, sf0001)
    assert found.groupBy().sum("drgs").first()[0] == jobs.charges(spark, sf0001).count()
    assert found.where("payments > 0").count() > 0
