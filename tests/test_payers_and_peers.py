"""Organisations of payers, hospitals' peers and estimated charges, against plain versions and their own laws."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from statistics import median

import pytest

from carepay import jobs
from carepay.plans import payers
from carepay.plans import payments as P
from carepay.plans.estimates import charge_estimates, with_estimated_charges
from carepay.plans.peers import hospital_peers
from tests.rows import messages, payment_line

CHARGES = "_id string, provider_id string, drg_code string, total_discharges double, avg_covered_charges double, avg_total_payments double, avg_medicare_payments double"


def test_ids_are_joined_by_names_also_over_several_steps(spark):
    paid = [
        ("7", "Acme", "1"), ("5", "ACME ", "2"), ("5", "Bolt Co", "4"), ("9", "bolt co", "8"),  # one by two names
        ("", "BoltCo", "16"), ("", "Nobody", "32"), ("", "", "64"),  # only the first has an organisation
        ("3", "", "128"), ("4", '" "', "256"), ("3", "Straße", "512"), ("2", "STRASSE", "1024"),
    ]
    lines = [payment_line(f45=str(i), f26=a, f27=n, f30=x) for i, (a, n, x) in enumerate(paid)]
    lines += [payment_line(f45="0", f26="7", f27="Acme", f30="1")]  # sent again
    got = payers.payer_organisations(P.parse_payment_messages(messages(spark, lines))).collect()
    assert {r.organisation_id: tuple(r)[1:] for r in got} == {
        "5": (["5", "7", "9"], ["ACME ", "Acme", "BoltCo", "Bolt Co", "bolt co"], 5, 31.0),
        "4": (["4"], [" "], 1, 256.0),
        "2": (["2", "3"], ["STRASSE", "Straße"], 3, 1664.0),
    }


def test_every_id_is_in_one_organisation(spark, sf0001):
    rows = jobs.payer_organisations(spark, sf0001).collect()
    ids = [i for r in rows for i in r.payer_ids]
    parsed = P.parse_payment_messages(jobs.payment_messages(spark, sf0001))
    expected = parsed.where("reason is null and payer_id <> ''").select("payer_id").distinct().count()
    assert len(ids) == len(set(ids)) >= expected * 0.99 and all(r.organisation_id == min(r.payer_ids) for r in rows)


def _charges(seed: int = 1, hospitals: int = 40) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for h in range(hospitals):
        markup = rng.uniform(2, 6)
        for d in rng.sample(range(12), rng.randint(1, 8)):
            pay = 1000.0 * (d + 1) * rng.uniform(0.9, 1.1)
            rows.append((f"{h}_{d}", f"h{h:02}", str(d), float(rng.randint(0, 30)), pay * markup * rng.uniform(0.95, 1.05), pay, pay * 0.8))
    return rows


def test_peers_equal_a_comparison_of_all_pairs(spark):
    rows = _charges() + [("x_1", "x", "1", 3.0, 1.0, 1.0, 1.0), ("y_1", "y", "1", 700.0, 1.0, 1.0, 1.0), ("z_99", "z", "99", 5.0, 1.0, 1.0, 1.0)]
    mixes = defaultdict(dict)
    for _, h, d, n, *_ in rows:
        if n > 0:
            mixes[h][d] = n
    length = lambda m: math.sqrt(sum(n * n for n in m.values()))
    expected = {}
    for h, m in mixes.items():
        all_others = [(-round(sum(n * o.get(d, 0) for d, n in m.items()) / length(m) / length(o), 12), p) for p, o in mixes.items() if p != h]
        expected |= {(h, i): (p, pytest.approx(-s)) for i, (s, p) in enumerate(sorted(x for x in all_others if x[0] < 0)[:3], 1)}
    table = spark.createDataFrame(rows, CHARGES)
    for block in (1000, 7):  # all hospitals at once, and in blocks
        assert {(r.provider_id, r["rank"]): (r.peer_id, r.similarity) for r in hospital_peers(table, 3, block).collect()} == expected
    assert hospital_peers(table.where("false")).collect() == []


def test_estimates_are_near_and_ignore_the_own_charge(spark):
    rows = _charges()
    unread = [(*r[:4], 0.0, *r[5:]) if i % 9 == 0 else r for i, r in enumerate(rows)]
    unread[1] = (*unread[1][:5], 0.0, 0.0)  # nothing to compare with but the diagnosis
    estimate = lambda given: {r._id: r for r in charge_estimates(spark.createDataFrame(given, CHARGES)).collect()}
    found = estimate(unread)
    assert median(abs(found[r[0]].estimate / r[4] - 1) for r in rows) < 0.2 and all(r.estimate > 0 for r in found.values())
    for i in (1, 2, 50):
        other = list(unread)
        other[i] = (*other[i][:4], 123456.0, *other[i][5:])
        assert estimate(other)[rows[i][0]].estimate == found[rows[i][0]].estimate
    one = charge_estimates(spark.createDataFrame(rows[:1], CHARGES)).collect()
    assert one[0].estimate is None and charge_estimates(spark.createDataFrame([], CHARGES)).collect() == []


def test_estimates_beat_the_usual_charge_of_a_diagnosis(spark, sf001):
    rows = jobs.charge_estimates(spark, sf001).collect()
    by_drg = defaultdict(list)
    readable = [r for r in rows if r.avg_covered_charges > 0]
    for r in readable:
        by_drg[r._id.rsplit("_", 1)[1]].append(r)
    everyone = median(r.avg_covered_charges for r in readable)
    plain = []
    for group in by_drg.values():
        for r in group:
            others = [o.avg_covered_charges for o in group if o is not r]
            plain.append(abs((median(others) if others else everyone) / r.avg_covered_charges - 1))
    assert median(abs(r.estimate / r.avg_covered_charges - 1) for r in readable) <= 0.8 * median(plain)
    assert all(r.estimate > 0 for r in rows)


def test_unreadable_charges_are_filled_in(spark):
    table = spark.createDataFrame([("a", 0.0, 5.0), ("b", 2.0, 3.0), ("c", 0.0, None)], "_id string, avg_covered_charges double, estimate double")
    assert [tuple(r) for r in with_estimated_charges(table).orderBy("_id").collect()] == [("a", 5.0, True), ("b", 2.0, False), ("c", 0.0, False)]
