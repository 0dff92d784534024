"""Day by day, the changes of the hospital report against two reports compared."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carepay import jobs
from carepay.plans import report as R
from carepay.plans.charges import current_charges, parse_charge_messages
from carepay.plans.report_changes import DAILY_KEY, parse_daily_charges, report_changes
from carepay.operators import latest_per_key
from tests.rows import charge_line, messages

DAY = 24 * 60


def test_changes_are_the_difference_between_two_reports(spark):
    sent = [
        (0, charge_line(f8="10")), (5, charge_line(f8="11")), (2 * DAY, charge_line(f8="11")),  # the same again changes nothing
        (DAY, charge_line(f1="2", f8="5")), (3 * DAY, charge_line(f1="2", f2="NEW NAME", f8="5")),  # moves to another cell
        (4 * DAY, charge_line(f1="2", f8="6")), (2 * DAY + 1, charge_line(f8="12")), (3 * DAY, charge_line(f1="3", f5="")),
    ]
    feed = messages(spark, [line for _, line in sent], minutes=[m for m, _ in sent])
    found = report_changes(latest_per_key(parse_daily_charges(feed), DAILY_KEY)).collect()
    names = [name for name, _ in R.REPORT_SUMS]
    cell = lambda r: tuple(r[c] for c in R.REPORT_DIMENSIONS)
    expected, before = {}, {}
    for day in sorted({r[0].date() for r in feed.select("published_at").collect()}):
        known = feed.where(F.col("published_at") < F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time())))
        now = {cell(r): tuple(r[n] for n in names) for r in R.report_cells(current_charges(parse_charge_messages(known))).collect()}
        for c in now.keys() | before.keys():
            if now.get(c) != before.get(c):
                change = "added" if c not in before else "changed" if c in now else "removed"
                expected[day, c] = (change, *now.get(c, (None,) * 4))
        before = now
    assert {(r.day, cell(r)): (r.change, *(r[n] for n in names)) for r in found} == expected
    assert {r.change for r in found} == {"added", "changed", "removed"}


def test_last_changes_are_the_report_also_after_a_restart(spark, sf0001, workdir):
    first = jobs.provider_report_changes(spark, sf0001, workdir + "/daily")
    again = jobs.provider_report_changes(spark, sf0001, workdir + "/daily")
    names = [name for name, _ in R.REPORT_SUMS]
    rows = sorted(first.collect(), key=lambda r: r.day)
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))
    last = {tuple(r[c] for c in R.REPORT_DIMENSIONS): r for r in rows}
    report = {tuple(r[c] for c in R.REPORT_DIMENSIONS): [r[n] for n in names] for r in R.report_cells(jobs.charges(spark, sf0001)).collect()}
    assert {c: [r[n] for n in names] for c, r in last.items() if r.change != "removed"} == {c: pytest.approx(v) for c, v in report.items()}
