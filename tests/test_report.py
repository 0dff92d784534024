"""The hospital-by-diagnosis report: a saved report row and its sort order."""

from __future__ import annotations

from carepay.plans import charges as C
from carepay.plans import report as R
from tests.rows import charge_line, messages


def _charges(spark, lines):
    return C.current_charges(C.parse_charge_messages(messages(spark, lines)))


def test_saved_report_row(spark):
    # Made-up line carrying the values of one saved report cell.
    line = charge_line(
        f0="207 - RESPIRATORY SYSTEM DIAGNOSIS W VENTILATOR SUPPORT 96+ HOURS",
        f1="370114",
        f2='"ST JOHN MEDICAL CENTER, INC"',
        f5="OK",
        f8="46",
        f9="$77700.91",
        f10="$29544.39",
        f11="$27862.60",
    )
    cell = R.provider_report_cell(
        _charges(spark, [line]),
        "OK",
        "370114",
        "ST JOHN MEDICAL CENTER, INC",
        "RESPIRATORY SYSTEM DIAGNOSIS W VENTILATOR SUPPORT 96+ HOURS",
    ).collect()
    assert len(cell) == 1
    r = cell[0]
    assert (r.sum_avg_covered_charges, r.sum_avg_medicare_payments, r.sum_avg_total_payments, r.sum_total_discharges) == (
        77700.91,
        27862.60,
        29544.39,
        46.0,
    )


def test_drgs_follow_table_wide_totals_not_the_hospitals_own(spark):
    lines = [
        charge_line(f0="1 - X", f1="100", f5="AA", f9="$10.00"),
        charge_line(f0="2 - Y", f1="100", f5="AA", f9="$5.00"),
        charge_line(f0="2 - Y", f1="200", f5="AA", f9="$100.00"),
        charge_line(f0="3 - Z", f1="300", f5="BB", f9="$1.00"),
        charge_line(f0="3 - Z", f1="400", f5=""),
    ]
    rows = R.provider_report(_charges(spark, lines)).orderBy("report_order").collect()
    got = [(r.provider_state, r.provider_id, r.drg_definition, r.report_order) for r in rows]
    # State AA: hospital 200 (total 100) before 100 (total 15); inside 100,
    # Y (table-wide 105) before X (10) although 100's own X is larger.
    # The empty state is null and comes last.
    assert got == [
        ("AA", "200", "Y", 1),
        ("AA", "100", "Y", 2),
        ("AA", "100", "X", 3),
        ("BB", "300", "Z", 4),
        (None, "400", "Z", 5),
    ]
    totals = {(r.provider_id, r.drg_definition): (r.provider_total, r.drg_total) for r in rows}
    assert totals[("100", "X")] == (15.0, 10.0)
    assert totals[("400", "Z")] == (32963.07, 32964.07)


def test_member_totals_keep_null_members(spark):
    rows = [("100", "X", 1.5), ("200", "X", 2.25), (None, None, 4.0), (None, "X", 1.0)]
    df = spark.createDataFrame(rows, "provider_id string, drg_definition string, avg_covered_charges double")
    got = {(r.dimension, r.member): (r.total, r.row_count) for r in R.member_totals(df).collect()}
    assert got == {
        ("provider_id", "100"): (1.5, 1),
        ("provider_id", "200"): (2.25, 1),
        ("provider_id", None): (5.0, 2),
        ("drg_definition", "X"): (4.75, 3),
        ("drg_definition", None): (4.0, 1),
    }
