"""One copy of the payments for lookups by payer, by part of its name, and by physician."""

from __future__ import annotations

import re

from carepay import jobs
from carepay.operators import find_equal, read_grid, write_grid


def rows_of(df) -> list[str]:
    return sorted(map(str, df.collect()))


def folder_filters(df) -> str:
    """The filters by which Spark chooses folders before it reads any file."""
    return " ".join(re.findall(r"PartitionFilters: \[(.*?)\], PushedFilters", df._jdf.queryExecution().executedPlan().toString()))


def test_lookups_by_either_column_skip_folders(spark, sf0001, workdir):
    copy = jobs.payment_lookup_copy(spark, sf0001, workdir + "/copy")
    assert read_grid(spark, copy, jobs.PAYMENTS_SCHEMA, jobs.LOOKUP_COLUMNS).select("_part_of_payer").distinct().count() > 3
    for job, filters in (
        (jobs.payer_exact, r"_part_of_payer#\d+ = \d+"),
        (jobs.physician_exact, r"_part_of_physician_id#\d+ = \d+"),
        (jobs.payer_contains, r"dynamicpruning.*_part_of_payer"),
    ):
        found = job(spark, None, copy=copy)
        assert rows_of(found) == rows_of(job(spark, sf0001)) and found.count() > 0
        assert re.search(filters, folder_filters(found)), folder_filters(found)


def test_missing_values_have_a_place(spark, workdir):
    df = spark.createDataFrame([("a", None), (None, "x"), (None, None)], "p string, q string")
    write_grid(df, ["p", "q"], workdir + "/copy")
    rows = read_grid(spark, workdir + "/copy", df.schema, ["p", "q"])
    assert rows.count() == 3 and [tuple(r) for r in find_equal(rows, "q", "x").collect()] == [(None, "x")]
