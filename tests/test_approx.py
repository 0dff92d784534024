"""Approximate distinct counts stay within 5% of the exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from carepay import jobs
from carepay.plans import payments as P


def _within(estimate, exact):
    return abs(estimate - exact) <= 0.05 * exact


def test_physicians_per_nature_on_tables(spark, sf001):
    pay = jobs.payments(spark, sf001)
    exact = {r.nature_of_payment: r.n for r in pay.groupBy("nature_of_payment").agg(F.count_distinct("physician_id").alias("n")).collect()}
    total = pay.agg(F.count_distinct("physician_id")).collect()[0][0]
    rows = P.approx_distinct_physicians(pay).collect()
    assert len(rows) == len(exact) + 1
    for r in rows:
        want = total if r.scope == "all" else exact[r.nature_of_payment]
        assert _within(r.estimate, want), (r, want)


def test_payers_per_specialty_on_tables(spark, sf001):
    pay = jobs.payments(spark, sf001)
    exact = {r.physician_specialty: r.n for r in pay.groupBy("physician_specialty").agg(F.count_distinct("payer").alias("n")).collect()}
    for r in P.approx_distinct_payers(pay).collect():
        assert _within(r.estimate, exact[r.physician_specialty])


def test_large_cardinalities(spark):
    # Made-up rows: 300,000 distinct physicians over three natures, a null nature included.
    df = spark.range(300000).select(
        F.col("id").cast("string").alias("physician_id"),
        F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise((F.col("id") % 3).cast("string")).alias("nature_of_payment"),
    )
    for r in P.approx_distinct_physicians(df).collect():
        want = 300000 if r.scope == "all" else 100000
        assert _within(r.estimate, want), r
