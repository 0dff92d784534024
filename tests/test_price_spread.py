"""The DRG price spread against a brute-force computation."""

from __future__ import annotations

import math
import statistics

from carepay import jobs
from carepay.plans import charges as C


def test_spread_matches_brute_force(spark, sf001):
    rows = jobs.charges(spark, sf001).select("drg_definition", "provider_id", "avg_covered_charges").collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.drg_definition, []).append(r)
    got = {r.drg_definition: r for r in C.drg_price_spread(jobs.charges(spark, sf001)).collect()}
    assert set(got) == set(groups)
    for drg, members in groups.items():
        values = [m.avg_covered_charges for m in members if m.avg_covered_charges]
        r = got[drg]
        assert r.hospitals == len({m.provider_id for m in members if m.provider_id is not None})
        assert (r.min_covered, r.max_covered) == (min(values, default=None), max(values, default=None))
        assert r.median_covered == (statistics.median(values) if values else None)
        assert r.spread_ratio is None if not values else math.isclose(r.spread_ratio, max(values) / min(values))


def test_unreadable_charges_are_no_prices(spark):
    rows = [("A", "1", 0.0), ("A", "2", 10.0), ("A", "3", 20.0), ("B", "1", 5.0), ("C", "1", 0.0), (None, "1", 7.0)]
    df = spark.createDataFrame(rows, "drg_definition string, provider_id string, avg_covered_charges double")
    got = {r[0]: tuple(r)[1:] for r in C.drg_price_spread(df).collect()}
    assert got == {"A": (3, 10.0, 15.0, 20.0, 2.0), "B": (1, 5.0, 5.0, 5.0, 1.0), "C": (1, None, None, None, None), None: (1, 7.0, 7.0, 7.0, 1.0)}
