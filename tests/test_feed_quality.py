"""Late messages: the chunked prefix scan equals a plain running maximum."""

from __future__ import annotations

import random

from carepay.plans.feed_quality import late_messages
from tests.rows import feed


def brute_force(rows):
    out = set()
    best = {}
    for t, p, o, m, _ in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        key = (t, p)
        if key in best and m < best[key]:
            out.add((t, p, o, (best[key] - m) * 60.0))
        best[key] = max(best.get(key, m), m)
    return out


def test_chunked_scan_matches_running_max(spark):
    rnd = random.Random(5)
    rows = []
    for t in ("a", "b"):
        for p in range(3):
            minute = 0
            for o in range(rnd.randint(1, 60)):
                minute += rnd.choice([1, 2, 3])
                late = rnd.random() < 0.15
                rows.append((t, p, o, minute - (rnd.randint(1, 9) if late else 0), "x"))
    df = feed(spark, rows)
    for chunk in (1, 4, 7, 1 << 20):
        got = {(r.topic, r.partition, r.offset, r.lateness_seconds) for r in late_messages(df, chunk).collect()}
        assert got == brute_force(rows), chunk
