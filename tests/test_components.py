"""Connected groups of a graph whose edges are rows."""

from __future__ import annotations

from carepay.operators import connected_groups


def test_connected_groups_of_a_path_a_star_and_a_ring(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200 + i, 200 + (i + 1) % 7) for i in range(7)]
    found = connected_groups(spark.createDataFrame([*edges, (7, 7), (None, 3)], "a long, b long")).collect()
    by_root: dict[int, set] = {}
    for r in found:
        by_root.setdefault(r.root, set()).add(r.node)
    assert sorted(map(sorted, by_root.values())) == [list(range(41)), list(range(100, 160)), list(range(200, 207))]
