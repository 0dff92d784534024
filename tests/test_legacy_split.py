"""The linear legacy splitter against the legacy splitting rule."""

from __future__ import annotations

import random

from carepay.functions import legacy_split


def split_like_legacy(s: str) -> list[str]:
    """Cut at each comma followed by an even number of quotes; drop
    trailing empty fields."""
    parts, cur = [], []
    for i, ch in enumerate(s):
        if ch == "," and s[i + 1 :].count('"') % 2 == 0:
            parts.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    parts.append("".join(cur))
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    return parts


def test_random_lines(spark):
    rnd = random.Random(11)
    lines = ["", ",", ",,", '"', '","', 'a,"b,c",d', '"x,y', 'a"b,c', "a,\n", 'q"",r,', "\t,\n,"]
    for _ in range(600):
        n = rnd.randint(0, 14)
        lines.append("".join(rnd.choice('ab,,"" \n') for _ in range(n)))
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    got = [r.f for r in df.select(legacy_split("value").alias("f")).collect()]
    for line, fields in zip(lines, got):
        want = split_like_legacy(line)
        if want in ([], [""]):
            assert fields in ([], [""]), line
        else:
            assert fields == want, (line, fields, want)
