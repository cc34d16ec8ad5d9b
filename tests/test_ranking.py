"""The distributed rank equals a plain descending rank with shared ties."""

from __future__ import annotations

import random

from gravitas.functions.ranking import rank_desc, row_number_by_distance


def test_rank_matches_plain_rank(spark):
    rng = random.Random(11)
    values = [float(rng.randrange(40)) for _ in range(500)] + [None, None, 5.5]
    rows = [(f"r{i}", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id string, v double")
    got = {r.id: r.rank for r in rank_desc(df, "v", buckets=8).collect()}
    for rid, v in rows:
        want = None if v is None else 1 + sum(1 for _, w in rows if w is not None and w > v)
        assert got[rid] == want, (rid, v)


def test_banded_row_number_matches_a_plain_sort(spark):
    rng = random.Random(5)
    rows = []
    for g in ["a", "b", "c"]:
        for i in range(300):
            d = None if rng.random() < 0.05 else float(rng.choice([rng.uniform(0, 900), 125.0]))
            rows.append((g, d, f"k{i:03d}"))
    df = spark.createDataFrame(rows, "g string, d double, k string")
    for nulls_first in (True, False):
        got = {(r.g, r.k): r.pos for r in row_number_by_distance(
            df, "g", "d", "k", "pos", nulls_first=nulls_first, band_m=37.0).collect()}
        for g in ["a", "b", "c"]:
            mine = [r for r in rows if r[0] == g]
            nulls = [r for r in mine if r[1] is None]
            vals = sorted((r for r in mine if r[1] is not None), key=lambda r: (r[1], r[2]))
            nulls.sort(key=lambda r: r[2])
            ordered = nulls + vals if nulls_first else vals + nulls
            for i, r in enumerate(ordered, start=1):
                assert got[(g, r[2])] == i
