"""Site portfolio, late requests and overlaps against plain loops over all pairs."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from gravitas.functions.ranking import number_in_order, running
from gravitas.operators.discovery import shared_zones
from gravitas.operators.portfolio import choose_sites


def test_portfolio_equals_a_sequential_choice(spark):
    rng = random.Random(4)
    captures, zones = {}, defaultdict(set)
    for market in range(12):  # markets without common zones: dense, sparse, and full of ties
        for i in range(25):
            site = f"{rng.random():.6f}-{market}"
            captures[site] = rng.choice([5.0, 7.5]) if market % 3 == 0 else round(rng.random() * 100, 2) - 2
            zones[site] = {f"{market}/{rng.randrange(10 + 8 * market)}" for _ in range(rng.randint(1, 4))}
    for i in range(12):  # a chain of neighbours, each smaller than the one before
        captures[f"chain{i:02}"], zones[f"chain{i:02}"] = 50.0 - i, {f"c{i}", f"c{i + 1}"}
    captures["alone"] = 1.0  # serves no zone at all

    order = sorted((s for s in captures if captures[s] > 0), key=lambda s: (-captures[s], s))
    chosen, want = [], {}
    for s in order:
        by = next((c for c in chosen if zones[c] & zones[s]), None)
        want[s] = (captures[s], by is None, by)
        if by is None:
            chosen.append(s)
    rows = spark.createDataFrame([(s, z) for s in zones for z in zones[s]] * 2, "scenario_id string, zone_id string")
    got = choose_sites(spark.createDataFrame(list(captures.items()), "scenario_id string, candidate_capture double"), rows)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == want
    assert choose_sites(spark.createDataFrame([], "scenario_id string, candidate_capture double"), rows).collect() == []


def test_shared_zones_in_slices(spark):
    rng = random.Random(2)
    sites = {f"s{i:02}": {"all", "both", f"z{i % 7}", f"y{i % 5}"} for i in range(40)} | {"far": {"x"}}
    spend = {z: float(rng.randrange(100)) for zs in sites.values() for z in zs}
    want = {(a, b): (len(sites[a] & sites[b]), sum(spend[z] for z in sites[a] & sites[b]))
            for a in sites for b in sites if a < b and sites[a] & sites[b]}
    zones = spark.createDataFrame([(s, z) for s, zs in sites.items() for z in zs], "scenario_id string, zone_id string")
    got = shared_zones(zones, spark.createDataFrame(list(spend.items()), "zone_id string, spend double"), slice_sites=6)
    assert {(r.scenario_a, r.scenario_b): (r.shared_zones, r.shared_spend) for r in got.collect()} == want


def test_numbers_and_totals_over_many_ranges(spark):
    rows = [(g, v) for g in ("a", None, "b") for v in range(400 if g == "a" else 3)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(7)
    got = running(number_in_order(df, ["g"], [F.desc("v")], "number"), ["g"], ["v"], F.sum, {"total": F.col("v")}).collect()
    last = {"a": 399, "b": 2, None: 2}
    assert all((r.number, r.total) == (last[r.g] - r.v + 1, r.v * (r.v + 1) // 2) for r in got) and len(got) == len(rows)
