"""The grid-cell distance join returns exactly the pairs of a brute-force distance test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from gravitas.functions.geo import distance_m
from gravitas.operators.spatial import within_distance


def _brute(points, centers, reach_m, keys=()):
    cond = [points[k] == centers[k] for k in keys]
    j = points.join(centers, cond) if cond else points.join(centers, how="cross")
    d = distance_m("lon", "lat", "c_lon", "c_lat")
    return j.withColumn("distance_m", d).filter(F.col("distance_m") < reach_m)


def _random_points(rng, n, lon_range, lat_range, prefix="p"):
    return [(f"{prefix}{i}", rng.uniform(*lon_range), rng.uniform(*lat_range)) for i in range(n)]


@pytest.mark.parametrize(
    "lon_range,lat_range,reach",
    [
        ((-77.2, -77.0), (-12.2, -12.0), 900.0),    # a city
        ((179.95, 180.0), (10.0, 10.05), 3000.0),   # east of the date line
        ((-180.0, -179.95), (10.0, 10.05), 3000.0),  # west of the date line
        ((-180.0, 180.0), (89.97, 90.0), 2500.0),   # around the north pole
        ((-1.0, 1.0), (-0.02, 0.02), 1500.0),       # the equator
    ],
)
def test_grid_join_equals_brute_force(spark, lon_range, lat_range, reach):
    rng = random.Random(7)
    pts = _random_points(rng, 300, lon_range, lat_range)
    # Points on both sides of the date line so wrapped circles find partners.
    if lon_range[0] >= 179:
        pts += _random_points(rng, 100, (-180.0, -179.95), lat_range, "w")
    if lon_range[1] <= -179:
        pts += _random_points(rng, 100, (179.95, 180.0), lat_range, "e")
    points = spark.createDataFrame(pts + [("none", None, 1.0)], "id string, lon double, lat double")
    ctr = _random_points(rng, 25, lon_range, lat_range, "c")
    centers = spark.createDataFrame(ctr, "cid string, c_lon double, c_lat double")
    got = within_distance(points, centers, point_lon="lon", point_lat="lat", center_lon="c_lon",
                          center_lat="c_lat", reach_m=reach).select("id", "cid").collect()
    want = _brute(points, centers, reach).select("id", "cid").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
    assert len(got) == len(set(map(tuple, got))), "a pair came out twice"


def test_grid_join_with_equality_key(spark):
    rng = random.Random(3)
    pts = [(f"p{i}", rng.choice("AB"), rng.uniform(0, 0.05), rng.uniform(0, 0.05))
           for i in range(400)]
    ctr = [(f"c{i}", rng.choice("AB"), rng.uniform(0, 0.05), rng.uniform(0, 0.05))
           for i in range(30)]
    points = spark.createDataFrame(pts, "id string, city string, lon double, lat double")
    centers = spark.createDataFrame(ctr, "cid string, city string, c_lon double, c_lat double")
    got = within_distance(points, centers, point_lon="lon", point_lat="lat", center_lon="c_lon",
                          center_lat="c_lat", reach_m=500.0, keys=["city"]).select("id", "cid")
    want = _brute(points, centers, 500.0, keys=["city"]).select("id", "cid")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_distance_is_null_safe(spark):
    df = spark.createDataFrame([(0.0, 0.0, None, 0.0), (0.0, 0.0, 0.001, 0.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(distance_m("a", "b", "c", "d")).collect()]
    assert got[0] is None
    assert round(got[1], 3) == 111.195
