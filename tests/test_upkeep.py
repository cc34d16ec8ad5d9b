"""Stored tables of which only the changed scenarios are redone, and the model on default inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gravitas.plans import discovery
from gravitas.sources.sinks import overwrite_scenarios
from gravitas.sources.tables import SITE_REQUESTS, SITES, WEIGHTS
from tests import test_golden as case
from tests.test_runs import write_tables


def requests(spark, *moves):
    """Registrations made up for the test: scenario, longitude and radius."""
    rows = [(i, s, "register", lon, 0.0 if lon is not None else None, r, None, None, "2026-01-01 00:00:00", "2026-01-01 00:00:00")
            for i, (s, lon, r) in enumerate(moves)]
    schema = "request_id long, scenario_id string, kind string, lon double, lat double, radius_km double, candidate string, sales_area double, requested_at string, received_at string"
    return spark.createDataFrame(rows, schema).select(*[F.col(f.name).cast(f.dataType) for f in SITE_REQUESTS.fields])


def test_only_scenarios_with_rows_are_replaced(spark, scratch):
    path = f"{scratch}/weights"
    write = lambda rows: overwrite_scenarios(spark.createDataFrame(rows, WEIGHTS), path)
    read = lambda: {tuple(r) for r in spark.read.schema(WEIGHTS).parquet(path).select(*WEIGHTS.names).collect()}
    write([])
    assert read() == set()
    write([("a/1", "z", "s", 1.0), ("b", "z", "s", 1.0), ("b", "y", "s", 1.0)])
    write([("b", "z", "t", 2.0)])
    write([])
    assert read() == {("a/1", "z", "s", 1.0), ("b", "z", "t", 2.0)}


def test_market_of_the_case(spark, scratch):
    write_tables(spark, scratch)
    got = {(r.zone_id, r.store): (r.capture, r.zone_spend) for r in discovery.market_baseline(spark, scratch).collect()}
    # Zone 2: at 3 and 32 steps of the first block, and at 15 and 20 of the second, stores of factor 1 and 2.
    assert got == {("Z1", "S1"): (3000.0, 3000.0), ("Z2", "S1"): (pytest.approx(1463.16, abs=0.03), 2000.0),
                   ("Z2", "S3"): (pytest.approx(536.84, abs=0.03), 2000.0), ("Z3", None): (None, 900.0), ("Z4", None): (None, 700.0)}


def test_screening_of_the_case(spark, scratch):
    write_tables(spark, scratch)
    # u2 is a relocation of S1, which then is no rival; u3 reaches no zone.
    sites = [("u1", None, 0.0, 0.0, None, 1.0), ("u2", "S1", 0.0, 0.0, None, 0.4), ("u3", None, 90.0, 0.0, None, 1.0)]
    write_tables(spark, scratch, sites=spark.createDataFrame(sites, SITES))
    got = {r.scenario_id: tuple(r)[1:] for r in discovery.site_screening(spark, scratch).collect()}
    # 800 + 800 in zone 1, all 700 of zone 4, and 24 % of 1500 with 3/13 of 500 in zone 2.
    assert got == {"u1": (pytest.approx(2775.38, abs=0.05), pytest.approx(5700.0, abs=0.05), pytest.approx(0.48691, abs=1e-4), 3),
                   "u2": (3000.0, 3000.0, 1.0, 1)}


def test_a_site_on_top_of_a_block_is_named(spark, scratch):
    write_tables(spark, scratch)
    write_tables(spark, scratch, sites=spark.createDataFrame([("u1", None, 0.001, 0.0, None, 1.0)], SITES))
    with pytest.raises(Exception, match="scenario=u1 block=b1 store=new store at the site"):
        discovery.site_screening(spark, scratch).collect()
    write_tables(spark, scratch, stores=case._stores(spark).withColumn("lon", F.when(F.col("store") == "S1", 0.003).otherwise(F.col("lon"))))
    with pytest.raises(Exception, match="block=b2 store=S1"):
        discovery.market_baseline(spark, scratch).collect()
