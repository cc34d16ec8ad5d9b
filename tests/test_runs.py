"""The long jobs over the six-block case: runs after changes, after a stop, and what they set aside."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gravitas.operators import report as R
from gravitas.operators.gravity import Evaluation
from gravitas.plans import discovery, evaluation, masters, sites
from gravitas.sources.tables import FACTORS, MATRIX_CELLS, SITES
from tests import test_golden as case


def write_tables(spark, root, **changed):
    tables = {"blocks": case._blocks(spark), "stores": case._stores(spark), "store_zones": case._links(spark),
              "sites": case._sites(spark), "format_selection": case._selection(spark, ["super"]),
              "matrix_cells": case._cells(spark), "factors": case._factors(spark), "block_filter": case._filter(spark)}
    for name, df in (tables if not changed else changed).items():
        df.write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def site(spark, radius_km, lon=0.0):
    return spark.createDataFrame([("u1", "NEW", lon, 0.0, 2000.0, radius_km)], SITES)


def test_discovery_again_after_changes(spark, scratch, monkeypatch):
    out = f"{scratch}/out"
    write_tables(spark, scratch)
    zones = lambda: {r.zone_id for r in discovery.site_discovery(spark, scratch, out).select("zone_id").distinct().collect()}
    catchment = lambda: {r.zone_id for r in discovery.VersionedTable(
        spark, f"{out}/tables/catchment", discovery.SCHEMAS["catchment"]).read().collect()}
    assert zones() == {"Z1", "Z2", "Z4"}
    write_tables(spark, scratch, sites=site(spark, 0.4))
    assert zones() == catchment() == {"Z1"}

    # A run stops after the catchment; the restart keeps its site although the table has changed.
    real = discovery.Discovery.competitor_stores
    monkeypatch.setattr(discovery.Discovery, "competitor_stores", property(lambda self: 1 / 0))
    with pytest.raises(ZeroDivisionError):
        zones()
    monkeypatch.setattr(discovery.Discovery, "competitor_stores", real)
    write_tables(spark, scratch, sites=site(spark, 1.0))
    assert zones() == {"Z1"}
    assert zones() == {"Z1", "Z2", "Z4"}

    write_tables(spark, scratch, sites=site(spark, 0.4, lon=90.0))
    assert zones() == catchment() == set()
    write_tables(spark, scratch, sites=site(spark, 1.0).limit(0))
    assert zones() == catchment() == set()


def test_evaluation_sets_conflicts_aside_and_can_run_again(spark, scratch):
    # Made-up conflicts: a value beside a NULL, and two values.
    more = spark.createDataFrame([("u1", "S9", 1.0), ("u1", "S9", None), ("u1", "S8", 1.0), ("u1", "S8", 2.0)], FACTORS)
    write_tables(spark, scratch)
    write_tables(spark, scratch, factors=case._factors(spark).unionByName(more))
    first = evaluation.run_evaluation(spark, scratch, f"{scratch}/out")
    aside = spark.read.parquet(f"{first.folder}/factor_quarantine").select("store").distinct().collect()
    assert {r.store for r in aside} == {"S8", "S9"}
    assert spark.read.parquet(f"{first.folder}/store_quarantine").count() == 0
    report = sorted(map(tuple, evaluation.site_evaluation(spark, scratch, f"{scratch}/out").collect()))
    assert report == sorted(map(tuple, evaluation.share_report(spark, scratch).collect()))


def test_a_bad_file_anywhere_in_a_master_stops_the_scan(spark, scratch):
    write_tables(spark, scratch)
    assert masters.scan_masters(spark, scratch, f"{scratch}/a").count() == 6
    blocks = case._blocks(spark)
    blocks.write.mode("append").parquet(f"{scratch}/blocks.parquet")
    # A file whose spend is text, as a faulty export might write it.
    blocks.withColumn("spend", F.lit("many")).coalesce(1).write.mode("append").parquet(f"{scratch}/blocks.parquet")
    with pytest.raises(Exception, match="(?i)parquet|spend"):
        masters.scan_masters(spark, scratch, f"{scratch}/b")


def test_matrix_fills_cells_that_the_sheet_lacks(spark):
    cells = spark.createDataFrame([("u", "Z1", 1, "NEW", 0, 1.0), ("u", "Z2", 2, "S1", 1, 1.0)], MATRIX_CELLS)
    none = spark.createDataFrame([], "scenario_id string, zone_id string, store string, capture double")
    assert R.capture_matrix(none, cells).count() == 4


def one_block(spark, factors):
    cells = [("u1", "Z1", 1, s, i, 1.0) for i, (s, _) in enumerate(factors)]
    return Evaluation(case._blocks(spark).filter("block_id = 'b1'"), case._stores(spark), case._sites(spark),
                      spark.createDataFrame(cells, MATRIX_CELLS),
                      spark.createDataFrame([("u1", s, f) for s, f in factors], FACTORS), case._filter(spark, ["none"]))


def test_impact_keeps_all_digits_beside_an_extreme_factor(spark):
    got = R.competitor_impact(one_block(spark, [("NEW", 1e18), ("S1", 1.0)])).collect()
    assert [(r.store, r.capture_with, r.capture_without) for r in got] == [("S1", 0.0, 1000.0)]


def test_a_block_that_no_store_attracts_is_named(spark):
    with pytest.raises(Exception, match="scenario=u1 block=b1"):
        one_block(spark, [("NEW", 0.0), ("S1", 0.0)]).block_capture.collect()


def test_the_instant_does_not_depend_on_the_session_zone(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    made = sites.Inputs(spark, root).site_requests.agg(F.max("requested_at").alias("t")).select(F.unix_seconds("t")).first()[0]
    from datetime import datetime, timezone
    instant = datetime.fromtimestamp(made - 3600, timezone.utc)
    want = sorted(map(str, sites.sites_as_of(spark, root, instant).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/Lima")
    try:
        assert sorted(map(str, sites.sites_as_of(spark, root, instant).collect())) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_sheets_give_back_their_weights(spark, data_dir, scratch):
    for folder in ("sf0.01", "odd"):
        root = f"{data_dir}/{folder}"
        got, want = evaluation.sheet_weights(spark, root), evaluation.prepare_weights(spark, root)
        assert got.exceptAll(want.select(*got.columns)).count() == want.select(*got.columns).exceptAll(got).count() == 0


def test_overlap_and_headers_of_the_case(spark, scratch):
    write_tables(spark, scratch)
    two = site(spark, 1.0).unionByName(site(spark, 0.4).withColumn("scenario_id", F.lit("u0")))
    write_tables(spark, scratch, sites=two)
    assert [tuple(r) for r in discovery.catchment_overlap(spark, scratch).collect()] == [("u0", "u1", 1, 3000.0)]
    names = {r.store: r.column_name for r in discovery.incidence_matrix_headers(spark, scratch).filter("scenario_id = 'u1'").collect()}
    assert names == {"S1": "store_1", "S5": "store_2", "S3": "store_3"}
    names = {r.store: r.column_name for r in evaluation.capture_matrix_headers(spark, scratch).collect()}
    assert names == {"NEW": "store_0", "S1": "store_1", "S5": "store_2", "S3": "store_3"}
