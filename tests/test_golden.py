"""A six-block case on the equator with hand-worked results for every step.

All points have latitude 0, so 0.001 degrees of longitude is 111.195 m. The
blocks, stores and uploads are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gravitas.operators import report as R
from gravitas.operators.discovery import Discovery
from gravitas.operators.gravity import Evaluation
from gravitas.operators.masters import format_list
from gravitas.sources.tables import (BLOCK_FILTER, BLOCKS, FACTORS, FORMAT_SELECTION,
                                     MATRIX_CELLS, SITES, STORE_ZONES, STORES)

T0 = "2026-01-01 00:00:00"


def _blocks(spark):
    rows = [("b1", "Z1", "A", 0.001, 0.0, 1000.0, None), ("b2", "Z1", "A", 0.003, 0.0, 2000.0, None),
            ("b3", "Z2", "A", 0.008, 0.0, 1500.0, None), ("b4", "Z2", "A", 0.020, 0.0, 500.0, None),
            ("b5", "Z3", "A", 0.050, 0.0, 900.0, None), ("b6", "Z4", "A", -0.005, 0.0, 700.0, None)]
    return spark.createDataFrame(rows, BLOCKS)


def _stores(spark):
    rows = [("S1", "A", 0.005, 0.0, 1000.0, 1.0, "super"),
            ("S2", "A", 0.022, 0.0, 400.0, 0.5, "discount"),
            ("S3", "A", 0.040, 0.0, 5000.0, 2.0, "hyper"),
            ("S4", "B", 0.002, 0.0, 800.0, 1.0, "super"),
            ("S5", "A", -0.007, 0.0, 600.0, 1.0, "super"),
            ("S6", "A", 0.060, 0.0, 300.0, 1.0, " ")]
    return spark.createDataFrame(rows, STORES)


def _links(spark):
    rows = [("S1", "Z1"), ("S1", "Z1"), ("S1", "Z2"), ("S3", "Z2"), (None, "Z1")]
    return spark.createDataFrame(rows, STORE_ZONES)


def _sites(spark):
    return spark.createDataFrame([("u1", "NEW", 0.0, 0.0, 2000.0, 1.0)], SITES)


def _selection(spark, formats):
    rows = [("u1", f, T0) for f in formats]
    return spark.createDataFrame(rows, "scenario_id string, format string, uploaded_at string") \
        .withColumn("uploaded_at", F.col("uploaded_at").cast("timestamp")).select(
            *[f.name for f in FORMAT_SELECTION.fields])


def _cells(spark):
    cols = [("NEW", 0), ("S1", 1), ("S5", 2), ("S3", 3)]
    matrix = {"Z1": (1, [1.0, 1.0, 0.0, 0.0]), "Z4": (2, [0.0, 0.0, 1.0, 0.0]),
              "Z2": (3, [0.5, 1.0, 0.0, 1.0])}
    rows = [("u1", z, zo, s, so, w[i]) for z, (zo, w) in matrix.items()
            for i, (s, so) in enumerate(cols)]
    return spark.createDataFrame(rows, MATRIX_CELLS)


def _factors(spark):
    rows = [("u1", "NEW", 1.5), ("u1", "S1", 1.0), ("u1", "S3", 2.0), ("u1", "S5", 1.0)]
    return spark.createDataFrame(rows, FACTORS)


def _filter(spark, ids=("b3",)):
    rows = [("u1", b, T0) for b in ids]
    return spark.createDataFrame(rows, "scenario_id string, block_id string, uploaded_at string") \
        .withColumn("uploaded_at", F.col("uploaded_at").cast("timestamp")).select(
            *[f.name for f in BLOCK_FILTER.fields])


def _discovery(spark, formats=("super",)):
    return Discovery(_blocks(spark), _stores(spark), _links(spark), _sites(spark),
                     _selection(spark, formats))


def _evaluation(spark, filter_ids=("b3",)):
    return Evaluation(_blocks(spark), _stores(spark), _sites(spark), _cells(spark),
                      _factors(spark), _filter(spark, filter_ids))


def test_format_list(spark):
    got = {r.format for r in format_list(_stores(spark)).collect()}
    assert got == {"super", "discount", "hyper"}


def test_catchment_zones(spark):
    got = {r.zone_id: (r.distance_m, r.zone_ord)
           for r in _discovery(spark).catchment_zones.collect()}
    assert got == {"Z1": (222.39, 1), "Z4": (555.97, 2), "Z2": (1556.73, 3)}


def test_competitors_and_factor_sheet(spark):
    rows = _discovery(spark).factor_sheet.collect()
    got = {r.store: (round(r.distance_m, 4), r.factor, r.store_ord) for r in rows}
    assert got == {"S1": (555.9754, 1.0, 1), "S5": (778.3656, 1.0, 2),
                   "S3": (4447.8032, 2.0, 3)}


def test_wildcard_admits_every_format(spark):
    rows = _discovery(spark, ["--todos--"]).competitor_stores.collect()
    got = {r.store: round(r.distance_m, 4) for r in rows}
    assert got["S2"] == 2446.2918
    assert set(got) == {"S1", "S2", "S3", "S5"}


def test_no_selection_keeps_linked_stores_only(spark):
    rows = _discovery(spark, []).competitor_stores.collect()
    assert {r.store for r in rows} == {"S1", "S3"}


def test_incidence_matrix(spark):
    got = {(r.zone_id, r.store): r.linked for r in _discovery(spark).incidence_matrix.collect()}
    assert got == {("Z1", "S1"): 1, ("Z1", "S5"): 0, ("Z1", "S3"): 0,
                   ("Z4", "S1"): 0, ("Z4", "S5"): 0, ("Z4", "S3"): 0,
                   ("Z2", "S1"): 1, ("Z2", "S5"): 0, ("Z2", "S3"): 1}


def test_weights_and_effective_blocks(spark):
    ev = _evaluation(spark)
    w = {(r.zone_id, r.store): r.weight for r in ev.weights.collect()}
    assert w == {("Z1", "NEW"): 1.0, ("Z1", "S1"): 1.0, ("Z2", "NEW"): 0.5, ("Z2", "S1"): 1.0,
                 ("Z2", "S3"): 1.0}
    eff = {(r.block_id, r.is_partial) for r in ev.effective_blocks.collect()}
    assert eff == {("b1", False), ("b2", False), ("b3", True)}
    assert {r.store for r in ev.scenario_stores.collect()} == {"NEW", "S1", "S3"}


def test_block_capture(spark):
    got = {(r.block_id, r.store): r.capture for r in _evaluation(spark).block_capture.collect()}
    assert got == {("b1", "NEW"): 857.14, ("b1", "S1"): 142.86,
                   ("b2", "NEW"): 999.99, ("b2", "S1"): 1000.01,
                   ("b3", "NEW"): 287.24, ("b3", "S1"): 1021.27, ("b3", "S3"): 191.49}


def test_share_report(spark):
    ev = _evaluation(spark)
    rows = R.share_report(ev.zone_capture, ev.cells).orderBy("zone_ord", "row_in_zone").collect()
    got = [(r.zone_label, r.store, r.sales_area, r.total_sales_area, round(r.sales_area_share, 6),
            r.effective_factor, r.distance_km, r.capture, round(r.capture_share, 6)) for r in rows]
    assert got == [
        ("Z1", "NEW", 2000.0, 3000.0, 0.666667, 1.5, 0.222, 1857.13, 0.619043),
        ("Z1", "S1", 1000.0, 3000.0, 0.333333, 1.0, 0.334, 1142.87, 0.380957),
        ('Z2"', "NEW", 2000.0, 8000.0, 0.25, 0.75, 0.890, 287.24, 0.191493),
        ('Z2"', "S1", 1000.0, 8000.0, 0.125, 1.0, 0.334, 1021.27, 0.680847),
        ('Z2"', "S3", 5000.0, 8000.0, 0.625, 2.0, 3.558, 191.49, 0.127660),
    ]


def test_capture_matrix_keeps_the_whole_grid(spark):
    ev = _evaluation(spark)
    got = {(r.zone_id, r.store): r.capture
           for r in R.capture_matrix(ev.zone_capture, ev.cells).collect()}
    assert got == {("Z1", "NEW"): 1857.13, ("Z1", "S1"): 1142.87, ("Z1", "S5"): 0.0,
                   ("Z1", "S3"): 0.0, ("Z4", "NEW"): 0.0, ("Z4", "S1"): 0.0, ("Z4", "S5"): 0.0,
                   ("Z4", "S3"): 0.0, ("Z2", "NEW"): 287.24, ("Z2", "S1"): 1021.27,
                   ("Z2", "S5"): 0.0, ("Z2", "S3"): 191.49}


@pytest.mark.parametrize("filter_ids", [(), ("b999",)])
def test_without_a_usable_filter_zone_two_is_whole(spark, filter_ids):
    got = {(r.zone_label, r.store): (r.capture, r.distance_km)
           for r in _evaluation(spark, filter_ids).zone_capture.collect()}
    assert got[("Z2", "NEW")] == (379.08, 1.557)
    assert got[("Z2", "S1")] == (1184.53, 1.001)
    assert got[("Z2", "S3")] == (436.39, 2.891)
    assert got[("Z1", "NEW")] == (1857.13, 0.222)


# ---- variants of the six-block case -------------------------------------------------


def _cells_for(spark, candidate="NEW", extra=()):
    cols = [(candidate, 0), ("S1", 1), ("S5", 2), ("S3", 3)]
    matrix = {"Z1": (1, [1.0, 1.0, 0.0, 0.0]), "Z4": (2, [0.0, 0.0, 1.0, 0.0]),
              "Z2": (3, [0.5, 1.0, 0.0, 1.0])}
    rows = [("u1", z, zo, s, so, w[i]) for z, (zo, w) in matrix.items()
            for i, (s, so) in enumerate(cols)]
    return spark.createDataFrame(rows + list(extra), MATRIX_CELLS)


def test_candidate_named_like_a_store_replaces_it(spark):
    cells = _cells_for(spark, candidate="S1").filter(~((F.col("store") == "S1")
                                                        & (F.col("store_ord") == 1)))
    factors = spark.createDataFrame([("u1", "S1", 1.5), ("u1", "S3", 2.0)], FACTORS)
    ev = Evaluation(_blocks(spark), _stores(spark), _sites(spark), cells, factors,
                    _filter(spark, ()))
    st = {r.store: (r.lon, r.is_candidate) for r in ev.scenario_stores.collect()}
    assert st["S1"] == (0.0, True)  # at the site, not at the store's old point


def test_missing_factor_and_unknown_store_keep_null_rows(spark):
    extra = [("u1", "Z1", 1, "GHOST", 4, 1.0), ("u1", "Z4", 2, "GHOST", 4, 0.0),
             ("u1", "Z2", 3, "GHOST", 4, 0.0)]
    factors = spark.createDataFrame([("u1", "NEW", 1.5), ("u1", "S3", 2.0)], FACTORS)
    ev = Evaluation(_blocks(spark), _stores(spark), _sites(spark), _cells_for(spark, extra=extra),
                    factors, _filter(spark, ()))
    got = {(r.zone_id, r.store): r.capture for r in ev.zone_capture.collect()}
    assert got[("Z1", "S1")] is None      # no factor
    assert got[("Z1", "GHOST")] is None   # not in the store master
    assert got[("Z1", "NEW")] == 3000.0   # the candidate takes all of Z1's spend


def test_zero_distance_fails_naming_the_pair(spark):
    stores = _stores(spark).withColumn(
        "lon", F.when(F.col("store") == "S1", F.lit(0.001)).otherwise(F.col("lon")))
    ev = Evaluation(_blocks(spark), stores, _sites(spark), _cells(spark), _factors(spark),
                    _filter(spark, ()))
    with pytest.raises(Exception) as err:
        ev.zone_capture.collect()
    assert "scenario=u1 block=b1 store=S1" in str(err.value)


def test_weighted_zone_without_blocks_vanishes(spark):
    extra = [("u1", "Z9", 4, s, so, w) for s, so, w in
             [("NEW", 0, 1.0), ("S1", 1, 1.0), ("S5", 2, 0.0), ("S3", 3, 0.0)]]
    ev = Evaluation(_blocks(spark), _stores(spark), _sites(spark), _cells_for(spark, extra=extra),
                    _factors(spark), _filter(spark))
    assert "Z9" in {r.zone_id for r in ev.weights.collect()}
    assert "Z9" not in {r.zone_id for r in ev.zone_capture.collect()}


def test_conflicting_store_rows_leave_the_master(spark):
    stores = _stores(spark).unionByName(spark.createDataFrame(
        [("S3", "A", 0.041, 0.0, 5000.0, 2.0, "hyper"), ("S5", "A", -0.007, 0.0, 600.0, 1.0,
                                                          "super")], STORES))
    ev = Evaluation(_blocks(spark), stores, _sites(spark), _cells(spark), _factors(spark),
                    _filter(spark))
    names = {r.store for r in ev.master.collect()}
    assert "S3" not in names and "S5" in names  # S5 only repeats an identical row


def test_blank_formats_include_tabs_and_no_break_spaces(spark):
    stores = spark.createDataFrame(
        [("T1", "A", 0.0, 0.0, 1.0, 1.0, "\t"), ("T2", "A", 0.0, 0.0, 1.0, 1.0, "  "),
         ("T3", "A", 0.0, 0.0, 1.0, 1.0, "Super "), ("T4", "A", 0.0, 0.0, 1.0, 1.0, "")], STORES)
    assert {r.format for r in format_list(stores).collect()} == {"Super "}


def test_names_with_quotes_are_data(spark):
    # Made-up store names with an apostrophe, a dot and an enye.
    names = {"S1": "D'Lucía", "S3": "Sr. Peña"}
    rename = lambda df: df.replace(names, subset=["store"])
    ev = Evaluation(_blocks(spark), rename(_stores(spark)), _sites(spark), rename(_cells(spark)),
                    rename(_factors(spark)), _filter(spark))
    got = {(r.zone_label, r.store): r.capture for r in ev.zone_capture.collect()}
    assert got[('Z2"', "D'Lucía")] == 1021.27
    assert got[('Z2"', "Sr. Peña")] == 191.49


def test_a_second_scenario_does_not_change_the_first(spark):
    other = spark.createDataFrame([("u2", "NEW", 0.02, 0.0, 100.0, 2.0)], SITES)
    cells2 = _cells(spark).withColumn("scenario_id", F.lit("u2"))
    factors2 = _factors(spark).withColumn("scenario_id", F.lit("u2")).withColumn(
        "factor", F.col("factor") * 2)
    ev = Evaluation(_blocks(spark), _stores(spark), _sites(spark).unionByName(other),
                    _cells(spark).unionByName(cells2), _factors(spark).unionByName(factors2),
                    _filter(spark))
    both = {(r.zone_label, r.store): r.capture
            for r in ev.zone_capture.filter("scenario_id = 'u1'").collect()}
    alone = {(r.zone_label, r.store): r.capture for r in _evaluation(spark).zone_capture.collect()}
    assert both == alone


def test_opt_in_distance_floor_avoids_the_failure(spark):
    stores = _stores(spark).withColumn(
        "lon", F.when(F.col("store") == "S1", F.lit(0.001)).otherwise(F.col("lon")))
    ev = Evaluation(_blocks(spark), stores, _sites(spark), _cells(spark), _factors(spark),
                    _filter(spark, ()), min_distance_m=1.0)
    pairs = {(r.block_id, r.store): r.distance_m for r in ev.pair_distances.collect()}
    assert pairs[("b1", "S1")] == 1.0
    assert ev.zone_capture.count() == 5
