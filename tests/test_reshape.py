"""Wide sheets by store position are an exact re-layout of the long tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from gravitas.operators.report import capture_matrix
from gravitas.operators.reshape import position_headers, unpivot_sheet, wide_by_position
from gravitas.plans import discovery as disc
from gravitas.plans import evaluation as ev


def _round_trip(wide, headers, value):
    cols = [c for c in wide.columns if c.startswith("store_")]
    long = unpivot_sheet(wide, ["scenario_id", "zone_ord", "zone_id"], cols, value)
    long = long.withColumn("store_ord", F.substring_index("store", "_", -1).cast("int")).drop(
        "store")
    return long.join(headers, ["scenario_id", "store_ord"])


def test_capture_matrix_wide_round_trip(spark, data_dir):
    root = f"{data_dir}/odd"
    e = ev.evaluation(spark, root)
    long = capture_matrix(e.zone_capture, e.cells)
    wide = ev.capture_matrix_wide(spark, root)
    back = _round_trip(wide, position_headers(e.cells), "capture")
    want = long.select("scenario_id", "zone_id", "zone_ord", "store", "store_ord", "capture")
    # Positions a scenario's sheet does not have come back as NULL cells; drop those.
    got = back.join(want.select("scenario_id", "store_ord").distinct(),
                    ["scenario_id", "store_ord"], "left_semi").select(*want.columns)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert wide.count() == long.select("scenario_id", "zone_id").distinct().count()


def test_incidence_matrix_wide_round_trip(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    long = disc.incidence_matrix(spark, root)
    wide = disc.incidence_matrix_wide(spark, root)
    headers = long.select("scenario_id", "store_ord", "store").distinct()
    back = _round_trip(wide, headers, "linked").filter(F.col("linked").isNotNull())
    want = long.select("scenario_id", "zone_id", "zone_ord", "store", "store_ord",
                       F.col("linked").cast("double").alias("linked"))
    assert sorted(map(tuple, back.select(*want.columns).collect()), key=repr) == sorted(
        map(tuple, want.collect()), key=repr)
