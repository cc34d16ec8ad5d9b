"""The command line runs a job end to end and writes its table."""

from __future__ import annotations

from pyspark.sql import functions as F

from gravitas.__main__ import main
from gravitas.operators.report import order_capture, select_scenario
from gravitas.plans import evaluation as ev


def test_formats_job_writes_the_list(spark, data_dir, scratch):
    main(["formats", "--root", f"{data_dir}/sf0.01", "--out", f"{scratch}/formats"])
    got = {r.format for r in spark.read.parquet(f"{scratch}/formats/formats").collect()}
    assert got and all(f.strip() for f in got)


def test_ordered_capture_and_one_scenario(spark, data_dir):
    zc = ev.zone_capture_plan(spark, f"{data_dir}/sf0.01")
    rows = order_capture(zc).orderBy("scenario_id", "line").collect()
    keys = [(r.scenario_id, r.zone_id, r.distance_km is not None, r.distance_km or 0.0, r.store)
            for r in rows]
    assert keys == sorted(keys)
    sid = rows[0].scenario_id
    one = select_scenario(zc, sid)
    assert one.count() == zc.filter(F.col("scenario_id") == sid).count()
