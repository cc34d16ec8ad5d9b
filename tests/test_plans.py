"""Plan shape: no Python UDFs, no cartesian products, filters pushed into the scans."""

from __future__ import annotations

import pytest

from gravitas.plans import discovery as disc
from gravitas.plans import evaluation as ev


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [disc.catchment_zones, disc.competitor_stores,
                                 disc.zone_store_proximity, ev.zone_capture_plan,
                                 disc.catchment_radius_sweep])
def test_no_udf_and_no_cartesian(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.01"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_one_scenario_pushes_its_filter_into_scans(spark, data_dir):
    plan = _plan(ev.zone_capture_one_scenario(spark, f"{data_dir}/sf0.01", "u00-0002"))
    assert "PushedFilters: [IsNotNull(scenario_id), EqualTo(scenario_id,u00-0002)" in plan


def test_block_scan_reads_no_outline(spark, data_dir):
    plan = _plan(ev.zone_capture_plan(spark, f"{data_dir}/sf0.01"))
    assert "polygon" not in plan
