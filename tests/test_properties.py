"""Model properties: balance, scenario independence, scale invariance, partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from gravitas.operators.gravity import Evaluation
from gravitas.operators.report import allocation_balance
from gravitas.sources.tables import Inputs


def _ev(spark, root, **kw):
    t = Inputs(spark, root)
    tables = dict(blocks=t.blocks, stores=t.stores, sites=t.sites, cells=t.matrix_cells,
                  factors=t.factors, block_filter=t.block_filter)
    tables.update(kw)
    return Evaluation(tables["blocks"], tables["stores"], tables["sites"], tables["cells"],
                      tables["factors"], tables["block_filter"])


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_captures_add_up_to_spend(spark, data_dir):
    """Where no capture of a block is NULL, captures sum to its spend within half a cent each."""
    bc = _ev(spark, f"{data_dir}/sf0.01").block_capture
    with_null = bc.filter(F.col("capture").isNull()).select("scenario_id", "block_id").distinct()
    bal = allocation_balance(bc).join(with_null, ["scenario_id", "block_id"], "left_anti")
    bad = bal.filter(F.abs("gap") > F.col("stores") * 0.005 + 1e-6)
    assert bad.count() == 0
    assert bal.count() > 0


def test_scenario_alone_equals_batch(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    t = Inputs(spark, root)
    batch = _ev(spark, root).zone_capture
    for sid in [r.scenario_id for r in t.matrix_cells.select("scenario_id").distinct().collect()]:
        one = F.col("scenario_id") == sid
        alone = _ev(spark, root, sites=t.sites.filter(one), cells=t.matrix_cells.filter(one),
                    factors=t.factors.filter(one), block_filter=t.block_filter.filter(one))
        assert _rows(alone.zone_capture) == _rows(batch.filter(one))


def test_scaling_factors_changes_only_rounding(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    t = Inputs(spark, root)
    base = {(r.scenario_id, r.zone_id, r.store): r.capture
            for r in _ev(spark, root).zone_capture.collect()}
    scaled = _ev(spark, root, factors=t.factors.withColumn("factor", F.col("factor") * 3.0))
    for r in scaled.zone_capture.collect():
        b = base[(r.scenario_id, r.zone_id, r.store)]
        if b is None:
            assert r.capture is None
        else:
            assert abs(r.capture - b) < 0.01 * 60


def test_result_does_not_depend_on_partitioning(spark, data_dir):
    root = f"{data_dir}/odd"
    t = Inputs(spark, root)
    a = _rows(_ev(spark, root).zone_capture)
    b = _rows(_ev(spark, root, blocks=t.blocks.repartition(7), cells=t.matrix_cells.repartition(3))
              .zone_capture)
    assert a == b


def test_discovery_of_one_scenario_equals_batch(spark, data_dir):
    from gravitas.operators.discovery import Discovery

    root = f"{data_dir}/odd"
    t = Inputs(spark, root)
    batch = Discovery(t.blocks, t.stores, t.store_zones, t.sites, t.format_selection)
    for sid in [r.scenario_id for r in t.sites.select("scenario_id").collect()]:
        one = F.col("scenario_id") == sid
        alone = Discovery(t.blocks, t.stores, t.store_zones, t.sites.filter(one),
                          t.format_selection.filter(one))
        assert _rows(alone.incidence_matrix) == _rows(batch.incidence_matrix.filter(one))
        assert _rows(alone.factor_sheet) == _rows(batch.factor_sheet.filter(one))
