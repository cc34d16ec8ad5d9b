"""Per-scenario replace, versioned tables and resumable runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gravitas.sources.sinks import (Run, VersionedTable, export, read_scenario, replace_if_nonempty, replace_scenario_rows, write_by_scenario)
from gravitas.sources.tables import WEIGHTS, load_upload

OLD = [("a", "z1", "s1", 1.0), ("b", "z1", "s1", 1.0), ("c", "z9", "s9", 0.5)]


def test_replace_clears_a_scenario_with_no_rows(spark):
    old = spark.createDataFrame(OLD, WEIGHTS)
    new = spark.createDataFrame([("a", "z2", "s2", 0.5)], WEIGHTS)
    ids = spark.createDataFrame([("a",), ("b",)], "scenario_id string")
    got = sorted(map(tuple, replace_scenario_rows(old, new, ids).collect()))
    assert got == [("a", "z2", "s2", 0.5), ("c", "z9", "s9", 0.5)]


def test_empty_upload_keeps_old_rows(spark):
    old = spark.createDataFrame(OLD, WEIGHTS)
    empty = spark.createDataFrame([], WEIGHTS)
    assert sorted(map(tuple, replace_if_nonempty(old, empty).collect())) == sorted(OLD)


def test_versioned_table_round_trip(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/weights", WEIGHTS)
    assert table.read().count() == 0
    assert table.publish(spark.createDataFrame(OLD, WEIGHTS)) == 0
    v = table.replace_scenarios(spark.createDataFrame([("b", "z3", "s3", 2.0)], WEIGHTS),
                                spark.createDataFrame([("b",)], "scenario_id string"))
    assert v == 1
    got = sorted(map(tuple, table.read().collect()))
    assert got == [("a", "z1", "s1", 1.0), ("b", "z3", "s3", 2.0), ("c", "z9", "s9", 0.5)]


def test_a_table_can_become_empty(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/weights", WEIGHTS)
    table.publish(spark.createDataFrame(OLD[:1], WEIGHTS))
    table.replace_scenarios(spark.createDataFrame([], WEIGHTS), spark.createDataFrame([("a",)], "scenario_id string"))
    assert table.read().collect() == []


def test_restarted_run_skips_finished_steps_and_the_next_run_starts_afresh(spark, scratch):
    calls = []

    def make(n, fail=False):
        calls.append(n)
        if fail:
            raise RuntimeError("stopped")
        return spark.createDataFrame([(n,)], "n int")

    run = Run(spark, f"{scratch}/run")
    run.table("one", lambda: make(1))
    with pytest.raises(RuntimeError):
        run.table("two", lambda: make(2, fail=True))
    run = Run(spark, f"{scratch}/run")
    assert [run.table("one", lambda: make(10)).first().n, run.table("two", lambda: make(2)).first().n] == [1, 2]
    run.finish()
    assert Run(spark, f"{scratch}/run").table("one", lambda: make(3)).first().n == 3
    assert calls == [1, 2, 2, 3]


def test_one_large_scenario_is_written_by_several_tasks(spark, scratch):
    rows = spark.range(400_000).select(F.lit("big").alias("scenario_id"), F.sha2(F.col("id").cast("string"), 256).alias("zone_id"),
                                       F.lit("s").alias("store"), F.lit(1.0).alias("weight"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "1m")
    try:
        write_by_scenario(rows.repartition(8), f"{scratch}/t")
    finally:
        spark.conf.set(size, before)
    assert len(spark.read.parquet(f"{scratch}/t").inputFiles()) > 1


def test_csv_upload_is_tagged_and_typed(spark, scratch):
    # A made-up factor sheet with a blank cell.
    with open(f"{scratch}/factors.csv", "w") as f:
        f.write("store,factor\nS1,1.5\nS2,\n")
    rows = load_upload(spark, f"{scratch}/factors.csv", "factors", scenario_id="u1", fmt="csv")
    assert [tuple(r) for r in rows.collect()] == [("u1", "S1", 1.5), ("u1", "S2", None)]


def test_export_writes_one_folder_per_scenario(spark, scratch):
    export(spark.createDataFrame(OLD, WEIGHTS), f"{scratch}/out", "csv")
    back = spark.read.option("header", True).csv(f"{scratch}/out")
    assert sorted(r.scenario_id for r in back.collect()) == ["a", "b", "c"]


def test_bucketed_result_reads_back_one_scenario(spark, scratch):
    rows = [(f"s{i}", "z", "st", float(i)) for i in range(50)]
    write_by_scenario(spark.createDataFrame(rows, WEIGHTS), f"{scratch}/t", buckets=8)
    got = read_scenario(spark, f"{scratch}/t", "s17", buckets=8)
    assert [tuple(r) for r in got.collect()] == [("s17", "z", "st", 17.0)]
    assert spark.read.parquet(f"{scratch}/t").count() == 50
