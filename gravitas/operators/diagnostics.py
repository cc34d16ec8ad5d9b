"""Checks that explain or block a scenario's evaluation before and after the model runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import distance_m
from .gravity import Evaluation
from .weights import candidates, positive

SID = "scenario_id"


def zero_distance_pairs(evaluation: Evaluation) -> DataFrame:
    """Block-store pairs whose distance rounds to 0 m and would fail the split."""
    return (
        evaluation.pair_distances.filter(F.col("distance_m") == 0.0)
        .select(SID, "zone_id", "block_id", "store").distinct()
    )


def missing_factor_stores(evaluation: Evaluation) -> DataFrame:
    """Weighted stores whose capture is NULL: unknown to the master, or with no factor."""
    st = evaluation.scenario_stores.select(SID, "store", "factor").withColumn("_known", F.lit(True))
    reason = (
        F.when(F.col("_known").isNull(), F.lit("not_in_master"))
        .when(F.col("factor").isNull(), F.lit("no_factor"))
    )
    return (
        evaluation.weights.select(SID, "store").distinct()
        .join(st, [SID, "store"], "left")
        .select(SID, "store", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def zones_without_blocks(evaluation: Evaluation) -> DataFrame:
    return evaluation.scenario_zones.join(
        evaluation.effective_blocks.select(SID, "zone_id"), [SID, "zone_id"], "left_anti"
    )


def block_filter_effect(evaluation: Evaluation) -> DataFrame:
    """For each cut-down weighted zone: blocks and spend before and after the filter."""
    listed = evaluation.filter_in_force.select(SID, "block_id").distinct().withColumn(
        "_kept", F.lit(True)
    )
    zones = evaluation.scenario_zones.join(
        evaluation.partial_zones, [SID, "zone_id"], "left_semi"
    )
    rows = (
        evaluation.zone_blocks.join(zones, "zone_id")
        .join(listed, [SID, "block_id"], "left")
    )
    kept = F.col("_kept").isNotNull()
    return rows.groupBy(SID, "zone_id").agg(
        F.count(F.lit(1)).alias("blocks_all"),
        F.count(F.when(kept, F.lit(1))).alias("blocks_kept"),
        F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend_all"),
        F.coalesce(F.sum(F.when(kept, F.col("spend"))), F.lit(0.0)).alias("spend_kept"),
    )


def relocations(cells: DataFrame, master: DataFrame, sites: DataFrame) -> DataFrame:
    """Scenarios whose candidate carries an existing store's name, and how far it moves."""
    old = master.select("store", F.col("lon").alias("old_lon"), F.col("lat").alias("old_lat"))
    new = sites.select(SID, F.col("lon").alias("new_lon"), F.col("lat").alias("new_lat"))
    return (
        candidates(cells).withColumnRenamed("candidate", "store")
        .join(old, "store")
        .join(new, SID, "left")
        .select(SID, "store", "old_lon", "old_lat", "new_lon", "new_lat",
                distance_m("old_lon", "old_lat", "new_lon", "new_lat").alias("moved_m"))
    )


def scenario_input_validation(cells: DataFrame, sites: DataFrame, factors: DataFrame,
                              stores: DataFrame) -> DataFrame:
    """One row per input problem of a scenario that has matrix cells.

    Findings: a missing site, no zone the candidate serves, matrix stores
    unknown to the store table, stores with no usable or with conflicting
    factors, zone rows pasted twice, and negative or NaN weights.
    """
    scen = cells.select(SID).distinct()
    none = F.lit(None).cast("string")

    no_site = scen.join(sites.select(SID), SID, "left_anti").select(
        SID, F.lit("no_site").alias("issue"), none.alias("subject"))
    served = cells.filter((F.col("store_ord") == 0) & positive()).select(SID).distinct()
    no_zone = scen.join(served, SID, "left_anti").select(
        SID, F.lit("no_candidate_zone").alias("issue"), none.alias("subject"))
    unknown = (
        cells.filter(F.col("store_ord") >= 1).select(SID, "store").distinct()
        .join(stores.select("store").distinct(), "store", "left_anti")
        .select(SID, F.lit("unknown_store").alias("issue"), F.col("store").alias("subject"))
    )
    with_factor = factors.filter(F.col("factor").isNotNull()).select(SID, "store").distinct()
    missing = (
        cells.select(SID, "store").distinct()
        .join(with_factor, [SID, "store"], "left_anti")
        .select(SID, F.lit("missing_factor").alias("issue"), F.col("store").alias("subject"))
    )
    conflicting = (
        factors.filter(F.col("factor").isNotNull())
        .join(scen, SID, "left_semi")
        .groupBy(SID, "store").agg(F.count_distinct("factor").alias("_n"))
        .filter(F.col("_n") >= 2)
        .select(SID, F.lit("conflicting_factor").alias("issue"), F.col("store").alias("subject"))
    )
    repeated = (
        cells.groupBy(SID, "zone_id").agg(F.count_distinct("zone_ord").alias("_n"))
        .filter(F.col("_n") >= 2)
        .select(SID, F.lit("repeated_zone").alias("issue"), F.col("zone_id").alias("subject"))
    )
    bad = (
        cells.filter((F.col("weight") < 0) | F.isnan("weight"))
        .select(SID, F.lit("bad_weight").alias("issue"), F.col("zone_id").alias("subject"))
        .distinct()
    )
    return (
        no_site.unionByName(no_zone).unionByName(unknown).unionByName(missing)
        .unionByName(conflicting).unionByName(repeated).unionByName(bad)
    )


def matrix_edit_diff(incidence: DataFrame, cells: DataFrame) -> DataFrame:
    """Cells where the edited matrix departs from the discovery matrix."""
    keys = [SID, "zone_id", "store"]
    disc = incidence.join(cells.select(SID).distinct(), SID, "left_semi").select(
        *keys, F.col("linked").alias("discovered"), F.lit(True).alias("_d"))
    edit = (
        cells.filter(F.col("store_ord") >= 1)
        .groupBy(*keys)
        .agg(F.min(F.when(~F.isnan("weight"), F.col("weight"))).alias("edited"))
        .withColumn("_e", F.lit(True))
    )
    status = (
        F.when(F.col("_e").isNull(), F.lit("only_discovered"))
        .when(F.col("_d").isNull(), F.lit("only_edited"))
        .when(F.col("edited").isNull() | (F.col("discovered").cast("double") != F.col("edited")),
              F.lit("changed"))
    )
    return (
        disc.join(edit, keys, "full")
        .select(*keys, "discovered", "edited", status.alias("status"))
        .filter(F.col("status").isNotNull())
    )
