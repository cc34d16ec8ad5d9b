"""From the analyst's edited matrix to model weights and scenario factors.

The matrix arrives in long form, one row per cell: ``(scenario_id, zone_id,
zone_ord, store, store_ord, weight)``, with the candidate in column 0. A weight
is a raw multiplier; zero, negative, blank (NULL) and NaN cells carry no weight.
Spark orders NaN above every number, so ``weight > 0`` alone would keep NaN.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SID = "scenario_id"


def positive(w: str | Column = "weight") -> Column:
    w = F.col(w) if isinstance(w, str) else w
    return F.coalesce((w > 0) & ~F.isnan(w), F.lit(False))


def candidates(cells: DataFrame) -> DataFrame:
    """The candidate store name of each scenario: the store of its column 0."""
    return cells.filter(F.col("store_ord") == 0).groupBy(SID).agg(F.min("store").alias("candidate"))


def candidate_zones(cells: DataFrame) -> DataFrame:
    """Zones whose candidate cell has a positive weight, with the zone's first row position."""
    served = cells.filter((F.col("store_ord") == 0) & positive()).select(SID, "zone_id").distinct()
    first_ord = cells.groupBy(SID, "zone_id").agg(F.min("zone_ord").alias("zone_ord"))
    return first_ord.join(served, [SID, "zone_id"], "left_semi").select(
        SID, "zone_id", F.col("zone_ord").cast("int")
    )


def _kept_pairs(cells: DataFrame) -> DataFrame:
    """Per scenario, zone and store: its positive cells, for the zones the candidate serves.

    Cells are hash-partitioned once by scenario and zone; the per-store grouping
    and the per-zone "served" test then both run inside those partitions. A
    zone's cells are bounded by the stores of one sheet row.
    """
    pos = positive()
    per_store = (
        cells.repartition(SID, "zone_id")
        .groupBy(SID, "zone_id", "store")
        .agg(
            F.count(F.when(pos, F.lit(1))).alias("cells"),
            F.min(F.when(pos, F.col("weight"))).alias("weight_min"),
            F.max(F.when(pos, F.col("weight"))).alias("weight_max"),
            F.max((F.col("store_ord") == 0) & pos).alias("_serves"),
        )
    )
    served = F.max("_serves").over(Window.partitionBy(SID, "zone_id"))
    return (
        per_store.withColumn("_served", served)
        .filter(F.col("_served") & (F.col("cells") > 0))
        .drop("_serves", "_served")
    )


def prepare_weights(cells: DataFrame) -> DataFrame:
    """One weight per scenario, zone and store; a zone row pasted twice keeps the minimum."""
    return _kept_pairs(cells).select(SID, "zone_id", "store", F.col("weight_min").alias("weight"))


def repeated_weight_cells(cells: DataFrame) -> DataFrame:
    """Zone-store pairs with two or more kept cells, the winning and the largest weight."""
    return _kept_pairs(cells).filter(F.col("cells") >= 2).select(
        SID, "zone_id", "store", "cells", "weight_min", "weight_max")


def scenario_factors(factors: DataFrame) -> DataFrame:
    """The factor of each scenario and store name, NULL unless it is unambiguous.

    Exact repeats count once. A NULL factor, or two different rows for the same
    name, give NULL: the store then stays in the model with a NULL capture.
    """
    return factors.groupBy(SID, "store").agg(
        F.when(
            (F.count_distinct("factor") == 1) & (F.count(F.lit(1)) == F.count("factor")),
            F.min("factor"),
        ).alias("factor")
    )


def conflicting_factors(factors: DataFrame) -> DataFrame:
    """All rows of the scenario and store names whose factor is ambiguous: different values, or a
    value and NULL."""
    values = F.count_distinct("factor") + F.max(F.col("factor").isNull().cast("int"))
    keys = factors.groupBy(SID, "store").agg(values.alias("_values")).filter("_values >= 2")
    return factors.join(keys.drop("_values"), [SID, "store"], "left_semi")
