"""Site evaluation: split each block's spend among stores by attraction over distance.

For block ``b`` of zone ``z`` and a store ``s`` weighted in that zone::

    distance_m(b, s) = round(great_circle(b, s), 2)
    utility(b, s)    = factor(s) * weight(z, s) / distance_m(b, s)
    capture(b, s)    = round(spend(b) * utility(b, s) / sum_t utility(b, t), 2)
    capture(z, s)    = round(sum_b capture(b, s), 2)

This is Huff's gravity model with distance exponent 1. Every scenario of the
matrix is evaluated in one plan: scenario keys are part of every join, group
and window key. A store with no factor, or unknown to the master, keeps its row
with a NULL capture while the others share all the spend. A rounded distance of
0 m fails the job with an error naming the scenario, block and store.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import cents, distance_m, from_cents, round_half_up
from ..sources.tables import BLOCK_COLS
from .masters import store_master
from .uploads import block_filter_in_force
from .weights import candidates, prepare_weights, scenario_factors

SID = "scenario_id"
# Character appended to the label of a zone the block filter cuts down.
PARTIAL_MARK = '"'


def partial_zones(blocks: DataFrame, filter_in_force: DataFrame) -> DataFrame:
    """Zones holding a block whose id exactly equals a listed id; unknown ids are ignored."""
    return (
        blocks.select("block_id", "zone_id").filter(F.col("zone_id").isNotNull())
        .join(filter_in_force.select(SID, "block_id"), "block_id")
        .select(SID, "zone_id").distinct()
    )


def zero_distance_error() -> F.Column:
    return F.raise_error(F.concat(
        F.lit("rounded block-store distance is 0 m: scenario="), F.coalesce(F.col(SID), F.lit("")),
        F.lit(" block="), F.coalesce(F.col("block_id"), F.lit("")),
        F.lit(" store="), F.coalesce(F.col("store"), F.lit("")),
    ))


def allocated(total: str) -> F.Column:
    """A store's part of a block's spend, by its part of ``total``; a total of 0 raises an error."""
    error = F.raise_error(F.concat(
        F.lit("no store of a block has any utility: scenario="), F.coalesce(F.col(SID), F.lit("")),
        F.lit(" block="), F.coalesce(F.col("block_id"), F.lit(""))))
    divisor = F.when(F.col(total) == 0.0, error.cast("double")).otherwise(F.col(total))
    return round_half_up(F.col("spend") * F.col("utility") / divisor, 2)


def with_utility(pairs: DataFrame) -> DataFrame:
    """Block-store pairs with their utility; a 0 m distance raises an error."""
    utility = F.when(F.col("distance_m") == 0.0, zero_distance_error()).otherwise(
        F.col("factor") * F.col("weight") / F.col("distance_m")
    )
    return pairs.withColumn("utility", utility.cast("double"))


def split_spend(pairs: DataFrame) -> DataFrame:
    """Each pair's capture: its utility's part of the block's spend in the scenario."""
    total = F.sum("utility").over(Window.partitionBy(SID, "block_id"))
    return with_utility(pairs).withColumn("total_utility", total).withColumn(
        "capture", allocated("total_utility"))


class Evaluation:
    """Lazy DataFrames of the evaluation step for every scenario with matrix cells."""

    def __init__(self, blocks: DataFrame, stores: DataFrame, sites: DataFrame,
                 cells: DataFrame, factors: DataFrame, block_filter: DataFrame, *,
                 weights: DataFrame | None = None, min_distance_m: float | None = None):
        """``weights`` may be given as an already written table. ``min_distance_m`` (off by
        default) raises shorter block-store distances to that floor instead of failing on
        a 0 m distance."""
        self.min_distance_m = min_distance_m
        self.blocks = blocks
        self.stores = stores
        self.sites = sites
        self.cells = cells
        self.factors = factors
        self.block_filter = block_filter
        self._weights = weights

    # ---- inputs -----------------------------------------------------------------

    @cached_property
    def master(self) -> DataFrame:
        return store_master(self.stores)

    @cached_property
    def weights(self) -> DataFrame:
        """Positive weights of the zones each candidate serves."""
        if self._weights is not None:
            return self._weights
        return prepare_weights(self.cells)

    @cached_property
    def candidates(self) -> DataFrame:
        """Candidate name of each scenario that has weights."""
        return candidates(self.cells).join(self.weights.select(SID).distinct(), SID, "left_semi")

    @cached_property
    def scenario_zones(self) -> DataFrame:
        return self.weights.select(SID, "zone_id").distinct()

    @cached_property
    def filter_in_force(self) -> DataFrame:
        return block_filter_in_force(self.block_filter)

    @cached_property
    def zone_blocks(self) -> DataFrame:
        """Distinct block rows (outline ignored) of zones weighted in any scenario.

        Rows are cut to the weighted zones first, collapsed map-side, then
        hash-partitioned by block id. The per-scenario fan-out and the block
        utility totals downstream reuse that partitioning without a shuffle.
        """
        zone_ids = self.scenario_zones.select("zone_id").distinct()
        # An explicit count: the rows are few but each fans out to every weighted
        # store downstream, so adaptive coalescing must not fold them into one task.
        parts = int(self.blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return (
            self.blocks.join(zone_ids, "zone_id", "left_semi")
            .select(*BLOCK_COLS)
            .distinct()
            .repartition(parts, "block_id")
        )

    @cached_property
    def partial_zones(self) -> DataFrame:
        """Zones touched by a scenario's block filter (all zones, weighted or not)."""
        return partial_zones(self.blocks, self.filter_in_force)

    @cached_property
    def effective_blocks(self) -> DataFrame:
        """Block rows each scenario evaluates.

        Whole weighted zones, except zones the scenario's filter touches, where
        only listed blocks stay. Partial zones are found among weighted zones
        only, which is all this step needs.
        """
        zb = self.zone_blocks
        listed = self.filter_in_force.select(SID, "block_id").distinct().withColumn(
            "listed", F.lit(True)
        )
        partial = partial_zones(zb, self.filter_in_force).withColumn("is_partial", F.lit(True))
        return (
            zb.join(self.scenario_zones, "zone_id")
            .join(partial, [SID, "zone_id"], "left")
            .join(listed, [SID, "block_id"], "left")
            .withColumn("is_partial", F.coalesce("is_partial", F.lit(False)))
            .filter(~F.col("is_partial") | F.col("listed").isNotNull())
            .select(SID, *BLOCK_COLS, "is_partial")
        )

    @cached_property
    def effective_centroids(self) -> DataFrame:
        has_xy = F.col("lon").isNotNull() & F.col("lat").isNotNull()
        return (
            self.effective_blocks.filter(has_xy)
            .groupBy(SID, "zone_id")
            .agg(F.avg("lon").alias("lon"), F.avg("lat").alias("lat"),
                 F.count(F.lit(1)).alias("blocks"))
        )

    @cached_property
    def scenario_stores(self) -> DataFrame:
        """Weighted master stores plus the candidate at the site; the candidate replaces a namesake."""
        weighted = self.weights.select(SID, "store").distinct()
        incumbents = (
            weighted.join(self.candidates, SID)
            .filter(F.col("store") != F.col("candidate"))
            .join(self.master.select("store", "lon", "lat", "sales_area"), "store")
            .select(SID, "store", "lon", "lat", "sales_area", F.lit(False).alias("is_candidate"))
        )
        cand = self.candidates.join(self.sites.select(SID, "lon", "lat", "sales_area"), SID).select(
            SID, F.col("candidate").alias("store"), "lon", "lat", "sales_area",
            F.lit(True).alias("is_candidate"),
        )
        return (
            incumbents.unionByName(cand)
            .join(scenario_factors(self.factors), [SID, "store"], "left")
            .select(SID, "store", "lon", "lat", "sales_area", "factor", "is_candidate")
        )

    # ---- the model ----------------------------------------------------------------

    @cached_property
    def pair_distances(self) -> DataFrame:
        """One row per weight and effective block of its zone, with the rounded distance."""
        st = self.scenario_stores.select(
            SID, "store", F.col("lon").alias("s_lon"), F.col("lat").alias("s_lat"), "factor",
            "sales_area", "is_candidate",
        )
        d = round_half_up(distance_m("lon", "lat", "s_lon", "s_lat"), 2)
        if self.min_distance_m is not None:
            # Opt-in floor: a store on top of a block is treated as this far away.
            # ``when`` keeps a NULL distance NULL, where ``greatest`` would not.
            floor = F.lit(float(self.min_distance_m))
            d = F.when(d < floor, floor).otherwise(d)
        # Stores meet the weights first: that table is small next to its product with the blocks.
        weighted = self.weights.join(st, [SID, "store"], "left")
        return self.effective_blocks.join(weighted, [SID, "zone_id"]).withColumn("distance_m", d)

    @cached_property
    def pairs(self) -> DataFrame:
        """:attr:`pair_distances` with the utility; a 0 m distance raises an error."""
        return with_utility(self.pair_distances)

    @cached_property
    def block_capture(self) -> DataFrame:
        return split_spend(self.pair_distances)

    @cached_property
    def block_capture_both_ways(self) -> DataFrame:
        """Block captures with the candidate, and as they would be without it.

        Removing the candidate's weights changes only each block's utility
        total, which then sums the other stores. One window yields both totals,
        so both runs share one fan-out.
        """
        block = Window.partitionBy(SID, "block_id")
        is_cand = F.coalesce(F.col("store") == F.col("_candidate"), F.lit(False))
        total_without = F.sum(F.when(~is_cand, F.col("utility"))).over(block)
        names = self.candidates.select(SID, F.col("candidate").alias("_candidate"))
        return (
            self.block_capture.join(names, SID, "left")
            .withColumn("is_candidate_row", is_cand)
            .withColumn("total_without", total_without)
            .withColumn(
                "capture_without",
                F.when(~F.col("is_candidate_row"), allocated("total_without")),
            )
            .drop("_candidate")
        )

    @cached_property
    def block_utility_totals(self) -> DataFrame:
        return self.pairs.groupBy(SID, "block_id").agg(
            F.sum("utility").alias("total_utility"), F.count(F.lit(1)).alias("pairs")
        )

    @cached_property
    def zone_capture(self) -> DataFrame:
        """Capture per scenario, zone and store, with distance, area and effective factor.

        One aggregation over the block captures yields the capture sum (as exact
        cents), and also the zone's effective centroid: every effective block of
        the zone appears once in each of its store groups.
        """
        has_xy = F.col("lon").isNotNull() & F.col("lat").isNotNull()
        agg = self.block_capture.groupBy(SID, "zone_id", "store").agg(
            F.sum(cents("capture")).alias("capture_cents"),
            F.avg(F.when(has_xy, F.col("lon"))).alias("c_lon"),
            F.avg(F.when(has_xy, F.col("lat"))).alias("c_lat"),
            F.first("s_lon").alias("s_lon"),
            F.first("s_lat").alias("s_lat"),
            F.first("sales_area").alias("sales_area"),
            F.first("factor").alias("factor"),
            F.first("weight").alias("weight"),
            F.max(F.col("is_partial").cast("int")).alias("partial"),
        )
        dist_km = round_half_up(distance_m("s_lon", "s_lat", "c_lon", "c_lat") / F.lit(1000.0), 3)
        label = F.when(F.col("partial") == 1, F.concat("zone_id", F.lit(PARTIAL_MARK))).otherwise(
            F.col("zone_id")
        )
        return agg.join(self.candidates, SID, "left").select(
            SID, "zone_id", label.alias("zone_label"), "store",
            from_cents("capture_cents").alias("capture"),
            dist_km.alias("distance_km"),
            "sales_area",
            round_half_up(F.col("factor") * F.col("weight"), 2).alias("effective_factor"),
            F.coalesce(F.col("store") == F.col("candidate"), F.lit(False)).alias("is_candidate"),
        )

    @cached_property
    def zone_store_distance(self) -> DataFrame:
        st = self.scenario_stores.select(SID, "store", F.col("lon").alias("s_lon"),
                                         F.col("lat").alias("s_lat"))
        c = self.effective_centroids.select(SID, "zone_id", F.col("lon").alias("c_lon"),
                                            F.col("lat").alias("c_lat"))
        dist_km = round_half_up(distance_m("s_lon", "s_lat", "c_lon", "c_lat") / F.lit(1000.0), 3)
        return (
            self.weights.join(st, [SID, "store"]).join(c, [SID, "zone_id"])
            .select(SID, "zone_id", "store", dist_km.alias("distance_km"))
        )
