"""The gravity model without an analyst's uploads: today's market, and sites screened on defaults.

All stores weigh 1 in the zones they are linked to, with their point and factor from the master.
A store without coordinates, or without a factor above 0, takes no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import cents, distance_m, from_cents, round_half_up
from ..sources.tables import BLOCK_COLS
from .gravity import SID, split_spend, with_utility
from .weights import positive

# What errors call a site's new store.
NEW_STORE = "new store at the site"


def attracting_stores(master: DataFrame) -> DataFrame:
    """Point and factor of the master's stores that can attract spend."""
    return master.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull() & positive("factor")).select(
        "store", F.col("lon").alias("s_lon"), F.col("lat").alias("s_lat"), "factor")


def distinct_blocks(blocks: DataFrame) -> DataFrame:
    """Distinct block rows (outline ignored) with a zone, hash-partitioned by zone.

    Removing repeats, summing zones and joining stores to zones all reuse that one shuffle.
    """
    return blocks.filter(F.col("zone_id").isNotNull()).select(*BLOCK_COLS).repartition("zone_id").distinct()


def zone_captures(blocks: DataFrame, weighted: DataFrame, *also: str) -> DataFrame:
    """Capture per scenario, zone and store (and the columns ``also``); NULL where no block gives any.

    ``weighted`` has scenario_id, zone_id, store, s_lon, s_lat and factor, all of weight 1.
    """
    distance = round_half_up(distance_m("lon", "lat", "s_lon", "s_lat"), 2)
    pairs = blocks.join(weighted.withColumn("weight", F.lit(1.0)), "zone_id").withColumn("distance_m", distance)
    return split_spend(pairs).groupBy(SID, "zone_id", "store", *also).agg(from_cents(F.sum(cents("capture"))).alias("capture"))


def market_baseline(blocks: DataFrame, links: DataFrame, master: DataFrame) -> DataFrame:
    """What every store captures in each of its zones today, with the zone's spend.

    ``links`` are distinct store-zone pairs. A zone that no store serves has one row without store
    and capture.
    """
    rows = distinct_blocks(blocks)
    weighted = links.join(attracting_stores(master), "store").withColumn(SID, F.lit(None).cast("string"))
    spend = rows.groupBy("zone_id").agg(F.coalesce(F.sum("spend"), F.lit(0.0)).alias("zone_spend"))
    return spend.join(zone_captures(rows, weighted).drop(SID), "zone_id", "left").select("zone_id", "store", "capture", "zone_spend")


def site_screening(blocks: DataFrame, catchment: DataFrame, links: DataFrame, master: DataFrame, sites: DataFrame) -> DataFrame:
    """What a new store with factor 1 would capture at each site, against the stores linked to its zones.

    ``catchment`` has each scenario's zones and ``links`` its linked zone-store pairs. The store
    named like the site's candidate is left out: it moves to the site. One row per scenario with
    a catchment zone.
    """
    zones = catchment.select(SID, "zone_id")
    rivals = (links.join(sites.select(SID, F.col("candidate").alias("_moves")), SID)
              .filter(~F.col("store").eqNullSafe(F.col("_moves"))).drop("_moves").join(attracting_stores(master), "store")
              .withColumn("is_new", F.lit(False)))
    new = zones.join(sites.select(SID, F.col("lon").alias("s_lon"), F.col("lat").alias("s_lat")), SID).select(
        "*", F.lit(NEW_STORE).alias("store"), F.lit(1.0).alias("factor"), F.lit(True).alias("is_new"))
    captures = zone_captures(distinct_blocks(blocks), rivals.unionByName(new), "is_new")
    total = lambda keep: F.coalesce(from_cents(F.sum(cents(F.when(keep, F.col("capture"))))), F.lit(0.0))
    sums = captures.groupBy(SID).agg(total(F.col("is_new")).alias("candidate_capture"), total(F.lit(True)).alias("total_capture"))
    return zones.groupBy(SID).agg(F.count("*").alias("zones")).join(sums, SID, "left").select(
        SID, F.coalesce("candidate_capture", F.lit(0.0)).alias("candidate_capture"),
        F.coalesce("total_capture", F.lit(0.0)).alias("total_capture"),
        F.when(F.col("total_capture") != 0, F.col("candidate_capture") / F.col("total_capture")).alias("candidate_share"), "zones")


def closure_transfer(blocks: DataFrame, links: DataFrame, master: DataFrame) -> DataFrame:
    """Where the spend of each store would go if it alone closed.

    A row for each closed store and each other store on one of its blocks, with the spend that this
    store gains and its share of what the closed one captures today. Spend that no other store
    could take has a row without gaining store. ``links`` are distinct store-zone pairs.

    Without a store of utility c, a block's total falls from t to t - c, so a store that captures
    x there gains x * c / (t - c). Each block's stores are gathered once, and the blocks of a zone
    lie together, so that most pairs of stores are summed before they are shuffled.
    """
    weighted = links.join(attracting_stores(master), "store").select(
        "*", F.lit(None).cast("string").alias(SID), F.lit(1.0).alias("weight"))
    distance = round_half_up(distance_m("lon", "lat", "s_lon", "s_lat"), 2)
    pairs = with_utility(distinct_blocks(blocks).join(weighted, "zone_id").withColumn("distance_m", distance))
    shares = pairs.filter(F.col("utility").isNotNull()).groupBy("block_id", "store").agg(
        F.min("zone_id").alias("zone_id"), F.sum("utility").alias("utility"), F.sum(F.col("spend") * F.col("utility")).alias("pull"))
    markets = shares.groupBy("block_id").agg(
        F.min("zone_id").alias("zone_id"), F.sum("utility").alias("total"),
        F.collect_list(F.struct("store", "utility", "pull")).alias("stores")).hint("rebalance", "zone_id")

    closed = markets.select("total", "stores", F.explode("stores").alias("c"))
    alone = F.size("stores") == 1
    others = F.when(alone, F.col("stores")).otherwise(F.filter("stores", lambda s: s["store"] != F.col("c.store")))
    moves = closed.select("total", "c", alone.alias("alone"), F.explode(others).alias("g")).filter("g.pull is not null")
    today = F.col("g.pull") / F.col("total")
    gains = moves.groupBy(F.col("c.store").alias("closed_store"), F.when(~F.col("alone"), F.col("g.store")).alias("gaining_store")).agg(
        F.sum(F.when(F.col("alone"), today).otherwise(today * F.col("c.utility") / (F.col("total") - F.col("c.utility")))).alias("gain"))
    captured = closed.groupBy(F.col("c.store").alias("closed_store")).agg(F.sum(F.col("c.pull") / F.col("total")).alias("captured"))
    return gains.join(captured, "closed_store").select(
        "closed_store", "gaining_store", "gain", F.when(F.col("captured") != 0, F.col("gain") / F.col("captured")).alias("share"))
