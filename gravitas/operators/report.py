"""Reports over the zone capture: matrix, share report, totals and site comparisons.

Sums of captures are taken in exact whole cents (captures are already rounded
to cents), so totals do not depend on the order Spark adds them in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import cents, from_cents
from ..functions.ranking import number_in_order, rank_desc
from .gravity import Evaluation

SID = "scenario_id"
# Keys under which a scenario's zones meet its stores.
GRID_SALTS = 16


def _sum_cents(c: str) -> F.Column:
    """Exact sum of a cents-rounded column; NULL when every value is NULL."""
    return from_cents(F.sum(cents(c)))


def first_zone_ord(cells: DataFrame) -> DataFrame:
    return cells.groupBy(SID, "zone_id").agg(F.min("zone_ord").cast("int").alias("zone_ord"))


def first_store_ord(cells: DataFrame) -> DataFrame:
    return cells.groupBy(SID, "store").agg(F.min("store_ord").cast("int").alias("store_ord"))


def capture_matrix(zone_capture: DataFrame, cells: DataFrame) -> DataFrame:
    """Capture on the full grid of each scenario's input matrix.

    Every zone of the matrix meets every store of it, whether or not the sheet has that cell.
    A cell with no model row is 0.0; a model row with a NULL capture stays NULL.
    Zones match on the raw zone id, so cut-down zones keep their values. The grid is made under
    ``GRID_SALTS`` keys for each scenario, so that a large one is spread over as many tasks.
    """
    got = zone_capture.select(SID, "zone_id", "store", "capture").withColumn("_has", F.lit(True))
    return (
        first_zone_ord(cells).withColumn("_salt", F.pmod(F.xxhash64("zone_id"), F.lit(GRID_SALTS)).cast("int"))
        .join(first_store_ord(cells).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(GRID_SALTS - 1)))), [SID, "_salt"])
        .join(got, [SID, "zone_id", "store"], "left")
        .select(
            SID, "zone_id", "zone_ord", "store", "store_ord",
            F.when(F.col("_has"), F.col("capture")).otherwise(F.lit(0.0)).alias("capture"),
        )
    )


def _guarded_share(x: str, total: str) -> F.Column:
    return F.col(x) / F.when(F.col(total) > 0, F.col(total)).otherwise(F.lit(1.0))


def share_report(zone_capture: DataFrame, cells: DataFrame) -> DataFrame:
    """Per scenario and zone: the candidate first, then rivals nearest first, with shares.

    A share divides by 1 when the zone total is not above 0. Windows are per
    zone, whose size is bounded by the stores weighted in it.
    """
    zone = Window.partitionBy(SID, "zone_id")
    order = zone.orderBy(
        F.col("is_candidate").desc(), F.col("distance_km").asc_nulls_last(), F.col("store")
    )
    return (
        zone_capture.join(first_zone_ord(cells), [SID, "zone_id"])
        .withColumn("row_in_zone", F.row_number().over(order).cast("int"))
        .withColumn("total_sales_area", F.coalesce(F.sum("sales_area").over(zone), F.lit(0.0)))
        .withColumn(
            "total_capture",
            F.coalesce(from_cents(F.sum(cents("capture")).over(zone)), F.lit(0.0)),
        )
        .select(
            SID, "zone_ord", "row_in_zone", "zone_label", "store", "sales_area",
            "total_sales_area", _guarded_share("sales_area", "total_sales_area").alias(
                "sales_area_share"),
            "effective_factor", "distance_km", "capture",
            _guarded_share("capture", "total_capture").alias("capture_share"),
        )
    )


def zone_totals(zone_capture: DataFrame) -> DataFrame:
    return zone_capture.groupBy(SID, "zone_id").agg(
        F.count(F.lit(1)).alias("stores"),
        F.coalesce(F.sum("sales_area"), F.lit(0.0)).alias("total_sales_area"),
        F.coalesce(_sum_cents("capture"), F.lit(0.0)).alias("total_capture"),
    )


def store_capture_totals(zone_capture: DataFrame) -> DataFrame:
    return zone_capture.groupBy(SID, "store").agg(
        _sum_cents("capture").alias("capture"),
        F.count("capture").alias("zones"),
        F.max("is_candidate").alias("is_candidate"),
    )


def candidate_capture_summary(zone_capture: DataFrame) -> DataFrame:
    """Per scenario: the candidate's capture, all capture, the candidate's share and zone count."""
    cand = F.when(F.col("is_candidate"), F.col("capture"))
    agg = zone_capture.groupBy(SID).agg(
        F.coalesce(from_cents(F.sum(cents(cand))), F.lit(0.0)).alias("candidate_capture"),
        _sum_cents("capture").alias("total_capture"),
        F.count_distinct("zone_id").alias("zones"),
    )
    share = F.when(F.col("total_capture") != 0, F.col("candidate_capture") / F.col("total_capture"))
    return agg.select(SID, "candidate_capture", "total_capture", share.alias("candidate_share"),
                      "zones")


def site_ranking(summary: DataFrame) -> DataFrame:
    """Sites ranked by candidate capture, largest first; ties share a rank."""
    ranked = rank_desc(summary.select(SID, "candidate_capture"), "candidate_capture", "site_rank")
    return ranked.select(SID, "candidate_capture", "site_rank")


def format_capture_share(zone_capture: DataFrame, master: DataFrame) -> DataFrame:
    """Captured spend per scenario by store format; the candidate is its own group."""
    fmt = master.select("store", F.col("format").alias("_fmt"))
    rows = zone_capture.join(fmt, "store", "left").withColumn(
        "format", F.when(F.col("is_candidate"), F.lit(None).cast("string")).otherwise(F.col("_fmt"))
    )
    groups = rows.groupBy(SID, "is_candidate", "format").agg(
        F.coalesce(F.sum(cents("capture")), F.lit(0)).alias("_c")
    )
    # A scenario has a few formats: its total is taken over the groups, not over the rows again.
    total = F.sum("_c").over(Window.partitionBy(SID))
    return groups.withColumn("_t", total).select(
        SID, "is_candidate", "format", from_cents("_c").alias("capture"),
        F.when(F.col("_t") != 0, F.col("_c") / F.col("_t")).alias("share"),
    )


def competitor_impact(evaluation: Evaluation) -> DataFrame:
    """Spend each rival loses to the candidate: the model with and without the candidate.

    Without the candidate's weights, every other pair keeps its utility and only
    the block totals drop by the candidate's utility, so both runs come from one
    pass over the block-store pairs. Zone captures are rounded as in the model
    before they are summed per store.
    """
    pairs = evaluation.block_capture_both_ways.filter(~F.col("is_candidate_row"))
    per_zone = pairs.groupBy(SID, "zone_id", "store").agg(
        F.sum(cents("capture")).alias("_w"), F.sum(cents("capture_without")).alias("_wo"))
    per_store = per_zone.groupBy(SID, "store").agg(
        F.coalesce(F.sum("_w"), F.lit(0)).alias("_w"),
        F.coalesce(F.sum("_wo"), F.lit(0)).alias("_wo"))
    return per_store.select(
        SID, "store", from_cents("_w").alias("capture_with"),
        from_cents("_wo").alias("capture_without"),
        from_cents(F.col("_wo") - F.col("_w")).alias("loss"),
    )


def allocation_balance(block_capture: DataFrame) -> DataFrame:
    """Per scenario and block: spend against the sum of its store captures."""
    spend = (
        block_capture.select(SID, "block_id", "zone_id", "spend").distinct()
        .groupBy(SID, "block_id").agg(F.sum("spend").alias("spend"))
    )
    alloc = block_capture.groupBy(SID, "block_id").agg(
        F.coalesce(_sum_cents("capture"), F.lit(0.0)).alias("allocated"),
        F.count("capture").alias("stores"),
    )
    return alloc.join(spend, [SID, "block_id"]).select(
        SID, "block_id", "spend", "allocated", "stores",
        (F.col("allocated") - F.col("spend")).alias("gap"),
    )


def select_scenario(df: DataFrame, scenario_id: str) -> DataFrame:
    """One scenario's rows; on a Parquet source the filter reaches the scan."""
    return df.filter(F.col(SID) == F.lit(scenario_id))


def order_capture(zone_capture: DataFrame) -> DataFrame:
    """Zone capture with ``line``, the row's number in its scenario's reading order: by zone,
    distance (missing first) and store."""
    order = ["zone_id", F.col("distance_km").asc_nulls_first(), "store"]
    return number_in_order(zone_capture, [SID], order, "line").withColumn("line", F.col("line").cast("int"))


# Upper edges in metres of the distance rings of a trade-area breakdown.
RING_EDGES_M = (500.0, 1000.0, 1500.0, 2000.0, 3000.0)


def trade_area_rings(block_capture: DataFrame, edges_m=RING_EDGES_M) -> DataFrame:
    """The candidate's capture by distance ring from the site, with the cumulative share.

    A block falls in the first ring whose upper edge exceeds its rounded distance
    to the candidate; blocks beyond the last edge form an open ring (upper edge
    NULL). The primary trade area is read off where the cumulative share passes
    the analyst's threshold. Rings with no capture are not listed.
    """
    edges = [float(e) for e in edges_m]
    ring = F.lit(None).cast("double")
    for e in reversed(edges):
        ring = F.when(F.col("distance_m") < e, F.lit(e)).otherwise(ring)
    lower = F.lit(0.0)
    for a, b in zip(edges, edges[1:]):
        lower = F.when(F.col("ring_upper_m") == b, F.lit(a)).otherwise(lower)
    lower = F.when(F.col("ring_upper_m").isNull(), F.lit(edges[-1])).otherwise(lower)
    rows = (
        block_capture.filter(F.col("is_candidate") & F.col("capture").isNotNull())
        .withColumn("ring_upper_m", ring)
        .groupBy(SID, "ring_upper_m")
        .agg(F.count(F.lit(1)).alias("blocks"), F.sum(cents("capture")).alias("_c"))
    )
    order = Window.partitionBy(SID).orderBy(F.col("ring_upper_m").asc_nulls_last())
    total = F.sum("_c").over(Window.partitionBy(SID))
    running = F.sum("_c").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return rows.select(
        SID, lower.alias("ring_lower_m"), "ring_upper_m", "blocks",
        from_cents("_c").alias("capture"),
        F.when(total != 0, running / total).alias("cumulative_share"),
    )


def zone_penetration(zone_capture: DataFrame, effective_blocks: DataFrame) -> DataFrame:
    """Per scenario and zone: the candidate's capture against the zone's effective spend.

    ``penetration`` is the candidate's capture over the spend of the zone's
    effective blocks (NULL when that spend is not above 0); ``fair_share`` is one
    over the number of stores in the zone, the share an undifferentiated store
    would get.
    """
    spend = effective_blocks.groupBy(SID, "zone_id").agg(F.sum("spend").alias("zone_spend"))
    zc = zone_capture.groupBy(SID, "zone_id").agg(
        F.coalesce(from_cents(F.sum(cents(F.when(F.col("is_candidate"), F.col("capture"))))),
                   F.lit(0.0)).alias("candidate_capture"),
        F.count(F.lit(1)).alias("stores"),
    )
    return zc.join(spend, [SID, "zone_id"]).select(
        SID, "zone_id", "zone_spend", "candidate_capture",
        F.when(F.col("zone_spend") > 0, F.col("candidate_capture") / F.col("zone_spend"))
        .alias("penetration"),
        (F.lit(1.0) / F.col("stores")).alias("fair_share"),
    )
