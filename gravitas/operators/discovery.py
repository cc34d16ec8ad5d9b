"""Site discovery: catchment zones, competing stores, factor sheet and starting matrix.

All scenarios of the sites table are discovered in one lazy plan. A zone joins a
scenario's catchment when any of its blocks lies strictly inside the site's
radius; its distance is measured from the plain centroid of all its blocks, so
it may exceed the radius. Competitors are stores within a fixed reach of any
catchment block in the same city (subject to the scenario's format selection),
plus stores linked to a catchment zone.

Scenario-free work (centroids, the block-store proximity join) runs once over
the distinct catchment zones, not once per scenario.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import DEFAULT_CELL_DEG, distance_m, truncate_places
from ..functions.ranking import row_number_by_distance
from .masters import store_master
from .spatial import within_distance
from .uploads import format_selection_in_force

SID = "scenario_id"
# Format value that selects every format, NULL included.
ALL_FORMATS = "--todos--"
# Reach in metres from a catchment block within which a store competes.
PROXIMITY_M = 500.0
# Salts spreading one scenario's zone x competitor product over several join keys.
INCIDENCE_SALTS = 16
# Sites of a shared zone that meet in one join key.
OVERLAP_SLICE = 1000
# Radii in km of the catchment sweep.
SWEEP_RADII_KM = (0.5, 1.0, 1.5, 2.0, 3.0)


def _site_points(sites: DataFrame) -> DataFrame:
    return sites.select(
        SID, F.col("lon").alias("site_lon"), F.col("lat").alias("site_lat"), "radius_km"
    )


def blocks_near_sites(blocks: DataFrame, sites: DataFrame, *, radius_km_col: str = "radius_km",
                      extra_cols: Sequence[str] = (), cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Block rows strictly inside each site's radius: ``distance / 1000 < radius_km``.

    No city condition. Rows keep their repeats; callers make them distinct on
    the columns they need.
    """
    pts = blocks.select("block_id", "zone_id", "lon", "lat", *extra_cols)
    centers = sites.select(SID, "site_lon", "site_lat", radius_km_col)
    return within_distance(
        pts, centers, point_lon="lon", point_lat="lat", center_lon="site_lon",
        center_lat="site_lat", reach_m=F.col(radius_km_col) * F.lit(1000.0),
        keep=lambda d: d / F.lit(1000.0) < F.col(radius_km_col), cell_deg=cell_deg,
    )




class Discovery:
    """Lazy DataFrames of the discovery step for every scenario in ``sites``."""

    def __init__(self, blocks: DataFrame, stores: DataFrame, store_zones: DataFrame,
                 sites: DataFrame, format_selection: DataFrame, *,
                 proximity_m: float = PROXIMITY_M, cell_deg: float = DEFAULT_CELL_DEG,
                 catchment: DataFrame | None = None, competitors: DataFrame | None = None):
        """``catchment`` and ``competitors`` may be given as already written tables."""
        self._catchment = catchment
        self._competitors = competitors
        self.blocks = blocks
        self.stores = stores
        self.store_zones = store_zones
        self.sites = sites
        self.format_selection = format_selection
        self.proximity_m = proximity_m
        self.cell_deg = cell_deg

    @cached_property
    def master(self) -> DataFrame:
        return store_master(self.stores)

    @cached_property
    def site_points(self) -> DataFrame:
        return _site_points(self.sites)

    @cached_property
    def near_block_rows(self) -> DataFrame:
        return blocks_near_sites(self.blocks, self.site_points, extra_cols=["spend"],
                                 cell_deg=self.cell_deg)

    @cached_property
    def blocks_in_radius(self) -> DataFrame:
        """Distinct ``(block_id, zone_id, lon, lat)`` inside each radius, unrounded metres."""
        return self.near_block_rows.select(
            SID, "block_id", "zone_id", "lon", "lat", "distance_m"
        ).distinct()

    @cached_property
    def near_zones(self) -> DataFrame:
        return (
            self.near_block_rows.filter(F.col("zone_id").isNotNull())
            .select(SID, "zone_id").distinct()
        )

    @cached_property
    def zone_ids(self) -> DataFrame:
        """Distinct zone ids in any scenario's catchment: the scenario-free work set."""
        src = self._catchment if self._catchment is not None else self.near_zones
        return src.select("zone_id").distinct()

    @cached_property
    def zone_blocks(self) -> DataFrame:
        """All block rows of catchment zones, repeats included."""
        return self.blocks.join(self.zone_ids, "zone_id", "left_semi")

    @cached_property
    def catchment(self) -> DataFrame:
        """``(scenario_id, zone_id, distance_m)`` of every catchment zone, unranked.

        The steps that only need the zones read this, so they do not carry the
        numbering of the zones.
        """
        if self._catchment is not None:
            return self._catchment.select(SID, "zone_id", "distance_m")
        has_xy = F.col("lon").isNotNull() & F.col("lat").isNotNull()
        centroids = (
            self.zone_blocks.filter(has_xy).groupBy("zone_id")
            .agg(F.avg("lon").alias("c_lon"), F.avg("lat").alias("c_lat"))
        )
        d = distance_m("c_lon", "c_lat", "site_lon", "site_lat")
        return (
            self.near_zones.join(centroids, "zone_id")
            .join(self.site_points, SID)
            .select(SID, "zone_id", truncate_places(d, 2).alias("distance_m"))
        )

    @cached_property
    def catchment_zones(self) -> DataFrame:
        """Catchment zones with ``zone_ord``: nearest centroid first, ties by zone id."""
        if self._catchment is not None:
            return self._catchment
        ranked = row_number_by_distance(self.catchment, SID, "distance_m", "zone_id", "zone_ord")
        return ranked.select(SID, "zone_id", "distance_m", "zone_ord")

    @cached_property
    def catchment_blocks(self) -> DataFrame:
        rows = self.zone_blocks.select("zone_id", "block_id", "lon", "lat", "spend").distinct()
        d = distance_m("lon", "lat", "site_lon", "site_lat")
        inside = F.coalesce(d / F.lit(1000.0) < F.col("radius_km"), F.lit(False))
        return (
            self.catchment.select(SID, "zone_id")
            .join(rows, "zone_id")
            .join(self.site_points, SID)
            .select(SID, "zone_id", "block_id", "lon", "lat", "spend", inside.alias("in_radius"))
        )

    @cached_property
    def proximity(self) -> DataFrame:
        """Scenario-free ``(zone_id, store)`` pairs within reach over catchment blocks."""
        return zone_store_proximity(self.zone_blocks, self.master, self.proximity_m, self.cell_deg)

    @cached_property
    def selection(self) -> DataFrame:
        return format_selection_in_force(self.format_selection)

    @cached_property
    def near_stores(self) -> DataFrame:
        fmt = self.master.select("store", "format")
        cand = (
            self.catchment.select(SID, "zone_id")
            .join(self.proximity.select("zone_id", "store"), "zone_id")
            .select(SID, "store").distinct()
            .join(fmt, "store")
        )
        chosen = self.selection.select(SID, "format")
        wildcard = chosen.filter(F.col("format") == ALL_FORMATS).select(SID).distinct()
        by_format = cand.join(chosen, [SID, "format"], "left_semi")
        by_wildcard = cand.join(wildcard, SID, "left_semi")
        return by_format.unionByName(by_wildcard).select(SID, "store").distinct()

    @cached_property
    def links(self) -> DataFrame:
        """Distinct store-zone links with both ends non-NULL."""
        return (
            self.store_zones.select("store", "zone_id")
            .filter(F.col("store").isNotNull() & F.col("zone_id").isNotNull())
            .distinct()
        )

    @cached_property
    def linked_stores(self) -> DataFrame:
        return (
            self.catchment.select(SID, "zone_id")
            .join(self.links, "zone_id")
            .join(self.master.select("store"), "store", "left_semi")
            .select(SID, "store").distinct()
        )

    @cached_property
    def competitor_names(self) -> DataFrame:
        """Distinct ``(scenario_id, store)`` of the competitors, unranked."""
        if self._competitors is not None:
            return self._competitors.select(SID, "store")
        return self.near_stores.unionByName(self.linked_stores).distinct()

    @cached_property
    def competitor_stores(self) -> DataFrame:
        if self._competitors is not None:
            return self._competitors
        names = self.competitor_names
        d = distance_m("lon", "lat", "site_lon", "site_lat")
        rows = (
            names.join(self.master.select("store", "lon", "lat"), "store")
            .join(self.site_points, SID)
            .select(SID, "store", d.alias("distance_m"))
        )
        ranked = row_number_by_distance(rows, SID, "distance_m", "store", "store_ord",
                                        nulls_first=True)
        return ranked.select(SID, "store", "distance_m", "store_ord")

    @cached_property
    def factor_sheet(self) -> DataFrame:
        return self.competitor_stores.join(self.master.select("store", "factor"), "store").select(
            SID, "store", "factor", "distance_m", "store_ord"
        )

    @cached_property
    def incidence_matrix(self) -> DataFrame:
        """Every catchment zone x competitor of a scenario, 1 where a link exists.

        The product is the requested sheet itself. It is salted: each zone gets
        one of ``INCIDENCE_SALTS`` salts and each competitor row is repeated
        once per salt, so a scenario holding a large share of all rows is spread
        over that many join keys instead of landing in one task.
        """
        flags = self.links.withColumn("linked", F.lit(1))
        zones = self.catchment_zones.withColumn(
            "_salt", F.pmod(F.xxhash64("zone_id"), F.lit(INCIDENCE_SALTS)).cast("int"))
        stores = self.competitor_stores.select(SID, "store", "store_ord").withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(INCIDENCE_SALTS - 1))))
        return (
            zones.join(stores, [SID, "_salt"])
            .join(flags, ["zone_id", "store"], "left")
            .select(SID, "zone_id", "zone_ord", "store", "store_ord",
                    F.coalesce("linked", F.lit(0)).cast("int").alias("linked"))
        )

    @cached_property
    def scenario_links(self) -> DataFrame:
        return (
            self.catchment.select(SID, "zone_id")
            .join(self.links, "zone_id")
            .join(self.competitor_names, [SID, "store"], "left_semi")
            .select(SID, "zone_id", "store")
        )

    @cached_property
    def link_coverage(self) -> DataFrame:
        """Per scenario and competitor: its linked zones, and how many lie in the catchment.

        A competitor linked to many zones outside the catchment, or found only by
        proximity with no link inside it, points at store-zone links to review.
        Links are the distinct non-NULL pairs; counts are partial aggregations.
        """
        per_store = self.links.groupBy("store").agg(F.count(F.lit(1)).alias("linked_zones"))
        inside = (
            self.catchment.select(SID, "zone_id").join(self.links, "zone_id")
            .groupBy(SID, "store").agg(F.count(F.lit(1)).alias("linked_in_catchment"))
        )
        return (
            self.competitor_names.join(per_store, "store", "left")
            .join(inside, [SID, "store"], "left")
            .select(
                SID, "store",
                F.coalesce("linked_zones", F.lit(0)).cast("long").alias("linked_zones"),
                F.coalesce("linked_in_catchment", F.lit(0)).cast("long").alias(
                    "linked_in_catchment"),
                F.when(F.col("linked_zones") > 0,
                       F.coalesce("linked_in_catchment", F.lit(0)) / F.col("linked_zones"))
                .alias("coverage"),
            )
        )

    @cached_property
    def catchment_overlap(self) -> DataFrame:
        """Pairs of scenarios with common catchment zones: their number and spend."""
        spend = (self.zone_blocks.drop("polygon").distinct().groupBy("zone_id")
                 .agg(F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend")))
        return shared_zones(self.catchment.select(SID, "zone_id").distinct(), spend)

    def radius_sweep(self, radii_km: Sequence[float] = SWEEP_RADII_KM) -> DataFrame:
        """Catchment zones, blocks and spend within each radius of a fixed list.

        One distance join at the largest radius serves every radius.
        """
        radii = [float(r) for r in radii_km]
        sites = self.site_points.withColumn("reach_km", F.lit(max(radii)))
        near = blocks_near_sites(self.blocks, sites, radius_km_col="reach_km",
                                 extra_cols=["spend"], cell_deg=self.cell_deg)
        per_r = (
            near.withColumn("radius_km", F.explode(F.array(*[F.lit(r) for r in radii])))
            .filter(F.col("distance_m") / F.lit(1000.0) < F.col("radius_km"))
            .select(SID, "radius_km", "block_id", "zone_id", "lon", "lat", "spend")
            .distinct()
            .groupBy(SID, "radius_km")
            .agg(
                F.count_distinct("zone_id").alias("zones"),
                F.count(F.lit(1)).alias("blocks"),
                F.sum("spend").alias("spend"),
            )
        )
        grid = self.site_points.select(SID).withColumn(
            "radius_km", F.explode(F.array(*[F.lit(r) for r in radii]))
        )
        return grid.join(per_r, [SID, "radius_km"], "left").select(
            SID, "radius_km",
            F.coalesce("zones", F.lit(0)).cast("long").alias("zones"),
            F.coalesce("blocks", F.lit(0)).cast("long").alias("blocks"),
            F.coalesce("spend", F.lit(0.0)).alias("spend"),
        )


def shared_zones(zones: DataFrame, spend: DataFrame, slice_sites: int = OVERLAP_SLICE) -> DataFrame:
    """Pairs of scenarios that have zones in common, with the number and the spend of those zones.

    ``zones`` are distinct scenario-zone rows, ``spend`` has zone_id and spend. Zones in the
    catchments of the same sites make the same pairs, so these are made once for all of them.
    The sites of a zone are cut into slices of about ``slice_sites``, and each pair of slices
    meets under a key of its own: a zone that many sites share is spread over many tasks.
    """
    site = F.xxhash64(SID)
    # The number of sites and two sums over their hashes tell whether zones have the same sites.
    alike = ["sites", "mark", "sum"]
    sets = zones.groupBy("zone_id").agg(
        F.count("*").alias("sites"), F.bit_xor(F.xxhash64(F.lit("mark"), SID)).alias("mark"),
        F.sum(site.cast("decimal(20,0)")).alias("sum")).filter("sites > 1")
    sets = sets.join(spend, "zone_id", "left").groupBy(*alike).agg(
        F.min("zone_id").alias("zone_id"), F.count("*").alias("n"), F.sum("spend").alias("spend"))
    slices = F.ceil(F.col("sites") / slice_sites)
    members = zones.join(sets.select("zone_id", "n", "spend", slices.alias("slices")), "zone_id").withColumn(
        "slice", F.pmod(site, "slices"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))
    a = members.select("zone_id", F.col("slice").alias("slice_a"), every.alias("slice_b"), F.col(SID).alias("scenario_a"), "n", "spend")
    b = members.select("zone_id", every.alias("slice_a"), F.col("slice").alias("slice_b"), F.col(SID).alias("scenario_b"))
    return (a.join(b, ["zone_id", "slice_a", "slice_b"]).filter("scenario_a < scenario_b")
            .groupBy("scenario_a", "scenario_b")
            .agg(F.sum("n").alias("shared_zones"), F.coalesce(F.sum("spend"), F.lit(0.0)).alias("shared_spend")))


def zone_store_proximity(blocks: DataFrame, master: DataFrame, reach_m: float = PROXIMITY_M,
                         cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Distinct ``(zone_id, store)`` with a block and a same-city store under ``reach_m``.

    Carries the smallest such block-store distance. The join is on city and grid
    cell; repeated block rows collapse in the map-side partial aggregation.
    """
    pts = blocks.filter(F.col("zone_id").isNotNull()).select("zone_id", "city", "lon", "lat")
    stores = master.select(
        "store", "city", F.col("lon").alias("store_lon"), F.col("lat").alias("store_lat")
    )
    pairs = within_distance(
        pts, stores, point_lon="lon", point_lat="lat", center_lon="store_lon",
        center_lat="store_lat", reach_m=reach_m, keys=["city"], cell_deg=cell_deg,
    )
    return pairs.groupBy("zone_id", "store").agg(F.min("distance_m").alias("min_distance_m"))
