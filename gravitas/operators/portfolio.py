"""Which sites to open together, best first, so that no two of them serve the same zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

SID = "scenario_id"


def choose_sites(captures: DataFrame, zones: DataFrame) -> DataFrame:
    """Go through the sites from the largest capture down and choose each that shares no zone with one chosen before.

    ``captures`` has scenario_id and candidate_capture (sites without any are left out; equal
    captures go by scenario_id), ``zones`` the scenario_id and zone_id of the zones served.
    Returns scenario_id, candidate_capture, chosen and blocked_by, the first chosen site that
    shares a zone.

    The choice is made in parallel rounds. A site that comes first in all its zones among the
    undecided ones is chosen now, whatever happens to the others, and those that share a zone
    with it are out. Rows are pairs of site and zone, never pairs of sites. The number of rounds
    is the longest chain of neighbours with ever smaller captures, a few dozen in any real market.
    """
    turn = F.struct((-F.col("candidate_capture")).alias("place"), F.col(SID).alias("site"))
    sites = captures.filter("candidate_capture > 0").select(SID, "candidate_capture", turn.alias("turn"))
    served = materialize(sites.join(zones.select(SID, "zone_id").distinct(), SID).select(SID, "zone_id", "turn"), "served-zones")
    taken = served.limit(0).select("zone_id", "turn")
    undecided = served
    while not undecided.isEmpty():
        first = undecided.groupBy("zone_id").agg(F.min("turn").alias("first"))
        led = undecided.join(first, "zone_id").withColumn("leads", F.col("turn") == F.col("first"))
        chosen = led.groupBy(SID).agg(F.min("leads").alias("chosen")).filter("chosen").select(SID)
        won = materialize(led.join(chosen, SID, "left_semi").select("zone_id", "turn"), "taken-zones")
        taken = taken.unionByName(won)
        out = undecided.join(won.select("zone_id"), "zone_id", "left_semi").select(SID).distinct()
        undecided = materialize(undecided.join(out, SID, "left_anti"), "undecided-sites")
    # A zone is taken by one site at most, so a chosen site meets only itself.
    met = served.join(taken.withColumnRenamed("turn", "by"), "zone_id").groupBy(SID).agg(F.min("by").alias("by"))
    other = F.when(F.col("by.site") != F.col(SID), F.col("by.site"))
    return sites.join(met, SID, "left").select(SID, "candidate_capture", other.isNull().alias("chosen"), other.alias("blocked_by"))
