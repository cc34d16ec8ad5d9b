"""Jobs over the master tables: clean store master, link cleaning, profiles, formats.

Each job takes the session and the folder holding the tables, and returns a
DataFrame. Jobs that publish tables write them under ``out_root`` (by default a
fresh folder under the session's checkpoint dir) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import masters as M
from ..operators import names as N
from ..session import run_folder
from ..sources.tables import Inputs


def scan_masters(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Read the three masters with their schemas; quarantine conflicting store names.

    Returns the clean store master. All rows and columns of the masters are read
    with their declared schemas and counted in a profile table, so a malformed
    file anywhere in a master fails here, before any job uses it.
    """
    out_root = out_root or run_folder(spark, "scan_masters")
    t = Inputs(spark, root)
    profiles = [M.profile(table, name) for name, table in
                (("blocks", t.blocks), ("stores", t.stores), ("store_zones", t.store_zones))]
    profiles[0].unionByName(profiles[1]).unionByName(profiles[2]).write.mode("overwrite").parquet(
        f"{out_root}/master_profile")
    M.conflicting_stores(t.stores).write.mode("overwrite").parquet(f"{out_root}/store_quarantine")
    M.store_master(t.stores).write.mode("overwrite").parquet(f"{out_root}/store_master")
    return spark.read.parquet(f"{out_root}/store_master")


def duplicate_store_names(spark: SparkSession, root: str) -> DataFrame:
    return M.duplicate_store_names(Inputs(spark, root).stores)


def store_zone_cleaning(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Distinct links with both ends known; rejected links go to a quarantine table."""
    out_root = out_root or run_folder(spark, "store_zone_cleaning")
    t = Inputs(spark, root)
    master = M.store_master(t.stores)
    M.rejected_store_zones(t.store_zones, master, t.blocks).write.mode("overwrite").parquet(
        f"{out_root}/link_quarantine")
    M.clean_store_zones(t.store_zones, master, t.blocks).write.mode("overwrite").parquet(
        f"{out_root}/store_zones")
    return spark.read.parquet(f"{out_root}/store_zones")


def zone_centroids(spark: SparkSession, root: str) -> DataFrame:
    return M.zone_centroids(Inputs(spark, root).blocks)


def format_refresh(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The distinct non-blank formats, written as a table for analysts choosing formats."""
    out_root = out_root or run_folder(spark, "format_refresh")
    M.format_list(Inputs(spark, root).stores).write.mode("overwrite").parquet(f"{out_root}/formats")
    return spark.read.parquet(f"{out_root}/formats")


def store_name_repair(spark: SparkSession, root: str) -> DataFrame:
    """Names in links and uploads that the master lacks, with the master names probably meant."""
    t = Inputs(spark, root)
    return N.store_name_repair(N.names_in_use(t.store_zones, t.matrix_cells, t.factors), t.stores)
