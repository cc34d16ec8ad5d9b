"""Discovery jobs: from each site to its catchment, competitors, factor sheet and matrix.

Every function takes the session and the folder holding the tables and runs
over all scenarios of the sites table at once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import market as K
from ..operators import masters as M
from ..operators.discovery import Discovery, zone_store_proximity as _proximity
from ..operators.reshape import position_column, wide_by_position
from ..operators.uploads import format_selection_in_force as _selection_in_force
from ..session import materialize, run_folder, run_together
from ..sources.sinks import SID, Run, VersionedTable, write_by_scenario
from ..sources.tables import BLOCK_COLS, SCHEMAS, Inputs


def discovery(spark: SparkSession, root: str) -> Discovery:
    t = Inputs(spark, root)
    return Discovery(t.blocks, t.stores, t.store_zones, t.sites, t.format_selection)


def catchment_zones(spark: SparkSession, root: str) -> DataFrame:
    return discovery(spark, root).catchment_zones.select(SID, "zone_id", "distance_m", "zone_ord")


def blocks_in_radius(spark: SparkSession, root: str) -> DataFrame:
    return discovery(spark, root).blocks_in_radius


def catchment_blocks(spark: SparkSession, root: str) -> DataFrame:
    return discovery(spark, root).catchment_blocks


def near_stores(spark: SparkSession, root: str) -> DataFrame:
    return discovery(spark, root).near_stores


def linked_stores(spark: SparkSession, root: str) -> DataFrame:
    return discovery(spark, root).linked_stores


def competitor_stores(spark: SparkSession, root: str) -> DataFrame:
    return discovery(spark, root).competitor_stores.select(SID, "store", "distance_m", "store_ord")


def factor_sheet(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The editable factor sheet, written per scenario (bucketed by scenario id)."""
    out_root = out_root or run_folder(spark, "factor_sheet")
    sheet = discovery(spark, root).factor_sheet
    write_by_scenario(sheet, f"{out_root}/factor_sheet")
    return spark.read.parquet(f"{out_root}/factor_sheet").select(
        SID, "store", "factor", "distance_m", "store_ord"
    )


def incidence_matrix(spark: SparkSession, root: str) -> DataFrame:
    return discovery(spark, root).incidence_matrix


def incidence_matrix_wide(spark: SparkSession, root: str) -> DataFrame:
    """The starting matrix as a sheet: one row per zone, one column per competitor position."""
    return wide_by_position(discovery(spark, root).incidence_matrix, "linked")


def scenario_links(spark: SparkSession, root: str) -> DataFrame:
    return discovery(spark, root).scenario_links


def zone_store_proximity(spark: SparkSession, root: str) -> DataFrame:
    t = Inputs(spark, root)
    return _proximity(t.blocks, M.store_master(t.stores))


def format_selection_in_force(spark: SparkSession, root: str) -> DataFrame:
    return _selection_in_force(Inputs(spark, root).format_selection)


def link_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per scenario and competitor: linked zones, those inside the catchment, and the share."""
    return discovery(spark, root).link_coverage


def catchment_radius_sweep(spark: SparkSession, root: str) -> DataFrame:
    return discovery(spark, root).radius_sweep()


def find_sites(run: Run, t: Inputs, sites: DataFrame, *more: Callable[[DataFrame, DataFrame], object]) -> None:
    """Write the discovery tables of all ``sites`` as tables of ``run``, each read by the next ones.

    ``more`` are further steps, done beside the last two with the catchment and the competitors.
    A restarted run goes on with the stores, links, sites and selections it began with.
    """
    kept = {"stores": t.stores, "store_zones": t.store_zones, "sites": sites, "format_selection": t.format_selection}
    inputs = run_together(*[lambda name=name, df=df: run.table(name, lambda: df) for name, df in kept.items()])
    # One scan of the block master: every row of the zones in any scenario's catchment. A
    # block inside a radius belongs to such a zone, or has no zone and cannot admit one.
    blocks = run.table("zone_blocks", lambda: Discovery(t.blocks, *inputs).zone_blocks.select(*BLOCK_COLS))
    catch = run.table("catchment", lambda: Discovery(blocks, *inputs).catchment_zones)
    comp = run.table("competitors", lambda: Discovery(blocks, *inputs, catchment=catch).competitor_stores)
    found = Discovery(blocks, *inputs, catchment=catch, competitors=comp)
    run_together(
        lambda: run.table("factor_sheet", lambda: found.factor_sheet),
        lambda: run.table("incidence", lambda: found.incidence_matrix),
        *[lambda step=step: step(catch, comp) for step in more],
    )


def run_discovery(spark: SparkSession, root: str, out_root: str) -> Run:
    """Discover every scenario of the sites table and publish the scenario tables.

    Each step runs once for all scenarios and writes its table; the next ones read it. A
    stopped run goes on where it was, with the inputs it began with. A run after a finished
    one starts afresh. The catchment and competitor tables then hold what this run found: a
    scenario whose site reaches no zone, or is gone, has no rows left.
    """
    t = Inputs(spark, root)
    run = Run(spark, f"{out_root}/runs/discovery")
    publish = lambda name, df: VersionedTable(spark, f"{out_root}/tables/{name}", SCHEMAS[name]).publish(df)
    find_sites(run, t, t.sites,
               lambda catch, comp: publish("catchment", catch),
               lambda catch, comp: publish("competitors", comp))
    run.finish()
    return run


def site_discovery(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Full discovery job; returns the starting matrix of every scenario."""
    run = run_discovery(spark, root, out_root or run_folder(spark, "site_discovery"))
    return spark.read.parquet(f"{run.folder}/incidence").select(
        SID, "zone_id", F.col("zone_ord").cast("int"), "store", F.col("store_ord").cast("int"),
        F.col("linked").cast("int"),
    )


def incidence_matrix_headers(spark: SparkSession, root: str) -> DataFrame:
    """The store behind each column of the wide starting matrix."""
    return discovery(spark, root).competitor_stores.select(
        SID, "store", F.col("store_ord").cast("int").alias("store_ord"),
        position_column("store_ord").alias("column_name"))


def catchment_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of sites whose catchments share zones, with the spend of those zones."""
    return discovery(spark, root).catchment_overlap


def site_screening(spark: SparkSession, root: str) -> DataFrame:
    """What a store at each site would capture from default weights and factors, before any edit."""
    t = Inputs(spark, root)
    inputs = (t.stores, t.store_zones, t.sites, t.format_selection)
    blocks = materialize(Discovery(t.blocks, *inputs).zone_blocks.select(*BLOCK_COLS), "zone-blocks")
    catch = materialize(Discovery(blocks, *inputs).catchment_zones, "catchment")
    found = Discovery(blocks, *inputs, catchment=catch)
    return K.site_screening(blocks, catch, found.scenario_links, found.master, t.sites)


def market_baseline(spark: SparkSession, root: str) -> DataFrame:
    """What every store of the country captures in each zone today, and the zones that none serves."""
    t = Inputs(spark, root)
    master = M.store_master(t.stores)
    return K.market_baseline(t.blocks, M.clean_store_zones(t.store_zones, master, t.blocks), master)


def closure_transfer(spark: SparkSession, root: str) -> DataFrame:
    """For every store, which others would gain its spend if it closed, and what nobody would serve."""
    t = Inputs(spark, root)
    master = M.store_master(t.stores)
    return K.closure_transfer(t.blocks, M.clean_store_zones(t.store_zones, master, t.blocks), master)
