"""Evaluation jobs: from the edited matrix and factors to captures and reports.

Every function takes the session and the folder holding the tables and runs
over all scenarios that have matrix cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import diagnostics as Dg
from ..operators import report as R
from ..operators import weights as W
from ..operators.discovery import Discovery
from ..operators.gravity import Evaluation, partial_zones as _partial_zones
from ..operators.masters import conflicting_stores, store_master
from ..operators.portfolio import choose_sites
from ..operators.reshape import position_headers, sheet_cells, wide_by_position, wide_sheets
from ..operators.uploads import block_filter_in_force as _filter_in_force
from ..session import materialize, run_folder, run_together
from ..sources.sinks import SID, Run, VersionedTable, write_by_scenario
from ..sources.tables import SCHEMAS, Inputs

ZONE_CAPTURE_COLS = [SID, "zone_id", "zone_label", "store", "capture", "distance_km",
                     "sales_area", "effective_factor", "is_candidate"]


def evaluation(spark: SparkSession, root: str) -> Evaluation:
    t = Inputs(spark, root)
    return Evaluation(t.blocks, t.stores, t.sites, t.matrix_cells, t.factors, t.block_filter)


def prepare_weights(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Positive weights of served zones, written to the weights table replacing each scenario."""
    out_root = out_root or run_folder(spark, "prepare_weights")
    cells = Inputs(spark, root).matrix_cells
    rows = W.prepare_weights(cells)
    table = VersionedTable(spark, f"{out_root}/tables/weights", SCHEMAS["weights"])
    table.replace_scenarios(rows, cells.select(SID))
    return table.read()


def candidate_zones(spark: SparkSession, root: str) -> DataFrame:
    return W.candidate_zones(Inputs(spark, root).matrix_cells)


def repeated_weight_cells(spark: SparkSession, root: str) -> DataFrame:
    return W.repeated_weight_cells(Inputs(spark, root).matrix_cells)


def block_filter_in_force(spark: SparkSession, root: str) -> DataFrame:
    return _filter_in_force(Inputs(spark, root).block_filter)


def partial_zones(spark: SparkSession, root: str) -> DataFrame:
    t = Inputs(spark, root)
    return _partial_zones(t.blocks, _filter_in_force(t.block_filter))


def effective_blocks(spark: SparkSession, root: str) -> DataFrame:
    return evaluation(spark, root).effective_blocks.select(
        SID, "zone_id", "block_id", "city", "lon", "lat", "spend", "is_partial")


def effective_centroids(spark: SparkSession, root: str) -> DataFrame:
    return evaluation(spark, root).effective_centroids


def scenario_stores(spark: SparkSession, root: str) -> DataFrame:
    return evaluation(spark, root).scenario_stores


def relocations(spark: SparkSession, root: str) -> DataFrame:
    t = Inputs(spark, root)
    return Dg.relocations(t.matrix_cells, store_master(t.stores), t.sites)


def block_capture(spark: SparkSession, root: str) -> DataFrame:
    return evaluation(spark, root).block_capture.select(
        SID, "zone_id", "block_id", "store", "spend", "distance_m", "utility", "capture")


def block_utility_totals(spark: SparkSession, root: str) -> DataFrame:
    return evaluation(spark, root).block_utility_totals


def zone_store_distance(spark: SparkSession, root: str) -> DataFrame:
    return evaluation(spark, root).zone_store_distance


def zone_capture(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The flagship capture table, written per scenario."""
    out_root = out_root or run_folder(spark, "zone_capture")
    write_by_scenario(evaluation(spark, root).zone_capture, f"{out_root}/zone_capture")
    return spark.read.parquet(f"{out_root}/zone_capture").select(*ZONE_CAPTURE_COLS)


def zone_capture_plan(spark: SparkSession, root: str) -> DataFrame:
    """The flagship capture table as a lazy plan (nothing written)."""
    return evaluation(spark, root).zone_capture


def zone_capture_one_scenario(spark: SparkSession, root: str, scenario_id: str | None = None
                              ) -> DataFrame:
    """Evaluate one scenario, reading only its own scenario rows.

    By default the scenario is the smallest id that has weights. The scenario
    filter sits on every scenario input, so Parquet pushes it into the scans.
    """
    t = Inputs(spark, root)
    if scenario_id is None:
        scenario_id = W.prepare_weights(t.matrix_cells).agg(F.min(SID)).first()[0]
    one = F.col(SID) == F.lit(scenario_id)
    ev = Evaluation(t.blocks, t.stores, t.sites.filter(one), t.matrix_cells.filter(one),
                    t.factors.filter(one), t.block_filter.filter(one))
    return ev.zone_capture


def capture_matrix(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Capture on each scenario's full input grid, written per scenario."""
    out_root = out_root or run_folder(spark, "capture_matrix")
    ev = evaluation(spark, root)
    write_by_scenario(R.capture_matrix(ev.zone_capture, ev.cells), f"{out_root}/capture_matrix")
    return spark.read.parquet(f"{out_root}/capture_matrix").select(
        SID, "zone_id", "zone_ord", "store", "store_ord", "capture")


def capture_matrix_wide(spark: SparkSession, root: str) -> DataFrame:
    """Capture matrix as a sheet: one row per zone, ``store_0`` (the candidate) first."""
    ev = evaluation(spark, root)
    return wide_by_position(R.capture_matrix(ev.zone_capture, ev.cells), "capture")


def capture_matrix_headers(spark: SparkSession, root: str) -> DataFrame:
    """The store behind each column of the wide capture matrix."""
    return position_headers(Inputs(spark, root).matrix_cells)


def share_report(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The share report, written per scenario."""
    out_root = out_root or run_folder(spark, "share_report")
    ev = evaluation(spark, root)
    write_by_scenario(R.share_report(ev.zone_capture, ev.cells), f"{out_root}/share_report")
    return _report_cols(spark.read.parquet(f"{out_root}/share_report"))


def _report_cols(df: DataFrame) -> DataFrame:
    return df.select(
        SID, "zone_ord", "row_in_zone", "zone_label", "store", "sales_area", "total_sales_area",
        "sales_area_share", "effective_factor", "distance_km", "capture", "capture_share")


def trade_area_rings(spark: SparkSession, root: str) -> DataFrame:
    """The candidate's capture by distance ring around the site, with cumulative share."""
    return R.trade_area_rings(evaluation(spark, root).block_capture)


def zone_penetration(spark: SparkSession, root: str) -> DataFrame:
    """The candidate's capture against each zone's effective spend."""
    ev = evaluation(spark, root)
    return R.zone_penetration(ev.zone_capture, ev.effective_blocks)


def zone_totals(spark: SparkSession, root: str) -> DataFrame:
    return R.zone_totals(evaluation(spark, root).zone_capture)


def store_capture_totals(spark: SparkSession, root: str) -> DataFrame:
    return R.store_capture_totals(evaluation(spark, root).zone_capture)


def candidate_capture_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.candidate_capture_summary(evaluation(spark, root).zone_capture)


def site_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Sites by candidate capture. The per-scenario summary is written once, then ranked."""
    summary = R.candidate_capture_summary(evaluation(spark, root).zone_capture)
    return R.site_ranking(materialize(summary, "site_summary"))


def format_capture_share(spark: SparkSession, root: str) -> DataFrame:
    ev = evaluation(spark, root)
    return R.format_capture_share(ev.zone_capture, ev.master)


def competitor_impact(spark: SparkSession, root: str) -> DataFrame:
    return R.competitor_impact(evaluation(spark, root))


def allocation_balance(spark: SparkSession, root: str) -> DataFrame:
    return R.allocation_balance(evaluation(spark, root).block_capture)


def zero_distance_pairs(spark: SparkSession, root: str) -> DataFrame:
    return Dg.zero_distance_pairs(evaluation(spark, root))


def missing_factor_stores(spark: SparkSession, root: str) -> DataFrame:
    return Dg.missing_factor_stores(evaluation(spark, root))


def zones_without_blocks(spark: SparkSession, root: str) -> DataFrame:
    return Dg.zones_without_blocks(evaluation(spark, root))


def block_filter_effect(spark: SparkSession, root: str) -> DataFrame:
    return Dg.block_filter_effect(evaluation(spark, root))


def matrix_edit_diff(spark: SparkSession, root: str) -> DataFrame:
    t = Inputs(spark, root)
    # Only sites with an edited matrix need to be discovered.
    edited = t.sites.join(t.matrix_cells.select(SID).distinct(), SID, "left_semi")
    disc = Discovery(t.blocks, t.stores, t.store_zones, edited, t.format_selection)
    return Dg.matrix_edit_diff(disc.incidence_matrix, t.matrix_cells)


def scenario_input_validation(spark: SparkSession, root: str, out_root: str | None = None
                              ) -> DataFrame:
    """Input findings per scenario, written as a table."""
    out_root = out_root or run_folder(spark, "scenario_input_validation")
    t = Inputs(spark, root)
    Dg.scenario_input_validation(t.matrix_cells, t.sites, t.factors, t.stores).write.mode(
        "overwrite").parquet(f"{out_root}/findings")
    return spark.read.parquet(f"{out_root}/findings").select(SID, "issue", "subject")


def run_evaluation(spark: SparkSession, root: str, out_root: str) -> Run:
    """Evaluate every scenario with matrix cells and publish weights, captures and reports.

    Before the model: input findings are written, store names with conflicting rows and factor
    keys with conflicting values are quarantined, and each scenario's candidate name is set in
    the sites table from its matrix. Each step runs once for all scenarios; a stopped run goes
    on where it was, and a run after a finished one starts afresh. A 0 m block-store distance
    fails the run naming the pair.
    """
    t = Inputs(spark, root)
    run = Run(spark, f"{out_root}/runs/evaluation")
    cells = run.table("matrix_cells", lambda: t.matrix_cells)
    cand = W.candidates(cells).withColumnRenamed("candidate", "_matrix_candidate")
    sites_named = t.sites.join(cand, SID, "left").select(
        SID, F.coalesce("_matrix_candidate", "candidate").alias("candidate"), "lon", "lat",
        "sales_area", "radius_km")
    # One scan of the block master: the distinct rows of every zone weighted by any scenario.
    every = Evaluation(t.blocks, t.stores, t.sites, cells, t.factors, t.block_filter)
    publish = lambda name, df: VersionedTable(spark, f"{out_root}/tables/{name}", SCHEMAS[name]).publish(df)
    run_together(
        lambda: run.table("findings", lambda: Dg.scenario_input_validation(cells, t.sites, t.factors, t.stores)),
        lambda: run.table("store_quarantine", lambda: conflicting_stores(t.stores)),
        lambda: run.table("factor_quarantine", lambda: W.conflicting_factors(t.factors)),
        lambda: run.table("sites", lambda: sites_named),
        lambda: run.table("zone_blocks", lambda: every.zone_blocks),
        lambda: run.table("weights", lambda: every.weights),
    )
    sites, blocks, weights = (spark.read.parquet(f"{run.folder}/{name}") for name in ("sites", "zone_blocks", "weights"))
    ev = Evaluation(blocks, t.stores, sites, cells, t.factors, t.block_filter, weights=weights)
    zc = run.table("zone_capture", lambda: ev.zone_capture, by_scenario=True)
    run_together(
        lambda: run.table("capture_matrix", lambda: R.capture_matrix(zc, cells), by_scenario=True),
        lambda: run.table("share_report", lambda: R.share_report(zc, cells), by_scenario=True),
        lambda: publish("sites", sites),
        lambda: publish("weights", weights),
    )
    run.finish()
    return run


def site_evaluation(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Full evaluation job; returns the share report of every evaluated scenario."""
    run = run_evaluation(spark, root, out_root or run_folder(spark, "site_evaluation"))
    return _report_cols(spark.read.parquet(f"{run.folder}/share_report"))


def sheet_weights(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write every scenario's wide sheet with its header table, and read the weights back from them.

    A sheet has a line for each zone row and a cell for each column, in column order; the header
    table names each column's store. That keeps any store name and any number of columns.
    """
    out_root = out_root or run_folder(spark, "sheet_weights")
    lines, headers = wide_sheets(Inputs(spark, root).matrix_cells)
    headers.write.mode("overwrite").parquet(f"{out_root}/headers")
    lines.write.mode("overwrite").parquet(f"{out_root}/sheets")
    cells = sheet_cells(spark.read.parquet(f"{out_root}/sheets"), spark.read.parquet(f"{out_root}/headers"))
    return W.prepare_weights(cells)


def capture_listing(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Each scenario's zone captures as a numbered list, zone by zone and nearest store first.

    The list is written in that order: each file holds a range of lines, and reading the files by
    name gives every scenario's lines one after the other.
    """
    out_root = out_root or run_folder(spark, "capture_listing")
    R.order_capture(evaluation(spark, root).zone_capture).select(
        SID, "line", "zone_label", "store", "capture", "distance_km", "sales_area", "effective_factor").sort(
        SID, "line").write.mode("overwrite").parquet(f"{out_root}/capture_listing")
    return spark.read.parquet(f"{out_root}/capture_listing")


def site_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Sites to open together: from the largest capture down, each that shares no zone with one chosen before."""
    ev = evaluation(spark, root)
    captures = R.candidate_capture_summary(ev.zone_capture).select(
        SID, F.round("candidate_capture", 2).alias("candidate_capture"))
    return choose_sites(captures, W.candidate_zones(ev.cells))
