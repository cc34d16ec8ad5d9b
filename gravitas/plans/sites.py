"""Jobs over the sites table, its request log and the scenario uploads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import sites as S
from ..session import run_folder
from ..sources.sinks import VersionedTable
from ..sources.tables import SCHEMAS, Inputs, table_path
from ..streaming import logs

# Instant at which the sites table is reconstructed by default.
AS_OF = datetime(2026, 1, 1, tzinfo=timezone.utc)


def site_request_merge(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Apply the request log to the snapshot and publish the result as a new sites version."""
    out_root = out_root or run_folder(spark, "site_request_merge")
    t = Inputs(spark, root)
    table = VersionedTable(spark, f"{out_root}/tables/sites", SCHEMAS["sites"])
    table.publish(S.merge_requests(t.sites, t.site_requests))
    return table.read()


def sites_as_of(spark: SparkSession, root: str, instant: datetime | str = AS_OF) -> DataFrame:
    t = Inputs(spark, root)
    if isinstance(instant, datetime):
        instant = instant.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S+00:00")
    return S.sites_as_of(t.sites, t.site_requests, instant)


def late_site_requests(spark: SparkSession, root: str) -> DataFrame:
    return S.late_requests(Inputs(spark, root).site_requests)


def site_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every site in the archived request log."""
    return S.site_versions(Inputs(spark, root).table("site_request_archive"))


def _log_glob(root: str, name: str) -> str:
    # A file stream source lists a folder; the glob selects one table's file(s).
    return table_path(root, name).replace(".parquet", "[.]parquet")


def site_request_stream(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Maintain the sites table from the request log read as a stream."""
    out_root = out_root or run_folder(spark, "site_request_stream")
    t = Inputs(spark, root)
    return logs.site_request_stream(spark, t.sites, _log_glob(root, "site_requests"), out_root)


def block_filter_stream(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Maintain each scenario's block filter in force from uploads read as a stream."""
    out_root = out_root or run_folder(spark, "block_filter_stream")
    return logs.block_filter_stream(spark, _log_glob(root, "block_filter"), out_root)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in order, cast to their types; missing ones become NULL."""
    have = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def evolve_scenario_tables(spark: SparkSession, paths: dict[str, Sequence[str]],
                           out_root: str) -> dict[str, DataFrame]:
    """Read each scenario table from files written under any of its schemas; rewrite it.

    ``paths`` maps a table name to the files holding its rows (older files may
    lack later columns). Files are read with schema merging, columns added
    later read as NULL, and the table is written under the current schema.
    """
    out: dict[str, DataFrame] = {}
    for name, files in paths.items():
        rows = spark.read.option("mergeSchema", "true").parquet(*files)
        target = f"{out_root}/{name}"
        conform(rows, SCHEMAS[name]).write.mode("overwrite").parquet(target)
        out[name] = spark.read.schema(SCHEMAS[name]).parquet(target)
    return out
