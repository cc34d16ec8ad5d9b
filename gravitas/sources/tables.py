"""Schemas and readers for the master and scenario tables.

Every table is read with an explicit schema, so a file with extra columns (the
block outline, say) costs nothing and a missing column fails at read time rather
than deep inside a job. Parquet column pruning and filter pushdown apply to all
reads.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, D, I, L, TS, B = (
    T.StringType(),
    T.DoubleType(),
    T.IntegerType(),
    T.LongType(),
    T.TimestampType(),
    T.BooleanType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Demand master: one row per city block. The outline is text and never computed on.
BLOCKS = _schema(
    ("block_id", S), ("zone_id", S), ("city", S), ("lon", D), ("lat", D), ("spend", D),
    ("polygon", S),
)
# Store master, keyed by the store name.
STORES = _schema(
    ("store", S), ("city", S), ("lon", D), ("lat", D), ("sales_area", D), ("factor", D),
    ("format", S),
)
STORE_ZONES = _schema(("store", S), ("zone_id", S))
# One evaluated site per scenario.
SITES = _schema(
    ("scenario_id", S), ("candidate", S), ("lon", D), ("lat", D), ("sales_area", D),
    ("radius_km", D),
)
SITE_REQUESTS = _schema(
    ("request_id", L), ("scenario_id", S), ("kind", S), ("lon", D), ("lat", D),
    ("radius_km", D), ("candidate", S), ("sales_area", D), ("requested_at", TS),
    ("received_at", TS),
)
# Edited zone x store weight matrix in long form; store_ord 0 is the candidate.
MATRIX_CELLS = _schema(
    ("scenario_id", S), ("zone_id", S), ("zone_ord", I), ("store", S), ("store_ord", I),
    ("weight", D),
)
FACTORS = _schema(("scenario_id", S), ("store", S), ("factor", D))
BLOCK_FILTER = _schema(("scenario_id", S), ("block_id", S), ("uploaded_at", TS))
FORMAT_SELECTION = _schema(("scenario_id", S), ("format", S), ("uploaded_at", TS))

# Derived scenario tables written by the discovery and evaluation jobs.
WEIGHTS = _schema(("scenario_id", S), ("zone_id", S), ("store", S), ("weight", D))
CATCHMENT = _schema(("scenario_id", S), ("zone_id", S), ("distance_m", D), ("zone_ord", I))
FACTOR_SHEET = _schema(("scenario_id", S), ("store", S), ("factor", D), ("distance_m", D), ("store_ord", I))
INCIDENCE = _schema(("scenario_id", S), ("zone_id", S), ("zone_ord", I), ("store", S), ("store_ord", I),
                    ("linked", I))
COMPETITORS = _schema(("scenario_id", S), ("store", S), ("distance_m", D), ("store_ord", I))

SCHEMAS: dict[str, T.StructType] = {
    "blocks": BLOCKS,
    "stores": STORES,
    "store_zones": STORE_ZONES,
    "sites": SITES,
    "site_requests": SITE_REQUESTS,
    "site_request_archive": SITE_REQUESTS,
    "matrix_cells": MATRIX_CELLS,
    "factors": FACTORS,
    "block_filter": BLOCK_FILTER,
    "format_selection": FORMAT_SELECTION,
    "weights": WEIGHTS,
    "catchment": CATCHMENT,
    "competitors": COMPETITORS,
    "factor_sheet": FACTOR_SHEET,
    "incidence": INCIDENCE,
}

# Columns of a block row that identify it; the outline is left out of every distinct.
BLOCK_COLS = ["block_id", "zone_id", "city", "lon", "lat", "spend"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class Inputs:
    """The raw tables of one workspace, read lazily with their schemas."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def blocks(self) -> DataFrame:
        return self.table("blocks")

    @property
    def stores(self) -> DataFrame:
        return self.table("stores")

    @property
    def store_zones(self) -> DataFrame:
        return self.table("store_zones")

    @property
    def sites(self) -> DataFrame:
        return self.table("sites")

    @property
    def site_requests(self) -> DataFrame:
        return self.table("site_requests")

    @property
    def matrix_cells(self) -> DataFrame:
        return self.table("matrix_cells")

    @property
    def factors(self) -> DataFrame:
        return self.table("factors")

    @property
    def block_filter(self) -> DataFrame:
        return self.table("block_filter")

    @property
    def format_selection(self) -> DataFrame:
        return self.table("format_selection")


def load_upload(spark: SparkSession, path: str, kind: str, scenario_id: str | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Read an analyst upload (``matrix_cells``, ``factors``, ``block_filter`` or
    ``format_selection``) from Parquet or headed CSV with the table's schema.

    A file without a ``scenario_id`` column belongs to one scenario; pass its id
    and every row is tagged with it. Columns come back in the table's order.
    """
    schema = SCHEMAS[kind]
    if scenario_id is not None:
        schema = T.StructType([f for f in schema.fields if f.name != "scenario_id"])
    reader = spark.read.schema(schema)
    rows = reader.option("header", True).csv(path) if fmt == "csv" else reader.parquet(path)
    if scenario_id is not None:
        rows = rows.withColumn("scenario_id", F.lit(scenario_id))
    return rows.select(*[f.name for f in SCHEMAS[kind].fields])
