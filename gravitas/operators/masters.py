"""Cleaning and profiling of the master tables (blocks, stores, store-zone links).

Store names are the key of every store lookup. A name carried by two or more
differing rows cannot be resolved, so it is quarantined and treated as absent;
exact repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import has_visible_char
from ..sources.tables import BLOCK_COLS, STORES

STORE_COLS = [f.name for f in STORES.fields]


def _store_variants(stores: DataFrame) -> DataFrame:
    """Distinct store rows with a non-NULL name, tagged with the name's variant count."""
    rows = stores.select(*STORE_COLS).filter(F.col("store").isNotNull()).distinct()
    counts = rows.groupBy("store").agg(F.count(F.lit(1)).alias("variants"))
    return rows.join(counts, "store")


def store_master(stores: DataFrame) -> DataFrame:
    """The clean store master: one row per unambiguous name, columns as stored.

    One partial aggregation per name keeps the smallest and the largest whole
    row; they are equal exactly when every row of the name is the same. Copies
    collapse map-side, so a name repeated on millions of identical rows never
    lands whole in one task.
    """
    other = [c for c in STORE_COLS if c != "store"]
    row = F.struct(*other)
    agg = (
        stores.select(*STORE_COLS).filter(F.col("store").isNotNull())
        .groupBy("store").agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    )
    return agg.filter(F.col("lo") == F.col("hi")).select(
        "store", *[F.col(f"lo.{c}").alias(c) for c in other])


def conflicting_stores(stores: DataFrame) -> DataFrame:
    """Quarantine: every distinct row of a name that has differing rows."""
    return _store_variants(stores).filter(F.col("variants") >= 2).select(*STORE_COLS, "variants")


def duplicate_store_names(stores: DataFrame) -> DataFrame:
    """Names carried on two or more distinct rows, with total and distinct row counts."""
    per_row = (
        stores.select(*STORE_COLS)
        .filter(F.col("store").isNotNull())
        .groupBy(*STORE_COLS)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return (
        per_row.groupBy("store")
        .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("variants"))
        .filter(F.col("variants") >= 2)
        .select("store", F.col("rows").cast("long"), F.col("variants").cast("long"))
    )


def format_list(stores: DataFrame) -> DataFrame:
    """Distinct store formats holding a visible character, exactly as stored."""
    return stores.select("format").filter(has_visible_char("format")).distinct()


def _classified_links(store_zones: DataFrame, master: DataFrame, blocks: DataFrame) -> DataFrame:
    links = store_zones.select("store", "zone_id").distinct()
    known_stores = master.select("store").withColumn("store_known", F.lit(True))
    known_zones = (
        blocks.select("zone_id").filter(F.col("zone_id").isNotNull()).distinct()
        .withColumn("zone_known", F.lit(True))
    )
    return (
        links.join(known_stores, "store", "left")
        .join(known_zones, "zone_id", "left")
        .withColumn(
            "reason",
            F.when(F.col("store").isNull(), F.lit("null_store"))
            .when(F.col("zone_id").isNull(), F.lit("null_zone"))
            .when(F.col("store_known").isNull(), F.lit("unknown_store"))
            .when(F.col("zone_known").isNull(), F.lit("unknown_zone")),
        )
    )


def clean_store_zones(store_zones: DataFrame, master: DataFrame, blocks: DataFrame) -> DataFrame:
    """Distinct links with both ends known: the store in the master, the zone on a block."""
    return (
        _classified_links(store_zones, master, blocks)
        .filter(F.col("reason").isNull())
        .select("store", "zone_id")
    )


def rejected_store_zones(store_zones: DataFrame, master: DataFrame, blocks: DataFrame) -> DataFrame:
    """Distinct links that the cleaning drops, with the first reason that applies."""
    return (
        _classified_links(store_zones, master, blocks)
        .filter(F.col("reason").isNotNull())
        .select("store", "zone_id", "reason")
    )


def zone_centroids(blocks: DataFrame) -> DataFrame:
    """Every zone's plain coordinate mean, row count and spend over distinct rows.

    The mean and row count include repeated rows; spend counts each distinct
    row (outline ignored) once. Two partial aggregations, no window.
    """
    b = blocks.filter(F.col("zone_id").isNotNull())
    has_xy = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    geo = b.groupBy("zone_id").agg(
        F.avg(F.when(has_xy, F.col("lon"))).alias("lon"),
        F.avg(F.when(has_xy, F.col("lat"))).alias("lat"),
        F.count(F.lit(1)).alias("block_rows"),
    )
    spend = (
        b.select(*BLOCK_COLS).distinct().groupBy("zone_id")
        .agg(F.sum("spend").alias("spend"))
    )
    return geo.join(spend, "zone_id").select(
        "zone_id", "lon", "lat", F.col("block_rows").cast("long"), "spend"
    )


def profile(table: DataFrame, name: str) -> DataFrame:
    """Per column of a table: its rows, filled values, and smallest and largest value as text."""
    one = table.agg(F.count(F.lit(1)).alias("rows"), *[F.struct(
        F.lit(c).alias("column"), F.count(c).alias("filled"), F.min(c).cast("string").alias("least"),
        F.max(c).cast("string").alias("most")).alias(f"c{i}") for i, c in enumerate(table.columns)])
    columns = F.explode(F.array(*[f"c{i}" for i in range(len(table.columns))]))
    return one.select(F.lit(name).alias("table"), "rows", columns.alias("c")).select("table", "rows", "c.*")
