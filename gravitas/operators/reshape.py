"""Long form is canonical; wide sheets exist only at the edges.

Store names cannot be column names across scenarios (they differ per scenario,
may hold dots or differ only by case), so a wide sheet has one column per store
*position* (``store_0`` is the candidate) and a header table names each
position per scenario.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SID = "scenario_id"


def position_columns(long: DataFrame) -> list[int]:
    """The store positions present, from the smallest to the largest (one small aggregate)."""
    lo, hi = long.agg(F.min("store_ord"), F.max("store_ord")).first()
    return [] if lo is None else list(range(int(lo), int(hi) + 1))


def wide_by_position(long: DataFrame, value: str) -> DataFrame:
    """One row per scenario and zone, one ``store_<k>`` column per store position.

    The pivot values are listed explicitly, so Spark does not run a separate job
    to find them, and each group is one zone row of one scenario.
    """
    positions = position_columns(long)
    wide = (
        long.groupBy(SID, "zone_ord", "zone_id")
        .pivot("store_ord", positions)
        .agg(F.first(value))
    )
    return wide.select(SID, "zone_ord", "zone_id",
                       *[F.col(str(k)).alias(f"store_{k}") for k in positions])


def position_column(position: str) -> Column:
    """Name of the wide sheet's column for a store position."""
    return F.concat(F.lit("store_"), F.col(position).cast("int").cast("string"))


def position_headers(cells: DataFrame) -> DataFrame:
    """The store behind each column of a scenario's sheet: scenario, store, store_ord, column_name.

    A store pasted into several columns is named at its first.
    """
    return cells.groupBy(SID, "store").agg(F.min("store_ord").cast("int").alias("store_ord")).withColumn(
        "column_name", position_column("store_ord"))


def unpivot_sheet(wide: DataFrame, id_cols: Sequence[str], store_cols: Sequence[str],
                  value: str = "weight") -> DataFrame:
    """A wide sheet back to ``(ids..., store, value)`` rows, values cast to double."""
    cast = wide.select(*id_cols, *[F.col(f"`{c}`").cast("double").alias(c) for c in store_cols])
    return cast.unpivot(list(id_cols), list(store_cols), "store", value)


def wide_sheets(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edited matrices as sheets of any width: lines (scenario, zone_ord, zone_id, cells) and headers.

    A line's ``cells`` are one variant object with an entry for every column of the scenario's
    sheet, named by the column's number; a blank cell is null. The headers tell the column_number,
    store_ord and store of each scenario's columns.
    """
    columns = cells.select(SID, "store_ord", "store").distinct()
    number = F.row_number().over(Window.partitionBy(SID).orderBy("store_ord", "store"))
    headers = columns.withColumn("column_number", number)
    # A cell that comes twice holds its lowest weight above 0, if it has one.
    weight = F.coalesce(F.min(F.when((F.col("weight") > 0) & ~F.isnan("weight"), F.col("weight"))), F.min("weight"))
    filled = (cells.join(headers, [SID, "store_ord", "store"]).groupBy(SID, "zone_ord", "zone_id", "column_number").agg(weight.alias("weight"))
              .groupBy(SID, "zone_ord", "zone_id").agg(F.map_from_entries(F.collect_list(F.struct("column_number", "weight"))).alias("filled")))
    width = headers.groupBy(SID).agg(F.max("column_number").alias("width"))
    entry = lambda k: F.struct(k.cast("string"), F.try_element_at("filled", k))
    row = F.map_from_entries(F.transform(F.sequence(F.lit(1), F.col("width")), entry))
    return filled.join(width, SID).select(SID, "zone_ord", "zone_id", F.to_variant_object(row).alias("cells")), headers


def sheet_cells(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Sheets and headers back to one row per cell, as in the matrix table; blank cells have no weight."""
    cell = lines.sparkSession.tvf.variant_explode(F.col("cells").outer())
    return (lines.lateralJoin(cell).select(
                SID, "zone_ord", "zone_id", F.col("key").cast("int").alias("column_number"), F.try_variant_get("value", "$", "double").alias("weight"))
            .join(headers, [SID, "column_number"]).select(SID, "zone_id", "zone_ord", "store", "store_ord", "weight"))
