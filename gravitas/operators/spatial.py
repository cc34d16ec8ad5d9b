"""Distance joins expressed as grid-cell equi-joins.

A bare distance predicate plans as a nested-loop join. Instead each point gets
exactly one grid cell, each circle is exploded to the cells it can touch, and
the two sides are equi-joined on the cell (plus any extra key such as the city);
the exact strict distance test then runs as a residual filter. No pair is
produced twice because a point lives in one cell and a circle's cells are
distinct. Spark chooses broadcast or sort-merge for the cell join from the
measured sizes at run time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import DEFAULT_CELL_DEG, covering_cells, distance_m, point_cell


def with_point_cell(points: DataFrame, lon: str = "lon", lat: str = "lat",
                    cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Rows with both coordinates, tagged with the cell holding the point."""
    cx, cy = point_cell(lon, lat, cell_deg)
    return (
        points.filter(F.col(lon).isNotNull() & F.col(lat).isNotNull())
        .withColumn("_cx", cx)
        .withColumn("_cy", cy)
    )


def with_cover_cells(centers: DataFrame, lon: str, lat: str, radius_m,
                     cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """One row per center and cell its circle can touch."""
    cover = covering_cells(lon, lat, radius_m, cell_deg)
    return (
        centers.filter(F.col(lon).isNotNull() & F.col(lat).isNotNull())
        .withColumn("_cell", F.explode(F.array_distinct(cover)))
        .withColumn("_cx", F.col("_cell.cx"))
        .withColumn("_cy", F.col("_cell.cy"))
        .drop("_cell")
    )


def within_distance(
    points: DataFrame,
    centers: DataFrame,
    *,
    point_lon: str,
    point_lat: str,
    center_lon: str,
    center_lat: str,
    reach_m,
    keep: Callable[[Column], Column] | None = None,
    keys: Sequence[str] = (),
    distance_col: str = "distance_m",
    cell_deg: float = DEFAULT_CELL_DEG,
) -> DataFrame:
    """All (point, center) pairs closer than ``reach_m`` metres.

    ``reach_m`` is a column expression over ``centers`` or a number; it bounds
    the cells searched. ``keep`` is the exact test on the distance column and
    defaults to ``distance < reach_m``; it must never hold beyond the reach.
    Coordinate columns of the two sides must have distinct names. Rows with a
    NULL coordinate never pair. ``keys`` are extra equality columns on both sides.
    """
    reach = F.col(reach_m) if isinstance(reach_m, str) else (
        reach_m if isinstance(reach_m, Column) else F.lit(float(reach_m)))
    p = with_point_cell(points, point_lon, point_lat, cell_deg)
    c = with_cover_cells(centers.withColumn("_reach_m", reach), center_lon, center_lat,
                         F.col("_reach_m"), cell_deg)
    d = distance_m(point_lon, point_lat, center_lon, center_lat)
    test = keep(F.col(distance_col)) if keep else F.col(distance_col) < F.col("_reach_m")
    return (
        p.join(c, ["_cx", "_cy", *keys])
        .withColumn(distance_col, d)
        .filter(test)
        .drop("_cx", "_cy", "_reach_m")
    )
