"""Great-circle distance and grid-cell helpers, all as native Spark column expressions.

Points are WGS84 degrees, longitude first. Distances are metres on a sphere of
mean Earth radius. Everything here compiles into whole-stage codegen: no UDFs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for every distance.
EARTH_RADIUS_M = 6371008.8

# Default grid resolution in degrees for distance joins. A cell is about 2.2 km
# north-south, so a 3 km catchment covers a handful of cells and a 500 m reach
# at most four.
DEFAULT_CELL_DEG = 0.02

# Relative and absolute slack added to the cell cover so that rounding in the
# trigonometry can never drop a pair that the exact predicate would keep.
_COVER_SLACK_REL = 1e-9
_COVER_SLACK_DEG = 1e-7


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def distance_m(lon1, lat1, lon2, lat2) -> Column:
    """Haversine distance in metres; NULL if any coordinate is NULL.

    The haversine term is clamped with ``when`` rather than ``least`` because
    ``least`` skips NULLs and would turn a missing point into half the globe.
    """
    lon1, lat1, lon2, lat2 = map(_col, (lon1, lat1, lon2, lat2))
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    h = F.pow(F.sin((p2 - p1) / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(
        F.sin(F.radians(lon2 - lon1) / 2), 2
    )
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * EARTH_RADIUS_M) * F.asin(F.sqrt(h))


def truncate_places(x, places: int) -> Column:
    """Truncate a non-negative value toward zero to ``places`` decimals."""
    scale = 10.0 ** places
    return F.floor(_col(x) * F.lit(scale)) / F.lit(scale)


def round_half_up(x, places: int) -> Column:
    """Round the double's own value half away from zero to ``places`` decimals.

    ``round(x, n)`` on a double rounds its shortest decimal form, so a product
    such as 2.55 * 0.5 (stored just below 1.275) would go up. Scaling first and
    rounding the scaled double to an integer rounds the stored value, as C's
    ``round`` does: a scaled value prints as an exact half only when it is one.
    """
    scale = 10.0 ** places
    return F.round(_col(x) * F.lit(scale), 0) / F.lit(scale)


def cents(x) -> Column:
    """A value already rounded to cents, as an exact whole number of cents."""
    return F.round(_col(x) * F.lit(100.0)).cast("long")


def from_cents(x) -> Column:
    return _col(x).cast("double") / F.lit(100.0)


def _n_lon_cells(cell_deg: float) -> int:
    return int(math.ceil(360.0 / cell_deg))


def _n_lat_cells(cell_deg: float) -> int:
    return int(math.ceil(180.0 / cell_deg))


def point_cell(lon, lat, cell_deg: float = DEFAULT_CELL_DEG) -> tuple[Column, Column]:
    """The one grid cell holding a point, as (cx, cy) integer columns."""
    lon, lat = _col(lon), _col(lat)
    n_lon = _n_lon_cells(cell_deg)
    n_lat = _n_lat_cells(cell_deg)
    cx = F.pmod(F.floor((lon + F.lit(180.0)) / F.lit(cell_deg)).cast("int"), F.lit(n_lon))
    cy = F.floor((lat + F.lit(90.0)) / F.lit(cell_deg)).cast("int")
    cy = F.when(cy >= n_lat, F.lit(n_lat - 1)).when(cy < 0, F.lit(0)).otherwise(cy)
    return cx, cy


def covering_cells(lon, lat, radius_m, cell_deg: float = DEFAULT_CELL_DEG) -> Column:
    """Array of struct(cx, cy): every cell that a circle of ``radius_m`` can touch.

    The circle's angular radius is ``a = r / R``; its latitude band is ``lat ± a``
    and its longitude half-width ``asin(sin a / cos lat)``. Longitudes wrap at
    ±180 degrees, and a circle holding a pole covers every longitude.
    """
    lon, lat, radius_m = map(_col, (lon, lat, radius_m))
    n_lon = _n_lon_cells(cell_deg)
    n_lat = _n_lat_cells(cell_deg)
    a = radius_m / F.lit(EARTH_RADIUS_M) * F.lit(1.0 + _COVER_SLACK_REL)
    a_deg = F.degrees(a) + F.lit(_COVER_SLACK_DEG)
    lat_lo = lat - a_deg
    lat_hi = lat + a_deg
    ratio = F.sin(a) / F.cos(F.radians(lat))
    holds_pole = (lat_hi >= 90.0) | (lat_lo <= -90.0) | (ratio >= 1.0) | (a_deg >= 90.0)
    half_w = F.degrees(F.asin(F.when(ratio >= 1.0, F.lit(1.0)).otherwise(ratio))) * F.lit(
        1.0 + _COVER_SLACK_REL
    ) + F.lit(_COVER_SLACK_DEG)
    cx_lo = F.floor((lon - half_w + F.lit(180.0)) / F.lit(cell_deg)).cast("int")
    cx_hi = F.floor((lon + half_w + F.lit(180.0)) / F.lit(cell_deg)).cast("int")
    all_lon = holds_pole | ((cx_hi - cx_lo + 1) >= n_lon)
    lon_cells = F.when(all_lon, F.sequence(F.lit(0), F.lit(n_lon - 1))).otherwise(
        F.transform(F.sequence(cx_lo, cx_hi), lambda x: F.pmod(x, F.lit(n_lon)))
    )
    cy_lo = F.floor((F.greatest(lat_lo, F.lit(-90.0)) + F.lit(90.0)) / F.lit(cell_deg)).cast("int")
    cy_hi = F.floor((F.least(lat_hi, F.lit(90.0)) + F.lit(90.0)) / F.lit(cell_deg)).cast("int")
    cy_lo = F.when(cy_lo < 0, F.lit(0)).otherwise(cy_lo)
    cy_hi = F.when(cy_hi >= n_lat, F.lit(n_lat - 1)).otherwise(cy_hi)
    lat_cells = F.sequence(cy_lo, cy_hi)
    return F.flatten(
        F.transform(
            lat_cells,
            lambda y: F.transform(lon_cells, lambda x: F.struct(x.alias("cx"), y.alias("cy"))),
        )
    )
