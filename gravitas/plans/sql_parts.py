"""Shared pieces of the DuckDB cross-check SQL used to check the Spark jobs.

The cross-check SQL restates each query by brute force (plain cross joins,
correlated subqueries) over tables registered as views under their own names.
"""

from __future__ import annotations

# Twice the mean Earth radius in metres.
TWO_R = "CAST(12742017.6 AS DOUBLE)"


def dist(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Haversine metres, the same operation order as the Spark expression."""
    h = (
        f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))"
    )
    return f"({TWO_R} * asin(sqrt(CASE WHEN {h} > 1 THEN 1.0 ELSE {h} END)))"


def cents_sum(x: str) -> str:
    """Exact sum of a cents-rounded value, NULL when all are NULL."""
    return f"(sum(CAST(round({x} * 100) AS BIGINT)) / 100.0)"


MASTER = """
master AS (
  SELECT store, min(city) AS city, min(lon) AS lon, min(lat) AS lat,
         min(sales_area) AS sales_area, min(factor) AS factor, min(format) AS format
  FROM (SELECT DISTINCT store, city, lon, lat, sales_area, factor, format
        FROM stores WHERE store IS NOT NULL)
  GROUP BY store HAVING count(*) = 1
)"""

FORMAT_IN_FORCE = """
sel AS (
  SELECT DISTINCT f.scenario_id, f.format, f.uploaded_at
  FROM format_selection f
  JOIN (SELECT scenario_id, max(uploaded_at) AS m FROM format_selection GROUP BY 1) l
    ON f.scenario_id = l.scenario_id AND f.uploaded_at = l.m
)"""

FILTER_IN_FORCE = """
bf AS (
  SELECT DISTINCT f.scenario_id, f.block_id, f.uploaded_at
  FROM block_filter f
  JOIN (SELECT scenario_id, max(uploaded_at) AS m FROM block_filter GROUP BY 1) l
    ON f.scenario_id = l.scenario_id AND f.uploaded_at = l.m
)"""

WEIGHTS = """
served AS (
  SELECT DISTINCT scenario_id, zone_id FROM matrix_cells
  WHERE store_ord = 0 AND weight > 0 AND NOT isnan(weight)
),
weights AS (
  SELECT c.scenario_id, c.zone_id, c.store, min(c.weight) AS weight
  FROM matrix_cells c JOIN served s ON c.scenario_id = s.scenario_id AND c.zone_id = s.zone_id
  WHERE c.weight > 0 AND NOT isnan(c.weight)
  GROUP BY c.scenario_id, c.zone_id, c.store
)"""
