"""DuckDB cross-check SQL for the discovery jobs (brute-force distance joins)."""

from __future__ import annotations

from .sites_sql import SITE_REQUEST_MERGE
from .sql_parts import FORMAT_IN_FORCE, MASTER, cents_sum, dist

_NEAR = f"""
sp AS (SELECT scenario_id, lon AS site_lon, lat AS site_lat, radius_km FROM sites),
near AS (
  SELECT s.scenario_id, b.block_id, b.zone_id, b.lon, b.lat, b.spend,
         {dist('b.lon', 'b.lat', 's.site_lon', 's.site_lat')} AS distance_m
  FROM blocks b CROSS JOIN sp s
  WHERE b.lon IS NOT NULL AND b.lat IS NOT NULL
    AND {dist('b.lon', 'b.lat', 's.site_lon', 's.site_lat')} / 1000 < s.radius_km
)"""

_CATCH = f"""{_NEAR},
nz AS (SELECT DISTINCT scenario_id, zone_id FROM near WHERE zone_id IS NOT NULL),
cent AS (
  SELECT zone_id, avg(lon) AS c_lon, avg(lat) AS c_lat FROM blocks
  WHERE lon IS NOT NULL AND lat IS NOT NULL AND zone_id IN (SELECT zone_id FROM nz)
  GROUP BY zone_id
),
catch0 AS (
  SELECT n.scenario_id, n.zone_id,
         floor({dist('c.c_lon', 'c.c_lat', 's.site_lon', 's.site_lat')} * 100) / 100 AS distance_m
  FROM nz n JOIN cent c ON n.zone_id = c.zone_id JOIN sp s ON n.scenario_id = s.scenario_id
),
catch AS (
  SELECT scenario_id, zone_id, distance_m,
         CAST(row_number() OVER (PARTITION BY scenario_id ORDER BY distance_m, zone_id) AS INTEGER)
           AS zone_ord
  FROM catch0
)"""

COMPETITION_CTES = f"""{_CATCH}, {MASTER}, {FORMAT_IN_FORCE},
prox AS (
  SELECT b.zone_id, m.store,
         min({dist('b.lon', 'b.lat', 'm.lon', 'm.lat')}) AS min_distance_m
  FROM blocks b JOIN master m ON b.city = m.city
  WHERE b.zone_id IN (SELECT zone_id FROM catch)
    AND b.lon IS NOT NULL AND b.lat IS NOT NULL AND m.lon IS NOT NULL AND m.lat IS NOT NULL
    AND {dist('b.lon', 'b.lat', 'm.lon', 'm.lat')} < 500
  GROUP BY b.zone_id, m.store
),
ns AS (
  SELECT DISTINCT c.scenario_id, p.store
  FROM catch c JOIN prox p ON c.zone_id = p.zone_id JOIN master m ON p.store = m.store
  WHERE EXISTS (SELECT 1 FROM sel WHERE sel.scenario_id = c.scenario_id
                AND (sel.format = m.format OR sel.format = '--todos--'))
),
links AS (
  SELECT DISTINCT store, zone_id FROM store_zones WHERE store IS NOT NULL AND zone_id IS NOT NULL
),
ls AS (
  SELECT DISTINCT c.scenario_id, l.store FROM catch c JOIN links l ON c.zone_id = l.zone_id
  WHERE l.store IN (SELECT store FROM master)
),
comp0 AS (SELECT scenario_id, store FROM ns UNION SELECT scenario_id, store FROM ls),
comp1 AS (
  SELECT c.scenario_id, c.store, {dist('m.lon', 'm.lat', 's.site_lon', 's.site_lat')} AS distance_m,
         m.factor
  FROM comp0 c JOIN master m ON c.store = m.store JOIN sp s ON c.scenario_id = s.scenario_id
),
comp AS (
  SELECT scenario_id, store, distance_m, factor,
         CAST(row_number() OVER (PARTITION BY scenario_id
                                 ORDER BY distance_m ASC NULLS FIRST, store) AS INTEGER) AS store_ord
  FROM comp1
),
inc AS (
  SELECT c.scenario_id, c.zone_id, c.zone_ord, p.store, p.store_ord,
         CAST(CASE WHEN EXISTS (SELECT 1 FROM links l WHERE l.zone_id = c.zone_id
                                AND l.store = p.store) THEN 1 ELSE 0 END AS INTEGER) AS linked
  FROM catch c JOIN comp p ON c.scenario_id = p.scenario_id
)"""

BLOCKS_IN_RADIUS = f"""
WITH {_NEAR}
SELECT DISTINCT scenario_id, block_id, zone_id, lon, lat, distance_m FROM near
"""

CATCHMENT_ZONES = f"""
WITH {_CATCH}
SELECT scenario_id, zone_id, distance_m, zone_ord FROM catch
"""

CATCHMENT_BLOCKS = f"""
WITH {_CATCH},
rows AS (SELECT DISTINCT zone_id, block_id, lon, lat, spend FROM blocks)
SELECT c.scenario_id, c.zone_id, r.block_id, r.lon, r.lat, r.spend,
       coalesce({dist('r.lon', 'r.lat', 's.site_lon', 's.site_lat')} / 1000 < s.radius_km, false)
         AS in_radius
FROM catch c JOIN rows r ON c.zone_id = r.zone_id JOIN sp s ON c.scenario_id = s.scenario_id
"""

ZONE_STORE_PROXIMITY = f"""
WITH {MASTER}
SELECT b.zone_id, m.store, min({dist('b.lon', 'b.lat', 'm.lon', 'm.lat')}) AS min_distance_m
FROM blocks b JOIN master m ON b.city = m.city
WHERE b.zone_id IS NOT NULL AND b.lon IS NOT NULL AND b.lat IS NOT NULL
  AND m.lon IS NOT NULL AND m.lat IS NOT NULL
  AND {dist('b.lon', 'b.lat', 'm.lon', 'm.lat')} < 500
GROUP BY b.zone_id, m.store
"""

NEAR_STORES = f"""
WITH {COMPETITION_CTES}
SELECT scenario_id, store FROM ns
"""

LINKED_STORES = f"""
WITH {COMPETITION_CTES}
SELECT scenario_id, store FROM ls
"""

COMPETITOR_STORES = f"""
WITH {COMPETITION_CTES}
SELECT scenario_id, store, distance_m, store_ord FROM comp
"""

FACTOR_SHEET = f"""
WITH {COMPETITION_CTES}
SELECT scenario_id, store, factor, distance_m, store_ord FROM comp
"""

INCIDENCE_MATRIX = f"""
WITH {COMPETITION_CTES}
SELECT scenario_id, zone_id, zone_ord, store, store_ord, linked FROM inc
"""

SCENARIO_LINKS = f"""
WITH {COMPETITION_CTES}
SELECT scenario_id, zone_id, store FROM inc WHERE linked = 1
"""

FORMAT_SELECTION_IN_FORCE = f"""
WITH {FORMAT_IN_FORCE}
SELECT scenario_id, format, uploaded_at FROM sel
"""

CATCHMENT_RADIUS_SWEEP = f"""
WITH sp AS (SELECT scenario_id, lon AS site_lon, lat AS site_lat FROM sites),
radii AS (SELECT CAST(unnest([0.5, 1.0, 1.5, 2.0, 3.0]) AS DOUBLE) AS radius_km),
inside AS (
  SELECT DISTINCT s.scenario_id, r.radius_km, b.block_id, b.zone_id, b.lon, b.lat, b.spend
  FROM blocks b CROSS JOIN sp s CROSS JOIN radii r
  WHERE b.lon IS NOT NULL AND b.lat IS NOT NULL
    AND {dist('b.lon', 'b.lat', 's.site_lon', 's.site_lat')} / 1000 < r.radius_km
),
agg AS (
  SELECT scenario_id, radius_km, count(DISTINCT zone_id) AS zones, count(*) AS blocks,
         sum(spend) AS spend
  FROM inside GROUP BY scenario_id, radius_km
)
SELECT s.scenario_id, r.radius_km, coalesce(a.zones, 0) AS zones, coalesce(a.blocks, 0) AS blocks,
       coalesce(a.spend, 0.0) AS spend
FROM sp s CROSS JOIN radii r
LEFT JOIN agg a ON a.scenario_id = s.scenario_id AND a.radius_km = r.radius_km
"""

LINK_COVERAGE = f"""
WITH {COMPETITION_CTES},
per_store AS (SELECT store, count(*) AS linked_zones FROM links GROUP BY store),
inside AS (
  SELECT c.scenario_id, l.store, count(*) AS linked_in_catchment
  FROM catch c JOIN links l ON c.zone_id = l.zone_id GROUP BY c.scenario_id, l.store
)
SELECT c.scenario_id, c.store, coalesce(p.linked_zones, 0) AS linked_zones,
       coalesce(i.linked_in_catchment, 0) AS linked_in_catchment,
       CASE WHEN p.linked_zones > 0 THEN coalesce(i.linked_in_catchment, 0) / p.linked_zones END
         AS coverage
FROM comp0 c
LEFT JOIN per_store p ON p.store = c.store
LEFT JOIN inside i ON i.scenario_id = c.scenario_id AND i.store = c.store
"""


CATCHMENT_OVERLAP = f"""
WITH {_CATCH},
spend AS (
  SELECT zone_id, coalesce(sum(spend), 0.0) AS spend
  FROM (SELECT DISTINCT block_id, zone_id, city, lon, lat, spend FROM blocks) GROUP BY zone_id
)
SELECT a.scenario_id AS scenario_a, b.scenario_id AS scenario_b, count(*) AS shared_zones,
       sum(s.spend) AS shared_spend
FROM catch a JOIN catch b ON a.zone_id = b.zone_id AND a.scenario_id < b.scenario_id
JOIN spend s ON s.zone_id = a.zone_id
GROUP BY a.scenario_id, b.scenario_id
"""

# Block rows and the split of their spend among the weighted stores of a table ``w``.
_BLOCK_ROWS = """
b AS (SELECT DISTINCT block_id, zone_id, city, lon, lat, spend FROM blocks WHERE zone_id IS NOT NULL)"""

_SPLIT = f"""
p AS (
  SELECT w.*, b.block_id, b.spend, w.factor / round({dist('b.lon', 'b.lat', 'w.s_lon', 'w.s_lat')}, 2) AS utility
  FROM b JOIN w ON b.zone_id = w.zone_id
),
c AS (
  SELECT *, round(spend * utility / sum(utility) OVER (PARTITION BY scenario_id, block_id), 2) AS capture
  FROM p
)"""

_ATTRACTS = "m.lon IS NOT NULL AND m.lat IS NOT NULL AND m.factor > 0 AND NOT isnan(m.factor)"

MARKET_BASELINE = f"""
WITH {MASTER}, {_BLOCK_ROWS},
w AS (
  SELECT DISTINCT '' AS scenario_id, l.zone_id, l.store, m.lon AS s_lon, m.lat AS s_lat, m.factor
  FROM store_zones l JOIN master m ON l.store = m.store WHERE {_ATTRACTS}
), {_SPLIT},
z AS (SELECT zone_id, store, {cents_sum('capture')} AS capture FROM c GROUP BY zone_id, store)
SELECT s.zone_id, z.store, z.capture, s.zone_spend
FROM (SELECT zone_id, coalesce(sum(spend), 0.0) AS zone_spend FROM b GROUP BY zone_id) s
LEFT JOIN z ON z.zone_id = s.zone_id
"""

SITE_SCREENING = f"""
WITH {COMPETITION_CTES}, {_BLOCK_ROWS},
w AS (
  SELECT i.scenario_id, i.zone_id, i.store, m.lon AS s_lon, m.lat AS s_lat, m.factor
  FROM inc i JOIN master m ON i.store = m.store JOIN sites s ON s.scenario_id = i.scenario_id
  WHERE i.linked = 1 AND i.store IS DISTINCT FROM s.candidate AND {_ATTRACTS}
  UNION ALL
  SELECT k.scenario_id, k.zone_id, NULL, s.lon, s.lat, 1.0 FROM catch k JOIN sites s ON s.scenario_id = k.scenario_id
), {_SPLIT},
t AS (
  SELECT scenario_id, coalesce({cents_sum('CASE WHEN store IS NULL THEN capture END')}, 0.0) AS candidate_capture,
         coalesce({cents_sum('capture')}, 0.0) AS total_capture
  FROM c GROUP BY scenario_id
)
SELECT k.scenario_id, coalesce(t.candidate_capture, 0.0) AS candidate_capture, coalesce(t.total_capture, 0.0) AS total_capture,
       CASE WHEN t.total_capture <> 0 THEN t.candidate_capture / t.total_capture END AS candidate_share, k.zones
FROM (SELECT scenario_id, count(*) AS zones FROM catch GROUP BY scenario_id) k LEFT JOIN t ON t.scenario_id = k.scenario_id
"""

# The starting matrix over the sites after all requests, and which of them are new or have moved.
SITE_REFRESH = f"""
WITH after_log AS ({SITE_REQUEST_MERGE}), {COMPETITION_CTES.replace("FROM sites)", "FROM after_log)")}
SELECT i.scenario_id, i.zone_id, i.zone_ord, i.store, i.store_ord, i.linked,
       NOT coalesce(a.lon = s.lon AND a.lat = s.lat AND a.radius_km = s.radius_km, false) AS refreshed
FROM inc i JOIN after_log a ON a.scenario_id = i.scenario_id LEFT JOIN sites s ON s.scenario_id = i.scenario_id
"""

CLOSURE_TRANSFER = f"""
WITH {MASTER}, {_BLOCK_ROWS},
w AS (
  SELECT DISTINCT '' AS scenario_id, l.zone_id, l.store, m.lon AS s_lon, m.lat AS s_lat, m.factor
  FROM store_zones l JOIN master m ON l.store = m.store WHERE {_ATTRACTS}
), {_SPLIT},
u AS (SELECT *, sum(utility) OVER (PARTITION BY block_id) AS total FROM p WHERE utility IS NOT NULL),
today AS (SELECT store, sum(spend * utility / total) AS captured FROM u GROUP BY store),
closing AS (SELECT DISTINCT store AS closed_store, block_id FROM u),
later AS (
  SELECT k.closed_store, u.store, u.spend, u.spend * u.utility / u.total AS before,
         u.spend * u.utility / sum(u.utility) OVER (PARTITION BY k.closed_store, u.block_id) AS after
  FROM closing k JOIN u ON u.block_id = k.block_id AND u.store <> k.closed_store
),
gains AS (
  SELECT closed_store, store AS gaining_store, sum(after - before) AS gain
  FROM later WHERE spend IS NOT NULL GROUP BY closed_store, store
  UNION ALL
  SELECT store, NULL, sum(spend * utility / total) FROM u
  WHERE spend IS NOT NULL AND block_id IN (SELECT block_id FROM closing GROUP BY block_id HAVING count(*) = 1)
  GROUP BY store
)
SELECT g.closed_store, g.gaining_store, g.gain, CASE WHEN t.captured <> 0 THEN g.gain / t.captured END AS share
FROM gains g JOIN today t ON t.store = g.closed_store
"""
