"""DuckDB cross-check SQL for the evaluation jobs."""

from __future__ import annotations

from .discovery_sql import COMPETITION_CTES
from .sql_parts import FILTER_IN_FORCE, MASTER, WEIGHTS, cents_sum, dist


def model_ctes(w: str = "weights", p: str = "") -> str:
    """CTEs from weights ``w`` to zone capture, with every CTE name prefixed by ``p``."""
    return f"""
{p}cand AS (
  SELECT scenario_id, min(store) AS candidate FROM matrix_cells WHERE store_ord = 0
    AND scenario_id IN (SELECT scenario_id FROM {w}) GROUP BY scenario_id
),
{p}szones AS (SELECT DISTINCT scenario_id, zone_id FROM {w}),
{p}eff AS (
  SELECT z.scenario_id, b.zone_id, b.block_id, b.city, b.lon, b.lat, b.spend,
         (pz.zone_id IS NOT NULL) AS is_partial
  FROM {p}szones z
  JOIN (SELECT DISTINCT block_id, zone_id, city, lon, lat, spend FROM blocks) b
    ON b.zone_id = z.zone_id
  LEFT JOIN partial pz ON pz.scenario_id = z.scenario_id AND pz.zone_id = z.zone_id
  WHERE pz.zone_id IS NULL
     OR EXISTS (SELECT 1 FROM bf WHERE bf.scenario_id = z.scenario_id AND bf.block_id = b.block_id)
),
{p}sstores AS (
  SELECT w.scenario_id, m.store, m.lon, m.lat, m.sales_area, false AS is_candidate
  FROM (SELECT DISTINCT scenario_id, store FROM {w}) w
  JOIN {p}cand c ON w.scenario_id = c.scenario_id
  JOIN master m ON m.store = w.store
  WHERE w.store <> c.candidate
  UNION ALL
  SELECT c.scenario_id, c.candidate, s.lon, s.lat, s.sales_area, true
  FROM {p}cand c JOIN sites s ON c.scenario_id = s.scenario_id
),
{p}sst AS (
  SELECT s.*, f.factor FROM {p}sstores s
  LEFT JOIN sfactor f ON f.scenario_id = s.scenario_id AND f.store = s.store
),
{p}pairs AS (
  SELECT e.scenario_id, e.zone_id, e.block_id, w.store, e.spend, e.lon, e.lat, e.is_partial,
         w.weight, s.lon AS s_lon, s.lat AS s_lat, s.factor, s.sales_area,
         round({dist('e.lon', 'e.lat', 's.lon', 's.lat')}, 2) AS distance_m
  FROM {p}eff e
  JOIN {w} w ON w.scenario_id = e.scenario_id AND w.zone_id = e.zone_id
  LEFT JOIN {p}sst s ON s.scenario_id = w.scenario_id AND s.store = w.store
),
{p}putil AS (SELECT *, factor * weight / distance_m AS utility FROM {p}pairs),
{p}bcap AS (
  SELECT *, round(spend * utility / sum(utility) OVER (PARTITION BY scenario_id, block_id), 2)
         AS capture
  FROM {p}putil
),
{p}cent AS (
  SELECT scenario_id, zone_id, avg(lon) AS lon, avg(lat) AS lat, count(*) AS blocks
  FROM {p}eff WHERE lon IS NOT NULL AND lat IS NOT NULL GROUP BY scenario_id, zone_id
),
{p}zsd AS (
  SELECT w.scenario_id, w.zone_id, w.store,
         round({dist('s.lon', 's.lat', 'c.lon', 'c.lat')} / 1000, 3) AS distance_km
  FROM {w} w
  JOIN {p}sst s ON s.scenario_id = w.scenario_id AND s.store = w.store
  JOIN {p}cent c ON c.scenario_id = w.scenario_id AND c.zone_id = w.zone_id
),
{p}zc AS (
  SELECT g.scenario_id, g.zone_id,
         CASE WHEN g.partial THEN g.zone_id || '"' ELSE g.zone_id END AS zone_label,
         g.store, g.capture, d.distance_km, s.sales_area,
         round(s.factor * w.weight, 2) AS effective_factor,
         coalesce(g.store = c.candidate, false) AS is_candidate
  FROM (SELECT scenario_id, zone_id, store, {cents_sum('capture')} AS capture,
               bool_or(is_partial) AS partial
        FROM {p}bcap GROUP BY scenario_id, zone_id, store) g
  JOIN {w} w ON w.scenario_id = g.scenario_id AND w.zone_id = g.zone_id AND w.store = g.store
  LEFT JOIN {p}zsd d ON d.scenario_id = g.scenario_id AND d.zone_id = g.zone_id
       AND d.store = g.store
  LEFT JOIN {p}sst s ON s.scenario_id = g.scenario_id AND s.store = g.store
  LEFT JOIN {p}cand c ON c.scenario_id = g.scenario_id
)"""


_INPUTS = f"""{MASTER}, {FILTER_IN_FORCE}, {WEIGHTS},
partial AS (
  SELECT DISTINCT bf.scenario_id, b.zone_id FROM blocks b JOIN bf ON b.block_id = bf.block_id
  WHERE b.zone_id IS NOT NULL
),
sfactor AS (
  SELECT scenario_id, store,
         CASE WHEN count(DISTINCT factor) = 1 AND count(*) = count(factor) THEN min(factor) END
           AS factor
  FROM factors GROUP BY scenario_id, store
)"""

MODEL = f"WITH {_INPUTS}, {model_ctes()}"

ZC_COLS = ("scenario_id, zone_id, zone_label, store, capture, distance_km, sales_area, "
           "effective_factor, is_candidate")

WEIGHTS_TABLE = f"""
WITH {WEIGHTS}
SELECT scenario_id, zone_id, store, weight FROM weights
"""

CANDIDATE_ZONES = """
SELECT c.scenario_id, c.zone_id, CAST(min(c.zone_ord) AS INTEGER) AS zone_ord
FROM matrix_cells c
WHERE EXISTS (SELECT 1 FROM matrix_cells d WHERE d.scenario_id = c.scenario_id
              AND d.zone_id = c.zone_id AND d.store_ord = 0 AND d.weight > 0 AND NOT isnan(d.weight))
GROUP BY c.scenario_id, c.zone_id
"""

REPEATED_WEIGHT_CELLS = f"""
WITH {WEIGHTS}
SELECT c.scenario_id, c.zone_id, c.store, count(*) AS cells, min(c.weight) AS weight_min,
       max(c.weight) AS weight_max
FROM matrix_cells c JOIN served s ON c.scenario_id = s.scenario_id AND c.zone_id = s.zone_id
WHERE c.weight > 0 AND NOT isnan(c.weight)
GROUP BY c.scenario_id, c.zone_id, c.store HAVING count(*) >= 2
"""

BLOCK_FILTER_IN_FORCE = f"""
WITH {FILTER_IN_FORCE}
SELECT scenario_id, block_id, uploaded_at FROM bf
"""

PARTIAL_ZONES = f"""
WITH {_INPUTS}
SELECT scenario_id, zone_id FROM partial
"""

EFFECTIVE_BLOCKS = f"""{MODEL}
SELECT scenario_id, zone_id, block_id, city, lon, lat, spend, is_partial FROM eff
"""

EFFECTIVE_CENTROIDS = f"""{MODEL}
SELECT scenario_id, zone_id, lon, lat, blocks FROM cent
"""

ZONES_WITHOUT_BLOCKS = f"""{MODEL}
SELECT scenario_id, zone_id FROM szones z
WHERE NOT EXISTS (SELECT 1 FROM eff e WHERE e.scenario_id = z.scenario_id AND e.zone_id = z.zone_id)
"""

BLOCK_FILTER_EFFECT = f"""{MODEL}
SELECT z.scenario_id, z.zone_id, count(*) AS blocks_all,
       count(*) FILTER (WHERE k.block_id IS NOT NULL) AS blocks_kept,
       coalesce(sum(b.spend), 0.0) AS spend_all,
       coalesce(sum(b.spend) FILTER (WHERE k.block_id IS NOT NULL), 0.0) AS spend_kept
FROM szones z
JOIN partial pz ON pz.scenario_id = z.scenario_id AND pz.zone_id = z.zone_id
JOIN (SELECT DISTINCT block_id, zone_id, city, lon, lat, spend FROM blocks) b ON b.zone_id = z.zone_id
LEFT JOIN (SELECT DISTINCT scenario_id, block_id FROM bf) k
  ON k.scenario_id = z.scenario_id AND k.block_id = b.block_id
GROUP BY z.scenario_id, z.zone_id
"""

SCENARIO_STORES = f"""{MODEL}
SELECT scenario_id, store, lon, lat, sales_area, factor, is_candidate FROM sst
"""

MISSING_FACTOR_STORES = f"""{MODEL}
SELECT w.scenario_id, w.store,
       CASE WHEN s.store IS NULL THEN 'not_in_master' ELSE 'no_factor' END AS reason
FROM (SELECT DISTINCT scenario_id, store FROM weights) w
LEFT JOIN sst s ON s.scenario_id = w.scenario_id AND s.store = w.store
WHERE s.store IS NULL OR s.factor IS NULL
"""

RELOCATIONS = f"""
WITH {MASTER},
cand AS (SELECT scenario_id, min(store) AS candidate FROM matrix_cells WHERE store_ord = 0
         GROUP BY scenario_id)
SELECT c.scenario_id, m.store, m.lon AS old_lon, m.lat AS old_lat, s.lon AS new_lon,
       s.lat AS new_lat, {dist('m.lon', 'm.lat', 's.lon', 's.lat')} AS moved_m
FROM cand c JOIN master m ON m.store = c.candidate
LEFT JOIN sites s ON s.scenario_id = c.scenario_id
"""

BLOCK_CAPTURE = f"""{MODEL}
SELECT scenario_id, zone_id, block_id, store, spend, distance_m, utility, capture FROM bcap
"""

BLOCK_UTILITY_TOTALS = f"""{MODEL}
SELECT scenario_id, block_id, sum(utility) AS total_utility, count(*) AS pairs
FROM bcap GROUP BY scenario_id, block_id
"""

ZERO_DISTANCE_PAIRS = f"""{MODEL}
SELECT DISTINCT scenario_id, zone_id, block_id, store FROM pairs WHERE distance_m = 0
"""

ZONE_STORE_DISTANCE = f"""{MODEL}
SELECT scenario_id, zone_id, store, distance_km FROM zsd
"""

ZONE_CAPTURE = f"""{MODEL}
SELECT {ZC_COLS} FROM zc
"""

ZONE_CAPTURE_ONE_SCENARIO = f"""{MODEL}
SELECT {ZC_COLS} FROM zc WHERE scenario_id = (SELECT min(scenario_id) FROM weights)
"""

ZONE_TOTALS = f"""{MODEL}
SELECT scenario_id, zone_id, count(*) AS stores,
       coalesce(sum(sales_area), 0.0) AS total_sales_area,
       coalesce({cents_sum('capture')}, 0.0) AS total_capture
FROM zc GROUP BY scenario_id, zone_id
"""

STORE_CAPTURE_TOTALS = f"""{MODEL}
SELECT scenario_id, store, {cents_sum('capture')} AS capture, count(capture) AS zones,
       bool_or(is_candidate) AS is_candidate
FROM zc GROUP BY scenario_id, store
"""

_SUMMARY = f"""
summary AS (
  SELECT scenario_id,
         coalesce({cents_sum('CASE WHEN is_candidate THEN capture END')}, 0.0) AS candidate_capture,
         {cents_sum('capture')} AS total_capture,
         count(DISTINCT zone_id) AS zones
  FROM zc GROUP BY scenario_id
)"""

CANDIDATE_CAPTURE_SUMMARY = f"""{MODEL}, {_SUMMARY}
SELECT scenario_id, candidate_capture, total_capture,
       CASE WHEN total_capture <> 0 THEN candidate_capture / total_capture END AS candidate_share,
       zones
FROM summary
"""

SITE_RANKING = f"""{MODEL}, {_SUMMARY}
SELECT scenario_id, candidate_capture,
       CAST(rank() OVER (ORDER BY candidate_capture DESC) AS INTEGER) AS site_rank
FROM summary
"""

ALLOCATION_BALANCE = f"""{MODEL}
SELECT a.scenario_id, a.block_id, s.spend, a.allocated, a.stores, a.allocated - s.spend AS gap
FROM (SELECT scenario_id, block_id, coalesce({cents_sum('capture')}, 0.0) AS allocated,
             count(capture) AS stores
      FROM bcap GROUP BY scenario_id, block_id) a
JOIN (SELECT scenario_id, block_id, sum(spend) AS spend
      FROM (SELECT DISTINCT scenario_id, block_id, zone_id, spend FROM bcap)
      GROUP BY scenario_id, block_id) s
  ON a.scenario_id = s.scenario_id AND a.block_id = s.block_id
"""

CAPTURE_MATRIX = f"""{MODEL}
SELECT g.scenario_id, g.zone_id, zo.zone_ord, g.store, so.store_ord,
       CASE WHEN z.store IS NULL THEN 0.0 ELSE z.capture END AS capture
FROM (SELECT DISTINCT scenario_id, zone_id, store FROM matrix_cells) g
JOIN (SELECT scenario_id, zone_id, min(zone_ord) AS zone_ord FROM matrix_cells
      GROUP BY scenario_id, zone_id) zo ON zo.scenario_id = g.scenario_id AND zo.zone_id = g.zone_id
JOIN (SELECT scenario_id, store, min(store_ord) AS store_ord FROM matrix_cells
      GROUP BY scenario_id, store) so ON so.scenario_id = g.scenario_id AND so.store = g.store
LEFT JOIN zc z ON z.scenario_id = g.scenario_id AND z.zone_id = g.zone_id AND z.store = g.store
"""

SHARE_REPORT = f"""{MODEL},
rep AS (
  SELECT z.*, zo.zone_ord,
         coalesce(sum(z.sales_area) OVER (PARTITION BY z.scenario_id, z.zone_id), 0.0) AS tsa,
         coalesce(sum(CAST(round(z.capture * 100) AS BIGINT))
                  OVER (PARTITION BY z.scenario_id, z.zone_id) / 100.0, 0.0) AS tc
  FROM zc z
  JOIN (SELECT scenario_id, zone_id, CAST(min(zone_ord) AS INTEGER) AS zone_ord FROM matrix_cells
        GROUP BY scenario_id, zone_id) zo
    ON zo.scenario_id = z.scenario_id AND zo.zone_id = z.zone_id
)
SELECT scenario_id, zone_ord,
       CAST(row_number() OVER (PARTITION BY scenario_id, zone_id
            ORDER BY is_candidate DESC, distance_km ASC NULLS LAST, store) AS INTEGER) AS row_in_zone,
       zone_label, store, sales_area, tsa AS total_sales_area,
       sales_area / CASE WHEN tsa > 0 THEN tsa ELSE 1.0 END AS sales_area_share,
       effective_factor, distance_km, capture,
       capture / CASE WHEN tc > 0 THEN tc ELSE 1.0 END AS capture_share
FROM rep
"""

FORMAT_CAPTURE_SHARE = f"""{MODEL},
rows AS (
  SELECT z.scenario_id, z.is_candidate, CASE WHEN z.is_candidate THEN NULL ELSE m.format END AS format,
         z.capture
  FROM zc z LEFT JOIN master m ON m.store = z.store
),
g AS (
  SELECT scenario_id, is_candidate, format,
         coalesce(sum(CAST(round(capture * 100) AS BIGINT)), 0) AS c
  FROM rows GROUP BY scenario_id, is_candidate, format
),
t AS (SELECT scenario_id, sum(CAST(round(capture * 100) AS BIGINT)) AS t FROM rows GROUP BY 1)
SELECT g.scenario_id, g.is_candidate, g.format, g.c / 100.0 AS capture,
       CASE WHEN t.t <> 0 THEN g.c / t.t END AS share
FROM g JOIN t ON g.scenario_id = t.scenario_id
"""

COMPETITOR_IMPACT = f"""
WITH {_INPUTS},
wo_weights AS (
  SELECT w.* FROM weights w
  JOIN (SELECT scenario_id, min(store) AS candidate FROM matrix_cells WHERE store_ord = 0
        GROUP BY scenario_id) c ON c.scenario_id = w.scenario_id
  WHERE w.store <> c.candidate
),
{model_ctes()},
{model_ctes('wo_weights', 'wo_')},
a AS (
  SELECT scenario_id, store, coalesce(sum(CAST(round(capture * 100) AS BIGINT)), 0) AS c
  FROM zc WHERE NOT is_candidate GROUP BY scenario_id, store
),
b AS (
  SELECT scenario_id, store, coalesce(sum(CAST(round(capture * 100) AS BIGINT)), 0) AS c
  FROM wo_zc GROUP BY scenario_id, store
)
SELECT a.scenario_id, a.store, a.c / 100.0 AS capture_with,
       coalesce(b.c, 0) / 100.0 AS capture_without, (coalesce(b.c, 0) - a.c) / 100.0 AS loss
FROM a LEFT JOIN b ON a.scenario_id = b.scenario_id AND a.store = b.store
"""

SCENARIO_INPUT_VALIDATION = """
WITH scen AS (SELECT DISTINCT scenario_id FROM matrix_cells)
SELECT scenario_id, 'no_site' AS issue, CAST(NULL AS VARCHAR) AS subject FROM scen
WHERE scenario_id NOT IN (SELECT scenario_id FROM sites)
UNION ALL
SELECT scenario_id, 'no_candidate_zone', NULL FROM scen s
WHERE NOT EXISTS (SELECT 1 FROM matrix_cells c WHERE c.scenario_id = s.scenario_id
                  AND c.store_ord = 0 AND c.weight > 0 AND NOT isnan(c.weight))
UNION ALL
SELECT DISTINCT scenario_id, 'unknown_store', store FROM matrix_cells c
WHERE store_ord >= 1 AND NOT EXISTS (SELECT 1 FROM stores s WHERE s.store = c.store)
UNION ALL
SELECT DISTINCT scenario_id, 'missing_factor', store FROM matrix_cells c
WHERE NOT EXISTS (SELECT 1 FROM factors f WHERE f.scenario_id = c.scenario_id
                  AND f.store = c.store AND f.factor IS NOT NULL)
UNION ALL
SELECT scenario_id, 'conflicting_factor', store FROM factors
WHERE factor IS NOT NULL AND scenario_id IN (SELECT scenario_id FROM scen)
GROUP BY scenario_id, store HAVING count(DISTINCT factor) >= 2
UNION ALL
SELECT scenario_id, 'repeated_zone', zone_id FROM matrix_cells
GROUP BY scenario_id, zone_id HAVING count(DISTINCT zone_ord) >= 2
UNION ALL
SELECT DISTINCT scenario_id, 'bad_weight', zone_id FROM matrix_cells
WHERE weight < 0 OR isnan(weight)
"""

MATRIX_EDIT_DIFF = f"""
WITH {COMPETITION_CTES},
d AS (SELECT scenario_id, zone_id, store, linked FROM inc
      WHERE scenario_id IN (SELECT scenario_id FROM matrix_cells)),
e AS (SELECT scenario_id, zone_id, store, min(CASE WHEN NOT isnan(weight) THEN weight END) AS edited
      FROM matrix_cells WHERE store_ord >= 1 GROUP BY scenario_id, zone_id, store),
j AS (
  SELECT coalesce(d.scenario_id, e.scenario_id) AS scenario_id,
         coalesce(d.zone_id, e.zone_id) AS zone_id, coalesce(d.store, e.store) AS store,
         d.linked AS discovered, e.edited, d.scenario_id IS NOT NULL AS in_d,
         e.scenario_id IS NOT NULL AS in_e
  FROM d FULL OUTER JOIN e
    ON d.scenario_id = e.scenario_id AND d.zone_id = e.zone_id AND d.store = e.store
)
SELECT scenario_id, zone_id, store, discovered, edited,
       CASE WHEN NOT in_e THEN 'only_discovered' WHEN NOT in_d THEN 'only_edited'
            ELSE 'changed' END AS status
FROM j
WHERE NOT in_e OR NOT in_d OR edited IS NULL OR CAST(discovered AS DOUBLE) <> edited
"""

TRADE_AREA_RINGS = f"""{MODEL},
cb AS (
  SELECT b.scenario_id, b.capture,
         CASE WHEN b.distance_m < 500 THEN 500.0 WHEN b.distance_m < 1000 THEN 1000.0
              WHEN b.distance_m < 1500 THEN 1500.0 WHEN b.distance_m < 2000 THEN 2000.0
              WHEN b.distance_m < 3000 THEN 3000.0 END AS ring_upper_m
  FROM bcap b JOIN cand c ON c.scenario_id = b.scenario_id AND c.candidate = b.store
  JOIN sites s ON s.scenario_id = b.scenario_id
  WHERE b.capture IS NOT NULL
),
g AS (
  SELECT scenario_id, ring_upper_m, count(*) AS blocks,
         sum(CAST(round(capture * 100) AS BIGINT)) AS c
  FROM cb GROUP BY scenario_id, ring_upper_m
)
SELECT scenario_id,
       CASE WHEN ring_upper_m IS NULL THEN 3000.0 WHEN ring_upper_m = 500 THEN 0.0
            WHEN ring_upper_m = 1000 THEN 500.0 WHEN ring_upper_m = 1500 THEN 1000.0
            WHEN ring_upper_m = 2000 THEN 1500.0 ELSE 2000.0 END AS ring_lower_m,
       ring_upper_m, blocks, c / 100.0 AS capture,
       CASE WHEN sum(c) OVER (PARTITION BY scenario_id) <> 0 THEN
         sum(c) OVER (PARTITION BY scenario_id ORDER BY ring_upper_m ASC NULLS LAST
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / sum(c) OVER (PARTITION BY scenario_id) END AS cumulative_share
FROM g
"""

ZONE_PENETRATION = f"""{MODEL},
sp AS (SELECT scenario_id, zone_id, sum(spend) AS zone_spend FROM eff GROUP BY 1, 2),
zz AS (
  SELECT scenario_id, zone_id,
         coalesce({cents_sum('CASE WHEN is_candidate THEN capture END')}, 0.0) AS candidate_capture,
         count(*) AS stores
  FROM zc GROUP BY scenario_id, zone_id
)
SELECT z.scenario_id, z.zone_id, s.zone_spend, z.candidate_capture,
       CASE WHEN s.zone_spend > 0 THEN z.candidate_capture / s.zone_spend END AS penetration,
       1.0 / z.stores AS fair_share
FROM zz z JOIN sp s ON s.scenario_id = z.scenario_id AND s.zone_id = z.zone_id
"""


CAPTURE_LISTING = f"""{MODEL}
SELECT scenario_id,
       CAST(row_number() OVER (PARTITION BY scenario_id
                               ORDER BY zone_id, distance_km ASC NULLS FIRST, store) AS INTEGER) AS line,
       zone_label, store, capture, distance_km, sales_area, effective_factor
FROM zc
"""

# The sites one after the other, with the zones taken so far.
SITE_PORTFOLIO = f"""{MODEL.replace("WITH", "WITH RECURSIVE", 1)}, {_SUMMARY},
cand_zones AS ({CANDIDATE_ZONES}),
turns AS (
  SELECT s.scenario_id, round(s.candidate_capture, 2) AS candidate_capture,
         (SELECT list(zone_id) FROM cand_zones z WHERE z.scenario_id = s.scenario_id) AS zones,
         row_number() OVER (ORDER BY round(s.candidate_capture, 2) DESC, s.scenario_id) AS turn
  FROM summary s WHERE round(s.candidate_capture, 2) > 0
),
choice AS (
  SELECT CAST(0 AS BIGINT) AS turn, CAST([] AS VARCHAR[]) AS taken, false AS chosen
  UNION ALL
  SELECT t.turn, CASE WHEN list_has_any(c.taken, t.zones) THEN c.taken ELSE list_concat(c.taken, t.zones) END,
         NOT list_has_any(c.taken, t.zones)
  FROM choice c JOIN turns t ON t.turn = c.turn + 1
)
SELECT t.scenario_id, t.candidate_capture, c.chosen,
       CASE WHEN NOT c.chosen THEN (
         SELECT arg_min(o.scenario_id, o.turn) FROM turns o JOIN choice oc ON oc.turn = o.turn
         WHERE oc.chosen AND list_has_any(o.zones, t.zones)) END AS blocked_by
FROM turns t JOIN choice c ON c.turn = t.turn
"""
