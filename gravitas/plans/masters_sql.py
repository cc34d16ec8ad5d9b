"""DuckDB cross-check SQL for the master-table jobs."""

from __future__ import annotations

from .sql_parts import MASTER

# Unicode White_Space code points, the characters a blank format may consist of.
WHITE_SPACE_CLASS = (
    r"\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

ZONE_CENTROIDS = """
WITH geo AS (
  SELECT zone_id,
         avg(CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN lon END) AS lon,
         avg(CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN lat END) AS lat,
         count(*) AS block_rows
  FROM blocks WHERE zone_id IS NOT NULL GROUP BY zone_id
), sp AS (
  SELECT zone_id, sum(spend) AS spend
  FROM (SELECT DISTINCT block_id, zone_id, city, lon, lat, spend FROM blocks
        WHERE zone_id IS NOT NULL)
  GROUP BY zone_id
)
SELECT g.zone_id, g.lon, g.lat, g.block_rows, s.spend FROM geo g JOIN sp s USING (zone_id)
"""

FORMAT_LIST = f"""
SELECT DISTINCT format FROM stores
WHERE format IS NOT NULL AND regexp_matches(format, '[^{WHITE_SPACE_CLASS}]')
"""

DUPLICATE_STORE_NAMES = """
WITH per_row AS (
  SELECT store, city, lon, lat, sales_area, factor, format, count(*) AS copies
  FROM stores WHERE store IS NOT NULL
  GROUP BY store, city, lon, lat, sales_area, factor, format
)
SELECT store, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS variants
FROM per_row GROUP BY store HAVING count(*) >= 2
"""

STORE_MASTER = f"""
WITH {MASTER}
SELECT store, city, lon, lat, sales_area, factor, format FROM master
"""

CLEAN_STORE_ZONES = f"""
WITH {MASTER}
SELECT DISTINCT l.store, l.zone_id FROM store_zones l
WHERE l.store IS NOT NULL AND l.zone_id IS NOT NULL
  AND l.store IN (SELECT store FROM master)
  AND l.zone_id IN (SELECT zone_id FROM blocks WHERE zone_id IS NOT NULL)
"""
