"""DuckDB cross-check SQL for the sites-log jobs: a direct replay of the request rules."""

from __future__ import annotations

from .sql_parts import FILTER_IN_FORCE, FORMAT_IN_FORCE


def _merge(where: str = "TRUE") -> str:
    return f"""
WITH r AS (
  SELECT DISTINCT request_id, scenario_id, kind, lon, lat, radius_km, candidate, sales_area,
         requested_at
  FROM site_requests WHERE {where}
),
ev AS (
  SELECT * FROM r WHERE kind = 'register'
  UNION ALL
  SELECT u.* FROM r u
  WHERE u.kind = 'update'
    AND (u.scenario_id IN (SELECT scenario_id FROM sites)
         OR EXISTS (SELECT 1 FROM r g WHERE g.kind = 'register' AND g.scenario_id = u.scenario_id
                    AND (g.requested_at < u.requested_at
                         OR (g.requested_at = u.requested_at AND g.request_id < u.request_id))))
),
last_ev AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY scenario_id
                                              ORDER BY requested_at DESC, request_id DESC) AS rn
                 FROM ev) WHERE rn = 1
),
last_reg AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY scenario_id
                                              ORDER BY requested_at DESC, request_id DESC) AS rn
                 FROM ev WHERE kind = 'register') WHERE rn = 1
),
ids AS (SELECT scenario_id FROM sites UNION SELECT scenario_id FROM last_reg)
SELECT i.scenario_id,
       CASE WHEN e.kind = 'update' THEN e.candidate WHEN e.kind = 'register' THEN NULL
            ELSE s.candidate END AS candidate,
       CASE WHEN g.scenario_id IS NOT NULL THEN g.lon ELSE s.lon END AS lon,
       CASE WHEN g.scenario_id IS NOT NULL THEN g.lat ELSE s.lat END AS lat,
       CASE WHEN e.kind = 'update' THEN e.sales_area WHEN e.kind = 'register' THEN NULL
            ELSE s.sales_area END AS sales_area,
       CASE WHEN g.scenario_id IS NOT NULL THEN g.radius_km ELSE s.radius_km END AS radius_km
FROM ids i
LEFT JOIN sites s ON s.scenario_id = i.scenario_id
LEFT JOIN last_ev e ON e.scenario_id = i.scenario_id
LEFT JOIN last_reg g ON g.scenario_id = i.scenario_id
"""


SITE_REQUEST_MERGE = _merge()

SITES_AS_OF = _merge("requested_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'")

LATE_SITE_REQUESTS = """
WITH r AS (
  SELECT request_id, arg_min(scenario_id, received_at) AS scenario_id,
         arg_min(requested_at, received_at) AS requested_at, min(received_at) AS received_at
  FROM site_requests GROUP BY request_id
)
SELECT a.request_id, a.scenario_id, a.requested_at, a.received_at, count(*) AS overtaken
FROM r a JOIN r b
  ON a.scenario_id = b.scenario_id AND b.requested_at > a.requested_at
 AND b.received_at < a.received_at AND a.request_id <> b.request_id
GROUP BY a.request_id, a.scenario_id, a.requested_at, a.received_at
"""

UPLOAD_MERGE = f"""
WITH {FILTER_IN_FORCE}, {FORMAT_IN_FORCE}
SELECT 'block_filter' AS source, scenario_id, block_id AS value, uploaded_at,
       uploaded_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AS is_new FROM bf
UNION ALL
SELECT 'format_selection', scenario_id, format, uploaded_at, uploaded_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' FROM sel
"""

SITE_HISTORY = """
WITH f AS (
  SELECT a.*, a.received_at AS known_from FROM site_request_archive a
  WHERE a.kind IN ('register', 'update')
  QUALIFY row_number() OVER (PARTITION BY a.request_id ORDER BY a.received_at) = 1
),
e AS (
  SELECT *, count(*) FILTER (WHERE kind = 'register') OVER (
           PARTITION BY scenario_id ORDER BY requested_at, request_id) AS registers
  FROM f
)
SELECT e.scenario_id, CAST(row_number() OVER w AS INTEGER) AS version, e.request_id,
       CASE WHEN e.kind = 'update' THEN e.candidate END AS candidate, r.lon, r.lat,
       CASE WHEN e.kind = 'update' THEN e.sales_area END AS sales_area, r.radius_km,
       e.requested_at AS valid_from, lead(e.requested_at) OVER w AS valid_to, e.known_from,
       coalesce(min(e.known_from) OVER (
         PARTITION BY e.scenario_id ORDER BY e.requested_at, e.request_id
         ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) < e.known_from, false) AS overtaken
FROM e JOIN e r ON r.scenario_id = e.scenario_id AND r.registers = e.registers AND r.kind = 'register'
WINDOW w AS (PARTITION BY e.scenario_id ORDER BY e.requested_at, e.request_id)
"""
