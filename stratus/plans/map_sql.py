"""Reference SQL (DuckDB) for map surfaces, neighbour checks, current conditions and refresh plans."""

from __future__ import annotations

from stratus.plans.acquire import DEFAULT_BASE_URL
from stratus.plans.fetch_sql import _LINKS_CTE
from stratus.plans.station_sql import OBSERVATIONS_CTE, POINT_LAYER_SQL, _number


def _km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    h = f"sin(radians({lat2} - {lat1}) / 2) ** 2 + cos(radians({lat1})) * cos(radians({lat2})) * sin(radians({lon2} - {lon1}) / 2) ** 2"
    return f"2 * 6371.0088 * asin(least(1, sqrt({h})))"


HEATMAP_SURFACE_SQL = f"""
WITH points AS ({POINT_LAYER_SQL}),
grid AS (SELECT gx + 0.5 AS x, gy + 0.5 AS y FROM range(-180, 180) a(gx), range(-90, 90) b(gy)),
near AS (
  SELECT p.field, g.x, g.y, p.value, {_km("p.y", "p.x", "g.y", "g.x")} AS km
  FROM points p JOIN grid g ON abs(p.y - g.y) < 3
  WHERE p.x BETWEEN -180 AND 180 AND p.y BETWEEN -90 AND 90
)
SELECT field, x, y, count(*) AS n_points,
       coalesce(avg(value) FILTER (WHERE km = 0), sum(value / km ** 2) FILTER (WHERE km > 0) / sum(1 / km ** 2) FILTER (WHERE km > 0)) AS value
FROM near WHERE km <= 300 GROUP BY field, x, y
"""

_BIAS_CTE = f"""
{OBSERVATIONS_CTE},
counted AS (
  SELECT station, {_number("lat")} AS lat, {_number("lon")} AS lon, count(*) AS n
  FROM obs WHERE station IS NOT NULL GROUP BY ALL
),
positions AS (
  SELECT station, lat, lon FROM counted WHERE lat IS NOT NULL AND lon IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station ORDER BY n DESC, lat, lon) = 1
),
hourly AS (
  SELECT station, date_trunc('hour', obs_time) AS hour, avg(DryBulbTemperature) AS v
  FROM obs WHERE obs_time IS NOT NULL AND DryBulbTemperature IS NOT NULL AND station IN (SELECT station FROM positions)
  GROUP BY ALL
),
pairs AS (
  SELECT a.station, b.station AS other FROM positions a JOIN positions b ON a.station <> b.station
  WHERE {_km("a.lat", "a.lon", "b.lat", "b.lon")} <= 50
),
diffs AS (
  SELECT h.station, h.hour, any_value(h.v) - avg(o.v) AS diff
  FROM hourly h JOIN pairs p ON p.station = h.station JOIN hourly o ON o.station = p.other AND o.hour = h.hour
  GROUP BY h.station, h.hour
),
biases AS (
  SELECT station, strftime(hour, '%Y-%m') AS month, count(*) AS n_hours, avg(diff) AS bias, max(abs(diff)) AS max_diff
  FROM diffs GROUP BY ALL
)"""

NEIGHBOUR_BIAS_CHECK_SQL = f"WITH {_BIAS_CTE} SELECT * FROM biases"

FILL_HOURLY_GAPS_SQL = f"""
WITH {_BIAS_CTE}
SELECT b.station, o.hour, count(*) AS n_neighbours, avg(o.v) + any_value(b.bias) AS value
FROM biases b JOIN pairs p ON p.station = b.station JOIN hourly o ON o.station = p.other AND strftime(o.hour, '%Y-%m') = b.month
WHERE NOT EXISTS (FROM hourly h WHERE h.station = b.station AND h.hour = o.hour)
GROUP BY b.station, o.hour
"""

WEATHER_TYPE_DAYS_SQL = f"""
WITH {OBSERVATIONS_CTE},
entries AS (
  SELECT file_id, line_no, lat, lon, month, obs_time::DATE AS day, unnest(regexp_split_to_array(HourlyPresentWeatherType, '[\\s|]+')) AS entry
  FROM obs WHERE month IS NOT NULL
),
bare AS (SELECT *, regexp_replace(split_part(entry, ':', 1), '^[+-]', '') AS codes FROM entries),
named AS (
  SELECT DISTINCT file_id, line_no, lat, lon, month, day, unnest(regexp_extract_all(codes, '[A-Z][A-Z]')) AS code
  FROM bare WHERE regexp_full_match(codes, '([A-Z][A-Z])+')
)
SELECT lat, lon, month, code, count(DISTINCT day)::INT AS n_days, count(*) AS n_reports FROM named GROUP BY ALL
"""

CURRENT_CONDITIONS_SQL = f"""
WITH {OBSERVATIONS_CTE}
SELECT station, obs_time, file_id, line_no, lat, lon, DryBulbTemperature, WetBulbTemperature, WindSpeed FROM obs
WHERE station IS NOT NULL AND obs_time IS NOT NULL AND coalesce(DryBulbTemperature, WetBulbTemperature, WindSpeed) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station ORDER BY obs_time DESC, file_id DESC, line_no DESC) = 1
"""

PLAN_MIRROR_REFRESH_SQL = f"""
WITH newest AS (
  SELECT page_id FROM listing_pages WHERE html <> ''
  QUALIFY row_number() OVER (PARTITION BY page_url ORDER BY fetched_at DESC, page_id DESC) = 1
),
{_LINKS_CTE},
table_rows AS (
  SELECT page_id, unnest(regexp_extract_all(m, '(?is)<tr\\b.*?</(?:tr|table)\\s*>')) AS r FROM markup
),
times AS (
  SELECT page_id, r, try_cast(nullif(regexp_extract(regexp_replace(r, '<[^>]*>', '', 'g'), '\\d{{4}}-\\d\\d-\\d\\d \\d\\d:\\d\\d'), '') AS TIMESTAMP) AS t
  FROM table_rows
),
listed AS (
  SELECT '{DEFAULT_BASE_URL}' || d.year || '/' || d.href AS url, max(t.t) AS modified
  FROM data_links d JOIN newest n ON d.page_id = n.page_id
  LEFT JOIN times t ON t.page_id = d.page_id AND regexp_matches(t.r, '(?i)href\\s*=\\s*["'']?' || regexp_escape(replace(d.href, '&', '&amp;')) || '["''\\s>]')
  GROUP BY url
),
held AS (
  SELECT url, file_id, last_modified FROM station_files WHERE http_status = 200 AND starts_with(url, '{DEFAULT_BASE_URL}')
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY served_at DESC, file_id DESC) = 1
)
SELECT coalesce(l.url, h.url) AS url,
       CASE WHEN h.url IS NULL THEN 'fetch' WHEN l.url IS NULL THEN 'gone' WHEN l.modified <= h.last_modified THEN 'keep' ELSE 'refresh' END AS action,
       l.modified, h.file_id, h.last_modified
FROM listed l FULL JOIN held h ON l.url = h.url
"""
