"""Reference SQL (DuckDB) for the data-quality jobs over served station files."""

from __future__ import annotations

from stratus.plans.station_sql import OBSERVATIONS_CTE, _number
from stratus.schema import HOURLY_COLUMNS, HOURLY_POSITIONS, field_name


def _with(body: str) -> str:
    return f"WITH {OBSERVATIONS_CTE},\n{body}"


QUARANTINE_BAD_LINES_SQL = _with(
    """
judged AS (
  SELECT c.file_id, c.line_no, c.line,
         CASE WHEN c.file_id NOT IN (SELECT file_id FROM good_files) THEN 'bad_header'
              WHEN p.file_id IS NULL THEN 'malformed'
              WHEN p.obs_time IS NULL THEN 'bad_date'
         END AS reason
  FROM candidates c LEFT JOIN parsed p ON c.file_id = p.file_id AND c.line_no = p.line_no
)
SELECT file_id, line_no, reason, line FROM judged WHERE reason IS NOT NULL
"""
)

REDELIVERED_LINE_CHUNKS_SQL = """
SELECT file_id, line_no, CAST(count(*) AS INTEGER) AS n_rows
FROM file_lines GROUP BY file_id, line_no HAVING count(*) > 1
"""

DUPLICATE_OBSERVATION_LINES_SQL = _with(
    """
dups AS (
  SELECT file_id, line, CAST(count(*) AS INTEGER) AS n_copies, min(line_no) AS first_line_no
  FROM station_lines GROUP BY file_id, line HAVING count(*) > 1
)
SELECT * FROM dups
"""
)

_NUMBER_RX = "[+-]?(\\d+\\.?\\d*|\\.\\d+)"
_TEXTS = " UNION ALL ".join(
    f"SELECT '{field_name(col)}' AS field, f[{pos + 1}] AS text FROM station_lines "
    f"WHERE file_id IN (SELECT file_id FROM good_files)"
    for pos, col in zip(HOURLY_POSITIONS, HOURLY_COLUMNS)
)

FLAGGED_VALUE_CENSUS_SQL = _with(
    f"""
measure_texts AS ({_TEXTS}),
kinds AS (
  SELECT field, text, regexp_replace(text, '^\\s+|\\s+$', '', 'g') AS t,
         {_number('text')} AS v
  FROM measure_texts
),
judged AS (
  SELECT field, text,
         CASE WHEN text IS NULL THEN 'empty'
              WHEN v IS NOT NULL THEN NULL
              WHEN regexp_matches(t, '^{_NUMBER_RX}s$') THEN 'suspect'
              WHEN t = 'T' THEN 'trace'
              WHEN t = 'M' THEN 'missing'
              WHEN t = '*' THEN 'star'
              WHEN t = 'VRB' OR regexp_matches(t, '^{_NUMBER_RX}V$') THEN 'variable'
              ELSE 'other' END AS kind
  FROM kinds
)
SELECT field, kind, count(*) AS n, count(DISTINCT text) AS n_distinct
FROM judged WHERE kind IS NOT NULL GROUP BY field, kind
"""
)

STATION_FILE_COVERAGE_SQL = _with(
    """
station_counts AS (
  SELECT file_id, station, count(*) AS n FROM obs WHERE station IS NOT NULL GROUP BY file_id, station
),
top_station AS (
  SELECT file_id, arg_min(station, (-n, station)) AS station FROM station_counts GROUP BY file_id
),
stats AS (
  SELECT file_id, min(obs_time) AS first_time, max(obs_time) AS last_time, count(*) AS n_rows,
         count(DryBulbTemperature) / count(*) AS dry_share,
         count(WetBulbTemperature) / count(*) AS wet_share,
         count(WindSpeed) / count(*) AS wind_share
  FROM obs GROUP BY file_id
)
SELECT s.file_id, TRY_CAST(string_split(f.url, '/')[-2] AS INTEGER) AS year, t.station,
       s.first_time, s.last_time, s.n_rows, s.dry_share, s.wet_share, s.wind_share
FROM stats s LEFT JOIN top_station t ON s.file_id = t.file_id
LEFT JOIN station_files f ON s.file_id = f.file_id
"""
)

LATE_OBSERVATION_LINES_SQL = _with(
    """
timed AS (
  SELECT o.file_id, o.line_no, o.obs_time,
         max(o.obs_time) OVER (PARTITION BY o.file_id ORDER BY o.line_no
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_max,
         TRY_CAST(string_split(f.url, '/')[-2] AS INTEGER) AS folder_year
  FROM obs o JOIN station_files f ON o.file_id = f.file_id
  WHERE o.obs_time IS NOT NULL
),
flags AS (
  SELECT file_id, line_no, obs_time,
         coalesce(before_max > obs_time, false) AS out_of_order,
         coalesce(year(obs_time) <> folder_year, false) AS other_year
  FROM timed
)
SELECT * FROM flags WHERE out_of_order OR other_year
"""
)

MIRROR_FILES_SQL = """
WITH served AS (SELECT file_id, url FROM station_files WHERE http_status = 200),
lines AS (
  SELECT DISTINCT l.file_id, l.line_no, l.line FROM file_lines l JOIN served s ON l.file_id = s.file_id
),
contents AS (
  SELECT file_id, string_agg(line || chr(10), '' ORDER BY line_no) AS content FROM lines GROUP BY file_id
),
groups AS (
  SELECT content, min(file_id) AS group_id, CAST(count(*) AS INTEGER) AS n_files
  FROM contents GROUP BY content HAVING count(*) > 1
)
SELECT c.file_id, s.url, g.group_id, g.n_files
FROM contents c JOIN groups g ON c.content = g.content JOIN served s ON c.file_id = s.file_id
"""

COLOCATED_STATIONS_SQL = _with(
    """
located AS (SELECT * FROM obs WHERE lat IS NOT NULL AND lon IS NOT NULL),
sites AS (
  SELECT lat, lon, CAST(count(DISTINCT station) AS INTEGER) AS n_stations,
         list_sort(list(DISTINCT station) FILTER (WHERE station IS NOT NULL)) AS stations,
         count(*) AS n_rows
  FROM located GROUP BY lat, lon
)
SELECT * FROM sites WHERE n_stations >= 2
"""
)

COORDINATE_TEXT_VARIANTS_SQL = _with(
    f"""
numeric AS (
  SELECT lat, lon, {_number('lat')} AS y, {_number('lon')} AS x FROM obs
),
sites AS (
  SELECT y, x, list_sort(list(DISTINCT lat || ',' || lon)) AS texts, count(*) AS n_rows
  FROM numeric WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY y, x
)
SELECT * FROM sites WHERE len(texts) >= 2
"""
)
