"""Reference SQL for the station-file queries, for checking them with an independent engine.

Each constant is one DuckDB statement over the raw tables registered as views
under their own names (``station_files``, ``file_lines``, ``run_requests``).
The statements re-derive everything from the raw text with their own CSV
tokenizer and casts, so agreement with the Spark jobs is a real check of the
parsing rules, not a restatement of the same code.
"""

from __future__ import annotations

from stratus.schema import HOURLY_COLUMNS, HOURLY_POSITIONS, STANDARD_HEADER, field_name

_HEADER_SQL = STANDARD_HEADER.replace("'", "''")


def _number(x: str) -> str:
    core = f"TRY_CAST(NULLIF(regexp_extract({x}, '^\\s*([+-]?(?:\\d+\\.?\\d*|\\.\\d+)(?:[eE][+-]?\\d+)?)\\s*$', 1), '') AS DOUBLE)"
    return f"CASE WHEN isinf({core}) THEN NULL ELSE {core} END"


_MEASURES = ",\n         ".join(
    f"{_number(f'f[{pos + 1}]')} AS {field_name(col)}" for pos, col in zip(HOURLY_POSITIONS, HOURLY_COLUMNS)
)
_RAW = ",\n         ".join(f"f[{pos + 1}] AS {col}" for pos, col in zip(HOURLY_POSITIONS, HOURLY_COLUMNS))

# Served, deduplicated, parsed report lines (station_lines), the well-headed
# files (good_files) and typed observation rows (obs).
OBSERVATIONS_CTE = f"""
served AS (
  SELECT file_id, url FROM station_files WHERE http_status = 200
),
raw_lines AS (
  SELECT DISTINCT l.file_id, l.line_no, l.line
  FROM file_lines l JOIN served s ON l.file_id = s.file_id
),
texts AS (
  SELECT file_id, line_no, line,
         CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS t
  FROM raw_lines
),
good_files AS (
  SELECT DISTINCT file_id FROM texts WHERE line_no = 1 AND t = '{_HEADER_SQL}'
),
candidates AS (
  SELECT * FROM texts
  WHERE NOT regexp_matches(t, '^\\s*$')
    AND NOT regexp_matches(t, '^("STATION"|STATION)(,|$)')
),
tokens AS (
  SELECT file_id, line_no, line,
         regexp_extract_all(t, '(?:^|,)("(?:[^"]|"")*"|[^,"]*)', 1) AS toks,
         (length(t) - length(replace(t, '"', ''))) % 2 = 1 AS unclosed
  FROM candidates
),
station_lines AS (
  SELECT file_id, line_no, line,
         list_transform(toks, lambda x: CASE WHEN x = '' OR x = '""' THEN NULL
                                         WHEN x[1] = '"' THEN replace(x[2:length(x) - 1], '""', '"')
                                         ELSE x END) AS f
  FROM tokens
  WHERE NOT unclosed AND len(toks) <= 125
),
parsed AS (
  SELECT file_id, line_no, line,
         f[1] AS station, f[2] AS date, f[3] AS lat, f[4] AS lon, f[7] AS report_type,
         CASE WHEN regexp_matches(f[2], '^\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}T\\d{{1,2}}:\\d{{1,2}}:\\d{{1,2}}$')
              THEN try_strptime(f[2], '%Y-%m-%dT%H:%M:%S') END AS obs_time,
         {_MEASURES},
         {_RAW}
  FROM station_lines
),
obs AS (
  SELECT *, strftime(obs_time, '%Y-%m') AS month
  FROM parsed WHERE file_id IN (SELECT file_id FROM good_files)
)"""

_DEFAULT = ["DryBulbTemperature", "WetBulbTemperature", "WindSpeed"]
_ALL = [field_name(c) for c in HOURLY_COLUMNS]


def _with(body: str) -> str:
    return f"WITH {OBSERVATIONS_CTE},\n{body}"


CLEAN_OBSERVATIONS_SQL = _with(
    "result AS (SELECT file_id, line_no, station, date, lat, lon, report_type, obs_time, month, "
    + ", ".join(_ALL)
    + " FROM obs)\nSELECT * FROM result"
)

MONTHLY_AVERAGES_SQL = _with(
    "monthly AS (SELECT lat, lon, month, "
    + ", ".join(f"avg({m}) AS {m}" for m in _DEFAULT)
    + " FROM obs WHERE month IS NOT NULL GROUP BY lat, lon, month)\nSELECT * FROM monthly"
)

ALL_MEASURES_MONTHLY_AVERAGES_SQL = _with(
    "monthly AS (SELECT lat, lon, month, "
    + ", ".join(f"avg({m}) AS {m}" for m in _ALL)
    + " FROM obs WHERE month IS NOT NULL GROUP BY lat, lon, month)\nSELECT * FROM monthly"
)

_MONTHLY = (
    "monthly AS (SELECT lat, lon, month, "
    + ", ".join(f"avg({m}) AS {m}" for m in _DEFAULT)
    + " FROM obs WHERE month IS NOT NULL GROUP BY lat, lon, month)"
)

MONTHLY_SERIES_SQL = _with(
    _MONTHLY
    + ",\nseries AS (SELECT lat, lon, CAST(count(*) AS INTEGER) AS n_months, "
    + "list(struct_pack(month := month, "
    + ", ".join(f"{m} := {m}" for m in _DEFAULT)
    + ") ORDER BY month) AS series FROM monthly GROUP BY lat, lon)\nSELECT * FROM series"
)

_MEANS = (
    _MONTHLY
    + ",\nmeans AS (SELECT lat, lon, CAST(count(*) AS INTEGER) AS n_months, "
    + ", ".join(f"avg({m}) AS {m}" for m in _DEFAULT)
    + " FROM monthly GROUP BY lat, lon)"
)

LOCATION_MEANS_SQL = _with(_MEANS + "\nSELECT * FROM means")

_UNPIVOT = (
    _MEANS
    + ",\nlong_means AS ("
    + " UNION ALL ".join(f"SELECT '{m}' AS field, lat, lon, {m} AS value FROM means" for m in _DEFAULT)
    + ")"
)

UNPIVOT_MEASURES_SQL = _with(_UNPIVOT + "\nSELECT * FROM long_means")

FIELD_LAYERS_SQL = _with(
    _UNPIVOT
    + ",\nlayers AS (SELECT field, CAST(count(*) AS INTEGER) AS n_points, "
    + "list(struct_pack(lat := lat, lon := lon, value := value) ORDER BY lat NULLS FIRST, lon NULLS FIRST, value NULLS FIRST) AS points "
    + "FROM long_means GROUP BY field)\nSELECT * FROM layers"
)

_POINTS = (
    _UNPIVOT
    + ",\npoints AS (SELECT field, lat, lon, "
    + _number("lon")
    + " AS x, "
    + _number("lat")
    + " AS y, value FROM long_means),\n"
    + "good_points AS (SELECT * FROM points WHERE value IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL)"
)

POINT_LAYER_SQL = _with(_POINTS + "\nSELECT field, lat, lon, x, y, value FROM good_points")

HEATMAP_LAYER_SQL = _with(
    _POINTS
    + ",\nranges AS (SELECT field, min(value) AS lo, max(value) AS hi FROM good_points GROUP BY field)\n"
    + "SELECT p.field, p.lat, p.lon, p.x, p.y, p.value, r.lo, r.hi, "
    + "CASE WHEN r.hi = r.lo THEN 0.0 ELSE (p.value - r.lo) / (r.hi - r.lo) END AS norm, "
    + "p.field || ' Heatmap' AS title FROM good_points p JOIN ranges r ON p.field = r.field"
)

LOCATION_OBSERVATIONS_SQL = _with(
    "per_location AS (SELECT lat, lon, count(*) AS n_obs, "
    "list(struct_pack(date := date, DryBulbTemperature := HourlyDryBulbTemperature, "
    "WetBulbTemperature := HourlyWetBulbTemperature, WindSpeed := HourlyWindSpeed) "
    "ORDER BY date NULLS FIRST, HourlyDryBulbTemperature NULLS FIRST, HourlyWetBulbTemperature NULLS FIRST, "
    "HourlyWindSpeed NULLS FIRST) AS obs FROM obs GROUP BY lat, lon)\nSELECT * FROM per_location"
)

MEASURE_COMPLETENESS_SQL = _with(
    "counts AS (SELECT lat, lon, month, count(*) AS n_rows, count(DryBulbTemperature) AS n_dry, "
    "count(WetBulbTemperature) AS n_wet, count(WindSpeed) AS n_wind, count(DISTINCT station) AS n_stations "
    "FROM obs WHERE month IS NOT NULL GROUP BY lat, lon, month)\nSELECT * FROM counts"
)

MONTHLY_STATION_COUNTS_SQL = _with(
    "counts AS (SELECT month, count(*) AS n_rows, count(DISTINCT station) AS n_stations, "
    "count(DISTINCT struct_pack(lat := lat, lon := lon)) AS n_locations "
    "FROM obs WHERE month IS NOT NULL GROUP BY month)\nSELECT * FROM counts"
)

HEADER_CHECK_FILES_SQL = f"""
WITH served AS (SELECT file_id, url FROM station_files WHERE http_status = 200),
lines AS (
  SELECT DISTINCT l.file_id, l.line_no,
         CASE WHEN suffix(l.line, chr(13)) THEN l.line[1:length(l.line) - 1] ELSE l.line END AS t
  FROM file_lines l JOIN served s ON l.file_id = s.file_id
)
SELECT s.file_id, s.url,
       coalesce(bool_or(line_no = 1 AND t = '{_HEADER_SQL}'), false) AS header_ok,
       count(*) AS n_lines,
       count(*) FILTER (WHERE regexp_matches(t, '^("STATION"|STATION)(,|$)')) AS n_headers,
       count(*) FILTER (WHERE regexp_matches(t, '^\\s*$')) AS n_blank
FROM served s JOIN lines l ON s.file_id = l.file_id
GROUP BY s.file_id, s.url
"""

_HOURLY_LIST = ", ".join(
    f"struct_pack(position := {pos}, column_name := '{col}', field := '{field_name(col)}')"
    for pos, col in zip(HOURLY_POSITIONS, HOURLY_COLUMNS)
)

SELECT_MEASURES_SQL = f"""
WITH tokens AS (
  SELECT DISTINCT run_id, lower(regexp_replace(tok, '^\\s+|\\s+$', '', 'g')) AS tok
  FROM (SELECT run_id, unnest(string_split(required_fields, ',')) AS tok FROM run_requests)
),
cols AS (SELECT unnest([{_HOURLY_LIST}]) AS c)
SELECT DISTINCT t.run_id, CAST(c.position AS INTEGER) AS position, c.column_name, c.field
FROM (SELECT run_id, tok FROM tokens WHERE tok <> '') t, (SELECT c.* FROM cols) c
WHERE contains(lower(c.column_name), t.tok)
"""

LOCATION_OBSERVATION_ROWS_SQL = _with(
    "report_rows AS (SELECT lat, lon, date, HourlyDryBulbTemperature AS DryBulbTemperature, "
    "HourlyWetBulbTemperature AS WetBulbTemperature, HourlyWindSpeed AS WindSpeed FROM obs)\n"
    "SELECT * FROM report_rows"
)
