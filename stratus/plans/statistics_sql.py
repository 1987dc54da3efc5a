"""Reference SQL (DuckDB) for the statistical jobs whose answer is exact."""

from __future__ import annotations

from stratus.plans.station_sql import MONTHLY_SERIES_SQL, OBSERVATIONS_CTE
from stratus.schema import HOURLY_COLUMNS, field_name

_ALL = [field_name(c) for c in HOURLY_COLUMNS]

_MONTHLY_DRY = """
monthly AS (
  SELECT lat, lon, month, avg(DryBulbTemperature) AS dry
  FROM obs WHERE month IS NOT NULL GROUP BY lat, lon, month
),
indexed AS (
  SELECT lat, lon, month, dry,
         CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER) AS t
  FROM monthly
)"""

TEMPERATURE_TREND_PER_LOCATION_SQL = f"""
WITH {OBSERVATIONS_CTE},{_MONTHLY_DRY}
SELECT lat, lon, CAST(count(*) AS INTEGER) AS n_months, 120 * regr_slope(dry, t) AS slope_per_decade
FROM indexed WHERE dry IS NOT NULL
GROUP BY lat, lon
HAVING count(*) >= 12 AND max(t) - min(t) >= 23
"""

MONTHLY_GAP_INTERPOLATION_SQL = f"""
WITH {OBSERVATIONS_CTE},{_MONTHLY_DRY},
spans AS (SELECT lat, lon, min(t) AS t0, max(t) AS t1 FROM indexed GROUP BY lat, lon),
grid AS (SELECT lat, lon, unnest(generate_series(t0, t1)) AS t FROM spans),
full_grid AS (
  SELECT g.lat, g.lon, g.t, i.dry AS v
  FROM grid g LEFT JOIN indexed i
    ON g.lat IS NOT DISTINCT FROM i.lat AND g.lon IS NOT DISTINCT FROM i.lon AND g.t = i.t
),
marked AS (
  SELECT *,
         last_value(CASE WHEN v IS NOT NULL THEN t END IGNORE NULLS) OVER w_before AS t_prev,
         last_value(v IGNORE NULLS) OVER w_before AS v_prev,
         first_value(CASE WHEN v IS NOT NULL THEN t END IGNORE NULLS) OVER w_after AS t_next,
         first_value(v IGNORE NULLS) OVER w_after AS v_next
  FROM full_grid
  WINDOW w_before AS (PARTITION BY lat, lon ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w_after AS (PARTITION BY lat, lon ORDER BY t ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT lat, lon,
       lpad(CAST((t - 1) // 12 AS VARCHAR), 4, '0') || '-' || lpad(CAST(t - 12 * ((t - 1) // 12) AS VARCHAR), 2, '0') AS month,
       CASE WHEN v IS NOT NULL THEN v
            WHEN t_prev IS NOT NULL AND t_next IS NOT NULL
            THEN v_prev + (v_next - v_prev) * (t - t_prev) / (t_next - t_prev) END AS value,
       v IS NULL AND t_prev IS NOT NULL AND t_next IS NOT NULL AS filled
FROM marked
"""

APPROX_BUSIEST_LOCATIONS_SQL = f"""
WITH {OBSERVATIONS_CTE},
counts AS (SELECT lat, lon, count(*) AS n_est FROM obs GROUP BY lat, lon)
SELECT lat, lon, n_est FROM counts WHERE n_est >= 0.01 * (SELECT count(*) FROM obs)
"""

_LONG = " UNION ALL ".join(
    f"SELECT folder_year, lat, lon, month, '{f}' AS field, {f} AS value FROM dated" for f in _ALL
)

RUN_REQUESTED_LAYERS_SQL = f"""
WITH {OBSERVATIONS_CTE},
dated AS (
  SELECT o.*, TRY_CAST(string_split(f.url, '/')[-2] AS INTEGER) AS folder_year
  FROM obs o JOIN station_files f ON o.file_id = f.file_id
  WHERE o.month IS NOT NULL
),
long_values AS ({_LONG}),
monthly AS (
  SELECT folder_year, lat, lon, month, field, avg(value) AS v
  FROM long_values GROUP BY folder_year, lat, lon, month, field
),
means AS (SELECT folder_year, lat, lon, field, avg(v) AS value FROM monthly GROUP BY folder_year, lat, lon, field),
field_tokens AS (
  SELECT run_id, lower(regexp_replace(unnest(string_split(required_fields, ',')), '^\\s+|\\s+$', '', 'g')) AS tok
  FROM run_requests
),
fields AS (
  SELECT DISTINCT t.run_id, f.field
  FROM field_tokens t, (SELECT unnest([{", ".join(f"'{f}'" for f in _ALL)}]) AS field) f
  WHERE t.tok <> '' AND contains(lower('Hourly' || f.field), t.tok)
),
ok_runs AS (
  SELECT run_id, year FROM run_requests
  WHERE year BETWEEN 1901 AND 2024 AND num_files >= 1
    AND base_url IS NOT NULL AND regexp_matches(lower(base_url), '^https?://')
)
SELECT r.run_id, m.field, m.lat, m.lon, m.value
FROM ok_runs r JOIN fields s ON r.run_id = s.run_id
JOIN means m ON m.folder_year = r.year AND m.field = s.field
"""

RESULTS_ROUND_TRIP_SQL = MONTHLY_SERIES_SQL
