"""Reference SQL (DuckDB) for the fetch-side jobs: listing links, manifests, samples and fetches."""

from __future__ import annotations

from stratus.plans.acquire import DEFAULT_ARCHIVE_DIR, DEFAULT_BASE_URL
from stratus.schema import HOURLY_COLUMNS

_HOURLY_LIST = ", ".join(f"'{c}'" for c in HOURLY_COLUMNS)

_LINKS_CTE = """
markup AS (
  SELECT page_id, year, page_url, fetched_at,
         regexp_replace(html, '(?is)<!--.*?-->|<script\\b.*?</script\\s*>', '', 'g') AS m
  FROM listing_pages
),
raw_links AS (
  SELECT page_id, year, unnest(hrefs) AS raw, unnest(generate_series(0, len(hrefs) - 1)) AS pos
  FROM (SELECT page_id, year,
               regexp_extract_all(m, '(?is)<a\\s(?:[^>]*?\\s)?href\\s*=\\s*("[^"]*"|''[^'']*''|[^\\s>]+)', 1) AS hrefs
        FROM markup)
  WHERE len(hrefs) > 0
),
links AS (
  SELECT page_id, year, CAST(pos AS INTEGER) AS pos,
         replace(replace(replace(replace(replace(
           CASE WHEN raw[1] IN ('"', '''') THEN raw[2:length(raw) - 1] ELSE raw END,
           '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&') AS href
  FROM raw_links
),
data_links AS (SELECT * FROM links WHERE contains(href, '.csv'))"""

_RUNS_CTE = """
checked AS (
  SELECT *,
         CASE WHEN year IS NULL OR year < 1901 OR year > 2024 THEN 'bad_year'
              WHEN num_files IS NULL OR num_files < 1 THEN 'bad_count'
              WHEN base_url IS NULL OR NOT regexp_matches(lower(base_url), '^https?://') THEN 'bad_base'
         END AS param_problem
  FROM run_requests
),
manifest AS (
  SELECT DISTINCT r.run_id, r.year,
         regexp_replace(r.base_url, '/+$', '') || '/' || CAST(r.year AS VARCHAR) || '/' || d.href AS url
  FROM checked r JOIN data_links d ON r.year = d.year
  WHERE r.param_problem IS NULL
),
named AS (
  SELECT run_id, year, url, string_split(url, '/')[-1] AS seg FROM manifest
),
manifest_names AS (
  SELECT run_id, year, url,
         CASE WHEN contains(url_decode(seg), '/') OR contains(url_decode(seg), '\\')
                   OR url_decode(seg) IN ('.', '..') THEN NULL
              ELSE url_decode(seg) END AS file_name
  FROM named
),
link_counts AS (SELECT run_id, count(*) AS n FROM manifest GROUP BY run_id),
validated AS (
  SELECT c.run_id,
         coalesce(c.param_problem,
                  CASE WHEN coalesce(l.n, 0) < c.num_files THEN 'too_few_files' END) AS problem,
         CASE WHEN c.param_problem IS NULL THEN coalesce(l.n, 0) END AS n_links,
         c.required_fields
  FROM checked c LEFT JOIN link_counts l ON c.run_id = l.run_id
),
samples AS (
  SELECT m.run_id, m.url, m.file_name FROM (
    SELECT m.*, row_number() OVER (
             PARTITION BY m.run_id
             ORDER BY sha256(CAST(coalesce(r.seed, 0) AS VARCHAR) || ':' || m.url), m.url) AS k,
           r.num_files
    FROM manifest_names m JOIN checked r ON m.run_id = r.run_id
    WHERE m.run_id IN (SELECT run_id FROM validated WHERE problem IS NULL)
  ) m WHERE k <= num_files
),
host AS (
  SELECT norm_url, file_id, http_status FROM (
    SELECT file_id, http_status,
           CASE WHEN regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.-]*://')
                THEN lower(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*://[^/]*)', 1))
                     || regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*(.*)$', 1)
                ELSE url END AS norm_url,
           row_number() OVER (PARTITION BY norm_url ORDER BY served_at DESC, file_id DESC) AS k
    FROM station_files) WHERE k = 1
),
fetched AS (
  SELECT s.run_id, s.url, s.file_name, h.file_id,
         coalesce(h.http_status, 404) AS status
  FROM samples s LEFT JOIN host h
    ON h.norm_url = lower(regexp_extract(s.url, '^([A-Za-z][A-Za-z0-9+.-]*://[^/]*)', 1))
                    || regexp_extract(s.url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*(.*)$', 1)
),
outcomes AS (
  SELECT *, status = 200 AND file_name IS NOT NULL AS ok,
         CASE WHEN status = 200 AND file_name IS NOT NULL THEN NULL
              WHEN status <> 200 THEN 'http ' || CAST(status AS VARCHAR)
              ELSE 'bad file name' END AS error
  FROM fetched
)"""


def _with(*parts: str, body: str) -> str:
    return "WITH " + ",".join(parts) + ",\n" + body


LISTING_PAGE_LINKS_SQL = _with(_LINKS_CTE, body="result AS (SELECT * FROM links)\nSELECT * FROM result")

DATA_FILE_LINKS_SQL = _with(_LINKS_CTE, body="result AS (SELECT * FROM data_links)\nSELECT * FROM result")

FILE_MANIFEST_SQL = _with(_LINKS_CTE, _RUNS_CTE, body="result AS (SELECT * FROM manifest_names)\nSELECT * FROM result")

VALIDATE_RUN_REQUESTS_SQL = _with(
    _LINKS_CTE,
    _RUNS_CTE,
    body="""
tokens AS (
  SELECT run_id, lower(regexp_replace(unnest(string_split(required_fields, ',')), '^\\s+|\\s+$', '', 'g')) AS tok
  FROM run_requests
),
hourly AS (
  SELECT unnest([""" + _HOURLY_LIST + """]) AS c
),
fields AS (
  SELECT DISTINCT t.run_id FROM tokens t, hourly h WHERE t.tok <> '' AND contains(lower(h.c), t.tok)
)
SELECT v.run_id, v.problem IS NULL AS valid, v.problem, v.n_links,
       v.run_id IN (SELECT run_id FROM fields) AS fields_ok
FROM validated v
""",
)

SAMPLE_FILES_SQL = _with(_LINKS_CTE, _RUNS_CTE, body="result AS (SELECT * FROM samples)\nSELECT * FROM result")

FETCH_STATION_FILES_SQL = _with(
    _LINKS_CTE,
    _RUNS_CTE,
    body="""
contents AS (
  SELECT file_id, string_agg(line || chr(10), '' ORDER BY line_no) AS content
  FROM (SELECT DISTINCT file_id, line_no, line FROM file_lines
        WHERE file_id IN (SELECT file_id FROM outcomes WHERE ok))
  GROUP BY file_id
)
SELECT o.run_id, o.url, o.file_name, o.status, o.ok, o.error,
       CASE WHEN o.ok THEN octet_length(encode(coalesce(c.content, ''))) END AS n_bytes,
       CASE WHEN o.ok THEN coalesce(c.content, '') END AS content
FROM outcomes o LEFT JOIN contents c ON o.file_id = c.file_id
""",
)

ACQUIRE_ARCHIVES_SQL = _with(
    _LINKS_CTE,
    _RUNS_CTE,
    body=f"""
result AS (
  SELECT o.run_id, r.year, o.url, o.file_name, o.status, o.ok AS packed, o.error,
         CASE WHEN o.ok THEN coalesce(r.archive_dir, '{DEFAULT_ARCHIVE_DIR}') || '/' || CAST(r.year AS VARCHAR) || '.zip' END
           AS archive_path
  FROM outcomes o JOIN run_requests r ON o.run_id = r.run_id
)
SELECT * FROM result
""",
)

RUN_ACQUIRE_SUMMARY_SQL = _with(
    _LINKS_CTE,
    _RUNS_CTE,
    body=f"""
per_run AS (
  SELECT o.run_id, CAST(count(*) AS INTEGER) AS n_sampled,
         CAST(count(*) FILTER (WHERE o.ok) AS INTEGER) AS n_ok,
         CAST(count(*) FILTER (WHERE NOT o.ok) AS INTEGER) AS n_failed,
         max(CASE WHEN o.ok THEN coalesce(r.archive_dir, '{DEFAULT_ARCHIVE_DIR}') || '/' || CAST(r.year AS VARCHAR) || '.zip' END)
           AS archive_path
  FROM outcomes o JOIN run_requests r ON o.run_id = r.run_id GROUP BY o.run_id
)
SELECT v.run_id, v.problem IS NULL AS valid, v.problem,
       CASE WHEN v.problem IS NULL THEN coalesce(p.n_sampled, 0) END AS n_sampled,
       CASE WHEN v.problem IS NULL THEN coalesce(p.n_ok, 0) END AS n_ok,
       CASE WHEN v.problem IS NULL THEN coalesce(p.n_failed, 0) END AS n_failed,
       CASE WHEN v.problem IS NULL THEN p.archive_path END AS archive_path
FROM validated v LEFT JOIN per_run p ON v.run_id = p.run_id
""",
)

_LISTED_CTE = f"""
listed AS (
  SELECT year, '{DEFAULT_BASE_URL.rstrip('/')}' || '/' || CAST(year AS VARCHAR) || '/' || href AS url, page_id
  FROM data_links
),
answers AS (
  SELECT url, max(http_status) AS status, bool_or(http_status = 200) AS served
  FROM station_files GROUP BY url
),
dead AS (
  SELECT l.year, l.url, a.status, count(DISTINCT l.page_id) AS n_pages
  FROM listed l LEFT JOIN answers a ON l.url = a.url
  WHERE NOT coalesce(a.served, false)
  GROUP BY l.year, l.url, a.status
)"""

DEAD_LINKS_SQL = _with(_LINKS_CTE, _LISTED_CTE, body="result AS (SELECT * FROM dead)\nSELECT * FROM result")

LISTING_YEAR_INVENTORY_SQL = _with(
    _LINKS_CTE,
    _LISTED_CTE,
    body="""
pages AS (SELECT year, count(DISTINCT page_url) AS n_pages, count(*) AS n_snapshots FROM listing_pages GROUP BY year),
link_counts AS (SELECT year, count(DISTINCT url) AS n_links FROM listed GROUP BY year),
dead_counts AS (SELECT year, count(*) AS n_dead FROM dead GROUP BY year)
SELECT p.year, p.n_pages, p.n_snapshots, coalesce(l.n_links, 0) AS n_links, coalesce(d.n_dead, 0) AS n_dead
FROM pages p LEFT JOIN link_counts l ON p.year = l.year LEFT JOIN dead_counts d ON p.year = d.year
""",
)

LISTING_SNAPSHOT_CHANGES_SQL = _with(
    _LINKS_CTE,
    body="""
page_hrefs AS (SELECT DISTINCT page_id, href FROM data_links),
ordered AS (
  SELECT page_id, page_url,
         lag(page_id) OVER (PARTITION BY page_url ORDER BY fetched_at, page_id) AS prev_page_id
  FROM listing_pages
),
pairs AS (SELECT * FROM ordered WHERE prev_page_id IS NOT NULL)
SELECT p.page_id, p.page_url, p.prev_page_id,
       CAST((SELECT count(*) FROM page_hrefs a WHERE a.page_id = p.page_id
              AND a.href NOT IN (SELECT href FROM page_hrefs b WHERE b.page_id = p.prev_page_id)) AS INTEGER) AS added,
       CAST((SELECT count(*) FROM page_hrefs b WHERE b.page_id = p.prev_page_id
              AND b.href NOT IN (SELECT href FROM page_hrefs a WHERE a.page_id = p.page_id)) AS INTEGER) AS removed
FROM pairs p
""",
)

LATEST_ARCHIVE_VERSIONS_SQL = """
WITH meta AS (
  SELECT archive_id, path, year, coalesce(version, 0) AS v, bucket, published_at
  FROM archive_drops WHERE year IS NOT NULL
),
newest AS (SELECT year, max(v) AS v FROM meta GROUP BY year),
chosen AS (
  SELECT m.* FROM meta m JOIN newest n ON m.year = n.year AND m.v = n.v
)
SELECT year, bucket, CAST(max(v) AS INTEGER) AS version,
       arg_max(archive_id, (published_at, archive_id)) AS archive_id,
       arg_max(path, (published_at, archive_id)) AS path,
       CAST(count(*) AS INTEGER) AS n_copies
FROM chosen GROUP BY year, bucket
"""
