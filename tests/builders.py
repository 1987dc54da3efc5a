"""Small hand-built inputs shaped like the station, listing and archive tables.

Every station, site and value here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from pyspark.sql import DataFrame, SparkSession

from stratus.schema import LCD_COLUMNS, STANDARD_HEADER

BASE = "https://lcd-archive.example.net/data/lcd/access"

STATION_FILES_SCHEMA = (
    "file_id bigint, url string, http_status int, content_type string, served_at timestamp_ntz, last_modified timestamp_ntz"
)
FILE_LINES_SCHEMA = "file_id bigint, line_no int, line string"
ARCHIVE_SCHEMA = (
    "archive_id bigint, path string, year int, version int, bucket int, published_at timestamp_ntz, length bigint, content binary"
)


def report(values: dict[str, str], quote_empty: bool = True) -> str:
    """One CSV report line with the given column texts, other columns empty."""
    fields = []
    for name in LCD_COLUMNS:
        v = values.get(name, "")
        if v == "" and not quote_empty:
            fields.append("")
        else:
            fields.append('"' + v.replace('"', '""') + '"')
    return ",".join(fields)


def obs(station: str, date: str, lat: str, lon: str, dry: str = "", wet: str = "", wind: str = "", **more: str) -> str:
    values = {
        "STATION": station,
        "DATE": date,
        "LATITUDE": lat,
        "LONGITUDE": lon,
        "REPORT_TYPE": "FM-15",
        "HourlyDryBulbTemperature": dry,
        "HourlyWetBulbTemperature": wet,
        "HourlyWindSpeed": wind,
    }
    values.update(more)
    return report(values)


def station_tables(
    spark: SparkSession,
    files: dict[int, tuple[str, int, list[str]]],
    with_header: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """``station_files`` and ``file_lines`` from ``{file_id: (url, status, lines)}``."""
    served = dt.datetime(2024, 1, 1)
    sf_rows = [(fid, url, status, "text/csv", served, None) for fid, (url, status, _) in files.items()]
    line_rows = []
    for fid, (_, status, lines) in files.items():
        if status != 200:
            continue
        body = ([STANDARD_HEADER] if with_header else []) + lines
        line_rows += [(fid, i + 1, text) for i, text in enumerate(body)]
    return (
        spark.createDataFrame(sf_rows, STATION_FILES_SCHEMA),
        spark.createDataFrame(line_rows, FILE_LINES_SCHEMA),
    )


def golden_tables(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Eight reports from four stations at three location texts (two of them the same site)."""
    a = [
        obs("A", "2002-01-01T00:53:00", "40.5", "-73.9", "10", "8", "5"),
        obs("A", "2002-01-15T12:53:00", "40.5", "-73.9", "20", "", "M"),
        obs("A", "2002-01-31T23:59:00", "40.5", "-73.9", "30", "12s", "7"),
        obs("A", "2002-02-01T00:00:00", "40.5", "-73.9", "60", "", "10"),
    ]
    b = [obs("B", "2002-01-10T06:00:00", "51.48", "-0.45", "40", "", "0")]
    c = [obs("C", "2002-01-10T06:00:00", "51.48", "-0.45", "50", "*", "4")]
    d = [
        obs("D", "2002-01-20T09:00:00", "40.50", "-73.9", "-4", "-5", "3"),
        obs("D", "2003-01-20T09:00:00", "40.50", "-73.9", "-6", "-7", "3"),
    ]
    files = {
        1: (f"{BASE}/2002/A.csv", 200, a),
        2: (f"{BASE}/2002/B.csv", 200, b),
        3: (f"{BASE}/2002/C.csv", 200, c),
        4: (f"{BASE}/2002/D.csv", 200, d),
    }
    return station_tables(spark, files)


def zip_bytes(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", compression=zipfile.ZIP_DEFLATED) as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buf.getvalue()


def archive_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """``archive_drops`` from ``(archive_id, path, year, version, bucket, published_at, content)`` tuples."""
    full = [(a, p, y, v, b, t, len(c), c) for a, p, y, v, b, t, c in rows]
    return spark.createDataFrame(full, ARCHIVE_SCHEMA)


def station_file_text(lines: list[str]) -> str:
    return "\n".join([STANDARD_HEADER, *lines]) + "\n"
