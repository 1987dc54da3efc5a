"""Archive jobs on the given tables against a brute force: plain-Python unzip plus the reference SQL."""

import io
import os
import zipfile
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from stratus.plans import archives, station_sql
from stratus.sources import archives as zips
from stratus.sources.tables import read_table
from stratus.testing import spark_rows, unmatched


def _readable(content):
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            return zf.testzip() is None
    except (zipfile.BadZipFile, zlib.error, EOFError, OSError, ValueError):
        return False


def _lines(data):
    text = data.decode("utf-8", errors="replace")
    pieces = text.split("\n") if text else []
    if pieces and pieces[-1] == "":
        pieces.pop()
    return [p[:-1] if p.endswith("\r") else p for p in pieces]


@pytest.fixture(scope="module")
def drops(medium_dir):
    return pq.read_table(os.path.join(medium_dir, "archive_drops.parquet")).to_pylist()


def test_unpack_and_corrupt_match_plain_python(spark, medium_dir, drops):
    expected = []
    corrupt = []
    for d in drops:
        if not _readable(d["content"]):
            corrupt.append(d["archive_id"])
            continue
        with zipfile.ZipFile(io.BytesIO(d["content"])) as zf:
            for info in zf.infolist():
                if info.filename.endswith(".csv") and "/" not in info.filename:
                    for n, line in enumerate(_lines(zf.read(info)), 1):
                        expected.append((d["archive_id"], info.filename, n, line))
    table = read_table(spark, medium_dir, "archive_drops")
    a, b = unmatched(spark_rows(zips.unpack_archives(table)), expected)
    assert not a and not b
    assert sorted(r.archive_id for r in archives.corrupt_archives(table).collect()) == sorted(corrupt)


def test_archive_monthly_averages_match_reference_sql(spark, medium_dir, drops):
    newest = {}
    for d in drops:
        if d["year"] is not None:
            newest[d["year"]] = max(newest.get(d["year"], 0), d["version"] or 0)
    chosen = {}
    for d in drops:
        if d["year"] is not None and (d["version"] or 0) == newest[d["year"]]:
            key = (d["year"], d["bucket"])
            best = chosen.get(key)
            if best is None or (d["published_at"], d["archive_id"]) > (best["published_at"], best["archive_id"]):
                chosen[key] = d
    expected = []
    for year in sorted(newest):
        files, lines = [], []
        for d in (c for (y, _), c in chosen.items() if y == year):
            if not _readable(d["content"]):
                continue
            with zipfile.ZipFile(io.BytesIO(d["content"])) as zf:
                for info in zf.infolist():
                    if not (info.filename.endswith(".csv") and "/" not in info.filename):
                        continue
                    fid = len(files) + 1
                    files.append((fid, f"archive/{year}/{info.filename}", 200))
                    lines += [(fid, n, line) for n, line in enumerate(_lines(zf.read(info)), 1)]
        con = duckdb.connect()
        con.execute("CREATE TABLE station_files (file_id BIGINT, url VARCHAR, http_status INTEGER)")
        con.execute("CREATE TABLE file_lines (file_id BIGINT, line_no INTEGER, line VARCHAR)")
        if files:
            con.executemany("INSERT INTO station_files VALUES (?, ?, ?)", files)
            con.executemany("INSERT INTO file_lines VALUES (?, ?, ?)", lines)
        expected += [(year, *row) for row in con.execute(station_sql.MONTHLY_AVERAGES_SQL).fetchall()]
    got = archives.archive_monthly_averages(read_table(spark, medium_dir, "archive_drops")).select(
        "archive_year", "lat", "lon", "month", "DryBulbTemperature", "WetBulbTemperature", "WindSpeed"
    )
    a, b = unmatched(spark_rows(got), expected)
    assert not a and not b
