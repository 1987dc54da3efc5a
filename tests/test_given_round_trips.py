"""Round trips and brute-force checks of the archive-writing and archive-reading jobs on the given tables."""

import io
import math
import os
import zipfile
import zlib
from collections import defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest

from stratus.plans import acquire, archives, station_sql, station_statistics
from stratus.plans.station_sql import OBSERVATIONS_CTE
from stratus.schema import STANDARD_HEADER
from stratus.sources.tables import read_table
from stratus.testing import duckdb_rows, spark_rows, unmatched


def _served_contents(data_dir):
    lines = pq.read_table(os.path.join(data_dir, "file_lines.parquet")).to_pylist()
    files = {r["file_id"]: r for r in pq.read_table(os.path.join(data_dir, "station_files.parquet")).to_pylist()}
    by_file = defaultdict(dict)
    for r in lines:
        by_file[r["file_id"]][r["line_no"]] = r["line"]
    return files, {fid: "".join(f"{v}\n" for _, v in sorted(d.items())) for fid, d in by_file.items()}


def test_packed_archives_unzip_to_the_served_files(spark, small_dir, tmp_path):
    files, contents = _served_contents(small_dir)
    plan = acquire.pack_archives(read_table(spark, small_dir, "station_files"), read_table(spark, small_dir, "file_lines"),
                                 out_dir=str(tmp_path)).collect()
    assert {r.file_id for r in plan} <= {f for f, r in files.items() if r["http_status"] == 200}
    for r in plan:
        with zipfile.ZipFile(tmp_path / "lcd" / str(r.year) / r.archive) as zf:
            data = zf.read(r.member)
        assert data.decode() == contents.get(r.file_id, "")
        assert len(data) == r.n_bytes


def test_acquired_archives_hold_exactly_the_fetched_files(spark, small_dir, tmp_path):
    rows = acquire.acquire_archives(spark, small_dir, publish_root=str(tmp_path)).collect()
    fetched = {(r.run_id, r.url): r for r in acquire.fetch_station_files(
        acquire.sample_files(read_table(spark, small_dir, "run_requests"), read_table(spark, small_dir, "listing_pages")),
        read_table(spark, small_dir, "station_files"), read_table(spark, small_dir, "file_lines"),
    ).collect()}
    paths = {r.archive_path for r in rows if r.packed}
    for path in paths:
        with zipfile.ZipFile(tmp_path / path.lstrip("/")) as zf:
            members = {n: zf.read(n).decode() for n in zf.namelist()}
        # The archive at a path is that of the last run with a fetched file there.
        runs = sorted({r.run_id for r in rows if r.archive_path == path})
        owners = [run for run in runs if {r.file_name for r in rows if r.run_id == run and r.packed} == set(members)]
        assert owners
        for r in rows:
            if r.run_id == owners[-1] and r.packed:
                assert members[r.file_name] == fetched[(r.run_id, r.url)].content


def _readable(content):
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            return zf.testzip() is None
    except (zipfile.BadZipFile, zlib.error, EOFError, OSError, ValueError):
        return False


def test_analyse_archives_matches_reference_sql_on_unzipped_members(spark, medium_dir, tmp_path):
    drops = pq.read_table(os.path.join(medium_dir, "archive_drops.parquet")).to_pylist()
    chosen_ids = {r.archive_id for r in archives.latest_archive_versions(read_table(spark, medium_dir, "archive_drops")).collect()}
    files, lines = [], []
    for d in drops:
        if d["archive_id"] not in chosen_ids or not _readable(d["content"]):
            continue
        with zipfile.ZipFile(io.BytesIO(d["content"])) as zf:
            for info in zf.infolist():
                if info.filename.endswith(".csv") and "/" not in info.filename:
                    fid = len(files) + 1
                    files.append((fid, f"archive/{d['year']}/{info.filename}", 200))
                    text = zf.read(info).decode("utf-8", errors="replace")
                    pieces = text.split("\n") if text else []
                    if pieces and pieces[-1] == "":
                        pieces.pop()
                    lines += [(fid, n, p[:-1] if p.endswith("\r") else p) for n, p in enumerate(pieces, 1)]
    con = duckdb.connect()
    con.execute("CREATE TABLE station_files (file_id BIGINT, url VARCHAR, http_status INTEGER)")
    con.execute("CREATE TABLE file_lines (file_id BIGINT, line_no INTEGER, line VARCHAR)")
    con.executemany("INSERT INTO station_files VALUES (?, ?, ?)", files)
    con.executemany("INSERT INTO file_lines VALUES (?, ?, ?)", lines)
    expected = con.execute(station_sql.HEATMAP_LAYER_SQL).fetchall()
    got = archives.analyse_archives(read_table(spark, medium_dir, "archive_drops"), out_dir=str(tmp_path))
    a, b = unmatched(spark_rows(got), expected)
    assert not a and not b
    for name in ("location_observations", "monthly_series", "layers", "corrupt_archives", "bad_members", "bad_lines"):
        assert os.path.isdir(tmp_path / name)


def test_year_inventory_counts(spark, medium_dir):
    drops = {d["archive_id"]: d for d in pq.read_table(os.path.join(medium_dir, "archive_drops.parquet")).to_pylist()}
    latest = archives.latest_archive_versions(read_table(spark, medium_dir, "archive_drops")).collect()
    expected = {}
    for r in latest:
        year = expected.setdefault(r.year, {"version": r.version, "n_buckets": 0, "n_corrupt": 0, "n_members": 0, "n_lines": 0})
        year["n_buckets"] += 1
        content = drops[r.archive_id]["content"]
        if not _readable(content):
            year["n_corrupt"] += 1
            continue
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            for info in zf.infolist():
                if not (info.filename.endswith(".csv") and "/" not in info.filename):
                    continue
                text = zf.read(info).decode("utf-8", errors="replace")
                pieces = text.split("\n") if text else []
                if pieces and pieces[-1] == "":
                    pieces.pop()
                pieces = [p[:-1] if p.endswith("\r") else p for p in pieces]
                if not pieces or pieces[0] != STANDARD_HEADER:
                    continue
                year["n_members"] += 1
                year["n_lines"] += sum(1 for p in pieces if p.strip() and p.split(",", 1)[0] not in ('"STATION"', "STATION"))
    got = {r.year: {k: r[k] for k in ("version", "n_buckets", "n_corrupt", "n_members", "n_lines")}
           for r in archives.archive_year_inventory(read_table(spark, medium_dir, "archive_drops")).collect()}
    assert got == expected


def test_anomaly_scores_match_brute_force(spark, small_dir):
    names, rows = duckdb_rows(
        small_dir,
        f"WITH {OBSERVATIONS_CTE} SELECT file_id, line_no, station, obs_time, DryBulbTemperature AS v FROM obs "
        "WHERE station IS NOT NULL AND obs_time IS NOT NULL AND DryBulbTemperature IS NOT NULL",
    )
    cells = defaultdict(list)
    for r in rows:
        cells[(r[2], r[3].month, r[3].hour)].append(r[4])
    got = {(r.file_id, r.line_no): r for r in station_statistics.reading_anomaly_model(spark, small_dir).collect()}
    assert len(got) == len(rows)
    for fid, line_no, station, t, v in rows:
        values = cells[(station, t.month, t.hour)]
        m = sum(values) / len(values)
        s = math.sqrt(sum((x - m) ** 2 for x in values) / len(values))
        row = got[(fid, line_no)]
        assert row.expected == pytest.approx(m) and row.cell_n == len(values)
        if s > 0:
            assert row.z == pytest.approx((v - m) / s, rel=1e-6, abs=1e-9)
            assert row.anomaly == (abs((v - m) / s) > 4.0 and len(values) >= 30)
        else:
            assert row.z is None and not row.anomaly


def test_fetch_listing_pages_takes_each_pages_latest_snapshot(spark, medium_dir):
    import re

    runs = pq.read_table(os.path.join(medium_dir, "run_requests.parquet")).to_pylist()
    pages = pq.read_table(os.path.join(medium_dir, "listing_pages.parquet")).to_pylist()
    latest = {}
    for p in pages:
        best = latest.get(p["page_url"])
        if best is None or (p["fetched_at"], p["page_id"]) > (best["fetched_at"], best["page_id"]):
            latest[p["page_url"]] = p

    def norm(url):
        m = re.match(r"^([A-Za-z][A-Za-z0-9+.-]*://[^/]*)(.*)$", url)
        return m.group(1).lower() + m.group(2) if m else url

    expected = set()
    for r in runs:
        ok = (r["year"] is not None and 1901 <= r["year"] <= 2024 and r["num_files"] is not None and r["num_files"] >= 1
              and r["base_url"] is not None and re.match(r"^https?://", r["base_url"].lower()))
        if not ok:
            continue
        folder = norm(r["base_url"].rstrip("/")) + f"/{r['year']}/"
        for p in latest.values():
            if p["year"] == r["year"] and norm(p["page_url"]).startswith(folder):
                expected.add((r["run_id"], p["page_id"]))
    got = {(r.run_id, r.page_id) for r in acquire.fetch_listing_pages(
        read_table(spark, medium_dir, "run_requests"), read_table(spark, medium_dir, "listing_pages")).collect()}
    assert got == expected and got
