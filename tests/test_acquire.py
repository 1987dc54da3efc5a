"""Listing links, manifests, seeded samples, fetches and published archives."""

import datetime as dt
import io
import os
import zipfile

import pytest
from builders import BASE, obs, station_file_text, station_tables

from stratus.plans import acquire
from stratus.sources import listings

# A made-up listing page with the awkward anchors real directory listings carry.
PAGE = """<a href="?C=N;O=D">Name</a> <a href="/data/">Parent</a>
<a href="001.csv">x</a> <A HREF='002.csv'>x</A> <a href=003.csv>x</a>
<a href="a%20b+c.csv">x</a> <a href="004.csv.gz">x</a> <a href="005.CSV">x</a>
<a href="001.csv">x</a> <a name="top">x</a> <a data-href="no.csv">x</a>
<!-- <a href="old.csv">x</a> -->
<script>var s = '<a href="js.csv">';</script>
<a class="x" href="q.csv?a=1&amp;b=2">x</a>"""

PAGES_SCHEMA = "page_id bigint, year int, page_url string, fetched_at timestamp_ntz, html string"
RUNS_SCHEMA = (
    "run_id bigint, requested_at timestamp_ntz, base_url string, year int, num_files int, "
    "required_fields string, seed bigint, archive_dir string"
)


@pytest.fixture(scope="module")
def pages(spark):
    t = dt.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [
            (1, 2002, f"{BASE}/2002/", t, PAGE),
            (2, 2003, f"{BASE}/2003/", t, None),
            (3, 2003, f"{BASE}/2003/", t + dt.timedelta(days=1), ""),
        ],
        PAGES_SCHEMA,
    )


def test_listing_links(pages):
    links = listings.listing_page_links(pages).orderBy("page_id", "pos").collect()
    assert [r.href for r in links] == [
        "?C=N;O=D", "/data/", "001.csv", "002.csv", "003.csv", "a%20b+c.csv", "004.csv.gz", "005.CSV", "001.csv",
        "q.csv?a=1&b=2",
    ]
    assert [r.pos for r in links] == list(range(10))
    data = listings.data_file_links(listings.listing_page_links(pages)).collect()
    assert sorted(r.href for r in data) == ["001.csv", "001.csv", "002.csv", "003.csv", "004.csv.gz", "a%20b+c.csv",
                                            "q.csv?a=1&b=2"]


def _runs(spark, rows):
    t = dt.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(rid, t + dt.timedelta(minutes=rid), base, year, n, fields, seed, adir) for rid, base, year, n, fields, seed, adir in rows],
        RUNS_SCHEMA,
    )


def test_manifest_and_validation(spark, pages):
    runs = _runs(
        spark,
        [
            (1, BASE + "/", 2002, 2, "WindSpeed", 7, None),
            (2, BASE, 2002, 2, "Snow", 7, None),
            (3, BASE, 1900, 2, "wind", 7, None),
            (4, BASE, 2002, 0, "wind", 7, None),
            (5, "{{ base }}", 2002, 2, "wind", 7, None),
            (6, BASE, 2002, 7, "wind", 7, None),
        ],
    )
    manifest = acquire.file_manifest(runs, pages).where("run_id = 1").collect()
    names = {r.url.rsplit("/", 1)[1]: r.file_name for r in manifest}
    assert names == {"001.csv": "001.csv", "002.csv": "002.csv", "003.csv": "003.csv", "a%20b+c.csv": "a b+c.csv",
                     "004.csv.gz": "004.csv.gz", "q.csv?a=1&b=2": "q.csv?a=1&b=2"}
    assert all(r.url.startswith(BASE + "/2002/") and "//2002" not in r.url for r in manifest)
    checks = {r.run_id: r for r in acquire.validate_run_requests(runs, pages).collect()}
    assert [checks[i].problem for i in range(1, 7)] == [None, None, "bad_year", "bad_count", "bad_base", "too_few_files"]
    assert checks[1].n_links == 6 and checks[3].n_links is None
    assert checks[2].fields_ok is False and checks[1].fields_ok is True


def test_sample_is_exact_seeded_and_distinct(spark, pages):
    runs = _runs(spark, [(1, BASE, 2002, 3, "wind", 7, None), (2, BASE, 2002, 3, "wind", 7, None),
                         (3, BASE, 2002, 6, "wind", None, None)])
    sample = acquire.sample_files(runs, pages).collect()
    by_run = {}
    for r in sample:
        by_run.setdefault(r.run_id, []).append(r.url)
    assert len(by_run[1]) == 3 and len(set(by_run[1])) == 3
    assert sorted(by_run[1]) == sorted(by_run[2])
    assert len(by_run[3]) == 6


def test_sample_is_uniform_over_seeds(spark, pages):
    rows = [(i, BASE, 2002, 1, "wind", i, None) for i in range(1, 601)]
    runs = _runs(spark, rows)
    counts = {}
    for r in acquire.sample_files(runs, pages).collect():
        counts[r.url] = counts.get(r.url, 0) + 1
    assert len(counts) == 6
    assert all(60 <= c <= 140 for c in counts.values())


def test_fetch_and_publish(spark, pages, tmp_path):
    reports = [obs("A", "2002-01-01T00:00:00", "1", "2", "5")]
    station_files, file_lines = station_tables(
        spark,
        {
            10: (f"{BASE}/2002/001.csv", 200, reports),
            11: (f"{BASE.upper().replace('/DATA/LCD/ACCESS', '/data/lcd/access')}/2002/002.csv", 200, reports),
            12: (f"{BASE}/2002/003.csv", 503, []),
        },
    )
    runs = _runs(spark, [(1, BASE, 2002, 6, "wind", 1, str(tmp_path / "archives"))])
    samples = acquire.sample_files(runs, pages)
    fetched = {r.url.rsplit("/", 1)[1]: r for r in acquire.fetch_station_files(samples, station_files, file_lines).collect()}
    assert fetched["001.csv"].ok and fetched["001.csv"].content == station_file_text(reports)
    assert fetched["002.csv"].ok  # scheme and host compared without case
    assert (fetched["003.csv"].status, fetched["003.csv"].error, fetched["003.csv"].content) == (503, "http 503", None)
    assert fetched["004.csv.gz"].error == "http 404"

    root = tmp_path / "published"
    plan = acquire.acquisition_plan(runs, pages, station_files)
    acquire.publish_run_archives(plan, file_lines, str(root)).collect()
    archive = root / str(tmp_path / "archives" / "2002.zip").lstrip("/")
    with zipfile.ZipFile(archive) as zf:
        assert sorted(zf.namelist()) == ["001.csv", "002.csv"]
        assert zf.read("001.csv").decode() == station_file_text(reports)
    assert not [p for p in os.listdir(archive.parent) if p.endswith(".tmp")]


def test_pack_archives_bounded_and_readable(spark, tmp_path):
    files = {i: (f"{BASE}/2002/S{i:03d}.csv", 200, [obs(f"S{i}", "2002-01-01T00:00:00", "1", "2", str(i))])
             for i in range(1, 206)}
    files[300] = ("https://mirror.example.net/lcd/2002/S001.csv", 200, [obs("X", "2002-01-01T00:00:00", "1", "2", "1")])
    files[301] = (f"{BASE}/2003/S001.csv", 200, [])
    station_files, file_lines = station_tables(spark, files)
    plan = acquire.pack_archives(station_files, file_lines, out_dir=str(tmp_path))
    rows = plan.collect()
    assert len(rows) == 207
    per_archive = {}
    for r in rows:
        per_archive.setdefault((r.year, r.archive), []).append(r.member)
    assert all(len(m) <= 200 for m in per_archive.values())
    assert all(len(set(m)) == len(m) for m in per_archive.values())
    sample = next(r for r in rows if r.file_id == 5)
    with zipfile.ZipFile(tmp_path / "lcd" / "2002" / sample.archive) as zf:
        data = zf.read("S005.csv")
    assert data == station_file_text([obs("S5", "2002-01-01T00:00:00", "1", "2", "5")]).encode()
    assert len(data) == sample.n_bytes
    assert io.BytesIO(data).read(1) == b'"'


def test_republishing_uses_the_next_version(spark, tmp_path):
    files = {1: (f"{BASE}/2002/S001.csv", 200, [obs("S1", "2002-01-01T00:00:00", "1", "2", "5")])}
    station_files, file_lines = station_tables(spark, files)
    acquire.publish_packed(acquire.pack_plan(station_files, file_lines), file_lines, str(tmp_path))
    versions = acquire.next_versions(spark, str(tmp_path))
    assert [tuple(r) for r in versions.collect()] == [(2002, 2)]
    plan = acquire.pack_plan(station_files, file_lines, versions)
    acquire.publish_packed(plan, file_lines, str(tmp_path))
    assert sorted(os.listdir(tmp_path / "lcd" / "2002")) == ["2002-v1-b0000.zip", "2002-v2-b0000.zip"]


def test_single_run_acquire_publishes_and_rejects_bad_runs(spark, pages, tmp_path):
    reports = [obs("A", "2002-01-01T00:00:00", "1", "2", "5")]
    station_files, file_lines = station_tables(spark, {10: (f"{BASE}/2002/001.csv", 200, reports)})
    rows = acquire.acquire(
        spark, pages, station_files, file_lines, base_url=BASE, year=2002, num_files=6, seed=3,
        archive_dir="/out", publish_root=str(tmp_path),
    ).collect()
    assert len(rows) == 6 and sum(r.packed for r in rows) == 1
    with zipfile.ZipFile(tmp_path / "out" / "2002.zip") as zf:
        assert zf.namelist() == ["001.csv"]
    with pytest.raises(ValueError, match="bad_year"):
        acquire.acquire(spark, pages, station_files, file_lines, base_url=BASE, year=1800, num_files=1,
                        publish_root=str(tmp_path))
