"""Runs taken from request to map, folders of files analysed by year, and awkward file names; all inputs are made up."""

import datetime as dt
import os
import zipfile

import pytest
from builders import BASE, obs, station_file_text, station_tables, zip_bytes

from stratus.plans import acquire, folders, run_maps
from stratus.sources import archives, listings
from test_acquire import PAGES_SCHEMA, RUNS_SCHEMA

T = dt.datetime(2024, 1, 1)
NAMES = ["a.csv", "100%.csv", "%FF.csv", "a%20b+c.csv", "x.csv.gz", "..%2Fup.csv"]


@pytest.fixture(scope="module")
def tables(spark):
    files = {i: (f"{BASE}/2002/{name}", 200, [obs(f"S{i}", "2002-01-05T00:00:00", str(i), "7", dry=str(10 * i), wind="3")]) for i, name in enumerate(NAMES, 1)}
    files[20] = (f"{BASE}/2003/a.csv", 200, [obs("T", "2003-01-05T00:00:00", "1", "1", dry="5"), obs("T", "2003-02-05T00:00:00", "1", "1", dry="7")])
    files[21] = (f"{BASE}/2004/a.csv", 503, [])
    html = "".join(f'<a href="{name}">x</a>' for name in NAMES)
    one = '<a href="a.csv">x</a>'
    pages = spark.createDataFrame([(1, 2002, "p", T, html), (2, 2003, "q", T, one), (3, 2004, "r", T, one)], PAGES_SCHEMA)
    runs = [(1, T, BASE, 2002, 6, "WindSpeed, DryBulb", 1, None), (2, T, BASE, 2003, 1, "dry", 1, None), (3, T, BASE, 2003, 1, "WindSpeed", 1, None), (4, T, BASE, 2004, 1, "dry", 1, None), (5, T, BASE, 2003, 1, "Snow", 1, None), (6, T, BASE, 1800, 1, "dry", 1, None)]
    return (spark.createDataFrame(runs, RUNS_SCHEMA), pages, *station_tables(spark, files))


def test_file_names(spark):
    urls = spark.createDataFrame([(f"{BASE}/{name}",) for name in [*NAMES, "%", "%2", "%zz%41", ".."]], "url string")
    got = [r[0] for r in urls.select(listings.file_name(urls.url)).collect()]
    assert got == ["a.csv", "100%.csv", "�.csv", "a b+c.csv", "x.csv.gz", None, "%", "%2", "%zzA", None]


def test_every_run_is_fetched_published_and_mapped(spark, tables, tmp_path):
    out = f"file://{tmp_path}/runs"
    got = {(r["run_id"], r["field"]): r for r in run_maps.fetch_and_map_runs(*tables, out).collect()}
    assert set(got) == {(1, "DryBulbTemperature"), (1, "WindSpeed"), (2, "DryBulbTemperature"), (3, "WindSpeed"), (4, "DryBulbTemperature")}
    first = got[1, "DryBulbTemperature"]
    assert [tuple(p) for p in first["points"]] == [(str(i), "7", 7.0, float(i), 10.0 * i, (i - 1) / 4) for i in range(1, 6)]
    assert (first["lo"], first["hi"], first["title"]) == (10.0, 50.0, "DryBulbTemperature Heatmap")
    assert first["files"] == sorted(f"{BASE}/2002/{name}" for name in NAMES[:5])
    assert {p["norm"] for p in got[1, "WindSpeed"]["points"]} == {0.0}
    assert [p["value"] for p in got[2, "DryBulbTemperature"]["points"]] == [6.0]
    for key, files in (((3, "WindSpeed"), 1), ((4, "DryBulbTemperature"), 0)):
        assert (got[key]["points"], got[key]["lo"], got[key]["hi"], len(got[key]["files"])) == ([], None, None, files)
    with zipfile.ZipFile(tmp_path / "runs" / "archives" / "1" / "2002.zip") as z:
        assert sorted(z.namelist()) == sorted(["a.csv", "100%.csv", "�.csv", "a b+c.csv", "x.csv.gz"])
    errors = {r["run_id"]: r["error"] for r in spark.read.parquet(f"{out}/fetches").where("not packed").collect()}
    assert errors == {1: "bad file name", 4: "http 503"}


def test_a_damaged_archive_costs_only_its_own_run(spark, tables, tmp_path):
    runs, pages, station_files, file_lines = tables
    plan = acquire.acquisition_plan(runs, pages, station_files)
    published = run_maps.publish_runs(plan, file_lines, str(tmp_path))
    path = tmp_path / "2" / "2003.zip"
    path.write_bytes(path.read_bytes()[:50])  # made-up damage
    os.truncate(tmp_path / "3" / "2003.zip", 0)
    wanted = spark.createDataFrame([(i, "HourlyDryBulbTemperature", "DryBulbTemperature") for i in (1, 2, 3, 5)], "run_id bigint, column_name string, field string")
    got = run_maps.run_layers(archives.read_zip_archives(published, str(tmp_path)), wanted).collect()
    assert {(r["run_id"], r["value"]) for r in got} == {*((1, 10.0 * i) for i in range(1, 6)), (5, 6.0)}


def test_a_file_of_many_archives_is_parsed_once_and_counts_in_each(spark):
    one = station_file_text([obs("A", "2002-01-05T00:00:00", "1", "2", dry=d) for d in ("1", "2", "3")])
    two = station_file_text([obs("B", "2002-01-05T00:00:00", "1", "2", dry="10")])
    rows = [(1, bytearray(zip_bytes({"a.csv": one, "b.csv": two}))), (2, bytearray(zip_bytes({"a.csv": one}))), (3, bytearray(zip_bytes({"x": two, "y": two, "z": one})))]
    held = spark.createDataFrame(rows, "run_id bigint, content binary")
    named = held.withColumnRenamed("run_id", "archive_id")
    assert archives.distinct_member_lines(named, archives.member_digests(named)).count() == 4 + 2
    wanted = spark.createDataFrame([(i, "HourlyDryBulbTemperature", "DryBulbTemperature") for i in (1, 2, 3)], "run_id bigint, column_name string, field string")
    assert {(r["run_id"], r["value"]) for r in run_maps.run_layers(held, wanted).collect()} == {(1, 4.0), (2, 2.0), (3, 5.2)}


def test_files_that_no_archive_can_hold_are_listed(spark, tables, tmp_path):
    packed = acquire.pack_archives(*tables[2:], out_dir=str(tmp_path)).collect()
    assert {r["member"] for r in packed if r["year"] == 2002} == {"a.csv", "100%.csv", "�.csv", "a b+c.csv", "x.csv.gz"}
    assert [(r["file_id"], r["reason"]) for r in spark.read.parquet(str(tmp_path / "_left_out")).collect()] == [(6, "bad file name")]


def test_year_folders(spark, tmp_path):
    files = {
        "2002/a.csv": station_file_text([obs("A", "2002-01-05T00:00:00", "1", "2", dry="10"), obs("A", "2003-01-01T00:00:00", "1", "2", dry="30"), '"cut']),
        "2002/b.csv": station_file_text([obs("B", "2002-01-05T00:00:00", "3", "2", dry="50")]).replace("\n", "\r\n"),
        "2003/a.csv": station_file_text([obs("A", "2003-01-05T00:00:00", "1", "2", dry="-4")]),
        "2003/bad.csv": "STATION,DATE\n" + obs("B", "2003-01-05T00:00:00", "3", "2", dry="99") + "\n",
        "2004/none.csv": station_file_text([]),
    }
    for name, text in files.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    out = str(tmp_path / "out")
    got = folders.map_year_folders(spark, str(tmp_path / "in"), out, "DryBulb").collect()
    assert {(r["year"], r["lat"], r["value"], r["lo"], r["hi"], r["norm"]) for r in got} == {(2002, "1", 20.0, 20.0, 50.0, 0.0), (2002, "3", 50.0, 20.0, 50.0, 1.0), (2003, "1", -4.0, -4.0, -4.0, 0.0)}
    assert [r["file"].rsplit("/", 1)[1] for r in spark.read.parquet(f"{out}/bad_headers").collect()] == ["bad.csv"]
    assert [(r["year"], r["line_no"], r["reason"]) for r in spark.read.parquet(f"{out}/bad_lines").collect()] == [(2002, 4, "malformed")]
    with pytest.raises(ValueError):
        folders.map_year_folders(spark, str(tmp_path / "in"), out, "Snow")
