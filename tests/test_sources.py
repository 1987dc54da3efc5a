"""Fetching by address, saved pages, station CSV folders and result round trips."""

import pytest
from builders import golden_tables, obs, station_file_text

from stratus.operators import climate
from stratus.plans import fetching
from stratus.schema import STANDARD_HEADER, resolve_measures
from stratus.sources import fetch, listings, results
from stratus.sources import station_lines as sl
from stratus.sources.tables import Tables

FIELDS = ["DryBulbTemperature", "WetBulbTemperature", "WindSpeed"]


def test_fetch_file_addresses(spark, tmp_path):
    (tmp_path / "001.csv").write_text("a\nb\n")
    urls = spark.createDataFrame(
        [(f"file://{tmp_path}/001.csv", "001.csv"), (f"file://{tmp_path}/missing.csv", "missing.csv"),
         (f"file://{tmp_path}/..%2Fx.csv", None), (f"file://{tmp_path}/001.csv", "001.csv")],
        "url string, file_name string",
    )
    got = {r.file_name: r for r in fetch.fetch_urls(urls, timeout=5, parallel=2).collect()}
    assert len(got) == 3
    assert got["001.csv"].ok and got["001.csv"].content == b"a\nb\n" and got["001.csv"].n_bytes == 4
    assert not got["missing.csv"].ok and got["missing.csv"].error
    assert got[None].error == "bad file name"


def test_fetch_index_pages(spark, tmp_path):
    (tmp_path / "2002").mkdir()
    (tmp_path / "2002" / "index.html").write_text('<a href="001.csv">x</a>')
    years = spark.createDataFrame([(2002,), (2003,)], "year int")
    pages = {r.year: r for r in fetch.fetch_index_pages(years, f"file://{tmp_path}/", "index.html").collect()}
    assert pages[2002].html == '<a href="001.csv">x</a>' and pages[2002].page_url.endswith("/2002/index.html")
    assert pages[2003].html is None and pages[2003].error
    links = listings.listing_page_links(fetch.fetch_index_pages(years, f"file://{tmp_path}", "index.html"))
    assert [r.href for r in links.collect()] == ["001.csv"]


def test_saved_pages_give_links(spark, tmp_path):
    (tmp_path / "2002.html").write_text('<a href="001.csv">x</a><A HREF=\'002.csv\'>y</A>')
    pages = fetch.read_saved_pages(spark, str(tmp_path))
    links = listings.listing_page_links(pages).collect()
    assert [(r.year, r.href) for r in sorted(links, key=lambda r: r.pos)] == [(2002, "001.csv"), (2002, "002.csv")]


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_pages_keep_their_text_when_saved_and_read_back(spark, tmp_path, scheme):
    texts = {1: "a\r\nb\n\n", 2: "", 3: None, 4: " \u00fc&amp;\u2028\r", 5: "\ufeff<p>"}
    pages = spark.createDataFrame([(i, 2000 + i, t) for i, t in texts.items()], "page_id bigint, year int, html string")
    fetch.save_pages(pages, f"{scheme}{tmp_path}")
    fetch.save_pages(pages, f"{scheme}{tmp_path}")
    got = {r.year - 2000: r.html for r in fetch.read_saved_pages(spark, f"{scheme}{tmp_path}/*").collect()}
    assert got == {i: t for i, t in texts.items() if t is not None}


def test_saved_pages_of_the_given_tables(spark, small_dir):
    given = Tables(spark, small_dir).listing_pages.where("html is not null").select("page_id", "year", "html")
    assert sorted(fetching.scan_saved_pages(spark, small_dir).collect()) == sorted(given.collect())


def _golden_csv_folder(tmp_path):
    files = {
        "A.csv": [obs("A", "2002-01-01T00:53:00", "40.5", "-73.9", "10", "8", "5"),
                  obs("A", "2002-01-15T12:53:00", "40.5", "-73.9", "20", "", "M"),
                  obs("A", "2002-01-31T23:59:00", "40.5", "-73.9", "30", "12s", "7"),
                  STANDARD_HEADER,
                  obs("A", "2002-02-01T00:00:00", "40.5", "-73.9", "60", "", "10")],
        "B.csv": [obs("B", "2002-01-10T06:00:00", "51.48", "-0.45", "40", "", "0", NAME='SITE "B", XX')],
        "C.csv": [obs("C", "2002-01-10T06:00:00", "51.48", "-0.45", "50", "*", "4").replace('""', "")],
        "D.csv": [obs("D", "2002-01-20T09:00:00", "40.50", "-73.9", "-4", "-5", "3"),
                  obs("D", "2003-01-20T09:00:00", "40.50", "-73.9", "-6", "-7", "3")],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text(station_file_text(lines))
    return tmp_path


def test_station_csv_folder_matches_table_path(spark, tmp_path):
    folder = _golden_csv_folder(tmp_path)
    measures = resolve_measures("WindSpeed, BulbTemperature")
    from_csv = climate.monthly_averages(fetch.csv_observations(fetch.read_station_csv(spark, str(folder)), measures), FIELDS)
    station_files, file_lines = golden_tables(spark)
    from_table = climate.monthly_averages(sl.clean_observations(station_files, file_lines, measures), FIELDS)
    assert sorted(map(tuple, from_csv.collect())) == sorted(map(tuple, from_table.collect()))


def test_station_csv_with_swapped_header_fails(spark, tmp_path):
    text = station_file_text([obs("A", "2002-01-01T00:00:00", "1", "2", "5")])
    (tmp_path / "A.csv").write_text(text.replace('"LATITUDE","LONGITUDE"', '"LONGITUDE","LATITUDE"', 1))
    with pytest.raises(Exception):
        fetch.read_station_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_results_round_trip(spark, tmp_path, fmt):
    station_files, file_lines = golden_tables(spark)
    measures = resolve_measures("WindSpeed, BulbTemperature")
    o = sl.clean_observations(station_files, file_lines, measures, raw_measures=measures)
    series = climate.monthly_series(climate.monthly_averages(o, FIELDS), FIELDS)
    lists = climate.location_observations(o, measures)
    results.write_results(series, str(tmp_path / "series"), fmt)
    results.write_results(lists, str(tmp_path / "obs"), fmt)
    back = results.read_results(spark, str(tmp_path / "series"), results.MONTHLY_SERIES_SCHEMA, fmt)
    back_obs = results.read_results(spark, str(tmp_path / "obs"), results.LOCATION_OBSERVATIONS_SCHEMA, fmt)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, series.collect()))
    assert sorted(map(repr, back_obs.collect())) == sorted(map(repr, lists.collect()))
    rows = results.series_rows(back).where("lat = '40.5' AND month = '2002-02'").collect()
    assert rows[0].WetBulbTemperature is None
