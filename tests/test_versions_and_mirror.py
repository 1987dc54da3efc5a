"""Changes between archive versions, and plans to refresh a mirror; archives and listings are made up."""

import datetime as dt

import pytest
from builders import BASE, STATION_FILES_SCHEMA, archive_rows, station_file_text, zip_bytes

from stratus.plans import mirror, versions

T = dt.datetime(2024, 1, 1)
PAGES = "page_id bigint, year int, page_url string, fetched_at timestamp_ntz, html string"


def test_versions_are_compared_as_multisets_of_lines(spark):
    """The third version has no readable archive, so the fourth is compared with the second."""
    text = lambda *lines: station_file_text(list(lines))
    drops = [
        (2002, None, 0, {"a.csv": text("x", "x", "y"), "b.csv": text("q"), "gone.csv": text("z", "z"), "notes.txt": "x", "sub/a.csv": text("n")}),
        (2002, 2, 0, {"a.csv": text("x", "y", "y", "", " "), "b.csv": text("q")}),
        (2002, 2, 1, {"a.csv": text("x"), "new.csv": text(), "odd.csv": "no header\nx\n"}),
        (2002, 3, 0, None),
        (2002, 5, 0, {"a.csv": text("x", "x", "y", "y"), "b.csv": text("Q")}),
        (2003, 1, 0, {"a.csv": text("x")}),
        (None, 1, 0, {"a.csv": text("x")}),
    ]
    rows = [(i, f"{i}.zip", y, v, b, T, zip_bytes(m) if m is not None else b"broken") for i, (y, v, b, m) in enumerate(drops)]
    rows.append((99, "old.zip", 2002, 5, 0, T - dt.timedelta(days=1), zip_bytes({"a.csv": text("replaced")})))
    got = {(r["year"], r["version"], r["member"]): tuple(r)[3:] for r in versions.version_changes(archive_rows(spark, rows)).collect()}
    assert got == {
        (2002, 2, "a.csv"): (0, "changed", 1, 0),
        (2002, 2, "b.csv"): (0, "same", 0, 0),
        (2002, 2, "gone.csv"): (0, "dropped", 0, 2),
        (2002, 2, "new.csv"): (0, "added", 0, 0),
        (2002, 5, "a.csv"): (2, "same", 0, 0),
        (2002, 5, "b.csv"): (2, "changed", 1, 1),
        (2002, 5, "new.csv"): (2, "dropped", 0, 0),
    }


@pytest.fixture
def listing():
    row = lambda name, time: f'<tr><td><a href="{name}">{name}</a></td><td align="right">{time} </td><td>2K</td></tr>\n'
    rows = [("keep.csv", "2020-01-01 10:00"), ("newer.csv", "2020-01-03 10:00"), ("unreal.csv", "2020-02-30 10:00 2020-01-01 10:00"), ("none.csv", "-"), ("none.csv", "2019-01-01 00:00"), ("page.html", "2020-01-01 10:00")]
    return "<TABLE>" + "".join(row(*r) for r in rows) + '<!-- <tr><a href="hidden.csv">2020-01-01 10:00</a></tr> --></table><a href="outside.csv">2020-01-01 10:00</a>'


def test_refresh_plan(spark, listing):
    day = dt.timedelta(days=1)
    pages = spark.createDataFrame([(1, 2002, "p", T, '<a href="old.csv">x</a>'), (2, 2002, "p", T + day, listing), (3, 2002, "p", T + 2 * day, ""), (4, 2003, "q", T, None)], PAGES)
    held = dt.datetime(2020, 1, 2)
    files = [("keep.csv", 200, held), ("newer.csv", 200, held), ("unreal.csv", 200, held), ("none.csv", 200, None), ("outside.csv", 404, held), ("old.csv", 200, held)]
    rows = [(i, f"{BASE}/2002/{name}", status, None, T, modified) for i, (name, status, modified) in enumerate(files)]
    rows += [(50, f"{BASE}/2002/keep.csv", 200, None, T - day, None), (51, "https://elsewhere.example.net/2002/keep.csv", 200, None, T, held)]
    got = {r["url"].rsplit("/", 1)[1]: tuple(r)[1:] for r in mirror.plan_refresh(pages, spark.createDataFrame(rows, STATION_FILES_SCHEMA)).collect()}
    assert got == {
        "keep.csv": ("keep", dt.datetime(2020, 1, 1, 10), 0, held),
        "newer.csv": ("refresh", dt.datetime(2020, 1, 3, 10), 1, held),
        "unreal.csv": ("refresh", None, 2, held),
        "none.csv": ("refresh", dt.datetime(2019, 1, 1), 3, None),
        "outside.csv": ("fetch", None, None, None),
        "old.csv": ("gone", None, 5, held),
    }
