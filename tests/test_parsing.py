"""Scalar rules: lenient numbers, local times, months, CSV lines, measure selection."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from builders import BASE, obs, station_tables
from pyspark.sql import functions as F

from stratus.functions.csv import is_malformed, parse_lcd, unquoted_text
from stratus.functions.values import lenient_number, local_time, month_label
from stratus.schema import HOURLY_POSITIONS, resolve_measures
from stratus.sources import station_lines as sl


def _eval(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_lenient_number(spark):
    texts = [" 12 ", "+5", ".5", "5.", "1e3", "", "45s", "T", "M", "VRB", "*", "1d", "1f", "0x1p3", "1_000", "NaN",
             "nan", "inf", "-Infinity", None, "2.50V"]
    expected = [12.0, 5.0, 0.5, 5.0, 1000.0] + [None] * 16
    assert _eval(spark, texts, lenient_number) == expected


def test_local_time_and_month(spark):
    texts = ["2002-01-31T23:59:00", "2002-1-5T1:2:3", "2002-04-07T02:30:00", "1994-12-31T12:00:00",
             "2002-02-30T00:00:00", "2002-01-05", "", None]
    months = _eval(spark, texts, lambda c: month_label(local_time(c)))
    assert months == ["2002-01", "2002-01", "2002-04", "1994-12", None, None, None, None]
    times = _eval(spark, ["2002-04-07T02:30:00"], lambda c: local_time(c).cast("string"))
    assert times == ["2002-04-07 02:30:00"]


def test_month_ignores_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        assert _eval(spark, ["1994-12-31T12:00:00"], lambda c: month_label(local_time(c))) == ["1994-12"]
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert _eval(spark, ["2002-04-07T02:30:00"], lambda c: local_time(c).cast("string")) == ["2002-04-07 02:30:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_csv_lines(spark):
    ddl = "a STRING, b STRING, c STRING, d STRING"
    lines = ['"1","x, y","","4"', '"1",,,"4"', '"1","say ""hi""","3","4"', '"1","2"']
    got = [tuple(r) for r in spark.createDataFrame([(x,) for x in lines], "line string")
           .select(parse_lcd(F.col("line"), ddl).alias("f")).select("f.*").collect()]
    assert got == [("1", "x, y", None, "4"), ("1", None, None, "4"), ("1", 'say "hi"', "3", "4"), ("1", "2", None, None)]


def test_text_outside_quotes(spark):
    lines = ['"","a,b","",c', '"a""b,c",""', '"""a"",b",,""""', "a,b", '""']
    assert _eval(spark, lines, unquoted_text) == [",,,c", ",", ",,", "a,b", ""]


def test_malformed_lines(spark):
    lines = ['"a","b"', '"a","b', '"a","say ""hi""",c', ",".join(['""'] * 126), ",".join(['""'] * 125), ",".join([""] * 126)]
    got = _eval(spark, lines, lambda c: is_malformed(c))
    assert got == [False, True, False, True, False, True]


@pytest.mark.parametrize(
    "fields, positions",
    [
        ("WindSpeed, BulbTemperature", [10, 20, 23]),
        ("wind", [21, 22, 23]),
        ("Pressure", [13, 14, 17, 18]),
        ("Temperature, Bulb", [9, 10, 20]),
        ("WindSpeed,", [23]),
        ("Hourly", list(range(8, 24))),
    ],
)
def test_measure_selection(fields, positions):
    chosen = resolve_measures(fields)
    assert [HOURLY_POSITIONS[list(resolve_measures("Hourly")).index(c)] for c in chosen] == positions


def test_measure_selection_without_match_raises():
    with pytest.raises(ValueError):
        resolve_measures("Snow")
    assert resolve_measures("Snow", strict=False) == []


def test_station_lines_drop_headers_blanks_copies_and_bad_files(spark):
    good = [
        obs("A", "2002-01-01T00:00:00", "1", "2", "5"),
        "",
        '"STATION","DATE"',
        obs("A", "2002-02-30T00:00:00", "1", "2", "6"),
        obs("A", "2002-01-02T00:00:00", "1", "2", "7")[:22],  # a line cut inside a quoted field
    ]
    station_files, file_lines = station_tables(
        spark,
        {
            1: (f"{BASE}/2002/A.csv", 200, good),
            2: (f"{BASE}/2002/B.csv", 404, []),
        },
    )
    # The first report delivered twice under the same position counts once.
    copy = file_lines.where("line_no = 2")
    lines = sl.station_lines(station_files, file_lines.unionByName(copy))
    assert sorted(r.line_no for r in lines.collect()) == [2, 5]
    o = sl.clean_observations(station_files, file_lines.unionByName(copy))
    rows = sorted(o.collect(), key=lambda r: r.line_no)
    assert [r.month for r in rows] == ["2002-01", None]


def test_swapped_header_excludes_file(spark):
    station_files, file_lines = station_tables(
        spark, {1: (f"{BASE}/2002/A.csv", 200, [obs("A", "2002-01-01T00:00:00", "1", "2", "5")])}
    )
    swapped = file_lines.withColumn(
        "line",
        F.when(F.col("line_no") == 1, F.regexp_replace("line", '"LATITUDE","LONGITUDE"', '"LONGITUDE","LATITUDE"'))
        .otherwise(F.col("line")),
    )
    assert sl.clean_observations(station_files, swapped).count() == 0
    check = sl.header_check_files(station_files, swapped).collect()[0]
    assert (check.header_ok, check.n_lines, check.n_headers) == (False, 2, 1)


def test_strict_dates_fail_the_job(spark):
    station_files, file_lines = station_tables(
        spark, {1: (f"{BASE}/2002/A.csv", 200, [obs("A", "2002-02-30T00:00:00", "1", "2", "5")])}
    )
    assert sl.clean_observations(station_files, file_lines).first().month is None
    with pytest.raises(Exception, match="unreadable report time"):
        sl.clean_observations(station_files, file_lines, strict_dates=True).collect()


def _python_number(text):
    import math
    import re

    if text is None:
        return None
    m = re.fullmatch(r"\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*", text, flags=re.ASCII)
    if not m:
        return None
    value = float(m.group(1))
    return value if math.isfinite(value) else None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="0123456789+-.eE sMTV*\t", max_size=8), min_size=50, max_size=200))
def test_lenient_number_matches_a_python_reading(spark, texts):
    assert _eval(spark, texts, lenient_number) == [_python_number(t) for t in texts]


def _python_time(text):
    import datetime as dt
    import re

    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})", text, flags=re.ASCII)
    if not m:
        return None
    try:
        return dt.datetime(*map(int, m.groups())).strftime("%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


_part = st.tuples(st.integers(0, 99), st.booleans()).map(lambda p: f"{p[0]:02d}" if p[1] else str(p[0]))
_dates = st.tuples(st.integers(1000, 9999), _part, _part, _part, _part, _part).map(
    lambda t: f"{t[0]}-{t[1]}-{t[2]}T{t[3]}:{t[4]}:{t[5]}"
)


@settings(max_examples=5, deadline=None)
@given(st.lists(_dates, min_size=50, max_size=200))
def test_local_time_matches_a_python_reading(spark, texts):
    got = _eval(spark, texts, lambda c: local_time(c).cast("string"))
    assert got == [_python_time(t) for t in texts]
