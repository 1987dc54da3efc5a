"""Quality reports on hand-built files, against brute-force answers."""

import datetime as dt
import random
import re

import pytest
from builders import BASE, obs, station_tables
from pyspark.sql import functions as F

from stratus.operators import quality
from stratus.sources import station_lines as sl
from stratus.sources.tables import Tables


def test_late_lines_match_brute_force_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(quality, "ORDER_CHUNK", 4)
    rng = random.Random(7)
    times = [dt.datetime(2002, 1, 1) + dt.timedelta(hours=rng.randint(0, 2000)) for _ in range(40)]
    times[10] = dt.datetime(2003, 1, 2)  # a report of the following year
    lines = [obs("A", t.strftime("%Y-%m-%dT%H:%M:%S"), "1", "2", "5") for t in times]
    station_files, file_lines = station_tables(spark, {1: (f"{BASE}/2002/A.csv", 200, lines)})
    o = sl.clean_observations(station_files, file_lines, ())
    got = {r.line_no: (r.out_of_order, r.other_year) for r in quality.late_observation_lines(o, station_files).collect()}
    expected = {}
    for i, t in enumerate(times):
        late = any(u > t for u in times[:i])
        other = t.year != 2002
        if late or other:
            expected[i + 2] = (late, other)  # line 1 is the header
    assert got == expected


@pytest.mark.parametrize(
    "text, kind",
    [(None, "empty"), ("45s", "suspect"), (" 45s ", "suspect"), ("T", "trace"), ("M", "missing"), ("*", "star"),
     ("VRB", "variable"), ("2.50V", "variable"), ("12", None), (" 7 ", None), ("abc", "other"), ("NaN", "other")],
)
def test_flag_kinds(spark, text, kind):
    row = spark.createDataFrame([(text,)], "t string").select(quality.flag_kind(F.col("t")).alias("k")).first()
    assert row.k == kind


def test_mirror_files_need_equal_content_in_order(spark):
    a = [obs("A", "2002-01-01T00:00:00", "1", "2", "5"), obs("A", "2002-01-02T00:00:00", "1", "2", "6")]
    station_files, file_lines = station_tables(
        spark,
        {
            1: (f"{BASE}/2002/A.csv", 200, a),
            2: ("https://mirror.example.net/lcd/2002/A.csv", 200, a),
            3: (f"{BASE}/2002/B.csv", 200, list(reversed(a))),
            4: (f"{BASE}/2002/C.csv", 404, []),
        },
    )
    # A redelivered line must not make two copies look different.
    file_lines = file_lines.unionByName(file_lines.where("file_id = 2 AND line_no = 2"))
    got = {r.file_id: (r.group_id, r.n_files) for r in quality.mirror_files(station_files, file_lines).collect()}
    assert got == {1: (1, 2), 2: (1, 2)}


def test_duplicate_lines_within_a_file_only(spark):
    line = obs("A", "2002-01-01T00:00:00", "1", "2", "5")
    station_files, file_lines = station_tables(
        spark,
        {1: (f"{BASE}/2002/A.csv", 200, [line, obs("A", "2002-01-02T00:00:00", "1", "2", "6"), line, line]),
         2: (f"{BASE}/2002/B.csv", 200, [line])},
    )
    lines = sl.station_lines(station_files, file_lines, keep_raw=True, identity=(), hourly=())
    got = [(r.file_id, r.n_copies, r.first_line_no) for r in quality.duplicate_observation_lines(lines).collect()]
    assert got == [(1, 3, 2)]


def test_duplicate_lines_count_positions_not_copies(spark):
    lines = [obs("A", "2002-01-01T00:00:00", "1", "2", "5"), obs("A", "2002-01-02T00:00:00", "1", "2", "6")]
    station_files, file_lines = station_tables(spark, {1: (f"{BASE}/2002/A.csv", 200, [*lines, lines[0]])})
    twice = sl.parse_report_lines(sl.served_lines(station_files, file_lines.union(file_lines)), ["file_id", "line_no"], keep_raw=True)
    assert [(r.file_id, r.n_copies, r.first_line_no) for r in quality.duplicate_observation_lines(twice).collect()] == [(1, 2, 2)]


def test_no_shuffle_of_line_texts(spark, small_dir):
    t = Tables(spark, small_dir)
    plan = quality.mirror_files(t.station_files, t.file_lines)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(file_id" in plan
    assert not re.search(r"hashpartitioning\([^)]*\bline#", plan)


def test_daily_summaries_against_hourly_readings(spark):
    def summary(day, high, low):
        return obs("A", f"{day}T23:59:00", "1", "2", REPORT_TYPE="SOD \t", DailyMaximumDryBulbTemperature=high, DailyMinimumDryBulbTemperature=low)

    first = [
        obs("A", "2002-01-01T01:00:00", "1", "2", "10"), obs("A", "2002-01-01T02:00:00", "1", "2", "30"),
        summary("2002-01-01", "30", "10"), summary("2002-01-02", "9", "1"), summary("2002-01-03", "", "5"),
        summary("2002-01-04", "9", ""), summary("2002-01-05", "9", "1"),
    ]
    second = [
        obs("A", "2002-01-02T05:00:00", "1", "2", "9.5"), obs("A", "2002-01-03T05:00:00", "1", "2", "4"),
        obs("A", "2002-01-04T05:00:00", "1", "2", "4"), obs("B", "2002-01-01T05:00:00", "1", "2", "99"),
    ]
    station_files, file_lines = station_tables(spark, {1: (f"{BASE}/2002/A.csv", 200, first), 2: (f"{BASE}/2002/B.csv", 200, second)})
    lines = sl.parse_report_lines(file_lines.union(file_lines), ["file_id", "line_no"], keep_raw=True)
    got = [tuple(r)[4:] for r in quality.daily_summary_check(lines).orderBy("line_no").collect()]
    want = [(30.0, 10.0, 30.0, 10.0, False), (9.0, 1.0, 9.5, 9.5, True), (None, 5.0, 4.0, 4.0, True), (9.0, None, 4.0, 4.0, None), (9.0, 1.0, None, None, None)]
    assert got == want
