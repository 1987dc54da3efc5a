"""Reading dropped zip archives: members, corrupt bytes, newest versions and the analysis job."""

import datetime as dt

import pytest
from builders import archive_rows, golden_tables, obs, station_file_text, zip_bytes

from stratus.plans import archives
from stratus.sources import archives as zips

T0 = dt.datetime(2024, 6, 1)

A = [
    obs("A", "2002-01-01T00:53:00", "40.5", "-73.9", "10", "8", "5"),
    obs("A", "2002-01-15T12:53:00", "40.5", "-73.9", "20", "", "M"),
    obs("A", "2002-01-31T23:59:00", "40.5", "-73.9", "30", "12s", "7"),
    obs("A", "2002-02-01T00:00:00", "40.5", "-73.9", "60", "", "10"),
]
B = [obs("B", "2002-01-10T06:00:00", "51.48", "-0.45", "40", "", "0")]
C = [obs("C", "2002-01-10T06:00:00", "51.48", "-0.45", "50", "*", "4")]
D = [
    obs("D", "2002-01-20T09:00:00", "40.50", "-73.9", "-4", "-5", "3"),
    obs("D", "2003-01-20T09:00:00", "40.50", "-73.9", "-6", "-7", "3"),
]


def _members(with_c=True):
    m = {"A.csv": station_file_text(A), "B.csv": station_file_text(B), "D.csv": station_file_text(D)}
    if with_c:
        m["C.csv"] = station_file_text(C)
    m["notes.txt"] = "made-up notes\n"
    m["sub/E.csv"] = station_file_text(A)
    m["H.csv"] = station_file_text([])
    return m


@pytest.fixture(scope="module")
def drops(spark):
    v1 = zip_bytes(_members())
    v2 = zip_bytes(_members(with_c=False))
    other = zip_bytes({"F.csv": station_file_text([obs("F", "1999-05-01T00:00:00", "1", "2", "7", "6", "5")])})
    return archive_rows(
        spark,
        [
            (1, "lcd/2002/2002-v1-b0000.zip", 2002, 1, 0, T0, v1),
            (2, "lcd/1999/1999-v1-b0000.zip", 1999, 1, 0, T0, other),
            (3, "lcd/2002/2002-v2-b0000.zip", 2002, 2, 0, T0 + dt.timedelta(days=2), v2),
            (4, "lcd/2002/2002-v1-b0000.zip", 2002, 1, 0, T0 + dt.timedelta(days=3), v1),  # late older version
            (5, "lcd/2004/2004-v1-b0000.zip", 2004, 1, 0, T0, v1[: len(v1) // 2]),  # truncated
            (6, "lcd/2002/2002-v2-b0000.zip", 2002, 2, 0, T0 + dt.timedelta(days=4), v2),  # same bytes again
            (7, "lcd/None.zip", None, None, None, T0, v1),
        ],
    )


def test_unpack_reads_top_level_csv_only(drops):
    lines = zips.unpack_archives(drops.where("archive_id = 1")).collect()
    assert {r.member for r in lines} == {"A.csv", "B.csv", "C.csv", "D.csv", "H.csv"}
    assert sum(1 for r in lines if r.member == "A.csv") == 5
    assert zips.unpack_archives(drops.where("archive_id = 5")).count() == 0


def test_corrupt_archives_are_named(drops):
    bad = archives.corrupt_archives(drops).collect()
    assert [(r.archive_id, r.path) for r in bad] == [(5, "lcd/2004/2004-v1-b0000.zip")]


def test_members_inventory(drops):
    members = {r.member: r for r in zips.archive_members(drops.where("archive_id = 1")).collect()}
    assert members["notes.txt"].kind == "other" and members["notes.txt"].header_ok is None
    assert members["sub/E.csv"].kind == "nested"
    assert (members["A.csv"].kind, members["A.csv"].header_ok, members["A.csv"].n_lines, members["A.csv"].n_data) == (
        "data", True, 5, 4,
    )
    assert (members["H.csv"].n_lines, members["H.csv"].n_data) == (1, 0)


def test_blank_lines_hold_plain_white_space_only(spark):
    content = zip_bytes({"A.csv": station_file_text([" \t", "", "\u00a0"])})  # a no-break space is text
    (member,) = zips.archive_members(archive_rows(spark, [(1, "a.zip", 2002, 1, 0, T0, content)])).collect()
    assert (member.n_lines, member.n_data) == (4, 1)


def test_newest_version_wins_whatever_the_arrival_order(drops):
    latest = {r.year: r for r in archives.latest_archive_versions(drops).collect()}
    assert latest[2002].version == 2 and latest[2002].archive_id == 6 and latest[2002].n_copies == 2
    assert latest[1999].archive_id == 2
    assert set(latest) == {1999, 2002, 2004}


def test_archive_monthly_averages_follow_newest_version(drops):
    rows = {(r.archive_year, r.lat, r.month): r for r in archives.archive_monthly_averages(drops).collect()}
    # Version 2 of 2002 drops station C, so the co-located site keeps only B.
    site = rows[(2002, "51.48", "2002-01")]
    assert (site.DryBulbTemperature, site.WindSpeed) == (40.0, 0.0)
    # A report of the following year stays in its archive's year.
    assert rows[(2002, "40.50", "2003-01")].DryBulbTemperature == -6.0
    assert rows[(1999, "1", "1999-05")].WetBulbTemperature == 6.0
    assert not any(k[0] == 2004 for k in rows)


def test_analyse_archives_matches_direct_analysis(spark, tmp_path):
    members = {"A.csv": station_file_text(A), "B.csv": station_file_text(B),
               "C.csv": station_file_text(C), "D.csv": station_file_text(D)}
    drop = archive_rows(spark, [(1, "lcd/2002/2002-v1-b0000.zip", 2002, 1, 0, T0, zip_bytes(members))])
    heat = {(r.field, r.lat): r.norm for r in archives.analyse_archives(drop, out_dir=str(tmp_path)).collect()}
    from stratus.operators import climate, layers
    from stratus.schema import resolve_measures
    from stratus.sources import station_lines as sl

    station_files, file_lines = golden_tables(spark)
    measures = resolve_measures("WindSpeed, BulbTemperature")
    fields = ["DryBulbTemperature", "WetBulbTemperature", "WindSpeed"]
    o = sl.clean_observations(station_files, file_lines, measures)
    direct = layers.heatmap_layer(layers.point_layer(climate.unpivot_measures(
        climate.location_means(climate.monthly_averages(o, fields), fields), fields)))
    assert heat == {(r.field, r.lat): r.norm for r in direct.collect()}
    written = spark.read.parquet(str(tmp_path / "layers"))
    assert written.count() == len(heat)
    assert {r.n_obs for r in spark.read.parquet(str(tmp_path / "location_observations")).collect()} == {4, 2}


def test_analyse_archives_rejects_fields_without_match(spark, drops):
    with pytest.raises(ValueError):
        archives.analyse_archives(drops, required_fields="Snow")


def test_bad_archive_lines_are_quarantined(spark):
    lines = [obs("A", "2002-02-30T00:00:00", "1", "2", "5"), obs("A", "2002-01-01T00:00:00", "1", "2", "5")[:22]]  # cut inside a quoted field
    drop = archive_rows(spark, [(1, "lcd/2002/2002-v1-b0000.zip", 2002, 1, 0, T0, zip_bytes({"A.csv": station_file_text(lines)}))])
    bad = {r.line_no: r.reason for r in archives.bad_archive_lines(drop).collect()}
    assert bad == {2: "bad_date", 3: "malformed"}


def test_analyse_archive_folder(spark, tmp_path):
    folder = tmp_path / "lcd" / "2002"
    folder.mkdir(parents=True)
    members = {"A.csv": station_file_text(A), "B.csv": station_file_text(B), "D.csv": station_file_text(D)}
    (folder / "2002-v1-b0000.zip").write_bytes(zip_bytes(members))
    (folder / "2002-v0-b0000.zip").write_bytes(zip_bytes({"C.csv": station_file_text(C)}))
    heat = archives.analyse_archive_folder(spark, str(tmp_path)).collect()
    assert {r.lat for r in heat} == {"40.5", "51.48", "40.50"}
    site = [r for r in heat if r.lat == "51.48" and r.field == "DryBulbTemperature"][0]
    assert site.value == 40.0  # the older version holding station C is ignored
