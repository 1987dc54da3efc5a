"""Archives as one filterable table, and the log of revised averages; all reports are made up."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from builders import archive_rows, obs, station_file_text, zip_bytes

from stratus.plans import archives
from stratus.streaming.archives import drop_table_stream
from stratus.streaming.revisions import RevisionLog, run_revision_stream

T0 = dt.datetime(2024, 6, 1)


def _damaged(content):
    """A zip file whose first member no longer matches its checksum."""
    at = content.index(b".csv") + 60
    return content[:at] + bytes([content[at] ^ 255]) + content[at + 1 :]


@pytest.fixture(scope="module")
def drops(spark):
    report = obs("A", "2002-01-05T00:00:00", "1", "2", "5", "4", "3s")
    members = {
        "A.csv": station_file_text([report, "", "cut \"off", obs("A", "2002-02-30T00:00:00", "1", "2", "6")]),
        "B.csv": station_file_text([report] * 3), "empty.csv": "", "other.csv": "a,b\n1,2\n", "notes.txt": "x", "sub/A.csv": station_file_text([report]),
    }
    good = zip_bytes(members)
    rows = [(1, 2002, 1, 0, good), (2, 2002, 2, 0, good), (3, 2003, 1, 1, good), (4, None, None, None, good), (5, 2003, 2, 0, _damaged(good)), (6, 2003, 3, 0, good[:99]), (7, 2003, 4, 0, zip_bytes({}))]
    return archive_rows(spark, [(i, f"{i}.zip", y, v, b, T0, c) for i, y, v, b, c in rows])


def test_table_of_archives_holds_every_readable_report(drops):
    table = archives.archived_observations(drops)
    expected = archives.archive_observations(drops, archives.HOURLY_COLUMNS, extra=("year", "version", "bucket")).select(*table.columns)
    rows = sorted(map(str, table.collect()))
    assert rows == sorted(map(str, expected.collect())) and len(rows) == 4 * 5
    assert {r.archive_id for r in table.select("archive_id").distinct().collect()} == {1, 2, 3, 4}


@pytest.mark.parametrize("condition", ["year = 2002", "year is null", "version = 2 and member = 'A.csv'", "bucket = 1 and month = '2002-01' and WindSpeed is null", "member = 'none.csv'"])
def test_filters_give_the_rows_of_the_whole_table(spark, drops, condition):
    whole = spark.createDataFrame(archives.archived_observations(drops).collect(), archives.archived_observations(drops).schema)
    found = archives.archived_observations(drops).where(condition).collect()
    assert sorted(map(str, found)) == sorted(map(str, whole.where(condition).collect()))


def test_filters_apply_before_archives_are_unpacked(spark, drops, tmp_path):
    drops.write.parquet(str(tmp_path / "drops"))
    table = archives.archived_observations(spark.read.parquet(str(tmp_path / "drops")))
    plan = table.where("year = 2002 and member = 'A.csv'")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(year,2002)" in plan
    above, below = plan.split("_station_lines", 1)
    assert "= A.csv" in below and "= A.csv" not in above


def test_revisions_equal_recomputed_averages_across_stops(spark, tmp_path):
    r = random.Random(5)
    arrivals = []
    for i in range(16):
        year, version, bucket = r.choice([(2002, 1), (2002, 2), (2002, None), (2003, 1), (2003, 3), (None, None)]) + (r.choice([0, 1, None]),)
        reports = [(r.choice(["A", "B", ""]), r.choice([1, 2]), r.choice([None, r.randrange(50)])) for _ in range(5)]
        arrivals.append((i, year, version, bucket, None if i % 6 == 5 else reports))
    arrivals.append((16, *arrivals[-2][1:]))  # delivered again

    def content(reports):
        if reports is None:
            return b"not a zip file"
        return zip_bytes({"S.csv": station_file_text([obs("S", f"2002-0{m}-01T00:00:00", lat, "1", "" if v is None else str(v)) for lat, m, v in reports])})

    def averages(seen):
        newest, chosen, found = {}, {}, defaultdict(list)
        for i, year, version, bucket, reports in seen:
            if year and (version or 0) >= newest.get(year, 0):
                if (version or 0) > newest.get(year, 0):
                    chosen = {k: x for k, x in chosen.items() if k[0] != year}
                newest[year] = version or 0
                chosen[year, bucket] = (i, reports or [])
        for (year, _), (_, reports) in chosen.items():
            for lat, m, v in reports:
                found[year, lat or None, "1", f"2002-0{m}"].append(v)
        return found, {i: {(k[0], lat or None, "1", f"2002-0{m}") for lat, m, _ in x} for k, (i, x) in chosen.items()}

    def mean(values):
        known = [v for v in values if v is not None]
        return pytest.approx(sum(known) / len(known)) if known else None

    want = {}
    for n, (i, *_) in enumerate(arrivals):
        (before, old), (after, new) = averages(arrivals[:n]), averages(arrivals[: n + 1])
        for key in set().union(*(keys for a, keys in (old | new).items() if (a in old) != (a in new))):
            want[i, *key] = (len(before[key]), len(after[key]), mean(before[key]), mean(after[key]))

    folder, log = str(tmp_path / "drops"), RevisionLog(str(tmp_path / "log"), "DryBulb")
    rows = [(i, f"{i}.zip", y, v, b, T0 + dt.timedelta(hours=i), content(x)) for i, y, v, b, x in arrivals]
    for part in (rows[:1], rows[1:7], rows[7:9], rows[9:]):
        archive_rows(spark, part[::-1]).coalesce(1).write.mode("append").parquet(folder)
        run_revision_stream(drop_table_stream(spark, folder), log).awaitTermination()
    read = lambda: {tuple(x[:5]): tuple(x[5:]) for x in log.revisions(spark).collect()}
    assert read() == want and log.revisions(spark).count() == len(want)

    # A batch that a stop made Spark repeat replaces its own rows.
    log(archive_rows(spark, rows[1:7]), 1)
    assert read() == want and log.revisions(spark).count() == len(want)
