"""Archive streams over zip files landing in a folder, checked against the batch jobs."""

import os
import threading

import pytest
from builders import obs, station_file_text, zip_bytes

from stratus.plans import archives
from stratus.session import run_together
from stratus.streaming import archives as archive_stream
from stratus.streaming import listings as listing_stream
from stratus.testing import spark_rows, unmatched


def _land(folder, name, members, mtime):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(zip_bytes(members))
    os.utime(path, (mtime, mtime))


def _files(site_dry):
    return {f"{s}.csv": station_file_text([obs(s, "2002-01-05T00:00:00", "1", "2", str(d), "1", "2")])
            for s, d in site_dry.items()}


def test_zip_folder_stream_equals_batch_and_survives_restart(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    _land(landing, "lcd/2002/2002-v1-b0000.zip", _files({"A": 10, "B": 20}), 1_000_000_000)
    _land(landing, "lcd/2003/2003-v1-b0000.zip", _files({"C": 30}), 1_000_000_001)
    archive_stream.run_archive_stream(
        archive_stream.zip_folder_stream(spark, landing, files_per_batch=1), out, ckpt
    ).awaitTermination()
    first = {(r.archive_year, r.DryBulbTemperature) for r in archive_stream.current_monthly(spark, out).collect()}
    assert first == {(2002, 15.0), (2003, 30.0)}

    # A republished 2002 without station B, then a late older 2002 version: only the newest counts.
    _land(landing, "lcd/2002/2002-v2-b0000.zip", _files({"A": 10}), 1_000_000_002)
    _land(landing, "lcd/2002/2002-v0-b0000.zip", _files({"Z": 99}), 1_000_000_003)
    archive_stream.run_archive_stream(
        archive_stream.zip_folder_stream(spark, landing, files_per_batch=1), out, ckpt
    ).awaitTermination()
    streamed = archive_stream.current_monthly(spark, out).select(
        "archive_year", "lat", "lon", "month", "DryBulbTemperature", "WetBulbTemperature", "WindSpeed"
    )
    batch = archives.archive_monthly_averages(archives.read_archive_folder(spark, landing))
    only_stream, only_batch = unmatched(spark_rows(streamed), spark_rows(batch))
    assert not only_stream and not only_batch
    assert {(r.archive_year, r.DryBulbTemperature) for r in streamed.collect()} == {(2002, 10.0), (2003, 30.0)}
    effects = {r.version: r.effect for r in archive_stream.read_table(spark, out, "arrivals").where("year = 2002").collect()}
    assert effects == {1: "new_year", 2: "republish", 0: "stale"}

    # A newer 2003 version whose only archive is unreadable leaves 2003 without rows.
    path = os.path.join(landing, "lcd/2003/2003-v2-b0000.zip")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(zip_bytes(_files({"C": 30}))[:40])  # made-up truncated archive
    os.utime(path, (1_000_000_004, 1_000_000_004))
    archive_stream.run_archive_stream(
        archive_stream.zip_folder_stream(spark, landing, files_per_batch=1), out, ckpt
    ).awaitTermination()
    years = {r.archive_year for r in archive_stream.current_monthly(spark, out).collect()}
    assert years == {2002}
    assert {r.archive_year for r in archive_stream.current_location_observations(spark, out).collect()} == {2002}
    batch = archives.archive_monthly_averages(archives.read_archive_folder(spark, landing))
    assert {r.archive_year for r in batch.collect()} == {2002}


def test_new_listing_links_stream(spark, tmp_path):
    import datetime as dt

    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    schema = listing_stream.PAGE_SCHEMA
    t = dt.datetime(2024, 1, 1)
    batches = [
        [(1, 2002, "u", t, '<a href="a.csv">x</a><a href="b.csv">x</a>')],
        [(2, 2002, "u", t + dt.timedelta(days=1), '<a href="a.csv">x</a><a href="c.csv">x</a>')],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        for name in os.listdir(landing):
            p = os.path.join(landing, name)
            if name.startswith("part-") and os.stat(p).st_mtime > 1_000_000_000 + 10:
                os.utime(p, (1_000_000_000 + i, 1_000_000_000 + i))
        listing_stream.run_new_link_stream(
            listing_stream.listing_page_stream(spark, landing, files_per_batch=1), out, ckpt
        ).awaitTermination()
    got = {r.url.rsplit("/", 1)[1]: r.first_page_id for r in listing_stream.new_links(spark, out).collect()}
    assert got == {"a.csv": 1, "b.csv": 1, "c.csv": 2}


def test_jobs_run_together_and_errors_are_raised(spark):
    met, counts = threading.Barrier(2, timeout=30), []

    def count():
        met.wait()
        counts.append(spark.range(5).count())

    run_together(spark, count, count)
    assert counts == [5, 5]
    with pytest.raises(ZeroDivisionError):
        run_together(spark, lambda: spark.range(5).count(), lambda: 1 / 0)
