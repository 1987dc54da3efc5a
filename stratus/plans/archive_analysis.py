"""Jobs over the archive drop table, as ``(session, data folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stratus.plans import archives, catalogue, versions
from stratus.session import work_dir
from stratus.sources import archives as zips
from stratus.sources.tables import Tables


MONTHLY_COLUMNS = ["archive_year", "lat", "lon", "month", "DryBulbTemperature", "WetBulbTemperature", "WindSpeed"]


def _drops(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).archive_drops


def unpack_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines of the top-level CSV members of every readable archive."""
    return zips.unpack_archives(_drops(spark, data_dir))


def corrupt_archives(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archives that cannot be read as zip files, written as a quarantine list."""
    out = out_dir or work_dir(spark, "corrupt-archives")
    archives.corrupt_archives(_drops(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory of every member of every readable archive."""
    return zips.archive_members(_drops(spark, data_dir))


def latest_archive_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version's archives per year and bucket."""
    return archives.latest_archive_versions(_drops(spark, data_dir))


def archived_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All dropped archives as one table of typed reports, to be filtered by year, version, bucket or member."""
    return archives.archived_observations(_drops(spark, data_dir))


def archive_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each republished version changed against the one before."""
    return versions.version_changes(_drops(spark, data_dir))


def publish_archive_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each year's newest archives as objects under a catalogue in a fresh folder."""
    return catalogue.publish_catalogue(_drops(spark, data_dir), work_dir(spark, "catalogue"))


def archive_monthly_averages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly averages per archive year from the newest versions, written partitioned by archive year.

    Corrupt archives and members without the standard header are written to
    quarantine tables beside the results.
    """
    out = out_dir or work_dir(spark, "archive-monthly")
    drops = _drops(spark, data_dir)
    archives.write_archive_monthly_averages(drops, out)
    return spark.read.parquet(os.path.join(out, "monthly")).select(*MONTHLY_COLUMNS)


def archive_year_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each archived year's newest version holds."""
    return archives.archive_year_inventory(_drops(spark, data_dir))


def analyse_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole analysis job over the archive drops, writing its outputs below a fresh folder."""
    return archives.analyse_archives(_drops(spark, data_dir), out_dir=work_dir(spark, "analysis"))
