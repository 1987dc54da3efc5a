"""Data-quality jobs over served station files, as ``(session, data folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import quality
from stratus.plans.station_analysis import SITE_MONTH, observations
from stratus.schema import DEFAULT_REQUIRED_FIELDS, resolve_measures
from stratus.sources import station_lines as sl
from stratus.session import work_dir
from stratus.sources.tables import Tables


def quarantine_bad_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Served lines that cannot enter the analysis, with the reason, written as a quarantine table."""
    t = Tables(spark, data_dir)
    out = out_dir or work_dir(spark, "quarantine")
    quality.quarantine_bad_lines(t.station_files, t.file_lines).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def redelivered_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line positions stored more than once."""
    return quality.redelivered_line_chunks(Tables(spark, data_dir).file_lines)


def duplicate_observation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report texts repeated at several positions of one file."""
    t = Tables(spark, data_dir)
    served = sl.served_lines(t.station_files, t.file_lines)
    lines = sl.parse_report_lines(served, ["file_id", "line_no"], keep_raw=True)
    return quality.duplicate_observation_lines(lines)


def flagged_value_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure texts that read as missing, per measure and kind of flag."""
    t = Tables(spark, data_dir)
    lines = sl.station_lines(t.station_files, t.file_lines, identity=()).join(
        sl.header_ok_files(t.file_lines), "file_id", "left_semi"
    )
    return quality.flagged_value_census(lines)


def station_file_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: station, year folder, report span and measure shares."""
    obs = observations(spark, data_dir, resolve_measures(DEFAULT_REQUIRED_FIELDS), identity=("date", "station"))
    return quality.station_file_coverage(obs, Tables(spark, data_dir).station_files)


def late_observation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports out of time order in their file or dated outside its year folder."""
    obs = observations(spark, data_dir, (), identity=("date",))
    return quality.late_observation_lines(obs, Tables(spark, data_dir).station_files)


def mirror_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served files with the same content as another served file."""
    t = Tables(spark, data_dir)
    return quality.mirror_files(t.station_files, t.file_lines)


def colocated_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location texts shared by several stations."""
    return quality.colocated_stations(observations(spark, data_dir, (), identity=(*SITE_MONTH, "station")))


def coordinate_text_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric sites written in several coordinate text forms."""
    return quality.coordinate_text_variants(observations(spark, data_dir, (), identity=SITE_MONTH))


def daily_summary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published summaries of day that the station's own hourly temperatures contradict or bear out."""
    t = Tables(spark, data_dir)
    served = sl.served_lines(t.station_files, t.file_lines).join(sl.header_ok_files(t.file_lines), "file_id", "left_semi")
    return quality.daily_summary_check(sl.parse_report_lines(served, ["file_id", "line_no"], keep_raw=True))
