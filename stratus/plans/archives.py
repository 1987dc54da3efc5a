"""Analysis of dropped zip archives of station files.

Archives arrive as rows ``(archive_id, path, year, version, bucket,
published_at, length, content)`` — from the archive drop table, or from a
folder read with ``binaryFile``.  A year's newest version replaces all older
ones whatever their arrival order, and a version is split into buckets.
Only metadata columns take part in the version choice; the ``content`` bytes
are joined back for the chosen archives only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.csv import is_malformed
from stratus.functions.values import is_blank, is_header_line, local_time
from stratus.operators import climate, layers
from stratus.schema import DEFAULT_REQUIRED_FIELDS, HOURLY_COLUMNS, resolve_measures
from stratus.sources import archives as zips
from stratus.sources.station_lines import observation_columns, parse_report_lines

ARCHIVE_META = ["archive_id", "path", "year", "version", "bucket", "published_at"]
LINE_KEYS = ["archive_id", "member", "line_no"]

# Archive names as published: lcd/<year>/<year>-v<version>-b<bucket>.zip
ARCHIVE_NAME = r"(\d{4})-v(\d+)-b(\d+)\.zip$"
LEGACY_NAME = r"(?:^|/)(\d{4})\.zip$"


def read_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Zip archives under ``folder`` as archive rows; year, version and bucket come from the file name."""
    raw = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return with_archive_fields(raw)


def with_archive_fields(raw: DataFrame) -> DataFrame:
    """Archive rows from ``binaryFile`` rows (``path, modificationTime, length, content``)."""
    name = F.regexp_extract("path", ARCHIVE_NAME, 0)
    year = F.coalesce(
        F.regexp_extract("path", ARCHIVE_NAME, 1).try_cast("int"),
        F.regexp_extract("path", LEGACY_NAME, 1).try_cast("int"),
    )
    return raw.select(
        F.xxhash64("path").alias("archive_id"),
        "path",
        year.alias("year"),
        F.when(name != "", F.regexp_extract("path", ARCHIVE_NAME, 2).try_cast("int")).alias("version"),
        F.when(name != "", F.regexp_extract("path", ARCHIVE_NAME, 3).try_cast("int")).alias("bucket"),
        F.col("modificationTime").cast("timestamp_ntz").alias("published_at"),
        "length",
        "content",
    )


def latest_archive_versions(archive_drops: DataFrame) -> DataFrame:
    """Per year, the archives of its newest version, one per bucket.

    A NULL version counts as 0.  Several deliveries of the same year, version
    and bucket resolve to the latest ``published_at`` (ties to the larger id).
    """
    meta = archive_drops.select(*ARCHIVE_META).where(F.col("year").isNotNull()).withColumn(
        "v", F.coalesce(F.col("version"), F.lit(0))
    )
    newest = meta.groupBy("year").agg(F.max("v").alias("v"))
    return (
        meta.join(newest, ["year", "v"])
        .groupBy("year", "bucket")
        .agg(
            F.first("v").alias("version"),
            F.max_by("archive_id", F.struct("published_at", "archive_id")).alias("archive_id"),
            F.max_by("path", F.struct("published_at", "archive_id")).alias("path"),
            F.count(F.lit(1)).cast("int").alias("n_copies"),
        )
        .select("year", "bucket", F.col("version").cast("int").alias("version"), "archive_id", "path", "n_copies")
    )


def corrupt_archives(archive_drops: DataFrame) -> DataFrame:
    """Archives whose bytes are not a complete, readable zip, named by path and arrival time."""
    status = zips.archive_status(archive_drops)
    return (
        archive_drops.select("archive_id", "path", "published_at", "year")
        .join(status.where(~F.col("readable")), "archive_id")
        .select("archive_id", "path", F.col("published_at").cast("timestamp_ntz").alias("published_at"), "year")
    )


def chosen_archives(archive_drops: DataFrame) -> DataFrame:
    """Full rows (content included) of the newest version's archives, with ``archive_year``."""
    latest = latest_archive_versions(archive_drops).select("archive_id", F.col("year").alias("archive_year"))
    return archive_drops.join(latest, "archive_id")


def data_member_lines(archives: DataFrame) -> DataFrame:
    """Lines of the data members with the standard header, in every readable archive given."""
    return zips.member_lines(archives).where("header_ok").drop("header_ok")


def archive_observations(
    archives: DataFrame,
    measures=(),
    raw_measures=(),
    extra: tuple[str, ...] = ("archive_year",),
) -> DataFrame:
    """Typed report rows of the data members of the given archives, with archive columns in ``extra``."""
    lines = data_member_lines(archives)
    parsed = parse_report_lines(lines, LINE_KEYS)
    if extra:
        parsed = parsed.join(archives.select("archive_id", *extra), "archive_id")
    keys = LINE_KEYS + list(extra)
    return parsed.select(*observation_columns(parsed, keys, measures, raw_measures))


def archived_observations(archive_drops: DataFrame, measures=HOURLY_COLUMNS) -> DataFrame:
    """All readable archives, of every version, as one table of typed reports to be filtered at will.

    A filter on ``archive_id``, ``year``, ``version`` or ``bucket`` leaves other archives
    unread, one on ``member`` leaves other members unparsed.  Unreadable archives give no
    rows; :func:`corrupt_archives` names them.
    """
    keys = ["archive_id", "year", "version", "bucket", "member", "line_no"]
    lines = zips.filterable_lines(archive_drops.select("archive_id", "year", "version", "bucket", "content"))
    parsed = parse_report_lines(lines, keys, filter_first=True)
    return parsed.select(*observation_columns(parsed, keys, measures, ()))


def archive_monthly_averages(archive_drops: DataFrame, required_fields: str = DEFAULT_REQUIRED_FIELDS) -> DataFrame:
    """Monthly averages per archive year and location from each year's newest version.

    The archive's year, not a report's own date, decides its partition, so a
    report of the following year stays with its archive.
    """
    measures = resolve_measures(required_fields)
    fields = climate.measure_fields(required_fields)
    obs = archive_observations(chosen_archives(archive_drops), measures)
    return (
        obs.where(F.col("month").isNotNull())
        .groupBy("archive_year", "lat", "lon", "month")
        .agg(*[F.avg(f).alias(f) for f in fields])
    )


def write_archive_monthly_averages(archive_drops: DataFrame, out_dir: str,
                                   required_fields: str = DEFAULT_REQUIRED_FIELDS) -> None:
    """Write archive monthly averages partitioned by ``archive_year`` plus the quarantine tables.

    ``monthly`` holds the averages (one folder per archive year, replaced by
    dynamic partition overwrite so rewriting a year leaves the others),
    ``corrupt_archives`` the unreadable chosen archives and ``bad_members``
    the data members of readable ones whose first line is not the standard
    header.
    """
    chosen = chosen_archives(archive_drops)
    (
        archive_monthly_averages(archive_drops, required_fields)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("archive_year")
        .parquet(os.path.join(out_dir, "monthly"))
    )
    corrupt_archives(chosen).write.mode("overwrite").parquet(os.path.join(out_dir, "corrupt_archives"))
    bad = zips.archive_members(chosen).where((F.col("kind") == "data") & ~F.col("header_ok"))
    bad.write.mode("overwrite").parquet(os.path.join(out_dir, "bad_members"))


def bad_archive_lines(archives: DataFrame) -> DataFrame:
    """Lines of good data members that cannot enter the analysis: malformed, or with an unreadable date."""
    return bad_report_lines(data_member_lines(archives), LINE_KEYS)


def bad_report_lines(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Report lines that cannot enter the analysis, with their ``keys`` and the reason."""
    lines = lines.where(~is_blank("line") & ~is_header_line("line"))
    date = F.from_csv(F.col("line"), "`STATION` STRING, `DATE` STRING", {"escape": '"'})["DATE"]
    reason = F.when(is_malformed(F.col("line")), F.lit("malformed")).when(local_time(date).isNull(), F.lit("bad_date"))
    return lines.select(*keys, reason.alias("reason"), "line").where(F.col("reason").isNotNull())


def archive_year_inventory(archive_drops: DataFrame) -> DataFrame:
    """Per archived year: newest version, buckets, corrupt archives, good data members and their data lines."""
    latest = latest_archive_versions(archive_drops)
    chosen = archive_drops.join(latest.select("archive_id"), "archive_id", "left_semi")
    status = zips.archive_status(chosen)
    members = zips.archive_members(chosen).where((F.col("kind") == "data") & F.col("header_ok"))
    per_archive = members.groupBy("archive_id").agg(
        F.count(F.lit(1)).alias("m"), F.sum("n_data").alias("d")
    )
    rows = latest.join(status, "archive_id", "left").join(per_archive, "archive_id", "left")
    return rows.groupBy("year").agg(
        F.max("version").alias("version"),
        F.count(F.lit(1)).cast("int").alias("n_buckets"),
        F.sum((~F.col("readable")).cast("int")).cast("int").alias("n_corrupt"),
        F.coalesce(F.sum("m"), F.lit(0)).cast("long").alias("n_members"),
        F.coalesce(F.sum("d"), F.lit(0)).cast("long").alias("n_lines"),
    )


def analyse_archives(
    archive_drops: DataFrame,
    required_fields: str = DEFAULT_REQUIRED_FIELDS,
    out_dir: str | None = None,
) -> DataFrame:
    """The analysis job over dropped archives; returns heatmap rows pooled over all archive years.

    Raises ``ValueError`` when ``required_fields`` selects no hourly column.
    With ``out_dir`` it also writes, replacing earlier output whole:
    ``location_observations`` and ``monthly_series`` (Parquet), one heatmap
    folder per field under ``layers``, and the quarantine tables
    ``corrupt_archives``, ``bad_members`` and ``bad_lines``.
    """
    measures = resolve_measures(required_fields)
    fields = climate.measure_fields(required_fields)
    chosen = chosen_archives(archive_drops)
    obs = archive_observations(chosen, measures, raw_measures=measures)
    if out_dir is not None:
        # Every output reads the parsed reports; writing them once cuts the
        # lineage so the archives are unpacked a single time.
        obs_path = os.path.join(out_dir, "observations")
        obs.write.mode("overwrite").parquet(obs_path)
        obs = archive_drops.sparkSession.read.parquet(obs_path)
    monthly = climate.monthly_averages(obs, fields)
    means = climate.location_means(monthly, fields)
    heat = layers.heatmap_layer(layers.point_layer(climate.unpivot_measures(means, fields)))
    if out_dir is not None:
        climate.location_observations(obs, measures).write.mode("overwrite").parquet(
            os.path.join(out_dir, "location_observations")
        )
        climate.monthly_series(monthly, fields).write.mode("overwrite").parquet(os.path.join(out_dir, "monthly_series"))
        layers.write_layers(heat, os.path.join(out_dir, "layers"))
        corrupt_archives(chosen).write.mode("overwrite").parquet(os.path.join(out_dir, "corrupt_archives"))
        bad = zips.archive_members(chosen).where((F.col("kind") == "data") & ~F.col("header_ok"))
        bad.write.mode("overwrite").parquet(os.path.join(out_dir, "bad_members"))
        bad_archive_lines(chosen).write.mode("overwrite").parquet(os.path.join(out_dir, "bad_lines"))
    return heat


def analyse_archive_folder(
    spark: SparkSession, folder: str, required_fields: str = DEFAULT_REQUIRED_FIELDS, out_dir: str | None = None
) -> DataFrame:
    """The analysis job over the zip archives published under ``folder``."""
    return analyse_archives(read_archive_folder(spark, folder), required_fields, out_dir)
