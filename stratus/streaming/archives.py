"""Continuous ingestion of archive drops with Structured Streaming.

A stream of archive rows (``archive_id, path, year, version, bucket,
published_at, content``) — from a Parquet drop table that is appended to, or
from zip files landing in a folder — is processed one micro-batch at a time
by :class:`ArchiveStreamProcessor` through ``foreachBatch``.  The file
source's checkpoint makes every landed file part of exactly one batch; every
write of the processor is keyed by the batch id or recomputes whole archive
years, so a batch replayed after a restart rewrites identical output and
nothing is lost or doubled.

Tables kept under the output folder:

``received``           every arrived archive (metadata, content hash, bytes), by batch
``arrivals``           per arrival: the year's newest version before it and the effect
``redeliveries``       arrivals whose bytes equal an earlier arrival's
``corrupt``            unreadable arrivals, named by path (quarantine)
``lines``              parsed report lines of readable arrivals' good data members, by batch
``monthly``            monthly averages per archive year, newest version only (read with
                       :func:`current_monthly`; a year left empty keeps one dead row)
``location_means``     mean of monthly means per location over all archive years
``layers``             heatmap rows, one folder per field
``location_observations``  report lists per archive year and location, newest version only
                       (read with :func:`current_location_observations`)
``years``              per archive year: arrivals, versions, stale arrivals, last arrival
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.operators import climate, layers
from stratus.plans.archives import ARCHIVE_META, LINE_KEYS, with_archive_fields
from stratus.schema import DEFAULT_REQUIRED_FIELDS, field_name, resolve_measures
from stratus.session import run_together
from stratus.sources import archives as zips
from stratus.sources.station_lines import observation_columns, parse_report_lines

ARCHIVE_ROW_SCHEMA = (
    "archive_id bigint, path string, year int, version int, bucket int, "
    "published_at timestamp_ntz, length bigint, content binary"
)

# Arrival order: publication time, ties by archive id.
ARRIVAL_ORDER = ["published_at", "archive_id"]


def drop_table_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of archive rows appended to a Parquet drop table, oldest files first."""
    reader = spark.readStream.schema(ARCHIVE_ROW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def zip_folder_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of zip archives landing under ``folder``; year, version and bucket come from the file name.

    Only new files are read (a rewritten file is not seen again), so archives
    must be published under immutable names.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("pathGlobFilter", "*.zip")
        .option("recursiveFileLookup", "true")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return with_archive_fields(reader.load(folder))


class ArchiveStreamProcessor:
    """``foreachBatch`` handler maintaining the archive-derived tables under ``out_dir``."""

    def __init__(self, out_dir: str, required_fields: str = DEFAULT_REQUIRED_FIELDS):
        self.out = out_dir
        self.measures = resolve_measures(required_fields)
        self.fields = [field_name(c) for c in self.measures]
        self._schemas: dict[str, object] = {}

    def path(self, name: str) -> str:
        return os.path.join(self.out, name)

    def _write_partitions(self, df: DataFrame, path: str, *partition_cols: str) -> None:
        """Replace exactly the partitions present in ``df``; other partitions stay."""
        self._schemas[path] = df.schema
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_cols)
            .parquet(path)
        )

    def _load(self, spark: SparkSession, name: str) -> DataFrame:
        """A table written before in this batch, as it now stands; it may have no rows yet."""
        return spark.read.schema(self._schemas[self.path(name)]).parquet(self.path(name))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = batch.select(
            "archive_id", "path", "year", "version", "bucket",
            F.col("published_at").cast("timestamp_ntz").alias("published_at"), "content",
        ).withColumn("digest", F.sha2("content", 256)).withColumn("batch_id", F.lit(batch_id))
        self._write_partitions(arrived, self.path("received"), "batch_id")
        received = spark.read.parquet(self.path("received"))
        meta = received.select(*ARCHIVE_META, "digest", "batch_id")
        current = meta.where(F.col("batch_id") == batch_id)

        arrivals = received.where(F.col("batch_id") == batch_id)
        run_together(
            spark,
            lambda: self._write_lines(arrivals, batch_id),
            lambda: self._log_corrupt(arrivals, batch_id),
            lambda: self._log_arrivals(meta, batch_id),
            lambda: self._log_redeliveries(meta, batch_id),
        )

        # A stale version and bytes delivered again to the same place change no result.
        stale = self._load(spark, "arrivals").where((F.col("batch_id") == batch_id) & (F.col("effect") == "stale"))
        again = self._load(spark, "redeliveries").where((F.col("batch_id") == batch_id) & F.col("same_path"))
        news = current.join(stale.select("archive_id").union(again.select("archive_id")), "archive_id", "left_anti")
        touched = [r.year for r in news.where(F.col("year").isNotNull()).select("year").distinct().collect()]
        refreshes = self._refreshes(spark, meta, touched) if touched else []
        run_together(spark, *refreshes, lambda: self._summarise_years(meta))

    def _write_lines(self, arrivals: DataFrame, batch_id: int) -> None:
        lines = self._parse(arrivals).withColumn("batch_id", F.lit(batch_id))
        self._write_partitions(lines, self.path("lines"), "year", "batch_id")

    def _log_corrupt(self, arrivals: DataFrame, batch_id: int) -> None:
        status = zips.archive_status(arrivals)
        corrupt = arrivals.join(status.where(~F.col("readable")), "archive_id").select(
            "archive_id", "path", "published_at", "year", "error", "batch_id"
        )
        self._write_partitions(corrupt, self.path("corrupt"), "batch_id")

    def _parse(self, archives: DataFrame) -> DataFrame:
        """Typed report lines of the good data members of the given archives, with their archive columns."""
        parsed = parse_report_lines(zips.member_lines(archives).where("header_ok"), LINE_KEYS)
        # A few columns per archive go to every task, so that the lines stay where they were unpacked.
        parsed = parsed.join(F.broadcast(archives.select("archive_id", "year", "version", "bucket")), "archive_id")
        cols = observation_columns(parsed, [*LINE_KEYS, "year", "version", "bucket"], self.measures, self.measures)
        return parsed.select(*cols)

    def _log_arrivals(self, meta: DataFrame, batch_id: int) -> None:
        order = Window.partitionBy("year").orderBy(*ARRIVAL_ORDER).rowsBetween(Window.unboundedPreceding, -1)
        v = F.coalesce(F.col("version"), F.lit(0))
        logged = (
            meta.where(F.col("year").isNotNull())
            .withColumn("newest_before", F.max(v).over(order))
            .where(F.col("batch_id") == batch_id)
            .select(
                "archive_id", "year", "version", F.col("newest_before").cast("int").alias("newest_before"),
                F.when(F.col("newest_before").isNull(), F.lit("new_year"))
                .when(v > F.col("newest_before"), F.lit("republish"))
                .when(v == F.col("newest_before"), F.lit("same_version"))
                .otherwise(F.lit("stale")).alias("effect"),
                "batch_id",
            )
        )
        self._write_partitions(logged, self.path("arrivals"), "batch_id")

    def _log_redeliveries(self, meta: DataFrame, batch_id: int) -> None:
        first = Window.partitionBy("digest").orderBy(*ARRIVAL_ORDER)
        ranked = meta.withColumn("rank", F.row_number().over(first)).withColumn(
            "first_id", F.first("archive_id").over(first)
        ).withColumn("first_path", F.first("path").over(first))
        redelivered = ranked.where((F.col("rank") > 1) & (F.col("batch_id") == batch_id)).select(
            "archive_id", "first_id", "path", (F.col("path") == F.col("first_path")).alias("same_path"), "batch_id"
        )
        self._write_partitions(redelivered, self.path("redeliveries"), "batch_id")

    def _refreshes(self, spark: SparkSession, meta: DataFrame, years: list[int]) -> list[Callable[[], None]]:
        """The jobs that recompute the given archive years from their newest version and replace their partitions."""
        from stratus.plans.archives import latest_archive_versions

        chosen = latest_archive_versions(meta.where(F.col("year").isin(years))).select(
            "archive_id", F.col("year").alias("archive_year")
        )
        lines = self._load(spark, "lines").where(F.col("year").isin(years)).join(F.broadcast(chosen), "archive_id")
        touched = spark.createDataFrame([(y,) for y in years], "archive_year int")

        def refresh_means() -> None:
            dated = lines.where(F.col("month").isNotNull())
            monthly = dated.groupBy("archive_year", "lat", "lon", "month").agg(*[F.avg(f).alias(f) for f in self.fields])
            self._write_partitions(_with_tombstones(monthly, dated, touched), self.path("monthly"), "archive_year")
            all_monthly = self._load(spark, "monthly").where("live").drop("live")
            means = climate.location_means(all_monthly, self.fields)
            means.write.mode("overwrite").parquet(self.path("location_means"))
            saved = spark.read.parquet(self.path("location_means"))
            heat = layers.heatmap_layer(layers.point_layer(climate.unpivot_measures(saved, self.fields)))
            layers.write_layers(heat, self.path("layers"))

        def refresh_observations() -> None:
            report = F.struct("date", *[F.col(c).alias(field_name(c)) for c in self.measures])
            observations = lines.groupBy("archive_year", "lat", "lon").agg(
                F.count(F.lit(1)).alias("n_obs"), F.sort_array(F.collect_list(report)).alias("obs")
            )
            self._write_partitions(
                _with_tombstones(observations, lines, touched), self.path("location_observations"), "archive_year"
            )

        return [refresh_means, refresh_observations]

    def _summarise_years(self, meta: DataFrame) -> None:
        spark = meta.sparkSession
        arrivals = self._load(spark, "arrivals")
        stale = arrivals.where(F.col("effect") == "stale").groupBy("year").agg(F.count(F.lit(1)).alias("n_stale"))
        summary = (
            meta.where(F.col("year").isNotNull())
            .groupBy("year")
            .agg(
                F.count(F.lit(1)).alias("n_archives"),
                F.count_distinct(F.coalesce(F.col("version"), F.lit(0))).alias("n_versions"),
                F.max("published_at").alias("last_arrival"),
            )
            .join(stale, "year", "left")
            .select("year", "n_archives", "n_versions", F.coalesce("n_stale", F.lit(0)).alias("n_stale"), "last_arrival")
        )
        summary.write.mode("overwrite").parquet(self.path("years"))


def _with_tombstones(rows: DataFrame, lines: DataFrame, touched: DataFrame) -> DataFrame:
    """Mark rows live and add one dead row for each touched year that has no rows.

    ``rows`` are grouped from ``lines``, so both have the same years; those of ``lines``
    are found without grouping again.

    A year whose newest version yields nothing must lose its earlier rows.  A
    dynamic partition overwrite replaces only partitions that receive rows, so
    such a year gets a single row with ``live`` false: its partition is
    replaced, and readers keep live rows only.  Nothing is ever deleted.
    """
    empty = touched.join(lines.select("archive_year").distinct(), "archive_year", "left_anti")
    dead = empty.select(
        *[F.col(f.name) if f.name == "archive_year" else F.lit(None).cast(f.dataType).alias(f.name)
          for f in rows.schema.fields],
        F.lit(False).alias("live"),
    )
    return rows.withColumn("live", F.lit(True)).unionByName(dead)


def run_archive_stream(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str | None = None,
    *,
    available_now: bool = True,
    interval: str = "1 minute",
    required_fields: str = DEFAULT_REQUIRED_FIELDS,
):
    """Start the archive stream into ``out_dir``; returns the streaming query.

    With ``available_now`` the query processes everything that has landed and
    stops; otherwise it refreshes every ``interval`` and, like a schedule
    without catch-up, runs one batch for whatever arrived while it was busy.
    The checkpoint defaults to a hidden folder in ``out_dir``, so every output has its own.
    """
    if checkpoint is None:
        checkpoint = os.path.join(out_dir, "_checkpoint")
    writer = stream.writeStream.foreachBatch(ArchiveStreamProcessor(out_dir, required_fields)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def current_monthly(spark: SparkSession, out_dir: str) -> DataFrame:
    """Monthly averages per archive year as the stream last refreshed them (live rows only)."""
    return read_table(spark, out_dir, "monthly").where("live").drop("live")


def current_location_observations(spark: SparkSession, out_dir: str) -> DataFrame:
    """Report lists per archive year and location as the stream last refreshed them (live rows only)."""
    return read_table(spark, out_dir, "location_observations").where("live").drop("live")


def ingested_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Parsed observation lines ingested so far (identity columns)."""
    return spark.read.parquet(os.path.join(out_dir, "lines")).select(
        "archive_id", "year", "version", "bucket", "member", "line_no", "station", "date", "lat", "lon"
    )


# Logs that can be without rows, and so without files that tell their columns.
LOG_SCHEMAS = {
    "arrivals": "archive_id bigint, year int, version int, newest_before int, effect string, batch_id int",
    "redeliveries": "archive_id bigint, first_id bigint, path string, same_path boolean, batch_id int",
    "corrupt": "archive_id bigint, path string, published_at timestamp_ntz, year int, error string, batch_id int",
    "layers": "lat string, lon string, x double, y double, value double, lo double, hi double, norm double, title string, field string",
}


def read_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    reader = spark.read.schema(LOG_SCHEMAS[name]) if name in LOG_SCHEMAS else spark.read
    return reader.parquet(os.path.join(out_dir, name))
