"""A log of how each arriving archive changed the published monthly averages.

Reports are reduced to sums per archive, location and month when their archive
arrives, and never read again: what an arrival changes is worked out from the
stored sums of its year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.operators.joins import join_keys_null_safe
from stratus.plans.archives import archive_observations
from stratus.schema import DEFAULT_REQUIRED_FIELDS, field_name, resolve_measures
from stratus.session import work_dir
from stratus.sources.tables import table_path
from stratus.streaming.archives import drop_table_stream

KEY = ["year", "lat", "lon", "month"]
ARRIVAL_SCHEMA = "archive_id bigint, year int, version int, bucket int, published_at timestamp_ntz, batch_id bigint"


def live_spans(arrivals: DataFrame) -> DataFrame:
    """When each archive counted: ``(archive_id, year, batch_id, since, until)``, as places in its year's order of arrival.

    An archive counts from its arrival, unless a newer version came before it, until a
    newer version or the same version and bucket arrives (never: NULL).
    """
    year = Window.partitionBy("year")
    order = year.orderBy("batch_id", "published_at", "archive_id")
    placed = arrivals.withColumn("since", F.row_number().over(order)).withColumn("newest", F.max("version").over(order))
    newer = F.min("since").over(year.orderBy("newest").rangeBetween(1, Window.unboundedFollowing))
    again = F.lead("since").over(Window.partitionBy("year", "version", "bucket").orderBy("since"))
    spans = placed.withColumn("until", F.least(newer, again))  # the smaller one that isn't NULL
    return spans.where("version = newest").select("archive_id", "year", "batch_id", "since", "until")


class RevisionLog:
    """``foreachBatch`` handler that keeps ``arrivals``, ``sums`` and ``revisions`` under ``out_dir``.

    Every table has a partition per batch, so a batch repeated after a stop replaces
    its own rows.  Archives must arrive in order of publication; within a batch they
    are put in order.
    """

    def __init__(self, out_dir: str, required_fields: str = DEFAULT_REQUIRED_FIELDS):
        self.out = out_dir
        self.measures = resolve_measures(required_fields)
        self.fields = [field_name(c) for c in self.measures]

    def _write(self, rows: DataFrame, name: str, *partitions: str) -> None:
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partitions).parquet(f"{self.out}/{name}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, number = batch.sparkSession, F.lit(batch_id).cast("bigint").alias("batch_id")
        archives = batch.where("year is not null").withColumn("version", F.coalesce("version", F.lit(0)))
        self._write(archives.select("archive_id", "year", "version", "bucket", "published_at", number), "arrivals", "batch_id")

        reports = archive_observations(archives, self.measures, extra=("year",)).where("month is not null")
        parts = [x for f in self.fields for x in (F.sum(f).alias(f"{f}_sum"), F.count(f).alias(f"{f}_n"))]
        sums = reports.groupBy("archive_id", *KEY).agg(F.count("*").alias("n"), *parts).withColumn("batch_id", number)
        self._write(sums, "sums", "year", "batch_id")

        # A replay must not see later batches, nor what a stopped attempt at them left.
        arrivals = spark.read.schema(ARRIVAL_SCHEMA).parquet(f"{self.out}/arrivals").where(F.col("batch_id") <= batch_id)
        years = [r.year for r in arrivals.where(F.col("batch_id") == batch_id).select("year").distinct().collect()]
        spans = live_spans(arrivals.where(F.col("year").isin(years)))
        stored = spark.read.schema(sums.schema).parquet(f"{self.out}/sums").where(F.col("year").isin(years))
        counted = stored.join(spans.drop("year"), ["archive_id", "batch_id"])

        arrived = spans.where(F.col("batch_id") == batch_id).select(F.col("archive_id").alias("arrival"), "year", F.col("since").alias("turn"))
        moved = counted.select(*KEY, F.explode(F.array("since", "until")).alias("turn")).distinct().join(arrived, ["year", "turn"])
        both = join_keys_null_safe(moved, counted, KEY).where("since <= turn and (until is null or until >= turn)")
        sides = {"before": F.col("since") < F.col("turn"), "after": F.col("until").isNull() | (F.col("until") > F.col("turn"))}
        counts = [F.coalesce(F.sum(F.when(side, F.col("n"))), F.lit(0)).alias(f"n_{name}") for name, side in sides.items()]
        means = [
            F.try_divide(F.sum(F.when(side, F.col(f"{f}_sum"))), F.sum(F.when(side, F.col(f"{f}_n")))).alias(f"{f}_{name}")
            for f in self.fields for name, side in sides.items()
        ]
        revisions = both.groupBy("arrival", *KEY).agg(*counts, *means)
        revisions = revisions.withColumnsRenamed({"arrival": "archive_id", "year": "archive_year"}).withColumn("batch_id", number)
        self._write(revisions, "revisions", "batch_id")

    def revisions(self, spark: SparkSession) -> DataFrame:
        """One row per arrival and (archive_year, lat, lon, month) that it touched: report counts and averages before and after."""
        values = [f"{f}_{side} double" for f in self.fields for side in ("before", "after")]
        columns = ["archive_id bigint", "archive_year int", "lat string", "lon string", "month string", "n_before bigint", "n_after bigint", *values]
        return spark.read.schema(", ".join(columns)).parquet(f"{self.out}/revisions").drop("batch_id")


def run_revision_stream(archives: DataFrame, log: RevisionLog, checkpoint: str | None = None, *, available_now: bool = True, interval: str = "1 minute"):
    """Start logging what each archive of a stream changes; returns the streaming query."""
    writer = archives.writeStream.foreachBatch(log).option("checkpointLocation", checkpoint or f"{log.out}/_checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def stream_average_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow the dropped archives of a data folder to their end and return the log of revised averages."""
    log = RevisionLog(work_dir(spark, "revisions"))
    # With a wildcard the table can be a folder or a single file.
    run_revision_stream(drop_table_stream(spark, table_path(data_dir, "archive_drops") + "*"), log).awaitTermination()
    short = {"DryBulbTemperature": "dry", "WetBulbTemperature": "wet", "WindSpeed": "wind"}
    return log.revisions(spark).withColumnsRenamed({f"{f}_{side}": f"{s}_{side}" for f, s in short.items() for side in ("before", "after")})
