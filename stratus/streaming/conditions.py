"""A board of current conditions: each station's latest reading, kept up to date from a stream of report lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.values import strip_carriage_return
from stratus.schema import DEFAULT_REQUIRED_FIELDS, STANDARD_HEADER, field_name, resolve_measures
from stratus.session import work_dir
from stratus.sources.station_lines import observation_columns, parse_report_lines, served_files
from stratus.sources.tables import read_table, table_path

LINE_SCHEMA = "file_id bigint, line_no int, line string"
MEASURES = resolve_measures(DEFAULT_REQUIRED_FIELDS)
READING = ["obs_time", "file_id", "line_no", "lat", "lon", *map(field_name, MEASURES)]


def line_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of report lines (``file_id, line_no, line``) appended to a Parquet table; ``folder`` may hold wildcards."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def latest_readings(lines: DataFrame) -> DataFrame:
    """Per file and station the latest reading, as ``(file_id, station, headed, reading)``; works on a stream or a table.

    A row without a station says whether the file has the standard header
    (``headed``).  It is kept apart since a file's first line can arrive after its
    reports.  Both are maxima, so neither order nor repeats of lines matter; the state
    is one row per file and station.
    """
    headers = lines.where("line_no = 1").select(
        "file_id", F.lit(None).cast("string").alias("station"), (strip_carriage_return("line") == F.lit(STANDARD_HEADER)).alias("headed"),
    )
    parsed = parse_report_lines(lines, ["file_id", "line_no"])
    reports = parsed.select(*observation_columns(parsed, ["file_id", "line_no"], MEASURES, ()))
    known = F.coalesce(*map(field_name, MEASURES)).isNotNull()
    reports = reports.where(F.col("station").isNotNull() & F.col("obs_time").isNotNull() & known)
    # Structs compare by their first fields: time, then file, then line.
    both = reports.select("file_id", "station", F.struct(*READING).alias("reading")).unionByName(headers, allowMissingColumns=True)
    return both.groupBy("file_id", "station").agg(F.max("headed").alias("headed"), F.max("reading").alias("reading"))


def run_conditions_stream(lines: DataFrame, out_dir: str, checkpoint: str | None = None, *, available_now: bool = True, interval: str = "1 minute"):
    """Start following report lines into ``out_dir``; returns the streaming query.

    The latest readings are state of the streaming query.  Each batch writes those that
    changed to a partition of its own, so a batch repeated after a stop changes
    nothing.  The checkpoint defaults to a hidden folder in ``out_dir``.
    """

    def write(changed: DataFrame, batch_id: int) -> None:
        rows = changed.withColumn("batch_id", F.lit(batch_id))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{out_dir}/readings")

    writer = latest_readings(lines).writeStream.outputMode("update").foreachBatch(write)
    writer = writer.option("checkpointLocation", checkpoint or f"{out_dir}/_checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def current_conditions(out_dir: str, station_files: DataFrame) -> DataFrame:
    """The board as it stands: one row per station, from served files with the standard header."""
    schema = latest_readings(station_files.sparkSession.createDataFrame([], LINE_SCHEMA)).schema
    readings = station_files.sparkSession.read.schema(schema).parquet(f"{out_dir}/readings")
    headed = readings.where("headed").select("file_id").join(served_files(station_files), "file_id", "left_semi")
    board = readings.where("station is not null").join(headed, "file_id", "left_semi").groupBy("station").agg(F.max("reading").alias("r"))
    return board.select("station", *[F.col(f"r.{c}").alias(c) for c in READING])


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow the report lines of a data folder to their end and return the board."""
    out = work_dir(spark, "conditions")
    # With a wildcard the table can be a folder or a single file.
    run_conditions_stream(line_stream(spark, table_path(data_dir, "file_lines") + "*"), out).awaitTermination()
    return current_conditions(out, read_table(spark, data_dir, "station_files"))
