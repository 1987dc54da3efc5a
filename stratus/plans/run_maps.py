"""From run request to map layers: every run's files are fetched, published as its own archive, and analysed from there.

All runs go side by side through one plan.  An archive that can't be read
leaves its own run without points and the others whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.operators import climate, layers
from stratus.operators.runs import selected_measures
from stratus.plans import acquire
from stratus.schema import HOURLY_COLUMNS, field_name
from stratus.session import saved
from stratus.sources import archives as zips
from stratus.sources.station_lines import observation_columns, parse_report_lines

RUN = ("run_id",)


def publish_runs(fetches: DataFrame, file_lines: DataFrame, root: str) -> DataFrame:
    """Publish one archive per run, ``<run_id>/<year>.zip`` below ``root``; returns ``(archive, run_id)``.

    A run without a fetched file publishes nothing.  Unlike the archives at the
    runs' own paths, these are never replaced by a later run's.
    """
    packed = fetches.where("packed").withColumn("archive", F.concat_ws("/", "run_id", F.concat(F.col("year"), F.lit(".zip"))))
    written = acquire.write_run_archives(packed, file_lines, root)
    written.write.mode("overwrite").parquet(f"{root}/_published")
    published = file_lines.sparkSession.read.parquet(f"{root}/_published")
    return published.select("archive", F.split("archive", "/")[0].cast("bigint").alias("run_id"))


def run_layers(archives: DataFrame, wanted: DataFrame) -> DataFrame:
    """Heatmap rows per run and field of the archives (``run_id, content``), for the measures ``wanted`` (``run_id, column_name, field``).

    Every file of an archive with the standard header counts, whatever its name.
    Runs of a year draw from the same files, so a file is parsed once for all archives that hold it.
    """
    named = {r[0] for r in wanted.select("column_name").distinct().collect()}  # sixteen measures at most
    measures = [c for c in HOURLY_COLUMNS if c in named] or HOURLY_COLUMNS
    fields = [field_name(c) for c in measures]
    archives = archives.withColumnRenamed("run_id", "archive_id")
    digests = saved(zips.member_digests(archives), "run-members")
    keys = ["digest", "line_no"]
    parsed = parse_report_lines(zips.distinct_member_lines(archives, digests), keys)
    reports = parsed.select(*observation_columns(parsed, keys, measures, ()))
    files = digests.select(F.col("archive_id").alias("run_id"), "digest")
    # The layers read the means twice: for their points and for each field's range.
    means = saved(climate.location_means(climate.monthly_averages(reports, fields, RUN, files), fields, RUN), "run-means")
    long = climate.unpivot_measures(means, fields, RUN).join(wanted.select("run_id", "field"), ["run_id", "field"], "left_semi")
    return layers.heatmap_layer(layers.point_layer(long, RUN), RUN)


def fetch_and_map_runs(run_requests: DataFrame, pages: DataFrame, station_files: DataFrame, file_lines: DataFrame, out_dir: str) -> DataFrame:
    """One row per run and requested measure: the files the run packed, and their heatmap layer as a list of points.

    Below ``out_dir`` it writes ``checks`` (every request, with the first failing
    check), ``fetches`` (every sampled file with its status and error),
    ``archives`` (one per run) and ``layers`` (one folder per run and field).
    Runs that fail a check, or select no measure, have no row in the result; a run
    whose files weren't served has its rows without points.
    """
    spark = run_requests.sparkSession
    acquire.validate_run_requests(run_requests, pages).write.mode("overwrite").parquet(f"{out_dir}/checks")
    checks = spark.read.parquet(f"{out_dir}/checks").where("valid and fields_ok")
    runs = run_requests.join(checks, "run_id", "left_semi")
    acquire.acquisition_plan(runs, pages, station_files).write.mode("overwrite").parquet(f"{out_dir}/fetches")
    fetches = spark.read.parquet(f"{out_dir}/fetches")

    wanted = selected_measures(runs)
    published = publish_runs(fetches, file_lines, f"{out_dir}/archives")
    heat = run_layers(zips.read_zip_archives(published, f"{out_dir}/archives"), wanted)
    # A number of tasks is named, since a folder takes far longer to write than its few rows show.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    heat.repartition(tasks, "run_id", "field").write.mode("overwrite").partitionBy("run_id", "field").parquet(f"{out_dir}/layers")
    heat = spark.read.schema(heat.schema).parquet(f"{out_dir}/layers")

    point = F.struct("lat", "lon", "x", "y", "value", "norm")
    drawn = heat.groupBy("run_id", "field").agg(F.first("lo").alias("lo"), F.first("hi").alias("hi"), F.array_sort(F.collect_list(point)).alias("points"))
    packed = fetches.where("packed").groupBy("run_id").agg(F.array_sort(F.collect_list("url")).alias("files"))
    rows = wanted.select("run_id", "field").join(packed, "run_id", "left").join(drawn, ["run_id", "field"], "left")
    return rows.select(
        "run_id", "field", F.concat("field", F.lit(" Heatmap")).alias("title"), F.coalesce("files", F.array().cast("array<string>")).alias("files"),
        "lo", "hi", F.coalesce("points", F.array().cast(drawn.schema["points"].dataType)).alias("points"),
    )
