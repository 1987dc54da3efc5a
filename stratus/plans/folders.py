"""Analysis of plain folders of downloaded station files, one subfolder per year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.values import strip_carriage_return
from stratus.operators import climate, layers
from stratus.plans.archives import bad_report_lines
from stratus.schema import DEFAULT_REQUIRED_FIELDS, STANDARD_HEADER, field_name, resolve_measures
from stratus.sources.station_lines import observation_columns, parse_report_lines

YEAR = ("year",)
KEYS = ["year", "file", "line_no"]


def read_year_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the files ``<folder>/<year>/<name>.csv`` as ``year, file, header_ok, line_no, line``.

    A file, one station's reports of one year, is read whole by one task, so that its
    lines keep their order and its first line can be compared with the standard header.
    """
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.csv")
    path = F.col("_metadata.file_path")
    lines = files.select(F.element_at(F.split(path, "/"), -2).try_cast("int").alias("year"), path.alias("file"), "value")
    header_ok = strip_carriage_return(F.substring_index("value", "\n", 1)) == F.lit(STANDARD_HEADER)
    # An outer generator: Spark would split each text again to leave out empty lists.
    numbered = F.posexplode_outer(F.split("value", "\n")).alias("pos", "line")
    return lines.where("year is not null").select("year", "file", header_ok.alias("header_ok"), numbered).select(
        "year", "file", "header_ok", (F.col("pos") + 1).alias("line_no"), "line"
    )


def map_year_folders(spark: SparkSession, folder: str, out_dir: str, required_fields: str = DEFAULT_REQUIRED_FIELDS) -> DataFrame:
    """Heatmap rows per year folder and measure; each year is analysed from its own files alone.

    A report dated in another year stays with its file's folder.  Below ``out_dir`` it
    writes ``layers`` (one folder per year and field), ``bad_headers`` (files left out
    for their first line) and ``bad_lines``.  Raises ``ValueError`` when
    ``required_fields`` selects no measure.
    """
    measures = resolve_measures(required_fields)
    fields = [field_name(c) for c in measures]
    lines = read_year_folders(spark, folder)
    lines.where("line_no = 1 and not header_ok").select("year", "file", "line").write.mode("overwrite").parquet(f"{out_dir}/bad_headers")
    good = lines.where("header_ok")
    bad_report_lines(good, KEYS).write.mode("overwrite").parquet(f"{out_dir}/bad_lines")

    parsed = parse_report_lines(good, KEYS)
    reports = parsed.select(*observation_columns(parsed, KEYS, measures, ()))
    means = climate.location_means(climate.monthly_averages(reports, fields, YEAR), fields, YEAR)
    heat = layers.heatmap_layer(layers.point_layer(climate.unpivot_measures(means, fields, YEAR), YEAR), YEAR)
    heat.repartition("year", "field").write.mode("overwrite").partitionBy("year", "field").parquet(f"{out_dir}/layers")
    return spark.read.schema(heat.schema).parquet(f"{out_dir}/layers").select(*heat.columns)
