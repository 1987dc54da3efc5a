"""Writing analysis results and reading them back.

Results are written in self-describing formats that keep list order, NULL
values and types: Parquet by default, JSON Lines for a line-per-record text
form.  Writes replace the target whole, so a rerun leaves no mix of old and
new output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

MONTHLY_SERIES_SCHEMA = (
    "lat string, lon string, n_months int, "
    "series array<struct<month:string,DryBulbTemperature:double,WetBulbTemperature:double,WindSpeed:double>>"
)
LOCATION_OBSERVATIONS_SCHEMA = (
    "lat string, lon string, n_obs bigint, "
    "obs array<struct<date:string,DryBulbTemperature:string,WetBulbTemperature:string,WindSpeed:string>>"
)


def write_results(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to ``path`` as ``parquet`` or ``json`` (JSON Lines), replacing earlier output."""
    writer = df.write.mode("overwrite")
    if fmt == "json":
        writer.option("ignoreNullFields", "false").json(path)
    else:
        writer.parquet(path)


def read_results(spark: SparkSession, path: str, schema: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Read results written by :func:`write_results`; JSON needs the schema to restore types."""
    if fmt == "json":
        return spark.read.schema(schema).json(path)
    return spark.read.parquet(path)


def write_checked(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, read it back, and raise if the rows differ; returns what was read.

    The number of rows and the sum of their digests are taken while ``df`` is written,
    so that it is computed once, however long its lists are.
    """
    row = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    sums = [F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(row).cast("decimal(38,0)")).alias("digests")]
    written = Observation()
    write_results(df.observe(written, *sums), path)
    back = read_results(df.sparkSession, path)
    if back.agg(*sums).first().asDict() != written.get:
        raise RuntimeError(f"rows changed in the round trip through {path}")
    return back


def series_rows(series: DataFrame) -> DataFrame:
    """Monthly series back to one row per location and month, NULL means kept."""
    return series.select("lat", "lon", F.inline("series"))
