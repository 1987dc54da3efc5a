"""Access to the input tables, stored as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Setting with the number of partitions to deal each table to after its scan.
SCAN_PARTITIONS = "stratus.scan.partitions"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; Catalyst pushes filters and projections into the scan.

    A table stored in few row groups is read by as few tasks, whatever the cluster.
    The session setting ``stratus.scan.partitions`` deals its rows to so many tasks
    before they are parsed; it is not set by default.
    """
    table = spark.read.parquet(table_path(data_dir, name))
    partitions = spark.conf.get(SCAN_PARTITIONS, None)
    return table.repartition(int(partitions)) if partitions else table


class Tables:
    """Lazily opened tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)


def fence(df: DataFrame, passing: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Keep filters of later steps from being pushed below this point.

    Catalyst pushes a filter down through deterministic projections; below a
    text parse that would re-run the parser inside the filter for every row.
    A projection of the partition id is not deterministic, so filters stop
    above it; the projection itself costs nothing.

    Filters on the columns in ``passing`` alone go through.  The others then come out
    of a generator of one row, which only stops filters on what it generates.
    """
    if passing:
        return df.select(*passing, F.inline(F.array(F.struct(*[c for c in df.columns if c not in passing]))))
    marked = df.withColumn("_task", F.spark_partition_id())
    return marked.where(F.col("_task") >= 0).drop("_task")
