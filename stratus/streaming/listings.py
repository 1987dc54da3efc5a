"""Following re-crawled listing pages as a stream and emitting newly listed data files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.plans.acquire import DEFAULT_BASE_URL
from stratus.sources import listings

PAGE_SCHEMA = "page_id bigint, year int, page_url string, fetched_at timestamp_ntz, html string"


def listing_page_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of crawled listing pages appended to a Parquet table, oldest files first."""
    reader = spark.readStream.schema(PAGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


class NewLinkProcessor:
    """``foreachBatch`` handler appending each (year, url) the first time any page of its year lists it.

    Output rows of batch ``n`` live in partition ``batch_id=n`` and are computed
    against partitions before ``n`` only, so replaying a batch rewrites the
    same rows.
    """

    def __init__(self, out_dir: str, base_url: str = DEFAULT_BASE_URL):
        self.out = out_dir
        self.base_url = base_url

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        urls = listings.listing_urls(batch, self.base_url).join(
            batch.select("page_id", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at")), "page_id"
        )
        first = Window.partitionBy("year", "url").orderBy("fetched_at", "page_id")
        firsts = (
            urls.withColumn("k", F.row_number().over(first))
            .where("k = 1")
            .select("year", "url", F.col("page_id").alias("first_page_id"), F.col("fetched_at").alias("first_seen"))
        )
        firsts = firsts.withColumn("batch_id", F.lit(batch_id))
        # Writing no rows makes the table exist, on any storage, before it is first read.
        firsts.limit(0).write.mode("append").partitionBy("batch_id").parquet(self.out)
        seen = spark.read.schema(firsts.schema).parquet(self.out).where(F.col("batch_id") < batch_id).select("year", "url")
        # The links seen so far only ever grow, so they are met by sorting and never sent whole to each task.
        (
            firsts.join(seen.hint("merge"), ["year", "url"], "left_anti")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.out)
        )


def run_new_link_stream(stream: DataFrame, out_dir: str, checkpoint: str | None = None, *, available_now: bool = True,
                        interval: str = "1 minute", base_url: str = DEFAULT_BASE_URL):
    """Start following listing pages into ``out_dir``; returns the streaming query."""
    if checkpoint is None:
        checkpoint = os.path.join(out_dir, "_checkpoint")
    writer = stream.writeStream.foreachBatch(NewLinkProcessor(out_dir, base_url)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def new_links(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).select("year", "url", "first_page_id", "first_seen")
