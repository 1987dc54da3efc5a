"""Publishing archives as unchangeable objects under one catalogue."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.plans.archives import latest_archive_versions
from stratus.session import saved
from stratus.sources import archives as zips
from stratus.sources.stores import finished_tables, store_objects

CATALOGUE = "year int, bucket int, version int, object string, n_bytes bigint"


def read_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue below ``root`` as it was last published; no rows if nothing was."""
    editions = finished_tables(f"{root}/catalogue")
    return spark.read.schema(CATALOGUE).parquet(f"{root}/catalogue/{editions[-1]}") if editions else spark.createDataFrame([], CATALOGUE)


def publish_catalogue(archive_drops: DataFrame, root: str) -> DataFrame:
    """Publish the newest archives of each year below ``root`` and return the catalogue as read back.

    Archives are stored under the SHA-256 of their bytes, so equal ones share an object
    and a stored object never changes.  Then a new edition of the catalogue is written.
    Readers follow the newest finished edition: a stop at any point leaves them the
    old set, whole.  Nothing is renamed or deleted, and ``root`` can be any address.

    A year's rows are replaced if the given version is not older than the published
    one; other years stay.  Without a change there is no new edition.  Unreadable
    archives are left out and listed in the table ``corrupt/<edition>``.
    """
    spark = archive_drops.sparkSession
    latest = latest_archive_versions(archive_drops).select("archive_id", "year", "bucket", "version", "path")
    contents = archive_drops.select("archive_id", "content")
    digests = contents.join(latest.select("archive_id"), "archive_id", "left_semi").select("archive_id", "content", F.concat(F.sha2("content", 256), F.lit(".zip")).alias("object"))
    status = saved(zips.archive_status(digests).join(digests.select("archive_id", "object", F.octet_length("content").cast("bigint").alias("n_bytes")), "archive_id"), "status")
    chosen = saved(latest.join(status, "archive_id"), "chosen")

    old = read_catalogue(spark, root)
    published = old.groupBy("year").agg(F.max("version").alias("published"))
    current = chosen.join(published, "year", "left").where("published is null or version >= published")
    new = current.where("readable").select("year", "bucket", "version", "object", "n_bytes")
    catalogue = saved(old.join(current.select("year").distinct(), "year", "left_anti").select(new.columns).union(new), "catalogue")
    edition = f"{len(finished_tables(f'{root}/catalogue')):08}-{uuid.uuid4().hex}"
    chosen.where("not readable").select("archive_id", "path", "year", "error").write.parquet(f"{root}/corrupt/{edition}")
    if catalogue.exceptAll(old).isEmpty() and old.exceptAll(catalogue).isEmpty():
        return old

    once = new.join(current.where("readable").select("object", "archive_id"), "object").groupBy("object").agg(F.min("archive_id").alias("archive_id"))
    store_objects(contents.join(once, "archive_id").select(F.col("object").alias("name"), "content"), f"{root}/objects").write.format("noop").mode("overwrite").save()
    catalogue.write.parquet(f"{root}/catalogue/{edition}")
    return read_catalogue(spark, root)
