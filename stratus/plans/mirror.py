"""Keeping a mirror of the host's station files in step with its listings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.plans.acquire import DEFAULT_BASE_URL, fetch_station_files
from stratus.session import saved
from stratus.sources import listings
from stratus.sources.stores import store_files

ATTEMPTS = "year int, url string, file_name string, status int, ok boolean, error string, n_bytes bigint, sha256 string, path string, attempted_at timestamp"


def listed_files(pages: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """``(url, modified)`` of every data file on the newest readable snapshot of each listing page."""
    newest = F.max_by(F.struct("page_id", "year", "html"), F.struct("fetched_at", "page_id"))
    current = pages.where("html <> ''").groupBy("page_url").agg(newest.alias("page")).select("page.*")
    links = listings.data_file_links(listings.dated_links(current))
    url = listings.file_url(F.lit(base_url), F.col("year"), F.col("href"))
    return links.groupBy(url.alias("url")).agg(F.max("modified").alias("modified"))


def held_files(station_files: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """``(url, file_id, last_modified)`` of the latest successful fetch of each address below ``base_url``."""
    held = station_files.where((F.col("http_status") == 200) & F.startswith("url", F.lit(base_url)))
    latest = F.max_by(F.struct("file_id", F.col("last_modified").cast("timestamp_ntz").alias("last_modified")), F.struct("served_at", "file_id"))
    return held.groupBy("url").agg(latest.alias("file")).select("url", "file.*")


def plan_refresh(pages: DataFrame, station_files: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """What to do with each file that is listed or held: ``fetch``, ``refresh``, ``keep``, or note that it is ``gone``.

    A held file is kept only if its listing says when it last changed and that is no
    later than the copy's own time; without both times it is fetched again.
    """
    both = listed_files(pages, base_url).withColumn("listed", F.lit(True)).join(held_files(station_files, base_url), "url", "full")
    action = (
        F.when(F.col("file_id").isNull(), "fetch").when(F.col("listed").isNull(), "gone")
        .when(F.col("modified") <= F.col("last_modified"), "keep").otherwise("refresh")
    )
    return both.select("url", action.alias("action"), "modified", "file_id", "last_modified")


def served_by(station_files: DataFrame, file_lines: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A fetcher for :func:`mirror_files` that answers from tables of what the host serves."""
    return lambda wanted: fetch_station_files(wanted.withColumn("run_id", F.lit(0)), station_files, file_lines)


def read_attempts(mirror: str, like: DataFrame) -> DataFrame:
    """Every attempt recorded in a mirror so far."""
    spark = like.sparkSession
    spark.createDataFrame([], ATTEMPTS).write.mode("append").parquet(f"{mirror}/attempts")  # makes the table exist
    return spark.read.schema(ATTEMPTS).parquet(f"{mirror}/attempts")


def mirror_files(pages: DataFrame, fetch: Callable[[DataFrame], DataFrame], mirror: str, base_url: str = DEFAULT_BASE_URL, portion: int = 20_000) -> DataFrame:
    """Fetch every listed data file that the mirror lacks; returns the state of every listed file.

    ``fetch`` takes addresses (``url, file_name``) and gives ``status, ok, error, content``
    for each, as :func:`served_by` and :func:`stratus.sources.fetch.fetch_urls` do.  Files
    are stored as ``files/<year>/<digest of the address>/<name>`` below ``mirror``, so
    that equal names never meet.

    Files are fetched in portions of about ``portion`` addresses, and each portion's
    attempts, failed ones with their error, are added to the table ``attempts`` once its files are stored.
    A job that was stopped goes on from there: files that were fetched are not asked
    for again, and failed ones are.
    """
    links = listings.data_file_links(listings.listing_page_links(pages)).select("year", listings.file_url(F.lit(base_url), F.col("year"), F.col("href")).alias("url"))
    listed = saved(links.distinct().withColumn("file_name", listings.file_name(F.col("url"))), "listed")
    done = read_attempts(mirror, pages).where("ok").select("url")
    missing = saved(listed.join(done, "url", "left_anti"), "missing")
    portions = -(-missing.count() // portion)
    for i in range(portions):
        wanted = missing.where(F.pmod(F.xxhash64("url"), F.lit(portions)) == i)
        path = F.concat_ws("/", F.lit("files"), "year", F.sha2("url", 256), "file_name")
        answers = fetch(wanted.select("url", "file_name")).join(F.broadcast(wanted.select("year", "url")), "url")
        # Files go from the fetch straight to storage; only the record of each attempt is kept in a table.
        answers = answers.select("year", "url", "file_name", "status", "ok", "error", F.when(F.col("ok"), path).alias("path"), "content")
        attempts = store_files(answers, mirror).withColumn("attempted_at", F.current_timestamp())
        attempts.select(*[c.split()[0] for c in ATTEMPTS.split(", ")]).write.mode("append").parquet(f"{mirror}/attempts")

    last = F.max_by(F.struct("status", "ok", "error", "n_bytes", "sha256"), F.struct("ok", "attempted_at"))
    state = read_attempts(mirror, pages).groupBy("url").agg(last.alias("a"))
    return listed.join(state, "url").select("year", "url", "file_name", "a.*")
