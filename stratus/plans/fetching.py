"""Fetch-side jobs over run requests, listing pages and served files, as ``(session, data folder) -> DataFrame``.

Jobs that publish files write them below a fresh folder beside the session's
checkpoints (shared storage on a cluster) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.plans import acquire, mirror, run_maps
from stratus.session import work_dir
from stratus.sources import fetch, listings
from stratus.sources.tables import Tables


def listing_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every anchor's href on every crawled listing page, in page order."""
    return listings.listing_page_links(Tables(spark, data_dir).listing_pages)


def data_file_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing links that point at data files."""
    return listings.data_file_links(listings.listing_page_links(Tables(spark, data_dir).listing_pages))


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct file addresses and names of each run's year."""
    t = Tables(spark, data_dir)
    return acquire.file_manifest(t.run_requests, t.listing_pages)


def validate_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameter checks of every submitted run."""
    t = Tables(spark, data_dir)
    return acquire.validate_run_requests(t.run_requests, t.listing_pages)


def sample_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded exact-size sample of file addresses per valid run."""
    t = Tables(spark, data_dir)
    return acquire.sample_files(t.run_requests, t.listing_pages)


def fetch_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content, status and error of each sampled address."""
    t = Tables(spark, data_dir)
    samples = acquire.sample_files(t.run_requests, t.listing_pages)
    return acquire.fetch_station_files(samples, t.station_files, t.file_lines)


def acquire_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole fetch job, publishing one archive per run path below a fresh folder."""
    return acquire.acquire_archives(spark, data_dir, publish_root=work_dir(spark, "acquired"))


def run_acquire_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of the fetch job per run request."""
    t = Tables(spark, data_dir)
    return acquire.run_acquire_summary(t.run_requests, t.listing_pages, t.station_files)


def fetch_and_map_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run from its request to its map layers, with its outputs below a fresh folder."""
    t = Tables(spark, data_dir)
    return run_maps.fetch_and_map_runs(t.run_requests, t.listing_pages, t.station_files, t.file_lines, work_dir(spark, "runs"))


def plan_mirror_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which listed files to fetch, refresh or keep, and which held ones are gone."""
    t = Tables(spark, data_dir)
    return mirror.plan_refresh(t.listing_pages, t.station_files)


def mirror_listed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every listed data file into a mirror in a fresh folder, with a record of all attempts."""
    t = Tables(spark, data_dir)
    return mirror.mirror_files(t.listing_pages, mirror.served_by(t.station_files, t.file_lines), work_dir(spark, "mirror"))


def dead_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data links the host does not serve successfully."""
    t = Tables(spark, data_dir)
    return acquire.dead_links(t.listing_pages, t.station_files)


def listing_year_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages, snapshots, data links and dead links per listed year."""
    t = Tables(spark, data_dir)
    return acquire.listing_year_inventory(t.listing_pages, t.station_files)


def listing_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data links added and removed between consecutive snapshots of a page."""
    return listings.listing_snapshot_changes(Tables(spark, data_dir).listing_pages)


def pack_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack served files into bounded per-year archives below a fresh folder."""
    t = Tables(spark, data_dir)
    return acquire.pack_archives(t.station_files, t.file_lines, out_dir=work_dir(spark, "packed"))


def publish_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish packed archives under immutable year, version and bucket names; returns what was published."""
    t = Tables(spark, data_dir)
    root = work_dir(spark, "published")
    plan = acquire.pack_plan(t.station_files, t.file_lines, acquire.next_versions(spark, root))
    return acquire.publish_packed(plan, t.file_lines, root)


def fetch_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest snapshot of each listing page of each well-formed run's year."""
    t = Tables(spark, data_dir)
    return acquire.fetch_listing_pages(t.run_requests, t.listing_pages)


def scan_saved_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every crawled listing page as a file below a fresh folder and read the folder back as one page table."""
    folder = work_dir(spark, "pages")
    fetch.save_pages(Tables(spark, data_dir).listing_pages, folder)
    page_id = F.regexp_extract("page_url", r"/(-?\d+)/[^/]*$", 1).cast("bigint")
    return fetch.read_saved_pages(spark, f"{folder}/*").select(page_id.alias("page_id"), "year", "html")
