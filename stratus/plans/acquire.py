"""The fetch job: from run requests to published station-file archives.

For every submitted run: check its parameters, list the data-file links of
its year's listing pages, draw a seeded sample of exactly ``num_files``
distinct addresses, fetch them from the host, and publish one zip archive of
the fetched files.  The host's answers are the ``station_files`` /
``file_lines`` tables (what the host serves for each address) and the
crawled ``listing_pages``; the same steps apply unchanged to tables filled by
a live crawler.

All steps are DataFrame work; only writing zip bytes runs Python on
executors.  Manifests are keyed per run, and the run table is small next to
the link table, so the year join broadcasts the run side when it fits.
"""

from __future__ import annotations

import os
import re

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.operators.runs import parameter_problem, selected_columns
from stratus.sources import listings
from stratus.sources.archives import line_chunk, packed_text, set_aside, tasks_for_lines, whole_texts, write_zip_archives
from stratus.sources.station_lines import served_files, year_folder
from stratus.sources.tables import Tables

DEFAULT_ARCHIVE_DIR = "/tmp/archives"

# Address under which the crawled listing pages are published.
DEFAULT_BASE_URL = "https://lcd-archive.example.net/data/lcd/access/"

ARCHIVE_MEMBER_LIMIT = 200


def _checked_runs(run_requests: DataFrame) -> DataFrame:
    problem = parameter_problem(F.col("year"), F.col("num_files"), F.col("base_url"))
    return run_requests.withColumn("param_problem", problem)


def file_manifest(run_requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Distinct absolute data-file addresses of each well-formed run's year, with safe file names."""
    runs = _checked_runs(run_requests).where(F.col("param_problem").isNull()).select("run_id", "year", "base_url")
    links = listings.data_file_links(listings.listing_page_links(pages)).select("year", "href")
    return (
        runs.join(links, "year")
        .select("run_id", "year", listings.file_url(F.col("base_url"), F.col("year"), F.col("href")).alias("url"))
        .distinct()
        .withColumn("file_name", listings.file_name(F.col("url")))
    )


def validate_run_requests(run_requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Whether each run can fetch, the first failing check, its link count and whether its fields select anything."""
    # A run's addresses differ only in their link, so a year's distinct links are counted once for all runs.
    links = listings.data_file_links(listings.listing_page_links(pages))
    counts = links.groupBy("year").agg(F.count_distinct("href").alias("n_found"))
    runs = _checked_runs(run_requests).join(counts, "year", "left")
    n_links = F.when(F.col("param_problem").isNull(), F.coalesce(F.col("n_found"), F.lit(0)))
    problem = F.coalesce(
        F.col("param_problem"), F.when(n_links < F.col("num_files"), F.lit("too_few_files"))
    )
    fields_ok = F.coalesce(F.size(selected_columns(F.col("required_fields"))) > 0, F.lit(False))
    return runs.select(
        "run_id",
        problem.isNull().alias("valid"),
        problem.alias("problem"),
        n_links.cast("long").alias("n_links"),
        fields_ok.alias("fields_ok"),
    )


def sample_key(seed: F.Column, url: F.Column) -> F.Column:
    """Pseudo-random rank of an address under a seed; a NULL seed counts as 0."""
    return F.sha2(F.concat_ws(":", F.coalesce(seed, F.lit(0)).cast("string"), url), 256)


def sample_files(run_requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Exactly ``num_files`` distinct addresses per valid run, chosen by a seeded hash order.

    Ordering a run's manifest by a cryptographic hash of ``(seed, url)`` is a
    uniform random permutation for a random seed, so the first ``num_files``
    form a uniform sample without replacement; the same seed and manifest give
    the same subset.  A run's manifest is one year's listing, so the window
    per run is bounded by the size of a yearly listing.
    """
    valid = validate_run_requests(run_requests, pages).where("valid").select("run_id")
    runs = run_requests.join(valid, "run_id", "left_semi").select("run_id", "num_files", "seed")
    manifest = file_manifest(run_requests, pages).join(runs, "run_id")
    order = Window.partitionBy("run_id").orderBy(sample_key(F.col("seed"), F.col("url")), "url")
    return (
        manifest.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= F.col("num_files"))
        .select("run_id", "url", "file_name")
    )


def host_files(station_files: DataFrame) -> DataFrame:
    """What the host answers per normalized address: one row per address, the latest answer."""
    latest = Window.partitionBy("norm_url").orderBy(F.col("served_at").desc(), F.col("file_id").desc())
    return (
        station_files.select("file_id", "url", "http_status", "served_at", listings.normalized_url(F.col("url")).alias("norm_url"))
        .withColumn("k", F.row_number().over(latest))
        .where(F.col("k") == 1)
        .select("norm_url", "file_id", "http_status")
    )


def lines_of(file_lines: DataFrame, file_ids: DataFrame) -> DataFrame:
    """Stored lines of the given files.  Only the ids go to every task; the lines stay where they are read."""
    return file_lines.join(F.broadcast(file_ids), "file_id", "left_semi").select("file_id", "line_no", "line")


def fetch_results(samples: DataFrame, station_files: DataFrame) -> DataFrame:
    """Status, success flag and error per sampled address, without content."""
    answers = host_files(station_files)
    status = F.coalesce(F.col("http_status"), F.lit(404))
    ok = (status == 200) & F.col("file_name").isNotNull()
    error = (
        F.when(ok, F.lit(None))
        .when(status != 200, F.concat(F.lit("http "), status.cast("string")))
        .otherwise(F.lit("bad file name"))
    )
    return (
        samples.select("run_id", "url", "file_name")
        .distinct()
        .withColumn("norm_url", listings.normalized_url(F.col("url")))
        .join(answers, "norm_url", "left")
        .select("run_id", "url", "file_name", "file_id", status.alias("status"), ok.alias("ok"), error.alias("error"))
    )


def fetch_station_files(
    samples: DataFrame, station_files: DataFrame, file_lines: DataFrame
) -> DataFrame:
    """Fetch each sampled address once per run: content, status and error.

    Only the sampled files' lines are read (a semi join on their ids); failed
    fetches are kept with their error and no content.
    """
    fetched = fetch_results(samples, station_files)
    wanted = fetched.where("ok").select("file_id").distinct()
    # Texts stay compressed until they are where they belong.
    text = packed_text(lines_of(file_lines, wanted), "file_id")
    joined = whole_texts(fetched.join(text, "file_id", "left"), "run_id", "url", "file_name")
    content = F.when(F.col("ok"), F.coalesce(F.col("content"), F.lit("")))
    return joined.select(
        "run_id", "url", "file_name", "status", "ok", "error",
        F.octet_length(content).cast("long").alias("n_bytes"),
        content.alias("content"),
    )


def archive_path(archive_dir: F.Column, year: F.Column) -> F.Column:
    return F.concat(F.coalesce(archive_dir, F.lit(DEFAULT_ARCHIVE_DIR)), F.lit("/"), year.cast("string"), F.lit(".zip"))


def acquisition_plan(run_requests: DataFrame, pages: DataFrame, station_files: DataFrame) -> DataFrame:
    """Per sampled file of a valid run: fetch outcome and the archive it goes to."""
    samples = sample_files(run_requests, pages)
    fetched = fetch_results(samples, station_files)
    runs = run_requests.select("run_id", "year", "archive_dir", "requested_at")
    return fetched.join(runs, "run_id").select(
        "run_id", "year", "url", "file_name", "file_id", "status",
        F.col("ok").alias("packed"), "error",
        F.when(F.col("ok"), archive_path(F.col("archive_dir"), F.col("year"))).alias("archive_path"),
        "requested_at",
    )


def publish_run_archives(plan: DataFrame, file_lines: DataFrame, publish_root: str) -> DataFrame:
    """Write each archive path's final state under ``publish_root``.

    Runs replace the archive at their path in ``requested_at`` order (ties by
    ``run_id``), so only the last run with a fetched file at each path decides
    its content; that run's files are written once, each at the archive root
    under its file name.  Of files of one name, the second is written as
    ``copy-2-<name>`` and so on.  Returns the published archives.
    """
    packed = plan.where("packed")
    last = Window.partitionBy("archive_path").orderBy(F.col("requested_at").desc(), F.col("run_id").desc())
    winners = (
        packed.select("archive_path", "run_id", "requested_at").distinct()
        .withColumn("k", F.row_number().over(last)).where("k = 1").select("archive_path", "run_id")
    )
    files = packed.join(winners, ["archive_path", "run_id"])
    return write_run_archives(files.withColumn("archive", F.regexp_replace("archive_path", "^/+", "")), file_lines, publish_root)


def write_run_archives(files: DataFrame, file_lines: DataFrame, root: str) -> DataFrame:
    """Write the files (``archive, file_name, file_id``) as zip archives below ``root``.

    Of files of one name, the second is written as ``copy-2-<name>`` and so on.
    """
    same_name = F.row_number().over(Window.partitionBy("archive", "file_name").orderBy("file_id", "url"))
    members = files.withColumn("k", same_name).select(
        "archive",
        F.when(F.col("k") == 1, F.col("file_name"))
        .otherwise(F.concat(F.lit("copy-"), "k", F.lit("-"), "file_name")).alias("member"),
        "file_id",
    )
    text = set_aside(packed_text(lines_of(file_lines, members.select("file_id").distinct()), "file_id"))
    return write_zip_archives(members.join(text, "file_id", "left"), root)


def acquire_archives(
    spark: SparkSession, data_dir: str, publish_root: str | None = None
) -> DataFrame:
    """Run the whole fetch job for every request in the run table.

    When ``publish_root`` is given, archives are written below it (a run's
    ``archive_dir`` is taken relative to that root) and published by atomic
    rename; rerunning rewrites the same archives.  Returns one row per sampled
    file with its fetch outcome and archive path.
    """
    t = Tables(spark, data_dir)
    plan = acquisition_plan(t.run_requests, t.listing_pages, t.station_files)
    if publish_root is not None:
        manifest = os.path.join(publish_root, "_published")
        publish_run_archives(plan, t.file_lines, publish_root).write.mode("overwrite").parquet(manifest)
    return plan.drop("file_id", "requested_at")


def run_acquire_summary(run_requests: DataFrame, pages: DataFrame, station_files: DataFrame) -> DataFrame:
    """Per run request: validity and, for valid runs, sampled, fetched and failed counts and the archive path."""
    checks = validate_run_requests(run_requests, pages)
    per_run = acquisition_plan(run_requests, pages, station_files).groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_sampled"),
        F.sum(F.col("packed").cast("int")).cast("int").alias("n_ok"),
        F.sum((~F.col("packed")).cast("int")).cast("int").alias("n_failed"),
        F.max("archive_path").alias("archive_path"),
    )
    joined = checks.join(per_run, "run_id", "left")
    valid = F.col("valid")
    return joined.select(
        "run_id", "valid", "problem",
        F.when(valid, F.coalesce("n_sampled", F.lit(0))).alias("n_sampled"),
        F.when(valid, F.coalesce("n_ok", F.lit(0))).alias("n_ok"),
        F.when(valid, F.coalesce("n_failed", F.lit(0))).alias("n_failed"),
        F.when(valid, F.col("archive_path")).alias("archive_path"),
    )


def dead_links(pages: DataFrame, station_files: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Data links that the host does not serve with status 200, with the best status seen."""
    urls = listings.listing_urls(pages, base_url).withColumn("norm_url", listings.normalized_url(F.col("url")))
    per_link = urls.groupBy("year", "url", "norm_url").agg(F.count_distinct("page_id").alias("n_pages"))
    answers = station_files.select(
        listings.normalized_url(F.col("url")).alias("norm_url"), "http_status"
    ).groupBy("norm_url").agg(
        F.max("http_status").alias("status"),
        F.max((F.col("http_status") == 200).cast("int")).alias("served"),
    )
    return (
        per_link.join(answers, "norm_url", "left")
        .where(F.coalesce(F.col("served"), F.lit(0)) == 0)
        .select("year", "url", "status", "n_pages")
    )


def listing_year_inventory(pages: DataFrame, station_files: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Per listed year: pages, snapshots, distinct data links and dead ones."""
    page_counts = pages.groupBy("year").agg(
        F.count_distinct("page_url").alias("n_pages"), F.count(F.lit(1)).alias("n_snapshots")
    )
    link_counts = listings.listing_urls(pages, base_url).groupBy("year").agg(F.count_distinct("url").alias("n_links"))
    dead = dead_links(pages, station_files, base_url).groupBy("year").agg(F.count(F.lit(1)).alias("n_dead"))
    return (
        page_counts.join(link_counts, "year", "left")
        .join(dead, "year", "left")
        .select(
            "year", "n_pages", "n_snapshots",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("n_dead", F.lit(0)).alias("n_dead"),
        )
    )


def pack_plan(station_files: DataFrame, file_lines: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """Assign each successfully served file to a bucket archive of its year.

    A name's k-th file of a year goes to the k-th group of buckets, so equal
    member names never share an archive; within a group, files fill buckets of
    ``ARCHIVE_MEMBER_LIMIT`` in name order, numbered on from the group before.
    Archives are named ``<year>-v<version>-b<bucket>.zip``; ``versions``
    (``year, version``) sets the version per year, 1 where it is not given.
    """
    files = served_files(station_files).select(
        "file_id", year_folder("url").alias("year"), listings.file_name(F.col("url")).alias("member")
    ).where(F.col("year").isNotNull() & F.col("member").isNotNull())
    nth_name = F.row_number().over(Window.partitionBy("year", "member").orderBy("file_id"))
    placed = files.withColumn("k", nth_name)
    slot = F.row_number().over(Window.partitionBy("year", "k").orderBy("member", "file_id")) - 1
    groups = placed.groupBy("year", "k").agg(F.ceil(F.count("*") / ARCHIVE_MEMBER_LIMIT).alias("buckets"))
    earlier = Window.partitionBy("year").orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("year", "k", F.coalesce(F.sum("buckets").over(earlier), F.lit(0)).alias("first_bucket"))
    bucket = F.col("first_bucket") + F.floor(slot / ARCHIVE_MEMBER_LIMIT)
    sizes = (
        file_lines.join(files.select("file_id"), "file_id", "left_semi")
        # Copies of a line are told by its digest, so that no text is moved to count bytes.
        .select("file_id", line_chunk().alias("chunk"), "line_no", F.octet_length("line").alias("length"), F.xxhash64("line"))
        .repartition(tasks_for_lines(file_lines), "file_id", "chunk").distinct()
        .groupBy("file_id").agg(F.sum(F.col("length") + 1).alias("n_bytes"))
    )
    if versions is not None:
        placed = placed.join(F.broadcast(versions.select("year", "version")), "year", "left")
    else:
        placed = placed.withColumn("version", F.lit(None).cast("int"))
    return (
        placed.join(groups, ["year", "k"]).withColumn("bucket", bucket)
        .withColumn(
            "archive",
            F.format_string(
                "%d-v%d-b%04d.zip", F.col("year"), F.coalesce(F.col("version"), F.lit(1)), F.col("bucket").cast("int")
            ),
        )
        .join(sizes, "file_id", "left")
        .select("file_id", "year", "member", "archive", F.coalesce("n_bytes", F.lit(0)).cast("long").alias("n_bytes"))
    )


def next_versions(spark: SparkSession, root: str) -> DataFrame:
    """``year, version`` one above the highest version already published per year under ``root/lcd``.

    Publishing a changed year under the next version keeps every published
    name immutable: readers, file streams included, never see a name reused
    for other content.  Years with nothing published are absent (version 1).
    """
    files, base = fs.FileSystem.from_uri(root)
    listed = files.get_file_info(fs.FileSelector(f"{base}/lcd", recursive=True, allow_not_found=True))
    versions: dict[int, int] = {}
    for info in listed:
        if m := re.search(r"/(\d+)/\1-v(\d+)-b\d+\.zip$", info.path):
            versions[int(m[1])] = max(versions.get(int(m[1]), 0), int(m[2]) + 1)
    return spark.createDataFrame(sorted(versions.items()), "year int, version int")


def publish_packed(plan: DataFrame, file_lines: DataFrame, root: str) -> DataFrame:
    """Write the archives of a pack plan as ``<root>/lcd/<year>/<archive>``, each by atomic rename.

    Names carry year, version and bucket and are never reused for other
    content, so readers (including file streams) can rely on them.  The list
    of published archives is written beside them and returned from there.
    """
    members = plan.select(
        "file_id",
        "member",
        F.concat(F.lit("lcd/"), F.col("year").cast("string"), F.lit("/"), "archive").alias("archive"),
    )
    text = set_aside(packed_text(lines_of(file_lines, plan.select("file_id")), "file_id"))
    manifest = os.path.join(root, "_published")
    write_zip_archives(members.join(text, "file_id", "left"), root).write.mode("overwrite").parquet(manifest)
    return plan.sparkSession.read.parquet(manifest)


def pack_archives(station_files: DataFrame, file_lines: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Pack the served files of each year into bounded zip archives; write them when ``out_dir`` is given.

    Files that can't be packed are then listed in the table ``_left_out`` beside them.
    """
    plan = pack_plan(station_files, file_lines)
    if out_dir is not None:
        publish_packed(plan, file_lines, out_dir)
        files_left_out(station_files).write.mode("overwrite").parquet(os.path.join(out_dir, "_left_out"))
    return plan


def files_left_out(station_files: DataFrame) -> DataFrame:
    """Served files that no archive can hold, with the reason: no year folder or no plain file name in their address."""
    reason = F.when(year_folder("url").isNull(), "no year folder").when(listings.file_name(F.col("url")).isNull(), "bad file name")
    return served_files(station_files).select("file_id", "url", reason.alias("reason")).where("reason is not null")


def fetch_listing_pages(run_requests: DataFrame, pages: DataFrame) -> DataFrame:
    """The latest served snapshot of each listing page of each well-formed run's year.

    The host's listing folder for a run is ``<base>/<year>/``; a page belongs to
    it when its address, with scheme and host case ignored, starts there.
    """
    runs = _checked_runs(run_requests).where(F.col("param_problem").isNull()).select(
        "run_id", "year",
        F.concat(listings.normalized_url(F.regexp_replace("base_url", "/+$", "")), F.lit("/"), F.col("year").cast("string"), F.lit("/")).alias("folder"),
    )
    latest = Window.partitionBy("page_url").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    current = pages.withColumn("k", F.row_number().over(latest)).where("k = 1").select(
        "page_id", "year", "page_url", "fetched_at", "html", listings.normalized_url(F.col("page_url")).alias("norm")
    )
    return runs.join(current, "year").where(F.col("norm").startswith(F.col("folder"))).select(
        "run_id", "year", "page_id", "page_url", "fetched_at", "html"
    )


RUN_SCHEMA = (
    "run_id bigint, requested_at timestamp_ntz, base_url string, year int, num_files int, "
    "required_fields string, seed bigint, archive_dir string"
)


def acquire(
    spark: SparkSession,
    pages: DataFrame,
    station_files: DataFrame,
    file_lines: DataFrame,
    *,
    base_url: str,
    year: int,
    num_files: int,
    seed: int = 0,
    archive_dir: str = DEFAULT_ARCHIVE_DIR,
    publish_root: str,
) -> DataFrame:
    """Run the fetch job for one request: validate, sample, fetch, publish ``<archive_dir>/<year>.zip``.

    Returns the per-file outcome; an invalid request raises ``ValueError``
    naming the failed check.
    """
    import datetime as dt

    run = spark.createDataFrame(
        [(1, dt.datetime.now(), base_url, year, num_files, None, seed, archive_dir)], RUN_SCHEMA
    )
    problem = validate_run_requests(run, pages).select("problem").first().problem
    if problem is not None:
        raise ValueError(f"run cannot fetch: {problem}")
    plan = acquisition_plan(run, pages, station_files)
    manifest = os.path.join(publish_root, "_published")
    publish_run_archives(plan, file_lines, publish_root).write.mode("overwrite").parquet(manifest)
    return plan.drop("file_id", "requested_at", "run_id")
