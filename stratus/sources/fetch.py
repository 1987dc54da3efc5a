"""Fetching files by address on executors, and reading saved pages and CSV folders.

The fetcher is the one place that talks to a remote host.  It runs in
Arrow-batched Python on executors over a table of addresses, with a timeout,
one retry and an error column instead of failing the job; the number of
partitions caps how many requests run at once.  A recomputed plan would fetch
again, so callers write the result once and read it back.
"""

from __future__ import annotations

import urllib.error
import urllib.request
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.values import local_time, month_label
from stratus.schema import HOURLY_COLUMNS, lcd_ddl
from stratus.sources.station_lines import IDENTITY_FIELDS, typed_measures

FETCH_SCHEMA = "url string, file_name string, status int, ok boolean, error string, n_bytes bigint, content binary"


def _fetch_one(url: str, timeout: float, retries: int) -> tuple[int | None, bytes | None, str | None]:
    last_error = None
    for _ in range(retries + 1):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                status = getattr(resp, "status", None) or 200
                return status, resp.read(), None
        except urllib.error.HTTPError as exc:
            return exc.code, None, f"http {exc.code}"
        except (urllib.error.URLError, OSError, ValueError) as exc:
            last_error = f"{type(exc).__name__}: {exc}"
    status = 404 if last_error and ("No such file" in last_error or "not found" in last_error.lower()) else None
    return status, None, last_error


def _fetcher(timeout: float, retries: int):
    schema = pa.schema(
        [("url", pa.string()), ("file_name", pa.string()), ("status", pa.int32()), ("ok", pa.bool_()),
         ("error", pa.string()), ("n_bytes", pa.int64()), ("content", pa.binary())]
    )

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {name: [] for name in schema.names}
            for url, name in zip(batch.column("url").to_pylist(), batch.column("file_name").to_pylist()):
                if name is None:
                    status, body, error = None, None, "bad file name"
                else:
                    status, body, error = _fetch_one(url, timeout, retries)
                ok = error is None and status == 200
                out["url"].append(url)
                out["file_name"].append(name)
                out["status"].append(status)
                out["ok"].append(ok)
                out["error"].append(None if ok else (error or f"http {status}"))
                out["n_bytes"].append(len(body) if ok else None)
                out["content"].append(body if ok else None)
            yield pa.RecordBatch.from_pydict(out, schema=schema)

    return fetch


def fetch_urls(addresses: DataFrame, *, timeout: float = 30.0, retries: int = 1, parallel: int = 32) -> DataFrame:
    """Fetch each distinct ``(url, file_name)`` once; at most ``parallel`` requests run at a time.

    A NULL ``file_name`` (a name that is not a plain file name) is not fetched
    and gets the error ``bad file name``.  Supports ``http``, ``https`` and
    ``file`` addresses.
    """
    wanted = addresses.select("url", "file_name").distinct().repartition(parallel, "url")
    return wanted.mapInArrow(_fetcher(timeout, retries), FETCH_SCHEMA)


def save_pages(pages: DataFrame, folder: str) -> None:
    """Write each page's html, unchanged, as ``<page_id>/<year>.html`` below ``folder``; pages without html get no file.

    ``folder`` is a path or an address that every executor can reach.  A file
    appears under its name only when it is whole, so a repeated task does no harm.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for page_id, year, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                files.create_dir(f"{root}/{page_id}")
                part = f"{root}/{page_id}/.{year}-{uuid.uuid4().hex}"
                with files.open_output_stream(part) as out:
                    out.write(html)
                files.move(part, f"{root}/{page_id}/{year}.html")
            yield pa.RecordBatch.from_arrays([batch.column(0)], ["page_id"])

    stored = pages.where("html is not null").select(F.col("page_id").cast("bigint"), "year", F.col("html").cast("binary"))
    stored.mapInArrow(write, "page_id bigint").write.format("noop").mode("overwrite").save()


def read_saved_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Saved listing pages (``<year>.html``) as ``page_id, year, page_url, html``; one row per whole file.

    ``folder`` may hold wildcards, such as ``pages/*`` for a folder per page.
    Spark's table readers skip empty files; this one gives them an empty text.
    """
    pages = spark.createDataFrame(spark.sparkContext.wholeTextFiles(folder), "page_url string, html string")
    year = F.regexp_extract("page_url", r"/(\d{4})[^/]*$", 1).try_cast("int")
    return pages.select(F.xxhash64("page_url").alias("page_id"), year.alias("year"), "page_url", "html")


def read_station_csv(spark: SparkSession, path: str) -> DataFrame:
    """Station CSV files under ``path`` as raw LCD rows, one per report.

    Every column is a nullable string, empty text is NULL, doubled quotes are
    escapes.  Each file's header is checked against the standard column order
    (a file with swapped names fails the read), and header rows repeated inside
    a file are dropped.  ``source`` names the file a row came from.
    """
    raw = (
        spark.read.schema(lcd_ddl())
        .option("header", True)
        .option("escape", '"')
        .option("enforceSchema", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return raw.where(~F.col("LATITUDE").eqNullSafe("LATITUDE")).withColumn("source", F.col("_metadata.file_path"))


def csv_observations(raw: DataFrame, measures=HOURLY_COLUMNS) -> DataFrame:
    """Typed observation rows (as in ``clean_observations``) from raw LCD rows read from CSV."""
    idents = [F.col(src).alias(dst) for src, dst in IDENTITY_FIELDS.items()]
    base = raw.select("source", *idents, *[F.col(c) for c in measures])
    obs_time = local_time("date")
    return base.select(
        "source", "station", "date", "lat", "lon", "report_type",
        obs_time.alias("obs_time"), month_label(obs_time).alias("month"),
        *typed_measures(base, measures),
    )


def fetch_index_pages(years: DataFrame, base_url: str, page: str = "", **options) -> DataFrame:
    """Fetch the listing page ``<base>/<year>/<page>`` of each year into a page table.

    Returns ``page_id, year, page_url, fetched_at, html`` plus ``status`` and
    ``error``; a failed fetch keeps its row with NULL html.
    """
    base = F.regexp_replace(F.lit(base_url), "/+$", "")
    urls = years.select(
        "year", F.concat(base, F.lit("/"), F.col("year").cast("string"), F.lit("/"), F.lit(page)).alias("url")
    ).distinct()
    fetched = fetch_urls(urls.withColumn("file_name", F.lit(page or "index")), **options)
    return urls.join(fetched, "url").select(
        F.xxhash64("url").alias("page_id"), "year", F.col("url").alias("page_url"),
        F.localtimestamp().alias("fetched_at"), F.col("content").cast("string").alias("html"), "status", "error",
    )
