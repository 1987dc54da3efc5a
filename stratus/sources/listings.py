"""Yearly listing pages of the file host and the data-file links on them.

Link extraction is a pair of JVM regular expressions over the page text, so a
table of crawled pages is processed in one narrow pass.  Comments and script
bodies are removed first because an HTML parser does not treat them as markup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text an HTML parser does not read as markup: comments and script bodies.
NON_MARKUP = r"(?is)<!--.*?-->|<script\b.*?</script\s*>"
# The first href attribute of an <a> tag.  Attributes before it are read whole, so that a quoted
# value can hold ">" or "href="; the next one may follow a closing quote directly.
_VALUE = r"""(?:"[^"]*"|'[^']*'|(?!["'])[^\s>]*)"""
_OTHER = rf"""(?!href[\s/=>])[^\s/>][^\s/=>]*+(?:\s*+=++\s*+{_VALUE})?+[\s/]*+"""
ANCHOR_HREF = rf"""(?is)<a[\s/]++(?:{_OTHER})*+href(?=[\s/=>])(?:\s*+=++\s*+({_VALUE}))?+"""
# Where a table row begins (the next piece keeps its tag) or ends; any tag; a listing's times.
TABLE_ROW = r"(?i)(?=<tr\b)|</(?:tr|table)\s*>"
TAG = r"""<(?:"[^"]*"|'[^']*'|[^'">])*>"""
WRITTEN_TIME = r"\d{4}-\d\d-\d\d \d\d:\d\d"
# Basic character entities decoded in attribute values (&amp; last, so it decodes once).
ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&"))

DATA_LINK_MARKER = ".csv"


def _unquote(value: Column) -> Column:
    quoted = value.startswith('"') | value.startswith("'")
    return F.when(quoted, F.substr(value, F.lit(2), F.length(value) - 2)).otherwise(value)


def decode_entities(value: Column) -> Column:
    for entity, char in ENTITIES:
        value = F.replace(value, F.lit(entity), F.lit(char))
    return value


def listing_page_links(pages: DataFrame) -> DataFrame:
    """Every anchor's href on each page, numbered from 0 in document order."""
    markup = F.regexp_replace(F.col("html"), NON_MARKUP, "")
    hrefs = F.regexp_extract_all(markup, F.lit(ANCHOR_HREF), 1)
    return pages.select("page_id", "year", F.posexplode(hrefs).alias("pos", "raw")).select(
        "page_id", "year", F.col("pos").cast("int").alias("pos"), decode_entities(_unquote(F.col("raw"))).alias("href")
    )


def dated_links(pages: DataFrame) -> DataFrame:
    """Every anchor's href (``page_id, year, href``) with ``modified``, the first time in the text of its table row.

    The time is written ``YYYY-MM-DD HH:MM``; it is NULL if the row has none or the
    first isn't a real time, and for a link outside a table row.
    """
    markup = F.regexp_replace(F.col("html"), NON_MARKUP, "")
    pieces = pages.select("page_id", "year", F.explode(F.split(markup, TABLE_ROW)).alias("piece"))
    written = F.regexp_extract(F.regexp_replace("piece", TAG, ""), WRITTEN_TIME, 0)
    modified = F.when(F.col("piece").rlike(r"(?i)^<tr\b") & (written != ""), written.try_cast("timestamp_ntz"))
    found = pieces.select("page_id", "year", modified.alias("modified"), F.explode(F.regexp_extract_all("piece", F.lit(ANCHOR_HREF), 1)).alias("raw"))
    return found.select("page_id", "year", decode_entities(_unquote(F.col("raw"))).alias("href"), "modified")


def data_file_links(links: DataFrame, marker: str = DATA_LINK_MARKER) -> DataFrame:
    """Links whose target contains ``marker`` (case-sensitive), repeats kept."""
    return links.where(F.col("href").contains(marker))


def file_url(base_url: Column, year: Column, href: Column) -> Column:
    """``<base without trailing slashes>/<year>/<href>``: one slash whatever the base ends with."""
    return F.concat_ws("/", F.regexp_replace(base_url, "/+$", ""), year.cast("string"), href)


def file_name(url: Column) -> Column:
    """Last path segment, percent-decoded; NULL when it is not a plain name.

    ``+`` and any ``%`` without two hex digits stay as they are; bytes that are not
    UTF-8 become U+FFFD.
    """
    segment = F.replace(F.substring_index(url, "/", -1), F.lit("+"), F.lit("%2B"))
    decoded = F.try_url_decode(F.regexp_replace(segment, "%(?![0-9A-Fa-f]{2})", "%25"))
    unsafe = decoded.contains("/") | decoded.contains("\\") | decoded.isin(".", "..")
    return F.when(~unsafe, decoded)


def normalized_url(url: Column) -> Column:
    """Address with scheme and host lower-cased, the rest unchanged, for lookups."""
    parts = r"^([A-Za-z][A-Za-z0-9+.-]*://[^/]*)(.*)$"
    head = F.regexp_extract(url, parts, 1)
    return F.when(head != "", F.concat(F.lower(head), F.regexp_extract(url, parts, 2))).otherwise(url)


def listing_urls(pages: DataFrame, base_url: str) -> DataFrame:
    """``(year, url, page_id)`` of every data link on the pages, addressed under ``base_url``."""
    links = data_file_links(listing_page_links(pages))
    return links.select("year", file_url(F.lit(base_url), F.col("year"), F.col("href")).alias("url"), "page_id")


def listing_snapshot_changes(pages: DataFrame) -> DataFrame:
    """Data links added and removed between consecutive snapshots of the same listing page."""
    from pyspark.sql import Window

    hrefs = (
        data_file_links(listing_page_links(pages))
        .groupBy("page_id")
        .agg(F.collect_set("href").alias("hrefs"))
    )
    order = Window.partitionBy("page_url").orderBy("fetched_at", "page_id")
    snaps = (
        pages.select("page_id", "page_url", "fetched_at")
        .join(hrefs, "page_id", "left")
        .withColumn("hrefs", F.coalesce("hrefs", F.array().cast("array<string>")))
        .withColumn("prev_page_id", F.lag("page_id").over(order))
        .withColumn("prev_hrefs", F.lag("hrefs").over(order))
    )
    return snaps.where(F.col("prev_page_id").isNotNull()).select(
        "page_id",
        "page_url",
        "prev_page_id",
        F.size(F.array_except("hrefs", "prev_hrefs")).cast("int").alias("added"),
        F.size(F.array_except("prev_hrefs", "hrefs")).cast("int").alias("removed"),
    )
