"""Data-quality reports over served station files.

These jobs explain what the analysis drops, merges or counts twice: bad
lines, repeated reports, flagged measure texts, mirrored files and coordinate
texts that split or merge sites.  They are written to stay balanced when one
file or one site holds a large share of all lines: grouping keys are
fine-grained or partially aggregated, and per-file ordering questions are
answered in bounded chunks instead of one window over a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.csv import is_malformed, parse_lcd
from stratus.functions.values import (
    WHITE_SPACE,
    is_blank,
    is_header_line,
    is_number,
    lenient_number,
    local_time,
    strip_carriage_return,
)
from stratus.schema import HOURLY_COLUMNS, LCD_COLUMNS, field_name
from stratus.sources import station_lines as sl
from stratus.sources.tables import fence

# Lines per chunk when a per-file running maximum is computed in two phases.
ORDER_CHUNK = 1 << 16


def quarantine_bad_lines(station_files: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Every non-blank, non-header served line that cannot enter the analysis, with the first reason.

    Reasons, in order: ``bad_header`` (its file lacks the standard header),
    ``malformed`` (too many fields or an unclosed quote), ``bad_date`` (DATE is
    not a real local time).  ``line`` is the stored text.  Redelivered copies are
    removed among the bad lines only, so good lines are never shuffled.
    """
    good = sl.header_ok_files(file_lines).distinct().withColumn("header_ok", F.lit(True))
    lines = (
        sl.served_lines(station_files, file_lines)
        .where(~is_blank("line") & ~is_header_line("line"))
        .select("file_id", "line_no", "line")
    )
    text = strip_carriage_return("line")
    date = parse_lcd(text, "`STATION` STRING, `DATE` STRING")["DATE"]
    reason = (
        F.when(F.col("header_ok").isNull(), F.lit("bad_header"))
        .when(is_malformed(text), F.lit("malformed"))
        .when(local_time(date).isNull(), F.lit("bad_date"))
    )
    return (
        lines.join(good, "file_id", "left")
        .select("file_id", "line_no", reason.alias("reason"), "line")
        .where(F.col("reason").isNotNull())
        .distinct()
    )


def redelivered_line_chunks(file_lines: DataFrame) -> DataFrame:
    """``(file_id, line_no)`` positions stored more than once, with how many rows each has."""
    return (
        file_lines.groupBy("file_id", "line_no")
        .agg(F.count(F.lit(1)).cast("int").alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def duplicate_observation_lines(lines: DataFrame) -> DataFrame:
    """Report texts repeated at two or more positions of the same file.

    ``lines`` may hold redelivered copies of a position.  Candidates are found on a
    64-bit hash of the text, so the wide shuffle carries ``(file_id, hash, line_no)``
    only; the few candidate groups are then regrouped on the exact text, which keeps
    the answer exact under collisions.
    """
    hashed = lines.select("file_id", "line_no", "line", F.xxhash64("line").alias("h"))
    candidates = (
        hashed.groupBy("file_id", "h")
        .agg(F.min("line_no").alias("first"), F.max("line_no").alias("last"))
        .where(F.col("first") < F.col("last"))
        .select("file_id", "h")
    )
    return (
        hashed.join(candidates, ["file_id", "h"], "left_semi")
        .select("file_id", "line_no", "line")
        .distinct()
        .groupBy("file_id", "line")
        .agg(F.count(F.lit(1)).cast("int").alias("n_copies"), F.min("line_no").alias("first_line_no"))
        .where(F.col("n_copies") > 1)
    )


def flag_kind(text: F.Column) -> F.Column:
    """Kind of a measure text that does not read as a number; NULL for numbers."""
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    number = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
    return (
        F.when(text.isNull(), F.lit("empty"))
        .when(is_number(text), F.lit(None))
        .when(t.rlike(f"^{number}s$"), F.lit("suspect"))
        .when(t == "T", F.lit("trace"))
        .when(t == "M", F.lit("missing"))
        .when(t == "*", F.lit("star"))
        .when((t == "VRB") | t.rlike(f"^{number}V$"), F.lit("variable"))
        .otherwise(F.lit("other"))
    )


def flagged_value_census(lines: DataFrame) -> DataFrame:
    """Per hourly measure and kind of flag, how many texts read as missing and how many distinct ones."""
    long = lines.select(
        F.inline(
            F.array(*[F.struct(F.lit(field_name(c)).alias("field"), F.col(c).alias("text")) for c in HOURLY_COLUMNS])
        )
    ).withColumn("kind", flag_kind(F.col("text")))
    # Count per distinct text first (partially aggregated, few distinct flag
    # texts), then roll up per kind: no expand of the sixteen-fold rows.
    per_text = long.where(F.col("kind").isNotNull()).groupBy("field", "kind", "text").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_text.groupBy("field", "kind").agg(
        F.sum("n").alias("n"), F.count("text").alias("n_distinct")
    )


def station_file_coverage(observations: DataFrame, station_files: DataFrame) -> DataFrame:
    """Per file: station, year folder, report span, row count and share of rows with each default measure."""
    per_station = (
        observations.where(F.col("station").isNotNull())
        .groupBy("file_id", "station")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("file_id")
        .agg(F.min_by("station", F.struct(-F.col("n"), F.col("station"))).alias("station"))
    )
    stats = observations.groupBy("file_id").agg(
        F.min("obs_time").alias("first_time"),
        F.max("obs_time").alias("last_time"),
        F.count(F.lit(1)).alias("n_rows"),
        (F.count("DryBulbTemperature") / F.count(F.lit(1))).alias("dry_share"),
        (F.count("WetBulbTemperature") / F.count(F.lit(1))).alias("wet_share"),
        (F.count("WindSpeed") / F.count(F.lit(1))).alias("wind_share"),
    )
    years = station_files.select("file_id", sl.year_folder("url").alias("year"))
    return (
        stats.join(per_station, "file_id", "left")
        .join(years, "file_id", "left")
        .select("file_id", "year", "station", "first_time", "last_time", "n_rows", "dry_share", "wet_share", "wind_share")
    )


def late_observation_lines(observations: DataFrame, station_files: DataFrame) -> DataFrame:
    """Reports out of time order within their file, or dated outside the file's year folder.

    "Out of order" needs the latest time among all earlier lines of the file.
    It is computed in two phases so that no task holds a whole file: the
    maximum per chunk of ``ORDER_CHUNK`` lines, a running maximum over the few
    chunk rows of each file, and a running maximum inside each chunk.
    """
    rows = observations.where(F.col("obs_time").isNotNull()).select(
        "file_id", "line_no", "obs_time", F.floor(F.col("line_no") / ORDER_CHUNK).alias("chunk")
    )
    before_chunk = (
        rows.groupBy("file_id", "chunk")
        .agg(F.max("obs_time").alias("chunk_max"))
        .withColumn(
            "prior_max",
            F.max("chunk_max").over(
                Window.partitionBy("file_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select("file_id", "chunk", "prior_max")
    )
    within = F.max("obs_time").over(
        Window.partitionBy("file_id", "chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    )
    years = station_files.select("file_id", sl.year_folder("url").alias("folder_year"))
    flagged = (
        rows.withColumn("within_max", within)
        .join(before_chunk, ["file_id", "chunk"])
        .join(years, "file_id", "left")
        .select(
            "file_id",
            "line_no",
            "obs_time",
            F.coalesce(F.greatest("prior_max", "within_max") > F.col("obs_time"), F.lit(False)).alias("out_of_order"),
            F.coalesce(F.year("obs_time") != F.col("folder_year"), F.lit(False)).alias("other_year"),
        )
    )
    return flagged.where(F.col("out_of_order") | F.col("other_year"))


def content_fingerprints(station_files: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Order-sensitive fingerprint of each served file's content, without assembling the content.

    Each distinct ``(line_no, line)`` contributes two independent 64-bit hashes;
    their exact decimal sums, the line count and the byte count identify the
    content.  Redelivered copies are removed on the hashes, so no text is shuffled.
    """
    hashes = file_lines.select(
        "file_id",
        "line_no",
        (F.octet_length("line") + 1).alias("n"),
        F.xxhash64("line_no", "line").alias("h1"),
        F.xxhash64(F.lit("content"), "line", "line_no").alias("h2"),
    )
    # The fence keeps the join with the served files above the distinct, which
    # then spreads the lines of one large file over all tasks.
    return sl.served_lines(station_files, fence(hashes.distinct())).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("n").alias("n_bytes"),
        F.sum(F.col("h1").cast("decimal(38,0)")).alias("h1"),
        F.sum(F.col("h2").cast("decimal(38,0)")).alias("h2"),
    )


def mirror_files(station_files: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Served files whose content equals that of another served file."""
    prints = sl.served_files(station_files).select("file_id").join(content_fingerprints(station_files, file_lines), "file_id", "left")
    prints = prints.withColumns({c: F.coalesce(c, F.lit(0)) for c in ("n_lines", "n_bytes", "h1", "h2")})
    key = ["n_lines", "n_bytes", "h1", "h2"]
    groups = prints.groupBy(*key).agg(
        F.min("file_id").alias("group_id"), F.count(F.lit(1)).cast("int").alias("n_files")
    ).where(F.col("n_files") > 1)
    return (
        prints.join(groups, key)
        .join(sl.served_files(station_files), "file_id")
        .select("file_id", "url", "group_id", "n_files")
    )


def colocated_stations(observations: DataFrame) -> DataFrame:
    """Location texts reported by two or more stations, with the sorted station list."""
    located = observations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    per_station = located.groupBy("lat", "lon", "station").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_station.groupBy("lat", "lon")
        .agg(
            F.count("station").cast("int").alias("n_stations"),
            F.sort_array(F.collect_list("station")).alias("stations"),
            F.sum("n").alias("n_rows"),
        )
        .where(F.col("n_stations") >= 2)
    )


def coordinate_text_variants(observations: DataFrame) -> DataFrame:
    """Numeric sites written in two or more coordinate text forms (``40.5`` and ``40.50``)."""
    located = observations.select(
        "lat", "lon", lenient_number("lat").alias("y"), lenient_number("lon").alias("x")
    ).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    per_text = located.groupBy("y", "x", "lat", "lon").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_text.groupBy("y", "x")
        .agg(
            F.sort_array(F.collect_list(F.concat_ws(",", "lat", "lon"))).alias("texts"),
            F.sum("n").alias("n_rows"),
        )
        .where(F.size("texts") >= 2)
    )


def daily_summary_check(lines: DataFrame) -> DataFrame:
    """Summaries of day compared with the hourly temperatures of the same station and day.

    ``lines`` are parsed report lines with their stored ``line``; copies may be
    among them.  A summary is contradicted when an hourly reading lies outside its
    daily maximum or minimum; this is NULL, unless known to be so, where one of the
    four temperatures is missing.  Hourly readings are reduced to one row per station
    and day before the join, so a busy station weighs no more than another.
    """
    dated = lines.withColumn("day", local_time("date").cast("date")).where("station is not null and day is not null")
    degrees = lenient_number("HourlyDryBulbTemperature")
    hourly = dated.groupBy("station", "day").agg(F.max(degrees).alias("hourly_max"), F.min(degrees).alias("hourly_min"))
    bounds = {"daily_max": "DailyMaximumDryBulbTemperature", "daily_min": "DailyMinimumDryBulbTemperature"}
    width = max(LCD_COLUMNS.index(c) for c in bounds.values()) + 1
    fields = parse_lcd(strip_carriage_return("line"), ", ".join(f"`{c}` STRING" for c in LCD_COLUMNS[:width]))
    summaries = (
        dated.where(F.btrim("report_type", F.lit(WHITE_SPACE)) == "SOD")
        .select("file_id", "line_no", "station", "day", fields.alias("f"))
        .select("file_id", "line_no", "station", "day", *[lenient_number(F.col("f")[c]).alias(n) for n, c in bounds.items()])
        .distinct()
    )
    above, below = F.col("hourly_max") > F.col("daily_max"), F.col("hourly_min") < F.col("daily_min")
    return summaries.join(hourly, ["station", "day"], "left").select(
        "file_id", "line_no", "station", "day", "daily_max", "daily_min", "hourly_max", "hourly_min",
        (above | below).alias("contradicted"),
    )
