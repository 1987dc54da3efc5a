"""Station files as the host serves them: a file table plus one row per text line.

The functions here turn the raw ``station_files`` / ``file_lines`` tables into
the parsed observation lines every analysis starts from.  Two properties of
the raw data shape the plan:

* a run of lines can be delivered twice under the same ``(file_id, line_no)``;
  those copies must count once.  Deduplication runs *after* the lines are
  projected to the few columns a query needs, so the shuffle carries small
  rows rather than multi-kilobyte report lines.  Copies are identical, so a
  ``distinct`` over the projection is exact;
* only files served with status 200 and carrying the standard header enter
  the analysis.  Both are per-file facts joined back with a semi join, which
  Catalyst pushes below the deduplicating aggregate and AQE turns into a
  broadcast when the file list is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.csv import is_well_formed, parse_lcd, unquoted_text
from stratus.functions.values import (
    is_blank,
    is_header_line,
    lenient_number,
    local_time,
    month_label,
    strict_local_time,
    strip_carriage_return,
)
from stratus.schema import HOURLY_COLUMNS, LCD_COLUMNS, STANDARD_HEADER, field_name
from stratus.sources.tables import fence

# Columns of a station file that analyses read, with their output names.
IDENTITY_FIELDS = {
    "STATION": "station",
    "DATE": "date",
    "LATITUDE": "lat",
    "LONGITUDE": "lon",
    "REPORT_TYPE": "report_type",
}

# Every field read by the analyses lies within the first 24 columns, so lines
# are parsed against that prefix of the schema; the rest of a line is never
# converted.
PARSE_WIDTH = max(LCD_COLUMNS.index(c) for c in (*IDENTITY_FIELDS, *HOURLY_COLUMNS)) + 1


def year_folder(url: Column | str) -> Column:
    """Year folder of a file address: its second-to-last path segment, as an int."""
    u = F.col(url) if isinstance(url, str) else url
    return F.element_at(F.split(u, "/"), -2).try_cast("int")


def served_files(station_files: DataFrame) -> DataFrame:
    """Files the host served successfully (status 200)."""
    return station_files.where(F.col("http_status") == 200).select("file_id", "url")


def served_lines(station_files: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Raw lines of successfully served files (copies not yet removed)."""
    ids = served_files(station_files).select("file_id")
    return file_lines.join(ids, "file_id", "left_semi")


def header_ok_files(file_lines: DataFrame) -> DataFrame:
    """``file_id`` of files whose first line is exactly the standard header.

    Reads only line 1 of each file (the filter reaches the Parquet scan).  It
    yields one row per file, or two for a redelivered first line; callers use
    it against lines already restricted to served files, on the right side of
    a semi join (where repeated ids change nothing) or after a distinct, so it
    needs neither its own join to the served files nor a deduplicating shuffle.
    """
    first = file_lines.where(F.col("line_no") == 1).where(
        strip_carriage_return("line") == F.lit(STANDARD_HEADER)
    )
    return first.select("file_id")


def header_check_files(station_files: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Per served file with at least one line: header check and line counts.

    ``header_ok`` compares line 1 with the standard quoted header; ``n_lines``,
    ``n_headers`` (lines whose first field is STATION, line 1 included) and
    ``n_blank`` count distinct line positions.
    """
    flags = (
        served_lines(station_files, file_lines)
        .select(
            "file_id",
            "line_no",
            F.when(F.col("line_no") == 1, strip_carriage_return("line") == F.lit(STANDARD_HEADER)).alias("std"),
            is_header_line("line").alias("hdr"),
            is_blank("line").alias("blank"),
        )
        .dropDuplicates(["file_id", "line_no"])
    )
    per_file = flags.groupBy("file_id").agg(
        F.coalesce(F.max("std"), F.lit(False)).alias("header_ok"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.col("hdr").cast("long")).alias("n_headers"),
        F.sum(F.col("blank").cast("long")).alias("n_blank"),
    )
    return served_files(station_files).join(per_file, "file_id").select(
        "file_id", "url", "header_ok", "n_lines", "n_headers", "n_blank"
    )


def parse_report_lines(lines: DataFrame, keys: list[str], *, keep_raw: bool = False, filter_first: bool = False) -> DataFrame:
    """Parse report lines identified by ``keys`` into identity and raw hourly texts.

    Blank lines, embedded header lines and malformed lines (more than 125
    fields, or an unclosed quote as in a cut last line) are left out; the
    latter are listed by :func:`stratus.operators.quality.quarantine_bad_lines`.
    Fields are untrimmed texts, empty text as NULL.  With ``filter_first`` later
    filters on the keys apply before lines are parsed, as far down as ``lines`` allows.
    """
    passing = keys if filter_first else ()
    ddl = ", ".join(f"`{c}` STRING" for c in LCD_COLUMNS[:PARSE_WIDTH])
    # The carriage-return-free text and its unquoted remainder are computed once
    # per line in a projection; the fence keeps the checks below from being
    # pushed under it, where each check would recompute them.  Both of the costly
    # checks read the remainder, which is a fifth of a line.
    staged = fence(
        lines.select(*keys, "line", strip_carriage_return("line").alias("text")).withColumn(
            "bare", unquoted_text(F.col("text"))
        ),
        passing,
    )
    text = F.col("text")
    well_formed = is_well_formed(F.col("bare"))
    parsed = (
        staged.where(~is_blank(text) & ~is_header_line(text) & well_formed)
        .select(*keys, "line", parse_lcd(text, ddl).alias("f"))
    )
    cols = [F.col(k) for k in keys]
    if keep_raw:
        cols.append(F.col("line"))
    cols += [F.col("f")[src].alias(dst) for src, dst in IDENTITY_FIELDS.items()]
    cols += [F.col("f")[c].alias(c) for c in HOURLY_COLUMNS]
    return fence(parsed.select(*cols), passing)


def station_lines(
    station_files: DataFrame,
    file_lines: DataFrame,
    *,
    keep_raw: bool = False,
    identity: tuple[str, ...] | list[str] = tuple(IDENTITY_FIELDS.values()),
    hourly: tuple[str, ...] | list[str] = HOURLY_COLUMNS,
) -> DataFrame:
    """Parsed report lines of served files, one row per distinct ``(file_id, line_no)``.

    Columns: ``file_id, line_no`` (plus the stored ``line`` when ``keep_raw``),
    then the chosen identity texts (``station, date, lat, lon, report_type`` by
    default) and raw ``Hourly*`` texts (see :func:`parse_report_lines`).  Only
    the chosen columns are carried into the deduplicating shuffle, so a job
    that needs three measures does not hash or move the other thirteen.
    """
    lines = served_lines(station_files, file_lines)
    parsed = parse_report_lines(lines, ["file_id", "line_no"], keep_raw=keep_raw)
    keep = ["file_id", "line_no", *(["line"] if keep_raw else []), *identity, *hourly]
    # Copies of a line agree in every column, so a plain distinct removes them;
    # unlike dropDuplicates it runs as a hash aggregate with map-side combining.
    return parsed.select(*keep).distinct()


def observation_columns(
    lines: DataFrame, keys: list[str], measures, raw_measures, identity=tuple(IDENTITY_FIELDS.values()),
    strict_dates: bool = False,
) -> list[Column]:
    """Key columns, identity texts, local time and month, typed measures and chosen raw texts."""
    obs_time = strict_local_time("date") if strict_dates else local_time("date")
    return [
        *[F.col(k) for k in keys],
        *[F.col(c) for c in identity],
        obs_time.alias("obs_time"),
        month_label(obs_time).alias("month"),
        *typed_measures(lines, measures),
        *[F.col(c) for c in raw_measures],
    ]


def typed_measures(df: DataFrame, measures: tuple[str, ...] | list[str] = HOURLY_COLUMNS) -> list[Column]:
    """Lenient numeric value of each raw ``Hourly*`` text, named without the prefix."""
    return [lenient_number(F.col(c)).alias(field_name(c)) for c in measures]


def clean_observations(
    station_files: DataFrame,
    file_lines: DataFrame,
    measures: tuple[str, ...] | list[str] = HOURLY_COLUMNS,
    *,
    raw_measures: tuple[str, ...] | list[str] = (),
    identity: tuple[str, ...] | list[str] = tuple(IDENTITY_FIELDS.values()),
    strict_dates: bool = False,
) -> DataFrame:
    """Typed report rows of files whose header is the standard one.

    ``station, date, lat, lon, report_type`` stay texts (``40.5`` and ``40.50``
    are different locations); ``obs_time`` is the naive local time of DATE and
    ``month`` its ``YYYY-MM`` label, both NULL for a malformed or impossible
    date; each selected measure becomes a lenient double named without its
    Hourly prefix.  ``raw_measures`` keeps chosen ``Hourly*`` texts as well.
    ``identity`` narrows the identity texts kept (``date`` is always read, for
    the time columns); narrower rows make the deduplicating shuffle cheaper.
    With ``strict_dates`` an unreadable DATE fails the job instead of giving
    NULL time and month.
    """
    identity = tuple(identity) if "date" in identity else ("date", *identity)
    hourly = [c for c in HOURLY_COLUMNS if c in set(measures) | set(raw_measures)]
    lines = station_lines(station_files, file_lines, identity=identity, hourly=hourly).join(
        header_ok_files(file_lines), "file_id", "left_semi"
    )
    return lines.select(
        *observation_columns(lines, ["file_id", "line_no"], measures, raw_measures, identity, strict_dates)
    )
