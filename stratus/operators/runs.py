"""Run requests: the parameters with which fetch and analysis jobs are submitted.

Measure selection is evaluated per row with higher-order array functions, so
a table of millions of requests resolves in one narrow pass with no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.schema import HOURLY_COLUMNS, HOURLY_POSITIONS, field_name

# Inclusive range of years the archive publishes.
FIRST_YEAR = 1901
LAST_YEAR = 2024


def _trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def field_tokens(required_fields: Column) -> Column:
    """Lower-cased, trimmed, non-empty parts of a comma list."""
    parts = F.transform(F.split(required_fields, ","), lambda t: F.lower(_trim_ws(t)))
    return F.filter(parts, lambda t: t != F.lit(""))


def selected_columns(required_fields: Column) -> Column:
    """Array of ``(position, column_name, field)`` hourly columns matched by any token, in schema order."""
    catalogue = F.array(
        *[
            F.struct(
                F.lit(pos).alias("position"),
                F.lit(name).alias("column_name"),
                F.lit(field_name(name)).alias("field"),
            )
            for pos, name in zip(HOURLY_POSITIONS, HOURLY_COLUMNS)
        ]
    )
    tokens = field_tokens(required_fields)
    return F.filter(
        catalogue, lambda c: F.exists(tokens, lambda t: F.contains(F.lower(c["column_name"]), t))
    )


def selected_measures(run_requests: DataFrame) -> DataFrame:
    """One row per ``(run_id, selected hourly column)``; runs selecting nothing give no rows."""
    return run_requests.select("run_id", F.inline(selected_columns(F.col("required_fields"))))


def parameter_problem(year: Column, num_files: Column, base_url: Column) -> Column:
    """First failing parameter check, or NULL: bad_year, bad_count, bad_base."""
    return (
        F.when(year.isNull() | (year < FIRST_YEAR) | (year > LAST_YEAR), F.lit("bad_year"))
        .when(num_files.isNull() | (num_files < 1), F.lit("bad_count"))
        .when(base_url.isNull() | ~F.lower(base_url).rlike(r"^https?://"), F.lit("bad_base"))
    )
