"""CSV handling for station-file lines held as text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratus.schema import LCD_COLUMNS, lcd_ddl

# Reading options: doubled quotes are escapes; empty text (quoted or not) is NULL;
# values are kept untrimmed.
CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}

# A quoted stretch.  With balanced quotes, removing every stretch leaves exactly
# the text outside quoted fields (a doubled quote inside a field splits it into
# adjacent stretches that are removed too), so what remains holds the field
# separators only.
_QUOTED_STRETCH = r'"[^"]*"'


def quote_count(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))


def has_unclosed_quote(line: Column) -> Column:
    """An odd number of quote characters: a quoted field never closed, as in a cut line."""
    return quote_count(line) % 2 == 1


def unquoted_text(line: Column) -> Column:
    """The line with every quoted stretch removed: what is left are the field separators."""
    # Most fields of a report are empty. Two quotes side by side hold nothing and change nothing
    # around them, so a plain replacement removes them and leaves few stretches to search for.
    return F.regexp_replace(F.replace(line, F.lit('""'), F.lit("")), _QUOTED_STRETCH, "")


def separator_count(bare: Column) -> Column:
    """Commas in a text (for :func:`unquoted_text`, the separators between fields)."""
    return F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit("")))


def is_well_formed(bare: Column, width: int = len(LCD_COLUMNS)) -> Column:
    """Whether the line that :func:`unquoted_text` reduced to ``bare`` closes its quotes and has at most ``width`` fields.

    Quotes are removed in pairs, so one is left exactly when their number is odd.
    Separators are counted only where the remainder is long enough to hold too many.
    """
    fits = F.when(F.length(bare) < F.lit(width), F.lit(True)).otherwise(separator_count(bare) < F.lit(width))
    return ~F.contains(bare, F.lit('"')) & fits


def field_count(line: Column) -> Column:
    """Number of CSV fields of a line with balanced quotes."""
    return F.size(F.split(unquoted_text(line), ",", -1))


def has_extra_fields(line: Column, width: int = len(LCD_COLUMNS)) -> Column:
    """True when the line holds more than ``width`` CSV fields."""
    return field_count(line) > F.lit(width)


def is_malformed(line: Column, width: int = len(LCD_COLUMNS)) -> Column:
    """More fields than the schema holds, or an unclosed quote (a cut line)."""
    return has_unclosed_quote(line) | has_extra_fields(line, width)


def parse_lcd(line: Column, ddl: str | None = None) -> Column:
    """Struct of LCD fields as nullable strings, by default all 125.

    Short lines are padded with NULLs.  A DDL naming only a prefix of the
    schema converts just those fields, which is how the analyses parse.
    """
    return F.from_csv(line, ddl or lcd_ddl(), CSV_OPTIONS)
