"""Column expressions for the text values of station files.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed and with an exponent, surrounded by
# optional white space.  Anything else (45s, T, M, *, VRB, NaN, inf, 1d, 0x1p3)
# is a flag or junk and reads as missing.
NUMBER_PATTERN = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"

# Shape of a local report time: four-digit year, other parts one or two digits.
DATE_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_number(c: Column | str) -> Column:
    """Text to double; anything that is not a plain number becomes NULL (never NaN or inf).

    One regular expression per value: its capture is empty exactly when the
    text is not a plain number.  A number too large for a double (``1e400``)
    is NULL as well.
    """
    core = F.regexp_extract(_col(c), NUMBER_PATTERN, 1)
    value = core.try_cast("double")
    return F.when((core != F.lit("")) & (F.abs(value) < F.lit(float("inf"))), value)


def is_number(c: Column | str) -> Column:
    """True when the text reads as a number under :func:`lenient_number`."""
    return F.coalesce(lenient_number(c).isNotNull(), F.lit(False))


def local_time(c: Column | str) -> Column:
    """Parse a report's DATE text as a naive local timestamp.

    Unpadded parts are accepted (``2002-1-5T1:2:0``); any other shape or an
    impossible calendar time (``2002-02-30``) gives NULL.  The cast to
    ``timestamp_ntz`` never consults the session time zone.
    """
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("timestamp_ntz"))


def strict_local_time(c: Column | str) -> Column:
    """:func:`local_time` that fails the job on a DATE that is present but not a real local time."""
    c = _col(c)
    parsed = local_time(c)
    return F.when(c.isNull() | parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("unreadable report time: "), c))
    )


def month_label(ts: Column | str) -> Column:
    """``YYYY-MM`` of a naive timestamp, independent of the session time zone.

    Year and month are read from the naive value directly; no formatter (which
    would consult the session zone) is involved.
    """
    t = _col(ts)
    return F.concat(
        F.lpad(F.year(t).cast("string"), 4, "0"), F.lit("-"), F.lpad(F.month(t).cast("string"), 2, "0")
    )


def month_index(month: Column | str) -> Column:
    """12 * year + month number of a ``YYYY-MM`` label, for month arithmetic."""
    m = _col(month)
    return F.substring(m, 1, 4).cast("int") * 12 + F.substring(m, 6, 2).cast("int")


def month_from_index(idx: Column | str) -> Column:
    """Inverse of :func:`month_index`."""
    i = _col(idx)
    year = F.floor((i - 1) / 12).cast("int")
    month = (i - year * 12).cast("int")
    return F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("-"), F.lpad(month.cast("string"), 2, "0"))


WHITE_SPACE = " \t\r\n\f\u000b"


def strip_carriage_return(c: Column | str) -> Column:
    """The line without one trailing carriage return."""
    c = _col(c)
    return F.when(F.endswith(c, F.lit("\r")), F.substr(c, F.lit(1), F.length(c) - 1)).otherwise(c)


def is_blank(c: Column | str) -> Column:
    """Empty or only white space once a trailing carriage return is removed."""
    # The search ends at the first other character, while trimming would look at the whole line.
    return ~_col(c).rlike(f"[^{WHITE_SPACE}]")


def is_header_line(c: Column | str) -> Column:
    """A line whose first CSV field is the text STATION (an embedded header)."""
    text = strip_carriage_return(c)
    return (
        F.startswith(text, F.lit('"STATION",'))
        | F.startswith(text, F.lit("STATION,"))
        | text.isin('"STATION"', "STATION")
    )
