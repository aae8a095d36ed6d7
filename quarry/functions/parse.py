"""Strict text parsers as Spark column expressions.

Raw feeds carry numbers and dates as text. These expressions accept exactly the documented
layouts and give null for anything else, never an error, so they are safe under ANSI mode
and stay inside whole-stage code generation (no Python UDFs).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts, as Java regular expressions. \z anchors at the very end of the text, so a
# trailing line break never sneaks through the way it would with $.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
SIGNED_INT_TEXT = r"^[+-]?[0-9]+\z"
UNSIGNED_INT_TEXT = r"^[0-9]+\z"
US_DATE_TEXT = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
DATETIME_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_amount(c: Column | str) -> Column:
    """Text that is an optional minus, digits and an optional point with digits, as a double.

    Empty text, currency signs, thousands separators, decimal commas and words give null.
    """
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def int32_text(c: Column | str) -> Column:
    """An optional sign and digits in the signed 32-bit range, as an int; otherwise null.

    No surrounding blanks are allowed (``try_cast`` alone would trim them).
    """
    c = _col(c)
    return F.when(c.rlike(SIGNED_INT_TEXT), c.try_cast("int"))


def int64_text(c: Column | str) -> Column:
    """An optional sign and digits in the signed 64-bit range, as a long; otherwise null."""
    c = _col(c)
    return F.when(c.rlike(SIGNED_INT_TEXT), c.try_cast("bigint"))


def us_date(c: Column | str) -> Column:
    """A real calendar date written exactly ``MM/DD/YYYY``, as a date; otherwise null."""
    c = _col(c)
    return F.when(c.rlike(US_DATE_TEXT), F.try_to_date(c, "MM/dd/yyyy"))


def text_timestamp(c: Column | str, ntz: bool = False) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a timestamp.

    The cast keeps a wall-clock time that falls in a daylight-saving gap, which
    ``to_timestamp`` with a pattern would move.
    """
    return _col(c).try_cast("timestamp_ntz" if ntz else "timestamp")


def name_key(c: Column | str) -> Column:
    """Fold a name for grouping: trim, collapse inner blank runs to one space, lower-case."""
    c = _col(c)
    return F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))


def is_blank(c: Column | str) -> Column:
    """True for null, empty or all-whitespace text."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def truncate_ntz(c: Column | str, unit: str) -> Column:
    """Truncate a zone-less timestamp to the ``hour`` or ``minute``, staying zone-less.

    ``date_trunc`` returns a session-zone timestamp; rebuilding from the fields keeps the
    wall-clock value whatever the session zone.
    """
    c = _col(c)
    minute = F.minute(c) if unit == "minute" else F.lit(0)
    if unit not in ("hour", "minute"):
        raise ValueError(f"unsupported unit {unit!r}")
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), minute, F.lit(0)
    )


def ntz_as_utc_instant(c: Column | str) -> Column:
    """The instant at which a zone-less wall-clock time occurs in UTC (a session-zone
    independent event time for watermarks)."""
    c = _col(c)
    return F.make_timestamp(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
        F.second(c).cast("decimal(8,6)"), F.lit("UTC"),
    )
