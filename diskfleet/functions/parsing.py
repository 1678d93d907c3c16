"""Parsing of the loosely typed text that telemetry feeds deliver.

Every function maps a column to a column. They accept what the feeds really
send (bare days, days with a time of day, numbers written as ``1.0``, padded
text) and turn everything else into null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A day written on its own, and a day followed by a time of day with six
# fraction digits, the two shapes the `date` column may take.
DAY_TEXT_FORMAT = "yyyy-MM-dd"
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Report date format for the vault-day report.
REPORT_DAY_FORMAT = "dd-MM-yyyy"

# Whole numbers written with an optional sign and an optional all-zero fraction
# ("1", "01", "1.0", "+1"); decimal numbers with digits on either side of an
# optional point ("12", "12.5", ".5", "12.").
_INTEGRAL_TEXT = r"^[+-]?[0-9]+(\.0*)?$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A day, alone or with a time of day: hours 00-23, minutes and seconds 00-59 and
# exactly six fraction digits. The end is \z, as $ would let a line break follow.
_DAY_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{6})?\z"
)


def parse_day(c: Column | str) -> Column:
    """Calendar day of a ``yyyy-MM-dd`` text, optionally followed by
    ``'T'hh:mm:ss.ffffff``; null for anything else, impossible days included.

    One pattern checks the shape, so a plain cast reads the day. Casts take a
    fraction of the time of parsers that are given a format. ``2024``,
    ``2024-02-30`` and ``junk`` give null.
    """
    text = _col(c)
    return F.when(text.rlike(_DAY_TEXT), F.substring(text, 1, 10).try_cast("date"))


def day_start(day: Column | str) -> Column:
    """Midnight at the start of a day, as a zone-free timestamp."""
    return _col(day).cast("timestamp_ntz")


def format_day(day: Column | str) -> Column:
    """``dd-MM-yyyy`` text of a day, as the vault-day report publishes it."""
    return F.date_format(_col(day), REPORT_DAY_FORMAT)


def integral_number(c: Column | str, type_name: str = "bigint") -> Column:
    """Trimmed text that reads as a whole number, cast to ``type_name``.

    ``1``, ``01``, `` 1`` and ``1.0`` give 1; ``x``, blank, ``1.5`` give null.
    Values that overflow the type also give null.
    """
    text = F.trim(_col(c).cast("string"))
    whole = F.regexp_extract(text, r"^([+-]?[0-9]+)", 1)
    return F.when(text.rlike(_INTEGRAL_TEXT), whole.try_cast(type_name))


def decimal_number(c: Column | str) -> Column:
    """Trimmed decimal text as a double; ``n/a``, ``-`` and blank give null."""
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))


def canonical_model(c: Column | str) -> Column:
    """Model text trimmed, inner white-space runs collapsed, upper-cased."""
    return F.upper(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))


def strip_carriage_return(c: Column | str) -> Column:
    """A line without its trailing carriage return, if any."""
    return F.regexp_replace(_col(c), "\r$", "")
