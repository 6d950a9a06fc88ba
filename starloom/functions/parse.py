"""Parsing of dates, timestamps and numbers, with junk becoming NULL.

ANSI mode makes a plain ``cast`` throw on bad input, so the lenient paths use
the ``try_*`` family throughout.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Timestamp layouts of the flight feeds, tried in order: day first with a
#: 24-hour clock, then month first with AM/PM.  Single-letter fields accept
#: padded and unpadded numbers.
FEED_TIMESTAMP_FORMATS = ("d/M/yyyy H:mm", "M-d-yyyy h:mm a")

#: Day-first date layout of the retail feeds, padded or not.
FEED_DATE_FORMAT = "d/M/yyyy"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _has_separators(col: Column, layout: str) -> Column:
    """Whether text holds the separators of ``layout``.  Without them it cannot parse, and finding that out by parsing is slow."""
    marks = [] if re.search(r"['\[]", layout) else sorted(set(re.findall(r"[-/.:]", layout)))
    return reduce(Column.__and__, [F.contains(col, F.lit(mark)) for mark in marks], F.lit(True))


def parse_timestamp(c: str | Column, formats: Sequence[str] = FEED_TIMESTAMP_FORMATS) -> Column:
    """First format that parses wins; otherwise NULL.  Returns ``timestamp_ntz``.

    The session time zone is used on the way in and out, so wall-clock values
    come back unchanged.
    """
    col = _col(c)
    tries = [F.when(_has_separators(col, fmt), F.try_to_timestamp(col, F.lit(fmt))) for fmt in formats]
    return F.coalesce(*tries).cast("timestamp_ntz")


def truncate_to_second(c: str | Column) -> Column:
    """Drop fractions of a second, keeping the ``timestamp_ntz`` type."""
    return F.date_trunc("second", _col(c)).cast("timestamp_ntz")


def datetime_key(c: str | Column) -> Column:
    """Smart key ``yyyyMMddHHmmss`` (a positive bigint) of a timestamp.

    Equal timestamps always get equal keys, so a fact can carry the key of its
    booking, departure or arrival time without joining the date-time dimension.
    """
    ts = _col(c)
    return (
        F.year(ts).cast("bigint") * F.lit(10_000_000_000)
        + F.month(ts) * F.lit(100_000_000)
        + F.dayofmonth(ts) * F.lit(1_000_000)
        + F.hour(ts) * F.lit(10_000)
        + F.minute(ts) * F.lit(100)
        + F.second(ts)
    )


def parse_decimal_comma(c: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Decimal with a comma separator: every comma becomes a dot, then a lenient cast.

    ``'77,60'`` -> 77.60; ``'1.234,56'`` -> NULL because it then has two dots.
    """
    fixed = F.translate(_col(c), ",", ".")
    return fixed.try_cast(f"decimal({precision},{scale})")


def coerce_numeric(c: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Lenient decimal parse; junk, ``NaN`` and comma decimals become NULL."""
    return _col(c).try_cast(f"decimal({precision},{scale})")


def coerce_integer(c: str | Column) -> Column:
    """Integer when the text is a whole number (``'34.0'`` -> 34), else NULL."""
    d = _col(c).try_cast("decimal(38,6)")
    return F.when(d == F.floor(d), d.try_cast("int"))


def truncate_number(c: str | Column) -> Column:
    """Whole part of a number in text (``'12.5'`` -> 12); junk becomes NULL."""
    return _col(c).try_cast("decimal(38,6)").try_cast("int")


def date_key(d: str | Column) -> Column:
    """Integer ``yyyymmdd`` of a date."""
    day = _col(d)
    return F.year(day) * F.lit(10000) + F.month(day) * F.lit(100) + F.dayofmonth(day)


def line_amount(units: str | Column, price: str | Column, precision: int = 14, scale: int = 2) -> Column:
    """Absolute units times absolute unit price, as an exact decimal."""
    return (F.abs(_col(units)) * F.abs(_col(price))).cast(f"decimal({precision},{scale})")
