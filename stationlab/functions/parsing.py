"""Typing of raw observation text.

The yearly files carry dates as ``yyyyMMdd`` text and values as integer text in tenths.
Dirty rows hold impossible dates (``20190230``), other formats (``1999-07-04``),
decimals (``70.0``) or padded numbers (`` 12``); all of them type to NULL instead of
failing the job, which matters with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_TEXT = r"^[0-9]{8}\z"
_INT_TEXT = r"^-?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def obs_date(c: str | Column = "obs_date") -> Column:
    """The calendar date of ``yyyyMMdd`` text, NULL unless it is eight digits forming a
    real date."""
    text = _col(c)
    number = text.try_cast("int")
    year, month, day = (number / 10000).cast("int"), (number / 100).cast("int") % 100, number % 100
    # Eight bytes that make a number of eight digits are digits only, and every month has days 1
    # to 28. Most dates are settled by that alone, far faster than by matching and parsing text.
    plain = (F.octet_length(text) == 8) & (number >= 10_000_000) & month.between(1, 12) & day.between(1, 28)
    # Year 0000 is not a calendar year (the proleptic calendar starts at 0001).
    return F.when(plain, F.make_date(year, month, day)).when(
        text.rlike(_DATE_TEXT) & ~text.startswith("0000"), F.try_to_date(text, "yyyyMMdd")
    )


def date_text_is_valid(c: str | Column = "obs_date") -> Column:
    """True when the text is a valid ``yyyyMMdd`` calendar date, else False (never NULL)."""
    return F.coalesce(obs_date(c).isNotNull(), F.lit(False))


def obs_year(c: str | Column = "obs_date") -> Column:
    """The year of ``yyyyMMdd`` text, NULL for an invalid date."""
    return F.year(obs_date(c))


def is_int_text(c: str | Column = "value") -> Column:
    """True when the text is an optional minus sign followed by digits only."""
    return F.coalesce(_col(c).rlike(_INT_TEXT), F.lit(False))


def int_value(c: str | Column = "value") -> Column:
    """The integer that value text denotes, NULL for any other text."""
    text = _col(c)
    return F.when(text.rlike(_INT_TEXT), text.try_cast("int"))


def country_code(c: str | Column = "station_id") -> Column:
    """The country code: the first two characters of a station ID."""
    return F.substring(_col(c), 1, 2)


def day_number(c: str | Column) -> Column:
    """Days since 1970-01-01 of a date column, for calendar-day arithmetic in windows."""
    return F.unix_date(_col(c))
