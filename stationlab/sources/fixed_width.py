"""Fixed-width metadata files.

The countries, states, stations and inventory files are fixed-width text. One
layout-driven slicer serves all four: each field is a 1-based (start, width) slice,
trimmed; text fields keep blanks as ``''`` and numeric fields type a blank or
malformed slice to NULL with ``try_cast`` (ANSI mode would fail a plain cast).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.schemas import COUNTRY_LAYOUT, INVENTORY_LAYOUT, STATE_LAYOUT, STATION_LAYOUT

Layout = Sequence[tuple[str, str, int, int]]


def _slice(line: Column, start: int, width: int, kind: str) -> Column:
    text = F.trim(F.substring(line, start, width))
    if kind == "string":
        # A line that ends before the field gives '' (a substring past the end is '').
        return text
    return F.when(text != "", text.try_cast(kind))


def parse_fixed_width(lines: DataFrame, layout: Layout, line_col: str = "line") -> DataFrame:
    """Slice each text line into the typed fields of ``layout``."""
    line = F.col(line_col)
    return lines.select(*[_slice(line, s, w, k).alias(name) for name, k, s, w in layout])


def parse_countries(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``country_code, country_name`` from the countries file."""
    return parse_fixed_width(lines, COUNTRY_LAYOUT, line_col)


def parse_states(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``state_code, state_name`` from the states file."""
    return parse_fixed_width(lines, STATE_LAYOUT, line_col)


def parse_stations(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The nine station fields; blank text is ``''`` and a blank number NULL."""
    return parse_fixed_width(lines, STATION_LAYOUT, line_col)


def parse_inventory(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Station, coordinates, element and first and last year from the inventory file."""
    return parse_fixed_width(lines, INVENTORY_LAYOUT, line_col)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a plain or gzip text file, unparsed, as a ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def preview_lines(lines: DataFrame, n: int = 10, order_col: str = "line_no") -> DataFrame:
    """The first ``n`` lines by line number, exactly as stored (trailing blanks kept)."""
    return lines.orderBy(F.col(order_col)).limit(n)
