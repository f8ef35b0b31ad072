"""CSV exports and reading them back.

Exports keep blank text and NULL apart: NULL is written as ``\\N`` and ``''`` as a
quoted empty field, so a dimension with blank flags survives a round trip, as does text
with padding or line breaks.
Timestamps are written with microseconds and an offset so they read back exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARKER = "\\N"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_OPTIONS = {
    "nullValue": NULL_MARKER,
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def write_csv(
    df: DataFrame,
    path: str,
    *,
    header: bool = False,
    mode: str = "errorifexists",
    compression: str | None = None,
) -> None:
    """Write a multi-part CSV. By default it fails when the path exists."""
    writer = df.write.mode(mode).options(**CSV_OPTIONS).option("header", header)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def write_csv_gzip(df: DataFrame, path: str) -> None:
    """Gzip CSV with a header, replacing what is at the path."""
    write_csv(df, path, header=True, mode="overwrite", compression="gzip")


def write_single_csv(
    df: DataFrame,
    path: str,
    *,
    order_by: Sequence[str | Column] | None = None,
    header: bool = True,
    mode: str = "overwrite",
    compression: str | None = None,
) -> None:
    """Export a small result as exactly one part file, optionally in a given order.

    The rows are first gathered into one partition and only then sorted, since a sort
    before the gathering shuffle does not survive it. Only bounded results (a country's
    extract, a per-country-year table) belong here; large tables use ``write_csv``.
    """
    one = df.repartition(1)
    if order_by:
        one = one.sortWithinPartitions(*order_by)
    write_csv(one, path, header=header, mode=mode, compression=compression)


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType, *, header: bool = False
) -> DataFrame:
    """Read back a CSV export with its schema and the export's null marker."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("header", header)
        .option("mode", "FAILFAST")
        .option("multiLine", True)  # quoted text may hold line breaks
        .csv(path)
    )


def count_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row, ``file_rows``: the number of text lines in the files at ``path``."""
    return spark.read.text(path).agg(F.count(F.lit(1)).alias("file_rows"))
