"""Table profiles: filled cells per column and summary statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def non_null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column with its number of non-NULL cells, from one aggregation."""
    columns = list(columns or df.columns)
    wide = df.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in columns])
    return wide.unpivot([], columns, "column", "n").select("column", F.col("n").cast("long"))


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min, quartiles and max per column.

    Quartiles are exact and interpolate linearly at position q * (count - 1) (the
    convention of pandas ``describe``), so the median of 1, 2, 3, 4 is 2.5. Exact
    percentiles hold a column's values per group, so this is for bounded tables such as
    the country-year summaries.
    """
    long = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v"))
                    for c in columns
                ]
            )
        ).alias("cell")
    ).select("cell.column", "cell.v")
    v = F.col("v")
    return long.groupBy("column").agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.percentile(v, 0.25).alias("p25"),
        F.percentile(v, 0.5).alias("p50"),
        F.percentile(v, 0.75).alias("p75"),
        F.max(v).alias("max"),
    )
