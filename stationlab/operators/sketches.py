"""Approximate aggregates with bounded state: quantile sketches and HyperLogLog.

Both are partial aggregates that merge sketches across partitions, so their memory
per group is fixed however many rows a hot group (say PRCP, a third of the archive)
holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.functions import country_code, int_value, obs_year


def element_value_quantiles(
    raw: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Exact row count and approximate quantiles of the integer values per element.

    ``percentile_approx`` (a Greenwald-Khanna sketch) returns an actual value whose rank
    is within ``n / accuracy`` of the exact rank; with few rows the sketch keeps them
    all and the answer is the exact lower quantile.
    """
    rows = raw.select("element", int_value("value").alias("value")).where(
        F.col("value").isNotNull()
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    agg = rows.groupBy("element").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", list(quantiles), accuracy).alias("q"),
    )
    return agg.select(
        "element",
        "n",
        *[F.col("q")[i].cast("double").alias(name) for i, name in enumerate(names)],
    )


def approx_stations_per_country_year(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reporting stations per country and valid-date year
    (HyperLogLog++ with relative standard deviation ``rsd``)."""
    rows = raw.select(
        country_code("station_id").alias("country_code"),
        obs_year("obs_date").alias("year"),
        "station_id",
    ).where(F.col("year").isNotNull())
    return rows.groupBy("country_code", "year").agg(
        F.approx_count_distinct("station_id", rsd).cast("double").alias("stations_est")
    )


def station_sketches(raw: DataFrame, lg_k: int = 14) -> DataFrame:
    """``country_code, year, stations``: a mergeable sketch of the stations that reported in
    each valid-date year (standard error about 0.8% at ``lg_k`` 14, exact for a few hundred).

    Station-years are made distinct first: that is a plain hash aggregate, and what is left to
    sketch is smaller than the rows by the days and elements of a year."""
    reported = raw.select(
        country_code("station_id").alias("country_code"), obs_year("obs_date").alias("year"), "station_id"
    ).where(F.col("year").isNotNull())
    return reported.distinct().groupBy("country_code", "year").agg(
        F.hll_sketch_agg("station_id", lg_k).alias("stations")
    )


def merged_sketches(sketches: DataFrame) -> DataFrame:
    """One sketch per country and year from several; merging one twice changes nothing."""
    return sketches.groupBy("country_code", "year").agg(F.hll_union_agg("stations").alias("stations"))


def stations_in_spans(sketches: DataFrame, spans: Sequence[tuple[int, int]]) -> DataFrame:
    """``country_code, first_year, last_year, stations_est``: distinct stations that reported in
    each span of years, for countries with any."""
    listed = F.array(*(F.struct(F.lit(a).alias("first_year"), F.lit(b).alias("last_year")) for a, b in spans))
    within = F.filter(listed, lambda s: F.col("year").between(s["first_year"], s["last_year"]))
    return (
        sketches.select("country_code", "stations", F.inline(within))
        .groupBy("country_code", "first_year", "last_year")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("stations_est"))
    )
