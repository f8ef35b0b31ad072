"""Rainfall per country and year, and the tables a rainfall map is drawn from.

The country-year table is small (countries x years) however large the archive is:
observations are aggregated first, with map-side partial sums, and only the result is
joined to names, codes, stations and map features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlab.functions import country_code, int_value, obs_year, round_half_up_ratio
from stationlab.operators.joins import fits_broadcast
from stationlab.operators.stations import join_countries, with_country_code

RAINFALL_COLUMNS = ("country_code", "year", "avg_prcp", "country_name")


def rainfall_sums(raw: DataFrame, element: str = "PRCP") -> DataFrame:
    """Sum and count of integer values per country code and valid-date year.

    Sums and counts are the mergeable state of a mean, which a stream can keep too.
    """
    rows = raw.where(F.col("element") == element).select(
        country_code("station_id").alias("country_code"),
        obs_year("obs_date").alias("year"),
        int_value("value").alias("value"),
    )
    return (
        rows.where(F.col("year").isNotNull())
        .groupBy("country_code", "year")
        .agg(F.sum("value").cast("long").alias("total"), F.count("value").alias("n"))
    )


def rainfall_by_country_year(raw: DataFrame, element: str = "PRCP") -> DataFrame:
    """Mean raw value per country and year, rounded half up to two decimals.

    Values stay in tenths of a millimetre; every row counts, with no quality filter.
    The mean is rounded from the exact sum and count, not from a double quotient.
    """
    sums = rainfall_sums(raw, element)
    return sums.select(
        "country_code", "year", round_half_up_ratio(F.col("total"), F.col("n")).alias("avg_prcp")
    )


def rainfall_named(raw: DataFrame, countries: DataFrame, element: str = "PRCP") -> DataFrame:
    """Rainfall per country and year with the country name: aggregate, then name."""
    return join_countries(rainfall_by_country_year(raw, element), countries).select(
        *RAINFALL_COLUMNS
    )


def rainfall_station_points(rainfall: DataFrame, stations: DataFrame) -> DataFrame:
    """Each country-year row repeated at every station of its country (a point layer).

    A country without stations keeps one row with NULL coordinates. The rainfall table
    has one row per country code and year, so it is small whatever the archive's size;
    once measured to fit it is broadcast and the stations stream past it where they are
    read, so a country with many stations is spread over all tasks instead of one. The
    output is years x stations per country, so it is written as many files.
    """
    points = with_country_code(stations).select("country_code", "longitude", "latitude")
    if fits_broadcast(rainfall):
        placed = points.join(F.broadcast(rainfall), "country_code")
        unplaced = rainfall.join(points.select("country_code").distinct(), "country_code", "left_anti")
        joined = placed.unionByName(unplaced, allowMissingColumns=True)
    else:
        joined = rainfall.join(points, "country_code", "left")
    return joined.select(*RAINFALL_COLUMNS, "longitude", "latitude")


def resolve_iso3(rainfall: DataFrame, iso_codes: DataFrame) -> DataFrame:
    """The rainfall rows with the three-letter map code of their country."""
    return with_map_code(rainfall, iso_codes).select(*RAINFALL_COLUMNS, "iso3")


def with_map_code(named: DataFrame, iso_codes: DataFrame) -> DataFrame:
    """Rows of ``country_code, country_name`` with ``iso3``: by exact name, else by code.

    Each lookup keeps the smallest code per key, so a row never multiplies. The lookup
    is a fixed country list, small enough to broadcast.
    """
    by_name = iso_codes.where(F.col("country_name").isNotNull()).groupBy("country_name").agg(
        F.min("iso3").alias("iso3_by_name")
    )
    by_code = (
        iso_codes.where(F.col("code2").isNotNull())
        .groupBy("code2")
        .agg(F.min("iso3").alias("iso3_by_code"))
        .withColumnRenamed("code2", "country_code")
    )
    joined = named.join(F.broadcast(by_name), "country_name", "left").join(
        F.broadcast(by_code), "country_code", "left"
    )
    return joined.select(*named.columns, F.coalesce("iso3_by_name", "iso3_by_code").alias("iso3"))


def choropleth_table(resolved: DataFrame, features: DataFrame, year: int | None = None) -> DataFrame:
    """One value per map feature: mean of the yearly means over the chosen rows, in
    millimetres per day (tenths / 10), NULL for a feature without data."""
    rows = resolved.where(F.col("iso3").isNotNull())
    if year is not None:
        rows = rows.where(F.col("year") == year)
    per_code = rows.groupBy("iso3").agg((F.avg("avg_prcp") / 10).alias("prcp_mm"))
    return features.select("feature_id", "geometry").join(
        per_code, features["feature_id"] == per_code["iso3"], "left"
    ).select("feature_id", "geometry", "prcp_mm")


def wettest_country_years(rainfall: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` country-years with the highest mean, ties by code then year."""
    order = [F.desc("avg_prcp"), F.asc("country_code"), F.asc("year")]
    top = rainfall.where(F.col("avg_prcp").isNotNull()).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *RAINFALL_COLUMNS
    )


def country_rainfall_history(rainfall: DataFrame, country: str = "EK") -> DataFrame:
    """One country's rows, newest year first."""
    return rainfall.where(F.col("country_code") == country).orderBy(F.desc("year"))


def mean_excluding(
    rainfall: DataFrame, country: str = "EK", exclude: Sequence[float] | None = None
) -> DataFrame:
    """Mean of a country's yearly means without the listed values, half up to two
    decimals. By default the country's highest mean is the one excluded.

    The yearly means are hundredths already, so they are averaged as integers and the
    result rounded exactly.
    """
    rows = rainfall.where((F.col("country_code") == country) & F.col("avg_prcp").isNotNull())
    if exclude is None:
        kept = rows.where(F.col("avg_prcp") < rows.agg(F.max("avg_prcp")).scalar())
    else:
        kept = rows.where(~F.col("avg_prcp").isin([float(v) for v in exclude]))
    hundredths = F.round(F.col("avg_prcp") * 100).cast("long")
    return kept.agg(
        round_half_up_ratio(F.sum(hundredths), F.count(F.lit(1)), digits=0).alias("h")
    ).select((F.col("h") / 100).alias("avg_prcp"))
