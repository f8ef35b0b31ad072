"""Temperature extracts, series, climatologies, anomalies and station trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlab.functions import country_code, int_value, obs_date
from stationlab.operators.joins import attach_dimension
from stationlab.operators.timeseries import daily_values_by_year
from stationlab.schemas import TEMPERATURE_ELEMENTS


def country_temperature_extract(
    raw: DataFrame, country: str = "NZ", elements: Sequence[str] = ("TMIN", "TMAX")
) -> DataFrame:
    """One country's temperature rows, typed, repeats and invalid dates kept.

    ``startswith`` and ``IN`` both reach the Parquet scan as pushed filters."""
    return raw.where(
        F.col("station_id").startswith(country) & F.col("element").isin(list(elements))
    ).select(
        "station_id",
        obs_date("obs_date").alias("obs_date"),
        "element",
        int_value("value").alias("value"),
        "m_flag",
        "q_flag",
        "s_flag",
        "obs_time",
    )


def coverage(extract: DataFrame) -> DataFrame:
    """Rows of an extract and the number of distinct years among its valid dates."""
    return extract.agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct(F.year("obs_date")).alias("years"),
    )


def named_series(extract: DataFrame, stations: DataFrame, country: str = "NZ") -> DataFrame:
    """Extract rows with the station name, NULL when the station is unknown."""
    names = stations.where(F.col("station_id").startswith(country)).select(
        "station_id", "station_name"
    )
    return attach_dimension(extract, names, "station_id").select(
        "obs_date", "element", "value", "station_name"
    )


def daily_mean(extract: DataFrame) -> DataFrame:
    """Plain mean per date and element over all rows of all stations."""
    return (
        extract.where(F.col("obs_date").isNotNull())
        .groupBy("obs_date", "element")
        .agg(F.avg("value").alias("avg_value"))
    )


def _temperature_rows(raw: DataFrame, elements: Sequence[str]) -> DataFrame:
    return (
        raw.where(F.col("element").isin(list(elements)))
        .select(
            country_code("station_id").alias("country_code"),
            "element",
            obs_date("obs_date").alias("d"),
            int_value("value").alias("value"),
        )
        .where(F.col("d").isNotNull() & F.col("value").isNotNull())
    )


def country_monthly_means(
    raw: DataFrame, elements: Sequence[str] = TEMPERATURE_ELEMENTS
) -> DataFrame:
    """Mean value per country, element and calendar month over all years."""
    return (
        _temperature_rows(raw, elements)
        .groupBy("country_code", "element", F.month("d").alias("month"))
        .agg(F.avg("value").alias("avg_value"), F.count(F.lit(1)).alias("n"))
    )


def country_annual_anomaly(
    raw: DataFrame,
    base_from: int = 1961,
    base_to: int = 1990,
    elements: Sequence[str] = TEMPERATURE_ELEMENTS,
) -> DataFrame:
    """Yearly mean per country and element, and its departure from the mean over all
    rows of the base period. The base period is a window over the few yearly sums, so the
    observations are read and aggregated once."""
    yearly = (
        _temperature_rows(raw, elements)
        .groupBy("country_code", "element", F.year("d").alias("year"))
        .agg(F.sum("value").cast("long").alias("total"), F.count(F.lit(1)).alias("n"))
    )
    in_base = F.col("year").between(base_from, base_to)
    series = Window.partitionBy("country_code", "element")
    base_total = F.sum(F.when(in_base, F.col("total"))).over(series)
    base_rows = F.sum(F.when(in_base, F.col("n"))).over(series)
    avg_value = F.col("total") / F.col("n")
    return yearly.withColumn("baseline", base_total / base_rows).select(
        "country_code",
        "element",
        "year",
        avg_value.alias("avg_value"),
        "baseline",
        (avg_value - F.col("baseline")).alias("anomaly"),
    )


def daily_temperature_range(raw: DataFrame) -> DataFrame:
    """TMAX, TMIN and their difference for station-days where both are known."""
    daily = daily_values_by_year(raw, ("TMAX", "TMIN"))
    wide = daily.groupBy("station_id", "block", "obs_date").agg(
        F.max(F.when(F.col("element") == "TMAX", F.col("value"))).alias("tmax"),
        F.max(F.when(F.col("element") == "TMIN", F.col("value"))).alias("tmin"),
    )
    return wide.where(F.col("tmax").isNotNull() & F.col("tmin").isNotNull()).select(
        "station_id", "obs_date", "tmax", "tmin", (F.col("tmax") - F.col("tmin")).alias("dtr")
    )


def station_temperature_trend(raw: DataFrame, element: str = "TMAX", origin: int = 2000) -> DataFrame:
    """Least-squares slope of a station's yearly mean against year, in tenths per year,
    and the fitted value at ``origin``; each year weighs the same.

    Years are centred on ``origin`` so the moments stay small; population covariance
    over variance is the slope, and mean(y) - slope * mean(x) the fit at the origin.
    """
    daily = daily_values_by_year(raw, (element,)).where(F.col("value").isNotNull())
    yearly = daily.groupBy("station_id", F.col("block").alias("year")).agg(
        F.avg("value").alias("y")
    )
    x = (F.col("year") - origin).cast("double")
    fit = yearly.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("years"),
        F.covar_pop(x, F.col("y")).alias("sxy"),
        F.var_pop(x).alias("sxx"),
        F.avg(x).alias("mx"),
        F.avg("y").alias("my"),
    )
    slope = F.col("sxy") / F.col("sxx")
    return fit.where(F.col("years") >= 2).select(
        "station_id",
        "years",
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept_year_2000"),
    )
