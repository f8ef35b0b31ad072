"""Climate jobs: temperature extracts and series, climatologies, trends and the
per-station daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.operators import sketches, temperature, timeseries
from stationlab.operators.observations import daily_values
from stationlab.plans.common import export_single_csv
from stationlab.sources import tables


def _extract(spark: SparkSession, data_dir: str, country: str) -> DataFrame:
    return temperature.country_temperature_extract(tables.observations(spark, data_dir), country)


def nz_temperature_extract(spark: SparkSession, data_dir: str, country: str = "NZ") -> DataFrame:
    """A country's TMIN and TMAX rows, exported as one CSV file."""
    return export_single_csv(
        spark, _extract(spark, data_dir, country), data_dir, f"{country.lower()}_temperature"
    )


def nz_temperature_coverage(spark: SparkSession, data_dir: str, country: str = "NZ") -> DataFrame:
    return temperature.coverage(_extract(spark, data_dir, country))


def nz_named_temperature_series(spark: SparkSession, data_dir: str, country: str = "NZ") -> DataFrame:
    """The named series, exported as one CSV file ordered by station name and date."""
    series = temperature.named_series(
        _extract(spark, data_dir, country), tables.stations(spark, data_dir), country
    )
    return export_single_csv(
        spark,
        series,
        data_dir,
        f"{country.lower()}_named_temperature_series",
        order_by=[F.col("station_name").asc_nulls_last(), F.col("obs_date").asc_nulls_last()],
    )


def nz_daily_mean_temperature(spark: SparkSession, data_dir: str, country: str = "NZ") -> DataFrame:
    """Daily mean per element over the country's stations, exported as one CSV file."""
    means = temperature.daily_mean(_extract(spark, data_dir, country))
    return export_single_csv(
        spark,
        means,
        data_dir,
        f"{country.lower()}_daily_mean_temperature",
        order_by=["obs_date", "element"],
    )


def country_monthly_temperature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return temperature.country_monthly_means(tables.observations(spark, data_dir))


def country_annual_temperature_anomaly(
    spark: SparkSession, data_dir: str, base_from: int = 1961, base_to: int = 1990
) -> DataFrame:
    return temperature.country_annual_anomaly(tables.observations(spark, data_dir), base_from, base_to)


def station_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return temperature.station_temperature_trend(tables.observations(spark, data_dir))


def daily_temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return temperature.daily_temperature_range(tables.observations(spark, data_dir))


def rolling_30day_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.rolling_precipitation(tables.observations(spark, data_dir), 30)


def longest_dry_spell(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.longest_dry_spell(tables.observations(spark, data_dir))


def station_wettest_days(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return timeseries.wettest_days(tables.observations(spark, data_dir), k)


def snow_season_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.snow_season_bounds(tables.observations(spark, data_dir))


def station_daily_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.station_daily_wide(tables.observations(spark, data_dir))


def latest_station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.latest_readings(tables.observations(spark, data_dir))


def current_daily_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current value per station, day and element (latest delivery wins)."""
    return daily_values(tables.observations(spark, data_dir))


def approx_element_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.element_value_quantiles(tables.observations(spark, data_dir))


def approx_stations_per_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_stations_per_country_year(tables.observations(spark, data_dir))


def station_monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and calendar month, mean daily TMAX, TMIN and PRCP over all years."""
    return timeseries.monthly_climatology(tables.observations(spark, data_dir))


def station_record_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and core element, the record high and low daily values and their days."""
    return timeseries.record_extremes(tables.observations(spark, data_dir))
