"""Rainfall jobs: the country-year table, its follow-up reports and the map tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stationlab.operators import profiles, rainfall
from stationlab.plans.common import countries, export_csv, export_single_csv
from stationlab.sources import tables
from stationlab.sources.files import read_geojson_features
from stationlab.workspace import ensure_checkpoint_dir


def rainfall_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rainfall per country and year with names, as a lazy plan (no export)."""
    return rainfall.rainfall_named(tables.observations(spark, data_dir), countries(spark, data_dir))


def rainfall_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily precipitation value per country and year with the country name,
    exported as one CSV file (the table is countries x years, so one file is small)."""
    return export_single_csv(
        spark,
        rainfall_table(spark, data_dir),
        data_dir,
        "rainfall_by_country_year",
        order_by=["country_code", "year"],
    )


def wettest_country_years(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return rainfall.wettest_country_years(rainfall_table(spark, data_dir), k)


def country_rainfall_history(spark: SparkSession, data_dir: str, country: str = "EK") -> DataFrame:
    return rainfall.country_rainfall_history(rainfall_table(spark, data_dir), country)


def rainfall_mean_excluding_outliers(
    spark: SparkSession,
    data_dir: str,
    country: str = "EK",
    exclude: Sequence[float] | None = None,
) -> DataFrame:
    return rainfall.mean_excluding(rainfall_table(spark, data_dir), country, exclude)


def rainfall_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.describe_numeric(rainfall_table(spark, data_dir), ["avg_prcp"])


def rainfall_station_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The point layer, exported as a multi-part CSV (its size is years x stations).

    The rainfall table is checkpointed first: its size decides how it is joined, and
    measuring it must not cost a second aggregation of the observations."""
    ensure_checkpoint_dir(spark)
    points = rainfall.rainfall_station_points(
        rainfall_table(spark, data_dir).checkpoint(), tables.stations(spark, data_dir)
    )
    return export_csv(spark, points, data_dir, "rainfall_station_points")


def resolve_rainfall_iso3(spark: SparkSession, data_dir: str) -> DataFrame:
    return rainfall.resolve_iso3(rainfall_table(spark, data_dir), tables.iso_codes(spark, data_dir))


def rainfall_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.non_null_counts(resolve_rainfall_iso3(spark, data_dir))


def rainfall_choropleth_table(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    resolved = resolve_rainfall_iso3(spark, data_dir)
    return rainfall.choropleth_table(resolved, tables.map_features(spark, data_dir), year)


def rainfall_choropleth_from_geojson(
    spark: SparkSession, data_dir: str, geojson_path: str, year: int | None = None
) -> DataFrame:
    """The map table against a GeoJSON feature collection file instead of a table."""
    resolved = resolve_rainfall_iso3(spark, data_dir)
    return rainfall.choropleth_table(resolved, read_geojson_features(spark, geojson_path), year)


__all__ = [
    "country_rainfall_history",
    "rainfall_by_country_year",
    "rainfall_choropleth_from_geojson",
    "rainfall_choropleth_table",
    "rainfall_lookup_coverage",
    "rainfall_mean_excluding_outliers",
    "rainfall_station_points",
    "rainfall_summary_statistics",
    "rainfall_table",
    "resolve_rainfall_iso3",
    "wettest_country_years",
]
