"""Jobs on what stations recorded, from the published daily values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.operators import map_location, neighbours, rainfall
from stationlab.operators import station_records as records
from stationlab.operators import stations as st
from stationlab.plans.common import countries, run_path
from stationlab.plans.daily_checks import published_daily
from stationlab.plans.deliveries import merge_observation_deliveries
from stationlab.sources import tables
from stationlab.sources.station_files import write_station_files
from stationlab.workspace import ensure_checkpoint_dir


def station_map_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """The map feature that every station lies in, and whether it is that of the country which
    its ID claims."""
    stations = tables.stations(spark, data_dir)
    named = st.join_countries(
        stations.select(F.substring("station_id", 1, 2).alias("country_code")).distinct(), countries(spark, data_dir)
    )
    codes = rainfall.with_map_code(named.select("country_code", "country_name"), tables.iso_codes(spark, data_dir))
    expected = codes.select("country_code", F.col("iso3").alias("expected_id"))
    return map_location.station_features(stations, tables.map_features(spark, data_dir), expected)


def temperature_neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature readings that disagree with what the nearest stations measured that day."""
    ensure_checkpoint_dir(spark)
    return neighbours.neighbour_check(published_daily(spark, data_dir), tables.stations(spark, data_dir))


def station_series_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month in which a station's temperatures shift against the rest of its country."""
    return records.series_breaks(published_daily(spark, data_dir))


def snow_depth_before_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest snow depth of the week before each rain day, to see where rain fell on snow."""
    return records.snow_depth_before_rain(published_daily(spark, data_dir))


def concurrent_dry_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of a country's reporting stations are in a long dry spell, day by day."""
    return records.concurrent_dry_stations(published_daily(spark, data_dir))


def rainfall_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rainfall to expect once in 10 and once in 50 years at each station."""
    return records.rainfall_return_levels(published_daily(spark, data_dir))


def station_climate_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Köppen-Geiger climate of every station with a full year of means."""
    return records.climate_types(published_daily(spark, data_dir))


def station_drought_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """How dry or wet each station's last three months were for the time of year."""
    return records.drought_index(published_daily(spark, data_dir))


def gridded_monthly_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly precipitation on a world grid, from the stations around each point."""
    return neighbours.gridded_precipitation(published_daily(spark, data_dir), tables.stations(spark, data_dir))


def duplicate_station_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations that the archive holds twice, under different IDs."""
    ensure_checkpoint_dir(spark)
    return neighbours.duplicate_records(merge_observation_deliveries(spark, data_dir))


def station_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One gzip CSV file per station with its whole history, in a new folder each run; returns
    the manifest of the files."""
    return write_station_files(merge_observation_deliveries(spark, data_dir), run_path(spark, data_dir, "station_files"))
