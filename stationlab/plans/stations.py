"""Station dimension and census jobs over the metadata tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.operators import stations as st
from stationlab.plans.common import (
    countries,
    enriched_stations,
    export_csv,
    export_csv_gzip,
    states,
)
from stationlab.sources import fixed_width, tables


def parse_country_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return fixed_width.parse_countries(tables.country_lines(spark, data_dir))


def parse_state_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return fixed_width.parse_states(tables.state_lines(spark, data_dir))


def raw_line_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` lines of the countries file, unparsed."""
    return fixed_width.preview_lines(tables.country_lines(spark, data_dir), n)


def build_enriched_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station dimension, written as gzip CSV with a header and read back."""
    return export_csv_gzip(spark, enriched_stations(spark, data_dir), data_dir, "enriched_stations")


def station_active_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.station_active_span(tables.inventory(spark, data_dir))


def station_element_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.station_element_count(tables.inventory(spark, data_dir))


def station_core_other_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.station_core_other_counts(tables.inventory(spark, data_dir))


def stations_all_core(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.stations_all_core(tables.inventory(spark, data_dir))


def stations_only_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.stations_only_temperature(tables.inventory(spark, data_dir))


def station_element_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.station_element_sets(tables.inventory(spark, data_dir))


def inventory_element_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        tables.inventory(spark, data_dir)
        .groupBy("element")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "element")
    )


def station_activity_counts(
    spark: SparkSession, data_dir: str, year: int = 2020, cutoff: int = 2000
) -> DataFrame:
    return st.station_activity_counts(enriched_stations(spark, data_dir), year, cutoff)


def network_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.network_counts(tables.stations(spark, data_dir))


def hemisphere_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.hemisphere_counts(tables.stations(spark, data_dir))


def us_territory_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    named = st.join_countries(
        st.with_country_code(tables.stations(spark, data_dir)), countries(spark, data_dir)
    )
    return st.territory_counts(named)


def stations_per_country_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.stations_per_country(tables.stations(spark, data_dir), countries(spark, data_dir))


def stations_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations per country, written as CSV and read back."""
    return export_csv(spark, stations_per_country_table(spark, data_dir), data_dir, "stations_per_country")


def stations_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """US stations per state, written as CSV and read back."""
    counts = st.stations_per_state(tables.stations(spark, data_dir), states(spark, data_dir))
    return export_csv(spark, counts, data_dir, "stations_per_state")


def top_countries_by_stations(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return st.top_by(
        stations_per_country_table(spark, data_dir),
        k,
        [F.desc("n"), F.asc("country_code")],
        ["country_code", "n", "country_name"],
    )


def max_stations_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations_per_country_table(spark, data_dir).agg(F.max("n").alias("max_n"))


def country_station_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.country_station_profile(enriched_stations(spark, data_dir))


def unknown_lookup_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.unknown_lookup_codes(
        tables.stations(spark, data_dir), countries(spark, data_dir), states(spark, data_dir)
    )


def inventory_coordinate_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.inventory_coordinate_mismatch(
        tables.inventory(spark, data_dir), tables.stations(spark, data_dir)
    )
