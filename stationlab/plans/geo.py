"""Geographic jobs: station pair distances, radius search, nearest neighbours,
proximity groups and regions, and the TMAX gap-fill model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlab.operators import clustering, gapfill, spatial
from stationlab.plans.common import export_csv
from stationlab.sources import tables
from stationlab.workspace import ensure_checkpoint_dir


def station_pair_table(spark: SparkSession, data_dir: str, country: str = "NZ") -> DataFrame:
    return spatial.station_pairs(tables.stations(spark, data_dir), country)


def nz_station_pair_distances(spark: SparkSession, data_dir: str, country: str = "NZ") -> DataFrame:
    """Every ordered pair of a country's stations with the distance, written as CSV."""
    return export_csv(
        spark, station_pair_table(spark, data_dir, country), data_dir, f"{country.lower()}_station_pairs"
    )


def farthest_station_pairs(
    spark: SparkSession, data_dir: str, country: str = "NZ", k: int = 20
) -> DataFrame:
    return spatial.rank_pairs(station_pair_table(spark, data_dir, country), k, farthest=True)


def stations_near_point(
    spark: SparkSession,
    data_dir: str,
    lat: float = -41.29,
    lon: float = 174.78,
    radius_km: float = 100.0,
) -> DataFrame:
    return spatial.stations_near_point(tables.stations(spark, data_dir), lat, lon, radius_km)


def nearest_station_neighbor(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.nearest_station_neighbor(spark, tables.stations(spark, data_dir))


def station_proximity_groups(spark: SparkSession, data_dir: str, link_km: float = 5.0) -> DataFrame:
    return spatial.proximity_groups(spark, tables.stations(spark, data_dir), link_km)


def station_kmeans_regions(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return clustering.kmeans_regions(tables.stations(spark, data_dir), k)


def tmax_gap_fill_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the TMAX model on complete station-days and fill every TMAX gap.

    The station-day table feeds training, scoring and filling, so it is checkpointed
    to the shared folder once (cutting its lineage) rather than recomputed."""
    ensure_checkpoint_dir(spark)
    days = gapfill.station_days(
        tables.observations(spark, data_dir), tables.stations(spark, data_dir)
    ).checkpoint()
    fitted = gapfill.fit_gap_fill_model(days)
    return gapfill.fill_tmax_gaps(days, fitted)
