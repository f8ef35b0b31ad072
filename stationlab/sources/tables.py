"""Loading the archive's tables.

Each table is one Parquet dataset named after the table under a data folder. Loaders
return plain lazy scans: Catalyst prunes the columns a job does not use and pushes
its filters into the Parquet reader, so no loader selects or filters on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlab.schemas import RAW_OBSERVATIONS

TABLES = (
    "observations",
    "stations",
    "inventory",
    "country_lines",
    "state_lines",
    "iso_codes",
    "map_features",
    "archive_files",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A lazy scan of one table of the archive."""
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}; expected one of {', '.join(TABLES)}")
    return spark.read.parquet(table_path(data_dir, name))


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw observation rows with their declared schema: all text, plus the delivering file
    and landing time."""
    return spark.read.schema(RAW_OBSERVATIONS).parquet(table_path(data_dir, "observations"))


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "stations")


def inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "inventory")


def country_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "country_lines")


def state_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "state_lines")


def iso_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "iso_codes")


def map_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "map_features")


def archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "archive_files")
