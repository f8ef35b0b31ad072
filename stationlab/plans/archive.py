"""Archive jobs: file catalogs, ingest of the yearly files, row counts and audits."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlab.functions import country_code, int_value, obs_date
from stationlab.operators import observations as obs
from stationlab.operators import quality, temperature
from stationlab.operators.joins import attach_dimension
from stationlab.plans.common import enriched_stations, export_csv_gzip, run_path
from stationlab.schemas import RAW_OBSERVATIONS, TYPED_OBSERVATIONS
from stationlab.sources import daily_csv, files, sinks, tables

TYPED_WITH_YEAR = T.StructType(TYPED_OBSERVATIONS.fields + [T.StructField("year", T.IntegerType())])


def archive_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.file_catalog(tables.archive_files(spark, data_dir))


def dataset_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.dataset_footprint(archive_file_catalog(spark, data_dir))


def file_block_report(spark: SparkSession, data_dir: str, block_bytes: int = 134217728) -> DataFrame:
    return files.file_block_report(tables.archive_files(spark, data_dir), block_bytes)


def write_typed_table(typed: DataFrame, path: str) -> None:
    """Write typed observations partitioned by year, replacing an earlier run.

    The ``rebalance`` hint shuffles rows by year and lets AQE size the output
    partitions: small years are packed together and a dense year is split over several
    tasks, so each year gets a few files of a sensible size instead of one file per
    task and year, and no single task writes a whole dense year.
    """
    (
        typed.withColumn("year", F.year("obs_date"))
        .hint("rebalance", "year")
        .write.mode("overwrite")
        .partitionBy("year")
        .parquet(path)
    )


def read_typed_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TYPED_WITH_YEAR).parquet(path)


def ingest_observation_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type every observation row and write one table partitioned by year; returns the
    written table. Each run writes a whole new table, so no row is written twice."""
    raw = tables.observations(spark, data_dir)
    path = run_path(spark, data_dir, "observations_typed")
    write_typed_table(obs.typed_observations(raw), path)
    return read_typed_table(spark, path)


def load_yearly_files(spark: SparkSession, root: str, years: Iterable[int] | None = None) -> DataFrame:
    """Typed rows of the yearly CSV files under ``root/daily`` (all, or the chosen years),
    with ``file_year``, the year in the name of the file that a row came in."""
    typed = obs.typed_observations(daily_csv.read_daily_csv(spark, root, years))
    file_year = F.regexp_extract("source_file", r"([0-9]{4})\.csv\.gz", 1).try_cast("int")
    return typed.withColumn("file_year", file_year).drop("source_file", "loaded_at")


def ingest_daily_csv(
    spark: SparkSession, root: str, out_path: str, years: Iterable[int] | None = None
) -> DataFrame:
    """Type the yearly CSV files under ``root/daily`` (all, or the chosen years) into the
    typed table at ``out_path``, replacing it, and return the written table."""
    raw = daily_csv.read_daily_csv(spark, root, years)
    write_typed_table(obs.typed_observations(raw), out_path)
    return read_typed_table(spark, out_path)


def split_observations(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the rows that fail typing to a quarantine table with the reason, and the valid
    rows to a typed table; returns both."""
    checked = quality.validation_reason(tables.observations(spark, data_dir))
    path = run_path(spark, data_dir, "observations_split")
    checked.where(F.col("reason").isNotNull()).write.parquet(f"{path}/quarantine")
    valid = checked.where(F.col("reason").isNull()).drop("reason")
    write_typed_table(obs.typed_observations(valid), f"{path}/valid")
    schema = T.StructType(RAW_OBSERVATIONS.fields + [T.StructField("reason", T.StringType())])
    return spark.read.schema(schema).parquet(f"{path}/quarantine"), read_typed_table(spark, f"{path}/valid")


def quarantine_malformed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows that fail typing, with the reason; the valid ones are written beside them."""
    return split_observations(spark, data_dir)[0]


def observation_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return obs.observation_counts_by_year(tables.observations(spark, data_dir))


def observation_counts_by_file(
    spark: SparkSession, data_dir: str, years: Iterable[int] = range(2015, 2021)
) -> DataFrame:
    return obs.observation_counts_by_file(spark, tables.observations(spark, data_dir), years)


def core_element_observation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return obs.core_element_counts(tables.observations(spark, data_dir))


def busiest_stations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return obs.busiest_stations(tables.observations(spark, data_dir), k)


def quality_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return obs.quality_flag_summary(tables.observations(spark, data_dir))


def distinct_station_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return obs.distinct_station_count(
        tables.observations(spark, data_dir), tables.stations(spark, data_dir)
    )


def orphan_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_station_ids(
        tables.observations(spark, data_dir), tables.stations(spark, data_dir)
    )


def orphan_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_observations(
        tables.observations(spark, data_dir), tables.stations(spark, data_dir)
    )


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.exact_duplicate_rows(tables.observations(spark, data_dir))


def conflicting_observation_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.conflicting_keys(tables.observations(spark, data_dir))


def implausible_value_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.implausible_values(tables.observations(spark, data_dir))


def station_year_element_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.station_year_element_completeness(tables.observations(spark, data_dir))


def inventory_observation_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.inventory_observation_reconciliation(
        tables.inventory(spark, data_dir), tables.observations(spark, data_dir)
    )


def station_day_temperature_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    return obs.station_day_presence(tables.observations(spark, data_dir))


def unpaired_tmin_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return obs.unpaired_days(tables.observations(spark, data_dir))


def unpaired_tmin_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return obs.unpaired_summary(unpaired_tmin_days(spark, data_dir))


def delivery_lag_by_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late each yearly file's rows landed after their day."""
    return quality.delivery_lag_by_file(tables.observations(spark, data_dir))


def element_coverage_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations reporting each core element per country and decade."""
    return obs.element_coverage_by_decade(tables.observations(spark, data_dir))


def source_flag_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sources fed each country's rows, decade by decade."""
    return obs.source_flag_mix(tables.observations(spark, data_dir))


def stations_per_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return obs.stations_per_country_year(tables.observations(spark, data_dir))


SAMPLE_ORDER = ("station_id", "obs_date", "element", "loaded_at", "value")


def observation_sample(raw: DataFrame, n: int = 1000) -> DataFrame:
    """The first ``n`` rows by station, date text, element, landing time and value text.

    ``orderBy().limit()`` runs as a take-ordered: each partition keeps its own first
    ``n`` and only those are merged, so the sample costs one scan and no full sort.
    """
    return raw.orderBy(*[F.col(c).asc_nulls_first() for c in SAMPLE_ORDER]).limit(n)


def observation_sample_with_stations(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The ordered sample with station attributes, written as gzip CSV with a header."""
    sample = observation_sample(tables.observations(spark, data_dir), n)
    typed = sample.select(
        "station_id",
        obs_date("obs_date").alias("obs_date"),
        "element",
        int_value("value").alias("value"),
        "loaded_at",
    )
    dim = enriched_stations(spark, data_dir).select(
        "station_id", "station_name", "country_name", "latitude", "longitude"
    )
    joined = typed.join(dim, "station_id", "left")
    return export_csv_gzip(spark, joined, data_dir, "observation_sample")


def sample_station_check(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """Distinct stations of the ordered sample and how many are not in the station list."""
    ids = observation_sample(tables.observations(spark, data_dir), n).select("station_id").distinct()
    known = tables.stations(spark, data_dir).select("station_id", F.lit(True).alias("_known"))
    marked = ids.join(known, "station_id", "left")
    return marked.agg(
        F.count(F.lit(1)).alias("stations"), F.count_if(F.col("_known").isNull()).alias("unknown")
    )


def observations_with_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation with attributes of its station from the dimension.

    The dimension is one row per station; it is joined without a broadcast hint, and
    AQE turns the join into a broadcast when the dimension's measured size is under
    its threshold, else it stays a sort-merge join.
    """
    raw = tables.observations(spark, data_dir)
    facts = raw.select(
        "station_id",
        obs_date("obs_date").alias("obs_date"),
        "element",
        int_value("value").alias("value"),
        "s_flag",
        country_code("station_id").alias("country_code"),
    )
    dim = enriched_stations(spark, data_dir).select(
        "station_id", "country_name", "station_name", "latitude", "longitude", "elevation"
    )
    joined = attach_dimension(facts, dim, "station_id")
    return joined.select(
        "station_id",
        "obs_date",
        "element",
        "value",
        "s_flag",
        "country_code",
        "country_name",
        "station_name",
        "latitude",
        "longitude",
        "elevation",
    )


def export_row_audit(spark: SparkSession, data_dir: str, country: str = "NZ") -> DataFrame:
    """Write a country's temperature extract as headerless CSV, read the lines back and
    compare the line count with the extract's row count."""
    extract = temperature.country_temperature_extract(tables.observations(spark, data_dir), country)
    path = run_path(spark, data_dir, "export_row_audit")
    sinks.write_csv(extract, path, header=False)
    table_rows = extract.agg(F.count(F.lit(1)).alias("table_rows"))
    file_rows = sinks.count_lines(spark, path)
    return table_rows.select(
        "table_rows",
        F.lit(file_rows.scalar()).alias("file_rows"),
    ).select(
        "table_rows", "file_rows", (F.col("table_rows") == F.col("file_rows")).alias("matches")
    )
