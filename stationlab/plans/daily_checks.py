"""Jobs that check the current daily values and publish those that pass."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.operators import daily_checks
from stationlab.operators import stations as st
from stationlab.plans.common import input_state, job_path, run_path
from stationlab.sources import tables
from stationlab.workspace import last_published, publish

SINCE = dt.datetime(2011, 1, 1, tzinfo=dt.timezone.utc)
CHECKED = "quality_controlled_daily"
CHECKED_COLUMNS = "station_id string, obs_date date, element string, value int, country_code string, year int"


def station_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days on which an active station reported no value of an element."""
    spans = st.station_active_span(tables.inventory(spark, data_dir))
    return daily_checks.reporting_gaps(tables.observations(spark, data_dir), spans)


def country_extreme_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusually hot station-days per country and year."""
    return daily_checks.extreme_day_counts(tables.observations(spark, data_dir))


def observation_changes_since(spark: SparkSession, data_dir: str, since: dt.datetime = SINCE) -> DataFrame:
    """What a copy of the current table made at ``since`` has to change to be up to date."""
    return daily_checks.changes_since(tables.observations(spark, data_dir), since)


def temperature_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature readings that contradict the station's other readings."""
    return daily_checks.temperature_contradictions(tables.observations(spark, data_dir))


def quality_controlled_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily values that pass every check, written by year beside the rejected ones.

    One pass writes both: folders ``reason=accepted`` and one for each reason. Every run
    writes a folder of its own and then publishes it in place of the last one, so results
    that are still being read stay whole."""
    inputs = input_state(spark, data_dir, "observations", "stations")
    judged = daily_checks.judged_daily(tables.observations(spark, data_dir), tables.stations(spark, data_dir))
    path = run_path(spark, data_dir, CHECKED)
    outcome = judged.withColumn("reason", F.coalesce("reason", F.lit("accepted")))
    outcome.hint("rebalance", "reason", "year").write.partitionBy("reason", "year").parquet(path)
    publish(spark, path, inputs)
    return _accepted(spark, path)


def _accepted(spark: SparkSession, path: str) -> DataFrame:
    written = spark.read.schema(CHECKED_COLUMNS + ", reason string").parquet(path)
    return written.where(F.col("reason") == "accepted").drop("reason")


def published_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published table of checked daily values. It is made first when there is none yet,
    or when the files that it was made from have changed since."""
    last = last_published(spark, job_path(spark, data_dir, CHECKED))
    if last and last.inputs == input_state(spark, data_dir, "observations", "stations"):
        return _accepted(spark, last.path)
    return quality_controlled_daily(spark, data_dir)


def annual_climate_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard yearly climate indices per station, from the quality-controlled values."""
    return daily_checks.climate_indices(published_daily(spark, data_dir))


def global_temperature_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worldwide monthly temperature anomaly against 1961-1990; the anomalies per grid cell
    that it is made of are written beside the other exports."""
    cells = daily_checks.cell_anomalies(published_daily(spark, data_dir), tables.stations(spark, data_dir))
    path = run_path(spark, data_dir, "temperature_anomaly_cells")
    cells.write.parquet(path)
    return daily_checks.global_anomaly(spark.read.schema(cells.schema).parquet(path))
