"""Jobs over many rows share them out to as many tasks as their number needs."""

import re

import pytest
from pyspark.sql import functions as F

from stationlab.operators import daily_checks, deliveries, partitions, quality, station_records, timeseries
from stationlab.schemas import RAW_OBSERVATION_COLUMNS


@pytest.fixture
def raw(spark, monkeypatch):
    """Made-up readings of 40 stations over 10 years, with ten rows to a task."""
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 10)
    rows = spark.range(400).select(
        F.concat(F.lit("NZ"), F.col("id") % 40).alias("station_id"), F.concat(2000 + F.floor(F.col("id") / 40), F.lit("0101")).alias("obs_date"),
        F.lit("PRCP").alias("element"), F.lit("0").alias("value"), F.timestamp_seconds(F.col("id")).alias("loaded_at"),
    )
    return rows.select(*(F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in RAW_OBSERVATION_COLUMNS))


def tasks(rows) -> set[int]:
    """The numbers of tasks that a job's rows are dealt out to by a key."""
    plan = rows._jdf.queryExecution().analyzed().toString()
    return {int(n) for n in re.findall(r"RepartitionByExpression \[.*\], (\d+)", plan)}


@pytest.mark.parametrize("job", [
    timeseries.rolling_precipitation, timeseries.longest_dry_spell, timeseries.station_daily_wide,
    quality.conflicting_keys, quality.exact_duplicate_rows, daily_checks.temperature_contradictions,
])
def test_tasks_grow_with_the_rows(raw, job):
    assert tasks(job(raw)) == {40}


@pytest.mark.parametrize("job", [station_records.snow_depth_before_rain, station_records.concurrent_dry_stations])
def test_tasks_grow_with_the_daily_values(raw, job):
    daily = raw.select(
        "station_id", F.to_date("obs_date", "yyyyMMdd").alias("obs_date"), "element", F.col("value").cast("int").alias("value"),
        F.lit("NZ").alias("country_code"),
    )
    assert tasks(job(daily)) == {40}


def test_tasks_grow_with_the_checked_deliveries(raw):
    assert tasks(daily_checks.judged_daily(raw, raw.select("station_id").distinct())) == {40}


def test_tasks_grow_with_the_merged_deliveries(spark, raw):
    assert tasks(deliveries.merge_delivery(spark.createDataFrame([], deliveries.CURRENT), raw)) == {40}
