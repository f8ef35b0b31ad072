"""Physical plans of the lazy jobs: native expressions only (no Python evaluation), no
Cartesian or nested-loop joins, filters and column pruning reaching the Parquet scan,
and one scan of inventory for the whole station dimension."""

from __future__ import annotations

import re

import pytest

from stationlab.plans import archive, climate, rainfall, stations
from stationlab.plans.common import enriched_stations

LAZY_JOBS = [
    archive.busiest_stations,
    archive.conflicting_observation_keys,
    archive.core_element_observation_counts,
    archive.distinct_station_count,
    archive.exact_duplicate_rows,
    archive.implausible_value_screen,
    archive.inventory_observation_reconciliation,
    archive.observation_counts_by_year,
    archive.orphan_observations,
    archive.station_day_temperature_presence,
    archive.station_year_element_completeness,
    archive.stations_per_country_year,
    archive.unpaired_tmin_days,
    climate.approx_element_value_quantiles,
    climate.country_annual_temperature_anomaly,
    climate.country_monthly_temperature_means,
    climate.daily_temperature_range,
    climate.latest_station_readings,
    climate.longest_dry_spell,
    climate.rolling_30day_precipitation,
    climate.snow_season_bounds,
    climate.station_daily_wide,
    climate.station_monthly_climatology,
    climate.station_record_extremes,
    climate.station_temperature_trend,
    climate.station_wettest_days,
    rainfall.rainfall_table,
    rainfall.resolve_rainfall_iso3,
    rainfall.rainfall_choropleth_table,
    stations.country_station_profile,
    stations.station_activity_counts,
    stations.unknown_lookup_codes,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_plan_is_native_and_has_no_cartesian_join(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_station_dimension_scans_inventory_once(spark, sf001):
    plan = plan_of(enriched_stations(spark, sf001))
    assert len(re.findall(r"FileScan parquet .*inventory\.parquet", plan)) == 1


def test_element_filter_and_pruning_reach_the_scan(spark, sf001):
    plan = plan_of(rainfall.rainfall_table(spark, sf001))
    scan = next(line for line in plan.splitlines() if "observations.parquet" in line)
    assert "EqualTo(element,PRCP)" in scan
    assert "loaded_at" not in scan and "q_flag" not in scan


def test_country_prefix_reaches_the_scan(spark, sf001):
    from stationlab.operators.temperature import country_temperature_extract
    from stationlab.sources import tables

    plan = plan_of(country_temperature_extract(tables.observations(spark, sf001), "NZ"))
    scan = next(line for line in plan.splitlines() if "observations.parquet" in line)
    assert "StringStartsWith(station_id,NZ)" in scan


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (archive.conflicting_observation_keys, 1),
        (archive.station_year_element_completeness, 1),
        (climate.country_annual_temperature_anomaly, 2),  # the second one moves yearly sums
        (climate.longest_dry_spell, 1),
    ],
    ids=lambda v: getattr(v, "__name__", ""),
)
def test_observations_are_read_and_dealt_once(spark, sf001, job, shuffles):
    plan = plan_of(job(spark, sf001))
    assert len(re.findall(r"FileScan parquet .*observations\.parquet", plan)) == 1
    assert plan.count("Exchange hashpartitioning") == shuffles
