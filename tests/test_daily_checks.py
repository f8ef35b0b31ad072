"""Checks of the current daily values on small made-up series."""

from __future__ import annotations

from stationlab.operators import daily_checks as checks
from stationlab.plans import daily_checks as jobs
from tests.test_operators import raw_rows


def test_gaps_are_cut_to_the_span_and_come_longest_first(spark):
    # Made-up readings: one before the span, two inside it.
    raw = raw_rows(spark, [("A", d, "TMAX", "1", 0) for d in ("19981231", "19990101", "19990105")])
    spans = spark.createDataFrame([("A", 1999, 1999), ("B", 1999, 1999)], "station_id string, first_year int, last_year int")
    gaps = [(str(r.gap_start), str(r.gap_end), r.gap_days) for r in checks.reporting_gaps(raw, spans).collect()]
    assert gaps == [("1999-01-06", "1999-12-31", 360), ("1999-01-02", "1999-01-04", 3)]


def test_contradictions_reach_across_the_new_year(spark):
    # Made-up readings: a spike on 1 January, and 20 equal days from 20 December.
    spike = [("A", d, "TMAX", v, 0) for d, v in (("19991231", "0"), ("20000101", "300"), ("20000102", "10"))]
    days = [f"199912{d}" for d in range(20, 32)] + [f"2000010{d}" for d in range(1, 9)]
    found = checks.temperature_contradictions(raw_rows(spark, spike + [("B", d, "TMIN", "5", 0) for d in days]))
    rows = [(r.station_id, r.problem) for r in found.collect()]
    assert sorted(rows) == [("A", "spike")] + [("B", "stuck")] * 20


def test_results_outlive_later_runs(spark, odd):
    first = jobs.quality_controlled_daily(spark, odd)
    indices = jobs.annual_climate_indices(spark, odd)
    anomaly = jobs.global_temperature_anomaly(spark, odd)
    again = jobs.quality_controlled_daily(spark, odd)
    assert first.count() == again.count() > 0
    assert indices.count() > 0 and anomaly.count() >= 0
    assert set(indices.inputFiles()) <= set(first.inputFiles())  # both read the published table
