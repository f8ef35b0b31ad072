"""Every job that has expected-result SQL beside it returns the same rows as the SQL does in
DuckDB, over the regular tables and over the tables with nulls, repeats and odd keys."""

from __future__ import annotations

from pathlib import Path

import pytest

from stationlab.plans import archive, climate, daily_checks, deliveries, geo, rainfall, station_records, station_sketches, stations
from tests.compare import assert_same

SQL_DIR = Path(__file__).resolve().parents[1] / "stationlab" / "plans" / "sql"
MODULES = (archive, climate, daily_checks, deliveries, geo, rainfall, station_records, station_sketches, stations)


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    return None


CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if job(p.stem) is not None)


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    sql = (SQL_DIR / f"{name}.sql").read_text()
    assert_same(job(name)(spark, data_dir), data_dir, sql)
