"""Operators on small hand-made tables: the station dimension's edge cases, pairing of
temperature readings, the daily-value merge, windows across year boundaries and the
delivery merge's order independence and restart safety."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from stationlab.operators import deliveries, observations, stations, timeseries
from stationlab.schemas import RAW_OBSERVATIONS, STATIONS, INVENTORY

T0 = dt.datetime(2015, 1, 1)


def raw_rows(spark, rows):
    """Made-up observation rows from (station, date text, element, value text, hours
    after T0)."""
    full = [
        (s, d, e, v, None, None, "S", None, f"daily/{(d or '2015')[:4]}.csv.gz",
         T0 + dt.timedelta(hours=h))
        for s, d, e, v, h in rows
    ]
    return spark.createDataFrame(full, RAW_OBSERVATIONS)


def test_enrichment_edge_cases(spark):
    # Made-up stations and inventory rows for the test.
    st = spark.createDataFrame(
        [
            ("CA000000001", 45.0, -75.0, 100.0, "CA", "OTTAWA", "", "", ""),
            ("US000000001", 36.0, -120.0, 10.0, "CA", "FRESNO", "GSN", "HCN", ""),
            ("US000000002", 36.0, -120.0, 10.0, "CA", "NO INVENTORY", "", "", ""),
            ("US000000003", 36.0, -120.0, 10.0, "", "TAVG ONLY", "", "", ""),
            ("US000000004", 36.0, -120.0, 10.0, "", "TWO TMIN", "", "", ""),
        ],
        STATIONS,
    )
    inv = spark.createDataFrame(
        [
            ("CA000000001", 45.0, -75.0, "TMAX", 1990, 2000),
            ("US000000001", 36.0, -120.0, "TMAX", 1950, 2020),
            ("US000000001", 36.0, -120.0, "TAVG", 1960, 2021),
            ("US000000003", 36.0, -120.0, "TAVG", 1960, 1970),
            ("US000000004", 36.0, -120.0, "TMAX", 1960, 1970),
            ("US000000004", 36.0, -120.0, "TMIN", 1960, 1970),
            ("US000000004", 36.0, -120.0, "TMIN", 1960, 1970),
        ],
        INVENTORY,
    )
    countries = spark.createDataFrame([("US", "United States"), ("CA", "Canada")], "country_code string, country_name string")
    states = spark.createDataFrame([("CA", "CALIFORNIA")], "state_code string, state_name string")
    dim = {r.station_id: r for r in stations.enrich_stations(st, countries, states, inv).collect()}
    assert dim["CA000000001"].state_name is None
    assert dim["US000000001"].state_name == "CALIFORNIA"
    assert dim["CA000000001"].only_temp == "Yes"
    assert dim["US000000004"].only_temp == "Yes"
    assert dim["US000000001"].only_temp == "No"
    assert dim["US000000002"].only_temp == "No" and dim["US000000002"].core_count is None
    assert dim["US000000003"].core_count == 0 and dim["US000000003"].other_count == 1
    assert (dim["US000000001"].first_year, dim["US000000001"].last_year) == (1950, 2021)
    assert len(dim) == 5


def test_only_one_tmin_without_tmax_is_unpaired(spark):
    raw = raw_rows(
        spark,
        [
            ("S1", "20200101", "TMIN", "10", 0),
            ("S1", "20200102", "TMIN", "10", 0),
            ("S1", "20200102", "TMAX", "20", 0),
            ("S1", "20200103", "TMIN", "10", 0),
            ("S1", "20200103", "TMIN", None, 1),
            ("S1", "20200104", "PRCP", "0", 0),
            ("S1", "2020-01-05", "TMIN", "1", 0),
        ],
    )
    got = [(r.station_id, str(r.obs_date)) for r in observations.unpaired_days(raw).collect()]
    assert got == [("S1", "2020-01-01")]
    presence = {str(r.obs_date): (r.n_tmin, r.n_tmax) for r in observations.station_day_presence(raw).collect()}
    assert presence["2020-01-04"] == (0, 0) and presence["2020-01-03"] == (2, 0)


def test_latest_delivery_wins_ties_to_greater_value(spark):
    raw = raw_rows(
        spark,
        [
            ("S1", "20200101", "PRCP", "5", 0),
            ("S1", "20200101", "PRCP", "7", 5),
            ("S1", "20200101", "PRCP", "3", 5),
            ("S1", "20200102", "PRCP", "9", 1),
            ("S1", "20200102", "PRCP", "x", 1),
            ("S1", "20200103", "PRCP", None, 2),
            ("S1", "20200103", "PRCP", "4", 1),
        ],
    )
    got = {str(r.obs_date): r.value for r in observations.daily_values(raw).collect()}
    assert got == {"2020-01-01": 7, "2020-01-02": 9, "2020-01-03": None}


def brute_rolling(values: dict[dt.date, int], days: int = 30):
    out = {}
    for d, v in values.items():
        window = [values[x] for x in values if 0 <= (d - x).days < days]
        out[d] = (v, sum(window), len(window))
    return out


def test_rolling_total_crosses_year_boundaries_like_brute_force(spark):
    rng = random.Random(5)
    start = dt.date(1999, 11, 15)
    rows, values = [], {}
    for i in range(140):
        if rng.random() < 0.6:
            d = start + dt.timedelta(days=i)
            v = rng.randint(0, 50)
            values[d] = v
            rows.append(("S1", d.strftime("%Y%m%d"), "PRCP", str(v), 0))
    raw = raw_rows(spark, rows)
    got = {
        r.obs_date: (r.prcp, r.prcp_30d, r.days_30d)
        for r in timeseries.rolling_precipitation(raw, 30).collect()
    }
    assert got == brute_rolling(values)


def test_dry_spell_runs_break_on_missing_days_and_years(spark):
    rows = [
        ("S1", "20001229", "PRCP", "0", 0),
        ("S1", "20001230", "PRCP", "0", 0),
        ("S1", "20001231", "PRCP", "0", 0),
        ("S1", "20010101", "PRCP", "0", 0),
        ("S1", "20010102", "PRCP", "0", 0),
        ("S1", "20010104", "PRCP", "0", 0),
        ("S1", "20010105", "PRCP", "0", 0),
        ("S1", "20010106", "PRCP", "3", 0),
        ("S2", "20010101", "PRCP", "3", 0),
    ]
    got = {(r.station_id, r.year): (r.longest, str(r.run_start) if r.run_start else None)
           for r in timeseries.longest_dry_spell(raw_rows(spark, rows)).collect()}
    assert got == {("S1", 2000): (3, "2000-12-29"), ("S1", 2001): (2, "2001-01-01"), ("S2", 2001): (0, None)}


def test_wettest_days_two_phase_top_k(spark):
    rows = [("S1", f"{1990 + i % 5}0{1 + i % 9}1{i % 9}", "PRCP", str(v), 0)
            for i, v in enumerate([5, 50, 50, 7, 90, 3, 90, 1, 2, 60])]
    raw = raw_rows(spark, rows)
    daily = sorted(((r.value, r.obs_date) for r in observations.daily_values(raw).collect()),
                   key=lambda x: (-x[0], x[1]))
    got = [(r.rank, r.prcp, r.obs_date) for r in timeseries.wettest_days(raw).orderBy("rank").collect()]
    assert got == [(i + 1, v, d) for i, (v, d) in enumerate(daily[:3])]


def test_delivery_merge_is_order_free_batch_free_and_idempotent(spark, tmp_path):
    rng = random.Random(11)
    rows = []
    for i in range(300):
        d = f"20{10 + rng.randint(0, 3)}01{10 + rng.randint(0, 5)}"
        v = rng.choice(["1", "2", "3", None, "7.0"])
        rows.append(("S" + str(rng.randint(1, 3)), d, "PRCP", v, rng.randint(0, 4)))
    raw = raw_rows(spark, rows).withColumn("batch", F.lit(None).cast("int"))
    ids = list(range(300))
    expected = sorted(tuple(r) for r in observations.daily_values(raw.drop("batch")).collect())

    def run(name, order, n_batches, twice=False):
        labelled = raw_rows(spark, [rows[i] for i in order]).withColumn(
            "_b", (F.monotonically_increasing_id() % n_batches).cast("string")
        )
        table = spark.createDataFrame([], deliveries.CURRENT)
        labels = [str(b) for b in range(n_batches)]
        for step, label in enumerate(labels + (labels if twice else [])):
            merged = deliveries.merge_delivery(table, labelled.where(F.col("_b") == label).drop("_b"))
            merged.write.parquet(str(tmp_path / f"{name}-{step}"))
            table = spark.read.parquet(str(tmp_path / f"{name}-{step}"))
        return sorted(tuple(r) for r in table.collect())

    shuffled = ids[:]
    rng.shuffle(shuffled)
    assert run("one", ids, 1) == expected
    assert run("many", shuffled, 5) == expected
    assert run("twice", shuffled, 3, twice=True) == expected


def test_element_helpers(spark):
    raw = raw_rows(spark, [("S1", "20200101", "TMIN", "1", 0), ("S1", "20200101", "WT01", "1", 0),
                           ("S1", "20200101", "TMAX", "2", 0)])
    marked = observations.with_element_indicators(raw).select("element", "TMIN", "TMAX").collect()
    assert {tuple(r) for r in marked} == {("TMIN", 1, 0), ("WT01", 0, 0), ("TMAX", 0, 1)}
    assert {r.element for r in observations.filter_core_elements(raw).collect()} == {"TMIN", "TMAX"}
