"""Jobs that keep a table, run again after their source has gained rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationlab.operators import deliveries, rainfall, sketches
from stationlab.plans import deliveries as plans
from stationlab.plans import station_sketches
from stationlab.plans.deliveries import merge_observation_deliveries
from stationlab.sources import sinks

SCHEMA = (
    "station_id string, obs_date string, element string, value string, m_flag string, "
    "q_flag string, s_flag string, obs_time string, source_file string, loaded_at timestamp"
)


def rows_at(spark, *given):
    """Observations made up for the tests: day, value and landing hour."""
    start = dt.datetime(2020, 1, 1)
    return spark.createDataFrame(
        [("NZ1", d, "TMAX", v, None, None, None, None, "f", start + dt.timedelta(hours=h)) for d, v, h in given],
        SCHEMA,
    )


def test_merge_takes_in_rows_of_a_year_merged_before(spark, tmp_path):
    source = f"{tmp_path}/observations.parquet"

    def merged():
        table = merge_observation_deliveries(spark, str(tmp_path))
        return {(str(r.obs_date), r.value) for r in table.collect()}

    rows_at(spark, ("20200101", "1", 5), ("20190101", "7", 5)).write.parquet(source)
    assert merged() == {("2020-01-01", 1), ("2019-01-01", 7)}
    first = merge_observation_deliveries(spark, str(tmp_path))
    rows_at(spark, ("20200101", "2", 6), ("20200102", "3", 1)).write.mode("append").parquet(source)
    assert merged() == {("2020-01-01", 2), ("2020-01-02", 3), ("2019-01-01", 7)}
    assert merged() == merged()
    assert {(str(r.obs_date), r.value) for r in first.collect()} == {("2020-01-01", 1), ("2019-01-01", 7)}


def test_merge_reads_only_new_files_and_survives_a_stop(spark, tmp_path, monkeypatch):
    source = f"{tmp_path}/observations.parquet"
    rows_at(spark, ("20200101", "1", 5)).write.parquet(source)
    merge_observation_deliveries(spark, str(tmp_path))
    rows_at(spark, ("20200101", "2", 6)).write.mode("append").parquet(source)
    read = []
    merge = deliveries.merge_delivery
    monkeypatch.setattr(plans, "merge_delivery", lambda c, d: merge(c, read.append(d.count()) or d))
    with monkeypatch.context() as stopped:
        def stop(*_):
            raise RuntimeError("stopped before publishing")

        stopped.setattr(plans, "publish", stop)
        with pytest.raises(RuntimeError):
            merge_observation_deliveries(spark, str(tmp_path))
    assert [r.value for r in merge_observation_deliveries(spark, str(tmp_path)).collect()] == [2]
    assert read == [1, 1]
    assert [r.value for r in merge_observation_deliveries(spark, str(tmp_path)).collect()] == [2]
    assert read == [1, 1]


def test_sketches_take_in_only_new_files(spark, tmp_path, monkeypatch):
    source = f"{tmp_path}/observations.parquet"
    read = []
    sketch = sketches.station_sketches
    monkeypatch.setattr(station_sketches, "station_sketches", lambda d: read.append(d.count()) or sketch(d))

    def land(*stations):
        rows = rows_at(spark, ("20000101", "1", 5), ("20010101", "1", 5))
        each = F.explode(F.array(*map(F.lit, stations)))
        rows.withColumn("station_id", each).write.mode("append").parquet(source)

    def found():
        table = station_sketches.station_sketches_by_year(spark, str(tmp_path), [(2000, 2001), (2001, 2010), (1990, 1999)])
        return {(r.country_code, r.first_year): r.stations_est for r in table.collect()}

    land("NZ1", "NZ2", "US1")
    assert found() == {("NZ", 2000): 2, ("NZ", 2001): 2, ("US", 2000): 1, ("US", 2001): 1}
    land("NZ2", "NZ3")
    assert found() == found() == {("NZ", 2000): 3, ("NZ", 2001): 3, ("US", 2000): 1, ("US", 2001): 1}
    assert read == [6, 4]


def test_sketches_of_many_stations_are_close(spark):
    stations = spark.range(60_000).select(
        F.concat(F.lit("NZ"), F.col("id") % 40_000).alias("station_id"),
        F.concat(F.lit(1990) + F.col("id") % 7, F.lit("0101")).alias("obs_date"),
    )
    (row,) = sketches.stations_in_spans(sketches.station_sketches(stations), [(1990, 1999)]).collect()
    assert abs(row.stations_est - 40_000) < 1200


def test_csv_returns_text_as_written(spark, tmp_path):
    texts = [" A ", " ", "", None, 'say "so"', "two\nlines", "a,b", "\\"]
    table = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    sinks.write_csv_gzip(table, str(tmp_path / "csv"))
    back = sinks.read_csv(spark, str(tmp_path / "csv"), table.schema, header=True)
    assert [r.t for r in back.orderBy("i").collect()] == texts


def test_rainfall_is_broadcast_to_stations(spark):
    yearly = spark.createDataFrame(
        [("NZ", "New Zealand", 2000, 1.5), ("XX", None, 2001, 2.0)],
        "country_code string, country_name string, year int, avg_prcp double",
    )
    stations = spark.createDataFrame(
        [("NZ1", 1.0, 2.0), ("NZ2", 3.0, 4.0)], "station_id string, longitude double, latitude double"
    )
    points = rainfall.rainfall_station_points(yearly, stations)
    assert sorted((r.country_code, r.longitude) for r in points.where("longitude IS NOT NULL").collect()) == [
        ("NZ", 1.0), ("NZ", 3.0)
    ]
    assert [r.country_code for r in points.where("longitude IS NULL").collect()] == ["XX"]
    assert "BroadcastHashJoin" in points._jdf.queryExecution().executedPlan().toString()
