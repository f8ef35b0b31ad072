"""The command-line runner lists the jobs and runs one by name."""

from __future__ import annotations

from stationlab.__main__ import jobs, main


def test_lists_every_job_with_spark_and_folder():
    names = jobs()
    assert {"rainfall_by_country_year", "hemisphere_counts", "station_proximity_groups"} <= set(names)
    assert "_extract" not in names


def test_runs_a_job_into_parquet(spark, sf001, tmp_path):
    out = str(tmp_path / "counts")
    assert main(["hemisphere_counts", sf001, "--out", out]) == 0
    row = spark.read.parquet(out).first()
    assert row.north + row.south + row.equator > 0


def test_lists_without_a_job(capsys):
    assert main(["--list"]) == 0
    assert "stations_near_point" in capsys.readouterr().out.split()
