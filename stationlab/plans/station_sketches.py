"""Distinct stations over any span of years, from sketches kept beside the archive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stationlab.operators.sketches import merged_sketches, station_sketches, stations_in_spans
from stationlab.plans.common import input_state, job_path, landed_since, run_path
from stationlab.sources import files, tables
from stationlab.workspace import last_published, publish

NAME = "station_sketches"
SKETCHES = "country_code string, year int, stations binary"
# The 30-year periods that climate normals are worked out for, a new one every decade.
NORMAL_PERIODS = [(first, first + 29) for first in range(1871, 2000, 10)]


def published_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored sketches per country and year, brought up to date with the observation files
    that landed since the last run; rows that were sketched before are not read again.

    A run writes a new folder and then publishes it, so one that stops halfway changes nothing."""
    inputs = input_state(spark, data_dir, "observations")
    last = last_published(spark, job_path(spark, data_dir, NAME))
    if last and last.inputs == inputs:
        return spark.read.schema(SKETCHES).parquet(f"{last.path}/sketches")
    landed = files.list_files(spark, tables.table_path(data_dir, "observations"))
    if last:
        known = spark.read.schema(SKETCHES).parquet(f"{last.path}/sketches")
        sketches = merged_sketches(known.unionByName(station_sketches(landed_since(spark, landed, last.path))))
    else:
        sketches = station_sketches(tables.observations(spark, data_dir))
    path = run_path(spark, data_dir, NAME)
    sketches.write.parquet(f"{path}/sketches")
    landed.write.parquet(f"{path}/files")
    publish(spark, path, inputs)
    return spark.read.schema(SKETCHES).parquet(f"{path}/sketches")


def station_sketches_by_year(
    spark: SparkSession, data_dir: str, spans: Sequence[tuple[int, int]] = tuple(NORMAL_PERIODS)
) -> DataFrame:
    """How many different stations each country had in every climate-normal period, or in any
    other spans of years, without reading the observations again."""
    return stations_in_spans(published_sketches(spark, data_dir), spans)
