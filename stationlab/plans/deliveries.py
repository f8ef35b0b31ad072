"""The current observation table, kept by merging deliveries as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.operators.deliveries import CURRENT, merge_delivery
from stationlab.plans.common import input_state, job_path, landed_since, run_path
from stationlab.sources import files, tables
from stationlab.workspace import last_published, publish

NAME = "current_observations"


def _rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CURRENT).parquet(f"{path}/rows").drop("year")


def merge_observation_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the observation files that landed since the last run into the current table, one
    row per station, day and element (latest delivery wins), and return it.

    The last table and the new files' rows are merged in one pass and written, by year, to a
    new folder with the list of all files merged so far; then that folder is published. A run
    that stops before that changes nothing, and the next one merges the same files again."""
    inputs = input_state(spark, data_dir, "observations")
    last = last_published(spark, job_path(spark, data_dir, NAME))
    if last and last.inputs == inputs:
        return _rows(spark, last.path)
    landed = files.list_files(spark, tables.table_path(data_dir, "observations"))
    if last:
        current, delivery = _rows(spark, last.path), landed_since(spark, landed, last.path)
    else:
        current, delivery = spark.createDataFrame([], CURRENT), tables.observations(spark, data_dir)
    path = run_path(spark, data_dir, NAME)
    rows = merge_delivery(current, delivery).withColumn("year", F.year("obs_date"))
    rows.hint("rebalance", "year").write.partitionBy("year").parquet(f"{path}/rows")
    landed.write.parquet(f"{path}/files")
    publish(spark, path, inputs)
    return _rows(spark, path)
