"""Inputs shared by the named jobs: parsed lookups, the station dimension, and the
write-then-read-back step of exports."""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.operators.stations import enrich_stations
from stationlab.schemas import RAW_OBSERVATIONS
from stationlab.sources import files, fixed_width, sinks, tables
from stationlab.workspace import output_path

FILES = "path string, bytes long, modified_at timestamp"


def countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return fixed_width.parse_countries(tables.country_lines(spark, data_dir))


def states(spark: SparkSession, data_dir: str) -> DataFrame:
    return fixed_width.parse_states(tables.state_lines(spark, data_dir))


def enriched_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station dimension built from the metadata tables."""
    return enrich_stations(
        tables.stations(spark, data_dir),
        countries(spark, data_dir),
        states(spark, data_dir),
        tables.inventory(spark, data_dir),
    )


def job_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """The folder of job ``name`` over the tables in ``data_dir``, which holds its runs."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return output_path(spark, name, digest)


def run_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """A new folder for one run of job ``name``, named for the time it starts. A later run
    never touches the files that an earlier result still reads."""
    started = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{job_path(spark, data_dir, name)}/{started}-{uuid.uuid4().hex[:8]}"


def input_state(spark: SparkSession, data_dir: str, *names: str) -> str:
    """A checksum over the path, size and time of every file of the named tables: it changes
    when a table does."""
    listed = [files.list_files(spark, tables.table_path(data_dir, n)) for n in names]
    each = F.xxhash64("path", "bytes", "modified_at").cast("decimal(38,0)")
    found = reduce(DataFrame.unionAll, listed).agg(F.count("*").alias("n"), F.sum(each).alias("checksum")).first()
    return f"{found.n}:{found.checksum}"


def landed_since(spark: SparkSession, landed: DataFrame, run: str) -> DataFrame:
    """Rows of the observation files in ``landed`` that are not among those that the run in
    folder ``run`` listed under ``files``."""
    before = spark.read.schema(FILES).parquet(f"{run}/files")
    new = [r.path for r in landed.join(before, landed.columns, "left_anti").collect()]
    if not new:
        return spark.createDataFrame([], RAW_OBSERVATIONS)
    return spark.read.schema(RAW_OBSERVATIONS).parquet(*new)


def export_single_csv(
    spark: SparkSession,
    df: DataFrame,
    data_dir: str,
    name: str,
    *,
    order_by: Sequence[str | Column] | None = None,
    header: bool = True,
) -> DataFrame:
    """Write ``df`` as one CSV file to a new folder of the job and return the written rows
    read back (so the caller reads the file, not a second evaluation of the plan)."""
    path = run_path(spark, data_dir, name)
    sinks.write_single_csv(df, path, order_by=order_by, header=header)
    return sinks.read_csv(spark, path, df.schema, header=header)


def export_csv(
    spark: SparkSession, df: DataFrame, data_dir: str, name: str, *, header: bool = True
) -> DataFrame:
    """Write ``df`` as a multi-part CSV to a new folder of the job, and read it back."""
    path = run_path(spark, data_dir, name)
    sinks.write_csv(df, path, header=header)
    return sinks.read_csv(spark, path, df.schema, header=header)


def export_csv_gzip(spark: SparkSession, df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Write ``df`` as gzip CSV with a header to a new folder of the job, and read it back."""
    path = run_path(spark, data_dir, name)
    sinks.write_csv_gzip(df, path)
    return sinks.read_csv(spark, path, df.schema, header=True)
