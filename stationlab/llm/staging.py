"""Loading text tables, and tables kept between the steps of a job."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlab.workspace import output_path


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A lazy scan of the Parquet table ``name`` under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the cluster's shared folder that no other run uses."""
    return output_path(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back: later steps neither
    compute it again nor depend on the executors that made it."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_id_order(docs: DataFrame, rows_per_task: int) -> DataFrame:
    """``docs`` dealt to tasks by ranges of doc_id, each range sorted, nulls first; rows
    that share a doc_id are ordered by their text."""
    tasks = max(1, -(-docs.count() // rows_per_task))
    return docs.repartitionByRange(tasks, "doc_id").sortWithinPartitions("doc_id", "text")


def in_places(rows: DataFrame, order: list[Column], rows_per_task: int = 500_000) -> DataFrame:
    """``rows`` with ``place``: each row's number from 1 in the given order over the whole
    table. Ranges of the order are dealt to tasks and counted, so none handles all rows."""
    tasks = max(1, -(-rows.count() // rows_per_task))
    dealt = staged(rows.repartitionByRange(tasks, *order).withColumn("range", F.spark_partition_id()), "ranges")
    ahead = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("range").agg(F.count("*").alias("n"))
    bases = sizes.select("range", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("base"))
    within = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return dealt.join(F.broadcast(bases), "range").withColumn("place", F.col("base") + within).drop("range", "base")
