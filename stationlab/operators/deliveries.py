"""Upserting observation deliveries into a current table, one row per key.

The current table holds one row per (station, valid date, element): the latest
delivery wins, ties to the greater value with NULL losing. That rule is a total order
on rows, so the merge is associative, commutative and idempotent: applying deliveries
in any order, in batches, or twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlab.functions import int_value, obs_date
from stationlab.operators.partitions import dealt

KEY = ("station_id", "obs_date", "element")

CURRENT = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("element", T.StringType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("m_flag", T.StringType()),
        T.StructField("q_flag", T.StringType()),
        T.StructField("s_flag", T.StringType()),
        T.StructField("obs_time", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


def typed_delivery(raw: DataFrame) -> DataFrame:
    """Raw delivery rows typed to the current table's columns; invalid dates dropped."""
    return raw.select(
        "station_id",
        obs_date("obs_date").alias("obs_date"),
        "element",
        int_value("value").alias("value"),
        "m_flag",
        "q_flag",
        "s_flag",
        "obs_time",
        "loaded_at",
    ).where(F.col("obs_date").isNotNull())


def latest_per_key(rows: DataFrame) -> DataFrame:
    """One row per key: greatest (loaded_at, value) wins, then the flags break ties so the
    choice never depends on row order."""
    winner = F.max(
        F.struct("loaded_at", "value", "m_flag", "q_flag", "s_flag", "obs_time")
    ).alias("w")
    return rows.groupBy(*KEY).agg(winner).select(
        *KEY, "w.value", "w.m_flag", "w.q_flag", "w.s_flag", "w.obs_time", "w.loaded_at"
    )


def merge_delivery(current: DataFrame, delivery: DataFrame) -> DataFrame:
    """The current table after a delivery of raw rows. Deliveries may come in any order, in
    parts or twice: the result is the same.

    Few rows share a key, so they are dealt out at once, not first sorted and merged where they
    are read."""
    both = current.select("loaded_at").unionAll(delivery.select("loaded_at"))
    return latest_per_key(dealt(current.unionByName(typed_delivery(delivery)), both, *KEY))
