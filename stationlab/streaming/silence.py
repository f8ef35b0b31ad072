"""Alerts for stations that stop delivering, while observations stream in."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stationlab.streaming.jobs import StreamSettings, cluster_state_partitions, read_observation_stream, start

DAY_MS = 86_400_000
LATE_MS = 3_600_000  # deliveries may be read this much out of order
ALERT = "station_id string, since long, resumed long"
FOLDED_ROWS = 500_000  # deliveries that a task folds at once


def delivery_runs(rows: pd.DataFrame, silence_us: int) -> pd.DataFrame:
    """``station_id, first, last`` of each run of deliveries without a silence between them.

    The rows are deliveries or runs themselves, in any order. A silence that all of a station's
    runs leave open is one that all of its deliveries leave open, so runs can stand for them."""
    station = pd.factorize(rows["station_id"], use_na_sentinel=False)[0]
    order = np.lexsort((rows["first"], station))
    rows, station = rows.iloc[order].reset_index(drop=True), station[order]
    reached = rows["last"].groupby(station).cummax().to_numpy()
    begins = np.ones(len(rows), bool)
    begins[1:] = (np.diff(station) != 0) | (rows["first"].to_numpy()[1:] - reached[:-1] > silence_us)
    return rows[begins].assign(last=reached[np.append(begins[1:], True)])


def silence_stream(spark: SparkSession, settings: StreamSettings, days: int = 30) -> DataFrame:
    """``station_id, silent_since, resumed_at``: every time a station delivered nothing for more
    than ``days`` days.

    Each station's state is the time of its last delivery, with a timer that fires once the
    stream has moved on by ``days`` days: the alert is written then, with ``resumed_at`` null,
    and written again with it when the station delivers once more. Deliveries are folded to runs
    where they are read, so few rows move to the states. A micro-batch writes a folder of its
    own, which a restart replaces; reading keeps the latest word on a silence."""
    silence_us = days * DAY_MS * 1000

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += len(batch)
            if n >= FOLDED_ROWS:
                yield delivery_runs(pd.concat(held), silence_us)
                held, n = [], 0
        if n:
            yield delivery_runs(pd.concat(held), silence_us)

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            (last,) = state.get
            state.update((last,))  # kept without a timer until the next delivery
            yield pd.DataFrame({"station_id": [key[0]], "since": [last], "resumed": pd.array([None], "Int64")})
            return
        runs = pd.concat([b[["station_id", "first", "last"]] for b in batches])
        if state.exists:
            (last,) = state.get
            known = pd.DataFrame({"station_id": [key[0]], "first": [last], "last": [last]})
            runs = pd.concat([known, runs.assign(first=runs["first"].clip(last), last=runs["last"].clip(last))])
        runs = delivery_runs(runs, silence_us)
        since, resumed = runs["last"].to_numpy()[:-1], runs["first"].to_numpy()[1:]
        last = int(runs["last"].iloc[-1])
        state.update((last,))
        # The watermark runs LATE_MS behind the latest delivery, and so does the timer.
        due = last // 1000 + days * DAY_MS - LATE_MS
        state.setTimeoutTimestamp(max(due, state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame({"station_id": key[0], "since": since, "resumed": pd.array(resumed, "Int64")})

    at = F.unix_micros("loaded_at")
    deliveries = (
        read_observation_stream(spark, settings)
        .where(F.col("loaded_at").isNotNull())
        .select("station_id", at.alias("first"), at.alias("last"))
        .mapInPandas(fold, "station_id string, first long, last long")
        .withColumn("loaded_at", F.timestamp_micros("last"))
        .withWatermark("loaded_at", f"{LATE_MS} milliseconds")
    )
    alerts = deliveries.groupBy("station_id").applyInPandasWithState(
        follow, ALERT, "last long", "append", GroupStateTimeout.EventTimeTimeout
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{settings.output_dir}/batch={batch_id}")

    start(spark, alerts.writeStream.outputMode("append").foreachBatch(write), settings, cluster_state_partitions(spark))
    written = spark.read.schema(ALERT).parquet(settings.output_dir)
    latest = written.groupBy("station_id", "since").agg(F.max("resumed").alias("resumed"))
    return latest.select(
        "station_id", F.timestamp_micros("since").alias("silent_since"), F.timestamp_micros("resumed").alias("resumed_at")
    )
