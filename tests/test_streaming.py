"""Streaming jobs over a landing folder the tests fill with made-up delivery files:
results after each arrival, a continuously running query, and restart from the
checkpoint."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from stationlab.schemas import RAW_OBSERVATIONS
from stationlab.streaming.silence import delivery_runs

T0 = dt.datetime(2020, 3, 1)


def deliver(spark, landing, rows):
    """Append made-up observation rows (station, date, element, value, hours after T0)."""
    full = [(s, d, e, v, None, None, "S", None, f"daily/{d[:4]}.csv.gz", T0 + dt.timedelta(hours=h))
            for s, d, e, v, h in rows]
    spark.createDataFrame(full, RAW_OBSERVATIONS).coalesce(1).write.mode("append").parquet(landing)


def test_deliveries_fold_to_runs_between_silences():
    """Made-up times of two stations: what is folded in parts and together is the same."""
    times = {"a": [1, 5, 9, 30, 33], "b": [7], None: [2, 40]}
    rows = pd.DataFrame([(s, t, t) for s, ts in times.items() for t in ts], columns=["station_id", "first", "last"])
    runs = [("a", 1, 9), ("a", 30, 33), ("b", 7, 7), (None, 2, 2), (None, 40, 40)]
    assert list(delivery_runs(rows, 10).itertuples(index=False, name=None)) == runs
    parts = pd.concat([delivery_runs(rows[i::2], 10) for i in range(2)])
    assert set(delivery_runs(parts, 10).itertuples(index=False, name=None)) == set(runs)
