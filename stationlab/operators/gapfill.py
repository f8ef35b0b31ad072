"""Estimating missing daily TMAX from the same day's TMIN.

A station-day with a TMIN value but no TMAX value is a gap. A linear model learns
TMAX from TMIN, the season (day of year as sine and cosine), the station's position
and elevation, and the station's typical daily range (overall and for the month),
computed from training days only. Training runs in MLlib on the executors; the split
into training and held-out days is a hash of the station-day, so it is reproducible
and needs no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.operators.joins import fits_broadcast
from stationlab.operators.quality import PLAUSIBLE_BOUNDS
from stationlab.operators.joins import attach_dimension
from stationlab.operators.timeseries import daily_values_by_year

FEATURES = (
    "tmin",
    "station_dtr",
    "month_dtr",
    "season_sin",
    "season_cos",
    "abs_latitude",
    "elevation_km",
    "has_station",
)


def station_days(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Daily TMAX and TMIN side by side per station-day, with station attributes and
    the season features."""
    daily = daily_values_by_year(raw, ("TMAX", "TMIN"))
    wide = daily.groupBy("station_id", "block", "obs_date").agg(
        F.max(F.when(F.col("element") == "TMAX", F.col("value"))).alias("tmax"),
        F.max(F.when(F.col("element") == "TMIN", F.col("value"))).alias("tmin"),
    ).drop("block")
    attrs = stations.select(
        "station_id", "latitude", "elevation", F.lit(1.0).alias("has_station")
    )
    doy = F.dayofyear("obs_date").cast("double")
    angle = doy * F.lit(2 * math.pi / 365.25)
    return attach_dimension(wide, attrs, "station_id").select(
        "station_id",
        "obs_date",
        "tmax",
        "tmin",
        F.month("obs_date").alias("month"),
        F.sin(angle).alias("season_sin"),
        F.cos(angle).alias("season_cos"),
        F.abs(F.coalesce("latitude", F.lit(0.0))).alias("abs_latitude"),
        # Unknown elevation is marked -999.9 in station files; treat it as sea level.
        F.when(F.col("elevation") > -999, F.col("elevation") / 1000.0)
        .otherwise(0.0)
        .alias("elevation_km"),
        F.coalesce("has_station", F.lit(0.0)).alias("has_station"),
    )


def split_holdout(days: DataFrame, holdout_pct: int = 20) -> tuple[DataFrame, DataFrame]:
    """Training and held-out station-days by a hash of the key (reproducible)."""
    bucket = F.pmod(F.xxhash64("station_id", "obs_date"), F.lit(100))
    return days.where(bucket >= holdout_pct), days.where(bucket < holdout_pct)


def range_features(train: DataFrame) -> tuple[DataFrame, DataFrame, float]:
    """Mean daily range per station and per station-month over training days, and the
    overall mean. Both tables are one row per station (or station-month), small next to
    the days, and are checkpointed so every use reads them instead of recomputing."""
    dtr = F.col("tmax") - F.col("tmin")
    per_station = train.groupBy("station_id").agg(F.avg(dtr).alias("station_dtr")).checkpoint()
    per_month = (
        train.groupBy("station_id", "month").agg(F.avg(dtr).alias("month_dtr")).checkpoint()
    )
    overall = train.agg(F.avg(dtr)).first()[0]
    return per_station, per_month, float(overall if overall is not None else 0.0)


def with_range_features(days: DataFrame, ranges: tuple[DataFrame, DataFrame, float]) -> DataFrame:
    """Adds the station's and station-month's mean range, falling back to the overall
    mean where a station has no training day."""
    per_station, per_month, overall = ranges
    if fits_broadcast(per_month):  # then days of a busy station stay where they are
        per_station, per_month = F.broadcast(per_station), F.broadcast(per_month)
    return (
        days.join(per_station, "station_id", "left")
        .join(per_month, ["station_id", "month"], "left")
        .withColumn("station_dtr", F.coalesce("station_dtr", F.lit(overall)))
        .withColumn("month_dtr", F.coalesce("month_dtr", "station_dtr"))
    )


@dataclass
class GapFillModel:
    model: LinearRegressionModel
    ranges: tuple[DataFrame, DataFrame, float]
    holdout_rmse: float
    holdout_mae: float
    baseline_rmse: float
    holdout_rows: int


def _assemble(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(df)


def fit_gap_fill_model(days: DataFrame, holdout_pct: int = 20) -> GapFillModel:
    """Fit on complete station-days with plausible values and score the held-out ones.

    ``days`` should be materialised (see ``station_days``): training, scoring and
    filling all read it. The held-out errors of the model and of the plain baseline
    TMIN + station-month mean range come from one aggregate.
    """
    complete = days.where(
        F.col("tmax").between(*PLAUSIBLE_BOUNDS["TMAX"])
        & F.col("tmin").between(*PLAUSIBLE_BOUNDS["TMIN"])
    )
    train, held = split_holdout(complete, holdout_pct)
    ranges = range_features(train)
    lr = LinearRegression(featuresCol="features", labelCol="tmax", regParam=0.0, solver="normal")
    model = lr.fit(_assemble(with_range_features(train, ranges)))
    scored = model.transform(_assemble(with_range_features(held, ranges)))
    err = F.col("prediction") - F.col("tmax")
    base_err = F.col("tmin") + F.col("month_dtr") - F.col("tmax")
    m = scored.agg(
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(base_err * base_err)).alias("base_rmse"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    return GapFillModel(model, ranges, m.rmse, m.mae, m.base_rmse, m.n)


def fill_tmax_gaps(days: DataFrame, fitted: GapFillModel) -> DataFrame:
    """Station-days with TMIN but no TMAX, with the estimated TMAX in tenths."""
    gaps = days.where(F.col("tmin").isNotNull() & F.col("tmax").isNull())
    scored = fitted.model.transform(_assemble(with_range_features(gaps, fitted.ranges)))
    return scored.select(
        "station_id",
        "obs_date",
        "tmin",
        F.col("prediction").alias("tmax_est"),
        F.lit(fitted.holdout_rmse).alias("holdout_rmse"),
    )
