"""Data-quality audits of observation deliveries.

Orphans are anti joins against the station list (which grows with the archive, so
the join is left to the planner and AQE rather than forced to broadcast). Duplicate
and conflict checks group on full rows or keys, whose cardinality spreads even a hot
station's rows over many reducers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.functions import int_value, is_int_text, obs_date, obs_year
from stationlab.operators.joins import filter_by_keys
from stationlab.operators.partitions import dealt
from stationlab.schemas import RAW_OBSERVATION_COLUMNS

# Physically plausible bounds in tenths of a unit, inclusive: temperatures in tenths of
# a degree Celsius and precipitation in tenths of a millimetre per day.
PLAUSIBLE_BOUNDS = {
    "TMAX": (-900, 600),
    "TMIN": (-900, 600),
    "PRCP": (0, 20000),
}


def orphan_station_ids(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct station IDs of observations that are not in the station list."""
    return (
        raw.select("station_id")
        .distinct()
        .join(stations.select("station_id"), "station_id", "left_anti")
    )


def orphan_observations(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Observation rows, unchanged, whose station is not in the station list. The
    station IDs are broadcast when measured small, so observations are not shuffled."""
    return filter_by_keys(raw, stations, "station_id", "left_anti").select(
        *RAW_OBSERVATION_COLUMNS
    )


def exact_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Distinct rows occurring more than once (all columns, NULLs equal), with counts.

    Few rows repeat, so they are dealt out by key at once, not first counted where they are read."""
    return (
        dealt(raw, raw, "station_id", "obs_date", "element")
        .groupBy(*RAW_OBSERVATION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def conflicting_keys(raw: DataFrame) -> DataFrame:
    """Station-day-element keys whose rows carry at least two distinct values.

    Rows are dealt by key once; counting the distinct values of a key then needs no second
    shuffle."""
    rows = raw.select(
        "station_id",
        obs_date("obs_date").alias("obs_date"),
        "element",
        int_value("value").alias("value"),
    ).where(F.col("obs_date").isNotNull())
    key = ["station_id", "obs_date", "element"]
    return (
        dealt(rows, raw, *key)
        .groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("value").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .where(F.col("n_values") >= 2)
    )


def validation_reason(raw: DataFrame) -> DataFrame:
    """Every raw row with ``reason``: 'bad_date', else 'bad_value', else NULL (valid)."""
    reason = F.when(obs_date("obs_date").isNull(), "bad_date").when(
        ~is_int_text("value"), "bad_value"
    )
    return raw.select(*RAW_OBSERVATION_COLUMNS, reason.alias("reason"))


def implausible_values(raw: DataFrame, bounds: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """Rows whose integer value lies outside its element's plausible bounds."""
    bounds = bounds or PLAUSIBLE_BOUNDS
    value = int_value("value")
    outside = None
    for element, (lo, hi) in bounds.items():
        cond = (F.col("element") == element) & ~value.between(lo, hi)
        outside = cond if outside is None else outside | cond
    return (
        raw.where(F.col("element").isin(list(bounds)))
        .where(value.isNotNull() & outside)
        .select(
            "station_id", "obs_date", "element", value.alias("value"), "source_file", "loaded_at"
        )
    )


def station_year_element_completeness(raw: DataFrame) -> DataFrame:
    """Share of a year's days on which a station reported an element (any row counts).

    The days of a year are bits of six 64-bit words. Repeated days set the same bit, so
    partial words combine before the shuffle and only they are moved, not station-days."""
    d = obs_date("obs_date")
    days = raw.select(
        "station_id", F.year(d).alias("year"), "element", F.dayofyear(d).alias("day")
    ).where(F.col("day").isNotNull())
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("day") % 64)
    word = F.floor(F.col("day") / 64)
    words = [F.bit_or(F.when(word == i, bit)) for i in range(6)]
    reported = sum((F.coalesce(F.bit_count(w), F.lit(0)) for w in words), F.lit(0))
    counted = days.groupBy("station_id", "year", "element").agg(
        reported.cast("long").alias("days_reported")
    )
    leap = ((F.col("year") % 4 == 0) & (F.col("year") % 100 != 0)) | (F.col("year") % 400 == 0)
    days_in_year = F.when(leap, 366).otherwise(365).cast("int")
    return counted.select(
        "station_id",
        "year",
        "element",
        "days_reported",
        days_in_year.alias("days_in_year"),
        (F.col("days_reported") / days_in_year).alias("completeness"),
    )


def inventory_observation_reconciliation(inventory: DataFrame, raw: DataFrame) -> DataFrame:
    """The year span inventory claims per station and element against observed years."""
    inv = inventory.groupBy("station_id", "element").agg(
        F.min("first_year").alias("inv_first"),
        F.max("last_year").alias("inv_last"),
        F.lit(True).alias("_in_inv"),
    )
    obs = (
        raw.select("station_id", "element", obs_year("obs_date").alias("y"))
        .where(F.col("y").isNotNull())
        .groupBy("station_id", "element")
        .agg(F.min("y").alias("obs_first"), F.max("y").alias("obs_last"), F.lit(True).alias("_in_obs"))
    )
    j = inv.join(obs, ["station_id", "element"], "full")
    in_inv = F.col("_in_inv").isNotNull()
    in_obs = F.col("_in_obs").isNotNull()
    same = (
        (F.col("inv_first") == F.col("obs_first")) & (F.col("inv_last") == F.col("obs_last"))
    )
    status = (
        F.when(~in_obs, "inventory_only")
        .when(~in_inv, "observed_only")
        .when(F.coalesce(same, F.lit(False)), "match")
        .otherwise("span_differs")
    )
    return j.select(
        "station_id", "element", "inv_first", "inv_last", "obs_first", "obs_last",
        status.alias("status"),
    )


def delivery_lag_by_file(raw: DataFrame, late_days: int = 7, accuracy: int = 10000) -> DataFrame:
    """Per delivering file: rows with a valid date, rows landing more than ``late_days``
    after the end of their day, and the median (approximate) and greatest lag in days.

    The lag is ``loaded_at`` minus midnight UTC after the observation day, from epoch
    values. The median comes from a quantile sketch (rank error at most rows/accuracy),
    so a yearly file of any size is summarised in bounded memory.
    """
    d = obs_date("obs_date")
    lag_s = F.unix_micros("loaded_at") / 1e6 - (F.unix_date(d).cast("long") + 1) * 86400
    rows = raw.select("source_file", (lag_s / 86400.0).alias("lag_days")).where(d.isNotNull())
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag_days") > late_days).alias("late_rows"),
        F.percentile_approx("lag_days", 0.5, accuracy).alias("median_lag_days"),
        F.floor(F.max("lag_days")).cast("long").alias("max_lag_days"),
    ).select(
        "source_file",
        F.regexp_extract("source_file", r"([0-9]{4})\.csv\.gz$", 1).try_cast("int").alias("file_year"),
        "rows",
        "late_rows",
        "median_lag_days",
        "max_lag_days",
    )
