"""Per-station daily series: rolling totals, dry spells, wettest days, snow seasons,
side-by-side elements and latest readings.

All of these read the current daily value per key (latest delivery wins). A single
station can hold a large share of the archive, so nothing is partitioned by station
alone: the daily values are clustered by (station, year) with one shuffle, the merge,
the windows and the per-year aggregates all reuse that partitioning, and a window
that must look across a year boundary gets the few days it needs from the previous
year copied into its block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlab.functions import day_number, int_value, obs_date
from stationlab.operators.partitions import dealt
from stationlab.schemas import CORE_ELEMENTS


_VALUE_SPAN = 1 << 33
_VALUE_SHIFT = (1 << 31) + 1


def delivery_rank(loaded_at: Column, value: Column) -> Column:
    """One exact number ordering deliveries as the merge does: later ``loaded_at`` first,
    then the greater value, a NULL value last.

    ``micros * 2^33 + (value + 2^31 + 1)`` (0 for NULL) as a 38-digit decimal keeps both
    parts exactly, and ``max`` over it is a hash aggregate with a fixed-size buffer
    (a struct would force a sort-based aggregate).
    """
    rank = F.when(value.isNull(), F.lit(0)).otherwise(value.cast("long") + F.lit(_VALUE_SHIFT))
    micros = F.unix_micros(loaded_at).cast("decimal(38,0)")
    return micros * F.lit(_VALUE_SPAN).cast("decimal(38,0)") + rank.cast("decimal(38,0)")


def ranked_value(rank: Column) -> Column:
    """The value a ``delivery_rank`` was built from."""
    low = F.pmod(rank, F.lit(_VALUE_SPAN).cast("decimal(38,0)")).cast("long")
    return F.when(low > 0, (low - F.lit(_VALUE_SHIFT)).cast("int"))


def daily_values_by_year(
    raw: DataFrame, elements: Sequence[str] | None, lookback_days: int = 0
) -> DataFrame:
    """Current daily values of the given elements (None: all) clustered by
    ``(station_id, block)``, where ``block`` is the year of the date.

    With ``lookback_days`` > 0, deliveries of the last ``lookback_days`` days of a year
    are also copied into the next year's block, flagged ``is_context``, so a trailing
    window inside a block sees its full history. The copy is taken before the merge,
    and every delivery of a key goes to the same blocks, so both copies of a key pick
    the same winner.
    """
    chosen = raw if elements is None else raw.where(F.col("element").isin(list(elements)))
    rows = (
        chosen.select(
            "station_id",
            obs_date("obs_date").alias("obs_date"),
            "element",
            delivery_rank(F.col("loaded_at"), int_value("value")).alias("delivery"),
        )
        .where(F.col("obs_date").isNotNull())
        .withColumn("year", F.year("obs_date"))
    )
    blocks = F.array(F.struct(F.col("year").alias("block"), F.lit(False).alias("is_context")))
    if lookback_days > 0:
        next_year_start = day_number(F.make_date(F.col("year") + 1, F.lit(1), F.lit(1)))
        in_tail = day_number("obs_date") >= next_year_start - lookback_days
        blocks = F.when(
            in_tail,
            F.array_union(
                blocks,
                F.array(
                    F.struct((F.col("year") + 1).alias("block"), F.lit(True).alias("is_context"))
                ),
            ),
        ).otherwise(blocks)
    placed = rows.select("*", F.inline(blocks)).drop("year")
    return (
        dealt(placed, raw, "station_id", "block")
        .groupBy("station_id", "block", "is_context", "obs_date", "element")
        .agg(F.max("delivery").alias("delivery"))
        .select(
            "station_id",
            "block",
            "is_context",
            "obs_date",
            "element",
            ranked_value(F.col("delivery")).alias("value"),
        )
    )


def rolling_precipitation(raw: DataFrame, days: int = 30, element: str = "PRCP") -> DataFrame:
    """Trailing ``days``-day total and reporting-day count for every station-day with a
    non-NULL daily value; missing days add nothing."""
    daily = daily_values_by_year(raw, (element,), lookback_days=days - 1).where(
        F.col("value").isNotNull()
    )
    w = (
        Window.partitionBy("station_id", "block")
        .orderBy(day_number("obs_date"))
        .rangeBetween(-(days - 1), 0)
    )
    return daily.select(
        "station_id",
        "obs_date",
        "is_context",
        F.col("value").alias("prcp"),
        F.sum("value").over(w).cast("long").alias("prcp_30d"),
        F.count("value").over(w).alias("days_30d"),
    ).where(~F.col("is_context")).drop("is_context")


def longest_dry_spell(raw: DataFrame, element: str = "PRCP") -> DataFrame:
    """Longest run of consecutive dry (value 0) days per station and year, and the first
    day of the earliest such run; 0 and NULL for a year without a dry day.

    Consecutive dry days share the day number less the dry days so far (gaps and islands),
    so a run is one group of an aggregate clustered like the daily values. The other days
    form a group of length 0, which keeps years without a dry day.
    """
    daily = daily_values_by_year(raw, (element,)).where(F.col("value").isNotNull())
    dry = F.col("value") == 0
    w = Window.partitionBy("station_id", "block").orderBy("obs_date")
    island = F.when(dry, day_number("obs_date") - F.count_if(dry).over(w))
    runs = (
        daily.select("station_id", "block", F.when(dry, F.col("obs_date")).alias("day"), island.alias("island"))
        .groupBy("station_id", "block", "island")
        .agg(F.count("day").alias("length"), F.min("day").alias("start"))
    )
    best = runs.groupBy("station_id", "block").agg(
        F.max(F.struct(F.col("length"), (-day_number("start")).alias("neg_start"))).alias("b")
    )
    return best.select(
        "station_id",
        F.col("block").alias("year"),
        F.col("b.length").cast("int").alias("longest"),
        F.date_from_unix_date(-F.col("b.neg_start")).alias("run_start"),
    )


def wettest_days(raw: DataFrame, k: int = 3, element: str = "PRCP") -> DataFrame:
    """The ``k`` wettest days per station (value descending, earlier date first).

    Two-phase top-k: the top ``k`` of each station-year on the year clustering, then the
    top ``k`` over those few rows per station, so no window holds a whole station.
    """
    daily = daily_values_by_year(raw, (element,)).where(F.col("value") > 0)
    order = [F.desc("value"), F.asc("obs_date")]
    per_year = daily.select(
        "station_id",
        "obs_date",
        "value",
        F.row_number().over(Window.partitionBy("station_id", "block").orderBy(*order)).alias("r"),
    ).where(F.col("r") <= k)
    ranked = per_year.select(
        "station_id",
        "obs_date",
        "value",
        F.row_number().over(Window.partitionBy("station_id").orderBy(*order)).alias("rank"),
    ).where(F.col("rank") <= k)
    return ranked.select(
        "station_id", F.col("rank").cast("int"), "obs_date", F.col("value").alias("prcp")
    )


def snow_season_bounds(raw: DataFrame, element: str = "SNOW") -> DataFrame:
    """First and last day with snowfall above 0, and how many such days, per station-year."""
    daily = daily_values_by_year(raw, (element,)).where(F.col("value") > 0)
    return daily.groupBy("station_id", F.col("block").alias("year")).agg(
        F.min("obs_date").alias("first_snow"),
        F.max("obs_date").alias("last_snow"),
        F.count(F.lit(1)).alias("snow_days"),
    )


def station_daily_wide(raw: DataFrame, elements: Sequence[str] = CORE_ELEMENTS) -> DataFrame:
    """One row per station-day with a column per core element (explicit pivot values,
    so no job is spent discovering them)."""
    daily = daily_values_by_year(raw, elements)
    # Grouping by the block too keeps the (station, year) clustering: no second shuffle.
    return daily.groupBy("station_id", "block", "obs_date").agg(
        *[
            F.max(F.when(F.col("element") == e, F.col("value"))).alias(e.lower())
            for e in elements
        ]
    ).drop("block")


def latest_readings(raw: DataFrame) -> DataFrame:
    """The latest valid date with a row per station and element, with that day's current
    value and its delivery time.

    The latest date's winning delivery is the maximum of (date, loaded_at, value), so
    one aggregation with map-side partial maxima answers it without merging every day.
    """
    rows = raw.select(
        "station_id",
        "element",
        F.struct(
            obs_date("obs_date").alias("d"),
            F.col("loaded_at"),
            int_value("value").alias("value"),
        ).alias("r"),
    ).where(F.col("r.d").isNotNull())
    latest = rows.groupBy("station_id", "element").agg(F.max("r").alias("r"))
    return latest.select(
        "station_id",
        "element",
        F.col("r.d").alias("last_date"),
        F.col("r.value").alias("value"),
        F.col("r.loaded_at").alias("loaded_at"),
    )


def monthly_climatology(raw: DataFrame) -> DataFrame:
    """Per station and calendar month over all years: mean daily TMAX, TMIN and PRCP of
    the current daily values, and how many days each mean is over.

    Sums and counts are taken per (station, year, month) on the year clustering of the
    daily values (no second shuffle of days), then folded per station and month, which
    moves at most years x 12 small rows per station.
    """
    daily = daily_values_by_year(raw, ("TMAX", "TMIN", "PRCP")).where(F.col("value").isNotNull())
    parts = []
    for e in ("TMAX", "TMIN", "PRCP"):
        is_e = F.col("element") == e
        parts += [
            F.sum(F.when(is_e, F.col("value"))).cast("long").alias(f"{e.lower()}_sum"),
            F.count_if(is_e).alias(f"{e.lower()}_days"),
        ]
    per_year = daily.groupBy("station_id", "block", F.month("obs_date").alias("month")).agg(*parts)
    folded = per_year.groupBy("station_id", "month").agg(
        *[F.sum(c).cast("long").alias(c) for c in per_year.columns[3:]]
    )
    means = []
    for e in ("tmax", "tmin", "prcp"):
        n = F.col(f"{e}_days")
        means.append(F.when(n > 0, F.col(f"{e}_sum") / n).alias(f"{e}_mean"))
    return folded.select(
        "station_id",
        F.col("month").cast("int"),
        *means,
        "tmax_days",
        "tmin_days",
        "prcp_days",
    )


_LOW32 = (1 << 32) - 1
_DATE_BIAS = (1 << 31) - 1


def record_extremes(raw: DataFrame, elements: Sequence[str] = CORE_ELEMENTS) -> DataFrame:
    """Per station and element: the highest and lowest current daily value, the earliest
    day each was reached, and the number of days with a value.

    Value and day are packed into one long (value in the high 32 bits, a day code in the
    low 32 bits ordered so that ``max`` prefers the earliest day of the highest value and
    ``min`` the earliest day of the lowest), so both are plain hash aggregates: first per
    station-year on the year clustering, then per station over those few rows.
    """
    daily = daily_values_by_year(raw, elements).where(F.col("value").isNotNull())
    high = F.col("value").cast("long") * F.lit(1 << 32)
    dn = day_number("obs_date").cast("long")
    per_year = daily.groupBy("station_id", "block", "element").agg(
        F.max(high + (F.lit(_DATE_BIAS) - dn)).alias("hi"),
        F.min(high + (dn + F.lit(_DATE_BIAS + 1))).alias("lo"),
        F.count(F.lit(1)).alias("days"),
    )
    best = per_year.groupBy("station_id", "element").agg(
        F.max("hi").alias("hi"), F.min("lo").alias("lo"), F.sum("days").cast("long").alias("days")
    )
    def low_bits(c: str) -> Column:
        return F.col(c).bitwiseAND(F.lit(_LOW32))

    return best.select(
        "station_id",
        "element",
        F.shiftright("hi", 32).cast("int").alias("max_value"),
        F.date_from_unix_date((F.lit(_DATE_BIAS) - low_bits("hi")).cast("int")).alias("max_date"),
        F.shiftright("lo", 32).cast("int").alias("min_value"),
        F.date_from_unix_date((low_bits("lo") - F.lit(_DATE_BIAS + 1)).cast("int")).alias("min_date"),
        "days",
    )
