"""Checks over the current daily values: gaps, unusual days, contradictions, revisions and
the table that passes every quality check.

A station can deliver a large share of the archive's rows, but once deliveries are merged it
has one value per calendar day. Windows over a station and element therefore hold at most the
days of its record, however often rows were delivered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlab.functions import country_code, day_number, int_value, obs_date
from stationlab.operators.joins import attach_dimension
from stationlab.operators.partitions import dealt
from stationlab.operators.quality import PLAUSIBLE_BOUNDS
from stationlab.operators.timeseries import daily_values_by_year, delivery_rank, ranked_value

KEY = ("station_id", "obs_date", "element")
SENTINELS = (9999, -9999)  # stand for a missing value


def reporting_gaps(raw: DataFrame, spans: DataFrame) -> DataFrame:
    """Runs of days without a value inside a station's active span, longest first.

    ``spans`` has ``station_id, first_year, last_year``; stations without one are left out.
    Each day with a value closes the gap before it, and the last one opens the gap after it;
    gaps are cut to the span, and those that are empty then are none."""
    days = daily_values_by_year(raw, None).where(F.col("value").isNotNull())
    spans = spans.select(
        "station_id",
        day_number(F.make_date("first_year", F.lit(1), F.lit(1))).alias("opens"),
        day_number(F.make_date("last_year", F.lit(12), F.lit(31))).alias("closes"),
    ).where("opens <= closes")
    known = attach_dimension(days, spans, "station_id").where(F.col("opens").isNotNull())
    w = Window.partitionBy("station_id", "element").orderBy("obs_date")
    day, opens, closes = day_number("obs_date"), F.col("opens"), F.col("closes")
    before, after = F.lag(day).over(w), F.lead(day).over(w)
    marked = known.select("station_id", "element", "opens", "closes", day.alias("day"), before.alias("b"), after.alias("a"))
    first = F.greatest(opens, F.col("b") + 1)  # greatest and least pass over NULL
    gaps = F.array(
        F.struct(first.alias("start"), F.least(closes, F.col("day") - 1).alias("end")),
        F.struct(
            F.when(F.col("a").isNull(), F.greatest(opens, F.col("day") + 1)).alias("start"), closes.alias("end")
        ),
    )
    return (
        marked.select("station_id", "element", F.inline(gaps))
        .where(F.col("start") <= F.col("end"))
        .select(
            "station_id",
            "element",
            F.date_from_unix_date("start").alias("gap_start"),
            F.date_from_unix_date("end").alias("gap_end"),
            (F.col("end") - F.col("start") + 1).alias("gap_days"),
        )
        .orderBy(F.desc("gap_days"), "station_id", "element", "gap_start")
    )


def extreme_day_counts(raw: DataFrame, element: str = "TMAX", tenths: int = 9) -> DataFrame:
    """Per country and year, station-days with a value and those above the station's own
    percentile (``tenths`` of ten, interpolated) for the calendar month over all years."""
    daily = daily_values_by_year(raw, (element,)).where(F.col("value").isNotNull())
    month = Window.partitionBy("station_id", F.month("obs_date"))
    # Between whole values the threshold is a multiple of a tenth, so tenths compare exactly.
    threshold = F.round(F.percentile("value", F.lit(tenths / 10)).over(month) * 10)
    judged = daily.select(
        country_code("station_id").alias("country_code"),
        F.col("block").alias("year"),
        (F.col("value").cast("long") * 10 > threshold).alias("extreme"),
    )
    return judged.groupBy("country_code", "year").agg(
        F.count("*").alias("station_days"), F.count_if("extreme").alias("extreme_days")
    )


def changes_since(raw: DataFrame, since: dt.datetime) -> DataFrame:
    """Daily values that deliveries landing at or after ``since`` added or revised.

    The table before and the table now are two maxima of one aggregate over the rows."""
    rank = delivery_rank(F.col("loaded_at"), int_value("value"))
    rows = raw.select(
        "station_id", obs_date("obs_date").alias("obs_date"), "element", "loaded_at", rank.alias("rank")
    ).where(F.col("obs_date").isNotNull())
    merged = rows.groupBy(*KEY).agg(
        F.max(F.when(F.col("loaded_at") < F.lit(since), F.col("rank"))).alias("old"),
        F.max("rank").alias("new"),
        F.max("loaded_at").alias("loaded_at"),
    )
    added = F.col("old").isNull()
    return merged.select(
        *KEY,
        F.when(added, "added").otherwise("revised").alias("change"),
        ranked_value(F.col("old")).alias("old_value"),
        ranked_value(F.col("new")).alias("new_value"),
        "loaded_at",
    ).where((F.col("change") == "added") | ~F.col("old_value").eqNullSafe(F.col("new_value")))


def temperature_contradictions(raw: DataFrame, jump: int = 250, streak: int = 20) -> DataFrame:
    """Readings with TMIN above TMAX ('inverted'), that leap by ``jump`` and back within a day
    ('spike'), or that stay the same for ``streak`` days or more ('stuck')."""
    daily = daily_values_by_year(raw, ("TMAX", "TMIN")).where(F.col("value").isNotNull())
    day = Window.partitionBy("station_id", "block", "obs_date")
    highest, lowest = (F.max(F.when(F.col("element") == e, F.col("value"))).over(day) for e in ("TMAX", "TMIN"))
    daily = dealt(daily, raw, "station_id")  # serves every window
    series = Window.partitionBy("station_id", "element").orderBy("obs_date")
    number = day_number("obs_date")

    def neighbour(shift, distance: int):
        return F.when(shift(number).over(series) == number + distance, shift("value").over(series))

    marked = (
        daily.withColumn("inverted", lowest > highest)
        .withColumn("before", neighbour(F.lag, -1))
        .withColumn("after", neighbour(F.lead, 1))
        .withColumn("run", F.count_if(~F.col("before").eqNullSafe(F.col("value"))).over(series))
        .withColumn("length", F.count("*").over(Window.partitionBy("station_id", "element", "run")))
    )
    up, down = F.col("value") - F.col("before"), F.col("value") - F.col("after")
    spike = (F.least(up, down) >= jump) | (F.greatest(up, down) <= -jump)
    both = F.col("before").isNotNull() & F.col("after").isNotNull()
    problems = F.array(
        F.when(F.col("inverted"), "inverted"),
        F.when(both & spike, "spike"),
        F.when(F.col("length") >= streak, "stuck"),
    )
    return marked.select(*KEY, F.explode(F.array_compact(problems)).alias("problem"), "value")


def judged_daily(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Every current daily value with ``reason``, the first check that it fails, or NULL.

    A flag on any delivery that ties for the winning one counts. Few deliveries repeat a key, so
    they are dealt out at once, not first sorted and merged where they are read."""
    rows = raw.select(
        "station_id",
        obs_date("obs_date").alias("obs_date"),
        "element",
        F.struct("loaded_at", int_value("value").alias("value"), F.col("q_flag").isNotNull().alias("flagged")).alias("w"),
    ).where(F.col("obs_date").isNotNull())
    merged = dealt(rows, raw, *KEY).groupBy(*KEY).agg(F.max("w").alias("w")).select(*KEY, "w.value", "w.flagged")
    known = stations.select("station_id").distinct().withColumn("known", F.lit(True))
    value, outside = F.col("value"), F.lit(False)
    for element, (low, high) in PLAUSIBLE_BOUNDS.items():
        outside |= F.col("element").eqNullSafe(element) & ~value.between(low, high)
    reason = (
        F.when(F.col("known").isNull(), "unknown_station")
        .when(value.isNull() | value.isin(*SENTINELS), "no_value")
        .when(F.col("flagged"), "quality_flag")
        .when(outside, "implausible")
    )
    return attach_dimension(merged, known, "station_id").select(
        *KEY, "value", country_code("station_id").alias("country_code"), F.year("obs_date").alias("year"), reason.alias("reason")
    )


def climate_indices(accepted: DataFrame) -> DataFrame:
    """Yearly frost, ice, summer and wet days, tropical nights and precipitation per station.
    An index is NULL when the year has no value of its element."""
    value = F.col("value")

    def of(element: str, condition=F.lit(True)):
        return F.when((F.col("element") == element) & condition, value)

    def index(element: str, condition):
        return F.when(F.count(of(element)) > 0, F.count(of(element, condition)))

    return accepted.where(F.col("element").isin("TMAX", "TMIN", "PRCP")).groupBy("station_id", "year").agg(
        F.count(of("TMAX")).alias("tmax_days"),
        F.count(of("TMIN")).alias("tmin_days"),
        F.count(of("PRCP")).alias("prcp_days"),
        index("TMIN", value < 0).alias("frost_days"),
        index("TMIN", value > 200).alias("tropical_nights"),
        index("TMAX", value < 0).alias("ice_days"),
        index("TMAX", value > 250).alias("summer_days"),
        index("PRCP", value >= 10).alias("wet_days"),
        F.when(F.count(of("PRCP")) > 0, F.coalesce(F.sum(of("PRCP", value >= 10)), F.lit(0))).alias("prcp_total"),
        F.max(of("PRCP")).alias("prcp_max"),
    )


def cell_anomalies(
    accepted: DataFrame, stations: DataFrame, base_from: int = 1961, base_to: int = 1990, degrees: int = 5
) -> DataFrame:
    """Monthly TMAX and TMIN anomalies per grid cell: the mean over its stations of their
    departure from their own mean for that calendar month in the base period.

    Stations without coordinates, and months without a value in the base period, are left
    out. ``south`` and ``west`` are the cell's edges. A station's readings are first folded to
    months, so what is joined and ranked holds twelve rows a year."""
    monthly = (
        accepted.where(F.col("element").isin("TMAX", "TMIN"))
        .groupBy("station_id", "element", "year", F.month("obs_date").alias("month"))
        .agg(F.avg("value").alias("mean"))
    )
    same_month = Window.partitionBy("station_id", "element", "month")
    normal = F.avg(F.when(F.col("year").between(base_from, base_to), F.col("mean"))).over(same_month)
    anomalies = monthly.withColumn("anomaly", F.col("mean") - normal).where(F.col("anomaly").isNotNull())

    def edge(coordinate: str):
        return (F.floor(F.col(coordinate) / degrees) * degrees).cast("int")

    cells = stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "station_id",
        F.least(edge("latitude"), F.lit(90 - degrees)).alias("south"),
        F.when(F.col("longitude") >= 180, -180).otherwise(edge("longitude")).alias("west"),
    )
    placed = attach_dimension(anomalies, cells, "station_id").where(F.col("south").isNotNull())
    return placed.groupBy("element", "year", "month", "south", "west").agg(
        F.count("*").alias("stations"), F.avg("anomaly").alias("anomaly")
    )


def global_anomaly(cells: DataFrame, degrees: int = 5) -> DataFrame:
    """Worldwide anomaly per element, year and month: the mean over grid cells, each weighted
    by the cosine of its central latitude, as cells shrink towards the poles."""
    weight = F.cos(F.radians(F.col("south") + F.lit(degrees / 2)))
    return cells.groupBy("element", "year", "month").agg(
        F.sum("stations").alias("stations"),
        F.count("*").alias("cells"),
        F.round(F.sum(F.col("anomaly") * weight) / F.sum(weight), 6).alias("anomaly"),
    )
