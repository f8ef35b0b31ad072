"""What a station's own record tells: climate type, drought, breaks, extremes, dry spells.

All of it reads the checked daily values, one per station, day and element. A station's
series holds at most the days of its record, so a window or group per station is bounded
however large the archive is; whatever can be is folded to months or years first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlab.functions import day_number
from stationlab.operators.partitions import dealt

EULER = 0.5772156649  # mean of the standard Gumbel distribution
MONTH_DAYS = (31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)


def concurrent_dry_stations(daily: DataFrame, least_days: int = 15) -> DataFrame:
    """Per country and day with a precipitation value: stations that have one, and those of
    them in a dry spell of at least ``least_days`` consecutive days, over year ends too."""
    rain = daily.where(F.col("element") == "PRCP")
    rain = dealt(rain, rain, "station_id")
    dry, day = F.col("value") == 0, day_number("obs_date")
    series = Window.partitionBy("station_id").orderBy("obs_date")
    # Consecutive dry days share the day number less the dry days so far. A day whose run still
    # goes on ``least_days`` - 1 rows later puts all days up to that one in a spell.
    run = F.when(dry, day - F.count_if(dry).over(series))
    runs = rain.select("station_id", "country_code", "obs_date", run.alias("run"))
    opens = F.lead("run", least_days - 1).over(series) == F.col("run")
    opened = runs.withColumn("opened", F.when(opens, day))
    in_spell = F.max("opened").over(series) > day - least_days
    return opened.withColumn("in_spell", in_spell).groupBy("country_code", "obs_date").agg(
        F.count("*").alias("stations"), F.count_if("in_spell").alias("dry_stations")
    )


def snow_depth_before_rain(daily: DataFrame, days: int = 7) -> DataFrame:
    """For each station's day with rain and no snowfall, its latest snow depth of the ``days``
    days before, and the day of that."""
    def of(element: str) -> Column:
        return F.max(F.when(F.col("element") == element, F.col("value"))).alias(element)

    rows = daily.where(F.col("element").isin("PRCP", "SNOW", "SNWD"))
    wide = (
        dealt(rows, daily, "station_id")  # serves both the days and the windows over them
        .groupBy("station_id", "obs_date")
        .agg(of("PRCP"), of("SNOW"), of("SNWD"))
    )
    week = Window.partitionBy("station_id").orderBy(day_number("obs_date")).rangeBetween(-days, -1)
    known = F.when(F.col("SNWD").isNotNull(), F.struct("SNWD", "obs_date"))
    latest = F.last(known, ignorenulls=True).over(week)
    return (
        wide.withColumn("latest", latest)
        .where((F.col("PRCP") > 0) & ~F.coalesce(F.col("SNOW") > 0, F.lit(False)))
        .select(
            "station_id", "obs_date", F.col("PRCP").alias("prcp"),
            F.col("latest.SNWD").alias("snow_depth"), F.col("latest.obs_date").alias("depth_date"),
        )
    )


def rainfall_return_levels(
    daily: DataFrame, least_days: int = 300, least_years: int = 10, periods: tuple[int, ...] = (10, 50)
) -> DataFrame:
    """The daily precipitation to expect once in each of ``periods`` years, per station with
    ``least_years`` years of ``least_days`` values: a Gumbel distribution fitted to the yearly
    maxima by L-moments."""
    yearly = (
        daily.where(F.col("element") == "PRCP")
        .groupBy("station_id", "year")
        .agg(F.count("*").alias("days"), F.max("value").cast("long").alias("most"))
        .where(F.col("days") >= least_days)
    )
    rank = F.row_number().over(Window.partitionBy("station_id").orderBy("most")) - 1
    n, total = F.col("years"), F.col("total")
    # 2 b1 - b0 as one fraction of whole numbers, so that equal maxima give exactly 0.
    scale = (2 * F.col("weighted") - (n - 1) * total) / (n * (n - 1)) / math.log(2)
    fitted = (
        yearly.withColumn("rank", rank)
        .groupBy("station_id")
        .agg(F.count("*").alias("years"), F.sum("most").alias("total"), F.sum(F.col("rank") * F.col("most")).alias("weighted"))
        .where(n >= least_years)
        .select("station_id", "years", scale.alias("scale"), (total / n - EULER * scale).alias("location"))
    )
    levels = [
        (F.col("location") - F.col("scale") * math.log(-math.log(1 - 1 / t))).alias(f"level_{t}") for t in periods
    ]
    return fitted.select("station_id", "years", *levels)


def climate_types(daily: DataFrame) -> DataFrame:
    """Köppen-Geiger climate of every station with TMAX, TMIN and PRCP in all calendar months,
    with its mean temperature and yearly precipitation in degrees and millimetres."""
    def mean(element: str) -> Column:
        return F.avg(F.when(F.col("element") == element, F.col("value")))

    days = F.element_at(F.array(*map(F.lit, MONTH_DAYS)), F.col("month"))
    monthly = (
        daily.where(F.col("element").isin("TMAX", "TMIN", "PRCP"))
        .groupBy("station_id", F.month("obs_date").alias("month"))
        .agg(((mean("TMAX") + mean("TMIN")) / 20).alias("t"), (mean("PRCP") / 10).alias("p"))
        .select("station_id", "month", "t", (F.col("p") * days).alias("p"))
        .where("t IS NOT NULL AND p IS NOT NULL")
    )
    # Twelve values a station, added up in the order of the calendar.
    stations = (
        monthly.groupBy("station_id")
        .agg(F.array_sort(F.collect_list(F.struct("month", "t", "p"))).alias("m"))
        .where(F.size("m") == 12)
    )

    def part(name: str, months=None) -> Column:
        chosen = F.col("m") if months is None else F.filter("m", lambda m: m["month"].isin(list(months)))
        return F.transform(chosen, lambda m: m[name])

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    april, october = range(4, 10), (10, 11, 12, 1, 2, 3)
    north = total(part("t", april)) >= total(part("t", october))
    facts = stations.select(
        "station_id",
        (total(part("t")) / 12).alias("tann"),
        total(part("p")).alias("pann"),
        part("t").alias("t"),
        F.array_min(part("p")).alias("driest"),
        F.when(north, part("p", april)).otherwise(part("p", october)).alias("summer"),
        F.when(north, part("p", october)).otherwise(part("p", april)).alias("winter"),
    )
    tann, pann, driest, summer, winter = map(F.col, ("tann", "pann", "driest", "summer", "winter"))
    coldest, hottest = F.array_min("t"), F.array_max("t")
    share = F.when(total(summer) > 0.7 * pann, 28).when(total(winter) > 0.7 * pann, 0).otherwise(14)
    limit = 2 * tann + share
    arid = F.concat(
        F.lit("B"), F.when(pann < 5 * limit, "W").otherwise("S"), F.when(tann >= 18, "h").otherwise("k")
    )
    tropical = F.when(driest >= 60, "Af").when(driest >= 100 - pann / 25, "Am").otherwise("Aw")
    seasons = (
        F.when((F.array_min(summer) < 40) & (F.array_min(summer) < F.array_max(winter) / 3), "s")
        .when(F.array_min(winter) < F.array_max(summer) / 10, "w")
        .otherwise("f")
    )
    warmth = (
        F.when(hottest >= 22, "a")
        .when(F.size(F.filter("t", lambda t: t > 10)) >= 4, "b")
        .when(coldest < -38, "d")
        .otherwise("c")
    )
    climate = (
        F.when(pann < 10 * limit, arid)
        .when(coldest >= 18, tropical)
        .when(hottest <= 10, F.when(hottest > 0, "ET").otherwise("EF"))
        .otherwise(F.concat(F.when(coldest > 0, "C").otherwise("D"), seasons, warmth))
    )
    return facts.select("station_id", "tann", "pann", climate.alias("climate"))


def series_breaks(daily: DataFrame, least_months: int = 24) -> DataFrame:
    """The month in which each station's TMAX or TMIN shifts against the rest of its country,
    by the standard normal homogeneity test, with the size of the shift.

    Monthly departures are summed as decimals: their sums don't depend on the order of rows."""
    month = F.month("obs_date").alias("month")
    monthly = (
        daily.where(F.col("element").isin("TMAX", "TMIN"))
        .groupBy("station_id", "country_code", "element", "year", month)
        .agg(F.avg("value").alias("mean"))
    )
    normal = F.avg(F.col("mean").cast("decimal(24,12)")).over(Window.partitionBy("station_id", "element", "month"))
    anomalies = monthly.withColumn("own", (F.col("mean") - normal.cast("double")).cast("decimal(24,12)"))
    country = Window.partitionBy("country_code", "element", "year", "month")
    others = F.count("*").over(country) - 1
    departures = (
        anomalies.withColumn("others", others)
        .withColumn("rest", (F.sum("own").over(country) - F.col("own")).cast("double"))
        .where("others > 0")
        .withColumn("d", F.col("own").cast("double") - F.col("rest") / F.col("others"))
    )
    series = Window.partitionBy("station_id", "element")
    so_far = series.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    k, n = F.col("k"), F.col("months")
    scored = (
        departures.withColumn("months", F.count("*").over(series))
        .where(n >= least_months)
        .withColumns({"center": F.avg("d").over(series), "spread": F.stddev_samp("d").over(series)})
        .withColumn("differs", F.max("d").over(series) - F.min("d").over(series) > 1e-9)
        .where("differs")
        .withColumns({
            "k": F.count("*").over(so_far),
            "up_to": F.sum(F.col("d") - F.col("center")).over(so_far),
            "next": F.lead(F.make_date("year", "month", F.lit(1))).over(series.orderBy("year", "month")),
        })
        .where(F.col("next").isNotNull())
        # Departures from the mean add up to 0, so those after k are minus those up to k.
        .withColumn("statistic", F.pow(F.col("up_to") / F.col("spread"), F.lit(2)) * (1 / k + 1 / (n - k)))
        .withColumn("shift", -F.col("up_to") * (1 / k + 1 / (n - k)))
    )
    best = F.max(F.struct("statistic", (-k).alias("first"), "next", "shift")).alias("best")
    return scored.groupBy("station_id", "element", "months").agg(best).select(
        "station_id", "element", "months", F.col("best.next").alias("break_month"), "best.statistic", "best.shift"
    )


def gamma_share(shape: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The cumulative gamma distribution of the given shapes and scale 1, for x above 0. Beyond
    a shape of 10,000 the cube root of x is as good as normal."""
    out = np.empty(len(x))
    wide = shape > 1e4
    a, v = shape[wide], x[wide]
    z = (np.cbrt(v / a) - (1 - 1 / (9 * a))) * 3 * np.sqrt(a)
    out[wide] = [NormalDist().cdf(float(i)) for i in z]
    a, v = shape[~wide], x[~wide]
    front = np.exp(a * np.log(v) - v - np.array([math.lgamma(i) for i in a]))
    term = total = 1 / a
    step = a.copy()
    while len(a) and (np.abs(term) > 1e-16 * total).any() and step[0] - a[0] < 20_000:
        step = step + 1
        term = term * v / step
        total = total + term
    out[~wide] = np.minimum(front * total, 1.0)
    return out


def _precipitation_index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The standard normal quantile of each row's place in its fitted distribution."""
    for rows in batches:
        share = np.zeros(len(rows))
        known = (rows["shape"].notna() & (rows["prcp"] > 0)).to_numpy()
        shape, scale = rows["shape"].to_numpy(float)[known], rows["scale"].to_numpy(float)[known]
        share[known] = gamma_share(shape, rows["prcp"].to_numpy(float)[known] / scale)
        zeros = rows["zeros"].to_numpy(float)
        place = np.clip(zeros + (1 - zeros) * share, 1e-9, 1 - 1e-9)
        spi = pd.Series([min(3.0, max(-3.0, NormalDist().inv_cdf(float(h)))) for h in place], rows.index)
        yield rows[["station_id", "year", "month", "prcp", "years"]].assign(spi=spi.where(rows["shape"].notna()))


def drought_index(daily: DataFrame) -> DataFrame:
    """The three-month standardised precipitation index of every station and month.

    Each three-month mean is placed in the station's own distribution for that time of year: a
    share of zeros and a gamma distribution of the rest."""
    at = F.col("year") * 12 + F.col("month")
    monthly = (
        daily.where(F.col("element") == "PRCP")
        .groupBy("station_id", "year", F.month("obs_date").alias("month"))
        .agg(F.sum("value").alias("total"), F.count("*").alias("days"))
        .withColumn("at", at)
    )
    quarter = Window.partitionBy("station_id").orderBy("at").rangeBetween(-2, 0)
    means = (
        monthly.withColumn("months", F.count("*").over(quarter))
        .withColumn("prcp", F.sum("total").over(quarter) / F.sum("days").over(quarter))
        .where("months = 3")
    )
    season = Window.partitionBy("station_id", "month")
    positive = F.when(F.col("prcp") > 0, F.col("prcp"))
    away = F.col("away")
    fitted = (
        means.withColumns({
            "years": F.count("*").over(season), "zeros": F.avg((F.col("prcp") == 0).cast("int")).over(season),
            "mean": F.avg(positive).over(season),
            "differs": F.max(positive).over(season) > F.min(positive).over(season),
        })
        .withColumn("away", positive / F.col("mean") - 1)
        # ln(mean) - mean(ln x), written so that nearly equal values lose no digits.
        .withColumn("a", F.greatest(F.avg(away - F.log1p(away)).over(season), F.lit(1e-15)))
        .withColumn("shape", F.when(F.col("differs"), (1 + F.sqrt(1 + 4 * F.col("a") / 3)) / (4 * F.col("a"))))
        .withColumn("scale", F.col("mean") / F.col("shape"))
    )
    kept = fitted.select("station_id", "year", "month", "prcp", "years", "zeros", "shape", "scale")
    return kept.mapInPandas(_precipitation_index, "station_id string, year int, month int, prcp double, years long, spi double")
