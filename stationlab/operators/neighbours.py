"""Comparing stations with those around them, and with each other.

Stations meet in space within one month or day: readings are dealt out by time once, and what a
station has around it is found where its readings are, so no pair of stations is ever moved.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlab.functions import chord_from_km, day_number, haversine_km
from stationlab.operators.joins import attach_dimension
from stationlab.operators.partitions import dealt
from stationlab.schemas import CORE_ELEMENTS, EARTH_RADIUS_KM

SHORT_LIST = 16
PAIRS_AT_ONCE = 1_000_000


def placed(stations: DataFrame) -> DataFrame:
    """The stations that have both coordinates."""
    return stations.where("latitude IS NOT NULL AND longitude IS NOT NULL").select("station_id", "latitude", "longitude")


def nearness(d: Column | np.ndarray) -> Column | np.ndarray:
    """The weight of a station at a distance."""
    return 1 / (1 + d * d)


def nearest_same_day(
    day: np.ndarray, lat: np.ndarray, lon: np.ndarray, rank: np.ndarray, km: float, most: int, short_list: int = SHORT_LIST
) -> tuple[np.ndarray, np.ndarray]:
    """For each row the ``most`` nearest others of its day within ``km``, and their distances, from
    the nearest on; ties go to the smaller ``rank``. Missing ones are -1, at distance infinity.

    Rows are looked for in grid cells, first in small ones where about ``short_list`` rows are
    near in crowded parts. A row is done when the last of its nearest is closer than a cell is
    wide; the others go on with cells of twice the width."""
    n = len(day)
    near, far = np.full((n, most), -1), np.full((n, most), np.inf)
    phi, theta = np.radians(lat), np.radians(lon)
    cosine = np.cos(phi)
    xyz = np.stack([cosine * np.cos(theta), cosine * np.sin(theta), np.sin(phi)], axis=1)
    day = day - day.min()
    # Of rows at one place on one day, only the first few can be anybody's nearest.
    order = np.lexsort((rank, lon, lat, day))
    fresh = np.ones(n, bool)
    fresh[1:] = (np.diff(day[order]) != 0) | (np.diff(lat[order]) != 0) | (np.diff(lon[order]) != 0)
    starts = np.flatnonzero(fresh)
    others = order[np.arange(n) - np.repeat(starts, np.diff(np.append(starts, n))) <= most]

    widest = chord_from_km(km) * (1 + 1e-9)
    side = min(widest, max(math.sqrt(short_list * 4 * math.pi / 9 / np.bincount(day).max()) / 4, 1e-4))
    left = np.arange(n)
    while len(left):
        across = math.ceil(2 / side) + 4
        cell = np.floor((xyz + 1) / side).astype(np.int64) + 1
        key = ((day * across + cell[:, 0]) * across + cell[:, 1]) * across + cell[:, 2]
        by_key = others[np.argsort(key[others], kind="stable")]
        keys = key[by_key]
        # Cells next to each other along z have consecutive keys: nine ranges cover all around.
        around = (np.arange(-1, 2)[:, None] * across + np.arange(-1, 2)).ravel() * across
        begin = np.searchsorted(keys, key[left][:, None] + around - 1)
        count = np.searchsorted(keys, key[left][:, None] + around + 1, side="right") - begin
        part = np.cumsum(count.sum(axis=1)) // PAIRS_AT_ONCE
        for rows in np.split(np.arange(len(left)), np.flatnonzero(np.diff(part)) + 1):
            c = count[rows].ravel()
            a = np.repeat(np.repeat(left[rows], 9), c)
            b = by_key[np.arange(c.sum()) + np.repeat(begin[rows].ravel() - np.cumsum(c) + c, c)]
            close = (a != b) & (((xyz[a] - xyz[b]) ** 2).sum(axis=1) <= widest * widest * (1 + 1e-6))
            a, b = a[close], b[close]
            h = np.sin((phi[b] - phi[a]) / 2) ** 2 + cosine[a] * cosine[b] * np.sin((theta[b] - theta[a]) / 2) ** 2
            d = 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(np.sqrt(h), 1))
            a, b, d = a[d <= km], b[d <= km], d[d <= km]
            by_distance = np.lexsort((rank[b], d, a))
            a, b, d = a[by_distance], b[by_distance], d[by_distance]
            place = np.arange(len(a)) - np.searchsorted(a, a)
            first = place < most
            near[left[rows]], far[left[rows]] = -1, np.inf
            near[a[first], place[first]], far[a[first], place[first]] = b[first], d[first]
        if side == widest:
            break
        # An arc is longer than its chord, so this much is certain.
        left = left[far[left, -1] > side * EARTH_RADIUS_KM * (1 - 1e-9)]
        side = min(2 * side, widest)
    return near, far


def neighbour_check(
    daily: DataFrame, stations: DataFrame, km: float = 500.0, most: int = 5, least_apart: int = 100, short_list: int = SHORT_LIST
) -> DataFrame:
    """TMAX and TMIN readings at least ``least_apart`` away from an estimate made of the ``most``
    nearest stations that measured the element that day.

    Stations differ in height and exposure, so departures from each one's own mean for the
    calendar month are compared, not the readings. Each month's readings of an element are
    compared in one group, which holds at most 31 for each station."""
    readings = daily.where(F.col("element").isin("TMAX", "TMIN")).select(
        "station_id", day_number("obs_date").alias("day"), "element", "value", F.month("obs_date").alias("month"), "year"
    )
    normal = F.avg("value").over(Window.partitionBy("station_id", "element", "month"))
    known = dealt(readings, readings, "station_id", "element", "month").withColumn("normal", normal)
    located = attach_dimension(known, placed(stations), "station_id").where(F.col("latitude").isNotNull())

    def judged(rows: pd.DataFrame) -> pd.DataFrame:
        rank = rows["station_id"].factorize(sort=True)[0]
        day, lat, lon = (rows[c].to_numpy() for c in ("day", "latitude", "longitude"))
        near, d = nearest_same_day(day.astype(np.int64), lat, lon, rank, km, most, short_list)
        normal, value = rows["normal"].to_numpy(), rows["value"].to_numpy()
        weight = np.where(near >= 0, nearness(d), 0.0)
        total, weights = np.zeros(len(rows)), np.zeros(len(rows))
        for i in range(most):
            total += weight[:, i] * (value - normal)[near[:, i]]
            weights += weight[:, i]
        met = near[:, 0] >= 0
        estimate = normal + total / np.where(met, weights, 1.0)
        found = rows[["station_id", "day", "element", "value"]].assign(estimate=estimate, neighbours=(near >= 0).sum(axis=1))
        return found[met & (np.abs(value - estimate) >= least_apart)]

    months = dealt(located, readings, "element", "year", "month").groupBy("element", "year", "month")
    schema = "station_id string, day int, element string, value int, estimate double, neighbours int"
    return months.applyInPandas(judged, schema).select(
        "station_id", F.date_from_unix_date("day").alias("obs_date"), "element", "value", "estimate", "neighbours"
    )


def with_grid_points(rows: DataFrame, km: float, degrees: float) -> DataFrame:
    """``rows``, which have the position ``lat, lon``, once for each centre ``latitude, longitude``
    of a grid cell within ``km``, at distance ``d``. In each row of the grid only the longitudes
    that the circle reaches are tried."""
    lines, columns = round(180 / degrees), round(360 / degrees)
    reach = math.degrees(km / EARTH_RADIUS_KM) + 1e-6
    line = (F.col("lat") + 90) / degrees - 0.5
    first = F.greatest(F.ceil(line - reach / degrees), F.lit(0))
    last = F.least(F.floor(line + reach / degrees), F.lit(lines - 1))
    phi, theta = F.radians("lat"), F.radians("latitude")
    cosine = (math.cos(math.radians(reach)) - F.sin(phi) * F.sin(theta)) / F.greatest(F.cos(phi) * F.cos(theta), F.lit(1e-12))
    width = F.degrees(F.acos(F.greatest(F.least(cosine, F.lit(1.0)), F.lit(-1.0)))) + 1e-6
    column = (F.col("lon") + 180) / degrees - 0.5
    west = F.ceil(column - F.col("width") / degrees)
    east = F.least(F.floor(column + F.col("width") / degrees), west + columns - 1)
    in_lines = (
        rows.withColumn("line", F.explode(F.sequence(first, last)))
        .withColumn("latitude", F.col("line") * degrees + (degrees / 2 - 90))
        .withColumn("width", width)
        .where(west <= east)
    )
    d = haversine_km("lon", "lat", "longitude", "latitude")
    return (
        in_lines.withColumn("column", F.explode(F.sequence(west, east)))
        .withColumn("longitude", F.pmod("column", F.lit(columns)) * degrees + (degrees / 2 - 180))
        .withColumn("d", d)
        .where(F.col("d") <= km)
        .drop("line", "width", "column")
    )


def gridded_precipitation(daily: DataFrame, stations: DataFrame, km: float = 500.0, degrees: float = 2.5) -> DataFrame:
    """Monthly precipitation in millimetres a day at the centres of a world grid: the mean over
    the stations within ``km``, near ones weighing more.

    Readings are dealt out by month once. A month's stations are then folded, spread over the
    grid and added up where they are, so only readings are moved, not grid points."""
    rain = daily.where(F.col("element") == "PRCP").select("station_id", "year", F.month("obs_date").cast("int").alias("month"), "value")
    monthly = dealt(rain, rain, "year", "month").groupBy("station_id", "year", "month").agg(F.avg("value").alias("value"))
    positions = placed(stations).toDF("station_id", "lat", "lon")
    located = attach_dimension(monthly, positions, "station_id").where(F.col("lat").isNotNull())
    weight, value = nearness(F.col("d")), F.col("value")
    mean = F.sum(value * weight) / F.sum(weight)
    # Rounding must not carry a mean of equal values outside them.
    within = F.greatest(F.least(mean, F.max("value")), F.min("value"))
    return (
        with_grid_points(located, km, degrees)
        .groupBy("latitude", "longitude", "year", "month")
        .agg(F.count("*").alias("stations"), (within / 10).alias("prcp_mm"))
    )


def duplicate_records(current: DataFrame, least_shared: int = 365, percent: int = 90) -> DataFrame:
    """Pairs of stations with at least ``least_shared`` readings on the same days, ``percent``
    hundredths of them equal. Zeros and marks for missing values don't count.

    Candidates have enough equal readings, found by a join on day, element and value; only
    their other readings are then compared."""
    rows = current.where(F.col("element").isin(list(CORE_ELEMENTS)) & ~F.col("value").isin(0, 9999, -9999)).select(
        "station_id", "obs_date", "element", "value"
    )
    a, b = rows.withColumnRenamed("station_id", "station_a"), rows.withColumnRenamed("station_id", "station_b")
    equal = a.join(b, ["obs_date", "element", "value"]).where("station_a < station_b").groupBy("station_a", "station_b")
    candidates = equal.agg(F.count("*").alias("equal_readings")).where(F.col("equal_readings") * 100 >= least_shared * percent)
    candidates = candidates.checkpoint()
    shared = (
        candidates.join(a.drop("value"), "station_a")
        .join(b.drop("value"), ["station_b", "obs_date", "element"])
        .groupBy("station_a", "station_b", "equal_readings")
        .agg(F.count("*").alias("shared_readings"))
    )
    enough = (F.col("shared_readings") >= least_shared) & (F.col("equal_readings") * 100 >= F.col("shared_readings") * percent)
    return shared.where(enough).select("station_a", "station_b", "shared_readings", "equal_readings")
