"""Jobs on station records whose results SQL can't state, against slow versions of them."""

import datetime as dt
import gzip
import json
import math
from collections import defaultdict
from fractions import Fraction
from statistics import NormalDist
from urllib.parse import unquote

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationlab.operators import map_location, neighbours, station_records
from stationlab.plans import rainfall, station_records as jobs
from stationlab.plans.daily_checks import published_daily
from stationlab.plans.deliveries import merge_observation_deliveries
from stationlab.sources import sinks, station_files, tables


def holds(geometry: str, lon: float, lat: float) -> bool:
    """Whether a GeoJSON geometry contains a point, in exact fractions."""
    shape = json.loads(geometry)
    polygons = [shape["coordinates"]] if shape["type"] == "Polygon" else shape["coordinates"]

    def where(ring, x, y):
        points, inside = [[Fraction(str(v)) for v in p] for p in ring], False
        for (x1, y1), (x2, y2) in zip(points, points[1:] + points[:1]):
            side = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
            if side == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                return 0
            if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
                inside = not inside
        return 1 if inside else -1

    for turn in (-360, 0, 360):
        x, y = Fraction(str(lon)) + turn, Fraction(str(lat))
        for outline, *holes in polygons:
            if where(outline, x, y) >= 0 and not any(where(h, x, y) > 0 for h in holes):
                return True
    return False


def test_dry_spells_are_found_in_one_ordering_of_the_days(spark):
    # Made-up values: runs of 14, 15 and 31 dry days, ended by rain, a missing day or the record's end.
    first = dt.date(2019, 12, 1)
    dry = {"NZ1": [*range(14), *range(15, 30)], "NZ2": [*range(14), *range(20, 51)]}
    wet = {"NZ1": [14], "NZ2": [51]}
    rows = [(s, "NZ", first + dt.timedelta(n), "PRCP", v) for v, of in ((0, dry), (7, wet)) for s, days in of.items() for n in days]
    daily = spark.createDataFrame(rows, "station_id string, country_code string, obs_date date, element string, value int")
    found = station_records.concurrent_dry_stations(daily)
    want = {
        first + dt.timedelta(n): (sum(n in dry[s] + wet[s] for s in dry), (15 <= n < 30) + (20 <= n < 51))
        for n in range(52) if any(n in dry[s] + wet[s] for s in dry)
    }
    assert {r.obs_date: (r.stations, r.dry_stations) for r in found.collect()} == want
    plan = station_records.concurrent_dry_stations(daily)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_map_features(spark, request, which):
    data_dir = request.getfixturevalue(which)
    features = {r.feature_id: r.geometry for r in tables.map_features(spark, data_dir).collect()}
    given = {r.station_id: r for r in tables.stations(spark, data_dir).collect()}
    codes = {r.country_code: r.iso3 for r in rainfall.resolve_rainfall_iso3(spark, data_dir).collect()}
    rows = jobs.station_map_feature(spark, data_dir).collect()
    assert len(rows) == len(given)
    for r in rows:
        station = given[r.station_id]
        around = set()
        if station.latitude is not None and station.longitude is not None:
            around = {f for f, g in features.items() if holds(g, station.longitude, station.latitude)}
        want = r.expected_id if r.expected_id in around else min(around, default=None)
        assert r.feature_id == want
        assert r.agrees == (None if None in (want, r.expected_id) else want == r.expected_id)
        assert r.expected_id == codes.get(r.station_id[:2], r.expected_id)
    assert sum(r.feature_id is not None for r in rows) > 0


def test_outlines_holes_and_the_date_line(spark):
    # Made-up features: a square with a hole, and one across the 180th meridian.
    square = [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]]
    hole = [[1, 1], [3, 1], [3, 3], [1, 3], [1, 1]]
    across = [[179, 0], [181, 0], [181, 2], [179, 2], [179, 0]]
    features = spark.createDataFrame(
        [("A", json.dumps({"type": "Polygon", "coordinates": [square, hole]})),
         ("B", json.dumps({"type": "MultiPolygon", "coordinates": [[across]]}))], "feature_id string, geometry string",
    )
    points = {"corner": (0.0, 0.0), "edge": (2.0, 4.0), "ring": (0.5, 2.0), "hole": (2.0, 2.0), "rim": (1.0, 2.0),
              "out": (4.0001, 2.0), "east": (179.5, 1.0), "west": (-179.5, 1.0), "far": (-178.9, 1.0), "none": (None, 1.0)}
    stations = spark.createDataFrame([(n, y, x) for n, (x, y) in points.items()], "station_id string, latitude double, longitude double")
    found = {r.station_id: r.feature_id for r in map_location.containing_features(stations, features).collect()}
    assert found == {"corner": "A", "edge": "A", "ring": "A", "rim": "A", "east": "B", "west": "B"}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_station_files_hold_the_current_table(spark, request, which):
    data_dir = request.getfixturevalue(which)
    manifest = jobs.station_history_files(spark, data_dir).collect()
    current = merge_observation_deliveries(spark, data_dir).drop("loaded_at")
    assert len({r.station_id for r in manifest}) == len(manifest) == len({r.file for r in manifest})
    back = spark.read.schema(station_files.TYPES).options(**sinks.CSV_OPTIONS, header=True).csv([r.file for r in manifest])
    assert sorted(map(repr, back.collect())) == sorted(map(repr, current.collect()))
    one = min(manifest, key=lambda r: r.rows)
    with gzip.open(unquote(one.file).removeprefix("file:"), "rt") as file:
        lines = file.read().splitlines()
    assert lines[0] == ",".join(station_files.COLUMNS) and len(lines) == one.rows + 1
    assert [x.split(",")[1:3] for x in lines[1:]] == sorted(x.split(",")[1:3] for x in lines[1:])


def test_station_files_keep_ids_and_blanks_apart(spark, tmp_path):
    rows = [("ab", "2020-01-01", "TMAX", 1, "", None, " x", None), ("AB", "2020-01-01", "TMAX", None, None, "", None, '"')]
    table = spark.createDataFrame(rows, station_files.TYPES.replace("date,", "string,")).withColumn("obs_date", F.to_date("obs_date"))
    manifest = station_files.write_station_files(table, str(tmp_path / "files")).collect()
    assert len({r.file.lower() for r in manifest}) == 2
    back = sinks.read_csv(spark, [r.file for r in manifest], station_files.TYPES, header=True)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, table.collect()))


def slow_gamma_share(shape: float, x: float) -> float:
    """The cumulative gamma distribution by adding up its density over small steps of the
    logarithm."""
    u = np.linspace(math.log(x) - 60 / min(shape, 4), math.log(x), 400_001)
    density = np.exp(shape * u - np.exp(u) - math.lgamma(shape))
    return float(((density[1:] + density[:-1]) / 2 * np.diff(u)).sum())


def test_gamma_share():
    cases = [(0.3, 0.01), (0.8, 0.5), (1.0, 2.0), (5.0, 4.0), (90.0, 100.0), (3000.0, 2950.0)]
    got = station_records.gamma_share(*np.array(cases).T)
    assert got == pytest.approx([slow_gamma_share(a, x) for a, x in cases], abs=1e-6)
    wide = station_records.gamma_share(np.array([9999.0, 10001.0]), np.array([10050.0, 10052.0]))
    assert wide[0] == pytest.approx(wide[1], abs=5e-5)


def test_drought_index(spark, sf001):
    months = defaultdict(list)
    for r in published_daily(spark, sf001).where("element = 'PRCP'").collect():
        months[r.station_id, r.obs_date.year * 12 + r.obs_date.month - 1].append(r.value)
    means = {}
    for s, m in months:
        if all((s, k) in months for k in (m - 1, m - 2)):
            days = [v for k in (m - 2, m - 1, m) for v in months[s, k]]
            means[s, m] = sum(days) / len(days)
    seasons = defaultdict(list)
    for (s, m), v in means.items():
        seasons[s, m % 12].append(v)
    rows = jobs.station_drought_index(spark, sf001).collect()
    assert {(r.station_id, r.year * 12 + r.month - 1) for r in rows} == set(means)
    for r in sorted(rows, key=lambda r: (r.station_id, r.year, r.month))[::97]:
        values = seasons[r.station_id, r.month - 1]
        positive = [v for v in values if v > 0]
        assert r.prcp == pytest.approx(means[r.station_id, r.year * 12 + r.month - 1]) and r.years == len(values)
        if len(set(positive)) < 2:
            assert r.spi is None
            continue
        mean = sum(positive) / len(positive)
        a = math.log(mean) - sum(map(math.log, positive)) / len(positive)
        shape = (1 + math.sqrt(1 + 4 * a / 3)) / (4 * a)
        q = 1 - len(positive) / len(values)
        h = q + (1 - q) * (slow_gamma_share(shape, r.prcp * shape / mean) if r.prcp else 0)
        want = max(-3.0, min(3.0, NormalDist().inv_cdf(min(max(h, 1e-9), 1 - 1e-9))))
        assert r.spi == pytest.approx(want, abs=1e-3)


def test_neighbours_beyond_the_short_list(spark, sf001):
    args = published_daily(spark, sf001), tables.stations(spark, sf001)
    whole, short = (neighbours.neighbour_check(*args, km=3000.0, short_list=n) for n in (1000, 3))
    rows = [{(r.station_id, r.obs_date, r.element): (round(r.estimate, 6), r.neighbours) for r in d.collect()} for d in (whole, short)]
    assert rows[0] == rows[1] and len(rows[0]) > 0


def test_copied_records_are_found(spark):
    # Made-up readings: B repeats A but for one day in twenty, C is unlike both.
    rows = [(s, i, "TMAX", v) for i in range(400) for s, v in (("A", i % 90 + 1), ("B", i % 90 + 1 + (i % 20 == 0)), ("C", i % 77 + 1))]
    table = spark.createDataFrame(rows, "station_id string, day int, element string, value int")
    current = table.select("station_id", F.date_add(F.lit("2000-01-01"), F.col("day")).alias("obs_date"), "element", "value")
    assert [tuple(r) for r in neighbours.duplicate_records(current).collect()] == [("A", "B", 400, 380)]


def test_nearest_of_a_day_in_crowds_and_far_apart():
    # Made-up positions: a crowd at one place, a dense cluster, and others all over the world.
    r = np.random.default_rng(5)
    lat = np.concatenate([np.full(60, 10.0), r.uniform(40, 40.5, 200), r.uniform(-90, 90, 400)])
    lon = np.concatenate([np.full(60, 20.0), r.uniform(7, 7.5, 200), r.uniform(-180, 180, 400)])
    day, rank = r.integers(0, 3, len(lat)), r.permutation(len(lat))
    near, far = neighbours.nearest_same_day(day, lat, lon, rank, km=1500.0, most=5)
    phi, theta = np.radians(lat), np.radians(lon)
    for i in range(len(lat)):
        h = np.sin((phi - phi[i]) / 2) ** 2 + np.cos(phi[i]) * np.cos(phi) * np.sin((theta - theta[i]) / 2) ** 2
        d = 2 * neighbours.EARTH_RADIUS_KM * np.arcsin(np.sqrt(h))
        d[(day != day[i]) | (np.arange(len(lat)) == i) | (d > 1500)] = np.inf
        want = np.lexsort((rank, d))[:5]
        assert [x for x in near[i] if x >= 0] == [x for x in want if np.isfinite(d[x])]
        assert far[i] == pytest.approx(d[want])
