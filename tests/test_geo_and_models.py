"""Jobs without a closed-form SQL answer, checked against brute force or by the
properties their answer must have: sketch error bounds, nearest neighbours, connected
components, k-means optimality and held-out accuracy of the gap-fill model."""

from __future__ import annotations

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from stationlab.operators import clustering, gapfill, sketches, spatial
from stationlab.plans import archive, climate, geo
from stationlab.schemas import STATIONS
from stationlab.sources import tables


def hav(lon1, lat1, lon2, lat2, r=6371.0):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
        (math.radians(lon2) - math.radians(lon1)) / 2
    ) ** 2
    return 2 * r * math.asin(min(1.0, math.sqrt(a)))


def station_df(spark, points):
    """Stations from (id, lat, lon); made-up positions for the test."""
    return spark.createDataFrame(
        [(i, lat, lon, 0.0, "", f"N{i}", "", "", "") for i, lat, lon in points], STATIONS
    )


def crowded_points():
    # Made-up positions: a crowded strip, the antimeridian, the pole, a missing latitude.
    pts = [("A%03d" % i, -41.0 + 0.001 * (i % 7), 174.0 + 0.03 * i) for i in range(40)]
    pts += [("B001", 10.0, 179.999), ("B002", 10.0, -179.999), ("B003", 10.0, 179.999)]
    pts += [("C001", 89.9, 0.0), ("C002", 89.9, 180.0), ("D001", None, 5.0), ("E001", -60.0, 20.0)]
    pts += [("F%03d" % i, 51.5, -0.1) for i in range(5)]
    return pts


def test_nearest_neighbour_matches_brute_force(spark):
    pts = crowded_points()
    got = {r.station_id: (r.neighbor_id, r.distance_km)
           for r in spatial.nearest_station_neighbor(spark, station_df(spark, pts)).collect()}
    valid = [p for p in pts if p[1] is not None and p[2] is not None]
    want = {}
    for sid, lat, lon in valid:
        best = min((hav(lon, lat, lo2, la2), oid) for oid, la2, lo2 in valid if oid != sid)
        want[sid] = (best[1], round(best[0], 2))
    assert set(got) == set(want)
    for sid in want:
        assert got[sid][0] == want[sid][0], sid
        assert got[sid][1] == pytest.approx(want[sid][1], abs=0.011)


def components(ids, linked):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in linked:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    return {i: (min(g), len(g)) for g in groups.values() for i in g}


def test_proximity_groups_match_brute_force_components(spark):
    # A chain of made-up stations 4 km apart links transitively; a fifth sits 6 km on.
    chain = [("G%02d" % i, 0.0, i * 4.0 / 111.19) for i in range(4)] + [("G99", 0.0, (3 * 4.0 + 6.0) / 111.19)]
    pts = crowded_points() + chain
    valid = [p for p in pts if p[1] is not None and p[2] is not None]
    pairs = [(a[0], b[0]) for i, a in enumerate(valid) for b in valid[i + 1:]
             if hav(a[2], a[1], b[2], b[1]) <= 5.0]
    want = components([p[0] for p in valid], pairs)
    got = {r.station_id: (r.group_id, r.group_size)
           for r in spatial.proximity_groups(spark, station_df(spark, pts), 5.0).collect()}
    assert got == want
    assert got["G03"] == ("G00", 4) and got["G99"] == ("G99", 1)


def test_proximity_groups_on_station_table(spark, sf001):
    st = tables.stations(spark, sf001).collect()
    valid = [(r.station_id, r.latitude, r.longitude) for r in st if r.latitude is not None and r.longitude is not None]
    pairs = [(a[0], b[0]) for i, a in enumerate(valid) for b in valid[i + 1:]
             if hav(a[2], a[1], b[2], b[1]) <= 5.0]
    want = components([p[0] for p in valid], pairs)
    got = {r.station_id: (r.group_id, r.group_size) for r in geo.station_proximity_groups(spark, sf001).collect()}
    assert got == want


def test_stations_near_point_across_the_antimeridian(spark):
    pts = [("P1", 0.0, 179.9), ("P2", 0.0, -179.9), ("P3", 0.0, 178.0), ("P4", 0.5, -179.5), ("P5", None, 180.0)]
    got = [r.station_id for r in spatial.stations_near_point(station_df(spark, pts), 0.0, 180.0, 100.0).collect()]
    want = sorted((hav(180.0, 0.0, lon, lat), sid) for sid, lat, lon in pts
                  if lat is not None and hav(180.0, 0.0, lon, lat) <= 100.0)
    assert got == [sid for _, sid in want]


def exact_ranks(values, v):
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return below, at_or_below


def test_approx_quantiles_are_values_within_rank_bounds(spark, sf001):
    got = {r.element: r for r in climate.approx_element_value_quantiles(spark, sf001).collect()}
    con = duckdb.connect()
    rows = con.sql(
        f"SELECT element, TRY_CAST(value AS INTEGER) FROM read_parquet('{sf001}/observations.parquet') "
        "WHERE regexp_full_match(value, '-?[0-9]+')"
    ).fetchall()
    by = {}
    for e, v in rows:
        if v is not None:
            by.setdefault(e, []).append(v)
    assert set(got) == set(by)
    for e, values in by.items():
        values.sort()
        n = len(values)
        assert got[e].n == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[e], name)
            assert v in values
            if n <= 100:
                want = next(x for x in values if sum(1 for y in values if y <= x) >= q * n)
                assert v == want, (e, name)
            else:
                lo, hi = exact_ranks(values, v)
                assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (e, name)


def test_approx_distinct_within_five_percent(spark, sf001):
    est = {(r.country_code, r.year): r.stations_est
           for r in sketches.approx_stations_per_country_year(tables.observations(spark, sf001)).collect()}
    exact = {(r.country_code, r.year): r.stations
             for r in archive.stations_per_country_year(spark, sf001).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_kmeans_is_a_local_optimum(spark, sf001):
    k = 5
    rows = clustering.kmeans_regions(tables.stations(spark, sf001), k).collect()
    pts = {r.station_id: r for r in clustering.station_points(tables.stations(spark, sf001)).collect()}
    assert set(r.station_id for r in rows) == set(pts)
    centres = {}
    for r in rows:
        centres[r.region] = (r.centre_x, r.centre_y, r.centre_z)
    members = {}
    for r in rows:
        members.setdefault(r.region, []).append(pts[r.station_id])
    for region, ms in members.items():
        mean = tuple(sum(getattr(m, a) for m in ms) / len(ms) for a in "xyz")
        assert mean == pytest.approx(centres[region], abs=1e-9)
    for r in rows:
        p = pts[r.station_id]
        d = {c: sum((getattr(p, a) - v) ** 2 for a, v in zip("xyz", xyz)) for c, xyz in centres.items()}
        best = min(d.values())
        assert d[r.region] <= best + 1e-12
        assert r.region == min(c for c in d if d[c] <= best + 1e-12)


def test_gap_fill_beats_naive_estimates_on_held_out_days(spark, sf001):
    days = gapfill.station_days(tables.observations(spark, sf001), tables.stations(spark, sf001))
    fitted = gapfill.fit_gap_fill_model(days)
    complete = days.where(F.col("tmax").isNotNull() & F.col("tmin").isNotNull())
    _, held = gapfill.split_holdout(complete)
    spread = held.agg(F.stddev_pop("tmax")).first()[0]
    assert fitted.holdout_rows > 0
    assert fitted.holdout_rmse < spread
    assert fitted.holdout_rmse <= fitted.baseline_rmse * 1.05
    filled = gapfill.fill_tmax_gaps(days, fitted)
    gaps = days.where(F.col("tmin").isNotNull() & F.col("tmax").isNull()).count()
    assert filled.count() == gaps
    assert filled.where(F.col("tmax_est").isNull()).count() == 0


def test_nearest_neighbour_in_a_crowded_cluster(spark):
    # Made-up dense cluster: 300 positions within about 2 km, plus sparse points.
    pts = [("K%03d" % i, 45.0 + (i % 20) * 0.001, 7.0 + (i // 20) * 0.0013) for i in range(300)]
    pts += [("S%03d" % i, -30.0 + 4.1 * i, 100.0 - 7.3 * i) for i in range(12)]
    got = {r.station_id: (r.neighbor_id, r.distance_km)
           for r in spatial.nearest_station_neighbor(spark, station_df(spark, pts), crowd=16).collect()}
    want = {}
    for sid, lat, lon in pts:
        best = min((hav(lon, lat, lo2, la2), oid) for oid, la2, lo2 in pts if oid != sid)
        want[sid] = (best[1], round(best[0], 2))
    assert set(got) == set(want)
    for sid in want:
        assert got[sid][0] == want[sid][0], sid
        assert got[sid][1] == pytest.approx(want[sid][1], abs=0.011)


def test_proximity_groups_in_a_dense_cluster(spark):
    # Made-up positions: a dense 300-station cluster, a second cluster 4-6 km away and a
    # loose chain, to exercise sure links, checked links and the gaps between them.
    pts = [("K%03d" % i, 45.0 + (i % 20) * 0.001, 7.0 + (i // 20) * 0.0013) for i in range(300)]
    pts += [("L%02d" % i, 45.0 + 0.0005 * i, 7.0 + 0.0195 + 0.046 + 0.0004 * i) for i in range(10)]
    pts += [("M%02d" % i, -10.0, 20.0 + 0.04 * i) for i in range(6)]
    want = components(
        [p[0] for p in pts],
        [(a[0], b[0]) for i, a in enumerate(pts) for b in pts[i + 1:] if hav(a[2], a[1], b[2], b[1]) <= 5.0],
    )
    got = {r.station_id: (r.group_id, r.group_size)
           for r in spatial.proximity_groups(spark, station_df(spark, pts), 5.0).collect()}
    assert got == want


def test_delivery_lag_counts_exact_and_median_within_bounds(spark, sf001):
    got = {r.source_file: r for r in archive.delivery_lag_by_source_file(spark, sf001).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.sql(
        f"""SELECT source_file,
                   (epoch_ms(loaded_at) // 1000 - (CAST(d - DATE '1970-01-01' AS BIGINT) + 1) * 86400) / 86400.0
            FROM (SELECT source_file, loaded_at,
                         CASE WHEN regexp_full_match(obs_date, '[0-9]{{8}}') AND obs_date NOT LIKE '0000%'
                              THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS d
                  FROM read_parquet('{sf001}/observations.parquet'))
            WHERE d IS NOT NULL"""
    ).fetchall()
    by = {}
    for f, lag in rows:
        by.setdefault(f, []).append(lag)
    assert set(got) == set(by)
    for f, lags in by.items():
        lags.sort()
        n = len(lags)
        r = got[f]
        assert r.rows == n
        assert r.late_rows == sum(1 for x in lags if x > 7)
        assert r.max_lag_days == math.floor(lags[-1])
        lo = sum(1 for x in lags if x < r.median_lag_days - 1e-9)
        hi = sum(1 for x in lags if x <= r.median_lag_days + 1e-9)
        assert lo - 0.01 * n - 1 <= 0.5 * n <= hi + 0.01 * n + 1, f
