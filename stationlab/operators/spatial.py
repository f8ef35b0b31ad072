"""Distances between stations: pairs within a country, radius search, nearest
neighbours and proximity groups.

Only the pair table of one country forms all pairs. Searches use a grid over unit vectors on
the sphere: two points whose chord distance is at most a cell side lie in the same or
adjacent cells, so candidates come from an equi-join on cell keys, and a query is
only answered at a grid level where that bound proves the answer exact. Stations
sharing one position are collapsed to the position first, so a crowded location
cannot make a cell quadratic.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlab.functions import chord_from_km, haversine_km, unit_xyz
from stationlab.schemas import EARTH_RADIUS_KM
from stationlab.workspace import ensure_checkpoint_dir

PAIR_COLUMNS = (
    "orig_id",
    "orig_name",
    "orig_latitude",
    "orig_longitude",
    "dest_id",
    "dest_name",
    "dest_latitude",
    "dest_longitude",
    "distance_km",
)


def station_pairs(stations: DataFrame, country: str = "NZ", per_task: int = 500) -> DataFrame:
    """All ordered pairs of different stations of one country with their distance.

    The output is n(n-1) rows by definition. It is formed by an equi-join of the
    country's stations (both sides pruned at the scan), never by a Cartesian product
    of the station list. To keep a large country from landing in one task, origins are
    spread over ``ceil(n / per_task)`` buckets by a hash of their ID and destinations
    copied into every bucket, so each task pairs at most about ``per_task`` origins with
    the destinations. Stations sharing a name still pair, since IDs tell them apart.
    """
    local = stations.where(F.col("station_id").startswith(country)).select(
        "station_id",
        "station_name",
        "latitude",
        "longitude",
    )
    buckets = max(1, -(-local.count() // per_task))
    orig = local.select(
        F.pmod(F.xxhash64("station_id"), F.lit(buckets)).alias("bucket"),
        F.col("station_id").alias("orig_id"),
        F.col("station_name").alias("orig_name"),
        F.col("latitude").alias("orig_latitude"),
        F.col("longitude").alias("orig_longitude"),
    )
    dest = local.select(
        F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("bucket"),
        F.col("station_id").alias("dest_id"),
        F.col("station_name").alias("dest_name"),
        F.col("latitude").alias("dest_latitude"),
        F.col("longitude").alias("dest_longitude"),
    )
    pairs = orig.join(dest, "bucket").where(F.col("orig_id") != F.col("dest_id"))
    distance = haversine_km("orig_longitude", "orig_latitude", "dest_longitude", "dest_latitude")
    return pairs.select(*PAIR_COLUMNS[:-1], F.round(distance, 2).alias("distance_km"))


def rank_pairs(pairs: DataFrame, k: int = 20, farthest: bool = True) -> DataFrame:
    """The ``k`` farthest (or nearest) pairs with a rank, ties by IDs."""
    d = F.desc("distance_km") if farthest else F.asc("distance_km")
    order = [d, F.asc("orig_id"), F.asc("dest_id")]
    top = pairs.where(F.col("distance_km").isNotNull()).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "orig_id",
        "dest_id",
        "distance_km",
    )


def _bounding_box(lat: float, lon: float, radius_km: float) -> Column | None:
    """A latitude/longitude box containing every point within ``radius_km`` of the
    centre, as a filter Parquet can push down; None when it would not restrict."""
    dlat = math.degrees(radius_km / EARTH_RADIUS_KM)
    lo_lat, hi_lat = lat - dlat, lat + dlat
    box = F.col("latitude").between(lo_lat, hi_lat)
    if lo_lat <= -90 or hi_lat >= 90:
        return box
    # Widest longitude span of the circle, reached at the latitude of tangency.
    ratio = math.sin(radius_km / EARTH_RADIUS_KM) / math.cos(math.radians(lat))
    if ratio >= 1:
        return box
    dlon = math.degrees(math.asin(ratio)) + 1e-9
    lo_lon, hi_lon = lon - dlon, lon + dlon
    lon_c = F.col("longitude")
    if lo_lon < -180:
        return box & ((lon_c >= lo_lon + 360) | (lon_c <= hi_lon))
    if hi_lon > 180:
        return box & ((lon_c >= lo_lon) | (lon_c <= hi_lon - 360))
    return box & lon_c.between(lo_lon, hi_lon)


def stations_near_point(
    stations: DataFrame, lat: float, lon: float, radius_km: float
) -> DataFrame:
    """Stations within ``radius_km`` of a point, nearest first.

    A bounding box on latitude and longitude prunes at the scan; the exact distance
    then decides, unrounded."""
    rows = stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    box = _bounding_box(lat, lon, radius_km * 1.000001)
    if box is not None:
        rows = rows.where(box)
    d = haversine_km(F.lit(lon), F.lit(lat), "longitude", "latitude")
    return (
        rows.select("station_id", "station_name", d.alias("d"))
        .where(F.col("d") <= radius_km)
        .orderBy("d", "station_id")
        .select("station_id", "station_name", F.round("d", 2).alias("distance_km"))
    )


def cell_offsets(reach: int, half: bool = False) -> Column:
    """Cell offsets within ``reach`` in every axis as an array of structs; ``half``
    keeps one of each pair of opposite offsets (and drops the zero offset)."""
    rng = range(-reach, reach + 1)
    offs = [o for o in itertools.product(rng, rng, rng) if not half or o > (0, 0, 0)]
    return F.array(
        *[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz")) for a, b, c in offs]
    )


def _with_xyz(df: DataFrame) -> DataFrame:
    x, y, z = unit_xyz("latitude", "longitude")
    return df.withColumn("x", x).withColumn("y", y).withColumn("z", z)


def grid_cells(side: float) -> list[Column]:
    return [F.floor(F.col(a) / F.lit(side)).cast("long").alias(f"c{a}") for a in ("x", "y", "z")]


def positions(stations: DataFrame) -> DataFrame:
    """Distinct positions of stations with coordinates: ``rep`` is the smallest station
    ID there and ``k`` the number of stations sharing it."""
    return (
        stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy("latitude", "longitude")
        .agg(F.min("station_id").alias("rep"), F.count(F.lit(1)).alias("k"))
    )


def _search_level(todo: DataFrame, cand: DataFrame, side: float) -> DataFrame:
    """One grid level of the nearest-neighbour search, materialised: every still open
    position with its best candidate among the positions of the 27 cells around it
    (``b``, NULL when there is none) and whether that answer is proven (``done``)."""
    final = side >= 2.0
    q = todo.select(
        F.col("rep").alias("q_id"),
        F.col("latitude").alias("q_lat"),
        F.col("longitude").alias("q_lon"),
        *grid_cells(side),
    ).select("*", F.inline(cell_offsets(1))).select(
        "q_id",
        "q_lat",
        "q_lon",
        (F.col("cx") + F.col("dx")).alias("cx"),
        (F.col("cy") + F.col("dy")).alias("cy"),
        (F.col("cz") + F.col("dz")).alias("cz"),
    )
    c = cand.select("rep", "latitude", "longitude", *grid_cells(side))
    pairs = q.join(c, ["cx", "cy", "cz"]).where(F.col("rep") != F.col("q_id"))
    d = haversine_km("q_lon", "q_lat", "longitude", "latitude")
    best = pairs.groupBy("q_id").agg(
        F.min(F.struct(d.alias("d"), F.col("rep").alias("n"))).alias("b")
    )
    # Within this arc every point lies in the searched cells, so the best is exact.
    safe_km = 2 * EARTH_RADIUS_KM * math.asin(min(side / 2.0, 1.0)) * (1 - 1e-9)
    done = F.lit(final) | F.coalesce(F.col("b.d") <= safe_km, F.lit(False))
    return (
        todo.join(best.withColumnRenamed("q_id", "rep"), "rep", "left")
        .withColumn("done", done)
        .checkpoint()
    )


def _answers(level: DataFrame) -> DataFrame:
    return level.where(F.col("done") & F.col("b").isNotNull()).select(
        F.col("rep").alias("station_id"),
        F.col("b.n").alias("neighbor_id"),
        F.round("b.d", 2).alias("distance_km"),
    )


def nearest_station_neighbor(
    spark: SparkSession,
    stations: DataFrame,
    finest_km: float = 0.01,
    step: int = 4,
    crowd: int = 64,
) -> DataFrame:
    """For every station with coordinates, the nearest other station and the distance
    rounded to two decimals; ties go to the smaller station ID.

    Stations sharing a position are each other's nearest at distance 0: the smallest
    other ID there, found with two aggregates. The remaining positions search a grid,
    growing ``step``-fold per level; each level joins only the still open positions to
    the positions in their 27 neighbouring cells and closes those whose best candidate
    is provably nearest. The first level has cells an eighth of the mean spacing of the
    positions; positions in a first-level cell holding more than ``crowd`` positions
    start from cells of about ``finest_km`` instead, so a dense cluster is answered
    among its close neighbours before any large cell forms. The coarsest level has cells
    larger than the sphere, so every position is answered.
    """
    ensure_checkpoint_dir(spark)
    pts = stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "station_id", "latitude", "longitude"
    )
    pos = positions(pts)

    # Shared positions: the smallest other ID there.
    members = pts.join(pos, ["latitude", "longitude"])
    second = (
        members.where(F.col("station_id") != F.col("rep"))
        .groupBy("latitude", "longitude")
        .agg(F.min("station_id").alias("second"))
    )
    result = (
        members.where(F.col("k") > 1)
        .join(second, ["latitude", "longitude"])
        .select(
            "station_id",
            F.when(F.col("station_id") == F.col("rep"), F.col("second"))
            .otherwise(F.col("rep"))
            .alias("neighbor_id"),
            F.lit(0.0).alias("distance_km"),
        )
    )

    # Every level reads the positions, so they are materialised once.
    cand = _with_xyz(pos.select("rep", "latitude", "longitude", "k")).checkpoint()
    n_positions = max(cand.count(), 1)
    finest = chord_from_km(finest_km)
    start = max(finest, math.sqrt(4 * math.pi / n_positions) / 8)
    lone = cand.where(F.col("k") == 1).drop("k")

    crowded_cells = (
        cand.select(*grid_cells(start)).groupBy("cx", "cy", "cz").count().where(F.col("count") > crowd)
    )
    crowded = lone.select("*", *grid_cells(start)).join(
        crowded_cells.select("cx", "cy", "cz"), ["cx", "cy", "cz"], "left_semi"
    ).drop("cx", "cy", "cz").checkpoint()

    todo = lone.join(crowded.select("rep"), "rep", "left_anti")
    if not crowded.isEmpty():
        fine, side = crowded, finest
        while side < start and not fine.isEmpty():
            level = _search_level(fine, cand, side)
            result = result.unionByName(_answers(level))
            fine = level.where(~F.col("done")).drop("b", "done")
            side *= step
        todo = todo.unionByName(fine)

    side = start
    while True:
        level = _search_level(todo, cand, side)
        result = result.unionByName(_answers(level))
        if side >= 2.0:
            break
        todo = level.where(~F.col("done")).drop("b", "done")
        if todo.isEmpty():
            break
        side *= step
    return result


def _components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, label``: the smallest node of each connected component.

    ``edges`` holds both directions. Min-label propagation with pointer jumping, the
    labels checkpointed each round to cut lineage; it stops when no label changes."""
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    while True:
        seen = edges.join(labels.withColumnRenamed("node", "dst"), "dst").groupBy("src").agg(
            F.min("label").alias("m")
        )
        step = labels.join(seen.withColumnRenamed("src", "node"), "node", "left").select(
            "node", F.least("label", F.coalesce("m", "label")).alias("label")
        )
        parent = step.select(F.col("node").alias("label"), F.col("label").alias("pl"))
        jumped = step.join(parent, "label", "left").select(
            "node", F.least("label", F.coalesce("pl", "label")).alias("label")
        ).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")
        )
        labels = jumped
        if changed.isEmpty():
            return labels


def _offset_classes(side: float, link: float) -> tuple[list, list]:
    """Cell offsets (one of each opposite pair) whose boxes are surely within ``link`` of
    each other everywhere (``certain``) or possibly somewhere (``uncertain``), by the
    least and greatest distance between two axis-aligned cells of side ``side``."""
    reach = int(math.ceil(link / side)) + 1
    rng = range(-reach, reach + 1)
    certain, uncertain = [], []
    for o in itertools.product(rng, rng, rng):
        if o <= (0, 0, 0):
            continue
        lo = side * math.sqrt(sum(max(0, abs(d) - 1) ** 2 for d in o))
        hi = side * math.sqrt(sum((abs(d) + 1) ** 2 for d in o))
        if hi <= link * (1 - 1e-9):
            certain.append(o)
        elif lo <= link * (1 + 1e-9):
            uncertain.append(o)
    return certain, uncertain


def _offset_array(offsets: list) -> Column:
    return F.array(
        *[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz")) for a, b, c in offsets]
    )


def _shifted(cells: DataFrame, offsets: list) -> DataFrame:
    """``src`` cell with the coordinates of each cell at the given offsets from it."""
    return cells.select(F.col("node").alias("src"), "cx", "cy", "cz").select(
        "*", F.inline(_offset_array(offsets))
    ).select(
        "src",
        (F.col("cx") + F.col("dx")).alias("cx"),
        (F.col("cy") + F.col("dy")).alias("cy"),
        (F.col("cz") + F.col("dz")).alias("cz"),
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def proximity_groups(
    spark: SparkSession,
    stations: DataFrame,
    link_km: float = 5.0,
    split: int = 2,
) -> DataFrame:
    """Connected components of stations linked by distances of at most ``link_km``.

    Stations sit in grid cells on the unit sphere of side ``chord(link_km) /
    (sqrt(3) * split)``: a cell's diagonal is shorter than a link, so its stations are
    linked and the cell is a node. Whether two cells link depends only on their offset
    for most offsets: boxes whose farthest points are within a link are linked whenever
    both are occupied (no distances computed), boxes whose nearest points are beyond a
    link never are. Distances between positions are computed only for the remaining
    offsets, and only between cells that the sure links have not already connected, so
    a dense cluster is joined without comparing its stations pairwise. Components come
    from min-label propagation with pointer jumping; ``group_id`` is the smallest
    station ID of a component.
    """
    ensure_checkpoint_dir(spark)
    link = chord_from_km(link_km)
    side = link / (math.sqrt(3.0) * split)
    if 2.0 / side >= (1 << 20):
        raise ValueError(f"link_km={link_km} is too small for the cell encoding")
    certain, uncertain = _offset_classes(side, link)

    pts = stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "station_id", "latitude", "longitude"
    )
    cell_id = (
        ((F.col("cx") + F.lit(1 << 20)) * F.lit(1 << 42))
        + ((F.col("cy") + F.lit(1 << 20)) * F.lit(1 << 21))
        + (F.col("cz") + F.lit(1 << 20))
    )
    pos = (
        _with_xyz(pts.select("latitude", "longitude").distinct())
        .select("latitude", "longitude", *grid_cells(side))
        .withColumn("node", cell_id)
        .checkpoint()
    )
    cells = pos.select("node", "cx", "cy", "cz").distinct().checkpoint()

    # Sure links: occupied cells at a certain offset.
    sure = _shifted(cells, certain).join(
        cells.select(F.col("node").alias("dst"), "cx", "cy", "cz"), ["cx", "cy", "cz"]
    ).select("src", "dst")
    first = _components(cells.select("node"), _both_ways(sure).checkpoint())

    # Possible links between cells the sure links left apart: check positions.
    part = first.select(F.col("node").alias("src"), F.col("label").alias("src_label"))
    open_pairs = (
        _shifted(cells, uncertain)
        .join(cells.select(F.col("node").alias("dst"), "cx", "cy", "cz"), ["cx", "cy", "cz"])
        .select("src", "dst")
        .join(part, "src")
        .join(first.select(F.col("node").alias("dst"), F.col("label").alias("dst_label")), "dst")
        .where(F.col("src_label") != F.col("dst_label"))
    )
    a = pos.select(F.col("node").alias("src"), F.col("latitude").alias("a_lat"), F.col("longitude").alias("a_lon"))
    b = pos.select(F.col("node").alias("dst"), F.col("latitude").alias("b_lat"), F.col("longitude").alias("b_lon"))
    found = (
        open_pairs.join(a, "src")
        .join(b, "dst")
        .where(haversine_km("a_lon", "a_lat", "b_lon", "b_lat") <= link_km)
        .select(F.col("src_label").alias("src"), F.col("dst_label").alias("dst"))
        .distinct()
    )
    merged = _components(
        first.select(F.col("label").alias("node")).distinct(), _both_ways(found).checkpoint()
    )
    labels = first.join(
        merged.select(F.col("node").alias("label"), F.col("label").alias("group")), "label"
    ).select("node", F.col("group").alias("label"))

    node_of = pos.select("latitude", "longitude", "node")
    member = pts.join(node_of, ["latitude", "longitude"]).join(labels, "node")
    groups = member.groupBy("label").agg(
        F.min("station_id").alias("group_id"), F.count(F.lit(1)).alias("group_size")
    )
    return member.join(groups, "label").select("station_id", "group_id", "group_size")
