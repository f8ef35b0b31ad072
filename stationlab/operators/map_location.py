"""Which map feature a station lies in.

Features are outlines with holes in longitude and latitude. Their edges are cut into bands of
latitude, so that a station meets only the edges beside it, by an equality join; the number
of edges that a line from the station to the east crosses tells whether it is inside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BAND = 1.0  # degrees of latitude
ON_EDGE = 5e-9  # square degrees; coordinates of four decimals give whole multiples of 1e-8


def polygon_edges(features: DataFrame) -> DataFrame:
    """``feature_id, polygon, ring, x1, y1, x2, y2`` of every edge of GeoJSON polygons and
    multipolygons; ring 0 is a polygon's outline, the others are its holes."""
    shape = F.from_json("geometry", "type string, coordinates string")
    text = F.when(shape["type"] == "Polygon", F.concat(F.lit("["), shape["coordinates"], F.lit("]"))).when(
        shape["type"] == "MultiPolygon", shape["coordinates"]
    )
    points = F.col("points")
    # Rings end where they begin; one that doesn't is closed.
    after = F.concat(F.slice(points, 2, F.size(points)), F.slice(points, 1, 1))
    return (
        features.select("feature_id", F.from_json(text, "array<array<array<array<double>>>>").alias("polygons"))
        .select("feature_id", F.posexplode("polygons").alias("polygon", "rings"))
        .select("feature_id", "polygon", F.posexplode("rings").alias("ring", "points"))
        .where(F.size("points") > 0)
        .select("feature_id", "polygon", "ring", F.explode(F.arrays_zip(points.alias("a"), after.alias("b"))).alias("e"))
        .select("feature_id", "polygon", "ring", *(F.col(f"e.{p}")[i].alias(f"{n}{k}") for k, p in ((1, "a"), (2, "b")) for i, n in ((0, "x"), (1, "y"))))
    )


def containing_features(stations: DataFrame, features: DataFrame) -> DataFrame:
    """``station_id, feature_id``: every feature that holds a station's position, its outline
    included. Longitudes 360 degrees apart are the same place."""
    def band(y: str):
        return F.floor(F.col(y) / BAND)

    edges = polygon_edges(features)
    edges = edges.select("*", F.explode(F.sequence(F.least(band("y1"), band("y2")), F.greatest(band("y1"), band("y2")))).alias("band"))
    turns = F.explode(F.array(*map(F.lit, (-360.0, 0.0, 360.0))))
    points = (
        stations.where("latitude IS NOT NULL AND longitude IS NOT NULL")
        .select("station_id", F.col("latitude").alias("y"), "longitude", turns.alias("turn"))
        .select("station_id", "y", "turn", (F.col("longitude") + F.col("turn")).alias("x"), band("y").alias("band"))
    )
    x, y, x1, y1, x2, y2 = map(F.col, ("x", "y", "x1", "y1", "x2", "y2"))
    side = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)  # which side of the edge, and how far
    inside_box = x.between(F.least(x1, x2), F.greatest(x1, x2)) & y.between(F.least(y1, y2), F.greatest(y1, y2))
    on_edge = inside_box & (F.abs(side) < ON_EDGE)
    crossed = ((y1 > y) != (y2 > y)) & (F.when(y2 > y1, side > 0).otherwise(side < 0))
    rings = points.join(edges, "band").groupBy("station_id", "turn", "feature_id", "polygon", "ring").agg(
        F.max(on_edge).alias("on_edge"), (F.count_if(crossed) % 2 == 1).alias("within")
    )
    in_hole = F.max((F.col("ring") > 0) & F.col("within") & ~F.col("on_edge"))
    in_outline = F.max((F.col("ring") == 0) & (F.col("within") | F.col("on_edge")))
    polygons = rings.groupBy("station_id", "turn", "feature_id", "polygon").agg((in_outline & ~in_hole).alias("holds"))
    return polygons.where("holds").select("station_id", "feature_id").distinct()


def station_features(stations: DataFrame, features: DataFrame, expected: DataFrame) -> DataFrame:
    """``station_id, feature_id, expected_id, agrees`` for every station. ``expected`` has the
    feature that each ``country_code`` should lie in; of several features around a station that
    one is taken, else the smallest."""
    named = stations.select("station_id", F.substring("station_id", 1, 2).alias("country_code")).join(expected, "country_code", "left")
    found = containing_features(stations, features).withColumnRenamed("feature_id", "around")
    own = F.max(F.when(F.col("around") == F.col("expected_id"), F.col("around")))
    return (
        named.join(found, "station_id", "left")
        .groupBy("station_id", "expected_id")
        .agg(F.coalesce(own, F.min("around")).alias("feature_id"))
        .select("station_id", "feature_id", "expected_id", (F.col("feature_id") == F.col("expected_id")).alias("agrees"))
    )
