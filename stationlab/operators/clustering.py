"""Regions of stations by position: k-means on the unit sphere.

Stations become points (x, y, z) on the unit sphere. MLlib's distributed k-means
(k-means|| initialisation) finds the centres; a few Lloyd rounds then make the
result an exact local optimum: every station sits in the region of its nearest centre
(ties to the lower region) and every centre is the mean of its members. The k centres
are the only thing that travels to the driver, as k rows per round; they reach the
executors as literals inside one native expression, so assignment needs no join.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.functions import unit_xyz
from stationlab.workspace import ensure_checkpoint_dir


def station_points(stations: DataFrame) -> DataFrame:
    x, y, z = unit_xyz("latitude", "longitude")
    return stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "station_id", x.alias("x"), y.alias("y"), z.alias("z")
    )


def _nearest(centres: list[tuple[float, float, float]]) -> Column:
    """Index of the nearest centre by squared Euclidean distance, first on ties."""
    d = F.array(
        *[
            (F.col("x") - cx) ** 2 + (F.col("y") - cy) ** 2 + (F.col("z") - cz) ** 2
            for cx, cy, cz in centres
        ]
    )
    return (F.array_position(d, F.array_min(d)) - 1).cast("int")


def kmeans_regions(stations: DataFrame, k: int = 20, seed: int = 7) -> DataFrame:
    """``station_id, region, centre_x, centre_y, centre_z`` for stations with a position."""
    ensure_checkpoint_dir(stations.sparkSession)
    pts = station_points(stations).checkpoint()
    features = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.0, featuresCol="features").fit(features)
    centres = [tuple(float(v) for v in c) for c in model.clusterCenters()]

    # Every round lowers the total squared distance, so the assignment settles.
    signature = None
    while True:
        assigned = pts.withColumn("region", _nearest(centres))
        stats = assigned.groupBy("region").agg(
            F.avg("x").alias("x"),
            F.avg("y").alias("y"),
            F.avg("z").alias("z"),
            F.bit_xor(F.xxhash64("station_id", "region")).alias("h"),
        ).collect()
        means = {r.region: (r.x, r.y, r.z) for r in stats}
        new_signature = frozenset((r.region, int(r.h)) for r in stats)
        # A region that lost all members keeps its old centre; it holds no station.
        new_centres = [means.get(i, centres[i]) for i in range(len(centres))]
        if new_signature == signature:
            centres_out = new_centres
            break
        signature = new_signature
        centres = new_centres

    # ``assigned`` came from ``centres``; ``centres_out`` are its members' means and the
    # assignment they induce is the same one (the signature repeated).
    final = pts.withColumn("region", _nearest(centres))
    lookup = F.array(
        *[
            F.struct(F.lit(cx).alias("cx"), F.lit(cy).alias("cy"), F.lit(cz).alias("cz"))
            for cx, cy, cz in centres_out
        ]
    )
    c = F.element_at(lookup, F.col("region") + 1)
    return final.select(
        "station_id",
        "region",
        c["cx"].alias("centre_x"),
        c["cy"].alias("centre_y"),
        c["cz"].alias("centre_z"),
    )
