"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.llm.staging import staged


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _state(links: DataFrame) -> tuple:
    row = links.agg(
        F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
    ).first()
    return tuple(row)


def component_roots(links: DataFrame) -> DataFrame:
    """``node, root``: the smallest node of each component, for every linked node but
    the roots themselves.

    ``links`` has columns ``a`` and ``b``. Alternates two steps until nothing changes:
    each node hands its larger neighbours to its smallest one, then each node hands its
    smaller neighbours to the smallest of them. The table never outgrows the links, and
    a node with very many neighbours is only ever aggregated or joined, never gathered.
    """
    links = staged(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "links",
    )
    before = _state(links)
    while before[0]:
        near = _both_ways(links)
        least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = (
            near.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        )
        own = least.where("m < a").select("a", F.col("m").alias("b"))
        links = larger.unionByName(own).where("a <> b").distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        smaller = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = staged(
            smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links"
        )
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
