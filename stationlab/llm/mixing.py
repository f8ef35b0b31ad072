"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a shuffled order. Serving a queue costs
virtual time: a document finishes at the source's words served so far, divided by the
source's target. Sorting everything by finish time interleaves the sources in proportion
to their targets, and cutting the sorted stream at the total budget is what ends each of
them near its target. A source whose target exceeds its words is served again from the start.

Long documents are served in parts, each at most a ten-thousandth of its source's words, so
that none holds up its source and the cut falls within a part of every target.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlab.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
SLICE_ROWS = 50_000
STREAM_ROWS = 500_000
PARTS = 10_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[int], share: float, most: float
) -> DataFrame:
    """``queue, source, source_size, target``: the words each source should give.

    Sources in code-point order, null last, take ``weights`` in turn and divide ``share``
    times all words by them. No target exceeds ``most`` times the source's words; what a
    capped source can't take goes to the others by weight. With sources sorted by cap per
    weight, the capped ones come first, so one pass of running sums finds the common
    words-per-weight level of the rest. Works on one row per source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_cap = Window.orderBy("cap_per_weight", "queue")
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("queue", F.row_number().over(by_name))
        .withColumn(
            "weight",
            F.element_at(F.array(*map(F.lit, weights)), (F.col("queue") - 1) % len(weights) + 1),
        )
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("cap_per_weight", F.col("cap") / F.col("weight"))
    )
    capped_before = F.coalesce(
        F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    weight_left = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    levels = sources.withColumn("level", (budget - capped_before) / weight_left)
    first_free = F.min(
        F.when(F.col("level") <= F.col("cap_per_weight"), F.struct("cap_per_weight", "queue", "level"))
    ).over(everything)
    target = F.least("cap", F.coalesce(first_free["level"] * F.col("weight"), F.col("cap")))
    return levels.select("queue", "source", "source_size", target.alias("target"))


def served_before(rows: DataFrame, amount: str, order: list, queue: list[str]) -> DataFrame:
    """``rows`` with ``before``: the sum of ``amount`` over the rows that come earlier in
    the same queue. ``slice`` numbers ranges of ``order``; the totals of the slices give each
    its base, so no task sees a whole queue."""
    keys = [*queue, "slice"]
    earlier = Window.partitionBy(*queue).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        rows.groupBy(*keys)
        .agg(F.sum(amount).alias("total"))
        .select(*keys, F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    )
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    running = F.sum(amount).over(within) - F.col(amount)
    return (
        rows.withColumn("running", running)
        .join(bases, keys)
        .withColumn("before", F.col("base") + F.col("running"))
        .drop("slice", "running", "base")
    )


def mixed_stream(
    rows: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> tuple[DataFrame, DataFrame]:
    """The targets per source, and the mixed stream for ``rows`` of ``row, doc_id, source,
    size``: one line for each part of a document served, with the ``round`` in which its source
    is served, its ``finish`` time, the ``words`` it gives and its ``offset`` in the stream."""
    n = rows.count()
    targets = staged(source_targets(rows, weights, share, most), "targets")
    totals = targets.agg(F.count("*").alias("sources"), F.floor(F.sum("target") + 0.5).alias("budget")).first()
    slices = max(1, math.ceil(n / SLICE_ROWS))
    turn = F.xxhash64(F.lit("mix"), "doc_id")
    shuffled = rows.join(targets, rows["source"].eqNullSafe(targets["source"])).select(
        "row", "size", "queue", "source_size", "target", turn.alias("turn"),
        F.least(F.floor((turn / F.lit(2.0**64) + 0.5) * slices), F.lit(slices - 1)).cast("int").alias("slice"),
    )
    queued = served_before(shuffled.where("size > 0"), "size", ["turn", "size", "row"], ["queue"])

    rounds = math.ceil(most)
    part = F.ceil(F.col("source_size") / PARTS)
    due = F.least("size", F.floor(F.col("size") * F.lit(float(most))) - F.col("round") * F.col("size"))
    served = (
        queued.withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))))
        .withColumns({"part": part, "due": due})
        .where("due > 0")
        .withColumn("from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("due") - 1, F.col("part"))))
        .withColumn("words", F.least("part", F.col("due") - F.col("from")))
        .withColumn("served", F.col("before") + F.col("round") * F.col("source_size") + F.col("from") + F.col("words"))
        .select("row", "size", "queue", "round", "words", "served", (F.col("served") / F.col("target")).alias("finish"))
    )
    order = ["finish", "queue", "served"]
    tasks = math.ceil(rounds * (n + totals.sources * PARTS) / STREAM_ROWS) or 1
    ranges = served.repartitionByRange(tasks, *order).withColumn("slice", F.spark_partition_id())
    stream = served_before(staged(ranges, "stream"), "words", order, [])
    cut = stream.withColumn("words", F.least("words", F.lit(totals.budget or 0) - F.col("before")))
    return targets, cut.where("words > 0").withColumnRenamed("before", "offset")


def _sized(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        word_count(F.col("text")).alias("size"),
    )


def mix_shares(docs: DataFrame, **options) -> DataFrame:
    """``doc_id, size, source, source_size, target, taken``: for every row, how many of its
    words the mix takes, repeats counted. Null texts have no words and repeated rows are
    documents of their own. The shuffle is a hash of doc_id, so reruns agree."""
    rows = staged(_sized(docs), "sizes")
    targets, stream = mixed_stream(rows, **options)
    taken = stream.groupBy("row").agg(F.sum("words").alias("taken"))
    return (
        rows.join(taken, "row", "left")
        .join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
        .select(
            "doc_id", "size", "source", "source_size", "target",
            F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
        )
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``: one row each time a document
    is served. Texts stay whole: of the one in service when the stream ends, at least half of
    its words must have been served, else it is left out. Texts without words have nothing to give and
    stay out. Rows that share both doc_id and text are taken for one document."""
    identity = F.concat_ws(":", F.col("doc_id").cast("string"), F.sha2(F.col("text").cast("binary"), 256))
    keyed = docs.select(identity.alias("key"), F.struct("*").alias("doc"))
    rows = staged(
        keyed.select(
            "key",
            F.col("doc.doc_id").cast("long").alias("doc_id"),
            F.col("doc.source").cast("string").alias("source"),
            word_count(F.col("doc.text")).alias("size"),
        )
        .dropDuplicates(["key"])
        .withColumn("row", F.monotonically_increasing_id()),
        "sizes",
    )
    _, stream = mixed_stream(rows.drop("key"), **options)
    servings = stream.groupBy("row", "round", "size").agg(F.sum("words").alias("words")).where("words * 2 >= size")
    served = rows.select("row", "key").join(servings.select("row"), "row")
    return keyed.dropDuplicates(["key"]).join(served, "key").select("doc.*")
