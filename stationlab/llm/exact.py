"""Exact duplicates: documents whose texts are equal once letters A-Z are lower-cased.

Documents seen earlier are kept as an index: a minimal perfect hash over their distinct
digests whose slots hold the full digest, the winning document and the number of copies.
A later document is looked up there and its digest compared byte for byte with the
slot's; texts the index does not hold are grouped among themselves.
"""

from __future__ import annotations

import hashlib
import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.llm.perfect_hash import PerfectHash, as_words
from stationlab.llm.staging import staged

NO_ID = -(1 << 63)  # stands for a group in which no row has a doc_id
GROUPS = "digest binary, winner long, copies long"


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id, digest``: SHA-256 of every whole lower-cased text; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashlib.sha256((t.as_py() or b"").lower()).digest() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.binary())], ["doc_id", "digest"]
            )

    kept = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return kept.mapInArrow(run, "doc_id long, digest binary")


def _column(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy()


def merge_into_index(groups: pa.Table) -> pa.Table:
    """One shard: the groups not marked ``earlier`` looked up among those that are. A
    repeat adds its copies to the slot it hits, and the larger doc_id wins; the rest follow
    after."""
    history = groups.filter(groups.column("earlier"))
    incoming = groups.filter(pc.invert(groups.column("earlier")))
    keys = as_words(history.column("digest").to_pylist())
    index = PerfectHash(keys)
    order = np.argsort(index.slots(keys))
    slot_digests = keys[order]
    winners, copies = _column(history, "winner")[order], _column(history, "copies")[order]

    asked = as_words(incoming.column("digest").to_pylist())
    slot = index.slots(asked)
    member = slot >= 0
    member[member] = (slot_digests[slot[member]] == asked[member]).all(axis=1)
    hit = slot[member]
    winners[hit] = np.maximum(winners[hit], _column(incoming, "winner")[member])
    copies[hit] += _column(incoming, "copies")[member]

    known = pa.table({
        "digest": pa.array([row.tobytes() for row in slot_digests], pa.binary()),
        "winner": winners,
        "copies": copies,
    })
    new = incoming.select(known.column_names).filter(pa.array(~member))
    return pa.concat_tables([known, new.cast(known.schema)])


def copy_groups(rows: DataFrame, shard_keys: int = 200_000) -> DataFrame:
    """``digest, winner, copies`` over rows of ``doc_id, digest, earlier``.

    Rows are first reduced to one per digest and age, so a text with very many copies is
    two keys. Digests are dealt to shards of about ``shard_keys`` keys by their own bits."""
    shards = max(1, math.ceil(rows.count() / shard_keys))
    groups = rows.groupBy("digest", "earlier").agg(
        F.coalesce(F.max("doc_id"), F.lit(NO_ID)).alias("winner"), F.count("*").alias("copies")
    )
    shard = F.pmod(F.xxhash64("digest"), F.lit(shards))
    merged = groups.groupBy(shard.alias("shard")).applyInArrow(merge_into_index, GROUPS)
    return merged.withColumn("winner", F.nullif("winner", F.lit(NO_ID)))


def exact_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, digest``: one row per row of ``docs``.

    Of equal texts the row with the largest doc_id stays. The half of the table with the
    smaller doc_ids is indexed and the other half looked up in it; the result does not
    depend on where the table is cut. Rows without doc_id count in ``group_size``, have
    ``kept`` false where another row stays, and null where no row of the group has one.
    Rows that repeat both doc_id and text share their answer.
    """
    rows = staged(digests(docs), "digests")
    middle = rows.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    earlier = F.coalesce(F.col("doc_id") <= F.lit(middle).cast("long"), F.lit(False))
    groups = copy_groups(rows.withColumn("earlier", earlier))
    return rows.join(groups, "digest").select(
        "doc_id",
        F.col("winner").alias("keep_id"),
        F.col("copies").alias("group_size"),
        F.when(F.col("winner").isNotNull(), F.col("doc_id").eqNullSafe(F.col("winner"))).alias("kept"),
        "digest",
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the largest doc_id.
    Rows without doc_id stay. A row goes by its doc_id and text together, so different texts
    that share a doc_id don't take one another along."""
    gone = exact_copies(docs).where("doc_id < keep_id").select(
        F.col("doc_id").alias("gone_id"), F.lower(F.hex("digest")).alias("gone_text")
    )
    lowered = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", F.sha2(lowered, 256).alias("digest"))
    left = rows.join(gone.distinct(), (F.col("doc_id") == F.col("gone_id")) & (F.col("digest") == F.col("gone_text")), "left_anti")
    named = left.where("doc_id IS NOT NULL").dropDuplicates(["doc_id", "digest"])
    return named.unionByName(left.where("doc_id IS NULL")).select("doc.*")
