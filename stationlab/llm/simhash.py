"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; bit i is set when more than half of the document's word
shingles have bit i set in their 64-bit hash. Documents whose fingerprints differ in
few bits are near copies, and chains of near copies form a group.

Close fingerprints are found through their segment popcounts. Each pair of neighbouring
bits is a segment, and a fingerprint becomes the vector of its 32 segment counts. The
Manhattan distance of two vectors never exceeds the number of differing bits, so it
rejects most candidates. The vector is cut into blocks; with at most d units of
difference over d + 3 blocks, at least three blocks agree entirely. A grid cell fixes
three blocks, so an equality join on cells finds every pair within range.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.llm.components import component_roots
from stationlab.llm.staging import staged

LOW_BITS = 0x5555555555555555  # the lower bit of every two-bit segment
HASH_SEED = 42
SAME_BLOCKS = 3
BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of a UTF-8 text, letters A-Z lower-cased; 0 if it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    n = len(words) - shingle_words + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        block = hashes[at : at + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fp``: the fingerprint of every whole text as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array(
                [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(fps.view(np.int64))], ["doc_id", "fp"]
            )

    kept = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return kept.mapInArrow(run, "doc_id long, fp long")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def segment_counts(fp: Column) -> Column:
    """The counts of set bits in the 32 two-bit segments, each in unary (00, 01, 11), so
    the Manhattan distance of two vectors is the number of bits in which they differ."""
    either = fp.bitwiseOR(F.shiftrightunsigned(fp, 1)).bitwiseAND(F.lit(LOW_BITS))
    both = fp.bitwiseAND(F.shiftrightunsigned(fp, 1)).bitwiseAND(F.lit(LOW_BITS))
    return either.bitwiseOR(F.shiftleft(both, 1))


def _cell_masks(max_bits: int) -> list[int]:
    """One mask for each choice of three blocks out of max_bits + 3."""
    edges = np.linspace(0, 32, max_bits + SAME_BLOCKS + 1).round().astype(int)
    blocks = [sum(3 << 2 * s for s in range(a, b)) for a, b in zip(edges, edges[1:])]
    return [_signed(sum(chosen)) for chosen in combinations(blocks, SAME_BLOCKS)]


def _bits_apart(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def close_links(prints: DataFrame, max_bits: int = 2, crowd: int = 64) -> DataFrame:
    """``a, b``: links between nodes whose fingerprints differ in ``max_bits`` bits or
    fewer, enough of them to connect every such pair.

    ``prints`` has one row for each distinct ``fp`` and its ``node``. Cells of up to
    ``crowd`` fingerprints are compared pair by pair. Fingerprints of fuller cells are
    linked through the values halfway between them instead: two fingerprints are within
    range exactly when some value is within half the range of both, so each value links
    all its fingerprints to one of them and no pairs are formed.
    """
    if max_bits not in (0, 2, 4):
        raise ValueError("max_bits must be 0, 2 or 4")
    masks = _cell_masks(max_bits)
    cells = prints.withColumn("v", segment_counts(F.col("fp"))).select(
        "fp", "v", "node", F.posexplode(F.array(*[F.col("v").bitwiseAND(F.lit(m)) for m in masks]))
    ).withColumnsRenamed({"pos": "grid", "col": "cell"})
    shared = cells.groupBy("grid", "cell").agg(F.count("*").alias("n")).where("n > 1")
    members = staged(cells.join(shared, ["grid", "cell"]), "cells")

    few = members.where(F.col("n") <= crowd).drop("n")
    pairs = (
        few.join(few.toDF("grid", "cell", "fp2", "v2", "node2"), ["grid", "cell"])
        .where(F.col("fp") < F.col("fp2"))
        .where(_bits_apart("v", "v2") <= max_bits)
        .where(_bits_apart("fp", "fp2") <= max_bits)
        .select(F.col("node").alias("a"), F.col("node2").alias("b"))
    )
    flips = [
        _signed(sum(1 << i for i in bits))
        for k in range(max_bits // 2 + 1)
        for bits in combinations(range(64), k)
    ]
    many = members.where(F.col("n") > crowd).select("fp", "node").distinct()
    halfway = many.select(
        "node", F.explode(F.transform(F.lit(flips), lambda m: F.col("fp").bitwiseXOR(m))).alias("mid")
    )
    hubs = halfway.groupBy("mid").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    stars = halfway.join(hubs, "mid").select(F.col("node").alias("a"), "b")
    return pairs.unionByName(stars)


def near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fp, component_id``: one row per row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links of at most ``max_bits``
    differing bits. Equal fingerprints are one node, so large groups of copies cost one
    row each after a pre-aggregation. Null and blank texts have fingerprint 0 and link
    like any other; repeated rows stay; a fingerprint found only in rows without doc_id
    links to equal fingerprints alone and has a null component.
    """
    prints = staged(fingerprints(docs, shingle_words), "fingerprints")
    nodes = prints.groupBy("fp").agg(F.min("doc_id").alias("node"))
    links = close_links(nodes.where("node IS NOT NULL"), max_bits)
    groups = nodes.join(component_roots(links), "node", "left").select(
        "fp", F.coalesce("root", "node").alias("component_id")
    )
    return prints.join(groups, "fp").select("doc_id", "fp", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest
    doc_id. Rows without doc_id stay; of rows that repeat a doc_id one stays."""
    gone = near_copies(docs, shingle_words, max_bits).where("doc_id > component_id")
    kept = docs.join(gone.select("doc_id").distinct(), "doc_id", "left_anti")
    named = kept.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    return named.unionByName(kept.where("doc_id IS NULL")).select(docs.columns)
