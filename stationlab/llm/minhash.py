"""Near-duplicate documents by MinHash signatures of few bits.

A document is the set of its distinct word shingles. Under a random order of all shingles
two sets share their first one with a probability equal to their similarity. Of each of
``ORDERS`` such minima two bits are kept, packed into words: the bits that two signatures
share tell how similar the sets are, once the agreement of unequal minima by chance is taken
off. Candidates are documents that agree in all minima of a band; those whose signatures
are alike enough are confirmed on their full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlab.llm.components import component_roots
from stationlab.llm.staging import staged

ORDERS = 128
BAND = 4  # minima in a band: at a similarity of 0.8 one pair in 20 million shares no band
BITS = 2
SLACK = 0.25  # six standard deviations of the estimate
BLOCK = 2048
CROWD = 32
ASKED_BLOCK, OTHERS_BLOCK = 128, 512  # sets that meet in one task
TABLE_CELLS = 16_000_000
MULTIPLIERS, SHIFTS = np.random.default_rng(13).integers(0, 1 << 64, (2, ORDERS), np.uint64)
MULTIPLIERS |= np.uint64(1)


def shingle_set(text: bytes | None, words_each: int) -> np.ndarray:
    """Sorted hashes of a UTF-8 text's distinct shingles, letters A-Z lower-cased. A text of
    fewer words is one shingle; one without words has none."""
    words = (text or b"").lower().split()
    if len(words) > words_each:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(words_each))))
        found = np.fromiter(map(xxhash.xxh64_intdigest, shingles), np.uint64, len(words) - words_each + 1)
        return np.unique(found)
    return np.array([xxhash.xxh64_intdigest(b" ".join(words))] if words else [], np.uint64)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of a non-empty set under each order."""
    least = np.full(ORDERS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), BLOCK):
        mixed = shingles[at : at + BLOCK, None] * MULTIPLIERS + SHIFTS
        np.minimum(least, (mixed ^ (mixed >> np.uint64(32))).min(axis=0), out=least)
    return least


def signature(least: np.ndarray) -> np.ndarray:
    """The low bits of the minima: a plane of all lowest bits, then one of the next."""
    planes = [np.packbits((least >> np.uint64(b) & np.uint64(1)).astype(np.uint8)) for b in range(BITS)]
    return np.concatenate(planes).view(np.int64)


def band_keys(least: np.ndarray) -> np.ndarray:
    """A hash of each band of minima and the band's number."""
    bands = least.reshape(-1, BAND)
    return np.array([xxhash.xxh64_intdigest(b.tobytes(), i) for i, b in enumerate(bands)], np.uint64).view(np.int64)


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.sha256(shingles.tobytes()).digest()[:16]


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows with a ``key`` by which their texts are found again."""
    return docs.select(
        F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id").cast("long"), F.col("text").cast("binary")
    )


def sketches(docs: DataFrame, words_each: int) -> DataFrame:
    """For every row the size and digest of its set, its signature and its bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none, longs = np.empty(0, np.int64), pa.list_(pa.int64())
        for batch in batches:
            made = []
            for text in batch.column(2):
                found = shingle_set(text.as_py(), words_each)
                least = minima(found) if len(found) else None
                bits, bands = (signature(least), band_keys(least)) if len(found) else (none, none)
                made.append((len(found), _digest(found), bits, bands))
            if made:
                columns = [pa.array(c, t) for c, t in zip(zip(*made), (pa.int64(), pa.binary(), longs, longs))]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names)

    names = ["key", "doc_id", "n_shingles", "digest", "bits", "bands"]
    kinds = "key long, doc_id long, n_shingles long, digest binary, bits array<long>, bands array<long>"
    return _keyed(docs).mapInArrow(run, kinds)


def full_sets(docs: DataFrame, wanted: DataFrame, words_each: int) -> DataFrame:
    """``node, shingles``: the sets of the ``wanted`` nodes (``node, key, digest``), made again
    from their texts. Few documents have a near copy, so this is less than keeping all sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(t.as_py(), words_each) for t in batch.column(0)]
            digests = pa.array(map(_digest, found), pa.binary())
            sets = pa.array([f.view(np.int64) for f in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([digests, sets], ["digest", "shingles"])

    texts = _keyed(docs).join(wanted.select("key"), "key", "left_semi").select("text")
    made = texts.mapInArrow(run, "digest binary, shingles array<long>").dropDuplicates(["digest"])
    return staged(made.join(wanted.select("node", "digest"), "digest").select("node", "shingles"), "full-sets")


def likeness(a: Column, b: Column) -> Column:
    """The similarity that two signatures speak for: the share of minima whose bits all agree,
    less what unequal ones agree by chance."""
    words = ORDERS // 64
    same = [
        F.bit_count(
            F.expr("-1").cast("long").bitwiseXOR(
                F.get(a, F.lit(w)).bitwiseXOR(F.get(b, F.lit(w))).bitwiseOR(
                    F.get(a, F.lit(w + words)).bitwiseXOR(F.get(b, F.lit(w + words)))
                )
            )
        )
        for w in range(words)
    ]
    chance = 0.5**BITS
    return (sum(same[1:], same[0]) / ORDERS - chance) / (1 - chance)


class Sets:
    """The distinct shingle sets of a corpus: ``nodes`` of ``node, key, digest, n, bits``."""

    def __init__(self, docs: DataFrame, nodes: DataFrame, words_each: int, percent: int):
        self.docs, self.nodes, self.words_each, self.percent = docs, nodes, words_each, percent

    def full(self, wanted: DataFrame) -> DataFrame:
        """``node, shingles`` of the nodes in ``wanted``."""
        rows = staged(self.nodes.join(wanted.distinct(), "node", "left_semi"), "wanted")
        return full_sets(self.docs, rows, self.words_each)

    def confirmed(self, pairs: DataFrame) -> DataFrame:
        """The ``pairs`` (``a, b``) that are near copies: by their sizes and signatures first,
        then by their full sets."""
        bits = self.nodes.select("node", "n", "bits")
        sizes = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * self.percent
        near = (
            pairs.join(bits.toDF("a", "n_a", "bits_a"), "a")
            .join(bits.toDF("b", "n_b", "bits_b"), "b")
            .where(sizes & (likeness(F.col("bits_a"), F.col("bits_b")) >= self.percent / 100 - SLACK))
        )
        near = staged(near.select("a", "b"), "pairs")
        sets = self.full(near.select(F.explode(F.array("a", "b")).alias("node")))
        common = F.size(F.array_intersect("shingles", "other")).cast("long")
        union = F.size("shingles").cast("long") + F.size("other") - common
        both = near.join(sets.withColumnRenamed("node", "a"), "a").join(sets.toDF("b", "other"), "b")
        return both.where(common * 100 >= union * self.percent).select("a", "b")

    def confirmed_between(self, asked: DataFrame, others: DataFrame) -> DataFrame:
        """``a, b``: near copies between the nodes ``asked`` and the ``others`` of the same cell
        (both ``cell, node, root``) whose roots differ, one for each root that a node meets.

        Both sides are dealt to blocks of bounded size and every two blocks of a cell meet in
        one task, so sets move once a block and no pairs are formed but those found."""
        sets = staged(self.full(others.select("node")), "crowded-sets")

        def dealt(rows: DataFrame, size: int, block: str) -> tuple[DataFrame, DataFrame]:
            blocks = rows.groupBy("cell").agg(F.ceil(F.count("*") / size).cast("int").alias(f"{block}s"))
            placed = rows.join(blocks, "cell").withColumn(block, F.pmod(F.hash("node"), F.col(f"{block}s")))
            return placed.drop(f"{block}s"), blocks

        few, few_blocks = dealt(asked, ASKED_BLOCK, "few")
        many, many_blocks = dealt(others, OTHERS_BLOCK, "many")

        def spread(rows: DataFrame, blocks: DataFrame, block: str) -> DataFrame:
            copies = F.explode(F.sequence(F.lit(0), F.col(f"{block}s") - 1)).alias(block)
            return rows.join(blocks, "cell").select("*", copies).drop(f"{block}s").join(sets, "node")

        keys = ("cell", "few", "many")
        columns = [*keys, "node", "root", "shingles"]
        left = spread(few, many_blocks, "many").select(columns).toDF(*columns).groupBy(*keys)
        right = spread(many, few_blocks, "few").select(columns).toDF(*columns).groupBy(*keys)
        percent = self.percent
        return left.cogroup(right).applyInArrow(lambda a, b: block_links(a, b, percent), "a long, b long")


def _stretches(sizes: np.ndarray, most: int) -> list[slice]:
    """Neighbouring items in stretches of about ``most`` in total size."""
    ends = np.cumsum(sizes) // max(1, most)
    cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(sizes)]
    return [slice(a, b) for a, b in zip(cuts, cuts[1:])]


def block_links(asked: pa.Table, others: pa.Table, percent: int) -> pa.Table:
    """Near copies between two blocks of ``node, root, shingles``. A table of which asked set
    holds which shingle gives, in one pass over other sets, what they have in common with
    each; it is made for as many sets at once as fit the memory."""

    def unpacked(block: pa.Table) -> tuple:
        lists = block.column("shingles").combine_chunks()
        return (
            block.column("node").to_numpy(), block.column("root").to_numpy(),
            lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy()),
        )

    found = []
    if asked.num_rows and others.num_rows:
        nodes, roots, shingles, sizes = unpacked(asked)
        nodes_b, roots_b, shingles_b, sizes_b = unpacked(others)
        begins, begins_b = np.cumsum(sizes) - sizes, np.cumsum(sizes_b) - sizes_b
        for few in _stretches(sizes, TABLE_CELLS // 1024):
            values = shingles[begins[few][0] : begins[few][-1] + sizes[few][-1]]
            known, place = np.unique(values, return_inverse=True)
            width = len(sizes[few])
            holds = np.zeros((len(known) + 1, width), np.int32)  # the last row is for unknown shingles
            holds[place, np.repeat(np.arange(width), sizes[few])] = 1
            for many in _stretches(sizes_b, TABLE_CELLS // width):
                values = shingles_b[begins_b[many][0] : begins_b[many][-1] + sizes_b[many][-1]]
                at = np.searchsorted(known, values)
                at[known[np.minimum(at, len(known) - 1)] != values] = len(known)
                common = np.add.reduceat(holds[at], begins_b[many] - begins_b[many][0], axis=0).astype(np.int64)
                union = sizes_b[many][:, None] + sizes[few] - common
                alike = (common * 100 >= union * percent) & (roots_b[many][:, None] != roots[few])
                found += [(nodes[few][i], nodes_b[many][k], roots_b[many][k]) for k, i in np.argwhere(alike)]
    first = {(a, root): b for a, b, root in found}
    ends = [a for a, _ in first], list(first.values())
    return pa.table({"a": pa.array(ends[0], pa.int64()), "b": pa.array(ends[1], pa.int64())})


def similar_links(sets: Sets, cells: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``node, root`` of every component of near copies but its root; ``cells`` has the bands
    of every node (``node, cell``).

    Bands shared by up to ``crowd`` sets are compared pair by pair. In a fuller one all sets
    are first compared with one of them, which joins a crowd of near copies without forming
    its pairs; then those outside its largest group are compared with all the others, in
    blocks."""
    shared = cells.groupBy("cell").agg(F.count("*").alias("members"), F.min("node").alias("hub")).where("members > 1")
    members = staged(cells.join(staged(shared, "shared-bands"), "cell"), "bands")
    few = members.where(F.col("members") <= crowd).select("cell", "node")
    pairs = few.join(few.withColumnRenamed("node", "other"), "cell").where("node < other")
    stars = members.where((F.col("members") > crowd) & (F.col("node") != F.col("hub")))
    pairs = pairs.select(F.col("node").alias("a"), F.col("other").alias("b")).unionByName(
        stars.select(F.col("hub").alias("a"), F.col("node").alias("b"))
    )
    links = staged(sets.confirmed(pairs.distinct()), "links")
    roots = component_roots(links)

    crowded = members.where(F.col("members") > crowd).join(roots, "node", "left")
    crowded = staged(crowded.select("cell", "node", F.coalesce("root", "node").alias("root")), "crowded")
    joined = crowded.groupBy("cell", "root").agg(F.count("*").alias("n"))
    main = joined.groupBy("cell").agg(F.max(F.struct("n", "root"))["root"].alias("main"))
    asked = staged(crowded.join(main, "cell").where("root <> main").select("cell", "node", "root"), "apart")
    if asked.isEmpty():
        return roots
    others = crowded.join(asked.select("cell").distinct(), "cell", "left_semi").select("cell", "node", "root")
    return component_roots(links.unionByName(sets.confirmed_between(asked, others)))


def near_copies(docs: DataFrame, shingle_words: int = 4, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links between documents whose sets
    of distinct shingles share at least ``percent`` hundredths of their union; the document
    that has it is ``kept``. Equal sets are one node, so copies cost one comparison. Null and
    blank texts have no shingles and link with nothing; repeated rows share their answer; rows
    without doc_id link like others and are never kept."""
    rows = staged(sketches(docs, shingle_words), "sketches").withColumn("row", F.monotonically_increasing_id())
    firsts = staged(
        rows.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min(F.struct("row", "key", F.col("n_shingles").alias("n"), "bits", "bands")).alias("it"), F.min("doc_id").alias("first"))
        .select("digest", F.col("it.row").alias("node"), "it.key", "it.n", "it.bits", "it.bands", "first"),
        "shingle-sets",
    )
    sets = Sets(docs, firsts.select("node", "key", "digest", "n", "bits"), shingle_words, percent)
    roots = similar_links(sets, firsts.select("node", F.explode("bands").alias("cell")))
    rooted = firsts.select("digest", "node", "first").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    answers = rooted.join(least, "root").select("digest", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        rows.select("doc_id", "n_shingles", "digest")
        .join(answers, "digest", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
    )
