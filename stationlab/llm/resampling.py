"""Drawing documents whose words are distributed like those of a target set.

Words and pairs of neighbouring words fall into buckets by a checksum. A bucket's gain says
how much more common it is in the target than in the corpus, and a document's weight is the
mean gain of its features. Noise of the Gumbel distribution is added to the weights, so that
taking the highest scores is a random draw without replacement in proportion to them.

Weights are summed bit by bit: the counts of a document's buckets are written as planes of
one bit per bucket, so are the gains, and the bits that a count plane and a gain plane share
are counted and multiplied by their power of two. All of it is exact integer arithmetic.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.llm.staging import in_places, staged

BUCKETS = 10_000
GAIN_SCALE = 1000
BLOCK = 64  # documents weighed at once
# Letters A-Z become lower case and all other ASCII characters but digits and letters spaces.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)


def feature_buckets(text: bytes | None) -> np.ndarray:
    """The bucket of each word of a UTF-8 text, then of each pair of neighbouring words."""
    words = (text or b"").translate(WORD_BYTES).split()
    single = list(map(zlib.crc32, words))
    # A checksum can be carried on: that of "a b" starts from that of "a".
    double = map(zlib.crc32, [b" " + w for w in words[1:]], single)
    return np.fromiter([*single, *double], np.int64, max(0, 2 * len(words) - 1)) % BUCKETS


def bucket_totals(docs: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                totals += np.bincount(feature_buckets(text.as_py()), minlength=BUCKETS)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    counted = docs.select(F.col("text").cast("binary")).mapInArrow(run, "bucket long, n long")
    totals = np.zeros(BUCKETS, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():  # at most BUCKETS rows
        totals[bucket] = n
    return totals


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain from the totals of the corpus and the target, in thousandths."""
    s, t = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = (((b + 1) * s) / ((a + 1) * t) for a, b in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(GAIN_SCALE * math.log(r)) for r in ratios], np.int64)


def bit_planes(values: np.ndarray) -> Iterator[np.ndarray]:
    """The planes of rows of non-negative numbers, lowest bit first, packed into 64-bit words."""
    while values.any():
        packed = np.packbits((values & 1).astype(np.uint8), axis=-1)
        spare = [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]
        yield np.pad(packed, spare).view(np.uint64)
        values = values >> 1


class GainPlanes:
    """Gains as planes of their positive and of their negative parts."""

    def __init__(self, gain: np.ndarray):
        self.planes = [
            (sign << power, plane)
            for sign, part in ((1, np.maximum(gain, 0)), (-1, np.maximum(-gain, 0)))
            for power, plane in enumerate(bit_planes(part))
        ]

    def sums(self, counts: np.ndarray) -> np.ndarray:
        """For each row of bucket counts, the sum of counts times gains."""
        total = np.zeros(len(counts), np.int64)
        for power, counted in enumerate(bit_planes(counts)):
            for factor, plane in self.planes:
                total += (np.bitwise_count(counted & plane).sum(axis=1, dtype=np.int64) * factor) << power
        return total


def weights(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """``doc_id, n_features, weight`` of every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(GainPlanes(gain))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for at in range(0, batch.num_rows, BLOCK):
                found = [feature_buckets(t.as_py()) for t in batch.column(1)[at : at + BLOCK]]
                size = np.array([len(f) for f in found], np.int64)
                row = np.repeat(np.arange(len(found)), size)
                counts = np.bincount(row * BUCKETS + np.concatenate(found), minlength=len(found) * BUCKETS)
                sizes.append(size)
                sums.append(shared.value.sums(counts.reshape(-1, BUCKETS)))
            size = np.concatenate(sizes)
            mean = np.concatenate(sums) // np.maximum(size, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size), pa.array(mean)], ["doc_id", "n_features", "weight"]
            )

    kept = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return kept.mapInArrow(run, "doc_id long, n_features long, weight long")


def resampled(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """``doc_id, n_features, weight, score, rank``: every row of ``docs``; ``rank`` counts the
    drawn ones from the highest score on and is null for the others.

    ``percent`` of the documents with at least ``least_words`` words are drawn, those with the
    highest scores; ties go to the smaller doc_id. The noise is a function of ``seed`` and
    doc_id, so reruns agree. Null and blank texts have no features and weight 0; without a
    target all weights lean the same way. Repeated rows are drawn one by one; rows without
    doc_id share their noise and come last among equal scores."""
    gain = gains(bucket_totals(docs), bucket_totals(target))
    identity = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = (F.conv(F.substring(F.sha2(identity, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-GAIN_SCALE * F.log(-F.log(drawn)))
    scored = staged(weights(docs, gain).withColumn("score", F.col("weight") + noise), "scores")
    long_enough = F.col("n_features") >= 2 * least_words - 1
    due = scored.where(long_enough).count() * percent // 100
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    ranked = in_places(scored.where(long_enough), order)
    rank = F.when(F.col("place") <= due, F.col("place"))
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, rank.alias("rank")).unionByName(
        scored.where(~long_enough).select(*columns, F.lit(None).cast("long").alias("rank"))
    )
