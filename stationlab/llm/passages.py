"""Removing passages that other documents already hold.

A passage counts as repeated when ``window`` words in a row also stand in a document with a
smaller doc_id. Shuffling every window of a corpus would cost many times its size, so
phrases narrow the search first:

1. From every window one phrase is picked by the smallest hash. Equal windows pick equal
   phrases, and neighbouring windows mostly share theirs, so there are few.
2. Phrases picked in more than one document are confirmed as recurring.
3. Documents with recurring phrases are streamed, in shards, through an Aho-Corasick
   automaton compiled from the phrases of their shard, which locates every occurrence. A
   shard needs no other phrase, so the work grows with the corpus, not with its square.
4. Only windows around an occurrence are compared across documents, by 128-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlab.llm.staging import staged

PHRASE = 16
SHARD_PHRASES = 2_000
SHARD_BYTES = 16_000_000
LAST = (1 << 63) - 1
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


class RollingHash:
    """Hashes of every run of words in a document, from running sums of word hashes."""

    def __init__(self, base: int):
        self.base, self.back = base, pow(base, -1, 1 << 64)
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _reach(self, n: int) -> None:
        if n > len(self.powers):
            size = 2 * n
            for name, factor in (("powers", self.base), ("inverses", self.back)):
                steps = np.full(size, factor, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def runs(self, words: np.ndarray, length: int) -> np.ndarray:
        """The hash of each run of ``length`` words, by its first word."""
        n = len(words)
        self._reach(n)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * self.powers[:n], dtype=np.uint64)])
        run = (sums[length:] - sums[:-length]) * self.inverses[: n - length + 1]
        run = (run ^ (run >> np.uint64(32))) * np.uint64(BASES[1])
        return run ^ (run >> np.uint64(29))


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _picked(words: np.ndarray, window: int, rolling: RollingHash) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the phrases that the windows of a document pick."""
    if len(words) < window:
        return np.empty(0, np.int32), np.empty(0, np.int64)
    hashes = rolling.runs(words, PHRASE)
    span = window - PHRASE + 1
    lowest = sliding_window_view(hashes, span).argmin(axis=1) + np.arange(len(hashes) - span + 1)
    at = lowest[np.diff(lowest, prepend=-1) != 0]
    return at.astype(np.int32), hashes[at].view(np.int64)


def _survey(rows: DataFrame, window: int) -> DataFrame:
    """For every text its word count, the SHA-256 of its words, and its picked phrases."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash(BASES[0])
        for batch in batches:
            found = []
            for text in batch.column(3):
                words = (text.as_py() or b"").split()
                at, phrases = _picked(_word_hashes(words), window, rolling)
                found.append((len(words), hashlib.sha256(b" ".join(words)).hexdigest(), at, phrases))
            kinds = (pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int64()))
            made = [pa.array(c, k) for c, k in zip(zip(*found), kinds)] if found else []
            if made:
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], *made], names)

    names = ["doc_id", "place", "key", "n_words", "words_sha256", "at", "phrases"]
    kinds = "doc_id long, place long, key long, n_words long, words_sha256 string, at array<int>, phrases array<long>"
    return rows.mapInArrow(run, kinds)


def _shards(rows: Iterator[tuple]) -> Iterator[tuple[ahocorasick.Automaton, list]]:
    """Documents in groups with an automaton of the group's recurring phrases. Words are
    handled as one character per byte, between single spaces."""
    automaton, members, size = ahocorasick.Automaton(ahocorasick.STORE_LENGTH), [], 0
    for key, words, at in rows:
        for i in at:
            automaton.add_word(" " + b" ".join(words[i : i + PHRASE]).decode("latin-1") + " ")
        members.append((key, words))
        size += sum(map(len, words))
        if len(automaton) >= SHARD_PHRASES or size >= SHARD_BYTES:
            automaton.make_automaton()
            yield automaton, members
            automaton, members, size = ahocorasick.Automaton(ahocorasick.STORE_LENGTH), [], 0
    if members:
        automaton.make_automaton()
        yield automaton, members


def _located_windows(suspects: DataFrame, window: int) -> DataFrame:
    """``place, key, start, a, b``: every window that holds a recurring phrase of its shard,
    and its 128-bit hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = [RollingHash(b) for b in BASES]
        rows = (
            ((place, key), text.split(), at)
            for batch in batches
            for place, key, text, at in zip(*(c.to_pylist() for c in batch.columns))
        )
        for automaton, members in _shards(rows):
            for (place, key), words in members:
                text = b" ".join(words).decode("latin-1")
                ends = np.array([end for end, _ in automaton.iter(f" {text} ")], np.int64)
                after = np.cumsum([len(w) + 1 for w in words])  # where the space after a word is
                last = np.searchsorted(after, ends)
                marks = np.zeros(len(words) + 1, np.int64)
                np.add.at(marks, np.maximum(last + 1 - window, 0), 1)
                np.add.at(marks, last + 2 - PHRASE, -1)
                starts = np.flatnonzero(np.cumsum(marks)[: len(words) - window + 1] > 0)
                hashes = _word_hashes(words)
                n = len(starts)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(n, place)), pa.array(np.full(n, key)), pa.array(starts.astype(np.int32)),
                        *(pa.array(r.runs(hashes, window)[starts].view(np.int64)) for r in rolling),
                    ],
                    ["place", "key", "start", "a", "b"],
                )

    return suspects.mapInArrow(run, "place long, key long, start int, a long, b long")


def _without(texts: DataFrame, window: int) -> DataFrame:
    """``place, key, n_removed, kept`` for texts with the ``starts`` of repeated windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for place, key, text, starts in zip(*(c.to_pylist() for c in batch.columns)):
                words = text.split()
                marks = np.zeros(len(words) + 1, np.int64)
                np.add.at(marks, starts, 1)
                np.add.at(marks, np.array(starts) + window, -1)
                kept = np.flatnonzero(np.cumsum(marks)[:-1] == 0)
                left = b" ".join([words[i] for i in kept])
                rows.append({"place": place, "key": key, "n_removed": len(words) - len(kept), "kept": left})
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    return texts.mapInArrow(run, "place long, key long, n_removed long, kept binary")


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id, n_words, n_removed, words_sha256, kept``: every text without the words that a
    repeated window covers. ``kept`` holds the words left in texts that lost some, joined by
    single spaces, and is null where nothing was removed; ``words_sha256`` is of all words.

    Words are runs of bytes other than ASCII white space. Windows are judged on the input, so
    the result depends on no order of removal. Null and short texts lose nothing. Texts with
    the same words are compared through the first of them, and the others lose every word.
    Rows without doc_id come after all others; rows that share a doc_id don't affect one
    another unless all their words are equal, in which case neither loses any.
    """
    if window < PHRASE:
        raise ValueError(f"window must be at least {PHRASE} words")
    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("place"),
        F.xxhash64("doc_id", "text").alias("key"),
        F.col("text").cast("binary").alias("text"),
    )
    surveyed = staged(_survey(rows, window), "survey")
    firsts = surveyed.where(F.col("n_words") >= window).groupBy("words_sha256").agg(F.min("place").alias("first"))
    compared = surveyed.join(firsts, "words_sha256").where("place = first")
    phrases = compared.select("place", "key", F.inline(F.arrays_zip("at", F.col("phrases").alias("phrase"))))
    # Tables that say what recurs are written first: the joins with them then read both sides
    # straight from their shuffles, and Spark can split what stands in very many documents.
    recurring = phrases.groupBy("phrase").agg(F.min("place").alias("a"), F.max("place").alias("b")).where("a < b")
    recurring = staged(recurring.select("phrase"), "recurring")
    hits = phrases.join(recurring, "phrase").groupBy("place", "key").agg(F.collect_set("at").alias("at"))
    suspects = staged(
        rows.select("place", "key", "text").join(hits, ["place", "key"]).dropDuplicates(["place", "key"]), "suspects"
    )

    windows = staged(_located_windows(suspects, window), "windows")
    sources = windows.groupBy("a", "b").agg(F.min("place").alias("source"), F.max("place").alias("m"))
    sources = staged(sources.where("source < m").drop("m"), "sources")
    repeated = (
        windows.join(sources, ["a", "b"])
        .where("source < place")
        .groupBy("place", "key")
        .agg(F.collect_list("start").alias("starts"))
    )
    cut = _without(suspects.select("place", "key", "text").join(repeated, ["place", "key"]), window)
    copied = F.col("first") < F.col("place")
    return (
        surveyed.drop("at", "phrases")
        .join(firsts, "words_sha256", "left")
        .join(cut, ["place", "key"], "left")
        .select(
            "doc_id",
            "n_words",
            F.when(copied, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
            "words_sha256",
            F.when(copied, F.lit(b"")).otherwise(F.col("kept")).alias("kept"),
        )
    )
