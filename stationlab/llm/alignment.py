"""Which tokens of two vocabularies cover the same bytes.

Both tokenizers cut the same text. Places where a token of each ends are found by
intersecting the two sets of ends; they part both id lists into groups that cover the same
bytes, and within a group every two tokens that overlap are linked. Counting links over a
corpus tells which token of one vocabulary a token of the other stands for most often.
"""

from __future__ import annotations

import gc
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationlab.llm.bpe import BEFORE_SPACED_PIECE, UNEVEN_SPACE, byte_letters
from stationlab.llm.staging import staged

PAIR = 1 << 32  # a linked pair of ids as one number: first id * PAIR + second id
REMEMBERED_BYTES = 100_000_000
BATCH_CHARS = 4_000_000
FREQUENT_PAIRS = 100_000
SPACE = "▁"  # stands for a space in pieces
BYTE = re.compile("<0x([0-9A-F]{2})>")
WORD = re.compile(" [A-Za-zÀ-ÖØ-öø-ÿ]+")  # the usual byte-level pattern doesn't cut these


def flat(lists: list[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(lists), np.int64)


def grouped_and_linked(a: list[list[int]], b: list[list[int]], a_sizes: np.ndarray, b_sizes: np.ndarray) -> list[tuple]:
    """Token and group counts, groups as text, and linked pairs of each piece of text, from its
    ids in both vocabularies and the bytes of every token.

    All pieces are laid end to end, and their tokens' ends compared at once. A group closes where
    tokens of both end. Where any token ends, the two that cover the byte before it are linked."""
    n_a, n_b = (np.fromiter(map(len, x), np.int64, len(x)) for x in (a, b))
    ids_a, ids_b = flat(a), flat(b)
    ends_a, ends_b = np.cumsum(a_sizes[ids_a]), np.cumsum(b_sizes[ids_b])
    both = ends_b[np.searchsorted(ends_b, ends_a)] == ends_a
    shared, ends = ends_a[both], np.sort(np.append(ends_a[~both], ends_b), kind="stable")  # merges two sorted runs
    linked = ids_a[np.searchsorted(ends_a, ends)] * PAIR + ids_b[np.searchsorted(ends_b, ends)]
    # A group's tokens of a are written before those of b.
    a_up_to, b_up_to = np.searchsorted(ends_a, shared, "right"), np.searchsorted(ends_b, shared, "right")
    place_a = np.arange(len(ids_a)) + np.append(0, b_up_to)[np.searchsorted(shared, ends_a)]
    place_b = np.arange(len(ids_b)) + a_up_to[np.searchsorted(shared, ends_b)]
    ids, marks = np.empty(len(ids_a) + len(ids_b), np.int64), np.zeros(len(ids_a) + len(ids_b), np.int64)
    ids[place_a], ids[place_b] = ids_a, ids_b
    marks[place_a[a_up_to - 1]], marks[place_b[b_up_to - 1]] = 1, 2
    numbers, which = np.unique(ids * 3 + marks, return_inverse=True)
    words = np.array([f"{n // 3}{',|;'[n % 3]}" for n in numbers.tolist()], object)
    written = "".join(words[which].tolist())
    upto = np.cumsum(np.fromiter(map(len, words), np.int64, len(words))[which])

    piece_ends = ends_a[np.cumsum(n_a) - 1]
    n_groups = np.diff(np.searchsorted(shared, piece_ends, "right"), prepend=0)
    last_link = (np.searchsorted(ends, piece_ends, "right") * linked.itemsize).tolist()
    last_letter = upto[np.cumsum(n_a + n_b) - 1].tolist()
    links = linked.tobytes()
    return [
        (na, nb, ng, written[first : last - 1], links[start:end])
        for na, nb, ng, first, last, start, end in zip(
            n_a.tolist(), n_b.tolist(), n_groups.tolist(), [0, *last_letter], last_letter, [0, *last_link], last_link
        )
    ]


class Aligner:
    """Aligns a byte-level BPE tokenizer (a) and a piece model (b), given as their files.

    No token of either crosses a lone space between other characters except by starting with
    it, so texts are cut there; what a piece of text gives is remembered."""

    def __init__(self, tokenizer: str, pieces: bytes):
        self.a = Tokenizer.from_str(tokenizer)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True  # in texts their strings are ordinary text
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.model = self.a.model
        spec = json.loads(tokenizer)
        cut = spec["pre_tokenizer"] or {}
        self.usual = not spec["normalizer"] and (cut.get("type"), cut.get("add_prefix_space"), cut.get("use_regex", True)) == (
            "ByteLevel", False, True
        ) and all(t["special"] for t in spec["added_tokens"])
        self.letters = dict(enumerate(byte_letters()))
        byte_of = {letter: b for b, letter in self.letters.items()}
        self.a_bytes = {
            i: bytes(map(byte_of.__getitem__, token)) if set(token) <= byte_of.keys() else token.encode()
            for token, i in self.a.get_vocab().items()
        }
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(m[1], 16)]) if (m := BYTE.fullmatch(n)) else n.replace(SPACE, " ").encode() for n in names
        ]
        self.a_sizes = np.zeros(max(self.a_bytes) + 1, np.int64)
        self.a_sizes[list(self.a_bytes)] = [len(t) for t in self.a_bytes.values()]
        self.b_sizes = np.array([len(t) for t in self.b_bytes], np.int64)
        self.whole = any(re.search(f"[^{SPACE}]{SPACE}", n) for n in names)  # pieces that span words
        self.known: dict[str, tuple | None] = {}
        self.size = 0

    def _align(self, pieces: list[str], a: list[list[int]], b: list[list[int]]) -> list[tuple | None]:
        """Token and group counts, groups as text, and links of each piece; None where tokens
        lose bytes."""
        of_a, of_b = self.a_bytes.__getitem__, self.b_bytes.__getitem__
        exact = [b"".join(map(of_a, x)) == b"".join(map(of_b, y)) == p.encode() for p, x, y in zip(pieces, a, b)]
        if not any(exact):
            return [None] * len(pieces)
        found = iter(grouped_and_linked(list(compress(a, exact)), list(compress(b, exact)), self.a_sizes, self.b_sizes))
        return [next(found) if e else None for e in exact]

    def _a_ids(self, pieces: list[str]) -> list[list[int]]:
        """Ids of each piece in the byte-level vocabulary. Its model merges plain words as they
        are; only other pieces need the whole tokenizer."""
        plain = [self.usual and WORD.fullmatch(p) is not None for p in pieces]
        others = self.a.encode_batch_fast([p for p, w in zip(pieces, plain) if not w], add_special_tokens=False)
        rest, merge, letters = iter(others), self.model.tokenize, self.letters
        return [
            [t.id for t in merge(p.encode().decode("latin-1").translate(letters))] if w else next(rest).ids
            for p, w in zip(pieces, plain)
        ]

    def _learn(self, pieces: list[str]) -> None:
        if self.size > REMEMBERED_BYTES:
            self.known.clear()
            self.size = 0
        a = self._a_ids(pieces)
        b = self.b.encode([p[1:] for p in pieces], num_threads=1)  # it adds a space itself
        for piece, found in zip(pieces, self._align(pieces, a, b)):
            self.known[piece] = found
            self.size += 200 + len(piece) + (len(found[3]) + len(found[4]) if found else 0)

    def _cut(self, text: str) -> list[str]:
        if self.whole:
            return [" " + text]
        if UNEVEN_SPACE.search(text):
            return BEFORE_SPACED_PIECE.split(" " + text)
        return [" " + p for p in text.split(" ")]

    def align(self, texts: list[str]) -> list[tuple]:
        """``n_a, n_b, groups, links`` of each text: the token counts, the groups as bytes of
        ``a1,a2|b1;a3|b2,b3``, their number, and every linked pair. Nothing for a text that is
        empty or that the tokens don't spell exactly."""
        cut = [self._cut(t) if t else [] for t in texts]
        new = dict.fromkeys(p for pieces in cut for p in pieces)
        held = {p: self.known[p] for p in new if p in self.known}
        gc.disable()  # this makes very many small objects, none of them part of a cycle
        try:
            self._learn([p for p in new if p not in held])
        finally:
            gc.enable()
        held |= {p: self.known[p] for p in new if p not in held}
        made = []
        for pieces in cut:
            parts = [held[p] for p in pieces]
            if not parts or None in parts:
                made.append((0, 0, 0, b"", np.empty(0, np.int64)))
                continue
            n_a, n_b, n_groups, written, linked = zip(*parts)
            together = ";".join(written).encode()
            made.append((sum(n_a), sum(n_b), sum(n_groups), together, np.frombuffer(b"".join(linked), np.int64)))
        return made


@lru_cache(maxsize=1)
def _aligner(tokenizer: str, pieces: bytes) -> Aligner:
    """One for all tasks of a worker process, with what it remembers."""
    return Aligner(tokenizer, pieces)


ALIGNED = pa.schema([
    ("row", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())),
])
COLUMNS = (
    "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "pairs array<long>, times array<long>"
)


def aligned(docs: DataFrame, tokenizer: str, pieces: bytes) -> DataFrame:
    """The counts of every whole text's tokens, groups and links, a digest of its groups, and
    its linked ``pairs`` with how many ``times`` it links each."""
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, pieces))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        aligner = _aligner(*shared.value)
        for batch in batches:
            texts = batch.column(2).to_pylist()
            ends = np.cumsum([len(t) for t in texts]) // BATCH_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
            for first, last in zip(cuts, cuts[1:]):
                made = []
                for n_a, n_b, n_groups, written, linked in aligner.align(texts[first:last]):
                    pairs, times = np.unique(linked, return_counts=True)
                    digest = sha256(written).hexdigest() if written else ""
                    made.append((n_a, n_b, n_groups, len(linked), digest, pairs, times))
                if made:
                    columns = [pa.array(c, t.type) for c, t in zip(zip(*made), list(ALIGNED)[2:])]
                    given = [batch.column(i)[first:last] for i in (0, 1)]
                    yield pa.RecordBatch.from_arrays([*given, *columns], schema=ALIGNED)

    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    return rows.mapInArrow(run, COLUMNS)


def link_counts(aligned_rows: DataFrame) -> DataFrame:
    """``pair, count, best``: how many links of the corpus hold each pair of ids, and whether
    none that holds the same second id is linked more often."""
    each = aligned_rows.select(F.inline(F.arrays_zip("pairs", "times"))).groupBy("pairs").agg(F.sum("times").alias("count"))
    counts = staged(each.withColumnRenamed("pairs", "pair"), "pair-counts")
    second = F.col("pair").bitwiseAND(F.lit(PAIR - 1)).alias("second")
    most = counts.groupBy(second).agg(F.max("count").alias("most"))  # a row for each id of the vocabulary
    return (
        counts.withColumn("second", second)
        .join(F.broadcast(most), "second")
        .select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    )


def with_link_counts(docs: DataFrame, tokenizer: str, pieces: bytes, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` for every row.

    ``count_sum`` adds up, over a text's links, how many links of the whole corpus hold the
    same pair, and ``n_best`` counts the links that are the most common ones of their second
    id, ties included. Null, empty and inexactly spelt texts have zeros and no digest;
    repeated rows count as often as they occur.

    The ``frequent`` most common pairs stand in nearly every text; their counts go to every
    task. Only what is rarer is shuffled, so no pair gathers a large share of the corpus."""
    rows = staged(aligned(docs, tokenizer, pieces), "aligned")
    counts = staged(link_counts(rows), "link-counts")
    common = staged(counts.orderBy(F.desc("count"), "pair").limit(frequent), "common-links")
    used = rows.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), "times")))
    rare = used.join(F.broadcast(common.select("pair")), "pair", "left_anti").join(
        counts.join(F.broadcast(common.select("pair")), "pair", "left_anti"), "pair"
    )
    known = used.join(F.broadcast(common), "pair").unionByName(rare)
    sums = known.groupBy("row").agg(
        F.sum(F.col("times") * F.col("count")).alias("count_sum"), F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best")
    )
    plain = rows.drop("pairs", "times")
    return plain.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")), "groups_sha256",
    )
