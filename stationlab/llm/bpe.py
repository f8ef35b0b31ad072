"""Byte-level BPE over whole texts: to token ids and back.

Texts are cut into words by the usual pattern for byte-level vocabularies, and new words
are merged in batches. The symbols of all words lie in one flat array; a round looks every
neighbouring pair up by binary search among the sorted pair keys of the merge table, and
each word merges its pair of lowest rank, until no word has a pair left to merge. Words of
thousands of letters, which would need as many rounds, are merged one by one.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
UNEVEN_SPACE = re.compile(r"\s\s|\A\s|\s\Z")
BEFORE_SPACED_PIECE = re.compile(r"(?<=\S)(?= \S)")
REMEMBERED = 600_000  # pieces of text whose ids a worker keeps, and their characters
REMEMBERED_CHARS = 30_000_000
LONG_WORD = 1_000  # bytes; a word this long would need a round for nearly every merge
UNMERGED = np.iinfo(np.int64).max
PAIR = np.int64(1 << 32)


def byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary files: printable ones stand for
    themselves, the others take the letters from U+0100 on, in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class BytePairCodec:
    """Encodes and decodes with a byte-level BPE tokenizer file, given as its text."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        vocab: dict[str, int] = spec["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        letters = byte_letters()
        byte_of = {letter: b for b, letter in enumerate(letters)}
        self.byte_ids = np.array([vocab[letter] for letter in letters], np.int64)
        keys = np.array([vocab[a] * int(PAIR) + vocab[b] for a, b in pairs], np.int64)
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)[self.ranks]
        self.bytes_of = {i: bytes(byte_of[c] for c in token) for token, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of |= {i: text.encode() for text, i in self.special.items()}
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.pairs: dict[int, tuple[int, int]] | None = None
        self.size = 0
        self.first: dict[str, bytes] = {}
        self.spaced: dict[str, bytes] = {}

    def merge_long(self, word: bytes) -> np.ndarray:
        """Token ids of one long word: its pairs wait in a heap by rank, then place."""
        if self.pairs is None:
            self.pairs = dict(zip(self.keys.tolist(), zip(self.ranks.tolist(), self.merged.tolist())))
        symbols = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        before, after = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
        waiting: list[tuple[int, int, int]] = []

        def consider(i: int) -> None:
            if i >= 0 and after[i] < len(symbols):
                pair = symbols[i] * int(PAIR) + symbols[after[i]]
                if pair in self.pairs:
                    heappush(waiting, (self.pairs[pair][0], i, pair))

        for i in range(len(symbols)):
            consider(i)
        while waiting:
            _, i, pair = heappop(waiting)
            j = after[i]
            if symbols[i] < 0 or j >= len(symbols) or symbols[i] * int(PAIR) + symbols[j] != pair:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = self.pairs[pair][1], -1
            after[i] = after[j]
            if after[i] < len(symbols):
                before[after[i]] = i
            consider(before[i])
            consider(i)
        return np.array([s for s in symbols if s >= 0], np.int64)

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of each word."""
        if any(len(w) > LONG_WORD for w in words):
            short = iter(self.merge([w for w in words if len(w) <= LONG_WORD]))
            return [self.merge_long(w) if len(w) > LONG_WORD else next(short) for w in words]
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done = []
        while len(symbols):
            begins = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(begins, append=len(word))
            pair = symbols[:-1] * PAIR + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            known = (self.keys[at] == pair) & (word[:-1] == word[1:])
            rank = np.append(np.where(known, self.ranks[at], UNMERGED), UNMERGED)
            lowest = np.repeat(np.minimum.reduceat(rank, begins), sizes)
            ended = lowest == UNMERGED
            done.append((word[ended], symbols[ended]))

            merge = np.flatnonzero((rank == lowest) & ~ended)
            # In a run such as "aaaa" the pairs overlap: take every second one of the run.
            run = np.flatnonzero(np.diff(merge, prepend=-2) != 1)
            place = np.arange(len(merge)) - np.repeat(run, np.diff(run, append=len(merge)))
            merge = merge[place % 2 == 0]
            symbols[merge] = self.merged[at[merge]]
            left = ~ended
            left[merge + 1] = False
            symbols, word = symbols[left], word[left]
        owner = np.concatenate([w for w, _ in done]) if done else np.empty(0, np.int64)
        ids = np.concatenate([s for _, s in done]) if done else np.empty(0, np.int64)
        ids = ids[np.argsort(owner, kind="stable")]
        return np.split(ids, np.cumsum(np.bincount(owner, minlength=len(words)))[:-1])

    def _learn(self, pieces: set[str], known: dict[str, bytes], lead: str) -> None:
        """Remember the ids of pieces of text, each of one or more words."""
        pieces = list(pieces)
        cut = [WORDS.findall(lead + p) for p in pieces]
        words = list(dict.fromkeys(chain.from_iterable(cut)))
        ids = {w: i.astype("<i4").tobytes() for w, i in zip(words, self.merge([w.encode() for w in words]))}
        self.size += sum(map(len, pieces))
        known.update((p, b"".join(map(ids.__getitem__, ws))) for p, ws in zip(pieces, cut))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of whole texts. A special token's text becomes that token.

        No word crosses a lone space between other characters except by starting with it,
        so texts are cut there, and the ids of a piece are looked up while remembered."""
        if len(self.first) + len(self.spaced) > REMEMBERED or self.size > REMEMBERED_CHARS:
            self.first.clear()
            self.spaced.clear()
            self.size = 0
        split = []
        for text in texts:
            for part in self.at_special.split(text) if self.special else [text]:
                if part in self.special:
                    split.append([part])
                elif UNEVEN_SPACE.search(part):
                    head, *rest = BEFORE_SPACED_PIECE.split(part)
                    split.append([head, *(p[1:] for p in rest)])
                else:
                    split.append(part.split(" "))
            split.append(None)
        first = {s[0] for s in split if s} - self.first.keys() - self.special.keys()
        self._learn(first, self.first, "")
        self._learn({p for s in split if s for p in s[1:] if p not in self.spaced}, self.spaced, " ")
        found, now = [], []
        for pieces in split:
            if pieces is None:
                found.append(np.frombuffer(b"".join(now), "<i4"))
                now = []
            elif pieces[0] in self.special:
                now.append(np.array(self.special[pieces[0]], "<i4").tobytes())
            else:
                now.append(self.first[pieces[0]])
                now.extend(map(self.spaced.__getitem__, pieces[1:]))
        return found

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


BATCH_CHARS = 4_000_000


@lru_cache(maxsize=1)
def _codec(tokenizer: str) -> BytePairCodec:
    """One codec for all tasks of a worker process, with what it remembers."""
    return BytePairCodec(tokenizer)


def with_tokens(
    docs: DataFrame, tokenizer: str, columns: str, answer: Callable[[BytePairCodec, np.ndarray], tuple]
) -> DataFrame:
    """``doc_id`` and the named ``columns``, which ``answer`` makes from the codec and a
    text's token ids. Null texts count as empty and have no ids; repeated rows stay."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    target = docs.select("doc_id").schema.simpleString()[len("struct<doc_id:") : -1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            ends = np.cumsum([len(t) for t in texts]) // BATCH_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
            for a, b in zip(cuts, cuts[1:]):
                rows = [answer(codec, ids) for ids in codec.encode(texts[a:b])]
                made = [pa.array(column) for column in zip(*rows)]
                if rows:
                    yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], *made], names)

    names = ["doc_id", *(c.split()[0] for c in columns.split(", "))]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, f"doc_id {target}, {columns}")
