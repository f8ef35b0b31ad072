"""Token ids as flat binary files that training jobs map into memory.

A dataset is a folder with, for each range of documents, three files of little-endian
unsigned integers:

    part-00000.ids       token ids of all its documents, 16 bits each (32 if the
                         vocabulary needs it), each document closed by an end id
    part-00000.offsets   where each document starts, 64 bits, counted in ids from the
                         file's start, and after the last one the total
    part-00000.docs      doc_id of each document, 64 bits

and a Parquet table ``parts`` with the ids and documents before each part, summed over the
parts ahead of it. Parts hold ascending ranges of doc_id, so ``ids`` files laid end to end
are the whole corpus in doc_id order.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationlab.llm.bpe import byte_letters
from stationlab.llm.staging import in_id_order

ROWS_PER_PART = 5_000
REMEMBERED = 1_000_000  # pieces of text whose ids a worker keeps, and their characters
REMEMBERED_CHARS = 50_000_000
# How tokenizers for lower-cased words usually prepare a text.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LOWERED = {
    "type": "Sequence",
    "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}],
}
BYTE_WORDS = {
    "type": "Sequence",
    "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": PATTERN}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ],
}
WORDS = regex.compile(PATTERN)
PLAIN = re.compile("[\n!-;=-~À-ÖØ-öø-ÿ]*")  # of these, only capitals change; special tokens have a "<"
NO_ID = -(1 << 63)  # written for a document without doc_id
PART = "part string, part_no long, documents long, ids long"


def read_tokenizer(folder: str | None, name: str) -> str:
    """The tokenizer file as text, so that tasks need no file of their own. ``folder``
    defaults to the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def read_model(folder: str | None, name: str) -> bytes:
    """The same for a tokenizer kept in a binary file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class PieceEncoder:
    """Encodes texts with a tokenizer that drops white space, piece by piece.

    No token crosses white space, so a text's ids are those of its pieces in turn. Pieces
    repeat a great deal; the tokenizer sees each one once while it is remembered. The usual
    preparation for lower-cased words does little to plain letters: pieces of those are cut into
    words here, and the tokenizer's model merges each new word."""

    def __init__(self, tokenizer: str, width: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.width = np.dtype(width)
        spec = json.loads(tokenizer)
        self.usual = (spec["normalizer"], spec["pre_tokenizer"]) == (LOWERED, BYTE_WORDS) and all(
            "<" in t["content"] for t in spec["added_tokens"]
        )
        self.letters = dict(enumerate(byte_letters()))
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.size = 0

    def _ids(self, text: str) -> bytes:
        (found,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found.ids, self.width).tobytes()

    def _learn_words(self, words: set[str]) -> None:
        tokenize, size = self.model.tokenize, self.width.itemsize
        for word in words:
            tokens = tokenize(word.encode().decode("latin-1").translate(self.letters))
            self.words[word] = b"".join([t.id.to_bytes(size, "little") for t in tokens])
        self.size += sum(map(len, words))

    def _learn(self, pieces: list[str]) -> None:
        self.size += sum(map(len, pieces))
        together = "\n".join(pieces)
        if not self.usual or not PLAIN.fullmatch(together):
            plain = [p for p in pieces if self.usual and PLAIN.fullmatch(p)]
            self.known.update((p, self._ids(p)) for p in set(pieces).difference(plain))
            pieces, together = plain, "\n".join(plain)
        cut = [[p] if p.isalpha() else WORDS.findall(p) for p in together.lower().split("\n")]
        self._learn_words(set(chain.from_iterable(cut)).difference(self.words))
        ids = self.words.__getitem__
        self.known.update((p, ids(ws[0]) if len(ws) == 1 else b"".join(map(ids, ws))) for p, ws in zip(pieces, cut))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            if len(self.known) > REMEMBERED or self.size > REMEMBERED_CHARS:
                self.known.clear()
                self.words.clear()
                self.size = 0
            pieces = text.replace("\n", " ").split(" ")
            found = list(map(self.known.get, pieces))
            if None in found:
                new = [i for i, ids in enumerate(found) if ids is None]
                self._learn(list({pieces[i] for i in new}))
                for i in new:
                    found[i] = self.known[pieces[i]]
            yield b"".join(found)


@lru_cache(maxsize=1)
def _encoder(tokenizer: str, width: str) -> PieceEncoder:
    """One encoder for all tasks of a worker process, with what it remembers."""
    return PieceEncoder(tokenizer, width)


def _save(path: str, blocks: list[bytes]) -> None:
    """Write a file whole or not at all: a lost or repeated task leaves no half file."""
    store, place = pafs.FileSystem.from_uri(path)
    draft = f"{place}.{TaskContext.get().taskAttemptId()}"
    store.create_dir(os.path.dirname(place), recursive=True)
    with store.open_output_stream(draft) as out:
        for block in blocks:
            out.write(block)
    store.move(draft, place)


def _mapped(path: str, dtype: str) -> np.ndarray:
    """The file as an array, mapped into memory where the store is a mounted disk."""
    store, place = pafs.FileSystem.from_uri(path)
    if isinstance(store, pafs.LocalFileSystem):
        return np.memmap(place, dtype, "r") if os.path.getsize(place) else np.empty(0, dtype)
    with store.open_input_file(place) as file:
        return np.frombuffer(file.read(), dtype)


def _as_uri(folder: str) -> str:
    return folder if "://" in folder else f"file://{os.path.abspath(folder.removeprefix('file:'))}"


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, rows_per_part: int = ROWS_PER_PART
) -> DataFrame:
    """Encode every whole text and write the dataset to ``folder``, which all executors
    reach; returns its ``parts`` table. Null texts count as empty: they have only the end id.
    Documents without doc_id come first; repeated rows are written as often as they occur."""
    folder = _as_uri(folder)
    vocabulary = json.loads(tokenizer)
    largest = max(end_id, *vocabulary["model"]["vocab"].values(), *(t["id"] for t in vocabulary["added_tokens"]))
    width = "<u2" if largest < 1 << 16 else "<u4"
    end = np.array([end_id], width).tobytes()
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _encoder(shared.value, width)
        blocks, sizes, doc_ids = [], [0], []
        for batch in batches:
            doc_ids += batch.column(0).to_pylist()
            for ids in encoder.encode(batch.column(1).to_pylist()):
                blocks.append(ids + end)
                sizes.append(len(blocks[-1]) // len(end))
        if doc_ids:
            number = TaskContext.get().partitionId()
            part = f"{folder}/part-{number:05d}"
            offsets = np.cumsum(sizes)
            _save(f"{part}.ids", blocks)
            _save(f"{part}.offsets", [offsets.astype("<u8").tobytes()])
            _save(f"{part}.docs", [np.array(doc_ids, "<i8").tobytes()])
            row = {"part": part, "part_no": number, "documents": len(doc_ids), "ids": int(offsets[-1])}
            yield pa.RecordBatch.from_pylist([row])

    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    written = in_id_order(texts, rows_per_part).mapInArrow(run, PART)
    ahead = Window.orderBy("part_no").rowsBetween(Window.unboundedPreceding, -1)
    path = f"{folder}/parts"
    written.write.parquet(f"{folder}/written")
    spark = docs.sparkSession
    spark.read.schema(PART).parquet(f"{folder}/written").select(
        "part", "part_no", "documents", "ids",
        F.coalesce(F.sum("ids").over(ahead), F.lit(0)).alias("ids_before"),
        F.coalesce(F.sum("documents").over(ahead), F.lit(0)).alias("documents_before"),
        F.lit(width).alias("width"),
    ).write.parquet(path)
    return spark.read.parquet(path)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, from the files: its place in
    the corpus, its ids with the end id, and a checksum of those as 32-bit integers."""
    parts = spark.read.parquet(f"{_as_uri(folder)}/parts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                ids = _mapped(f"{part['part']}.ids", part["width"])
                offsets = _mapped(f"{part['part']}.offsets", "<u8").astype(np.int64)
                doc_ids = _mapped(f"{part['part']}.docs", "<i8")
                checks = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc_ids, mask=np.asarray(doc_ids) == NO_ID),
                        pa.array(offsets[:-1] + part["ids_before"]),
                        pa.array(np.diff(offsets)),
                        pa.array(checks, pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    spread = parts.repartition(max(1, parts.count()), "part_no")
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
