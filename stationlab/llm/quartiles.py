"""Document fingerprints that stay close when a text is edited.

Every run of three bytes is hashed to one of 256 buckets and counted. The digest holds two
bits per bucket, telling which quarter of all buckets its count falls in, and one byte for
the length on a logarithmic scale. An edit moves few counts across a quartile, so two
digests are compared by how far their quarters and lengths are apart.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlab.llm.staging import in_id_order, staged

BUCKETS = 256
LENGTH_STEPS = 8  # length codes per doubling
LENGTH_WEIGHT = 4  # a length code counts as much as this many quarters
MOST_APART = 3 * BUCKETS // 2  # from here on digests have nothing in common
SCRAMBLE = np.stack([np.random.default_rng(i).permutation(BUCKETS) for i in range(3)]).astype(np.uint8)
ROWS_PER_TASK = 5_000


def digest(text: bytes) -> bytes:
    """65 bytes: the length code, then the 256 quarters. Texts of under three bytes have no
    triplet: their quarters hold the text's own bytes, so equal texts alone are equal."""
    data = np.frombuffer(text, np.uint8)
    code = min(255, round(LENGTH_STEPS * math.log2(len(data) + 1)))
    if len(data) < 3:
        return bytes([code]) + text.ljust(BUCKETS // 4, b"\0")
    hashed = SCRAMBLE[0][data[:-2]] ^ SCRAMBLE[1][data[1:-1]] ^ SCRAMBLE[2][data[2:]]
    counts = np.bincount(hashed, minlength=BUCKETS)
    limits = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quarters = (counts[:, None] > limits).sum(axis=1).astype(np.uint8).reshape(-1, 4)
    return bytes([code]) + (quarters << np.array([6, 4, 2, 0], np.uint8)).sum(axis=1, dtype=np.uint8).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """From 0 for digests with nothing in common to 1 for equal ones."""
    packed = np.frombuffer(a[1:] + b[1:], np.uint8).reshape(2, -1, 1)
    quarters = ((packed >> np.array([6, 4, 2, 0], np.uint8)) & 3).astype(np.int16)
    apart = int(np.abs(quarters[0] - quarters[1]).sum()) + LENGTH_WEIGHT * abs(a[0] - b[0])
    return max(0.0, 1.0 - apart / MOST_APART)


def edited(text: str, other: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of ``other``."""
    k = len(text) // 4
    return text[: len(text) - k] + other[:k]


def _compared(text: str, own: bytes, other: str, others: bytes) -> dict:
    changed = edited(text, other).encode()
    changed_digest = digest(changed)
    return {
        "n_chars": len(text),
        "edited_sha256": hashlib.sha256(changed).hexdigest(),
        "fingerprint": own.hex(),
        "edited_fingerprint": changed_digest.hex(),
        "near_edited": likeness(own, changed_digest),
        "near_next": likeness(own, others),
    }


RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
    "edited_fingerprint string, near_edited double, near_next double"
)
ENDS = ", task int, first_text string, last_text string"


def with_next_document(docs: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Fingerprints of every text, of its edited copy, and how alike it is to that copy and
    to the next document in doc_id order; the last document's next is the first.

    Null texts count as empty; documents without doc_id come first; a single document is
    its own next. Texts cross the network once: each task takes a range of doc_ids and
    compares neighbours, and only the first and last text of each range meet afterwards.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = first = None
        schema = pa.schema([
            ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
            ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
            ("near_edited", pa.float64()), ("near_next", pa.float64()), ("task", pa.int32()),
            ("first_text", pa.string()), ("last_text", pa.string()),
        ])
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                now = (doc_id, text, digest(text.encode()))
                if before is None:
                    first = text
                else:
                    rows.append({"doc_id": before[0], **_compared(*before[1:], *now[1:])})
                before = now
            yield pa.RecordBatch.from_pylist(rows, schema)
        if before is not None:
            task = TaskContext.get().partitionId()
            ends = {"doc_id": before[0], "task": task, "first_text": first, "last_text": before[1]}
            yield pa.RecordBatch.from_pylist([ends], schema)

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                {
                    "doc_id": r["doc_id"],
                    **_compared(
                        r["last_text"], digest(r["last_text"].encode()),
                        r["next_text"], digest(r["next_text"].encode()),
                    ),
                }
                for r in batch.to_pylist()
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = staged(in_id_order(texts, rows_per_task).mapInArrow(run, RESULT + ENDS), "neighbours")
    ends = rows.where("task IS NOT NULL").select("doc_id", "task", "first_text", "last_text")
    following = ends.select(
        (F.row_number().over(Window.orderBy("task")) - 1).alias("place"), F.col("first_text").alias("next_text")
    )
    places = ends.select("doc_id", "last_text", F.row_number().over(Window.orderBy("task")).alias("place"))
    count = F.greatest(F.lit(ends.count()), F.lit(1))
    joined = places.withColumn("place", F.col("place") % count).join(following, "place")
    closed = joined.select("doc_id", "last_text", "next_text").mapInArrow(close, RESULT)
    return rows.where("task IS NULL").select(closed.columns).unionByName(closed)
