"""Text quality by a small convolutional network over bytes, in numpy.

A text is cut into chunks that overlap by one filter width, so every run of bytes lies in
some chunk. Learned filters slide over the byte embeddings of each chunk and keep their
strongest response. One more response, the echo, tells how far a chunk repeats itself at a
fixed distance. Their means and maxima over all chunks give one probability. Responses can
only lower it: filters learn the marks of poor text, and a text too short to show any counts
as good.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import as_strided, sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

WIDTH = 8  # bytes under a filter
CHUNK = 256
STEP = CHUNK - WIDTH + 1
EMBEDDING = 4
FILTERS = 16
BLOCK = 64  # chunks convolved at once
ECHOES = range(2, 33)  # distances, in bytes, at which a chunk is compared with itself
ECHO_SCALE = 16  # brings the echo to the range that filters respond in
FOLDS, HELD_OUT = 3, 1


def chunks(text: bytes) -> np.ndarray:
    """The text's overlapping chunks as rows, the last one filled up with zero bytes. An
    empty text is one chunk of zeros."""
    n = max(1, -(-(len(text) - WIDTH + 1) // STEP))
    data = np.frombuffer(text.ljust((n - 1) * STEP + CHUNK, b"\0"), np.uint8)
    return as_strided(data, (n, CHUNK), (STEP, 1))


def echo(rows: np.ndarray) -> np.ndarray:
    """For each chunk, the largest share of its bytes equal to the byte a distance before,
    over all ``ECHOES``; the zeros that fill up a chunk don't count."""
    text = rows.astype(np.uint8)
    size = np.maximum(np.count_nonzero(text, axis=1), WIDTH * 4)
    best = np.zeros(len(rows))
    for distance in ECHOES:
        same = (text[:, distance:] == text[:, :-distance]) & (text[:, distance:] != 0)
        np.maximum(best, np.count_nonzero(same, axis=1) / size, out=best)
    return (ECHO_SCALE * best).astype(np.float32)


class ByteNetwork:
    """``bytes`` is the embedding of each byte value, ``filters`` the convolution, ``mean``
    and ``most`` weigh the pooled responses."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.weights = {
            "bytes": rng.normal(0, 0.5, (256, EMBEDDING)),
            "filters": rng.normal(0, (WIDTH * EMBEDDING) ** -0.5, (WIDTH * EMBEDDING, FILTERS)),
            "bias": np.zeros(FILTERS),
            "mean": np.full(FILTERS + 1, -0.1),
            "most": np.full(FILTERS + 1, -0.1),
            "level": np.zeros(1),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def respond(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of each filter in each chunk and the chunk's echo; and where
        the filters respond."""
        w = self.weights
        best, at = np.empty((2, len(rows), FILTERS), np.float32)
        for i in range(0, len(rows), BLOCK):
            seen = w["bytes"][rows[i : i + BLOCK]].reshape(-1, CHUNK * EMBEDDING)
            windows = sliding_window_view(seen, WIDTH * EMBEDDING, axis=1)[:, ::EMBEDDING]
            out = (windows.reshape(-1, WIDTH * EMBEDDING) @ w["filters"]).reshape(-1, STEP, FILTERS)
            best[i : i + BLOCK] = out.max(axis=1)
            at[i : i + BLOCK] = out.argmax(axis=1) if self.learning else 0
        return np.column_stack([np.maximum(best + w["bias"], 0), echo(rows)]), at.astype(np.int64)

    learning = False

    def combine(self, pooled: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """One probability per document from the responses of its chunks."""
        w = self.weights
        mean = np.add.reduceat(pooled, begins) / sizes[:, None]
        most = np.maximum.reduceat(pooled, begins)
        return 1 / (1 + np.exp(-(mean @ w["mean"] + most @ w["most"] + w["level"]).astype(np.float64)))

    def score(self, texts: list[bytes]) -> np.ndarray:
        if not texts:
            return np.empty(0)
        cut = [chunks(t) for t in texts]
        sizes = np.array([len(c) for c in cut])
        pooled = np.concatenate([self.respond(c)[0] for c in _packed(cut)])
        return self.combine(pooled, np.cumsum(sizes) - sizes, sizes)

    def _gradients(self, rows: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> dict:
        w = self.weights
        begins = np.cumsum(sizes) - sizes
        doc = np.repeat(np.arange(len(sizes)), sizes)
        pooled, at = self.respond(rows)
        error = ((self.combine(pooled, begins, sizes) - labels) / len(labels)).astype(np.float32)
        most = np.maximum.reduceat(pooled, begins)
        back = error[doc, None] * (w["mean"] / sizes[doc, None] + w["most"] * (pooled == most[doc]))
        back = np.where(pooled > 0, back, 0)[:, :FILTERS]
        under = rows[np.arange(len(rows))[:, None, None], at[:, :, None] + np.arange(WIDTH)]
        seen = w["bytes"][under].reshape(len(rows), FILTERS, -1)
        to_bytes = (back[:, :, None] * w["filters"].T).reshape(-1, EMBEDDING)
        by_value = [np.bincount(under.ravel(), to_bytes[:, e], 256) for e in range(EMBEDDING)]
        return {
            "bytes": np.stack(by_value, axis=1),
            "filters": np.einsum("nf,nfk->kf", back, seen),
            "bias": back.sum(axis=0),
            "mean": (np.add.reduceat(pooled, begins) / sizes[:, None]).T @ error,
            "most": most.T @ error,
            "level": error.sum(keepdims=True),
        }

    def fit(self, documents: list[np.ndarray], labels: np.ndarray, updates: int, seed: int = 0) -> None:
        """Minimise the log loss by Adam over batches of documents, each given as chunks."""
        batches = -(-len(documents) // 32)
        epochs = -(-updates // max(1, batches))
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        self.learning, steps = True, 0
        for epoch in range(epochs if documents else 0):
            order = rng.permutation(len(documents))
            for part in np.array_split(order, batches) if batches else []:
                picked = [documents[i] for i in part]
                sizes = np.array([len(d) for d in picked])
                steps += 1
                rate = 0.01 * (1 - epoch / epochs)
                for name, g in self._gradients(np.concatenate(picked), sizes, labels[part]).items():
                    first[name] = 0.9 * first[name] + 0.1 * g
                    second[name] = 0.99 * second[name] + 0.01 * g * g
                    move = first[name] / (1 - 0.9**steps) / (np.sqrt(second[name] / (1 - 0.99**steps)) + 1e-7)
                    self.weights[name] = (self.weights[name] - rate * move).astype(np.float32)
                for name in ("mean", "most"):
                    self.weights[name] = np.minimum(self.weights[name], 0)
        self.learning = False


def _packed(cut: list[np.ndarray], most: int = 8 * BLOCK) -> Iterator[np.ndarray]:
    """The chunks of many documents in stacks of about ``most``, in order."""
    stack, n = [], 0
    for c in cut:
        for i in range(0, len(c), most):
            stack.append(c[i : i + most])
            n += len(stack[-1])
            if n >= most:
                yield np.concatenate(stack)
                stack, n = [], 0
    if stack:
        yield np.concatenate(stack)


def held_out(doc_id: Column) -> Column:
    """Whether a document is left out of training, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))


def train(
    docs: DataFrame, labels: DataFrame, rows: int = 3000, updates: int = 800
) -> ByteNetwork:
    """A network fitted to ``labels`` of ``doc_id, quality`` outside the held-out fold.

    Learns from the whole texts of ``rows`` labelled documents, picked by a hash of doc_id; the
    bound keeps the sample small on the machine that trains. Without any labelled row the
    network is untrained."""
    picked = (
        labels.where("quality IS NOT NULL AND doc_id IS NOT NULL")
        .where(~held_out(F.col("doc_id")))
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.max("quality").cast("double").alias("quality"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(rows)
    )

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    sample = (
        texts.join(F.broadcast(picked), F.col("doc_id") == F.col("id"))
        .select(F.col("id").cast("long"), "quality", "text")
        .dropDuplicates(["id"])
        .toPandas()
        .sort_values("id")
    )
    network = ByteNetwork()
    parts = [chunks(bytes(text or b"")) for text in sample["text"]]
    network.fit(parts, sample["quality"].to_numpy(float), updates)
    return network


def scores(docs: DataFrame, network: ByteNetwork, name: str = "score") -> DataFrame:
    """``docs`` with the column ``name``: the probability that a text is good, from all of its
    bytes. Null counts as empty; a column that has the name already is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(network)
    plain = docs.drop(name)
    at = plain.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t.as_py() or "").encode() for t in batch.column(at)]
            found = pa.array(shared.value.score(texts), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, name])

    return plain.mapInArrow(run, StructType([*plain.schema, StructField(name, DoubleType())]))


def drop_poor(docs: DataFrame, network: ByteNetwork, least: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text scores under ``least``."""
    unused = "score" + "_" * max(map(len, docs.columns))
    return scores(docs, network, unused).where(F.col(unused) >= least).select(docs.columns)
