"""From raw documents to token ids: poor texts, exact and near copies go, the sources are
mixed to their weights, and what is left is encoded.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and returns the
documents it keeps, with their columns; the last returns token ids. ``run`` writes every
step's result to the shared folder before the next one reads it, so a failed run loses one
step at most and no step computes an earlier one again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from stationlab.llm import bpe, exact, mixing, quality, simhash, token_files
from stationlab.llm.staging import load, staged


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train on the labels under ``data_dir`` and drop the documents judged poor."""
    network = quality.train(docs, load(spark, data_dir, "labels"))
    return quality.drop_poor(docs, network)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the largest doc_id of each group of equal texts."""
    return exact.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies."""
    return simhash.drop_near_copies(docs, shingle_words=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Serve the sources by weight; some documents appear twice and some not at all."""
    return mixing.mixed_documents(docs, weights=(5, 2, 1), share=1.5, most=2.0)


def _ids_and_text(codec: bpe.BytePairCodec, ids: np.ndarray) -> tuple:
    return len(ids), ids, codec.decode(ids)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids, text``: the token ids of every document and the text that
    they decode to."""
    tokenizer = token_files.read_tokenizer(None, "byte_bpe_50k.json")
    return bpe.with_tokens(docs, tokenizer, "n_tokens long, ids array<int>, text string", _ids_and_text)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents under ``data_dir``."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
