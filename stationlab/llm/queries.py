"""The operators applied to whole tables; each job takes ``(spark, data_dir)``."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.llm import (
    alignment, bpe, exact, main_text, minhash, mixing, passages, quality, quartiles, resampling, secrets, simhash, token_files,
)
from stationlab.llm.staging import load, new_folder


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    found = simhash.near_copies(load(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, for every document."""
    found = exact.exact_copies(load(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document because 50 in a row stand in an earlier one."""
    found = passages.without_repeats(load(spark, data_dir, "documents"), window=50)
    kept_sha256 = F.coalesce(F.sha2("kept", 256), F.col("words_sha256"))
    return found.select("doc_id", "n_words", "n_removed", kept_sha256.alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document when sources weigh 5, 2 and 1 in turn and share one
    and a half times all words, none giving more than twice its own."""
    found = mixing.mix_shares(load(spark, data_dir, "documents"), weights=(5, 2, 1), share=1.5, most=2.0)
    return found.select("doc_id", "size", "source_size", "target", "taken", "source")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = load(spark, data_dir, "pages").select("page_id", "url", "html")
    return main_text.main_texts(pages).withColumn("n_chars", F.char_length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a network trained on the labels outside the held-out
    fold; scores of that fold tell how well it does on unseen texts."""
    docs = load(spark, data_dir, "documents")
    network = quality.train(docs, load(spark, data_dir, "labels"))
    return quality.scores(docs.select("doc_id", "text"), network).select(
        "doc_id",
        quality.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def _token_digests(codec: bpe.BytePairCodec, ids: np.ndarray) -> tuple:
    return (
        len(ids),
        hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest(),
        hashlib.sha256(codec.decode(ids).encode()).hexdigest(),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document to byte-level BPE ids and decode those again; digests of both."""
    tokenizer = token_files.read_tokenizer(tokenizer_dir, "byte_bpe_50k.json")
    return bpe.with_tokens(
        load(spark, data_dir, "documents"),
        tokenizer,
        "n_tokens long, ids_sha256 string, decoded_sha256 string",
        _token_digests,
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts per fixed pattern, and all spans as text."""
    kinds = F.array(*map(F.lit, secrets.KINDS))

    def written(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])
            ),
            ",",
        )

    def count(kind: str) -> Column:
        is_kind = F.size(F.filter("spans", lambda s: s["kind"] == secrets.KINDS.index(kind)))
        return is_kind.cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] < secrets.KINDS.index("random"))
    return secrets.secret_spans(load(spark, data_dir, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
    )


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write every document's token ids to binary files and list them from those files."""
    folder = new_folder(spark, "tokens")
    tokenizer = token_files.read_tokenizer(tokenizer_dir, "word_bpe_49k.json")
    token_files.write_token_files(load(spark, data_dir, "documents"), folder, tokenizer, end_id=2)
    return token_files.read_token_files(spark, folder)


def quartile_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and how it holds up when a quarter is replaced."""
    return quartiles.with_next_document(load(spark, data_dir, "documents"))


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn so that their words are distributed like those of the
    benchmark texts; the weight, score and rank of every document."""
    return resampling.resampled(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"), percent=25, least_words=20, seed=7
    )


def token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary line up in every document."""
    tokenizer = token_files.read_tokenizer(tokenizer_dir, "byte_bpe_50k.json")
    pieces = token_files.read_model(tokenizer_dir, "piece_bpe_32k.model")
    return alignment.with_link_counts(load(spark, data_dir, "documents"), tokenizer, pieces)


def similar_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return minhash.near_copies(load(spark, data_dir, "documents"), shingle_words=4, percent=80)
