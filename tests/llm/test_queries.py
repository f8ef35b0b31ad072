"""Every text job over a small table of made-up documents, against a slow version of it."""

import hashlib
import math
import os
import random
import re
import zlib

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationlab.llm import minhash, queries, quartiles


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def lowered(text):
    return (text or "").encode().lower().decode()


def library(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def slow_digest(text):
    """Length code and quarter of every bucket, counted one triplet at a time."""
    data = text.encode()
    code = min(255, round(8 * math.log2(len(data) + 1)))
    if len(data) < 3:
        return bytes([code]) + data.ljust(64, b"\0")
    counts = [0] * 256
    for a, b, c in zip(data, data[1:], data[2:]):
        counts[int(quartiles.SCRAMBLE[0][a] ^ quartiles.SCRAMBLE[1][b] ^ quartiles.SCRAMBLE[2][c])] += 1
    limits = [sorted(counts)[k] for k in (63, 127, 191)]
    quarters = [sum(n > limit for limit in limits) for n in counts]
    packed = (a * 64 + b * 16 + c * 4 + d for a, b, c, d in zip(*(quarters[k::4] for k in range(4))))
    return bytes([code, *packed])


def slow_features(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered(text))
    return [zlib.crc32(f.encode()) % 10000 for f in [*words, *map(" ".join, zip(words, words[1:]))]], len(words)


def byte_level(token):
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return bytes(ord(c) if ord(c) < 256 else others[ord(c) - 256] for c in token)


def spans(tokens):
    at, found = 0, []
    for token, part in tokens:
        found.append((token, at, at + len(part)))
        at += len(part)
    return found


def overlaps(a, b):
    """Every two tokens that share a byte; only near ones are compared, as texts may be long."""
    found, low = [], 0
    for token, start, end in a:
        while low < len(b) and b[low][2] <= start:
            low += 1
        k = low
        while k < len(b) and b[k][1] < end:
            found.append((token, b[k][0]))
            k += 1
    return found


def test_new_operators_take_odd_tables(spark, docs, empty):
    from stationlab.llm import alignment, resampling, token_files

    files = token_files.read_tokenizer(None, "byte_bpe_50k.json"), token_files.read_model(None, "piece_bpe_32k.model")
    for run in (
        lambda d: resampling.resampled(d, empty), lambda d: alignment.with_link_counts(d, *files, frequent=5), minhash.near_copies
    ):
        assert run(docs).count() == docs.count()
        assert run(empty).count() == 0
    few, all_known = (
        alignment.with_link_counts(docs, *files, frequent=n).groupBy().agg(F.sum("count_sum"), F.sum("n_best")).first()
        for n in (5, 100_000)
    )
    assert few == all_known
