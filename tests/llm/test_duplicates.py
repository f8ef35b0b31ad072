import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from stationlab.llm import exact, minhash, passages, simhash
from stationlab.llm.perfect_hash import PerfectHash, as_words


def pairs_of(docs):
    return [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints, max_bits):
    """Smallest id of every chain of close fingerprints, by comparing all pairs."""
    group = {f: f for f in prints}

    def find(f):
        while group[f] != f:
            f = group[f]
        return f

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= max_bits:
                group[find(a)] = find(b)
    least = {}
    for f, i in prints.items():
        least[find(f)] = min(i, least.get(find(f), i))
    return {f: least[find(f)] for f in prints}


def test_near_copies_match_comparison_of_all_pairs(docs):
    rows = simhash.near_copies(docs).collect()
    given = pairs_of(docs)
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in given)
    first = {}
    for i, t in given:
        if i is not None:
            f = slow_fingerprint(t)
            first[f] = min(i, first.get(f, i))
    want = slow_groups(first, 2)
    for r in rows:
        if r.doc_id is not None:
            assert want[r.fp % (1 << 64)] == r.component_id


@pytest.mark.parametrize("crowd", [1, 64])
def test_crowded_cells_link_like_others(spark, crowd):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 62, 30)
    flips = [0, 1, 6, 1 << 40, 3 << 20, 7 << 30]
    prints = {int(b) ^ f: i for i, (b, f) in enumerate((b, f) for b in base for f in flips)}
    table = spark.createDataFrame([(f, i) for f, i in prints.items()], "fp long, node long")
    found = simhash.component_roots(simhash.close_links(table, 2, crowd)).collect()
    roots = {r.node: r.root for r in found}
    want = slow_groups(prints, 2)
    assert {i: roots.get(i, i) for i in prints.values()} == {prints[f]: g for f, g in want.items()}


def test_segment_counts_never_exceed_bit_distance(spark):
    rng = np.random.default_rng(2)
    rows = [tuple(map(int, r)) for r in rng.integers(-(1 << 63), (1 << 63) - 1, (200, 2))]
    table = spark.createDataFrame(rows, "a long, b long")
    counts = table.select("a", "b", simhash.segment_counts(table.a).alias("x"), simhash.segment_counts(table.b).alias("y"))
    for a, b, x, y in counts.collect():
        segments = [[(v >> 2 * s & 3).bit_count() for s in range(32)] for v in (a, b)]
        distance = sum(abs(p - q) for p, q in zip(*segments))
        assert ((x ^ y) % (1 << 64)).bit_count() == distance <= ((a ^ b) % (1 << 64)).bit_count()


def test_exact_copies(docs):
    lowered = [(i, "".join(c.lower() if c.isascii() else c for c in t or "")) for i, t in pairs_of(docs)]
    sizes = Counter(t for _, t in lowered)
    winner = {}
    for i, t in lowered:
        winner[t] = max(i, winner.get(t, i)) if i is not None else winner.get(t)
    text_of = dict(lowered)
    rows = exact.exact_copies(docs).collect()
    assert len(rows) == len(lowered)
    for r in rows:
        t = text_of[r.doc_id]
        assert (r.keep_id, r.group_size) == (winner[t], sizes[t])
        assert r.kept == (None if winner[t] is None else r.doc_id == winner[t])
        assert bytes(r.digest) == hashlib.sha256(t.encode()).digest()


def test_perfect_hash_is_minimal():
    keys = as_words([hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(3000)])
    index = PerfectHash(keys)
    assert sorted(index.slots(keys)) == list(range(3000))
    assert index.slots(keys[:0]).size == 0 and PerfectHash(keys[:0]).slots(keys[:2]).tolist() == [-1, -1]


def test_dropping_copies_keeps_one_of_each(docs):
    left = exact.drop_exact_copies(docs)
    assert left.columns == docs.columns
    seen = [(t or "").lower() for i, t in pairs_of(left) if i is not None]
    assert len(seen) == len(set(seen)) == len({(t or "").lower() for i, t in pairs_of(docs) if i is not None})
    near = simhash.drop_near_copies(docs)
    groups = {r.component_id for r in simhash.near_copies(docs).collect() if r.component_id is not None}
    assert near.columns == docs.columns
    assert sorted(i for i, _ in pairs_of(near) if i is not None) == sorted(groups)


def test_different_texts_that_share_an_id_stay(spark):
    rows = [(1, "one text"), (1, "another"), (2, "another"), (2, "a third"), (2, "a third"), (None, "x")]
    left = exact.drop_exact_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, left.collect())) == sorted(
        f"Row(doc_id={i}, text={t!r})" for i, t in ((1, "one text"), (2, "another"), (2, "a third"), (None, "x"))
    )


def test_repeated_passages_match_search_of_all_windows(docs):
    window = 20
    given = {i: (t or "").encode().split() for i, t in pairs_of(docs) if i is not None}
    first, want = {}, {}
    for i, words in sorted(given.items()):
        gone = set()
        for k in range(len(words) - window + 1):
            if first.setdefault(tuple(words[k : k + window]), i) < i:
                gone.update(range(k, k + window))
        want[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone))
    assert sum(n for _, n, _ in want.values()) > 1000
    for r in passages.without_repeats(docs, window).collect():
        if r.doc_id is not None:
            n, gone, left = want[r.doc_id]
            assert (r.n_words, r.n_removed) == (n, gone)
            assert r.kept is None or bytes(r.kept) == left
            assert r.kept is not None or hashlib.sha256(left).hexdigest() == r.words_sha256


def test_blocks_of_sets_link_like_pairs(monkeypatch):
    rng = np.random.default_rng(5)
    base = rng.choice(1 << 40, 300, replace=False)

    def block(n):
        sets = [np.unique(rng.choice(base[: rng.choice((40, 60, 300))], 35)) for _ in range(n)]
        nodes = rng.choice(10_000, n, replace=False)
        return pa.table({"node": nodes, "root": nodes % 7, "shingles": pa.array(sets, pa.list_(pa.int64()))})

    a, b = block(30), block(50)
    want = set()
    for x in a.to_pylist():
        for y in b.to_pylist():
            one, two = set(x["shingles"]), set(y["shingles"])
            if x["root"] != y["root"] and 100 * len(one & two) >= 40 * len(one | two):
                want.add((x["node"], y["root"]))
    root = dict(zip(b.column("node").to_pylist(), b.column("root").to_pylist()))
    for cells in (minhash.TABLE_CELLS, 100_000, 1):
        monkeypatch.setattr(minhash, "TABLE_CELLS", cells)
        found = minhash.block_links(a, b, 40).to_pylist()
        assert len(want) > 20 and {(r["a"], root[r["b"]]) for r in found} == want and len(found) == len(want)
    assert minhash.block_links(a[:0], b, 40).num_rows == 0


def test_crowds_are_joined_by_all_their_links(spark):
    # Texts made up for the test: a chain in which only neighbours are near copies.
    words = [f"w{i}" for i in range(200)]
    chain = [" ".join(words[4 * i : 4 * i + 80]) for i in range(30)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(chain)], "doc_id long, text string")
    rows = minhash.sketches(docs, 4).withColumn("node", F.col("doc_id")).withColumn("n", F.col("n_shingles"))
    sets = minhash.Sets(docs, rows.select("node", "key", "digest", "n", "bits"), 4, 80)
    one_cell = rows.select("node", F.lit(1).alias("cell"))
    found = {r.node: r.root for r in minhash.similar_links(sets, one_cell, crowd=5).collect()}
    assert found == {i: 0 for i in range(1, 30)}


def test_empty_tables(empty):
    for result in (
        simhash.near_copies(empty), exact.exact_copies(empty), passages.without_repeats(empty),
        simhash.drop_near_copies(empty), exact.drop_exact_copies(empty),
    ):
        assert result.count() == 0
