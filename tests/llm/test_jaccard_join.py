"""The similarity join against a brute-force version, on documents made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from velomart.llm import jaccard_join
from velomart.llm.jaccard_join import Similarity, _thinned, signatures, similar_documents
from velomart.llm.words import hashed_words

SCHEMA = "doc_id long, text string, hub string, component long"


def shingles(text, n):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", lowered) if w]
    if not words:
        return set()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))}


def brute_force(rows, like):
    sets = {d: shingles(t, like.words) for d, t, *_ in rows}
    root = {d: d for d in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= like.percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {(d, len(sets[d]), find(d)) for d in sets}


def near_copies(seed, families=6, copies=25):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(4000)]
    rows = []
    for _ in range(families):
        base = rng.choices(vocabulary, k=rng.choice([4, 9, 30, 120, 700]))
        for _ in range(copies):
            words = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 12)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append(" ".join(words[:len(words) - rng.randrange(0, 1 + len(base) // 20)]))
    rows += ["", None, " \t\n", "one", "ONE", "one two", "Éa éa", "éa éa", "x y", rows[0], rows[0].upper()]
    rng.shuffle(rows)
    return [(7 * i - 300, t, "h", i) for i, t in enumerate(rows)]


@pytest.mark.parametrize("like", [Similarity(4, 85), Similarity(5, 80), Similarity(2, 60)])
def test_matches_brute_force(spark, like, monkeypatch):
    rows = near_copies(like.percent)
    got = {tuple(r) for r in similar_documents(spark.createDataFrame(rows, SCHEMA), like).collect()}
    assert got == brute_force(rows, like)


def test_large_groups_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_WEIGHT", 2000)
    rows = near_copies(3, families=3, copies=60)
    like = Similarity(4, 85)
    got = {tuple(r) for r in similar_documents(spark.createDataFrame(rows, SCHEMA), like).collect()}
    assert got == brute_force(rows, like)


def test_large_groups_compared_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_WEIGHT", 9000)
    monkeypatch.setattr(jaccard_join, "COMPARED_WEIGHT", 1500)
    rows = near_copies(5, families=3, copies=60)
    like = Similarity(4, 85)
    got = {tuple(r) for r in similar_documents(spark.createDataFrame(rows, SCHEMA), like).collect()}
    assert got == brute_force(rows, like)


def test_documents_of_large_groups_are_sent_a_few_times(spark):
    copies = spark.range(3000).selectExpr("id AS doc_id", "id AS first_id", "2500L AS n_shingles")
    candidates = spark.range(3000).selectExpr("id AS first_id", "0L AS candidate_group")
    dealt = jaccard_join._dealt(copies, candidates, Similarity())
    assert dealt.selectExpr("max(size(blocks))").first()[0] <= 10


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(1)
    like = Similarity(4, 85)
    for size in [6, 7, 10, 20, 33, 100, 400, 3000]:
        for _ in range(60):
            a = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
            drop = int(rng.integers(0, size * 15 // 100 + 1))
            b = a[rng.permutation(len(a))[drop:]]
            extra = int((len(b) - 0.85 * len(a)) / 0.85)
            b = np.unique(np.append(b, rng.integers(0, 2**63, max(0, extra), dtype=np.uint64)))
            both = len(np.intersect1d(a, b))
            if 100 * both >= 85 * (len(a) + len(b) - both) and len(a) + len(b) > 2 * both:
                common = rng.random(1 << 20) < rng.choice([0, 0.3, 1])
                assert np.intersect1d(signatures(a, like, common), signatures(b, like, common)).size


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_word_hashes_do_not_depend_on_place(monkeypatch):
    from velomart.llm import words
    texts = ["alpha beta", None, "", "betaé alpha  beta", "x" * 5000, "y " + "x" * 5000]
    whole, borders = hashed_words(pa.array(texts))
    monkeypatch.setattr(words, "PIECE_BYTES", 64)
    assert (hashed_words(pa.array(texts))[0] == whole).all()
    assert borders.tolist() == [0, 2, 2, 2, 5, 6, 8]
    assert whole[0] == whole[3] and whole[1] == whole[4] and whole[5] == whole[7] and len(set(whole.tolist())) == 5


def test_shared_signatures_leave_a_batch_once():
    rng = np.random.default_rng(4)
    signed, ids = rng.integers(0, 60, 4000).astype(np.uint64), rng.integers(0, 900, 4000)
    signed[:1500] = 7  # one signature on a third of the rows

    def groups(signed, ids):
        root = {}

        def find(x):
            while root.setdefault(x, x) != x:
                x = root[x]
            return x
        for s, i in zip(signed.tolist(), ids.tolist()):
            root[find(("s", s))] = find(("d", i))
        found = {}
        for i in set(ids.tolist()):
            found.setdefault(find(("d", i)), set()).add(i)
        return sorted(map(sorted, found.values()))
    fewer = _thinned(signed, ids)
    assert groups(*fewer) == groups(signed, ids) and np.unique(fewer[0], return_counts=True)[1].max() == 2
    assert [len(x) for x in _thinned(signed[:0], ids[:0])] == [0, 0]
