"""Grouping of embeddings against all cosines, on vectors made up for the tests."""

import numpy as np

from velomart.llm import vector_groups
from velomart.llm.vector_groups import similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, cells string"


def brute_force(rows):
    good = {i: (np.array(v, dtype=np.float64), label) for i, v, label, _ in rows
            if v and label is not None and None not in v and np.isfinite(v).all() and any(v)}
    links = {i: set() for i, *_ in rows}
    for a, (x, label) in good.items():
        for b, (y, other) in good.items():
            if a != b and label == other and len(x) == len(y) and x @ y >= 0.93 * np.linalg.norm(x) * np.linalg.norm(y):
                links[a].add(b)
    out = set()
    for i in links:
        seen, edge = {i}, [i]
        while edge:
            edge = [y for x in edge for y in links[x] if y not in seen and not seen.add(y)]
        out.add((i, len(links[i]), min(seen), min(seen) == i))
    return out


def make_rows(seed):
    rng = np.random.default_rng(seed)
    vectors = []
    for _ in range(40):
        base = rng.standard_normal(16)
        spread = rng.choice([0.0, 0.05, 0.1, 0.2])
        vectors += [(base + spread * rng.standard_normal(16)).tolist() for _ in range(rng.integers(1, 25))]
    rows = [(int(i) * 3 - 50, np.float32(v).tolist(), int(rng.integers(0, 2)), "x") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    rows += [(5000 + i, v, 1, "x") for i, v in enumerate(odd)]
    return rows + [(6000, rows[0][1], None, "x"), (6001, rows[0][1], rows[0][2], "x"), (6002, rows[0][1], rows[0][2], "x")]


def test_matches_all_cosines(spark):
    rows = make_rows(1)
    assert {tuple(r) for r in similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()} == brute_force(rows)


def test_many_cells_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_groups, "CELL_SIZE", 60)
    monkeypatch.setattr(vector_groups, "BLOCK", 20)
    rows = make_rows(2)
    assert {tuple(r) for r in similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()} == brute_force(rows)


def test_empty_table(spark):
    assert similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
