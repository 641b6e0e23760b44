"""The manifest against a tree built by hand in plain Python."""

import hashlib
import random
import zlib

import pytest

from velomart.llm.merkle import run_document_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return sha(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def climb(nodes):
    """The root over some digests, and for each of them its siblings on every level."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(place):
            run = nodes[at // 8 * 8:at // 8 * 8 + 8]
            paths[i].append((run[:at % 8], run[at % 8 + 1:]))
        nodes = [sha(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        place = [at // 8 for at in place]
    return nodes[0], paths


def expected(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append(row)
    built = []
    for lang in sorted(trees, key=lambda x: (x is not None, (x or "").encode())):
        docs = sorted(trees[lang], key=lambda r: (r[0], leaf(*r)))
        built.append((docs, *climb([leaf(*r) for r in docs])))
    root, upper = climb([subroot for _, subroot, _ in built])
    out = []
    for (docs, subroot, paths), above in zip(built, upper):
        for row, path in zip(docs, paths):
            whole = path + above
            text = row[1]
            if zlib.crc32(str(row[0]).encode()) % 3 == 0 and text is not None:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            now = leaf(row[0], text, *row[2:])
            for left, right in whole:
                now = sha(*left, now, *right)
            out.append((row[0], leaf(*row), subroot, root, sha(*(d for left, right in whole for d in left + right)), now, now == root))
    return sorted(out)


def made_up(count, langs, seed):
    rng = random.Random(seed)
    return [(i * 3 - 7, rng.choice([None, "", "Straße ÄÖ", "plain text", "A" * 3000, f"Text {i}"]), rng.choice(langs),
             rng.choice([None, "src"]), rng.choice([None, i])) for i in range(count)]


@pytest.mark.parametrize("rows", [
    made_up(700, [None, "en", "en", "en", "de", "", "é", "z"], 1), made_up(65, ["en"], 2), made_up(1, [None], 3),
    made_up(64, ["en", "de"], 4), [(i, "Same", f"l{i}", None, 1) for i in range(20)],
    made_up(30, ["en"], 5) * 2 + [(1, "A", None, None, None)],
], ids=["many trees", "one more than a full tree", "single leaf", "two trees", "a language each", "repeated rows"])
def test_matches_plain_python(spark, tmp_path, rows):
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(5)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = run_document_manifest(spark, str(tmp_path))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert run_document_manifest(spark, str(tmp_path)).count() == 0
