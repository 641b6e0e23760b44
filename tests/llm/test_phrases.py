"""Collocations against counts made in plain Python."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from velomart.llm.phrases import Deal, Words, collocations, surprise


def expected(rows, least, best):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 6):
                counts.update((lang, *words[i:i + k]) for i in range(len(words) - k + 1))
    kept = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inside = Counter()
    for phrase, a in kept.items():
        words = phrase[1:]
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                part = (phrase[0], *words[i:i + k])
                inside[part] = max(inside[part], a)
    found = {}
    for phrase, a in kept.items():
        if inside[phrase] < a:
            lang, n = phrase[0], total[phrase[0]]
            cuts = [(counts[phrase[:k + 1]], counts[(lang, *phrase[k + 1:])]) for k in range(1, len(phrase) - 1)]
            score, _, l, r = min((1000 * a * n // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            found.setdefault(lang, []).append((-score, -a, " ".join(phrase[1:]).encode(), l, r, n))
    return [(lang, i + 1, p.decode(), -a, l, r, n, -s) for lang, all_of in sorted(found.items())
            for i, (s, a, p, l, r, n) in enumerate(sorted(all_of)[:best])]


def made_up(seed, count, words):
    rng = random.Random(seed)
    fixed = ["new york city", "as soon as possible", "Ünder the Bridge", "a\tb  c"]
    ends = [" ", " ", " ", " ", ", ", ". ", "\n", "!?", " \t "]
    def text():
        return "".join(rng.choice(fixed if rng.random() < 0.2 else words) + rng.choice(ends) for _ in range(rng.randrange(60)))
    return [(rng.choice(["en", "en", "en", None, "de", "und", ""]), rng.choice([text(), text(), None, "", " . "])) for _ in range(count)]


@pytest.mark.parametrize("least,best", [(3, 2000), (8, 7)])
def test_matches_plain_python(spark, least, best):
    rows = made_up(1, 600, ["a", "b", "The", "the", "x1", "é", "日本", "-", "don't", " ", "ÀB", "zebra"])
    rows += [("en", "again and again and again and again " * 40)] * 2 + [("en", "x" * 100000 + " y")] * 9
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(3)
    got = collocations(docs, least, best)
    assert got.dtypes == [("lang", "string"), ("rank", "bigint"), ("phrase", "string"), ("a", "bigint"), ("l", "bigint"),
                          ("r", "bigint"), ("n", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, got.collect())) == expected(rows, least, best)


def test_scores_are_exact_beyond_64_bits(spark):
    rng = random.Random(3)
    rows = [(a, n, rng.randrange(a, 2 * a), rng.randrange(a, 3 * a)) for a, n in
            ((rng.randrange(1, 10 ** 12), rng.randrange(10 ** 12, 10 ** 14)) for _ in range(500))]
    got = spark.createDataFrame(rows, "a long, n long, l long, r long").select("a", "n", "l", "r", surprise("a", "n", "l", "r")).collect()
    assert all(score == 1000 * a * n // (l * r) for a, n, l, r, score in got)


def test_no_words(spark):
    schema = "lang string, text string"
    assert collocations(spark.createDataFrame([], schema)).count() == 0
    assert collocations(spark.createDataFrame([("en", None), (None, ""), ("de", " .\n")], schema), 1).count() == 0


def test_shuffled_rows_do_not_grow_with_the_prefixes():
    texts = [" ".join(f"w{i} x{i}" for i in range(size)) for size in (1000, 20000)]
    rows = [Words(pa.array([text, text]), pa.array(["en", "de"])).stripes(2, None, Deal(8)) for text in texts]
    assert [r.num_rows for r in rows] == [16, 16]
    assert [len(r["n"].flatten()) for r in rows] == [2 * (2 * 1000 - 1), 2 * (2 * 20000 - 1)]


def test_a_common_prefix_is_dealt_to_several_groups():
    text = " ".join(f"the w{i}" for i in range(1000))
    common = Words(pa.array([text]), pa.array(["en"])).stripes(2, None, Deal(64, common=[("en", "the", 5)]))
    assert sum("the" in prefixes.split("\n") for prefixes in common["prefix"].to_pylist()) == 5
