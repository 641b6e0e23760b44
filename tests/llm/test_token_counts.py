"""Token counts against the tokenizers library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from velomart.llm.token_counts import TOKENIZER_FILE, Counter, count_tokens, read_tokenizer, run_token_counts


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


@pytest.fixture(scope="module")
def counter():
    return Counter(read_tokenizer())


def expected(library, texts):
    return [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_matches_library_on_odd_texts(library, counter):
    rng = random.Random(5)
    bits = ["the", " ", "  ", "\n", "\t", " ", " ", "'", "''", "'s", "'ll", "'l", "'v", "'ve", "'re", "'r", "'d", "'S",
            "l", "e", "1", "²", "Ⅷ", "é", "日本", "😀", "!", "?!", "\0", "<|endoftext|>", "<|endof", "tion", "word", "\r\n", "é"]
    texts = ["", " ", "'", "'l", "'ll", "a ", "\n\n", " 's"] + ["".join(rng.choices(bits, k=rng.randrange(1, 30))) for _ in range(20000)]
    assert counter.count(texts).tolist() == expected(library, texts)


def test_long_runs(library, counter):
    texts = [(run * 50000)[:50000] for run in ("a", "ab", " ", "\n", "7", "'", "'s", "漢字", "banana", "!?", " \n", "=")]
    assert counter.count(texts).tolist() == expected(library, texts)


def test_matches_library_on_documents(library, counter, spark, data_root):
    texts = [r[0] or "" for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("text").collect()]
    assert counter.count(texts).tolist() == expected(library, texts)


def test_forgetting_states_changes_nothing(library, counter):
    counter.forget()
    words = ["unforgettable", "Zwiebelkuchen", "internationalisation"]
    assert [counter.word(w.encode()) for w in words] == expected(library, words)


def test_rows(spark, library, tmp_path):
    rows = [(1, None, 5), (2, "", 5), (3, "An  odd text's end.", 5), (3, "An  odd text's end.", 5), (4, "wörd " * 30000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    want = sorted((i, len((t or "").encode()), len(library.encode(t or "").ids)) for i, t, _ in rows)
    assert sorted(map(tuple, count_tokens(docs, read_tokenizer()).collect())) == want
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = run_token_counts(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert sorted(map(tuple, got.collect())) == [(*w, w[2] > 512) for w in want]
    assert count_tokens(docs.where("doc_id < 0"), read_tokenizer()).count() == 0
