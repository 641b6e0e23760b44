"""Encoding and decoding against the sentencepiece library."""

import hashlib
import random

import pytest
import sentencepiece

from velomart.llm.pieces import Decoder, Encoder, decode_ids, encode_texts, read_model, run_piece_round_trip


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=read_model())


@pytest.fixture(scope="module")
def pieces():
    return Encoder(read_model())


@pytest.fixture(scope="module")
def decoder():
    return Decoder(read_model())


def odd_texts():
    rng = random.Random(2)
    bits = ["the", "tion", " ", "  ", " " * 15, " " * 16, " " * 17, "\n", "\t", "▁", "é", "ß", "日本", "𝔘", "\x00", "a", "er",
            "Word", "don't", "1234", "<s>", "</s>", "<0x0A>", "�", "\r\n", "\u00a0", "***", "ing", "é"]
    texts = ["", " ", "▁", "a", " a", "a ", "<unk>"] + [" " * n + "b" for n in range(70)] + [" " * n for n in range(70)]
    texts += [" " * n + "𝔘" for n in range(40)]
    return texts + ["".join(rng.choices(bits, k=rng.randrange(1, 25))) for _ in range(5000)]


def test_matches_library(library, pieces, decoder):
    for text in odd_texts():
        ids = pieces.encode(text).tolist()
        assert ids == library.encode(text, add_eos=True), repr(text)
        assert decoder.decode(ids) == library.decode(ids), repr(text)


def test_long_runs_without_blanks(library, pieces, decoder):
    runs = ["\n", "\t", "7", "12", "00", "😀🚲", "日本語の文章", "漢", "\n\t", "x\n"]
    for text in [(run * 5000)[:5000] for run in runs] + ["word" + "!" * 5000, "a " + "\n" * 5000 + " b"]:
        ids = pieces.encode(text).tolist()
        assert ids == library.encode(text, add_eos=True), repr(text[:10])
        assert decoder.decode(ids) == text


def test_matches_library_on_documents(library, pieces, spark, data_root):
    for text, in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("text").collect():
        assert pieces.encode(text).tolist() == library.encode(text, add_eos=True)


def test_decodes_any_ids(library, decoder):
    rng = random.Random(3)
    for _ in range(3000):
        ids = [rng.choice([rng.randrange(32000), rng.randrange(3, 259)]) for _ in range(rng.randrange(0, 8))]
        assert decoder.decode(ids) == library.decode(ids), ids


def test_rows(spark, library, tmp_path):
    rows = [(1, None, 0), (2, "", 0), (3, "An  odd text.", 0), (3, "An  odd text.", 0), (4, "wörd " * 20000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = sorted((r.doc_id, r.ids, r.text) for r in decode_ids(encode_texts(docs, read_model()), read_model()).collect())
    assert got == sorted((i, library.encode(t or "", add_eos=True), t or "") for i, t, _ in rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    report = {r.doc_id: r for r in run_piece_round_trip(spark, str(tmp_path)).collect()}
    ids = library.encode("An  odd text.", add_eos=True)
    assert tuple(report[3])[1:] == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                                    hashlib.sha256(b"An  odd text.").hexdigest())
    assert encode_texts(docs.where("doc_id < 0"), read_model()).count() == 0
