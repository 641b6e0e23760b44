"""SentencePiece encoding and decoding of whole texts, without the library's encoder.

Byte-pair encoding merges neighbouring symbols, best-scored piece first.  Its
result can be found from left to right: every prefix of a word has exactly one
possible last token.  A token that ends at a position is that last token if it
starts the word, or if it may follow the last token of the prefix before it.  An
automaton over all pieces yields the tokens that end at each position, and a
remembered test says whether two tokens may stand side by side.  The token ids
are then read backwards from the end of the word.

No piece holds a blank after another character, so the blanks of a text cut it
into words that are encoded alone.  Frequent words are remembered.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velomart.llm.rows import map_texts
from velomart.llm.stored import table

BLANK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Words remembered by one Python process, twice: when they are full, the ones used since the last time stay.
REMEMBERED_WORDS = 300_000


class _Words(dict):
    """Token ids, as int32 bytes, by word; a missing word is encoded on the way."""

    def __init__(self, encode):
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word) or self.encode(word)
        if len(word) <= 64:
            if len(self) >= REMEMBERED_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = found
        return found


class Decoder:
    """Texts of token ids."""

    def __init__(self, model: bytes):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_first = pieces.piece_to_id("<0x00>")
        self.content = [bytes([int(piece[3:5], 16)]) if pieces.is_byte(i)
                        else b"" if pieces.is_control(i) or pieces.is_unknown(i) else piece.replace(BLANK, " ").encode()
                        for i, piece in enumerate(map(pieces.id_to_piece, range(pieces.vocab_size())))]

    def decode(self, ids: list[int]) -> str:
        """The text of some ids, without the blank put before the first word; each invalid byte becomes U+FFFD."""
        text = b"".join(map(self.content.__getitem__, ids))
        if text[:1] == b" ":
            first = next(i for i in ids if self.content[i])
            if not self.bytes_first <= first < self.bytes_first + 256:
                text = text[1:]
        try:
            return text.decode()
        except UnicodeDecodeError:
            return _lenient(text)


class Encoder:
    """Token ids of texts, for one byte-pair model with byte fallback."""

    def __init__(self, model: bytes):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_first = pieces.piece_to_id("<0x00>")
        self.end = pieces.eos_id()
        normal = [i for i in range(pieces.vocab_size())
                  if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i))]
        self.ids = {pieces.id_to_piece(i): i for i in normal}
        self.score = {piece: pieces.get_score(i) for piece, i in self.ids.items()}
        if any(BLANK in piece.lstrip(BLANK) for piece in self.ids):
            raise ValueError("the model has pieces with a blank inside, so words cannot be encoded alone")
        self.packed = {piece: np.int32(i).tobytes() for piece, i in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1 and self.merge(piece) == [piece]:
                self.automaton.add_word(piece, (piece, len(piece)))
        self.automaton.make_automaton()
        #: Neighbouring characters that some piece holds; others never merge.
        self.neighbours = {piece[i:i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        self.follows: dict[tuple[str, str], bool] = {}
        self.words = _Words(self._encode_word)  # both are emptied by forget()
        self.longest_blank = max(len(piece) for piece in self.ids if set(piece) == {BLANK})
        self.blank_runs = {}

    def forget(self) -> None:
        """Drop all remembered words and tests."""
        self.follows.clear()
        self.words.clear()
        self.words.older = {}

    def merge(self, text: str) -> list[str]:
        """Byte-pair encoding by its definition: merge the best pair, the leftmost of equals, until none is left."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.score.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _may_follow(self, left: str, right: str) -> bool:
        if len(self.follows) >= 1_000_000:
            self.follows.clear()
        known = self.follows[left, right] = self.merge(left + right) == [left, right]
        return known

    def tokens(self, word: str) -> list[str]:
        """Tokens of a word that has no blank but a leading one."""
        last = list(word)  # the last token of each prefix; a single character unless a longer one fits
        known, done = self.follows.get, -1
        for end, (piece, size) in self.automaton.iter(word):
            if end == done:
                continue
            if size > end:
                last[end], done = piece, end
            else:
                before = last[end - size]
                fits = known((before, piece))
                if fits or fits is None and self._may_follow(before, piece):
                    last[end], done = piece, end
        found, end = [], len(word) - 1
        while end >= 0:
            found.append(last[end])
            end -= len(last[end])
        return found[::-1]

    def _to_ids(self, tokens: list[str]) -> list[int]:
        out = []
        for token in tokens:
            known = self.ids.get(token)
            out += [known] if known is not None else [self.bytes_first + b for b in token.encode()]
        return out

    def _packed(self, tokens: list[str]) -> bytes:
        """Ids of tokens as int32 bytes."""
        try:
            return b"".join([self.packed[token] for token in tokens])
        except KeyError:
            return np.array(self._to_ids(tokens), dtype=np.int32).tobytes()

    def _encode_word(self, word: str) -> bytes:
        end = len(word)
        while end > 1 and word[end - 2:end] not in self.neighbours:
            end -= 1
        if end < len(word):  # mostly a word and its punctuation
            return self.words[word[:end]] + self._packed(list(word[end:]))
        return self._packed(self.tokens(BLANK + word))

    def _blanks(self, count: int) -> list[str]:
        """Tokens of a run of blanks: all its merges score alike, so it is eaten from the left in the longest piece."""
        longest = self.longest_blank
        rest = count % longest
        if rest not in self.blank_runs:
            self.blank_runs[rest] = self.merge(BLANK * rest)
        return [BLANK * longest] * (count // longest) + self.blank_runs[rest]

    def encode(self, text: str) -> np.ndarray:
        """All ids of a text and the end id.  A blank is put before the first word, unless the text is empty."""
        if not text:
            return np.array([self.end], dtype=np.int32)
        words = text.replace(BLANK, " ").split(" ")
        if "" not in words:
            found = map(self.words.__getitem__, words)
        else:
            found, run = [], 0
            for word in words:
                if word:
                    own = self.words[word]
                    if run:  # the blank before the word belongs to the run unless the word has merged it
                        alone = int(np.frombuffer(own, dtype=np.int32, count=1)[0]) == self.ids[BLANK]
                        found.append(self._packed(self._blanks(run + alone)))
                        own = own[4:] if alone else own
                    found.append(own)
                    run = 0
                else:
                    run += 1
            if run:
                found.append(self._packed(self._blanks(run)))
        return np.append(np.frombuffer(b"".join(found), dtype=np.int32), np.int32(self.end))


def _lenient(text: bytes) -> str:
    out = []
    while text:
        try:
            out.append(text.decode())
            break
        except UnicodeDecodeError as bad:
            out.append(text[:bad.start].decode() + "�")
            text = text[bad.start + 1:]
    return "".join(out)


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> Encoder:
    return Encoder(model)


@lru_cache(maxsize=1)
def _decoder(model: bytes) -> Decoder:
    return Decoder(model)


def read_model(folder: str | None = None) -> bytes:
    """The model file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, returned: Iterable[str] = ("doc_id",)) -> DataFrame:
    """The ``returned`` columns with ``ids``, the token ids of each whole ``text`` and an end id.

    A NULL or empty text has the end id only.  Rows are neither merged nor reordered, and an
    empty table gives an empty result.
    """
    def encode(part: pa.RecordBatch) -> list[pa.Array]:
        found = [_encoder(model).encode(text or "") for text in part.column("text").to_pylist()]
        borders = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return [pa.ListArray.from_arrays(pa.array(borders), pa.array(np.concatenate(found)))]
    return map_texts(docs, encode, "ids array<int>", returned, after=lambda: _encoder(model).forget())


def tokenize_texts(docs: DataFrame, model: bytes, returned: Iterable[str] = ("doc_id",)) -> DataFrame:
    """Like ``encode_texts``, with ``reversible``: whether the ids decode to the very text.

    Both ways run in one Python process, which takes half the memory of two steps.
    """
    def encode(part: pa.RecordBatch) -> list[pa.Array]:
        texts = [text or "" for text in part.column("text").to_pylist()]
        found = [_encoder(model).encode(text) for text in texts]
        same = [_decoder(model).decode(ids.tolist()) == text for ids, text in zip(found, texts)]
        borders = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return [pa.ListArray.from_arrays(pa.array(borders), pa.array(np.concatenate(found))), pa.array(same)]
    return map_texts(docs, encode, "ids array<int>, reversible boolean", returned, after=lambda: _encoder(model).forget())


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``text``, the text that ``ids`` stand for; NULL ids give an empty text."""
    source = encoded.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _decoder(model).decode
        for batch in batches:
            ids = batch.column("ids").fill_null([]) if batch.column("ids").null_count else batch.column("ids")
            borders, ids = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False)
            texts = [decode(ids[a:b].tolist()) for a, b in zip(borders, borders[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"])
    return source.mapInArrow(run, T.StructType([*source.schema, T.StructField("text", T.StringType())]))


def run_piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of ``documents`` with digests of the ids and of the text decoded from them."""
    model = read_model()
    back = decode_ids(encode_texts(table(spark, tables_dir, "documents"), model), model)
    return back.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2(F.col("text"), 256).alias("decoded_sha256"))
