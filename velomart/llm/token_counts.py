"""Token counts of whole texts by transducers compiled from a byte-level BPE tokenizer.

Counting needs no token ids, so two deterministic transducers do it.

The first reads characters and marks where the tokenizer's pattern starts a new word.  It has
a dozen states.  A batch of texts is cut into chunks of equal length, and each chunk yields its
state map: the state after it for every state before it.  State maps compose, so a parallel
prefix scan over them gives every chunk its true entry state, and all chunks are then read side
by side.  One very long text is thus as fast as many short ones.

The second reads the bytes of one word.  Each of its transitions is annotated with the number of
tokens that the byte adds to the encoding of what has been read; a merge takes tokens back, so the
number can be negative.  A state holds the ends of the word that a longer token may still take in,
each with the token before it.  States are compiled when a word first reaches them.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from velomart.llm.rows import map_texts
from velomart.llm.stored import table

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Tokens that fit into the context of the model to be trained.
CONTEXT_TOKENS = 512
#: Characters of a chunk.
CHUNK = 128
#: Compiled states and counted words that one Python process remembers.
REMEMBERED_STATES, REMEMBERED_WORDS = 200_000, 400_000

# Classes of characters.  The letters that end a contraction after an apostrophe have their own.
UNSEEN, WHITE, BLANK, LETTER, NUMBER, OTHER, APOSTROPHE, SDMT, L, VR, E, TEXT_START = range(12)
_LETTERS = {LETTER, SDMT, L, VR, E}
# States: what the word read last looks like so far.
(START, IN_LETTERS, IN_NUMBER, IN_OTHER, ONE_BLANK, ONE_WHITE, WHITES_BLANK, WHITES, QUOTE, QUOTE_L, QUOTE_VR,
 STATES) = range(12)
#: A word starts at this character, or at the one before it.
HERE, BEFORE = 1, 2


def _first(kind: int) -> int:
    """The state after the first character of a word."""
    if kind in _LETTERS:
        return IN_LETTERS
    return {NUMBER: IN_NUMBER, BLANK: ONE_BLANK, WHITE: ONE_WHITE, APOSTROPHE: QUOTE, TEXT_START: START}.get(kind, IN_OTHER)


def _move(state: int, kind: int) -> tuple[int, int]:
    """The next state and the word starts found, after the pattern of byte-level tokenizers:
    's 't 're 've 'm 'll 'd, then runs of letters, of numbers and of other characters, each with
    one blank before it, then white space, whose last character is left to the word after it."""
    run = IN_LETTERS if kind in _LETTERS else {NUMBER: IN_NUMBER, OTHER: IN_OTHER, APOSTROPHE: IN_OTHER, UNSEEN: IN_OTHER}.get(kind)
    if kind != TEXT_START:
        if state in (IN_LETTERS, IN_NUMBER, IN_OTHER) and run == state or state == ONE_BLANK and run is not None:
            return run, 0
        if state in (ONE_BLANK, ONE_WHITE, WHITES_BLANK, WHITES) and kind in (WHITE, BLANK):
            return WHITES_BLANK if kind == BLANK else WHITES, 0
        if state == WHITES_BLANK:
            return run, BEFORE
        if state == WHITES:
            return _first(kind), BEFORE | HERE
        if state == QUOTE and kind in (OTHER, APOSTROPHE):
            return IN_OTHER, 0
        if state == QUOTE and kind in (SDMT, L, VR):
            return {SDMT: START, L: QUOTE_L, VR: QUOTE_VR}[kind], 0
        if (state, kind) in ((QUOTE_L, L), (QUOTE_VR, E)):
            return START, 0
    if state in (QUOTE_L, QUOTE_VR):  # no contraction: the letter after the apostrophe starts a word
        return (IN_LETTERS, BEFORE) if run == IN_LETTERS else (_first(kind), BEFORE | HERE)
    return _first(kind), HERE


_MOVES = np.array([[_move(state, kind) for kind in range(12)] for state in range(STATES)], dtype=np.uint8)
_NEXT, _FOUND = (np.ascontiguousarray(_MOVES[:, :, i]).ravel() for i in (0, 1))


def word_starts(kinds: np.ndarray) -> np.ndarray:
    """Positions at which words start, for the character classes of texts that each follow a TEXT_START."""
    chunks = -(-len(kinds) // CHUNK)
    grid = np.full(chunks * CHUNK, TEXT_START, dtype=np.uint8)
    grid[:len(kinds)] = kinds
    grid = np.ascontiguousarray(grid.reshape(chunks, CHUNK).T)
    maps = np.repeat(np.arange(STATES, dtype=np.uint8)[:, None], chunks, axis=1)
    for column in grid:
        maps = _NEXT.take(maps * np.uint8(12) + column)
    reach = 1
    while reach < chunks:  # each map takes in the maps of as many chunks again
        later = maps[maps[:, :-reach], np.arange(reach, chunks)]
        maps = np.concatenate([maps[:, :reach], later], axis=1)
        reach *= 2
    state = np.append(np.uint8(START), maps[START, :-1])
    found = np.empty_like(grid)
    for column, out in zip(grid, found):
        at = state * np.uint8(12) + column
        _FOUND.take(at, out=out)
        state = _NEXT.take(at)
    found = found.T.ravel()[:len(kinds)]
    starts = (found & HERE).astype(bool)
    starts[:-1] |= (found[1:] & BEFORE).astype(bool)
    return np.flatnonzero(starts)


class State(dict):
    """Transitions by byte: the next state and the tokens that the byte adds.

    ``pending`` has a row for each end of the word with which a token may start: the bytes so far, the
    token before them, and how many tokens fewer there are before them than in the whole word.
    """

    def __init__(self, pending: tuple):
        super().__init__()
        self.pending = pending


class Words(dict):
    """Token counts by word; a missing word is counted."""

    def __init__(self, count):
        super().__init__()
        self.count = count

    def __missing__(self, word: str) -> int:
        found = self.count(word.encode())
        if len(word) <= 64:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = found
        return found


class Counter:
    """Token counts for one tokenizer file."""

    def __init__(self, file: bytes):
        spec = json.loads(file)
        model, cut = spec["model"], spec["pre_tokenizer"] or {}
        plain = model["type"] == "BPE" and not (model.get("ignore_merges") or model.get("dropout"))
        if not plain or spec["normalizer"] or cut.get("type") != "ByteLevel" or cut["add_prefix_space"] or not cut["use_regex"]:
            raise ValueError("not a plain byte-level BPE tokenizer")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that depend on the text around them are not supported")
        added = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, added))) if added else None
        # The file writes printable Latin-1 bytes as themselves and numbers the others from U+0100 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        as_byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        raw = {token: bytes(as_byte[c] for c in token) for token in model["vocab"]
               if all(c in as_byte for c in token)}
        self.tokens = set(raw.values())
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.rank = {(raw[a], raw[b]): i for i, (a, b) in enumerate(pairs)}
        self.starts = {token[:i] for token in self.tokens for i in range(1, len(token) + 1)}
        self.kinds = np.zeros(0x110000, dtype=np.uint8)
        for letters, kind in (("sdmt", SDMT), ("l", L), ("vr", VR), ("e", E), ("'", APOSTROPHE), (" ", BLANK)):
            self.kinds[[ord(c) for c in letters]] = kind
        self.words, self.states = Words(self.word), {}
        self.forget()

    def forget(self) -> None:
        """Drop all compiled states."""
        for state in self.states.values():
            state.clear()  # states refer to each other
        self.states, self.fits = {}, {}
        self.start = self._state(((b"", None, 0),))

    def _state(self, pending: tuple) -> State:
        return self.states.setdefault(pending, State(pending))

    def merged(self, text: bytes) -> list[bytes]:
        """Byte-pair encoding by its definition: merge the pair of lowest rank, the leftmost of equals, until none is left."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, at = min((self.rank.get(pair, len(self.rank)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.rank):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _may_follow(self, before: bytes | None, token: bytes) -> bool:
        known = self.fits.get((before, token))
        if known is None:
            known = self.fits[before, token] = self.merged((before or b"") + token) == [before, token][before is None:]
        return known

    def _compile(self, state: State, byte: int) -> tuple[State, int]:
        """Add a transition.  Exactly one token can be the last one of what has been read."""
        longer = [(read + bytes([byte]), before, fewer) for read, before, fewer in state.pending]
        last, added = next((read, 1 - fewer) for read, before, fewer in longer
                           if read in self.tokens and self._may_follow(before, read))
        open_ends = [(read, before, fewer + added) for read, before, fewer in longer if read in self.starts]
        state[byte] = arc = self._state((*open_ends, (b"", last, 0))), added
        return arc

    def word(self, word: bytes) -> int:
        """Tokens of one word."""
        state, total = self.start, 0
        for byte in word:
            arc = state.get(byte) or self._compile(state, byte)
            state = arc[0]
            total += arc[1]
        if len(self.states) > REMEMBERED_STATES or len(self.fits) > 5 * REMEMBERED_STATES:
            self.forget()
        return total

    def _classify(self, codes: np.ndarray) -> None:
        """Ask the library for the classes of new characters: which run of letters, numbers or others do they join?"""
        chars = [chr(c) for c in np.unique(codes)]
        kinds = np.full(len(chars), WHITE, dtype=np.uint8)
        for run, kind in (("a", LETTER), ("1", NUMBER), ("!", OTHER)):
            cuts = ByteLevel(add_prefix_space=False).pre_tokenize_str("".join(f"{run}{c}\n\n" for c in chars))
            starts = {start for _, (start, _) in cuts}
            kinds[[4 * i + 1 not in starts for i in range(len(chars))]] = kind
        self.kinds[[ord(c) for c in chars]] = kinds

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; strings of added tokens count as one each, wherever they stand."""
        parts, owner, extra = texts, np.arange(len(texts)), np.zeros(len(texts), dtype=np.int64)
        if self.added and any(map(self.added.search, texts)):
            split = [self.added.split(text) for text in texts]
            extra = np.array([len(s) - 1 for s in split], dtype=np.int64)
            parts, owner = [p for s in split for p in s], np.repeat(owner, extra + 1)
        joined = "".join(["\0" + part for part in parts])
        codes = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
        kinds = self.kinds[codes]
        if not kinds.all():
            self._classify(codes[kinds == UNSEEN])
            kinds = self.kinds[codes]
        heads = np.cumsum([0, *(len(part) + 1 for part in parts)])[:-1]
        kinds[heads] = TEXT_START
        starts = word_starts(kinds)
        words = map(joined.__getitem__, map(slice, starts.tolist(), [*starts[1:].tolist(), None]))
        counts = np.fromiter(map(self.words.__getitem__, words), dtype=np.int64, count=len(starts))
        first = np.searchsorted(starts, heads)
        counts[first] = 0
        sums = np.add.reduceat(counts, first)
        return extra + np.bincount(owner, weights=sums, minlength=len(texts)).astype(np.int64)


@lru_cache(maxsize=1)
def _counter(file: bytes) -> Counter:
    return Counter(file)


def read_tokenizer(folder: str | None = None) -> bytes:
    """The tokenizer file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as file:
        return file.read()


def count_tokens(docs: DataFrame, tokenizer: bytes, returned: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``returned`` columns with ``n_bytes`` and ``n_tokens`` of each whole ``text``.

    A NULL or empty text has no bytes and no tokens.  Rows are neither merged nor reordered, other
    columns are ignored, and an empty table gives an empty result.
    """
    def count(part: pa.RecordBatch) -> list[pa.Array]:
        texts = [text or "" for text in part.column("text").to_pylist()]
        return [pa.array([len(text.encode()) for text in texts], pa.int64()), pa.array(_counter(tokenizer).count(texts))]
    return map_texts(docs, count, "n_bytes long, n_tokens long", returned)


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of the ``documents``, and which of them exceed the context of 512 tokens."""
    counted = count_tokens(table(spark, tables_dir, "documents"), read_tokenizer())
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
