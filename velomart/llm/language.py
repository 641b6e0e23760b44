"""Language identification by a small recurrent network over bytes.

A bidirectional gated recurrent network reads the UTF-8 bytes of a text and gives
every position a probability for each language.  A document's probabilities are
the mean over its letters.  Long texts are read in segments side by side, so each
step of the recurrence is one array operation over thousands of segments.
Training is backpropagation through time in numpy.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.llm.rows import map_texts
from velomart.llm.stored import table
from velomart.llm.words import text_bytes

UNKNOWN = "und"
#: Bytes that the network reads in one go.
SEGMENT = 128
#: Segments read side by side.
WIDTH = 2048

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _folded(raw: np.ndarray) -> np.ndarray:
    """Lower-case bytes: ASCII letters, and the accented capitals that UTF-8 writes after 0xC3."""
    out = _LOWER[raw]
    capital = np.flatnonzero((raw[:-1] == 0xC3) & (raw[1:] >= 0x80) & (raw[1:] <= 0x9E)) + 1
    out[capital] += 0x20
    return out


@dataclass
class Reader:
    """One direction of the network; gates are z (keep), r (reset) and the candidate n."""

    byte_gates: np.ndarray  # (2H, 256)
    byte_new: np.ndarray    # (H, 256)
    gates: np.ndarray       # (2H, H)
    new: np.ndarray         # (H, H)
    out: np.ndarray         # (languages, H)

    @classmethod
    def fresh(cls, hidden: int, languages: int, rng: np.random.Generator) -> Reader:
        def near_zero(*shape, scale):
            return (rng.standard_normal(shape) * scale).astype(np.float32)
        return cls(near_zero(2 * hidden, 256, scale=0.3), near_zero(hidden, 256, scale=0.5),
                   near_zero(2 * hidden, hidden, scale=hidden ** -0.5), near_zero(hidden, hidden, scale=hidden ** -0.5),
                   near_zero(languages, hidden, scale=0.3))

    def weights(self) -> list[np.ndarray]:
        return [self.byte_gates, self.byte_new, self.gates, self.new, self.out]

    def step(self, column: np.ndarray, state: np.ndarray):
        """The next state after one byte of every segment, with what backpropagation needs."""
        hidden = len(state)
        gates = self.byte_gates.take(column, axis=1, mode="clip")
        gates += self.gates @ state
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        keep, reset = gates[:hidden], gates[hidden:]
        recalled = self.new @ state
        fresh = self.byte_new.take(column, axis=1, mode="clip")
        fresh += recalled * reset
        np.tanh(fresh, out=fresh)
        after = state - fresh
        after *= keep
        after += fresh
        return after, (state, keep, reset, recalled, fresh)

    def backward(self, columns: list[np.ndarray], kept: list[tuple], blame: list[np.ndarray]) -> list[np.ndarray]:
        """Gradients of the weights, given the loss gradient of each step's output scores."""
        carried = np.zeros_like(kept[0][0])
        states, afters, all_gates, all_fresh, all_recalled = [], [], [], [], []
        for (state, keep, reset, recalled, fresh), wrong in zip(reversed(kept), reversed(blame)):
            d_after = carried + self.out.T @ wrong
            d_fresh = d_after * (1 - keep) * (1 - fresh * fresh)
            d_gates = np.concatenate([d_after * (state - fresh) * keep * (1 - keep),
                                      d_fresh * recalled * reset * (1 - reset)])
            d_recalled = d_fresh * reset
            carried = d_after * keep + self.gates.T @ d_gates + self.new.T @ d_recalled
            for all_steps, one in ((states, state), (afters, keep * state + (1 - keep) * fresh), (all_gates, d_gates),
                                   (all_fresh, d_fresh), (all_recalled, d_recalled)):
                all_steps.append(one)
        read = np.concatenate(columns[::-1])
        states, afters, d_gates, d_fresh, d_recalled, wrong = (
            np.concatenate(x, axis=1) for x in (states, afters, all_gates, all_fresh, all_recalled, blame[::-1]))
        by_byte = [np.array([np.bincount(read, weights=row, minlength=256) for row in part]) for part in (d_gates, d_fresh)]
        return [*by_byte, d_gates @ states.T, d_recalled @ states.T, wrong @ afters.T]


@dataclass
class LanguageModel:
    languages: list[str]
    ahead: Reader
    back: Reader
    bias: np.ndarray  # (languages, 1)

    def position_scores(self, text: np.ndarray) -> np.ndarray:
        """Scores before the softmax by byte position, language and segment, for bytes of (position, segment)."""
        length, width = text.shape
        text = text.astype(np.intp)
        scores = np.empty((length, len(self.languages), width), dtype=np.float32)
        for reader, order in ((self.ahead, range(length)), (self.back, range(length - 1, -1, -1))):
            state = np.zeros((reader.new.shape[0], width), dtype=np.float32)
            for t in order:
                state, _ = reader.step(text[t], state)
                if reader is self.ahead:
                    np.matmul(reader.out, state, out=scores[t])
                else:
                    scores[t] += reader.out @ state
        scores += self.bias
        return scores

    def document_probabilities(self, raw: np.ndarray, borders: np.ndarray) -> np.ndarray:
        """Mean language probabilities over the letters of each text; zeros where a text has none."""
        lengths = np.diff(borders)
        pieces = -(-lengths // SEGMENT)
        owner = np.repeat(np.arange(len(lengths)), pieces)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = borders[owner] + nth * SEGMENT
        sizes = np.minimum(SEGMENT, borders[owner + 1] - starts)
        folded = np.append(_folded(raw), np.zeros(SEGMENT, np.uint8))
        total = np.zeros((len(self.languages), len(lengths)))
        letters = np.zeros(len(lengths))
        for i in range(0, len(owner), WIDTH):
            chosen = slice(i, i + WIDTH)
            offsets = np.arange(min(SEGMENT, sizes[chosen].max()))[:, None]
            inside = offsets < sizes[chosen]
            text = np.where(inside, folded[starts[chosen] + offsets], 32)
            counted = _LETTER[text].astype(np.float32)
            odds = self.position_scores(text)
            odds -= odds.max(axis=1, keepdims=True)
            np.exp(odds, out=odds)
            odds *= (counted / odds.sum(axis=1))[:, None]
            for language, sums in enumerate(odds.sum(axis=0)):
                total[language] += np.bincount(owner[chosen], weights=sums, minlength=len(lengths))
            letters += np.bincount(owner[chosen], weights=counted.sum(axis=0), minlength=len(lengths))
        return (total / np.maximum(letters, 1)).T


def train(texts: list[bytes], languages: list[str], hidden: int = 8, length: int = 64, batch: int = 256,
          steps: int = 280, rate: float = 0.02, seed: int = 7) -> LanguageModel:
    """Fit the network on windows drawn evenly over languages, texts and places in a text."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    model = LanguageModel(names, Reader.fresh(hidden, len(names), rng), Reader.fresh(hidden, len(names), rng),
                          np.zeros((len(names), 1), dtype=np.float32))
    folded = [_folded(np.frombuffer(t, dtype=np.uint8)) for t in texts]
    by_language = [np.array([i for i, x in enumerate(languages) if x == name and len(folded[i])]) for name in names]
    usable = [i for i, own in enumerate(by_language) if len(own)]
    if len(names) < 2 or not usable:
        return model
    weights = [*model.ahead.weights(), *model.back.weights(), model.bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        truth = rng.choice(usable, batch)
        text = np.full((length, batch), 32, dtype=np.uint8)
        for j, language in enumerate(truth):
            own = folded[rng.choice(by_language[language])]
            at = int(rng.integers(0, max(1, len(own) - length // 2)))
            window = own[at:at + length]
            text[:len(window), j] = window
        for w, g, m, v in zip(weights, _gradients(model, text, truth), first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)
    return model


def _gradients(model: LanguageModel, text: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy over all letters, by backpropagation through time."""
    length, width = text.shape
    scores = np.zeros((length, len(model.languages), width), dtype=np.float32) + model.bias
    runs = []
    for reader, order in ((model.ahead, range(length)), (model.back, range(length - 1, -1, -1))):
        state, kept = np.zeros((reader.new.shape[0], width), dtype=np.float32), []
        for t in order:
            state, trace = reader.step(text[t], state)
            kept.append(trace)
            scores[t] += reader.out @ state
        runs.append((reader, list(order), kept))
    scores -= scores.max(axis=1, keepdims=True)
    odds = np.exp(scores)
    odds /= odds.sum(axis=1, keepdims=True)
    odds[:, truth, np.arange(width)] -= 1
    counted = _LETTER[text].astype(np.float32)
    odds *= (counted / max(1.0, counted.sum()))[:, None]
    out = []
    for reader, order, kept in runs:
        out += reader.backward([text[t] for t in order], kept, [odds[t] for t in order])
    return [*out, odds.sum(axis=(0, 2))[:, None]]


def fit_language_model(docs: DataFrame, texts_per_language: int = 400, window: int = 2000) -> LanguageModel:
    """Train on a sample of the documents with a known ``lang``; every such language is learned.

    The sample takes about ``texts_per_language`` documents of each language by a hash
    of ``doc_id``.  Of each text it takes a ``window`` of so many characters that starts at a
    hashed place, so all parts of long texts are drawn from.  Without any labelled text, the
    model knows no language.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    counts = known.groupBy("lang").count().orderBy("lang").collect()
    if not counts:
        return train([], [])
    share = F.create_map(*[F.lit(x) for r in counts for x in (r[0], min(1.0, texts_per_language / r[1]))])
    dice = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    place = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - window, F.lit(1))).cast("int") + 1
    rows = (known.where(dice < F.try_element_at(share, F.col("lang")))
            .select("doc_id", "lang", F.substring("text", place, F.lit(window)).alias("text"))
            .limit(2 * texts_per_language * len(counts)).collect())
    rows.sort(key=lambda r: (r.lang, r.doc_id, r.text))
    return train([r.text.encode() for r in rows], [r.lang for r in rows])


def identify_language(docs: DataFrame, model: LanguageModel, returned: Iterable[str] = ("doc_id",),
                      names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """The ``returned`` columns with ``lang_pred`` and ``score``, or other ``names``, for each whole ``text``.

    A NULL text, or one without a letter of any script, is ``und`` with score 0, as is
    every text if the model knows no language.  Repeated rows stay; an empty table gives
    an empty result.
    """
    def predict(part: pa.RecordBatch) -> list[pa.Array]:
        raw, borders = text_bytes(part.column("text"))
        if not model.languages or not len(raw):
            return [pa.array([UNKNOWN] * part.num_rows), pa.array(np.zeros(part.num_rows))]
        odds = model.document_probabilities(raw, borders)
        score = np.minimum(odds.max(axis=1), 1.0)
        for i in np.flatnonzero(score):
            if not _has_letter(raw[borders[i]:borders[i + 1]]):
                score[i] = 0.0
        best = [model.languages[i] if s else UNKNOWN for i, s in zip(odds.argmax(axis=1), score)]
        return [pa.array(best), pa.array(score)]
    return map_texts(docs, predict, f"`{names[0]}` string, `{names[1]}` double", returned)


def _has_letter(raw: np.ndarray) -> bool:
    if (_LETTER[raw[:4096]] & (raw[:4096] < 128)).any():
        return True
    return any(c.isalpha() for c in raw.tobytes().decode())


def run_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each of the ``documents``, learned from three quarters of them."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_language_model(docs.where(~held_out))
    found = identify_language(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
