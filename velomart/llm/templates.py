"""Benchmark questions hidden in documents, also with other numbers, names or units.

Texts become templates: numbers, names in the middle of a sentence, and units after
a number are replaced by a placeholder of their type.  Windows of template words are
joined by hash.  Windows with few plain words are too common for that; the words between
the other windows are compared one by one.  A run of matching words is a leak if every slot of
the question is filled consistently: one value always became the same value in the document.

A question without a window of enough plain words, such as a short one, is found by its exact
words, as its template would fit unrelated texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.llm.stored import Workspace, table
from velomart.llm.words import PUNCTUATION, hash_words, mix, slices, text_bytes, word_spans

#: Words in a window; a shorter question is one exact window of its own length.
WINDOW = 8
#: Words of a joined window that must not be placeholders.
PLAIN_WORDS = 4
#: Consecutive words that make a leak; of a shorter question, all of them.
LEAK_WORDS = 13
#: Bits of the map of question windows that is sent to the executors: 2 MiB for any number of questions.
MAP_BITS = 24

UNITS = ("percent km m cm mm miles mile meters metres feet foot inches inch kg g mg grams pounds ounces liters litres ml "
         "gallons hours hour minutes minute seconds second days day weeks week months month years year dollars dollar "
         "cents euros euro degrees mph kmh watts volts joules newtons").split()

_WORD, _NUMBER, _NAME, _UNIT = range(4)
_MARKS = mix(np.arange(1, 5, dtype=np.uint64))
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True
_CAPITAL = np.zeros(256, dtype=bool)
_CAPITAL[65:91] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[[ord(c) for c in ".!?:\n\r\"'(*-|"]] = True


def _unit_hashes() -> np.ndarray:
    raw, borders = text_bytes(pa.array(UNITS))
    return np.sort(hash_words(raw, *word_spans(raw, borders)))


_UNIT_HASHES = _unit_hashes()


def template_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template word hashes, slot values (0 for plain words), kinds, and the n + 1 borders of the texts."""
    raw, borders = text_bytes(column)
    starts, ends = word_spans(raw, borders, PUNCTUATION)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int8), np.zeros(len(borders), np.int64)
    values = hash_words(raw, starts, ends)
    text = np.searchsorted(borders, starts, side="right")
    follows = np.append(False, text[1:] == text[:-1])  # another word of the text stands before
    kinds = np.zeros(len(starts), dtype=np.int8)
    kinds[_DIGIT[raw[starts]]] = _NUMBER
    kinds[np.append(False, kinds[:-1] == _NUMBER) & follows & (kinds == _WORD) & np.isin(values, _UNIT_HASHES)] = _UNIT
    # A capital makes a name unless a sentence starts: one or two bytes back there is a full stop or the like.
    started = ~follows | _STOP[raw[np.maximum(starts - 1, 0)]] | _STOP[raw[np.maximum(starts - 2, 0)]]
    shouted = (ends - starts > 1) & _CAPITAL[raw[np.minimum(starts + 1, len(raw) - 1)]]
    kinds[_CAPITAL[raw[starts]] & ~started & ~shouted & (kinds == _WORD)] = _NAME
    # Neighbours of one slot type fill one slot: "1,000" or a first and a last name.
    first = ~follows | (kinds == _WORD) | np.append(True, kinds[1:] != kinds[:-1])
    heads = np.flatnonzero(first)
    filled = np.add.reduceat(values * np.where(first, np.uint64(1), np.uint64(3)), heads)
    kinds = kinds[heads]
    words = np.where(kinds == _WORD, values[heads], _MARKS[kinds])
    return words, np.where(kinds == _WORD, np.uint64(0), filled), kinds, np.searchsorted(text[heads], np.arange(1, len(borders) + 1))


class Windows:
    """The windows of some texts that have enough plain words, and the template words around them."""

    def __init__(self, column: pa.Array):
        self.words, self.filled, kinds, borders = template_words(column)
        n = max(0, len(self.words) - WINDOW + 1)
        hashes, plain = np.zeros(n, dtype=np.uint64), np.zeros(n, dtype=np.int8)
        for i in range(WINDOW):
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + self.words[i:n + i]
            plain += kinds[i:n + i] == _WORD
        owner = np.repeat(np.arange(len(borders) - 1), np.diff(borders))
        self.at = np.flatnonzero((plain >= PLAIN_WORDS) & (owner[:n] == owner[WINDOW - 1:]) if n else plain)
        self.hashes, self.owner = mix(hashes[self.at]), owner[self.at]
        first, end = borders[self.owner], borders[self.owner + 1]
        self.place = self.at - first
        #: Words before and after a window up to where the next window of the text would hold them all.
        self.before = self.at - np.maximum(np.append(-1, self.at[:-1])[:len(self.at)], first - 1) - 1
        self.after = np.minimum(np.append(self.at[1:], len(self.words))[:len(self.at)], end - WINDOW + 1) - self.at - 1

    def around(self, chosen: np.ndarray, reach: int | None = None) -> list[pa.Array]:
        """The words before, inside and after some windows, at most ``reach`` before and after."""
        at, before, after = self.at[chosen], self.before[chosen], self.after[chosen]
        if reach is not None:
            before, after = np.minimum(before, reach), np.minimum(after, reach)
        return [self.stretches(at - 1, before, -1), self.stretches(at, np.full(len(at), WINDOW)), self.stretches(at + WINDOW, after)]

    def stretches(self, starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> pa.Array:
        """Lists of template words and slot values, read forwards or backwards from each start."""
        borders = np.append(0, np.cumsum(sizes))
        at = np.repeat(starts, sizes) + step * (np.arange(borders[-1]) - np.repeat(borders[:-1], sizes))
        words = pa.StructArray.from_arrays([pa.array(x[at].view(np.int64)) for x in (self.words, self.filled)], fields=list(_WORDS))
        return pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), words)


class ExactWindows:
    """The words of some texts as they are, for windows of any size."""

    def __init__(self, column: pa.Array):
        raw, borders = text_bytes(column)
        starts, ends = word_spans(raw, borders, PUNCTUATION)
        self.words, self.borders = hash_words(raw, starts, ends), np.searchsorted(starts, borders)
        self.owner = np.repeat(np.arange(len(column)), np.diff(self.borders))

    def of_size(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and start of every window of some words; the hash differs from that of any other kind of window."""
        n = max(0, len(self.words) - size + 1)
        hashes = np.full(n, size, dtype=np.uint64)
        for i in range(size):
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + self.words[i:n + i]
        at = np.flatnonzero(self.owner[:n] == self.owner[size - 1:]) if n else np.zeros(0, np.int64)
        return mix(hashes[at]), at


_ROWS = ("id long, signature long, place int, size int, exact boolean, before array<struct<word: long, slot: long>>, "
         "inside array<struct<word: long, slot: long>>, after array<struct<word: long, slot: long>>")
_WORDS = pa.struct([("word", pa.int64()), ("slot", pa.int64())])


_SCHEMA = pa.schema([("id", pa.int64()), ("signature", pa.int64()), ("place", pa.int32()), ("size", pa.int32()), ("exact", pa.bool_()),
                     *((name, pa.list_(_WORDS)) for name in ("before", "inside", "after"))])


def _batch(ids: pa.Array, hashes: np.ndarray, place: np.ndarray, size: int, words: list[pa.Array] | None) -> pa.RecordBatch:
    """Rows of windows; exact ones come without ``words``."""
    n = len(hashes)
    none = pa.ListArray.from_arrays(pa.array(np.zeros(n + 1, np.int32)), pa.array([], _WORDS))
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(hashes.view(np.int64)), pa.array(place.astype(np.int32)), pa.array(np.full(n, size, np.int32)),
         pa.array(np.full(n, words is None)), *(words or [none] * 3)], schema=_SCHEMA)


def _question_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            found = Windows(part.column("text"))
            yield _batch(part.column("id").take(pa.array(found.owner)), found.hashes, found.place, WINDOW,
                         found.around(np.arange(len(found.at))))
            exact = ExactWindows(part.column("text"))
            sizes = np.minimum(np.diff(exact.borders), WINDOW)
            sizes[found.owner] = 0
            for size in np.unique(sizes[sizes > 0]).tolist():
                hashes, at = exact.of_size(size)
                chosen = sizes[exact.owner[at]] == size
                hashes, at = hashes[chosen], at[chosen]
                owner = exact.owner[at]
                yield _batch(part.column("id").take(pa.array(owner)), hashes, at - exact.borders[owner], size, None)


def _document_rows(wanted: np.ndarray, reach: int, sizes: list[int]):
    """Rows of the windows whose bit is set in ``wanted``: with at most ``reach`` words before and after them, or exact ones of some sizes."""
    def is_wanted(hashes: np.ndarray) -> np.ndarray:
        bit = hashes >> np.uint64(64 - MAP_BITS)
        return np.flatnonzero(wanted[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = Windows(part.column("text"))
                chosen = is_wanted(found.hashes)
                if len(chosen):
                    yield _batch(part.column("id").take(pa.array(found.owner[chosen])), found.hashes[chosen], found.place[chosen],
                                 WINDOW, found.around(chosen, reach))
                exact = ExactWindows(part.column("text")) if sizes else None
                for size in sizes:
                    hashes, at = exact.of_size(size)
                    chosen = is_wanted(hashes)
                    owner = exact.owner[at[chosen]]
                    yield _batch(part.column("id").take(pa.array(owner)), hashes[chosen], at[chosen] - exact.borders[owner], size, None)
    return run


def _window_map(questions: DataFrame) -> np.ndarray:
    """A bit map of fixed size: a bit is set where a question window's hash begins with its number."""
    top = F.shiftrightunsigned("signature", 64 - MAP_BITS)
    rows = (questions.select(F.shiftright(top, 5).cast("int").alias("word"),
                             F.expr(f"shiftleft(1L, cast(shiftrightunsigned(signature, {64 - MAP_BITS}) % 32 AS int))").alias("bit"))
            .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    out = np.zeros(1 << MAP_BITS - 5, dtype="<u4")
    out[rows.column("word").to_numpy()] = rows.column("bits").to_numpy().astype("<u4")
    return out.view(np.uint8)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark question, one row per document and question.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored.  Returns ``doc_id``, ``item_id``,
    ``n_words`` (the longest run of template words that both share) and ``n_changed``
    (slots with another value than in the question).  NULL and empty texts match nothing;
    repeated rows give one result; if either table is empty, so is the result.
    """
    work = Workspace(docs.sparkSession, "leaks")
    asked = benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("long").alias("id"), "text")
    questions = work.keep(asked.mapInArrow(_question_rows, _ROWS).distinct(), "questions")
    lengths = questions.groupBy(F.col("id").alias("item_id")).agg(F.max(F.col("place") + F.col("size") + F.size("after")).alias("length"))
    reach, sizes = questions.agg(F.max(F.greatest(F.size("before"), F.size("after"))),
                                 F.collect_set(F.when(F.col("exact"), F.col("size")))).first()
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    found = texts.mapInArrow(_document_rows(_window_map(questions), reach or 0, sorted(sizes)), _ROWS)
    sides = ("before", "inside", "after")
    pairs = (found.select(F.col("id").alias("doc_id"), "signature", F.col("place").alias("doc_place"),
                          *(F.col(side).alias(f"doc_{side}") for side in sides))
             .join(questions.withColumnRenamed("id", "item_id"), "signature")
             .select("doc_id", "item_id", "place", "size", (F.col("doc_place") - F.col("place")).alias("shift"),
                     *(_shared(side).alias(side) for side in sides))
             .select("doc_id", "item_id", "shift", F.struct((F.col("place") - F.size("before")).alias("first"),
                                                            (F.col("place") + F.col("size") + F.size("after")).alias("end")).alias("words"),
                     F.filter(F.concat(*sides), lambda s: s["slots"] != 0).alias("filled")))
    rows = (pairs.groupBy("doc_id", "item_id", "shift")
            .agg(F.array_sort(F.collect_set("words")).alias("stretches"),
                 F.array_distinct(F.flatten(F.collect_set("filled"))).alias("filled")))
    # The longest run of words in stretches that overlap or touch.
    run = F.aggregate("stretches", F.struct(F.lit(-1).alias("first"), F.lit(-1).alias("end"), F.lit(0).alias("best")),
                      _longer, lambda s: s["best"])
    return (rows.withColumn("n_words", run).join(lengths, "item_id")
            .where(F.size("filled") == F.size(F.array_distinct(F.transform("filled", lambda s: s["slots"]))))
            .where(F.col("n_words") >= F.least(F.lit(LEAK_WORDS), F.col("length")))
            .withColumn("n_changed", F.size(F.filter("filled", lambda s: s["slots"] != s["doc_slots"])))
            .groupBy("doc_id", "item_id").agg(F.max("n_words").alias("n_words"), F.min("n_changed").alias("n_changed")))


def _shared(side: str):
    """Slot values of question and document for the words of a side up to the first that differs."""
    same = F.zip_with(side, f"doc_{side}", lambda q, d: q["word"].eqNullSafe(d["word"]))
    differs = F.array_position(same, False)
    both = F.zip_with(side, f"doc_{side}", lambda q, d: F.struct(q["slot"].alias("slots"), d["slot"].alias("doc_slots")))
    return F.slice(both, 1, F.when(differs > 0, differs - 1).otherwise(F.size(same)).cast("int"))


def _longer(state, words):
    first = F.when(words["first"] <= state["end"], state["first"]).otherwise(words["first"])
    end = F.greatest(state["end"], words["end"])
    return F.struct(first.alias("first"), end.alias("end"), F.greatest(state["best"], end - first).alias("best"))


def run_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` that hold questions of ``benchmark``."""
    return find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
