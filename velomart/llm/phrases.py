"""Collocations: phrases whose words stand together more often than chance would have it.

Counts follow the stripes pattern.  A prefix keys a counter of the words that come after it, and the
stripes of all texts are merged elementwise.  One structure then gives everything that scoring needs:
the stripe of the empty prefix holds the word counts and, as its total, the length of the corpus; an
entry of a longer prefix is the count of an extension; and the greatest entry of a stripe tells
whether its prefix ever stands without that extension.  Prefixes are dealt into a limited number of
groups, and the stripes that a group has in a few megabytes of text are shuffled as one row.  So the rows
grow with the texts and not with the number of prefixes, most of which have few entries.  The stripe of a
very common prefix is dealt to several groups by the next word, so that many tasks share it.

Stripes grow one word at a time.  A phrase can only be frequent if it is so without its first and
without its last word.  A bit table of fixed size, made of the frequent phrases of the pass before, tells the
next pass which places to skip.  A wrong hit costs a little work and never changes a count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velomart.llm.stored import Workspace, table
from velomart.llm.words import hashed_words, mix, slices, text_bytes, word_spans

LONGEST = 5
#: Bits of the table of frequent phrases; it is sent to every Python process.
TABLE_BITS = 1 << 26
#: The prefixes of a group's stripes, one to a line, and for each entry the number of its prefix, the next word and the count.
STRIPES = "lang string, stripes int, prefix string, at array<int>, next string, n array<int>"

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[*b".,;:!?\n\x0b\x0c\r"]] = True
_BETWEEN = _BREAK.copy()
_BETWEEN[[*b" \t"]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_RADIX = np.uint64(0x9E3779B97F4A7C15)


def _phrase_hashes(languages: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    """Hashes of phrases, given as one array of word hashes for each place in the phrase."""
    return mix(reduce(lambda sums, word: sums * _RADIX + word, words, languages))


def _spots(languages: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    """Places of phrases in the bit table."""
    return _phrase_hashes(languages, words) & np.uint64(TABLE_BITS - 1)


def _language_hashes(names: list[str]) -> np.ndarray:
    return np.array([crc32(name.encode()) for name in names], dtype=np.uint64)


class Deal:
    """Deals the entries of each stripe into ``parts`` of the groups, or into as many as ``common`` has for its prefix.

    ``common`` lists language, prefix and parts.  All its prefixes have the same number of words.
    """

    def __init__(self, groups: int, parts: int = 1, common: Sequence[tuple[str, str, int]] = ()):
        self.groups, self.usual = groups, parts
        self.common, self.parts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        if common:
            languages, prefixes, parts = zip(*common)
            words = hashed_words(pa.array(prefixes, pa.large_string()))[0].reshape(len(prefixes), -1)
            hashes = _phrase_hashes(_language_hashes(languages), list(words.T))
            order = np.argsort(hashes)
            self.common, self.parts = hashes[order], np.array(parts, dtype=np.int64)[order]

    def group(self, prefixes: np.ndarray, stripe: np.ndarray, following: np.ndarray) -> np.ndarray:
        """The group of every entry, from the hashes of all prefixes, the entry's stripe and the hash of its next word."""
        parts = np.full(len(prefixes), self.usual)
        if len(self.common):
            near = np.minimum(np.searchsorted(self.common, prefixes), len(self.common) - 1)
            parts = np.where(self.common[near] == prefixes, self.parts[near], self.usual)
        first = (prefixes % np.uint64(self.groups)).astype(np.int64)
        return (first[stripe] + (following >> np.uint64(33)).astype(np.int64) % parts[stripe]) % self.groups


class Words:
    """The words of some texts: numbers into ``known``, and how many follow in the same piece, themselves included."""

    def __init__(self, texts: pa.Array, languages: pa.Array):
        raw, borders = text_bytes(texts)
        starts, ends = word_spans(raw, borders, _BETWEEN)
        sizes = ends - starts
        inside = np.zeros(len(raw) + 1, dtype=np.int8)
        inside[starts] += 1
        inside[ends] -= 1
        letters = _LOWER[raw[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]]
        strings = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(np.append(0, np.cumsum(sizes)).astype(np.int64)), pa.py_buffer(letters))
        coded = strings.dictionary_encode()
        self.known, self.number = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        text = np.searchsorted(borders, starts, side="right") - 1
        piece = np.cumsum(_BREAK[raw])[starts] if len(starts) else starts
        last = np.flatnonzero(np.append((piece[1:] != piece[:-1]) | (text[1:] != text[:-1]), True)) if len(starts) else starts
        self.left = np.repeat(last, np.diff(last, prepend=-1)) - np.arange(len(starts)) + 1
        coded = languages.dictionary_encode()
        self.languages, self.language = coded.dictionary, coded.indices.to_numpy().astype(np.int64)[text]

    def frequent(self, places: np.ndarray, length: int, bits: np.ndarray) -> np.ndarray:
        """The places at which a phrase of this many words starts that may be frequent."""
        hashes = hashed_words(self.known)[0]
        language = _language_hashes(self.languages.to_pylist())[self.language[places]]
        spots = _spots(language, [hashes[self.number[places + i]] for i in range(length)])
        return (bits[spots >> np.uint64(3)] >> (spots & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def stripes(self, length: int, bits: np.ndarray | None, deal: Deal) -> pa.RecordBatch:
        """Stripes for all phrases of ``length`` words, leaving out those that cannot be frequent: one row for a group."""
        places = np.flatnonzero(self.left >= length)
        if bits is not None:
            places = places[self.frequent(places, length - 1, bits)]
            places = places[self.frequent(places + 1, length - 1, bits)]
        ids, top = self.language[places], len(self.languages)
        for i in range(length):
            if top * len(self.known) >= 1 << 62:
                ids = np.unique(ids, return_inverse=True)[1]
                top = len(places)
            ids = ids * len(self.known) + self.number[places + i]
            top *= len(self.known)
        ids, at, count = np.unique(ids, return_index=True, return_counts=True)
        at, stripe = places[at], ids // max(1, len(self.known))
        first = _run_starts(stripe)
        stripe = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(at))))
        first, following = at[first], self.number[at + length - 1]
        words = [self.number[first + i] for i in range(length - 1)]
        prefix = pc.binary_join_element_wise(*(self.known.take(pa.array(w)) for w in words), pa.scalar(" ", pa.large_string())) \
            if words else pa.array([""] * len(first), pa.large_string())

        hashes = hashed_words(self.known)[0]
        prefixes = _phrase_hashes(_language_hashes(self.languages.to_pylist())[self.language[first]], [hashes[w] for w in words])
        group = self.language[at] * deal.groups + deal.group(prefixes, stripe, hashes[following])
        order = np.argsort(group, kind="stable")
        group, stripe = group[order], stripe[order]
        rows, heads = _run_starts(group), _run_starts(group, stripe)
        # Entries are counted from the first stripe of their row.
        above = np.searchsorted(heads, rows)
        number = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(at))))
        number -= np.repeat(above, np.diff(np.append(rows, len(at))))
        borders = pa.array(np.append(rows, len(at)).astype(np.int32))
        named = pa.ListArray.from_arrays(pa.array(np.append(above, len(heads)).astype(np.int32)),
                                         prefix.take(pa.array(stripe[heads])).cast(pa.string()))
        entries = pa.ListArray.from_arrays(borders, self.known.take(pa.array(following[order])).cast(pa.string()))
        return pa.RecordBatch.from_arrays(
            [self.languages.take(pa.array(group[rows] // deal.groups)).cast(pa.string()),
             pa.array((group[rows] % deal.groups).astype(np.int32)), pc.binary_join(named, "\n"),
             pa.ListArray.from_arrays(borders, pa.array(number.astype(np.int32))), pc.binary_join(entries, " "),
             pa.ListArray.from_arrays(borders, pa.array(count[order].astype(np.int32)))],
            names=["lang", "stripes", "prefix", "at", "next", "n"])


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where a run of rows with equal values starts."""
    changes = reduce(np.logical_or, (column[1:] != column[:-1] for column in columns))
    return np.flatnonzero(np.append(True, changes)[:len(columns[0])])


def merged_stripes(texts: DataFrame, length: int, bits: np.ndarray | None, deal: Deal) -> DataFrame:
    """The stripes of all texts for prefixes of ``length`` - 1 words, merged elementwise: one row for an entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield Words(part.column("text"), part.column("lang")).stripes(length, bits, deal)
    entries = F.arrays_zip(F.col("at"), F.split("next", " ").alias("next"), F.col("n"))
    # Grouping by more than the shuffled keys needs no second shuffle.
    return (texts.mapInArrow(run, STRIPES).repartition("lang", "stripes")
            .withColumn("prefix", F.split("prefix", "\n")).select("lang", "stripes", "prefix", F.inline(entries))
            .withColumn("prefix", F.col("prefix")[F.col("at")])
            .groupBy("lang", "stripes", "prefix", "next").agg(F.sum("n").alias("n")).drop("stripes"))


def _bit_table(phrases: DataFrame) -> np.ndarray:
    """The bit table of phrases that all have the same number of words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words = hashed_words(batch.column("phrase"))[0].reshape(batch.num_rows, -1)
                spots = _spots(_language_hashes(batch.column("lang").to_pylist()), list(words.T))
                yield pa.RecordBatch.from_arrays([pa.array(spots.astype(np.int64) + 1)], names=["spot"])
    rows = (phrases.select("lang", "phrase").mapInArrow(run, "spot long")
            .groupBy(F.bitmap_bucket_number("spot").alias("block"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("bits")).collect())
    out = np.zeros(TABLE_BITS >> 3, dtype=np.uint8)
    for block, bits in rows:
        out[(block - 1) * len(bits):block * len(bits)] = np.frombuffer(bits, dtype=np.uint8)
    return out


def collocations(docs: DataFrame, least: int = 100, best: int = 2000) -> DataFrame:
    """The ``best`` collocations of each language among phrases of two to five words.

    Texts are taken in lower case (A-Z only) and cut into pieces at ``. , ; : ! ?`` and line ends.  Words
    are what blanks and tabs leave of a piece.  A phrase counts if it occurs ``least`` times.  It is cut in
    two where that makes it least surprising: ``a`` is its count, ``l`` and ``r`` those of its parts, ``n`` the number of
    words in the language, and the score is the whole part of 1000 a n / (l r).  Phrases that only ever occur
    within one longer phrase are left out.  Equal scores are ranked by count, then by the bytes of the phrase.

    A NULL ``lang`` is ``und``.  NULL and empty texts have no words, each repeated row counts, other columns are ignored, and
    an empty table gives an empty result.
    """
    work = Workspace(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    levels, bits, deal = [], None, Deal(4 * tasks, 4 * tasks)
    for length in range(1, LONGEST + 1):
        stripes = merged_stripes(texts, length, bits, deal)
        if length == 1:
            stripes = work.keep(stripes, "words")
            totals = work.keep(stripes.groupBy("lang").agg(F.sum("n").alias("total")), "totals")
            everything = totals.agg(F.sum("total")).first()[0] or 0
        phrase = F.col("next") if length == 1 else F.concat_ws(" ", "prefix", "next")
        levels.append(work.keep(stripes.where(F.col("n") >= least).withColumn("phrase", phrase), f"phrases-{length}"))
        if length < LONGEST:
            bits = _bit_table(levels[-1])
            # Of any length of phrases, a group has about a quarter of a task's share of all words.  So few phrases
            # make few rows, and few prefixes are common, by definition.
            share = max(1, everything) / (4 * tasks)
            places = levels[-1].agg(F.sum("n")).first()[0] or 0
            common = levels[-1].withColumn("parts", F.ceil(F.col("n") / F.lit(share))).where("parts > 1")
            deal = Deal(max(1, ceil(places / share)), common=[tuple(r) for r in common.select("lang", "phrase", "parts").collect()])
    counts = reduce(DataFrame.unionByName, levels).select("lang", "phrase", "n")
    longer = reduce(DataFrame.unionByName, levels[1:])

    # The greatest count of a phrase with one more word after it (its own stripe) or before it.
    words = F.split("phrase", " ")
    without_first = F.array_join(F.slice(words, 2, LONGEST), " ")
    widest = (longer.select("lang", F.explode(F.array("prefix", without_first)).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("widest")))
    free = (longer.select("lang", "phrase", F.col("n").alias("a")).join(widest, ["lang", "phrase"], "left")
            .where("widest IS NULL OR widest < a").drop("widest"))

    cuts = (free.withColumn("k", F.explode(F.sequence(F.lit(1), F.size(words) - 1)))
            .withColumn("first", F.array_join(F.slice(words, F.lit(1), F.col("k")), " "))
            .withColumn("rest", F.array_join(F.slice(words, F.col("k") + 1, F.lit(LONGEST)), " ")))
    scored = (cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              .join(totals.withColumnRenamed("total", "n"), "lang")
              .withColumn("score", surprise("a", "n", "l", "r")))
    lowest = (scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))


def surprise(a: str, n: str, left: str, right: str) -> Column:
    """The whole part of 1000 a n / (left right), exact for products of up to 38 digits."""
    return F.expr(f"(1000 * cast({a} AS decimal(38, 0)) * {n}) div (cast({left} AS decimal(38, 0)) * {right})")


def run_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 best collocations of each language in ``documents``."""
    return collocations(table(spark, tables_dir, "documents"))
