"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Unlabelled text holds toxic documents too, so it is no set of negatives.  The risk of
a classifier is estimated as positive-unlabelled learning does: what unlabelled
text would cost as negatives, less the share of it that the toxic documents in it
cause by the class prior.  That estimate cannot truly be below zero; where a step makes it so,
training goes back instead of fitting noise.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.llm.rows import map_texts
from velomart.llm.stored import Workspace, table
from velomart.llm.words import PUNCTUATION, hash_words, slices, text_bytes, word_spans

#: A word counts whole and by its first bytes, which inflected forms share.
PREFIXES = (4, 5, 6)
#: Share of a text's words from which on more occurrences of a feature add nothing.
FULL_SHARE = 0.01
#: Features kept for the classifier.
FEATURES = 1000


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, the text each belongs to, and the words of each text."""
    raw, borders = text_bytes(column)
    starts, ends = word_spans(raw, borders, PUNCTUATION)
    owner = np.searchsorted(borders, starts, side="right") - 1
    found, owners = [hash_words(raw, starts, ends)], [owner]
    for length in PREFIXES:
        longer = np.flatnonzero(ends - starts > length)
        # An even hash marks a beginning, an odd one a whole word.
        found.append(hash_words(raw, starts[longer], starts[longer] + length) & ~np.uint64(1))
        owners.append(owner[longer])
    found[0] |= np.uint64(1)
    return np.concatenate(found), np.concatenate(owners), np.bincount(owner, minlength=len(column))


@dataclass
class ToxicityModel:
    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    bias: float

    def __post_init__(self):
        #: Which of 2^20 hash beginnings belong to a feature: most words are settled by one look.
        self.begins = np.zeros(1 << 20, dtype=bool)
        self.begins[self.features >> np.uint64(44)] = True

    def strengths(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, feature number and strength (0 to 1) of each of the model's features in each text."""
        hashes, owner, words = text_features(column)
        near = np.flatnonzero(self.begins[hashes >> np.uint64(44)])
        hashes, owner = hashes[near], owner[near]
        at = np.minimum(np.searchsorted(self.features, hashes), max(0, len(self.features) - 1))
        exact = np.flatnonzero(self.features[at] == hashes) if len(self.features) else at
        cells, counts = np.unique(owner[exact] * (len(self.features) + 1) + at[exact], return_counts=True)
        text, feature = np.divmod(cells, len(self.features) + 1)
        return text, feature, np.minimum(1.0, counts / (FULL_SHARE * words[text]))

    def scores(self, column: pa.Array) -> np.ndarray:
        text, feature, strength = self.strengths(column)
        total = self.bias + np.bincount(text, weights=self.weights[feature] * strength, minlength=len(column))
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400,
                            rate: float = 0.05, decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic classifier by the non-negative positive-unlabelled risk."""
    positive = np.column_stack([positive, np.ones(len(positive))]).astype(np.float32)
    unlabelled = np.column_stack([unlabelled, np.ones(len(unlabelled))]).astype(np.float32)
    w = np.zeros(positive.shape[1])
    w[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        p, u = (1 / (1 + np.exp(-np.clip(x @ w.astype(np.float32), -30, 30))) for x in (positive, unlabelled))
        as_negatives = -np.log1p(-np.minimum(u, 1 - 1e-7)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-7)).mean()
        gradient = u @ unlabelled / len(u) - prior * (p @ positive) / len(p)
        if as_negatives < 0:
            gradient = -gradient
        else:
            gradient = gradient - prior * ((1 - p) @ positive) / len(p)
        gradient = gradient + decay * np.append(w[:-1], 0) / len(w) ** 0.5
        first += 0.1 * (gradient - first)
        second += 0.01 * (gradient * gradient - second)
        w -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def _sample(docs: DataFrame, labels: DataFrame, positives: int, unlabelled: int) -> tuple[DataFrame, float]:
    """Confirmed toxic and unlabelled texts, about so many of each, and the share of toxic labels."""
    counts = labels.agg(F.count("toxic"), F.sum(F.col("toxic").cast("long"))).first()
    total = docs.agg(F.count("doc_id")).first()[0]
    known, toxic = counts[0], counts[1] or 0
    dice = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    chosen = (labels.where((F.col("toxic") == 1) & (dice < positives / max(1, toxic))).select("doc_id").distinct()
              .limit(2 * positives).withColumn("toxic", F.lit(True)))
    other_dice = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000)) / 1e6
    # The list of chosen ids is bounded by its limit.
    texts = (docs.join(F.broadcast(chosen), "doc_id", "left")
             .withColumn("toxic", F.coalesce("toxic", F.lit(False)))
             .withColumn("other", other_dice < unlabelled / max(1, total)).where("toxic OR other"))
    return texts, min(0.9, max(0.001, toxic / max(1, known)))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, positives: int = 3000, unlabelled: int = 6000) -> ToxicityModel:
    """Learn from rows of ``labels`` with ``toxic`` 1 and from unlabelled ``docs``.

    The classifier sees about ``positives`` confirmed and ``unlabelled`` other texts, whole, chosen
    by a hash of ``doc_id``.  The class prior is the share of 1 among all labels.  Without
    a confirmed text, every score is the prior's lower bound.
    """
    work = Workspace(docs.sparkSession, "toxicity")
    texts, prior = _sample(docs.select(F.col("doc_id").cast("long"), "text"), labels, positives, unlabelled)
    texts = work.keep(texts.select("doc_id", "text", "toxic", "other"), "sample")
    sizes = texts.agg(F.sum(F.col("toxic").cast("long")), F.sum(F.col("other").cast("long"))).first()
    if not sizes[0] or not sizes[1]:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(0.001)))
    seen = (texts.mapInArrow(_distinct_features, "feature long, toxic boolean, other boolean").groupBy("feature")
            .agg((F.sum(F.col("toxic").cast("long")) / sizes[0]).alias("p"), F.sum(F.col("other").cast("long")).alias("u"))
            .where(F.col("p") * sizes[0] >= min(5, sizes[0])))
    # Features much more frequent in toxic texts than the rest of the unlabelled texts can explain.
    rest = F.greatest(F.lit(0.0), F.col("u") / sizes[1] - prior * F.col("p")) + 2 / sizes[1]
    chosen = (seen.where(F.col("p") > 3 * rest).orderBy(F.desc(F.col("p") * F.log(F.col("p") / rest)), "feature")
              .limit(FEATURES).select("feature").toArrow().column("feature").to_numpy())
    features = np.sort(chosen.astype(np.int64).view(np.uint64))
    model = ToxicityModel(features, np.zeros(len(features)), 0.0)
    rows = (texts.mapInArrow(_encoded(model), "toxic boolean, other boolean, features array<int>, strengths array<float>")
            .toArrow())
    x = np.zeros((rows.num_rows, len(features)), dtype=np.float32)
    for i, (at, strengths) in enumerate(zip(rows.column("features").to_pylist(), rows.column("strengths").to_pylist())):
        x[i, at] = strengths
    flags = [np.array(rows.column(name).to_pylist(), dtype=bool) for name in ("toxic", "other")]
    model.weights, model.bias = fit_positive_unlabelled(x[flags[0]], x[flags[1]], prior)
    return model


def _distinct_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            hashes, owner, _ = text_features(part.column("text"))
            order = np.lexsort((hashes, owner))
            hashes, owner = hashes[order], owner[order]
            new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[:len(hashes)]
            rows = pa.array(owner[new])
            yield pa.RecordBatch.from_arrays([pa.array(hashes[new].view(np.int64)), part.column("toxic").take(rows),
                                              part.column("other").take(rows)], names=["feature", "toxic", "other"])


def _encoded(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                text, feature, strength = model.strengths(part.column("text"))
                borders = pa.array(np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("toxic"), part.column("other"),
                     pa.ListArray.from_arrays(borders, pa.array(feature.astype(np.int32))),
                     pa.ListArray.from_arrays(borders, pa.array(strength.astype(np.float32)))],
                    names=["toxic", "other", "features", "strengths"])
    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel, returned: Iterable[str] = ("doc_id",)) -> DataFrame:
    """The ``returned`` columns with ``score`` (0 to 1, higher for toxic) of each whole ``text``.

    A NULL or empty text gets the score of a text without any telling word.  Repeated rows stay;
    an empty table gives an empty result.
    """
    return map_texts(docs, lambda part: [pa.array(model.scores(part.column("text")))], "score double", returned)


def run_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of ``documents``, learned from the ``labels`` of two thirds of them."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_toxicity_model(docs.where(~held_out), labels.where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                              (F.col("score") >= 0.7).cast("int").alias("predicted"))
