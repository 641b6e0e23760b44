"""Toxicity scores on held-out documents, and on rows made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from velomart.llm.toxicity import fit_positive_unlabelled, fit_toxicity_model, run_toxicity_scores, score_toxicity


def test_finds_held_out_toxic_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = (run_toxicity_scores(spark, folder).where("held_out")
            .join(spark.read.parquet(f"{folder}/labels.parquet").where("toxic IS NOT NULL"), "doc_id").collect())
    toxic = [r for r in rows if r.toxic == 1]
    assert sum(r.predicted for r in toxic) >= 0.9 * len(toxic)
    assert sum(r.predicted for r in rows if r.toxic == 0) <= 0.02 * len(rows)


def test_unlabelled_positives_do_not_count_as_negatives():
    rng = np.random.default_rng(0)
    positive = np.column_stack([np.ones(300), rng.random(300) < 0.5])
    hidden = rng.random(4000) < 0.3
    unlabelled = np.column_stack([hidden, rng.random(4000) < 0.5])
    weights, bias = fit_positive_unlabelled(positive, unlabelled, 0.3)
    assert 1 / (1 + np.exp(-weights[0] - bias)) > 0.8 and 1 / (1 + np.exp(-bias)) < 0.1


def test_odd_rows(spark):
    rows = [(i, "you are a vile zorgon" if i % 4 == 0 else "what a fine day it is", 0) for i in range(60)]
    rows += [(100, None, 0), (101, "", 0), (101, "", 0), (102, "fine day " * 50000, 0), (103, "\u00e9", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.where("doc_id < 40").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    scores = {r.doc_id: r.score for r in score_toxicity(docs, fit_toxicity_model(docs, labels)).collect()}
    assert scores[44] > 0.7 > 0.3 > scores[33] and scores[100] == scores[101] <= scores[44] and scores[102] < 0.3
    blank = fit_toxicity_model(docs, labels.where("toxic = 2"))
    assert score_toxicity(docs, blank).where("score > 0.5 OR score < 0").count() == 0
    assert score_toxicity(docs.where("doc_id < 0"), blank).count() == 0
