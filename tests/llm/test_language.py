"""Language identification on held-out documents, against numeric gradients, and on odd rows."""

import numpy as np

from velomart.llm.language import LanguageModel, Reader, _gradients, fit_language_model, identify_language, run_language_scores


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = (run_language_scores(spark, folder).where("held_out")
            .join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id").collect())
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)


def test_backpropagation_matches_numeric_gradients():
    rng = np.random.default_rng(0)
    model = LanguageModel(["a", "b", "c"], Reader.fresh(4, 3, rng), Reader.fresh(4, 3, rng), np.zeros((3, 1)))
    for reader in (model.ahead, model.back):
        for name, values in vars(reader).items():
            setattr(reader, name, values.astype(np.float64))
    text, truth = rng.integers(97, 101, (6, 5)).astype(np.uint8), rng.integers(0, 3, 5)

    def loss():
        odds = np.exp(model.position_scores(text).astype(np.float64))
        return -np.log((odds / odds.sum(axis=1, keepdims=True))[:, truth, np.arange(5)]).mean()
    for weights, gradient in zip([*model.ahead.weights(), *model.back.weights(), model.bias], _gradients(model, text, truth)):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        start, moved = weights[at], []
        for change in (1e-2, -1e-2):
            weights[at] = start + change
            moved.append(loss())
        weights[at] = start
        assert np.isclose((moved[0] - moved[1]) / 2e-2, gradient[at], rtol=0.02, atol=1e-4)


def test_odd_rows(spark):
    rows = [(i, ("the cat and the dog " if i % 2 else "der Hund und die Katze ") * 5, "en" if i % 2 else "de", 0.5) for i in range(40)]
    rows += [(90, None, "en", 0.0), (91, "", None, 0.0), (92, "12 — \U0001f600", "en", 0.0), (93, "the dog " * 40000, None, 0.0),
             (93, "the dog " * 40000, None, 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(docs, fit_language_model(docs)).collect()}
    assert got[1][0] == got[93][0] == "en" and got[2][0] == "de" and all(0 <= s <= 1 for _, s in got.values())
    assert got[90] == got[91] == got[92] == ("und", 0.0)
    unlabelled = fit_language_model(docs.where("lang = 'xx'"))
    assert {r.lang_pred for r in identify_language(docs, unlabelled).collect()} == {"und"}
    assert identify_language(docs.where("doc_id < 0"), unlabelled).count() == 0


def test_learns_every_language(spark):
    rows = [(i, f"{chr(97 + i % 26)}{chr(97 + i // 26)} " * 9, f"l{i:03d}") for i in range(201)]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), window=20)
    assert model.languages == [lang for _, _, lang in rows]
