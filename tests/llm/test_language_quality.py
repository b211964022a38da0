"""Conditional random fields: forward-backward against all labelings, and accuracy on held-out documents."""

from itertools import product

import numpy as np

from parasol.llm.crf import marginals
from parasol.llm.language import document_languages, fit, with_language
from parasol.llm.quality import document_quality, quality_scores
from parasol.llm.quality import fit as fit_quality


def test_marginals_equal_sums_over_all_labelings():
    rng = np.random.default_rng(3)
    lengths, moves = np.array([2, 0, 5, 1, 4]), rng.normal(size=(3, 3))
    scores = rng.normal(size=(lengths.sum(), 3)) * 2
    got, used = marginals(scores, lengths, moves)
    want, steps, at = np.zeros_like(scores), np.zeros((3, 3)), 0
    for n in lengths[lengths > 0]:
        labelings = list(product(range(3), repeat=int(n)))
        weight = np.exp([sum(scores[at + i, y] for i, y in enumerate(ys)) + sum(moves[a, b] for a, b in zip(ys, ys[1:]))
                         for ys in labelings])
        for ys, w in zip(labelings, weight / weight.sum()):
            for i, y in enumerate(ys):
                want[at + i, y] += w
            for a, b in zip(ys, ys[1:]):
                steps[a, b] += w
        at += n
    assert np.allclose(got, want) and np.allclose(used, steps)


def test_held_out_languages_and_odd_texts(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    truth = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect()}
    held = [r for r in document_languages(spark, root).collect() if r.held_out]
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.97 * len(held)
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "12 !?", "x"), (4, "the " * 50_000, "x")],
                                "doc_id long, text string, found string")
    got = {r.doc_id: r for r in with_language(odd, fit(docs)).collect()}
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (1, 2, 3)) and got[4].lang_pred == "en"
    nothing = fit(docs.limit(0))
    assert {r.lang_pred for r in with_language(odd, nothing).collect()} == {"und"}


def test_held_out_quality_and_odd_texts(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    truth = {r.doc_id: r.quality for r in labels.collect()}
    held = [r for r in document_quality(spark, root).collect() if r.held_out and truth.get(r.doc_id) is not None]
    assert sum(r.predicted == truth[r.doc_id] for r in held) >= 0.9 * len(held)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "\n\n"), (4, "x" * 100_000)], "doc_id long, text string")
    for model in (fit_quality(odd, labels.limit(0)), fit_quality(spark.read.parquet(f"{root}/documents.parquet"), labels)):
        assert all(0 <= r.s <= 1 for r in odd.select(quality_scores(odd.text, model).alias("s")).collect())
