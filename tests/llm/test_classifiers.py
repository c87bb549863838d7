"""Language and toxicity models: slopes against finite differences, accuracy on held-out documents, odd texts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from geopanel.llm import language, toxicity
from geopanel.sources.tables import read_table


def test_languages_are_right_on_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    found = language.document_languages(spark, root)
    truth = read_table(spark, root, "documents").where("lang is not null and length(text) > 40").select("doc_id", "lang")
    row = found.where("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert row[0] > 0.99
    assert 0 <= row[1] <= row[2] <= 1


def test_language_of_odd_texts(spark, odd_documents):
    model = language.fit_language_model(odd_documents)
    rows = language.predict_languages(odd_documents, model, "doc_id", "text").collect()
    assert len(rows) == odd_documents.count()
    for r in rows:
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or ""))
        assert 0 <= r.score <= 1
    nothing = language.fit_language_model(odd_documents.limit(0))
    assert {r.lang_pred for r in language.predict_languages(odd_documents, nothing).collect()} == {"und"}


def test_online_learner_keeps_few_coefficients():
    rng = np.random.default_rng(0)
    classes = rng.integers(0, 3, 400)
    vectors = [(np.array([y, *rng.choice(np.arange(3, 300), 6, replace=False)]), np.ones(7)) for y in classes]
    weights = language.follow_the_leader(vectors, classes, 3, 300, lasso=3.0)
    assert (weights[:3].argmax(axis=1) == np.arange(3)).all()
    assert (weights[3:] == 0).mean() > 0.5


def test_network_slopes_match_differences():
    texts, labels = ["made up words only a few", "some more of them " * 20, "", "x"], np.array([1, 0, 1, 0])
    read = toxicity._read(texts, 16)
    w = toxicity.new_weights(np.full(toxicity.WORD_SLOTS, 9), np.full(toxicity.PART_SLOTS, 9))
    w = {k: v if k.endswith("_row") else v.astype(np.float64) for k, v in w.items()}
    _, slopes = toxicity.gradient(w, *read, labels)
    rows = {"word": w["word_row"][read[0].word[0]], "part": w["part_row"][read[0].part[0]]}
    for name, slope in slopes.items():
        at = tuple(rows.get(name, 0) if axis == 0 else 1 for axis in range(w[name].ndim))
        losses = []
        for step in (1e-2, -1e-2):
            changed = w[name].copy()
            changed[at] += step
            losses.append(toxicity.gradient(w | {name: changed}, *read, labels)[0])
        assert np.asarray(slope)[at] == pytest.approx((losses[0] - losses[1]) / 2e-2, rel=0.02, abs=1e-6), name


def test_windows_overlap_and_cover_every_word():
    doc = np.repeat([0, 2, 3, 4], [5, 32, 33, 100])
    at, owner = toxicity.windows(doc, 6, 16)
    assert set(at[at >= 0]) == set(range(len(doc)))
    assert all(set(doc[row[row >= 0]]) == {o} for row, o in zip(at, owner, strict=True))
    assert np.bincount(owner, minlength=6).tolist() == [1, 0, 1, 2, 6, 0]


def test_toxic_documents_score_higher(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    scored = toxicity.document_toxicity(spark, root).where("held_out")
    rows = scored.join(read_table(spark, root, "labels"), "doc_id").select("score", "toxic").toPandas()
    ranks = rows.score.rank()
    toxic = rows.toxic == 1
    area = (ranks[toxic].mean() - (toxic.sum() + 1) / 2) / (~toxic).sum()
    assert area > 0.9


def test_toxicity_of_odd_texts(spark, odd_documents):
    labels = spark.createDataFrame([(i, i % 2) for i in range(12)], "doc_id long, toxic int")
    for rated in (labels, labels.where("toxic = 0"), labels.limit(0)):
        w = toxicity.fit_toxicity(odd_documents, rated)
        rows = toxicity.score_toxicity(odd_documents, w, "doc_id", "text").collect()
        assert len(rows) == odd_documents.count()
        assert all(0 <= r.score <= 1 for r in rows)
        assert len({r.score for r in rows if not (r.text or "").strip()}) == 1
