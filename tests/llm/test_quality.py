"""Quality rules: counts against a per-word recount, the field's decoding against all label sequences."""

from __future__ import annotations

import itertools
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from geopanel.llm import crf, quality
from geopanel.sources.tables import read_table

WORD = re.compile("[^\x20\x09-\x0d]+")


def recount(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines, seen, repeats = (text or "").split("\n"), set(), 0
    for line in lines:
        if WORD.search(line):
            repeats += line in seen
            seen.add(line)
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeats, len(covered), failed)


def test_counts_match_a_recount(spark, odd_documents, data_dir):
    documents = odd_documents.unionByName(read_table(spark, f"{data_dir}/sf0.001", "documents"))
    field = quality.fit_line_field(documents, read_table(spark, f"{data_dir}/sf0.001", "labels"))
    found = quality.quality_rules(documents, field).collect()
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    got = Counter((r.doc_id, *(r[c] for c in columns)) for r in found)
    assert got == Counter((r.doc_id, *recount(r.text)) for r in documents.collect())
    assert all(not (r.kept and r.base_failed) for r in found)


def test_clean_documents_stay_and_poor_ones_go(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    verdicts = quality.document_quality(spark, root).where("not base_failed")
    rated = verdicts.join(read_table(spark, root, "labels"), "doc_id")
    share = {r.quality: r.kept for r in rated.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.98
    assert share[0] < 0.1


def test_kept_documents_keep_their_columns(spark, odd_documents):
    clean = odd_documents.selectExpr("*", "true as kept", "text as features")
    field = quality.fit_line_field(odd_documents, spark.createDataFrame([], "doc_id long, quality int"))
    kept = quality.keep_good(clean, field)
    assert kept.columns == clean.columns
    assert kept.count() == quality.quality_rules(clean, field).where("kept").count()
    assert quality.keep_good(clean.limit(0), field).count() == 0


def test_viterbi_matches_all_sequences():
    rng = np.random.default_rng(3)
    field = crf.LineField(rng.normal(size=(4, 2)), rng.normal(size=(2, 2)))
    lengths = [3, 0, 6, 1, 5]
    features, offsets = rng.normal(size=(sum(lengths), 4)), np.concatenate([[0], np.cumsum(lengths)])
    got = crf.viterbi(field, features, offsets)
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        scores = features[a:b] @ field.emission

        def total(labels, scores=scores):
            return sum(scores[i, y] for i, y in enumerate(labels)) + sum(field.transition[x, y] for x, y in itertools.pairwise(labels))

        assert tuple(got[a:b]) == max(itertools.product((0, 1), repeat=b - a), key=total)


def test_fit_learns_from_neighbours():
    rng = np.random.default_rng(5)
    labels = np.repeat(rng.integers(0, 2, 200), 10)
    features = np.column_stack([np.ones(2000), labels + rng.normal(scale=0.7, size=2000)])
    offsets = np.arange(0, 2001, 10)
    got = crf.viterbi(crf.fit(features, labels, offsets), features, offsets)
    assert (got == labels).mean() > 0.95
