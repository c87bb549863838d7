"""Benchmark search: edit distances against a plain recursion, recall on passages edited by the tests."""

from __future__ import annotations

import random

import numpy as np

from geopanel.llm import decontamination as d
from geopanel.sources.tables import read_table


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_distances_to_every_prefix():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 4, (50, 9)), rng.integers(0, 4, (50, 11))
    assert d.prefix_distances(a, b).tolist() == [[plain_distance(x, y[:n]) for n in range(12)] for x, y in zip(a, b, strict=True)]


def test_removed_and_inserted_words_count_once(spark, data_dir):
    items = [(r.item_id, r.text.split()) for r in read_table(spark, f"{data_dir}/sf0.1", "benchmark").collect()]
    items = [(i, words) for i, words in items if len(words) >= 25][:40]
    rows, truth = [], set()
    for item, words in items:
        half = len(words) // 2
        added = [f"new{c}" for c in "abcde"]  # five edits are allowed from 25 words on
        for edits, text in ((1, words[:half] + words[half + 1 :]), (1, words[1:]), (5, words[:half] + added + words[half:]), (5, words[: half - 3] + words[half + 2 :])):
            truth.add((len(rows), item, edits, len(text)))
            rows.append((len(rows), " ".join(text)))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.distance, r.n_words) for r in d.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()}
    assert len({x[:3] for x in found} & {x[:3] for x in truth}) / len(truth) > 0.98
    assert {x for x in truth if x[2] == 1 and x[0] % 4 == 0} <= found


def test_edited_items_are_found_and_clean_documents_stay(spark, data_dir):
    benchmark = read_table(spark, f"{data_dir}/sf0.1", "benchmark")
    items = [(r.item_id, r.text.split()) for r in benchmark.collect()]
    rng = random.Random(2)
    filler = [f"w{i}" for i in range(3000)]
    rows, truth = [], set()
    for k, (item, words) in enumerate(items * 3):
        words = list(words)
        for _ in range(int(len(words) * 0.1 * (k // len(items)))):  # up to a tenth of the words change
            words[rng.randrange(len(words))] = rng.choice(filler)
        before, after = (rng.sample(filler, rng.randint(0, 300)) for _ in range(2))
        rows.append((k, " ".join(before + words + after)))
        truth.add((k, item))
    clean = [(10_000 + i, " ".join(rng.choices(filler + ["the", "of"] * 500, k=400))) for i in range(200)]
    documents = spark.createDataFrame(rows + clean, "doc_id long, text string").selectExpr("*", "1 as item_id")
    found = {(r.doc_id, r.item_id) for r in d.find_leaks(documents, benchmark).collect()}
    assert len(found & truth) / len(truth) > 0.98
    assert not [x for x in found if x[0] >= 10_000]
    kept = d.drop_leaking(documents, benchmark)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in documents.collect()} - {i for i, _ in found}


def test_odd_documents(spark, odd_documents):
    none = spark.createDataFrame([], "item_id long, text string")
    odd = spark.createDataFrame([(1, None), (None, "x y z"), (2, ""), (3, "one two three four five six seven eight nine"), (4, "short one")], none.schema)
    assert d.find_leaks(odd_documents, none).count() == 0
    assert {(r.doc_id, r.item_id) for r in d.find_leaks(odd_documents, odd).collect()} == {(9, 3)}
    assert d.find_leaks(odd_documents.limit(0), odd).count() == 0
