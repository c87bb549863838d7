"""Source mixing: targets against filling by hand, and words taken near them."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from geopanel.llm import mixing
from geopanel.sources.tables import read_table, table_path


def targets_by_hand(size_of, weights=(1, 2, 3), most=3):
    """Share out all words by weight, again and again, until no source is above its limit."""
    order = sorted(size_of, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, target, full = sum(size_of.values()), {}, set()
    while True:
        left = total - sum(most * size_of[s] for s in full)
        free = sum(w for s, w in weight.items() if s not in full)
        target = {s: most * size_of[s] if s in full else left * weight[s] / free for s in order}
        above = {s for s in order if target[s] > most * size_of[s] and s not in full}
        if not above:
            return target
        full |= above


def words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_sources_take_their_target(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    docs = {r.doc_id: r for r in read_table(spark, root, "documents").collect()}
    got = mixing.document_repetitions(spark, root).collect()
    assert sorted(r.doc_id for r in got) == sorted(docs)
    size_of, taken = Counter(), Counter()
    for r in got:
        assert r.size == words(docs[r.doc_id].text) and 0 <= r.taken <= 3 * r.size
        size_of[docs[r.doc_id].source] += r.size
        taken[docs[r.doc_id].source] += r.taken
    expected = targets_by_hand(size_of)
    for r in got:
        source = docs[r.doc_id].source
        assert r.source_size == size_of[source] and r.target == pytest.approx(expected[source])
    assert sum(expected.values()) == pytest.approx(sum(size_of.values()))
    for source, target in expected.items():
        assert abs(taken[source] - target) <= max(0.1 * target, 30), source
    assert sorted(got) == sorted(mixing.document_repetitions(spark, root).collect())


def test_excess_of_small_sources_is_shared(spark):
    rows = [("a", 10), ("b", 1), ("c", 0), (None, 2), ("é", 500), ("z", 70), ("😀", 3)]
    sizes = spark.createDataFrame(rows, "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == pytest.approx(targets_by_hand(dict(rows)))


def test_mix_repeats_whole_rows(spark, odd_documents):
    docs = odd_documents.withColumnRenamed("n_chars", "copies").withColumnRenamed("lang", "rate")
    mixed = mixing.mix_documents(spark, docs)
    assert mixed.schema == docs.schema
    found, held = Counter(mixed.collect()), Counter(docs.collect())
    assert set(found) <= set(held) and all(n <= 3 * held[r] for r, n in found.items())
    by_source = defaultdict(int)
    for r, n in found.items():
        by_source[r.source] += n * words(r.text)
    assert sum(by_source.values()) > 0
    assert mixing.mix_documents(spark, docs.limit(0)).count() == 0


def test_empty_table_and_wordless_source(spark, tmp_path, odd_documents):
    odd_documents.limit(0).write.parquet(table_path(str(tmp_path / "none"), "documents"))
    assert mixing.document_repetitions(spark, str(tmp_path / "none")).count() == 0
    odd_documents.where("doc_id in (0, 1, 2)").write.parquet(table_path(str(tmp_path / "blank"), "documents"))
    assert {(r.size, r.target, r.taken) for r in mixing.document_repetitions(spark, str(tmp_path / "blank")).collect()} == {(0, 0.0, 0)}
