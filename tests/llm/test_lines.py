"""Line runs: against a brute-force search for earlier copies of every run."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from geopanel.llm import lines
from geopanel.sources.tables import read_table


def without_repeats(documents, min_chars):
    """Remove all runs of any number of lines that are long enough and also start earlier."""
    order = sorted({(i is not None, i or 0, t) for i, t in documents if t is not None})
    split = [t.split("\n") for *_, t in order]
    seen, gone = set(), set()
    for d, own in enumerate(split):
        for i in range(len(own)):
            size = 0
            for end in range(i, len(own)):
                size += len(own[end]) + 1
                if size >= min_chars:
                    run = hash(tuple(own[i : end + 1]))
                    if run in seen:
                        gone |= {(d, k) for k in range(i, end + 1)}
                    seen.add(run)
    return {order[d]: "\n".join(x for k, x in enumerate(own) if (d, k) not in gone) for d, own in enumerate(split)}


def compare(spark, documents, min_chars):
    rows = [(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect()]
    kept = without_repeats(rows, min_chars)
    expected = Counter((i, None if t is None else kept[i is not None, i or 0, t]) for i, t in rows)
    found = lines.drop_repeated_runs(spark, documents, min_chars).collect()
    assert Counter((r.doc_id, r.text) for r in found) == expected
    for r in found:
        assert r.n_lines - r.n_removed == (0 if not r.text and r.n_removed == r.n_lines else r.text.count("\n") + 1)


def test_random_lines_match_brute_force(spark):
    rng = random.Random(8)
    texts = ["\n".join(rng.choice(["", "a", "bb", "ccc", "dddd dd", "eeeee"]) for _ in range(rng.randint(0, 30))) for _ in range(60)]
    documents = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_lines long")
    for min_chars in (1, 9, 25):
        compare(spark, documents, min_chars)


def test_runs_of_three_lines_and_their_last_lines(spark):
    shared = [["a" * 48, "b" * 43, "c" * 73], ["d" * 197, "e" * 33, "f" * 58]]
    texts = ["\n".join([f"before {i}", *run, f"after {i}"]) for i, run in enumerate(shared * 2)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in lines.drop_repeated_runs(spark, documents).collect()}
    assert found == {0: texts[0], 1: texts[1], 2: "before 2\nafter 2", 3: "before 3\nafter 3"}


def test_odd_documents_and_tables(spark, odd_documents, data_dir):
    compare(spark, odd_documents, 10)
    assert lines.drop_repeated_runs(spark, odd_documents.limit(0)).count() == 0
    compare(spark, read_table(spark, f"{data_dir}/sf0.001", "documents").where(F.length("text") < 6000), 200)


def test_main_path_runs_no_python(spark, odd_documents, capsys):
    lines.drop_repeated_runs(spark, odd_documents).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan
