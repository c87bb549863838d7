"""Repeated strings: against a search with plain string counting, and the suffix array against sorting."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from geopanel.llm import suffixes
from geopanel.sources.tables import read_table


def test_suffix_array_sorts_suffixes():
    rng = random.Random(1)
    for _ in range(1500):
        text = bytes(rng.choice(b"abcd"[: rng.randint(1, 4)]) for _ in range(rng.randint(0, 40)))
        assert suffixes.suffix_array(text) == sorted(range(len(text)), key=lambda i, text=text: text[i:])


def compare(spark, documents, length=400):
    rows = [(r.doc_id, (r.text or "").encode()) for r in documents.select("doc_id", "text").collect()]
    strings = Counter(data[i : i + length] for _, data in rows for i in range(len(data) - length + 1))
    expected = Counter()
    for doc_id, data in rows:
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if strings[data[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = len([s for s in bytes(gone).split(b"\0") if s])
        expected[doc_id, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()] += 1
    found = suffixes.remove_repeats(spark, documents).drop("kept").collect()
    assert Counter(tuple(r) for r in found) == expected


def test_shared_passages_and_near_copies(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "MANY_VARIANTS", 12)
    rng = random.Random(6)

    def prose(n):
        return "".join(rng.choice("abcdefgh é") for _ in range(n))

    passage, base = prose(450), prose(1500)
    texts = [prose(rng.randint(0, 300)) + passage[: rng.choice((398, 420, 450))] + prose(rng.randint(0, 300)) for _ in range(30)]
    for _ in range(8):
        at = rng.randrange(1500)
        texts.append(base[:at] + prose(3) + base[at:])
    texts += ["ab" * 400, "x" * 401, "x" * 400, base, prose(900)]
    compare(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as base"))


def test_tables_and_odd_documents(spark, data_dir, odd_documents):
    compare(spark, read_table(spark, f"{data_dir}/odd", "documents").where("length(text) < 3000 or text is null"))
    compare(spark, odd_documents)
    assert suffixes.remove_repeats(spark, odd_documents.limit(0)).count() == 0
