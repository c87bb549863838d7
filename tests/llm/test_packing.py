"""Packing: ids against the tokenizer itself, places against an item-by-item best-fit decreasing."""

from __future__ import annotations

import os
import random
import zlib
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from geopanel.llm import packing
from geopanel.sources.tables import read_table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def one_by_one(lengths, capacity):
    """Room left in each sequence after placing single items, longest first."""
    room = []
    for length in sorted(lengths, reverse=True):
        at = bisect_left(room, length)
        left = room.pop(at) if at < len(room) else capacity
        insort(room, left - length)
    return Counter(room)


def test_placements_equal_single_placing():
    rng = random.Random(4)
    for capacity, n in ((10, 40), (64, 500), (100, 3000)):
        lengths = [rng.choice((rng.randint(1, capacity), rng.randint(1, capacity // 5), capacity // 3)) for _ in range(n)]
        rules = packing.best_fit_decreasing(Counter(lengths), capacity)
        used, taken = Counter(), set()
        for length, count in Counter(lengths).items():
            mine = [r for r in rules if r.length == length]
            for rank in range(count):
                rule = [r for r in mine if r.first_rank <= rank][-1]
                step, place = divmod(rank - rule.first_rank, rule.per_sequence)
                cells = {(rule.sequence + step, rule.offset + place * length + k) for k in range(length)}
                assert not cells & taken
                taken |= cells
                used[rule.sequence + step] += length
        assert Counter(capacity - v for v in used.values()) == one_by_one(lengths, capacity)


def check(spark, documents):
    rows = packing.pack(spark, packing.token_pieces(documents, PATH)).collect()
    tokenizer = Tokenizer.from_file(PATH)
    expected = Counter()
    for r in documents.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, packing.END_ID]
        for k in range(0, len(ids), packing.CAPACITY):
            part = ids[k : k + packing.CAPACITY]
            expected[r.doc_id, k // packing.CAPACITY, k, len(part), zlib.crc32(np.array(part, dtype="<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
    assert Counter(packing.CAPACITY - sum(n for _, n in p) for p in by_sequence.values()) == one_by_one([r.length for r in rows], packing.CAPACITY)


def test_documents_are_packed_whole(spark, data_dir, odd_documents):
    check(spark, read_table(spark, f"{data_dir}/sf0.001", "documents"))
    check(spark, odd_documents.selectExpr("*", "1 as length", "'x' as bucket"))


def test_special_tokens_and_odd_symbols(spark):
    # Texts made up for the test.
    texts = [
        "one <|endoftext|> two<|endoftext|>three", "<|ENDOFTEXT|> <|startoftext|><|start", "It's I'LL don't 're'd 12ab3 --..!!",
        "a\x1cb \x1d\x7f \x00x", "naïve NAÏVE É's 中文12", "'S 's' ''t x'dx", "<| |> <|a|>", "\t\v\f\r",
    ]
    check(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))


def test_nothing_packs_into_nothing(spark, odd_documents):
    assert packing.pack(spark, packing.token_pieces(odd_documents.limit(0), PATH)).count() == 0
