"""The tree of shared beginnings against a plain dictionary of all beginnings."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from geopanel.llm.turntree import closing, shared_beginnings

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def nodes_by_hand(conversations):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children, rows = defaultdict(list), []
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def subtree(node):
        yield node
        for child in children[node]:
            yield from subtree(child)

    for node, convs in members.items():
        below = list(subtree(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                     sum(not children[n] for n in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def flat(conversations):
    return [(c, None if i == 0 else i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("shard_turns", [1, 7, 60, 200_000])
def test_tree_equals_dictionary_of_beginnings(spark, shard_turns):
    # Turns made up for the test; many conversations share their first ones.
    rng = random.Random(shard_turns)
    some = [("user", "hi"), ("user", "été"), ("assistant", ""), ("", "hi"), ("assistant", "a longer answer")]
    talks = {-5: [], 3: [some[0]] * 90}
    for c in range(10, 150):
        talks[c] = [rng.choice(some) for _ in range(rng.randint(0, 5))] if c % 3 else [some[0], some[1]]
    turns = spark.createDataFrame(flat(talks), SCHEMA)
    got = shared_beginnings(spark, turns, spark.createDataFrame([(c,) for c in talks], "conv_id long"), shard_turns)
    assert sorted(map(tuple, got.collect()), key=str) == nodes_by_hand(talks)


def test_nulls_repeats_and_empty_tables(spark):
    rows = [(1, 0, None, None, None), (1, 0, None, None, None), (2, 1, "", "", "y"), (None, 0, "user", "lost", "z"), (2, None, "", "", "y")]
    got = shared_beginnings(spark, spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, got.collect()), key=str) == nodes_by_hand({1: [("", "")] * 2, 2: [("", "")] * 2})
    assert shared_beginnings(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_matching_parentheses():
    rng = random.Random(2)
    bits, depth = [True], 1
    while depth:
        up = len(bits) < 3000 and (depth == 1 or rng.random() < 0.52)
        bits.append(up)
        depth += 1 if up else -1
    stack, match = [], {}
    for i, up in enumerate(bits):
        if up:
            stack.append(i)
        else:
            match[stack.pop()] = i
    opens = np.flatnonzero(bits)
    assert closing(np.array(bits), opens).tolist() == [match[i] for i in opens]
