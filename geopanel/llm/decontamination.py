"""Search for benchmark items in documents, allowing for changed, missing and added words.

An item is compared with the words from every place of a document on, by word edit distance; the window may end
wherever the distance is least, up to the allowed number of words before or beyond the item's length. A random-walk
embedding turns edits into differing positions, and hashes of a few sampled positions, repeated until the target recall is reached, propose
pairs of window and item; an exact edit distance then decides. Windows that share too few word pairs with any item
to be within the distance are passed over first, which loses no match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.llm.textbytes import LETTERS, blocks, mix, sift_rows, slice_hashes, window_hashes, word_bounds
from geopanel.sources.tables import read_table

SIMILARITY = 0.8
MIN_ITEM_WORDS = 8
WALKS = 8
SAMPLES = 8
SAMPLED_WORDS = 2
ITEMS_PER_PASS = 2000
COMMON_EVERY = 20_000  # a word pair seen more often than once in so many words of a block counts as common there
MIN_RARE = 2
_ONE = np.uint64(1)


def embed(words: np.ndarray, walk: int) -> np.ndarray:
    """Random-walk embedding of equally long word sequences, three output positions per word.

    Each step copies the current word and moves on or stays by a random bit of the word and the step. Walks over
    two sequences fall back into step soon after an edit, so few edits change few positions.
    """
    rows, size = words.shape
    padded = np.column_stack([words, np.zeros(rows, dtype=np.uint64)])
    at, every, out = np.zeros(rows, dtype=np.int64), np.arange(rows), np.empty((rows, 3 * size), dtype=np.uint64)
    for step in range(3 * size):
        now = padded[every, at]
        out[:, step] = now
        coin = mix(now + np.uint64((1_000_003 * walk + step + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) & _ONE
        at = np.minimum(at + coin.astype(np.int64), size)
    return out


def signatures(words: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of a few sampled embedding positions, for all walks and samples in turn."""
    for walk in range(WALKS):
        embedded = embed(words, walk)
        for sample in range(SAMPLES):
            chosen = np.random.default_rng([walk, sample]).choice(2 * words.shape[1], SAMPLED_WORDS, replace=False)
            key = np.zeros(len(words), dtype=np.uint64)
            for place in chosen:
                key = mix(key * np.uint64(31) + embedded[:, place])
            yield key


def prefix_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Word edit distance of each row of ``a`` to the first 0, 1, 2, ... words of the same row of ``b``."""
    steps = np.arange(b.shape[1] + 1)
    row = np.tile(steps, (len(a), 1))
    for i in range(a.shape[1]):
        new = row + 1
        new[:, 1:] = np.minimum(new[:, 1:], row[:, :-1] + (a[:, i : i + 1] != b))
        row = np.minimum.accumulate(new - steps, axis=1) + steps
    return row


@dataclass(frozen=True)
class ItemSet:
    """Benchmark items by length in words, with the sorted hashes of their word pairs."""

    by_size: dict[int, tuple[np.ndarray, np.ndarray]]  # item ids and word hashes
    pairs: np.ndarray
    numbers: dict[int, np.ndarray]  # for each item, where its word pairs stand in ``pairs``
    keys: dict[int, np.ndarray]  # for each item, its signatures

    @staticmethod
    def of(ids: list[int], texts: list[str]) -> ItemSet:
        by_size: dict[int, tuple[list, list]] = {}
        pairs = [np.empty(0, dtype=np.uint64)]
        for item, text in zip(ids, texts, strict=True):
            data = LETTERS[np.frombuffer(text.encode(), dtype=np.uint8)]
            start, end, doc = word_bounds(data, np.array([0, len(data)]))
            if len(start) >= MIN_ITEM_WORDS:
                words = slice_hashes(data, start, end)
                pairs.append(window_hashes(words, doc, 2)[0])
                found = by_size.setdefault(len(words), ([], []))
                found[0].append(item)
                found[1].append(words)
        found_pairs = np.unique(np.concatenate(pairs))
        sets = {k: (np.array(i), np.array(w)) for k, (i, w) in sorted(by_size.items())}
        numbers = {k: np.array([np.searchsorted(found_pairs, window_hashes(x, np.zeros(k), 2)[0]) for x in w]) for k, (_, w) in sets.items()}
        return ItemSet(sets, found_pairs, numbers, {k: np.column_stack(list(signatures(w))) for k, (_, w) in sets.items()})


def _allowed(size: int) -> int:
    return int(round((1 - SIMILARITY) * 1000)) * size // 1000


def _matches(items: ItemSet, words: np.ndarray, doc: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """Text number, item, first word, length and distance of the windows near an item."""
    pair, first = window_hashes(words, doc, 2)
    marks = np.zeros(1 << 20, dtype=bool)
    low = np.uint64(len(marks) - 1)
    marks[items.pairs & low] = True
    maybe = np.flatnonzero(marks[pair & low])
    number = np.minimum(np.searchsorted(items.pairs, pair[maybe]), len(items.pairs) - 1)
    real = items.pairs[number] == pair[maybe]
    at, number = first[maybe[real]] + 1, number[real]
    common = np.bincount(number, minlength=len(items.pairs)) * COMMON_EVERY > len(words)

    shared = np.zeros(len(words) + 1, dtype=np.int32)
    shared[at] = 1
    shared = np.cumsum(shared, dtype=np.int32)
    rare = ~common[number]
    at, number = at[rare] - 1, number[rare]
    for size, (ids, wanted) in items.by_size.items():
        if size - _allowed(size) > len(words):
            continue
        needed = size - 1 - 2 * _allowed(size)  # an edit breaks two of the item's pairs at most
        reach = size + _allowed(size)
        # a match shares the needed pairs; those beyond the item's common pairs must be rare ones
        least = needed - common[items.numbers[size]].sum(axis=1)
        telling = least >= MIN_RARE
        if telling.any():
            starts = _dense(at, number, items.numbers[size], np.where(telling, least, reach), reach, len(words))
            yield from _near_items(words, doc, ids[telling], wanted[telling], items.keys[size][telling], starts)
        if not telling.all():
            ends = np.minimum(np.arange(len(words)) + reach - 1, len(words))
            starts = np.flatnonzero(shared[ends] - shared[:-1] >= needed)
            yield from _near_items(words, doc, ids[~telling], wanted[~telling], items.keys[size][~telling], starts)


def _dense(at: np.ndarray, number: np.ndarray, pairs: np.ndarray, least: np.ndarray, reach: int, n_words: int) -> np.ndarray:
    """First words of the windows of ``reach`` words that hold ``least`` of one item's rare pairs."""
    order = np.argsort(pairs, axis=None, kind="stable")
    known, owner = pairs.ravel()[order], order // pairs.shape[1]
    left, right = np.searchsorted(known, number, side="left"), np.searchsorted(known, number, side="right")
    hit = np.repeat(np.arange(len(at)), right - left)
    nth = np.arange(len(hit)) - np.repeat(np.cumsum(right - left) - (right - left), right - left)
    votes = np.unique(owner[left[hit] + nth] * n_words + at[hit])
    item, place = np.divmod(votes, n_words)
    last = np.arange(len(votes)) + least[item] - 1
    first = np.flatnonzero(last < len(votes))
    last = last[first]
    close = (item[first] == item[last]) & (place[last] - place[first] <= reach - 2)
    cover = np.zeros(n_words + 1, dtype=np.int64)
    np.add.at(cover, np.maximum(place[last[close]] + 2 - reach, 0), 1)
    np.add.at(cover, place[first[close]] + 1, -1)
    return np.flatnonzero(np.cumsum(cover) > 0)


def _near_items(
    words: np.ndarray, doc: np.ndarray, ids: np.ndarray, wanted: np.ndarray, keys: np.ndarray, starts: np.ndarray
) -> Iterator[tuple[int, int, int, int, int]]:
    """Matches of items of one length among the windows that begin at ``starts``."""
    size = wanted.shape[1]
    allowed = _allowed(size)
    starts = starts[starts + size - allowed <= len(words)]
    if len(starts):
        starts = starts[doc[starts] == doc[starts + size - allowed - 1]]
        for part in range(0, len(starts), 20_000):
            some = starts[part : part + 20_000]
            place = some[:, None] + np.arange(size + allowed)
            inside = np.minimum(place, len(words) - 1)
            # past the document's end stand zeros, which equal no word
            found = np.where((place < len(words)) & (doc[inside] == doc[some][:, None]), words[inside], np.uint64(0))
            proposed = [np.empty(0, dtype=np.int64)]
            for key, item_key in zip(signatures(found[:, :size]), keys.T, strict=True):
                order = np.argsort(item_key, kind="stable")
                left, right = (np.searchsorted(item_key[order], key, side=s) for s in ("left", "right"))
                window = np.repeat(np.arange(len(some)), right - left)
                nth = np.arange(len(window)) - np.repeat(np.cumsum(right - left) - (right - left), right - left)
                proposed.append(window * len(ids) + order[left[window] + nth])
            pairs = np.unique(np.concatenate(proposed))
            for chunk in range(0, len(pairs), 20_000):
                window, item = np.divmod(pairs[chunk : chunk + 20_000], len(ids))
                distances = prefix_distances(wanted[item], found[window])
                # of equally near ends, the one closest to the item's length
                length = np.argmin(distances * (2 * size) + np.abs(np.arange(size + allowed + 1) - size), axis=1)
                distance = distances[np.arange(len(length)), length]
                for k in np.flatnonzero(distance <= allowed):
                    yield int(doc[some[window[k]]]), int(ids[item[k]]), int(some[window[k]]), int(length[k]), int(distance[k])


def _leaks(items: ItemSet, column: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
    """Row, item, first word, length and distance of the best window for each row and item."""
    for start_row, _, data, offsets in blocks(column) if items.by_size else ():
        data = LETTERS[data]
        start, end, doc = word_bounds(data, offsets)
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text, item, at, size, distance in _matches(items, slice_hashes(data, start, end), doc) if len(start) else ():
            found = (distance, at - int(np.searchsorted(doc, text)), size)
            best[text, item] = min(best.get((text, item), found), found)
        for (text, item), (distance, at, size) in sorted(best.items()):
            yield start_row + text, item, at, size, distance


def _item_sets(benchmark: DataFrame) -> Iterator[ItemSet]:
    """The items in sets of about ``ITEMS_PER_PASS``, so that what one pass sends to the tasks stays small."""
    items = benchmark.where("text is not null").groupBy("text").agg(F.min("item_id").cast("long").alias("item_id")).where("item_id is not null")
    parts = items.count() // ITEMS_PER_PASS + 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).orderBy("item_id").collect()
        yield ItemSet.of([r.item_id for r in rows], [r.text for r in rows])


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document row and benchmark item found in it: the closest window, counted in words.

    Words are compared by their letters, in lower case. Items of equal text count as the one with the lowest id;
    null items and items under ``MIN_ITEM_WORDS`` words are too common to prove a leak. A null or empty text holds
    none, and repeated rows each report theirs. Columns other than ``doc_id`` and ``text`` are not read.
    """
    names = ["doc_id", "item_id", "first_word", "n_words", "distance"]
    rows, found = documents.select(F.col("doc_id").cast("long"), "text"), None
    for items in _item_sets(benchmark):

        def search(batches: Iterator[pa.RecordBatch], items: ItemSet = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaks = list(_leaks(items, batch.column("text")))
                if leaks:
                    row, *others = (pa.array(c) for c in zip(*leaks, strict=True))
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(row), *others], names)

        part = rows.mapInArrow(search, "doc_id long, item_id long, first_word long, n_words long, distance long")
        found = part if found is None else found.unionByName(part)
    return found


def drop_leaking(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item is found, with all their columns."""
    for items in _item_sets(benchmark):

        def clean(texts: pa.Array, items: ItemSet = items) -> np.ndarray:
            kept = np.ones(len(texts), dtype=bool)
            kept[[row for row, *_ in _leaks(items, texts)]] = False
            return kept

        documents = sift_rows(documents, clean)
    return documents


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Find the benchmark's items in all documents of ``root``."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
