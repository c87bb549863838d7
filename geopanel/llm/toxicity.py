"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

A word enters the network as the sum of a word vector and the mean of its character n-gram vectors, so unseen
words are read through their parts. The network runs over all overlapping windows of a text; attention then
weighs every position of every window, and the weighted mean state gives the score of the whole text. Training is
plain numpy on a bounded sample; scoring is one pass over the documents without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geopanel.llm.textbytes import LETTERS, blocks, mix, slice_hashes, word_bounds
from geopanel.session import materialize
from geopanel.sources.tables import read_table

WINDOW = 32
STRIDE = 16
THRESHOLD = 0.7
WORD_SLOTS, PART_SLOTS = 1 << 17, 1 << 17
PART_SIZES = (3, 5, 7)
MIN_TEXTS = 5  # a word or word part in fewer sample texts has no vector, so chance words teach nothing
INPUTS, HIDDEN = 12, 8


Weights = dict[str, np.ndarray]


class Vocabulary:
    """Distinct words of a block: their word slot and the slots of their character n-grams."""

    def __init__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray):
        _, example, self.word_of = np.unique(slice_hashes(data, start, end), return_index=True, return_inverse=True)
        start, end = start[example], end[example]
        self.word = (slice_hashes(data, start, end) & np.uint64(WORD_SLOTS - 1)).astype(np.int64)
        owners, slots = [], []
        for size in PART_SIZES:  # parts of one size, each marked if it begins the word; a short word is one part
            n = np.maximum(end - start - size + 1, 1)
            owner = np.repeat(np.arange(len(start)), n)
            nth = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
            a = start[owner] + nth
            key = slice_hashes(data, a, np.minimum(a + size, end[owner])) + (nth == 0).astype(np.uint64)
            owners.append(owner)
            slots.append((mix(key) & np.uint64(PART_SLOTS - 1)).astype(np.int64))
        order = np.argsort(np.concatenate(owners), kind="stable")
        self.part = np.concatenate(slots)[order]
        self.part_owner = np.concatenate(owners)[order]
        self.part_first = np.searchsorted(self.part_owner, np.arange(len(start)))
        self.part_count = np.diff(np.append(self.part_first, len(self.part_owner)))[:, None]

    def vectors(self, w: Weights) -> np.ndarray:
        parts = w["part"][w["part_row"][self.part]]
        parts = np.add.reduceat(parts, self.part_first) if len(parts) else parts
        return w["word"][w["word_row"][self.word]] + parts / self.part_count


def windows(doc: np.ndarray, n_docs: int, stride: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions ``(windows, WINDOW)``, -1 beyond the text's end, and each window's text.

    Windows start every ``stride`` words until one reaches the end, so every word is in at least one.
    """
    sizes = np.bincount(doc, minlength=n_docs)
    count = np.where(sizes > 0, 1 + np.maximum(-(-(sizes - WINDOW) // stride), 0), 0)
    owner = np.repeat(np.arange(n_docs), count)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    inside = nth[:, None] * stride + np.arange(WINDOW)
    return np.where(inside < sizes[owner][:, None], inside + (np.cumsum(sizes) - sizes)[owner][:, None], -1), owner


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _run(inputs: np.ndarray, at: np.ndarray, recurrent: np.ndarray, order: range, keep: bool) -> tuple[np.ndarray, list]:
    """States ``(WINDOW, windows, HIDDEN)`` of one direction; padding leaves the state as it is."""
    state, states, trace = np.zeros((at.shape[0], HIDDEN), np.float32), np.empty((WINDOW, at.shape[0], HIDDEN), np.float32), []
    for t in order:
        x, inner, real = inputs[at[:, t]], state @ recurrent, (at[:, t] >= 0)[:, None]
        gates = _sigmoid(x[:, : 2 * HIDDEN] + inner[:, : 2 * HIDDEN])
        reset, update = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(x[:, 2 * HIDDEN :] + reset * inner[:, 2 * HIDDEN :])
        if keep:
            trace.append((state, inner[:, 2 * HIDDEN :], reset, update, new, real))
        state = np.where(real, new + update * (state - new), state)
        states[t] = state
    return states, trace


def forward(w: Weights, vocabulary: Vocabulary, at: np.ndarray, owner: np.ndarray, n_docs: int, keep: bool = False) -> tuple:
    """Log-odds of every text, and what training needs if ``keep``."""
    vectors = vocabulary.vectors(w)
    table = np.vstack([vectors @ w["input"] + w["gate_bias"], np.zeros((1, 6 * HIDDEN), np.float32)])
    word_at = np.where(at >= 0, np.append(vocabulary.word_of, 0)[at], -1)
    ahead, trace_a = _run(table[:, : 3 * HIDDEN], word_at, w["ahead"], range(WINDOW), keep)
    back, trace_b = _run(table[:, 3 * HIDDEN :], word_at, w["back"], range(WINDOW - 1, -1, -1), keep)
    states = np.concatenate([ahead, back], axis=2)
    energy = np.where(at.T >= 0, states @ w["attention"], -np.inf)
    top = np.full(n_docs, -np.inf)
    np.maximum.at(top, owner, energy.max(axis=0))
    share = np.exp(energy - top[owner])
    total = np.bincount(owner, share.sum(axis=0), minlength=n_docs)
    share = (share / total[owner]).astype(np.float32)
    by_window = np.einsum("tb,tbh->bh", share, states)
    pooled = np.column_stack([np.bincount(owner, column, minlength=n_docs) for column in by_window.T])
    scores = pooled @ w["output"] + w["bias"]
    return (scores, pooled, share, states, vectors, word_at, trace_a, trace_b) if keep else (scores,)


def _back(slope: np.ndarray, trace: list, order: list[int], recurrent: np.ndarray, word_at: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of one direction's recurrent weights and of its inputs by distinct word."""
    carry, of_weights = np.zeros_like(slope[0]), np.zeros_like(recurrent)
    steps, places = [], []
    for (before, inner, reset, update, new, real), t in zip(reversed(trace), reversed(order), strict=True):
        now = carry + slope[t]
        active = np.where(real, now, 0)
        d_new = active * (1 - update) * (1 - new**2)
        d_update = active * (before - new) * update * (1 - update)
        d_reset = d_new * inner * reset * (1 - reset)
        by_inner = np.concatenate([d_reset, d_update, d_new * reset], axis=1)
        of_weights += before.T @ by_inner
        carry = np.where(real, active * update, now) + by_inner @ recurrent.T
        steps.append(np.concatenate([d_reset, d_update, d_new], axis=1))
        places.append(word_at[:, t])
    return of_weights, _gather(np.concatenate(places), np.concatenate(steps), n_words + 1)[:-1]


def _gather(at: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sum rows by index; index -1 is the last row."""
    at = np.where(at < 0, n - 1, at)
    return np.column_stack([np.bincount(at, column, minlength=n) for column in values.T]).astype(np.float32)


def gradient(w: Weights, vocabulary: Vocabulary, at: np.ndarray, owner: np.ndarray, labels: np.ndarray) -> tuple[float, Weights]:
    """Mean log loss and its slope in every weight."""
    scores, pooled, share, states, vectors, word_at, trace_a, trace_b = forward(w, vocabulary, at, owner, len(labels), keep=True)
    loss = float(np.mean(np.logaddexp(0, scores) - labels * scores))
    error = (_sigmoid(scores) - labels) / len(labels)
    by_pool = (error[:, None] * w["output"]).astype(np.float32)
    by_share = np.einsum("tbh,bh->tb", states, by_pool[owner])
    mean = np.bincount(owner, (share * by_share).sum(axis=0), minlength=len(labels))
    by_energy = (share * (by_share - mean[owner])).astype(np.float32)
    by_state = share[:, :, None] * by_pool[owner] + by_energy[:, :, None] * w["attention"]
    n, forwards = len(vectors), list(range(WINDOW))
    ahead, table_a = _back(by_state[:, :, :HIDDEN], trace_a, forwards, w["ahead"], word_at, n)
    back, table_b = _back(by_state[:, :, HIDDEN:], trace_b, forwards[::-1], w["back"], word_at, n)
    by_table = np.hstack([table_a, table_b])
    by_vector = by_table @ w["input"].T
    return loss, {
        "output": error @ pooled, "bias": error.sum(), "attention": np.einsum("tb,tbh->h", by_energy, states),
        "ahead": ahead, "back": back, "input": vectors.T @ by_table, "gate_bias": by_table.sum(axis=0),
        "word": _gather(w["word_row"][vocabulary.word], by_vector, len(w["word"])),
        "part": _gather(w["part_row"][vocabulary.part], (by_vector / vocabulary.part_count)[vocabulary.part_owner], len(w["part"])),
    }


def new_weights(word_counts: np.ndarray, part_counts: np.ndarray, seed: int = 0) -> Weights:
    """Random weights; slots in at least ``MIN_TEXTS`` texts get a row of their own, the others share the zero row 0."""
    rng = np.random.default_rng(seed)
    rows = {k: np.where(n >= MIN_TEXTS, np.cumsum(n >= MIN_TEXTS), 0).astype(np.int32) for k, n in (("word_row", word_counts), ("part_row", part_counts))}
    shapes = {
        "word": (rows["word_row"].max() + 1, INPUTS), "part": (rows["part_row"].max() + 1, INPUTS), "input": (INPUTS, 6 * HIDDEN),
        "gate_bias": (6 * HIDDEN,), "ahead": (HIDDEN, 3 * HIDDEN), "back": (HIDDEN, 3 * HIDDEN), "attention": (2 * HIDDEN,), "output": (2 * HIDDEN,), "bias": (),
    }
    scales = {"word": 0.05, "gate_bias": 0.0, "bias": 0.0}
    w = {k: np.asarray(rng.normal(scale=scales.get(k, 0.3), size=s), dtype=np.float32) for k, s in shapes.items()}
    w["word"][0] = w["part"][0] = 0
    return w | rows


def _read(texts: list[str], stride: int) -> tuple[Vocabulary, np.ndarray, np.ndarray]:
    (_, _, data, offsets), = blocks(pa.array(texts, pa.large_string()), limit=1 << 62)
    return _words(data, offsets, stride)


def _words(data: np.ndarray, offsets: np.ndarray, stride: int) -> tuple[Vocabulary, np.ndarray, np.ndarray]:
    data = LETTERS[data]
    start, end, doc = word_bounds(data, offsets)
    return Vocabulary(data, start, end), *windows(doc, len(offsets) - 1, stride)


def train(texts: list[str], labels: np.ndarray, rounds: int = 8, batch: int = 64, rate: float = 0.01) -> Weights:
    """Fit the network to 0/1 labels with Adam steps over shuffled batches."""
    order, n_batches = np.random.default_rng(2), -(-len(texts) // batch)
    shuffled = order.permutation(len(texts))
    ready = [(*_read([texts[i] for i in some], WINDOW), labels[some]) for some in (shuffled[i::n_batches] for i in range(n_batches))]
    word_counts, part_counts = np.zeros(WORD_SLOTS), np.zeros(PART_SLOTS)
    for vocabulary, at, owner, _ in ready:
        n = len(vocabulary.word)
        pairs = np.unique(np.where(at >= 0, owner[:, None] * n + np.append(vocabulary.word_of, 0)[at], -1))
        texts_with = np.bincount(pairs[pairs >= 0] % max(n, 1), minlength=n)
        word_counts += np.bincount(vocabulary.word, texts_with, minlength=WORD_SLOTS)
        part_counts += np.bincount(vocabulary.part, texts_with[vocabulary.part_owner], minlength=PART_SLOTS)
    w, first, second, step = new_weights(word_counts, part_counts), {}, {}, 0
    for epoch in range(rounds):
        for i in order.permutation(len(ready)):
            _, slopes = gradient(w, *ready[i])
            step += 1
            for k, g in slopes.items():
                power = np.square(g)
                if k in ("word", "part"):
                    g[0] = 0
                    power = power + power.sum() / max(np.count_nonzero(g), 1)  # a rare row moves less than a frequent one
                first[k] = 0.9 * first.get(k, 0) + 0.1 * g
                second[k] = 0.99 * second.get(k, 0) + 0.01 * power
                move = (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)
                w[k] = (w[k] - rate * (1 - epoch / rounds) * move).astype(np.float32)
    return w


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_documents: int = 1600, max_bytes: int = 4000) -> Weights:
    """Train on documents labelled toxic (1) or not (0).

    The sample holds up to half of ``max_documents`` of either kind, of at most ``max_bytes`` each, those with the
    lowest ids by a fixed hash; this bounds the driver's work. The bias then returns to the true share of toxic
    labels. Without labels of both kinds every text scores that share, or 0.5 without any.
    """
    rated = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    totals = {r.toxic: r.n for r in rated.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    # rows are chosen by ids and hashes alone; only the chosen ones then send their texts
    texts = documents.select("doc_id", "text").where(F.octet_length("text").between(1, max_bytes)).withColumn("text_hash", F.xxhash64("text"))
    usable = materialize(documents.sparkSession, texts.drop("text").distinct().join(rated, "doc_id"), "rated-texts")
    chosen = [usable.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "text_hash").limit(max_documents // 2) for kind in (0, 1)]
    fetched = texts.join(F.broadcast(chosen[0].union(chosen[1])), ["doc_id", "text_hash"]).dropDuplicates(["doc_id", "text_hash"])
    sample = [(r.text, r.toxic) for r in fetched.orderBy("toxic", F.xxhash64("doc_id"), "text_hash").collect()]
    found = np.array([y for _, y in sample])
    odds = np.log((totals.get(1, 0) + 0.5) / (totals.get(0, 0) + 0.5))
    if len(set(found.tolist())) < 2:
        w = new_weights(np.zeros(WORD_SLOTS), np.zeros(PART_SLOTS))
        return w | {"output": np.zeros_like(w["output"]), "bias": np.float32(odds)}
    w = train([t for t, _ in sample], found)
    w["bias"] = np.float32(w["bias"] + odds - np.log(found.sum() / (len(found) - found.sum())))
    return w


def score_toxicity(documents: DataFrame, w: Weights, *keep: Column | str) -> DataFrame:
    """The probability that each whole text is toxic, beside the columns ``keep``; one row per input row.

    A text without words gets the score of the bias alone.
    """
    rows = documents.select(*keep, F.col("text"))
    schema = T.StructType(rows.schema.fields[:-1]).add("score", "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.full(len(batch), float(w["bias"]))
            for first, end, data, offsets in blocks(batch.column(batch.num_columns - 1)):
                vocabulary, at, owner = _words(data, offsets, STRIDE)
                if len(owner):
                    scores[first:end] = forward(w, vocabulary, at, owner, end - first)[0]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(_sigmoid(scores))], [*batch.schema.names[:-1], "score"])

    return rows.mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; a third of the ids, by checksum, is never learnt from."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    w = fit_toxicity(documents, labels.where(~held_out))
    scored = score_toxicity(documents, w, F.col("doc_id").cast("long"), held_out.alias("held_out"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
