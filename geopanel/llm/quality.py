"""Quality rules: count-based rejections, then a labelling of each document's lines.

A linear-chain conditional random field marks every line as content or boilerplate, and a document stays when
enough of its words stand in content lines. All work is per document: no shuffle, and each text is read whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geopanel.llm import crf
from geopanel.llm.textbytes import blocks, mix, repeated, sift_rows, slice_hashes, window_hashes, word_bounds
from geopanel.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_CONTENT_SHARE = 0.5

VERDICT_SCHEMA = T.StructType(
    [T.StructField("doc_id", T.LongType())]
    + [T.StructField(c, T.LongType()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_content_lines")]
    + [T.StructField("content_share", T.DoubleType())]
    + [T.StructField(c, T.BooleanType()) for c in ("base_failed", "kept")]
)


def _table(chars: bytes) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(chars)] = True
    return out


_SYMBOL, _UPPER, _LOWER = _table(SYMBOLS), _table(bytes(range(65, 91))), _table(bytes(range(97, 123)))
_DIGIT, _BAR, _SHOUT = _table(b"0123456789"), _table(b"|"), _table(b"!?")
_CHARACTER = (np.arange(256) & 0xC0) != 0x80


class _Block:
    """Words, lines and counts of one block of texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        n = len(offsets) - 1
        start, end, doc = word_bounds(data, offsets)
        hashes = slice_hashes(data, start, end)
        salt = mix(doc.astype(np.uint64) + np.uint64(1))
        characters = np.concatenate([[0], np.cumsum(_CHARACTER[data])])
        self.n_words = np.bincount(doc, minlength=n)
        self.word_chars = np.bincount(doc, characters[end] - characters[start], minlength=n).astype(np.int64)
        symbols = np.concatenate([[0], np.cumsum(_SYMBOL[data])])
        self.n_symbols = symbols[offsets[1:]] - symbols[offsets[:-1]]

        # windows found twice in a text cover their words
        windows, first = window_hashes(hashes, doc, REPEAT_WINDOW)
        again = first[repeated(windows ^ salt[first])]
        cover = np.zeros(len(start) + 1, dtype=np.int64)
        np.add.at(cover, again, 1)
        np.add.at(cover, again + REPEAT_WINDOW, -1)
        self.n_repeat_words = np.bincount(doc, np.cumsum(cover[:-1]) > 0, minlength=n).astype(np.int64)

        # lines with at least one word
        breaks = np.concatenate([[0], np.cumsum(data == 10)])
        line = breaks[start] + doc  # a text's end also ends its line
        lead = np.flatnonzero(np.diff(line, prepend=-1))
        self.line_doc, stops = doc[lead], np.append(lead[1:], len(start))
        newline = np.flatnonzero(data == 10)
        bounds = np.unique(np.concatenate([offsets, newline + 1]))
        at = np.searchsorted(bounds, start[lead], side="right") - 1
        line_start, line_end = bounds[at], bounds[np.minimum(at + 1, len(bounds) - 1)]
        line_end = line_end - ((line_end > line_start) & (data[line_end - 1] == 10)) if len(data) else line_end
        keys = slice_hashes(data, line_start, line_end) ^ salt[lead]
        _, earliest = np.unique(keys, return_index=True)
        fresh = np.zeros(len(lead), dtype=bool)
        fresh[earliest] = True
        self.n_dup_lines = np.bincount(self.line_doc[~fresh], minlength=n)
        self.line_offsets = np.searchsorted(self.line_doc, np.arange(n + 1))
        self.line_words = stops - lead

        twins = np.zeros(len(start) + 1, dtype=np.int64)
        same = (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])
        twins[2:] = np.cumsum(same)
        size = np.maximum(line_end - line_start, 1)

        def share(table: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(table[data])])
            return (sums[line_end] - sums[line_start]) / size

        upper, lower = share(_UPPER), share(_LOWER)
        numbers = (share(_SYMBOL), share(_BAR), share(_SHOUT), share(_DIGIT), upper / (upper + lower + 1e-9),
                   (twins[stops] - twins[np.minimum(lead + 1, len(start))]) / self.line_words)
        steps = ((0.02, 0.1, 0.3), (0.01, 0.04), (0.02, 0.1), (0.1, 0.4), (0.3, 0.7), (0.1, 0.3))
        marks = [np.ones(len(lead)), self.line_words < 4, self.line_words > 40, ~fresh]
        marks += [x > bound for x, bounds_ in zip(numbers, steps, strict=True) for bound in bounds_]
        self.features = np.column_stack(marks).astype(np.float64)


def _verdicts(batches: Iterable[pa.RecordBatch], field: crf.LineField) -> Iterator[tuple[pa.RecordBatch, dict]]:
    """Each batch with the counts and verdicts of its rows."""
    for batch in batches:
        parts: list[dict] = []
        for first, end, data, offsets in blocks(batch.column("text")):
            b = _Block(data, offsets)
            n = end - first
            content = crf.viterbi(field, b.features, b.line_offsets) == 1
            words = np.bincount(b.line_doc, content * b.line_words, minlength=n)
            share = words / np.maximum(b.n_words, 1)
            failed = (b.n_words < MIN_WORDS) | (100 * b.n_repeat_words > MAX_REPEAT_PERCENT * b.n_words)
            parts.append({
                "n_words": b.n_words, "word_chars": b.word_chars, "n_symbols": b.n_symbols,
                "n_dup_lines": b.n_dup_lines, "n_repeat_words": b.n_repeat_words,
                "n_lines": np.diff(b.line_offsets), "n_content_lines": np.bincount(b.line_doc[content], minlength=n),
                "content_share": share, "base_failed": failed, "kept": ~failed & (share >= MIN_CONTENT_SHARE),
            })
        if parts:
            yield batch, {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}


def fit_line_field(documents: DataFrame, labels: DataFrame, max_documents: int = 2000) -> crf.LineField:
    """Learn the line weights from a bounded sample of documents labelled good (1) or poor (0).

    Every line starts from its document's label; the field then weighs a line's looks against its neighbours.
    ``max_documents`` bounds what reaches the driver; the sample is the lowest ids by a fixed hash.
    Without any labelled document every line counts as content.
    """
    rated = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("rating"))
    chosen = rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    rows = (
        documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .mapInArrow(_sample_lines, "features array<double>, lengths array<int>, rating int").collect()
    )
    if not rows:
        always = np.zeros((_feature_count(), 2))
        always[0, 1] = 1  # the first feature is 1 for every line
        return crf.LineField(always, np.zeros((2, 2)))
    features = np.concatenate([np.array(r.features).reshape(-1, _feature_count()) for r in rows])
    lengths = np.array([r.lengths[0] for r in rows])
    labels_ = np.repeat([r.rating for r in rows], lengths)
    return crf.fit(features, labels_, np.concatenate([[0], np.cumsum(lengths)]))


def _feature_count() -> int:
    return _Block(np.frombuffer(b"a", dtype=np.uint8), np.array([0, 1])).features.shape[1]


def _sample_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in blocks(batch.column("text")):
            b = _Block(data, offsets)
            lines = [b.features[i:j] for i, j in zip(b.line_offsets[:-1], b.line_offsets[1:], strict=True)]
            yield pa.RecordBatch.from_pydict({
                "features": pa.array([x.ravel() for x in lines], pa.list_(pa.float64())),
                "lengths": pa.array([[len(x)] for x in lines], pa.list_(pa.int32())),
                "rating": batch.column("rating")[first:end].cast(pa.int32()),
            })


def quality_rules(documents: DataFrame, field: crf.LineField) -> DataFrame:
    """Counts and verdict of every document: one row per input row.

    A null or empty text has no words, so it fails the base rules. Repeated rows each get their own, equal
    verdict; a null id stays null. Only ``doc_id`` and ``text`` are read; other columns cannot clash.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _verdicts(batches, field):
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **{k: pa.array(v) for k, v in found.items()}})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, VERDICT_SCHEMA)


def keep_good(documents: DataFrame, field: crf.LineField) -> DataFrame:
    """The documents that the quality rules keep, with all their columns."""

    def good(texts: pa.Array) -> np.ndarray:
        found = [v["kept"] for _, v in _verdicts([pa.RecordBatch.from_arrays([texts], ["text"])], field)]
        return np.concatenate([np.zeros(0, dtype=bool), *found])

    return sift_rows(documents, good)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document of ``root``, with line weights learnt from its rated documents."""
    documents = read_table(spark, root, "documents")
    return quality_rules(documents, fit_line_field(documents, read_table(spark, root, "labels")))
