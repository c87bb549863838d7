"""Vectorised work on the UTF-8 bytes of many texts at once, for code that runs inside Arrow tasks.

A batch column is cut into blocks of bounded size (a longer text forms a block of its own), and words,
word hashes and shingle hashes of a whole block come from a few numpy passes, without per-word Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_BYTES = 1 << 20

# Words are runs of anything but the six ASCII white-space characters.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

# Lower-case letters; all other ASCII characters count as spaces. Bytes of longer characters stay.
LETTERS = np.where((np.arange(256) >= 128) | ((LOWER >= ord("a")) & (LOWER <= ord("z"))), LOWER, 0x20).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (an invertible 64-bit finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.empty(n, dtype=np.uint64)
    out[0], done = 1, 1
    while done < n:
        step = min(done, n - done)
        out[done : done + step] = out[:step] * np.uint64(pow(base, done, 1 << 64))
        done += step
    return out


_TABLES: dict[str, np.ndarray] = {"up": _powers(_BASE, 1024), "down": _powers(_INVERSE, 1024)}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_TABLES["up"]) < n:
        size = 1 << int(n - 1).bit_length()
        _TABLES["up"], _TABLES["down"] = _powers(_BASE, size), _powers(_INVERSE, size)
    return _TABLES["up"], _TABLES["down"]


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks ``(first_row, end_row, bytes, offsets)``; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word of a block."""
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    word = ~IS_SPACE[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1] | edge[1:-1]
    ends[:-1] &= ~word[1:] | edge[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return start, end, np.searchsorted(offsets, start, side="right") - 1


def slice_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte slice; equal slices have equal hashes wherever they stand."""
    up, down = _tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


_PLACES = np.random.default_rng(7).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def window_hashes(words: np.ndarray, doc: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and the index of each run's first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    total = np.zeros(n, dtype=np.uint64)
    for j in range(size):
        total += words[j : j + n] * _PLACES[j]
    inside = np.flatnonzero(doc[:n] == doc[size - 1 :])
    return mix(total[inside]), inside


def repeated(keys: np.ndarray) -> np.ndarray:
    """Mark the entries whose key occurs more than once."""
    ordered = np.sort(keys)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(again):
        return np.zeros(len(keys), dtype=bool)
    at = np.minimum(np.searchsorted(again, keys), len(again) - 1)
    return again[at] == keys


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str], most: int | None = None) -> Iterator[tuple[pa.Table, bool]]:
    """Rows of equal key from sorted batches, and whether the group goes on; groups beyond ``most`` come in parts.

    A following part starts with the last row of the part before it.
    """
    waiting: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if waiting is None else pa.concat_tables([waiting, table]).combine_chunks()
        if not len(table):
            continue
        columns = [table.column(k).to_numpy() for k in keys]
        cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        bounds = [0, *cuts.tolist()]
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield table.slice(a, b - a), False
        waiting = table.slice(bounds[-1])
        if most and len(waiting) > most:
            yield waiting, True
            waiting = waiting.slice(len(waiting) - 1)
    if waiting is not None and len(waiting):
        yield waiting, False


def sift_rows(documents: DataFrame, keep: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of ``documents`` for which ``keep``, given a batch's texts, says so; all columns are kept.

    Other columns get plain names on the way, as rows cannot be handed to Python under names that hold a dot.
    """
    plain = documents.toDF(*[n if n == "text" else f"column{i}" for i, n in enumerate(documents.columns)])

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(keep(batch.column("text")), pa.bool_()))

    return plain.mapInArrow(sift, plain.schema).toDF(*documents.columns)
