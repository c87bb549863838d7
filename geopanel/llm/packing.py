"""Packing tokenized documents into fixed-length training sequences by best-fit decreasing.

Only document lengths decide a packing, and there are at most ``capacity`` of them. So the packing is worked out
on the histogram of lengths: documents of one length are placed run by run, each run into the tightest open
sequences, which a segment tree over remaining capacities finds in logarithmic time. The outcome is a small set of
placement rules whose size depends on the capacity, not on the number of documents; Spark then ranks the documents
within each length and looks their places up.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopanel.llm.textbytes import BLOCK_BYTES
from geopanel.session import materialize
from geopanel.sources.tables import read_table

CAPACITY = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
CACHED_WORDS = 600_000
#: How the tokenizer divides lower-case ASCII text, and what its special tokens start with.
ASCII_PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^ \t\n\v\f\ra-z0-9]+")
SPECIAL = "<|"
BUCKET_ROWS = 50_000

PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordEncoder:
    """Token ids of texts, as little-endian 32-bit bytes, through a cache of encoded words.

    The tokenizer never joins characters across white space, so a text's ids are those of its parts between
    spaces and line breaks. A part in ASCII is made up of lower-case words, digits and runs of symbols, most of which were
    seen in other parts. The cache starts afresh when it holds ``CACHED_WORDS`` entries.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {"": b""}

    def encode(self, texts: list[str]) -> list[bytes]:
        parts = [t.replace("\n", " ").split(" ") for t in texts]
        new = set().union(*parts).difference(self._known)
        if len(self._known) + len(new) > CACHED_WORDS:
            self._known = {"": b""}
            new = set().union(*parts).difference(self._known)
        plain = {word: ASCII_PIECE.findall(word.lower()) for word in new if word.isascii() and SPECIAL not in word}
        unseen = list(set().union(new.difference(plain), *plain.values()).difference(self._known))
        for i in range(0, len(unseen), 20_000):
            some = unseen[i : i + 20_000]
            for word, encoding in zip(some, self._tokenizer.encode_batch_fast(some, add_special_tokens=False), strict=True):
                self._known[word] = np.array(encoding.ids, dtype="<u4").tobytes()
        look = self._known.__getitem__
        self._known.update({word: b"".join(map(look, pieces)) for word, pieces in plain.items()})
        return [b"".join(map(look, words)) for words in parts]


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """One encoder per tokenizer file and worker process, so that tasks share its cache."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenize every whole text, end it with ``end_id`` and cut what is longer than ``capacity``.

    Returns one row per piece with its place in the document, its length and the CRC-32 of its ids. A null or
    empty text is a single piece that holds only ``end_id``.
    """
    closing = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        for batch in batches:
            ids, sizes = batch.column("doc_id"), np.cumsum([0, *batch.column("size").to_pylist()])
            row = 0
            while row < len(batch):
                end = max(row + 1, int(np.searchsorted(sizes, sizes[row] + BLOCK_BYTES, side="right")) - 1)
                texts = [t or "" for t in batch.column("text")[row:end].to_pylist()]
                out = [
                    (i, k // (4 * capacity), k // 4, min(capacity, (len(data) - k) // 4), zlib.crc32(data[k : k + 4 * capacity]))
                    for i, data in enumerate((found + closing for found in encode(texts)), row)
                    for k in range(0, len(data), 4 * capacity)
                ]
                at, piece, start, length, crc = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(at)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )
                row = end

    rows = documents.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"))
    return rows.mapInArrow(cut, PIECE_COLUMNS)


class CapacityTree:
    """Segment tree over remaining capacities that finds the smallest open one able to take a length."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._open = bytearray(2 * self._leaves)

    def set(self, remaining: int, is_open: bool) -> None:
        node = self._leaves + remaining
        self._open[node] = is_open
        while node > 1:
            node >>= 1
            self._open[node] = self._open[2 * node] | self._open[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest open capacity of at least ``length``."""
        node = self._leaves + length
        if self._open[node]:
            return length
        while node > 1:  # climb until a right-hand neighbour holds an open capacity, then descend to its first
            if node % 2 == 0 and self._open[node + 1]:
                node += 1
                while node < self._leaves:
                    node = 2 * node + (not self._open[2 * node])
                return node - self._leaves
            node >>= 1
        return None


@dataclass(frozen=True)
class Placement:
    """Items ``first_rank`` and on, of one length, go ``per_sequence`` each into sequences from ``sequence``."""

    length: int
    first_rank: int
    sequence: int
    offset: int
    per_sequence: int


def best_fit_decreasing(histogram: dict[int, int], capacity: int = CAPACITY) -> list[Placement]:
    """Place ``{length: count}`` items, longest first, each into the fullest sequence that still has room.

    Sequences with equal room are kept as ranges of numbers. A range takes as many items as fit before the next
    one is opened, which is what placing the items one by one would do.
    """
    tree, room, opened, placements = CapacityTree(capacity), {}, 0, []

    def put_back(remaining: int, first: int, count: int) -> None:
        if remaining and count:
            room.setdefault(remaining, []).append((first, count))
            tree.set(remaining, True)

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            remaining = tree.tightest(length)
            if remaining is None:
                remaining, per = capacity, capacity // length
                first, count = opened, -(-left // per)
                opened += count
            else:
                per = remaining // length
                first, count = room[remaining].pop()
                if not room[remaining]:
                    tree.set(remaining, False)
            used = min(count, -(-left // per))
            taken = min(left, used * per)
            placements.append(Placement(length, rank, first, capacity - remaining, per))
            full = taken // per
            put_back(remaining - per * length, first, full)
            if full < used:
                put_back(remaining - (taken - full * per) * length, first + full, 1)
            put_back(remaining, first + used, count - used)
            rank, left = rank + taken, left - taken
    return placements


def pack(spark: SparkSession, pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece (``doc_id``, ``piece``, ``length`` of 1 to ``capacity``) a sequence and an offset in it.

    Each length's pieces are ranked in buckets that grow in number with the table, so a length that most pieces
    share is ranked by many tasks. Pieces of equal id and number are ranked in any order. An empty table packs
    into no sequence.
    """
    pieces = materialize(spark, pieces, "token-pieces")
    buckets = pieces.count() // BUCKET_ROWS + 1
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    counts = materialize(spark, pieces.groupBy("length", "bucket").agg(F.count("*").alias("n")), "length-counts")
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # one row a length
    rules = best_fit_decreasing(histogram, capacity)
    lengths, ranks, sequences, offsets, per = (
        np.array([getattr(r, c) for r in rules], dtype=np.int64) for c in ("length", "first_rank", "sequence", "offset", "per_sequence")
    )
    ends = np.searchsorted(-lengths, -np.arange(capacity + 1), side="right")
    begins = np.searchsorted(-lengths, -np.arange(capacity + 1), side="left")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            low, high = begins[length], ends[length]
            while (high - low > 1).any():  # binary search for the last rule that starts at or before each rank
                middle = (low + high) // 2
                after = (ranks[middle] > rank) & (high - low > 1)
                low, high = np.where(after | (high - low <= 1), low, middle), np.where(after, middle, high)
            nth = rank - ranks[low]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequences[low] + nth // per[low]), pa.array(offsets[low] + nth % per[low] * length)],
                [*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
    columns = [c for c in pieces.columns if c != "bucket"]
    ranked = pieces.withColumn("nth", F.row_number().over(within)).join(starts, ["length", "bucket"])
    ranked = ranked.select(*columns, (F.col("ahead") + F.col("nth") - 1).alias("rank"))
    schema = ranked.drop("rank").schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(place, schema)


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack all documents of ``root``; the folder defaults to the setting TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(spark, token_pieces(read_table(spark, root, "documents"), path))
