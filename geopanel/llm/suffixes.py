"""Removal of every byte string that occurs more than once, found with suffix arrays.

A string of ``length`` bytes always holds an anchor: the 65 bytes in it with the lowest hash. Equal strings have equal
anchors in equal places, so strings need comparing only where the text around an anchor also stands elsewhere. Spark
counts these surroundings for all texts. Where whole surroundings repeat, so do all strings in them; where only their
middle repeats, a suffix array over the few differing variants brings equal strings side by side. The array is built
in linear grouping steps: groups of suffixes with the same Lyndon prefix are processed in descending order, each
extending the groups of its previous smaller suffixes; the order inside the groups then follows in one pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.llm.textbytes import blocks, mix, repeated, slice_hashes, sorted_groups
from geopanel.session import ensure_adaptive, materialize
from geopanel.sources.tables import read_table

LENGTH = 400
ANCHOR = 65
STEP = 112  # strings that start this close together around one anchor are judged together
ARRAY_BYTES = 100_000
MANY_VARIANTS = 64  # places with more variants are compared by counting string hashes instead


def suffix_array(text: bytes | list[int]) -> list[int]:
    """Start positions of all suffixes of ``text`` in ascending order."""
    n = len(text) + 1
    first: dict[int, list[int]] = {}
    for i, symbol in enumerate(text):
        first.setdefault(symbol, []).append(i)
    members = [[n - 1], *(first[symbol] for symbol in sorted(first))]  # the empty suffix is the smallest
    group = [0] * n
    for number, places in enumerate(members):
        for i in places:
            group[i] = number
    size, done = [1] * len(members), [False] * len(members)
    below, above = list(range(-1, len(members) - 1)), [*range(1, len(members)), -1]
    smaller, order, current = [-1] * n, [], len(members) - 1
    while current >= 0:
        own = sorted(i for i in members[current] if group[i] == current)
        done[current] = True
        times: dict[int, int] = {}
        for i in own:
            j = i - 1
            while j >= 0 and done[group[j]]:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                times[j] = times.get(j, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for j, k in times.items():
            moved.setdefault((-k, group[j]), []).append(j)
        for (k, old), places in sorted(moved.items()) if len(moved) > 1 else moved.items():
            new, upper = len(members), above[old]  # more repeats of this group's prefix sort higher
            members.append(places)
            size.append(size[old] - k * size[current])
            done.append(False)
            below.append(old)
            above.append(upper)
            above[old] = new
            below[upper] = new
            for j in places:
                group[j] = new
        if own:
            order.append((current, len(own)))
        current = below[current]
    slot, start = {}, 0
    for number, count in reversed(order):
        slot[number] = start
        start += count
    found = [n - 1] * n
    for rank in range(n):
        end = found[rank]
        i = end - 1
        while i >= 0 and i + size[group[i]] == end:
            found[slot[group[i]]] = i
            slot[group[i]] += 1
            i = smaller[i]
    return found[1:]


def _window_minima(keys: np.ndarray, width: int) -> np.ndarray:
    """The least key of each run of ``width`` keys."""
    n = len(keys) - width + 1
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(keys)] = keys
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def _surroundings(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text number, first string start, and hashes of the middle and of the whole of each surrounding."""
    if len(data) < length:
        return tuple(np.empty(0, dtype=t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    places = np.arange(len(data) - ANCHOR + 1)
    keys = slice_hashes(data, places, places + ANCHOR)
    bits = np.uint64(28)
    least = _window_minima((keys >> bits << bits) | places.astype(np.uint64), length - ANCHOR + 1)
    starts = np.arange(len(least))
    doc = np.searchsorted(offsets, starts, side="right") - 1
    starts = starts[starts + length <= offsets[doc + 1]]
    doc = doc[starts] if len(starts) < len(doc) else doc
    anchor = (least[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    part = (anchor - starts) // STEP
    change = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0) | (np.diff(doc, prepend=-1) != 0))
    anchor, part, doc = anchor[change], part[change], doc[change]
    last = anchor - part * STEP
    base = last - STEP + 1
    low, high = np.maximum(base, offsets[doc]), np.minimum(last + length, offsets[doc + 1])
    middle = slice_hashes(data, last, base + length) + part.astype(np.uint64)
    whole = slice_hashes(data, low, high) + (low - base).astype(np.uint64)
    return doc, base - offsets[doc], mix(middle), mix(whole + np.uint64(3))


def _merge(places: np.ndarray) -> list[dict[str, int]]:
    """Runs of consecutive numbers."""
    cuts = np.flatnonzero(np.diff(places) != 1) + 1
    return [{"first": int(p[0]), "last": int(p[-1])} for p in np.split(places, cuts) if len(p)]


def _placed(strings: np.ndarray, middles: np.ndarray, distances: np.ndarray) -> np.ndarray:
    """Hashes of strings together with their middle and their distance from it."""
    return mix(strings ^ mix(middles.astype(np.int64).view(np.uint64) + distances.astype(np.uint64)))


def repeated_in(variants: list[bytes], middles: np.ndarray, skips: np.ndarray, length: int) -> list[np.ndarray]:
    """For each variant, the starts of the strings of ``length`` bytes that other variants of its middle hold too.

    Equal strings stand equally far from their middle. Variants of other middles may be cut from the same place of
    one text, so an equal string there, or at another distance, proves nothing.
    """
    data = np.frombuffer(b"".join(variants), dtype=np.uint8)
    ends = np.cumsum([len(v) for v in variants])
    # all variants of a middle agree in it, so one symbol of its own stands for it in the array
    number = {m: 256 + i for i, m in enumerate(dict.fromkeys(middles.tolist()))}
    symbols: list[int] = []
    short, lead = [], STEP - 1 - skips
    for variant, middle, before in zip(variants, middles.tolist(), lead.tolist(), strict=True):
        symbols += [*variant[:before], number[middle], *variant[length - STEP + 1 + before :]]
        short.append(len(symbols))
    order = np.array(suffix_array(symbols), dtype=np.int64)
    owner = np.searchsorted(short, order, side="right")
    place = order - np.concatenate([[0], short])[owner]
    inside = (place <= lead[owner]) & (place + length <= np.array([len(v) for v in variants])[owner])  # strings start before or at the middle
    order = (ends - [len(v) for v in variants])[owner[inside]] + place[inside]
    begins = ends - [len(v) for v in variants]
    key = slice_hashes(data, order, order + length)
    same = key[1:] == key[:-1]
    order = order[np.append(same, False) | np.insert(same, 0, False)] if len(order) else order
    owner = np.searchsorted(ends, order, side="right")
    key = _placed(slice_hashes(data, order, order + length), middles[owner], order - begins[owner] + skips[owner])
    again = np.sort(order[repeated(key)])
    cuts = np.searchsorted(again, [*begins, ends[-1]])
    return [again[a:b] - begin for a, b, begin in zip(cuts[:-1], cuts[1:], begins, strict=True)]


RANGES = "array<struct<first: int, last: int>>"


def _ranges(starts: Column) -> Column:
    """Runs of consecutive numbers in an array of at most ``STEP`` distinct starts."""
    firsts = F.array_sort(F.filter(starts, lambda x: ~F.array_contains(starts, x - 1)))
    lasts = F.array_sort(F.filter(starts, lambda x: ~F.array_contains(starts, x + 1)))
    return F.zip_with(firsts, lasts, lambda a, b: F.struct(a.alias("first"), b.alias("last")))


def remove_repeats(spark: SparkSession, documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts anywhere else in the table.

    Strings never cross texts and are judged on the input; overlapping occurrences count. Returns one row per input
    row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), ``kept`` (the remaining bytes)
    and their SHA-256. A null text is empty. Repeated rows repeat each other's text. Other columns are not read.
    """
    ensure_adaptive(spark)
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_id"), F.coalesce("text", F.lit("")).alias("text"))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in blocks(batch.column("text")):
                doc, base, middle, whole = _surroundings(data, offsets, length)
                at = pa.array(doc + row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(at), batch.column("text_id").take(at), pa.array(base.astype(np.int32)), pa.array(middle.view(np.int64)), pa.array(whole.view(np.int64))],
                    ["doc_id", "text_id", "base", "middle", "whole"],
                )

    places = materialize(spark, documents.mapInArrow(look, "doc_id long, text_id long, base int, middle long, whole long"), "surroundings")
    counts = places.groupBy("middle").agg(F.count("*").alias("n"), (F.min("whole") == F.max("whole")).alias("alike")).where("n > 1").drop("n")
    places = materialize(spark, places.join(materialize(spark, counts, "repeated-middles"), "middle"), "repeated-places")

    variants = places.where("not alike").groupBy("middle", "whole").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "text_id", "base")).alias("example"))
    variants = materialize(spark, variants, "variants")
    many = variants.groupBy("middle").agg((F.count("*") > MANY_VARIANTS).alias("many"))
    asked = variants.join(many, "middle").groupBy("example.doc_id", "example.text_id").agg(F.collect_list(F.struct("middle", "whole", "n", "many", "example.base")).alias("asked"))
    asked = asked.select(F.col("doc_id").alias("at_id"), F.col("text_id").alias("at_text"), "asked")
    here = F.col("doc_id").eqNullSafe(F.col("at_id")) & (F.col("text_id") == F.col("at_text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, asked in zip(batch.column("text"), batch.column("asked"), strict=True):
                data, rows = text.as_py().encode(), asked.as_py()
                skip = [max(0, -r["base"]) for r in rows]
                pieces = [data[r["base"] + s : r["base"] + STEP - 1 + length] for r, s in zip(rows, skip, strict=True)]
                yield pa.RecordBatch.from_pydict({
                    **{k: pa.array([r[k] for r in rows]) for k in ("middle", "whole", "n", "many")},
                    "skip": pa.array(skip, pa.int32()), "piece": pa.array(pieces, pa.binary()),
                })

    pieces = documents.join(asked, here).select("text", "asked").mapInArrow(cut, "middle long, whole long, n long, many boolean, skip int, piece binary")
    pieces = materialize(spark, pieces, "variant-pieces")

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, total = [], 0

        def judged() -> pa.RecordBatch:
            table = pa.concat_tables(waiting)
            ranges = []
            found = repeated_in(table.column("piece").to_pylist(), table.column("middle").to_numpy(), table.column("skip").to_numpy(), length)
            for starts, n, skip, piece in zip(found, *(table.column(c).to_pylist() for c in ("n", "skip", "piece")), strict=True):
                ranges.append(_merge((np.arange(len(piece) - length + 1) if n > 1 else starts) + skip))
            kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
            return pa.RecordBatch.from_arrays([table.column("middle").combine_chunks(), table.column("whole").combine_chunks(), pa.array(ranges, kind)], ["middle", "whole", "ranges"])

        for table, _ in sorted_groups(batches, ["middle"]):
            waiting.append(table)
            total += sum(map(len, table.column("piece").to_pylist()))
            if total > ARRAY_BYTES:
                yield judged()
                waiting, total = [], 0
        if waiting:
            yield judged()

    few = pieces.where("not many").repartition("middle").sortWithinPartitions("middle", "whole")
    ranges = few.mapInArrow(order, f"middle long, whole long, ranges {RANGES}")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = batch.column("piece").to_pylist()
            sizes = np.array([len(p) for p in pieces], dtype=np.int64)
            counts = np.maximum(sizes - length + 1, 0)
            row = np.repeat(np.arange(len(pieces)), counts)
            if not len(row):
                continue
            inside = np.arange(len(row)) - (np.cumsum(counts) - counts)[row]
            starts = (np.cumsum(sizes) - sizes)[row] + inside
            first = inside + batch.column("skip").to_numpy()[row]
            text = np.frombuffer(b"".join(pieces), dtype=np.uint8)
            key = _placed(slice_hashes(text, starts, starts + length), batch.column("middle").to_numpy()[row], first).view(np.int64)
            same = [batch.column(c).take(pa.array(row)) for c in ("middle", "whole", "n")]
            yield pa.RecordBatch.from_arrays([*same, pa.array(first.astype(np.int32)), pa.array(key)], ["middle", "whole", "n", "first", "string"])

    strings = materialize(spark, pieces.where("many").mapInArrow(digest, "middle long, whole long, n long, first int, string long"), "placed-strings")
    twice = materialize(spark, strings.groupBy("string").agg(F.sum("n").alias("total")).where("total > 1").select("string"), "repeated-strings")
    counted = strings.join(twice, "string").groupBy("middle", "whole").agg(_ranges(F.collect_set("first")).alias("ranges"))
    ranges = materialize(spark, ranges.unionByName(counted), "repeated-ranges")

    at_place = F.transform("ranges", lambda r: F.struct((F.col("base") + r.first).alias("first"), (F.col("base") + r.last).alias("last")))
    everywhere = F.array(F.struct(F.lit(0).alias("first"), F.lit(STEP - 1).alias("last")))
    hits = places.where("alike").select("doc_id", "text_id", "base", everywhere.alias("ranges")).unionByName(
        places.where("not alike").join(ranges, ["middle", "whole"]).select("doc_id", "text_id", "base", "ranges")
    )
    gone = hits.groupBy(F.col("doc_id").alias("at_id"), F.col("text_id").alias("at_text")).agg(F.flatten(F.collect_set(at_place)).alias("hits"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = batch.column("hits")
            counts = hits.value_lengths().fill_null(0).to_numpy()
            first, last = (hits.flatten().field(k).to_numpy() for k in (0, 1))
            cuts = np.concatenate([[0], np.cumsum(counts)])
            out = []
            for text, a, b in zip(batch.column("text"), cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                kept = data = text.as_py().encode()
                spans = 0
                if a < b:
                    begins, ends = np.maximum(first[a:b], 0), np.minimum(last[a:b], len(data) - length) + length
                    real = begins + length <= ends
                    change = np.bincount(begins[real], minlength=len(data) + 1) - np.bincount(ends[real], minlength=len(data) + 1)
                    covered = np.cumsum(change[:-1]) > 0
                    kept = np.frombuffer(data, dtype=np.uint8)[~covered].tobytes()
                    spans = int(np.count_nonzero(covered[1:] & ~covered[:-1])) + int(covered[0])
                out.append((len(data), len(data) - len(kept), spans, kept, hashlib.sha256(kept).hexdigest()))
            if out:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*out, strict=True))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    rows = documents.join(gone, here, "left").select("doc_id", "text", "hits")
    return rows.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")


def documents_without_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document of ``root`` once repeated strings are gone.

    The last column, ``text``, is the remaining text. A character cut in two by the removal shows as the replacement
    character there; the checksum is that of the bytes.
    """
    left = remove_repeats(spark, read_table(spark, root, "documents"))
    return left.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")
