"""Removal of line runs that repeat earlier ones, anywhere in the corpus.

Each document is a sequence of line ids. Prefix doubling names the first 1, 2, 4, ... lines of every suffix: the name
of a longer prefix is made from the names of its halves, so two suffixes carry the same name exactly when they start
with the same lines. Two overlapping prefixes name a run of any other length. Of each place, the shortest runs that are
long enough and start or end there are compared: together they cover every longer run, so equal names among them find
all lines of every maximal repeated run. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.functions.names import c
from geopanel.session import ensure_adaptive, materialize
from geopanel.sources.tables import read_table

MIN_CHARS = 120


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _names(x: Column, y: Column) -> tuple[Column, Column]:
    """Two independent 64-bit hashes, so that chance collisions stay out of reach for any corpus."""
    return F.xxhash64(x["a"], y["a"]).alias("a"), F.xxhash64(F.lit(1), x["b"], y["b"]).alias("b")


def _doubled(text: Column | str, min_chars: int) -> Column:
    """For 1, 2, 4, ... lines, the run from each line on (null past the end), as far as any has under ``min_chars``."""

    def double(levels: Column, half: Column) -> Column:
        last = F.element_at(levels, -1)
        pairs = F.zip_with(last, F.slice(last, half + 1, F.size(last)), lambda x, y: F.when(y.isNotNull(), F.struct((x["n"] + y["n"]).alias("n"), (x["size"] + y["size"]).alias("size"), *_names(x, y))))
        return F.when(F.exists(last, lambda x: x["size"] < min_chars), F.concat(levels, F.array(pairs))).otherwise(levels)

    single = F.transform(F.split(text, "\n"), lambda c: F.struct(F.lit(1).alias("n"), (F.length(c) + 1).alias("size"), F.xxhash64(c).alias("a"), F.xxhash64(F.lit(1), c).alias("b")))
    return F.aggregate(F.array(*(F.lit(1 << k) for k in range(min_chars.bit_length()))), F.array(single), double)


def _shortest(levels: Column, min_chars: int) -> Column:
    """The shortest runs with ``min_chars`` characters that start or end at each line."""

    def extend(short: Column, level: Column) -> Column:
        def step(s: Column, i: Column) -> Column:
            more = F.get(level, i + s["n"])
            return F.when(s["size"] + more["size"] < min_chars, F.struct((s["n"] + more["n"]).alias("n"), (s["size"] + more["size"]).alias("size"))).otherwise(s)

        return F.transform(short, step)

    def name(i: Column, n: Column) -> Column:
        level = F.get(levels, F.length(F.bin(n)) - 1)
        return _bind(F.get(level, i), lambda x: _bind(F.get(level, i + n - x["n"]), lambda y: F.struct(i.alias("line"), n.alias("n"), *_names(x, y))))

    def runs(short: Column) -> Column:
        # short[i] lines from i on stay below the limit: one more is the shortest run that starts at i. Up to where
        # the next line's shortest run ends, i is also the latest start of a run that is long enough.
        def start(s: Column, i: Column) -> Column:
            most = F.greatest(s["n"], F.coalesce(F.get(short, i + 1)["n"], F.lit(0)))
            return F.when(i + s["n"] < F.size(short), F.transform(F.sequence(s["n"] + 1, most + 1), lambda n: name(i, n)))

        return F.flatten(F.filter(F.transform(short, start), lambda r: r.isNotNull()))

    none = F.transform(F.get(levels, F.lit(0)), lambda _: F.struct(F.lit(0).alias("n"), F.lit(0).alias("size")))
    return _bind(F.aggregate(F.reverse(levels), none, extend), runs)


def _passages(documents: DataFrame, min_chars: int) -> DataFrame:
    """One row per shortest run: document, first line, length in lines and name."""
    runs = _bind(_doubled("text", min_chars), lambda levels: _shortest(levels, min_chars))
    return documents.select("doc_id", "text_id", F.explode(runs).alias("run")).select("doc_id", "text_id", "run.*")


def drop_repeated_runs(spark: SparkSession, documents: DataFrame, min_chars: int = MIN_CHARS, counts: bool = True) -> DataFrame:
    """Every document row with the lines that do not repeat an earlier run.

    Every repeated run of whole lines with ``min_chars`` characters, line breaks included, is found. Its earliest copy by
    ``doc_id`` and line stays (null ids first). Rows that repeat an id and its text are one document: they lose the same
    lines. A null text has no lines and stays null. Only ``doc_id`` and ``text`` are used; other columns are kept. With
    ``counts``, ``n_lines`` (before) and ``n_removed`` are added, or replace columns of those names.
    """
    ensure_adaptive(spark)
    text_id = F.xxhash64("text")
    sequences = documents.where(F.length("text") + 1 >= min_chars).select(F.col("doc_id").cast("long").alias("doc_id"), text_id.alias("text_id"), "text")
    passages = _passages(sequences, min_chars)
    key = ["n", "a", "b"]
    place = F.struct("doc_id", "text_id", "line")
    shared = passages.groupBy(*key).agg(F.min(place).alias("earliest"), F.max(place).alias("latest")).where("earliest != latest")
    shared = materialize(spark, shared.drop("latest"), "shared-runs")
    copies = passages.join(shared, key).where(place != F.col("earliest"))
    removed = copies.groupBy("doc_id", "text_id").agg(F.collect_set(F.struct(F.col("line").alias("from"), (F.col("line") + F.col("n") - 1).alias("to"))).alias("runs"))
    removed = removed.select(F.col("doc_id").alias("copy_doc"), F.col("text_id").alias("copy_text"), "runs")

    # The whole row travels as one value, so that its other columns can have any names.
    row = F.struct(*[c(n) for n in documents.columns]).alias("row")
    rows = documents.select(row, F.col("doc_id").cast("long").alias("id"), text_id.alias("text_id"))
    rows = rows.join(removed, F.col("id").eqNullSafe(F.col("copy_doc")) & (F.col("text_id") == F.col("copy_text")), "left")
    before = F.col("row")["text"]
    lines = F.split(before, "\n")
    gone = F.coalesce(F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["from"], r["to"])))), F.array().cast("array<int>"))
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    text = F.when(F.col("runs").isNull(), before).otherwise(F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n"))
    found = {"n_lines": F.when(before.isNull(), 0).otherwise(F.size(lines)), "n_removed": F.size(gone)} if counts else {}
    shown = {**{n: F.col("row")[n] for n in documents.columns}, "text": text, **found}
    return rows.select(*[column.alias(name) for name, column in shown.items()])


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents of ``root`` without the line runs that earlier documents hold."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return drop_repeated_runs(spark, documents)
