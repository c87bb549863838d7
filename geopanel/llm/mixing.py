"""Mixing document sources to target weights by repeating documents.

Words are counted per source, every source gets a target, and the target over the source's own words is its repetition
rate: each document is taken ``floor(rate)`` times, plus once more with a probability equal to the fraction left. The
draw behind that extra copy is a hash of the document, so reruns agree and no row has to wait for another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopanel.functions.names import c
from geopanel.session import materialize
from geopanel.sources.tables import read_table

#: Words are runs of characters other than the ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Sets of draws tried per source; the one whose words come nearest to the target is used.
DRAWS = 100


def document_sizes(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words (0 without text) and ``draw_key``, what the document's draws depend on."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return documents.select("doc_id", "source", size.alias("size"), _draw_key())


def _draw_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("draw_key")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """``source``, ``source_size`` and ``target``: the words that each source gives to the mix.

    ``weights`` are dealt out over the sources in code-point order, the null source last, and start again when used up.
    The targets add up to all words. None exceeds ``most`` times its source's words; what such a source leaves over is
    shared by the others by weight. One row per source from here on, so the windows over all sources stay small.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(place, F.lit(len(weights))) + 1).cast("int"))
    limits = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))

    # Sources are filled in the order in which they reach their limit; the level is what one unit of weight then gets.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(Window.partitionBy()) - full) / others
    levels = limits.withColumn("level", level)
    below = F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level"))
    shared = F.coalesce(F.max(below).over(Window.partitionBy()) * F.col("weight"), F.col("limit"))
    return levels.select("source", "source_size", F.least("limit", shared).alias("target"))


def _extra_copy(draw: Column) -> Column:
    """1 where a document's draw number ``draw`` gives it the copy beyond the whole ones, else 0."""
    uniform = (F.shiftrightunsigned(F.xxhash64(draw, "draw_key"), 11) + F.lit(0.5)) / F.lit(2.0**53)
    return F.when(uniform < F.col("rate") - F.floor("rate"), 1).otherwise(0)


def _join_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` with the columns of their row in ``sources``; null sources match each other."""
    side = sources.withColumnRenamed("source", "joined_source")
    return rows.join(side, F.col("source").eqNullSafe(F.col("joined_source"))).drop("joined_source")


def repetition_rates(spark: SparkSession, sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """The targets of :func:`source_targets` with each source's ``rate`` and the ``draw`` its documents use.

    Any one draw misses the target by chance, the more so when few long documents hold most words. So ``DRAWS``
    independent sets of draws are added up per source, and the nearest is taken.
    """
    targets = source_targets(sizes, weights, most).withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    targets = materialize(spark, targets, "source-targets")
    drawn = _join_sources(sizes, targets).groupBy("source", "target").agg(
        F.array(*[F.sum(F.col("size") * (F.floor("rate") + _extra_copy(F.lit(k)))) for k in range(DRAWS)]).alias("taken")
    )
    misses = F.transform("taken", lambda words, k: F.struct(F.abs(words - F.col("target")).alias("miss"), k.alias("draw")))
    return materialize(spark, _join_sources(drawn.select("source", F.array_min(misses)["draw"].alias("draw")), targets), "repetition-rates")


def _with_copies(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """``rows`` (with ``source`` and ``draw_key``), the rate of their source, and how many ``copies`` of each the mix holds."""
    return _join_sources(rows, rates).withColumn("copies", (F.floor("rate") + _extra_copy(F.col("draw"))).cast("int"))


def mix_documents(spark: SparkSession, documents: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """The mixed corpus: rows of ``documents``, each as often as its source's rate asks for.

    All columns are kept, whatever their names. A null source is a source of its own. Documents without words follow
    their source's rate; in a source without any words they are left out. Equal rows share their draws. Without
    documents the mix is empty. Texts are not shuffled: only the rates, one row per source, are joined to them.
    """
    rates = repetition_rates(spark, materialize(spark, document_sizes(documents), "document-sizes"), weights, most)
    rows = documents.select(F.struct(*[c(n) for n in documents.columns]).alias("row"), "source", _draw_key())
    return _with_copies(rows, rates).select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def document_repetitions(spark: SparkSession, root: str) -> DataFrame:
    """What the mix takes of each document: its words times the number of its copies, beside its source's target.

    Sources weigh 1, 2, 3, 1, ... in code-point order. Returns ``doc_id``, ``size``, ``source_size``, ``target``,
    ``taken`` and ``copies``.
    """
    sizes = materialize(spark, document_sizes(read_table(spark, root, "documents")), "document-sizes")
    taken = _with_copies(sizes, repetition_rates(spark, sizes))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
