"""Preparation of a document corpus for training: from raw documents to packed token sequences.

Each stage works on everything the one before it kept. ``run`` writes the outcome of every stage to the shared work
folder and reads it back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.functions.names import c
from geopanel.llm import decontamination, jaccard, lines, packing, quality
from geopanel.session import ensure_adaptive, materialize
from geopanel.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    ensure_adaptive(spark)
    return quality.keep_good(docs, quality.fit_line_field(docs, read_table(spark, sf_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut line runs that earlier documents hold, and documents of which nothing else is left."""
    cut = lines.drop_repeated_runs(spark, docs, counts=False).where(F.col("text").rlike(r"\S"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies; repeated rows are copies too."""
    groups = jaccard.jaccard_components(spark, docs, size=5, percent=80)
    chosen = groups.groupBy(F.coalesce("group", F.xxhash64("doc_id", "text_id")).alias("group")).agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_id")).alias("kept"))
    chosen = chosen.select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_id").alias("kept_text"))
    row = F.struct(*[c(n) for n in docs.columns]).alias("row")
    keyed = docs.select(row, F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_id"))
    kept = keyed.join(chosen, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("text_id") == F.col("kept_text")), "left_semi")
    return kept.dropDuplicates(["id", "text_id"]).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_leaking(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and place it in full training sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    return packing.pack(spark, packing.token_pieces(docs, path))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_near_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the places of their pieces in the sequences.

    Documents without text fail the quality rules. Of repeated rows one stays. Other columns, whatever their names, are
    carried along until the documents are packed. Without documents there are no sequences.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
