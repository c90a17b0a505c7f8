"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns what it keeps, in the columns of ``docs``;
the last returns the pieces of the packed sequences. Stages are written and read back in
between, so a lost executor costs no more than its part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscriber_analytics.llm import frames, leakage, lines, near_duplicates, packing, quality


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key that tells rows apart even if doc_id is null or repeats."""
    return docs.withColumn("_row", F.xxhash64(F.col("doc_id"), F.col("text")))


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without documents that fail the base rules or stand apart from their language and source."""
    keyed = _keyed(docs)
    rejected = quality.robust_outliers(keyed, carry=("_row",)).filter(~F.col("kept")).select("_row")
    return keyed.join(rejected, "_row", "left_anti").select(docs.columns)


def line_deduplication(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """With lines that at least five documents share kept in one of them only."""
    # Other columns travel apart, whatever their names.
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("_others"))
    kept = lines.without_shared_lines(packed)
    return kept.select("doc_id", "text", *(F.col("_others")[c].alias(c) for c in others)).select(docs.columns)


def near_deduplication(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """With one document of each group of near duplicates, that of the smallest doc_id.

    Documents without a doc_id stay. Rows that repeat a doc_id are compared like any others,
    and of those that repeat its text too, one stays.
    """
    keyed = _keyed(docs)
    named = keyed.filter(F.col("doc_id").isNotNull())
    classes = near_duplicates.near_duplicates(named.select(F.col("_row").alias("doc_id"), "text"))
    alike = classes.filter("class_size > 1").select(F.col("doc_id").alias("_row"), "class_id")
    alike = frames.stored(alike.join(named.select("_row", "doc_id"), "_row"), "alike-rows")
    first = alike.groupBy("class_id").agg(F.min(F.struct("doc_id", "_row")).alias("first")).select("first._row")
    gone = frames.stored(alike.select("_row").join(first, "_row", "left_anti"), "rows-to-drop")
    kept = keyed.join(gone, "_row", "left_anti")
    repeated = frames.stored(named.groupBy("_row").agg(F.count("*").alias("_n")).filter("_n > 1"), "repeated-rows")
    marked = kept.join(repeated, "_row", "left")
    once = marked.filter("_n is not null and doc_id is not null").withColumn(
        "_place", F.row_number().over(Window.partitionBy("_row").orderBy("doc_id"))
    )
    return marked.filter("_n is null").select(docs.columns).unionByName(once.filter("_place = 1").select(docs.columns))


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without documents that hold a benchmark passage, exact or lightly edited."""
    keyed = _keyed(docs)
    leaked = leakage.leaked_passages(keyed, frames.read(spark, folder, "benchmark"), carry="_row")
    return keyed.join(leaked.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(docs.columns)


def sequence_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The tokens of all documents in sequences of 1024."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("quality rules", quality_rules),
    ("line deduplication", line_deduplication),
    ("near-duplicate removal", near_deduplication),
    ("benchmark decontamination", benchmark_decontamination),
    ("packing", sequence_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = frames.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = frames.stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
