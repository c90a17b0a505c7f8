"""Removing lines that many documents share, keeping each in one document.

Lines travel as two 64-bit hashes with their document and position, never as text. They are
range-partitioned by hash and stretch of documents, so a line that millions of documents hold
spans many partitions. Each partition is sorted by document and position too and streams by
once, which marks a line's first occurrence in each document. The result is a compressed
bitmap of dropped lines per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .frames import WHITE, read, stored, text_or_empty

# Occurrences of one line are ordered together within this many consecutive doc_ids, so no task holds more of a hot line.
STRETCH_IDS = 1 << 10

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """What makes two lines equal: white space at the ends and ASCII case don't count."""
    return F.translate(F.trim(line, F.lit(WHITE)), UPPER, UPPER.lower())


def dropped_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """(doc_id, dropped): for each document that loses lines, which ones.

    ``dropped`` is an array of (block, bits), ordered by block: bit i of ``bits`` says that
    line 64 * block + i goes, and a block that is absent keeps all its lines. A line goes if
    its key has ``min_chars`` code points, ``min_docs`` documents hold it, and it isn't in the
    largest doc_id that does. Null and empty texts have one empty line, which stays.
    Documents without a doc_id count as one document, the smallest. Rows that repeat a doc_id
    share its bitmap. An empty table gives no rows.
    """
    held = (
        docs.select("doc_id", F.posexplode(F.transform(F.split(text_or_empty(), "\n"), line_key)).alias("line", "key"))
        .filter(F.length("key") >= min_chars)
        .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("second"), "key").alias("h2"), "doc_id", "line")
    )
    keys = ["h1", "h2", "stretch"]
    ranged = held.withColumn("stretch", F.floor(F.col("doc_id") / STRETCH_IDS)).repartitionByRange(*keys)
    # The range keys are those of the window, so rows are neither exchanged nor sorted again.
    run = Window.partitionBy(*keys).orderBy(F.desc("doc_id"), "line")
    new_document = F.lag("line").over(run).isNull() | ~F.lag("doc_id").over(run).eqNullSafe(F.col("doc_id"))
    ordered = stored(ranged.select("h1", "h2", "doc_id", "line", new_document.alias("first")), "line-hashes")
    # First occurrences count the documents. They lie side by side, so hot lines are summed up
    # and their keeper is found before anything is exchanged.
    shared = stored(
        ordered.filter("first")
        .groupBy("h1", "h2")
        .agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
        .filter(F.col("n_docs") >= min_docs)
        .select("h1", "h2", "keeper"),
        "shared-lines",
    )
    gone = ordered.join(shared, ["h1", "h2"]).filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    blocks = gone.groupBy("doc_id", F.shiftright("line", 6).alias("block")).agg(
        F.bit_or(F.expr("shiftleft(1L, line & 63)")).alias("bits")
    )
    return blocks.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("block", "bits"))).alias("dropped"))


def without_shared_lines(docs: DataFrame, **rules: int) -> DataFrame:
    """``docs`` with shared lines gone from ``text``, and n_lines and n_dropped added.

    Texts that lose nothing, null among them, are unchanged.
    """
    gone = dropped_lines(docs, **rules).withColumnsRenamed({"doc_id": "_doc", "dropped": "_dropped"})
    own = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    joined = docs.select(own).join(gone, F.col("doc_id").eqNullSafe(F.col("_doc")), "left")
    lines = joined.withColumns(
        {"_lines": F.split(text_or_empty(), "\n"), "_bits": F.map_from_entries("_dropped")}
    ).withColumn(
        "_blocks",
        F.transform(F.sequence(F.lit(0), F.shiftright(F.size("_lines") - 1, 6)), lambda b: F.coalesce(F.try_element_at("_bits", b), F.lit(0))),
    )
    kept = F.filter(
        "_lines",
        lambda _, i: F.get("_blocks", F.shiftright(i, 6)).bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), i.bitwiseAND(63))) == 0,
    )
    counted = lines.withColumn("_kept", F.when(F.col("_dropped").isNotNull(), kept))
    text = F.when(F.col("_kept").isNull(), F.col("text")).otherwise(F.array_join("_kept", "\n"))
    return counted.select(
        *[text.alias("text") if c == "text" else F.col(c) for c in own],
        F.size("_lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("_lines") - F.size("_kept"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``documents``: its lines, how many go, and a digest of what stays."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return without_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(text_or_empty().cast("binary"), 256).alias("kept_sha256")
    )
