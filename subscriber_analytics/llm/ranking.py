"""The best-matching documents for many queries at once, by the weights of shared terms.

A document's impact for a term grows with the term's frequency and falls with the document's
length. All impacts of a document are folded into a sketch: each term hashes to two
coordinates, and a coordinate keeps the largest impact that falls on it. Looking a query's
terms up gives a bound that no exact score exceeds. Documents are scored exactly in order of
falling bounds until the bounds drop below the score that a place among the best needs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_folder
from .frames import read, stored
from .words import encoded, hash_tokens, slices

BEST = 20
# Distinct query terms that are looked up in one pass over the sketches.
BLOCK_TERMS = 1 << 16
# Coordinates per distinct term in each half of a sketch, and the impact that one step stands for.
SPREAD, STEP = 4, 4000
# Distinct terms whose documents a task counts before it passes the counts on.
COUNTED_TERMS = 1 << 19

SEPARATOR = re.compile(rb"[\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]")
FOLDED = bytes(0x20 if SEPARATOR.match(bytes([b])) else b for b in range(256)).lower()


def terms(text: bytes) -> Counter[bytes]:
    """How often each term occurs: runs of digits, letters and non-ASCII characters, A-Z lower-cased."""
    counts: Counter[bytes] = Counter()
    for piece in slices(text, SEPARATOR):
        counts.update(piece.translate(FOLDED).split())
    return counts


class Corpus(NamedTuple):
    """The number of documents with a term, and of all their terms with repeats."""

    documents: int
    length: int

    def impacts(self, frequencies: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """A term's share of the score, by its frequency in a document of that length."""
        relative = 100 - 25 + (25 * lengths * self.documents) // self.length
        return (1_000_000_000 * frequencies) // (1000 * frequencies + 12 * relative)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted() -> pa.RecordBatch:
        columns = [pa.array([None, *holders], pa.binary()), pa.array([documents, *holders.values()], pa.int64()), pa.array([length] + [0] * len(holders), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["term", "documents", "length"])

    holders: Counter[bytes] = Counter()
    documents = length = 0
    for batch in batches:
        for text in encoded(batch.column(0)):
            own = terms(text)
            holders.update(own.keys())
            documents, length = documents + bool(own), length + own.total()
        if len(holders) > COUNTED_TERMS:
            yield counted()
            holders.clear()
            documents = length = 0
    yield counted()


def term_statistics(texts: DataFrame) -> tuple[DataFrame, Corpus]:
    """(term, documents) over all ``texts``, and the size of the corpus."""
    parts = texts.select("text").mapInArrow(_count, "term binary, documents bigint, length bigint")
    counts = stored(parts.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("length").alias("length")), "term-statistics")
    total = counts.filter("term is null").first()
    return counts.filter("term is not null").select("term", "documents"), Corpus(*total[1:]) if total else Corpus(0, 0)


def _coordinates(hashes: np.ndarray, half: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Each term's place in the first and in the second half of a sketch."""
    low = (hashes & np.uint64(0xFFFFFFFF)).astype(np.int64) & (half - 1)
    return low, ((hashes >> np.uint64(32)).astype(np.int64) & (half - 1)) + half


def sketches(documents: list[Counter[bytes]], corpus: Corpus) -> list[bytes]:
    """One sketch per document, of a width in proportion to its number of distinct terms."""
    sizes = np.array([len(d) for d in documents], np.int64)
    halves = 1 << np.ceil(np.log2(np.maximum(sizes, 4) * SPREAD)).astype(np.int64)
    begins = np.concatenate([[0], np.cumsum(2 * halves)])
    frequencies = np.fromiter((n for d in documents for n in d.values()), np.int64, sizes.sum())
    lengths = np.repeat([d.total() for d in documents], sizes)
    steps = (-(-corpus.impacts(frequencies, lengths) // STEP)).astype(np.uint8)
    folded = np.zeros(begins[-1], np.uint8)
    for place in _coordinates(hash_tokens([t for d in documents for t in d]), np.repeat(halves, sizes)):
        np.maximum.at(folded, np.repeat(begins[:-1], sizes) + place, steps)
    data = folded.tobytes()
    return [data[a:b] for a, b in zip(begins[:-1], begins[1:])]


def _sketcher(corpus: Corpus):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [terms(t) for t in encoded(batch.column(1))]
            used = pa.array([bool(c) for c in counts], pa.bool_())
            made = sketches([c for c in counts if c], corpus) if any(counts) else []
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(used), pa.array(made, pa.binary())], ["doc_id", "sketch"])

    return run


class Queries:
    """A block of queries: for each, its terms and their weights."""

    def __init__(self, rows: list[Row]):
        self.keys = np.array([r.query for r in rows], np.int64)
        self.weights = {r.query: {bytes(t): w for t, w in r.terms} for r in rows}
        self.hashes = hash_tokens([t for q in self.weights.values() for t in q])
        self.flat = np.array([w for q in self.weights.values() for w in q.values()], np.float32)
        self.starts = np.cumsum([0] + [len(q) for q in self.weights.values()])[:-1]

    def bounds(self, found: list[bytes]) -> np.ndarray:
        """For each sketch and query, a score that the document can't exceed."""
        result = np.zeros((len(found), len(self.keys)), np.float32)
        widths = np.array([len(s) for s in found])
        for width in np.unique(widths):
            rows = np.flatnonzero(widths == width)
            low, high = _coordinates(self.hashes, int(width) // 2)
            # Bounded by memory: a slice of documents meets all terms of the block.
            for part in np.array_split(rows, -(-len(rows) * len(self.flat) // (1 << 22))):
                table = np.frombuffer(b"".join([found[i] for i in part]), np.uint8).reshape(len(part), width)
                steps = np.minimum(table[:, low], table[:, high])
                result[part] = np.add.reduceat(steps * self.flat, self.starts, axis=1)
        # The margin covers the rounding of sums in single precision.
        return result * np.float32(STEP * 1.001)

    def score(self, query: int, document: Counter[bytes], corpus: Corpus) -> int:
        shared = [(w, document[t]) for t, w in self.weights[query].items() if t in document]
        if not shared:
            return 0
        weights, frequencies = np.array(shared, np.int64).T
        return int((weights * corpus.impacts(frequencies, np.int64(document.total()))).sum())


CANDIDATE = "query bigint, doc_id bigint, bound float"
SCORED = "query bigint, doc_id bigint, score bigint"


def _rows(schema: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [field.split()[0] for field in schema.split(", ")])


def _promising(queries: Queries, needed: dict[int, int], depth: int | None):
    """Documents whose bound reaches the score a query needs; with ``depth``, a task's highest of them."""
    floor = np.array([needed.get(k, 1) for k in queries.keys.tolist()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, best = np.zeros((0, len(floor)), np.int64), np.zeros((0, len(floor)), np.float32)
        for batch in batches:
            bounds = queries.bounds(batch.column(1).to_pylist())
            own = np.broadcast_to(batch.column(0).to_numpy()[:, None], bounds.shape)
            if depth is None:
                yield reaching(own, bounds)
                continue
            ids, best = np.concatenate([ids, own]), np.concatenate([best, bounds])
            first = np.argpartition(-best, min(depth, len(best)) - 1, axis=0)[:depth]
            ids, best = np.take_along_axis(ids, first, 0), np.take_along_axis(best, first, 0)
        yield reaching(ids, best)

    def reaching(ids: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        place, query = np.nonzero(bounds >= floor)
        return _rows(CANDIDATE, queries.keys[query], ids[place, query], bounds[place, query])

    return run


def _scorer(queries: Queries, corpus: Corpus):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text, wanted in zip(batch.column(0).to_pylist(), encoded(batch.column(1)), batch.column(2).to_pylist()):
                own = terms(text)
                found += [(q, doc_id, queries.score(q, own, corpus)) for q in wanted]
            if found:
                yield _rows(SCORED, *map(list, zip(*found)))

    return run


def _top(rows: DataFrame, n: int, *order) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("query").orderBy(*order))
    return rows.withColumn("rank", place).filter(F.col("rank") <= n)


def _ranked(queries: Queries, corpus: Corpus, index: DataFrame, texts: DataFrame, n: int) -> DataFrame:
    """(query, doc_id, score, rank) of the ``n`` best documents of each query of a block."""
    spark = index.sparkSession
    scores, done, needed = spark.createDataFrame([], SCORED), spark.createDataFrame([], CANDIDATE), {}
    # The few highest bounds give each query a first threshold, the next ones a better one,
    # and then all documents that can still reach it are scored.
    for depth in (n, 10 * n, None):
        found = index.mapInArrow(_promising(queries, needed, depth), CANDIDATE)
        if depth:
            found = _top(found, depth, F.desc("bound"), F.col("doc_id")).drop("rank")
        found = stored(found.join(done.select("query", "doc_id"), ["query", "doc_id"], "left_anti"), "ranking-candidates")
        wanted = found.groupBy("doc_id").agg(F.collect_set("query").alias("wanted"))
        exact = texts.join(wanted, "doc_id").select("doc_id", "text", "wanted").mapInArrow(_scorer(queries, corpus), SCORED)
        scores, done = scores.unionByName(stored(exact.filter("score > 0"), "ranking-scores")), done.unionByName(found)
        best = _top(scores, n, F.desc("score"), F.col("doc_id"))
        if depth:
            needed = {r.query: r.score for r in best.filter(F.col("rank") == n).collect()}
    return best


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for query, text in zip(batch.column(0).to_pylist(), encoded(batch.column(1))):
            counts = terms(text)
            if counts:
                yield _rows("query, term, times", [query] * len(counts), list(counts), list(counts.values()))


def _blocks(weighted: DataFrame, block_terms: int) -> Iterator[Queries]:
    """The queries in blocks of a bounded number of terms; the driver holds one block at a time."""
    rows, size = [], 0
    for row in weighted.toLocalIterator():
        rows.append(row)
        size += len(row.terms)
        if size >= block_terms:
            yield Queries(rows)
            rows, size = [], 0
    if rows:
        yield Queries(rows)


def best_documents(docs: DataFrame, items: DataFrame, n: int = BEST, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``n`` documents that match each item best.

    A term's weight falls with the number of documents that hold it. A score is the sum of
    weight times impact over the item's terms, repeats included; equal scores rank by
    doc_id. Documents that share no term with an item are not ranked for it, so empty and
    null texts never are. Rows that repeat a doc_id are ranked separately. Documents without
    a doc_id count in the statistics only. Rows of ``items`` that are equal count once;
    different texts of one item_id are ranked separately. Empty tables give no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    holders, corpus = term_statistics(texts)
    named = stored(items.select("item_id", F.col("text").cast("string").alias("text")).distinct().withColumn("query", F.monotonically_increasing_id()), "queries")
    rarity = F.floor(1000 * F.ln((2.0 * corpus.documents + 2.0) / (2.0 * F.col("documents") + 1.0)))
    weighted = stored(
        named.select("query", "text").mapInArrow(_parse, "query bigint, term binary, times bigint")
        .join(holders, "term")
        .groupBy("query").agg(F.collect_list(F.struct("term", (rarity * F.col("times")).cast("long").alias("weight"))).alias("terms")),
        "weighted-queries",
    )
    if weighted.isEmpty():
        return named.limit(0).select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    named_texts = texts.filter("doc_id is not null")
    index = stored(named_texts.mapInArrow(_sketcher(corpus), "doc_id bigint, sketch binary"), "impact-sketches")
    path = new_run_folder(docs.sparkSession, "ranked-documents")
    for queries in _blocks(weighted, block_terms):
        _ranked(queries, corpus, index, named_texts, n).write.mode("append").parquet(path)
    return docs.sparkSession.read.parquet(path).join(named, "query").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents of the ``documents`` table that match each ``benchmark`` item best."""
    return best_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
