"""Near copies by 64-bit text fingerprints that differ in a few bits.

Every run of four words votes on each bit of its text's fingerprint. Two fingerprints that
differ in at most four bits share at least four of their eight bytes at the same position.
An inverted index finds these pairs. Its entries name three positions and the bytes there;
positions are chosen so that any four shared bytes include an entry. Among the fingerprints
under one entry, shared bytes are tallied, pairs that reach four are retained, and their
differing bits counted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from .frames import read, stored
from .words import encoded, slices

SHINGLE_WORDS = 4
HASH_SEED = 42
MAX_BITS = 4
MIN_BYTES = 8 - MAX_BITS
# Shingles whose bits are counted at once, and fingerprints compared in one block.
SLICE_SHINGLES = 1 << 15
BLOCK_ENTRIES = 1 << 13

WHITE = re.compile(rb"[\x20\x09-\x0d]")


def _positions() -> list[tuple[int, int, int]]:
    """Twenty triples of the eight positions, of which every four positions include one.

    The positions form three groups in a circle. A triple lies in one group, or has two
    positions in a group and one in the next.
    """
    shapes = ([0, 0, 0], [1, 1, 1], [2, 2, 2], [0, 0, 1], [1, 1, 2], [0, 2, 2])
    return [t for t in combinations(range(8), 3) if sorted(p % 3 for p in t) in shapes]


POSITIONS = _positions()


def _votes(words: list[bytes], size: int) -> tuple[np.ndarray, int]:
    """How many runs of ``size`` words set each bit in their hash, and the number of runs."""
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    hashes = [xxhash.xxh64_intdigest(line[a:b], HASH_SEED) for a, b in zip(starts, ends[size - 1 :].tolist())]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
    return bits.reshape(-1, 64).sum(axis=0, dtype=np.int64), len(hashes)


def fingerprint(text: bytes) -> int:
    """The majority of each bit over the hashes of all four-word runs; 0 without words."""
    votes, total, rest = np.zeros(64, np.int64), 0, []
    for piece in slices(text, WHITE):
        rest += piece.lower().split()
        while len(rest) >= SHINGLE_WORDS:
            part = rest[: SLICE_SHINGLES + SHINGLE_WORDS - 1]
            rest = rest[len(part) - SHINGLE_WORDS + 1 :]
            more, runs = _votes(part, SHINGLE_WORDS)
            votes, total = votes + more, total + runs
    if rest and not total:
        votes, total = _votes(rest, len(rest))
    return int(np.packbits(votes * 2 > total, bitorder="little").view("<u8")[0])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(t) for t in encoded(batch.column(1))], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])


def _entries(fingerprint: Column) -> Column:
    """The index entries of a fingerprint: three of its bytes, and which positions they are from."""

    def entry(number: int, positions: tuple[int, ...]) -> Column:
        mask = sum(0xFF << (8 * p) for p in positions)
        signed = mask - (1 << 64) if mask >> 63 else mask
        return F.struct(F.lit(number).alias("positions"), fingerprint.bitwiseAND(F.lit(signed)).alias("bytes"))

    return F.array(*(entry(i, p) for i, p in enumerate(POSITIONS)))


def link_members(prints: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all of ``prints`` which chains of near pairs connect.

    Whoever is reached is compared only with those not reached yet, so a group of many near
    copies costs little more than one pass over it.
    """
    octets = np.ascontiguousarray(prints).view(np.uint8).reshape(-1, 8)
    apart, links = np.arange(len(prints)), []
    while len(apart):
        reached, apart = [apart[0]], apart[1:]
        while reached and len(apart):
            at = reached.pop()
            shared = (octets[apart] == octets[at]).sum(axis=1)
            likely = np.flatnonzero(shared >= MIN_BYTES)
            near = likely[np.bitwise_count(prints[apart[likely]] ^ prints[at]) <= MAX_BITS]
            links += [(int(prints[at]), int(prints[i])) for i in apart[near]]
            reached += apart[near].tolist()
            apart = np.delete(apart, near)
    return links


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for members in batch.column(0):
            links = link_members(members.values.to_numpy().view(np.uint64))
            if links:
                ends = np.array(links, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])


def near_links(prints: DataFrame, block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """Pairs (a, b) of the distinct ``fingerprint`` values that join all near ones in chains.

    An entry with more than ``block_entries`` fingerprints is dealt to blocks, every two of
    which are compared in a row of their own.
    """
    index = prints.select("fingerprint", F.explode(_entries(F.col("fingerprint"))).alias("entry"))
    sizes = index.groupBy("entry").agg(F.count("*").alias("n"))
    crowded = stored(
        sizes.filter(F.col("n") > block_entries).select("entry", F.ceil(F.col("n") / block_entries).cast("int").alias("blocks")),
        "crowded-entries",
    )
    own = F.pmod(F.xxhash64("fingerprint"), "blocks").cast("int")
    dealt = (
        index.join(crowded, "entry", "left")
        .withColumn("own", F.coalesce(own, F.lit(0)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
    )
    members = (
        dealt.groupBy("entry", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
    )
    return members.select("members").mapInArrow(_link, "a bigint, b bigint").distinct()


def fingerprint_components(docs: DataFrame, block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is in hexadecimal. ``component_id`` is the smallest doc_id that chains of
    fingerprints with at most four differing bits reach, the row's own included. A text
    without words, or null, has fingerprint zero and is linked like any other. Rows that
    repeat a doc_id are separate members. Rows without a doc_id link others; their component
    is null if nothing they reach has a doc_id. An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(texts.mapInArrow(_sign, "doc_id bigint, fingerprint bigint"), "fingerprints")
    # Only distinct fingerprints are indexed, however many copies a text has.
    distinct = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    links = stored(near_links(distinct, block_entries), "fingerprint-links")
    linked = connected_components(links, "a", "b").withColumnRenamed("node", "fingerprint")
    grouped = stored(distinct.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")), "fingerprint-groups")
    firsts = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(grouped.join(firsts, "component").select("fingerprint", "component_id"), "fingerprint-components")
    return signed.join(named, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and component of near copies of every document of the ``documents`` table."""
    return fingerprint_components(read(spark, folder, "documents"))
