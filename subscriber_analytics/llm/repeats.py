"""Removing passages that repeat across documents or within one.

Every document is a row of words. Its non-overlapping blocks of ten words are the anchors that
index it. Any twenty words in a row hold a whole block, so where they recur, a rolling window
of ten words meets that anchor. Only around such hits are stretches of twenty words compared,
and neighbouring ones that recur join up to maximal repeats.

Documents are dealt out in shares of bounded size. What shares exchange are packed arrays of
hashes, divided by hash, rather than a row per window.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import read, shares
from .words import encoded, hash_words, mix, windows

WINDOW = 20
# A stretch of 20 words always holds one whole block of 10, however it lies.
BLOCK = 10
SHARE_BYTES = 4 << 20
SECOND_BASE = 0xA0761D6478BD642F


def _dealt(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)


class Share:
    """The words of one share's documents, in order of doc_id."""

    def __init__(self, table: pa.Table):
        texts = encoded(table.column("text").combine_chunks())
        ids = table.column("doc_id").to_pylist()
        order = sorted(range(len(ids)), key=lambda i: (ids[i] is not None, ids[i] or 0, texts[i]))
        self.ids = [ids[i] for i in order]
        self.texts = [texts[i] for i in order]
        self.words, self.counts = hash_words(self.texts)
        self.ends = np.repeat(np.cumsum(self.counts), self.counts)

    def fits(self, size: int) -> np.ndarray:
        """Where ``size`` words in a row lie in one document."""
        n = max(0, len(self.words) - size + 1)
        return np.arange(n) + size <= self.ends[:n]

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ten words from each position, and whether they are a block."""
        begins = self.ends - np.repeat(self.counts, self.counts)
        hashes = windows(self.words, BLOCK)
        return hashes, (np.arange(len(hashes)) - begins[: len(hashes)]) % BLOCK == 0

    def stretches(self, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Stretches of twenty words that hold a hit: their starts and two hashes, and the
        index of each one's first occurrence in this share."""
        own, _ = self.anchors()
        hit = np.isin(own, hits) & self.fits(BLOCK)
        sums = np.concatenate([[0], np.cumsum(hit)])
        n = max(0, len(self.words) - WINDOW + 1)
        near = sums[WINDOW - BLOCK + 1 :][:n] > sums[:n]
        starts = np.flatnonzero(near & self.fits(WINDOW))
        first = windows(self.words, WINDOW)[starts]
        second = windows(self.words, WINDOW, SECOND_BASE)[starts].astype(np.uint32)
        _, earliest, same = np.unique(mix(first ^ (second.astype(np.uint64) << np.uint64(32))), return_index=True, return_inverse=True)
        return starts, first, second, earliest[same]


def _rows(share: int, part: np.ndarray, parts: int, **columns: np.ndarray) -> pa.Table:
    """One row per part, with the entries of each column that are dealt to it."""
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    full = np.flatnonzero(np.diff(cuts))
    arrays = {"share": pa.array(np.full(len(full), share), pa.int32()), "part": pa.array(full, pa.int32())}
    for name, values in columns.items():
        values = values[order]
        arrays[name] = pa.array([values[cuts[p] : cuts[p + 1]].tobytes() for p in full], pa.binary())
    return pa.table(arrays)


def _arrays(table: pa.Table, name: str, dtype) -> list[np.ndarray]:
    return [np.frombuffer(v or b"", dtype) for v in table.column(name).to_pylist()]


def _probe(parts: int) -> Callable:
    """A share's anchors and rolling windows, by part."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        share = Share(table)
        hashes, block = share.anchors()
        fits = share.fits(BLOCK)
        hashes, block = hashes[fits], block[fits[: len(block)]]
        part = _dealt(hashes, parts)
        low = hashes.astype(np.uint32)
        return _rows(key[0].as_py(), part, parts, windows=low, blocks=np.where(block, 1, 0).astype(np.uint8))

    return run


def _match(key: tuple, table: pa.Table) -> pa.Table:
    """The anchors of one part that occur twice or more, for each share that holds them."""
    held = _arrays(table, "windows", np.uint32)
    block = np.concatenate(_arrays(table, "blocks", np.uint8)).astype(bool)
    every = np.concatenate(held)
    anchors, counts = np.unique(every[np.isin(every, every[block])], return_counts=True)
    anchors = anchors[counts > 1]
    hits = [np.unique(own[np.isin(own, anchors)]) for own in held]
    return pa.table(
        {
            "share": table.column("share"),
            "part": table.column("part"),
            "hits": pa.array([h.tobytes() for h in hits], pa.binary()),
            "later": pa.nulls(len(hits), pa.binary()),
        }
    ).filter(pa.array([len(h) > 0 for h in hits]))


def _hits(share: Share, answers: pa.Table, parts: int) -> np.ndarray:
    """The share's anchors that recur somewhere, as full hashes."""
    codes = [np.zeros(0, np.uint64)]
    for part, low in zip(answers.column("part").to_pylist(), _arrays(answers, "hits", np.uint32)):
        codes.append(low.astype(np.uint64) + (np.uint64(part) << np.uint64(32)))
    own, _ = share.anchors()
    code = (own & np.uint64(0xFFFFFFFF)) + (_dealt(own, parts).astype(np.uint64) << np.uint64(32))
    return np.unique(own[np.isin(code, np.concatenate(codes))])


def _extend(parts: int) -> Callable:
    """Each stretch around a hit once per share, with the first document that holds it."""

    def run(key: tuple, texts: pa.Table, answers: pa.Table) -> pa.Table:
        share = Share(texts)
        starts, first, second, earliest = share.stretches(_hits(share, answers, parts))
        lead = np.flatnonzero(earliest == np.arange(len(earliest)))
        # The place of a missing doc_id is before all others.
        ids = np.array([np.iinfo(np.int64).min if i is None else i for i in share.ids], np.int64)
        holder = np.repeat(ids, share.counts)[starts[lead]] if len(lead) else np.zeros(0, np.int64)
        part = _dealt(first[lead], parts)
        return _rows(key[0].as_py(), part, parts, first=first[lead], second=second[lead], holder=holder)

    return run


def _order(key: tuple, table: pa.Table) -> pa.Table:
    """For each share's stretches, whether a smaller doc_id holds the same words."""
    first, second, holder = (_arrays(table, n, t) for n, t in (("first", np.uint64), ("second", np.uint32), ("holder", np.int64)))
    a, b, ids = np.concatenate(first), np.concatenate(second), np.concatenate(holder)
    order = np.lexsort((ids, b, a))
    new = np.ones(len(a), bool)
    new[1:] = (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1])
    smallest = ids[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    later = np.empty(len(a), bool)
    later[order] = ids[order] > smallest
    cuts = np.cumsum([len(f) for f in first])[:-1]
    return pa.table(
        {
            "share": table.column("share"),
            "part": table.column("part"),
            "hits": pa.nulls(len(first), pa.binary()),
            "later": pa.array([np.packbits(bits).tobytes() for bits in np.split(later, cuts)], pa.binary()),
        }
    )


def _remove(parts: int) -> Callable:
    """The texts of one share without the words that repeated stretches cover."""

    def run(key: tuple, texts: pa.Table, answers: pa.Table) -> pa.Table:
        share = Share(texts)
        hits = _hits(share, answers.filter(answers.column("hits").is_valid()), parts)
        starts, first, _, earliest = share.stretches(hits)
        lead = np.flatnonzero(earliest == np.arange(len(earliest)))
        part = _dealt(first[lead], parts)
        by_part = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[by_part], np.arange(parts + 1))
        repeated = earliest != np.arange(len(earliest))
        elsewhere = np.zeros(len(starts), bool)
        orders = answers.filter(answers.column("later").is_valid())
        for p, bits in zip(orders.column("part").to_pylist(), _arrays(orders, "later", np.uint8)):
            mine = lead[by_part[cuts[p] : cuts[p + 1]]]
            elsewhere[mine] = np.unpackbits(bits, count=len(mine)).astype(bool)
        gone = starts[repeated | elsewhere[earliest]] if len(starts) else starts
        # Words covered by a stretch lie between its start and its end.
        change = np.zeros(len(share.words) + 1, np.int64)
        np.add.at(change, gone, 1)
        np.add.at(change, gone + WINDOW, -1)
        stays = np.cumsum(change)[:-1] == 0
        kept, removed, at = [], [], 0
        for text, count in zip(share.texts, share.counts):
            own = stays[at : at + count]
            kept.append(b" ".join(compress(text.split(), own)).decode("utf-8", "replace"))
            removed.append(int(count - own.sum()))
            at += count
        return pa.table(
            {
                "doc_id": pa.array(share.ids, pa.int64()),
                "n_words": pa.array(share.counts, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "kept_text": pa.array(kept, pa.string()),
            }
        )

    return run


def without_repeats(docs: DataFrame, share_bytes: int = SHARE_BYTES) -> DataFrame:
    """Every document without the passages that also start earlier.

    Columns: doc_id, n_words, n_removed and kept_text, the words that stay joined by spaces.
    A word goes if it lies in twenty consecutive words that also occur in a document of
    smaller doc_id, or earlier in its own. All passages are judged as delivered, not on what
    is left of others. Null and empty texts have no words; documents without a doc_id come
    before all others. Rows that repeat a doc_id are read as one after the other.
    ``share_bytes`` is how much text a task holds at a time, but for a longer single document.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    parts = shares(texts, "text", share_bytes)
    shared = texts.withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int")).groupBy("share")
    probes = shared.applyInArrow(_probe(parts), "share int, part int, windows binary, blocks binary")
    answer = "share int, part int, hits binary, later binary"
    hits = probes.groupBy("part").applyInArrow(_match, answer)
    stretches = shared.cogroup(hits.groupBy("share")).applyInArrow(
        _extend(parts), "share int, part int, first binary, second binary, holder binary"
    )
    order = stretches.groupBy("part").applyInArrow(_order, answer)
    return shared.cogroup(hits.unionByName(order).groupBy("share")).applyInArrow(
        _remove(parts), "doc_id bigint, n_words bigint, n_removed bigint, kept_text string"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``documents``: its words, how many go, and a digest of the rest."""
    return without_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )
