"""Finding benchmark passages in documents, exact or edited.

By the q-gram lemma, a text within k edits of a passage of m characters shares at least
m + 1 - q - q * k of its q-grams, all on diagonals at most k apart. Shared q-grams are counted
in overlapping bands of diagonals, and only where a band reaches that bound is the passage
aligned with the document. Short passages are found by shorter q-grams, since edits may leave
none of full length. Those shorter than a q-gram allow no edit and must be whole words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import read

Q = 10
EDIT_SHARE = 0.08
BASE = 0x9E3779B97F4A7C15
FILTER_BITS = 20
SEPARATOR = "\0"
SCHEMA = "doc_id bigint, item_id bigint, start bigint, length bigint, edits bigint"


def normalised(text: str | None) -> str:
    """Lower case, with each run of white space, or of the separator, as one space."""
    return " ".join((text or "").lower().replace(SEPARATOR, " ").split())


def grams(text: str, q: int = Q) -> np.ndarray:
    """Hash of the q code points from each position on."""
    span, result, covered = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64), None, 0
    if len(span) < q:
        return np.zeros(0, np.uint64)
    # Hashes of 1, 2, 4, ... code points are doubled up; those in q's binary form are joined.
    size, factor = 1, BASE
    while True:
        if q & size:
            result = span if result is None else result[: len(span) - covered] * np.uint64(factor) + span[covered:]
            covered += size
        if covered == q:
            return result
        span = span[:-size] * np.uint64(factor) + span[size:]
        size, factor = 2 * size, factor * factor % (1 << 64)


def edit_distance(passage: str, region: str, budget: int) -> tuple[int, int, int] | None:
    """Least edits that turn ``passage`` into a stretch of ``region``, with the stretch's bounds.

    None if more than ``budget`` are needed. Row by row over the passage; a cell holds the
    distance and where in the region its alignment began.
    """
    p = np.frombuffer(passage.encode("utf-32-le", "surrogatepass"), np.uint32)
    r = np.frombuffer(region.encode("utf-32-le", "surrogatepass"), np.uint32)
    n = len(r)
    ramp = np.arange(n + 1, dtype=np.int64)
    # Distance in the high bits and start in the low ones, so that one minimum serves both.
    unit = np.int64(1 << 32)
    row = ramp.copy()
    for i, c in enumerate(p, 1):
        step = np.empty(n + 1, np.int64)
        step[0] = i * unit
        step[1:] = np.minimum(row[1:] + unit, row[:-1] + np.where(r == c, 0, unit))
        # An insertion carries a value to the right at one unit a cell.
        row = np.minimum.accumulate(step - ramp * unit) + ramp * unit
        if (row >> 32).min() > budget:
            return None
    end = int(np.argmin(row >> 32))
    edits = int(row[end] >> 32)
    return (edits, int(row[end] & (unit - 1)), end) if edits <= budget else None


class Passages:
    """A bounded block of normalised passages, indexed by q-gram."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float = EDIT_SHARE, q: int = Q):
        self.items, self.q = items, q
        self.budget = np.array([int(edit_share * len(t)) for _, t in self.items], np.int64)
        length = np.array([len(t) for _, t in self.items], np.int64)
        self.longest = int(length.max(initial=1))
        self.needed = np.maximum(1, length + 1 - q - q * self.budget)
        hashes = [grams(t, q) for _, t in self.items]
        owner = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
        place = np.concatenate([np.arange(len(h)) for h in hashes]) if hashes else np.zeros(0, np.int64)
        every = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        order = np.argsort(every, kind="stable")
        self.hashes, self.owner, self.place = every[order], owner[order], place[order]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[every >> np.uint64(64 - FILTER_BITS)] = True

    def find(self, texts: list[str]) -> list[tuple[int, int, int, int, int]]:
        """(text, item, start, length, edits) of each place in the normalised ``texts`` that holds a passage."""
        text = SEPARATOR.join(texts)
        begins = np.cumsum([0] + [len(t) + 1 for t in texts])
        own = grams(text, self.q)
        at = np.flatnonzero(self.filter[own >> np.uint64(64 - FILTER_BITS)])
        left = np.searchsorted(self.hashes, own[at], "left")
        found = np.searchsorted(self.hashes, own[at], "right") - left
        at, left, found = at[found > 0], left[found > 0], found[found > 0]
        if not len(at):
            return []
        entry = np.repeat(left - np.cumsum(found) + found, found) + np.arange(found.sum())
        if self.longest < Q:
            return self._whole_words(text, begins, np.repeat(at, found), self.owner[entry])
        owner, diagonal = self.owner[entry], np.repeat(at, found) - self.place[entry]
        results = []
        # Bands of 2k + 1 diagonals that start every k + 1: any k + 1 neighbours share one.
        stride = self.budget[owner] + 1
        band = diagonal // stride
        span = len(text) + 1 + self.longest
        keys = owner * (2 * span) + band + span
        # A q-gram of the passage counts once in a band, however often the text repeats it.
        shared = np.sort(np.concatenate([keys, keys - 1]) * self.longest + np.tile(self.place[entry], 2))
        shared = shared[np.diff(shared, prepend=-1) != 0] // self.longest
        first = np.flatnonzero(np.diff(shared, prepend=-1))
        bands, counts = shared[first], np.diff(np.append(first, len(shared)))
        for key in bands[counts >= self.needed[bands // (2 * span)]]:
            item, band_at = int(key // (2 * span)), int(key % (2 * span)) - span
            item_id, passage = self.items[item]
            k = int(self.budget[item])
            low = max(0, band_at * (k + 1) - k)
            for region in text[low : (band_at + 2) * (k + 1) + len(passage) + k].split(SEPARATOR):
                exact = region.find(passage)
                match = (0, exact, exact + len(passage)) if exact >= 0 else None
                if not match and len(region) >= len(passage) - k:
                    match = edit_distance(passage, region, k)
                if match:
                    edits, start, end = match
                    owner = int(np.searchsorted(begins, low, "right")) - 1
                    results.append((owner, item_id, low + start - int(begins[owner]), end - start, edits))
                low += len(region) + 1
        return _separate(results)


    def _whole_words(self, text: str, begins: np.ndarray, at: np.ndarray, owner: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """Places where a passage stands as such, with no letter or digit that continues its first or last word."""
        results = []
        for start, item in zip(at.tolist(), owner.tolist()):
            item_id, passage = self.items[item]
            end = start + len(passage)
            continued = text[max(0, start - 1) : start].isalnum() and passage[0].isalnum() or text[end : end + 1].isalnum() and passage[-1].isalnum()
            if not continued and text.startswith(passage, start):
                owner_text = int(np.searchsorted(begins, start, "right")) - 1
                results.append((owner_text, item_id, start - int(begins[owner_text]), len(passage), 0))
        return results


def indexed(items: list[tuple[int, str]], edit_share: float = EDIT_SHARE) -> list[Passages]:
    """Passages by the longest q-gram that their edits can't all break; those without a full one apart."""
    by_size = defaultdict(list)
    for item_id, text in items:
        passage = normalised(text)
        if passage:
            q = max(1, min(Q, len(passage) // (int(edit_share * len(passage)) + 1)))
            by_size[q, len(passage) < Q].append((item_id, passage))
    return [Passages(own, edit_share, q) for (q, _), own in by_size.items()]


def _separate(found: list[tuple[int, int, int, int, int]]) -> list[tuple[int, int, int, int, int]]:
    """Neighbouring bands report the same place; keep its best alignment."""
    kept: list[tuple[int, int, int, int, int]] = []
    for place in sorted(found):
        if kept and kept[-1][:2] == place[:2] and place[2] < kept[-1][2] + kept[-1][3]:
            if place[4] < kept[-1][4]:
                kept[-1] = place
        else:
            kept.append(place)
    return kept


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The benchmark in blocks of bounded size, read one partition at a time."""
    block, size = [], 0
    for item_id, text in benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct().toLocalIterator():
        if item_id is None or not text:
            continue
        block.append((item_id, text))
        size += len(text)
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def leaked_passages(
    docs: DataFrame, benchmark: DataFrame, carry: str = "doc_id", edit_share: float = EDIT_SHARE, block_chars: int = 1 << 20
) -> DataFrame:
    """Where documents hold a benchmark passage with edits of at most ``edit_share`` of its length.

    One row per place: doc_id (the ``carry`` column), item_id, start and length in the
    document's normalised text, and edits. Every document meets every passage; passages are
    sent out in blocks of about ``block_chars`` characters. Passages shorter than ten
    characters must stand as whole words. Null and empty passages are in no document, and
    null and empty texts hold none.
    Documents without a passage have no row.
    """
    texts = docs.select(F.col(carry).cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = None
    for block in _blocks(benchmark, block_chars):

        def run(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            indexes = indexed(block, edit_share)
            names = [field.split()[0] for field in SCHEMA.split(", ")]
            for batch in batches:
                ids = batch.column(0)
                texts = [normalised(text.as_py()) for text in batch.column(1)]
                rows = [(ids[i].as_py(), *place) for passages in indexes for i, *place in passages.find(texts)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

        part = texts.mapInArrow(run, SCHEMA)
        found = part if found is None else found.unionByName(part)
    return found if found is not None else docs.sparkSession.createDataFrame([], SCHEMA)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every place where a document holds a passage of the ``benchmark`` table."""
    return leaked_passages(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
