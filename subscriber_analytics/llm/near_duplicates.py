"""Near-duplicate documents by weighted Jaccard similarity of their five-word shingles.

Signatures follow BagMinHash: every shingle runs Poisson processes over the range of its
weight, the number of times it occurs. That range is divided at powers of two, so a shingle
that occurs n times costs log n processes. A point of a process falls on a random register,
which keeps the earliest. Two documents agree on a register with a probability equal to the
overlap of their shingle multisets. Of the documents that agree on all registers of a band,
every two are compared in full unless a chain of links already joins them: first all with a
few representatives, then what is still apart in blocks of bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from .frames import read, stored
from .words import encoded, hash_words, mix, windows

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 25, 5
REGISTERS = BANDS * BAND_ROWS
# Words of a band's documents that are compared in one block, on average.
BLOCK_WORDS = 1 << 18


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one shingle as a whole."""
    return windows(words, min(size, len(words))) if len(words) else words


def weigh(owners: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (owner, hash) pairs and how often each occurs."""
    order = np.argsort(hashes, kind="stable")
    order = order[np.argsort(owners[order], kind="stable")]
    owners, hashes = owners[order], hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    at = np.flatnonzero(new)
    return owners[at], hashes[at], np.diff(np.append(at, len(hashes)))


def signatures(owners: np.ndarray, hashes: np.ndarray, weights: np.ndarray, sets: int) -> np.ndarray:
    """The earliest point on each register, for each of ``sets`` weighted sets.

    Sets without a member keep infinite registers.
    """
    # One process per shingle and weight range: (0, 1], (1, 2], (2, 4], (4, 8], ...
    levels = np.where(weights > 1, np.ceil(np.log2(np.maximum(weights, 1))), 0).astype(np.int64) + 1
    source = np.repeat(np.arange(len(hashes)), levels)
    level = np.arange(len(source)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    rate = np.maximum(low, 1.0)
    state = mix(hashes[source] + level.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    owner, weight = owners[source], weights[source].astype(np.float64)
    time = np.zeros(len(source))
    earliest = np.full(sets * REGISTERS, np.inf)
    while len(state):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / rate
        other = mix(state ^ np.uint64(0xA5A5A5A5A5A5A5A5))
        register = (other >> np.uint64(32)) % np.uint64(REGISTERS)
        # Points above the weight belong to heavier occurrences of the same shingle.
        place = low + rate * ((other & np.uint64(0xFFFFFFFF)).astype(np.float64) * 2.0**-32)
        hit = place < weight
        np.minimum.at(earliest, owner[hit] * REGISTERS + register[hit].astype(np.int64), time[hit])
        latest = earliest.reshape(sets, REGISTERS).max(axis=1)
        going = time < latest[owner]
        state, time, owner, weight, low, rate = (a[going] for a in (state, time, owner, weight, low, rate))
    return earliest.reshape(sets, REGISTERS)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One key per band of every signature."""
    # Rounding hides differences in the last bit between processors.
    bits = registers.astype(np.float32).view(np.uint32).astype(np.uint64).reshape(len(registers), BANDS, BAND_ROWS)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(registers), BANDS))
    for row in range(BAND_ROWS):
        key = mix(key * np.uint64(0xD1342543DE82EF95) + bits[:, :, row])
    return key.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, counts = hash_words(encoded(batch.column(1)))
        texts = np.split(words, np.cumsum(counts)[:-1])
        sets = [shingles(t) for t in texts]
        owners = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        keys = band_keys(signatures(*weigh(owners, np.concatenate(sets)), len(sets)))
        content = [hashlib.blake2b(t.tobytes(), digest_size=16).digest() if len(t) else None for t in texts]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(content, pa.binary()), pa.array(counts), pa.array(list(keys), pa.list_(pa.int64()))],
            ["doc_id", "content", "n_words", "bands"],
        )


def _signed(texts: DataFrame) -> DataFrame:
    return texts.mapInArrow(_sign, "doc_id bigint, content binary, n_words bigint, bands array<bigint>")


def overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two shingle multisets."""
    both = np.concatenate([a, b])
    side = np.repeat([0, 1], [len(a), len(b)])
    _, at = np.unique(both, return_inverse=True)
    counts = np.zeros((2, len(both)), np.int64)
    np.add.at(counts, (side, at), 1)
    return counts.min(axis=0).sum() / max(1, counts.max(axis=0).sum())


def _verifier(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, text_a, text_b = (batch.column(i) for i in range(4))
            words, counts = hash_words(encoded(text_a) + encoded(text_b))
            sets = [shingles(t) for t in np.split(words, np.cumsum(counts)[:-1])]
            n = batch.num_rows
            alike = pa.array([overlap(sets[i], sets[n + i]) >= similarity for i in range(n)], pa.bool_())
            yield pa.RecordBatch.from_arrays([a.filter(alike), b.filter(alike)], ["a", "b"])

    return run


def _block_links(similarity: float):
    """Links between the two sides of a block, but for documents that links already join."""

    def run(block: pa.Table) -> pa.Table:
        ids, groups = (block.column(c).to_numpy() for c in ("doc_id", "component"))
        near, far = block.column("side").to_numpy() <= 0, block.column("side").to_numpy() >= 0
        words, counts = hash_words(encoded(block.column("text")))
        sets = [shingles(t) for t in np.split(words, np.cumsum(counts)[:-1])]
        sizes = np.array([len(x) for x in sets])
        owners, hashes, weights = weigh(np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets))
        names, hashes = np.unique(hashes, return_inverse=True)
        begins = np.searchsorted(owners, np.arange(len(sets) + 1))
        groups, own, links = groups.copy(), np.zeros(len(names), np.int64), []
        # Those that share most bands link most others, which then needn't meet.
        for i in np.argsort(-block.column("shared").to_numpy(), kind="stable"):
            apart = far & (groups != groups[i])
            if not near[i] or not apart.any():
                continue
            mine = slice(begins[i], begins[i + 1])
            own[hashes[mine]] = weights[mine]
            both = np.bincount(owners, np.minimum(weights, own[hashes]), len(sets))
            own[hashes[mine]] = 0
            alike = np.flatnonzero(apart & (both / np.maximum(1, sizes + sizes[i] - both) >= similarity))
            links += [(ids[i], ids[j]) for j in alike]
            groups[np.isin(groups, groups[alike])] = groups[i]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _remaining_links(crowded: DataFrame, components: DataFrame, texts: DataFrame, similarity: float, block_words: int) -> DataFrame | None:
    """Links between members of a band that are in different components; None if there are no such members.

    A band's members are dealt to blocks of about ``block_words`` words, and every two blocks
    meet in a task of their own.
    """
    placed = stored(
        crowded.filter("doc_id not in (low, high, centre)")
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("band", "doc_id", "n_words", "shared", F.coalesce("component", "doc_id").alias("component")),
        "band-members",
    )
    apart = stored(
        placed.groupBy("band")
        .agg(F.min("component").alias("first"), F.max("component").alias("last"), F.ceil(F.sum("n_words") / block_words).cast("int").alias("blocks"))
        .filter("first < last")
        .select("band", "blocks"),
        "bands-apart",
    )
    if apart.isEmpty():
        return None
    # A document goes to each pair of blocks that has its own: side 0 within it, else -1 or 1.
    dealt = (
        placed.join(apart, "band")
        .withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
            F.signum(F.col("own") - F.col("other")).cast("int").alias("side"), "doc_id", "component", "shared",
        )
    )
    blocks = dealt.join(texts, "doc_id").groupBy("band", "i", "j")
    return stored(blocks.applyInArrow(_block_links(similarity), "a bigint, b bigint"), "remaining-links")


def near_duplicates(docs: DataFrame, similarity: float = 0.8, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(doc_id, class_id, class_size) for every doc_id; class_id is its class's smallest doc_id.

    Documents are in one class if a chain of pairs with at least ``similarity`` links them.
    Texts with the same words are grouped first, and only one of them is compared with
    others. Documents without words, null texts among them, and those without a doc_id are
    in no class but their own. A repeated doc_id counts once, for the text that sorts first.
    An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(_signed(texts.filter(F.col("doc_id").isNotNull())), "signatures")
    repeated = stored(signed.groupBy("doc_id").agg(F.count("*").alias("n")).filter("n > 1").select("doc_id"), "repeated-ids")
    if not repeated.isEmpty():
        chosen = stored(texts.join(repeated, "doc_id").groupBy("doc_id").agg(F.min("text").alias("text")), "chosen-texts")
        texts = texts.join(repeated, "doc_id", "left_anti").unionByName(chosen)
        signed = stored(signed.join(repeated, "doc_id", "left_anti").unionByName(_signed(chosen)), "signatures")
    # Grouping by the length too makes the join below exchange this side as well, so that
    # adaptive execution may split a text with very many copies.
    first = signed.filter("n_words > 0").groupBy("content", "n_words").agg(F.min(F.struct("doc_id", "bands")).alias("first"))
    distinct = stored(first.select("content", "n_words", "first.*"), "distinct-texts")
    banded = distinct.select("doc_id", "n_words", F.explode("bands").alias("band"))
    # Within a band, everyone first meets the smallest and the largest doc_id.
    meeting = banded.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n")).filter("low < high")
    met = banded.join(stored(meeting, "band-meetings"), "band")
    # If there are more than these and one other, everyone also meets the member that agrees
    # with most documents over all bands, such as the original of many edited copies.
    crowded = stored(met.filter("n > 3"), "crowded-bands")
    agreeing = stored(crowded.groupBy("doc_id").agg(F.sum("n").alias("shared")), "agreeing")
    ranked = crowded.join(agreeing, "doc_id")
    centres = stored(ranked.groupBy("band").agg(F.max_by("doc_id", F.struct("shared", "doc_id")).alias("centre")), "band-centres")
    crowded = stored(ranked.join(centres, "band"), "ranked-members")
    pairs = (
        met.select(F.explode(F.array(F.struct(F.col("low").alias("b"), F.col("doc_id").alias("a")), F.struct(F.col("doc_id").alias("b"), F.col("high").alias("a")))).alias("p"))
        .select("p.*")
        .unionByName(crowded.select(F.greatest("centre", "doc_id").alias("a"), F.least("centre", "doc_id").alias("b")))
        .filter("a != b")
        .distinct()
    )
    pairs = stored(pairs, "candidate-pairs")
    one = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    other = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    compared = pairs.join(one, "a").join(other, "b").select("a", "b", "text_a", "text_b")
    links = stored(compared.mapInArrow(_verifier(similarity), "a bigint, b bigint"), "near-links")
    components = connected_components(links, "a", "b")
    further = _remaining_links(crowded, components, texts, similarity, block_words)
    if further is not None and not further.isEmpty():
        components = connected_components(links.unionByName(further), "a", "b")
    classes = (
        distinct.select("content", "doc_id")
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("content", F.coalesce("component", "doc_id").alias("class_id"))
    )
    member = (
        signed.select("doc_id", "content")
        .join(stored(classes, "text-classes"), "content", "left")
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
    )
    once = stored(member.groupBy("doc_id").agg(F.min("class_id").alias("class_id")), "near-classes")
    sizes = once.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return once.join(stored(sizes.filter("class_size > 1"), "class-sizes"), "class_id", "left").select(
        "doc_id", "class_id", F.coalesce("class_size", F.lit(1)).alias("class_size")
    )


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document of the ``documents`` table."""
    return near_duplicates(read(spark, folder, "documents"))
