"""Packing tokenised documents into training sequences with little padding.

Documents are tokenised where they are read and packed in groups of consecutive documents,
so no token is shuffled. Whole windows are cut off long documents; what is left over is
balanced over the group's windows by Karmarkar-Karp differencing.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .frames import read

VOCABULARY = "byte_bpe_50k.tiktoken"
# How the vocabulary splits text into the stretches that merges stay within.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"""
# White space as the pattern has it, and the length from which runs of it are cut out first.
WHITE = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
WHITE_RUN, FOUR_WHITE = re.compile(WHITE + "+"), re.compile(WHITE + "{4}")
LONG_RUN = 1 << 12
SCHEMA = (
    "doc_id bigint, start bigint, length bigint, tokens binary, doc_tokens bigint, sequence_id bigint, offset bigint"
)


class Tokenizer:
    """Token ids of whole texts.

    The pattern would look ahead once for every character of a run of white space, and gives
    up after a million. Long runs are therefore cut out and encoded without it, as the one
    stretch that the pattern takes them for.
    """

    def __init__(self, ranks: dict[bytes, int], added: dict[str, int]):
        import tiktoken

        self.added = tuple(added)
        self.split = tiktoken.Encoding("split", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)
        self.unsplit = tiktoken.Encoding("unsplit", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        ids, at = [], 0
        # Characters an eighth of a long run apart: where there is one, several in a row are white.
        apart = text[:: max(1, LONG_RUN // 8)]
        for run in WHITE_RUN.finditer(text) if FOUR_WHITE.search(apart) else ():
            if run.end() - run.start() < LONG_RUN:
                continue
            # The last character goes with what follows, but for an added token.
            last = run.end() == len(text) or text.startswith(self.added, run.end())
            end = run.end() if last else run.end() - 1
            ids += self.split.encode(text[at : run.start()], allowed_special="all")
            ids += self.unsplit.encode(text[run.start() : end])
            at = end
        return ids + self.split.encode(text[at:], allowed_special="all")


def load_encoding(path: str) -> Tokenizer:
    """The byte-level vocabulary at ``path``: a token in base 64 and its id on each line.

    Tokens added to it, such as an end-of-text mark, are in the JSON file of the same name.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as published:
        added = {token["content"]: token["id"] for token in json.load(published)["added_tokens"]}
    return Tokenizer(ranks, added)


def balance(lengths: list[int], windows: int) -> list[list[int]]:
    """Items dealt to ``windows`` windows of near-equal totals, by multiway differencing.

    A partial partition is a list of totals, largest first. The two whose totals differ most
    are merged again and again, the largest total of one with the smallest of the other, so
    that their imbalances cancel.
    """
    if windows == 1:
        return [list(range(len(lengths)))]
    heap = []
    for item, length in enumerate(lengths):
        totals = np.zeros(windows, np.int64)
        totals[0] = length
        heap.append((-length, item, totals, [(item,)] + [()] * (windows - 1)))
    heapq.heapify(heap)
    order = len(heap)
    while len(heap) > 1:
        _, _, a, items_a = heapq.heappop(heap)
        _, _, b, items_b = heapq.heappop(heap)
        merged = a + b[::-1]
        by_total = np.argsort(-merged, kind="stable")
        together = [items_a[i] + items_b[windows - 1 - i] if items_b[windows - 1 - i] else items_a[i] for i in by_total]
        merged = merged[by_total]
        merged -= merged[-1]  # only differences matter from here on
        heapq.heappush(heap, (-int(merged[0]), order, merged, together))
        order += 1
    return [list(items) for items in heap[0][3]] if heap else [[] for _ in range(windows)]


def pack(lengths: list[int], capacity: int) -> list[list[int]]:
    """Items of at most ``capacity`` each in as few near-equal windows as hold them.

    Starts at the least number of windows and adds one whenever a window would overflow.
    """
    windows = max(1, -(-sum(lengths) // capacity))
    while True:
        dealt = balance(lengths, windows)
        if all(sum(lengths[i] for i in items) <= capacity for items in dealt):
            return [items for items in dealt if items]
        windows += 1


def _pieces(doc_tokens: int, capacity: int, grain: int) -> Iterator[tuple[int, int]]:
    """(start, length): whole windows first, then the rest in pieces of at most ``grain``."""
    start = 0
    while doc_tokens - start >= capacity:
        yield start, capacity
        start += capacity
    while start < doc_tokens:
        yield start, min(grain, doc_tokens - start)
        start += grain


def _packed(docs: list[tuple[int | None, np.ndarray]], capacity: int, grain: int, first: int) -> tuple[pa.RecordBatch, int]:
    """The pieces of one group of documents, its sequences numbered from ``first``."""
    whole, rest = [], []
    for d, (_, tokens) in enumerate(docs):
        for start, length in _pieces(len(tokens), capacity, grain):
            (whole if length == capacity else rest).append((d, start, length))
    sequences = [[piece] for piece in whole] + [
        # Neighbouring pieces of a document that meet in a window are in order there.
        sorted(rest[i] for i in items)
        for items in (pack([length for _, _, length in rest], capacity) if rest else [])
    ]
    rows = []
    for number, pieces in enumerate(sequences, first):
        offset = 0
        for d, start, length in pieces:
            doc_id, tokens = docs[d]
            rows.append((doc_id, start, length, tokens[start : start + length].tobytes(), len(tokens), number, offset))
            offset += length
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
    return pa.RecordBatch.from_arrays(columns, names), first + len(sequences)


def pack_documents(
    docs: DataFrame, vocabulary: str, capacity: int = 1024, end_token: int = 0, grain: int = 128, group_tokens: int = 1 << 18
) -> DataFrame:
    """Every document's tokens, ended by ``end_token``, as pieces placed in sequences.

    One row per piece: doc_id, start (the document's tokens before it), length, tokens
    (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset. No sequence exceeds
    ``capacity``. Null and empty texts consist of the end token alone. Repeated rows are
    packed each on their own, and an empty table gives no rows. ``group_tokens`` bounds how
    many tokens a task holds before it packs them, but for a longer single document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary)
        sequence = TaskContext.get().partitionId() << 33
        group, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoding.encode(text.as_py() or "")
                ids.append(end_token)
                group.append((doc_id, np.array(ids, "<u4")))
                held += len(ids)
                if held >= group_tokens:
                    packed, sequence = _packed(group, capacity, grain, sequence)
                    group, held = [], 0
                    yield packed
        if group:
            yield _packed(group, capacity, grain, sequence)[0]

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text")).mapInArrow(run, SCHEMA)


def checksums(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ids_crc32 in place of the tokens."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 1024 tokens."""
    docs = read(spark, folder, "documents")
    return checksums(pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))
