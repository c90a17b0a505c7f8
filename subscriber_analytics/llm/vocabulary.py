"""Words of a text as rows of a table that a model computes once per distinct word."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from .words import hash_tokens, windows

FEATURE_BITS = 16
GRAM_SIZES = (4, 5)


def split_words(text: str | None) -> list[bytes]:
    """The words of the lower-cased text, as UTF-8."""
    return (text or "").lower().encode("utf-8", "surrogatepass").split()


def character_grams(words: list[bytes], sizes: tuple[int, ...] = GRAM_SIZES) -> tuple[np.ndarray, np.ndarray]:
    """(word, feature) for every run of bytes in every word.

    A space before and after the word counts as part of it, which makes runs at its ends
    prefixes and suffixes.
    """
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
    space = data == 0x20
    order = np.cumsum(space) - 1
    inner = np.concatenate([[0], np.cumsum(space)])
    owners, features = [], []
    for size in sizes:
        n = len(data) - size + 1
        if n <= 0:
            continue
        at = np.arange(n)
        whole = np.flatnonzero(inner[at + size - 1] == inner[at + 1])
        hashes = windows(data.astype(np.uint64) + np.uint64(size << 8), size)[whole]
        owners.append(order[whole])
        features.append((hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
    if not owners:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(owners), np.concatenate(features)


def word_features(words: list[bytes]) -> np.ndarray:
    """One feature per word, for the word as a whole."""
    return (hash_tokens(words) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def summed(owners: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sum of the rows of ``values`` by owner."""
    return np.stack([np.bincount(owners, column, n) for column in values.T], axis=1).astype(np.float32)


class WordTable:
    """Rows that ``compute`` gives for words, kept until there are ``limit`` of them."""

    def __init__(self, compute: Callable[[list[bytes]], np.ndarray], limit: int = 250_000):
        self.compute, self.limit = compute, limit
        self.places: dict[bytes, int] = {}
        self.rows: np.ndarray | None = None

    def look_up(self, words: list[bytes]) -> np.ndarray:
        """Where each word's row is in ``rows``. Holds until the next call."""
        new = set(words).difference(self.places)
        if new:
            if len(self.places) + len(new) > self.limit:
                self.places, self.rows, new = {}, None, set(words)
            ordered = list(new)
            values = self.compute(ordered)
            start = len(self.places)
            self.places.update(zip(ordered, range(start, start + len(ordered))))
            if self.rows is None or len(self.rows) < start + len(ordered):
                grown = np.zeros((2 * (start + len(ordered)), values.shape[1]), np.float32)
                if start:
                    grown[:start] = self.rows[:start]
                self.rows = grown
            self.rows[start : start + len(ordered)] = values
        return np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))


def remainder(column: str, divisor: int) -> Column:
    """crc32 of a column's text modulo ``divisor``: a split that doesn't depend on row order."""
    return F.pmod(F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")), F.lit(divisor))


def sampled(column: str, share: Column) -> Column:
    """Whether a row belongs to a random ``share`` of all, fixed by the value of ``column``."""
    return F.pmod(F.xxhash64(F.lit("sample"), column), F.lit(1 << 30)) < share * (1 << 30)
