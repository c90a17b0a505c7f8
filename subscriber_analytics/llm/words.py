"""Words of texts as numpy arrays of 64-bit hashes.

A word is a run of bytes other than space and \\x09-\\x0D. Hashes are polynomials modulo
2**64: with the prefix sums of ``code[byte] * BASE**position``, the hash of any stretch is
one subtraction and one multiplication by an inverse power, so whole batches are hashed
without a Python loop over words. The same holds for windows of words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np

SLICE_BYTES = 1 << 20
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD1342543DE82EF95

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_POWERS: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: a bijection that spreads every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODE = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        size = max(n, 1 << 16)
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        known = _POWERS[base] = np.cumprod(factors)
    return known[:n]


def _stretches(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of values[start:end] for each pair, equal for equal stretches anywhere."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _powers(base, n), out=sums[1:])
    inverse = _powers(pow(base, -1, 1 << 64), n + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def _pieces(texts: Sequence[bytes]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Texts in groups of about SLICE_BYTES; long ones are cut at white space."""
    owners: list[int] = []
    parts: list[bytes] = []
    size = 0
    for i, text in enumerate(texts):
        at = 0
        while at < len(text):
            end = at + SLICE_BYTES
            while end < len(text) and not _WHITE[text[end]]:
                end += 1
            part = text[at:end] if at or end < len(text) else text
            at = end
            owners.append(i)
            parts.append(part)
            size += len(part) + 1
            if size >= SLICE_BYTES:
                yield owners, parts
                owners, parts, size = [], [], 0
    if parts:
        yield owners, parts


def slices(text: bytes, boundary: re.Pattern[bytes]) -> Iterator[bytes]:
    """``text`` in pieces of about SLICE_BYTES, each but the first beginning with a ``boundary``."""
    at = 0
    while at < len(text):
        found = boundary.search(text, at + SLICE_BYTES)
        end = found.start() if found else len(text)
        yield text[at:end] if at or found else text
        at = end


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of all texts in order, and each text's number of words."""
    hashes = [np.zeros(0, np.uint64)]
    counts = np.zeros(len(texts), np.int64)
    for owners, parts in _pieces(texts):
        data = np.frombuffer(b"\n".join(parts), np.uint8)
        white = np.ones(len(data) + 2, np.int8)
        white[1:-1] = _WHITE[data]
        edges = np.diff(white)
        starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
        hashes.append(_stretches(_CODE[data], starts, ends, BYTE_BASE))
        bounds = np.cumsum([len(p) + 1 for p in parts])
        np.add.at(counts, np.asarray(owners)[np.searchsorted(bounds, starts, "right")], 1)
    return np.concatenate(hashes), counts


def hash_tokens(words: Sequence[bytes]) -> np.ndarray:
    """The hash of each of a list of words, as ``hash_words`` gives it."""
    if not words:
        return np.zeros(0, np.uint64)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
    data = np.frombuffer(b"".join(words), np.uint8)
    return _stretches(_CODE[data], np.concatenate([[0], ends[:-1]]), ends, BYTE_BASE)


def windows(hashes: np.ndarray, size: int, base: int = WORD_BASE) -> np.ndarray:
    """Hash of every run of ``size`` consecutive entries of ``hashes``, by its start."""
    n = max(0, len(hashes) - size + 1)
    starts = np.arange(n)
    return _stretches(hashes, starts, starts + size, base) if n else np.zeros(0, np.uint64)


def encoded(column) -> list[bytes]:
    """An Arrow text column as UTF-8 bytes; null is empty."""
    import pyarrow as pa

    return [b"" if v is None else v for v in column.cast(pa.large_binary()).to_pylist()]
