"""Word and shingle hashes of Arrow text columns, by numpy over their bytes.

A word is a run of bytes other than space and the five control characters of white space. Words
are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

_SLICE = 1 << 19
_IS_WHITE = np.zeros(256, bool)
_IS_WHITE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x5851F42D4C957F2D
#: A random 64-bit value for every byte.
_CODE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column of texts and where each text starts and ends; nulls are empty."""
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: ends[-1]], ends


def folded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """As ``text_bytes``, for texts without case: Unicode case folding makes "Straße" and "STRASSE"
    equal. Bytes that aren't UTF-8 stay as they are, and so do the places of words."""
    data, ends = text_bytes(texts)
    folded = [data[a:b].tobytes().decode("utf-8", "surrogateescape").casefold().encode("utf-8", "surrogateescape") for a, b in zip(ends, ends[1:])]
    return np.frombuffer(b"".join(folded), np.uint8), np.cumsum([0, *map(len, folded)], dtype=np.int64)


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2^64."""
    up, down = (np.full(n, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 2**64)))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mixed(x: np.ndarray) -> np.ndarray:
    """Bits of each 64-bit value stirred, so that any of them can serve as a random number."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def byte_codes(data: np.ndarray) -> np.ndarray:
    """Bytes as symbols for ``prefix_sums``."""
    return _CODE[data]


def prefix_sums(symbols: np.ndarray) -> np.ndarray:
    """Polynomial hash of every prefix of 64-bit ``symbols``; see ``span_hash``."""
    up, _ = _powers(1 << max(20, (len(symbols) + 1).bit_length()))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbols * up[: len(symbols)])])


def span_hash(sums: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hash of each span of the symbols that ``sums`` was made from; equal spans hash alike anywhere."""
    _, down = _powers(1 << max(20, len(sums).bit_length()))
    return mixed((sums[stop] - sums[start]) * down[start] + (stop - start).astype(np.uint64))


def slices(data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of about ``_SLICE`` that cut no word; a text may spread over several."""
    low, last = int(ends[0]), int(ends[-1])
    while low < last:
        high = min(last, low + _SLICE)
        while high < last and not _IS_WHITE[data[high]]:
            high += 1
        yield low, high
        low = high


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column, in order, and the first word of each text (with a final end)."""
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for low, high in slices(data, ends):
        part = data[low:high]
        edge = np.ones(len(part) + 2, bool)
        edge[1:-1] = _IS_WHITE[part]
        # A text that starts right after another's last letter still starts a word.
        inner = np.unique(ends[(ends > low) & (ends < high)]) - low
        change = edge[1:] != edge[:-1]
        start, stop = np.flatnonzero(change & ~edge[1:]), np.flatnonzero(change & edge[1:])
        cut = inner[~edge[inner] & ~edge[inner + 1]]
        start, stop = np.sort(np.append(start, cut)), np.sort(np.append(stop, cut))
        hashes.append(span_hash(prefix_sums(byte_codes(part)), start, stop))
        starts.append(start + low)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), ends)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; the last ``size`` - 1 places have none."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = words[:n].copy()
    for j in range(1, size):
        total = total * np.uint64(_BASE) + words[j : j + n]
    return mixed(total)


def split_shingles(words: np.ndarray, first: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The shingles of each text, from what ``word_hashes`` gave; a text of fewer words has one shingle
    of all of them, or none without words."""
    every = shingles(words, size)
    for a, b in zip(first, first[1:]):
        yield every[a : b - size + 1] if b - a >= size else shingles(words[a:b], max(1, b - a))


def text_shingles(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The shingles of each text of a column."""
    return split_shingles(*word_hashes(*text_bytes(texts)), size)
