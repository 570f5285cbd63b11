"""Simple-8b coding of token ids, for many blocks at once with numpy.

A 64-bit word holds a selector in its low 4 bits and, above it, as many ids of one width as fit
60 bits. Blocks of ``BLOCK`` ids start at a new word, so each can be decoded alone from its word
offset. In widths under 20 bits the value of all ones is an escape: the id itself stands in the
block's escape list. Blocks in which few ids need 15 bits or more use it, so that a rare large id
doesn't widen its neighbours.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
#: Ids in a word and bits of an id, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
#: Narrower selectors keep their highest value as the escape mark.
_MARKED = WIDTHS < 20
#: The least id that escapes, and the largest share of a block's ids that may.
_LARGE, _SHARE = 2**15 - 1, 1 / 16
#: The highest id of each selector, and the narrowest selector of each id below 2^16.
_TOP = np.where(_MARKED, 2.0**WIDTHS - 2, 2.0**WIDTHS - 1)
_NARROWEST = np.searchsorted(_TOP, np.arange(2**16)).astype(np.int8)
#: A block with room for the longest word past its end.
_ROW = BLOCK + 64


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``ids`` (below 2^32) as words, each block's first word, escaped ids and each block's first escape."""
    n = len(ids)
    blocks = -(-n // BLOCK)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.uint32), np.zeros(0, np.int32)
    left = np.full(blocks, BLOCK)
    left[-1] = n - BLOCK * (blocks - 1)
    ids = np.concatenate([ids, np.zeros(blocks * BLOCK - n, np.uint32)], dtype=np.uint32, casting="unsafe").reshape(blocks, BLOCK)

    large = ids >= _LARGE
    large &= (large.sum(1) <= _SHARE * BLOCK)[:, None]
    escapes = ids[large]
    first_escape = np.cumsum(large.sum(1)) - large.sum(1)

    # The narrowest selector that can hold each id. A word may reach past its block's end, where all ids are 0.
    narrowest = np.zeros((blocks, _ROW), np.int8)
    narrowest[:, :BLOCK] = _NARROWEST[np.minimum(ids, len(_NARROWEST) - 1)]
    wide = ids >= len(_NARROWEST)
    narrowest[:, :BLOCK][wide] = np.searchsorted(_TOP, ids[wide])
    narrowest[:, :BLOCK][large] = 0
    # From it the selector of a word that starts there: the widest id among the next ones must fit.
    narrowest = narrowest.ravel()
    selector, widest, count = np.full(len(narrowest), len(COUNTS) - 1, np.int8), narrowest, 1
    for s in range(len(COUNTS) - 2, int(narrowest.min()) - 1, -1):
        more = int(COUNTS[s]) - count
        widest = np.maximum(widest[: len(widest) - more], widest[more:])
        count += more
        np.copyto(selector[: len(widest)], np.int8(s), where=widest <= s)

    # Walk all blocks word by word.
    at, stop, starts = np.arange(blocks) * _ROW, np.arange(blocks) * _ROW + left, np.zeros(len(selector), bool)
    while len(at):
        starts[at] = True
        at = at + COUNTS[selector[at]]
        more = at < stop
        at, stop = at[more], stop[more]
    starts = np.flatnonzero(starts)
    chosen = selector[starts]
    words = chosen.astype(np.uint64)
    value = np.zeros((blocks, _ROW), np.uint64)
    value[:, :BLOCK] = ids
    value[:, :BLOCK][large] = 2**64 - 1  # all ones in any width
    value = value.ravel()
    for s in np.unique(chosen):
        mine, mask = np.flatnonzero(chosen == s), np.uint64(2 ** int(WIDTHS[s]) - 1)
        first, word = starts[mine], words[mine]
        for j in range(COUNTS[s]):
            word |= (value[first + j] & mask) << np.uint64(4 + j * WIDTHS[s])
        words[mine] = word
    first_word = np.searchsorted(starts, np.arange(blocks) * _ROW)
    return words, first_word.astype(np.int32), escapes, first_escape.astype(np.int32)


def decode(words: np.ndarray, first_word: np.ndarray, escapes: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids of consecutive blocks, given their words, word offsets and escapes."""
    if not n:
        return np.zeros(0, np.uint32)
    blocks = len(first_word)
    selector = (words & np.uint64(15)).astype(np.int64)
    count = COUNTS[selector]
    block = np.searchsorted(first_word, np.arange(len(words)), side="right") - 1
    before = np.cumsum(count) - count
    at = block * BLOCK + before - before[first_word][block]
    # A block's last word may reach past its end: give it room, then cut.
    out, marked = np.zeros(blocks * BLOCK + 64, np.uint32), np.zeros(blocks * BLOCK + 64, bool)
    for s in np.unique(selector)[::-1]:
        mine, mask = np.flatnonzero(selector == s), np.uint64(2 ** int(WIDTHS[s]) - 1)
        for j in range(COUNTS[s]):
            v = (words[mine] >> np.uint64(4 + j * WIDTHS[s])) & mask
            to = at[mine] + j
            inside = to < (block[mine] + 1) * BLOCK
            out[to[inside]] = v[inside]
            if _MARKED[s]:
                marked[to[inside]] = v[inside] == mask
    out[np.flatnonzero(marked)] = escapes
    return out[:n]
