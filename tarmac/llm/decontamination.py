"""Finding benchmark items in a corpus by the shingles that both share.

The best place for an item in a text begins with a shingle of the item, or ends with one at the
text's start: any other window can be moved or cut without losing a shared shingle. Counting the
shared shingles of these windows bounds their similarity, so only those that can reach the threshold
are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import in_portions
from tarmac.llm.words import folded_bytes, shingles, word_hashes

SHINGLE = 5
_FILTER_BITS = 22
#: Items that one index holds; a task searches several.
_INDEXED = 1_000


def _shingles_of(words: np.ndarray) -> np.ndarray:
    return shingles(words, min(SHINGLE, max(1, len(words))))


def _alike(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two runs' shingles, each weighing its number of occurrences."""
    (x, u), (y, v) = (np.unique(_shingles_of(w), return_counts=True) for w in (a, b))
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    common = np.minimum(u[i], v[j]).sum()
    return float(common / (u.sum() + v.sum() - common))


class ItemIndex:
    """Some benchmark items, searchable inside a task."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        words, first = word_hashes(*folded_bytes(pa.array(texts, pa.string())))
        self.ids, self.words, self.length = ids, [words[a:b] for a, b in zip(first, first[1:])], np.diff(first)
        sets = [np.unique(_shingles_of(w)) if len(w) else np.zeros(0, np.uint64) for w in self.words]
        keys, items = np.concatenate([np.zeros(0, np.uint64), *sets]), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        order = np.argsort(keys, kind="stable")
        self.keys, self.items = keys[order], items[order]
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[self.keys >> np.uint64(64 - _FILTER_BITS)] = True
        self.short = sorted({int(n) for n in self.length if 0 < n < SHINGLE})

    def _windows(self, every: np.ndarray, n_words: int, size: int, threshold: float) -> np.ndarray:
        """Rows of item, start, end and bound of the windows worth comparing, the greatest bounds first.

        ``every`` has the text's shingles of ``size`` words.
        """
        at = np.flatnonzero(self.seen[every >> np.uint64(64 - _FILTER_BITS)])
        low, high = (np.searchsorted(self.keys, every[at], side) for side in ("left", "right"))
        many = high - low
        item = self.items[np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())]
        place = np.repeat(at, many)
        fits = (self.length[item] >= SHINGLE) if size == SHINGLE else (self.length[item] == size)
        item, place = item[fits], place[fits]
        shared = np.sort(item << 32 | place)
        head = place + size <= self.length[item]
        start, stop = np.append(place, np.zeros(head.sum(), np.int64)), np.append(np.minimum(place + self.length[item], n_words), place[head] + size)
        item = np.append(item, item[head])
        own = self.length[item] - size + 1
        common = np.searchsorted(shared, item << 32 | stop - size + 1) - np.searchsorted(shared, item << 32 | start)
        common = np.minimum(common, own)
        bound = common / (stop - start - size + 1 + own - common)
        good = np.flatnonzero(bound >= threshold)
        return np.stack([item, start, stop, bound])[:, good[np.lexsort((start[good], -bound[good]))]]

    def search(self, words: np.ndarray, every: np.ndarray, threshold: float) -> dict[int, tuple[float, int, int]]:
        """Best similarity, first word and length for each item found in a text's ``words``."""
        best: dict[int, tuple[float, int, int]] = {}
        for size in (SHINGLE, *self.short):
            runs = every if size == SHINGLE else shingles(words, size)
            for n, a, b, bound in self._windows(runs, len(words), size, threshold).T:
                n, a, b = int(n), int(a), int(b)
                if bound > best.get(n, (0.0,))[0]:
                    s = _alike(words[a:b], self.words[n])
                    if s >= threshold and s > best.get(n, (0.0,))[0]:
                        best[n] = (s, a, b - a)
        return best


def find_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8, block: int = 20_000) -> DataFrame:
    """One row for each document and benchmark item that it holds: ``doc_id, item_id, similarity,
    first_word, n_words``.

    A document holds an item when the shingles of an item-sized window (five words; all words of a
    shorter item) reach a weighted Jaccard similarity of ``threshold`` with the item's. At the text's
    start and end the window may be shorter. The best window counts. Words are compared without regard
    to case. Null texts and items, and those without words, match nothing; different items that share an
    id, and documents that do, have a row each. Whole texts are searched. The items are a stated query
    set: the documents are read once for every ``block`` of them, which bounds what each task holds.
    """
    found = None
    numbered = items.select("item_id", "text").where("text is not null").distinct()
    total = numbered.count()
    parts = max(1, -(-total // block))
    for part in range(parts):
        rows = numbered.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()  # a block

        def search(batches: Iterator[pa.RecordBatch], rows=rows) -> Iterator[pa.RecordBatch]:
            groups = (rows[low : low + _INDEXED] for low in range(0, len(rows), _INDEXED))
            indexes = [ItemIndex([r.item_id for r in g], [r.text for r in g]) for g in groups]
            for b in batches:
                words, first = word_hashes(*folded_bytes(b.column("text")))
                every = shingles(words, SHINGLE)
                out = []
                for index in indexes:
                    hit = np.flatnonzero(index.seen[every >> np.uint64(64 - _FILTER_BITS)])
                    candidates = range(len(b)) if index.short else np.unique(np.searchsorted(first, hit, side="right") - 1)
                    for n in candidates:
                        a, z = first[n], first[n + 1]
                        best = index.search(words[a:z], every[a : max(a, z - SHINGLE + 1)], threshold)
                        out += [(b.column("doc_id")[int(n)].as_py(), index.ids[i], *v) for i, v in best.items()]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32()))], names=["doc_id", "item_id", "similarity", "first_word", "n_words"])

        here = docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(in_portions(search), "doc_id long, item_id long, similarity double, first_word int, n_words int")
        found = here if found is None else found.unionByName(here)
    return found
