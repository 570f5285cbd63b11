"""Windows of symbols that an earlier document holds too, found with sparse suffix groups.

Symbols are words or bytes. Sorting every suffix of a corpus would move many times its size, so
only anchored suffixes take part. Each window of ``length`` symbols picks one anchor: its least
run of ``prefix`` symbols by hash. Equal windows pick equal anchors at equal places, so nothing
is missed. The search then extends prefixes only as far as needed:

1. Suffixes are grouped by their anchor. A prefix that one place alone has ends here.
2. Neighbouring windows that pick the same anchor form a context. Equal contexts are one node:
   all but the first document's copies are repeats over their whole depth.
3. Where different contexts share an anchor, the prefix grows to each single window of the
   contexts' first documents, and windows are grouped in turn.

Every map task first settles the copies among its own documents. A passage that a third of all
documents share thus reaches the group's task once per batch, not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import in_portions, stored
from tarmac.llm.words import byte_codes, mixed, prefix_sums, span_hash, text_bytes, word_hashes

#: Stands for a missing ``doc_id``; such rows count as the first document.
NO_DOC = -(2**63)
REPEATED, SHARED, WINDOW = 0, 1, 2
_FACTS = "doc long, code long, kind int"
_PIECE = 1 << 19


@dataclass(frozen=True)
class Windows:
    """What a window is: ``length`` symbols, words or bytes, with anchors of ``prefix`` symbols."""

    length: int
    prefix: int
    words: bool

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of a column of texts and where each text starts (with a final end)."""
        data, ends = text_bytes(texts)
        return word_hashes(data, ends) if self.words else (data, ends)


@dataclass
class Contexts:
    """The contexts of some texts: text number, anchor hash, context hash, first window and windows."""

    text: np.ndarray
    anchor: np.ndarray
    code: np.ndarray
    start: np.ndarray
    many: np.ndarray


def _pieces(first: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of window starts: runs of whole texts, and long texts cut at fixed distances from their start."""
    low = int(first[0])
    for a, b in zip(first, first[1:]):
        if b - low > _PIECE and a > low:
            yield low, int(a)
            low = int(a)
        while b - low > _PIECE:
            yield low, low + _PIECE
            low += _PIECE
    yield low, int(first[-1])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    done, n = 1, len(values) - width + 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:n], values[width - done : width - done + n])


def contexts(symbols: np.ndarray, first: np.ndarray, w: Windows) -> Contexts:
    """The contexts of all windows of the texts that begin at ``first``."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for low, high in _pieces(first):
        part = symbols[low : high + w.length - 1]
        if len(part) < w.length:
            continue
        sums = prefix_sums(part if w.words else byte_codes(part))
        place = np.arange(len(part) - w.prefix + 1, dtype=np.int64)
        grams = span_hash(sums, place, place + w.prefix)
        # The place in the low bits lets the least value tell where it is; ties go to the first.
        picked = _least(grams & ~np.uint64((1 << 21) - 1) | place.astype(np.uint64), w.length - w.prefix + 1) & np.uint64((1 << 21) - 1)
        picked = picked[: high - low].astype(np.int64)
        bounds = first[(first > low) & (first < low + len(part))] - low
        crossing = np.zeros(len(part) + 1, np.int32)
        np.add.at(crossing, np.maximum(bounds - w.length + 1, 0), 1)
        np.add.at(crossing, bounds, -1)
        whole = np.cumsum(crossing)[: len(picked)] == 0
        new = np.ones(len(picked), bool)
        new[1:] = (picked[1:] != picked[:-1]) | (whole[1:] != whole[:-1])
        new[bounds[bounds < len(new)]] = True
        start = np.flatnonzero(new)
        many = np.diff(np.append(start, len(picked)))
        start, many = start[whole[start]], many[whole[start]]
        q = picked[start]
        code = mixed(span_hash(sums, start, start + many + w.length - 1) + (q - start).astype(np.uint64))
        found.append((np.searchsorted(first, start + low, side="right") - 1, grams[q], code, start + low, many))
    return Contexts(*(np.concatenate(x) for x in zip(*found)))


def window_hashes(symbols: np.ndarray, c: Contexts, chosen: np.ndarray, w: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start and hash of each single window of the ``chosen`` contexts."""
    many = c.many[chosen]
    start = np.repeat(c.start[chosen] - np.cumsum(many) + many, many) + np.arange(many.sum())
    total = np.zeros(len(start), np.uint64)
    for low in range(0, len(start), _PIECE):
        at = start[low : low + _PIECE]
        value = np.zeros(len(at), np.uint64)
        for j in range(w.length):
            s = symbols[at + j]
            value = value * np.uint64(0x5851F42D4C957F2D) + (s if w.words else byte_codes(s))
        total[low : low + _PIECE] = mixed(value)
    return np.repeat(c.text[chosen], many), start, total


def _asked(docs: np.ndarray, group: np.ndarray, code: np.ndarray) -> pa.RecordBatch:
    """Rows for the exchange: one question per code, of its least document here; later ones are settled."""
    order = np.lexsort((docs, code, group))
    docs, group, code = docs[order], group[order], code[order]
    new = np.ones(len(docs), bool)
    new[1:] = (code[1:] != code[:-1]) | (group[1:] != group[:-1])
    again = ~new
    again[1:] &= docs[1:] != docs[:-1]  # the same document twice says nothing
    leader = docs[np.maximum.accumulate(np.where(new, np.arange(len(docs)), 0))]
    again &= docs != leader
    keep = new | again
    # Settled rows travel by their document, so that no group's task gets them all.
    to = np.where(new, group, mixed(docs.view(np.uint64) + code))
    return pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (to.view(np.int64), code.view(np.int64), docs, again)], names=["to", "code", "doc", "settled"])


def _settle(rows: DataFrame, shared: bool) -> DataFrame:
    """``doc, code, kind``: every code that a smaller document has too (``REPEATED``), and with
    ``shared`` the first document of each code whose group has other codes (``SHARED``)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple[int, int, int] | None = None  # group, code and first document of the latest code
        told = True  # whether that document was reported as SHARED
        for b in batches:
            to, code, doc, settled = (b.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            docs, codes, kinds = [doc[settled]], [code[settled]], [np.full(settled.sum(), REPEATED, np.int32)]
            to, code, doc = to[~settled], code[~settled], doc[~settled]
            if len(to):
                new_group, new = np.ones(len(to), bool), np.ones(len(to), bool)
                new_group[1:] = to[1:] != to[:-1]
                new[1:] = new_group[1:] | (code[1:] != code[:-1])
                if last:
                    new_group[0] = to[0] != last[0]
                    new[0] = new_group[0] or code[0] != last[1]
                heads = np.flatnonzero(new)
                head_doc = np.append([last[2] if last else 0], doc[heads])[np.cumsum(new)]
                again = ~new & (doc != head_doc)
                docs.append(doc[again]), codes.append(code[again]), kinds.append(np.full(again.sum(), REPEATED, np.int32))
                if shared and len(heads):
                    joins = ~new_group[heads]  # another code of the same group stands before
                    both = joins.copy()
                    both[:-1] |= joins[1:]
                    docs.append(doc[heads[both]]), codes.append(code[heads[both]]), kinds.append(np.full(both.sum(), SHARED, np.int32))
                    if joins[0] and last and not told:
                        docs.append(np.array([last[2]])), codes.append(np.array([last[1]])), kinds.append(np.array([SHARED], np.int32))
                    told = bool(both[-1])
                if len(heads):
                    last = (int(to[-1]), int(code[-1]), int(doc[heads[-1]]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (docs, codes, kinds)], names=["doc", "code", "kind"])

    return rows.repartition("to").sortWithinPartitions("to", "code", "doc").mapInArrow(scan, _FACTS)


def repeated_windows(docs: DataFrame, w: Windows) -> DataFrame:
    """What each document must know to find its repeats: ``doc``, and the codes of its contexts that
    are ``repeated``, of those that ``shared`` an anchor, and of its single ``windows`` that repeat.

    ``docs`` has columns ``doc`` (long, never null) and ``text``.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            c = contexts(*w.symbols(b.column("text")), w)
            yield _asked(b.column("doc").to_numpy()[c.text], c.anchor, c.code)

    rows = "to long, code long, doc long, settled boolean"
    facts = stored(_settle(docs.mapInArrow(in_portions(ask), rows), shared=True), "repeat-contexts")

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            symbols, first = w.symbols(b.column("text"))
            c = contexts(symbols, first, w)
            text, _, code = window_hashes(symbols, c, known(c, b.column("shared")), w)
            yield _asked(b.column("doc").to_numpy()[text], code, code)

    shared = facts.where(F.col("kind") == SHARED).groupBy("doc").agg(F.collect_list("code").alias("shared"))
    singles = _settle(docs.join(shared, "doc").select("doc", "text", "shared").mapInArrow(in_portions(extend), rows), shared=False)
    singles = stored(singles.withColumn("kind", F.lit(WINDOW)), "repeat-windows")
    codes = lambda k, name: F.collect_list(F.when(F.col("kind") == k, F.col("code"))).alias(name)
    return facts.unionByName(singles).groupBy("doc").agg(codes(REPEATED, "repeated"), codes(SHARED, "shared"), codes(WINDOW, "windows"))


def known(c: Contexts, codes: pa.Array) -> np.ndarray:
    """Numbers of the contexts whose code is in their own text's list."""
    lists = codes.cast(pa.large_list(pa.int64()))
    sizes = np.nan_to_num(np.array([len(x) if x.is_valid else 0 for x in lists], np.int64))
    owner, values = np.repeat(np.arange(len(lists)), sizes), lists.flatten().to_numpy().view(np.uint64)
    wanted = mixed(values + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return np.flatnonzero(np.isin(mixed(c.code + c.text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), wanted))


def repeat_starts(symbols: np.ndarray, first: np.ndarray, w: Windows, facts: pa.RecordBatch, within: bool) -> np.ndarray:
    """Starts of all windows that repeat an earlier one, by the facts of ``repeated_windows``.

    ``within`` also counts windows that start earlier in the same text.
    """
    c = contexts(symbols, first, w)
    all_of = known(c, facts.column("repeated"))
    many = c.many[all_of]
    starts = [np.repeat(c.start[all_of] - np.cumsum(many) + many, many) + np.arange(many.sum())]
    text, start, code = window_hashes(symbols, c, known(c, facts.column("shared")), w)
    as_contexts = Contexts(text, code, code, start, np.ones(len(start), np.int64))
    starts.append(start[known(as_contexts, facts.column("windows"))])
    if within:
        own = mixed(c.anchor + c.text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        _, back, times = np.unique(own, return_inverse=True, return_counts=True)
        text, start, code = window_hashes(symbols, c, np.flatnonzero(times[back] > 1), w)
        order = np.lexsort((start, code, text))
        same = (code[order][1:] == code[order][:-1]) & (text[order][1:] == text[order][:-1])
        starts.append(start[order][1:][same])
    return np.unique(np.concatenate(starts))


def covered(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which of ``size`` symbols lie in a window that begins at one of ``starts``."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change)[:size] > 0
