"""Removal of passages that an earlier document holds, by words or by bytes."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import in_portions
from tarmac.llm.repeats import NO_DOC, Windows, covered, repeat_starts, repeated_windows


def _with_facts(docs: DataFrame, w: Windows) -> DataFrame:
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_DOC)).alias("doc"), "text")
    return keyed.join(repeated_windows(keyed, w), "doc", "left").select("doc", "text", "repeated", "shared", "windows")


def _restored(found: DataFrame) -> DataFrame:
    return found.withColumn("doc_id", F.when(F.col("doc_id") != NO_DOC, F.col("doc_id")))


def remove_repeated_words(docs: DataFrame, length: int = 13, prefix: int = 5) -> DataFrame:
    """Every document without the words of ``length``-word windows that also start in a smaller
    ``doc_id``: ``doc_id, n_words, n_removed, kept_sha256, kept``.

    Windows are judged on the input. ``kept`` joins the other words by single spaces. Null and
    empty texts have no words; rows with a null ``doc_id`` count as one first document, and rows
    that share an id as one document.
    """
    w = Windows(length, prefix, words=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            symbols, first = w.symbols(b.column("text"))
            gone = covered(repeat_starts(symbols, first, w, b, within=False), len(symbols), length)
            rows = []
            for text, a, z in zip(b.column("text"), first, first[1:]):
                words, out = (text.as_py() or "").encode().split(), gone[a:z]
                kept = b" ".join(x for x, g in zip(words, out) if not g) if out.any() else b" ".join(words)
                rows.append((len(words), int(out.sum()), sha256(kept).hexdigest(), kept.decode()))
            n, removed, digest, kept = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([b.column("doc"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(digest, pa.string()), pa.array(kept, pa.string())],
                                             names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    return _restored(_with_facts(docs, w).mapInArrow(in_portions(cut), "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"))


def remove_repeated_bytes(docs: DataFrame, length: int = 100, prefix: int = 24, as_text: bool = False) -> DataFrame:
    """Every document without the bytes of ``length``-byte strings that start earlier, in a smaller
    ``doc_id`` or before in the same text: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept``.

    Strings are judged on the input; ``n_spans`` counts the maximal removed runs. ``kept`` is binary,
    as a cut may fall inside a character; ``as_text`` leaves such characters out and gives a string. Nulls are treated as in ``remove_repeated_words``.
    """
    w = Windows(length, prefix, words=False)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            data, first = w.symbols(b.column("text"))
            gone = covered(repeat_starts(data, first, w, b, within=True), len(data), length)
            rows = []
            for a, z in zip(first, first[1:]):
                out, raw = gone[a:z], data[a:z]
                kept = (raw[~out] if out.any() else raw).tobytes()
                spans = int(out[:1].sum() + (out[1:] & ~out[:-1]).sum())
                rows.append((int(z - a), int(out.sum()), spans, sha256(kept).hexdigest(), kept.decode("utf-8", "ignore") if as_text else kept))
            size, removed, spans, digest, kept = zip(*rows) if rows else ((), (), (), (), ())
            yield pa.RecordBatch.from_arrays([b.column("doc"), *(pa.array(x, pa.int64()) for x in (size, removed, spans)), pa.array(digest, pa.string()), pa.array(kept, pa.string() if as_text else pa.binary())],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return _restored(_with_facts(docs, w).mapInArrow(in_portions(cut), f"doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept {'string' if as_text else 'binary'}"))
