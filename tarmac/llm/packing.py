"""Harmonic packing of documents into training sequences.

Bins of one class hold a fixed number of pieces, so no search for room is needed and every worker
can fill bins by counting. Class k takes pieces that are a k-th of a sequence long, or hardly
shorter. A document gives whole sequences first; its rest is one piece if it fits a class well,
else it is cut at the length of a class and the remainder is tried again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.common import stored
from tarmac.llm.tokens import encoder

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part int, row long, class int"


@cache
def rest_lengths(n: int, capacity: int, slack: float = 0.02, least: int = 16) -> tuple[int, ...]:
    """Piece lengths for the last ``n`` (below ``capacity``) ids of a document.

    A piece wastes ``slack`` of its share of a bin at most. No cut leaves fewer than ``least`` ids.
    """
    pieces = []
    while n:
        k = capacity // n
        if n * k >= (1 - slack) * capacity:
            return (*pieces, n)
        size = next((s for j in range(k + 1, capacity // least + 1) if n - (s := capacity // j) >= least), n)
        pieces.append(size)
        n -= size
    return tuple(pieces)


def _fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """First-fit bin of each length, longest first."""
    room: list[int] = []
    out = np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        bin_ = next((b for b, r in enumerate(room) if r >= lengths[i]), len(room))
        if bin_ == len(room):
            room.append(capacity)
        room[bin_] -= lengths[i]
        out[i] = bin_
    return out


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Every piece of every document with its place: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``.

    Texts are encoded whole by the word-end vocabulary ``tokenizer`` and followed by ``end_id``; a
    null text gives that id alone. Repeated rows are packed like any others; an empty table gives
    no rows; columns other than ``doc_id`` and ``text`` aren't read.

    Only a class's last bin can stay short of pieces. The pieces of those bins, fewer than
    ``capacity`` times the number of classes whatever the corpus size, are packed together first-fit.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, row, enc = TaskContext.get().partitionId(), 0, encoder(tokenizer, drops_space=True)
        for b in batches:
            rows = []
            for doc, found in zip(b.column("doc_id").to_pylist(), enc.ids(b.column("text").to_pylist())):
                ids = np.append(found, np.uint32(end_id)).astype("<u4")
                at = 0
                for n in [capacity] * (len(ids) // capacity) + list(rest_lengths(len(ids) % capacity, capacity)):
                    rows.append((doc, at, n, zlib.crc32(ids[at : at + n]), len(ids), part, row, capacity // n))
                    at, row = at + n, row + 1
            if rows:
                doc, start, n, crc, total, parts, number, kind = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(x, pa.int64()) for x in (doc, start, n, crc, total)), pa.array(parts, pa.int32()), pa.array(number, pa.int64()), pa.array(kind, pa.int32())],
                    names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "row", "class"])

    pieces = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, _PIECES), "pieces")

    # Number each class's pieces from 0: those of earlier parts first, then by row.
    counts = pieces.groupBy("class", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("class", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    totals = counts.groupBy("class").agg(F.expr("sum(n) div class").alias("bins"))
    totals = totals.select("class", "bins", F.coalesce(F.sum("bins").over(  # a row per class
        Window.orderBy("class").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("first_bin"))
    number = F.row_number().over(Window.partitionBy("class", "part").orderBy("row")) - 1
    placed = pieces.withColumn("_n", number).join(first, ["class", "part"]).join(F.broadcast(totals), "class").withColumn("_n", F.col("_n") + F.col("first"))
    full = F.expr("_n div class") < F.col("bins")
    keep = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id"]
    whole = placed.where(full).withColumn("sequence_id", F.expr("first_bin + _n div class")).select(*keep, "_n")

    def together(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["class", "_n"])
        return group.assign(sequence_id=group["used"] + _fit(group["length"].to_numpy(), capacity))[[*keep, "_n"]]

    used = totals.agg(F.sum("bins").alias("used"))
    rest = placed.where(~full).select(*keep[:-1], "class", "_n").crossJoin(F.broadcast(used))  # one row: the number of full bins
    rest = rest.groupBy("used").applyInPandas(together, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, _n long")
    order = Window.partitionBy("sequence_id").orderBy("_n", "doc_id", "start", "length").rowsBetween(Window.unboundedPreceding, -1)
    return whole.unionByName(rest).withColumn("offset", F.coalesce(F.sum("length").over(order), F.lit(0))).select(*keep, "offset")
