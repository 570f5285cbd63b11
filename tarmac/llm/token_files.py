"""Token-id files: a corpus as Simple-8b coded ids, in ascending document order.

The files are Parquet, so that any store Spark can write holds them and a lost task leaves no
half-written file. A row is a run of whole documents:

=============  =============================================================
``part``       number of the file's range of documents, ascending in doc_id
``run``        number of the row within the part
``doc_ids``    the documents, in order
``lengths``    ids of each document, its end id included
``n_ids``      their sum
``words``      Simple-8b words of the run's ids, little-endian
``blocks``     first word of each block of 1,024 ids
``escapes``    ids that didn't fit their word, little-endian unsigned 32-bit
=============  =============================================================
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm import simple8b
from tarmac.llm.common import PORTION, portions
from tarmac.llm.tokens import encoder

SCHEMA = "part int, run int, doc_ids array<long>, lengths array<int>, n_ids long, words binary, blocks array<int>, escapes binary"
_ARROW = pa.schema([("part", pa.int32()), ("run", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())),
                    ("n_ids", pa.int64()), ("words", pa.binary()), ("blocks", pa.list_(pa.int32())), ("escapes", pa.binary())])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, run_ids: int = 1 << 20) -> None:
    """Encode every whole text of ``docs`` and write the files to the new folder ``path``.

    A null text counts as empty and gives the end id alone. Documents with a null ``doc_id`` come
    first; rows that repeat an id are all kept. A run ends once it holds ``run_ids`` ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, run, enc = TaskContext.get().partitionId(), 0, encoder(tokenizer)
        held: list[tuple[np.ndarray, np.ndarray, pa.Array]] = []  # ids, lengths and documents of the next row

        def row() -> pa.RecordBatch:
            ids, lengths = (np.concatenate(x) for x in list(zip(*held))[:2])
            words, blocks, escapes, _ = simple8b.encode(ids)
            lists = [pa.ListArray.from_arrays([0, len(lengths)], x) for x in (pa.concat_arrays([h[2] for h in held]), pa.array(lengths, pa.int32()))]
            made = [pa.array([part], pa.int32()), pa.array([run], pa.int32()), *lists, pa.array([len(ids)], pa.int64()),
                    pa.array([words.astype("<u8").tobytes()]), pa.ListArray.from_arrays([0, len(blocks)], pa.array(blocks)), pa.array([escapes.astype("<u4").tobytes()])]
            return pa.RecordBatch.from_arrays(made, schema=_ARROW)

        room = run_ids
        for b in (small for big in batches for small in portions(big, 2 * PORTION)):
            ids, lengths = enc.encode(b.column("text"), end_id)
            ends, at, first = np.cumsum(lengths), 0, 0
            while at < len(ends):
                # Up to the document that fills the row, or all that are left.
                stop = min(int(np.searchsorted(ends, first + room)) + 1, len(ends))
                last = int(ends[stop - 1])
                held.append((ids[first:last], lengths[at:stop], b.column("doc_id")[at:stop]))
                room -= last - first
                at, first = stop, last
                if room <= 0:
                    yield row()
                    held, run, room = [], run + 1, run_ids
        if held:
            yield row()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, digest, columns: str) -> DataFrame:
    """One row per document of the files in ``path``: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and what ``digest`` makes of its ids.

    ``digest`` takes an array of unsigned 32-bit ids and returns a tuple with one value for each
    of ``columns``, a schema string.
    """
    files = spark.read.schema(SCHEMA).parquet(path)
    # Ids before a run: those of earlier parts (one row per part), and of earlier runs of its part.
    earlier = lambda *by: Window.orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    parts = parts.select("part", F.coalesce(F.sum("ids").over(earlier("part")), F.lit(0)).alias("part_start"))
    runs = files.select("part", "run", F.coalesce(F.sum("n_ids").over(
        Window.partitionBy("part").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("run_start"))
    starts = runs.join(parts, "part").select("part", "run", (F.col("part_start") + F.col("run_start")).alias("first_id"))

    def decode(batches):
        for b in batches:
            for r in b.to_pylist():
                ids = simple8b.decode(np.frombuffer(r["words"], "<u8"), np.array(r["blocks"], np.int64), np.frombuffer(r["escapes"], "<u4"), r["n_ids"])
                lengths = np.array(r["lengths"], np.int64)
                ends = np.cumsum(lengths)
                digests = [digest(ids[e - n : e]) for e, n in zip(ends, lengths)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(r["doc_ids"], pa.int64()), pa.array([r["part"]] * len(ends), pa.int32()), pa.array([r["run"]] * len(ends), pa.int32()),
                     pa.array(ends - lengths), pa.array(lengths), *(pa.array(list(d)) for d in zip(*digests))],
                    names=["doc_id", "part", "run", "within", "n_tokens", *(c.split()[0] for c in columns.split(","))])

    found = files.mapInArrow(decode, f"doc_id long, part int, run int, within long, n_tokens long, {columns}")
    names = [c.split()[0] for c in columns.split(",")]
    return found.join(starts, ["part", "run"]).select("doc_id", (F.col("first_id") + F.col("within")).alias("start"), "n_tokens", *names)
