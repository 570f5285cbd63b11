"""Small helpers that the corpus operators share."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import new_run_dir

#: Bytes of text that a task works on at a time.
PORTION = 4 << 20

def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``, by Spark's own reader."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh folder under ``spark.checkpoint.dir`` and read back.

    This cuts the lineage: a lost executor costs a re-read of shared files, not a recomputation.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def held_out(doc_id="doc_id", folds: int = 5):
    """True for documents whose labels no model may learn from: crc32 of the id modulo ``folds`` is 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text`` and ``label`` of about ``most`` documents that a model may learn from.

    Held-out documents and null labels are left out. When there are more, a hash of the id picks
    evenly, so the same documents are chosen on every run.
    """
    known = labels.where(~held_out() & F.col(label).isNotNull()).select(F.col("doc_id").alias("_doc"), F.col(label).cast("int").alias("label"))
    share = min(1.0, most / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("_doc"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("_doc")).select("doc_id", "text", "label")


def portions(batch: pa.RecordBatch, most: int = PORTION) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of about ``most`` bytes in its column ``text``; a longer text is a part of its own."""
    sizes = np.array(pa.compute.binary_length(batch.column("text")).fill_null(0), np.int64)
    if sizes.sum() <= most:
        yield batch
        return
    number = (np.cumsum(sizes) - sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(number)) + 1), len(batch)]
    for a, z in zip(cuts, cuts[1:]):
        yield batch.take(pa.array(np.arange(a, z)))  # a copy, so that nothing refers to the whole batch


Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def in_portions(task: Task) -> Task:
    """``task``, which handles Arrow batches with a ``text`` one by one, fed with small ones.

    Python workers outlive their tasks, and so does the memory that they once took. So the task
    starts without tokenizers that others left behind, and hands free memory back when it ends.
    """

    @wraps(task)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tarmac.llm.tokens import encoder

        encoder.cache_clear()
        try:
            yield from task(part for b in batches for part in portions(b))
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
            if trim:
                trim(0)

    return run
