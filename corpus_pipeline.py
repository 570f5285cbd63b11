"""A training corpus from raw documents, in five stages.

Toxic documents go first, then all but one document of each near-duplicate class, then every
passage that an earlier document holds, then documents that hold benchmark items. What is left is
packed into training sequences. Each stage takes ``(spark, docs, folder)`` and reads only what the
one before it kept; ``run`` writes every result as Parquet and reads it back for the next. All but the
last return the columns they were given, whatever their names. An empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import read_table, stored
from tarmac.llm.decontamination import find_items
from tarmac.llm.near_duplicates import near_duplicate_classes
from tarmac.llm.packing import pack
from tarmac.llm.substring_dedup import remove_repeated_bytes
from tarmac.llm.toxicity import fit_toxicity


def numbered(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` whole, as ``doc``, with a number that no other row has, ``row``, which rises with ``doc_id``.

    Where every row has an id of its own, that is the number. Otherwise rows are counted in the order
    of their ids, those without one last, and stored, so that a second read finds the same numbers.
    """
    own = F.col("doc_id").cast("long")
    whole = F.struct(*docs.columns).alias("doc")
    if docs.groupBy(own.alias("id")).count().where("id is null or count > 1").isEmpty():
        return docs.select(whole, own.alias("row"))
    # The random part spreads equal rows over tasks.
    ordered = docs.orderBy(own.asc_nulls_last(), F.xxhash64("text"), F.rand(1))
    return stored(ordered.select(whole, F.monotonically_increasing_id().alias("row")), "numbered")


def _texts(rows: DataFrame) -> DataFrame:
    """The texts of ``numbered`` rows, with the row's number as their id."""
    return rows.select(F.col("row").alias("doc_id"), "doc.text")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier scores below 0.5. Null and empty texts hold nothing toxic and stay."""
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    scored = model.score(docs.select(F.struct(*docs.columns).alias("doc"), "text"))
    return scored.where("toxicity < 0.5 or length(coalesce(text, '')) = 0").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each near-duplicate class. Texts without words, null ones too, all stay."""
    rows = numbered(docs)
    first = near_duplicate_classes(_texts(rows)).where("doc_id = class_id").select(F.col("doc_id").alias("row"))
    return rows.join(first, "row", "left_semi").select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the 100-byte strings that start earlier; those that were nothing else go.

    ``n_chars``, where there is one, is brought up to date. A character that a cut would split goes as a
    whole. Null and empty texts have nothing to cut and stay.
    """
    rows = numbered(docs)
    cut = remove_repeated_bytes(_texts(rows), as_text=True).where("n_removed > 0").select(F.col("doc_id").alias("row"), "kept")
    joined = rows.join(cut, "row", "left").where("kept is null or length(trim(kept)) > 0")
    fresh = {"text": F.col("kept"), "n_chars": F.char_length("kept").cast("long")}
    return joined.select(*(F.when(F.col("kept").isNotNull(), fresh[c]).otherwise(F.col("doc")[c]).alias(c) if c in fresh else F.col("doc")[c].alias(c) for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item. Null and empty texts hold none."""
    rows = numbered(docs)
    leaks = find_items(_texts(rows), read_table(spark, folder, "benchmark")).select(F.col("doc_id").alias("row")).distinct()
    return rows.join(leaks, "row", "left_anti").select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The remaining documents' pieces in sequences of 2,048 tokens. A null or empty text is its end mark alone."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
