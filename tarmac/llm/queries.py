"""The corpus operators applied to a folder of tables: each function takes ``(spark, folder)``."""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import read_table
from tarmac.llm.decontamination import find_items
from tarmac.llm.near_duplicates import near_duplicate_classes
from tarmac.llm.packing import pack
from tarmac.llm.quality_model import fit_quality
from tarmac.llm.quality_rules import learn_rules, measured, rejected_by
from tarmac.llm.ranked_search import search
from tarmac.llm.sharding import shard_by_bytes
from tarmac.llm.substring_dedup import remove_repeated_bytes, remove_repeated_words
from tarmac.llm.token_files import read_token_files, write_token_files
from tarmac.llm.toxicity import fit_toxicity, predictions
from tarmac.session import new_run_dir


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labels that aren't held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return predictions(fit_quality(docs, read_table(spark, folder, "labels")).score(docs), "quality", 0.3)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels that aren't held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return predictions(fit_toxicity(docs, read_table(spark, folder, "labels")).score(docs), "toxicity", 0.5)


def simple8b_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files and return each document's digest, read back from them."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, _tokenizer("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, path, lambda ids: (zlib.crc32(ids.astype("<u4").tobytes()),), "ids_crc32 long")


def learned_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, and whether fixed limits and the learnt decision list keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    rules = learn_rules(docs, read_table(spark, folder, "labels"))
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = measured(docs).withColumns({"base_failed": failed, "rejected_by": rejected_by(rules)})
    return judged.select("doc_id", *counts, "base_failed", (~F.col("base_failed") & F.col("rejected_by").isNull()).alias("kept"), "rejected_by")


def harmonic_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens: one row per piece."""
    return pack(read_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1)


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards of near-equal bytes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return shard_by_bytes(docs, shards=40).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the place."""
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def repeated_passages_by_words(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without 13-word passages of earlier ones."""
    return remove_repeated_words(read_table(spark, folder, "documents")).drop("kept")


def repeated_passages_by_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without 100-byte strings that start earlier."""
    return remove_repeated_bytes(read_table(spark, folder, "documents")).drop("kept")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), most=50)
