"""The pipeline's stages on invented documents, some of which share an id or have none."""

import os
import random

import pytest

from corpus_pipeline import STAGES, cut_repeated_passages, drop_benchmark_leaks, drop_near_duplicates, drop_toxic, pack_sequences, run

DOCS = "doc_id long, text string, n_chars long"


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture
def table(spark):
    return lambda rows: spark.createDataFrame([(i, t, len(t)) for i, t in rows], DOCS).repartition(3)


def test_one_copy_stays_whatever_the_ids(spark, table):
    a, b, c = map(prose, (1, 2, 3))
    docs = table([(1, a), (1, a), (1, c), (2, b), (3, b), (None, a), (None, c), (None, prose(4)), (None, prose(4))])
    kept = drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, a), (1, c), (2, b), (0, prose(4))])


def test_passages_are_cut_once_per_row_whatever_the_ids(spark, table):
    shared, own = prose(5), [prose(10 + i) for i in range(6)]
    docs = table([(i, f"{text} {shared}") for i, text in zip((1, 1, 1, 2, None, None), own)])
    kept = cut_repeated_passages(spark, docs, "").collect()
    assert len(kept) == 6 and sorted(r.text[:80] for r in kept) == sorted(t[:80] for t in own)
    assert [r.doc_id for r in kept if shared in r.text] == [1] and all(r.n_chars == len(r.text) for r in kept)


def test_rows_with_benchmark_items_go_whatever_the_ids(spark, table, tmp_path):
    item, clean = prose(6, 30), [prose(20 + i) for i in range(3)]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = table([(1, clean[0]), (1, f"{prose(7)} {item}"), (2, clean[1]), (None, clean[2]), (None, item)])
    kept = drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert sorted(r.text for r in kept) == sorted(clean)


@pytest.fixture
def folder(spark, tmp_path):
    """Made-up labels, whose toxic texts hold a made-up insult, a made-up benchmark item and the documents."""
    texts = [prose(100 + i, 50).split() for i in range(500)]
    for i in range(0, 500, 3):
        texts[i][i % 50] = "zugblat"
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    rows += [(500, rows[1][1]), (501, f"{prose(6)} {prose(7, 30)}"), (502, None), (503, ""), (None, prose(8)), (None, None)]
    odd = spark.createDataFrame([(i, t, len(t or ""), 1.0, "r", 5) for i, t in rows], f"{DOCS}, toxicity double, row string, doc int")
    odd.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, prose(7, 30)), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_toxic_texts_go_and_all_columns_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert not any("zugblat" in (r.text or "") for r in rows) and len(rows) == 506 - 167
    assert {(r.toxicity, r.row, r.doc) for r in rows} == {(1.0, "r", 5)}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of vocabularies")
def test_stages_follow_each_other(spark, folder):
    pieces = run(spark, folder).collect()
    ids = {r.doc_id for r in pieces}
    clean = {i for i in range(500) if i % 3}
    assert ids == clean | {502, 503, None} and max(r.offset + r.length for r in pieces) <= 2048


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of vocabularies")
def test_stages_of_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in STAGES:
        out = stage(spark, docs, folder)
        assert out.count() == 0 and (stage is pack_sequences or out.columns == docs.columns), name
