"""Each corpus operator against a brute-force version, an exact round trip or held-out accuracy,
on small rows that the tests invent: nulls, empty and long texts, copies and repeated rows."""

import os
import random
import re
import time
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tarmac.llm import simple8b
from tarmac.llm.decontamination import ItemIndex, find_items
from tarmac.llm.near_duplicates import components, inverse_frequencies, near_duplicate_classes, similarity
from tarmac.llm.packing import pack
from tarmac.llm.quality_model import fit_quality
from tarmac.llm.quality_rules import learn_rules, measured, rejected_by
from tarmac.llm.sharding import shard_by_bytes
from tarmac.llm.substring_dedup import remove_repeated_bytes, remove_repeated_words
from tarmac.llm.token_files import read_token_files, write_token_files
from tarmac.llm.tokens import ByteEncoder
from tarmac.llm.toxicity import fit_toxicity
from tarmac.llm.words import shingles, text_bytes, text_shingles, word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, size int"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented texts: a shared passage, exact and near copies, white space, long and missing texts."""
    shared, long = prose(1, 40), prose(2, 3000)
    near = prose(3, 200).split()
    edited = [*near[:100], "changed", *near[101:]]
    texts = [None, "", " \n\t ", "one two", long, long, " ".join(near), " ".join(edited), f"{prose(4, 30)} {shared} {prose(5, 30)}",
             f"{prose(6, 9)}\n{shared}", f"{shared}, {shared}", "und " * 300, "é ü  ß\r\n\x0bx " * 20]
    return [(i, t, 7) for i, t in enumerate([*texts, *(prose(100 + i, 60) for i in range(40))])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_repeated_words_match_brute_force(docs, rows):
    first, want = {}, {}
    for i, text, _ in rows:
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for a in range(len(words) - 12):
            if first.setdefault(tuple(words[a : a + 13]), i) != i:
                gone[a : a + 13] = [True] * 13
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        want[i] = (len(words), sum(gone), sha256(kept.encode()).hexdigest())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeated_words(docs).collect()}
    assert got == want and sum(r[1] for r in want.values()) > 3000


def test_repeated_bytes_match_brute_force(docs, rows):
    seen, want = set(), {}
    for i, text, _ in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for a in range(len(raw) - 99):
            if raw[a : a + 100] in seen:
                gone[a : a + 100] = b"\1" * 100
            seen.add(raw[a : a + 100])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        want[i] = (len(raw), sum(gone), len(re.findall(rb"\x01+", bytes(gone))), sha256(kept).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeated_bytes(docs).collect()}
    assert got == want


def test_near_duplicates_join_copies_and_leave_others(docs):
    classes = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert classes[5] == 4 and classes[7] == 6
    assert all(i == c for i, c in classes.items() if i not in (5, 7))


def test_near_duplicates_lose_no_link_among_many_edited_copies(spark):
    """Made-up copies of one text, so edited that about half of all pairs are just similar enough."""
    rng, base, texts = random.Random(8), prose(50, 200).split(), []
    for i in range(150):
        words = list(base)
        for place in rng.sample(range(200), rng.randint(1, 5)):
            words[place] = f"edit{i}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    idf, sets = inverse_frequencies(docs), list(text_shingles(pa.array(texts), 5))
    want = list(range(150))
    for i in range(150):
        for j in range(i):
            if want[i] != want[j] and similarity(sets[i], sets[j], idf) >= 0.8:
                low, high = sorted((want[i], want[j]))
                want = [low if c == high else c for c in want]
    assert dict(near_duplicate_classes(docs).collect()) == dict(enumerate(want)) and len(set(want)) > 1


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(100, 50), (50, 70)], "a long, b long")
    roots = {r.node: r.root for r in components(links, "chain").collect()}
    assert roots == {**{i: 0 for i in range(31)}, 50: 50, 70: 50, 100: 50}


def test_benchmark_items_are_found_in_place(spark, docs):
    items = spark.createDataFrame([(1, prose(1, 40)), (2, prose(999, 40)), (3, None), (4, ""), (5, "one two")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_items(docs, items).collect()}
    assert found == {(8, 1), (9, 1), (10, 1), (3, 5)}


def test_benchmark_items_are_found_in_any_case(spark):
    item = f"Straße {prose(20, 10)} élève Ökonomie ὁδός {prose(21, 10)}"
    texts = [(1, f"{prose(22, 30)} {item.upper()} {prose(23, 30)}"), (2, item.title()), (3, prose(24, 60))]
    found = find_items(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(1, 7, 1.0, 30, 24), (2, 7, 1.0, 0, 24)]


def test_benchmark_items_are_found_up_to_the_threshold(spark):
    """Made-up items, so edited that their best window is only just similar enough."""
    items = [(i, prose(2000 + i, 50)) for i in range(300)] + [(300, prose(2300, 76))]
    texts = [(i, f"{prose(3000 + i, 20)} {' '.join(text.split()[5:])} {prose(4000 + i, 20)}") for i, text in items[:300]]
    words = items[300][1].split()
    texts.append((300, " ".join([prose(30, 12), *words[2:38], prose(31, 3), *words[38:74], prose(32, 12)])))
    found = find_items(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(301)}


def _held(text, item, threshold=0.8):
    """Greatest similarity over every window of the item's length, which may stick out of the text at both ends."""
    words, item = text.casefold().split(), item.casefold().split()
    size, best = min(5, len(item)), 0.0
    own = Counter(tuple(item[k : k + size]) for k in range(len(item) - size + 1))
    for a in range(-len(item), len(words)):
        run = words[max(0, a) : a + len(item)]
        here = Counter(tuple(run[k : k + size]) for k in range(len(run) - size + 1))
        common = (here & own).total()
        best = max(best, common / (here.total() + own.total() - common))
    return best if best >= threshold else 0.0


@pytest.mark.parametrize("block", [3, 1000])
def test_benchmark_items_match_brute_force_over_all_windows(spark, block):
    """Made-up items of many lengths, cut, edited and repeated in made-up texts; some share their opening."""
    rng = random.Random(12)
    opening = prose(60, 15)
    items = [(i, " ".join([opening] * (i % 3 == 0) + [prose(5000 + i, rng.choice((1, 3, 5, 8, 30, 60)))])) for i in range(40)]
    items += [(40, "na " * 30), (41, "na na na hey " * 8)]
    texts = []
    for i in range(150):
        words = rng.choice(items)[1].split()
        low = rng.choice((0, 0, 1, 4))
        words = words[low : len(words) - rng.choice((0, 0, 2))]
        for _ in range(rng.choice((0, 0, 1, 2))):
            if words:
                words[rng.randrange(len(words))] = "edit"
        texts.append((i, " ".join([prose(6000 + i, rng.choice((0, 0, 20))), *words, prose(7000 + i, rng.choice((0, 0, 20)))])))
    texts += [(150, "na " * 500), (151, opening)]
    found = find_items(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), block=block)
    want = {(d, i): round(s, 9) for d, text in texts for i, item in items if (s := _held(text, item))}
    assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in found.collect()} == want and len(want) > 80


def test_a_common_opening_of_many_items_costs_little():
    opening = prose(61, 15)
    index = ItemIndex(list(range(4000)), [f"{opening} {prose(9000 + i, 40)}" for i in range(4000)])
    words, first = word_hashes(*text_bytes(pa.array([f"{prose(62, 300)} {opening} {prose(63, 300)}"])))
    start = time.process_time()
    assert index.search(words, shingles(words, 5), 0.8) == {} and time.process_time() - start < 0.5


def test_simple8b_round_trip():
    rng = np.random.default_rng(3)
    for n in (0, 1, 1023, 1024, 1025, 9000):
        for top in (2, 300, 50_257, 2**32 - 1):
            ids = np.where(rng.random(n) < 0.03, rng.integers(0, top, n), rng.integers(0, max(2, top // 90), n)).astype(np.uint32)
            words, blocks, escapes, _ = simple8b.encode(ids)
            assert (simple8b.decode(words, blocks.astype(np.int64), escapes, n) == ids).all()


def test_simple8b_encodes_a_million_ids_quickly():
    ids = (50_257 * np.random.default_rng(4).random(1 << 20) ** 3).astype(np.uint32)
    times = []
    for _ in range(3):
        start = time.process_time()
        simple8b.encode(ids)
        times.append(time.process_time() - start)
    assert min(times) < 0.1


def _ids(name, text, end):
    from tokenizers import Tokenizer

    return np.array([*Tokenizer.from_file(os.path.join(TOKENIZERS, name)).encode(text or "", add_special_tokens=False).ids, end], "<u4")


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder of vocabularies")
def test_token_files_give_back_every_id(spark, docs, rows, tmp_path):
    path = str(tmp_path / "ids")
    write_token_files(docs, path, os.path.join(TOKENIZERS, "byte_bpe_50k.json"), end_id=2)
    got = sorted(map(tuple, read_token_files(spark, path, lambda ids: (zlib.crc32(ids.tobytes()),), "crc long").collect()))
    start = 0
    for (i, text, _), row in zip(rows, got, strict=True):
        ids = _ids("byte_bpe_50k.json", text, 2)
        assert row == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder of vocabularies")
def test_texts_cut_as_bytes_have_the_ids_of_whole_texts():
    """Made-up texts of marks, rare white space, letters of many scripts and control strings."""
    rng = random.Random(13)
    some = ["a", "Bc", " the", "é", "×", "ª", "ș", "я", "漢", "é", "1", "²", ",", ".", "...", "'s", " ", "  ", "\n", "\t", "\r\n", "\u00a0", "\u2003", "\u3000", "—", "\0", "<|endoftext|>"]
    texts = [None, "", *("".join(rng.choices(some, k=rng.randint(0, 12))) for _ in range(5000))]
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    coder = ByteEncoder(path, memo=2000)
    from tokenizers import Tokenizer

    whole = [[*e.ids, 2] for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    for at in range(0, len(texts), 1500):
        ids, lengths = coder.encode(pa.array(texts, pa.string())[at : at + 1500], 2)
        assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == whole[at : at + 1500]


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder of vocabularies")
def test_packing_holds_every_id_once(docs, rows):
    pieces = pack(docs, os.path.join(TOKENIZERS, "word_bpe_49k.json"), end_id=1).toPandas()
    for i, text, _ in rows:
        ids, mine = _ids("word_bpe_49k.json", text, 1), pieces[pieces.doc_id == i].sort_values("start")
        assert mine.length.sum() == len(ids) and (mine.start == mine.length.cumsum() - mine.length).all()
        assert [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(mine.start, mine.length)] == list(mine.ids_crc32)
    ordered = pieces.sort_values(["sequence_id", "offset"])
    sums = ordered.groupby("sequence_id").length
    assert (ordered.offset == sums.cumsum() - ordered.length).all() and sums.sum().max() <= 2048


def test_shards_are_even_and_slots_gapless(docs, rows):
    got = shard_by_bytes(docs, 4).toPandas()
    assert sorted(got.doc_id) == [r[0] for r in rows]
    assert (got["size"] == [len((t or "").encode()) + 16 for t in got.text]).all()
    for _, shard in got.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented labels: toxic texts hold one of two made-up insults, poor ones are full of symbols."""
    texts, labels = [], []
    for i in range(600):
        words = prose(1000 + i, 50).split()
        toxic, good = i % 3 == 0, i % 4 != 0
        if toxic:
            words[i % 50] = ("zugblat", "kwimpod")[i % 2]
        texts.append((i, " ".join(words if good else [f"{w}###" for w in words])))
        labels.append((i, int(good), int(toxic)))
    return spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("fit, score, label", [(fit_toxicity, "toxicity", "toxic"), (fit_quality, "quality", "quality")])
def test_classifiers_hold_on_unseen_texts(labelled, fit, score, label):
    docs, labels = labelled
    got = fit(docs, labels).score(docs).join(labels.select("doc_id", F.col(label).alias("truth")), "doc_id").toPandas()
    unseen = got[[zlib.crc32(str(i).encode()) % 5 == 0 for i in got.doc_id]]
    assert ((unseen[score] >= 0.5) == (unseen["truth"] == 1)).mean() > 0.97


def test_rules_reject_poor_texts_only(labelled):
    docs, labels = labelled
    rules = learn_rules(docs, labels)
    judged = measured(docs).withColumn("rule", rejected_by(rules)).join(labels, "doc_id").toPandas()
    assert rules and (judged.rule.isna() == (judged.quality == 1)).all()


def test_counts_match_brute_force(docs, rows):
    got = {r.doc_id: r for r in measured(docs).collect()}
    for i, text, _ in rows:
        words, text = WORD.findall(text or ""), text or ""
        windows = [tuple(words[a : a + 5]) for a in range(len(words) - 4)]
        often = {w for w in set(windows) if windows.count(w) > 1}
        again = {p for a, w in enumerate(windows) if w in often for p in range(a, a + 5)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(again))


def test_empty_table(spark):
    empty = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (remove_repeated_words(empty), remove_repeated_bytes(empty), near_duplicate_classes(empty), find_items(empty, items),
                   shard_by_bytes(empty, 4), fit_toxicity(empty, labels).score(empty), fit_quality(empty, labels).score(empty)):
        assert result.count() == 0
    assert learn_rules(empty, labels) == []


def test_weights_of_rare_shingles_do_not_depend_on_the_size_of_the_corpus(spark):
    def weights(copies):
        texts = spark.range(copies).selectExpr("concat('every text holds these words and then ', sha2(string(id), 256), ' alone') as text")
        idf = inverse_frequencies(texts)
        return idf.min(), idf.max()

    (common, rare), (common_more, rare_more) = weights(600), weights(6000)
    assert rare == rare_more == 2 and common == common_more == 1
