"""Ranked search against reference SQL and a brute-force version, on odd rows that the tests invent."""

import math
import os
import random
import re
from collections import Counter

import duckdb
import pytest

from tarmac.llm import ranked_search
from tarmac.llm.common import read_table
from tarmac.llm.ranked_search import RANKED_DOCUMENTS_SQL, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(docs, items, most):
    held = [(i, Counter(TERM.findall((text or "").translate(LOWER)))) for i, text in docs]
    held = [(i, c) for i, c in held if c]
    n_docs, n_terms = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    queries, want = {}, []
    for item, text in items:
        if text is not None:
            queries.setdefault(item, set()).update(TERM.findall(text.translate(LOWER)))
    for item, terms in queries.items():
        scored = []
        for i, c in held:
            m = 50 + 50 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if t in c)
            scored.append((-score, i is None, i or 0))
        top = sorted(s for s in scored if s[0] < 0)[:most]
        want += [(item, rank, None if none else i, -score) for rank, (score, none, i) in enumerate(top, 1)]
    return sorted(want, key=str)


def rows(seed, n):
    rng = random.Random(seed)
    words = [f"w{int(rng.paretovariate(0.7)) % 80}" for _ in range(4000)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(n)]
    texts += [None, "", " .,-\n", "É é É w1\x00W1-w2_w3", "w5 " * 3000, *[texts[0]] * 40, "ÀÉ", "w1 w2"]
    return [(i if i % 50 else None if i else 0, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("most", [3, 50])
def test_ranks_match_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(ranked_search, "_STEP", 40)  # many steps even on small segments
    docs = [*rows(1, 400), (7, "w70 w71"), (7, "w70 w71")]
    items = [(1, docs[0][1]), (2, "W1 w1, w2 unknown"), (3, None), (4, ""), (5, "é"), (5, "w3 É"), (None, "w70"), (6, "nothing-here"), (7, " ".join(f"w{i}" for i in range(80)))]
    got = search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id long, text string"), most)
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(docs, items, most)


def test_blocks_of_items_give_the_same_ranks(spark):
    docs, items = rows(2, 200), [(i, f"w{i} w{i + 1} w{i + 7}") for i in range(30)]
    got = search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 10, block=8)
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(docs, items, 10)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ranks_match_reference_sql(spark, data_root, folder):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(data_root, folder, name)}.parquet'")
    got = search(*(read_table(spark, os.path.join(data_root, folder), name) for name in ("documents", "benchmark")))
    assert sorted(map(tuple, got.collect())) == sorted(con.execute(RANKED_DOCUMENTS_SQL).fetchall())


def test_empty_tables(spark):
    docs, none = spark.createDataFrame(rows(3, 20), "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert search(docs, none).count() == 0
    assert search(docs.limit(0), spark.createDataFrame([(1, "w1")], "item_id long, text string")).count() == 0
