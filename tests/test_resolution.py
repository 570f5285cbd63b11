"""Entity resolution: TF-IDF, the exact similarity join and greedy leader clustering against
brute-force and sequential models in plain Python."""

import math
import random
from collections import Counter

import pytest

from tarmac.functions.names import lcs_length
from tarmac.operators.similarity import char_tfidf, leader_cluster, similarity_join, verify_pairs


def grams(name: str):
    out = []
    for w in name.lower().split():
        p = f" {w} "
        for n in range(2, 5):
            if len(p) < n:
                break
            out.extend(p[o:o + n] for o in range(len(p) - n + 1))
    return out


def tfidf_model(names):
    n = len(names)
    tfs = {b: Counter(grams(b)) for b in names}
    df = Counter(g for tf in tfs.values() for g in tf)
    vecs = {}
    for b, tf in tfs.items():
        w = {g: c * (math.log((1 + n) / (1 + df[g])) + 1) for g, c in tf.items()}
        norm = math.sqrt(sum(v * v for v in w.values()))
        vecs[b] = {g: v / norm for g, v in w.items()} if norm else {}
    return vecs


def brute_pairs(names, t=0.8):
    vecs = tfidf_model(names)
    out = {}
    ordered = sorted(names)
    for i, a in enumerate(ordered):
        for b in ordered[i + 1:]:
            cos = sum(v * vecs[b].get(g, 0.0) for g, v in vecs[a].items())
            if round(cos, 12) > t:
                out[(a, b)] = cos
    return out


def ratio_ok(a, b):
    s, t = " ".join(sorted(a.split())), " ".join(sorted(b.split()))
    return 5 * lcs_length(s, t) > 2 * (len(s) + len(t))


def sequential_leaders(names, edges):
    adj = {n: set() for n in names}
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    leader = {}
    for n in sorted(names, key=lambda x: (len(x), x)):
        if n in leader:
            continue
        leader[n] = n
        for m in adj[n]:
            if m not in leader:
                leader[m] = n
    return leader


def names_df(spark, names):
    return spark.createDataFrame([(n,) for n in names], "base string")


# Invented maker base names for the clustering example (plus the empty name).
CORPUS = ["", "AERO KESTREL", "KESTREL AERO", "KESTREL AEROS", "KESTREL AERO KESTREL AERO", "NORTHWIND AVIATION",
          "NORTHWIND AVIATION WORKS", "NORTHWIND AVIATION WORKS WEST", "ORIAN", "ORION", "MARLIN", "MARLYN"]


def test_tfidf_matches_model(spark):
    vec = char_tfidf(names_df(spark, CORPUS), "base").collect()
    model = tfidf_model(CORPUS)
    assert len(vec) == sum(len(v) for v in model.values())
    for r in vec:
        assert r["weight"] == pytest.approx(model[r["base"]][r["gram"]], rel=1e-12)


def test_clustering_example(spark):
    vectors = char_tfidf(names_df(spark, CORPUS), "base")
    similar = similarity_join(vectors, "base")
    pairs = {(r["a"], r["b"]): r["cosine"] for r in similar.collect()}
    assert pairs.keys() == brute_pairs(CORPUS).keys()
    verified = verify_pairs(similar)
    edges = {(r["a"], r["b"]) for r in verified.collect()}
    assert edges == {("AERO KESTREL", "KESTREL AERO"), ("NORTHWIND AVIATION", "NORTHWIND AVIATION WORKS"),
                     ("NORTHWIND AVIATION WORKS", "NORTHWIND AVIATION WORKS WEST")}
    leaders = {r["base"]: r["leader"] for r in leader_cluster(names_df(spark, CORPUS), "base", verified).collect()}
    assert leaders["KESTREL AERO"] == "AERO KESTREL"
    assert leaders["NORTHWIND AVIATION WORKS"] == "NORTHWIND AVIATION"
    assert leaders["NORTHWIND AVIATION WORKS WEST"] == "NORTHWIND AVIATION WORKS WEST"
    assert all(leaders[n] == n for n in CORPUS if n not in ("KESTREL AERO", "NORTHWIND AVIATION WORKS"))


def random_corpus(seed, size):
    rnd = random.Random(seed)
    stems = ["AERO", "SKY", "WING", "JET", "AIR", "CRAFT", "HAWK", "EAGLE", "FLY", "ROTOR"]
    names = set()
    while len(names) < size:
        words = [rnd.choice(stems) + rnd.choice(["", "S", "X", "ER"]) for _ in range(rnd.randint(1, 3))]
        if rnd.random() < 0.3:
            words.reverse()
        names.add(" ".join(words))
    return sorted(names) + [""]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_similarity_join_equals_brute_force(spark, seed):
    corpus = random_corpus(seed, 60)
    got = {(r["a"], r["b"]): r["cosine"] for r in similarity_join(char_tfidf(names_df(spark, corpus), "base"), "base").collect()}
    want = brute_pairs(corpus)
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-9)


@pytest.mark.parametrize("seed", [4, 5])
def test_clustering_equals_sequential(spark, seed):
    corpus = random_corpus(seed, 80)
    vectors = char_tfidf(names_df(spark, corpus), "base")
    verified = verify_pairs(similarity_join(vectors, "base"))
    edges = [(r["a"], r["b"]) for r in verified.collect()]
    assert {tuple(e) for e in edges} == {p for p in brute_pairs(corpus) if ratio_ok(*p)}
    got = {r["base"]: r["leader"] for r in leader_cluster(names_df(spark, corpus), "base", verified).collect()}
    assert got == sequential_leaders(corpus, edges)


def test_chain_is_not_transitive(spark):
    names = ["A", "AB", "ABC", "ABCD", "Q"]
    edges = spark.createDataFrame([("A", "AB"), ("AB", "ABC"), ("ABC", "ABCD")], "a string, b string")
    got = {r["base"]: r["leader"] for r in leader_cluster(names_df(spark, names), "base", edges).collect()}
    assert got == {"A": "A", "AB": "A", "ABC": "ABC", "ABCD": "ABC", "Q": "Q"}


def test_similarity_join_has_no_cartesian_product(spark):
    plan = similarity_join(char_tfidf(names_df(spark, CORPUS), "base"), "base")._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_ratio_boundary(spark):
    pairs = spark.createDataFrame([("ORIAN", "ORION", 0.5), ("AERO KESTREL", "KESTREL AERO", 1.0)], "a string, b string, cosine double")
    got = {(r["a"], r["b"]): r["ratio"] for r in verify_pairs(pairs).collect()}
    assert got == {("AERO KESTREL", "KESTREL AERO"): 100.0}
