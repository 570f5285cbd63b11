"""The prefix tree against a brute-force version. All chat turns here are made up for the test."""

import random
from hashlib import sha256

import pytest

from tarmac.llm import conversation_trie as trie

TURNS = "conv_id long, turns array<struct<role: string, text: string>>"


def brute_force(rows):
    members = {}
    for conv, turns in rows:
        turns = tuple((r or "", t or "") for r, t in turns or ())
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append((conv, len(turns)))
    want = []
    for node, convs in members.items():
        subtree = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in subtree if not any(m[:-1] == n for m in members if m)]
        ends = ",".join(str(c) for c, size in sorted(convs) if size == len(node))
        want.append((
            min(convs)[0], len(node), min(members[node[:-1]])[0] if node else None, len(convs),
            sum(len(m) == len(node) + 1 and m[:-1] == node for m in members), len(leaves),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in subtree if n), sha256(ends.encode()).hexdigest(),
        ))
    return sorted(want, key=str)


def invented(seed, n, longest):
    rng = random.Random(seed)
    return [(i * 3 % 997, [(rng.choice(("user", "assistant", None)), rng.choice(("a", "bc é", "", None))) for _ in range(rng.randint(0, longest))]) for i in range(n)]


@pytest.mark.parametrize("rows", [
    invented(1, 150, 4),
    [(9, None), (8, []), (7, None)],
    # The smallest id is on the longer sequence, so the shorter one owns no node.
    [(5, [("u", "abc")]), (1, [("u", "abc"), ("a", "de")]), (6, [("u", "abc")]), (0, [("u", "x")]), (11, [("ua", "bc")])],
    [(1, [("u", "x")] * 60), (0, [("u", "x")] * 30)],
], ids=["random", "turnless", "prefix first", "long"])
def test_nodes_match_brute_force(spark, rows):
    got = trie.conversation_trie(spark.createDataFrame(rows, TURNS).repartition(3))
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(rows)


def test_a_crowded_node_has_lists_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(trie, "LIST_SIZE", 50)
    rows = [(i, [("u", "hello"), ("a", str(max(0, i - 700)))]) for i in range(1000)]
    docs = spark.createDataFrame(rows, TURNS).repartition(5)
    lists = trie.end_lists(trie._paths(docs)).collect()
    assert max(len(r.conv_ids) for r in lists) == 50 and sorted(i for r in lists for i in r.conv_ids) == list(range(1000))
    assert sorted(map(tuple, trie.conversation_trie(docs).collect()), key=str) == brute_force(rows)


def test_no_conversations(spark):
    assert trie.conversation_trie(spark.createDataFrame([], TURNS)).count() == 0
    assert trie.conversation_trie(spark.createDataFrame([(None, [("u", "x")])], TURNS)).count() == 0
