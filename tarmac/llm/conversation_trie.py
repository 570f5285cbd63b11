"""The prefix tree of a set of conversations: which openings they share, and what sharing saves.

A node is a distinct sequence of first turns. Equal conversations collapse into one weighted
sequence first, so copies cost nothing further on. Sequences that open another one are no leaves;
an anti-join finds them. Each sequence then adds its weight to all of its prefixes.

To count every node of a subtree once, each node belongs to the sequence that holds its smallest
conversation. A sequence owns an unbroken end of its own path, or nothing, so the owned part that
lies below a node follows from where ownership begins.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import stored

#: Most ids in one row of an end list.
LIST_SIZE = 4096
#: Parents with more than this share of all children are looked up by broadcast; there can't be more than its inverse.
_CROWDED = 1 / 1000


def _paths(conversations: DataFrame) -> DataFrame:
    """Each conversation's ``key`` and ``path``: for every prefix its key and the characters from its last text on."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keys, paths = [], []
            for turns in b.column("turns"):
                turns = [((t["role"] or ""), (t["text"] or "")) for t in turns.as_py() or ()]
                left = sum(len(text) for _, text in turns)
                key, path = bytes(16), [{"key": bytes(16), "after": left}]
                for role, text in turns:
                    name = role.encode()
                    key = blake2b(b"%s%d:%s%s" % (key, len(name), name, text.encode()), digest_size=16).digest()
                    path.append({"key": key, "after": left})
                    left -= len(text)
                keys.append(key), paths.append(path)
            kind = pa.list_(pa.struct([("key", pa.binary()), ("after", pa.int64())]))
            yield pa.RecordBatch.from_arrays([b.column("conv_id"), pa.array(keys, pa.binary()), pa.array(paths, kind)], names=["conv_id", "key", "path"])

    rows = conversations.where("conv_id is not null").selectExpr("cast(conv_id as long) conv_id", "turns")
    return rows.mapInArrow(walk, "conv_id long, key binary, path array<struct<key: binary, after: long>>")


def end_lists(members: DataFrame) -> DataFrame:
    """The conversations that end at each node: ``key, first, conv_ids``, ascending, in lists of bounded size.

    ``members`` has a ``conv_id`` and its node's ``key`` per row. Range partitions split a node where
    very many conversations end.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            key, ids = b.column("key"), b.column("conv_id").to_pylist()
            runs = key.dictionary_encode()
            runs = runs.indices.to_pylist()
            cuts = [0]
            for n in range(1, len(ids)):
                if runs[n] != runs[n - 1] or n - cuts[-1] == LIST_SIZE:
                    cuts.append(n)
            if ids:
                lists = [ids[a:z] for a, z in zip(cuts, [*cuts[1:], len(ids)])]
                yield pa.RecordBatch.from_arrays([key.take(pa.array(cuts)), pa.array([x[0] for x in lists]), pa.array(lists, pa.list_(pa.int64()))], names=["key", "first", "conv_ids"])

    rows = members.select("key", "conv_id").repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    return rows.mapInArrow(collect, "key binary, first long, conv_ids array<long>")


def end_digests(lists: DataFrame) -> DataFrame:
    """SHA-256 of each node's end list, written in decimal and joined by commas: ``key, ends_sha256``."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, sha256()
        for b in batches:
            keys, sums = [], []
            for key, ids in zip(b.column("key").to_pylist(), b.column("conv_ids").to_pylist()):
                text = ",".join(map(str, ids)).encode()
                if key == last:
                    state.update(b"," + text)
                    continue
                if last is not None:
                    keys.append(last), sums.append(state.hexdigest())
                last, state = key, sha256(text)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(sums, pa.string())], names=["key", "ends_sha256"])
        if last is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([state.hexdigest()])], names=["key", "ends_sha256"])

    return lists.repartition("key").sortWithinPartitions("key", "first").mapInArrow(digest, "key binary, ends_sha256 string")


def _with_parents(nodes: DataFrame, children: DataFrame, total: int) -> DataFrame:
    """``nodes`` with their parent's ``conv_id``. A parent of very many nodes is looked up by broadcast."""
    ids = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    crowded = children.where(F.col("n_children") > total * _CROWDED).select(F.col("key").alias("parent"))
    few = F.broadcast(ids.join(F.broadcast(crowded), "parent", "left_semi"))
    joined = nodes.join(few, "parent", "left")
    rest = joined.where("parent_conv_id is null").drop("parent_conv_id")
    return joined.where("parent_conv_id is not null").unionByName(rest.join(ids, "parent", "left"))


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """One row per node of the prefix tree of ``conversations``, which has a ``conv_id`` and the ordered
    ``turns``, an array of ``role`` and ``text``, per row.

    A conversation belongs to every node that it begins with, from the root, which has no turn.
    ``conv_id`` is the smallest member; turn number ``depth`` of it is the node's last. ``n_convs`` counts
    members, ``n_children`` child nodes, and ``n_leaves`` childless nodes in the subtree. ``saved_tokens``
    is the text that a batch saves by reading the subtree's turns once: of each node, the characters of
    its last text times the members beyond the first. ``ends_sha256`` digests the members that end there.

    A null role or text is empty, and null ``turns`` are none. Rows without a ``conv_id`` are left out;
    rows that share one count as several. Without conversations there is no node.
    """
    paths = stored(_paths(conversations), "conversation-paths")
    whole = paths.groupBy("key").agg(F.count("*").alias("weight"), F.min("conv_id").alias("owner"), F.first("path").alias("path"))
    whole = stored(whole, "distinct-conversations")

    steps = whole.select("weight", "owner", "path", F.posexplode("path").alias("depth", "step"))
    steps = steps.select("weight", "owner", "depth", F.col("step.key").alias("key"), F.get("path", F.col("depth") - 1)["key"].alias("parent"))
    nodes = steps.groupBy("key").agg(F.min("owner").alias("conv_id"), F.sum("weight").alias("n_convs"), F.first("depth").alias("depth"), F.first("parent").alias("parent"))
    nodes = stored(nodes, "conversation-nodes")

    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    leaves = whole.select("key", "owner").join(children, "key", "left_anti").select("key", F.lit(1).alias("leaf"))
    owned = nodes.groupBy(F.col("conv_id").alias("owner")).agg(F.min("depth").alias("owned"))
    facts = whole.select("key", "owner").join(owned, "owner", "left").join(leaves, "key", "left").select("key", "owned", "leaf")

    below = whole.join(facts, "key").select("weight", "path", "owned", "leaf", F.posexplode("path").alias("depth", "step"))
    once = F.coalesce(F.get("path", F.greatest("depth", "owned"))["after"], F.lit(0))
    once = F.when(F.col("owned").isNotNull(), once).otherwise(0)
    sums = below.groupBy(F.col("step.key").alias("key")).agg(
        F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"),
        F.sum(F.col("weight") * F.col("step.after") - once).alias("saved_tokens"),
    )

    ends = end_digests(end_lists(paths))
    joined = _with_parents(nodes, children, nodes.count()).join(sums, "key").join(children, "key", "left").join(ends, "key", "left")
    return joined.select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"),
    )
