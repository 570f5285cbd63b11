"""Near-duplicate groups by consistent weighted sampling.

A text is a weighted set of five-word shingles. Improved consistent weighted sampling draws
samples such that two texts agree on one with a probability equal to their weighted Jaccard
similarity. Bands of samples bring similar texts together, the exact similarity then confirms
each pair, and confirmed pairs join into classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import in_portions, stored
from tarmac.llm.words import mixed, split_shingles, text_bytes, text_shingles, word_hashes

SHINGLE = 5
BANDS, ROWS = 12, 3
#: How far below the threshold an estimate may lie: 3.7 of its standard deviations at 0.8.
MARGIN = 0.25
#: Shingles in fewer than one of this many texts weigh most. Rarer ones aren't told apart, so weights
#: don't change with the size of the corpus.
RARE = 256
_BUCKET_BITS, _CHUNK = 18, 1 << 12
_DRAWS, _PART = 1 << 16, 1 << 15
#: Texts of either side in a block of the comparison between classes.
_FEW, _MANY = 256, 1024
_rng = np.random.default_rng(5)
#: Pre-drawn random numbers of the sampling: r and c of a Gamma(2, 1) distribution, beta uniform.
_R = _rng.gamma(2, 1, _DRAWS).astype(np.float32)
_LOG_C = np.log(_rng.gamma(2, 1, _DRAWS)).astype(np.float32)
_BETA = _rng.uniform(0, 1, _DRAWS).astype(np.float32)
#: An odd factor for each sample picks another draw for the same shingle.
_FACTORS = _rng.integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """Weight of each shingle bucket, from 1 for shingles that every text holds up to 2 for rare ones.

    All texts count. Shingles share a fixed number of buckets, so the table never grows; each
    partition adds up its own counts before anything moves. With up to a thousand different shingles
    a text, what rare ones add to a bucket stays below one in :data:`RARE` texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, texts = np.zeros(1 << _BUCKET_BITS, np.int64), 0
        for b in batches:
            for s in text_shingles(b.column("text"), SHINGLE):
                sums[np.unique(_bucket(s))] += 1
                texts += 1
        chunks = sums.reshape(-1, _CHUNK)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(chunks)), pa.int32()), pa.array([texts] * len(chunks)), pa.array([c.tobytes() for c in chunks], pa.binary())], names=["chunk", "texts", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        texts: dict[int, int] = {}
        for b in batches:
            for r in b.to_pylist():
                sums[r["chunk"]] = sums.get(r["chunk"], 0) + np.frombuffer(r["counts"], np.int64)
                texts[r["chunk"]] = texts.get(r["chunk"], 0) + r["texts"]
        yield pa.RecordBatch.from_pylist([{"chunk": k, "texts": texts[k], "counts": v.tobytes()} for k, v in sums.items()], schema=pa.schema([("chunk", pa.int32()), ("texts", pa.int64()), ("counts", pa.binary())]))

    schema = "chunk int, texts long, counts binary"
    rows = docs.select("text").mapInArrow(in_portions(count), schema).repartition("chunk").mapInArrow(add, schema).collect()  # fixed size
    found = np.zeros((1 << _BUCKET_BITS) // _CHUNK * _CHUNK).reshape(-1, _CHUNK)
    for r in rows:
        found[r.chunk] = np.frombuffer(r.counts, np.int64)
    texts = max([1, *(r.texts for r in rows)])
    return (1 + np.minimum(np.log((texts + 1) / (found.ravel() + 1)) / np.log(RARE), 1)).astype(np.float32)


def weighted(shingles: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a text and their weights: times in the text times inverse frequency."""
    found, times = np.unique(shingles, return_counts=True)
    return found, times * idf[_bucket(found)]


def similarity(a: np.ndarray, b: np.ndarray, idf: np.ndarray) -> float:
    """Weighted Jaccard similarity of two texts' shingles; 0 if either has none."""
    (x, u), (y, v) = weighted(a, idf), weighted(b, idf)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    common = np.minimum(u[i], v[j]).sum()
    return float(common / max(u.sum() + v.sum() - common, 1e-9))


def _samples(sets: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The weighted samples of some sets of shingles and weights, none of them empty: a row for each set.

    The high half of ``drawn`` orders a set's shingles, the low half tells shingle and weight step apart.
    """
    found, weight = (np.concatenate(x) for x in zip(*sets))
    first = np.cumsum([0, *(len(f) for f, _ in sets[:-1])])
    log_w = np.log(weight).astype(np.float32)
    samples = np.empty((len(sets), len(_FACTORS)), np.uint32)
    for s, factor in enumerate(_FACTORS):
        code = found * factor
        draw = (code >> np.uint64(48)).astype(np.int64)
        r, beta = _R[draw], _BETA[draw]
        t = np.floor(log_w / r + beta)
        order = (_LOG_C[draw] - r * (t - beta + 1)).view(np.int32)
        order ^= order >> 31 & 0x7FFFFFFF  # integers in the order of the floats
        which = (code >> np.uint64(16)).astype(np.uint32) ^ t.astype(np.uint32) * np.uint32(0x9E3779B1)
        drawn = order.astype(np.int64) << 32 | which
        samples[:, s] = np.minimum.reduceat(drawn, first).astype(np.uint32)
    return samples


def _text_samples(sets: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the sets that aren't empty, and their samples, drawn for some thousand shingles at a time."""
    sizes = np.array([len(found) for found, _ in sets], np.int64)
    full = np.flatnonzero(sizes)
    parts = np.split(full, np.flatnonzero(np.diff(np.cumsum(sizes[full]) // _PART)) + 1)
    return full, np.concatenate([np.zeros((0, len(_FACTORS)), np.uint32), *(_samples([sets[i] for i in p]) for p in parts if len(p))])


def _keys(samples: np.ndarray) -> np.ndarray:
    """Band keys of each row of samples: a key for each band, and one for each pair of neighbouring bands."""
    bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(samples), 1))
    for column in np.moveaxis(samples.reshape(-1, BANDS, ROWS), 2, 0):
        bands = mixed(bands * np.uint64(0x2545F4914F6CDD1D) + column)
    return np.hstack([bands, mixed(bands * np.uint64(3) + np.roll(bands, 1, axis=1))]).view(np.int64)


def components(links: DataFrame, job: str) -> DataFrame:
    """``node`` and ``root`` (the least node of its component) for every node of ``links (a, b)``.

    Each round joins every node to the least node it knows, first among larger neighbours, then
    among smaller ones. Rounds grow with the logarithm of the longest chain. Links stay in Spark.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), job)
    known = (0, None)  # the state of no links
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
        links = stored(small.select("l.a", "l.b").where("a <> b").distinct(), job)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
        known = state


def links_between(members: DataFrame, texts: DataFrame, idf: np.ndarray, threshold: float) -> DataFrame:
    """``a, b``: classes of ``members (rep, root, family)`` that a pair of similar texts connects.

    Each family's texts outside its largest class are compared with all its texts. They meet in blocks,
    so that a task holds a bounded number of texts, and only links leave it, never pairs.
    """
    sizes = members.groupBy("family", "root").agg(F.count("*").alias("n"))
    sizes = sizes.groupBy("family").agg(F.max(F.struct("n", "root")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("roots")).where("roots > 1")
    blocks = lambda n, size: F.ceil(n / size).cast("int")
    sizes = sizes.select("family", F.col("main.root").alias("main"), blocks(F.col("n") - F.col("main.n"), _FEW).alias("few"), blocks(F.col("n"), _MANY).alias("many"))
    placed = members.join(sizes, "family").join(texts, "rep")
    own = lambda count: F.pmod(F.xxhash64("rep"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    left = placed.where("root <> main").select("family", own("few").alias("x"), every("many").alias("y"), F.lit(True).alias("asks"), "root", "text")
    right = placed.select("family", every("few").alias("x"), own("many").alias("y"), F.lit(False).alias("asks"), "root", "text")

    def compare(block: pa.Table) -> pa.Table:
        asks = block.column("asks").to_numpy()
        roots = block.column("root").to_numpy()
        sets = [weighted(s, idf) for s in text_shingles(block.column("text").combine_chunks(), SHINGLE)]
        asking = np.flatnonzero(asks)
        found = []
        if len(asking):
            total = np.array([sets[i][1].sum() for i in asking])
            codes, weights = (np.concatenate([sets[i][part] for i in asking]) for part in (0, 1))
            owner = np.repeat(np.arange(len(asking)), [len(sets[i][0]) for i in asking])
            order = np.argsort(codes)
            codes, weights, owner = codes[order], weights[order], owner[order]
            for i in np.flatnonzero(~asks):
                mine, weight = sets[i]
                low, high = (np.searchsorted(codes, mine, side) for side in ("left", "right"))
                times = high - low
                at = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
                common = np.bincount(owner[at], np.minimum(weights[at], np.repeat(weight, times)), len(asking))
                alike = common >= threshold * (total + weight.sum() - common)
                found += [(r, roots[i]) for r in np.unique(roots[asking[alike]]) if r != roots[i]]
        a, b = zip(*set(found)) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return left.union(right).groupBy("family", "x", "y").applyInArrow(compare, "a long, b long")


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id`` and ``class_id`` of every row of ``docs``: the least id of its near-duplicate class.

    Two texts are linked when the weighted Jaccard similarity of their five-word shingles reaches
    ``threshold``; a class is what links connect. Texts of equal words count once, whatever their
    number. A text without words, null or not, is a class of its own, and so is a row without a
    ``doc_id``, whose ``class_id`` is null. Rows that share an id are one document: its class takes in what is near any
    of its texts. At a similarity of 0.8 the bands and the estimate before
    the exact comparison miss less than 1 pair in 1,000. In a band each text is first compared with the
    band's least document, in wide bands that unrelated texts may share and again in narrow ones, so the
    number of pairs grows with the number of texts even where thousands are alike. Classes that such
    candidates connect are then compared with each other, text by text.
    """
    idf = inverse_frequencies(docs)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            words, first = word_hashes(*text_bytes(b.column("text")))
            prints = [blake2b(words[x:y].tobytes(), digest_size=16).digest() for x, y in zip(first, first[1:])]
            full, drawn = _text_samples([weighted(s, idf) for s in split_shingles(words, first, SHINGLE)])
            keys, samples = [None] * len(prints), [None] * len(prints)
            for i, k, s in zip(full, _keys(drawn), drawn.view(np.int32)):
                keys[i], samples[i] = k, s
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(prints, pa.binary()), pa.array(keys, pa.list_(pa.int64())), pa.array(samples, pa.list_(pa.int32()))],
                                             names=["doc_id", "print", "keys", "samples"])

    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(ids.mapInArrow(in_portions(sign), "doc_id long, print binary, keys array<long>, samples array<int>"), "near-signatures")
    full = signed.where("doc_id is not null and keys is not null")
    first = full.groupBy("print").agg(F.min(F.struct("doc_id", "keys", "samples")).alias("f")).select("print", F.col("f.doc_id").alias("rep"), "f.keys", "f.samples")
    first = stored(first, "near-representatives")

    banded = first.select("rep", F.explode("keys").alias("key"))
    heads = banded.groupBy("key").agg(F.min("rep").alias("head"), F.count("*").alias("n")).where("n > 1").select("key", "head")
    met = banded.join(heads, "key").where("rep <> head").select("rep", "head").distinct()
    # Equal samples estimate the similarity; pairs far below the threshold need no look at their texts.
    both = met.join(first.select("rep", "samples"), "rep").join(first.select(F.col("rep").alias("head"), F.col("samples").alias("others")), "head")
    agree = F.size(F.filter(F.zip_with("samples", "others", lambda x, y: x == y), lambda same: same))
    pairs = stored(both.where(agree >= (threshold - MARGIN) * BANDS * ROWS).select("rep", "head"), "near-candidates")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            both = zip(text_shingles(b.column("text"), SHINGLE), text_shingles(b.column("head_text"), SHINGLE))
            alike = pa.array([similarity(x, y, idf) >= threshold for x, y in both], pa.bool_())
            yield b.select(["rep", "head"]).filter(alike)

    with_text = pairs.join(ids.withColumnRenamed("doc_id", "rep"), "rep").join(ids.select(F.col("doc_id").alias("head"), F.col("text").alias("head_text")), "head")
    links = with_text.select("rep", "head", "text", "head_text").mapInArrow(in_portions(verify), "rep long, head long").select(F.col("rep").alias("a"), F.col("head").alias("b"))
    roots = components(links, "near-links")
    # Two texts may both differ from their band's least document and still be alike. Candidates, similar or
    # not, join classes into families; within these, classes are compared with each other.
    root_of = lambda name: roots.select(F.col("node").alias(name), F.col("root").alias(f"{name}_root"))
    apart = pairs.join(root_of("rep"), "rep", "left").join(root_of("head"), "head", "left")
    apart = apart.select(F.coalesce("rep_root", "rep").alias("a"), F.coalesce("head_root", "head").alias("b")).where("a <> b")
    families = components(apart, "near-families").select(F.col("node").alias("root"), F.col("root").alias("family"))
    classed = first.select("print", "rep").join(roots, F.col("rep") == F.col("node"), "left").select("print", "rep", F.coalesce("root", "rep").alias("root"))
    texts = ids.withColumnRenamed("doc_id", "rep")
    between = links_between(classed.join(families, "root").select("rep", "root", "family"), texts, idf, threshold)
    joined = components(between, "near-class-links").select(F.col("node").alias("root"), F.col("root").alias("least"))
    classes = classed.join(joined, "root", "left").select("print", F.coalesce("least", "root").alias("class_id"))
    alone = signed.where("doc_id is null or keys is null").select("doc_id", F.col("doc_id").alias("class_id"))
    return full.select("doc_id", "print").join(classes, "print").select("doc_id", "class_id").unionByName(alone)
