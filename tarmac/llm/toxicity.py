"""Toxicity scores from character n-grams, by a linear classifier on naive Bayes features.

Each n-gram that tells toxic from clean labelled texts is a feature. Its value in a text that
holds it is the log ratio of its shares in the two classes; logistic regression weighs these
values. N-grams shared by both classes thus start near zero and can't add up in long texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import held_out, in_portions, labelled_sample, stored

SIZES = (4, 5, 6, 7)
BITS = 20
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_SLICE = 1 << 20


def _hashed(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each size, the hash of the n-gram of bytes that starts at each place, ASCII letters lowered."""
    part = _LOWER[data]
    packed = part.copy()
    for n in range(2, max(SIZES) + 1):
        packed = packed[:-1] | part[n - 1 :] << np.uint64(8 * (n - 1))
        if n in SIZES and len(packed):
            yield n, ((packed ^ np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)).astype(np.int64)


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an Arrow column of texts and where each text starts and ends; nulls are empty."""
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: ends[-1]], ends


def _features(texts: pa.Array, slot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (text, feature) pairs of a column; ``slot`` gives the feature of a hash or -1.

    The bytes are read in slices, so a very long text needs no more memory than a short one.
    """
    data, ends = _bytes(texts)
    pairs = [np.zeros(0, np.int64)]
    for low in range(int(ends[0]), int(ends[-1]), _SLICE):
        for n, hashed in _hashed(data[low : low + _SLICE + max(SIZES) - 1]):
            feature = slot[hashed[:_SLICE]]
            at = np.flatnonzero(feature >= 0)
            text = np.searchsorted(ends, at + low, side="right") - 1
            inside = at + low + n <= ends[text + 1]
            pairs.append(np.unique(text[inside] << BITS | feature[at[inside]]))
    found = np.unique(np.concatenate(pairs))
    return found >> BITS, found & ((1 << BITS) - 1)


@dataclass
class ToxicityModel:
    """Feature number of each n-gram hash that has one, and the features' weights."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float

    def slots(self) -> np.ndarray:
        slot = np.full(1 << BITS, -1, np.int32)
        slot[self.hashes] = np.arange(len(self.hashes))
        return slot

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``toxicity``, 0 to 1; the id, language and source play no part.

        Null and empty texts get the score of a text without known n-grams.
        """
        model = self

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            slot = model.slots()
            for b in batches:
                text, feature = _features(b.column("text"), slot)
                sums = np.bincount(text, model.weights[feature], len(b)) + model.bias
                yield b.append_column("toxicity", pa.array(1 / (1 + np.exp(-np.clip(sums, -50, 50)))))

        docs = docs.drop("toxicity")
        return docs.mapInArrow(in_portions(add), docs.select("*", F.lit(0.0).alias("toxicity")).schema)


def _logistic(rows: np.ndarray, cols: np.ndarray, values: np.ndarray, y: np.ndarray, penalty: float, steps: int) -> tuple[np.ndarray, float]:
    """Weights of a ridge-penalised logistic regression on a sparse matrix, by Adam."""
    n, wide = len(y), len(values)
    w, m, v = (np.zeros(wide + 1) for _ in range(3))
    for t in range(1, steps + 1):
        margin = np.bincount(rows, (w[:-1] * values)[cols], n) + w[-1]
        error = 1 / (1 + np.exp(-np.clip(margin, -50, 50))) - y
        slope = np.append(np.bincount(cols, error[rows], wide) * values / n + penalty * w[:-1], error.mean())
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        w -= 0.1 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    return w[:-1] * values, float(w[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = 20_000, features: int = 4096, least_gain: float = 25.0, penalty: float = 1e-5, steps: int = 200) -> ToxicityModel:
    """Learn from ``labels.toxic`` of about ``most`` documents that aren't held out.

    Class shares are counted in Spark; only the ``features`` most telling n-grams, and which of
    them each sampled text holds, come to the driver. An n-gram must
    reach ``least_gain``, which chance hardly does among a million of them, so that a small sample
    teaches few n-grams rather than wrong ones. Without labels of both classes every text scores
    about the only label seen, 0 if there is none.
    """
    sample = stored(labelled_sample(docs, labels, "toxic", most), "toxicity-sample")
    of = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    clean, toxic = of.get(0, 0), of.get(1, 0)
    if not clean or not toxic:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(1), 50.0 if toxic else -50.0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, last = np.zeros((2, 1 << BITS), np.int64), np.full(1 << BITS, -1, np.int32)
        texts = 0
        for b in batches:
            data, ends = _bytes(b.column("text"))
            for label, start, end in zip(b.column("label").to_pylist(), ends, ends[1:]):
                for low in range(start, end, _SLICE):
                    for _, hashed in _hashed(data[low : min(end, low + _SLICE + max(SIZES) - 1)]):
                        new = hashed[last[hashed] != texts]
                        last[new] = np.arange(len(new))  # of equal hashes the last one stays
                        new = new[last[new] == np.arange(len(new))]
                        last[new] = texts
                        sums[label, new] += 1
                texts += 1
        seen = np.flatnonzero(sums.any(0))
        for at in np.array_split(seen, 1 + len(seen) // 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums[0][at]), pa.array(sums[1][at])], names=["hash", "clean", "toxic"])

    shares = sample.mapInArrow(in_portions(count), "hash long, clean long, toxic long").groupBy("hash").agg(F.sum("clean").alias("c"), F.sum("toxic").alias("t"))
    p, q = (F.col("t") + 1) / (toxic + 2), (F.col("c") + 1) / (clean + 2)
    # The likelihood ratio of "the n-gram tells the classes apart" against chance.
    share = (F.col("t") + F.col("c")) / (toxic + clean)
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    gain = sum(2 * (part(F.col(k), n * share) + part(n - F.col(k), n * (1 - share))) for k, n in (("t", toxic), ("c", clean)))
    telling = shares.select("hash", F.log(p / q).alias("ratio"), gain.alias("gain")).where(F.col("gain") >= least_gain)
    top = telling.orderBy(F.desc("gain"), "hash").limit(features).toPandas()
    model = ToxicityModel(top["hash"].to_numpy(), top["ratio"].to_numpy(), 0.0)

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot = model.slots()
        for b in batches:
            text, feature = _features(b.column("text"), slot)
            held = np.split(feature.astype(np.uint16), np.searchsorted(text, np.arange(1, len(b))))
            yield pa.RecordBatch.from_arrays([b.column("label"), pa.array([x.tobytes() for x in held], pa.binary())], names=["label", "held"])

    matrix = sample.mapInArrow(in_portions(present), "label int, held binary").toPandas()
    columns = [np.frombuffer(x, np.uint16) for x in matrix["held"]]
    rows = np.repeat(np.arange(len(columns)), [len(c) for c in columns])
    weights, bias = _logistic(rows, np.concatenate(columns).astype(np.int64), model.weights, matrix["label"].to_numpy(), penalty, steps)
    return ToxicityModel(model.hashes, weights, bias)


def predictions(scored: DataFrame, score: str, threshold: float) -> DataFrame:
    """One row per document: ``doc_id, held_out, score, predicted``."""
    return scored.select("doc_id", held_out().alias("held_out"), F.col(score).alias("score"), (F.col(score) >= threshold).cast("int").alias("predicted"))
