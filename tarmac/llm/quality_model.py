"""Quality scores from statistics of a text, by kernel ridge regression with random features.

Cosines of random projections of the statistics approximate a Gaussian kernel, so a linear fit
on them bends like the kernel's. The normal equations are sums over rows: partitions add up
their own, and the driver solves one small system. Isotonic regression then turns the fitted
values into shares of good texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import labelled_sample, stored

_SYMBOLS, _DIGITS, _UPPER = b"#*$%&|<>{}[]=_~^\\@", b"0123456789", bytes(range(65, 91))
STATISTICS = 10


def statistics(text: str | None) -> list[float]:
    """What a whole text looks like, each value about 0 to 1; a null text counts as empty."""
    raw = (text or "").encode()
    words, lines = raw.split(), [x for x in raw.split(b"\n") if x.strip()]
    n, size, chars = max(1, len(words)), max(1, len(raw)), max(1, sum(map(len, words)))
    share = lambda marks: (size - len(raw.translate(None, marks))) / size if raw else 0.0
    return [
        share(_SYMBOLS), share(b"!?"), share(_DIGITS), share(_UPPER), share(b".,;:"),
        min(1.0, chars / n / 20),
        sum(map(eq, words, words[1:])) / n,
        len(set(words)) / n,
        1 - len(set(lines)) / max(1, len(lines)) if lines else 0.0,
        min(1.0, np.log1p(n) / 12),
    ]


@dataclass
class QualityModel:
    """Random projections, ridge weights and the steps of the calibration."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps_at: np.ndarray
    steps: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.cos(np.clip((x - self.centre) / self.scale, -6, 6) @ self.directions + self.phases)
        return np.hstack([z, np.ones((len(x), 1))])

    def predict(self, x: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.features(x) @ self.weights, self.steps_at, self.steps), 0, 1)

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``quality``, 0 to 1, from the text alone; null and empty texts are scored alike."""
        model = self

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                x = np.array([statistics(t.as_py()) for t in b.column("text")]).reshape(len(b), STATISTICS)
                yield b.append_column("quality", pa.array(model.predict(x)))

        docs = docs.drop("quality")
        return docs.mapInArrow(add, docs.select("*", F.lit(0.0).alias("quality")).schema)


def _isotonic(fitted: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pooled steps of a rising curve through ``y`` by ``fitted``: mean position and mean label of each."""
    pools: list[list[float]] = []
    for f, label in zip(*(a[np.argsort(fitted, kind="stable")] for a in (fitted, y))):
        pools.append([f, label, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            f, s, n = pools.pop()
            pools[-1] = [pools[-1][0] + f, pools[-1][1] + s, pools[-1][2] + n]
    f, s, n = np.array(pools).T
    return f / n, s / n


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = 20_000, features: int = 300, width: float = 3.0, ridge: float = 1e-4, seed: int = 7) -> QualityModel:
    """Learn from ``labels.quality`` of about ``most`` documents that aren't held out.

    ``width`` is the kernel's width in standard deviations of the statistics. Without labels every
    text scores 0.5.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column("label"), pa.array([statistics(t.as_py()) for t in b.column("text")], pa.list_(pa.float64()))], names=["label", "x"])

    sample = labelled_sample(docs, labels, "quality", most)
    measured = stored(sample.mapInArrow(measure, "label int, x array<double>"), "quality-sample")
    moments = measured.agg(F.count("*"), *(f(F.col("x")[i]) for i in range(STATISTICS) for f in (F.avg, F.stddev_pop))).first()
    rng = np.random.default_rng(seed)
    directions, phases = rng.normal(size=(STATISTICS, features)) / width, rng.uniform(0, 2 * np.pi, features)
    if not moments[0]:
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), directions, phases, np.zeros(features + 1), np.zeros(1), np.full(1, 0.5))
    model = QualityModel(np.array(moments[1::2]), np.maximum(np.array(moments[2::2]), 1e-3), directions, phases, np.zeros(features + 1), np.zeros(1), np.zeros(1))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((features + 1, features + 2))
        for b in batches:
            z, y = model.features(np.array(b.column("x").to_pylist())), b.column("label").to_numpy()
            total += np.hstack([z.T @ z, (z.T @ y)[:, None]])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])

    # The sample is bounded, so a few tasks do and the driver adds as many small matrices.
    sums = measured.coalesce(8).mapInArrow(equations, "sums binary").collect()
    total = np.sum([np.frombuffer(r.sums).reshape(features + 1, features + 2) for r in sums], axis=0)
    model.weights = np.linalg.solve(total[:, :-1] + ridge * moments[0] * np.eye(features + 1), total[:, -1])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column("label"), pa.array(model.features(np.array(b.column("x").to_pylist())) @ model.weights)], names=["label", "fitted"])

    pairs = measured.mapInArrow(fitted, "label int, fitted double").toPandas()
    model.steps_at, model.steps = _isotonic(pairs["fitted"].to_numpy(), pairs["label"].to_numpy(float))
    return model
