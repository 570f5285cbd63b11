"""Histogram sort: cut a corpus into shards of near-equal bytes with one exchange.

Documents are ordered by a hash of their text, so equal texts stand together and a shard is a
random sample of the corpus. The splitters between shards are found without sorting: every
round counts the exact bytes below a set of candidate keys, partition by partition, and moves
the candidates of each splitter closer together until its byte count is within the tolerance.
Only then do the documents move, once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.common import stored

LOW, HIGH = -(2**63), 2**63 - 1


@dataclass
class _Splitter:
    """The search for one boundary: a key range ``(low, high]`` and the bytes below either end."""

    target: float
    group: int
    low: int
    below_low: float
    high: int
    below_high: float

    def best(self) -> tuple[int, float]:
        near_low = self.target - self.below_low <= self.below_high - self.target
        return (self.low, self.below_low) if near_low else (self.high, self.below_high)

    def probes(self, n: int) -> list[int]:
        width = self.high - self.low
        return sorted({self.low + width * i // (n + 1) for i in range(1, n + 1)} - {self.low, self.high})

    def open(self, tolerance: float) -> bool:
        return self.high - self.low > 1 and abs(self.best()[1] - self.target) > tolerance


def _bytes_below(keys: DataFrame, probes: dict[int, list[int]]) -> dict[tuple[int, int], int]:
    """Exact bytes of the rows of a group with a key below each probe, for all groups at once.

    Each partition sends one number per probe at most, whatever its rows.
    """
    edges = {g: np.array(sorted(set(p)), dtype=np.int64) for g, p in probes.items()}

    def count(batches):
        sums = {g: np.zeros(len(e) + 1, dtype=np.int64) for g, e in edges.items()}
        for b in batches:
            for g, rows in b.groupby("grp"):
                if g in edges:
                    at = np.searchsorted(edges[g], rows["key"].to_numpy(), side="right")
                    np.add.at(sums[g], at, rows["size"].to_numpy())
        for g, s in sums.items():
            hit = np.flatnonzero(s)
            yield pd.DataFrame({"grp": np.full(len(hit), g), "cell": hit, "size": s[hit]})

    cells = keys.mapInPandas(count, "grp long, cell long, size long").groupBy("grp", "cell").agg(F.sum("size").alias("size"))
    found = {g: np.zeros(len(e) + 1, dtype=np.int64) for g, e in edges.items()}
    for r in cells.collect():  # one row per probe at most
        found[r.grp][r.cell] = r["size"]
    return {(g, int(k)): int(s) for g, e in edges.items() for k, s in zip(e, np.cumsum(found[g]))}


def _refine(keys: DataFrame, splitters: list[_Splitter], tolerance: float, probes: int) -> None:
    """Narrow the key range of every open splitter, round by round."""
    while todo := [s for s in splitters if s.open(tolerance)]:
        asked: dict[int, list[int]] = {}
        for s in todo:
            asked.setdefault(s.group, []).extend(s.probes(probes))
        below = _bytes_below(keys, asked)
        for s in todo:
            for k in s.probes(probes):
                b = below[s.group, k]
                if b <= s.target:
                    s.low, s.below_low = k, b
                else:
                    s.high, s.below_high = k, b
                    break


def _shard_column(cuts: list[tuple[int, int]], first: int = 0) -> Column:
    """The number of cuts at or below a row's ``(text_hash, tie)``, as a balanced tree of comparisons."""
    if not cuts:
        return F.lit(first)
    mid = len(cuts) // 2
    h, tie = cuts[mid]
    below = (F.col("text_hash") < h) | ((F.col("text_hash") == h) & (F.col("tie") < tie))
    return F.when(below, _shard_column(cuts[:mid], first)).otherwise(_shard_column(cuts[mid + 1 :], first + mid + 1))


def shard_by_bytes(docs: DataFrame, shards: int, tolerance: float = 0.005, probes: int = 63, cell_bytes: int = 64 << 20) -> DataFrame:
    """``docs`` with columns ``size``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    ``size`` is the text's UTF-8 bytes plus 16; a null text counts as empty. Shards differ from
    the mean by ``tolerance`` of it, or by the one document at a boundary. Equal texts share a
    shard unless their group lies across a boundary and is itself larger than the tolerance; then
    it is cut by ``doc_id``. Rows equal in text and id can't be told apart and stay together. An
    empty table gives an empty result. Other columns are kept; those named like the new ones are
    replaced.

    A shard is written by several tasks when it holds more than ``cell_bytes``.
    """
    base = docs.drop("size", "shard", "slot", "text_hash", "tie", "cell")
    tagged = base.withColumns({
        "size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16,
        "text_hash": F.xxhash64(F.coalesce("text", F.lit(""))),
        "tie": F.coalesce(F.col("doc_id").cast("long"), F.lit(LOW)),
    })
    keys = stored(tagged.select("text_hash", "tie", "size"), "shard-keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    mean = total / shards
    splitters = [_Splitter(mean * i, 0, LOW, 0, HIGH, total) for i in range(1, shards)]
    _refine(keys.select(F.lit(0).cast("long").alias("grp"), F.col("text_hash").alias("key"), "size"), splitters, tolerance * mean, probes)

    # A splitter still off by more than the tolerance stands at a group of equal texts: cut that by id.
    ties = {i: _Splitter(s.target - s.below_low, s.low, LOW, 0, HIGH, s.below_high - s.below_low)
            for i, s in enumerate(splitters) if abs(s.best()[1] - s.target) > tolerance * mean}
    if ties:
        hashes = sorted({t.group for t in ties.values()})
        inside = keys.where(F.col("text_hash").isin(hashes)).select(F.col("text_hash").alias("grp"), F.col("tie").alias("key"), "size")
        _refine(inside, list(ties.values()), tolerance * mean, probes)
    cuts = sorted((ties[i].group, ties[i].best()[0]) if i in ties else (s.best()[0], LOW) for i, s in enumerate(splitters))

    cells = max(1, int(-(-mean // cell_bytes)))
    place = {"shard": _shard_column(cuts), "cell": F.pmod(F.xxhash64("tie", "text_hash"), F.lit(cells)).cast("int")}
    counted = keys.withColumns(place).groupBy("shard", "cell").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = counted.select("shard", "cell", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("cell_start"))
    rank = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("text_hash", "tie"))
    placed = tagged.withColumns(place).withColumn("_rank", rank).join(starts, ["shard", "cell"])
    return placed.select(*base.columns, "size", "shard", (F.col("cell_start") + F.col("_rank") - 1).alias("slot"))
