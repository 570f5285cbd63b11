"""Dimensional-modelling operators: members, unknown rows, lookups, top-1 per key, masking."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest lookup side broadcast to every task, by estimated bytes; larger sides are shuffled.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def balanced(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Spread a frame read from too few splits (a small unsplittable file) over all cores.

    An input with splits for more than half of the cores is returned unchanged, as moving all its rows
    would cost more than the idle cores; a small one is hash-partitioned on ``by`` before heavy per-row
    work. Only these columns are read besides those that a job needs. Hashing (unlike round-robin)
    puts every row in the same partition when a task is retried, without sorting the input first.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= cores:
        return df.repartition(cores, F.xxhash64(*by))
    return df


def require_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with NULL in any of ``cols``."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond) if cond is not None else df


def distinct_members(df: DataFrame, cols: Sequence[str], keep_null: bool = False) -> DataFrame:
    """Distinct combinations of ``cols``; rows with a NULL part are dropped unless ``keep_null``.

    Runs as a partial (map-side) plus final hash aggregate, so a hot value costs one row per
    map task before the shuffle.
    """
    out = df.select(*cols)
    if not keep_null:
        out = require_keys(out, cols)
    return out.distinct()


def with_unknown_member(dim: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Add one sentinel row that absorbs unmatched keys; unnamed columns are NULL.

    The row is built from literals typed like the dimension's columns, so the union keeps the
    schema.
    """
    spark = dim.sparkSession
    cols = [F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in dim.schema.fields]
    unknown = spark.range(1).select(*cols)
    return dim.unionByName(unknown)


def keep_active(dim: DataFrame, events: DataFrame, dim_key: str, event_key: str) -> DataFrame:
    """Semi join: keep ``dim`` rows whose key occurs (non-NULL) as ``event_key`` in ``events``.

    The event keys are de-duplicated first (partial aggregation), so the semi join shuffles one
    row per key and task instead of every event.
    """
    keys = events.select(F.col(event_key).alias(dim_key)).where(F.col(dim_key).isNotNull()).distinct()
    return dim.join(keys, on=dim_key, how="left_semi")


def estimated_bytes(df: DataFrame, row_bytes: int = 96) -> int:
    """Rough size of a (small, materialised) lookup side: rows times a per-row width."""
    return df.count() * row_bytes


def sized_broadcast(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES, row_bytes: int = 96) -> DataFrame:
    """Broadcast ``df`` only when its checked size is under ``limit_bytes``; otherwise leave the
    join to a shuffle (sort-merge, with adaptive skew splitting)."""
    if estimated_bytes(df, row_bytes) <= limit_bytes:
        return F.broadcast(df)
    return df.hint("shuffle_merge")


def lookup_key(fact: DataFrame, dim: DataFrame, fact_col: str, dim_col: str, sk_col: str, alias: str,
               unknown_key: Column, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Left lookup of a surrogate key; a miss (or NULL) takes ``unknown_key``.

    Several matching dimension rows give several output rows, as a left join does. The narrowed
    dimension (key and natural key only) is broadcast when its checked size allows.
    """
    side = dim.select(F.col(dim_col).alias(f"_{alias}_nk"), F.col(sk_col).alias(f"_{alias}_sk"))
    side = sized_broadcast(side, limit_bytes)
    joined = fact.join(side, fact[fact_col] == side[f"_{alias}_nk"], "left")
    return joined.withColumn(alias, F.coalesce(F.col(f"_{alias}_sk"), unknown_key)).drop(
        f"_{alias}_nk", f"_{alias}_sk"
    )


def latest_per_key(df: DataFrame, key: Column | str, order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order`` (a ``row_number() == 1`` top-1).

    Catalyst plans this with a group limit on both sides of the shuffle, so a key held by many
    rows contributes at most one row per map task to the exchange.
    """
    k = F.col(key) if isinstance(key, str) else key
    w = Window.partitionBy(k).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def mask_measures(cond: Column, c: Column) -> Column:
    """NULL where ``cond`` holds; a NULL condition keeps the value."""
    return F.when(cond, F.lit(None)).otherwise(c)


def zero_fill_measures(cond: Column, c: Column, type_name: str) -> Column:
    """NULL where ``cond`` holds, otherwise a NULL measure becomes 0."""
    return F.when(cond, F.lit(None).cast(type_name)).otherwise(F.coalesce(c, F.lit(0)).cast(type_name))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate frames by column name."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Union with duplicates removed."""
    return union_all(*dfs).distinct()


def split_resolved(df: DataFrame, col: str) -> tuple[DataFrame, DataFrame]:
    """Rows where ``col`` is set, and the unresolved rest."""
    return df.where(F.col(col).isNotNull()), df.where(F.col(col).isNull())


def ordinal(df: DataFrame, order: Sequence[Column], name: str = "ordinal") -> DataFrame:
    """Number rows 1, 2, ... in ``order`` without moving them into one task.

    The frame is range-sorted and checkpointed (so that both passes see the same partitions);
    then each row's number is its partition's offset plus its position in the partition. Only
    one count per partition reaches the driver. ``order`` must be a total order.
    """
    spark = df.sparkSession
    sorted_df = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    stats = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    rows = sorted(stats.collect(), key=lambda r: r["_pid"])
    offsets, total = [], 0
    for r in rows:
        offsets.append((r["_pid"], total, r["_first"]))
        total += r["_n"]
    off_df = spark.createDataFrame(offsets, "_pid int, _offset long, _first long") if offsets else \
        spark.createDataFrame([], "_pid int, _offset long, _first long")
    return (
        sorted_df.join(F.broadcast(off_df), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_mid") - F.col("_first") + 1)
        .drop("_pid", "_mid", "_offset", "_first")
    )
