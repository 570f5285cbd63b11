"""Data-quality operators. Each check returns its violating rows (or values); no rows passes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.dimensional import sized_broadcast, union_all


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` held by two or more rows: ``(value, occurrences)``."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Values outside ``values`` with their row counts; NULL always passes."""
    c = F.col(col)
    return (
        df.where(c.isNotNull() & ~c.isin(list(values)))
        .groupBy(c.alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-NULL child values with no parent row: ``(value, rows)``.

    The child is reduced to one row per value first (a partial aggregate), then anti-joined
    with the parent keys.
    """
    values = (
        child.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    keys = sized_broadcast(parent.select(F.col(field).alias("value")).distinct())
    return values.join(keys, "value", "left_anti")


def check_relationships_many(child: DataFrame, pairs: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """:func:`check_relationships` for several foreign keys of one stored child.

    ``pairs`` are ``(child_column, parent, parent_field)``. Each key column is read alone and counted per value
    first, so no row is repeated for its keys; the few values are anti-joined with all parents' keys at once.
    Returns ``(column_name, value, rows)``.
    """
    counted = union_all(*[
        child.where(F.col(c).isNotNull()).groupBy(F.col(c).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(c).alias("column_name"), "value", "rows") for c, _, _ in pairs
    ])
    parents = None
    for c, parent, field in pairs:
        p = parent.select(F.lit(c).alias("column_name"), F.col(field).cast("string").alias("value")).distinct()
        parents = p if parents is None else parents.unionByName(p)
    return counted.join(sized_broadcast(parents), ["column_name", "value"], "left_anti")


def any_set(cols: Sequence[str]) -> Column:
    """True when any of ``cols`` is not NULL."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond | F.col(c).isNotNull()
    return cond


def any_nonzero(cols: Sequence[str]) -> Column:
    """True when any of ``cols`` is set and not 0 (NULL counts as passing)."""
    cond = None
    for c in cols:
        x = F.coalesce(F.col(c) != 0, F.lit(False))
        cond = x if cond is None else cond | x
    return cond
