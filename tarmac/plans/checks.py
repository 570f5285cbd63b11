"""The warehouse's 40 declared data tests and the detailed lists behind them.

Generic tests (unique, not_null, accepted_values, relationships) follow the usual data-test
semantics: NULL passes unique, accepted_values and relationships. The seven row rules list the
fact or dimension rows that break them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.quality import any_nonzero, any_set, check_relationships_many
from tarmac.plans import rules as R
from tarmac.plans.fact import CAUSE_COLUMNS

FACT = "fact_flights"

# Declared unique (and not-NULL) key of each table.
KEY_COLUMNS = (
    ("dim_airport", "Airport_SK"),
    ("dim_airline", "Airline_SK"),
    ("dim_aircraft", "Aircraft_SK"),
    ("dim_date", "Date_SK"),
    ("dim_time", "Time_SK"),
    ("dim_cancellation_reason", "CancelReason_SK"),
    (FACT, "Flight_Business_Key"),
)

# Fact foreign keys and the dimension key each must match.
FOREIGN_KEYS = (
    ("Date_SK", "dim_date", "Date_SK"),
    ("Time_SK", "dim_time", "Time_SK"),
    ("Airline_SK", "dim_airline", "Airline_SK"),
    ("OriginAirport_SK", "dim_airport", "Airport_SK"),
    ("DestAirport_SK", "dim_airport", "Airport_SK"),
    ("Aircraft_SK", "dim_aircraft", "Aircraft_SK"),
    ("CancelReason_SK", "dim_cancellation_reason", "CancelReason_SK"),
)

# Accepted value lists; the two fact flags accept 0 and 1 (true is 1, false is 0).
ACCEPTED_VALUES = (
    ("dim_date", "Season", ("Spring", "Summer", "Autumn", "Winter")),
    ("dim_time", "Time_Category", ("Morning", "Afternoon", "Evening", "Night")),
    ("dim_cancellation_reason", "Reason_Code", ("A", "B", "C", "D")),
    (FACT, "Is_Cancelled", ("0", "1")),
    (FACT, "Is_Diverted", ("0", "1")),
)

CANCELLED_MEASURES = ("Taxi_Out", "Taxi_In", "Arrival_Delay", "Departure_Delay", *CAUSE_COLUMNS)
DIVERTED_MEASURES = ("Taxi_In", "Arrival_Delay", *CAUSE_COLUMNS)


def seat_count_rule() -> Column:
    return F.col("Seat_Count").isNotNull() & (F.col("Seat_Count") <= 0)


def year_built_rule(lo: int = R.YEAR_BUILT_RANGE[0], hi: int = R.YEAR_BUILT_RANGE[1]) -> Column:
    y = F.col("Year_Built")
    return y.isNotNull() & ((y < lo) | (y > hi))


def distance_rule() -> Column:
    return F.col("Distance").isNull() | (F.col("Distance") <= 0)


def cancelled_measures_rule() -> Column:
    return F.coalesce(F.col("Is_Cancelled"), F.lit(False)) & any_set(CANCELLED_MEASURES)


def diverted_measures_rule() -> Column:
    return F.coalesce(F.col("Is_Diverted"), F.lit(False)) & any_set(DIVERTED_MEASURES)


def cause_total() -> Column:
    total = None
    for c in CAUSE_COLUMNS:
        total = F.col(c) if total is None else total + F.col(c)
    return total


def delay_sum_rule() -> Column:
    arr = F.col("Arrival_Delay")
    return F.coalesce((arr >= R.DELAY_THRESHOLD) & (arr != cause_total()), F.lit(False))


def minor_delays_rule() -> Column:
    arr = F.col("Arrival_Delay")
    return (arr.isNull() | (arr < R.DELAY_THRESHOLD)) & any_nonzero(CAUSE_COLUMNS)


# The seven row rules: name -> (table, predicate builder, listed columns).
ROW_RULES = {
    "check_seat_count": ("dim_aircraft", seat_count_rule, ("Aircraft_SK", "Tail_Number", "Seat_Count")),
    "check_year_built": ("dim_aircraft", year_built_rule, ("Aircraft_SK", "Tail_Number", "Year_Built")),
    "check_distance": (FACT, distance_rule, ("Flight_Business_Key", "Distance")),
    "check_cancelled_measures": (FACT, cancelled_measures_rule, ("Flight_Business_Key",)),
    "check_diverted_measures": (FACT, diverted_measures_rule, ("Flight_Business_Key",)),
    "check_delay_sum": (FACT, delay_sum_rule, ("Flight_Business_Key", "Arrival_Delay", *CAUSE_COLUMNS)),
    "check_minor_delays": (FACT, minor_delays_rule, ("Flight_Business_Key",)),
}


def row_rule_violations(name: str, table: DataFrame) -> DataFrame:
    """Rows of ``table`` breaking the row rule ``name``, with the rule's listed columns."""
    _, rule, cols = ROW_RULES[name]
    return table.where(rule()).select(*cols)


@dataclass(frozen=True)
class DataTest:
    name: str
    table: str
    kind: str
    column: str | None = None
    args: tuple = field(default_factory=tuple)


def declared_tests() -> list[DataTest]:
    """The 40 tests, in declaration order."""
    tests = [DataTest(f"unique_{t}_{c}", t, "unique", c) for t, c in KEY_COLUMNS]
    tests += [DataTest(f"not_null_{t}_{c}", t, "not_null", c) for t, c in KEY_COLUMNS]
    tests += [DataTest(f"not_null_{FACT}_{c}", FACT, "not_null", c) for c, _, _ in FOREIGN_KEYS]
    tests += [DataTest(f"relationships_{FACT}_{c}", FACT, "relationships", c, (p, f)) for c, p, f in FOREIGN_KEYS]
    tests += [DataTest(f"accepted_values_{t}_{c}", t, "accepted_values", c, tuple(v)) for t, c, v in ACCEPTED_VALUES]
    tests += [DataTest(name, table, "row_rule") for name, (table, _, _) in ROW_RULES.items()]
    return tests


def _as_text(c: Column, dtype) -> Column:
    if dtype.simpleString() == "boolean":
        return F.when(c, F.lit("1")).when(~c, F.lit("0"))
    return c.cast("string")


def count_failures(tests: list[DataTest], tables: dict[str, DataFrame]) -> DataFrame:
    """``(test_name, failures)`` for ``tests`` over ``tables``.

    Row-level tests of one table (not_null and the row rules) are counted together in a single
    aggregate; unique and accepted_values each take one grouped aggregate; the relationships
    of the fact are checked in one unpivoted scan. Only the small per-test counts are unioned.
    """
    parts: list[DataFrame] = []
    by_table: dict[str, list[DataTest]] = {}
    for t in tests:
        by_table.setdefault(t.table, []).append(t)
    for table, ts in by_table.items():
        df = tables[table]
        row_tests = [t for t in ts if t.kind in ("not_null", "row_rule")]
        if row_tests:
            aggs = []
            for t in row_tests:
                cond = F.col(t.column).isNull() if t.kind == "not_null" else ROW_RULES[t.name][1]()
                aggs.append(F.count_if(cond).alias(t.name))
            counted = df.agg(*aggs)
            stack = ", ".join(f"'{t.name}', `{t.name}`" for t in row_tests)
            parts.append(counted.selectExpr(f"stack({len(row_tests)}, {stack}) as (test_name, failures)"))
        for t in ts:
            if t.kind == "unique":
                repeated = (
                    df.where(F.col(t.column).isNotNull()).groupBy(t.column).count().where(F.col("count") > 1)
                )
                parts.append(repeated.agg(F.count(F.lit(1)).alias("failures")).select(
                    F.lit(t.name).alias("test_name"), "failures"))
            elif t.kind == "accepted_values":
                c = _as_text(F.col(t.column), df.schema[t.column].dataType)
                outside = df.select(c.alias("v")).where(F.col("v").isNotNull() & ~F.col("v").isin(list(t.args)))
                parts.append(outside.agg(F.count_distinct("v").alias("failures")).select(
                    F.lit(t.name).alias("test_name"), "failures"))
        rel = [t for t in ts if t.kind == "relationships"]
        if rel:
            orphans = check_relationships_many(df, [(t.column, tables[t.args[0]], t.args[1]) for t in rel])
            per_col = orphans.groupBy("column_name").agg(F.sum("rows").alias("n"))
            names = df.sparkSession.createDataFrame(
                [(t.column, t.name) for t in rel], "column_name string, test_name string"
            )
            parts.append(
                names.join(F.broadcast(per_col), "column_name", "left").select(
                    "test_name", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("failures")
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("test_name", F.col("failures").cast("bigint").alias("failures"))


def unique_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, value, occurrences)`` for repeated non-NULL key values."""
    parts = []
    for t, c in KEY_COLUMNS:
        df = tables[t]
        parts.append(
            df.where(F.col(c).isNotNull())
            .groupBy(F.col(c).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "occurrences")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def not_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, null_rows)`` for key columns holding NULLs."""
    cols = list(KEY_COLUMNS) + [(FACT, c) for c, _, _ in FOREIGN_KEYS]
    by_table: dict[str, list[str]] = {}
    for t, c in cols:
        by_table.setdefault(t, []).append(c)
    parts = []
    for t, cs in by_table.items():
        counted = tables[t].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cs])
        stack = ", ".join(f"'{c}', `{c}`" for c in cs)
        parts.append(
            counted.selectExpr(f"stack({len(cs)}, {stack}) as (column_name, null_rows)")
            .select(F.lit(t).alias("table_name"), "column_name", F.col("null_rows").cast("bigint"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("null_rows") > 0)


def accepted_value_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, value, occurrences)`` for values outside their lists."""
    parts = []
    for t, c, values in ACCEPTED_VALUES:
        df = tables[t]
        v = _as_text(F.col(c), df.schema[c].dataType)
        parts.append(
            df.select(v.alias("value"))
            .where(F.col("value").isNotNull() & ~F.col("value").isin(list(values)))
            .groupBy("value")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "occurrences")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def relationship_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """``(column_name, value, rows)`` for fact foreign keys without a dimension row."""
    return check_relationships_many(
        tables[FACT], [(c, tables[p], f) for c, p, f in FOREIGN_KEYS]
    ).select("column_name", "value", F.col("rows").cast("bigint"))
