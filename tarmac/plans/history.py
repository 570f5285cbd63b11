"""The history of every flight as it was delivered, kept between runs, and what late deliveries changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.dimensional import sized_broadcast
from tarmac.plans import raw as RAW
from tarmac.plans import rules as R
from tarmac.plans.fact import FACT_KEY, flight_business_key
from tarmac.plans.staging import STG_FLIGHT_COLUMNS, stg_flights
from tarmac.session import new_run_dir
from tarmac.sources.sinks import Warehouse
from tarmac.sources.versions import VersionedTables

FILES, HISTORY = "core.history_files", "core.flight_history"
MONTH, SHARE = "flight_month", "month_share"
# States of a month that one task sorts at a time: some 50 MB in memory.
SHARE_ROWS = 100_000
HISTORY_COLUMNS = (FACT_KEY, "version_no", "valid_from", "valid_to", *STG_FLIGHT_COLUMNS)


def by_flight(states: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
    """Move the states of each flight into one task, and few months into the same.

    ``sizes`` has the ``rows`` of each month. With it, a large month is cut into equal shares of its flights and the
    number of tasks grows with the rows, so that what a task sorts fits its memory at any size.
    """
    if sizes is None:
        return states.withColumn(SHARE, F.lit(0)).repartition(MONTH, FACT_KEY)
    total, largest = sizes.agg(F.coalesce(F.sum("rows"), F.lit(0)), F.coalesce(F.max("rows"), F.lit(0))).first()
    share = F.pmod(F.xxhash64(FACT_KEY), F.lit(1 + largest // SHARE_ROWS))
    return states.withColumn(SHARE, share).repartition(1 + total // SHARE_ROWS, MONTH, SHARE)


def flight_states(staged: DataFrame, files: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
    """What each of ``files`` says about each flight; of differing rows in one file the greatest, column by column."""
    side = sized_broadcast(files.select(F.col("source_file").alias("_file"), "received_at"))
    rows = staged.withColumn(FACT_KEY, flight_business_key()).where(F.col(FACT_KEY).isNotNull())
    rows = rows.join(side, F.col("source_file").eqNullSafe(F.col("_file")))
    # Rows moved by flight stay put until they are written.
    rows = by_flight(rows.withColumn(MONTH, F.col("Year") * 100 + F.col("Month")), sizes)
    return rows.groupBy(MONTH, SHARE, FACT_KEY, "received_at", "source_file").agg(F.max(F.struct(*STG_FLIGHT_COLUMNS)).alias("state"))


def flight_versions(states: DataFrame) -> DataFrame:
    """All states, in the same order; those that differ from the one delivered before them open a version and
    have its number and the time at which it ended."""
    flight = f"partition by {MONTH}, {SHARE}, {FACT_KEY} order by received_at, source_file"
    delivered = Window.partitionBy(MONTH, SHARE, FACT_KEY).orderBy("received_at", "source_file")
    before = F.lag("state").over(delivered)
    # A struct, so that a time that is missing still ends the version before it.
    opened = states.withColumn("opened", F.when(before.isNull() | ~before.eqNullSafe(F.col("state")), F.struct("received_at")))
    numbered = opened.withColumns({
        "version_no": F.count("opened").over(delivered.rowsBetween(Window.unboundedPreceding, 0)),
        "next": F.expr(f"lead(opened) ignore nulls over ({flight})")})
    opens = F.col("opened").isNotNull()
    return numbered.select(
        MONTH, FACT_KEY, "received_at", "source_file", F.when(opens, F.col("version_no")).alias("version_no"),
        F.when(opens, F.col("next.received_at")).alias("valid_to"), "state.*")


def record_history(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Add the delivery files that the history under ``root`` doesn't hold yet, and return the whole history.

    Files may come in any order and any number of runs. So that a late file can still end or split a
    version, the table also keeps the states that opened none. Only flight months with new
    deliveries are read and rewritten, and all changes take effect together.
    """
    tables = VersionedTables(spark, root)
    raw = RAW.load_raw_flights(spark, source_dir, with_delivery=True)
    # A file brings few months, so this stays short.
    files = raw.groupBy("source_file", "YEAR", "MONTH").agg(F.min("received_at").alias("received_at"), F.count("*").alias("rows"))
    known = tables.read(FILES)
    if known is not None:
        known = known.select(F.col("source_file").alias("_known"))
        files = files.join(known, F.col("source_file").eqNullSafe(F.col("_known")), "left_anti")
    scratch = Warehouse(spark, new_run_dir(spark, "record_history"), catalog=False)
    brought = scratch.materialize(files, "stg.new_files")
    files = brought.groupBy("source_file").agg(F.min("received_at").alias("received_at"))
    if not brought.isEmpty():
        sizes = brought.groupBy("YEAR", "MONTH").agg(F.sum("rows").alias("rows"))
        states = flight_states(stg_flights(raw, keep=("source_file",)), files, sizes)
        if tables.folders().get(HISTORY):
            states = scratch.materialize(states.drop(SHARE), "stg.new_states")
            stored = tables.read(HISTORY, [str(r[0]) for r in states.select(MONTH).distinct().collect()])
            if stored is not None:
                stored = stored.select(MONTH, FACT_KEY, "received_at", "source_file", F.struct(*STG_FLIGHT_COLUMNS).alias("state"))
                states = states.unionByName(stored)
            states = by_flight(states, states.groupBy(MONTH).agg(F.count("*").alias("rows")))
        with tables.change() as change:
            change.append(files, FILES)
            change.replace(flight_versions(states), HISTORY, by=MONTH, arranged=True)
    history = tables.read(HISTORY)
    if history is None:
        nothing = flight_states(stg_flights(raw, keep=("source_file",)), files).limit(0)
        history = flight_versions(nothing)
    return history.where("version_no is not null").withColumnRenamed("received_at", "valid_from").select(*HISTORY_COLUMNS)


def _utc_month(moment: Column) -> Column:
    """First day of the month of a moment in UTC, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int")), "month")


def ontime_revisions(history: DataFrame, received: DataFrame) -> DataFrame:
    """On-time figures of each flight month as they were known at the end of every month with deliveries.

    ``received`` holds the ``received_at`` of all files. A version counts from the month in which it came to
    the month in which the next one replaced it. Only those two changes are added up, then summed over time,
    so no version is repeated for each month that it lasts.
    """
    flag = lambda cond: F.coalesce(cond, F.lit(False)).cast("long")
    flown = ~F.coalesce("Is_Cancelled", F.lit(False)) & ~F.coalesce("Is_Diverted", F.lit(False))
    delay = F.when(flown, F.col("Arrival_Delay"))
    figures = {
        "flights": F.lit(1).cast("long"), "cancelled": flag(F.col("Is_Cancelled")), "delayed": flag(delay >= R.DELAY_THRESHOLD),
        "measured": flag(delay.isNotNull()), "minutes": F.coalesce(delay, F.lit(0)).cast("decimal(20,2)")}
    change = lambda moment, sign: F.struct(_utc_month(F.col(moment)).alias("known"), F.lit(sign).alias("sign"))
    changes = history.select("Year", "Month", *[c.alias(name) for name, c in figures.items()],
                             F.explode(F.array(change("valid_from", 1), change("valid_to", -1))).alias("c"))
    changes = changes.where("c.known is not null").groupBy("Year", "Month", "c.known").agg(
        *[F.sum(F.col(name) * F.col("c.sign")).alias(name) for name in figures])

    # A dozen months a year.
    months = [r[0] for r in received.select(_utc_month(F.col("received_at"))).distinct().dropna().collect()]
    ends = F.array(*[F.lit(m) for m in months]).cast("array<date>")
    grid = changes.select("Year", "Month").distinct().withColumn("known", F.explode(ends))
    so_far = Window.partitionBy("Year", "Month").orderBy("known")
    known = grid.join(changes, ["Year", "Month", "known"], "left").select(
        "Year", "Month", F.last_day("known").alias("known_until"), *[F.sum(name).over(so_far).alias(name) for name in figures])
    per_measured = lambda c: F.when(F.col("measured") > 0, c.cast("double") / F.col("measured"))
    return known.where("flights > 0").select(
        "Year", "Month", "known_until", "flights", "cancelled", "delayed", per_measured(F.col("minutes")).alias("avg_arrival_delay"),
        per_measured(F.col("measured") - F.col("delayed")).alias("on_time_share"))


def recorded_files(spark: SparkSession, root: str) -> DataFrame:
    """The delivery files that the history under ``root`` holds, with the time at which each came."""
    files = VersionedTables(spark, root).read(FILES)
    return files if files is not None else spark.createDataFrame([], "source_file string, received_at timestamp")
