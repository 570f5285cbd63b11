"""Loads that extend a lasting warehouse with the delivery files that came since the last run.

Fact tables are split by flight month. A load reads stored rows only of the months it brings, and
everything that it writes takes effect together (:class:`~tarmac.sources.versions.VersionedTables`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.calendar import date_key
from tarmac.operators.dimensional import sized_broadcast
from tarmac.plans import raw as RAW
from tarmac.plans.fact import FACT_COLUMNS, FACT_KEY, fact_flights, flight_business_key
from tarmac.plans.maker_mapping import MAPPING_SCHEMA, build_maker_mapping
from tarmac.plans.staging import stg_flights
from tarmac.plans.warehouse import FlightWarehouse
from tarmac.session import new_run_dir
from tarmac.sources.sinks import Warehouse, reuse_or_build
from tarmac.sources.versions import VersionedTables

FACT, LOAD_LOG, VERSIONS = "core.fact_flights", "core.load_log", "core.fact_flights_latest"
LOG_COLUMNS = ("load_no", "source_file", "received_at", "received_rows", "appended_rows", "known_rows", "keyless_rows", "stored_keys")
MONTH, DAY = "fact_month", "flight_day"


def _flight_month(date_key: Column) -> Column:
    return (date_key / 100).cast("int").alias(MONTH)


def _months(df: DataFrame) -> list[str]:
    """The flight months that ``df`` has rows of, as the names of a table's parts."""
    return [str(r[0]) for r in df.select(MONTH).distinct().where(F.col(MONTH).isNotNull()).collect()]


def _dimensions(spark: SparkSession, source_dir: str, root: str, flights: DataFrame) -> FlightWarehouse:
    """The dimensions over all delivered rows, with the maker mapping saved under ``root`` or built for it."""
    mapping = reuse_or_build(
        spark, f"{root}/seeds/mfr_mapping",
        lambda: build_maker_mapping(RAW.load_raw_aircraft_faa(spark, source_dir), RAW.load_raw_aircraft_db(spark, source_dir)),
        MAPPING_SCHEMA)
    w = FlightWarehouse(spark, source_dir, mapping=mapping)
    w.stg_flights = flights
    return w


def load_new_files(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Load every delivery file of ``source_dir`` that the warehouse under ``root`` has not logged yet,
    and return the log: one row per file.

    Files count in order of arrival, then name. Each adds the flights whose business key no earlier file
    holds, with its own repeats; stored rows never change. Rows without a key are stored once each. Fact,
    dimensions and log are committed together, so a stopped run changes nothing and can simply be run
    again; and whether files come in one run or many, fact and log end up the same. ``source_dir`` holds
    all deliveries so far, since dimensions are rebuilt from all of them. Without new files nothing is
    written.
    """
    tables = VersionedTables(spark, root)
    log = tables.read(LOAD_LOG)
    raw = RAW.load_raw_flights(spark, source_dir, with_delivery=True)
    files = raw.groupBy("source_file").agg(F.min("received_at").alias("received_at"), F.count("*").alias("received_rows"))
    loaded, stored_keys = 0, 0
    if log is not None:
        files = files.join(log.select(F.col("source_file").alias("_known")), F.col("source_file").eqNullSafe(F.col("_known")), "left_anti")
        loaded, stored_keys = log.agg(F.count("*"), F.max("stored_keys")).first()
    # One row per file: short enough for one task.
    order = Window.orderBy("received_at", "source_file")
    scratch = Warehouse(spark, new_run_dir(spark, "load_new_files"), catalog=False)
    files = scratch.materialize(files.withColumn("load_no", F.row_number().over(order).cast("long") + loaded), "stg.new_files")
    if files.isEmpty():
        return log.select(*LOG_COLUMNS) if log is not None else spark.createDataFrame([], _log_schema(files))

    staged = scratch.materialize(stg_flights(raw, keep=("source_file",)), "stg.stg_flights")
    rows = _numbered(staged, files)
    held = scratch.materialize(_held_keys(rows, tables), "stg.held_keys")
    rows = _marked(rows, held)

    counted = lambda what: F.count(F.when(F.col("status") == what, 1)).alias(f"{what}_rows")
    counts = rows.groupBy("load_no").agg(*map(counted, ("appended", "known", "keyless")))
    # Files whose keys are all known add none.
    new_keys = held.groupBy(F.col("_first").alias("load_no")).agg(F.sum("keys").alias("new_keys"))
    news = files.join(counts, "load_no").join(new_keys, "load_no", "left").withColumn(
        "stored_keys", F.sum(F.coalesce("new_keys", F.lit(0))).over(Window.orderBy("load_no")) + stored_keys)

    w = _dimensions(spark, source_dir, root, staged.drop("source_file"))
    with tables.change() as change:
        dims = {name: change.replace(dim, f"core.{name}") for name, dim in w.dimensions().items()}
        fact = fact_flights(rows.where("status <> 'known'"), dims["dim_airport"], dims["dim_aircraft"])
        change.append(fact.select(*FACT_COLUMNS, _flight_month(F.col("Date_SK"))), FACT, by=MONTH)
        change.append(news.select(*LOG_COLUMNS), LOAD_LOG)
    return tables.read(LOAD_LOG).select(*LOG_COLUMNS)


def _log_schema(files: DataFrame) -> str:
    kinds = {f.name: f.dataType.simpleString() for f in files.schema}
    return ", ".join(f"{c} {kinds.get(c, 'bigint')}" for c in LOG_COLUMNS)


def _numbered(staged: DataFrame, files: DataFrame) -> DataFrame:
    """Staged rows of the new ``files`` with their ``load_no``, business key and flight month."""
    side = sized_broadcast(files.select(F.col("source_file").alias("_file"), "load_no"))
    rows = staged.withColumn(FACT_KEY, flight_business_key()).join(side, F.col("source_file").eqNullSafe(F.col("_file"))).drop("_file")
    return rows.withColumn(MONTH, _flight_month(date_key(F.col("Year"), F.col("Month"), F.col("Day"))))


def _held_keys(rows: DataFrame, tables: VersionedTables) -> DataFrame:
    """How many ``keys`` each load is the ``_first`` to hold: one row per load, and one for each key that later
    loads hold too. Load number 0 stands for every earlier run."""
    keys = rows.where(F.col(FACT_KEY).isNotNull()).select(FACT_KEY, "load_no")
    stored = tables.read(FACT, _months(rows)) if tables.version() else None
    if stored is not None:
        keys = keys.unionByName(stored.where(F.col(FACT_KEY).isNotNull()).select(FACT_KEY, F.lit(0).cast("long").alias("load_no")))
    loads = keys.groupBy(FACT_KEY).agg(F.min("load_no").alias("_first"), F.max("load_no").alias("_last"))
    again = F.when(F.col("_first") < F.col("_last"), F.col(FACT_KEY)).alias("_key")
    return loads.groupBy("_first", again).agg(F.count("*").alias("keys"))


def _marked(rows: DataFrame, held: DataFrame) -> DataFrame:
    """``rows`` with their ``status``: ``appended``, ``known`` when an earlier file holds the key, or ``keyless``."""
    again = sized_broadcast(held.where(F.col("_key").isNotNull()).select("_key", "_first"))
    status = F.when(F.col(FACT_KEY).isNull(), "keyless").when(F.col("_first") < F.col("load_no"), "known").otherwise("appended")
    return rows.join(again, F.col(FACT_KEY) == F.col("_key"), "left").withColumn("status", status).drop("_key", "_first")


def merge_versions(tables: VersionedTables, fact: DataFrame) -> DataFrame:
    """Merge ``fact`` rows, which carry ``source_file`` and ``received_at``, into the table of latest versions.

    Of each business key the version delivered last stays, whole; of different versions in one file the
    greatest, column by column. That choice is the same in any order and when repeated, so files may be
    merged late or twice. Rows without a key identify no flight and are left out. Only the months that
    ``fact`` brings are read and rewritten, and they are swapped in together.

    A flight has one day, so rows are moved once, by day. Where ``fact`` has a column ``flight_day``, its
    rows already lie that way.
    """
    if DAY not in fact.columns:
        fact = fact.withColumn(DAY, F.col("Date_SK")).repartition(DAY)
    version = F.struct("received_at", "source_file", *FACT_COLUMNS).alias("version")
    latest = lambda df: df.groupBy(MONTH, DAY, FACT_KEY).agg(F.max("version").alias("version"))
    spark = fact.sparkSession
    news = latest(fact.where(F.col(FACT_KEY).isNotNull()).select(_flight_month(F.col("Date_SK")), DAY, FACT_KEY, version))
    if tables.folders().get(VERSIONS):
        news = Warehouse(spark, new_run_dir(spark, "merge_versions"), catalog=False).materialize(news, "stg.new_versions")
        stored = tables.read(VERSIONS, _months(news))
        if stored is not None:
            news = news.unionByName(stored.select(MONTH, F.col("Date_SK").alias(DAY), FACT_KEY, version))
        news = latest(news.repartition(DAY))
    with tables.change() as change:
        change.replace(news.select("version.*", MONTH), VERSIONS, by=MONTH, arranged=True)
    merged = tables.read(VERSIONS)
    return merged.select(*FACT_COLUMNS) if merged is not None else fact.select(*FACT_COLUMNS).limit(0)


def merge_corrections(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Merge all flights delivered in ``source_dir`` into the latest versions kept under ``root``."""
    store = Warehouse(spark, new_run_dir(spark, "merge_corrections"), catalog=False)
    w = FlightWarehouse(spark, source_dir, store=store, store_staging=False)
    staged = stg_flights(RAW.load_raw_flights(spark, source_dir, with_delivery=True), keep=RAW.DELIVERY_COLUMNS)
    # Moved before the lookups add their long keys.
    staged = staged.withColumn(DAY, date_key(F.col("Year"), F.col("Month"), F.col("Day"))).where(F.col(DAY).isNotNull()).repartition(DAY)
    fact = fact_flights(staged, w.dim_airport, w.dim_aircraft_keys, keep=(*RAW.DELIVERY_COLUMNS, DAY))
    return merge_versions(VersionedTables(spark, root), fact)
