"""Structured Streaming over delivery files: stage flight records, and append fact rows with
unseen business keys, as files arrive.

Both jobs read the delivery folder with the file source and process each micro-batch in
``foreachBatch``. Exactly-once output comes from two pieces: the streaming checkpoint records
which files each epoch owns, and every epoch's output is written to its own folder and counted
only once its commit marker exists (:class:`~tarmac.sources.sinks.CommittedLoads`). A restart
re-runs an uncommitted epoch over the same files and skips a committed one, so no file is
repeated or skipped however often the job stops.

Files are ordered by ``(received_at, source_file)``, whatever batch they come in, so the fact does
not depend on how deliveries are grouped into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.dimensional import balanced
from tarmac.plans import raw as RAW
from tarmac.plans.fact import FACT_COLUMNS, FACT_KEY, delivery_order, fact_flights, first_deliveries, flight_business_key
from tarmac.plans.staging import STG_FLIGHT_COLUMNS, stg_flights
from tarmac.plans.warehouse import FlightWarehouse
from tarmac.session import new_run_dir
from tarmac.sources.readers import normalize_raw
from tarmac.sources.sinks import CommittedLoads, Warehouse

DELIVERY_GLOB = "flight_records*.parquet"


def delivery_stream(spark: SparkSession, folder: str, glob: str = DELIVERY_GLOB,
                    files_per_batch: int | None = None) -> DataFrame:
    """Stream of raw flight records from deliveries in ``folder``, each a file or a folder of part files."""
    deliveries = f"{folder.rstrip('/')}/{glob}"
    reader = spark.readStream.schema(spark.read.parquet(deliveries).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(deliveries)


def _typed(batch: DataFrame) -> DataFrame:
    """A micro-batch's raw records with tokens nulled, spread over all cores when the batch
    came from fewer splits than that (a few small files)."""
    return normalize_raw(balanced(batch, RAW.SPREAD_BY), RAW.FLIGHT_COLUMNS, keep=RAW.DELIVERY_COLUMNS)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stage_deliveries(spark: SparkSession, folder: str, table_path: str, checkpoint: str,
                     glob: str = DELIVERY_GLOB, files_per_batch: int | None = None) -> DataFrame:
    """Stage every delivered record once, appending each micro-batch as a committed load."""
    loads = CommittedLoads(spark, table_path)

    def handle(batch: DataFrame, epoch: int) -> None:
        loads.write(stg_flights(_typed(batch)).select(*STG_FLIGHT_COLUMNS), f"{epoch:012d}")

    _run(delivery_stream(spark, folder, glob, files_per_batch), handle, checkpoint)
    return loads.read()


def load_fact_deliveries(spark: SparkSession, folder: str, table_path: str, checkpoint: str,
                         dim_airport: DataFrame, dim_aircraft: DataFrame, glob: str = DELIVERY_GLOB,
                         files_per_batch: int | None = None) -> DataFrame:
    """Append fact rows as deliveries arrive, keeping only business keys not stored before.

    A key keeps only the rows of its first file (corrections are never applied). Rows are stored
    with their file: a batch leaves out keys that an earlier file stored, and where a late batch
    brings an earlier file, the returned table holds that file's rows instead. Rows with a NULL
    key are always appended. The stored keys are read from committed loads only, partition-pruned
    by the batch's flight months, since a business key starts with its date.
    """
    loads = CommittedLoads(spark, table_path)

    def handle(batch: DataFrame, epoch: int) -> None:
        load_id = f"{epoch:012d}"
        if loads.is_committed(load_id):
            return
        staged = stg_flights(_typed(batch), keep=RAW.DELIVERY_COLUMNS).withColumn(FACT_KEY, flight_business_key())
        # Rows that an earlier file of the batch makes void go before the lookups add their long keys.
        keyed = first_deliveries(staged)
        earlier = [i for i in loads.committed() if i < load_id]
        if earlier:
            months = [r[0] for r in staged.select(F.col("Year") * 100 + F.col("Month")).distinct().collect()]
            stored = (
                loads.read_loads(earlier)
                .where(F.col("fact_month").isin(months))
                .groupBy(FACT_KEY)
                .agg(F.min(delivery_order()).alias("_stored"))
            )
            unseen = F.col("_stored").isNull() | (delivery_order() <= F.col("_stored"))
            keyed = keyed.join(stored, FACT_KEY, "left").where(unseen).drop("_stored")
        rows = keyed.unionByName(staged.where(F.col(FACT_KEY).isNull()))
        # A delivery mostly holds one month; rebalancing splits it over several tasks.
        rows = rows.withColumn("fact_month", F.col("Year") * 100 + F.col("Month")).hint("rebalance", "fact_month")
        fact = fact_flights(rows, dim_airport, dim_aircraft, keep=(*RAW.DELIVERY_COLUMNS, "fact_month"))
        loads.write(fact, load_id, partition_by=("fact_month",))

    _run(delivery_stream(spark, folder, glob, files_per_batch), handle, checkpoint)
    rows = loads.read()
    if len(loads.committed()) == 1:  # no other load can hold an earlier file of its keys
        return rows.select(*FACT_COLUMNS)
    return first_deliveries(rows).unionByName(rows.where(F.col(FACT_KEY).isNull())).select(*FACT_COLUMNS)


def stream_stg_flights_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the delivered flight records of ``source_dir`` as a stream into a fresh table."""
    run = new_run_dir(spark, "stream_stg_flights")
    return stage_deliveries(spark, source_dir, f"{run}/stg/stg_flights", f"{run}/_checkpoints/stg_flights")


def stream_fact_flights_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the fact of ``source_dir``'s deliveries as a stream into a fresh table, with
    dimensions built from all five tables first."""
    run = new_run_dir(spark, "stream_fact_flights")
    w = FlightWarehouse(spark, source_dir)
    wh = Warehouse(spark, run)
    airports = wh.materialize(w.dim_airport, "core.dim_airport")
    aircraft = wh.materialize(w.dim_aircraft_keys.select("Aircraft_SK", "Tail_Number"), "core.dim_aircraft_keys")
    return load_fact_deliveries(spark, source_dir, f"{run}/core/fact_flights", f"{run}/_checkpoints/fact_flights",
                                airports, aircraft)
