"""The flight fact: business key, surrogate keys, masked measures; initial, incremental and
restartable loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.calendar import date_key, time_key
from tarmac.functions.keys import business_key, guid, surrogate_key
from tarmac.functions.numbers import MEASURE_TYPE
from tarmac.operators.dimensional import lookup_key, mask_measures, ordinal, zero_fill_measures
from tarmac.plans import rules as R

FACT_COLUMNS = (
    "Flight_Business_Key", "Date_SK", "Time_SK", "Airline_SK", "OriginAirport_SK",
    "DestAirport_SK", "Aircraft_SK", "CancelReason_SK", "Flight_Number", "Distance", "Air_Time",
    "Taxi_Out", "Departure_Delay", "Taxi_In", "Arrival_Delay", "Weather_Delay", "Airline_Delay",
    "Late_Aircraft_Delay", "Security_Delay", "Air_System_Delay", "Is_Cancelled", "Is_Diverted",
)

CAUSE_COLUMNS = ("Weather_Delay", "Airline_Delay", "Late_Aircraft_Delay", "Security_Delay", "Air_System_Delay")

FACT_KEY = "Flight_Business_Key"


def flight_business_key() -> Column:
    """Business key of a staged flight: ``yyyymmdd_HHMM_airline_flight_origin_dest``."""
    return business_key(
        date_key(F.col("Year"), F.col("Month"), F.col("Day")),
        F.col("Scheduled_Hour"), F.col("Scheduled_Minute"), F.col("Airline_Code"),
        F.col("Flight_Number"), F.col("Origin_Airport_Code"), F.col("Dest_Airport_Code"),
    )


def fact_flights(stg_flights: DataFrame, dim_airport: DataFrame, dim_aircraft: DataFrame,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """One fact row per staged flight (times the matching dimension rows).

    Airline and cancellation keys are computed from the codes; airport (twice) and aircraft
    keys are looked up, a miss taking the unknown member's key. Cancelled flights lose their
    taxi-out and departure delay; cancelled or diverted ones lose taxi-in, arrival delay and the
    five causes, and otherwise a missing cause counts 0. ``keep`` carries extra columns along.
    """
    unknown = guid(F.lit(R.UNKNOWN_CODE))
    f = stg_flights.withColumn(FACT_KEY, flight_business_key())
    f = lookup_key(f, dim_airport, "Origin_Airport_Code", "Airport_Code", "Airport_SK", "OriginAirport_SK", unknown)
    f = lookup_key(f, dim_airport, "Dest_Airport_Code", "Airport_Code", "Airport_SK", "DestAirport_SK", unknown)
    f = lookup_key(f, dim_aircraft, "Tail_Number", "Tail_Number", "Aircraft_SK", "Aircraft_SK", unknown)
    cancelled = F.col("Is_Cancelled")
    grounded = F.col("Is_Cancelled") | F.col("Is_Diverted")
    return f.select(
        F.col(FACT_KEY),
        date_key(F.col("Year"), F.col("Month"), F.col("Day")).alias("Date_SK"),
        time_key(F.col("Scheduled_Hour"), F.col("Scheduled_Minute")).alias("Time_SK"),
        surrogate_key(F.col("Airline_Code"), R.UNKNOWN_CODE).alias("Airline_SK"),
        F.col("OriginAirport_SK"),
        F.col("DestAirport_SK"),
        F.col("Aircraft_SK"),
        surrogate_key(F.col("Cancellation_Reason_Code"), R.NOT_CANCELLED_TOKEN).alias("CancelReason_SK"),
        F.col("Flight_Number"),
        F.col("Distance"),
        F.col("Air_Time"),
        mask_measures(cancelled, F.col("Taxi_Out")).cast(MEASURE_TYPE).alias("Taxi_Out"),
        mask_measures(cancelled, F.col("Departure_Delay")).cast(MEASURE_TYPE).alias("Departure_Delay"),
        mask_measures(grounded, F.col("Taxi_In")).cast(MEASURE_TYPE).alias("Taxi_In"),
        mask_measures(grounded, F.col("Arrival_Delay")).cast(MEASURE_TYPE).alias("Arrival_Delay"),
        *[zero_fill_measures(grounded, F.col(c), MEASURE_TYPE).alias(c) for c in CAUSE_COLUMNS],
        F.col("Is_Cancelled"),
        F.col("Is_Diverted"),
        *[F.col(k) for k in keep],
    )


def delivery_order() -> Column:
    """Order of delivered files: by arrival time, then file name."""
    return F.struct(F.col("received_at"), F.col("source_file"))


def first_deliveries(fact_with_files: DataFrame) -> DataFrame:
    """The rows with a business key that come from the first file holding that key."""
    keyed = fact_with_files.where(F.col(FACT_KEY).isNotNull())
    first = F.min(delivery_order()).over(Window.partitionBy(FACT_KEY))
    return keyed.withColumn("_first", first).where(delivery_order() == F.col("_first")).drop("_first")


def replay_file_loads(fact_with_files: DataFrame) -> DataFrame:
    """The fact table that loading the deliveries file by file, append-only, leaves behind.

    ``fact_with_files`` holds every fact row with its ``source_file`` and ``received_at``. A
    load appends rows whose business key is not yet stored, so for each non-NULL key only the
    rows from the first file holding it survive (repeats within that file all kept). A NULL key
    never matches, so a NULL-key row first present in file j of K is appended by each of the
    loads j..K: it appears K - j + 1 times.

    Computed as one set-based job instead of K sequential loads: the first file per key is a
    partial aggregate (a hot key costs one row per task before the shuffle), and the file
    positions come from a distributed ordinal over the distinct files.
    """
    kept = first_deliveries(fact_with_files).select(*FACT_COLUMNS)
    files = fact_with_files.select("received_at", "source_file").distinct()
    ranked = ordinal(files, [F.col("received_at"), F.col("source_file")], "_pos")
    total = ranked.count()
    nulls = (
        fact_with_files.where(F.col(FACT_KEY).isNull())
        .join(F.broadcast(ranked) if total <= 2_000_000 else ranked, ["received_at", "source_file"])
        .withColumn("_copy", F.explode(F.sequence(F.col("_pos"), F.lit(total).cast("long"))))
        .select(*FACT_COLUMNS)
    )
    return kept.unionByName(nulls)


def load_fact_once(spark, fact: DataFrame, table_path: str, load_id: str) -> DataFrame:
    """Load ``fact`` into ``table_path`` as one atomically committed load.

    Safe to re-run after a stop at any point: files a stopped attempt left behind are replaced,
    and a load that already committed is not written again. Returns the committed table.
    """
    from tarmac.sources.sinks import CommittedLoads

    loads = CommittedLoads(spark, table_path)
    loads.write(fact.select(*FACT_COLUMNS), load_id)
    return loads.read().select(*FACT_COLUMNS)
