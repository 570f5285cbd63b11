"""Connecting flights of one carrier, and how often a late arrival makes passengers miss them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.numbers import split_hhmm
from tarmac.operators.dimensional import balanced
from tarmac.plans import raw as RAW
from tarmac.plans.fact import FACT_KEY, flight_business_key
from tarmac.plans.ground import DAY, scheduled_departure
from tarmac.plans.staging import stg_flights
from tarmac.sources.readers import normalize_raw, read_table_columns

SHORTEST, LONGEST = 30, 240


def staged_with_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged flights with their file and the hour and minute of the scheduled arrival."""
    types = {**RAW.FLIGHT_COLUMNS, "SCHEDULED_ARRIVAL": "int"}
    records = read_table_columns(spark, RAW.source_path(source_dir, RAW.FLIGHT_RECORDS), [*types, *RAW.DELIVERY_COLUMNS])
    raw = normalize_raw(balanced(records, RAW.SPREAD_BY), types, keep=RAW.DELIVERY_COLUMNS)
    hour, minute = split_hhmm(F.col("SCHEDULED_ARRIVAL"))
    return stg_flights(raw, keep=("SCHEDULED_ARRIVAL", *RAW.DELIVERY_COLUMNS)).withColumns({"arrival_hour": hour, "arrival_minute": minute})


def _clock_time(hour: Column, minute: Column) -> Column:
    return (hour * 100 + minute).between(0, 2359) | ((hour == 24) & (minute == 0))


def last_delivered(staged: DataFrame, values: list[str]) -> DataFrame:
    """The ``values`` of each flight as last delivered; a flight whose last file contradicts itself is left out."""
    state = F.struct(*values)
    files = staged.withColumn(FACT_KEY, flight_business_key()).where(F.col(FACT_KEY).isNotNull()).groupBy(
        FACT_KEY, "received_at", "source_file").agg(F.min(state).alias("low"), F.max(state).alias("high"))
    last = files.groupBy(FACT_KEY).agg(F.max(F.struct("received_at", "source_file", "low", "high")).alias("last"))
    return last.where("last.low <=> last.high").select("last.low.*")


def missed_connections(staged: DataFrame) -> DataFrame:
    """Connections and missed ones per airport and scheduled layover.

    ``staged`` flights also carry their file and the scheduled arrival as ``arrival_hour`` and
    ``arrival_minute``. Two flights of a carrier connect if the second is due to leave 30 to 240 minutes after
    the first is due at its airport. The connection is missed if less than 30 minutes really remain.

    Flights of a carrier that are due at one minute with one delay are counted first. Arrivals and departures
    then meet in blocks of a few hours, as counts, so a busy hub is spread over many groups.
    """
    values = ["Airline_Code", "Origin_Airport_Code", "Dest_Airport_Code", "Year", "Month", "Day", "Scheduled_Hour", "Scheduled_Minute",
              "arrival_hour", "arrival_minute", "Departure_Delay", "Arrival_Delay", "Is_Cancelled", "Is_Diverted"]
    flights = last_delivered(staged, values).where("not coalesce(Is_Cancelled, false) and not coalesce(Is_Diverted, false)")
    flights = flights.where(_clock_time(F.col("Scheduled_Hour"), F.col("Scheduled_Minute")) & _clock_time(F.col("arrival_hour"), F.col("arrival_minute")))
    flights = flights.withColumn("departs", scheduled_departure()).dropna(subset=["departs", "Departure_Delay", "Arrival_Delay"])
    flown = F.pmod(F.col("arrival_hour") * 60 + F.col("arrival_minute") - F.col("departs"), F.lit(DAY))
    flights = flights.withColumn("arrives", F.col("departs") + flown)

    def counted(airport: str, moment: str, delay: str) -> DataFrame:
        return flights.groupBy("Airline_Code", F.col(airport).alias("Airport_Code"), moment, delay).agg(F.count("*").alias(f"n_{moment}"))

    block = lambda moment: F.floor(moment / LONGEST)
    arrivals = counted("Dest_Airport_Code", "arrives", "Arrival_Delay").withColumn(
        "block", F.explode(F.sequence(block(F.col("arrives") + SHORTEST), block(F.col("arrives") + LONGEST))))
    departures = counted("Origin_Airport_Code", "departs", "Departure_Delay").withColumn("block", block(F.col("departs")))
    layover = F.col("departs") - F.col("arrives")
    pairs = arrivals.join(departures, ["Airline_Code", "Airport_Code", "block"]).where(layover.between(SHORTEST, LONGEST))
    n = F.col("n_arrives") * F.col("n_departs")
    late = layover + F.col("Departure_Delay") - F.col("Arrival_Delay") < SHORTEST
    found = pairs.groupBy("Airport_Code", layover.cast("int").alias("layover_minutes")).agg(
        F.sum(n).alias("connections"), F.sum(F.when(late, n).otherwise(0)).alias("missed"))
    return found.withColumn("missed_share", F.col("missed") / F.col("connections"))
