"""What aircraft do on the ground: queues before take-off and turnarounds between flights.

Moments are whole numbers since 1970: minutes, or hundredths of them where delays have decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.numbers import split_hhmm
from tarmac.operators.dimensional import balanced
from tarmac.plans import raw as RAW
from tarmac.plans.staging import stg_flights
from tarmac.sources.readers import normalize_raw, read_table_columns

DAY = 1440
# Clock times of a flight that staging leaves out.
CLOCK_COLUMNS = ("SCHEDULED_ARRIVAL", "DEPARTURE_TIME", "ARRIVAL_TIME")


def scheduled_departure() -> Column:
    """Minute of the scheduled departure; hour 24 is the next midnight. NULL without a real date and time."""
    date = F.try_make_timestamp(F.col("Year"), F.col("Month"), F.col("Day"), F.lit(0), F.lit(0), F.lit(0)).cast("date")
    return F.unix_date(date).cast("long") * DAY + F.col("Scheduled_Hour") * 60 + F.col("Scheduled_Minute")


def _named(**fields: Column) -> Column:
    return F.struct(*[c.alias(name) for name, c in fields.items()])


def taxi_queue_congestion(staged: DataFrame) -> DataFrame:
    """Mean taxi-out time at each airport by the number of other aircraft taxiing for departure.

    A departure's queue are the others from its airport that pushed back no later and had not taken off
    yet. That is a running sum over the airport's events, one up for a push-back and one down for a
    take-off, so no departure is ever compared with another. Events of one moment add up first. A busy
    airport is split by day; each day starts with what the days before left on the taxiways.
    """
    hundredths = lambda c: (F.col(c) * 100).cast("long")
    pushback = scheduled_departure() * 100 + hundredths("Departure_Delay")
    flown = staged.where(~F.coalesce("Is_Cancelled", F.lit(False))).select(
        "Airline_Code", "Flight_Number", "Origin_Airport_Code", "Dest_Airport_Code", scheduled_departure().alias("scheduled"),
        pushback.alias("pushback"), (pushback + hundredths("Taxi_Out")).alias("takeoff"))
    departures = flown.where("Origin_Airport_Code is not null and takeoff is not null").distinct()

    # Who takes off no later than it pushes back is in nobody's queue, and not in its own count either.
    waits = F.col("takeoff") > F.col("pushback")
    zero = F.lit(0).cast("long")
    out = _named(at=F.col("pushback"), change=waits.cast("long"), waits=waits, n=zero + 1, taxi=F.col("takeoff") - F.col("pushback"))
    off = _named(at=F.col("takeoff"), change=-waits.cast("long"), waits=F.lit(None).cast("boolean"), n=zero, taxi=zero)
    events = departures.select("Origin_Airport_Code", F.explode(F.array(out, off)).alias("e"))
    total = lambda cond, c: F.sum(F.when(cond, F.col(c)).otherwise(0))
    moments = events.select("Origin_Airport_Code", "e.*").groupBy("Origin_Airport_Code", "at").agg(
        F.sum("change").alias("change"),
        *[total(F.col("waits") == w, c).alias(f"{c}_{w}".lower()) for w in (True, False) for c in ("n", "taxi")])
    moments = moments.withColumn("day", F.floor(F.col("at") / (DAY * 100)))

    days = moments.groupBy("Origin_Airport_Code", "day").agg(F.sum("change").alias("left"))
    before = Window.partitionBy("Origin_Airport_Code").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("Origin_Airport_Code", "day", F.coalesce(F.sum("left").over(before), zero).alias("carried"))
    so_far = F.sum("change").over(Window.partitionBy("Origin_Airport_Code", "day").orderBy("at"))
    queued = moments.withColumn("taxiing", so_far).join(days, ["Origin_Airport_Code", "day"]).withColumn("taxiing", F.col("taxiing") + F.col("carried"))

    own = F.explode(F.array(
        _named(queue_length=F.col("taxiing") - 1, n=F.col("n_true"), taxi=F.col("taxi_true")),
        _named(queue_length=F.col("taxiing"), n=F.col("n_false"), taxi=F.col("taxi_false"))))
    rows = queued.select("Origin_Airport_Code", own.alias("q")).select("Origin_Airport_Code", "q.*").where("n > 0")
    return rows.groupBy("Origin_Airport_Code", "queue_length").agg(
        F.sum("n").alias("departures"), (F.sum("taxi") / F.lit(100.0) / F.sum("n")).alias("avg_taxi_out"))


def staged_with_clocks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged flights with the minute of day of each of :data:`CLOCK_COLUMNS`."""
    types = {**RAW.FLIGHT_COLUMNS, **{c: "int" for c in CLOCK_COLUMNS}}
    records = read_table_columns(spark, RAW.source_path(source_dir, RAW.FLIGHT_RECORDS), list(types))
    staged = stg_flights(normalize_raw(balanced(records, RAW.SPREAD_BY), types), keep=CLOCK_COLUMNS)
    return staged.withColumns({c: split_hhmm(F.col(c))[0] * 60 + split_hhmm(F.col(c))[1] for c in CLOCK_COLUMNS})


def nearest_moment(scheduled: Column, clock: Column) -> Column:
    """The moment with this clock time that is nearest to ``scheduled``; the earlier one if both are 12 hours off."""
    return scheduled + F.pmod(clock - scheduled + DAY // 2, F.lit(DAY)) - DAY // 2


def turnaround_times(staged: DataFrame) -> DataFrame:
    """Median scheduled and actual minutes on the ground between consecutive flights of an aircraft, per airport.

    Clock times have no date, so each stands for the moment that fits the schedule: the scheduled arrival is
    the first one after departure, actual times are those nearest to the scheduled ones. Repeated records
    count once. Where an aircraft would fly two different legs at one time, neither is believed. Only pairs
    that meet at one airport and leave no negative ground time in the schedule are turnarounds.
    """
    departs, arrives = F.col("departs"), F.col("arrives")
    legs = staged.where("Tail_Number is not null and not coalesce(Is_Cancelled, false) and not coalesce(Is_Diverted, false)")
    legs = legs.withColumn("departs", scheduled_departure()).where("departs is not null")
    legs = legs.withColumn("arrives", departs + F.pmod(F.col("SCHEDULED_ARRIVAL") - departs, F.lit(DAY)))
    legs = legs.select(
        "Tail_Number", "Origin_Airport_Code", "Dest_Airport_Code", "departs", "arrives",
        nearest_moment(departs, F.col("DEPARTURE_TIME")).alias("left"), nearest_moment(arrives, F.col("ARRIVAL_TIME")).alias("landed"))
    leg = F.struct("Origin_Airport_Code", "Dest_Airport_Code", "arrives", "left", "landed")
    known = legs.groupBy("Tail_Number", "departs").agg(F.min(leg).alias("leg"), F.max(leg).alias("other")).where("leg <=> other")

    following = Window.partitionBy("Tail_Number").orderBy("departs")
    nexts = {"next_origin": "leg.Origin_Airport_Code", "next_departs": "departs", "next_left": "leg.left"}
    pairs = known.select("leg.*", *[F.lead(F.col(c)).over(following).alias(name) for name, c in nexts.items()])
    ground = pairs.where("Dest_Airport_Code = next_origin and next_departs >= arrives")
    median = lambda c: F.percentile(c, F.lit(0.5)).cast("double")
    return ground.groupBy(F.col("Dest_Airport_Code").alias("Airport_Code")).agg(
        F.count("*").alias("turnarounds"),
        median(F.col("next_departs") - arrives).alias("median_scheduled_minutes"),
        median(F.col("next_left") - F.col("landed")).alias("median_actual_minutes"))
