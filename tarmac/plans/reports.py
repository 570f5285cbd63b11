"""Analytic reports over the fact and staged flights.

Each report aggregates the large table first (partial, map-side aggregation keyed by the
report's grain) and only then joins the small dimension attributes it needs, so the big side is
never joined row by row with a dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.calendar import date_of_key, is_weekend
from tarmac.functions.rules import classify_by_sets
from tarmac.operators.dimensional import sized_broadcast
from tarmac.plans import rules as R
from tarmac.plans.fact import CAUSE_COLUMNS

DELAYED = R.DELAY_THRESHOLD


def mean(total: Column, count: Column) -> Column:
    """Mean from an exact sum and a count of non-NULL values; NULL when there are none."""
    return F.when(count > 0, total.cast("double") / count)


def year_of(date_sk: Column) -> Column:
    return (date_sk / 10000).cast("int")


def month_of(date_sk: Column) -> Column:
    return ((date_sk / 100).cast("int") % 100).cast("int")


def ontime_by_airline_month(fact: DataFrame, dim_airline: DataFrame) -> DataFrame:
    """Flights, cancellations, diversions, delayed flights, mean arrival delay and on-time
    share per airline and month."""
    arr = F.col("Arrival_Delay")
    g = (
        fact.where(F.col("Date_SK").isNotNull())
        .groupBy("Airline_SK", year_of(F.col("Date_SK")).alias("Year"), month_of(F.col("Date_SK")).alias("Month"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if(F.col("Is_Cancelled")).alias("cancelled"),
            F.count_if(F.col("Is_Diverted")).alias("diverted"),
            F.count_if(arr >= DELAYED).alias("delayed"),
            F.sum(arr).alias("_arr_sum"),
            F.count(arr).alias("_arr_n"),
            F.count_if(arr < DELAYED).alias("_on_time"),
        )
    )
    names = sized_broadcast(dim_airline.select("Airline_SK", "Airline_Name"))
    return g.join(names, "Airline_SK", "left").select(
        "Airline_SK", "Airline_Name", "Year", "Month", "flights", "cancelled", "diverted", "delayed",
        mean(F.col("_arr_sum"), F.col("_arr_n")).alias("avg_arrival_delay"),
        F.when(F.col("_arr_n") > 0, F.col("_on_time") / F.col("_arr_n")).alias("on_time_share"),
    )


def delay_cause_totals(fact: DataFrame) -> DataFrame:
    """Minutes blamed on each delay cause per airline and year."""
    names = {
        "Weather_Delay": "weather_minutes", "Airline_Delay": "airline_minutes",
        "Late_Aircraft_Delay": "late_aircraft_minutes", "Security_Delay": "security_minutes",
        "Air_System_Delay": "air_system_minutes",
    }
    return (
        fact.where(F.col("Date_SK").isNotNull())
        .groupBy("Airline_SK", year_of(F.col("Date_SK")).alias("Year"))
        .agg(
            F.count_if(F.col("Arrival_Delay") >= DELAYED).alias("delayed_flights"),
            *[F.sum(c).cast("decimal(20,2)").alias(names[c]) for c in CAUSE_COLUMNS],
        )
        .select("Airline_SK", "Year", "delayed_flights", *[names[c] for c in
                ("Weather_Delay", "Airline_Delay", "Late_Aircraft_Delay", "Security_Delay", "Air_System_Delay")])
    )


def cancellations_by_reason_month(fact: DataFrame, dim_reason: DataFrame) -> DataFrame:
    """Cancelled flights per month and reason, with their share of the month's flights."""
    g = (
        fact.where(F.col("Date_SK").isNotNull())
        .groupBy(year_of(F.col("Date_SK")).alias("Year"), month_of(F.col("Date_SK")).alias("Month"), "CancelReason_SK")
        .agg(F.count(F.lit(1)).alias("_all"), F.count_if(F.col("Is_Cancelled")).alias("_cancelled"))
    )
    month = Window.partitionBy("Year", "Month")
    g = g.withColumn("_month_total", F.sum("_all").over(month)).where(F.col("_cancelled") > 0)
    reasons = sized_broadcast(dim_reason.select("CancelReason_SK", "Reason_Description"))
    return (
        g.join(reasons, "CancelReason_SK", "left")
        .groupBy("Year", "Month", "Reason_Description")
        .agg(F.sum("_cancelled").alias("cancelled"), F.first("_month_total").alias("_total"))
        .select("Year", "Month", "Reason_Description", F.col("cancelled").cast("bigint"),
                (F.col("cancelled") / F.col("_total")).alias("share"))
    )


def airport_departure_delays(fact: DataFrame, dim_airport: DataFrame) -> DataFrame:
    """Departures, cancellations, mean departure delay and taxi-out per origin airport."""
    dep, taxi = F.col("Departure_Delay"), F.col("Taxi_Out")
    g = fact.groupBy("OriginAirport_SK").agg(
        F.count(F.lit(1)).alias("departures"),
        F.count_if(F.col("Is_Cancelled")).alias("cancelled"),
        F.sum(dep).alias("_dep"), F.count(dep).alias("_dep_n"),
        F.sum(taxi).alias("_taxi"), F.count(taxi).alias("_taxi_n"),
    )
    codes = sized_broadcast(
        dim_airport.select(F.col("Airport_SK").alias("OriginAirport_SK"), "Airport_Code").distinct()
    )
    return g.join(codes, "OriginAirport_SK", "left").select(
        "OriginAirport_SK", "Airport_Code", "departures", "cancelled",
        mean(F.col("_dep"), F.col("_dep_n")).alias("avg_departure_delay"),
        mean(F.col("_taxi"), F.col("_taxi_n")).alias("avg_taxi_out"),
    )


def route_summary(fact: DataFrame) -> DataFrame:
    """Flights, distance range, mean air time and mean arrival delay per airport pair."""
    air, arr = F.col("Air_Time"), F.col("Arrival_Delay")
    return fact.groupBy("OriginAirport_SK", "DestAirport_SK").agg(
        F.count(F.lit(1)).alias("flights"),
        F.min("Distance").alias("min_distance"),
        F.max("Distance").alias("max_distance"),
        mean(F.sum(air), F.count(air)).alias("avg_air_time"),
        mean(F.sum(arr), F.count(arr)).alias("avg_arrival_delay"),
    )


def delay_by_time_of_day_season(fact: DataFrame) -> DataFrame:
    """Flights, mean arrival delay and delayed share per time of day and season."""
    arr = F.col("Arrival_Delay")
    hour = (F.col("Time_SK") / 100).cast("int")
    return (
        fact.where(F.col("Time_SK").isNotNull() & F.col("Date_SK").isNotNull())
        .groupBy(
            classify_by_sets(hour, R.TIME_CATEGORIES, R.TIME_OTHER).alias("Time_Category"),
            classify_by_sets(month_of(F.col("Date_SK")), R.SEASONS, R.SEASON_OTHER).alias("Season"),
        )
        .agg(
            F.count(F.lit(1)).alias("flights"),
            mean(F.sum(arr), F.count(arr)).alias("avg_arrival_delay"),
            F.when(F.count(arr) > 0, F.count_if(arr >= DELAYED) / F.count(arr)).alias("delayed_share"),
        )
    )


def delay_by_aircraft_age(fact: DataFrame, dim_aircraft: DataFrame) -> DataFrame:
    """Flights and mean departure and arrival delays per build-year category."""
    dep, arr = F.col("Departure_Delay"), F.col("Arrival_Delay")
    per_aircraft = fact.groupBy("Aircraft_SK").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(dep).alias("_dep"), F.count(dep).alias("_dep_n"),
        F.sum(arr).alias("_arr"), F.count(arr).alias("_arr_n"),
    )
    cats = sized_broadcast(dim_aircraft.select("Aircraft_SK", "Year_Built_Category").distinct())
    return (
        per_aircraft.join(cats, "Aircraft_SK", "left")
        .groupBy("Year_Built_Category")
        .agg(
            F.sum("_n").cast("bigint").alias("flights"),
            mean(F.sum("_dep"), F.sum("_dep_n")).alias("avg_departure_delay"),
            mean(F.sum("_arr"), F.sum("_arr_n")).alias("avg_arrival_delay"),
        )
    )


def fleet_by_manufacturer(dim_aircraft: DataFrame) -> DataFrame:
    """Distinct aircraft that flew per canonical manufacturer and seat-count category."""
    return (
        dim_aircraft.where(F.col("Tail_Number") != R.UNKNOWN_CODE)
        .groupBy("Manufacturer", "Seat_Count_Category")
        .agg(F.count_distinct("Tail_Number").alias("aircraft"))
    )


def tail_utilization(stg_flights: DataFrame) -> DataFrame:
    """Flights, cancellations, miles, first and last flight date and carriers per tail."""
    dk = F.col("Year") * 10000 + F.col("Month") * 100 + F.col("Day")
    return (
        stg_flights.where(F.col("Tail_Number").isNotNull())
        .groupBy("Tail_Number")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.count_if(F.col("Is_Cancelled")).alias("cancelled"),
            F.coalesce(F.sum(F.col("Distance").cast("bigint")), F.lit(0)).cast("bigint").alias("total_distance"),
            F.min(dk).cast("int").alias("first_date_sk"),
            F.max(dk).cast("int").alias("last_date_sk"),
            F.count_distinct("Airline_Code").alias("airlines"),
        )
    )


def top_delayed_routes(stg_flights: DataFrame, min_flights: int = 30, top: int = 10) -> DataFrame:
    """The ``top`` routes with the highest mean arrival delay among routes with at least
    ``min_flights`` measured flights (a per-task top-k, then a merge of ``top`` rows)."""
    arr = F.col("Arrival_Delay")
    routes = (
        stg_flights.where(F.col("Origin_Airport_Code").isNotNull() & F.col("Dest_Airport_Code").isNotNull() & arr.isNotNull())
        .groupBy("Origin_Airport_Code", "Dest_Airport_Code")
        .agg(F.count(F.lit(1)).alias("measured"), F.sum(arr).alias("_sum"))
        .where(F.col("measured") >= min_flights)
        .withColumn("avg_arrival_delay", F.col("_sum").cast("double") / F.col("measured"))
    )
    order = [F.col("avg_arrival_delay").desc(), F.col("Origin_Airport_Code").asc(), F.col("Dest_Airport_Code").asc()]
    best = routes.orderBy(*order).limit(top)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "Origin_Airport_Code", "Dest_Airport_Code", "measured", "avg_arrival_delay"
    )


def hub_monthly_rank(stg_flights: DataFrame, top: int = 5) -> DataFrame:
    """Each month's busiest origin airports by departures; ties share a rank."""
    counts = (
        stg_flights.where(F.col("Year").isNotNull() & F.col("Month").isNotNull() & F.col("Origin_Airport_Code").isNotNull())
        .groupBy("Year", "Month", "Origin_Airport_Code")
        .agg(F.count(F.lit(1)).alias("departures"))
    )
    w = Window.partitionBy("Year", "Month").orderBy(F.col("departures").desc())
    return counts.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= top)


def weekend_vs_weekday(fact: DataFrame) -> DataFrame:
    """Flights, cancellation share and mean arrival delay on weekend days and weekdays (by the
    calendar, whatever the delivered weekday says)."""
    arr = F.col("Arrival_Delay")
    per_day = fact.where(F.col("Date_SK").isNotNull()).groupBy("Date_SK").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("Is_Cancelled")).alias("_c"),
        F.sum(arr).alias("_s"), F.count(arr).alias("_k"),
    )
    return (
        per_day.groupBy(is_weekend(date_of_key(F.col("Date_SK"))).alias("Is_Weekend"))
        .agg(F.sum("_n").alias("flights"), F.sum("_c").alias("_c"), F.sum("_s").alias("_s"), F.sum("_k").alias("_k"))
        .select(
            F.col("Is_Weekend").cast("int"), F.col("flights").cast("bigint"),
            (F.col("_c") / F.col("flights")).alias("cancelled_share"),
            mean(F.col("_s"), F.col("_k")).alias("avg_arrival_delay"),
        )
    )


def carrier_type_summary(fact: DataFrame, dim_airline: DataFrame) -> DataFrame:
    """Flights, cancellations and mean arrival delay per carrier type (Unknown for carriers
    missing from the seed)."""
    arr = F.col("Arrival_Delay")
    per_airline = fact.groupBy("Airline_SK").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("Is_Cancelled")).alias("_c"),
        F.sum(arr).alias("_s"), F.count(arr).alias("_k"),
    )
    types = sized_broadcast(dim_airline.select("Airline_SK", "Carrier_Type"))
    return (
        per_airline.join(types, "Airline_SK", "left")
        .groupBy(F.coalesce(F.col("Carrier_Type"), F.lit(R.UNKNOWN_TEXT)).alias("Carrier_Type"))
        .agg(
            F.sum("_n").cast("bigint").alias("flights"),
            F.sum("_c").cast("bigint").alias("cancelled"),
            mean(F.sum("_s"), F.sum("_k")).alias("avg_arrival_delay"),
        )
    )


def approx_delay_quantiles(stg_flights: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of arrival delay per carrier code.

    ``percentile_approx`` keeps a mergeable quantile sketch per group (partial aggregation), with
    rank error about ``1 / accuracy`` of the group size.
    """
    arr = F.col("Arrival_Delay").cast("double")
    return (
        stg_flights.where(F.col("Airline_Code").isNotNull() & F.col("Arrival_Delay").isNotNull())
        .groupBy("Airline_Code")
        .agg(
            F.count(F.lit(1)).alias("measured"),
            F.percentile_approx(arr, 0.5, accuracy).alias("p50"),
            F.percentile_approx(arr, 0.9, accuracy).alias("p90"),
        )
    )


def approx_distinct_tails(stg_flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct tails per carrier and month (HyperLogLog++, mergeable per task)."""
    return (
        stg_flights.where(
            F.col("Airline_Code").isNotNull() & F.col("Tail_Number").isNotNull()
            & F.col("Year").isNotNull() & F.col("Month").isNotNull()
        )
        .groupBy("Airline_Code", "Year", "Month")
        .agg(F.count(F.lit(1)).alias("flights"), F.approx_count_distinct("Tail_Number", rsd).alias("tails"))
    )


# Columns that identify one flown leg of an aircraft when looking for rotations.
ROTATION_LEG = ("Tail_Number", "Year", "Month", "Day", "Scheduled_Hour", "Scheduled_Minute", "Airline_Code",
                "Flight_Number", "Origin_Airport_Code", "Dest_Airport_Code", "Arrival_Delay", "Departure_Delay")


def reactionary_delays(stg_flights: DataFrame) -> DataFrame:
    """Knock-on delay per carrier and month: how often an aircraft that arrives late leaves late
    again on its next leg of the same day.

    A rotation is two consecutive legs of one tail on one day, ordered by scheduled departure
    (then carrier, flight number and airports), where the first leg's destination is the second
    leg's origin and neither leg was cancelled or diverted. Repeated copies of a leg count once;
    legs without a tail are not part of any rotation. Counted on the carrier of the second leg:
    rotations, rotations after a late inbound (arrival delay of 15 minutes or more), those that
    then also departed 15 minutes or more late, that share, and the mean departure delay after a
    late and after an on-time inbound.

    The legs are hash-partitioned once by tail and day; that one exchange serves both the
    de-duplication and the ordered window, and a busy tail is spread over its days.
    """
    day = ["Tail_Number", "Year", "Month", "Day"]
    legs = (
        stg_flights.where(F.col("Tail_Number").isNotNull() & ~F.col("Is_Cancelled") & ~F.col("Is_Diverted"))
        .select(*ROTATION_LEG)
        .repartition(*day)
        .distinct()
    )
    order = Window.partitionBy(*day).orderBy(
        F.col("Scheduled_Hour").asc_nulls_first(), F.col("Scheduled_Minute").asc_nulls_first(),
        F.col("Airline_Code").asc_nulls_first(), F.col("Flight_Number").asc_nulls_first(),
        F.col("Origin_Airport_Code").asc_nulls_first(), F.col("Dest_Airport_Code").asc_nulls_first(),
        F.col("Arrival_Delay").asc_nulls_first(), F.col("Departure_Delay").asc_nulls_first(),
    )
    paired = legs.select(
        "Airline_Code", "Year", "Month", "Origin_Airport_Code", "Departure_Delay",
        F.lag("Dest_Airport_Code").over(order).alias("_prev_dest"),
        F.lag("Arrival_Delay").over(order).alias("_prev_arrival"),
    )
    rotations = paired.where(F.col("_prev_dest") == F.col("Origin_Airport_Code"))
    late_in = F.col("_prev_arrival") >= DELAYED
    on_time_in = F.col("_prev_arrival") < DELAYED
    dep = F.col("Departure_Delay")
    g = rotations.groupBy("Airline_Code", "Year", "Month").agg(
        F.count(F.lit(1)).alias("rotations"),
        F.count_if(late_in).alias("late_inbound"),
        F.count_if(late_in & (dep >= DELAYED)).alias("late_inbound_late_outbound"),
        F.sum(F.when(late_in, dep)).alias("_late_sum"),
        F.count(F.when(late_in, dep)).alias("_late_n"),
        F.sum(F.when(on_time_in, dep)).alias("_ok_sum"),
        F.count(F.when(on_time_in, dep)).alias("_ok_n"),
    )
    return g.select(
        "Airline_Code", "Year", "Month", "rotations", "late_inbound", "late_inbound_late_outbound",
        F.when(F.col("late_inbound") > 0, F.col("late_inbound_late_outbound") / F.col("late_inbound"))
        .alias("propagation_share"),
        mean(F.col("_late_sum"), F.col("_late_n")).alias("avg_departure_delay_after_late_inbound"),
        mean(F.col("_ok_sum"), F.col("_ok_n")).alias("avg_departure_delay_after_on_time_inbound"),
    )


def route_carrier_share(stg_flights: DataFrame) -> DataFrame:
    """Each carrier's share of the flights, and of the delayed flights (arrival 15 minutes or
    more late), on every airport pair per month.

    The flights are aggregated (map-side first) to one row per route, month and carrier before
    the route totals are taken over a window, so the window sees at most one row per carrier
    and a busy route costs no more than a quiet one.
    """
    route = ["Origin_Airport_Code", "Dest_Airport_Code", "Year", "Month"]
    g = stg_flights.groupBy(*route, "Airline_Code").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("Arrival_Delay") >= DELAYED).alias("delayed"),
    )
    w = Window.partitionBy(*route)
    route_flights = F.sum("flights").over(w)
    route_delayed = F.sum("delayed").over(w)
    return g.select(
        *route, "Airline_Code", "flights", "delayed",
        (F.col("flights") / route_flights).alias("flight_share"),
        F.when(route_delayed > 0, F.col("delayed") / route_delayed).alias("delayed_share"),
    )
