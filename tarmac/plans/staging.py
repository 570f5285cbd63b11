"""Staging: typed, cleaned tables built from the raw loads (one projection each, plus the
top-1 of the open aircraft database)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.calendar import safe_year
from tarmac.functions.numbers import null_if_sentinel, split_hhmm, to_decimal, to_flag
from tarmac.functions.text import clean_tail_number, clean_text, ensure_prefix, fit_width, registration_key
from tarmac.operators.dimensional import latest_per_key, sized_broadcast
from tarmac.plans.rules import PLACEHOLDER_REGISTRATIONS

STG_FLIGHT_COLUMNS = (
    "Year", "Month", "Day", "Day_Of_Week", "Airline_Code", "Flight_Number", "Tail_Number",
    "Origin_Airport_Code", "Dest_Airport_Code", "Scheduled_Hour", "Scheduled_Minute", "Distance",
    "Air_Time", "Taxi_Out", "Taxi_In", "Arrival_Delay", "Departure_Delay", "Is_Cancelled",
    "Is_Diverted", "Cancellation_Reason_Code", "Air_System_Delay", "Security_Delay",
    "Airline_Delay", "Late_Aircraft_Delay", "Weather_Delay",
)


def stage_flight_columns(raw: DataFrame) -> list[Column]:
    """The 25 typed columns of a staged flight, from a raw flight row."""
    hour, minute = split_hhmm(F.col("SCHEDULED_DEPARTURE"))
    return [
        F.col("YEAR").cast("int").alias("Year"),
        F.col("MONTH").cast("int").alias("Month"),
        F.col("DAY").cast("int").alias("Day"),
        F.col("DAY_OF_WEEK").cast("int").alias("Day_Of_Week"),
        fit_width(clean_text(F.col("AIRLINE")), 2).alias("Airline_Code"),
        fit_width(F.col("FLIGHT_NUMBER").cast("string"), 10).alias("Flight_Number"),
        clean_tail_number(F.col("TAIL_NUMBER")).alias("Tail_Number"),
        fit_width(clean_text(F.col("ORIGIN_AIRPORT")), 5).alias("Origin_Airport_Code"),
        fit_width(clean_text(F.col("DESTINATION_AIRPORT")), 5).alias("Dest_Airport_Code"),
        hour.alias("Scheduled_Hour"),
        minute.alias("Scheduled_Minute"),
        F.col("DISTANCE").cast("int").alias("Distance"),
        to_decimal(F.col("AIR_TIME")).alias("Air_Time"),
        to_decimal(F.col("TAXI_OUT")).alias("Taxi_Out"),
        to_decimal(F.col("TAXI_IN")).alias("Taxi_In"),
        to_decimal(F.col("ARRIVAL_DELAY")).alias("Arrival_Delay"),
        to_decimal(F.col("DEPARTURE_DELAY")).alias("Departure_Delay"),
        to_flag(F.col("CANCELLED")).alias("Is_Cancelled"),
        to_flag(F.col("DIVERTED")).alias("Is_Diverted"),
        fit_width(clean_text(F.col("CANCELLATION_REASON")), 1).alias("Cancellation_Reason_Code"),
        to_decimal(F.col("AIR_SYSTEM_DELAY")).alias("Air_System_Delay"),
        to_decimal(F.col("SECURITY_DELAY")).alias("Security_Delay"),
        to_decimal(F.col("AIRLINE_DELAY")).alias("Airline_Delay"),
        to_decimal(F.col("LATE_AIRCRAFT_DELAY")).alias("Late_Aircraft_Delay"),
        to_decimal(F.col("WEATHER_DELAY")).alias("Weather_Delay"),
    ]


def stg_flights(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type every raw flight row; no filter, no de-duplication. Codes are trimmed and cut but
    keep their case; the tail number is normalised. ``keep`` carries extra raw columns along."""
    return raw.select(*stage_flight_columns(raw), *[F.col(k) for k in keep])


def stg_airports(raw: DataFrame) -> DataFrame:
    """Trim and cut the airport columns; rows without a code are dropped, repeats kept."""
    return raw.where(F.col("IATA_CODE").isNotNull()).select(
        fit_width(clean_text(F.col("IATA_CODE")), 3).alias("IATA_Code"),
        fit_width(clean_text(F.col("AIRPORT")), 80).alias("Airport_Name"),
        fit_width(clean_text(F.col("CITY")), 40).alias("City"),
        fit_width(clean_text(F.col("STATE")), 2).alias("State"),
        fit_width(clean_text(F.col("COUNTRY")), 3).alias("Country"),
    )


def canonical_maker(df: DataFrame, name_col: str, out_col: str, mapping: DataFrame | None,
                    width: int = 30) -> DataFrame:
    """Replace a raw maker name by its canonical name.

    The lookup text is ``upper(trim(name))``; the mapping's non-empty ``MFR_CLEAN`` for that
    ``MFR_RAW`` wins, else the lookup text itself; then the result is cut to ``width``. Without
    a mapping the lookup text is kept. NULL stays NULL.
    """
    m = F.upper(F.trim(F.col(name_col)))
    if mapping is None:
        return df.withColumn(out_col, fit_width(m, width))
    side = mapping.select(F.col("MFR_RAW").alias("_mfr_raw"), F.nullif(F.col("MFR_CLEAN"), F.lit("")).alias("_mfr_clean"))
    side = sized_broadcast(side)
    joined = df.withColumn("_mfr_key", m).join(side, F.col("_mfr_key") == F.col("_mfr_raw"), "left")
    return joined.withColumn(out_col, fit_width(F.coalesce(F.col("_mfr_clean"), F.col("_mfr_key")), width)).drop(
        "_mfr_key", "_mfr_raw", "_mfr_clean"
    )


def stg_aircraft_faa(raw: DataFrame, mapping: DataFrame | None = None) -> DataFrame:
    """National registry rows with a registration, cleaned; repeated registrations are kept.

    The tail is ``N`` + upper-trimmed number cut to 10; 0 seats become NULL (negatives stay).
    """
    base = raw.where(F.col("N_NUMBER").isNotNull()).select(
        fit_width(ensure_prefix(F.upper(F.trim(F.col("N_NUMBER"))), "N"), 10).alias("Tail_Number"),
        F.col("MFR"),
        fit_width(F.upper(F.trim(F.col("MODEL"))), 20).alias("Model"),
        F.col("TYPE_ENG").cast("int").alias("Engine_Type"),
        null_if_sentinel(F.col("NO_SEATS").cast("int"), 0).alias("Seat_Count"),
        F.upper(F.trim(F.col("AC_WEIGHT"))).alias("Weight_Class"),
    )
    out = canonical_maker(base, "MFR", "Manufacturer", mapping)
    return out.select("Tail_Number", "Manufacturer", "Model", "Engine_Type", "Seat_Count", "Weight_Class")


def us_registrations(raw: DataFrame) -> DataFrame:
    """Open-database rows with a US registration: starts with N (ignoring leading spaces and
    case), is no placeholder, carries no ``+``. Adds the registration key ``_reg_key``."""
    r = F.col("registration")
    cond = (
        r.isNotNull()
        & F.upper(F.ltrim(r)).startswith("N")
        & ~F.upper(F.trim(r)).isin(list(PLACEHOLDER_REGISTRATIONS))
        & ~r.contains("+")
    )
    return raw.where(cond).withColumn("_reg_key", registration_key(r))


def latest_registration_order() -> list[Column]:
    """Greatest build text first (NULL last), then the smallest registration, maker name, maker
    code and model (NULL last) -- a total order on distinct records."""
    return [
        F.col("built").desc_nulls_last(),
        F.col("registration").asc_nulls_last(),
        F.col("manufacturername").asc_nulls_last(),
        F.col("manufacturericao").asc_nulls_last(),
        F.col("model").asc_nulls_last(),
    ]


def stg_aircraft_db(raw: DataFrame, mapping: DataFrame | None = None) -> DataFrame:
    """One latest open-database record per US registration key, with canonical maker and
    build year."""
    latest = latest_per_key(us_registrations(raw), "_reg_key", latest_registration_order())
    base = latest.select(
        fit_width(F.col("_reg_key"), 10).alias("Tail_Number"),
        F.coalesce(F.col("manufacturername"), F.col("manufacturericao")).alias("_maker"),
        fit_width(F.upper(F.trim(F.col("model"))), 20).alias("Model"),
        safe_year(F.col("built")).alias("Year_Built"),
    )
    out = canonical_maker(base, "_maker", "Manufacturer", mapping)
    return out.select("Tail_Number", "Manufacturer", "Model", "Year_Built")
