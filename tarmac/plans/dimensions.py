"""The six dimensions of the airline warehouse, rebuilt in full from staging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.calendar import calendar_attributes, date_from_parts, date_key, time_key
from tarmac.functions.keys import guid, guid_text, surrogate_key
from tarmac.functions.rules import band_lower, band_ranges, classify_by_sets, decode_codes, survive
from tarmac.operators.dimensional import distinct_members, keep_active, with_unknown_member
from tarmac.plans import rules as R

UNKNOWN_SK_TEXT = guid_text(R.UNKNOWN_CODE)


def season_of_month(m) -> F.Column:
    return classify_by_sets(m, R.SEASONS, R.SEASON_OTHER)


def time_category_of_hour(h) -> F.Column:
    return classify_by_sets(h, R.TIME_CATEGORIES, R.TIME_OTHER)


def dim_airport(stg_airports: DataFrame) -> DataFrame:
    """Every staged airport (flown to or not, repeats kept) plus the unknown member."""
    dim = stg_airports.select(
        guid(F.col("IATA_Code")).alias("Airport_SK"),
        F.col("IATA_Code").alias("Airport_Code"),
        "Airport_Name", "City", "State", "Country",
    )
    return with_unknown_member(dim, {
        "Airport_SK": UNKNOWN_SK_TEXT, "Airport_Code": R.UNKNOWN_CODE,
        "Airport_Name": R.UNKNOWN_TEXT, "City": R.UNKNOWN_TEXT, "State": R.UNKNOWN_TEXT,
        "Country": R.UNKNOWN_TEXT,
    })


def dim_airline(seed: DataFrame, stg_flights: DataFrame) -> DataFrame:
    """Seed carriers that flew (exact code match), with carrier type, plus the unknown member."""
    flown = keep_active(seed, stg_flights, "IATA_CODE", "Airline_Code")
    dim = flown.select(
        guid(F.col("IATA_CODE")).alias("Airline_SK"),
        F.col("IATA_CODE").alias("Airline_Code"),
        F.col("AIRLINE").alias("Airline_Name"),
        classify_by_sets(F.col("AIRLINE"), R.CARRIER_TYPES, R.CARRIER_OTHER).alias("Carrier_Type"),
    )
    return with_unknown_member(dim, {
        "Airline_SK": UNKNOWN_SK_TEXT, "Airline_Code": R.UNKNOWN_CODE,
        "Airline_Name": R.UNKNOWN_TEXT, "Carrier_Type": R.UNKNOWN_TEXT,
    })


def dim_aircraft(stg_faa: DataFrame, stg_db: DataFrame, stg_flights: DataFrame) -> DataFrame:
    """Both registries merged by tail (full outer join; repeated registry tails repeat rows),
    limited to tails that flew, with decoded attributes, plus the unknown member.

    Both inputs are semi-joined with the flown tails before the full join: a merged row is kept
    exactly when its tail flew, so filtering each side first gives the same rows and shuffles
    far less.
    """
    faa = keep_active(stg_faa, stg_flights, "Tail_Number", "Tail_Number")
    db = keep_active(stg_db, stg_flights, "Tail_Number", "Tail_Number")
    f = faa.select(*[F.col(c).alias(f"f_{c}") for c in faa.columns])
    d = db.select(*[F.col(c).alias(f"d_{c}") for c in db.columns])
    merged = f.join(d, F.col("f_Tail_Number") == F.col("d_Tail_Number"), "full_outer")
    tail = F.coalesce(F.col("f_Tail_Number"), F.col("d_Tail_Number"))
    year = F.col("d_Year_Built")
    seats = F.col("f_Seat_Count")
    dim = merged.select(
        guid(tail).alias("Aircraft_SK"),
        tail.alias("Tail_Number"),
        survive(F.col("f_Manufacturer"), F.col("d_Manufacturer"), default=R.UNKNOWN_TEXT).alias("Manufacturer"),
        survive(F.col("f_Model"), F.col("d_Model"), default=R.UNKNOWN_TEXT).alias("Model"),
        year.alias("Year_Built"),
        seats.alias("Seat_Count"),
        decode_codes(F.col("f_Engine_Type"), R.ENGINE_TYPES, R.UNKNOWN_TEXT).alias("Engine_Type"),
        decode_codes(F.col("f_Weight_Class"), R.WEIGHT_CLASSES, R.UNKNOWN_TEXT).alias("Weight_Class"),
        band_lower(year, R.YEAR_BUILT_BANDS, R.YEAR_BUILT_TOP, R.UNKNOWN_TEXT).alias("Year_Built_Category"),
        band_ranges(seats, R.SEAT_BANDS, R.SEAT_TOP, R.UNKNOWN_TEXT, unknown_values=(0,)).alias("Seat_Count_Category"),
    )
    return with_unknown_member(dim, {
        "Aircraft_SK": UNKNOWN_SK_TEXT, "Tail_Number": R.UNKNOWN_CODE,
        "Manufacturer": R.UNKNOWN_TEXT, "Model": R.UNKNOWN_TEXT,
        "Engine_Type": R.UNKNOWN_TEXT, "Weight_Class": R.UNKNOWN_TEXT,
        "Year_Built_Category": R.UNKNOWN_TEXT, "Seat_Count_Category": R.UNKNOWN_TEXT,
    })


def dim_cancellation_reason(stg_flights: DataFrame) -> DataFrame:
    """Observed reason codes, NULL (not cancelled) included; codes compare exactly."""
    codes = distinct_members(stg_flights, ["Cancellation_Reason_Code"], keep_null=True)
    code = F.col("Cancellation_Reason_Code")
    return codes.select(
        surrogate_key(code, R.NOT_CANCELLED_TOKEN).alias("CancelReason_SK"),
        code.alias("Reason_Code"),
        decode_codes(code, R.CANCELLATION_REASONS, R.UNKNOWN_TEXT, R.NOT_CANCELLED_LABEL).alias("Reason_Description"),
    )


def dim_date(stg_flights: DataFrame) -> DataFrame:
    """Observed dates only (no calendar spine). A date seen with two weekdays gives two equal
    rows. An impossible date fails the build."""
    dates = distinct_members(stg_flights.where(
        F.col("Year").isNotNull() & F.col("Month").isNotNull() & F.col("Day").isNotNull()
    ), ["Year", "Month", "Day", "Day_Of_Week"], keep_null=True)
    d = date_from_parts(F.col("Year"), F.col("Month"), F.col("Day"))
    attrs = calendar_attributes(d)
    return dates.select(
        date_key(F.col("Year"), F.col("Month"), F.col("Day")).alias("Date_SK"),
        F.col("Year"),
        attrs["Month_Name"].alias("Month_Name"),
        F.col("Day"),
        attrs["Quarter"].alias("Quarter"),
        attrs["Day_Name"].alias("Day_Name"),
        attrs["Is_Weekend"].alias("Is_Weekend"),
        season_of_month(F.col("Month")).alias("Season"),
    )


def dim_time(stg_flights: DataFrame) -> DataFrame:
    """Observed scheduled (hour, minute) pairs with their time of day."""
    times = distinct_members(stg_flights, ["Scheduled_Hour", "Scheduled_Minute"])
    return times.select(
        time_key(F.col("Scheduled_Hour"), F.col("Scheduled_Minute")).alias("Time_SK"),
        F.col("Scheduled_Hour").alias("Hour"),
        F.col("Scheduled_Minute").alias("Minute"),
        time_category_of_hour(F.col("Scheduled_Hour")).alias("Time_Category"),
    )
