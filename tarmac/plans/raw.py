"""Raw loads: named columns of each delivered table, missing-value tokens nulled, numbers typed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators.dimensional import balanced
from tarmac.sources.readers import load_seed, normalize_raw, read_table_columns
from tarmac.sources.sinks import Warehouse

# The 24 on-time columns kept from each flight record, with their loaded types, in load order.
FLIGHT_COLUMNS = {
    "YEAR": "int", "MONTH": "int", "DAY": "int", "DAY_OF_WEEK": "int",
    "AIRLINE": "string", "FLIGHT_NUMBER": "int", "TAIL_NUMBER": "string",
    "ORIGIN_AIRPORT": "string", "DESTINATION_AIRPORT": "string", "SCHEDULED_DEPARTURE": "int",
    "DEPARTURE_DELAY": "double", "TAXI_OUT": "double", "AIR_TIME": "double", "DISTANCE": "int",
    "TAXI_IN": "double", "ARRIVAL_DELAY": "double", "DIVERTED": "int", "CANCELLED": "int",
    "CANCELLATION_REASON": "string", "AIR_SYSTEM_DELAY": "double", "SECURITY_DELAY": "double",
    "AIRLINE_DELAY": "double", "LATE_AIRCRAFT_DELAY": "double", "WEATHER_DELAY": "double",
}
NUMERIC_FLIGHT_COLUMNS = [c for c, t in FLIGHT_COLUMNS.items() if t != "string"]

# Columns that spread the records of a small delivery evenly.
SPREAD_BY = ("DAY", "FLIGHT_NUMBER", "SCHEDULED_DEPARTURE")

AIRPORT_COLUMNS = {c: "string" for c in ("IATA_CODE", "AIRPORT", "CITY", "STATE", "COUNTRY")}

FAA_COLUMNS = {
    "N_NUMBER": "string", "MFR": "string", "MODEL": "string", "TYPE_ENG": "int",
    "AC_WEIGHT": "string", "NO_SEATS": "int",
}

CATALOG_COLUMNS = {c: "string" for c in ("registration", "manufacturericao", "manufacturername", "model", "built")}

SEED_COLUMNS = ("IATA_CODE", "AIRLINE")

# Delivery metadata carried next to each flight record.
DELIVERY_COLUMNS = ("source_file", "received_at")

# Input table names in a source folder.
FLIGHT_RECORDS = "flight_records"
AIRPORT_LIST = "airport_list"
AIRLINE_SEED = "airline_seed"
FAA_AIRCRAFT = "faa_aircraft"
AIRCRAFT_CATALOG = "aircraft_catalog"


def source_path(source_dir: str, table: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{table}.{fmt}"


def read_flight_records(spark: SparkSession, source_dir: str, with_delivery: bool = False,
                        fmt: str = "parquet") -> DataFrame:
    cols = list(FLIGHT_COLUMNS) + (list(DELIVERY_COLUMNS) if with_delivery else [])
    return read_table_columns(spark, source_path(source_dir, FLIGHT_RECORDS, fmt), cols, fmt)


def load_raw_flights(spark: SparkSession, source_dir: str, with_delivery: bool = False, fmt: str = "parquet") -> DataFrame:
    """Raw flights: every record, the 24 on-time columns typed (delivery columns on request).

    Records of a small, unsplittable delivery are spread over all cores before typing.
    """
    records = balanced(read_flight_records(spark, source_dir, with_delivery, fmt), SPREAD_BY)
    return normalize_raw(records, FLIGHT_COLUMNS, keep=DELIVERY_COLUMNS if with_delivery else ())


def load_raw_airports(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Raw airports: five named columns, tokens nulled, text kept as delivered."""
    df = read_table_columns(spark, source_path(source_dir, AIRPORT_LIST, fmt), list(AIRPORT_COLUMNS), fmt)
    return normalize_raw(df, AIRPORT_COLUMNS)


def load_raw_aircraft_faa(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Raw national registry: six named columns; engine and seat codes typed."""
    df = read_table_columns(spark, source_path(source_dir, FAA_AIRCRAFT, fmt), list(FAA_COLUMNS), fmt)
    return normalize_raw(df, FAA_COLUMNS)


def load_raw_aircraft_db(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Raw open aircraft database: five named columns, tokens nulled, build date kept as text."""
    df = read_table_columns(spark, source_path(source_dir, AIRCRAFT_CATALOG, fmt), list(CATALOG_COLUMNS), fmt)
    return normalize_raw(df, CATALOG_COLUMNS)


def load_airline_seed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airlines seed: carrier code and full name; an empty field is NULL."""
    return load_seed(spark, source_path(source_dir, AIRLINE_SEED), SEED_COLUMNS, fmt="parquet")


def load_csv_deliveries(spark: SparkSession, source_dir: str, target: Warehouse) -> DataFrame:
    """Replace the four raw tables in ``target`` from CSV deliveries and return the flights.

    ``source_dir`` holds, for each table, ``<table>.csv``: a file or a folder of files. They load as the
    Parquet tables do; text in a numeric column that is neither missing nor a number fails the load.
    """
    target.materialize(load_raw_airports(spark, source_dir, "csv"), "raw.Raw_Airports")
    target.materialize(load_raw_aircraft_faa(spark, source_dir, "csv"), "raw.Raw_Aircraft_FAA")
    target.materialize(load_raw_aircraft_db(spark, source_dir, "csv"), "raw.Raw_Aircraft_DB")
    return target.materialize(load_raw_flights(spark, source_dir, fmt="csv"), "raw.Raw_Flights")
