"""A small, invented set of delivered tables that passes all 40 data tests, and ways to plant
one fault at a time. All rows are made up for the tests."""

from __future__ import annotations

import datetime
import os
import tempfile

FLIGHT_FIELDS = (
    "YEAR MONTH DAY DAY_OF_WEEK AIRLINE FLIGHT_NUMBER TAIL_NUMBER ORIGIN_AIRPORT DESTINATION_AIRPORT "
    "SCHEDULED_DEPARTURE DEPARTURE_DELAY TAXI_OUT AIR_TIME DISTANCE TAXI_IN ARRIVAL_DELAY DIVERTED CANCELLED "
    "CANCELLATION_REASON AIR_SYSTEM_DELAY SECURITY_DELAY AIRLINE_DELAY LATE_AIRCRAFT_DELAY WEATHER_DELAY"
).split()
EXTRA_FLIGHT_FIELDS = ("DEPARTURE_TIME", "WHEELS_OFF", "SCHEDULED_TIME", "ELAPSED_TIME", "WHEELS_ON",
                       "SCHEDULED_ARRIVAL", "ARRIVAL_TIME")

# Five invented flight records (text as delivered; '' is an empty field).
FLIGHTS = [
    "2015,1,1,4,AA,0098,N101,ATL,SEA,0005,-3,12,280,2182,5,14,0,0,,,,,,",
    "2015,1,3,6,AA,7,102,SEA,ATL,0500,20,15,260,2182,6,15,0,0,,1,0,10,4,0",
    "2015,4,6,1,WN,310,,ATL,SEA,1200,9,11,,2182,,,0,1,B,,,,,",
    "2015,7,5,7,WN,44,N103,SEA,ATL,1700,2,14,100,2182,8,90,1,0,,,,,,",
    "2015,10,15,4,AA,5,N999,10397,SEA,2400,0,10,275,2182,4,-8,0,0,,,,,,",
]

AIRPORTS = [
    ("ATL", "Atlanta Field", "Atlanta", "GA", "USA"),
    ("SEA", " Seattle Field ", "Seattle", "WA", "USA"),
    ("BOI", "Boise Field, North", "Boise", "ID", "USA"),
    ("", "No Code", "Nowhere", "XX", "USA"),
]

FAA = [
    ("101", "The Boeing Company", "737-800", "5", "CLASS 3", "250"),
    ("102", "Hawker Beechcraft Corp", "b300", "9", "CLASS 2", "0"),
    ("555", "Cessna", "172", "1", "CLASS 1", "4"),
]

CATALOG = [
    ("N101", "AIRBUS", "Airbus", "A320", "1999-01-01"),
    ("N-101", "AIRBUS", "Airbus", "A321", "2000-01-01"),
    ("N103", "EMBRAER", "", "e175", "0001-01-01"),
    ("NGND", "", "", "", ""),
    ("N1+2", "", "", "", ""),
    ("D-ABCD", "AIRBUS", "Airbus", "A319", "2016-01-01"),
]

AIRLINES = [("AA", "American Airlines Inc."), ("WN", "Southwest Airlines Co."), ("HA", "Hawaiian Airlines Inc.")]


def _blank_to_null(v: str | None) -> str | None:
    return None if v == "" else v


def flight_rows(lines=FLIGHTS, files=None):
    rows = []
    for i, line in enumerate(lines):
        values = [_blank_to_null(v) for v in line.split(",")]
        rec = dict(zip(FLIGHT_FIELDS, values))
        for f in EXTRA_FLIGHT_FIELDS:
            rec[f] = None
        name, at = (files[i] if files else ("ontime/feed00/20150102.csv", datetime.datetime(2015, 1, 2, 4, 0, 0)))
        rec["source_file"] = name
        rec["received_at"] = at
        rows.append(rec)
    return rows


def write_tables(spark, flights=None, airports=AIRPORTS, faa=FAA, catalog=CATALOG, airlines=AIRLINES, root=None):
    """Write the delivered tables as Parquet into a new folder and return it."""
    root = root or tempfile.mkdtemp(prefix="run-small-")
    flights = flights if flights is not None else flight_rows()
    cols = list(FLIGHT_FIELDS) + list(EXTRA_FLIGHT_FIELDS)
    schema = ", ".join(f"`{c}` string" for c in cols) + ", source_file string, received_at timestamp"
    spark.createDataFrame([tuple(r[c] for c in cols) + (r["source_file"], r["received_at"]) for r in flights],
                          schema).write.parquet(os.path.join(root, "flight_records.parquet"))
    spark.createDataFrame(
        [tuple(_blank_to_null(v) for v in a) + (None, None) for a in airports],
        "IATA_CODE string, AIRPORT string, CITY string, STATE string, COUNTRY string, LATITUDE string, LONGITUDE string",
    ).write.parquet(os.path.join(root, "airport_list.parquet"))
    spark.createDataFrame(
        [(f[0], f"S{i}", f[1], f[2], f[3], f[4], f[5], None) for i, f in enumerate(faa)],
        "N_NUMBER string, SERIAL_NUMBER string, MFR string, MODEL string, TYPE_ENG string, AC_WEIGHT string, "
        "NO_SEATS string, YEAR_MFR string",
    ).write.parquet(os.path.join(root, "faa_aircraft.parquet"))
    spark.createDataFrame(
        [(f"{i:06x}",) + tuple(_blank_to_null(v) for v in c) for i, c in enumerate(catalog)],
        "icao24 string, registration string, manufacturericao string, manufacturername string, model string, built string",
    ).write.parquet(os.path.join(root, "aircraft_catalog.parquet"))
    spark.createDataFrame(airlines, "IATA_CODE string, AIRLINE string").write.parquet(os.path.join(root, "airline_seed.parquet"))
    return root


def with_field(line: str, field: str, value: str) -> str:
    values = line.split(",")
    values[FLIGHT_FIELDS.index(field)] = value
    return ",".join(values)
