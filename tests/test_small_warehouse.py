"""The whole warehouse on a handful of invented rows: row counts, keys, decoded attributes,
all 40 tests passing, and each planted fault caught by its test."""

import pytest
from pyspark.sql import functions as F

from small_warehouse import CATALOG, FAA, FLIGHTS, flight_rows, with_field, write_tables
from tarmac.plans import checks as C
from tarmac.plans.build import build_warehouse
from tarmac.plans.maker_mapping import build_maker_mapping
from tarmac.plans.warehouse import FlightWarehouse


@pytest.fixture(scope="module")
def small(spark):
    return FlightWarehouse(spark, write_tables(spark))


def failures(w: FlightWarehouse) -> dict:
    tables = w.dimensions(with_makers=False)
    tables[C.FACT] = w.fact_flights
    return {r["test_name"]: r["failures"] for r in C.count_failures(C.declared_tests(), tables).collect()}


def test_row_counts(small):
    counts = {
        "stg_flights": 5, "stg_airports": 3, "stg_aircraft_faa": 3, "stg_aircraft_db": 2, "dim_airport": 4,
        "dim_airline": 3, "dim_aircraft": 4, "dim_cancellation_reason": 2, "dim_date": 5, "dim_time": 5,
        "fact_flights": 5,
    }
    assert {k: getattr(small, k).count() for k in counts} == counts


def test_mapping(small):
    m = {r["MFR_RAW"]: r["MFR_CLEAN"] for r in small.mapping.collect()}
    assert m == {"THE BOEING COMPANY": "BOEING", "HAWKER BEECHCRAFT CORP": "BEECH", "CESSNA": "CESSNA",
                 "AIRBUS": "AIRBUS", "EMBRAER": "EMBRAER"}


def test_aircraft_dimension(small):
    rows = {r["Tail_Number"]: r for r in small.dim_aircraft.collect()}
    got = {t: (r["Manufacturer"], r["Model"], r["Year_Built"], r["Seat_Count"], r["Engine_Type"], r["Weight_Class"],
               r["Year_Built_Category"], r["Seat_Count_Category"]) for t, r in rows.items()}
    assert got == {
        "N101": ("BOEING", "737-800", 2000, 250, "Turbo-fan", "20,000+ lbs", "Modern (2000-2015)", "Narrowbody (100-250 seats)"),
        "N102": ("BEECH", "B300", None, None, "Unknown", "12,500 - 19,999 lbs", "Unknown", "Unknown"),
        "N103": ("EMBRAER", "E175", None, None, "Unknown", "Unknown", "Unknown", "Unknown"),
        "UNKNOWN": ("Unknown", "Unknown", None, None, "Unknown", "Unknown", "Unknown", "Unknown"),
    }


def test_fact_rows(small):
    unknown = "10036B69-E773-F24B-CB98-E5EF201D4AA3"
    fact = {r["Flight_Business_Key"]: r for r in small.fact_flights.collect()}
    assert set(fact) == {"20150101_0005_AA_98_ATL_SEA", "20150103_0500_AA_7_SEA_ATL", "20150406_1200_WN_310_ATL_SEA",
                         "20150705_1700_WN_44_SEA_ATL", "20151015_2400_AA_5_10397_SEA"}
    first = fact["20150101_0005_AA_98_ATL_SEA"]
    assert [first[c] for c in ("Weather_Delay", "Airline_Delay", "Late_Aircraft_Delay", "Security_Delay",
                               "Air_System_Delay")] == [0, 0, 0, 0, 0]
    second = fact["20150103_0500_AA_7_SEA_ATL"]
    assert sum(second[c] for c in C.CAUSE_COLUMNS) == second["Arrival_Delay"] == 15
    cancelled = fact["20150406_1200_WN_310_ATL_SEA"]
    assert cancelled["Aircraft_SK"] == unknown
    assert all(cancelled[c] is None for c in C.CANCELLED_MEASURES)
    diverted = fact["20150705_1700_WN_44_SEA_ATL"]
    assert all(diverted[c] is None for c in C.DIVERTED_MEASURES)
    assert (diverted["Taxi_Out"], diverted["Departure_Delay"], diverted["Air_Time"]) == (14, 2, 100)
    late = fact["20151015_2400_AA_5_10397_SEA"]
    assert (late["Time_SK"], late["OriginAirport_SK"], late["Aircraft_SK"]) == (2400, unknown, unknown)


def test_dates_and_times(small):
    dates = {r["Date_SK"]: (r["Day_Name"], r["Season"], r["Is_Weekend"]) for r in small.dim_date.collect()}
    assert dates[20150101] == ("Thursday", "Winter", 0)
    assert dates[20150103][2] == 1 and dates[20150406][1] == "Spring" and dates[20151015][1] == "Autumn"
    times = {r["Time_SK"]: r["Time_Category"] for r in small.dim_time.collect()}
    assert times == {5: "Night", 500: "Morning", 1200: "Afternoon", 1700: "Evening", 2400: "Night"}


def test_all_tests_pass(small):
    got = failures(small)
    assert len(got) == 40
    assert {k: v for k, v in got.items() if v} == {}


FAULTS = [
    ("repeat a flight", dict(flights=flight_rows(FLIGHTS + FLIGHTS[:1])), "unique_fact_flights_Flight_Business_Key"),
    ("repeat registry tail 101", dict(faa=FAA + FAA[:1]), "unique_dim_aircraft_Aircraft_SK"),
    ("NULL airline", dict(flights=flight_rows([with_field(FLIGHTS[0], "AIRLINE", "")] + FLIGHTS[1:])),
     "not_null_fact_flights_Flight_Business_Key"),
    ("reason code E", dict(flights=flight_rows(FLIGHTS[:2] + [with_field(FLIGHTS[2], "CANCELLATION_REASON", "E")] + FLIGHTS[3:])),
     "accepted_values_dim_cancellation_reason_Reason_Code"),
    ("airline ZZ", dict(flights=flight_rows([with_field(FLIGHTS[0], "AIRLINE", "ZZ")] + FLIGHTS[1:])),
     "relationships_fact_flights_Airline_SK"),
    ("seats -1", dict(faa=[FAA[0][:5] + ("-1",)] + FAA[1:]), "check_seat_count"),
    ("built 2025", dict(catalog=CATALOG[:2] + [CATALOG[2][:4] + ("2025-01-01",)] + CATALOG[3:]), "check_year_built"),
    ("distance 0", dict(flights=flight_rows([with_field(FLIGHTS[0], "DISTANCE", "0")] + FLIGHTS[1:])), "check_distance"),
    ("arrival 16", dict(flights=flight_rows(FLIGHTS[:1] + [with_field(FLIGHTS[1], "ARRIVAL_DELAY", "16")] + FLIGHTS[2:])),
     "check_delay_sum"),
    ("weather 1", dict(flights=flight_rows([with_field(FLIGHTS[0], "WEATHER_DELAY", "1")] + FLIGHTS[1:])),
     "check_minor_delays"),
]


@pytest.mark.parametrize("label,change,test_name", FAULTS, ids=[f[0] for f in FAULTS])
def test_planted_fault_is_caught(spark, label, change, test_name):
    got = failures(FlightWarehouse(spark, write_tables(spark, **change)))
    assert got[test_name] >= 1, (label, got)


def test_masking_rules_catch_a_corrupted_fact(small):
    corrupted = small.fact_flights.withColumn("Taxi_In", F.coalesce(F.col("Taxi_In"), F.lit(1).cast("decimal(10,2)")))
    assert C.row_rule_violations("check_cancelled_measures", corrupted).count() == 1
    assert C.row_rule_violations("check_diverted_measures", corrupted).count() == 1


def test_build_twice_appends_nothing(spark, tmp_path_factory):
    source = write_tables(spark)
    target = str(tmp_path_factory.mktemp("run-build"))
    first = build_warehouse(spark, source, target)
    assert first.succeeded, first.failed_tests
    assert spark.read.parquet(f"{target}/core/fact_flights").count() == 5
    second = build_warehouse(spark, source, target)
    assert second.succeeded
    assert spark.read.parquet(f"{target}/core/fact_flights").count() == 5
    assert spark.read.option("header", True).csv(f"{target}/seeds/mfr_mapping").count() == 5


def test_failed_test_skips_the_fact(spark, tmp_path_factory):
    source = write_tables(spark, airports=[("ATL", "Atlanta", "Atlanta", "GA", "USA"), ("ATL", "Other", "X", "GA", "USA")])
    target = str(tmp_path_factory.mktemp("run-build"))
    result = build_warehouse(spark, source, target)
    got = {r["test_name"]: r["failures"] for r in result.results.collect()}
    assert got["unique_dim_airport_Airport_SK"] == 1
    assert "fact_flights" in result.skipped_tables
    assert got["unique_fact_flights_Flight_Business_Key"] is None
    assert not result.succeeded


def test_saved_mapping_is_reused(spark, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("run-build"))
    spark.createDataFrame([("THE BOEING COMPANY", "PLANEMAKER")], "MFR_RAW string, MFR_CLEAN string").write.option(
        "header", True).csv(f"{target}/seeds/mfr_mapping")
    build_warehouse(spark, write_tables(spark), target)
    makers = {r["Tail_Number"]: r["Manufacturer"] for r in spark.read.parquet(f"{target}/core/dim_aircraft").collect()}
    assert makers["N101"] == "PLANEMAKER"


def test_mapping_with_empty_tail(spark):
    source = write_tables(spark)
    w = FlightWarehouse(spark, source)
    assert build_maker_mapping(w.raw_faa, w.raw_db).where(F.col("MFR_CLEAN").isNull()).count() == 0
