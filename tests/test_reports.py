"""What reports read and leave behind."""

import re

from small_warehouse import write_tables
from tarmac.plans import jobs


def test_a_report_scans_only_the_columns_it_needs(spark):
    plan = jobs.route_summary_job(spark, write_tables(spark))._jdf.queryExecution().toString()
    scans = [s for s in re.findall(r"ReadSchema: struct<([^>]*)>", plan) if "ORIGIN_AIRPORT" in s]
    assert scans and not any("TAXI_OUT" in s or "WEATHER_DELAY" in s for s in scans)


def test_repeated_records_are_counted_by_version_and_file(spark):
    from small_warehouse import FLIGHTS, flight_rows, with_field

    early, late = ("a.csv", None), ("b.csv", None)
    changed = with_field(FLIGHTS[0], "TAXI_IN", "6")
    flights = flight_rows([FLIGHTS[0], FLIGHTS[0], FLIGHTS[0], changed, FLIGHTS[1]], [early, early, late, late, late])
    got = [tuple(r) for r in jobs.duplicate_flight_keys_job(spark, write_tables(spark, flights=flights)).collect()]
    assert got == [("20150101_0005_AA_98_ATL_SEA", 4, 2, 2)]
