"""Airports delivered as five-digit ids, over invented flights."""

from compare import diff, duck, duck_rows, normalized, spark_rows
from small_warehouse import FLIGHTS, flight_rows, with_field, write_tables
from tarmac.plans import jobs
from tarmac.plans.reference_sql import RECOVERED_AIRPORT_CODES_SQL


def flight(number, origin, destination, day=1, time="900"):
    line = FLIGHTS[0]
    for field, value in (("FLIGHT_NUMBER", number), ("ORIGIN_AIRPORT", origin), ("DESTINATION_AIRPORT", destination), ("DAY", str(day)), ("SCHEDULED_DEPARTURE", time)):
        line = with_field(line, field, value)
    return line


NAMED = [flight("1", "ATL", "SEA"), flight("2", "ATL", "BOI"), flight("3", "SEA", "BOI"), flight("3", "SEA", "ATL", day=2), flight("4", "XXX", "ATL")]
WITH_IDS = [
    flight("1", "10001", "10002", day=5), flight("2", "10001", "BOI", day=5), flight("2", "10001", "BOI", day=5),
    flight("3", "10002", "10003", day=5),  # as often BOI as ATL
    flight("4", "10004", "10004", day=5),  # XXX isn't listed, and the other side makes it ATL
    flight("9", "10005", "1000x", day=5), flight("1", "ATL", "10006", day=5, time="901"),
]


def test_codes_are_found_by_shared_slots(spark):
    source = write_tables(spark, flights=flight_rows([*NAMED, *WITH_IDS]))
    got = normalized(spark_rows(jobs.recover_airport_codes_job(spark, source)))
    assert got == normalized([
        ("10001", "ATL", 2, 0, 3), ("10002", "SEA", 2, 0, 2), ("10003", "ATL", 1, 1, 1),
        ("10004", "ATL", 1, 0, 1), ("10005", None, 0, 0, 1), ("10006", None, 0, 0, 1)])
    want = normalized(duck_rows(duck(source), RECOVERED_AIRPORT_CODES_SQL))
    assert got == want, diff(got, want)


def test_repaired_flights_equal_those_delivered_with_codes(spark):
    codes = {"10001": "ATL", "10002": "SEA", "10004": "ATL"}
    mended = [",".join(codes.get(v, v) for v in line.split(",")) for line in WITH_IDS]
    delivered, ideal = (write_tables(spark, flights=flight_rows([*NAMED, *rows])) for rows in (WITH_IDS, mended))
    got, want = (normalized(spark_rows(job(spark, source))) for job, source in (
        (jobs.repair_fact_airports_job, delivered), (jobs.fact_flights_initial_job, ideal)))
    assert got == want, diff(got, want)
