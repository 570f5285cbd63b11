"""Adjusted delays of airlines over invented flights whose delays follow known effects."""

import itertools

import pytest

from small_warehouse import FLIGHTS, flight_rows, with_field, write_tables
from tarmac.plans import jobs

EFFECT = {"AA": 5, "WN": -2, "HA": 9, "ATL": 20, "SEA": 0, "BOI": -8}


def flight(airline, origin, dest, hour, extra=0):
    delay = EFFECT[airline] + EFFECT[origin] + 2 * EFFECT.get(dest, 0) + hour + extra
    line = FLIGHTS[0]
    for field, value in (("AIRLINE", airline), ("ORIGIN_AIRPORT", origin), ("DESTINATION_AIRPORT", dest),
                         ("SCHEDULED_DEPARTURE", str(hour * 100)), ("ARRIVAL_DELAY", str(delay))):
        line = with_field(line, field, value)
    return line


def compared(spark, lines):
    rows = jobs.fair_airline_comparison_job(spark, write_tables(spark, flights=flight_rows(lines))).collect()
    return {r.Airline_Code: tuple(r)[1:] for r in rows}


def test_known_effects_are_found(spark):
    routes = list(itertools.permutations(("ATL", "SEA", "BOI"), 2))
    lines = [flight("AA", a, b, h) for a, b in routes for h in (6, 7, 8)] + [flight("WN", a, b, 6) for a, b in routes if a == "ATL"] + [flight("WN", "SEA", "BOI", 7)]
    got = compared(spark, [*lines, FLIGHTS[2], FLIGHTS[3], with_field(FLIGHTS[0], "ARRIVAL_DELAY", "")])
    assert got["AA"][0] == 18 and got["WN"][0] == 3
    assert got["AA"][1] == pytest.approx(got["AA"][2])
    assert got["WN"][2] - got["AA"][2] == pytest.approx(-7)

    shifted = compared(spark, [with_field(x, "ARRIVAL_DELAY", str(int(x.split(",")[15]) + 30)) if x.split(",")[8] == "BOI" else x for x in lines])
    assert shifted["WN"][2] - shifted["AA"][2] == pytest.approx(-7)


def test_airlines_that_share_nothing_to_compare_stay_open(spark):
    alone = with_field(flight("HA", "BOI", "SEA", 9), "MONTH", "2")
    got = compared(spark, [flight("AA", "ATL", "SEA", 6), flight("AA", "SEA", "ATL", 6), with_field(alone, "DESTINATION_AIRPORT", "HNL")])
    assert got["HA"][2] is None and got["AA"][2] == pytest.approx(got["AA"][1])
    assert compared(spark, []) == {}
