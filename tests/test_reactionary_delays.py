"""Knock-on delays: the Spark report equals a plain-Python walk over each aircraft's day, on
random invented legs with the awkward cases mixed in."""

import random
from collections import defaultdict

import pytest

from compare import normalized, spark_rows
from tarmac.plans.reports import reactionary_delays

SCHEMA = (
    "Tail_Number string, Year int, Month int, Day int, Scheduled_Hour int, Scheduled_Minute int, "
    "Airline_Code string, Flight_Number int, Origin_Airport_Code string, Dest_Airport_Code string, "
    "Arrival_Delay int, Departure_Delay int, Is_Cancelled boolean, Is_Diverted boolean"
)
LATE = 15


def invented_legs(seed, n=400):
    """Made-up legs: few tails, days and airports so that chains, ties and repeats occur, plus
    NULL tails and delays, cancelled and diverted legs and exact repeats."""
    rng = random.Random(seed)
    airports = ["ATL", "SEA", "BOI", "DEN"]
    rows = []
    for _ in range(n):
        rows.append((
            rng.choice(["N1", "N2", "N3", None]), 2015, rng.choice([1, 2]), rng.choice([1, 2, 3]),
            rng.choice([6, 9, 12, None]), rng.choice([0, 30]), rng.choice(["AA", "WN", None]),
            rng.randint(1, 4), rng.choice(airports), rng.choice(airports),
            rng.choice([None, -5, 0, 14, 15, 40]), rng.choice([None, -3, 0, 15, 60]),
            rng.random() < 0.1, rng.random() < 0.05,
        ))
    rows += rng.sample(rows, 40)
    return rows


def brute_force(rows):
    def key(v):
        return (v is not None, v if v is not None else 0)

    days = defaultdict(set)
    for r in rows:
        tail, y, m, d, hh, mm, al, fn, o, de, arr, dep, canc, div = r
        if tail is None or canc or div:
            continue
        days[(tail, y, m, d)].add((hh, mm, al, fn, o, de, arr, dep))
    out = defaultdict(lambda: [0, 0, 0, 0, 0, 0, 0])
    for (tail, y, m, d), legs in days.items():
        ordered = sorted(legs, key=lambda t: tuple(key(v) for v in t))
        for prev, cur in zip(ordered, ordered[1:]):
            if prev[5] != cur[4]:
                continue
            g = out[(cur[2], y, m)]
            g[0] += 1
            arr, dep = prev[6], cur[7]
            if arr is not None and arr >= LATE:
                g[1] += 1
                if dep is not None and dep >= LATE:
                    g[2] += 1
                if dep is not None:
                    g[3] += dep
                    g[4] += 1
            elif arr is not None and dep is not None:
                g[5] += dep
                g[6] += 1
    result = []
    for (al, y, m), (n, late, both, ls, ln, os_, on) in out.items():
        result.append((al, y, m, n, late, both, both / late if late else None,
                       ls / ln if ln else None, os_ / on if on else None))
    return result


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_brute_force(spark, seed):
    rows = invented_legs(seed)
    got = reactionary_delays(spark.createDataFrame(rows, SCHEMA))
    assert normalized(spark_rows(got)) == normalized(brute_force(rows))


def test_repeated_leg_counts_once_and_chain_must_connect(spark):
    rows = [
        ("N1", 2015, 1, 1, 6, 0, "AA", 1, "ATL", "SEA", 30, 0, False, False),
        ("N1", 2015, 1, 1, 6, 0, "AA", 1, "ATL", "SEA", 30, 0, False, False),
        ("N1", 2015, 1, 1, 9, 0, "AA", 2, "SEA", "BOI", 0, 20, False, False),
        ("N1", 2015, 1, 1, 12, 0, "AA", 3, "DEN", "ATL", 0, 5, False, False),
        ("N1", 2015, 1, 2, 6, 0, "AA", 4, "BOI", "ATL", 0, 5, False, False),
    ]
    got = reactionary_delays(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r["Airline_Code"], r["rotations"], r["late_inbound"], r["late_inbound_late_outbound"]) for r in got] == [
        ("AA", 1, 1, 1)
    ]
