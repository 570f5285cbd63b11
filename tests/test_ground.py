"""Queues and turnarounds against plain Python over invented flights, around midnight and with clashing legs."""

import datetime
import random
from collections import defaultdict
from statistics import median

import pytest

from compare import diff, duck, duck_rows, normalized, spark_rows
from small_warehouse import FLIGHTS, flight_rows, with_field, write_tables
from tarmac.plans import jobs
from tarmac.plans.reference_sql import TAXI_QUEUE_CONGESTION_SQL

FIELDS = "YEAR MONTH DAY TAIL_NUMBER ORIGIN_AIRPORT DESTINATION_AIRPORT SCHEDULED_DEPARTURE DEPARTURE_DELAY TAXI_OUT".split()


def clock(rng):
    return rng.choice(("2400", "0", "5", "2359", "2330", "1200", str(rng.randrange(24) * 100 + rng.randrange(60))))


@pytest.fixture(scope="module")
def source(spark):
    rng, lines, clocks = random.Random(6), [], []
    for _ in range(900):
        line = FLIGHTS[0]
        a, b = rng.sample(("ATL", "SEA", "BOI"), 2)
        day = rng.choice((1, 2, 3, 31, 30 if rng.random() < 0.9 else None))
        values = ("2015", rng.choice("112"), str(day or ""), rng.choice(("N1", "N2", "N3", "N4", "")), a, b, clock(rng),
                  rng.choice(("-7", "0", "15", "1500", "0.5", "")), rng.choice(("1", "12", "30", "0", "-3", "200", "9.25")))
        for field, value in zip(FIELDS, values):
            line = with_field(line, field, value)
        lines.append(line)
        clocks.append([rng.choice((clock(rng), clock(rng), None)) for _ in range(3)])
    rows = flight_rows(lines)
    for row, (arrival, left, landed) in zip(rows, clocks):
        row |= {"SCHEDULED_ARRIVAL": arrival, "DEPARTURE_TIME": left, "ARRIVAL_TIME": landed}
    return write_tables(spark, flights=[*rows, *rows[:100]]), rows


def test_queues_match_a_count_of_all_pairs(spark, source):
    got, want = normalized(spark_rows(jobs.taxi_queue_congestion_job(spark, source[0]))), normalized(duck_rows(duck(source[0]), TAXI_QUEUE_CONGESTION_SQL))
    assert got == want and len(want) > 20, diff(got, want)


def minute(text):
    return None if text is None else int(text) // 100 * 60 + int(text) % 100


def nearest(scheduled, text):
    if scheduled is None or text is None:
        return None
    moments = [day * 1440 + minute(text) for day in range(scheduled // 1440 - 3, scheduled // 1440 + 4)]
    return min(moments, key=lambda m: (abs(m - scheduled), m))


def test_turnarounds_match_plain_python(spark, source):
    legs = defaultdict(set)
    for r in source[1]:
        try:
            day = datetime.date(int(r["YEAR"]), int(r["MONTH"]), int(r["DAY"] or 0)).toordinal()
        except ValueError:
            continue
        if r["TAIL_NUMBER"]:
            s = day * 1440 + minute(r["SCHEDULED_DEPARTURE"])
            arrival = minute(r["SCHEDULED_ARRIVAL"])
            a = None if arrival is None else next(m for m in range(s, s + 1440) if (m - arrival) % 1440 == 0)
            legs[r["TAIL_NUMBER"], s].add((r["ORIGIN_AIRPORT"], r["DESTINATION_AIRPORT"], a, nearest(s, r["DEPARTURE_TIME"]), nearest(a, r["ARRIVAL_TIME"])))
    single = sorted((tail, s, *next(iter(found))) for (tail, s), found in legs.items() if len(found) == 1)
    times = defaultdict(list)
    for one, two in zip(single, single[1:]):
        if one[0] == two[0] and one[3] == two[2] and one[4] is not None and two[1] >= one[4]:
            times[one[3]].append((two[1] - one[4], None if None in (two[5], one[6]) else two[5] - one[6]))
    want = {airport: (len(t), median(x for x, _ in t), median(y for _, y in t if y is not None)) for airport, t in times.items()}
    assert {r[0]: tuple(r)[1:] for r in jobs.turnaround_times_job(spark, source[0]).collect()} == want and len(want) == 3
