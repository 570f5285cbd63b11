"""Missed connections against plain Python over all pairs of invented flights."""

import datetime
import random
from collections import defaultdict

from compare import diff, normalized, spark_rows
from small_warehouse import FLIGHTS, flight_rows, with_field, write_tables
from tarmac.plans import jobs

FIELDS = "MONTH DAY AIRLINE FLIGHT_NUMBER ORIGIN_AIRPORT DESTINATION_AIRPORT SCHEDULED_DEPARTURE DEPARTURE_DELAY ARRIVAL_DELAY CANCELLED".split()


def clock(rng):
    return rng.choice(("2400", "0", "2359", "2330", str(rng.randrange(24) * 100 + rng.randrange(60))))


def minute(text):
    return int(text) // 100 * 60 + int(text) % 100


def test_connections_match_a_count_of_all_pairs(spark):
    rng, rows = random.Random(9), []
    for n in range(2000):
        a, b = rng.sample(("ATL", "SEA", "BOI"), 2)
        line = FLIGHTS[0]
        values = (rng.choice("112"), rng.choice(("1", "2", "31")), rng.choice(("AA", "WN")), str(n % 1500), a, b, clock(rng),
                  rng.choice(("0", "-5", "40", "0.5", "")), rng.choice(("0", "12", "90", "300", "")), "0" if rng.random() < 0.95 else "1")
        for field, value in zip(FIELDS, values):
            line = with_field(line, field, value)
        again = [line] if rng.random() < 0.7 else [line, with_field(line, "ARRIVAL_DELAY", "61")]
        for version in again:
            row, = flight_rows([version], files=[(rng.choice(("a.csv", "b.csv")), datetime.datetime(2015, 3, rng.choice((1, 2))))])
            rows.append(row | {"SCHEDULED_ARRIVAL": rng.choice((clock(rng), clock(rng), clock(rng), None)) if version is line else rows[-1]["SCHEDULED_ARRIVAL"]})

    versions = defaultdict(lambda: defaultdict(set))
    for r in rows:
        key = tuple(r[f] for f in FIELDS[:7])
        versions[key][r["received_at"], r["source_file"]].add((r["SCHEDULED_ARRIVAL"], r["DEPARTURE_DELAY"], r["ARRIVAL_DELAY"], r["CANCELLED"]))
    flights = []
    for (month, day, airline, _, origin, dest, departure), files in versions.items():
        last = files[max(files)]
        arrival, left, landed, cancelled = next(iter(last))
        try:
            date = datetime.date(2015, int(month), int(day)).toordinal()
        except ValueError:
            continue
        if len(last) == 1 and None not in (arrival, left, landed) and cancelled == "0":
            departs = date * 1440 + minute(departure)
            arrives = next(m for m in range(departs, departs + 1440) if (m - minute(arrival)) % 1440 == 0)
            flights.append((airline, origin, dest, departs, arrives, float(left), float(landed)))
    counts = defaultdict(lambda: [0, 0])
    for one in flights:
        for two in flights:
            layover = two[3] - one[4]
            if one[0] == two[0] and one[2] == two[1] and 30 <= layover <= 240:
                counts[one[2], layover][0] += 1
                counts[one[2], layover][1] += layover + two[5] - one[6] < 30
    want = normalized((*key, n, missed, missed / n) for key, (n, missed) in counts.items())
    got = normalized(spark_rows(jobs.missed_connections_job(spark, write_tables(spark, flights=rows))))
    assert got == want and len(want) > 100, diff(got, want)
