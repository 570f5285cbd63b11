"""Forecasts of arrival delays: better than the mean, and blind to what happens after takeoff."""

import random

from pyspark.sql import functions as F

from small_warehouse import FLIGHTS, flight_rows, with_field, write_tables
from tarmac.plans import jobs
from tarmac.plans.fact import FACT_KEY
from tarmac.plans.forecast import learn_arrival_delay
from tarmac.plans.warehouse import FlightWarehouse


def forecasts(spark, source):
    return [tuple(r) for r in jobs.predict_arrival_delay_job(spark, source).collect()]


def test_error_is_at_most_half_of_that_of_the_mean(spark, sf001):
    rows = forecasts(spark, sf001)
    staged = jobs.stg_flights_job(spark, sf001).where("not Is_Cancelled and not Is_Diverted")
    mean = float(staged.where("Year = 2015").agg(F.avg("Arrival_Delay")).first()[0])
    assert len(rows) == staged.where("Year = 2016").count() and all(p is not None and p == p for _, _, p in rows)
    error = lambda guess: sum((float(a) - guess(p)) ** 2 for _, a, p in rows if a is not None) ** 0.5
    assert error(lambda p: p) <= 0.5 * error(lambda _: mean)


def made_up_flights(hidden):
    """Two years of invented flights; what 2016 shows only after takeoff comes from ``hidden``."""
    rng, lines = random.Random(3), []
    for n in range(300):
        year, left = ("2015", "2016")[n % 2], rng.randrange(-5, 90)
        values = {"YEAR": year, "FLIGHT_NUMBER": str(n), "DEPARTURE_DELAY": rng.choice((str(left), str(left), "")), "TAXI_OUT": rng.choice(("9", "20", "")),
                  "AIRLINE": rng.choice(("AA", "WN", "")), "ARRIVAL_DELAY": str(left + 3)}
        if year == "2016":
            values |= {c: hidden() for c in ("ARRIVAL_DELAY", "AIR_TIME", "TAXI_IN", "LATE_AIRCRAFT_DELAY", "WEATHER_DELAY")}
        line = FLIGHTS[0]
        for field, value in values.items():
            line = with_field(line, field, value)
        lines.append(line)
    return flight_rows(lines)


def test_what_happens_after_takeoff_changes_no_forecast(spark):
    later = random.Random(4)
    one, two = (forecasts(spark, write_tables(spark, flights=made_up_flights(hidden)))
                for hidden in (lambda: "", lambda: str(later.randrange(500))))
    order = lambda rows: sorted((key or "", round(p, 6)) for key, _, p in rows)
    assert order(one) == order(two) and len(one) == 150


def test_nothing_to_learn_from(spark):
    flights = flight_rows([with_field(FLIGHTS[0], "YEAR", "2016"), with_field(FLIGHTS[2], "YEAR", "2016")])
    got = jobs.predict_arrival_delay_job(spark, write_tables(spark, flights=flights))
    assert [r["predicted_delay"] for r in got.collect()] == [-3.0] and got.columns[0] == FACT_KEY


def test_learning_stages_each_flight_once(spark, tmp_path):
    staged = FlightWarehouse(spark, write_tables(spark, flights=made_up_flights(str))).stg_flights.where("Year = 2015")
    flights, seen = staged.count(), spark.sparkContext.accumulator(0)

    def count(distance):
        seen.add(1)
        return distance

    assert learn_arrival_delay(staged.withColumn("Distance", F.udf(count, "int").asNondeterministic()("Distance")), str(tmp_path / "model"))
    assert seen.value == flights == 150
