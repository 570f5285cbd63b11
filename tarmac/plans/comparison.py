"""Comparing airlines as if all flew the same airports, hours and months."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACTORS = ("Airline_Code", "Origin_Airport_Code", "Dest_Airport_Code", "Scheduled_Hour", "Flight_Month")
#: Directions in which the sum of squares grows less than this, relative to the steepest, count as open.
FLAT = 1e-10


def fair_airline_comparison(staged: DataFrame) -> DataFrame:
    """Mean arrival delay of each airline, as flown and adjusted for where and when it flies.

    A flight's expected delay is a constant plus an effect of its airline, origin, destination, scheduled hour
    and month, fitted by least squares. Adjusted delays differ as the airlines' effects do, and the airline
    with most flights keeps its mean. Where an airline shares nothing with that one that would tell them
    apart, its adjusted delay is NULL.

    Spark adds up how often each two values of these factors meet. Only these sums reach the driver: their number
    depends on how many codes exist, not on how many flights there are.
    """
    flown = staged.where("not coalesce(Is_Cancelled, false) and not coalesce(Is_Diverted, false)")
    flown = flown.withColumn("Flight_Month", F.col("Year") * 100 + F.col("Month")).select("Arrival_Delay", *[F.col(f).cast("string").alias(f) for f in FACTORS]).dropna()
    level = lambda i: F.struct(F.lit(i).alias("factor"), F.col(FACTORS[i]).alias("value"))
    pairs = [F.struct(level(i).alias("a"), level(j).alias("b")) for i in range(len(FACTORS)) for j in range(i, len(FACTORS))]
    sums = flown.select("Arrival_Delay", F.explode(F.array(*pairs)).alias("p")).groupBy("p.a", "p.b").agg(
        F.count("*").alias("n"), F.sum("Arrival_Delay").cast("double").alias("minutes")).collect()

    places = {tuple(r.a): None for r in sums if r.a == r.b}
    places = {one: i for i, one in enumerate(sorted(places))}
    met, minutes = np.zeros((len(places), len(places))), np.zeros(len(places))
    for r in sums:
        i, j = places[tuple(r.a)], places[tuple(r.b)]
        met[i, j] = met[j, i] = r.n
        if i == j:
            minutes[i] = r.minutes
    spark = staged.sparkSession
    schema = "Airline_Code string, flights long, avg_arrival_delay double, adjusted_delay double"
    airlines = [(code, i) for (factor, code), i in places.items() if factor == 0]
    if not airlines:
        return spark.createDataFrame([], schema)

    # Each factor's effects can take up the constant, so it needs no place of its own.
    flights = met.diagonal()
    scale = 1 / np.sqrt(flights)
    steep, directions = np.linalg.eigh(met * scale * scale[:, None])
    fixed = steep > FLAT * steep[-1]
    known, free = directions[:, fixed], directions[:, ~fixed]
    effects = scale * (known @ (known.T @ (scale * minutes) / steep[fixed]))

    _, main = min((-flights[i], i) for _, i in airlines)
    rows = []
    for code, i in airlines:
        difference = np.zeros(len(places))
        difference[i] += scale[i]
        difference[main] -= scale[main]
        told_apart = np.linalg.norm(free.T @ difference) <= 1e-6 * np.linalg.norm(difference)
        adjusted = float(minutes[main] / flights[main] + effects[i] - effects[main]) if told_apart else None
        rows.append((code, int(flights[i]), float(minutes[i] / flights[i]), adjusted))
    return spark.createDataFrame(rows, schema)
