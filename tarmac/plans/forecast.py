"""Forecasts of arrival delays from what is known when an aircraft takes off."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.plans.fact import FACT_KEY, flight_business_key
from tarmac.session import new_run_dir
from tarmac.sources.sinks import Warehouse

MEASURES = ("Departure_Delay", "Taxi_Out", "Distance")
CATEGORIES = ("Airline_Code", "Origin_Airport_Code", "Dest_Airport_Code", "Scheduled_Hour", "Month", "Day_Of_Week")
# Categories share this many places, so the model's size doesn't grow with the number of airports.
HASHED_PLACES = 2048
RIDGE = 1e-3


def known_at_takeoff(staged: DataFrame) -> DataFrame:
    """Flown flights with their key, true arrival delay and the inputs of a forecast. A missing measure counts 0
    and sets a mark of its own; a missing category has no effect."""
    flown = staged.where("not coalesce(Is_Cancelled, false) and not coalesce(Is_Diverted, false)")
    return flown.select(
        flight_business_key().alias(FACT_KEY), "Arrival_Delay", *[F.col(c).cast("string").alias(c) for c in CATEGORIES],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in MEASURES],
        *[F.col(c).isNull().cast("double").alias(f"no_{c}") for c in MEASURES])


def learn_arrival_delay(staged: DataFrame, path: str) -> PipelineModel | None:
    """Fit a linear model of the arrival delay, save it at ``path`` and return it as read back from there.

    Without any flight whose arrival delay is known there is nothing to learn, and nothing is saved.
    """
    rows = known_at_takeoff(staged).where("Arrival_Delay is not null").withColumn("label", F.col("Arrival_Delay").cast("double"))
    inputs = PipelineModel([
        FeatureHasher(inputCols=list(CATEGORIES), outputCol="categories", numFeatures=HASHED_PLACES),
        VectorAssembler(inputCols=[*MEASURES, *[f"no_{c}" for c in MEASURES], "categories"], outputCol="features"),
    ])
    # Fitting reads the flights again for its summary, so they are staged and hashed once and only the result is kept.
    scratch = Warehouse(staged.sparkSession, new_run_dir(staged.sparkSession, "learn_arrival_delay"), catalog=False)
    learned_from = scratch.materialize(inputs.transform(rows).select("features", "label"), "stg.features")
    if learned_from.isEmpty():
        return None
    # Normal equations: no pass is repeated, whatever the number of flights.
    fitted = LinearRegression(solver="normal", regParam=RIDGE, predictionCol="predicted_delay").fit(learned_from)
    PipelineModel([*inputs.stages, fitted]).save(path)
    return PipelineModel.load(path)


def forecast_arrival_delay(staged: DataFrame, model: PipelineModel | None) -> DataFrame:
    """The forecast for every flown flight, in minutes. Without a model a flight arrives as late as it left."""
    rows = known_at_takeoff(staged)
    rows = model.transform(rows) if model is not None else rows.withColumn("predicted_delay", F.col("Departure_Delay"))
    return rows.select(FACT_KEY, "Arrival_Delay", "predicted_delay")
