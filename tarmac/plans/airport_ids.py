"""Airports that were delivered as five-digit ids instead of codes: finding out which is which, and mending
the flights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.dimensional import sized_broadcast

AIRPORT_COLUMNS = {"origin": "Origin_Airport_Code", "destination": "Dest_Airport_Code"}
SLOT = ("side", "Airline_Code", "Flight_Number", "Scheduled_Hour", "Scheduled_Minute")


def _is_id(code: Column) -> Column:
    return (F.length(code) == 5) & ~code.rlike("[^0-9]")


def recover_airport_codes(staged: DataFrame, airports: DataFrame) -> DataFrame:
    """For each five-digit airport id the listed code that it most likely stands for.

    Carriers fly the same flight number at the same time of day for months. An id and a code that occur in
    the same slots (origin or destination of one carrier's flight number at one time of day) are therefore
    likely one airport. The code sharing most slots wins, of equals the first by name. ``rival_slots`` tells
    how many slots the second best shares: a match is clear only if it has more.

    Slots are reduced to distinct ones before they meet, so a slot joins at most as many rows as there are
    airports, however often it was flown.
    """
    slots = staged.select(
        F.explode(F.array(*[F.struct(F.lit(side).alias("side"), F.col(c).alias("code")) for side, c in AIRPORT_COLUMNS.items()])).alias("at"),
        *SLOT[1:]).select("at.*", *SLOT[1:]).dropna().distinct()
    ids = slots.where(_is_id(F.col("code"))).withColumnRenamed("code", "airport_id")
    listed = airports.select(F.col("IATA_Code").alias("code")).distinct()
    codes = slots.join(sized_broadcast(listed), "code", "left_semi").withColumnRenamed("code", "Airport_Code")

    shared = ids.join(codes, list(SLOT)).groupBy("airport_id", "Airport_Code").agg(F.count("*").alias("shared_slots"))
    best_first = Window.partitionBy("airport_id").orderBy(F.desc("shared_slots"), "Airport_Code")
    best = shared.select(
        "*", F.lead("shared_slots").over(best_first).alias("rival_slots"), F.row_number().over(best_first).alias("place")).where("place = 1")

    flown = staged.select(F.explode(F.array_distinct(F.array(*AIRPORT_COLUMNS.values()))).alias("airport_id"))
    flown = flown.where(_is_id(F.col("airport_id"))).groupBy("airport_id").agg(F.count("*").alias("flights"))
    none = F.lit(0).cast("long")
    return flown.join(best, "airport_id", "left").select(
        "airport_id", "Airport_Code", F.coalesce("shared_slots", none).alias("shared_slots"),
        F.coalesce("rival_slots", none).alias("rival_slots"), "flights")


def with_recovered_codes(staged: DataFrame, recovered: DataFrame) -> DataFrame:
    """Staged flights with each id that has a clear match replaced by its code; all else stays."""
    clear = recovered.where("shared_slots > rival_slots")
    columns = staged.columns
    for side, column in AIRPORT_COLUMNS.items():
        names = sized_broadcast(clear.select(F.col("airport_id").alias(f"_{side}_id"), F.col("Airport_Code").alias(f"_{side}_code")))
        staged = staged.join(names, F.col(column) == F.col(f"_{side}_id"), "left").withColumn(column, F.coalesce(f"_{side}_code", column))
    return staged.select(columns)
