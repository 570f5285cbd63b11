"""Audits of the delivered data: repeats, ignored corrections, unmatched codes and tails,
registry conflicts, token profiles and records that typed loading would reject."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.calendar import iso_weekday
from tarmac.operators.dimensional import sized_broadcast
from tarmac.plans.fact import FACT_KEY, delivery_order, flight_business_key
from tarmac.plans.raw import FLIGHT_COLUMNS, NUMERIC_FLIGHT_COLUMNS
from tarmac.plans.staging import latest_registration_order, stage_flight_columns, us_registrations
from tarmac.sources.readers import NA_TOKENS, NUMBER_PATTERN


def loaded_version() -> Column:
    """A digest of the 24 loaded columns of a flight record: 16 bytes, and equal for equal versions (NULLs too).

    A hash skips NULLs, so it also takes which columns are NULL; adding 0 makes -0.0 equal to 0.0.
    """
    values = [F.col(c) + F.lit(0.0) if kind == "double" else F.col(c) for c, kind in FLIGHT_COLUMNS.items()]
    missing = [F.col(c).isNull() for c in FLIGHT_COLUMNS]
    halves = [F.lpad(F.hex(F.xxhash64(F.lit(seed), *values, *missing)), 16, "0") for seed in (1, 2)]
    return F.unhex(F.concat(*halves))


def keyed_deliveries(raw_with_delivery: DataFrame) -> DataFrame:
    """Raw flights with their business key, loaded version and delivery file."""
    staged = raw_with_delivery.select(
        *stage_flight_columns(raw_with_delivery),
        loaded_version().alias("_version"),
        "source_file", "received_at",
    )
    return staged.select(flight_business_key().alias(FACT_KEY), "_version", "source_file", "received_at")


def duplicate_flight_keys(raw_with_delivery: DataFrame) -> DataFrame:
    """Business keys carried by two or more records: rows, distinct loaded versions, files.

    Equal records of a file become one row with a count first. Keys with a single record go before the
    distinct counts, which multiply their input.
    """
    k = keyed_deliveries(raw_with_delivery).where(F.col(FACT_KEY).isNotNull())
    return (
        k.groupBy(FACT_KEY, "_version", "source_file")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_rows", F.sum("_n").over(Window.partitionBy(FACT_KEY)))
        .where(F.col("_rows") >= 2)
        .groupBy(FACT_KEY)
        .agg(
            F.sum("_n").alias("rows"),
            F.count_distinct("_version").alias("versions"),
            F.count_distinct("source_file").alias("files"),
        )
    )


def ignored_flight_corrections(raw_with_delivery: DataFrame) -> DataFrame:
    """(key, later file) pairs whose later file holds a version of the key that its first file
    does not; append-only loading ignores these rows.

    Records are first collapsed to (key, version, file) with counts, so a key repeated many times
    costs a handful of rows. These are moved once, by key, and both windows use that order.
    """
    k = keyed_deliveries(raw_with_delivery).where(F.col(FACT_KEY).isNotNull())
    order = delivery_order()
    per_file = k.groupBy(FACT_KEY, "_version", "source_file", "received_at").agg(F.count(F.lit(1)).alias("_n"))
    of_key = Window.partitionBy(FACT_KEY).orderBy("_version").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tagged = per_file.withColumn("_first", F.min(order).over(of_key)).withColumn("_in_first", order == F.col("_first"))
    w = Window.partitionBy(FACT_KEY, "_version")
    tagged = tagged.withColumn("_version_in_first", F.max(F.col("_in_first").cast("int")).over(w) == 1)
    return (
        tagged.where(~F.col("_in_first") & ~F.col("_version_in_first"))
        .groupBy(FACT_KEY, F.col("_first.source_file").alias("kept_file"), F.col("source_file").alias("ignored_file"))
        .agg(F.sum("_n").cast("bigint").alias("ignored_rows"))
    )


def flights_unknown_aircraft(stg_flights: DataFrame, dim_aircraft: DataFrame) -> DataFrame:
    """Flown tails that match no aircraft dimension row, with flights and distinct carriers."""
    tails = sized_broadcast(dim_aircraft.select("Tail_Number").distinct())
    return (
        stg_flights.where(F.col("Tail_Number").isNotNull())
        .groupBy("Tail_Number")
        .agg(F.count(F.lit(1)).alias("flights"), F.count_distinct("Airline_Code").alias("airlines"))
        .join(tails, "Tail_Number", "left_anti")
    )


def unknown_airport_codes(stg_flights: DataFrame, dim_airport: DataFrame) -> DataFrame:
    """Flown airport codes without an airport dimension row, as origin and destination."""
    roles = stg_flights.select(
        F.explode(F.array(
            F.struct(F.col("Origin_Airport_Code").alias("code"), F.lit(1).alias("o"), F.lit(0).alias("d")),
            F.struct(F.col("Dest_Airport_Code").alias("code"), F.lit(0).alias("o"), F.lit(1).alias("d")),
        )).alias("r")
    ).select("r.*").where(F.col("code").isNotNull())
    known = sized_broadcast(dim_airport.select(F.col("Airport_Code").alias("code")).distinct())
    return (
        roles.groupBy("code")
        .agg(F.sum("o").cast("bigint").alias("as_origin"), F.sum("d").cast("bigint").alias("as_destination"))
        .join(known, "code", "left_anti")
    )


def orphan_airline_codes(stg_flights: DataFrame, seed: DataFrame) -> DataFrame:
    """Flown carrier codes missing from the airline seed, with their flights."""
    codes = sized_broadcast(seed.select(F.col("IATA_CODE").alias("Airline_Code")).distinct())
    return (
        stg_flights.where(F.col("Airline_Code").isNotNull())
        .groupBy("Airline_Code")
        .agg(F.count(F.lit(1)).alias("flights"))
        .join(codes, "Airline_Code", "left_anti")
    )


def registry_maker_conflicts(stg_faa: DataFrame, stg_db: DataFrame) -> DataFrame:
    """Tails whose two registries name different canonical manufacturers."""
    f = stg_faa.select("Tail_Number", F.col("Manufacturer").alias("faa_manufacturer")).where(
        F.col("faa_manufacturer").isNotNull()).distinct()
    d = stg_db.select("Tail_Number", F.col("Manufacturer").alias("db_manufacturer")).where(
        F.col("db_manufacturer").isNotNull()).distinct()
    return f.join(d, "Tail_Number").where(F.col("faa_manufacturer") != F.col("db_manufacturer"))


def repeated_registrations(raw_db: DataFrame) -> DataFrame:
    """Registration keys held by two or more US records: records, distinct build texts, and
    the build text of the record that staging keeps."""
    regs = us_registrations(raw_db)
    w = Window.partitionBy("_reg_key").orderBy(*latest_registration_order())
    kept = regs.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(
        "_reg_key", F.col("built").alias("kept_built"))
    counts = regs.groupBy("_reg_key").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("built").alias("built_values")
    ).where(F.col("records") >= 2)
    return counts.join(kept, "_reg_key").select(
        F.col("_reg_key").alias("registration_key"), "records", "built_values", "kept_built"
    )


def faa_duplicate_tails(stg_faa: DataFrame, stg_flights: DataFrame, fact: DataFrame) -> DataFrame:
    """Registry tails staged more than once; whether they fly, and the fact rows looked up to
    them (the records multiply their flights' fact rows)."""
    from tarmac.functions.keys import guid

    dup = (
        stg_faa.where(F.col("Tail_Number").isNotNull())
        .groupBy("Tail_Number").agg(F.count(F.lit(1)).alias("records"))
        .where(F.col("records") >= 2)
    )
    flown = stg_flights.where(F.col("Tail_Number").isNotNull()).select("Tail_Number").distinct()
    looked_up = (
        fact.groupBy("Aircraft_SK").agg(F.count(F.lit(1)).alias("_rows"))
    )
    out = (
        dup.join(flown.withColumn("_flies", F.lit(True)), "Tail_Number", "left")
        .withColumn("Aircraft_SK", guid(F.col("Tail_Number")))
        .join(looked_up, "Aircraft_SK", "left")
    )
    active = F.coalesce(F.col("_flies"), F.lit(False))
    return out.select(
        "Tail_Number", "records", active.alias("active"),
        F.when(active, F.coalesce(F.col("_rows"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("fact_rows"),
    )


def weekday_mismatches(stg_flights: DataFrame) -> DataFrame:
    """Dates whose stated weekday is NULL or disagrees with the calendar (ISO, Monday = 1)."""
    dated = stg_flights.where(F.col("Year").isNotNull() & F.col("Month").isNotNull() & F.col("Day").isNotNull())
    per = dated.groupBy("Year", "Month", "Day", "Day_Of_Week").agg(F.count(F.lit(1)).alias("_n"))
    iso = iso_weekday(F.make_date("Year", "Month", "Day"))
    bad = F.col("Day_Of_Week").isNull() | (F.col("Day_Of_Week") != iso)
    return (
        per.groupBy((F.col("Year") * 10000 + F.col("Month") * 100 + F.col("Day")).cast("int").alias("Date_SK"))
        .agg(
            F.sum(F.when(bad, F.col("_n")).otherwise(0)).cast("bigint").alias("mismatched_rows"),
            F.count(F.lit(1)).alias("weekdays"),
        )
        .where(F.col("mismatched_rows") > 0)
    )


def raw_null_token_counts(records: DataFrame) -> DataFrame:
    """Which missing-value tokens (or NULLs) occur in each loaded flight column, and how often.

    Each record's 24 cells are filtered to tokens before they become rows, and a partial aggregate
    counts them ahead of the shuffle.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("token")) for c in FLIGHT_COLUMNS])
    tokens = F.filter(cells, lambda cell: cell["token"].isNull() | cell["token"].isin(list(NA_TOKENS)))
    return (
        records.select(F.explode(tokens).alias("cell"))
        .groupBy("cell.column_name", "cell.token")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def flight_record_rejects(records: DataFrame) -> DataFrame:
    """Records that typed loading would reject: non-numeric text in a numeric column, or
    numeric date parts that form no calendar date. One row per (record, bad column)."""
    def bad(c: str) -> Column:
        v = F.col(c)
        return v.isNotNull() & ~v.isin(list(NA_TOKENS)) & ~v.rlike(NUMBER_PATTERN)

    def numeric(c: str) -> Column:
        v = F.col(c)
        return v.isNotNull() & ~v.isin(list(NA_TOKENS)) & v.rlike(NUMBER_PATTERN)

    parts = [F.when(bad(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("bad_value"))) for c in NUMERIC_FLIGHT_COLUMNS]
    y, m, d = (F.col(c).try_cast("double").try_cast("int") for c in ("YEAR", "MONTH", "DAY"))
    real_date = F.try_make_timestamp(y, m, d, F.lit(0), F.lit(0), F.lit(0))
    no_date = numeric("YEAR") & numeric("MONTH") & numeric("DAY") & real_date.isNull()
    parts.append(F.when(no_date, F.struct(F.lit("date").alias("column_name"), F.lit(None).cast("string").alias("bad_value"))))
    found = records.select(
        "source_file", "YEAR", "MONTH", "DAY", "AIRLINE", "FLIGHT_NUMBER",
        F.explode(F.filter(F.array(*parts), lambda x: x.isNotNull())).alias("bad"),
    )
    return found.select("source_file", "YEAR", "MONTH", "DAY", "AIRLINE", "FLIGHT_NUMBER", "bad.column_name", "bad.bad_value")
