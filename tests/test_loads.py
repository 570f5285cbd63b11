"""Loading over time: the file-by-file replay equals sequential append-only loads, committed
loads survive a stop, and the streaming loads equal their batch counterparts."""

import datetime
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import moves, normalized, spark_rows
from small_warehouse import EXTRA_FLIGHT_FIELDS, FLIGHT_FIELDS, FLIGHTS, flight_rows, with_field, write_tables
from tarmac.operators.dimensional import balanced, ordinal
from tarmac.plans import jobs
from tarmac.plans.fact import FACT_COLUMNS, FACT_KEY, first_deliveries
from tarmac.plans.warehouse import FlightWarehouse
from tarmac.sources.readers import NA_TOKENS, normalize_raw, null_tokens, to_number, typed_number
from tarmac.sources.sinks import CommittedLoads, Warehouse
from tarmac.streaming.deliveries import load_fact_deliveries, stage_deliveries


def at(day):
    return datetime.datetime(2015, 1, day, 4, 0, 0)


# Invented deliveries: a repeat inside a file, an identical re-send, a correction, NULL keys.
CORRECTED = with_field(FLIGHTS[0], "ARRIVAL_DELAY", "40")
NULL_KEY = with_field(FLIGHTS[1], "AIRLINE", "")
DELIVERIES = [
    ("ontime/feed00/20150102.csv", at(2), [FLIGHTS[0], FLIGHTS[1], FLIGHTS[1], NULL_KEY]),
    ("ontime/feed01/20150102.csv", at(2), [FLIGHTS[2]]),
    ("ontime/feed00/20150105.csv", at(5), [FLIGHTS[0], CORRECTED, FLIGHTS[3]]),
    ("ontime/feed00/20150109.csv", at(9), [FLIGHTS[4], with_field(NULL_KEY, "FLIGHT_NUMBER", "77")]),
]


def rows_until(k):
    out = []
    for name, when, lines in DELIVERIES[:k]:
        out += flight_rows(lines, files=[(name, when)] * len(lines))
    return out


@pytest.fixture(scope="module")
def full_source(spark):
    return write_tables(spark, flights=rows_until(len(DELIVERIES)))


def sequential_loads(spark):
    target = Warehouse(spark, tempfile.mkdtemp(prefix="run-seq-"))
    table = None
    for k in range(1, len(DELIVERIES) + 1):
        w = FlightWarehouse(spark, write_tables(spark, flights=rows_until(k)))
        table = target.append_new(w.fact_flights, "core.fact_flights", "Flight_Business_Key")
    return table


def test_replay_equals_sequential_loads(spark, full_source):
    replay = jobs.fact_flights_incremental_job(spark, full_source).select(*FACT_COLUMNS)
    seq = sequential_loads(spark).select(*FACT_COLUMNS)
    assert normalized(spark_rows(replay)) == normalized(spark_rows(seq))
    keys = [r[0] for r in replay.select("Flight_Business_Key").collect()]
    assert keys.count(None) == 4 + 1
    assert keys.count("20150103_0500_AA_7_SEA_ATL") == 2
    first = replay.where(F.col("Flight_Business_Key") == "20150101_0005_AA_98_ATL_SEA").collect()
    assert [r["Arrival_Delay"] for r in first] == [14]


def test_ordinal_numbers_rows_in_order(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("v")).repartition(7)
    got = ordinal(df, [F.col("v")], "n").collect()
    assert sorted((r["v"], r["n"]) for r in got) == [(v, v + 1) for v in range(1000)]


def test_committed_loads_survive_a_stop(spark):
    path = tempfile.mkdtemp(prefix="run-loads-")
    loads = CommittedLoads(spark, path)
    df = spark.range(0, 100).withColumn("x", F.col("id") * 2)
    df.where("id < 40").write.parquet(f"{path}/load_id=a")
    with pytest.raises(FileNotFoundError):
        loads.read()
    assert loads.write(df, "a") is True
    assert loads.write(df, "a") is False
    assert loads.read().count() == 100
    loads.write(df.where("id < 10"), "b")
    assert sorted(loads.committed()) == ["a", "b"]
    assert loads.read().count() == 110


def test_a_table_made_elsewhere_is_left_alone(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS core")
    spark.range(3).write.option("path", tempfile.mkdtemp(prefix="run-own-") + "/t").saveAsTable("core.made_elsewhere")
    stored = Warehouse(spark, tempfile.mkdtemp(prefix="run-wh-")).materialize(spark.range(5), "core.made_elsewhere")
    assert stored.count() == 5 and spark.table("core.made_elsewhere").count() == 3
    spark.sql("DROP TABLE core.made_elsewhere")


@pytest.mark.parametrize("text", ["5d", " 5 ", "0x1p3", "Infinity", "five"])
def test_text_that_is_no_number_fails_the_load(spark, text):
    df = spark.createDataFrame([("7",), (None,), (text,)], "n string")
    with pytest.raises(Exception, match="not a number"):
        normalize_raw(df, {"n": "int"}).collect()


def test_whole_numbers_are_typed_like_all_others(spark):
    texts = ["0", "7", "-12", "-0", "+5", "0098", "145.0", ".5", "1e3", "-9.75", "2147483647", "", "NA", "-nan", "1.#IND", None]
    df = spark.createDataFrame([(t,) for t in texts], "n string")
    for kind in ("int", "double"):
        typed = df.select(typed_number(F.col("n"), kind), to_number(null_tokens(F.col("n")), kind))
        assert [repr(r[0]) for r in typed.collect()] == [repr(r[1]) for r in typed.collect()]
    assert df.select(typed_number(F.col("n"), "int", [*NA_TOKENS, "-12"])).collect()[2][0] is None
    # Most of a delivery is typed without a pattern.
    plain = F.when(F.col("n").isin("0", "7", "-12"), F.col("n"))
    with pytest.MonkeyPatch.context() as m:
        m.setattr("tarmac.sources.readers.NUMBER_PATTERN", "^no text matches$")
        assert df.select(typed_number(plain, "int")).collect()[:3] == [(0,), (7,), (-12,)]


def write_delivery_files(folder, deliveries):
    cols = list(FLIGHT_FIELDS) + list(EXTRA_FLIGHT_FIELDS)
    for i, (name, when, lines) in enumerate(deliveries):
        rows = flight_rows(lines, files=[(name, when)] * len(lines))
        table = pa.table({**{c: pa.array([r[c] for r in rows], pa.string()) for c in cols},
                          "source_file": pa.array([r["source_file"] for r in rows], pa.string()),
                          "received_at": pa.array([r["received_at"] for r in rows], pa.timestamp("us", tz="UTC"))})
        pq.write_table(table, os.path.join(folder, f"flight_records_{i:03d}.parquet"))
        os.utime(os.path.join(folder, f"flight_records_{i:03d}.parquet"), (1_600_000_000 + i, 1_600_000_000 + i))


def test_streamed_staging_equals_batch_and_survives_restarts(spark, full_source):
    folder = tempfile.mkdtemp(prefix="run-deliveries-")
    run = tempfile.mkdtemp(prefix="run-stream-")
    write_delivery_files(folder, DELIVERIES[:2])
    stage_deliveries(spark, folder, f"{run}/stg", f"{run}/ckpt", files_per_batch=1)
    stage_deliveries(spark, folder, f"{run}/stg", f"{run}/ckpt", files_per_batch=1)
    write_delivery_files(folder, DELIVERIES)
    streamed = stage_deliveries(spark, folder, f"{run}/stg", f"{run}/ckpt", files_per_batch=2)
    batch = FlightWarehouse(spark, full_source).stg_flights
    assert normalized(spark_rows(streamed)) == normalized(spark_rows(batch))


def test_streams_read_a_table_of_part_files(spark, full_source):
    folder, run = tempfile.mkdtemp(prefix="run-deliveries-"), tempfile.mkdtemp(prefix="run-stream-")
    spark.read.parquet(f"{full_source}/flight_records.parquet").repartition(2).write.parquet(f"{folder}/flight_records.parquet")
    streamed = stage_deliveries(spark, folder, f"{run}/stg", f"{run}/ckpt")
    assert normalized(spark_rows(streamed)) == normalized(spark_rows(FlightWarehouse(spark, full_source).stg_flights))


# The latest delivery first, and each delivery split into single records.
SPLIT_AND_REVERSED = [(name, when, [line]) for name, when, lines in reversed(DELIVERIES) for line in lines]


@pytest.mark.parametrize("deliveries, files_per_batch", [(DELIVERIES, 1), (SPLIT_AND_REVERSED, 4)])
def test_streamed_fact_equals_replay(spark, full_source, deliveries, files_per_batch):
    folder = tempfile.mkdtemp(prefix="run-deliveries-")
    run = tempfile.mkdtemp(prefix="run-stream-")
    write_delivery_files(folder, deliveries)
    w = FlightWarehouse(spark, full_source)
    streamed = load_fact_deliveries(spark, folder, f"{run}/fact", f"{run}/ckpt", w.dim_airport.persist(),
                                    w.dim_aircraft_keys.persist(), files_per_batch=files_per_batch)
    keys = [r[0] for r in streamed.select("Flight_Business_Key").collect()]
    assert keys.count(None) == 2
    replay = jobs.fact_flights_incremental_job(spark, full_source).where(F.col("Flight_Business_Key").isNotNull())
    assert normalized(spark_rows(streamed.where(F.col("Flight_Business_Key").isNotNull()))) == normalized(spark_rows(replay))


def test_first_deliveries_are_found_in_one_move(spark):
    rows = spark.createDataFrame([("k", 1, "b"), ("k", 1, "a"), ("k", 1, "a"), (None, 0, "a")], f"{FACT_KEY} string, received_at int, source_file string")
    first = first_deliveries(rows)
    assert moves(first) == 1 and [tuple(r) for r in first.collect()] == [("k", 1, "a")] * 2


def test_only_inputs_with_few_splits_are_spread(spark):
    cores = spark.sparkContext.defaultParallelism
    assert balanced(spark.range(0, 100, 1, cores // 2 + 1), ["id"]).rdd.getNumPartitions() == cores // 2 + 1
    assert balanced(spark.range(0, 100, 1, 1), ["id"]).rdd.getNumPartitions() == cores
