"""Loads into a lasting warehouse: one run, many runs and a stopped run leave the same tables."""

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import moves, normalized, spark_rows
from small_warehouse import FLIGHTS, flight_rows, with_field, write_tables
from tarmac.plans import deliveries, jobs
from tarmac.plans.deliveries import FACT, VERSIONS, load_new_files, merge_versions
from tarmac.plans.fact import FACT_COLUMNS, fact_flights
from tarmac.plans.raw import load_raw_flights
from tarmac.plans.staging import stg_flights
from tarmac.plans.warehouse import FlightWarehouse
from tarmac.sources.sinks import Warehouse
from tarmac.sources.versions import Change, VersionedTables
from test_loads import DELIVERIES, at, rows_until


def kept(spark, root):
    return normalized(spark_rows(VersionedTables(spark, root).read(FACT).select(*FACT_COLUMNS)))


def log_rows(log):
    return sorted(tuple(r) for r in log.collect())


def test_one_run_many_runs_and_a_stopped_run_agree(spark, monkeypatch):
    whole = write_tables(spark, flights=rows_until(len(DELIVERIES)))
    once, often = (tempfile.mkdtemp(prefix="run-daily-") for _ in range(2))
    log = log_rows(load_new_files(spark, whole, once))
    #        received, appended, known, keyless rows and keys stored after each load
    assert [r[3:] for r in log] == [(4, 3, 0, 1, 2), (1, 1, 0, 0, 3), (3, 1, 2, 0, 4), (2, 1, 0, 1, 5)]

    for k in range(1, len(DELIVERIES) + 1):
        source = write_tables(spark, flights=rows_until(k))
        if k == 3:  # stopped after all data files were written, before they count
            with monkeypatch.context() as m:
                m.setattr("tarmac.sources.versions.write_whole", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
                with pytest.raises(KeyboardInterrupt):
                    load_new_files(spark, source, often)
            assert VersionedTables(spark, often).version() == 2
        got = log_rows(load_new_files(spark, source, often))
        assert got == log[:k]
    assert kept(spark, once) == kept(spark, often)

    monkeypatch.setattr(deliveries, "build_maker_mapping", None)  # the saved one serves
    assert log_rows(load_new_files(spark, whole, often)) == log and VersionedTables(spark, often).version() == 4


def test_a_load_reads_only_its_own_months(spark):
    root = tempfile.mkdtemp(prefix="run-daily-")
    load_new_files(spark, write_tables(spark, flights=rows_until(4)), root)
    tables = VersionedTables(spark, root)
    assert set(tables.folders()[FACT]) == {"201501", "201504", "201507", "201510"}
    files = tables.read(FACT, ["201504"]).inputFiles()
    assert files and all("fact_month=201504" in f for f in files)


def test_whole_flights_stay_put_while_keys_are_compared(spark, monkeypatch):
    """The last file, made up like all others, only repeats flights."""
    moved, materialize, append = [], Warehouse.materialize, Change.append
    whole = lambda df: [moves(df)] if "Flight_Number" in df.columns else []
    monkeypatch.setattr(Warehouse, "materialize", lambda self, df, *a, **b: moved.extend(whole(df)) or materialize(self, df, *a, **b))
    monkeypatch.setattr(Change, "append", lambda self, df, *a, **b: moved.extend(whole(df)) or append(self, df, *a, **b))
    again = flight_rows(FLIGHTS[:2], files=[("ontime/feed00/20150110.csv", at(10))] * 2)
    source = write_tables(spark, flights=[*rows_until(len(DELIVERIES)), *again])
    log = log_rows(load_new_files(spark, source, tempfile.mkdtemp(prefix="run-daily-")))
    assert [r[3:] for r in log[3:]] == [(2, 1, 0, 1, 5), (2, 0, 2, 0, 5)]
    assert moved == [0, 0]


@pytest.fixture(scope="module")
def versions(spark):
    """Made-up versions of a few flights from several files: corrections, ties within a file, values gone missing."""
    rng, rows = random.Random(4), []
    for n in range(12):
        for _ in range(4):
            line = with_field(with_field(rng.choice(FLIGHTS[:3]), "ARRIVAL_DELAY", rng.choice(("", "3", "40", "-7"))), "TAXI_IN", rng.choice(("", "5", "6")))
            rows += flight_rows([line], files=[(f"feed{n % 3}.csv", DELIVERIES[n % 4][1])])
    rows += flight_rows([with_field(FLIGHTS[0], "AIRLINE", "")])
    source = write_tables(spark, flights=rows)
    w = FlightWarehouse(spark, source)
    staged = stg_flights(load_raw_flights(spark, source, with_delivery=True), keep=("source_file", "received_at"))
    return source, fact_flights(staged, w.dim_airport, w.dim_aircraft_keys, keep=("source_file", "received_at")).cache()


def latest(rows):
    best = {}
    low = lambda v: (v is not None, v if v is not None else 0)
    for r in rows:
        rank = (r.received_at, r.source_file, *(low(r[c]) for c in FACT_COLUMNS))
        if r.Flight_Business_Key is not None and rank > best.get(r.Flight_Business_Key, ((),))[0:1][0]:
            best[r.Flight_Business_Key] = (rank, tuple(r[c] for c in FACT_COLUMNS))
    return normalized(v for _, v in best.values())


def test_merges_in_any_order_keep_the_last_version(spark, versions):
    source, fact = versions
    want = latest(fact.collect())
    assert normalized(spark_rows(jobs.merge_flight_corrections_job(spark, source))) == want and want.total() == 3
    files = [tuple(r) for r in fact.select("source_file", "received_at").distinct().collect()]
    tables = VersionedTables(spark, tempfile.mkdtemp(prefix="run-merge-"))
    random.Random(5).shuffle(files)
    for name, at in [*files[:5], *files[:2]]:
        merged = merge_versions(tables, fact.where((F.col("source_file") == name) & (F.col("received_at") == F.lit(at))))
        april = tables.folders()[VERSIONS].get("201504")
    merged = merge_versions(tables, fact.where("Date_SK < 20150201"))
    assert tables.folders()[VERSIONS].get("201504") == april  # an untouched month keeps its files
    merged = merge_versions(tables, fact)
    assert normalized(spark_rows(merged)) == want


def test_a_first_merge_moves_flights_once(spark, monkeypatch):
    written = []
    replace = Change.replace
    monkeypatch.setattr(Change, "replace", lambda self, df, *a, **b: written.append(moves(df)) or replace(self, df, *a, **b))
    jobs.merge_flight_corrections_job(spark, write_tables(spark, flights=rows_until(len(DELIVERIES))))
    assert written == [1]
