"""The history of flights against plain Python: any order of files, late files, returns to an older state."""

import calendar
import datetime
import random
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from compare import diff, moves, normalized, spark_rows
from small_warehouse import FLIGHTS, flight_rows, with_field, write_tables
from tarmac.plans import history, jobs
from tarmac.plans.history import HISTORY, HISTORY_COLUMNS, flight_states, flight_versions
from tarmac.plans.raw import load_raw_flights
from tarmac.plans.staging import stg_flights
from tarmac.sources.versions import VersionedTables

STATE = HISTORY_COLUMNS[4:]


@pytest.fixture(scope="module")
def deliveries():
    """Made-up files, some arriving at one time or across a month's end, with changing delays of three flights."""
    rng, rows = random.Random(8), []
    for n in range(14):
        at = datetime.datetime(2015, 1, 30, 23) + datetime.timedelta(hours=rng.choice((0, 1, 25, 400, 900, 1700, 3000)))
        for _ in range(rng.randrange(1, 5)):
            line = rng.choice(FLIGHTS[:4])
            if rng.random() < 0.8:
                line = with_field(line, "ARRIVAL_DELAY", rng.choice(("", "3", "40")))
            rows += flight_rows([line], files=[(f"f{n:02}.csv", at)])
    return rows + flight_rows([with_field(FLIGHTS[0], "AIRLINE", "")], files=[("lonely.csv", datetime.datetime(2015, 9, 9))])


def versions_of(staged):
    """Versions by the plain rule, from staged rows with their key and file."""
    states = defaultdict(dict)
    rank = lambda state: [(v is not None, v if v is not None else 0) for v in state]
    for r in staged:
        if r["Flight_Business_Key"] is not None:
            file, state = (r["received_at"], r["source_file"]), tuple(r[c] for c in STATE)
            states[r["Flight_Business_Key"]][file] = max(state, states[r["Flight_Business_Key"]].get(file, state), key=rank)
    out = []
    for key, files in states.items():
        opened = []
        for file in sorted(files):
            if not opened or opened[-1][1] != files[file]:
                opened.append((file[0], files[file]))
        ends = [at for at, _ in opened[1:]] + [None]
        out += [(key, n, at, end, *state) for n, ((at, state), end) in enumerate(zip(opened, ends), 1)]
    return out


@pytest.fixture(scope="module")
def expected(spark, deliveries):
    from tarmac.plans.fact import flight_business_key

    raw = load_raw_flights(spark, write_tables(spark, flights=deliveries), with_delivery=True)
    staged = stg_flights(raw, keep=("source_file", "received_at")).withColumn("Flight_Business_Key", flight_business_key())
    return versions_of(staged.collect())


def test_files_in_any_order_give_one_history(spark, deliveries, expected):
    want = normalized(expected)
    got = normalized(spark_rows(jobs.flight_version_history_job(spark, write_tables(spark, flights=deliveries))))
    assert got == want and max(r[1] for r in expected) > 3, diff(got, want)

    root, files = tempfile.mkdtemp(prefix="run-history-"), sorted({r["source_file"] for r in deliveries})
    random.Random(1).shuffle(files)
    for loaded in (files[:5], files[:9], files, files):
        part = write_tables(spark, flights=[r for r in deliveries if r["source_file"] in loaded])
        got = normalized(spark_rows(jobs.flight_version_history_job(spark, part, root)))
    assert got == want, diff(got, want)
    tables = VersionedTables(spark, root)
    assert tables.version() == 3 and all(len(parts) == 1 for parts in tables.folders()[HISTORY].values())


def test_revisions_show_what_was_known_at_each_months_end(spark, deliveries, expected):
    ends = {(r["received_at"].year, r["received_at"].month) for r in deliveries}
    want = []
    for y, m in ends:
        last = datetime.date(y, m, calendar.monthrange(y, m)[1])
        cut, months = datetime.datetime.combine(last, datetime.time()) + datetime.timedelta(days=1), defaultdict(list)
        for _, _, start, end, *state in expected:
            if start < cut and (end is None or end >= cut):
                flight = dict(zip(STATE, state))
                months[flight["Year"], flight["Month"]].append(flight)
        for (year, month), known in months.items():
            delays = [float(f["Arrival_Delay"]) for f in known if not f["Is_Cancelled"] and not f["Is_Diverted"] and f["Arrival_Delay"] is not None]
            late = sum(d >= 15 for d in delays)
            want.append((year, month, last, len(known), sum(f["Is_Cancelled"] for f in known), late,
                         sum(delays) / len(delays) if delays else None, 1 - late / len(delays) if delays else None))
    got = normalized(spark_rows(jobs.ontime_revisions_job(spark, write_tables(spark, flights=deliveries))))
    assert got == normalized(want) and len(ends) > 3, diff(got, normalized(want))


def test_no_deliveries(spark):
    source = write_tables(spark, flights=[])
    assert jobs.flight_version_history_job(spark, source).columns == list(HISTORY_COLUMNS)
    assert jobs.ontime_revisions_job(spark, source).collect() == []


def test_flights_are_moved_once_on_their_way_into_the_history(spark, deliveries):
    raw = load_raw_flights(spark, write_tables(spark, flights=deliveries), with_delivery=True)
    files = raw.select("source_file", "received_at").distinct().localCheckpoint()
    assert moves(flight_versions(flight_states(stg_flights(raw, keep=("source_file",)), files))) == 1


def test_a_large_month_is_shared_among_tasks(spark, deliveries, expected, monkeypatch):
    monkeypatch.setattr(history, "SHARE_ROWS", 20)
    source = write_tables(spark, flights=deliveries)
    got, want = normalized(spark_rows(jobs.flight_version_history_job(spark, source))), normalized(expected)
    assert got == want, diff(got, want)

    raw = load_raw_flights(spark, source, with_delivery=True).where("DAY = 1 and MONTH = 1")
    flights = stg_flights(raw.crossJoin(spark.range(200)).withColumn("FLIGHT_NUMBER", F.col("id").cast("int")), keep=("source_file",))
    files = raw.groupBy("source_file").agg(F.min("received_at").alias("received_at")).localCheckpoint()
    sizes = flights.groupBy("Year", "Month").agg(F.count("*").alias("rows"))
    tasks = flight_states(flights, files, sizes).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 5 and max(r["count"] for r in tasks) < sum(r["count"] for r in tasks) / 3
