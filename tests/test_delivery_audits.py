"""Repeated and corrected deliveries: what counts as one version, and how little of it moves between tasks."""

from compare import moves
from small_warehouse import write_tables
from tarmac.plans.audits import duplicate_flight_keys, ignored_flight_corrections, loaded_version
from tarmac.plans.raw import FLIGHT_COLUMNS, load_raw_flights
from test_loads import DELIVERIES, rows_until


def test_versions_are_short_and_equal_only_for_equal_columns(spark):
    schema = ", ".join(f"{c} {kind}" for c, kind in FLIGHT_COLUMNS.items())
    row = lambda **values: tuple(values.get(c) for c in FLIGHT_COLUMNS)
    # Made up to look alike when written one after the other.
    differing = [row(), row(AIRLINE="-"), row(AIRLINE=""), row(TAIL_NUMBER="-"), row(AIRLINE="A;1:B"), row(AIRLINE="A", TAIL_NUMBER="B"),
                 row(AIRLINE="AB"), row(TAIL_NUMBER="AB"), row(YEAR=1), row(MONTH=1), row(TAXI_IN=0.0), row(TAXI_OUT=0.0)]
    versions = [r[0] for r in spark.createDataFrame([*differing, row(TAXI_IN=-0.0)], schema).select(loaded_version()).collect()]
    assert len(set(versions)) == len(differing) and versions[-1] == versions[-3] and {len(v) for v in versions} == {16}


def test_corrections_are_found_after_one_move_by_version_and_one_by_key(spark):
    raw = load_raw_flights(spark, write_tables(spark, flights=rows_until(len(DELIVERIES))), with_delivery=True)
    assert moves(ignored_flight_corrections(raw)) == 2
    assert {r["rows"] >= 2 for r in duplicate_flight_keys(raw).collect()} == {True}
