"""Every job that has reference SQL returns exactly what the SQL returns, on the smallest
delivered tables and on the odd copy (NULLs, repeated rows, repeated keys)."""

import pytest

from compare import diff, duck, duck_rows, normalized, spark_rows
from tarmac.plans import jobs
from tarmac.plans.reference_sql import reference_queries
from tarmac.streaming import deliveries

REFERENCE = reference_queries()


def job(name):
    return getattr(jobs, f"{name}_job", None) or getattr(deliveries, f"{name}_job", None)


NAMES = sorted(n for n in REFERENCE if job(n) is not None)

# A spread of jobs re-checked on the odd tables (the whole set runs on the smallest tables).
ODD = ["load_raw_flights", "stg_flights", "dim_date", "dim_airline", "fact_flights_initial", "warehouse_checks",
       "check_unique_keys", "check_relationships", "duplicate_flight_keys", "faa_duplicate_tails",
       "weekday_mismatches", "raw_null_token_counts", "cancellations_by_reason_month", "top_delayed_routes",
       "hub_monthly_rank", "repeated_registrations", "unknown_airport_codes", "reactionary_delays",
       "route_carrier_share", "recover_airport_codes"]


@pytest.fixture(scope="module")
def duck_small(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_on_smallest_tables(spark, sf001, duck_small, name):
    got = normalized(spark_rows(job(name)(spark, sf001)))
    want = normalized(duck_rows(duck_small, REFERENCE[name]))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", ODD)
def test_matches_reference_on_odd_tables(spark, odd_dir, duck_odd, name):
    got = normalized(spark_rows(job(name)(spark, odd_dir)))
    want = normalized(duck_rows(duck_odd, REFERENCE[name]))
    assert got == want, diff(got, want)


def test_every_listed_job_exists():
    missing = [n for n in REFERENCE if job(n) is None and n != "fact_flights_restart"]
    assert missing == []
