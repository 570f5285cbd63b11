"""Job entry points: each takes ``(spark, source_dir)`` -- a folder holding the five delivered
tables as Parquet -- and returns the job's result as a DataFrame.

Jobs that write tables write them into a fresh warehouse folder under the session's shared
``spark.checkpoint.dir`` and return the table as written. Those with a ``target`` can extend a lasting
warehouse there instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans import audits as A
from tarmac.plans import checks as C
from tarmac.plans import raw as RAW
from tarmac.plans import reports as REP
from tarmac.plans.airport_ids import recover_airport_codes, with_recovered_codes
from tarmac.plans.comparison import fair_airline_comparison
from tarmac.plans.connections import missed_connections, staged_with_arrivals
from tarmac.plans.deliveries import load_new_files, merge_corrections
from tarmac.plans.fact import FACT_COLUMNS, FACT_KEY, fact_flights, replay_file_loads
from tarmac.plans.forecast import forecast_arrival_delay, learn_arrival_delay
from tarmac.plans.ground import staged_with_clocks, taxi_queue_congestion, turnaround_times
from tarmac.plans.history import ontime_revisions, record_history, recorded_files
from tarmac.plans.maker_mapping import maker_mapping_stats, resolve_makers
from tarmac.plans.warehouse import FlightWarehouse
from tarmac.session import new_run_dir
from tarmac.sources.sinks import Warehouse


def _target(spark: SparkSession, job: str, target: str | None = None) -> Warehouse:
    return Warehouse(spark, target or new_run_dir(spark, job))


def _stored(spark: SparkSession, source_dir: str, job: str, target: str | None = None) -> FlightWarehouse:
    """The warehouse over ``source_dir`` with its dimensions kept in ``target`` or a fresh run folder."""
    return FlightWarehouse(spark, source_dir, store=_target(spark, job, target))


def _reading(spark: SparkSession, source_dir: str, job: str) -> FlightWarehouse:
    """The warehouse for a job that only reports: it keeps the small dimensions as files, registers
    no table, and scans the flight columns that it needs instead of storing staged flights."""
    store = Warehouse(spark, new_run_dir(spark, job), catalog=False)
    return FlightWarehouse(spark, source_dir, store=store, store_staging=False)


# ---------------------------------------------------------------- raw loads and seed

def load_raw_flights_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace ``raw.Raw_Flights`` with the 24 typed on-time columns of every record."""
    return _target(spark, "load_raw_flights").materialize(RAW.load_raw_flights(spark, source_dir), "raw.Raw_Flights")


def load_raw_airports_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace ``raw.Raw_Airports`` with the five airport columns."""
    return _target(spark, "load_raw_airports").materialize(RAW.load_raw_airports(spark, source_dir), "raw.Raw_Airports")


def load_raw_aircraft_faa_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace ``raw.Raw_Aircraft_FAA`` with six registry columns."""
    return _target(spark, "load_raw_aircraft_faa").materialize(
        RAW.load_raw_aircraft_faa(spark, source_dir), "raw.Raw_Aircraft_FAA")


def load_raw_aircraft_db_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace ``raw.Raw_Aircraft_DB`` with five open-database columns."""
    return _target(spark, "load_raw_aircraft_db").materialize(
        RAW.load_raw_aircraft_db(spark, source_dir), "raw.Raw_Aircraft_DB")


def load_airline_seed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the ``seeds.airlines`` seed table."""
    return _target(spark, "load_airline_seed").materialize(RAW.load_airline_seed(spark, source_dir), "seeds.airlines")


# ---------------------------------------------------------------- staging

def stg_flights_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write ``stg.stg_flights``: every raw flight typed and cleaned."""
    return _target(spark, "stg_flights").materialize(FlightWarehouse(spark, source_dir).stg_flights, "stg.stg_flights")


def stg_airports_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write ``stg.stg_airports``."""
    return _target(spark, "stg_airports").materialize(FlightWarehouse(spark, source_dir).stg_airports, "stg.stg_airports")


def stg_aircraft_faa_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write ``stg.stg_aircraft_faa`` with canonical manufacturer names."""
    return _target(spark, "stg_aircraft_faa").materialize(
        FlightWarehouse(spark, source_dir).stg_aircraft_faa, "stg.stg_aircraft_faa")


def stg_aircraft_db_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write ``stg.stg_aircraft_db``: one latest US record per registration."""
    return _target(spark, "stg_aircraft_db").materialize(
        FlightWarehouse(spark, source_dir).stg_aircraft_db, "stg.stg_aircraft_db")


# ---------------------------------------------------------------- dimensions

def _dimension_job(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Build one dimension into a fresh run folder; staged flights feed it directly, since
    they have no other reader in the job."""
    w = FlightWarehouse(spark, source_dir, store=_target(spark, name), store_staging=False)
    return getattr(w, name)


def dim_airport_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write ``core.dim_airport``."""
    return _dimension_job(spark, source_dir, "dim_airport")


def dim_airline_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write ``core.dim_airline``."""
    return _dimension_job(spark, source_dir, "dim_airline")


def dim_aircraft_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write ``core.dim_aircraft`` (builds the maker mapping)."""
    return _dimension_job(spark, source_dir, "dim_aircraft")


def dim_cancellation_reason_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write ``core.dim_cancellation_reason``."""
    return _dimension_job(spark, source_dir, "dim_cancellation_reason")


def dim_date_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write ``core.dim_date``."""
    return _dimension_job(spark, source_dir, "dim_date")


def dim_time_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write ``core.dim_time``."""
    return _dimension_job(spark, source_dir, "dim_time")


# ---------------------------------------------------------------- fact

def fact_flights_initial_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """First fact load: writes ``stg.stg_flights``, ``core.dim_airport`` and ``core.dim_aircraft``, then creates
    ``core.fact_flights`` from them. Run again on the same ``target``, it appends only flights not stored yet."""
    w = _stored(spark, source_dir, "fact_flights_initial", target)
    fact = fact_flights(w.stg_flights, w.dim_airport, w.dim_aircraft)
    return w.store.append_new(fact, "core.fact_flights", "Flight_Business_Key")


def fact_flights_incremental_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact table after loading every delivery file in arrival order, append-only.

    Equivalent to one append-only load per file (the dimensions it looks up do not change
    keys or multiplicities as files are added), computed as one set-based replay and written
    to ``core.fact_flights``.
    """
    from tarmac.plans.staging import stg_flights

    delivery = ("source_file", "received_at")
    w = _stored(spark, source_dir, "fact_flights_incremental")
    raw = RAW.load_raw_flights(spark, source_dir, with_delivery=True)
    staged = w.store.materialize(stg_flights(raw, keep=delivery), "stg.stg_flight_deliveries")
    w.stg_flights = staged.drop(*delivery)
    fact = fact_flights(staged, w.dim_airport, w.dim_aircraft_keys, keep=delivery)
    return w.store.materialize(replay_file_loads(fact), "core.fact_flights")


def daily_warehouse_loads_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Load the delivery files that the warehouse in ``target`` (a fresh folder by default) has not
    logged yet; returns the log of what each file added."""
    return load_new_files(spark, source_dir, target or new_run_dir(spark, "daily_warehouse_loads"))


def merge_flight_corrections_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The fact with every flight as last delivered, merged into ``target`` (a fresh folder by default)."""
    return merge_corrections(spark, source_dir, target or new_run_dir(spark, "merge_flight_corrections"))


def recover_airport_codes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which listed airport each five-digit airport id stands for."""
    w = FlightWarehouse(spark, source_dir)
    return recover_airport_codes(w.stg_flights, w.stg_airports)


def repair_fact_airports_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write ``core.fact_flights`` anew with five-digit airport ids replaced by the codes found for them.

    The fact is built from the delivered flights, never from the stored fact, so a stopped repair can be run again.
    """
    w = _stored(spark, source_dir, "repair_fact_airports", target)
    recovered = w.store.materialize(recover_airport_codes(w.stg_flights, w.stg_airports), "stg.recovered_airport_codes")
    repaired = with_recovered_codes(w.stg_flights, recovered)
    return w.store.materialize(fact_flights(repaired, w.dim_airport, w.dim_aircraft_keys), "core.fact_flights")


def flight_version_history_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Every version of every flight, in a history kept in ``target`` (a fresh folder by default)."""
    return record_history(spark, source_dir, target or new_run_dir(spark, "flight_version_history"))


# ---------------------------------------------------------------- data tests

def _checked_tables(spark: SparkSession, source_dir: str, columns: Sequence[str] = FACT_COLUMNS) -> dict[str, DataFrame]:
    """The six dimensions and the given columns of the initial fact, written once to a run folder and
    read back, so that the tests scan stored tables instead of recomputing the build for each test.

    For the whole fact the staged flights are stored too: typing all their columns is then done once, apart from the lookups.
    """
    store = Warehouse(spark, new_run_dir(spark, "warehouse_checks"), catalog=False)
    w = FlightWarehouse(spark, source_dir, store=store, store_staging=columns == FACT_COLUMNS)
    tables = w.dimensions(with_makers=False)
    tables[C.FACT] = store.materialize(w.fact_flights.select(*columns), f"core.{C.FACT}")
    return tables


_FOREIGN_KEYS = [c for c, _, _ in C.FOREIGN_KEYS]


def warehouse_checks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failures of each of the 40 declared data tests on the built warehouse."""
    return C.count_failures(C.declared_tests(), _checked_tables(spark, source_dir))


def check_unique_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.unique_key_violations(_checked_tables(spark, source_dir, [FACT_KEY]))


def check_not_null_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.not_null_violations(_checked_tables(spark, source_dir, [FACT_KEY, *_FOREIGN_KEYS]))


def check_accepted_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.accepted_value_violations(_checked_tables(spark, source_dir, ["Is_Cancelled", "Is_Diverted"]))


def check_relationships_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.relationship_violations(_checked_tables(spark, source_dir, _FOREIGN_KEYS))


def _row_rule_job(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    w = _reading(spark, source_dir, name)
    table = w.dim_aircraft_keys if C.ROW_RULES[name][0] == "dim_aircraft" else w.fact_flights
    return C.row_rule_violations(name, table)


def check_seat_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _row_rule_job(spark, source_dir, "check_seat_count")


def check_year_built_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _row_rule_job(spark, source_dir, "check_year_built")


def check_distance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _row_rule_job(spark, source_dir, "check_distance")


def check_cancelled_measures_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _row_rule_job(spark, source_dir, "check_cancelled_measures")


def check_diverted_measures_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _row_rule_job(spark, source_dir, "check_diverted_measures")


def check_delay_sum_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _row_rule_job(spark, source_dir, "check_delay_sum")


def check_minor_delays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _row_rule_job(spark, source_dir, "check_minor_delays")


# ---------------------------------------------------------------- maker mapping

def _resolution(spark: SparkSession, source_dir: str, upto: str = "mapping"):
    return resolve_makers(RAW.load_raw_aircraft_faa(spark, source_dir), RAW.load_raw_aircraft_db(spark, source_dir), upto=upto)


def build_maker_mapping_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Build the maker mapping and save it as a headered CSV seed (reused when present)."""
    from tarmac.plans.maker_mapping import MAPPING_SCHEMA
    from tarmac.sources.sinks import reuse_or_build

    path = f"{_target(spark, 'build_maker_mapping', target).root}/seeds/mfr_mapping"
    return reuse_or_build(spark, path, lambda: _resolution(spark, source_dir).mapping, MAPPING_SCHEMA).select(
        "MFR_RAW", F.coalesce(F.col("MFR_CLEAN"), F.lit("")).alias("MFR_CLEAN"))


def maker_name_corpus_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from tarmac.plans.maker_mapping import maker_name_corpus

    return maker_name_corpus(RAW.load_raw_aircraft_faa(spark, source_dir), RAW.load_raw_aircraft_db(spark, source_dir))


def maker_keyword_matches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from tarmac.plans.maker_mapping import maker_keyword_matches

    return maker_keyword_matches(maker_name_corpus_job(spark, source_dir))


def maker_base_names_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from tarmac.plans.maker_mapping import maker_base_names

    return maker_base_names(maker_keyword_matches_job(spark, source_dir))


def maker_name_tfidf_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _resolution(spark, source_dir, "tfidf").tfidf


def maker_similar_pairs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _resolution(spark, source_dir, "similar").similar


def maker_verified_pairs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _resolution(spark, source_dir, "verified").verified


def maker_leader_clusters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _resolution(spark, source_dir).leaders


def maker_mapping_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    res = _resolution(spark, source_dir)
    return maker_mapping_stats(res.mapping, res.matches)


# ---------------------------------------------------------------- reports

def ontime_by_airline_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _reading(spark, source_dir, "ontime_by_airline_month")
    return REP.ontime_by_airline_month(w.fact_flights, w.dim_airline)


def delay_cause_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return REP.delay_cause_totals(_reading(spark, source_dir, "delay_cause_totals").fact_flights)


def cancellations_by_reason_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _reading(spark, source_dir, "cancellations_by_reason_month")
    return REP.cancellations_by_reason_month(w.fact_flights, w.dim_cancellation_reason)


def airport_departure_delays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _reading(spark, source_dir, "airport_departure_delays")
    return REP.airport_departure_delays(w.fact_flights, w.dim_airport)


def route_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return REP.route_summary(_reading(spark, source_dir, "route_summary").fact_flights)


def delay_by_time_of_day_season_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return REP.delay_by_time_of_day_season(_reading(spark, source_dir, "delay_by_time_of_day_season").fact_flights)


def delay_by_aircraft_age_job(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _reading(spark, source_dir, "delay_by_aircraft_age")
    return REP.delay_by_aircraft_age(w.fact_flights, w.dim_aircraft_keys)


def fleet_by_manufacturer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return REP.fleet_by_manufacturer(FlightWarehouse(spark, source_dir).dim_aircraft)


def tail_utilization_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return REP.tail_utilization(FlightWarehouse(spark, source_dir).stg_flights)


def reactionary_delays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Knock-on delays per carrier and month over consecutive same-day legs of each aircraft."""
    return REP.reactionary_delays(FlightWarehouse(spark, source_dir).stg_flights)


def route_carrier_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carrier shares of flights and delayed flights per airport pair and month."""
    return REP.route_carrier_share(FlightWarehouse(spark, source_dir).stg_flights)


def taxi_queue_congestion_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How taxi-out time at each airport varies with the number of aircraft already taxiing."""
    return taxi_queue_congestion(FlightWarehouse(spark, source_dir).stg_flights)


def turnaround_times_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scheduled and actual ground time of aircraft between consecutive flights, per airport."""
    return turnaround_times(staged_with_clocks(spark, source_dir))


def missed_connections_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often passengers miss a connecting flight, per airport and scheduled layover."""
    return missed_connections(staged_with_arrivals(spark, source_dir))


def fair_airline_comparison_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean arrival delay per airline, as flown and adjusted for its airports, hours and months."""
    return fair_airline_comparison(FlightWarehouse(spark, source_dir).stg_flights)


def ontime_revisions_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """How each month's on-time figures changed as late files and corrections came in."""
    root = target or new_run_dir(spark, "ontime_revisions")
    history = record_history(spark, source_dir, root)
    return ontime_revisions(history, recorded_files(spark, root))


def predict_arrival_delay_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learn from the flights of 2015 how late those of 2016 arrive; the model is saved in the run's folder."""
    staged = FlightWarehouse(spark, source_dir).stg_flights
    model = learn_arrival_delay(staged.where("Year = 2015"), f"{new_run_dir(spark, 'predict_arrival_delay')}/model")
    return forecast_arrival_delay(staged.where("Year = 2016"), model)


def top_delayed_routes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return REP.top_delayed_routes(FlightWarehouse(spark, source_dir).stg_flights)


def hub_monthly_rank_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return REP.hub_monthly_rank(FlightWarehouse(spark, source_dir).stg_flights)


def weekend_vs_weekday_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return REP.weekend_vs_weekday(_reading(spark, source_dir, "weekend_vs_weekday").fact_flights)


def carrier_type_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _reading(spark, source_dir, "carrier_type_summary")
    return REP.carrier_type_summary(w.fact_flights, w.dim_airline)


def approx_delay_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return REP.approx_delay_quantiles(FlightWarehouse(spark, source_dir).stg_flights)


def approx_distinct_tails_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return REP.approx_distinct_tails(FlightWarehouse(spark, source_dir).stg_flights)


# ---------------------------------------------------------------- audits

def duplicate_flight_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.duplicate_flight_keys(RAW.load_raw_flights(spark, source_dir, with_delivery=True))


def ignored_flight_corrections_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.ignored_flight_corrections(RAW.load_raw_flights(spark, source_dir, with_delivery=True))


def flights_unknown_aircraft_job(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _reading(spark, source_dir, "flights_unknown_aircraft")
    return A.flights_unknown_aircraft(w.stg_flights, w.dim_aircraft_keys)


def unknown_airport_codes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _reading(spark, source_dir, "unknown_airport_codes")
    return A.unknown_airport_codes(w.stg_flights, w.dim_airport)


def orphan_airline_codes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    w = FlightWarehouse(spark, source_dir)
    return A.orphan_airline_codes(w.stg_flights, w.airlines)


def registry_maker_conflicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    w = FlightWarehouse(spark, source_dir)
    return A.registry_maker_conflicts(w.stg_aircraft_faa, w.stg_aircraft_db)


def repeated_registrations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.repeated_registrations(RAW.load_raw_aircraft_db(spark, source_dir))


def faa_duplicate_tails_job(spark: SparkSession, source_dir: str) -> DataFrame:
    w = _reading(spark, source_dir, "faa_duplicate_tails")
    return A.faa_duplicate_tails(w.stg_aircraft_faa_tails, w.stg_flights, w.fact_flights)


def weekday_mismatches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.weekday_mismatches(FlightWarehouse(spark, source_dir).stg_flights)


def raw_null_token_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.raw_null_token_counts(RAW.read_flight_records(spark, source_dir))


def flight_record_rejects_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.flight_record_rejects(RAW.read_flight_records(spark, source_dir, with_delivery=True))




# ---------------------------------------------------------------- the whole job

def build_warehouse_job(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Run the whole build into ``target`` or a fresh warehouse folder; one row per data test.

    On a warehouse built before, the maker mapping is reused and the fact extended. Failed tests are
    logged as errors; ``python -m tarmac.plans.build`` also ends with a failure status then.
    """
    from tarmac.plans.build import build_warehouse

    return build_warehouse(spark, source_dir, target or new_run_dir(spark, "build_warehouse")).results
