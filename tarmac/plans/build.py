"""The whole job: maker mapping, raw loads, staging, dimensions and fact, each table tested
right after it is built; a failed test skips every table built from it."""

from __future__ import annotations

import logging
import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans import checks as C
from tarmac.plans import dimensions as D
from tarmac.plans import raw as RAW
from tarmac.plans import staging as S
from tarmac.plans.fact import FACT_KEY, fact_flights
from tarmac.plans.maker_mapping import MAPPING_SCHEMA, build_maker_mapping
from tarmac.sources.sinks import Warehouse, reuse_or_build

log = logging.getLogger(__name__)

# Upstream tables of each built table (only tables that have tests or feed tested tables).
DEPENDS_ON = {
    "dim_airport": ("stg_airports",),
    "dim_airline": ("stg_flights",),
    "dim_aircraft": ("stg_aircraft_faa", "stg_aircraft_db", "stg_flights"),
    "dim_cancellation_reason": ("stg_flights",),
    "dim_date": ("stg_flights",),
    "dim_time": ("stg_flights",),
    "fact_flights": ("stg_flights", "dim_airport", "dim_aircraft"),
}


@dataclass
class BuildResult:
    results: DataFrame
    failed_tests: list[str]
    skipped_tables: list[str]

    @property
    def succeeded(self) -> bool:
        return not self.failed_tests


def build_warehouse(spark: SparkSession, source_dir: str, target_root: str) -> BuildResult:
    """Build (or incrementally extend) the warehouse under ``target_root``.

    The maker mapping is reused when a saved one exists. Dimensions are rebuilt in full; the
    fact is created on the first run and afterwards receives only unseen business keys.
    Returns every test's failure count (NULL for tests that did not run).
    """
    wh = Warehouse(spark, target_root)
    mapping = reuse_or_build(
        spark, f"{target_root}/seeds/mfr_mapping",
        lambda: build_maker_mapping(RAW.load_raw_aircraft_faa(spark, source_dir), RAW.load_raw_aircraft_db(spark, source_dir)),
        MAPPING_SCHEMA,
    )
    raw_flights = wh.materialize(RAW.load_raw_flights(spark, source_dir), "raw.Raw_Flights")
    raw_airports = wh.materialize(RAW.load_raw_airports(spark, source_dir), "raw.Raw_Airports")
    raw_faa = wh.materialize(RAW.load_raw_aircraft_faa(spark, source_dir), "raw.Raw_Aircraft_FAA")
    raw_db = wh.materialize(RAW.load_raw_aircraft_db(spark, source_dir), "raw.Raw_Aircraft_DB")
    airlines = wh.materialize(RAW.load_airline_seed(spark, source_dir), "seeds.airlines")

    built: dict[str, DataFrame] = {
        "stg_flights": wh.materialize(S.stg_flights(raw_flights), "stg.stg_flights"),
        "stg_airports": wh.materialize(S.stg_airports(raw_airports), "stg.stg_airports"),
        "stg_aircraft_faa": wh.materialize(S.stg_aircraft_faa(raw_faa, mapping), "stg.stg_aircraft_faa"),
        "stg_aircraft_db": wh.materialize(S.stg_aircraft_db(raw_db, mapping), "stg.stg_aircraft_db"),
    }
    builders = {
        "dim_airport": lambda: D.dim_airport(built["stg_airports"]),
        "dim_airline": lambda: D.dim_airline(airlines, built["stg_flights"]),
        "dim_aircraft": lambda: D.dim_aircraft(built["stg_aircraft_faa"], built["stg_aircraft_db"], built["stg_flights"]),
        "dim_cancellation_reason": lambda: D.dim_cancellation_reason(built["stg_flights"]),
        "dim_date": lambda: D.dim_date(built["stg_flights"]),
        "dim_time": lambda: D.dim_time(built["stg_flights"]),
        "fact_flights": lambda: fact_flights(built["stg_flights"], built["dim_airport"], built["dim_aircraft"]),
    }
    tests = C.declared_tests()
    counts: dict[str, int | None] = {t.name: None for t in tests}
    failed_tables: set[str] = set()
    skipped: list[str] = []
    for table, build in builders.items():
        if any(dep in failed_tables or dep in skipped for dep in DEPENDS_ON[table]):
            skipped.append(table)
            log.warning("skipping %s: an upstream test failed", table)
            continue
        if table == "fact_flights":
            built[table] = wh.append_new(build(), "core.fact_flights", FACT_KEY)
        else:
            built[table] = wh.materialize(build(), f"core.{table}")
        mine = [t for t in tests if t.table == table]
        for row in C.count_failures(mine, built).collect():
            counts[row["test_name"]] = row["failures"]
            if row["failures"]:
                failed_tables.add(table)
    failed = [name for name, n in counts.items() if n]
    results = spark.createDataFrame(list(counts.items()), "test_name string, failures bigint")
    if failed:
        log.error("warehouse build failed %d tests: %s", len(failed), ", ".join(failed))
    return BuildResult(results.select("test_name", F.col("failures").cast("bigint")), failed, skipped)


def main(arguments: list[str]) -> int:
    """Build the warehouse from the command line: ``source_dir target_root``; 1 if any data test failed."""
    source_dir, target_root = arguments
    spark = SparkSession.builder.appName("tarmac warehouse build").getOrCreate()
    result = build_warehouse(spark, source_dir, target_root)
    result.results.orderBy("test_name").show(1000, truncate=False)
    return 0 if result.succeeded else 1


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
