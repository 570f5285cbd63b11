"""The airline warehouse as one object: lazy raw, staging, dimension and fact frames built
from a folder of delivered tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans import dimensions as D
from tarmac.plans import raw as RAW
from tarmac.plans import staging as S
from tarmac.plans.fact import fact_flights
from tarmac.plans.maker_mapping import build_maker_mapping
from tarmac.sources.sinks import Warehouse


class FlightWarehouse:
    """Lazily built frames of the warehouse over ``source_dir``.

    ``mapping`` is the maker mapping to canonicalise manufacturer names; by default it is built
    from the registries on first use. Frames that need only tails and keys (the fact and its
    reports) use the registries without the mapping, which changes no key or row count.

    With a ``store``, the staged flights (unless ``store_staging`` is off, for a job that reads
    them only once) and each dimension are written there on first use and read back, so the several consumers of a table (dimensions, lookups, tests, reports) share
    one computation, read only the columns they need, and a dimension's size is known before it
    is broadcast.
    """

    def __init__(self, spark: SparkSession, source_dir: str, mapping: DataFrame | None = None,
                 store: Warehouse | None = None, store_staging: bool = True):
        self.spark = spark
        self.source_dir = source_dir
        self._mapping = mapping
        self.store = store
        self.store_staging = store_staging

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return self.store.materialize(df, f"core.{name}") if self.store is not None else df

    # raw loads
    @cached_property
    def raw_flights(self) -> DataFrame:
        return RAW.load_raw_flights(self.spark, self.source_dir)

    @cached_property
    def raw_airports(self) -> DataFrame:
        return RAW.load_raw_airports(self.spark, self.source_dir)

    @cached_property
    def raw_faa(self) -> DataFrame:
        return RAW.load_raw_aircraft_faa(self.spark, self.source_dir)

    @cached_property
    def raw_db(self) -> DataFrame:
        return RAW.load_raw_aircraft_db(self.spark, self.source_dir)

    @cached_property
    def airlines(self) -> DataFrame:
        return RAW.load_airline_seed(self.spark, self.source_dir)

    @cached_property
    def mapping(self) -> DataFrame:
        if self._mapping is None:
            self._mapping = build_maker_mapping(self.raw_faa, self.raw_db)
        return self._mapping

    # staging
    @cached_property
    def stg_flights(self) -> DataFrame:
        staged = S.stg_flights(self.raw_flights)
        if self.store is None or not self.store_staging:
            return staged
        return self.store.materialize(staged, "stg.stg_flights")

    @cached_property
    def stg_airports(self) -> DataFrame:
        return S.stg_airports(self.raw_airports)

    @cached_property
    def stg_aircraft_faa(self) -> DataFrame:
        return S.stg_aircraft_faa(self.raw_faa, self.mapping)

    @cached_property
    def stg_aircraft_db(self) -> DataFrame:
        return S.stg_aircraft_db(self.raw_db, self.mapping)

    @cached_property
    def stg_aircraft_faa_tails(self) -> DataFrame:
        """Registry rows with raw maker names (same rows and tails as staging)."""
        return S.stg_aircraft_faa(self.raw_faa, None)

    @cached_property
    def stg_aircraft_db_tails(self) -> DataFrame:
        return S.stg_aircraft_db(self.raw_db, None)

    # dimensions
    @cached_property
    def dim_airport(self) -> DataFrame:
        return self._keep(D.dim_airport(self.stg_airports), "dim_airport")

    @cached_property
    def dim_airline(self) -> DataFrame:
        return self._keep(D.dim_airline(self.airlines, self.stg_flights), "dim_airline")

    @cached_property
    def dim_aircraft(self) -> DataFrame:
        return self._keep(D.dim_aircraft(self.stg_aircraft_faa, self.stg_aircraft_db, self.stg_flights), "dim_aircraft")

    @cached_property
    def dim_aircraft_keys(self) -> DataFrame:
        """The aircraft dimension without canonical makers: same rows, keys, years and seats."""
        return self._keep(D.dim_aircraft(self.stg_aircraft_faa_tails, self.stg_aircraft_db_tails, self.stg_flights), "dim_aircraft_keys")

    @cached_property
    def dim_cancellation_reason(self) -> DataFrame:
        return self._keep(D.dim_cancellation_reason(self.stg_flights), "dim_cancellation_reason")

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._keep(D.dim_date(self.stg_flights), "dim_date")

    @cached_property
    def dim_time(self) -> DataFrame:
        return self._keep(D.dim_time(self.stg_flights), "dim_time")

    # fact
    @cached_property
    def fact_flights(self) -> DataFrame:
        """The initial fact load over all staged flights."""
        return fact_flights(self.stg_flights, self.dim_airport, self.dim_aircraft_keys)

    def dimensions(self, with_makers: bool = True) -> dict[str, DataFrame]:
        return {
            "dim_airport": self.dim_airport,
            "dim_airline": self.dim_airline,
            "dim_aircraft": self.dim_aircraft if with_makers else self.dim_aircraft_keys,
            "dim_date": self.dim_date,
            "dim_time": self.dim_time,
            "dim_cancellation_reason": self.dim_cancellation_reason,
        }
