"""Writing tables: full rebuilds, append-only loads, restartable commits, CSV seeds and JDBC.

A :class:`Warehouse` is a folder of Parquet tables named ``schema.table``; each table is also
registered in the session catalog so that SQL can read it (``SELECT * FROM core.dim_date``).
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import list_dirs, path_exists, read_marker, write_marker
from tarmac.sources.readers import CSV_READ

_COMMIT = "_COMMITTED"
# Table property that marks tables registered here, the only ones a later run may replace.
_MADE_BY = "tarmac.registered"
# How CSV files are written: quotes doubled, spaces at both ends kept.
CSV_WRITE = {"header": True, "escape": '"', "emptyValue": '""', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_log = logging.getLogger(__name__)


class Warehouse:
    """Parquet tables under ``root``: ``<root>/<schema>/<table>``.

    With ``catalog`` off they are files only, for jobs that keep tables for their own use.
    """

    def __init__(self, spark: SparkSession, root: str, catalog: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.catalog = catalog

    def path(self, name: str) -> str:
        schema, table = name.split(".", 1)
        return f"{self.root}/{schema}/{table}"

    def exists(self, name: str) -> bool:
        """Whether ``name`` was written to the end; what a stopped first load left behind doesn't count."""
        return path_exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def _register(self, name: str) -> None:
        """Make ``name`` a table over the written files; a table that others made keeps its name."""
        if not self.catalog:
            return
        schema, table = name.split(".", 1)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}`")
        if self.spark.catalog.tableExists(f"`{schema}`.`{table}`"):
            properties = self.spark.sql(f"SHOW TBLPROPERTIES `{schema}`.`{table}`")
            if properties.where(F.col("key") == _MADE_BY).isEmpty():
                _log.warning("%s is a table made elsewhere; the new one is at %s only", name, self.path(name))
                return
        self.spark.sql(f"DROP TABLE IF EXISTS `{schema}`.`{table}`")
        self.spark.sql(
            f"CREATE TABLE `{schema}`.`{table}` USING parquet LOCATION '{self.path(name)}' "
            f"TBLPROPERTIES ('{_MADE_BY}' = 'true')"
        )

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def materialize(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
        """Rebuild ``name`` in full from ``df`` and return the written table."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        self._register(name)
        return self.read(name)

    def append_new(self, df: DataFrame, name: str, key: str) -> DataFrame:
        """First run creates ``name``; later runs append only rows whose ``key`` is not stored.

        Existing rows are never updated. Rows with a NULL key never match a stored row, so they
        are appended again on every run, as a ``NOT EXISTS`` test would do.
        """
        if not self.exists(name):
            return self.materialize(df, name)
        stored = self.read(name).select(key).where(F.col(key).isNotNull()).distinct()
        fresh = new_rows(df, stored, key)
        fresh.write.mode("append").parquet(self.path(name))
        self._register(name)
        return self.read(name)


def new_rows(df: DataFrame, existing_keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is absent from ``existing_keys`` (anti join; NULL keys stay)."""
    return df.join(existing_keys.select(key), on=key, how="left_anti")


class CommittedLoads:
    """An append-only table made of load folders, each committed atomically by a marker file.

    A load is identified by a deterministic ``load_id`` (derived from what it loads). Writing a
    load goes to ``load_id=<id>``, overwriting whatever a stopped attempt left there, and the load
    counts only once its commit marker exists. Re-running a committed load is a no-op, and a
    stopped run resumes from the last committed load: the table ends as an uninterrupted run
    would leave it, with no row lost or doubled.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _dir(self, load_id: str) -> str:
        return f"{self.path}/load_id={load_id}"

    def committed(self) -> list[str]:
        ids = []
        for d in list_dirs(self.spark, self.path):
            if d.startswith("load_id=") and read_marker(self.spark, f"{self.path}/{d}/{_COMMIT}") is not None:
                ids.append(d.split("=", 1)[1])
        return ids

    def is_committed(self, load_id: str) -> bool:
        return read_marker(self.spark, f"{self._dir(load_id)}/{_COMMIT}") is not None

    def write(self, df: DataFrame, load_id: str, partition_by: Sequence[str] = ()) -> bool:
        """Write and commit one load; returns False when it was already committed."""
        if self.is_committed(load_id):
            return False
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self._dir(load_id))
        write_marker(self.spark, f"{self._dir(load_id)}/{_COMMIT}", load_id)
        return True

    def read(self, schema=None) -> DataFrame:
        """All committed loads (uncommitted folders of a stopped attempt are ignored)."""
        ids = self.committed()
        if not ids:
            if schema is None:
                raise FileNotFoundError(f"no committed load under {self.path}")
            return self.spark.createDataFrame([], schema)
        return self.read_loads(ids)

    def read_loads(self, ids: Sequence[str]) -> DataFrame:
        """The rows of the given loads; partition columns inside a load are kept, ``load_id`` is not."""
        paths = [self._dir(i) for i in ids]
        return self.spark.read.option("basePath", self.path).parquet(*paths).drop("load_id")


def load_id_for(*parts: str) -> str:
    """A stable identifier for a load, from the names of what it contains."""
    return hashlib.sha1("\x1f".join(parts).encode("utf-8")).hexdigest()[:16]


def write_csv(df: DataFrame, path: str) -> None:
    """Write headered CSV files without index; empty strings stay distinguishable from NULL.

    Every text comes back unchanged from :func:`read_csv_seed` and
    :func:`~tarmac.sources.readers.read_csv_columns`, with its spaces, quotes and line breaks.
    """
    df.write.mode("overwrite").options(**CSV_WRITE).csv(path)


def read_csv_seed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a seed written by :func:`write_csv` with a declared schema."""
    return spark.read.options(**CSV_READ).schema(schema).csv(path)


def reuse_or_build(spark: SparkSession, path: str, build: Callable[[], DataFrame], schema: str) -> DataFrame:
    """Read the seed saved at ``path`` when it exists; otherwise build it, save it and read it."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        write_csv(build(), path)
    return read_csv_seed(spark, path, schema)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 150_000,
               properties: dict | None = None) -> None:
    """Batched insert into a relational database, replacing (``overwrite``) or appending.

    Each task writes its partition in batches of ``batch_size`` rows over its own connection.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.mode(mode).jdbc(url, table, properties=props)
