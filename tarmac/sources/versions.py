"""Tables that change together, or not at all.

All data files are written first, into new folders. A small file then lists which folders make up
each table from now on, and its appearance under its final name is the commit. A run that stops
before leaves only folders that no list names. Readers use the newest list, so they open one
small file however many loads there were.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tarmac.session import list_dirs, list_files, read_marker, write_whole

_LISTS = "_versions"
Folders = dict[str, list[str]]


class VersionedTables:
    """Parquet tables under ``root``, each whole or split by one column, for one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def version(self) -> int:
        """Number of the newest committed change, 0 before the first."""
        return max((int(f.removesuffix(".json")) for f in list_files(self.spark, f"{self.root}/{_LISTS}") if f[0].isdigit()), default=0)

    def folders(self) -> dict[str, Folders]:
        """For each table the folders of each part; a table that isn't split has one part, ``""``."""
        newest = self.version()
        return json.loads(read_marker(self.spark, f"{self.root}/{_LISTS}/{newest:012d}.json")) if newest else {}

    def read(self, name: str, parts: Iterable[str] | None = None) -> DataFrame | None:
        """The committed rows of a table, of only some ``parts`` if given; None when there are no such rows."""
        return self._open(name, self.folders().get(name, {}), parts)

    def _open(self, name: str, folders: Folders, parts: Iterable[str] | None = None) -> DataFrame | None:
        paths = [f"{self.root}/{name}/{f}" for part in (folders if parts is None else parts) for f in folders.get(part, ())]
        return self.spark.read.option("basePath", f"{self.root}/{name}").parquet(*paths).drop("load") if paths else None

    @contextmanager
    def change(self) -> Iterator[Change]:
        """Collect changes to several tables; they take effect together when the block ends without an error."""
        before = self.version()
        change = Change(self, self.folders())
        yield change
        write_whole(self.spark, f"{self.root}/{_LISTS}/{before + 1:012d}.json", json.dumps(change.tables))


class Change:
    """The tables as they will be after a commit."""

    def __init__(self, target: VersionedTables, tables: dict[str, Folders]):
        self.target = target
        self.tables = tables

    def _write(self, df: DataFrame, name: str, by: str | None, arranged: bool = False) -> Folders:
        load = f"load={uuid.uuid4().hex}"
        path = f"{self.target.root}/{name}/{load}"
        if by is None:
            df.write.parquet(path)
            return {"": [load]}
        # One part may hold most rows; rebalancing splits it over several tasks.
        (df if arranged else df.hint("rebalance", by)).write.partitionBy(by).parquet(path)
        return {d.split("=", 1)[1]: [f"{load}/{d}"] for d in list_dirs(self.target.spark, path) if d.startswith(f"{by}=")}

    def append(self, df: DataFrame, name: str, by: str | None = None) -> None:
        """Add the rows of ``df``, split by column ``by``."""
        table = self.tables.setdefault(name, {})
        for part, folders in self._write(df, name, by).items():
            table[part] = [*table.get(part, []), *folders]

    def replace(self, df: DataFrame, name: str, by: str | None = None, arranged: bool = False) -> DataFrame:
        """Put ``df`` in place of the table; with ``by``, only in place of the parts that it has rows of.

        ``arranged`` rows are written as they lie, for frames whose tasks hold few parts each.
        """
        new = self._write(df, name, by, arranged)
        self.tables[name] = new if by is None else {**self.tables.get(name, {}), **new}
        return self.target._open(name, new)
