"""Stored tables as versioned Parquet folders.

Each write of table ``name`` goes to a fresh folder ``<root>/<name>/v<N>``
and becomes visible only once Spark's job commit has written its
``_SUCCESS`` marker there.  Readers take the highest committed version, so:

- a failed or interrupted write never damages the stored table -- the
  previous version stays the current one;
- a job may read a table and write its next version in the same plan (an
  in-place overwrite of a path being read would destroy it);
- the next write after an interruption reuses the uncommitted version
  number, so Spark's overwrite replaces the partial folder and no partly
  written table survives.

Older versions are kept, which gives time travel for audits and diffs.
Paths go through the Hadoop FileSystem API, so any store Spark can write
(HDFS, object stores, local disk) works.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_VERSION = re.compile(r"^v(\d{6})$")


class TableStore:
    """A folder of versioned tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Schemas of the versions this store wrote, so reading them back needs no
        # footer inference.
        self._schemas: dict[str, object] = {}
        # Scratch folders this store object wrote (see stash / clear_stash).
        self._stashed: list[str] = []
        # Catalogue tables that follow a stored table (see follow).
        self._followed: dict[str, str] = {}

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def versions(self, name: str) -> list[tuple[int, bool]]:
        """(version, committed) pairs of a table, ascending."""
        fs, p = self._fs_path(f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            m = _VERSION.match(status.getPath().getName())
            if m and status.isDirectory():
                committed = fs.exists(status.getPath().suffix("/_SUCCESS"))
                out.append((int(m.group(1)), committed))
        return sorted(out)

    def latest(self, name: str) -> int | None:
        committed = [v for v, ok in self.versions(name) if ok]
        return committed[-1] if committed else None

    def uncommitted(self, name: str) -> list[int]:
        """Versions left behind by an interrupted write (newer than the latest commit)."""
        last = self.latest(name) or 0
        return [v for v, ok in self.versions(name) if not ok and v > last]

    def path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:06d}"

    def exists(self, name: str) -> bool:
        return self.latest(name) is not None

    def read(self, name: str, version: int | None = None) -> DataFrame | None:
        """The latest committed version of a table (or a given one); None if never written."""
        v = self.latest(name) if version is None else version
        if v is None:
            return None
        return self._read_path(self.path(name, v))

    def _read_path(self, path: str) -> DataFrame:
        schema = self._schemas.get(path)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(path)

    def write(
        self,
        name: str,
        df: DataFrame,
        cluster_by: list[str] | None = None,
        sort_by: list[str] | None = None,
    ) -> DataFrame:
        """Commit ``df`` as the next version of ``name`` and return it as stored.

        ``cluster_by`` range-partitions rows on those columns and sorts each file,
        so files hold tight key ranges and key or time filters skip most of
        them; a hot key simply spans several files.  ``sort_by`` only sorts
        within the existing partitions (no shuffle).
        """
        v = (self.latest(name) or 0) + 1
        out = df
        if cluster_by:
            out = out.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
        elif sort_by:
            out = out.sortWithinPartitions(*sort_by)
        target = self.path(name, v)
        out.write.mode("overwrite").parquet(target)
        self._schemas[target] = df.schema
        if name in self._followed:
            self._point_at(self._followed[name], target, df.schema)
        return self._read_path(target)

    def follow(self, name: str) -> str:
        """A catalogue table that always shows the latest committed version of a stored one; returns its name.

        Each later :meth:`write` of this store switches the table's location, so SQL
        views over it are resolved against the newest data whenever they are read.
        Raises ``LookupError`` if nothing is stored under ``name`` yet.
        """
        if name not in self._followed:
            stored = self.read(name)
            if stored is None:
                raise LookupError(f"no stored table {name!r}")
            table = f"tidemark_{name}_{uuid.uuid4().hex[:12]}"
            self._point_at(table, self.path(name, self.latest(name)), stored.schema)
            self._followed[name] = table
        return self._followed[name]

    def _point_at(self, table: str, path: str, schema: T.StructType) -> None:
        catalog = self.spark.catalog
        if catalog.tableExists(table) and self.spark.table(table).schema == schema:
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        else:  # an external table: dropping it leaves the files alone
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            catalog.createTable(table, path=path, source="parquet", schema=schema)
        catalog.refreshTable(table)

    def stash(self, df: DataFrame) -> DataFrame:
        """Compute ``df`` once into a scratch Parquet folder and return it read back.

        Intermediate results that several later steps read (changed keys, a
        recomputed slice) are written once instead of being recomputed by each
        reader; the write also cuts their lineage.  Unlike an eager reliable
        checkpoint, the plan runs a single time.  Spark knows the size of what was
        written, so it broadcasts a small result into joins with large tables.
        """
        path = f"{self.root}/_scratch/{uuid.uuid4().hex}"
        df.write.parquet(path)
        self._stashed.append(path)
        self._schemas[path] = df.schema
        return self._read_path(path)

    def clear_stash(self) -> None:
        """Remove the scratch folders this store object wrote; committed tables never refer to them."""
        fs, _ = self._fs_path(self.root)
        jvm = self.spark.sparkContext._jvm
        while self._stashed:
            fs.delete(jvm.org.apache.hadoop.fs.Path(self._stashed.pop()), True)

    def register_views(self, names: list[str] | None = None, prefix: str = "") -> list[str]:
        """Expose stored tables as temporary views for SQL users; returns the view names.

        A view shows the version that is the latest when it is read, also after
        later writes of this store.
        """
        fs, root = self._fs_path(self.root)
        if names is None:
            names = [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()] if fs.exists(root) else []
        registered = []
        for name in names:
            if self.exists(name):
                self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {prefix}{name} AS SELECT * FROM {self.follow(name)}")
                registered.append(f"{prefix}{name}")
        return registered


class TableSets:
    """Whole sets of tables that replace each other at once.

    A new set is written beside the current one and becomes current only when its
    last marker is committed, so a reset of everything either happens or doesn't.
    """

    MARKER = "complete"

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._sets = TableStore(spark, self.root)

    def current(self) -> TableStore | None:
        """The latest complete set, or None."""
        for number, _ in reversed(self._sets.versions("sets")):
            store = TableStore(self.spark, self._sets.path("sets", number))
            if store.exists(self.MARKER):
                return store
        return None

    def replace(self, build: Callable[[TableStore], object]) -> TableStore:
        """Let ``build`` write every table of a new set, then make that set the current one."""
        taken = [number for number, _ in self._sets.versions("sets")]
        store = TableStore(self.spark, self._sets.path("sets", max(taken, default=0) + 1))
        build(store)
        store.write(self.MARKER, self.spark.range(1))
        return store
