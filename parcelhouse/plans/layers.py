"""Storing layers: one folder per table under a warehouse root, registered in the catalog.

A layer (``bronze``, ``silver``, ``gold``, ``reports``) is a catalog namespace.
Each table is written as Parquet to ``<root>/<layer>/<table>`` with a save mode
and registered as an external table over that folder, so the data outlives the
session and a later session (or another job) can read it by path or by name.
Reading a stored table back, rather than reusing the plan that produced it,
cuts the lineage between layers: a lost executor re-reads Parquet instead of
recomputing the layers below.

The folder, not the catalog entry, is the source of truth: ``error`` fails when
the folder exists, ``append`` adds files, ``overwrite`` replaces them. A table
is complete once Spark's job commit has written its ``_SUCCESS`` marker; a
table without one was cut off part-way.
"""

from __future__ import annotations

import datetime
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SAVE_MODES = {"overwrite": "overwrite", "append": "append", "error": "error", "errorifexists": "error"}

# Setting that names the folder under which warehouse runs are stored.
WAREHOUSE_DIR_KEY = "parcelhouse.warehouse.dir"


def warehouse_base(spark: SparkSession) -> str:
    """The shared folder under which warehouse runs are stored.

    In order: the session setting ``parcelhouse.warehouse.dir``; a
    ``parcelhouse`` folder inside ``spark.checkpoint.dir``, the shared folder a
    cluster names for durable intermediate data; the session's
    ``spark.sql.warehouse.dir``. Every executor must reach the folder, so on a
    cluster it is a distributed file system or object store path.
    """
    explicit = spark.conf.get(WAREHOUSE_DIR_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/") + "/parcelhouse"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_run_root(spark: SparkSession, label: str = "warehouse") -> str:
    """A fresh, unique folder under the warehouse base for one build."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{warehouse_base(spark)}/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


class Warehouse:
    """A set of stored layers under one root folder. Without ``catalog`` its tables get no names there."""

    def __init__(self, spark: SparkSession, root: str, catalog: bool = True):
        self.spark = spark
        self.catalog = catalog
        self.root = root.rstrip("/")
        # Schemas of the tables written through this object, so reading them back
        # needs no Parquet footer inference.
        self._schemas: dict[tuple[str, str], object] = {}

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def is_complete(self, layer: str, name: str) -> bool:
        """True when the table's folder holds a committed write."""
        return path_exists(self.spark, f"{self.path(layer, name)}/_SUCCESS")

    def exists(self, layer: str, name: str) -> bool:
        return path_exists(self.spark, self.path(layer, name))

    def ensure_namespace(self, layer: str) -> None:
        if not self.catalog:
            return
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {layer} LOCATION '{self.root}/{layer}'")

    def register(self, layer: str, name: str) -> None:
        """Point the catalog name ``layer.name`` at the stored folder (metadata only; no data moves)."""
        if not self.catalog:
            return
        self.ensure_namespace(layer)
        self.spark.sql(f"DROP TABLE IF EXISTS {layer}.{name}")
        schema = self._schemas.get((layer, name))
        if schema is None:
            self.spark.catalog.createTable(f"{layer}.{name}", path=self.path(layer, name), source="parquet")
        else:
            self.spark.catalog.createTable(f"{layer}.{name}", path=self.path(layer, name), source="parquet", schema=schema)

    def _store(self, layer: str, name: str, df: DataFrame, mode: str) -> None:
        df.write.mode(SAVE_MODES[mode.lower()]).parquet(self.path(layer, name))
        self._schemas[(layer, name)] = df.schema
        self.register(layer, name)

    def write(self, layer: str, name: str, df: DataFrame, mode: str = "overwrite") -> DataFrame:
        """Store one table with the save mode and return it as read back from storage."""
        self.ensure_namespace(layer)
        self._store(layer, name, df, mode)
        return self.read(layer, name)

    def write_many(self, layer: str, tables: dict[str, DataFrame], modes: dict[str, str] | None = None) -> dict[str, DataFrame]:
        """Store several tables of one layer at once; return them as read back from storage.

        The writes are independent Spark jobs submitted from a small thread pool,
        so the scheduler runs them side by side and small tables do not leave the
        cluster idle. ``modes`` maps table names to save modes (default ``overwrite``).
        """
        modes = modes or {}
        self.ensure_namespace(layer)
        with ThreadPoolExecutor(max_workers=max(1, min(len(tables), 8))) as pool:
            futures = [pool.submit(self._store, layer, name, df, modes.get(name, "overwrite")) for name, df in tables.items()]
            for future in futures:
                future.result()
        return {name: self.read(layer, name) for name in tables}

    def read(self, layer: str, name: str) -> DataFrame:
        schema = self._schemas.get((layer, name))
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(layer, name))

    def counts(self, layer: str, names, label_column: str = "table_name", count_column: str = "rows", prefix: str = "") -> DataFrame:
        """One row per stored table: its label and its stored row count (a footer-only Parquet count)."""
        parts = [
            self.read(layer, name).agg(F.count(F.lit(1)).alias(count_column)).select(
                F.lit(f"{prefix}{name}").alias(label_column), count_column
            )
            for name in names
        ]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out


def materialize_layer(
    spark: SparkSession, root: str, layer: str, tables: dict[str, DataFrame], mode: str = "overwrite"
) -> dict[str, DataFrame]:
    """Store a named set of tables under one layer namespace with a save mode; return them as stored.

    The namespace is created when missing. ``mode`` is ``overwrite`` (default),
    ``append`` or ``error``; under ``error`` an existing table makes the write fail
    and leaves what is stored untouched. The tables are written side by side.
    """
    warehouse = Warehouse(spark, root)
    return warehouse.write_many(layer, tables, {name: mode for name in tables})
