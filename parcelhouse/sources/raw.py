"""Readers for the raw inputs.

A raw folder holds one input per raw table, either as Parquet
(``<name>.parquet``, a file or a folder of part files) or as header CSV
(``<name>.csv``, a file or a folder of part files, read by
:mod:`parcelhouse.sources.csv`). Both are read with the declared schema, so
column names and types never depend on the data; Parquet scans keep their
filter pushdown and column pruning. When both exist, Parquet is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelhouse.sources.csv import read_csv_table
from parcelhouse.sources.schemas import RAW_SCHEMAS

FORMATS = ("parquet", "csv")


def raw_path(raw_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{raw_dir.rstrip('/')}/{name}.{fmt}"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def raw_format(spark: SparkSession, raw_dir: str, name: str) -> str:
    """The format a raw table is stored in: parquet when present, else csv."""
    for fmt in FORMATS:
        if _exists(spark, raw_path(raw_dir, name, fmt)):
            return fmt
    return "parquet"


def read_raw(spark: SparkSession, raw_dir: str, name: str, fmt: str | None = None) -> DataFrame:
    """One raw table from ``<raw_dir>/<name>.parquet`` or ``<name>.csv``, with its declared schema."""
    fmt = fmt or raw_format(spark, raw_dir, name)
    if fmt == "csv":
        return read_csv_table(spark, raw_path(raw_dir, name, "csv"), name)
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(raw_dir, name))


def read_raw_tables(spark: SparkSession, raw_dir: str, names=None, fmt: str | None = None) -> dict[str, DataFrame]:
    """The named raw tables (all eight by default) as lazy DataFrames."""
    return {name: read_raw(spark, raw_dir, name, fmt) for name in (names or RAW_SCHEMAS)}
