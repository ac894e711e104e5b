"""Header CSV files: landing raw tables as text and loading them into bronze without losing anything.

The text rules, on both sides:

* a value holding a comma, quote or line break is quoted, inner quotes doubled;
* '' is written as an empty quoted field (``""``) and read back as '';
* NULL is written as an empty unquoted field and read back as NULL;
* leading and trailing spaces and tabs are kept.

Spark reads ``""`` as NULL unless the NULL marker is something else, so the
reader's ``nullValue`` is a control character that never occurs in the data.
Reviews hold line breaks in quoted text, so they are read record by record (see
:mod:`parcelhouse.sources.csv_records`), which spreads a large file over many tasks.

A load either stops at the first broken record, or accepts the good ones and sets
the broken ones aside with their reason (:func:`load_accepted_records`).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from parcelhouse.sources.csv_records import CORRUPT, csv_records, parse_records, rejection_reason
from parcelhouse.sources.schemas import RAW_SCHEMAS, RAW_TABLES

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "quoteAll": "false",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# Marker for NULL on read: an unquoted empty field. No data value equals it.
NULL_MARKER = "\u0001"

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}

# Tables whose quoted text may span lines.
MULTI_LINE_TABLES = ("raw_reviews",)


def write_csv_table(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write one table as header CSV files (one per partition) under ``path``."""
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_csv_table(spark: SparkSession, path: str, name: str, multi_line: bool | None = None) -> DataFrame:
    """Load one raw table from header CSV with its declared schema (no inference); a broken record stops the job."""
    if multi_line is None:
        multi_line = name in MULTI_LINE_TABLES
    if multi_line:
        return parse_records(csv_records(spark, path), RAW_SCHEMAS[name], READ_OPTIONS)
    return spark.read.schema(RAW_SCHEMAS[name]).options(**READ_OPTIONS).csv(path)


def load_accepted_records(warehouse, folder: str) -> DataFrame:
    """Store the good records of the eight files in ``folder`` as bronze tables and the broken ones under ``rejected``.

    A record is broken if it has more or fewer fields than declared or a value that its column can't hold. Returns
    (table_name, row_id, reason) per rejected record; the stored ones also keep their full text. A file is read again for
    its broken records only if storing the good ones met any.
    """
    options = READ_OPTIONS | {"mode": "PERMISSIVE"}
    parsed = {name: parse_records(csv_records(warehouse.spark, f"{folder}/{name}"), RAW_SCHEMAS[name], options) for name in RAW_TABLES}
    broken = {name: Observation() for name in parsed}
    counted = {name: df.observe(broken[name], F.count(CORRUPT).alias("records")) for name, df in parsed.items()}
    warehouse.write_many("bronze", {name: df.where(F.col(CORRUPT).isNull()).drop(CORRUPT) for name, df in counted.items()})
    rejected = {
        name: df.where(F.col(CORRUPT).isNotNull() & F.lit(broken[name].get["records"] > 0)).select(
            F.lit(name).alias("table_name"),
            F.col(df.columns[0]).alias("row_id"),
            rejection_reason(F.col(CORRUPT), len(RAW_SCHEMAS[name])).alias("reason"),
            F.col(CORRUPT).alias("record"),
        )
        for name, df in parsed.items()
    }
    return reduce(DataFrame.union, warehouse.write_many("rejected", rejected).values()).drop("record")


def multiset_difference(name: str, expected: DataFrame, actual: DataFrame) -> DataFrame:
    """(table_name, rows_in, rows_loaded, mismatched_rows) comparing two tables as multisets.

    Rows are tagged by side and grouped on every column (NULLs group together and
    differ from ''); each group contributes |expected copies - actual copies|.
    """
    columns = expected.columns
    tagged = expected.select(*columns, F.lit(1).alias("__side")).unionByName(actual.select(*columns, F.lit(2).alias("__side")))
    per_row = tagged.groupBy(*columns).agg(
        F.count_if(F.col("__side") == 1).alias("a"), F.count_if(F.col("__side") == 2).alias("b")
    )
    return per_row.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("rows_in"),
        F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.coalesce(F.sum(F.abs(F.col("a") - F.col("b"))), F.lit(0)).cast("bigint").alias("mismatched_rows"),
    )


def csv_bronze_roundtrip(warehouse, raw: dict[str, DataFrame]) -> DataFrame:
    """Land each raw table as header CSV, load it into bronze with its declared schema, compare as multisets.

    The eight files are written side by side (independent Spark jobs), then
    loaded and stored as one bronze layer.
    """
    from parcelhouse.operators.bronze import bronze_table

    sources = {name: bronze_table(raw[name], name) for name in RAW_TABLES}
    landing = {name: f"{warehouse.root}/landing/{name}" for name in RAW_TABLES}
    with ThreadPoolExecutor(max_workers=len(RAW_TABLES)) as pool:
        for future in [pool.submit(write_csv_table, sources[name], landing[name]) for name in RAW_TABLES]:
            future.result()
    stored = warehouse.write_many("bronze", {name: read_csv_table(warehouse.spark, landing[name], name) for name in RAW_TABLES})
    parts = [multiset_difference(name, sources[name], stored[name]) for name in RAW_TABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
