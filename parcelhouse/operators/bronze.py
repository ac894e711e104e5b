"""Bronze layer: the raw inputs stored unchanged, and the load audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.sources.schemas import RAW_SCHEMAS, RAW_TABLES


def bronze_table(raw: DataFrame, name: str) -> DataFrame:
    """A raw table in its declared column order and types; values are not touched.

    Columns are cast only when a source holds a different type than declared;
    for sources read with the declared schema this is a plain projection.
    """
    schema = RAW_SCHEMAS[name]
    current = dict(raw.dtypes)
    return raw.select(
        *[
            F.col(f.name) if current.get(f.name) == f.dataType.simpleString() else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def bronze_row_counts(bronze: dict[str, DataFrame]) -> DataFrame:
    """Load audit: one (table_name, rows) row per bronze table, duplicates and NULL ids included."""
    parts = [
        bronze[name].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name in RAW_TABLES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


BRONZE_ROW_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS rows FROM {name}" for name in RAW_TABLES
)


def bronze_copy_sql(name: str) -> str:
    """DuckDB reference SQL for a bronze table: the raw table as it is."""
    columns = ", ".join(f.name for f in RAW_SCHEMAS[name].fields)
    return f"SELECT {columns} FROM {name}"
