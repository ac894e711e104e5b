"""Comparing a Spark result with the DuckDB reference SQL of the same query, as multisets."""

from __future__ import annotations

import decimal
import os

import duckdb


def duckdb_over(raw_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``raw_dir`` as a view under its own name."""
    con = duckdb.connect()
    for entry in sorted(os.listdir(raw_dir)):
        if entry.endswith(".parquet"):
            con.execute(f"CREATE VIEW {entry[:-8]} AS SELECT * FROM read_parquet('{raw_dir}/{entry}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def reference_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, sorted((tuple(_norm(v) for v in r) for r in result.fetchall()), key=_key)


def assert_same(df, con, sql: str) -> None:
    columns, rows = rows_of(df)
    ref_columns, ref_rows = reference_rows(con, sql)
    assert columns == ref_columns
    if rows != ref_rows:
        only_spark = [r for r in rows if r not in ref_rows][:5]
        only_ref = [r for r in ref_rows if r not in rows][:5]
        raise AssertionError(
            f"{len(rows)} vs {len(ref_rows)} rows; only in Spark: {only_spark}; only in reference: {only_ref}"
        )
