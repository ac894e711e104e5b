"""Deliveries that are appended once, however often they arrive.

Every delivery has a load id, and its rows lie in a folder of their own in each table. Sending it again after a stop
replaces that folder; sending it again after it was finished changes nothing. Readers see finished loads only, so the
tables of one delivery appear together.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from parcelhouse.plans.layers import Warehouse, path_exists

LAYER, FINISHED, LOAD_ID = "bronze", "finished_loads", "load_id"


def _place(warehouse: Warehouse, table: str, load_id: str) -> str:
    name = re.sub(r"[^\w.-]", lambda found: f"%{ord(found[0]):02X}" if found[0] < "\x80" else found[0], load_id)
    return f"{warehouse.path(LAYER, table)}/{LOAD_ID}={name}"


def is_finished(warehouse: Warehouse, load_id: str) -> bool:
    return path_exists(warehouse.spark, f"{_place(warehouse, FINISHED, load_id)}/_SUCCESS")


def store_part(warehouse: Warehouse, load_id: str, table: str, rows: DataFrame) -> None:
    """Store one table of a delivery, in place of what an earlier try left."""
    rows.write.mode("overwrite").parquet(_place(warehouse, table, load_id))


def append_load(warehouse: Warehouse, load_id: str, tables: dict[str, DataFrame]) -> bool:
    """Append a delivery to bronze tables; False if it had been finished before, and then nothing changes.

    The record of finished loads also keeps how many rows each table got. One process loads at a time.
    """
    if is_finished(warehouse, load_id):
        return False
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        list(pool.map(lambda name: store_part(warehouse, load_id, name, tables[name]), tables))
    counts = [
        warehouse.spark.read.schema(rows.schema).parquet(_place(warehouse, name, load_id)).agg(F.lit(name).alias("table_name"), F.count("*").alias("rows"))
        for name, rows in tables.items()
    ]
    reduce(DataFrame.union, counts).coalesce(1).write.mode("overwrite").parquet(_place(warehouse, FINISHED, load_id))
    return True


def finished_loads(warehouse: Warehouse) -> DataFrame:
    """(table_name, load_id, rows) of every finished load."""
    schema = f"table_name string, rows long, {LOAD_ID} string"
    return warehouse.spark.read.schema(schema).parquet(warehouse.path(LAYER, FINISHED)).select("table_name", LOAD_ID, "rows")


def read_loaded(warehouse: Warehouse, table: str, schema: StructType) -> DataFrame:
    """The rows of all finished loads of a table, with their load id."""
    stored = warehouse.spark.read.schema(StructType([*schema.fields]).add(LOAD_ID, StringType())).parquet(warehouse.path(LAYER, table))
    return stored.join(finished_loads(warehouse).select(LOAD_ID).distinct(), LOAD_ID, "left_semi")
