"""Repeated and interrupted deliveries. The rows are made up for the test."""

from __future__ import annotations

from parcelhouse.plans.layers import Warehouse, new_run_root
from parcelhouse.plans.loads import append_load, finished_loads, read_loaded, store_part


def test_a_delivery_is_stored_once(spark):
    warehouse = Warehouse(spark, new_run_root(spark, "loads"))
    rows = lambda *values: spark.createDataFrame([(v,) for v in values], "name string")
    read = lambda table: sorted((r.load_id, r.name) for r in read_loaded(warehouse, table, rows("x").schema).collect())
    assert append_load(warehouse, "2018/01 é", {"a": rows("x", "x"), "b": rows("y")})
    store_part(warehouse, "later", "a", rows("half"))
    assert read("a") == [("2018/01 é", "x")] * 2  # an unfinished delivery stays out of sight
    assert append_load(warehouse, "later", {"a": rows("half", "whole"), "b": rows("z")})
    assert not append_load(warehouse, "later", {"a": rows("other"), "b": rows("other")})
    assert read("a") == [("2018/01 é", "x")] * 2 + [("later", "half"), ("later", "whole")]
    assert sorted(map(tuple, finished_loads(warehouse).collect())) == [("a", "2018/01 é", 2), ("a", "later", 2), ("b", "2018/01 é", 1), ("b", "later", 1)]
