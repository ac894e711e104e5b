"""Erasure of inactive customers against plain Python, after a stop, and repeated."""

from __future__ import annotations

import tempfile
from collections import Counter

from parcelhouse.operators import reports
from parcelhouse.plans import erasure
from parcelhouse.plans import warehouse as wh
from parcelhouse.plans.layers import Warehouse
from parcelhouse.sources.raw import read_raw_tables

BEFORE = "2017-10-01"


def built(spark, scratch, folder) -> Warehouse:
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="erasure-", dir=scratch), catalog=False)
    raw = read_raw_tables(spark, folder)
    wh.load_bronze_layer(warehouse, raw)
    warehouse.write_many(wh.SILVER, wh._silver_plan(warehouse))
    wh.build_gold_layer(warehouse)
    return warehouse


def contents(warehouse) -> dict[tuple[str, str], list[dict]]:
    return {table: [r.asDict() for r in warehouse.read(*table).collect()] for table in erasure.ERASED}


def same_rows(found: list[dict], wanted: list[dict]) -> bool:
    count = lambda rows: Counter(repr(sorted(r.items())) for r in rows)
    return count(found) == count(wanted)


def test_erases_inactive_people_everywhere(spark, scratch, odd, sf0001):
    for folder in (odd, sf0001):
        warehouse = built(spark, scratch, folder)
        before, orders = contents(warehouse), warehouse.read(wh.SILVER, "orders").collect()
        kpis = reports.monthly_kpis(warehouse.read(wh.GOLD, "fact_logistics")).collect()

        owners: dict[str, set] = {}
        for row in before[wh.BRONZE, "raw_customers"]:
            if row["customer_unique_id"] is not None:
                owners.setdefault(row["customer_id"], set()).add(row["customer_unique_id"])
        latest: dict[str, str] = {}
        for order in orders:
            for person in owners.get(order.customer_id, ()) if order.purchase_ts else ():
                latest[person] = max(latest.get(person, ""), str(order.purchase_ts))
        gone = {person for person, time in latest.items() if time < BEFORE}
        their_orders = {o.order_id for o in orders if owners.get(o.customer_id, set()) & gone}
        assert gone and len(gone) < len(latest)

        wanted, erased = {}, {}
        for table, rows in before.items():
            listed = lambda r, t=table: r["order_id"] in their_orders if t[1] == "raw_reviews" else r["customer_unique_id"] in gone
            wanted[table] = [r | dict.fromkeys(erasure.ERASED[table]) if listed(r) else r for r in rows]
            erased[table] = sum(a != b for a, b in zip(rows, wanted[table], strict=True))

        found = erasure.erase_inactive_customers(warehouse, BEFORE).collect()
        assert {(r.layer, r.table_name): (r.rows, r.erased_rows) for r in found} == {t: (len(rows), erased[t]) for t, rows in before.items()}
        after = contents(warehouse)
        assert all(same_rows(after[table], wanted[table]) for table in wanted)
        assert reports.monthly_kpis(warehouse.read(wh.GOLD, "fact_logistics")).collect() == kpis
        assert not any(r.erased_rows for r in erasure.erase_inactive_customers(warehouse, BEFORE).collect())


def test_resumes_after_a_stop_between_tables(spark, scratch, sf0001, monkeypatch):
    stopped, whole = built(spark, scratch, sf0001), built(spark, scratch, sf0001)
    write, calls = Warehouse.write, []

    def failing(self, layer, name, df, mode="overwrite"):
        calls.append(name)
        if len(calls) == 3:
            # Made up for the test: the old rows are gone, and the new ones have not been committed.
            df.limit(1).write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(self.path(layer, name))
            raise OSError("stopped")
        return write(self, layer, name, df, mode)

    monkeypatch.setattr(Warehouse, "write", failing)
    try:
        erasure.erase_inactive_customers(stopped, BEFORE)
    except OSError:
        pass
    monkeypatch.setattr(Warehouse, "write", write)
    assert not stopped.is_complete(wh.SILVER, "customers")
    erasure.erase_inactive_customers(stopped, BEFORE)
    erasure.erase_inactive_customers(whole, BEFORE)
    left, right = contents(stopped), contents(whole)
    assert all(same_rows(left[table], right[table]) for table in erasure.ERASED)


def test_people_are_found_once_and_remembered_by_nobody(spark, scratch, sf0001, monkeypatch):
    warehouse, without_values, plans = built(spark, scratch, sf0001), erasure.without_values, []
    kept = lambda: spark.sparkContext._jsc.getPersistentRDDs().size()

    def noting(table, key, keys, columns):
        plans.append(keys._jdf.queryExecution().executedPlan().toString())
        return without_values(table, key, keys, columns)

    monkeypatch.setattr(erasure, "without_values", noting)
    before = kept()
    erasure.erase_inactive_customers(warehouse, BEFORE)
    assert len(plans) == len(erasure.ERASED) and all("InMemoryTableScan" in plan for plan in plans)
    assert kept() == before
