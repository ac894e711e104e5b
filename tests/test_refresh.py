"""The nightly update of a stored fact ends as a full rebuild would leave it."""

from __future__ import annotations

from pyspark.sql import functions as F

from parcelhouse.operators.gold import fact_logistics
from parcelhouse.operators.silver import silver_order_items, silver_orders, silver_payments, silver_reviews
from parcelhouse.plans.layers import Warehouse, new_run_root
from parcelhouse.plans.refresh import LAYER, fact_refresh_summary, refresh_fact, refreshed_fact
from parcelhouse.sources.raw import read_raw


def cleaned(spark, folder):
    builders = {"orders": silver_orders, "order_items": silver_order_items, "payments": silver_payments, "reviews": silver_reviews}
    return {name: build(read_raw(spark, folder, f"raw_{name}")) for name, build in builders.items()}


def rows(fact):
    return sorted(map(str, fact.collect()))


def test_late_reviews_and_vanished_orders_reach_the_fact(spark, sf0001):
    full = cleaned(spark, sf0001)
    early = full | {"reviews": full["reviews"].where(F.crc32("order_id") % 3 != 0)}
    store = Warehouse(spark, new_run_root(spark, "refresh"))
    refresh_fact(store, early)
    refresh_fact(store, full)
    assert rows(refreshed_fact(store)) == rows(fact_logistics(*full.values()))
    found = {r.change: r.orders for r in fact_refresh_summary(store).collect()}
    assert found["added"] == 0 < found["changed"] < found["unchanged"]

    # Every order of one month vanishes, which leaves the month empty.
    month = F.date_format("purchase_ts", "yyyy-MM")
    busiest = full["orders"].where("purchase_ts is not null").groupBy(month).count().orderBy(F.desc("count")).first()[0]
    fewer = full | {"orders": full["orders"].where(F.coalesce(month != busiest, F.lit(True)))}
    refresh_fact(store, fewer)
    assert rows(refreshed_fact(store)) == rows(fact_logistics(*fewer.values()))
    assert {r.change for r in store.read(LAYER, "fact_changes").collect()} == {"removed"}
