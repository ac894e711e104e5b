"""The nightly update of a stored fact: only orders whose inputs changed are joined again, only their months rewritten.

The store keeps one short digest per order of what the fact was last built from. New inputs are digested in the same way,
and only orders whose digests differ are joined again and replace their old rows: the inputs themselves are neither kept
nor compared. The digests are stored last, so an update that stops part-way finds the same differences when it runs again
and ends in the same fact.

Reports by month follow the fact: :func:`restate_monthly_kpis` computes only the months that the last update rewrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse.functions.expressions import month_text
from parcelhouse.operators.gold import fact_logistics
from parcelhouse.operators.reports import monthly_kpis
from parcelhouse.plans.layers import Warehouse

#: Layer of the fact, the digests of its inputs and the changes of the last update.
LAYER = "nightly"
FACT, CHANGES, MONTHS = "fact_logistics", "fact_changes", "touched_months"
DIGESTS, NEW_DIGESTS = "order_digests", "new_order_digests"
KPIS, RESTATED = "monthly_kpis", "restated_kpis"
INPUTS = ("orders", "order_items", "payments", "reviews")
MONTH, UNDATED = "order_month", "undated"
_SHOWN = {"total_orders": "orders", "total_revenue": "revenue", "on_time_pct": "on_time_pct"}


def _by_month(fact: DataFrame) -> DataFrame:
    return fact.withColumn(MONTH, F.coalesce(month_text("order_date"), F.lit(UNDATED)))


def _differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct rows that `old` and `new` don't hold equally often; NULLs are equal."""
    sides = old.withColumn("__times", F.lit(-1)).unionByName(new.withColumn("__times", F.lit(1)))
    return sides.groupBy(*old.columns).agg(F.sum("__times").alias("__times")).where("__times <> 0").drop("__times")


def _read_by_fact(name: str, table: DataFrame) -> DataFrame:
    """The rows and columns of a cleaned input that can change the fact."""
    if name == "order_items":
        return table.where("order_item_id = 1").select("order_id", "order_item_id", "seller_id", "product_id", "price", "freight_value")
    return table.select("order_id", {"payments": "total_payment", "reviews": "avg_review_score"}[name]) if name != "orders" else table


def _order(table: DataFrame) -> Column:
    """The short name of an order. Two orders that share one are updated together."""
    return F.xxhash64(table["order_id"])


def _digests(inputs: dict[str, DataFrame]) -> DataFrame:
    """`order` and `digest`, a sum over the hashes of all rows that the fact reads of an order; null if it is too large.

    A hash leaves nulls out, so it also gets a number that says where they are. 48 bits leave room for 32,768 rows.
    """
    parts = []
    for place, (name, table) in enumerate(inputs.items()):
        rows = _read_by_fact(name, table)
        nulls = reduce(lambda found, column: found * 2 + rows[column].isNull().cast("int"), rows.columns, F.lit(place))
        parts.append(rows.select(_order(rows).alias("order"), F.shiftrightunsigned(F.xxhash64(nulls, *rows.columns), 16).alias("hash")))
    return reduce(DataFrame.union, parts).groupBy("order").agg(F.try_sum("hash").alias("digest"))


def _differing(old: DataFrame, new: DataFrame) -> DataFrame:
    """`order` for the orders that `old` and `new` don't give the same digest, or that one of them lacks."""
    both = old.union(new).groupBy("order").agg(F.count("digest").alias("known"), F.min("digest").alias("least"), F.max("digest").alias("most"))
    return both.where("known < 2 or least <> most").select("order")


def _write_months(warehouse: Warehouse, rows: DataFrame, whole: bool) -> None:
    """Replace the months that `rows` has, or the whole fact. Large months are split over several files."""
    writer = rows.hint("rebalance", MONTH).write.mode("overwrite").partitionBy(MONTH)
    writer.option("partitionOverwriteMode", "static" if whole else "dynamic").parquet(warehouse.path(LAYER, FACT))


def _stored_fact(warehouse: Warehouse, like: DataFrame) -> DataFrame:
    schema = _by_month(like).schema
    return warehouse.spark.read.schema(schema).parquet(warehouse.path(LAYER, FACT))


def refreshed_fact(warehouse: Warehouse) -> DataFrame:
    """The stored fact as the last update left it."""
    return warehouse.spark.read.parquet(warehouse.path(LAYER, FACT)).where("order_id IS NOT NULL").drop(MONTH)


def refresh_fact(warehouse: Warehouse, silver: dict[str, DataFrame]) -> None:
    """Bring the stored fact to what `fact_logistics` gives over the cleaned tables `silver`.

    New, changed and vanished orders are found by comparing digests of `silver` with those of the last update. Without a
    complete earlier store the whole fact is written. An update without differences rewrites nothing of the fact.
    """
    inputs = {name: silver[name] for name in INPUTS}
    fact = fact_logistics(*inputs.values())
    digests = warehouse.write(LAYER, NEW_DIGESTS, _digests(inputs))
    if all(warehouse.is_complete(LAYER, name) for name in (FACT, DIGESTS)):
        _replace_changed_orders(warehouse, inputs, fact, _differing(warehouse.read(LAYER, DIGESTS), digests))
    else:
        _write_months(warehouse, _by_month(fact), whole=True)
        warehouse.write(LAYER, CHANGES, fact.select("order_id", F.lit("added").alias("change")).distinct())
        warehouse.write(LAYER, MONTHS, _stored_fact(warehouse, fact).select(MONTH).distinct())
    warehouse.write(LAYER, DIGESTS, digests)


def _replace_changed_orders(warehouse: Warehouse, inputs: dict[str, DataFrame], fact: DataFrame, differing: DataFrame) -> None:
    ids = warehouse.write(LAYER, "touched_orders", differing)
    of_touched = lambda table: table.join(ids, _order(table) == ids["order"], "left_semi")
    stored = _stored_fact(warehouse, fact)
    old = warehouse.write(LAYER, "touched_before", of_touched(stored).where("order_id IS NOT NULL"))
    new = fact_logistics(*map(of_touched, inputs.values()))
    new = warehouse.write(LAYER, "touched_fact", _by_month(new))

    differing = _differences(old, new).select("order_id", F.lit(True).alias("differs")).distinct()
    sides = old.select("order_id", F.lit(True).alias("old")).unionByName(new.select("order_id", F.lit(False).alias("old")))
    known = sides.groupBy("order_id").agg(F.bool_or("old").alias("before"), F.bool_and("old").alias("gone"))
    change = F.when(F.col("gone"), "removed").when(F.col("before"), "changed").otherwise("added")
    changes = warehouse.write(LAYER, CHANGES, known.join(differing, "order_id").select("order_id", change.alias("change")))

    moved = changes.select("order_id")
    months = old.join(moved, "order_id").select(MONTH).union(new.join(moved, "order_id").select(MONTH)).distinct()
    months = warehouse.write(LAYER, MONTHS, months)
    rest = stored.join(months, MONTH, "left_semi").join(moved, "order_id", "left_anti")
    # A row without an order keeps its month in the write when all of the month's orders have gone; readers skip it.
    emptied = months.select(*[F.col(c) if c == MONTH else F.lit(None).cast(stored.schema[c].dataType).alias(c) for c in stored.columns])
    rest = rest.where("order_id IS NOT NULL")
    rows = rest.unionByName(new.join(moved, "order_id", "left_semi")).unionByName(emptied)
    _write_months(warehouse, rows, whole=False)


def fact_refresh_summary(warehouse: Warehouse) -> DataFrame:
    """Orders and stored fact rows that the last update added, changed and left unchanged; always three rows."""
    orders = refreshed_fact(warehouse).groupBy("order_id").agg(F.count("*").alias("rows"))
    labelled = orders.join(warehouse.read(LAYER, CHANGES), "order_id", "left").withColumn("change", F.coalesce("change", F.lit("unchanged")))
    found = labelled.groupBy("change").agg(F.count("*").alias("orders"), F.sum("rows").alias("fact_rows"))
    kinds = warehouse.spark.range(1).select(F.explode(F.array(*map(F.lit, ("added", "changed", "unchanged")))).alias("change"))
    return kinds.join(found, "change", "left").select("change", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("orders", "fact_rows")])


def restate_monthly_kpis(warehouse: Warehouse) -> DataFrame:
    """Bring the stored monthly KPIs to the state of the stored fact; one row per month says what changed.

    Run it after every update of the fact: it computes the months that the last one rewrote. `change` is 'new', 'restated'
    or 'unchanged', and the earlier orders, revenue and on-time share stand beside those of now. A month that no longer has
    deliveries leaves the report. Running it again changes nothing.
    """
    schema = refreshed_fact(warehouse).schema.add(MONTH, "string")
    fact = warehouse.spark.read.schema(schema).parquet(warehouse.path(LAYER, FACT))
    first = not warehouse.is_complete(LAYER, KPIS)
    months = warehouse.read(LAYER, MONTHS)
    fresh = monthly_kpis((fact if first else fact.join(months, MONTH, "left_semi")).where("order_id IS NOT NULL").drop(MONTH))
    before = fresh.limit(0) if first else warehouse.read(LAYER, KPIS)
    rewritten = months.select(F.when(F.col(MONTH) != UNDATED, F.col(MONTH)).alias("month")).alias("m")
    kept = before.alias("b").join(rewritten, F.expr("b.month <=> m.month"), "left_anti")
    after = warehouse.write(LAYER, "next_kpis", kept.unionByName(fresh))

    same = reduce(lambda x, y: x & y, [F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}")) for c in after.columns])
    change = F.when(F.col("b.total_orders").isNull(), "new").when(same, "unchanged").otherwise("restated")
    sides = [F.col(f"{side}.{column}").alias(f"{name}_{when}") for column, name in _SHOWN.items() for side, when in (("b", "before"), ("a", "after"))]
    compared = after.alias("a").join(before.alias("b"), F.expr("a.month <=> b.month"), "left").select("a.month", change.alias("change"), *sides)
    result = warehouse.write(LAYER, RESTATED, compared)
    warehouse.write(LAYER, KPIS, after)
    return result
