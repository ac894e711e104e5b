"""Forgetting the personal data of customers who stopped buying, in every stored layer.

Logistics figures need no names: an order keeps its place in every report when its customer's id, zip code and city are
gone. The person is known by `customer_unique_id` in the bronze customers alone, so that table is rewritten last. If an
erasure stops before, the next one finds the same people and ends it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from parcelhouse.plans import warehouse as wh
from parcelhouse.plans.layers import Warehouse, hadoop_path, path_exists

PERSON = "customer_unique_id"
#: What goes from each table, in the order in which the tables are rewritten.
ERASED: dict[tuple[str, str], tuple[str, ...]] = {
    (wh.BRONZE, "raw_reviews"): ("review_comment_title", "review_comment_message"),
    (wh.GOLD, "dim_customers"): (PERSON, "customer_city"),
    (wh.SILVER, "customers"): (PERSON, "customer_city"),
    (wh.BRONZE, "raw_customers"): (PERSON, "customer_zip_code_prefix", "customer_city"),
}


def inactive_people(customers: DataFrame, orders: DataFrame, before: str) -> DataFrame:
    """Each person (`customer_unique_id`) whose latest purchase was before a date; without any purchase time they stay."""
    records = customers.select("customer_id", PERSON).where(F.col(PERSON).isNotNull()).distinct()
    latest = orders.groupBy("customer_id").agg(F.max("purchase_ts").alias("latest"))
    people = records.join(latest, "customer_id").groupBy(PERSON).agg(F.max("latest").alias("latest"))
    return people.where(F.col("latest") < F.lit(before).cast("timestamp_ntz")).select(PERSON)


def without_values(table: DataFrame, key: str, keys: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """All rows of `table`, with NULL in `columns` where `key` is among the distinct `keys`; `erased` marks rows that lost a value."""
    marked = table.join(keys.select(key, F.lit(True).alias("listed")), key, "left").withColumn("listed", F.col("listed").isNotNull())
    lost = F.col("listed") & F.coalesce(*[F.col(c).cast("string") for c in columns]).isNotNull()
    kept = [F.when(~F.col("listed"), F.col(c)).alias(c) if c in columns else F.col(c) for c in table.columns]
    return marked.select(*kept, lost.alias("erased"))


def _staged(warehouse: Warehouse, layer: str, name: str) -> str:
    return f"{warehouse.root}/erasure/{layer}/{name}"


def _finish_stopped_rewrites(warehouse: Warehouse) -> None:
    """Write tables again that an earlier erasure left cut off; their new rows are complete beside them."""
    for layer, name in ERASED:
        copy = _staged(warehouse, layer, name)
        if not warehouse.is_complete(layer, name) and path_exists(warehouse.spark, f"{copy}/_SUCCESS"):
            warehouse.write(layer, name, warehouse.spark.read.parquet(copy))


def erase_inactive_customers(warehouse: Warehouse, before: str) -> DataFrame:
    """Forget everyone whose latest purchase was before a date; `layer`, `table_name`, `rows` and `erased_rows` per table.

    Ids, zip codes and cities become NULL on all customer rows of these people, and titles and messages on all reviews
    of their orders. No row is deleted, and no stored file keeps an erased value. A second run erases nothing.
    Each table is first written beside the old one, so a stop at any point loses no row.
    """
    spark = warehouse.spark
    _finish_stopped_rewrites(warehouse)
    records, orders = warehouse.read(wh.BRONZE, "raw_customers"), warehouse.read(wh.SILVER, "orders")
    # Found once for all tables, and dropped as soon as those are written: a stored table of the forgotten would remember them.
    people = inactive_people(records, orders, before).persist(StorageLevel.DISK_ONLY)
    their_orders = orders.join(records.join(people, PERSON).select("customer_id").distinct(), "customer_id").select("order_id").distinct()

    counts = {}
    try:
        for (layer, name), columns in ERASED.items():
            key, keys = ("order_id", their_orders) if name == "raw_reviews" else (PERSON, people)
            seen = Observation()
            rewritten = without_values(warehouse.read(layer, name), key, keys, columns)
            rewritten = rewritten.observe(seen, F.count("*").alias("rows"), F.count_if("erased").alias("erased_rows"))
            rewritten.drop("erased").write.mode("overwrite").parquet(_staged(warehouse, layer, name))
            counts[layer, name] = seen.get
    finally:
        people.unpersist(blocking=True)
    for layer, name in ERASED:
        copy = _staged(warehouse, layer, name)
        warehouse.write(layer, name, spark.read.parquet(copy))
        files, folder = hadoop_path(spark, copy)
        files.delete(folder, True)
    rows = [(layer, name, found["rows"], found["erased_rows"]) for (layer, name), found in counts.items()]
    return spark.createDataFrame(rows, "layer string, table_name string, rows long, erased_rows long")
