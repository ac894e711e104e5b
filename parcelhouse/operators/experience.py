"""What customers and sellers experience: avoidable delays, words in reviews of late orders, and where people lived when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelhouse.functions.expressions import count_where, percent
from parcelhouse.functions.reference_sql import exact_percent
from parcelhouse.operators.dimensions import with_dimension
from parcelhouse.operators.gold import LATE, NOT_DELIVERED, sla_status_column

#: A letter with the letters and combining marks that follow it, in any script.
WORD = r"\p{L}[\p{L}\p{M}]*"


def avoidable_late_deliveries(orders: DataFrame, order_items: DataFrame, dim_sellers: DataFrame) -> DataFrame:
    """Per seller state: late orders, those handed over after the seller's deadline, and those that this alone made late.

    A late order was avoidable if it had arrived in time leaving at the deadline and travelling as long as it did.
    """
    late = orders.where(sla_status_column() == LATE).select("order_id", "carrier_pickup_ts", "delivered_ts", "estimated_delivery_ts")
    lines = order_items.where("order_item_id = 1").select("order_id", "seller_id", "shipping_limit_ts")
    overdue = F.col("carrier_pickup_ts") > F.col("shipping_limit_ts")
    in_time = F.expr("delivered_ts - (carrier_pickup_ts - shipping_limit_ts) <= estimated_delivery_ts")
    rows = late.join(lines, "order_id").select("seller_id", overdue.alias("overdue"), (overdue & in_time).alias("avoidable"))
    grouped = with_dimension(rows, dim_sellers, "seller_id", ["seller_state"]).groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("late_orders"), count_where(F.col("overdue")).alias("late_handovers"), count_where(F.col("avoidable")).alias("avoidable_orders")
    )
    return grouped.withColumn("avoidable_pct", percent("avoidable_orders", "late_orders").cast("decimal(38,2)"))


def late_review_words(orders: DataFrame, raw_reviews: DataFrame) -> DataFrame:
    """Per word, in how many reviews of late and of on-time orders it occurs, and their share of all such reviews.

    An order id with a late row is late, whatever its other rows say. A review counts once for each of its words.
    """
    status = orders.select("order_id", sla_status_column()).where(F.col("delivery_status") != NOT_DELIVERED)
    status = status.groupBy("order_id").agg(F.bool_or(F.col("delivery_status") == LATE).alias("late"))
    reviews = raw_reviews.where("review_comment_message IS NOT NULL").select("order_id", "review_comment_message").join(status, "order_id")
    words = F.array_distinct(F.transform(F.regexp_extract_all("review_comment_message", F.lit(WORD), F.lit(0)), F.lower))
    # The empty word stands for every review, so the totals come from the same pass.
    counts = reviews.select("late", F.explode(F.array_append(words, F.lit(""))).alias("word")).groupBy("word")
    counts = counts.agg(count_where(F.col("late")).alias("late_reviews"), count_where(~F.col("late")).alias("on_time_reviews"))
    totals = counts.where("word = ''").select(F.col("late_reviews").alias("all_late"), F.col("on_time_reviews").alias("all_on_time"))
    return counts.where("word <> ''").crossJoin(F.broadcast(totals)).select(  # totals are one row
        "word",
        "late_reviews",
        "on_time_reviews",
        percent("late_reviews", "all_late").cast("decimal(38,2)").alias("late_pct"),
        percent("on_time_reviews", "all_on_time").cast("decimal(38,2)").alias("on_time_pct"),
    )


def customer_address_history(orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """One row per person and unbroken run of purchases from one place: where they lived, from when and until when.

    Of several places at one time the first by state, then city, counts; a missing one comes last and is a place too.
    The last row of a person has no end.
    """
    people = dim_customers.where("customer_unique_id IS NOT NULL")
    seen = orders.where("purchase_ts IS NOT NULL").select("customer_id", "purchase_ts").join(people, "customer_id")
    place = F.struct(F.col("customer_state").isNull().alias("no_state"), F.col("customer_state").alias("state"), F.col("customer_city").isNull().alias("no_city"), F.col("customer_city").alias("city"))
    places = seen.groupBy("customer_unique_id", "purchase_ts").agg(F.min(place).alias("place"))
    order = Window.partitionBy("customer_unique_id").orderBy("purchase_ts")
    moved = places.withColumn("before", F.lag("place").over(order)).where("before IS NULL OR NOT place <=> before")
    return moved.select(
        "customer_unique_id",
        F.col("place.city").alias("customer_city"),
        F.col("place.state").alias("customer_state"),
        F.col("purchase_ts").alias("valid_from"),
        F.lead("purchase_ts").over(order).alias("valid_to"),
    )


# DuckDB reference SQL, over the layer CTEs.

_OVERDUE = "o.carrier_pickup_ts > i.shipping_limit_ts"
_AVOIDABLE = f"{_OVERDUE} AND o.delivered_ts - (o.carrier_pickup_ts - i.shipping_limit_ts) <= o.estimated_delivery_ts"

AVOIDABLE_LATE_DELIVERIES_SQL = f"""
SELECT seller_state, COUNT(*) AS late_orders, COUNT(*) FILTER (WHERE {_OVERDUE}) AS late_handovers,
       COUNT(*) FILTER (WHERE {_AVOIDABLE}) AS avoidable_orders,
       {exact_percent(f"COUNT(*) FILTER (WHERE {_AVOIDABLE})", "COUNT(*)")} AS avoidable_pct
FROM silver_orders o JOIN silver_order_items i ON o.order_id = i.order_id AND i.order_item_id = 1
JOIN dim_sellers s ON i.seller_id = s.seller_id
WHERE o.delivered_ts IS NOT NULL AND NOT coalesce(o.delivered_ts <= o.estimated_delivery_ts, false)
GROUP BY seller_state
"""

LATE_REVIEW_WORDS_SQL = f"""
WITH status AS (
    SELECT order_id, bool_or(NOT coalesce(delivered_ts <= estimated_delivery_ts, false)) AS late
    FROM silver_orders WHERE delivered_ts IS NOT NULL GROUP BY order_id
), reviews AS (
    SELECT late, list_distinct(regexp_extract_all(lower(review_comment_message), '{WORD}')) AS words
    FROM raw_reviews JOIN status USING (order_id) WHERE review_comment_message IS NOT NULL
), totals AS (
    SELECT COUNT(*) FILTER (WHERE late) AS all_late, COUNT(*) FILTER (WHERE NOT late) AS all_on_time FROM reviews
), counts AS (
    SELECT word, COUNT(*) FILTER (WHERE late) AS late_reviews, COUNT(*) FILTER (WHERE NOT late) AS on_time_reviews
    FROM (SELECT late, unnest(words) AS word FROM reviews) GROUP BY word
)
SELECT word, late_reviews, on_time_reviews, {exact_percent("late_reviews", "all_late")} AS late_pct,
       {exact_percent("on_time_reviews", "all_on_time")} AS on_time_pct
FROM counts, totals
"""

CUSTOMER_ADDRESS_HISTORY_SQL = """
WITH places AS (
    SELECT customer_unique_id, purchase_ts, customer_city, customer_state
    FROM silver_orders JOIN dim_customers USING (customer_id)
    WHERE purchase_ts IS NOT NULL AND customer_unique_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_unique_id, purchase_ts
                               ORDER BY customer_state NULLS LAST, customer_city NULLS LAST) = 1
), moved AS (
    SELECT *, lag(purchase_ts) OVER w IS NULL OR customer_city IS DISTINCT FROM lag(customer_city) OVER w
              OR customer_state IS DISTINCT FROM lag(customer_state) OVER w AS moves
    FROM places WINDOW w AS (PARTITION BY customer_unique_id ORDER BY purchase_ts)
)
SELECT customer_unique_id, customer_city, customer_state, purchase_ts AS valid_from,
       lead(purchase_ts) OVER (PARTITION BY customer_unique_id ORDER BY purchase_ts) AS valid_to
FROM moved WHERE moves
"""
