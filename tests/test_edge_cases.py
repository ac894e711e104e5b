"""Hand-worked edge cases of the cleaning rules, the fact and the reports, on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import DateType, DecimalType, StringType, StructField, StructType

from parcelhouse.operators import analytics, exploration, gold, reports, silver
from parcelhouse.sources import schemas

PURCHASE = "2018-01-01 00:00:00"
ESTIMATE = "2018-01-11 00:00:00"


def raw(spark, schema, rows):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def order(order_id, delivered=None, purchase=PURCHASE, estimate=ESTIMATE, customer="c", status="delivered", **kw):
    row = {
        "order_id": order_id,
        "customer_id": customer,
        "order_status": status,
        "order_purchase_timestamp": purchase,
        "order_delivered_customer_date": delivered,
        "order_estimated_delivery_date": estimate,
    }
    row.update(kw)
    return row


FACT_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("seller_id", StringType()),
        StructField("product_id", StringType()),
        StructField("order_date", DateType()),
        StructField("order_status", StringType()),
        StructField("product_price", DecimalType(10, 2)),
        StructField("freight_value", DecimalType(10, 2)),
        StructField("total_order_value", DecimalType(11, 2)),
        StructField("total_payment", DecimalType(20, 2)),
        StructField("avg_review_score", DecimalType(2, 1)),
        StructField("approval_hours", DecimalType(12, 2)),
        StructField("dispatch_days", DecimalType(12, 2)),
        StructField("transit_days", DecimalType(12, 2)),
        StructField("total_delivery_days", DecimalType(12, 2)),
        StructField("promised_delivery_days", DecimalType(12, 2)),
        StructField("delivery_status", StringType()),
    ]
)


def fact(spark, rows):
    return raw(spark, FACT_SCHEMA, rows)


def sellers(spark, pairs):
    return spark.createDataFrame(pairs, "seller_id string, seller_city string, seller_state string")


# Silver cleaning.


def test_empty_time_text_is_null_and_junk_fails(spark):
    orders = silver.silver_orders(raw(spark, schemas.RAW_ORDERS, [order("o1", delivered="")]))
    assert orders.collect()[0].delivered_ts is None
    bad = silver.silver_orders(raw(spark, schemas.RAW_ORDERS, [order("o2", delivered="junk")]))
    with pytest.raises(PySparkException):
        bad.collect()


def test_time_text_with_a_t_separator_fails(spark):
    bad = silver.silver_orders(raw(spark, schemas.RAW_ORDERS, [order("o3", delivered="2017-11-05T14:03")]))
    with pytest.raises(PySparkException):
        bad.collect()


def test_only_positive_prices_stay(spark):
    items = [
        {"order_id": "o1", "order_item_id": i, "price": p, "freight_value": D("1.00")}
        for i, p in enumerate([D("0"), D("-1"), None, D("0.01")], start=1)
    ]
    kept = silver.silver_order_items(raw(spark, schemas.RAW_ORDER_ITEMS, items)).collect()
    assert [r.price for r in kept] == [D("0.01")]


def test_city_is_lowered_and_trimmed_and_state_only_upper_cased(spark):
    rows = [{"customer_id": "c1", "customer_city": " SÃO Paulo ", "customer_state": " sp"}]
    out = silver.silver_customers(raw(spark, schemas.RAW_CUSTOMERS, rows)).collect()[0]
    assert (out.customer_city, out.customer_state) == ("são paulo", " SP")


def test_city_keeps_tabs(spark):
    rows = [{"seller_id": "s1", "seller_city": " Campinas\t", "seller_state": "sp"}]
    out = silver.silver_sellers(raw(spark, schemas.RAW_SELLERS, rows)).collect()[0]
    assert out.seller_city == "campinas\t"


def test_categories_default_to_uncategorized_and_weights_to_zero(spark):
    products = raw(
        spark,
        schemas.RAW_PRODUCTS,
        [
            {"product_id": "p1", "product_category_name": None, "product_weight_g": D("5.00")},
            {"product_id": "p2", "product_category_name": "desconhecido", "product_weight_g": D("5.00")},
            {"product_id": "p3", "product_category_name": "beleza", "product_weight_g": None},
        ],
    )
    lookup = raw(spark, schemas.RAW_CATEGORY_TRANSLATION, [{"product_category_name": "beleza", "product_category_name_english": "beauty"}])
    out = {r.product_id: r for r in silver.silver_products(products, lookup).collect()}
    assert out["p1"].category == "uncategorized"
    assert out["p2"].category == "uncategorized"
    assert (out["p3"].category, out["p3"].weight_g, out["p3"].length_cm) == ("beauty", D("0.00"), D("0.00"))


def test_payments_take_the_greatest_type_and_installments(spark):
    rows = [
        {"order_id": "o1", "payment_type": "credit_card", "payment_installments": 3, "payment_value": D("90.00")},
        {"order_id": "o1", "payment_type": "voucher", "payment_installments": 1, "payment_value": D("10.00")},
    ]
    out = silver.silver_payments(raw(spark, schemas.RAW_PAYMENTS, rows)).collect()[0]
    assert (out.total_payment, out.payment_type, out.installments) == (D("100.00"), "voucher", 3)


def test_review_mean_keeps_scores_one_to_five(spark):
    rows = [{"review_id": f"r{i}", "order_id": "o1", "review_score": s} for i, s in enumerate([4, 4, 4, 5, 0, 6])]
    rows.append({"review_id": "rn", "order_id": None, "review_score": 5})
    out = {r.order_id: r.avg_review_score for r in silver.silver_reviews(raw(spark, schemas.RAW_REVIEWS, rows)).collect()}
    assert out == {"o1": D("4.3"), None: D("5.0")}


# Gold.


def test_dim_date_pads_month_names_and_counts_sunday_as_zero(spark):
    orders = silver.silver_orders(
        raw(spark, schemas.RAW_ORDERS, [order("o1", purchase="2018-05-06 10:00:00"), order("o2", purchase="2018-05-06 23:00:00")])
    )
    rows = gold.dim_date(orders).collect()
    assert [tuple(r) for r in rows] == [(dt.date(2018, 5, 6), 2018, 5, 2, "May      ", 0)]


def test_durations_round_half_away_from_zero(spark):
    orders = silver.silver_orders(raw(spark, schemas.RAW_ORDERS, [order("o1", delivered="2018-01-02 00:07:12")]))
    out = gold.order_stage_durations(orders).collect()[0]
    assert out.total_delivery_days == D("1.01")
    assert out.promised_delivery_days == D("10.00")


def test_durations_ignore_the_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        orders = silver.silver_orders(
            raw(spark, schemas.RAW_ORDERS, [order("o1", purchase="2017-10-15 00:30:00", order_approved_at="2017-10-15 12:00:00")])
        )
        assert gold.order_stage_durations(orders).collect()[0].approval_hours == D("11.50")
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_sla_status_compares_full_timestamps(spark):
    rows = [
        order("on_time", delivered=ESTIMATE),
        order("late", delivered="2018-01-11 00:00:01"),
        order("never"),
        order("no_estimate", delivered="2018-01-05 00:00:00", estimate=""),
    ]
    out = dict(gold.order_sla_status(silver.silver_orders(raw(spark, schemas.RAW_ORDERS, rows))).collect())
    assert out == {"on_time": "On Time", "late": "Late", "never": "Not Delivered", "no_estimate": "Late"}


def _fact_from(spark, orders, items):
    o = silver.silver_orders(raw(spark, schemas.RAW_ORDERS, orders))
    i = silver.silver_order_items(raw(spark, schemas.RAW_ORDER_ITEMS, items))
    p = silver.silver_payments(raw(spark, schemas.RAW_PAYMENTS, []))
    r = silver.silver_reviews(raw(spark, schemas.RAW_REVIEWS, []))
    return gold.fact_logistics(o, i, p, r)


def item(order_id, n, price, freight, seller="s1", product="p1"):
    return {"order_id": order_id, "order_item_id": n, "price": price, "freight_value": freight, "seller_id": seller, "product_id": product}


def test_fact_counts_line_one_only(spark):
    out = _fact_from(spark, [order("o1")], [item("o1", 1, D("10.00"), D("2.00")), item("o1", 2, D("50.00"), D("5.00"))]).collect()
    assert [r.total_order_value for r in out] == [D("12.00")]


def test_fact_keeps_an_order_whose_line_one_was_dropped(spark):
    out = _fact_from(spark, [order("o1")], [item("o1", 1, D("0"), D("2.00")), item("o1", 2, D("50.00"), D("5.00"))]).collect()
    assert [(r.seller_id, r.product_id, r.total_order_value) for r in out] == [(None, None, None)]


def test_fact_repeats_an_order_with_a_repeated_line_one(spark):
    lines = [item("o1", 1, D("10.00"), D("2.00")), item("o1", 1, D("10.00"), D("2.00"))]
    assert _fact_from(spark, [order("o1")], lines).count() == 2


def test_fact_value_is_null_when_freight_is_null(spark):
    out = _fact_from(spark, [order("o1")], [item("o1", 1, D("10.00"), None)]).collect()[0]
    assert out.total_order_value is None


# Reports.


def test_growth_is_over_the_previous_month_with_orders(spark):
    rows = [
        {"order_date": dt.date(2018, 1, 5), "total_order_value": D("100.00"), "delivery_status": "On Time"},
        {"order_date": dt.date(2018, 3, 5), "total_order_value": D("150.00"), "delivery_status": "On Time"},
        {"order_date": None, "total_order_value": D("30.00"), "delivery_status": "On Time"},
    ]
    out = analytics.monthly_revenue_growth(fact(spark, rows)).collect()
    assert [(r.month, r.revenue_growth_pct) for r in out] == [("2018-01", None), ("2018-03", D("50.00")), (None, D("-80.00"))]


def test_running_revenue_puts_the_null_date_last(spark):
    rows = [
        {"order_date": dt.date(2018, 1, 1), "total_order_value": D("10.00")},
        {"order_date": dt.date(2018, 1, 2), "total_order_value": D("20.00")},
        {"order_date": None, "total_order_value": D("5.00")},
    ]
    out = analytics.cumulative_revenue(fact(spark, rows)).collect()
    assert [r.cumulative_revenue for r in out] == [D("10.00"), D("30.00"), D("35.00")]


def test_breach_rate_denominators_differ_between_analysis_and_scorecard(spark):
    rows = [
        {"order_id": "a", "seller_id": "s1", "delivery_status": "On Time", "total_delivery_days": D("5.00")},
        {"order_id": "b", "seller_id": "s1", "delivery_status": "Late", "total_delivery_days": D("15.00")},
        {"order_id": "c", "seller_id": "s1", "delivery_status": "Not Delivered"},
    ]
    f, s = fact(spark, rows), sellers(spark, [("s1", "x", "SP")])
    assert analytics.sla_breach_by_seller_state(f, s).collect()[0].sla_breach_rate_pct == D("50.00")
    assert reports.seller_scorecard(f, s).collect()[0].breach_rate_pct == D("33.33")


def test_top_sellers_need_more_than_ten_orders_and_share_ranks(spark):
    rows = [{"seller_id": "ten", "delivery_status": "On Time"} for _ in range(10)]
    for k in range(7):
        rows += [{"seller_id": f"s{k}", "delivery_status": "On Time"} for _ in range(11)]
    seller_rows = [("ten", "x", "SP")] + [(f"s{k}", "x", "SP") for k in range(7)]
    out = analytics.top_sellers_per_state(fact(spark, rows), sellers(spark, seller_rows)).collect()
    assert sorted(r.seller_id for r in out) == [f"s{k}" for k in range(7)]
    assert {r.state_rank for r in out} == {1}


def _late(spark, delays):
    rows = [
        {"delivery_status": "Late", "total_delivery_days": D("20.00") + d, "promised_delivery_days": D("20.00")}
        for d in delays
    ]
    return {r.delay_bucket: (r.orders, r.avg_delay_days) for r in analytics.delay_segmentation(fact(spark, rows)).collect()}


def test_delays_in_the_bucket_gaps_form_a_null_bucket(spark):
    assert _late(spark, [D("0.50"), D("3.50"), D("7.50")]) == {None: (3, D("3.8"))}


def test_bucket_edges_are_inclusive(spark):
    out = _late(spark, [D("3.00"), D("4.00"), D("14.00"), D("14.01")])
    assert {k: v[0] for k, v in out.items()} == {"1-3 days late": 1, "4-7 days late": 1, "8-14 days late": 1, "14+ days late": 1}


def test_delivered_without_estimate_is_in_the_null_bucket(spark):
    rows = [{"delivery_status": "Late", "total_delivery_days": D("4.00"), "promised_delivery_days": None}]
    out = analytics.delay_segmentation(fact(spark, rows)).collect()
    assert [(r.delay_bucket, r.orders, r.avg_delay_days) for r in out] == [(None, 1, None)]


def test_freight_share_is_a_ratio_of_means(spark):
    rows = [
        {"product_id": "p1", "product_price": D("10.00"), "freight_value": D("5.00")},
        {"product_id": "p1", "product_price": D("30.00"), "freight_value": None},
        {"product_id": "p2", "product_price": D("30.00"), "freight_value": None},
    ]
    products = spark.createDataFrame([("p1", "a", D("1.00")), ("p2", "b", D("1.00"))], "product_id string, category string, weight_g decimal(10,2)")
    out = analytics.freight_to_price_by_category(fact(spark, rows), products).collect()
    assert [(r.category, r.avg_product_price, r.avg_freight_cost, r.freight_as_pct_of_price) for r in out] == [
        ("b", D("30.00"), None, None),
        ("a", D("20.00"), D("5.00"), D("25.00")),
    ]


def test_people_are_counted_by_unique_id_but_overview_counts_records(spark):
    rows = [
        {"order_id": "o1", "customer_id": "c1", "delivery_status": "On Time"},
        {"order_id": "o2", "customer_id": "c2", "delivery_status": "On Time"},
    ]
    customers = spark.createDataFrame(
        [("c1", "person", "x", "SP"), ("c2", "person", "x", "SP")],
        "customer_id string, customer_unique_id string, customer_city string, customer_state string",
    )
    f = fact(spark, rows)
    out = analytics.customer_retention_segments(f, customers).collect()
    assert [(r.customer_segment, r.customers, r.pct) for r in out] == [("2 orders", 1, D("100.00"))]
    assert exploration.dataset_overview(f).collect()[0].unique_customers == 2


def test_rolling_mean_is_over_dates_with_orders(spark):
    rows = [{"order_date": dt.date(2018, 1, 1)}] + [{"order_date": dt.date(2018, 1, 20)}] * 4
    out = analytics.rolling_daily_orders(fact(spark, rows)).collect()
    assert [r.rolling_7day_avg for r in out] == [D("1.0"), D("2.5")]


def test_backlog_fills_days_and_ends_with_the_last_purchase(spark):
    columns = ("order_status", "purchase_ts", "carrier_pickup_ts", "estimated_delivery_ts", "delivered_ts")
    rows = [
        (None, "2018-01-01", None, None, "2018-01-01"),
        ("shipped", "2018-01-02", "2018-01-04", "2018-01-03", "2018-01-05"),
        ("delivered", "2018-01-06", "2018-01-01", "2018-01-20", "2018-01-09"),
        ("canceled", "2017-12-01", None, None, None),
    ]
    orders = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    orders = orders.select("order_status", *[orders[c].cast("timestamp_ntz").alias(c) for c in columns[1:]])
    out = [(r.day.day, r.open_orders, r.awaiting_handover, r.in_transit, r.overdue) for r in analytics.open_orders_by_day(orders).collect()]
    assert out == [(1, 0, 0, 0, 0), (2, 1, 1, 0, 0), (3, 1, 1, 0, 1), (4, 1, 0, 1, 1), (5, 0, 0, 0, 0), (6, 1, 0, 1, 0)]
    assert analytics.open_orders_by_day(orders.limit(0)).count() == 0


def test_month_with_only_undelivered_orders_has_no_kpi_row(spark):
    rows = [
        {"order_date": dt.date(2018, 1, 1), "delivery_status": "On Time", "total_order_value": D("1.00")},
        {"order_date": dt.date(2018, 2, 1), "delivery_status": "Not Delivered", "total_order_value": D("1.00")},
    ]
    assert [r.month for r in reports.monthly_kpis(fact(spark, rows)).collect()] == ["2018-01"]


def test_sla_summary_shares_and_null_mean_for_undelivered(spark):
    rows = [
        {"delivery_status": "On Time", "total_delivery_days": D("1.00")},
        {"delivery_status": "On Time", "total_delivery_days": D("2.00")},
        {"delivery_status": "Not Delivered"},
    ]
    out = {r.delivery_status: (r.orders, r.pct, r.avg_days) for r in gold.sla_summary(fact(spark, rows)).collect()}
    assert out == {"On Time": (2, D("66.67"), D("1.5")), "Not Delivered": (1, D("33.33"), None)}


def test_exact_ratio_rounds_wide_values_half_away_from_zero(spark):
    from parcelhouse.functions.expressions import exact_ratio

    df = spark.createDataFrame(
        [(D("98765432109876543210987654321"), D("1000000000000000")), (D("-5"), D("2")), (D("1"), D("0"))],
        "a decimal(38,0), b decimal(38,0)",
    )
    out = [r[0] for r in df.select(exact_ratio("a", "b", 0)).collect()]
    assert out == [D("98765432109877"), D("-3"), None]


@pytest.mark.parametrize(
    "text, valid",
    [
        ("2018-01-01 00:00:00", True),
        ("2018-01-01", True),
        ("", True),
        (None, True),
        ("2018-02-30 00:00:00", False),
        ("2018-01-01 24:00:00", False),
        ("2018-01-01 23:60:00", False),
        ("2018-01-01 23:59:60", False),
        ("2017-11-05T14:03", False),
        ("31/12/2017", False),
        (" 2018-01-01", False),
        ("2018-01-01\n", False),
        ("sem data", False),
    ],
)
def test_time_text_validity(spark, text, valid):
    from parcelhouse.functions.expressions import timestamp_text_is_valid

    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(timestamp_text_is_valid("t")).collect()[0][0] is valid


def test_large_or_repeated_lookups_fall_back_to_a_join(spark):
    products = raw(
        spark,
        schemas.RAW_PRODUCTS,
        [{"product_id": "p1", "product_category_name": "beleza"}, {"product_id": "p2", "product_category_name": None}],
    )
    repeated = raw(
        spark,
        schemas.RAW_CATEGORY_TRANSLATION,
        [
            {"product_category_name": "beleza", "product_category_name_english": "beauty"},
            {"product_category_name": "beleza", "product_category_name_english": "beauty"},
        ],
    )
    assert silver.category_lookup_map(repeated) is None
    out = sorted((r.product_id, r.category) for r in silver.silver_products(products, repeated).collect())
    assert out == [("p1", "beauty"), ("p1", "beauty"), ("p2", "uncategorized")]
    empty = raw(spark, schemas.RAW_CATEGORY_TRANSLATION, [])
    assert [r.category for r in silver.silver_products(products, empty).collect()] == ["uncategorized", "uncategorized"]


def test_fact_columns_come_in_the_declared_order(spark):
    out = _fact_from(spark, [order("o1")], [item("o1", 1, D("10.00"), D("2.00"))])
    assert tuple(out.columns) == gold.FACT_COLUMNS


def test_impossible_dates_fail_with_ansi_mode_off(spark):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        bad = silver.silver_orders(raw(spark, schemas.RAW_ORDERS, [order("o4", delivered="2018-02-30 00:00:00")]))
        with pytest.raises(PySparkException):
            bad.collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_duplicate_audit_is_exact_when_row_hashes_collide(spark):
    from parcelhouse.operators.audits import duplicate_key_profile

    # Seller rows made up for the test: two different rows whose all-column hash is equal
    # (a NULL shifts one column over), plus one true copy.
    rows = [
        {"seller_id": "s1", "seller_zip_code_prefix": "a", "seller_city": None, "seller_state": "b"},
        {"seller_id": "s1", "seller_zip_code_prefix": None, "seller_city": "a", "seller_state": "b"},
        {"seller_id": "s1", "seller_zip_code_prefix": "a", "seller_city": None, "seller_state": "b"},
        {"seller_id": None, "seller_zip_code_prefix": "z", "seller_city": "c", "seller_state": "d"},
    ]
    df = raw(spark, schemas.RAW_SELLERS, rows)
    from pyspark.sql import functions as F

    hashes = {r[0] for r in df.where(F.col("seller_id") == "s1").select(F.xxhash64(*df.columns)).collect()}
    assert len(hashes) == 1
    out = duplicate_key_profile(df, "raw_sellers").collect()[0]
    assert (out.rows, out.null_keys, out.repeated_keys, out.exact_repeats) == (4, 1, 1, 1)
