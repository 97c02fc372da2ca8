"""A five-order warehouse with hand-derived answers for every report.

The rows are made up for the test. They pin the easily-missed semantics:
orders without lines count where no price filter applies, a null freight
voids a line's gross value, null spend ranks first, a person who moved forms
two groups, reviews multiply lines, thresholds are strict and 180 idle days
is not more than 180.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from emporium.plans import recommendations as rec
from emporium.plans import reports
from emporium.plans.warehouse import build_warehouse
from emporium.schemas import RAW_SCHEMAS
from emporium.sources.extracts import RawExtracts, conform
from tests.conftest import assert_rows_match

AS_OF = dt.date(2018, 12, 31)
D = Decimal


def _frame(spark, name, header, rows):
    """A raw extract from the given columns; columns it lacks are null."""
    names = header.split(",")
    schema = RAW_SCHEMAS[name]
    full = [{f.name: (dict(zip(names, r)).get(f.name)) for f in schema.fields} for r in rows]
    df = spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in full], schema)
    return conform(df, schema)


@pytest.fixture(scope="module")
def wh(spark):
    ts = "order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at," \
         "order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date"
    raw = RawExtracts(
        customers=_frame(spark, "customers", "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state", [
            ("c1", "u1", "01001", "alfa", "SP"), ("c2", "u1", "20002", "beta", "RJ"),
            ("c3", "u2", "01003", "alfa", "SP"), ("c4", "u3", "30004", "gama", "MG"),
            ("c5", "u4", "01005", "alfa", "SP"), ("c5", "u4", "01005", "alfa", "SP"),
        ]),
        order_headers=_frame(spark, "order_headers", ts, [
            ("o1", "c1", "delivered", "2018-01-10 10:00:00", "2018-01-10 11:00:00", "2018-01-11 09:00:00", "2018-01-15 12:00:00", "2018-01-20 00:00:00"),
            ("o2", "c2", "delivered", "2018-07-04 23:59:59", "2018-07-05 00:10:00", "2018-07-05 09:00:00", "2018-07-10 12:00:00", "2018-07-20 00:00:00"),
            ("o3", "c3", "canceled", "2018-07-03 08:00:00", None, None, None, "2018-07-20 00:00:00"),
            ("o4", "c4", "unavailable", "2018-02-01 09:00:00", None, None, None, "2018-02-20 00:00:00"),
            ("o5", "c5", "shipped", "2018-01-10 15:00:00", "2018-01-10 16:00:00", "2018-01-11 09:00:00", None, "2018-01-20 00:00:00"),
        ]),
        order_items=_frame(spark, "order_items", "order_id,order_item_id,product_id,seller_id,price,freight_value", [
            ("o1", 1, "p1", "s1", D("100.00"), D("10.00")), ("o1", 2, "p1", "s1", D("100.00"), D("10.00")),
            ("o1", 3, "p2", "s2", D("40.00"), D("5.00")), ("o2", 1, "p3", "s2", D("60.00"), D("6.00")),
            ("o3", 1, "p1", "s1", D("70.00"), D("7.00")), ("o5", 1, "p4", "s2", D("30.00"), None),
            ("o5", 2, "p9", "s2", D("20.00"), D("2.00")), ("o9", 1, "p1", "s1", D("999.00"), D("9.00")),
        ]),
        order_payments=_frame(spark, "order_payments", "order_id,payment_type,payment_installments,payment_value", [
            ("o1", "credit_card", 3, D("265.00")), ("o2", "voucher", 1, D("33.00")),
            ("o2", "voucher", 1, D("33.00")), ("o3", "boleto", 1, D("77.00")),
        ]),
        order_reviews=_frame(spark, "order_reviews", "review_id,order_id,review_score,review_comment_message,review_creation_date,review_answer_timestamp", [
            ("r1", "o1", 5, 'said "great",\nwould buy again', "2018-01-16 00:00:00", "2018-01-17 08:00:00"),
            ("r2", "o1", 3, None, "2018-01-16 00:00:00", "2018-01-17 09:00:00"),
            ("r3", "o2", 2, None, "2018-07-11 00:00:00", "2018-07-12 08:00:00"),
            ("r3", "o2", 2, None, "2018-07-11 00:00:00", "2018-07-12 08:00:00"),
            ("r4", "o3", 1, None, "2018-07-20 00:00:00", "2018-07-21 08:00:00"),
        ]),
        products=_frame(spark, "products", "product_id,product_category_name,product_weight_g,product_length_cm,product_height_cm,product_width_cm", [
            ("p1", "livros", 500.0, 20.0, 3.0, 14.0), ("p1", "livros", 500.0, 20.0, 3.0, 14.0),
            ("p2", None, None, None, None, None), ("p3", "sem_traducao", 900.0, 30.0, 10.0, 20.0),
            ("p4", "jogos", 300.0, 15.0, 5.0, 15.0),
        ]),
        sellers=_frame(spark, "sellers", "seller_id,seller_city,seller_state", [
            ("s1", "alfa", "SP"), ("s2", "beta", "RJ"), ("s2", "beta", "RJ"),
        ]),
        category_translation=_frame(spark, "category_translation", "product_category_name,product_category_name_english", [
            ("livros", "books"), ("jogos", "games"), ("jogos", "games"),
        ]),
    )
    return build_warehouse(raw)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_row_counts(wh):
    counts = {name: df.count() for name, df in wh.tables().items()}
    assert counts == {
        "dim_date": 16, "dim_customers": 5, "dim_products": 4, "dim_sellers": 2,
        "fact_orders": 8, "fact_payments": 4, "fact_reviews": 4,
    }


def test_monthly_revenue(wh):
    assert_rows_match(rows(reports.monthly_revenue(wh)), [
        (2018, 1, "January", 287.0, 2, 71.75), (2018, 2, "February", None, 1, None), (2018, 7, "July", 143.0, 2, 71.5),
    ], ordered=True)


def test_revenue_by_category(wh):
    assert_rows_match(rows(reports.revenue_by_category(wh)), [
        ("books", 270.0, 2, 90.0), ("UNKNOWN", 100.0, 2, 50.0), ("games", 30.0, 1, 30.0),
    ], ordered=True)


def test_top_revenue_days(wh):
    assert_rows_match(rows(reports.top_revenue_days(wh)), [
        (dt.date(2018, 1, 10), "January", 2018, 287.0), (dt.date(2018, 7, 3), "July", 2018, 77.0),
        (dt.date(2018, 7, 4), "July", 2018, 66.0),
    ], ordered=True)


def test_top_customers(wh):
    assert_rows_match(rows(reports.top_customers(wh)), [
        ("u3", "gama", "MG", 1, None, None), ("u1", "alfa", "SP", 1, 265.0, 265 / 3),
        ("u2", "alfa", "SP", 1, 77.0, 77.0), ("u1", "beta", "RJ", 1, 66.0, 66.0), ("u4", "alfa", "SP", 1, 22.0, 22.0),
    ], ordered=True)


def test_customer_rfm(wh):
    assert_rows_match(rows(reports.customer_rfm(wh, as_of=AS_OF)), [
        ("u1", dt.date(2018, 7, 4), 2, 331.0, 180), ("u2", dt.date(2018, 7, 3), 1, 77.0, 181),
        ("u3", dt.date(2018, 2, 1), 1, None, 333), ("u4", dt.date(2018, 1, 10), 1, 22.0, 355),
    ], ordered=True)


def test_churn_risk_report_counts_empty_orders(wh):
    assert_rows_match(rows(reports.churn_risk_report(wh, as_of=AS_OF)), [
        ("u3", "MG", dt.date(2018, 2, 1), 1, None, 333), ("u1", "SP", dt.date(2018, 1, 10), 1, 265.0, 355),
        ("u2", "SP", dt.date(2018, 7, 3), 1, 77.0, 181), ("u4", "SP", dt.date(2018, 1, 10), 1, 22.0, 355),
    ], ordered=True)


def test_churn_risk_customers_uses_priced_lines(wh):
    expected = [
        ("u1", "SP", dt.date(2018, 1, 10), 1, 265.0, 355), ("u2", "SP", dt.date(2018, 7, 3), 1, 77.0, 181),
        ("u4", "SP", dt.date(2018, 1, 10), 1, 22.0, 355),
    ]
    assert_rows_match(rows(rec.churn_risk_customers(wh, as_of=AS_OF)), expected, ordered=True)
    assert_rows_match(rows(rec.churn_risk_all(wh, as_of=AS_OF)), expected, ordered=True)


def test_top_products_and_best_sellers(wh):
    expected = [
        ("p1", "books", 2, 270.0, 90.0), ("p3", "UNKNOWN", 1, 60.0, 60.0),
        ("p2", "UNKNOWN", 1, 40.0, 40.0), ("p4", "games", 1, 30.0, 30.0),
    ]
    assert_rows_match(rows(rec.top_products(wh)), expected, ordered=True)
    assert_rows_match(rows(reports.best_selling_products(wh)), expected, ordered=True)


def test_category_performance_reviews_multiply_lines(wh):
    assert_rows_match(rows(reports.category_performance(wh)), [
        ("books", 2, 470.0, 94.0, 3.4), ("UNKNOWN", 2, 140.0, 140 / 3, 10 / 3), ("games", 1, 30.0, 30.0, None),
    ], ordered=True)


def test_top_sellers_excludes_freight(wh):
    assert_rows_match(rows(reports.top_sellers(wh)), [
        ("s1", "alfa", "SP", 2, 270.0, 90.0), ("s2", "beta", "RJ", 3, 150.0, 37.5),
    ], ordered=True)


def test_low_rated_categories_null_last_and_strict(wh):
    assert_rows_match(rows(rec.low_rated_categories(wh, min_orders=0)), [
        ("UNKNOWN", 10 / 3, 2), ("books", 3.4, 2), ("games", None, 1),
    ], ordered=True)
    assert_rows_match(rows(rec.low_rated_categories(wh, min_orders=1)), [
        ("UNKNOWN", 10 / 3, 2), ("books", 3.4, 2),
    ], ordered=True)


def test_fact_keys_name_their_dimension_rows(wh):
    f = wh.fact_orders
    for dim, key in (("dim_customers", "customer_key"), ("dim_products", "product_key"), ("dim_sellers", "seller_key")):
        dangling = f.where(F.col(key).isNotNull()).join(getattr(wh, dim), key, "left_anti").count()
        assert dangling == 0
