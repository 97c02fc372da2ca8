"""Hand-derived answers for delivery punctuality, purchase intervals and price trends; all rows are made up."""

from __future__ import annotations

from datetime import datetime

import pytest

from emporium import jobs
from emporium.plans import analytics
from tests.conftest import data_dir

ORDERS = "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz, order_delivered_carrier_date timestamp_ntz"


def test_late_lines_per_seller_and_month(spark):
    day = lambda d, h=0: datetime(2018, 3, d, h)
    orders = spark.createDataFrame([("a", "c", day(1), day(5, 1)), ("a", "c", day(1), day(5, 1)), ("b", "c", day(2), None), ("x", "c", None, day(9))], ORDERS)
    items = [("a", 1, "s", "2018-03-05 01:00:00"), ("a", 2, "s", "2018-03-05 00:59:59"), ("a", 2, "s", "2018-03-05 00:59:59"), ("b", 1, "t", "2018-03-03 00:00:00"), ("x", 1, "s", "2018-03-03 00:00:00")]
    found = analytics.seller_delivery_performance(orders, spark.createDataFrame(items, "order_id string, order_item_id int, seller_id string, shipping_limit_date string"))
    assert sorted(map(tuple, found.collect())) == [("s", 2018, 3, 2, 2, 1, 0.5), ("t", 2018, 3, 1, 0, 0, None)]


def test_days_between_purchases(spark):
    bought = [("a", "c1", datetime(2018, 1, 1, 23)), ("b", "c2", datetime(2018, 1, 2, 1)), ("c", "c1", datetime(2018, 1, 2)), ("d", "c1", datetime(2018, 1, 12)), ("d", "c1", datetime(2018, 1, 12)), ("e", "c3", datetime(2018, 1, 1)), ("f", "c1", None)]
    orders = spark.createDataFrame([(*row, None) for row in bought], ORDERS)
    customers = spark.createDataFrame([("c1", "p"), ("c1", "p"), ("c2", "p"), ("c3", "q")], "customer_id string, customer_unique_id string")
    found = analytics.repeat_purchase_interval(orders, customers)
    assert [tuple(r) for r in found.collect()] == [("p", 4, [1, 0, 10], 0, 1.0, pytest.approx(11 / 3), 10)]
    assert {tuple(r) for r in analytics.interval_distribution(found).collect()} == {(0, 1), (1, 1), (10, 1)}


def test_price_trend_agrees_with_revenue(spark):
    folder = data_dir("sf0.001")
    trend = {(r.category, r.year, r.month): r for r in jobs.category_price_trend(spark, folder).collect()}
    revenue = {(r.category, r.year, r.month): r for r in jobs.category_month_over_month(spark, folder).collect()}
    assert trend.keys() == revenue.keys()
    for key, row in trend.items():
        assert row.lines * row.avg_price == pytest.approx(revenue[key].revenue)
        before = trend.get((key[0], key[1] - (key[2] == 1), (key[2] - 2) % 12 + 1))
        expected = (row.avg_price / before.avg_price, row.lines / before.lines) if before else (None, None)
        assert (row.price_ratio, row.lines_ratio) == (pytest.approx(expected[0]), pytest.approx(expected[1]))
