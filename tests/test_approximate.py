"""Approximate queries stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from emporium import jobs
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_monthly_active_buyers(spark, folder):
    raw_dir = data_dir(folder)
    exact = {(r.year, r.month): r.buyers for r in jobs.monthly_active_buyers(spark, raw_dir).collect()}
    approx = {(r.year, r.month): r.approx_buyers for r in jobs.approx_monthly_active_buyers(spark, raw_dir).collect()}
    assert set(exact) == set(approx)
    for k, b in exact.items():
        assert abs(approx[k] - b) <= (2 if b < 40 else 0.05 * b)


def _rank_ok(values, v, q, slack):
    n = len(values)
    below = sum(1 for x in values if x < v) / n
    at_most = sum(1 for x in values if x <= v) / n
    return below <= q + slack and at_most >= q - slack


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_price_quantiles(spark, folder):
    raw_dir = data_dir(folder)
    wh = jobs.session_warehouse(spark, raw_dir)
    prices = (
        wh.fact_orders.where(F.col("price").isNotNull())
        .join(wh.dim_products, "product_key")
        .groupBy(F.col("product_category_name_english").alias("category"))
        .agg(F.collect_list(F.col("price").cast("double")).alias("p"))
    )
    exact = {r.category: r.p for r in prices.collect()}
    for r in jobs.approx_price_quantiles_by_category(spark, raw_dir).collect():
        assert r.lines == len(exact[r.category])
        assert _rank_ok(exact[r.category], r.p50, 0.5, 0.01)
        assert _rank_ok(exact[r.category], r.p90, 0.9, 0.01)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_delivery_median(spark, folder):
    raw_dir = data_dir(folder)
    exact = {r.customer_state: r.delivered_orders for r in jobs.delivery_delay_by_state(spark, raw_dir).collect()}
    got = jobs.approx_delivery_days_median_by_state(spark, raw_dir).collect()
    assert {r.customer_state: r.delivered_orders for r in got} == exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_column_cardinality(spark, folder):
    raw_dir = data_dir(folder)
    raw = jobs.extracts(spark, raw_dir)
    got = {(r.table_name, r.column_name): r.approx_distinct for r in jobs.approx_column_cardinality(spark, raw_dir).collect()}
    for name, df in raw.tables().items():
        exact = df.agg(*[F.countDistinct(F.col(c).cast("string")).alias(c) for c in df.columns]).first().asDict()
        for c, e in exact.items():
            assert abs(got[(name, c)] - e) <= (2 if e < 40 else 0.05 * e), (name, c, got[(name, c)], e)
