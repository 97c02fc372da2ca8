"""Edge cases: empty deliveries and invariants between reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from emporium import jobs
from emporium.plans import analytics, approximate, geo, models, quality, recommendations, reports
from emporium.plans.warehouse import build_warehouse
from emporium.schemas import RAW_SCHEMAS
from emporium.sources.extracts import RawExtracts
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def empty(spark):
    raw = RawExtracts(**{name: spark.createDataFrame([], schema) for name, schema in RAW_SCHEMAS.items()})
    return raw, build_warehouse(raw)


def test_empty_delivery_gives_empty_reports(spark, empty):
    raw, wh = empty
    frames = {
        "monthly_revenue": reports.monthly_revenue(wh),
        "top_customers": reports.top_customers(wh),
        "customer_rfm": reports.customer_rfm(wh),
        "churn_risk_report": reports.churn_risk_report(wh),
        "category_performance": reports.category_performance(wh),
        "top_sellers": reports.top_sellers(wh),
        "churn_risk_all": recommendations.churn_risk_all(wh),
        "low_rated_categories": recommendations.low_rated_categories(wh),
        "cohort_retention": analytics.cohort_retention(wh),
        "revenue_running_total": analytics.revenue_running_total(wh),
        "revenue_rollup": analytics.revenue_rollup(wh),
        "seller_revenue_share": analytics.seller_revenue_share(wh),
        "customer_rfm_scores": analytics.customer_rfm_scores(wh),
        "top_products_per_category": analytics.top_products_per_category(wh),
        "multi_state_persons": analytics.multi_state_persons(raw.customers),
        "approx_price_quantiles": approximate.approx_price_quantiles_by_category(wh),
        "freight_by_band": geo.freight_by_distance_band(
            geo.order_line_distance(raw.order_headers, raw.order_items, raw.customers, raw.sellers,
                                    geo.zip_prefix_centroids(raw.geolocation))
        ),
        "reconciliation": quality.order_payment_reconciliation(raw),
        "forecast": models.category_revenue_forecast(wh),
    }
    for name, df in frames.items():
        assert df.count() == 0, name
    assert reports.monthly_revenue(wh).columns[0] == "year"
    summary = {r.table_name: r.row_count for r in quality.ingest_summary(raw).collect()}
    assert set(summary.values()) == {0}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reviews_only_inflate_category_revenue(spark, folder):
    wh = jobs.session_warehouse(spark, data_dir(folder))
    with_reviews = {r.category: r.total_revenue for r in reports.category_performance(wh, limit=10_000).collect()}
    priced = {
        r.category: r.total_revenue
        for r in reports.revenue_by_category(wh).collect()
        if r.total_revenue is not None
    }
    assert set(with_reviews) <= set(priced)
    for category, revenue in with_reviews.items():
        assert revenue >= priced[category] - 1e-6


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fact_rows_are_lines_plus_empty_orders(spark, folder):
    raw = jobs.extracts(spark, data_dir(folder))
    wh = jobs.session_warehouse(spark, data_dir(folder))
    orders = raw.order_headers.select("order_id")
    lines = raw.order_items.join(orders.distinct(), "order_id", "left_semi")
    product_rows = wh.dim_products.groupBy("product_id").agg(F.count(F.lit(1)).alias("pr"))
    seller_rows = wh.dim_sellers.groupBy("seller_id").agg(F.count(F.lit(1)).alias("sr"))
    customer_rows = wh.dim_customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("cr"))
    # each order row (copies included) times the dimension rows each lookup matches
    per_line = (
        lines.join(product_rows, "product_id", "left")
        .join(seller_rows, "seller_id", "left")
        .join(raw.order_headers.select("order_id", "customer_id"), "order_id")
        .join(customer_rows, "customer_id", "left")
        .select((F.coalesce("pr", F.lit(1)) * F.coalesce("sr", F.lit(1)) * F.coalesce("cr", F.lit(1))).alias("n"))
    )
    empty_orders = (
        raw.order_headers.join(raw.order_items.select("order_id").distinct(), "order_id", "left_anti")
        .join(customer_rows, "customer_id", "left")
        .select(F.coalesce("cr", F.lit(1)).alias("n"))
    )
    expected = per_line.unionByName(empty_orders).agg(F.sum("n")).first()[0]
    assert wh.fact_orders.count() == expected
