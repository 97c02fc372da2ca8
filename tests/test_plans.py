"""Physical-plan properties of the reports: JVM-only, no cartesian products, real top-k."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from emporium import jobs
from emporium.operators.keys import distinct_with_surrogate_key, with_surrogate_key
from emporium.plans.analytics import revenue_rollup
from emporium.plans.cleaning import parse_order_timestamps
from emporium.plans.warehouse import build_fact_orders
from tests.conftest import data_dir

PURE_PLANS = [
    "monthly_revenue", "revenue_by_category", "top_revenue_days", "top_customers", "customer_rfm",
    "churn_risk_report", "best_selling_products", "category_performance", "top_sellers",
    "churn_risk_customers", "top_products", "low_rated_categories", "cohort_retention",
    "category_month_over_month", "revenue_rollup", "revenue_by_customer_state", "state_to_state_flows",
    "top_products_per_category", "seller_scorecard", "monthly_active_buyers", "review_score_distribution",
    "delivery_delay_by_state", "review_response_times", "payment_type_summary", "order_size_distribution",
    "purchase_weekday_hour", "multi_state_persons", "product_pair_counts", "order_line_distance",
    "freight_by_distance_band", "approx_monthly_active_buyers", "approx_price_quantiles_by_category",
    "approx_column_cardinality", "order_payment_reconciliation", "referential_integrity_report",
    "duplicate_row_report", "dim_customers", "surrogate_keys", "translate_categories",
]
TOP_K = ["top_revenue_days", "top_customers", "customer_rfm", "churn_risk_report", "best_selling_products",
         "category_performance", "top_sellers", "churn_risk_customers", "top_products", "low_rated_categories"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE_PLANS)
def test_plan_stays_in_the_jvm_without_cartesian_products(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


@pytest.mark.parametrize("name", TOP_K)
def test_top_k_reports_use_take_ordered(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    df.collect()
    assert "TakeOrderedAndProject" in _plan(df)


def test_price_filter_reaches_the_scan(spark):
    df = jobs.top_sellers(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(price)" in plan


def test_rollup_brings_lines_together_once_for_all_levels(spark):
    plan = _plan(jobs.revenue_rollup(spark, data_dir("sf0.001")))
    assert plan.rindex("Expand") < plan.index("hashpartitioning(order_id")


def test_rollup_counts_an_order_of_several_months_once_above_them(spark):
    days = spark.createDataFrame([(1, 2018, 1, 1), (2, 2018, 1, 2), (3, 2018, 2, 4)], "date_key bigint, year int, quarter int, month int")
    lines = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("a", 3), ("b", 2), (None, 3)], "order_id string, date_key bigint")
    facts = lines.selectExpr("*", "cast(1 as decimal(12,2)) as price", "cast(0.5 as decimal(12,2)) as freight_value")
    found = {tuple(r) for r in revenue_rollup(SimpleNamespace(fact_orders=facts, dates=lambda: days)).collect()}
    assert found == {
        ("month", 2018, 1, 1, 3.0, 1), ("month", 2018, 1, 2, 3.0, 2), ("month", 2018, 2, 4, 3.0, 1),
        ("quarter", 2018, 1, None, 6.0, 2), ("quarter", 2018, 2, None, 3.0, 1), ("year", 2018, None, None, 9.0, 2), ("total", None, None, None, 9.0, 2),
    }


def test_keys_bring_distinct_rows_together_once(spark):
    rows = spark.range(100).selectExpr("cast(id % 50 as string) as name", "id % 50 as size").dropDuplicates()
    keyed = with_surrogate_key(rows, "key")
    assert sorted(r.key for r in keyed.collect()) == list(range(50))
    assert "ReusedExchange" in _plan(keyed)


def test_lines_leave_their_seller_id_before_they_are_dealt_by_product(spark):
    raw = jobs.extracts(spark, data_dir("sf0.001"))
    wh = jobs.session_warehouse(spark, data_dir("sf0.001"))
    facts = build_fact_orders(parse_order_timestamps(raw.order_headers), raw.order_items, wh.dim_customers, wh.dim_products, wh.dim_sellers, wh.dim_date)
    plan = facts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftOuter, (product_id") < plan.index("Join LeftOuter, (seller_id")


def test_orders_are_dealt_out_once_for_those_with_and_without_lines(spark):
    raw = jobs.extracts(spark, data_dir("sf0.001"))
    wh = jobs.session_warehouse(spark, data_dir("sf0.001"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        plan = _plan(build_fact_orders(parse_order_timestamps(raw.order_headers), raw.order_items, wh.dim_customers, wh.dim_products, wh.dim_sellers, wh.dim_date))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert any("ReusedExchange" in line and "customer_key" in line and "hashpartitioning(order_id" in line for line in plan.splitlines())


def test_distinct_rows_get_their_keys_in_one_shuffle(spark):
    rows = spark.range(400).selectExpr("if(id % 50 = 7, null, cast(id % 50 as string)) as name", "id % 25 as size")
    keyed = distinct_with_surrogate_key(rows, "key")
    assert sorted(map(tuple, keyed.collect())) == sorted(map(tuple, with_surrogate_key(rows.distinct(), "key").collect()))
    assert "hashpartitioning(name" not in _plan(keyed)
