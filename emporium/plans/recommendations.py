"""Recommendation queries: threshold-and-rank lists for retention and merchandising."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions import exact_mean
from emporium.operators.ranking import top_k
from emporium.plans.reports import (
    AsOf,
    category_lines_with_reviews,
    churn_order,
    idle_groups,
    product_revenue_ranking,
)
from emporium.plans.warehouse import Warehouse


def churn_risk_all(wh: Warehouse, as_of: AsOf = None, days_inactive: int = 180) -> DataFrame:
    """Every idle (person, state) group over priced lines, biggest spenders first.

    An order without lines neither counts nor sets recency here.
    """
    facts = wh.fact_orders.where(F.col("price").isNotNull())
    return idle_groups(facts, wh, as_of, days_inactive).orderBy(*churn_order())


def churn_risk_customers(wh: Warehouse, days_inactive: int = 180, limit: int = 20, as_of: AsOf = None) -> DataFrame:
    """The ``limit`` biggest-spending idle (person, state) groups over priced lines."""
    facts = wh.fact_orders.where(F.col("price").isNotNull())
    return top_k(idle_groups(facts, wh, as_of, days_inactive), limit, churn_order())


def top_products(wh: Warehouse, limit: int = 10) -> DataFrame:
    """The best-selling (product, category) groups by revenue without freight."""
    return product_revenue_ranking(wh, limit)


def low_rated_categories(wh: Warehouse, min_orders: int = 100) -> DataFrame:
    """The ten worst-rated categories with more than ``min_orders`` orders (unrated last)."""
    groups = (
        category_lines_with_reviews(wh)
        .groupBy("category")
        .agg(
            exact_mean("review_score").alias("avg_review_score"),
            F.countDistinct("order_id").alias("total_orders"),
        )
        .where(F.col("total_orders") > F.lit(min_orders))
    )
    return top_k(groups, 10, [F.asc_nulls_last("avg_review_score"), F.asc("category")])


def recommendations_report(wh: Warehouse, as_of: AsOf = None) -> DataFrame:
    """The three recommendation lists with their defaults, in one presentable table.

    Each row names its list, its position in the list, the item it recommends
    (a person and state, a product, or a category) and the measure it is
    ranked by, plus the whole row as JSON for display. Positions are
    numbered over lists of at most twenty rows, so the unpartitioned window
    only ever sees a bounded input.
    """
    lists = {
        "churn_risk_customers": (
            churn_risk_customers(wh, as_of=as_of),
            F.concat_ws(" / ", "customer_unique_id", F.coalesce("customer_state", F.lit("?"))),
            "total_spent",
            churn_order(),
        ),
        "top_products": (
            top_products(wh),
            F.concat_ws(" / ", "product_id", "category"),
            "total_revenue",
            [F.desc("total_revenue"), F.asc("product_id"), F.asc("category")],
        ),
        "low_rated_categories": (
            low_rated_categories(wh),
            F.col("category"),
            "avg_review_score",
            [F.asc_nulls_last("avg_review_score"), F.asc("category")],
        ),
    }
    out = None
    for name, (df, item, measure, order) in lists.items():
        ranked = df.withColumn("position", F.row_number().over(Window.orderBy(*order))).select(
            F.lit(name).alias("list"),
            "position",
            item.alias("item"),
            F.col(measure).cast("double").alias("measure"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("details"),
        )
        out = ranked if out is None else out.unionByName(ranked)
    return out
