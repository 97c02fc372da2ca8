"""Revenue, customer, product and seller reports on the warehouse.

Conventions shared by every report:

* gross = price + freight_value, null when either is null;
* money is summed exactly as decimal and converted to double at the end;
  a mean is that sum divided by the count of non-null values, so it is a
  mean per fact row (per order line), never per order;
* an order count is an exact distinct count of order_id;
* a ranking always ends with the group columns as tie-breakers, so the rows
  at a limit never depend on partitioning; where a group value can be null,
  the stated null placement holds (null spend ranks above every number).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions import exact_mean, gross, idle_days, sum_as_double
from emporium.operators.ranking import top_k
from emporium.plans.warehouse import Warehouse

AsOf = dt.date | str | None


def _priced(wh: Warehouse) -> DataFrame:
    return wh.fact_orders.where(F.col("price").isNotNull())


def monthly_revenue(wh: Warehouse) -> DataFrame:
    """Revenue (with freight), orders and mean line value per purchase month, oldest first.

    Orders without lines and cancelled orders count; their null value adds nothing.
    """
    f = wh.fact_orders.join(wh.dates(), "date_key")
    return (
        f.groupBy("year", "month", "month_name")
        .agg(
            sum_as_double(gross()).alias("total_revenue"),
            F.countDistinct("order_id").alias("total_orders"),
            exact_mean(gross()).alias("avg_order_value"),
        )
        .orderBy("year", "month")
    )


def revenue_by_category(wh: Warehouse) -> DataFrame:
    """Revenue without freight, orders and mean price per English category."""
    f = wh.fact_orders.join(wh.dim_products, "product_key")
    return (
        f.groupBy(F.col("product_category_name_english").alias("category"))
        .agg(
            sum_as_double("price").alias("total_revenue"),
            F.countDistinct("order_id").alias("total_orders"),
            exact_mean("price").alias("avg_price"),
        )
        .orderBy(F.desc_nulls_first("total_revenue"), F.asc("category"))
    )


def top_revenue_days(wh: Warehouse, limit: int = 10) -> DataFrame:
    """The purchase days with the highest revenue including freight, over priced lines."""
    days = (
        _priced(wh)
        .join(wh.dates(), "date_key")
        .groupBy("full_date", "month_name", "year")
        .agg(sum_as_double(gross()).alias("total_revenue"))
    )
    return top_k(days, limit, [F.desc_nulls_first("total_revenue"), F.asc("full_date")])


def top_customers(wh: Warehouse, limit: int = 10) -> DataFrame:
    """Biggest spenders per (person, city, state); a person who moved forms several groups."""
    groups = (
        wh.fact_orders.join(wh.dim_customers, "customer_key")
        .groupBy("customer_unique_id", "customer_city", "customer_state")
        .agg(
            F.countDistinct("order_id").alias("total_orders"),
            sum_as_double(gross()).alias("total_spent"),
            exact_mean(gross()).alias("avg_order_value"),
        )
    )
    return top_k(
        groups,
        limit,
        [
            F.desc_nulls_first("total_spent"),
            F.asc_nulls_last("customer_unique_id"),
            F.asc_nulls_last("customer_city"),
            F.asc_nulls_last("customer_state"),
        ],
    )


def rfm_values(wh: Warehouse, as_of: AsOf = None) -> DataFrame:
    """Recency, frequency and monetary value of every person (no limit)."""
    return (
        wh.fact_orders.join(wh.dim_customers, "customer_key")
        .join(wh.dates(), "date_key")
        .groupBy("customer_unique_id")
        .agg(
            F.max("full_date").alias("last_purchase_date"),
            F.countDistinct("order_id").alias("frequency"),
            sum_as_double(gross()).alias("monetary"),
        )
        .withColumn("days_since_last_purchase", idle_days(as_of, "last_purchase_date"))
    )


def customer_rfm(wh: Warehouse, as_of: AsOf = None, limit: int = 20) -> DataFrame:
    """Raw recency, frequency and monetary values, most recent buyers first; no scores."""
    return top_k(
        rfm_values(wh, as_of),
        limit,
        [F.asc("days_since_last_purchase"), F.asc("customer_unique_id")],
    )


def idle_groups(facts: DataFrame, wh: Warehouse, as_of: AsOf, days_inactive: int) -> DataFrame:
    """(person, state) groups whose latest purchase is more than ``days_inactive`` days old.

    The threshold is applied after aggregation, on the latest date of the group.
    """
    return (
        facts.join(wh.dim_customers, "customer_key")
        .join(wh.dates(), "date_key")
        .groupBy("customer_unique_id", "customer_state")
        .agg(
            F.max("full_date").alias("last_purchase_date"),
            F.countDistinct("order_id").alias("total_orders"),
            sum_as_double(gross()).alias("total_spent"),
        )
        .withColumn("days_inactive", idle_days(as_of, "last_purchase_date"))
        .where(F.col("days_inactive") > F.lit(days_inactive))
    )


def churn_order() -> list:
    """Biggest spenders first (null spend above every number), then person and state."""
    return [
        F.desc_nulls_first("total_spent"),
        F.asc_nulls_last("customer_unique_id"),
        F.asc_nulls_last("customer_state"),
    ]


def churn_risk_report(wh: Warehouse, as_of: AsOf = None, days_inactive: int = 180, limit: int = 20) -> DataFrame:
    """Idle (person, state) groups by spend, counting orders without lines."""
    return top_k(idle_groups(wh.fact_orders, wh, as_of, days_inactive), limit, churn_order())


def product_revenue_ranking(wh: Warehouse, limit: int) -> DataFrame:
    """The ``limit`` best-selling (product, category) groups by revenue without freight.

    Priced lines only; several lines of a product in one order count once in
    total_orders but each in the sums; a product with dimension rows in two
    categories forms two groups.
    """
    groups = (
        _priced(wh)
        .join(wh.dim_products, "product_key")
        .groupBy("product_id", F.col("product_category_name_english").alias("category"))
        .agg(
            F.countDistinct("order_id").alias("total_orders"),
            sum_as_double("price").alias("total_revenue"),
            exact_mean("price").alias("avg_price"),
        )
    )
    return top_k(groups, limit, [F.desc("total_revenue"), F.asc("product_id"), F.asc("category")])


def best_selling_products(wh: Warehouse) -> DataFrame:
    """Top ten products by revenue without freight, over priced lines."""
    return product_revenue_ranking(wh, 10)


def category_lines_with_reviews(wh: Warehouse) -> DataFrame:
    """Priced lines with their English category, repeated once per review of the order."""
    return (
        _priced(wh)
        .join(wh.dim_products, "product_key")
        .join(wh.fact_reviews.select("order_id", "review_score"), "order_id", "left")
        .withColumnRenamed("product_category_name_english", "category")
    )


def category_performance(wh: Warehouse, limit: int = 15) -> DataFrame:
    """Category revenue, price and rating; reviews multiply lines before aggregating."""
    groups = category_lines_with_reviews(wh).groupBy("category").agg(
        F.countDistinct("order_id").alias("total_orders"),
        sum_as_double("price").alias("total_revenue"),
        exact_mean("price").alias("avg_price"),
        exact_mean("review_score").alias("avg_review_score"),
    )
    return top_k(groups, limit, [F.desc("total_revenue"), F.asc("category")])


def top_sellers(wh: Warehouse, limit: int = 10) -> DataFrame:
    """Top sellers by revenue without freight; avg_order_value excludes freight."""
    groups = (
        _priced(wh)
        .join(wh.dim_sellers, "seller_key")
        .groupBy("seller_id", "seller_city", "seller_state")
        .agg(
            F.countDistinct("order_id").alias("total_orders"),
            sum_as_double("price").alias("total_revenue"),
            exact_mean("price").alias("avg_order_value"),
        )
    )
    return top_k(
        groups,
        limit,
        [
            F.desc("total_revenue"),
            F.asc_nulls_last("seller_id"),
            F.asc_nulls_last("seller_city"),
            F.asc_nulls_last("seller_state"),
        ],
    )
