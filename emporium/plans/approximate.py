"""Approximate versions of warehouse measures, cheaper than their exact forms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions import seconds_between
from emporium.operators.sketches import approx_distinct, approx_quantile, column_cardinality, heavy_hitters
from emporium.plans.warehouse import Warehouse
from emporium.sources.extracts import RawExtracts


def approx_monthly_active_buyers(wh: Warehouse) -> DataFrame:
    """Estimated distinct buying persons per purchase month (the month set is exact)."""
    return (
        wh.fact_orders.join(wh.dim_customers, "customer_key")
        .join(wh.dates(), "date_key")
        .groupBy("year", "month")
        .agg(approx_distinct("customer_unique_id").alias("approx_buyers"))
    )


def approx_price_quantiles_by_category(wh: Warehouse) -> DataFrame:
    """Exact line count and estimated median and 90th percentile of line price per category."""
    return (
        wh.fact_orders.where(F.col("price").isNotNull())
        .join(wh.dim_products, "product_key")
        .groupBy(F.col("product_category_name_english").alias("category"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            approx_quantile(F.col("price").cast("double"), 0.5).alias("p50"),
            approx_quantile(F.col("price").cast("double"), 0.9).alias("p90"),
        )
    )


def approx_delivery_days_median_by_state(orders_parsed: DataFrame, customers: DataFrame) -> DataFrame:
    """Exact delivered orders and estimated median delivery days per customer state."""
    orders = (
        orders_parsed.where(
            F.col("order_purchase_timestamp").isNotNull() & F.col("order_delivered_customer_date").isNotNull()
        )
        .select("order_id", "customer_id", "order_purchase_timestamp", "order_delivered_customer_date")
        .distinct()
    )
    states = customers.select("customer_id", "customer_state").distinct()
    days = seconds_between("order_purchase_timestamp", "order_delivered_customer_date").cast("double") / 86400.0
    rows = orders.join(states, "customer_id", "left").select("order_id", "customer_state", days.alias("_days")).distinct()
    return rows.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"), approx_quantile("_days", 0.5).alias("median_days")
    )


def approx_column_cardinality(raw: RawExtracts) -> DataFrame:
    """Estimated distinct values of every column of every raw extract."""
    return column_cardinality(raw.tables())


def heavy_hitter_sellers(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sellers carrying at least ``min_share`` of all order lines, with their line counts."""
    return heavy_hitters(items, "seller_id", min_share)
