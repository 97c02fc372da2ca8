"""Alerts for orders that are not paid in time, from a stream of orders and a stream of payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions import instant_wall_clock, wall_clock_instant
from emporium.streaming.jobs import StreamPaths, file_stream, run_until_caught_up

ORDERED = "order_id string, order_purchase_timestamp timestamp_ntz"
PAID = "order_id string, paid_at timestamp_ntz"


def unpaid_order_alerts(
    spark: SparkSession,
    paths: StreamPaths,
    payments: str,
    hours: int = 24,
    allowed_lateness: str = "30 days",
    paid_ahead_days: int = 365,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Raise one alert for every order without a payment up to ``hours`` after its purchase.

    Orders (order_id, order_purchase_timestamp) arrive under ``paths.source``,
    payments (order_id, paid_at) under ``payments``. Rows may come
    ``allowed_lateness`` after their time; copies change nothing, and rows
    without id or time are left out. An alert is written once both streams have
    passed the order's due time by that much, so no late payment can undo it.

    State stays bounded: an order is forgotten when its alert is decided, a
    payment when no order can need it any more, which is ``paid_ahead_days``
    after it. Payments made longer before the purchase do not count.
    """
    orders = file_stream(spark, paths, spark.createDataFrame([], ORDERED).schema, max_files_per_trigger)
    ordered = (
        orders.where("order_id is not null and order_purchase_timestamp is not null")
        .select("order_id", wall_clock_instant("order_purchase_timestamp").alias("ordered"))
        .withWatermark("ordered", allowed_lateness)
        .dropDuplicates(["order_id", "ordered"])
    )
    arriving = file_stream(spark, StreamPaths(payments, paths.checkpoint, paths.output), spark.createDataFrame([], PAID).schema, max_files_per_trigger)
    paid = (
        arriving.where("order_id is not null and paid_at is not null")
        .select(F.col("order_id").alias("paid_order"), wall_clock_instant("paid_at").alias("paid"))
        .withWatermark("paid", allowed_lateness)
        .dropDuplicates(["paid_order", "paid"])
    )
    in_time = F.expr(f"order_id = paid_order and paid <= ordered + interval {hours} hours and paid >= ordered - interval {paid_ahead_days} days")
    unpaid = ordered.join(paid, in_time, "left_outer").where("paid_order is null")
    due = F.col("ordered") + F.expr(f"interval {hours} hours")
    alerts = unpaid.select("order_id", instant_wall_clock("ordered").alias("order_purchase_timestamp"), instant_wall_clock(due).alias("due_time"))
    run_until_caught_up(alerts.writeStream.outputMode("append").format("parquet").option("path", paths.output), paths.checkpoint)
    return spark.read.schema(alerts.schema).parquet(paths.output)
