"""Distinct buyers of any run of months, from one small stored summary per month."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.plans.warehouse import Warehouse

#: Log2 of a sketch's registers: a standard error of 0.8 %, in 16 KB a month.
SKETCH_SIZE = 14


def stored_months(spark: SparkSession, path: str) -> DataFrame:
    """The monthly summaries (month, buyers) stored so far."""
    try:
        return spark.read.schema("month date, buyers binary").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "month date, buyers binary")


def add_months(wh: Warehouse, path: str) -> None:
    """Store a sketch of the distinct buying persons of every month that has none yet; earlier summaries stay as they are."""
    buyers = wh.fact_orders.join(wh.dim_customers, "customer_key").join(wh.dates(), "date_key")
    months = buyers.select(F.trunc("full_date", "month").alias("month"), "customer_unique_id")
    new = months.join(stored_months(wh.fact_orders.sparkSession, path).select("month"), "month", "left_anti")
    new.groupBy("month").agg(F.hll_sketch_agg("customer_unique_id", F.lit(SKETCH_SIZE)).alias("buyers")).write.mode("append").parquet(path)


def range_active_buyers(months: DataFrame) -> DataFrame:
    """Estimated distinct buyers from each month to each later one, both included, from the summaries alone.

    A person who buys in several of the months counts once. The sketches of a
    first month are united one month at a time, so every range costs one step.
    The rows grow with the calendar, not with the orders.
    """
    ranges = months.select(F.col("month").alias("first_month")).join(months, F.col("first_month") <= F.col("month"))
    upto = Window.partitionBy("first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    united = ranges.withColumn("united", F.hll_union_agg("buyers").over(upto))
    return united.select("first_month", F.col("month").alias("last_month"), F.hll_sketch_estimate("united").alias("approx_buyers"))
