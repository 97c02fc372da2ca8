"""Which product categories returning persons buy one after another."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def purchased_categories(orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The categories each person bought at each time: customer_unique_id, bought_at, category, every row once.

    ``orders`` has parsed times; orders without a purchase time are left out.
    ``products`` has product_id and product_category_name_english.
    """
    persons = customers.select("customer_id", "customer_unique_id").distinct()
    bought = orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", "customer_id", F.col("order_purchase_timestamp").alias("bought_at")
    )
    categories = products.select("product_id", F.col("product_category_name_english").alias("category")).distinct()
    lines = items.select("order_id", "product_id").distinct().join(categories, "product_id").select("order_id", "category").distinct()
    return (
        bought.distinct().join(persons, "customer_id").join(lines, "order_id").select("customer_unique_id", "bought_at", "category").distinct()
    )


def next_category_patterns(purchases: DataFrame, min_persons: int = 5) -> DataFrame:
    """Lists of two or more categories that at least ``min_persons`` persons bought in this order.

    A person follows a pattern if purchases, each later than the one before,
    hold its categories in order; others may lie between. ``next_share`` is the
    share of those who follow the pattern without its last category.

    Patterns grow by one category at a time, and only those with enough persons
    grow on. For each person and pattern it is enough to know the earliest time
    at which the pattern is complete: whatever can follow a later time can
    follow this one. The number of passes is the length of the longest pattern.
    """
    step = purchases.select("customer_unique_id", F.col("bought_at").alias("next_at"), "category")
    returning = purchases.groupBy("customer_unique_id").agg(F.max("bought_at").alias("last_at")).where(F.col("last_at").isNotNull())

    def frequent(reached: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Patterns with enough persons, and where those who may go on stand."""
        reached = reached.checkpoint(eager=True)
        counts = reached.groupBy("pattern").agg(F.count(F.lit(1)).alias("persons")).where(F.col("persons") >= min_persons).checkpoint(eager=True)
        going_on = reached.join(returning, "customer_unique_id").where("reached_at < last_at").drop("last_at")
        return counts, going_on.join(counts.select("pattern"), "pattern", "left_semi")

    first = purchases.groupBy("customer_unique_id", F.array("category").alias("pattern")).agg(F.min("bought_at").alias("reached_at"))
    counts, standing = frequent(first)
    found = []
    while True:
        longer = (
            standing.join(step, "customer_unique_id")
            .where("next_at > reached_at")
            .groupBy("customer_unique_id", F.array_append("pattern", F.col("category")).alias("pattern"))
            .agg(F.min("next_at").alias("reached_at"))
        )
        before = counts.select(F.col("pattern").alias("start"), F.col("persons").alias("started"))
        counts, standing = frequent(longer)
        grown = counts.withColumn("start", F.slice("pattern", 1, F.size("pattern") - 1)).join(before, "start")
        found.append(grown.select("pattern", "persons", (F.col("persons") / F.col("started")).alias("next_share")))
        if counts.isEmpty():
            return reduce(DataFrame.unionByName, found)
