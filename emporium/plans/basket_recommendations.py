"""Products for each person, judged by what is bought together with their earlier purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.ranking import top_k_per_group


def purchased_products(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """The distinct products on the orders of each person (customer_unique_id, product_id)."""
    persons = customers.select("customer_id", "customer_unique_id").distinct()
    bought = orders.select("order_id", "customer_id").distinct().join(persons, "customer_id").select("order_id", "customer_unique_id")
    return bought.join(items.select("order_id", "product_id").distinct(), "order_id").select("customer_unique_id", "product_id").distinct()


def personal_product_recommendations(purchases: DataFrame, pairs: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` best products for every person that they have not bought yet.

    ``purchases`` has customer_unique_id, product_id; ``pairs`` has product_a,
    product_b and together_orders, each pair once. A product scores the orders
    that hold it together with a product the person bought, summed over those
    products; equal scores are ordered by product_id. Persons none of whose
    products is in a pair have no row.

    Persons with the same purchases get the same products, so scores are made
    once per distinct set of purchases. Most persons buy a single product: even
    one that a third of all persons bought is then one set. Sets go by a number,
    so that of a person with very many purchases is not copied to each of them.
    """
    persons = purchases.groupBy("customer_unique_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    persons = persons.checkpoint(eager=True)
    sets = persons.select("products").distinct().withColumn("purchase_set", F.monotonically_increasing_id()).checkpoint(eager=True)
    bought = sets.select("purchase_set", F.explode("products").alias("bought"))
    partners = pairs.select(F.col("product_a").alias("bought"), F.col("product_b").alias("product_id"), "together_orders").unionByName(
        pairs.select(F.col("product_b").alias("bought"), F.col("product_a").alias("product_id"), "together_orders")
    )
    scored = (
        bought.join(partners, "bought")
        .groupBy("purchase_set", "product_id")
        .agg(F.sum("together_orders").alias("score"))
        .join(bought.withColumnRenamed("bought", "product_id"), ["purchase_set", "product_id"], "left_anti")
    )
    best = top_k_per_group(scored, ["purchase_set"], [F.desc("score"), F.asc("product_id")], limit, rank_col="position", salt_cols=["product_id"])
    buyers = persons.join(sets, "products").select("customer_unique_id", "purchase_set")
    return buyers.join(best, "purchase_set").select("customer_unique_id", F.col("position").cast("int"), "product_id", "score")
