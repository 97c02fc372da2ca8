"""Co-occurrence counts of item pairs within baskets.

Counting pairs that occur together in at least ``min_support`` baskets:

1. baskets become distinct (basket, item) incidences;
2. items in fewer than ``min_support`` baskets are dropped (a pair can occur
   no more often than either of its items);
3. each basket's remaining items are hashed into ``ceil(size / block)``
   blocks, and pairs are generated per (basket, block, block) cell of that
   grid, so a basket of n items is spread over (n / block)^2 cells of about
   block^2 pairs each instead of sitting in one task (basket sizes come from
   a map-side aggregate, and baskets left with one item are dropped);
4. pair counts are combined map-side and filtered by support.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BLOCK = 256


def pair_counts(
    incidences: DataFrame,
    basket: str,
    item: str,
    min_support: int = 2,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Unordered pairs (item_a < item_b) in at least ``min_support`` baskets.

    Returns item_a, item_b, together, count_a, count_b where count_x is the
    number of baskets holding item x.
    """
    inc = incidences.select(F.col(basket).alias("_b"), F.col(item).alias("_i")).distinct()
    support = inc.groupBy("_i").agg(F.count(F.lit(1)).alias("_support"))
    frequent = inc.join(support.where(F.col("_support") >= min_support), "_i")
    sizes = frequent.groupBy("_b").agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") >= 2)
    gridded = (
        frequent.join(sizes, "_b")
        .withColumn("_blocks", F.ceil(F.col("_size") / F.lit(block)).cast("int"))
        .withColumn("_blk", F.pmod(F.xxhash64("_i"), F.col("_blocks")).cast("int"))
    )
    grid = F.sequence(F.lit(0), F.col("_blocks") - 1)
    left = gridded.select(
        "_b", F.col("_blk").alias("_row"), F.explode(grid).alias("_col"), F.col("_i").alias("item_a"),
        F.col("_support").alias("count_a"),
    )
    right = gridded.select(
        "_b", F.explode(grid).alias("_row"), F.col("_blk").alias("_col"), F.col("_i").alias("item_b"),
        F.col("_support").alias("count_b"),
    )
    pairs = left.join(right, ["_b", "_row", "_col"]).where(F.col("item_a") < F.col("item_b"))
    return (
        pairs.groupBy("item_a", "item_b", "count_a", "count_b")
        .agg(F.count(F.lit(1)).alias("together"))
        .where(F.col("together") >= min_support)
        .select("item_a", "item_b", "together", "count_a", "count_b")
    )
