"""Ordering operators: top-k, top-k per group and exact running totals.

None of them sorts a growing table inside one task:
  * ``top_k`` plans as TakeOrderedAndProject (per-partition top-k, then merge);
  * ``top_k_per_group`` ranks inside (group, salt) sub-groups first, so a hot
    group is spread over many tasks before the final, small ranking;
  * ``with_running_totals`` range-partitions the rows, sums each range, and
    adds the sums of the earlier ranges, which form a table of one row per
    partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALTS = 32


def top_k(df: DataFrame, k: int, order_by: Sequence[Column]) -> DataFrame:
    """The first k rows in a total order (the caller supplies the tie-breakers)."""
    return df.orderBy(*order_by).limit(k)


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    salt_cols: Sequence[str] | None = None,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order_by`` (a total order).

    A row can only be in its group's top k if it is in the top k of its
    (group, salt) sub-group, so ranking sub-groups first keeps the exact
    answer while no task ever sorts more than one sub-group of a hot group.
    ``salt_cols`` (default: the order columns' inputs are not known, so the
    whole row is hashed) choose the sub-group.
    """
    salt_source = [F.col(c) for c in (salt_cols or df.columns)]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_source), F.lit(salts)))
    local = Window.partitionBy(*group_cols, "_salt").orderBy(*order_by)
    survivors = salted.withColumn("_local_rank", F.row_number().over(local)).where(F.col("_local_rank") <= k)
    final = Window.partitionBy(*group_cols).orderBy(*order_by)
    return (
        survivors.withColumn(rank_col, F.row_number().over(final))
        .where(F.col(rank_col) <= k)
        .drop("_salt", "_local_rank")
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    sums: dict[str, Column],
    row_number_col: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add running sums (this row and all earlier rows) in a total order.

    ``sums`` maps an output column to the expression summed. If
    ``row_number_col`` is given it receives the 1-based position.

    Rows are range-partitioned on the order and checkpointed so partition
    membership is fixed; each partition's totals (one row per partition) give
    the offsets that are added to the running sums computed inside it.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    items = dict(sums)
    if row_number_col:
        items[row_number_col] = F.lit(1).cast("bigint")
    staged = df.withColumns({f"_v_{name}": expr for name, expr in items.items()})
    ranged = staged.repartitionByRange(n, *order_by).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    totals = ranged.groupBy("_part").agg(*[F.sum(f"_v_{name}").alias(f"_t_{name}") for name in items])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part",
        *[F.coalesce(F.sum(f"_t_{name}").over(before), F.lit(0)).alias(f"_o_{name}") for name in items],
    )
    upto = Window.partitionBy("_part").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumns({f"_r_{name}": F.sum(f"_v_{name}").over(upto) for name in items})
    out = local.join(F.broadcast(offsets), "_part").withColumns(
        {name: F.col(f"_o_{name}") + F.col(f"_r_{name}") for name in items}
    )
    return out.drop("_part", *[f"_{p}_{name}" for p in "vro" for name in items])
