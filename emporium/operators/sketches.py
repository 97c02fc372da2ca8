"""Approximate aggregates with stated error bounds.

* distinct counts use HyperLogLog++ (``approx_count_distinct``) at a relative
  standard deviation of 1%, so a 5% error bound is five deviations away;
* quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``) at an
  accuracy of 10,000, i.e. a rank error of at most 0.01% of the group;
* heavy hitters are counted exactly with a map-side combined group-by, which
  at the scale of a key column is as cheap as a sketch and has no error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: str | Column) -> Column:
    return F.approx_count_distinct(c, DISTINCT_RSD)


def approx_quantile(c: str | Column, q: float) -> Column:
    return F.percentile_approx(c, q, QUANTILE_ACCURACY)


def column_cardinality(tables: dict[str, DataFrame]) -> DataFrame:
    """Estimated distinct non-null values of every column of every table.

    All tables are unpivoted into (table, column, value-as-text) rows and one
    grouped aggregate keeps a sketch per column: sketches then live in
    ordinary hash-aggregate buffers, spread over tasks by column, instead of
    one very wide single-row buffer. Every column gets a row, with 0 where its
    table is empty.
    """
    long = None
    for name, df in tables.items():
        cells = F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("v"))
                    for c in df.columns
                ]
            )
        ).alias("cell")
        part = df.select(F.lit(name).alias("table_name"), cells).select("table_name", "cell.*")
        long = part if long is None else long.unionByName(part)
    found = long.groupBy("table_name", "column_name").agg(approx_distinct("v").alias("approx_distinct"))
    named = [F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name")) for name, df in tables.items() for c in df.columns]
    every = long.sparkSession.range(1).select(F.inline(F.array(*named)))
    return every.join(found, ["table_name", "column_name"], "left").fillna(0, ["approx_distinct"])


def heavy_hitters(df: DataFrame, key: str, min_share: float, count_col: str = "approx_lines") -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their row counts.

    The total is one number read back to the driver; the per-key counts are
    a map-side combined aggregate, so the hot keys being looked for never
    gather their rows in one task.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    total = df.count()
    return counts.where(F.col(count_col) >= F.lit(min_share * total))
