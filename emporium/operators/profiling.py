"""Profiling operators: value frequencies, column profiles and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per distinct non-null value of ``col``, largest first, then by value."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc(col))
    )


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, type, non-null count and row count.

    All counts come from a single aggregation pass over the table; the
    one-row result is then unpivoted to one row per column.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString().lower()).alias("data_type"),
                F.col(f"_nn{i}").alias("non_null_count"),
                F.col("_rows").alias("row_count"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.explode(rows).alias("c")).select("c.*")


def table_preview(df: DataFrame, n: int = 5, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """The first n rows, in ``order_by`` order when given (any n rows otherwise)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
