"""Surrogate keys for dimension rows.

A key is built from the row's content, not from its position in a partition:

    key = start + (rows in lower buckets) + (rank of the row inside its bucket)

``bucket`` is a fixed hash of the whole row into KEY_BUCKETS buckets, and the
rank orders the rows of a bucket by every column. n rows use n keys in a row. Rows must be distinct, so the
order is total and keys are distinct. The same input always gets the same keys,
however Spark partitions it, without a driver round trip. Rows
are distinct, so the buckets are balanced even when one natural key is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY_BUCKETS = 1 << 14


def _bucket(cols: list[str]) -> Column:
    # never null, so a join on it filters neither side and both share one pass over the rows
    return F.coalesce(F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(KEY_BUCKETS)), F.lit(0))


def _first_ranks(sizes: DataFrame) -> DataFrame:
    """Rows in lower buckets, from one row (_key_bucket, _rows) per bucket: few enough for a single task to add up."""
    lower = F.sum("_rows").over(Window.orderBy("_key_bucket")) - F.col("_rows")
    return sizes.select("_key_bucket", lower.alias("_lower"))


def distinct_with_surrogate_key(df: DataFrame, key_col: str) -> DataFrame:
    """The distinct rows of ``df`` with the keys that ``with_surrogate_key`` gives them.

    Equal rows share a bucket, so each bucket drops its own copies and the rows
    are shuffled once for both steps; copies collapse before that shuffle. A
    bucket, one row in KEY_BUCKETS, is held in memory.
    """
    cols = df.columns
    alike = df.groupBy(_bucket(cols).alias("_key_bucket")).agg(F.collect_set(F.struct(*cols)).alias("_distinct"))
    firsts = _first_ranks(alike.select("_key_bucket", F.size("_distinct").alias("_rows")))
    ranked = alike.join(firsts, "_key_bucket").select("_lower", F.posexplode(F.sort_array("_distinct")).alias("_rank", "_row"))
    return ranked.select((F.col("_lower") + F.col("_rank")).cast("bigint").alias(key_col), *[F.col("_row")[c].alias(c) for c in cols])


def with_surrogate_key(df: DataFrame, key_col: str, start: int = 0) -> DataFrame:
    """Prepend a distinct, non-null bigint key to each (distinct) row of ``df``.

    ``start`` is the smallest key that may be given out (used when new rows
    must follow the keys of an existing dimension).
    """
    cols = df.columns
    in_bucket = Window.partitionBy("_key_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in cols])
    dealt = df.withColumn("_key_bucket", _bucket(cols))
    firsts = _first_ranks(dealt.groupBy("_key_bucket").agg(F.count(F.lit(1)).alias("_rows")))
    ranked = dealt.withColumn("_rank", F.row_number().over(in_bucket) - 1).join(firsts, "_key_bucket")
    return ranked.select((F.lit(start) + F.col("_lower") + F.col("_rank")).cast("bigint").alias(key_col), *cols)


def merge_keys(existing: DataFrame, incoming: DataFrame, key_col: str) -> DataFrame:
    """Upsert distinct ``incoming`` rows into a keyed dimension.

    Rows already present (whole-row match, null equal to null) keep their key;
    new rows get keys above every existing key. Only one number, the current
    maximum key, reaches the driver.
    """
    cols = [c for c in existing.columns if c != key_col]
    incoming = incoming.select(*cols).dropDuplicates()
    known = existing.select(*cols)
    new_rows = incoming.join(known, on=[incoming[c].eqNullSafe(known[c]) for c in cols], how="left_anti")
    top = existing.agg(F.max(key_col)).first()[0]
    start = 0 if top is None else int(top) + 1
    return existing.unionByName(with_surrogate_key(new_rows, key_col, start=start))
