"""Whole-row de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one row per distinct whole row.

    Every column takes part; null equals null and text is compared exactly.
    Spark plans this as a hash aggregate with a map-side partial step, so a
    row copied millions of times collapses before the shuffle.
    """
    return df.dropDuplicates()
