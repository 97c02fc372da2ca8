"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table that is shipped whole to every task.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame
    is returned unchanged and Spark shuffles both sides (adaptive execution
    may still broadcast it if the runtime size turns out small).
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
