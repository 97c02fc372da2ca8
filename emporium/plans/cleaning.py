"""Cleaning and enrichment of the raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions import parse_timestamp_strict
from emporium.operators.dedup import drop_duplicate_rows
from emporium.operators.joins import broadcast_if_small
from emporium.schemas import ORDER_TIMESTAMPS, REVIEW_TIMESTAMPS

UNKNOWN = "UNKNOWN"
# A category list is a taxonomy; anything larger than this is joined by shuffle.
TRANSLATION_BROADCAST_ROWS = 100_000


def translate_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Add ``product_category_name_english`` to every product row.

    A left lookup on the native name with null-safe equality (a null name
    matches a translation row whose name is null). Products without a
    translation keep one row with a null English name; a translation row sent
    twice doubles its products' rows, as the lookup does not de-duplicate.
    """
    t = translation.select(
        F.col("product_category_name").alias("_native"), "product_category_name_english"
    )
    t = broadcast_if_small(t, TRANSLATION_BROADCAST_ROWS)
    joined = products.join(t, products["product_category_name"].eqNullSafe(t["_native"]), "left")
    return joined.select(*products.columns, "product_category_name_english")


def fill_unknown_categories(translated: DataFrame) -> DataFrame:
    """Set a missing native or English category name to UNKNOWN."""
    return translated.withColumns(
        {
            "product_category_name": F.coalesce("product_category_name", F.lit(UNKNOWN)),
            "product_category_name_english": F.coalesce("product_category_name_english", F.lit(UNKNOWN)),
        }
    )


def parse_order_timestamps(orders: DataFrame) -> DataFrame:
    """Parse the five order time texts; repeated order rows are kept."""
    return orders.select(
        *[parse_timestamp_strict(c) if c in ORDER_TIMESTAMPS else F.col(c) for c in orders.columns]
    )


def parse_review_times(reviews: DataFrame) -> DataFrame:
    """The two review times of every review row, parsed (no de-duplication).

    Enough wherever only the set of review times matters, such as the date
    dimension: it reads two narrow columns instead of shuffling whole rows
    with their comment texts.
    """
    return reviews.select(*[parse_timestamp_strict(c) for c in REVIEW_TIMESTAMPS])


def parse_review_timestamps(reviews: DataFrame) -> DataFrame:
    """De-duplicate whole review rows, then parse the two review time texts."""
    distinct = drop_duplicate_rows(reviews)
    return distinct.select(
        *[parse_timestamp_strict(c) if c in REVIEW_TIMESTAMPS else F.col(c) for c in distinct.columns]
    )
