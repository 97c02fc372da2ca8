"""Words that mark poor reviews in each product category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.dedup import drop_duplicate_rows
from emporium.plans.analytics import order_categories
from emporium.plans.warehouse import Warehouse

#: A letter or decimal digit of any script, then more of them or combining marks.
WORD = r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*"
HIGHEST_LOW_SCORE = 2


def low_review_words(wh: Warehouse, reviews: DataFrame) -> DataFrame:
    """Per category and word of its low reviews (score 1 or 2), how much more often the word stands in low ones.

    ``reviews`` are the raw review rows, copies included. A review with a score
    and a message belongs to every category of its order's priced lines, and a
    word counts once in it. Case does not tell words apart, accents do.
    low_share is the share of low ones among the reviews with the word; lift
    divides it by the category's share of low ones.

    Words are counted next to the number of all reviews in one aggregate: every
    review also holds one null word.
    """
    scored = drop_duplicate_rows(reviews).where("review_score is not null and review_comment_message is not null")
    words = F.array_distinct(F.regexp_extract_all(F.lower("review_comment_message"), F.lit(WORD), F.lit(0)))
    low = (F.col("review_score") <= HIGHEST_LOW_SCORE).cast("bigint")
    texts = scored.select("order_id", low.alias("low"), F.array_append(words, F.lit(None)).alias("words"))
    counts = (
        texts.join(order_categories(wh), "order_id")
        .select("category", "low", F.explode("words").alias("word"))
        .groupBy("category", "word")
        .agg(F.sum("low").alias("low_reviews"), F.count(F.lit(1)).alias("reviews"))
        .where("low_reviews > 0")
    )
    counts = counts.checkpoint(eager=True)
    usual = counts.where("word is null").select("category", (F.col("low_reviews") / F.col("reviews")).alias("usual"))
    shares = counts.where("word is not null").withColumn("low_share", F.col("low_reviews") / F.col("reviews"))
    return shares.join(usual, "category").select("category", "word", "low_reviews", "reviews", "low_share", (F.col("low_share") / F.col("usual")).alias("lift"))
