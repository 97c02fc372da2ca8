"""Reference SQL (DuckDB dialect) for the words of poor reviews."""

from emporium.plans.warehouse_sql import with_warehouse

LOW_REVIEW_WORDS_SQL = with_warehouse(
    r"""
SELECT w.category, w.word, w.low_reviews, w.reviews, w.low_reviews / w.reviews AS low_share,
       (w.low_reviews / w.reviews) / (a.low_reviews / a.reviews) AS lift
FROM (SELECT category, word, CAST(SUM(low) AS BIGINT) AS low_reviews, COUNT(*) AS reviews
      FROM (SELECT category, low, UNNEST(words) AS word FROM placed) GROUP BY category, word) w
JOIN (SELECT category, SUM(low) AS low_reviews, COUNT(*) AS reviews FROM placed GROUP BY category) a ON a.category = w.category
WHERE w.low_reviews > 0
""",
    r"""order_categories AS (
  SELECT DISTINCT f.order_id, p.product_category_name_english AS category
  FROM fact_orders f JOIN dim_products p ON f.product_key = p.product_key WHERE f.price IS NOT NULL),
placed AS (
  SELECT c.category, CASE WHEN r.review_score <= 2 THEN 1 ELSE 0 END AS low,
         LIST_DISTINCT(REGEXP_EXTRACT_ALL(LOWER(r.review_comment_message), '[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*')) AS words
  FROM (SELECT DISTINCT * FROM order_reviews) r JOIN order_categories c ON c.order_id = r.order_id
  WHERE r.review_score IS NOT NULL AND r.review_comment_message IS NOT NULL)""",
)
