"""Reference SQL (DuckDB dialect) for personal recommendations."""

from emporium.plans.analytics_sql import PRODUCT_PAIR_COUNTS_SQL

PERSONAL_PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH pairs AS ({PRODUCT_PAIR_COUNTS_SQL}),
bought AS (
  SELECT DISTINCT c.customer_unique_id, i.product_id
  FROM customers c JOIN order_headers o ON o.customer_id = c.customer_id JOIN order_items i ON i.order_id = o.order_id),
partners AS (
  SELECT product_a AS bought_id, product_b AS product_id, together_orders FROM pairs
  UNION ALL SELECT product_b, product_a, together_orders FROM pairs),
scored AS (
  SELECT b.customer_unique_id, p.product_id, CAST(SUM(p.together_orders) AS BIGINT) AS score
  FROM bought b JOIN partners p ON p.bought_id = b.product_id
  WHERE NOT EXISTS (
    SELECT 1 FROM bought own WHERE own.customer_unique_id = b.customer_unique_id AND own.product_id = p.product_id)
  GROUP BY b.customer_unique_id, p.product_id),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_unique_id ORDER BY score DESC, product_id) AS position FROM scored)
SELECT customer_unique_id, CAST(position AS INT) AS position, product_id, score FROM ranked WHERE position <= 10
"""
