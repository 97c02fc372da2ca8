"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs."""

from emporium.plans.warehouse_sql import ORDER_STATUS_COUNTS_SQL

# Running status counts end equal to the batch status counts.
STREAMED_ORDER_STATUS_COUNTS_SQL = ORDER_STATUS_COUNTS_SQL

DAILY_REVENUE_OF_LINES_SQL = """
WITH purchase_days AS (
  SELECT DISTINCT order_id, CAST(strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS purchase_date
  FROM order_headers WHERE order_purchase_timestamp IS NOT NULL)
SELECT d.purchase_date, COUNT(*) AS lines, COUNT(DISTINCT i.order_id) AS total_orders,
       CAST(COALESCE(SUM(CASE WHEN i.price IS NOT NULL AND i.freight_value IS NOT NULL
                              THEN i.price + i.freight_value END), 0) AS DOUBLE) AS revenue
FROM order_items i JOIN purchase_days d ON i.order_id = d.order_id
GROUP BY d.purchase_date
"""

DISTINCT_ORDER_ROWS_SQL = "SELECT DISTINCT * FROM order_headers"

INGESTED_ORDER_ITEMS_SQL = "SELECT * FROM order_items"
