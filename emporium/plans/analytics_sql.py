"""Reference SQL (DuckDB dialect) for the analytical queries."""

from emporium.plans.warehouse_sql import with_warehouse

GROSS = "(f.price + f.freight_value)"
MONTH_ROWS = "FROM fact_orders f JOIN dim_date d ON f.date_key = d.date_key"

REVENUE_RUNNING_TOTAL_SQL = with_warehouse(
    """
SELECT year, month, CAST(rev AS DOUBLE) AS total_revenue,
       CAST(SUM(rev) OVER (ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         AS running_revenue,
       CAST(SUM(rev) OVER (ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         / NULLIF(CAST(SUM(rev) OVER () AS DOUBLE), 0) AS cumulative_share
FROM months ORDER BY year, month
""",
    f"""months AS (
  SELECT d.year, d.month, COALESCE(SUM({GROSS}), 0) AS rev {MONTH_ROWS} GROUP BY d.year, d.month)""",
)

REVENUE_ROLLUP_SQL = with_warehouse(f"""
SELECT CASE GROUPING(d.year, d.quarter, d.month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter'
            WHEN 3 THEN 'year' ELSE 'total' END AS level,
       d.year, d.quarter, d.month,
       CAST(SUM({GROSS}) AS DOUBLE) AS total_revenue, COUNT(DISTINCT f.order_id) AS total_orders
{MONTH_ROWS}
GROUP BY ROLLUP (d.year, d.quarter, d.month)
""")

CATEGORY_MONTH_OVER_MONTH_SQL = with_warehouse(
    """
SELECT a.category, a.year, a.month, a.revenue, a.total_orders, b.revenue AS prev_revenue,
       a.revenue / b.revenue - 1 AS mom_change
FROM monthly a LEFT JOIN monthly b
  ON a.category = b.category AND a.year * 12 + a.month - 1 = b.year * 12 + b.month
""",
    """monthly AS (
  SELECT p.product_category_name_english AS category, d.year, d.month,
         CAST(SUM(f.price) AS DOUBLE) AS revenue, COUNT(DISTINCT f.order_id) AS total_orders
  FROM fact_orders f JOIN dim_products p ON f.product_key = p.product_key
  JOIN dim_date d ON f.date_key = d.date_key
  WHERE f.price IS NOT NULL
  GROUP BY p.product_category_name_english, d.year, d.month)""",
)

DECLINING_CATEGORIES_SQL = with_warehouse(
    """
SELECT category, prior_revenue, recent_revenue, recent_revenue / prior_revenue - 1 AS change_ratio
FROM sums WHERE prior_revenue > 0 AND recent_revenue < prior_revenue
ORDER BY change_ratio, category
""",
    """windowed AS (
  SELECT p.product_category_name_english AS category, d.full_date, f.price
  FROM fact_orders f JOIN dim_date d ON f.date_key = d.date_key
  JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.price IS NOT NULL AND d.full_date > current_date - 180 AND d.full_date <= current_date),
sums AS (
  SELECT category,
         CAST(COALESCE(SUM(CASE WHEN full_date <= current_date - 90 THEN price END), 0) AS DOUBLE) AS prior_revenue,
         CAST(COALESCE(SUM(CASE WHEN full_date > current_date - 90 THEN price END), 0) AS DOUBLE) AS recent_revenue
  FROM windowed GROUP BY category)""",
)

MONTHLY_ACTIVE_BUYERS_SQL = with_warehouse("""
SELECT d.year, d.month, COUNT(DISTINCT c.customer_unique_id) AS buyers,
       COUNT(DISTINCT f.order_id) AS total_orders,
       COUNT(DISTINCT f.order_id) / COUNT(DISTINCT c.customer_unique_id) AS orders_per_buyer
FROM fact_orders f JOIN dim_customers c ON f.customer_key = c.customer_key
JOIN dim_date d ON f.date_key = d.date_key
GROUP BY d.year, d.month
""")

COHORT_RETENTION_SQL = with_warehouse(
    """
SELECT CAST(c.cohort_month AS DATE) AS cohort_month, c.months_since, s.active_persons AS cohort_size,
       c.active_persons, c.active_persons / s.active_persons AS retention
FROM cells c JOIN cells s ON s.cohort_month = c.cohort_month AND s.months_since = 0
""",
    """activity AS (
  SELECT DISTINCT c.customer_unique_id AS person, CAST(date_trunc('month', d.full_date) AS DATE) AS m
  FROM fact_orders f JOIN dim_customers c ON f.customer_key = c.customer_key
  JOIN dim_date d ON f.date_key = d.date_key),
cohorts AS (SELECT person, MIN(m) AS cohort_month FROM activity GROUP BY person),
cells AS (
  SELECT h.cohort_month, CAST(date_diff('month', h.cohort_month, a.m) AS INTEGER) AS months_since,
         COUNT(*) AS active_persons
  FROM activity a JOIN cohorts h ON a.person = h.person
  GROUP BY h.cohort_month, date_diff('month', h.cohort_month, a.m))""",
)

REVENUE_BY_CUSTOMER_STATE_SQL = with_warehouse(f"""
SELECT c.customer_state, CAST(SUM({GROSS}) AS DOUBLE) AS total_revenue,
       COUNT(DISTINCT f.order_id) AS total_orders, COUNT(DISTINCT c.customer_unique_id) AS persons,
       CAST(SUM({GROSS}) AS DOUBLE) / COUNT(DISTINCT f.order_id) AS revenue_per_order
FROM fact_orders f JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.customer_state
ORDER BY total_revenue DESC NULLS FIRST, c.customer_state NULLS LAST
""")

STATE_TO_STATE_FLOWS_SQL = with_warehouse("""
SELECT s.seller_state, c.customer_state, COUNT(*) AS lines, COUNT(DISTINCT f.order_id) AS total_orders,
       CAST(SUM(f.price) AS DOUBLE) AS total_price, CAST(SUM(f.freight_value) AS DOUBLE) AS total_freight,
       CAST(SUM(f.freight_value) AS DOUBLE) / COUNT(f.freight_value) AS avg_freight
FROM fact_orders f JOIN dim_customers c ON f.customer_key = c.customer_key
JOIN dim_sellers s ON f.seller_key = s.seller_key
WHERE f.price IS NOT NULL
GROUP BY s.seller_state, c.customer_state
""")

TOP_PRODUCTS_PER_CATEGORY_SQL = with_warehouse(
    """
SELECT category, CAST(rk AS INTEGER) AS rank, product_id, total_revenue, total_orders
FROM (SELECT *, row_number() OVER (PARTITION BY category ORDER BY total_revenue DESC, product_id) AS rk
      FROM per_product) AS ranked
WHERE rk <= 3
""",
    """per_product AS (
  SELECT p.product_category_name_english AS category, p.product_id,
         CAST(SUM(f.price) AS DOUBLE) AS total_revenue, COUNT(DISTINCT f.order_id) AS total_orders
  FROM fact_orders f JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.price IS NOT NULL
  GROUP BY p.product_category_name_english, p.product_id)""",
)

SELLER_REVENUE_SHARE_SQL = with_warehouse(
    """
SELECT seller_id, row_number() OVER (ORDER BY rev DESC, seller_id) AS rank,
       CAST(rev AS DOUBLE) AS total_revenue,
       CAST(SUM(rev) OVER (ORDER BY rev DESC, seller_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DOUBLE) / CAST(SUM(rev) OVER () AS DOUBLE) AS cumulative_share
FROM per_seller
""",
    """per_seller AS (
  SELECT s.seller_id, SUM(f.price) AS rev
  FROM fact_orders f JOIN dim_sellers s ON f.seller_key = s.seller_key
  WHERE f.price IS NOT NULL GROUP BY s.seller_id)""",
)

CUSTOMER_RFM_SCORES_SQL = with_warehouse(
    """
SELECT customer_unique_id, days_since_last_purchase, frequency, monetary,
       CAST(1 + (5 * (rank() OVER (ORDER BY days_since_last_purchase DESC) - 1)) // n AS INTEGER) AS r_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY frequency) - 1)) // n AS INTEGER) AS f_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY money) - 1)) // n AS INTEGER) AS m_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY days_since_last_purchase DESC) - 1)) // n AS VARCHAR)
         || CAST(1 + (5 * (rank() OVER (ORDER BY frequency) - 1)) // n AS VARCHAR)
         || CAST(1 + (5 * (rank() OVER (ORDER BY money) - 1)) // n AS VARCHAR) AS rfm_cell
FROM (SELECT *, COALESCE(monetary, 0) AS money, COUNT(*) OVER () AS n FROM persons) AS p
""",
    f"""persons AS (
  SELECT c.customer_unique_id, COUNT(DISTINCT f.order_id) AS frequency,
         CAST(SUM({GROSS}) AS DOUBLE) AS monetary,
         CAST(current_date - MAX(d.full_date) AS INTEGER) AS days_since_last_purchase
  FROM fact_orders f JOIN dim_customers c ON f.customer_key = c.customer_key
  JOIN dim_date d ON f.date_key = d.date_key
  GROUP BY c.customer_unique_id)""",
)

SELLER_SCORECARD_SQL = with_warehouse(
    """
SELECT b.seller_id, b.total_orders, b.total_revenue, a.avg_review_score,
       CAST(a.delivered_orders AS BIGINT) AS delivered_orders,
       CASE WHEN a.delivered_orders = 0 THEN NULL ELSE a.late_orders / a.delivered_orders END AS late_share
FROM base b JOIN per_seller a ON a.seller_id = b.seller_id
""",
    """lines AS (
  SELECT s.seller_id, f.order_id, f.price
  FROM fact_orders f JOIN dim_sellers s ON f.seller_key = s.seller_key WHERE f.price IS NOT NULL),
base AS (
  SELECT seller_id, COUNT(DISTINCT order_id) AS total_orders, CAST(SUM(price) AS DOUBLE) AS total_revenue
  FROM lines GROUP BY seller_id),
seller_orders AS (SELECT DISTINCT seller_id, order_id FROM lines),
order_reviews_summed AS (
  SELECT order_id, SUM(review_score) AS rs, COUNT(review_score) AS rc
  FROM fact_reviews WHERE review_score IS NOT NULL GROUP BY order_id),
order_flags AS (
  SELECT order_id,
    MAX(CASE WHEN order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
             THEN 1 ELSE 0 END) AS delivered,
    MAX(CASE WHEN order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
              AND CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE)
             THEN 1 ELSE 0 END) AS late
  FROM orders_parsed GROUP BY order_id),
per_seller AS (
  SELECT so.seller_id, CAST(SUM(r.rs) AS DOUBLE) / SUM(r.rc) AS avg_review_score,
         COALESCE(SUM(o.delivered), 0) AS delivered_orders, COALESCE(SUM(o.late), 0) AS late_orders
  FROM seller_orders so LEFT JOIN order_reviews_summed r ON so.order_id = r.order_id
  LEFT JOIN order_flags o ON so.order_id = o.order_id
  GROUP BY so.seller_id)""",
)

REVIEW_SCORE_DISTRIBUTION_SQL = with_warehouse(
    """
SELECT category, review_score, reviews, reviews / SUM(reviews) OVER (PARTITION BY category) AS share
FROM counted
""",
    """order_categories AS (
  SELECT DISTINCT f.order_id, p.product_category_name_english AS category
  FROM fact_orders f JOIN dim_products p ON f.product_key = p.product_key WHERE f.price IS NOT NULL),
scored AS (
  SELECT order_id, review_score FROM (SELECT DISTINCT * FROM order_reviews) AS r WHERE review_score IS NOT NULL),
counted AS (
  SELECT oc.category, s.review_score, COUNT(*) AS reviews
  FROM scored s JOIN order_categories oc ON s.order_id = oc.order_id
  GROUP BY oc.category, s.review_score)""",
)

DELIVERY_DELAY_BY_STATE_SQL = with_warehouse(
    """
SELECT customer_state, COUNT(*) AS delivered_orders,
       CAST(SUM(secs) AS DOUBLE) / COUNT(*) / 86400.0 AS avg_delivery_days,
       CAST(SUM(CASE WHEN late THEN 1 ELSE 0 END) AS BIGINT) AS late_orders,
       SUM(CASE WHEN late THEN 1 ELSE 0 END) / COUNT(*) AS late_share
FROM per_state GROUP BY customer_state
""",
    """delivered AS (
  SELECT DISTINCT order_id, customer_id, order_purchase_timestamp, order_delivered_customer_date,
         order_estimated_delivery_date
  FROM orders_parsed
  WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL),
states AS (SELECT DISTINCT customer_id, customer_state FROM customers),
per_state AS (
  SELECT DISTINCT o.order_id, s.customer_state,
         date_diff('second', o.order_purchase_timestamp, o.order_delivered_customer_date) AS secs,
         COALESCE(CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE),
                  false) AS late
  FROM delivered o LEFT JOIN states s ON o.customer_id = s.customer_id)""",
)

REVIEW_RESPONSE_TIMES_SQL = with_warehouse(
    """
SELECT CAST(year(review_creation_date) AS INTEGER) AS year, CAST(month(review_creation_date) AS INTEGER) AS month,
       COUNT(*) AS reviews, COUNT(review_answer_timestamp) AS answered,
       CAST(SUM(secs) AS DOUBLE) / COUNT(secs) / 3600.0 AS avg_response_hours,
       CAST(MAX(secs) AS DOUBLE) / 3600.0 AS max_response_hours
FROM timed
GROUP BY year(review_creation_date), month(review_creation_date)
""",
    """timed AS (
  SELECT *, date_diff('second', review_creation_date, review_answer_timestamp) AS secs FROM reviews_parsed)""",
)

PAYMENT_TYPE_SUMMARY_SQL = with_warehouse("""
SELECT payment_type, COUNT(*) AS payments, COUNT(DISTINCT order_id) AS total_orders,
       CAST(SUM(payment_value) AS DOUBLE) AS total_value,
       CAST(SUM(payment_installments) AS DOUBLE) / COUNT(payment_installments) AS avg_installments,
       MAX(payment_installments) AS max_installments
FROM fact_payments GROUP BY payment_type
ORDER BY total_value DESC NULLS FIRST, payment_type NULLS LAST
""")

ORDER_SIZE_DISTRIBUTION_SQL = """
WITH ids AS (SELECT DISTINCT order_id FROM order_headers),
line_counts AS (SELECT order_id, COUNT(DISTINCT order_item_id) AS n FROM order_items GROUP BY order_id),
sizes AS (
  SELECT CAST(COALESCE(l.n, 0) AS BIGINT) AS line_count, COUNT(*) AS orders
  FROM ids LEFT JOIN line_counts l ON ids.order_id = l.order_id GROUP BY COALESCE(l.n, 0))
SELECT line_count, orders, orders / SUM(orders) OVER () AS share FROM sizes
"""

PURCHASE_WEEKDAY_HOUR_SQL = with_warehouse("""
SELECT CAST(isodow(order_purchase_timestamp) AS INTEGER) AS weekday,
       CAST(hour(order_purchase_timestamp) AS INTEGER) AS hour, COUNT(DISTINCT order_id) AS orders
FROM orders_parsed WHERE order_purchase_timestamp IS NOT NULL
GROUP BY isodow(order_purchase_timestamp), hour(order_purchase_timestamp)
""")

MULTI_STATE_PERSONS_SQL = """
SELECT customer_unique_id, COUNT(DISTINCT customer_state) AS states, COUNT(DISTINCT customer_id) AS customer_ids,
       list_sort(list_distinct(list(customer_state))) AS state_list
FROM customers GROUP BY customer_unique_id HAVING COUNT(DISTINCT customer_state) >= 2
"""

PRODUCT_PAIR_COUNTS_SQL = """
WITH inc AS (
  SELECT DISTINCT order_id, product_id FROM order_items
  WHERE order_id IN (SELECT order_id FROM order_headers)),
support AS (SELECT product_id, COUNT(*) AS n FROM inc GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS together_orders,
       sa.n AS orders_a, sb.n AS orders_b
FROM inc a JOIN inc b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN support sa ON sa.product_id = a.product_id JOIN support sb ON sb.product_id = b.product_id
GROUP BY a.product_id, b.product_id, sa.n, sb.n
HAVING COUNT(*) >= 2
"""
