"""Reference SQL (DuckDB dialect) for the cleaning steps and warehouse tables.

Each constant is a complete statement over the raw extracts registered as
views under their table names. They restate the documented semantics in
plain SQL and serve as independent checks of the Spark plans. Keys are
numbered by an ordering over every column so that each reference to a
dimension sees the same numbering.
"""

TS = "'%Y-%m-%d %H:%M:%S'"

# Common table expressions that define the seven warehouse tables.
WAREHOUSE_CTES = f"""
orders_parsed AS (
  SELECT order_id, customer_id, order_status,
         strptime(order_purchase_timestamp, {TS}) AS order_purchase_timestamp,
         strptime(order_approved_at, {TS}) AS order_approved_at,
         strptime(order_delivered_carrier_date, {TS}) AS order_delivered_carrier_date,
         strptime(order_delivered_customer_date, {TS}) AS order_delivered_customer_date,
         strptime(order_estimated_delivery_date, {TS}) AS order_estimated_delivery_date
  FROM order_headers),
reviews_parsed AS (
  SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
         strptime(review_creation_date, {TS}) AS review_creation_date,
         strptime(review_answer_timestamp, {TS}) AS review_answer_timestamp
  FROM (SELECT DISTINCT * FROM order_reviews)),
dim_date AS MATERIALIZED (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS BIGINT) AS date_key, d AS full_date,
         CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month,
         CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
         monthname(d) AS month_name
  FROM (SELECT DISTINCT CAST(t AS DATE) AS d FROM (
          SELECT order_purchase_timestamp AS t FROM orders_parsed
          UNION ALL SELECT order_approved_at FROM orders_parsed
          UNION ALL SELECT order_delivered_carrier_date FROM orders_parsed
          UNION ALL SELECT order_delivered_customer_date FROM orders_parsed
          UNION ALL SELECT order_estimated_delivery_date FROM orders_parsed
          UNION ALL SELECT review_creation_date FROM reviews_parsed
          UNION ALL SELECT review_answer_timestamp FROM reviews_parsed) AS all_times
        WHERE t IS NOT NULL) AS dates),
dim_customers AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_unique_id NULLS FIRST,
           customer_zip_code_prefix NULLS FIRST, customer_city NULLS FIRST, customer_state NULLS FIRST)
           AS customer_key, *
  FROM (SELECT DISTINCT * FROM customers) AS c),
products_translated AS (
  SELECT p.*, t.product_category_name_english
  FROM products p LEFT JOIN category_translation t
    ON p.product_category_name IS NOT DISTINCT FROM t.product_category_name),
products_filled AS (
  SELECT product_id, COALESCE(product_category_name, 'UNKNOWN') AS product_category_name,
         product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g,
         product_length_cm, product_height_cm, product_width_cm,
         COALESCE(product_category_name_english, 'UNKNOWN') AS product_category_name_english
  FROM products_translated),
dim_products AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY product_id NULLS FIRST, product_category_name NULLS FIRST,
           product_name_lenght NULLS FIRST, product_description_lenght NULLS FIRST,
           product_photos_qty NULLS FIRST, product_weight_g NULLS FIRST, product_length_cm NULLS FIRST,
           product_height_cm NULLS FIRST, product_width_cm NULLS FIRST,
           product_category_name_english NULLS FIRST) AS product_key,
         product_id, product_category_name_english, product_weight_g, product_length_cm,
         product_height_cm, product_width_cm
  FROM (SELECT DISTINCT * FROM products_filled) AS p),
dim_sellers AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY seller_id NULLS FIRST, seller_zip_code_prefix NULLS FIRST,
           seller_city NULLS FIRST, seller_state NULLS FIRST) AS seller_key, *
  FROM (SELECT DISTINCT * FROM sellers) AS s),
fact_orders AS MATERIALIZED (
  SELECT o.order_id, c.customer_key, s.seller_key, p.product_key, d.date_key,
         i.price, i.freight_value, i.order_item_id AS quantity, o.order_status
  FROM orders_parsed o
  LEFT JOIN dim_date d ON CAST(o.order_purchase_timestamp AS DATE) = d.full_date
  LEFT JOIN dim_customers c ON o.customer_id = c.customer_id
  LEFT JOIN order_items i ON o.order_id = i.order_id
  LEFT JOIN dim_products p ON i.product_id = p.product_id
  LEFT JOIN dim_sellers s ON i.seller_id = s.seller_id),
fact_payments AS (
  SELECT order_id, payment_type, payment_installments, payment_value FROM order_payments),
fact_reviews AS (
  SELECT order_id, review_score, review_creation_date, review_answer_timestamp FROM reviews_parsed)
"""


def with_warehouse(body: str, extra_ctes: str = "") -> str:
    """A statement whose FROM clauses may name any warehouse table (and ``extra_ctes``)."""
    more = f",\n{extra_ctes}" if extra_ctes else ""
    return f"WITH {WAREHOUSE_CTES}{more}\n{body}"


TRANSLATE_CATEGORIES_SQL = """
SELECT p.*, t.product_category_name_english
FROM products p LEFT JOIN category_translation t
  ON p.product_category_name IS NOT DISTINCT FROM t.product_category_name
"""

FILL_UNKNOWN_CATEGORIES_SQL = with_warehouse("SELECT * FROM products_filled")

DROP_DUPLICATE_REVIEWS_SQL = "SELECT DISTINCT * FROM order_reviews"

PARSE_ORDER_TIMESTAMPS_SQL = with_warehouse("SELECT * FROM orders_parsed")

PARSE_REVIEW_TIMESTAMPS_SQL = with_warehouse("SELECT * FROM reviews_parsed")

DIM_DATE_SQL = with_warehouse("SELECT * FROM dim_date")

FACT_PAYMENTS_SQL = with_warehouse("SELECT * FROM fact_payments")

FACT_REVIEWS_SQL = with_warehouse("SELECT * FROM fact_reviews")

# Row counts of one refresh; an append run stores every table twice.
WAREHOUSE_ROW_COUNTS_SQL = with_warehouse("""
SELECT 'dim_date' AS table_name, COUNT(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_customers', COUNT(*) FROM dim_customers
UNION ALL SELECT 'dim_products', COUNT(*) FROM dim_products
UNION ALL SELECT 'dim_sellers', COUNT(*) FROM dim_sellers
UNION ALL SELECT 'fact_orders', COUNT(*) FROM fact_orders
UNION ALL SELECT 'fact_payments', COUNT(*) FROM fact_payments
UNION ALL SELECT 'fact_reviews', COUNT(*) FROM fact_reviews
""")

WAREHOUSE_APPENDED_TWICE_ROW_COUNTS_SQL = f"""
SELECT table_name, 2 * row_count AS row_count FROM ({WAREHOUSE_ROW_COUNTS_SQL}) AS once
"""

ORDER_STATUS_COUNTS_SQL = """
SELECT order_status, COUNT(*) AS count FROM order_headers
WHERE order_status IS NOT NULL GROUP BY order_status ORDER BY count DESC, order_status
"""

ORDER_HEADERS_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, 'string' AS data_type, "
    f"COUNT({c}) AS non_null_count, COUNT(*) AS row_count FROM order_headers"
    for i, c in enumerate(
        [
            "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
            "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
        ]
    )
)

DATE_PREVIEW_SQL = with_warehouse("SELECT * FROM dim_date ORDER BY full_date LIMIT 5")
