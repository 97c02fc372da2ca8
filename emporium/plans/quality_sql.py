"""Reference SQL (DuckDB dialect) for the data-quality and geography queries."""

from emporium.plans.quality import NON_NEGATIVE, REFERENCES, TIMESTAMP_COLUMNS
from emporium.schemas import RAW_SCHEMAS

REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}.{ccol}->{parent}.{pcol}' AS reference, COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE {ccol} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)) AS orphan_rows,
       COUNT(DISTINCT {ccol}) FILTER (WHERE {ccol} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL))
         AS orphan_keys
FROM {child} WHERE {ccol} IS NOT NULL"""
    for child, ccol, parent, pcol in REFERENCES
)


def _duplicate_sql(name: str) -> str:
    key = RAW_SCHEMAS[name].fields[0].name
    return f"""SELECT '{name}' AS table_name, (SELECT COUNT(*) FROM {name}) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name}) AS d) AS distinct_rows,
       (SELECT COUNT(*) FROM {name}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name}) AS d) AS repeated_rows,
       (SELECT COUNT(DISTINCT {key}) FROM {name}) AS key_values,
       (SELECT COUNT(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {name}) AS d
          WHERE {key} IS NOT NULL GROUP BY {key} HAVING COUNT(*) >= 2) AS c) AS conflicting_keys"""


DUPLICATE_ROW_REPORT_SQL = "\nUNION ALL\n".join(_duplicate_sql(name) for name in RAW_SCHEMAS)

ORDER_PAYMENT_RECONCILIATION_SQL = """
WITH lines AS (
  SELECT order_id, SUM(COALESCE(price, 0) + COALESCE(freight_value, 0)) AS t
  FROM (SELECT DISTINCT order_id, order_item_id, price, freight_value FROM order_items) AS l GROUP BY order_id),
paid AS (
  SELECT order_id, SUM(COALESCE(payment_value, 0)) AS t
  FROM (SELECT DISTINCT order_id, payment_sequential, payment_value FROM order_payments) AS p GROUP BY order_id),
totals AS (
  SELECT COALESCE(l.order_id, p.order_id) AS order_id,
         CAST(COALESCE(l.t, 0) AS DECIMAL(22, 2)) AS lines_total,
         CAST(COALESCE(p.t, 0) AS DECIMAL(22, 2)) AS paid_total
  FROM lines l FULL JOIN paid p ON l.order_id = p.order_id)
SELECT order_id, lines_total, paid_total, CAST(paid_total - lines_total AS DECIMAL(22, 2)) AS difference,
       order_id IN (SELECT order_id FROM order_headers) AS known_order
FROM totals WHERE lines_total <> paid_total
"""


def _broken_condition(name: str) -> str:
    cols = [f.name for f in RAW_SCHEMAS[name].fields]
    conds = [f"{c} IS NULL" for c in cols if c.endswith("_id")]
    if name == "category_translation":
        conds.append("product_category_name IS NULL")
    conds += [
        f"({c} IS NOT NULL AND try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NULL)"
        for c in TIMESTAMP_COLUMNS.get(name, ())
    ]
    if "review_score" in cols:
        conds.append("(review_score IS NOT NULL AND review_score NOT BETWEEN 1 AND 5)")
    conds += [f"{c} < 0" for c in NON_NEGATIVE if c in cols]
    return " OR ".join(f"COALESCE({c}, false)" for c in conds) or "false"


RAW_EXTRACT_VALIDATION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, COUNT(*) AS rows_in,
       COUNT(*) FILTER (WHERE NOT ({_broken_condition(name)})) AS rows_passed,
       COUNT(*) FILTER (WHERE {_broken_condition(name)}) AS rows_quarantined
FROM {name}"""
    for name in RAW_SCHEMAS
    if name != "geolocation"
)

ZIP_PREFIX_CENTROIDS_SQL = """
SELECT geolocation_zip_code_prefix AS zip_code_prefix, COUNT(*) AS points,
       AVG(geolocation_lat) AS lat, AVG(geolocation_lng) AS lng
FROM (SELECT DISTINCT * FROM geolocation) AS g GROUP BY geolocation_zip_code_prefix
"""

_LINE_DISTANCE_CTES = f"""
centroids AS ({ZIP_PREFIX_CENTROIDS_SQL}),
lines AS (SELECT DISTINCT order_id, order_item_id, seller_id, price, freight_value FROM order_items),
order_customer AS (SELECT DISTINCT order_id, customer_id FROM order_headers),
customer_prefix AS (SELECT DISTINCT customer_id, customer_zip_code_prefix FROM customers),
seller_prefix AS (SELECT DISTINCT seller_id, seller_zip_code_prefix FROM sellers),
line_distance AS (
  SELECT DISTINCT l.order_id, l.order_item_id, cp.customer_zip_code_prefix, sp.seller_zip_code_prefix,
         2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin((radians(sg.lat) - radians(cg.lat)) / 2), 2)
           + cos(radians(cg.lat)) * cos(radians(sg.lat)) * pow(sin((radians(sg.lng) - radians(cg.lng)) / 2), 2)
         ))) AS distance_km,
         l.price, l.freight_value
  FROM lines l JOIN order_customer oc ON l.order_id = oc.order_id
  JOIN customer_prefix cp ON oc.customer_id = cp.customer_id
  JOIN centroids cg ON cg.zip_code_prefix = cp.customer_zip_code_prefix
  JOIN seller_prefix sp ON l.seller_id = sp.seller_id
  JOIN centroids sg ON sg.zip_code_prefix = sp.seller_zip_code_prefix)
"""

ORDER_LINE_DISTANCE_SQL = f"WITH {_LINE_DISTANCE_CTES} SELECT * FROM line_distance"

FREIGHT_BY_DISTANCE_BAND_SQL = f"""
WITH {_LINE_DISTANCE_CTES}
SELECT CASE WHEN distance_km < 100 THEN '0-100' WHEN distance_km < 500 THEN '100-500'
            WHEN distance_km < 1000 THEN '500-1000' WHEN distance_km < 2000 THEN '1000-2000'
            ELSE '2000+' END AS band,
       COUNT(*) AS lines,
       CAST(SUM(freight_value) AS DOUBLE) / COUNT(freight_value) AS avg_freight,
       CAST(SUM(price) AS DOUBLE) / COUNT(price) AS avg_price,
       CAST(SUM(freight_value) AS DOUBLE) / CAST(SUM(price) AS DOUBLE) AS freight_share
FROM line_distance GROUP BY band
"""

SELLERS_NEAR_CUSTOMERS_SQL = f"""
WITH centroids AS ({ZIP_PREFIX_CENTROIDS_SQL}),
buyers AS (SELECT DISTINCT customer_zip_code_prefix FROM customers),
shops AS (SELECT DISTINCT seller_id, seller_zip_code_prefix FROM sellers),
apart AS (
  SELECT b.customer_zip_code_prefix, s.seller_id, 2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin((radians(sg.lat) - radians(cg.lat)) / 2), 2)
           + cos(radians(cg.lat)) * cos(radians(sg.lat)) * pow(sin((radians(sg.lng) - radians(cg.lng)) / 2), 2)
         ))) AS distance_km
  FROM buyers b JOIN centroids cg ON cg.zip_code_prefix = b.customer_zip_code_prefix
  CROSS JOIN shops s JOIN centroids sg ON sg.zip_code_prefix = s.seller_zip_code_prefix)
SELECT * FROM apart WHERE distance_km <= 50
"""

HEAVY_HITTER_SELLERS_SQL = """
SELECT seller_id, COUNT(*) AS approx_lines FROM order_items GROUP BY seller_id
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM order_items)
"""
