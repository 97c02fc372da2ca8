"""Warehouse tables whose key values are free: natural values match SQL, keys are sound."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from emporium import jobs
from emporium.plans.warehouse_sql import with_warehouse
from tests.conftest import assert_rows_match, data_dir, duck

FOLDERS = ["sf0.01", "odd"]

NATURAL_FACTS_SQL = with_warehouse("""
SELECT f.order_id, c.customer_id, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city,
       c.customer_state, p.product_id, p.product_category_name_english, p.product_weight_g,
       s.seller_id, s.seller_city, d.full_date, f.price, f.freight_value, f.quantity, f.order_status
FROM fact_orders f
LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
LEFT JOIN dim_products p ON f.product_key = p.product_key
LEFT JOIN dim_sellers s ON f.seller_key = s.seller_key
LEFT JOIN dim_date d ON f.date_key = d.date_key
""")


def _natural_facts(wh):
    return (
        wh.fact_orders.join(wh.dim_customers, "customer_key", "left")
        .join(wh.dim_products, "product_key", "left")
        .join(wh.dim_sellers, "seller_key", "left")
        .join(wh.dim_date, "date_key", "left")
        .select(
            "order_id", "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
            "customer_state", "product_id", "product_category_name_english", "product_weight_g", "seller_id",
            "seller_city", "full_date", "price", "freight_value", "quantity", "order_status",
        )
    )


def _sql_rows(raw_dir, sql):
    return duck(raw_dir).execute(sql).fetchall()


@pytest.mark.parametrize("folder", FOLDERS)
def test_fact_orders_natural_values(spark, folder):
    raw_dir = data_dir(folder)
    wh = jobs.session_warehouse(spark, raw_dir)
    actual = [tuple(r) for r in _natural_facts(wh).collect()]
    assert_rows_match(actual, _sql_rows(raw_dir, NATURAL_FACTS_SQL), ordered=False, label=folder)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(
    "table,key,sql",
    [
        ("dim_customers", "customer_key", "SELECT DISTINCT * FROM customers"),
        ("dim_sellers", "seller_key", "SELECT DISTINCT * FROM sellers"),
        ("dim_products", "product_key", with_warehouse(
            "SELECT product_id, product_category_name_english, product_weight_g, product_length_cm, "
            "product_height_cm, product_width_cm FROM (SELECT DISTINCT * FROM products_filled) AS p")),
    ],
)
def test_dimension_rows_and_keys(spark, folder, table, key, sql):
    raw_dir = data_dir(folder)
    dim = getattr(jobs, table)(spark, raw_dir)
    keys = dim.agg(F.count(key).alias("n"), F.countDistinct(key).alias("d"), F.count(F.lit(1)).alias("rows")).first()
    assert keys.n == keys.d == keys.rows
    assert_rows_match([tuple(r) for r in dim.drop(key).collect()], _sql_rows(raw_dir, sql), ordered=False)


@pytest.mark.parametrize("folder", FOLDERS)
def test_surrogate_keys_and_key_map(spark, folder):
    raw_dir = data_dir(folder)
    keyed = jobs.surrogate_keys(spark, raw_dir)
    again = jobs.surrogate_keys(spark, raw_dir).repartition(5)
    assert sorted(map(tuple, keyed.collect())) == sorted(map(tuple, again.collect()))
    assert_rows_match([tuple(r) for r in keyed.drop("seller_key").collect()],
                      _sql_rows(raw_dir, "SELECT DISTINCT * FROM sellers"), ordered=False)
    scan = jobs.warehouse_scan(spark, raw_dir)
    assert scan.columns == ["seller_key", "seller_id"]
    assert_rows_match([(r.seller_id,) for r in scan.collect()],
                      _sql_rows(raw_dir, "SELECT seller_id FROM (SELECT DISTINCT * FROM sellers) AS s"), ordered=False)
