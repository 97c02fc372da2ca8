"""Facts by month after late lines equal the facts of all lines, and other months keep their files."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from emporium import jobs
from emporium.plans.cleaning import parse_order_timestamps
from emporium.plans.monthly_facts import MonthlyFacts, merge_late_lines, month_changes
from emporium.plans.warehouse import build_fact_orders
from tests.conftest import data_dir


def test_late_lines_rewrite_only_their_months(spark):
    raw, whole = jobs.extracts(spark, data_dir("odd")), jobs.session_warehouse(spark, data_dir("odd"))
    orders = parse_order_timestamps(raw.order_headers)
    # every second order of one month gets its lines late, one more order only some of them
    of_month = orders.where("year(order_purchase_timestamp) = 2018 and month(order_purchase_timestamp) = 3").select("order_id").distinct()
    items = raw.order_items.join(of_month.withColumn("late", F.crc32("order_id") % 2 == 0), "order_id", "left")
    is_late = F.coalesce("late", F.lit(False)) | (F.col("late").isNotNull() & (F.col("order_item_id") > 1))
    early, late = (items.where(rows).select(*raw.order_items.columns) for rows in (~is_late, is_late))
    assert late.count() > 0

    store = MonthlyFacts(spark, tempfile.mkdtemp(prefix="run-"))
    before = store.write(build_fact_orders(orders, early, whole.dim_customers, whole.dim_products, whole.dim_sellers, whole.dim_date))
    files = {f for f in store.read().inputFiles() if "purchase_month=201803" not in f}
    after = merge_late_lines(store, late, orders, whole)

    merged = store.read()
    assert merged.exceptAll(whole.fact_orders).isEmpty() and whole.fact_orders.exceptAll(merged).isEmpty()
    assert files == {f for f in merged.inputFiles() if "purchase_month=201803" not in f}
    changes = month_changes(store, before, after).collect()
    assert [(r.year, r.month) for r in changes if r.rewritten] == [(2018, 3)]
    assert sum(r.rows_after for r in changes) == whole.fact_orders.count()
    assert all(r.rows_before == r.rows_after for r in changes if not r.rewritten)
    assert merge_late_lines(store, late.limit(0), orders, whole) == after
    assert store.read(snapshot=before).count() == sum(r.rows_before for r in changes)
