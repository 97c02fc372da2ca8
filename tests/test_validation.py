"""Rule-based validation: good rows pass unchanged, bad rows are quarantined with their rule."""

from __future__ import annotations

import tempfile
from decimal import Decimal

from emporium import jobs
from emporium.plans.quality import validate_extracts
from emporium.schemas import ORDER_ITEMS, ORDER_REVIEWS
from emporium.sources.extracts import RawExtracts
from tests.conftest import data_dir


def test_bad_rows_are_quarantined_with_their_rule(spark):
    raw = jobs.extracts(spark, data_dir("sf0.001"))
    # made-up broken rows: negative price, impossible time, null order id, score out of range
    items = raw.order_items.unionByName(
        spark.createDataFrame(
            [
                ("bad1", 1, "p", "s", "2018-01-01 00:00:00", Decimal("-1.00"), Decimal("1.00")),
                ("bad2", 1, "p", "s", "2018-02-30 00:00:00", Decimal("1.00"), Decimal("1.00")),
                (None, 1, "p", "s", "2018-01-01 00:00:00", Decimal("1.00"), Decimal("1.00")),
            ],
            ORDER_ITEMS,
        )
    )
    reviews = raw.order_reviews.unionByName(
        spark.createDataFrame([("r", "o", 7, None, None, "2018-01-01 00:00:00", None)], ORDER_REVIEWS)
    )
    tables = {n: getattr(raw, n) for n in raw.tables()}
    tables.update(order_items=items, order_reviews=reviews)
    work = tempfile.mkdtemp(prefix="run-")
    counts = {r.table_name: r for r in validate_extracts(RawExtracts(**tables), f"{work}/ok", f"{work}/bad").collect()}
    assert counts["order_items"].rows_quarantined == 3
    assert counts["order_items"].rows_passed == raw.order_items.count()
    assert counts["order_reviews"].rows_quarantined == 1
    rules = sorted(r.rule for r in spark.read.parquet(f"{work}/bad").collect())
    assert rules == [
        "order_id is null",
        "price is negative",
        "review_score outside 1..5",
        "shipping_limit_date is not a yyyy-MM-dd HH:mm:ss time",
    ]
    passed = spark.read.parquet(f"{work}/ok/order_items")
    assert passed.exceptAll(raw.order_items).count() == 0 and raw.order_items.exceptAll(passed).count() == 0
