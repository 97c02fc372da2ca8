"""Warehouse store semantics and CSV extract reading."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from emporium import jobs
from emporium.plans.warehouse import refresh_warehouse
from emporium.schemas import CUSTOMERS, ORDER_REVIEWS
from emporium.sources.extracts import read_csv_extract
from emporium.sources.store import WarehouseStore
from tests.conftest import data_dir


def test_refresh_replaces_and_stopped_refresh_publishes_nothing(spark):
    raw = jobs.extracts(spark, data_dir("sf0.001"))
    store = WarehouseStore(spark, tempfile.mkdtemp(prefix="run-"))
    refresh_warehouse(raw, store)
    first = {r.table_name: r.row_count for r in store.row_counts().collect()}
    published = store.current_snapshot()

    class Stop(Exception):
        pass

    def stop(table):
        if table == "dim_products":
            raise Stop()

    with pytest.raises(Stop):
        refresh_warehouse(raw, store, on_table_written=stop)
    assert store.current_snapshot() == published
    refresh_warehouse(raw, store)
    assert store.current_snapshot() != published
    assert {r.table_name: r.row_count for r in store.row_counts().collect()} == first


def test_append_binds_columns_by_name(spark):
    store = WarehouseStore(spark, tempfile.mkdtemp(prefix="run-"))
    store.create_empty()
    wh = jobs.session_warehouse(spark, data_dir("sf0.001"))
    sellers = wh.dim_sellers
    store.append_table("dim_sellers", sellers)
    store.append_table("dim_sellers", sellers.select(*reversed(sellers.columns)))
    stored = store.read_table("dim_sellers")
    assert stored.count() == 2 * sellers.count()
    assert stored.exceptAll(sellers.unionByName(sellers)).count() == 0


def test_bad_timestamp_fails_the_load(spark):
    raw = jobs.extracts(spark, data_dir("sf0.001"))
    # made-up broken timestamp text
    broken = raw.order_headers.withColumn(
        "order_approved_at", F.when(F.col("order_id") == F.lit(raw.order_headers.first().order_id), F.lit("2018-02-30 25:00:00")).otherwise(F.col("order_approved_at"))
    )
    from emporium.sources.extracts import RawExtracts

    bad = RawExtracts(**{**{n: getattr(raw, n) for n in raw.tables()}, "order_headers": broken})
    store = WarehouseStore(spark, tempfile.mkdtemp(prefix="run-"))
    with pytest.raises(Exception, match="cannot parse"):
        refresh_warehouse(bad, store)
    assert store.current_snapshot() is None


def test_csv_reader_handles_bom_crlf_quotes_tokens_and_column_order(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "customers.csv")
    # made-up customer rows: reordered header, byte-order mark, CRLF, NA/NULL tokens, leading zeros
    text = (
        "﻿customer_state,customer_city,customer_zip_code_prefix,customer_unique_id,customer_id\r\n"
        'SP," sao paulo ",01001,u1,c1\r\n'
        "NA,NULL,00002,u2,c2\r\n"
        ',"say ""hi"",\r\nthere",03003,u3,c3\r\n'
    )
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    rows = sorted(tuple(r) for r in read_csv_extract(spark, path, CUSTOMERS, line_sep="\r\n").collect())
    assert rows == [
        ("c1", "u1", "01001", " sao paulo ", "SP"),
        ("c2", "u2", "00002", None, None),
        ("c3", "u3", "03003", 'say "hi",\r\nthere', None),
    ]


def test_csv_reader_keeps_crlf_inside_quotes_of_lf_files(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "customers.csv")
    # made-up customer rows
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write('customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n')
        fh.write('c1,u1,01001,"two\r\nlines",SP\n')
    assert read_csv_extract(spark, path, CUSTOMERS).first().customer_city == "two\r\nlines"


def test_csv_reader_types_numbers(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "reviews.csv")
    # made-up review rows
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp\n")
        fh.write("r1,o1,5,,,2018-01-01 00:00:00,\n")
    row = read_csv_extract(spark, path, ORDER_REVIEWS).first()
    assert row.review_score == 5 and row.review_comment_title is None and row.review_answer_timestamp is None
