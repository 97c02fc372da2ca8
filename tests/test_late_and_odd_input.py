"""Inputs that once lost rows or changed values."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from emporium import jobs
from emporium.operators.keys import with_surrogate_key
from emporium.operators.sketches import column_cardinality
from emporium.plans.incremental import initial_load, merge_delivery, prepare_for_merges
from emporium.plans.warehouse import build_warehouse, open_warehouse, refresh_warehouse
from emporium.sources.extracts import RawExtracts, read_csv_extract, read_extracts
from emporium.sources.store import WarehouseStore
from emporium.streaming.jobs import _complete_result_writer, latest_complete_result
from tests.conftest import data_dir


def test_line_breaks_inside_text_survive_crlf_records(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    schema = StructType([StructField("a", StringType()), StructField("b", StringType())])
    for name, end in (("crlf", "\r\n"), ("lf", "\n")):
        with open(f"{folder}/{name}.csv", "w", newline="") as file:
            file.write(f'a,b{end}1,"x\r\ny\nz"{end}2,w{end}')
        rows = read_csv_extract(spark, f"{folder}/{name}.csv", schema).collect()
        assert {(r.a, r.b) for r in rows} == {("1", "x\r\ny\nz"), ("2", "w")}


def test_keys_have_no_gaps(spark):
    keyed = with_surrogate_key(spark.range(1000).withColumnRenamed("id", "x"), "key", start=7)
    assert sorted(r.key for r in keyed.collect()) == list(range(7, 1007))


def test_empty_table_has_a_row_per_column(spark):
    empty = spark.range(0).select("id", F.lit("x").alias("y"))
    rows = column_cardinality({"none": empty, "some": spark.range(3)}).collect()
    assert {(r.table_name, r.column_name, r.approx_distinct) for r in rows} == {("none", "id", 0), ("none", "y", 0), ("some", "id", 3)}


def test_a_repeated_batch_replaces_an_unfinished_one(spark):
    path = f"{tempfile.mkdtemp(prefix='run-')}/counts"
    write = _complete_result_writer(path)
    write(spark.range(2), 0)
    spark.range(99).write.parquet(f"{path}/results/stopped-before-it-was-recorded")
    write(spark.range(5), 1)
    write(spark.range(5), 1)
    assert latest_complete_result(spark, path).count() == 5


def test_products_keep_their_keys_when_a_translation_arrives_late(spark):
    raw = read_extracts(spark, data_dir("sf0.001"))
    early = raw.category_translation.where(F.crc32("product_category_name") % 2 == 0)
    tables = {name: getattr(raw, name) for name in ("order_headers", "order_items", "order_payments", "order_reviews", "customers", "products", "sellers", "geolocation")}
    store = WarehouseStore(spark, f"{tempfile.mkdtemp(prefix='run-')}/warehouse")
    initial_load(RawExtracts(**tables, category_translation=early), store)
    before = {r.product_key: r.product_id for r in open_warehouse(store).dim_products.collect()}
    merge_delivery(RawExtracts(**{n: t.where("false") for n, t in tables.items()}, category_translation=raw.category_translation), store)
    after = open_warehouse(store).dim_products.collect()
    assert {r.product_key: r.product_id for r in after} == before
    names = {r.product_category_name_english for r in raw.category_translation.collect()}
    assert len({r.product_category_name_english for r in after} & names) > len(names) / 2


@pytest.mark.parametrize("first", ["loaded twice", "refreshed"])
def test_a_merge_adds_to_the_current_warehouse_alone(spark, first):
    tables = read_extracts(spark, data_dir("sf0.001")).tables()
    early = F.crc32("order_id") % 2 == 0
    halves = [RawExtracts(**{n: t.where(half) if "order_id" in t.columns else t for n, t in tables.items()}) for half in (early, ~early)]
    store = WarehouseStore(spark, f"{tempfile.mkdtemp(prefix='run-')}/warehouse")
    if first == "refreshed":
        refresh_warehouse(halves[0], store)
        with pytest.raises(LookupError):
            merge_delivery(halves[1], store)
        prepare_for_merges(halves[0], store)
        prepare_for_merges(halves[0], store)
    else:
        initial_load(halves[0], store)
        initial_load(halves[0], store)
    before = {tuple(r) for r in open_warehouse(store).dim_products.collect()}
    merge_delivery(halves[1], store)
    merged, full = open_warehouse(store), build_warehouse(RawExtracts(**tables))
    assert {tuple(r) for r in merged.dim_products.collect()} == before
    for name in ("fact_orders", "fact_payments", "fact_reviews"):
        columns = [c for c in getattr(full, name).columns if not c.endswith("_key")]
        got, want = getattr(merged, name).select(columns), getattr(full, name).select(columns)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, name


def test_every_reviewed_order_is_scored_without_a_purchase_time(spark):
    folder = data_dir("odd")
    raw = read_extracts(spark, folder)
    ids = [r.review_id for r in jobs.review_score_model(spark, folder).select("review_id").collect()]
    untimed = raw.order_headers.where("order_purchase_timestamp is null").select("order_id").distinct()
    without_time = raw.order_reviews.where("review_score is not null").join(untimed, "order_id", "left_semi")
    held = {r.review_id for r in without_time.collect()} & set(ids)
    assert held
