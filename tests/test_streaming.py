"""Streaming jobs across several arriving files, stops and restarts."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from emporium import jobs
from emporium.schemas import ORDER_HEADERS, ORDER_ITEMS
from emporium.streaming import jobs as streaming
from tests.conftest import data_dir


def _arrivals(df, parts: int):
    """Split a table into ``parts`` frames by a hash of its rows (copies stay together)."""
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    return [df.where(bucket == i) for i in range(parts)]


def _paths():
    work = tempfile.mkdtemp(prefix="run-")
    return streaming.StreamPaths(source=f"{work}/in", checkpoint=f"{work}/cp", output=f"{work}/out")


def test_ingest_survives_restarts_exactly_once(spark):
    items = jobs.extracts(spark, data_dir("odd")).order_items
    paths = _paths()
    pieces = _arrivals(items, 3)
    pieces[0].write.mode("append").parquet(paths.source)
    pieces[1].write.mode("append").parquet(paths.source)
    streaming.ingest_stream(spark, paths, ORDER_ITEMS, max_files_per_trigger=1)
    streaming.ingest_stream(spark, paths, ORDER_ITEMS, max_files_per_trigger=1)  # restart, nothing new
    pieces[2].write.mode("append").parquet(paths.source)
    out = streaming.ingest_stream(spark, paths, ORDER_ITEMS, max_files_per_trigger=1)
    assert out.count() == items.count()
    assert out.exceptAll(items).count() == 0 and items.exceptAll(out).count() == 0


def test_status_counts_resume_from_checkpoint(spark):
    orders = jobs.extracts(spark, data_dir("odd")).order_headers
    paths = _paths()
    first, second = _arrivals(orders, 2)
    first.write.mode("append").parquet(paths.source)
    streaming.order_status_counts_stream(spark, paths)
    second.write.mode("append").parquet(paths.source)
    got = {r.order_status: r["count"] for r in streaming.order_status_counts_stream(spark, paths).collect()}
    expected = {r.order_status: r["count"] for r in jobs.order_status_counts(spark, data_dir("odd")).collect()}
    assert got == expected


def test_dedup_drops_copies_arriving_later(spark):
    orders = jobs.extracts(spark, data_dir("odd")).order_headers
    paths = _paths()
    orders.write.mode("append").parquet(paths.source)
    streaming.order_stream_dedup(spark, paths)
    orders.limit(50).write.mode("append").parquet(paths.source)  # re-sent copies, much later
    out = streaming.order_stream_dedup(spark, paths)
    assert out.count() == orders.distinct().count()
    assert out.groupBy("order_id").count().where("count > 1").count() == 0


def test_watermark_discards_rows_that_arrive_too_late(spark):
    paths = _paths()

    def orders(rows):
        # made-up order rows: (order id, purchase time)
        data = [(oid, "c", "delivered", ts, None, None, None, "2018-02-01 00:00:00") for oid, ts in rows]
        return spark.createDataFrame(data, ORDER_HEADERS).coalesce(1)  # one file per arrival

    orders([("a", "2018-01-01 10:05:00"), ("b", "2018-01-01 10:30:00"), ("c", "2018-01-02 12:00:00")]).write.mode(
        "append"
    ).parquet(paths.source)
    streaming.windowed_order_counts(spark, paths, allowed_lateness="1 hour", max_files_per_trigger=1)
    # a row for the closed 10:00 window arrives a day late; a row for a still-open hour arrives too
    orders([("d", "2018-01-01 10:10:00"), ("e", "2018-01-02 11:30:00"), ("f", "2018-01-03 12:00:00")]).write.mode(
        "append"
    ).parquet(paths.source)
    out = streaming.windowed_order_counts(spark, paths, allowed_lateness="1 hour", max_files_per_trigger=1)
    got = {r.window_start: r.orders for r in out.collect()}
    assert got[dt.datetime(2018, 1, 1, 10, 0)] == 2
    assert got[dt.datetime(2018, 1, 2, 11, 0)] == 1
