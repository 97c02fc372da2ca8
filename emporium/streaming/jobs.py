"""Streaming jobs: arriving extract files are processed in micro-batches.

Every job takes the folder (or glob) the files arrive in, a checkpoint folder
and an output folder. State and progress live in the checkpoint, so a job
that is stopped and started again resumes after the last committed batch,
and sinks are exactly-once: the file sink records committed batches in its
own log, and ``foreachBatch`` writers put each attempt's complete result in
its own folder and record it once finished. A replayed batch is computed again,
nothing is ever deleted, and readers take the newest recorded result.

``run_until_caught_up`` drives a job with an available-now trigger: it
processes what has arrived (in batches of ``max_files_per_trigger`` files)
and stops; a scheduler calls it again when more files arrive.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from emporium.functions import gross, instant_wall_clock, wall_clock_instant
from emporium.plans.cleaning import parse_order_timestamps
from emporium.schemas import ORDER_HEADERS


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job reads, keeps its progress and writes."""

    source: str
    checkpoint: str
    output: str
    base_path: str | None = None


def file_stream(spark: SparkSession, paths: StreamPaths, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving under ``paths.source``, read with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if paths.base_path:
        reader = reader.option("basePath", paths.base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(paths.source)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Start the query with an available-now trigger and wait until it stops."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _complete_result_writer(path: str):
    """Write each attempt of a batch to its own folder, then record it as finished.

    A batch that runs again after a stop is computed and written again, which
    also restores its state; readers only see recorded attempts.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        batch.write.parquet(f"{path}/results/{attempt}")
        done = batch.sparkSession.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(attempt).alias("attempt"))
        done.write.mode("append").parquet(f"{path}/finished")

    return write


def latest_complete_result(spark: SparkSession, path: str) -> DataFrame:
    """The result written by the newest batch of a complete-mode job."""
    newest = spark.read.parquet(f"{path}/finished").agg(F.max(F.struct("batch_id", "attempt"))).first()[0]
    return spark.read.parquet(f"{path}/results/{newest['attempt']}")


# -- running order-status counts ---------------------------------------------
def order_status_counts_stream(spark: SparkSession, paths: StreamPaths, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the count of order rows per non-null status as order rows arrive.

    The counts are state in the checkpoint; every batch writes the complete
    counts as a new result version. Returns the newest version.
    """
    orders = file_stream(spark, paths, ORDER_HEADERS, max_files_per_trigger)
    counts = orders.where(F.col("order_status").isNotNull()).groupBy("order_status").agg(
        F.count(F.lit(1)).alias("count")
    )
    run_until_caught_up(
        counts.writeStream.outputMode("complete").foreachBatch(_complete_result_writer(paths.output)),
        paths.checkpoint,
    )
    return latest_complete_result(spark, paths.output).orderBy(F.desc("count"), F.asc("order_status"))


# -- daily revenue of arriving lines -------------------------------------------
def daily_revenue_stream(
    spark: SparkSession,
    paths: StreamPaths,
    orders: DataFrame,
    items_schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Attach arriving order lines to their order's purchase day and keep daily totals.

    ``orders`` is the fixed lookup of order rows. Daily lines and revenue are
    running sums; distinct orders per day come from a second branch that
    keeps only the first line seen of each order (exact de-duplication state
    keyed by order id), so the one aggregation sums lines, first sightings and
    revenue together. Late lines for an old day update that day.
    """
    lookup = (
        parse_order_timestamps(orders)
        .where(F.col("order_purchase_timestamp").isNotNull())
        .select("order_id", F.to_date("order_purchase_timestamp").alias("purchase_date"))
        .distinct()
    )
    lines = file_stream(spark, paths, items_schema, max_files_per_trigger).join(lookup, "order_id")
    value = F.when(F.col("price").isNotNull() & F.col("freight_value").isNotNull(), gross())
    every_line = lines.select(
        "purchase_date", F.lit(1).alias("_line"), F.lit(0).alias("_first"), value.alias("_revenue")
    )
    first_lines = lines.dropDuplicates(["order_id"]).select(
        "purchase_date", F.lit(0).alias("_line"), F.lit(1).alias("_first"), F.lit(None).cast("decimal(13,2)").alias("_revenue")
    )
    daily = every_line.unionByName(first_lines).groupBy("purchase_date").agg(
        F.sum("_line").cast("bigint").alias("lines"),
        F.sum("_first").cast("bigint").alias("total_orders"),
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast("double").alias("revenue"),
    )
    run_until_caught_up(
        daily.writeStream.outputMode("complete").foreachBatch(_complete_result_writer(paths.output)),
        paths.checkpoint,
    )
    return latest_complete_result(spark, paths.output)


# -- de-duplicated order rows --------------------------------------------------
def order_stream_dedup(spark: SparkSession, paths: StreamPaths, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each distinct order row once, however late its copies arrive.

    Copies may come weeks later, so no watermark can retire state: the
    de-duplication state holds every row seen (use the RocksDB state store
    for large streams). The file sink's log makes the append exactly-once.
    """
    orders = file_stream(spark, paths, ORDER_HEADERS, max_files_per_trigger)
    run_until_caught_up(
        orders.dropDuplicates().writeStream.outputMode("append").format("parquet").option("path", paths.output),
        paths.checkpoint,
    )
    return spark.read.schema(ORDER_HEADERS).parquet(paths.output)


# -- hourly order counts with a watermark --------------------------------------
def windowed_order_counts(
    spark: SparkSession,
    paths: StreamPaths,
    window: str = "1 hour",
    allowed_lateness: str = "6 hours",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Order rows per purchase-time window, emitted once the watermark closes the window.

    Rows whose purchase time is older than the watermark (latest purchase
    time seen minus ``allowed_lateness``) when they arrive are dropped; rows
    without a purchase time have no window. Windows follow wall-clock hours
    whatever the session time zone.
    """
    orders = parse_order_timestamps(file_stream(spark, paths, ORDER_HEADERS, max_files_per_trigger))
    counts = (
        orders.where(F.col("order_purchase_timestamp").isNotNull())
        .withColumn("_event", wall_clock_instant("order_purchase_timestamp"))
        .withWatermark("_event", allowed_lateness)
        .groupBy(F.window("_event", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .select(
            instant_wall_clock("w.start").alias("window_start"),
            instant_wall_clock("w.end").alias("window_end"),
            "orders",
        )
    )
    run_until_caught_up(
        counts.writeStream.outputMode("append").format("parquet").option("path", paths.output), paths.checkpoint
    )
    return spark.read.parquet(paths.output)


# -- exactly-once ingest of order lines ----------------------------------------
def ingest_stream(spark: SparkSession, paths: StreamPaths, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Copy arriving rows unchanged into a Parquet table, exactly once across restarts."""
    rows = file_stream(spark, paths, schema, max_files_per_trigger)
    run_until_caught_up(
        rows.writeStream.outputMode("append").format("parquet").option("path", paths.output), paths.checkpoint
    )
    return spark.read.schema(schema).parquet(paths.output)
