"""Order facts stored by purchase month, so that late order lines rewrite only the months they change.

Each snapshot holds a list of its months: where the rows of a month lie and how
many there are. A merge writes the changed months into a new folder and
publishes a new list, which still names the old folders of all other months.
Readers see the old list or the new one, never a mix.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.joins import broadcast_if_small
from emporium.plans.warehouse import DATE_BROADCAST_ROWS, Warehouse, build_fact_orders
from emporium.schemas import WAREHOUSE_SCHEMAS
from emporium.sources.store import SnapshotStore

FACTS = WAREHOUSE_SCHEMAS["fact_orders"]
MONTHS = "purchase_month int, rows bigint, written_by string"
#: Rows without a purchase date are kept under this month.
NO_MONTH = 0


def purchase_month(date_key: str = "date_key"):
    """The month of a yyyymmdd key as yyyymm."""
    return F.coalesce(F.floor(F.col(date_key) / 100).cast("int"), F.lit(NO_MONTH))


class MonthlyFacts(SnapshotStore):
    """The order facts of each snapshot, one folder per month."""

    def months(self, snapshot: str | None = None) -> DataFrame:
        """The months of the current (or given) snapshot, their rows and the snapshot that wrote them."""
        return self.spark.read.schema(MONTHS).parquet(self.table_path(snapshot or self.published_snapshot(), "months"))

    def read(self, months: Iterable[int] | None = None, snapshot: str | None = None) -> DataFrame:
        """The facts of all months, or of some; other months are not opened."""
        listed = self.months(snapshot)
        wanted = listed if months is None else listed.where(F.col("purchase_month").isin(*months))
        folders = [f"{self.table_path(m['written_by'], 'fact_orders')}/purchase_month={m['purchase_month']}" for m in wanted.collect()]
        return self.spark.read.schema(FACTS).parquet(*folders) if folders else self.spark.createDataFrame([], FACTS)

    def write(self, facts: DataFrame, unchanged: DataFrame | None = None) -> str:
        """Store ``facts`` by month and publish them with the ``unchanged`` months of earlier snapshots."""
        snapshot = self.begin_snapshot()
        path = self.table_path(snapshot, "fact_orders")
        by_month = facts.select(*FACTS.fieldNames(), purchase_month().alias("purchase_month")).hint("rebalance", "purchase_month")
        by_month.write.partitionBy("purchase_month").parquet(path)
        written = self.spark.read.schema("date_key bigint, purchase_month int").parquet(path).groupBy("purchase_month")
        listed = written.agg(F.count(F.lit(1)).alias("rows")).withColumn("written_by", F.lit(snapshot))
        listed = listed if unchanged is None else listed.unionByName(unchanged)
        listed.coalesce(1).write.parquet(self.table_path(snapshot, "months"))
        self.publish(snapshot)
        return snapshot


def merge_late_lines(store: MonthlyFacts, lines: DataFrame, orders: DataFrame, dimensions: Warehouse) -> str:
    """Add order lines that came after their orders; returns the snapshot that holds them.

    ``orders`` are all order rows with parsed times, ``dimensions`` those that
    the stored facts refer to. An order that gains its first lines loses its row
    without a line. Lines of unknown orders add nothing, and without any new row
    the current snapshot stays. Each delivery is to be merged once; a merge that
    was stopped has changed nothing and can be run again.
    """
    late = orders.join(broadcast_if_small(lines.select("order_id").distinct()), "order_id", "left_semi")
    dates = broadcast_if_small(dimensions.dim_date, DATE_BROADCAST_ROWS)
    added = build_fact_orders(late, lines, dimensions.dim_customers, dimensions.dim_products, dimensions.dim_sellers, dates)
    added = added.checkpoint(eager=True)
    changed = [row[0] for row in added.select(purchase_month()).distinct().collect()]
    if not changed:
        return store.published_snapshot()
    old = store.read(changed)
    no_line = F.coalesce("seller_key", "product_key", "price", "freight_value", "quantity").isNull()
    still_empty = old.where(no_line).join(added.select("order_id").distinct(), "order_id", "left_anti")
    merged = old.where(~no_line).unionByName(still_empty).unionByName(added)
    return store.write(merged, unchanged=store.months().where(~F.col("purchase_month").isin(*changed)))


def month_changes(store: MonthlyFacts, before: str, after: str) -> DataFrame:
    """Rows of each month in two snapshots, and whether the month was written anew in between."""
    old = store.months(before).select("purchase_month", F.col("rows").alias("old_rows"), F.col("written_by").alias("old_writer"))
    both = store.months(after).join(old, "purchase_month", "full")
    month = F.when(F.col("purchase_month") != NO_MONTH, F.col("purchase_month"))
    return both.select(
        F.floor(month / 100).cast("int").alias("year"),
        (month % 100).alias("month"),
        F.coalesce("old_rows", F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows_after"),
        (~F.col("written_by").eqNullSafe(F.col("old_writer"))).alias("rewritten"),
    )
