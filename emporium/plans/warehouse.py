"""The star-schema warehouse: four dimensions and three facts.

``refresh_warehouse`` is the full load: it builds every table from the raw
extracts, writes them into a new store snapshot and publishes it. Facts are
joined against the dimension rows as stored, so their keys always name
stored rows. ``Warehouse`` holds the seven tables of one snapshot for the
reports.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions import month_name
from emporium.operators.dedup import drop_duplicate_rows
from emporium.operators.joins import broadcast_if_small
from emporium.operators.keys import distinct_with_surrogate_key, with_surrogate_key
from emporium.plans.cleaning import (
    fill_unknown_categories,
    parse_order_timestamps,
    parse_review_times,
    parse_review_timestamps,
    translate_categories,
)
from emporium.schemas import ORDER_TIMESTAMPS, REVIEW_TIMESTAMPS, WAREHOUSE_TABLES
from emporium.sources.extracts import RawExtracts
from emporium.sources.store import WarehouseStore

# One row per calendar date: 1,000,000 rows cover more than 2,700 years.
DATE_BROADCAST_ROWS = 1_000_000


@dataclass
class Warehouse:
    """The seven tables of one warehouse snapshot."""

    dim_date: DataFrame
    dim_customers: DataFrame
    dim_products: DataFrame
    dim_sellers: DataFrame
    fact_orders: DataFrame
    fact_payments: DataFrame
    fact_reviews: DataFrame
    _dates: DataFrame | None = field(default=None, repr=False)

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in WAREHOUSE_TABLES}

    def dates(self) -> DataFrame:
        """``dim_date`` for joining: broadcast once its size has been checked."""
        if self._dates is None:
            self._dates = broadcast_if_small(self.dim_date, DATE_BROADCAST_ROWS)
        return self._dates

    def register_views(self) -> None:
        """Expose the tables as temporary views for ``spark.sql``."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)


# -- dimensions -----------------------------------------------------------
def build_dim_date(orders_parsed: DataFrame, reviews_parsed: DataFrame) -> DataFrame:
    """Every calendar date observed in the seven order and review time columns.

    Each source is scanned once (its columns exploded together), dates are
    de-duplicated with a map-side partial aggregate, and the key is the date
    itself as yyyymmdd, so no ordering or counting pass is needed.
    """
    def dates_of(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
        return df.select(F.explode(F.array(*[F.to_date(c) for c in cols])).alias("full_date"))

    dates = (
        dates_of(orders_parsed, ORDER_TIMESTAMPS)
        .unionByName(dates_of(reviews_parsed, REVIEW_TIMESTAMPS))
        .where(F.col("full_date").isNotNull())
        .distinct()
    )
    d = F.col("full_date")
    return dates.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint").alias("date_key"),
        d,
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        month_name(d).alias("month_name"),
    )


def build_dim_customers(customers: DataFrame) -> DataFrame:
    """Distinct whole customer rows with every column and ``customer_key``."""
    return distinct_with_surrogate_key(customers, "customer_key")


PRODUCT_DIMENSION_COLUMNS = (
    "product_key",
    "product_id",
    "product_category_name_english",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)


def product_rows(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Distinct translated and filled product rows, all ten columns."""
    return drop_duplicate_rows(fill_unknown_categories(translate_categories(products, translation)))


def build_dim_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Translated, filled, de-duplicated products with ``product_key``.

    De-duplication compares all ten columns before the projection, so rows
    differing only in a dropped column remain as identical-looking rows with
    distinct keys.
    """
    keyed = with_surrogate_key(product_rows(products, translation), "product_key")
    return keyed.select(*PRODUCT_DIMENSION_COLUMNS)


def build_dim_sellers(sellers: DataFrame) -> DataFrame:
    """Distinct whole seller rows with every column and ``seller_key``."""
    return distinct_with_surrogate_key(sellers, "seller_key")


# -- facts ----------------------------------------------------------------
def build_fact_orders(
    orders_parsed: DataFrame,
    items: DataFrame,
    dim_customers: DataFrame,
    dim_products: DataFrame,
    dim_sellers: DataFrame,
    dates: DataFrame,
) -> DataFrame:
    """One row per order line, plus one row per order without lines.

    Every order row (copies included) is kept; lookups return null on no
    match and multiply rows on several. Product and seller keys are resolved
    on the lines before they meet the orders, so empty orders never carry a
    null join key into a shuffle. The order-to-line step is an inner join,
    so adaptive execution can split a hot order on either side, plus a lookup
    in the distinct order ids of the lines for orders without any. Both read
    the same keyed orders, which are therefore dealt out by order id once.
    """
    orders = orders_parsed.select(
        "order_id",
        "customer_id",
        "order_status",
        F.to_date("order_purchase_timestamp").alias("_purchase_date"),
    )
    date_keys = dates.select("date_key", F.col("full_date").alias("_purchase_date"))
    orders = orders.join(date_keys, "_purchase_date", "left")
    orders = orders.join(dim_customers.select("customer_key", "customer_id"), "customer_id", "left")

    lines = (
        items.select(
            "order_id", "product_id", "seller_id", "price", "freight_value",
            F.col("order_item_id").alias("quantity"),
        )
        .join(broadcast_if_small(dim_sellers.select("seller_key", "seller_id")), "seller_id", "left")
        .drop("seller_id")
        .join(dim_products.select("product_key", "product_id"), "product_id", "left")
    )
    # orders without an id go their own way, so that both joins below read the same rows and share one pass over them
    named = orders.where(F.col("order_id").isNotNull())
    with_lines = named.join(lines.drop("product_id"), "order_id", "inner")
    line_orders = items.select(F.col("order_id").alias("_line_order")).distinct()
    looked_up = named.join(line_orders, F.col("order_id") == F.col("_line_order"), "left")
    empty = looked_up.where(F.col("_line_order").isNull())

    def without_lines(rows: DataFrame) -> DataFrame:
        return rows.select(
            *orders.columns,
            F.lit(None).cast("bigint").alias("seller_key"),
            F.lit(None).cast("bigint").alias("product_key"),
            F.lit(None).cast("decimal(12,2)").alias("price"),
            F.lit(None).cast("decimal(12,2)").alias("freight_value"),
            F.lit(None).cast("int").alias("quantity"),
        )

    # a union keeps the column names of its first part apart, so neither of the two that share their rows comes first
    fact = without_lines(orders.where(F.col("order_id").isNull())).unionByName(with_lines).unionByName(without_lines(empty))
    return fact.select(
        "order_id", "customer_key", "seller_key", "product_key", "date_key",
        "price", "freight_value", "quantity", "order_status",
    )


def build_fact_payments(payments: DataFrame) -> DataFrame:
    """Every raw payment row (repeats kept), projected to four columns."""
    return payments.select("order_id", "payment_type", "payment_installments", "payment_value")


def build_fact_reviews(reviews: DataFrame) -> DataFrame:
    """Distinct parsed review rows, projected to four columns without re-de-duplicating."""
    return parse_review_timestamps(reviews).select(
        "order_id", "review_score", "review_creation_date", "review_answer_timestamp"
    )


# -- load -----------------------------------------------------------------
def build_dimensions(raw: RawExtracts) -> dict[str, DataFrame]:
    """The four dimension tables as lazy plans."""
    return {
        "dim_date": build_dim_date(parse_order_timestamps(raw.order_headers), parse_review_times(raw.order_reviews)),
        "dim_customers": build_dim_customers(raw.customers),
        "dim_products": build_dim_products(raw.products, raw.category_translation),
        "dim_sellers": build_dim_sellers(raw.sellers),
    }


def build_facts(raw: RawExtracts, dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three fact tables as lazy plans over the given (stored) dimensions."""
    dates = broadcast_if_small(dims["dim_date"], DATE_BROADCAST_ROWS)
    return {
        "fact_orders": build_fact_orders(
            parse_order_timestamps(raw.order_headers),
            raw.order_items,
            dims["dim_customers"],
            dims["dim_products"],
            dims["dim_sellers"],
            dates,
        ),
        "fact_payments": build_fact_payments(raw.order_payments),
        "fact_reviews": build_fact_reviews(raw.order_reviews),
    }


def build_warehouse(raw: RawExtracts) -> Warehouse:
    """All seven tables as lazy plans, without storing anything.

    Keys are deterministic, so the facts agree with the dimensions even when
    each is computed separately; storing (``refresh_warehouse``) avoids that
    recomputation.
    """
    dims = build_dimensions(raw)
    return Warehouse(**dims, **build_facts(raw, dims))


def write_snapshot(
    raw: RawExtracts,
    store: WarehouseStore,
    snapshot: str,
    on_table_written: Callable[[str], None] | None = None,
    parallel_jobs: int = 4,
) -> None:
    """Write the seven tables into an unpublished snapshot.

    The four dimensions and the payment and review facts do not depend on
    each other, so their jobs are submitted together from a small thread
    pool and Spark runs their stages side by side; the order fact follows,
    joined against the stored dimensions. An exception from any table (or
    from ``on_table_written``) stops the load after the running jobs finish.
    """
    dims = build_dimensions(raw)
    independent: dict[str, DataFrame] = {
        **dims,
        "fact_payments": build_fact_payments(raw.order_payments),
        "fact_reviews": build_fact_reviews(raw.order_reviews),
    }

    def write(name: str) -> str:
        store.write_table(snapshot, name, independent[name])
        return name

    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        for done in as_completed([pool.submit(write, name) for name in independent]):
            name = done.result()
            if on_table_written:
                on_table_written(name)
    stored = {name: store.read_table(name, snapshot=snapshot) for name in dims}
    dates = broadcast_if_small(stored["dim_date"], DATE_BROADCAST_ROWS)
    store.write_table(
        snapshot,
        "fact_orders",
        build_fact_orders(
            parse_order_timestamps(raw.order_headers),
            raw.order_items,
            stored["dim_customers"],
            stored["dim_products"],
            stored["dim_sellers"],
            dates,
        ),
    )
    if on_table_written:
        on_table_written("fact_orders")


def refresh_warehouse(
    raw: RawExtracts,
    store: WarehouseStore,
    on_table_written: Callable[[str], None] | None = None,
) -> Warehouse:
    """Full reload: build all seven tables, store them, then publish atomically.

    If anything fails (a timestamp that does not parse, a missing extract, a
    stop requested by ``on_table_written``) nothing is published and readers
    keep the previous warehouse.
    """
    snapshot = store.begin_snapshot()
    write_snapshot(raw, store, snapshot, on_table_written)
    store.publish(snapshot)
    return open_warehouse(store)


def open_warehouse(store: WarehouseStore, snapshot: str | None = None) -> Warehouse:
    """The tables of the current (or given) published snapshot."""
    snap = snapshot or store.current_snapshot()
    if snap is None:
        raise LookupError(f"no warehouse has been published under {store.root}")
    return Warehouse(**{name: store.read_table(name, snapshot=snap) for name in WAREHOUSE_TABLES})
