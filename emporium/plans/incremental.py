"""Incremental warehouse loads: a first delivery, then merged follow-up deliveries.

Besides the seven tables, the store keeps an append-only staging area of the
raw rows the facts are built from (orders, lines, reviews, products and the
category translation), one partition per delivery. Each snapshot lists the
deliveries it is built from, and a merge reads only those: interrupted merges
and earlier first loads leave no trace. A warehouse stored by a full refresh
takes merges after ``prepare_for_merges``. Each delivery also keeps the ten-column product rows with their keys,
because products that differ only in columns the dimension drops still get
distinct keys.

A merge:
  * upserts customers and sellers into their dimensions, keeping every
    existing key and giving new rows larger ones;
  * recomputes product rows over all products and translations (a new
    translation can change old products), keeping keys of unchanged rows;
  * adds new calendar dates;
  * appends payments, and reviews not seen before;
  * replaces the fact rows of every touched order: an order that is new or
    re-sent, has new lines, or whose customer, product or seller rows
    changed. All other fact rows are carried over untouched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.joins import broadcast_if_small
from emporium.operators.keys import merge_keys, with_surrogate_key
from emporium.plans.cleaning import parse_order_timestamps, parse_review_times
from emporium.plans.warehouse import (
    DATE_BROADCAST_ROWS,
    PRODUCT_DIMENSION_COLUMNS,
    build_dim_customers,
    build_dim_date,
    build_dim_sellers,
    build_fact_orders,
    build_fact_payments,
    build_fact_reviews,
    open_warehouse,
    product_rows,
)
from emporium.schemas import RAW_SCHEMAS
from emporium.session import run_concurrently
from emporium.sources.extracts import RawExtracts, conform
from emporium.sources.store import WarehouseStore

STAGED = ("order_headers", "order_items", "order_reviews", "products", "category_translation")
PRODUCT_ROWS = "_product_rows"
DELIVERIES = "_deliveries"


def _null_safe_match(left: DataFrame, right: DataFrame, cols: list[str]):
    return [left[c].eqNullSafe(right[c]) for c in cols]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _stage(store: WarehouseStore, snapshot: str, raw: RawExtracts) -> None:
    for name in STAGED:
        (
            getattr(raw, name)
            .withColumn("_delivery", F.lit(snapshot))
            .write.mode("append")
            .partitionBy("_delivery")
            .parquet(f"{store.root}/staging/{name}")
        )


def _record_deliveries(store: WarehouseStore, snapshot: str, delivery: str, earlier: DataFrame | None = None) -> None:
    """List what ``snapshot`` is built from: the deliveries of its predecessor, if any, and the new one."""
    rows = store.spark.range(1).select(F.lit(delivery).alias("_delivery"))
    rows = rows if earlier is None else earlier.unionByName(rows)
    rows.coalesce(1).write.mode("append").parquet(store.table_path(snapshot, DELIVERIES))


def deliveries_of(store: WarehouseStore, snapshot: str) -> DataFrame | None:
    """The deliveries a snapshot is built from, or None if it was not stored for merging."""
    try:
        return store.spark.read.schema("_delivery string").parquet(store.table_path(snapshot, DELIVERIES))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def staged(store: WarehouseStore, name: str, deliveries: DataFrame) -> DataFrame:
    """Staged rows of one extract from the given deliveries."""
    rows = store.spark.read.parquet(f"{store.root}/staging/{name}").withColumn("_delivery", F.col("_delivery").cast("string"))
    return conform(rows.join(deliveries, "_delivery", "left_semi"), RAW_SCHEMAS[name])


def _write_and_read(store: WarehouseStore, snapshot: str, name: str, df: DataFrame) -> DataFrame:
    store.write_table(snapshot, name, df)
    return store.read_table(name, snapshot=snapshot)


def _write_product_rows(store: WarehouseStore, snapshot: str, keyed: DataFrame) -> DataFrame:
    path = store.table_path(snapshot, PRODUCT_ROWS)
    keyed.write.parquet(path)
    return store.spark.read.parquet(path)


def prepare_for_merges(raw: RawExtracts, store: WarehouseStore) -> None:
    """Let deliveries be merged into a warehouse that a full refresh stored.

    ``raw`` are the extracts that the refresh read. Keys follow from the rows,
    so the product rows get the keys they have in the warehouse. A prepared
    warehouse is left as it is, and an interrupted call can be repeated.
    """
    current = store.current_snapshot()
    if current is None:
        raise LookupError(f"no warehouse has been published under {store.root}")
    if deliveries_of(store, current) is not None:
        return
    delivery = store.begin_snapshot()
    _write_product_rows(store, delivery, with_surrogate_key(product_rows(raw.products, raw.category_translation), "product_key"))
    _stage(store, delivery, raw)
    _record_deliveries(store, current, delivery)


def initial_load(raw: RawExtracts, store: WarehouseStore) -> str:
    """Load the first delivery: the seven tables, product rows and staging; then publish."""
    snap = store.begin_snapshot()
    orders = parse_order_timestamps(raw.order_headers)

    def products() -> DataFrame:
        keyed = _write_product_rows(
            store, snap, with_surrogate_key(product_rows(raw.products, raw.category_translation), "product_key")
        )
        return _write_and_read(store, snap, "dim_products", keyed.select(*PRODUCT_DIMENSION_COLUMNS))

    dims = run_concurrently(
        {
            "dates": lambda: _write_and_read(
                store, snap, "dim_date", build_dim_date(orders, parse_review_times(raw.order_reviews))
            ),
            "customers": lambda: _write_and_read(store, snap, "dim_customers", build_dim_customers(raw.customers)),
            "products": products,
            "sellers": lambda: _write_and_read(store, snap, "dim_sellers", build_dim_sellers(raw.sellers)),
        }
    )
    run_concurrently(
        {
            "orders": lambda: store.write_table(
                snap,
                "fact_orders",
                build_fact_orders(
                    orders, raw.order_items, dims["customers"], dims["products"], dims["sellers"],
                    broadcast_if_small(dims["dates"], DATE_BROADCAST_ROWS),
                ),
            ),
            "payments": lambda: store.write_table(snap, "fact_payments", build_fact_payments(raw.order_payments)),
            "reviews": lambda: store.write_table(snap, "fact_reviews", build_fact_reviews(raw.order_reviews)),
            "staging": lambda: _stage(store, snap, raw),
        }
    )
    _record_deliveries(store, snap, snap)
    store.publish(snap)
    return snap


def merge_delivery(raw: RawExtracts, store: WarehouseStore) -> str:
    """Merge a follow-up delivery into the current warehouse and publish the result.

    An empty store gets a first load. A warehouse stored by a full refresh must
    have gone through ``prepare_for_merges``.
    """
    spark = store.spark
    current = store.current_snapshot()
    if current is None:
        return initial_load(raw, store)
    deliveries = deliveries_of(store, current)
    if deliveries is None:
        raise LookupError("the current warehouse comes from a full refresh: call prepare_for_merges with its extracts first")
    latest = deliveries.agg(F.max("_delivery")).first()[0]
    old = open_warehouse(store, current)
    snap = store.begin_snapshot()

    def _max_key(df: DataFrame, key: str) -> int:
        top = df.agg(F.max(key)).first()[0]
        return -1 if top is None else int(top)

    def upsert(table: str, key: str, natural: str, incoming: DataFrame):
        """Merge one entity dimension; return it and the natural keys that gained rows."""
        existing = getattr(old, table)
        top = _max_key(existing, key)
        stored = _write_and_read(store, snap, table, merge_keys(existing, incoming, key))
        return stored, stored.where(F.col(key) > top).select(natural).distinct()

    def products():
        """Recompute product rows over everything. A row keeps its key, also when its English name arrives late."""
        old_keyed = spark.read.parquet(store.table_path(latest, PRODUCT_ROWS))
        top = _max_key(old_keyed, "product_key")
        rows = product_rows(
            staged(store, "products", deliveries).unionByName(raw.products),
            staged(store, "category_translation", deliveries).unionByName(raw.category_translation),
        )
        cols = rows.columns
        source = [c for c in cols if c != "product_category_name_english"]
        keys = old_keyed.select("product_key", *source)
        kept = rows.join(keys, _null_safe_match(rows, keys, source)).select("product_key", *[rows[c] for c in cols])
        added = with_surrogate_key(rows.join(keys, _null_safe_match(rows, keys, source), "left_anti"), "product_key", start=top + 1)
        keyed = _write_product_rows(store, snap, kept.unionByName(added))
        stored = _write_and_read(store, snap, "dim_products", keyed.select(*PRODUCT_DIMENSION_COLUMNS))
        changed = keyed.where(F.col("product_key") > top).select("product_id").distinct()
        return stored, changed

    def dates():
        """Keys are the dates themselves, so new dates simply join the old ones."""
        new = build_dim_date(parse_order_timestamps(raw.order_headers), parse_review_times(raw.order_reviews))
        return _write_and_read(store, snap, "dim_date", old.dim_date.unionByName(new).distinct())

    dims = run_concurrently(
        {
            "customers": lambda: upsert("dim_customers", "customer_key", "customer_id", raw.customers),
            "sellers": lambda: upsert("dim_sellers", "seller_key", "seller_id", raw.sellers),
            "products": products,
            "dates": dates,
        }
    )
    customers, changed_customers = dims["customers"]
    sellers, changed_sellers = dims["sellers"]
    products_dim, changed_products = dims["products"]
    date_dim = broadcast_if_small(dims["dates"], DATE_BROADCAST_ROWS)

    # facts of touched orders are rebuilt from all staged rows plus this delivery
    all_orders = staged(store, "order_headers", deliveries).unionByName(raw.order_headers)
    all_items = staged(store, "order_items", deliveries).unionByName(raw.order_items)
    touched = _union(
        [
            raw.order_headers.select("order_id"),
            raw.order_items.select("order_id"),
            all_orders.join(changed_customers, "customer_id", "left_semi").select("order_id"),
            all_items.join(changed_products, "product_id", "left_semi").select("order_id"),
            all_items.join(changed_sellers, "seller_id", "left_semi").select("order_id"),
        ]
    ).distinct()
    # the facts below need these ids five times
    touched = touched.checkpoint(eager=True)
    rebuilt = build_fact_orders(
        parse_order_timestamps(all_orders.join(touched, "order_id", "left_semi")),
        all_items.join(touched, "order_id", "left_semi"),
        customers,
        products_dim,
        sellers,
        date_dim,
    )
    seen = staged(store, "order_reviews", deliveries).distinct()
    fresh = raw.order_reviews.distinct()
    unseen = fresh.join(seen, _null_safe_match(fresh, seen, fresh.columns), "left_anti")
    run_concurrently(
        {
            "orders": lambda: store.write_table(
                snap, "fact_orders", old.fact_orders.join(touched, "order_id", "left_anti").unionByName(rebuilt)
            ),
            "payments": lambda: store.write_table(
                snap, "fact_payments", old.fact_payments.unionByName(build_fact_payments(raw.order_payments))
            ),
            "reviews": lambda: store.write_table(
                snap, "fact_reviews", old.fact_reviews.unionByName(build_fact_reviews(unseen))
            ),
        }
    )
    # staged only now, so the rebuild above read each row of this delivery once
    _stage(store, snap, raw)
    _record_deliveries(store, snap, snap, deliveries)
    store.publish(snap)
    return snap
