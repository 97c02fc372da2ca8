"""One job per named query: each takes a session and the folder of raw extracts.

Jobs that report on the warehouse share one stored warehouse per session and
input folder: the first such job loads it (a full refresh into a snapshot
under the session's shared folder) and later jobs read the stored tables, as
a warehouse is loaded once and queried many times.
"""

from __future__ import annotations

import hashlib
import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.dedup import drop_duplicate_rows as _drop_duplicate_rows
from emporium.operators.keys import with_surrogate_key
from emporium.operators.profiling import table_preview as _table_preview
from emporium.operators.profiling import table_profile as _table_profile
from emporium.operators.profiling import value_counts
from emporium.operators.pairs import pair_counts
from emporium.plans import active_buyer_ranges, analytics, approximate, basket_recommendations, category_patterns, cleaning, city_names, geo, models, quality, recommendations, reports, review_words
from emporium.plans.dashboard import refresh_dashboard
from emporium.plans.warehouse import Warehouse, open_warehouse, refresh_warehouse
from emporium.schemas import ORDER_ITEMS
from emporium.streaming import jobs as streaming
from emporium.session import new_work_dir, run_concurrently, shared_dir
from emporium.sources.extracts import RawExtracts, read_extracts
from emporium.sources.store import SnapshotStore, WarehouseStore

_LOCK = threading.Lock()
_WAREHOUSES: dict[tuple[str, str], Warehouse] = {}
_EXTRACTS: dict[tuple[str, str], RawExtracts] = {}


def extracts(spark: SparkSession, raw_dir: str) -> RawExtracts:
    """The raw extracts under ``raw_dir``, conformed to their schemas.

    A delivery folder does not change once written, so each session opens
    it once.
    """
    key = (spark.sparkContext.applicationId, os.path.abspath(raw_dir))
    with _LOCK:
        if key not in _EXTRACTS:
            _EXTRACTS[key] = read_extracts(spark, raw_dir)
        return _EXTRACTS[key]


def session_store(spark: SparkSession, raw_dir: str) -> WarehouseStore:
    """The warehouse store this session keeps for ``raw_dir``."""
    tag = hashlib.sha1(os.path.abspath(raw_dir).encode()).hexdigest()[:12]
    app = spark.sparkContext.applicationId or "app"
    return WarehouseStore(spark, f"{shared_dir(spark)}/emporium/{app}/warehouse-{tag}")


def session_warehouse(spark: SparkSession, raw_dir: str) -> Warehouse:
    """The stored warehouse of ``raw_dir``, loaded on first use in this session."""
    key = (spark.sparkContext.applicationId, os.path.abspath(raw_dir))
    with _LOCK:
        if key not in _WAREHOUSES:
            store = session_store(spark, raw_dir)
            if store.current_snapshot() is None:
                refresh_warehouse(read_extracts(spark, raw_dir), store)
            _WAREHOUSES[key] = open_warehouse(store)
        return _WAREHOUSES[key]


# -- cleaning and warehouse tables ------------------------------------------
def translate_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = extracts(spark, raw_dir)
    return cleaning.translate_categories(raw.products, raw.category_translation)


def fill_unknown_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = extracts(spark, raw_dir)
    return cleaning.fill_unknown_categories(cleaning.translate_categories(raw.products, raw.category_translation))


def drop_duplicate_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _drop_duplicate_rows(extracts(spark, raw_dir).order_reviews)


def parse_order_timestamps(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cleaning.parse_order_timestamps(extracts(spark, raw_dir).order_headers)


def parse_review_timestamps(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cleaning.parse_review_timestamps(extracts(spark, raw_dir).order_reviews)


def surrogate_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return with_surrogate_key(_drop_duplicate_rows(extracts(spark, raw_dir).sellers), "seller_key")


def dim_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    return session_warehouse(spark, raw_dir).dim_date


def dim_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return session_warehouse(spark, raw_dir).dim_customers


def dim_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return session_warehouse(spark, raw_dir).dim_products


def dim_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return session_warehouse(spark, raw_dir).dim_sellers


def fact_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return session_warehouse(spark, raw_dir).fact_orders


def fact_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return session_warehouse(spark, raw_dir).fact_payments


def fact_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    return session_warehouse(spark, raw_dir).fact_reviews


# -- store operations -------------------------------------------------------
def warehouse_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Refresh a new store twice; the second refresh replaces the first."""
    store = WarehouseStore(spark, new_work_dir(spark, "warehouse"))
    raw = extracts(spark, raw_dir)
    refresh_warehouse(raw, store)
    refresh_warehouse(raw, store)
    return store.row_counts()


def warehouse_append(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Append the built tables twice (the second time with reversed columns) to an empty store."""
    store = WarehouseStore(spark, new_work_dir(spark, "warehouse"))
    store.create_empty()
    built = session_warehouse(spark, raw_dir)
    run_concurrently({name: (lambda n=name, d=df: store.append_table(n, d)) for name, df in built.tables().items()})
    run_concurrently(
        {
            name: (lambda n=name, d=df: store.append_table(n, d.select(*reversed(d.columns))))
            for name, df in built.tables().items()
        }
    )
    return store.row_counts()


def warehouse_scan(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The seller key map as stored: ``seller_key`` and ``seller_id`` of dim_sellers."""
    session_warehouse(spark, raw_dir)
    return session_store(spark, raw_dir).read_table("dim_sellers", ["seller_key", "seller_id"])


# -- profiling ----------------------------------------------------------------
def order_status_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return value_counts(extracts(spark, raw_dir).order_headers, "order_status")


def table_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _table_profile(extracts(spark, raw_dir).order_headers)


def table_preview(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _table_preview(session_warehouse(spark, raw_dir).dim_date, 5, ["full_date"])


# -- reports ------------------------------------------------------------------
def monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.monthly_revenue(session_warehouse(spark, raw_dir))


def revenue_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.revenue_by_category(session_warehouse(spark, raw_dir))


def top_revenue_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.top_revenue_days(session_warehouse(spark, raw_dir))


def top_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.top_customers(session_warehouse(spark, raw_dir))


def customer_rfm(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.customer_rfm(session_warehouse(spark, raw_dir))


def churn_risk_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.churn_risk_report(session_warehouse(spark, raw_dir))


def best_selling_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.best_selling_products(session_warehouse(spark, raw_dir))


def category_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.category_performance(session_warehouse(spark, raw_dir))


def top_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.top_sellers(session_warehouse(spark, raw_dir))


# -- recommendations ----------------------------------------------------------
def churn_risk_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return recommendations.churn_risk_customers(session_warehouse(spark, raw_dir))


def top_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return recommendations.top_products(session_warehouse(spark, raw_dir))


def low_rated_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    return recommendations.low_rated_categories(session_warehouse(spark, raw_dir))


def churn_risk_all(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The full campaign list, written as a table and read back."""
    path = new_work_dir(spark, "churn-campaign")
    recommendations.churn_risk_all(session_warehouse(spark, raw_dir)).write.parquet(path)
    return spark.read.parquet(path).orderBy(*reports.churn_order())


def recommendations_entry(spark: SparkSession, raw_dir: str) -> DataFrame:
    return recommendations.recommendations_report(session_warehouse(spark, raw_dir))


def personal_product_recommendations(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = extracts(spark, raw_dir)
    bought = basket_recommendations.purchased_products(raw.order_headers, raw.order_items, raw.customers)
    return basket_recommendations.personal_product_recommendations(bought, product_pair_counts(spark, raw_dir))


def dashboard_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reload the warehouse, store the twelve report tables and count their rows."""
    work = new_work_dir(spark, "dashboard")
    return refresh_dashboard(extracts(spark, raw_dir), WarehouseStore(spark, f"{work}/warehouse"), SnapshotStore(spark, f"{work}/reports"))


# -- analytics ----------------------------------------------------------------
def _orders_parsed(spark: SparkSession, raw_dir: str) -> DataFrame:
    return cleaning.parse_order_timestamps(extracts(spark, raw_dir).order_headers)


def cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.cohort_retention(session_warehouse(spark, raw_dir))


def declining_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.declining_categories(session_warehouse(spark, raw_dir))


def category_month_over_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.category_month_over_month(session_warehouse(spark, raw_dir))


def revenue_running_total(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.revenue_running_total(session_warehouse(spark, raw_dir))


def revenue_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.revenue_rollup(session_warehouse(spark, raw_dir))


def revenue_by_customer_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.revenue_by_customer_state(session_warehouse(spark, raw_dir))


def state_to_state_flows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.state_to_state_flows(session_warehouse(spark, raw_dir))


def top_products_per_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.top_products_per_category(session_warehouse(spark, raw_dir))


def seller_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.seller_scorecard(session_warehouse(spark, raw_dir), _orders_parsed(spark, raw_dir))


def seller_delivery_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.seller_delivery_performance(_orders_parsed(spark, raw_dir), extracts(spark, raw_dir).order_items)


def repeat_purchase_interval(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Also stores the distribution of all intervals, as table ``interval_distribution``, in a new work folder."""
    found = analytics.repeat_purchase_interval(_orders_parsed(spark, raw_dir), extracts(spark, raw_dir).customers)
    analytics.interval_distribution(found).write.parquet(f"{new_work_dir(spark, 'repeat-purchases')}/interval_distribution")
    return found


def next_category_patterns(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = extracts(spark, raw_dir)
    bought = category_patterns.purchased_categories(
        _orders_parsed(spark, raw_dir), raw.order_items, raw.customers, session_warehouse(spark, raw_dir).dim_products
    )
    return category_patterns.next_category_patterns(bought.checkpoint(eager=True))


def category_price_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.category_price_trend(session_warehouse(spark, raw_dir))


def monthly_active_buyers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.monthly_active_buyers(session_warehouse(spark, raw_dir))


def seller_revenue_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.seller_revenue_share(session_warehouse(spark, raw_dir))


def customer_rfm_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.customer_rfm_scores(session_warehouse(spark, raw_dir))


def review_score_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.review_score_distribution(
        session_warehouse(spark, raw_dir), extracts(spark, raw_dir).order_reviews
    )


def delivery_delay_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.delivery_delay_by_state(_orders_parsed(spark, raw_dir), extracts(spark, raw_dir).customers)


def review_response_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.review_response_times(extracts(spark, raw_dir).order_reviews)


def payment_type_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.payment_type_summary(session_warehouse(spark, raw_dir))


def order_size_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = extracts(spark, raw_dir)
    return analytics.order_size_distribution(raw.order_headers, raw.order_items)


def purchase_weekday_hour(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.purchase_weekday_hour(_orders_parsed(spark, raw_dir))


def multi_state_persons(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.multi_state_persons(extracts(spark, raw_dir).customers)


def product_pair_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Co-purchased product pairs in at least two orders."""
    raw = extracts(spark, raw_dir)
    known = raw.order_headers.select("order_id").distinct()
    incidences = raw.order_items.join(known, "order_id", "left_semi").select("order_id", "product_id")
    return pair_counts(incidences, "order_id", "product_id", min_support=2).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("together").alias("together_orders"),
        F.col("count_a").alias("orders_a"),
        F.col("count_b").alias("orders_b"),
    )


def low_review_words(spark: SparkSession, raw_dir: str) -> DataFrame:
    return review_words.low_review_words(session_warehouse(spark, raw_dir), extracts(spark, raw_dir).order_reviews)


# -- geography ------------------------------------------------------------------
def standard_city_names(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The standard name of every spelling; the three extracts are also stored with standard names in a new work folder."""
    raw, work = extracts(spark, raw_dir), new_work_dir(spark, "standard-cities")
    places = {"customers": "customer", "sellers": "seller", "geolocation": "geolocation"}
    tables = {name: getattr(raw, name) for name in places}
    columns = {name: (f"{prefix}_city", f"{prefix}_state") for name, prefix in places.items()}
    found = city_names.standard_city_names([t.select(t[columns[n][0]].alias("city"), t[columns[n][1]].alias("state")) for n, t in tables.items()])
    found.write.parquet(f"{work}/names")
    names = spark.read.parquet(f"{work}/names")
    run_concurrently({n: (lambda n=n, t=t: city_names.with_standard_city(t, *columns[n], names).write.parquet(f"{work}/{n}")) for n, t in tables.items()})
    return names


def zip_prefix_centroids(spark: SparkSession, raw_dir: str) -> DataFrame:
    return geo.zip_prefix_centroids(extracts(spark, raw_dir).geolocation)


def order_line_distance(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = extracts(spark, raw_dir)
    return geo.order_line_distance(
        raw.order_headers, raw.order_items, raw.customers, raw.sellers, geo.zip_prefix_centroids(raw.geolocation)
    )


def freight_by_distance_band(spark: SparkSession, raw_dir: str) -> DataFrame:
    return geo.freight_by_distance_band(order_line_distance(spark, raw_dir))


def sellers_near_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = extracts(spark, raw_dir)
    return geo.sellers_near_customers(raw.customers, raw.sellers, geo.zip_prefix_centroids(raw.geolocation))


# -- approximate ----------------------------------------------------------------
def range_active_buyers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store one summary per month in a new work folder, then answer every run of months from them."""
    path = f"{new_work_dir(spark, 'active-buyers')}/months"
    active_buyer_ranges.add_months(session_warehouse(spark, raw_dir), path)
    return active_buyer_ranges.range_active_buyers(active_buyer_ranges.stored_months(spark, path))


def approx_monthly_active_buyers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approximate.approx_monthly_active_buyers(session_warehouse(spark, raw_dir))


def approx_price_quantiles_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approximate.approx_price_quantiles_by_category(session_warehouse(spark, raw_dir))


def approx_delivery_days_median_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approximate.approx_delivery_days_median_by_state(
        _orders_parsed(spark, raw_dir), extracts(spark, raw_dir).customers
    )


def approx_column_cardinality(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approximate.approx_column_cardinality(extracts(spark, raw_dir))


def heavy_hitter_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approximate.heavy_hitter_sellers(extracts(spark, raw_dir).order_items)


# -- data quality ---------------------------------------------------------------
def order_payment_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.order_payment_reconciliation(extracts(spark, raw_dir))


def referential_integrity_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.referential_integrity_report(extracts(spark, raw_dir))


def duplicate_row_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.duplicate_row_report(extracts(spark, raw_dir))


def raw_extract_validation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Validate every extract; good rows and the quarantine go to a new work folder."""
    work = new_work_dir(spark, "validation")
    return quality.validate_extracts(extracts(spark, raw_dir), f"{work}/passed", f"{work}/quarantine")


class StopRequested(RuntimeError):
    """Raised from a progress callback to stop a refresh part way."""


def warehouse_refresh_restart(spark: SparkSession, raw_dir: str) -> DataFrame:
    """A refresh stopped after three tables, then rerun; the end state equals one refresh.

    While stopped, the store still serves the earlier complete load.
    """
    store = WarehouseStore(spark, new_work_dir(spark, "warehouse"))
    raw = extracts(spark, raw_dir)
    refresh_warehouse(raw, store)
    earlier = store.current_snapshot()
    written: list[str] = []

    def stop_after_three(table: str) -> None:
        written.append(table)
        if len(written) == 3:
            raise StopRequested(f"stopped after {written}")

    try:
        refresh_warehouse(raw, store, on_table_written=stop_after_three)
    except StopRequested:
        pass
    if store.current_snapshot() != earlier:
        raise RuntimeError("a stopped refresh must not publish")
    refresh_warehouse(raw, store)
    return store.row_counts()


# -- streaming ------------------------------------------------------------------
def _extract_stream(spark: SparkSession, raw_dir: str, name: str, purpose: str) -> streaming.StreamPaths:
    """Stream paths where the extract file itself is the one arriving file."""
    work = new_work_dir(spark, purpose)
    base = raw_dir.rstrip("/")
    return streaming.StreamPaths(
        source=f"{base}/{name}.par[q]uet", checkpoint=f"{work}/checkpoint", output=f"{work}/output", base_path=base
    )


def order_status_stream_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return streaming.order_status_counts_stream(spark, _extract_stream(spark, raw_dir, "order_headers", "status-stream"))


def daily_revenue_stream(spark: SparkSession, raw_dir: str) -> DataFrame:
    return streaming.daily_revenue_stream(
        spark,
        _extract_stream(spark, raw_dir, "order_items", "daily-revenue-stream"),
        extracts(spark, raw_dir).order_headers,
        ORDER_ITEMS,
    )


def order_stream_dedup(spark: SparkSession, raw_dir: str) -> DataFrame:
    return streaming.order_stream_dedup(spark, _extract_stream(spark, raw_dir, "order_headers", "order-dedup-stream"))


def windowed_order_counts_watermark(spark: SparkSession, raw_dir: str) -> DataFrame:
    return streaming.windowed_order_counts(spark, _extract_stream(spark, raw_dir, "order_headers", "order-window-stream"))


def order_items_stream_ingest(spark: SparkSession, raw_dir: str) -> DataFrame:
    return streaming.ingest_stream(spark, _extract_stream(spark, raw_dir, "order_items", "items-ingest-stream"), ORDER_ITEMS)


# -- models ---------------------------------------------------------------------
def review_score_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    return models.review_score_model(extracts(spark, raw_dir), new_work_dir(spark, "models"))


def delivery_days_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    return models.delivery_days_model(extracts(spark, raw_dir), new_work_dir(spark, "models"))


def rfm_kmeans_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return models.rfm_kmeans_segments(session_warehouse(spark, raw_dir), new_work_dir(spark, "models"))


def churn_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    return models.churn_model(session_warehouse(spark, raw_dir), new_work_dir(spark, "models"))


def category_revenue_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    return models.category_revenue_forecast(session_warehouse(spark, raw_dir))
