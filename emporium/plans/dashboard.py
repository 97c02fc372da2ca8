"""The regular reporting run: one warehouse load, then every report stored for the dashboard."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from emporium.plans import recommendations, reports
from emporium.plans.warehouse import Warehouse, refresh_warehouse
from emporium.session import run_concurrently
from emporium.sources.extracts import RawExtracts
from emporium.sources.store import SnapshotStore, WarehouseStore


def dashboard_reports(wh: Warehouse, as_of: dt.date | str) -> dict[str, DataFrame]:
    """Every report and recommendation list by table name, all as of one date."""
    return {
        "monthly_revenue": reports.monthly_revenue(wh),
        "revenue_by_category": reports.revenue_by_category(wh),
        "top_revenue_days": reports.top_revenue_days(wh),
        "top_customers": reports.top_customers(wh),
        "customer_rfm": reports.customer_rfm(wh, as_of=as_of),
        "churn_risk_report": reports.churn_risk_report(wh, as_of=as_of),
        "best_selling_products": reports.best_selling_products(wh),
        "category_performance": reports.category_performance(wh),
        "top_sellers": reports.top_sellers(wh),
        "churn_risk_customers": recommendations.churn_risk_customers(wh, as_of=as_of),
        "top_products": recommendations.top_products(wh),
        "low_rated_categories": recommendations.low_rated_categories(wh),
    }


def refresh_dashboard(raw: RawExtracts, warehouse: WarehouseStore, dashboard: SnapshotStore, as_of: dt.date | str | None = None) -> DataFrame:
    """Reload the warehouse, store all reports from that load, and publish them together.

    ``as_of`` stands for today in every report; by default it is taken once, from
    the session. Readers of ``dashboard`` see the earlier tables until all new
    ones are written, and then only new ones: a run that stops on the way
    publishes none, and a repeated run replaces rows instead of adding them.
    Returns the rows of each stored table (table_name, row_count).
    """
    today = as_of or dashboard.spark.sql("SELECT current_date()").first()[0]
    tables = dashboard_reports(refresh_warehouse(raw, warehouse), today)
    snapshot = dashboard.begin_snapshot()
    run_concurrently({name: (lambda n=name, t=table: t.write.parquet(dashboard.table_path(snapshot, n))) for name, table in tables.items()})
    dashboard.publish(snapshot)
    return dashboard.count_rows(tables, snapshot)
