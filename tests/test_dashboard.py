import pytest

from emporium.jobs import extracts
from emporium.plans import dashboard
from emporium.plans.dashboard import refresh_dashboard
from emporium.plans.reports import churn_risk_report
from emporium.plans.warehouse import open_warehouse
from emporium.session import new_work_dir
from emporium.sources.store import SnapshotStore, WarehouseStore
from tests.conftest import data_dir

AS_OF = "2018-10-17"


@pytest.fixture(scope="module")
def run(spark):
    work = new_work_dir(spark, "dashboard-test")
    stores = WarehouseStore(spark, f"{work}/warehouse"), SnapshotStore(spark, f"{work}/reports")
    raw = extracts(spark, data_dir("sf0.001"))
    return raw, *stores, refresh_dashboard(raw, *stores, as_of=AS_OF).collect()


def test_twelve_tables_of_one_load_and_date(spark, run):
    _, warehouse, reports, counts = run
    assert len({r.table_name for r in counts}) == len(counts) == 12
    stored = spark.read.parquet(reports.table_path(reports.current_snapshot(), "churn_risk_report"))
    expected = churn_risk_report(open_warehouse(warehouse), as_of=AS_OF)
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_a_second_run_replaces_and_a_stopped_run_shows_nothing(spark, run, monkeypatch):
    raw, warehouse, reports, counts = run
    before = reports.current_snapshot()

    def failing(wh, as_of):
        made = dashboard_reports(wh, as_of)
        return made | {"top_sellers": made["top_sellers"].selectExpr("raise_error('stopped') AS seller_id")}

    dashboard_reports = dashboard.dashboard_reports
    monkeypatch.setattr(dashboard, "dashboard_reports", failing)
    with pytest.raises(Exception, match="stopped"):
        refresh_dashboard(raw, warehouse, reports, as_of=AS_OF)
    assert reports.current_snapshot() == before
    monkeypatch.undo()
    again = refresh_dashboard(raw, warehouse, reports, as_of=AS_OF).collect()
    assert reports.current_snapshot() != before and sorted(again) == sorted(counts)
