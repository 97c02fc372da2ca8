"""Alerts for unpaid orders across late rows, copies and restarts; all orders and payments are made up."""

from __future__ import annotations

import datetime as dt
import tempfile

from emporium.streaming.jobs import StreamPaths
from emporium.streaming.payment_alerts import ORDERED, PAID, unpaid_order_alerts

DAY = dt.datetime(2018, 1, 1)


def test_one_alert_for_each_order_not_paid_in_time(spark):
    work = tempfile.mkdtemp(prefix="run-")
    paths = StreamPaths(source=f"{work}/orders", checkpoint=f"{work}/checkpoint", output=f"{work}/alerts")

    def arrive(orders: list[tuple[str, float]], payments: list[tuple[str, float]]) -> list[str]:
        for folder, rows, schema in ((paths.source, orders, ORDERED), (f"{work}/payments", payments, PAID)):
            data = [(order, None if hour is None else DAY + dt.timedelta(hours=hour)) for order, hour in rows]
            spark.createDataFrame(data, schema).coalesce(1).write.mode("append").parquet(folder)
        alerts = unpaid_order_alerts(spark, paths, f"{work}/payments").collect()
        assert all(a.due_time - a.order_purchase_timestamp == dt.timedelta(days=1) for a in alerts)
        return sorted(a.order_id for a in alerts)

    orders = [("on the second", 0), ("too late", 0), ("ahead", 50), ("never", 1), ("never", 1), ("late row", 2), (None, 3), ("no time", None)]
    payments = [("on the second", 24), ("too late", 24 + 1 / 3600), ("ahead", 0), ("ahead", 0), ("unknown", 5), ("never", None)]
    assert arrive(orders, payments) == []
    assert arrive([("never", 1), ("next month", 24 * 29)], [("late row", 20), ("unknown", 24 * 29)]) == []
    assert arrive([("far", 24 * 400)], [("far", 24 * 400)]) == ["never", "next month", "too late"]
    assert arrive([("farther", 24 * 800)], [("farther", 24 * 800)]) == ["never", "next month", "too late"]
