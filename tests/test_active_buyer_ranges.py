from emporium.jobs import session_warehouse
from emporium.plans.active_buyer_ranges import add_months, range_active_buyers, stored_months
from emporium.session import new_work_dir
from tests.conftest import data_dir


def test_ranges_stay_near_the_exact_numbers_and_old_months_stay(spark):
    wh = session_warehouse(spark, data_dir("sf0.01"))
    rows = wh.fact_orders.join(wh.dim_customers, "customer_key").join(wh.dim_date, "date_key").selectExpr("trunc(full_date, 'month') m", "customer_unique_id p").distinct().collect()
    persons: dict = {}
    for r in rows:
        persons.setdefault(r.m, set()).add(r.p)
    path = f"{new_work_dir(spark, 'active-buyers-test')}/months"
    assert stored_months(spark, path).count() == 0
    add_months(wh, path)
    before = sorted(stored_months(spark, path).inputFiles())
    found = {(r.first_month, r.last_month): r.approx_buyers for r in range_active_buyers(stored_months(spark, path)).collect()}
    months = sorted(persons)
    assert set(found) == {(a, b) for a in months for b in months if a <= b}
    for (a, b), estimate in found.items():
        exact = len(set().union(*(persons[m] for m in months if a <= m <= b)))
        assert abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact), (a, b)
    add_months(wh, path)
    assert stored_months(spark, path).count() == len(months) and set(before) <= set(stored_months(spark, path).inputFiles())


def test_nearby_sellers_across_the_180th_meridian_and_the_pole(spark):
    from emporium.plans.geo import sellers_near_customers

    places = [("00001", 0.0, 179.9), ("00002", 0.0, -179.9), ("00003", 89.9, 0.0), ("00004", 89.9, 180.0), ("00005", 10.0, 10.0)]
    centroids = spark.createDataFrame(places, "zip_code_prefix string, lat double, lng double")
    customers = spark.createDataFrame([("00001",), ("00001",), ("00003",), ("99999",)], "customer_zip_code_prefix string")
    sellers = spark.createDataFrame([("a", "00002"), ("a", "00002"), ("b", "00004"), ("c", "00005"), ("d", "00001")], "seller_id string, seller_zip_code_prefix string")
    found = {(r[0], r[1]): round(r[2], 1) for r in sellers_near_customers(customers, sellers, centroids).collect()}
    assert found == {("00001", "a"): 22.2, ("00001", "d"): 0.0, ("00003", "b"): 22.2}
