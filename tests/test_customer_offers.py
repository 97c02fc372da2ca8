"""Recommendations, city names and review words on small made-up rows with answers worked out by hand."""

from pyspark.sql import functions as F

from emporium.plans.basket_recommendations import personal_product_recommendations, purchased_products
from emporium.plans.city_names import standard_city_names, with_standard_city
from emporium.plans.review_words import WORD


def test_recommendations_by_hand(spark):
    pairs = spark.createDataFrame([("a", "b", 5), ("a", "c", 5), ("b", "c", 2), ("c", "d", 9), ("e", "f", 3)], "product_a string, product_b string, together_orders bigint")
    bought = [("one", "a"), ("same", "a"), ("two", "a"), ("two", "b"), ("lone", "z"), ("full", "e"), ("full", "f")]
    purchases = spark.createDataFrame(bought, "customer_unique_id string, product_id string")
    found = sorted(map(tuple, personal_product_recommendations(purchases, pairs, limit=1).collect()))
    assert found == [("one", 1, "b", 5), ("same", 1, "b", 5), ("two", 1, "c", 7)]
    assert personal_product_recommendations(purchases.where("false"), pairs).count() == 0


def test_a_person_with_very_many_purchases(spark):
    """One person bought 6,000 products, each sold together with one other product."""
    products = spark.range(6000).select(F.format_string("product %032d", "id").alias("product_id"))
    pairs = products.select(F.col("product_id").alias("product_a"), F.concat(F.lit("with "), "product_id").alias("product_b"), F.lit(2).cast("bigint").alias("together_orders"))
    found = personal_product_recommendations(products.select(F.lit("one").alias("customer_unique_id"), "product_id"), pairs, limit=2)
    assert [tuple(r) for r in found.orderBy("position").collect()] == [("one", i + 1, f"with product {i:032d}", 2) for i in range(2)]
    shuffled = [node for node in found._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Aggregate" in node and "sum(" in node]
    assert shuffled and not any("products#" in node for node in shuffled)


def test_purchases_follow_every_person_of_a_customer_id(spark):
    orders = spark.createDataFrame([("o1", "c1"), ("o1", "c1"), ("o2", "gone")], "order_id string, customer_id string")
    items = spark.createDataFrame([("o1", "p"), ("o1", "p"), ("o2", "q"), ("o3", "r")], "order_id string, product_id string")
    customers = spark.createDataFrame([("c1", "x"), ("c1", "y"), ("c1", "x")], "customer_id string, customer_unique_id string")
    assert sorted(map(tuple, purchased_products(orders, items, customers).collect())) == [("x", "p"), ("y", "p")]


def test_city_names_by_hand(spark):
    """Marks set apart, blanks of every kind, ties, equal names in other states, and null states."""
    rows = [("SP", "São Paulo"), ("SP", "sao \t paulo "), ("SP", "Sa\u0303o Paulo"), ("SP", "sao paulo"), ("SP", "São-Paulo"), ("RJ", "SAO PAULO"), (None, "b"), (None, "B"), ("SP", None), ("SP", " ")]
    table = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "state string, city string, n int")
    names = standard_city_names([table.where("n < 3"), table.where("n >= 3")])
    found = {(r.state, r.city): r.standard_city for r in names.collect()}
    assert found == {**{r: "sao paulo" for r in rows[:4]}, rows[4]: "São-Paulo", rows[5]: "SAO PAULO", rows[6]: "B", rows[7]: "B", rows[9]: ""}
    twice = table.unionByName(table)
    changed = with_standard_city(twice, "city", "state", names)
    assert changed.columns == table.columns and sorted(r.n for r in changed.collect()) == sorted(2 * list(range(10)))
    assert {r.n: r.city for r in changed.collect()} == {i: found.get(r) for i, r in enumerate(rows)}


def test_words_of_any_script(spark):
    text = "Não GOSTEI!gostei_x2 निक é ٣٤ ́a 👎🏽"
    words = spark.createDataFrame([(text,)], "t string").select(F.regexp_extract_all(F.lower("t"), F.lit(WORD), F.lit(0))).first()[0]
    assert words == ["não", "gostei", "gostei", "x2", "निक", "é", "٣٤", "a"]
