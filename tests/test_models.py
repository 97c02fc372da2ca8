"""Held-out quality of the learned models, on the largest extracts."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from emporium import jobs
from emporium.functions import seconds_between
from emporium.plans import models
from emporium.plans.cleaning import parse_order_timestamps
from tests.conftest import data_dir

FOLDER = "sf0.1"


@pytest.fixture(scope="module")
def raw(spark):
    return jobs.extracts(spark, data_dir(FOLDER))


def test_review_score_model_auc(spark, raw):
    scored = models.review_score_model(raw, tempfile.mkdtemp(prefix="run-"))
    labels = raw.order_reviews.distinct().where(F.col("review_score").isNotNull()).select(
        "review_id", "order_id", (F.col("review_score") <= 2).cast("double").alias("label")
    )
    joined = scored.join(labels, ["review_id", "order_id"])
    assert joined.count() == scored.count() >= 2000
    assert scored.where(~models.is_held_out()).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_low", labelCol="label", metricName="areaUnderROC").evaluate(joined)
    assert auc >= 0.62, auc


def test_delivery_days_model_beats_the_mean(spark, raw):
    predicted = models.delivery_days_model(raw, tempfile.mkdtemp(prefix="run-"))
    orders = parse_order_timestamps(raw.order_headers).distinct().where(
        F.col("order_purchase_timestamp").isNotNull() & F.col("order_delivered_customer_date").isNotNull()
    )
    truth = orders.select(
        "order_id",
        (seconds_between("order_purchase_timestamp", "order_delivered_customer_date") / 86400.0).alias("days"),
    )
    mean_train = truth.where(~models.is_held_out()).agg(F.avg("days")).first()[0]
    held = truth.where(models.is_held_out()).join(predicted, "order_id")
    assert held.count() == predicted.count() >= 2000
    m = held.agg(
        F.sqrt(F.avg((F.col("days") - F.col("predicted_days")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.col("days") - F.lit(mean_train)) ** 2)).alias("mean"),
    ).first()
    assert m.model <= 0.92 * m["mean"], (m.model, m["mean"])


def test_segments_and_churn_cover_every_person(spark):
    wh = jobs.session_warehouse(spark, data_dir("sf0.01"))
    dated = wh.fact_orders.where(F.col("date_key").isNotNull()).select("customer_key").distinct()
    persons = wh.dim_customers.join(dated, "customer_key").select("customer_unique_id").distinct().count()
    seg = models.rfm_kmeans_segments(wh, tempfile.mkdtemp(prefix="run-"))
    assert seg.count() == persons and seg.select("segment").distinct().count() == 5
    churn = models.churn_model(wh, tempfile.mkdtemp(prefix="run-"))
    assert churn.count() == persons
    assert churn.where((F.col("p_churn") < 0) | (F.col("p_churn") > 1)).count() == 0


def test_forecast_flags_a_falling_series(spark):
    wh = jobs.session_warehouse(spark, data_dir("sf0.01"))
    out = models.category_revenue_forecast(wh)
    assert out.select("category").distinct().count() * 3 == out.count()
    assert out.where(F.col("declining") != (F.col("monthly_trend") < 0)).count() == 0


def test_purchase_histories_hold_both_spans_from_one_pass(spark):
    rows = spark.createDataFrame(
        [("p", "a", "2018-01-01", 10.0), ("p", "a", "2018-01-01", 5.0), ("p", "b", "2018-03-01", None), ("q", "c", "2018-03-02", 7.0), ("r", None, "2018-01-11", 1.0)],
        "customer_unique_id string, order_id string, day string, cost double",
    ).selectExpr("customer_unique_id", "order_id", "date(day) as full_date", "cast(cost as decimal(12,2)) as price", "cast(1 as decimal(12,2)) as freight_value")
    cutoff, end = F.lit("2018-01-31").cast("date"), F.lit("2018-03-02").cast("date")
    found = {r[0]: (r.before and tuple(r.before), tuple(r.whole), r.label) for r in models.purchase_histories(rows, cutoff, end).collect()}
    assert found == {
        "p": ((30.0, 30.0, 1.0, 17.0, 2.0), (1.0, 60.0, 2.0, 17.0, 3.0), 0.0),
        "q": (None, (0.0, 0.0, 1.0, 8.0, 1.0), 0.0),
        "r": ((20.0, 20.0, 0.0, 2.0, 1.0), (50.0, 50.0, 0.0, 2.0, 1.0), 1.0),
    }
