"""Learned models on the order data, trained and scored with Spark ML.

Feature tables are built with DataFrame aggregations (one row per order or
per person), so training data never passes through the driver. Each is
checkpointed to the shared folder before fitting, because every fitting
stage would otherwise re-run its joins. The fitted models are small and are
saved under a caller-given folder.

Evaluation splits are by order id: orders whose id ends in hex digit 0, 1 or
2 are held out and never reach ``fit``.
"""

from __future__ import annotations

import calendar
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions import great_circle_km, seconds_between
from emporium.plans.cleaning import parse_order_timestamps
from emporium.plans.geo import zip_prefix_centroids
from emporium.plans.reports import rfm_values
from emporium.plans.warehouse import Warehouse
from emporium.sources.extracts import RawExtracts

HELD_OUT_LAST_DIGITS = ("0", "1", "2")
SEED = 42


def is_held_out(order_id: str = "order_id"):
    return F.substring(F.col(order_id), -1, 1).isin(*HELD_OUT_LAST_DIGITS)


def _days_between(start: str, end: str):
    return seconds_between(start, end).cast("double") / F.lit(86400.0)


def _distinct_orders(raw: RawExtracts) -> DataFrame:
    return parse_order_timestamps(raw.order_headers).distinct()


def order_line_features(raw: RawExtracts) -> DataFrame:
    """Per order: what its lines say at purchase time (counts, money, weight, distance)."""
    lines = raw.order_items.distinct()
    products = raw.products.groupBy("product_id").agg(
        F.avg("product_weight_g").alias("_weight"), F.avg("product_photos_qty").alias("_photos")
    )
    sellers = raw.sellers.select("seller_id", "seller_zip_code_prefix", "seller_state").dropDuplicates(["seller_id"])
    centroids = zip_prefix_centroids(raw.geolocation) if raw.geolocation is not None else None
    enriched = lines.join(products, "product_id", "left").join(sellers, "seller_id", "left")
    if centroids is not None:
        enriched = enriched.join(
            centroids.select(
                F.col("zip_code_prefix").alias("seller_zip_code_prefix"),
                F.col("lat").alias("_slat"),
                F.col("lng").alias("_slng"),
            ),
            "seller_zip_code_prefix",
            "left",
        )
    else:
        enriched = enriched.withColumn("_slat", F.lit(None).cast("double")).withColumn("_slng", F.lit(None).cast("double"))
    return enriched.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("seller_id").alias("n_sellers"),
        F.countDistinct("product_id").alias("n_products"),
        F.sum("price").cast("double").alias("total_price"),
        F.sum("freight_value").cast("double").alias("total_freight"),
        F.sum("_weight").alias("total_weight"),
        F.avg("_photos").alias("avg_photos"),
        F.avg("_slat").alias("_seller_lat"),
        F.avg("_slng").alias("_seller_lng"),
        F.first("seller_state", ignorenulls=True).alias("seller_state"),
    )


def order_customer_features(raw: RawExtracts) -> DataFrame:
    """Per customer id: state and coordinates of its zip prefix."""
    customers = raw.customers.dropDuplicates(["customer_id"]).select(
        "customer_id", "customer_zip_code_prefix", "customer_state"
    )
    if raw.geolocation is None:
        return customers.withColumn("_clat", F.lit(None).cast("double")).withColumn("_clng", F.lit(None).cast("double"))
    centroids = zip_prefix_centroids(raw.geolocation).select(
        F.col("zip_code_prefix").alias("customer_zip_code_prefix"), F.col("lat").alias("_clat"), F.col("lng").alias("_clng")
    )
    return customers.join(centroids, "customer_zip_code_prefix", "left")


def purchase_time_features(raw: RawExtracts) -> DataFrame:
    """One row per order with everything known when it was placed; time features are null without a purchase time."""
    orders = _distinct_orders(raw)
    feats = (
        orders.join(order_line_features(raw), "order_id", "left")
        .join(order_customer_features(raw), "customer_id", "left")
        .withColumn("estimated_days", _days_between("order_purchase_timestamp", "order_estimated_delivery_date"))
        .withColumn("purchase_month", F.month("order_purchase_timestamp").cast("double"))
        .withColumn("purchase_weekday", F.weekday("order_purchase_timestamp").cast("double"))
        .withColumn("purchase_hour", F.hour("order_purchase_timestamp").cast("double"))
        .withColumn("distance_km", great_circle_km(F.col("_clat"), F.col("_clng"), F.col("_seller_lat"), F.col("_seller_lng")))
        .withColumn("same_state", (F.col("customer_state") == F.col("seller_state")).cast("double"))
    )
    return feats


NUMERIC_AT_PURCHASE = [
    "estimated_days", "purchase_month", "purchase_weekday", "purchase_hour", "n_lines", "n_sellers", "n_products",
    "total_price", "total_freight", "total_weight", "avg_photos", "distance_km", "same_state",
]


def _assemble(numeric: list[str], categorical: list[str]) -> list:
    """Imputation-free stages: nulls become 0 plus a missing flag, categories one-hot."""
    stages = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_vec", handleInvalid="keep"))
    inputs = [f"{c}_filled" for c in numeric] + [f"{c}_missing" for c in numeric] + [f"{c}_vec" for c in categorical]
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features"))
    return stages


def _fill_numeric(df: DataFrame, numeric: list[str]) -> DataFrame:
    return df.withColumns(
        {
            **{f"{c}_filled": F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in numeric},
            **{f"{c}_missing": F.col(c).isNull().cast("double") for c in numeric},
        }
    )


# -- delivery time -----------------------------------------------------------------
def delivery_days_model(raw: RawExtracts, model_dir: str) -> DataFrame:
    """Predict purchase-to-delivery days from what is known at purchase.

    Examples are distinct delivered orders; a gradient-boosted tree model is
    fitted on the orders that are not held out and saved; held-out orders get
    ``predicted_days``.
    """
    examples = (
        purchase_time_features(raw)
        .where(F.col("order_purchase_timestamp").isNotNull() & F.col("order_delivered_customer_date").isNotNull())
        .withColumn("label", _days_between("order_purchase_timestamp", "order_delivered_customer_date"))
    )
    examples = _fill_numeric(examples, NUMERIC_AT_PURCHASE).checkpoint(eager=True)
    pipeline = Pipeline(
        stages=_assemble(NUMERIC_AT_PURCHASE, ["customer_state", "seller_state"])
        + [GBTRegressor(featuresCol="features", labelCol="label", maxIter=40, maxDepth=5, seed=SEED)]
    )
    model = pipeline.fit(examples.where(~is_held_out()))
    model.write().save(f"{model_dir}/delivery_days")
    return model.transform(examples.where(is_held_out())).select(
        "order_id", F.col("prediction").alias("predicted_days")
    )


# -- low review scores ---------------------------------------------------------------
def review_score_model(raw: RawExtracts, model_dir: str) -> DataFrame:
    """Predict whether an order's review is low (score 1 or 2).

    Features describe the order, its delivery (delays, non-delivery, status),
    lines, products, sellers and customer location; reviews supply only the
    label. A logistic regression is fitted on non-held-out orders and saved.
    """
    reviews = raw.order_reviews.distinct().where(F.col("review_score").isNotNull())
    known = purchase_time_features(raw).withColumns(
        {
            "delivered": F.col("order_delivered_customer_date").isNotNull().cast("double"),
            "delivery_days": _days_between("order_purchase_timestamp", "order_delivered_customer_date"),
            "days_late": _days_between("order_estimated_delivery_date", "order_delivered_customer_date"),
            "is_late": (F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")).cast(
                "double"
            ),
            "carrier_days": _days_between("order_purchase_timestamp", "order_delivered_carrier_date"),
        }
    )
    numeric = NUMERIC_AT_PURCHASE + ["delivered", "delivery_days", "days_late", "is_late", "carrier_days"]
    orders = _fill_numeric(known, numeric).dropDuplicates(["order_id"])
    examples = (
        reviews.select("review_id", "order_id", (F.col("review_score") <= 2).cast("double").alias("label"))
        .join(orders, "order_id")
        .checkpoint(eager=True)
    )
    pipeline = Pipeline(
        stages=_assemble(numeric, ["order_status", "customer_state"])
        + [
            StandardScaler(inputCol="features", outputCol="scaled"),
            LogisticRegression(featuresCol="scaled", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(examples.where(~is_held_out()))
    model.write().save(f"{model_dir}/review_score")
    return model.transform(examples.where(is_held_out())).select(
        "review_id", "order_id", vector_to_array("probability")[1].alias("p_low")
    )


# -- behavioural segments -------------------------------------------------------------
def rfm_kmeans_segments(wh: Warehouse, model_dir: str, k: int = 5, as_of=None) -> DataFrame:
    """Cluster persons by log-scaled recency, frequency and monetary value with k-means.

    Returns every person with their raw values, segment and the segment's
    mean values, so segments can be named by the people who read them.
    """
    persons = rfm_values(wh, as_of).withColumns(
        {
            "_r": F.log1p(F.col("days_since_last_purchase").cast("double")),
            "_f": F.log1p(F.col("frequency").cast("double")),
            "_m": F.log1p(F.coalesce(F.col("monetary"), F.lit(0.0))),
        }
    ).checkpoint(eager=True)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=SEED, maxIter=30),
        ]
    )
    model = pipeline.fit(persons)
    model.write().save(f"{model_dir}/rfm_kmeans")
    scored = model.transform(persons).select(
        "customer_unique_id", "days_since_last_purchase", "frequency", "monetary", F.col("segment").cast("int")
    )
    profile = scored.groupBy("segment").agg(
        F.count(F.lit(1)).alias("segment_persons"),
        F.avg("days_since_last_purchase").alias("segment_avg_days"),
        F.avg("frequency").alias("segment_avg_frequency"),
        F.avg("monetary").alias("segment_avg_monetary"),
    )
    return scored.join(F.broadcast(profile), "segment")


# -- churn -----------------------------------------------------------------------------
def purchase_histories(rows: DataFrame, cutoff: Column, end: Column) -> DataFrame:
    """Per person: the history up to ``cutoff`` (null without one), the whole one up to ``end``, and label 0 for those who bought in between.

    Both come from one pass, which first brings the lines of an order together.
    """
    orders = rows.groupBy("customer_unique_id", "order_id").agg(
        *[
            column.alias(f"{part}_{name}")
            for part, when in (("before", F.col("full_date") <= cutoff), ("whole", F.lit(True)))
            for name, column in {
                "first": F.min(F.when(when, F.col("full_date"))),
                "last": F.max(F.when(when, F.col("full_date"))),
                "value": F.sum(F.when(when, F.col("price") + F.col("freight_value"))),
                "lines": F.count(F.when(when, F.lit(1))),
            }.items()
        ]
    )

    def history(part: str, upto: Column) -> Column:
        first, last, value, lines = (F.col(f"{part}_{name}") for name in ("first", "last", "value", "lines"))
        return F.when(
            F.max(last).isNotNull(),
            F.struct(
                F.datediff(upto, F.max(last)).cast("double").alias("recency_days"),
                F.datediff(upto, F.min(first)).cast("double").alias("tenure_days"),
                F.count(F.when(last.isNotNull(), F.col("order_id"))).cast("double").alias("frequency"),
                F.coalesce(F.sum(value), F.lit(0)).cast("double").alias("monetary"),
                F.sum(lines).cast("double").alias("lines"),
            ),
        )

    return orders.groupBy("customer_unique_id").agg(
        history("before", cutoff).alias("before"),
        history("whole", end).alias("whole"),
        F.when(F.max("whole_last") > cutoff, 0.0).otherwise(1.0).alias("label"),
    )


def churn_model(wh: Warehouse, model_dir: str, horizon_days: int = 180) -> DataFrame:
    """Probability that a person does not buy again within ``horizon_days``.

    Training looks back from a cutoff ``horizon_days`` before the latest
    purchase date in the data: features are each person's history up to the
    cutoff, the label is whether they bought after it. The fitted model then
    scores every person on their full history.
    """
    dated = wh.fact_orders.join(wh.dates(), "date_key")
    end = dated.where(F.col("customer_key").isNotNull()).agg(F.max("full_date")).first()[0]
    persons = purchase_histories(dated.join(wh.dim_customers, "customer_key"), F.date_sub(F.lit(end), horizon_days), F.lit(end))
    persons = persons.checkpoint(eager=True)
    train = persons.where(F.col("before").isNotNull()).select("customer_unique_id", "before.*", "label")
    feats = ["recency_days", "tenure_days", "frequency", "monetary", "lines"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=feats, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    model.write().save(f"{model_dir}/churn")
    return model.transform(persons.select("customer_unique_id", "whole.*")).select(
        "customer_unique_id",
        F.col("recency_days").cast("int").alias("days_since_last_purchase"),
        F.col("frequency").cast("bigint").alias("frequency"),
        "monetary",
        vector_to_array("probability")[1].alias("p_churn"),
    )


# -- category revenue forecast ------------------------------------------------------------
def category_revenue_forecast(wh: Warehouse, horizon_months: int = 3, history_months: int = 12) -> DataFrame:
    """Linear-trend forecast of the next months' revenue per category.

    Each category's monthly revenue (without freight, priced lines) over the
    last ``history_months`` full months of the data, missing months counted as 0,
    is fitted by least squares from sums (one aggregation per category, no
    model object); the trend is projected ``horizon_months`` ahead and a
    negative slope flags the category as declining. The last month counts
    only if the data reaches its last day.
    """
    monthly = (
        wh.fact_orders.where(F.col("price").isNotNull())
        .join(wh.dim_products, "product_key")
        .join(wh.dates(), "date_key")
        .groupBy(F.col("product_category_name_english").alias("category"), (F.col("year") * 12 + F.col("month") - 1).alias("m"))
        .agg(F.sum("price").cast("double").alias("revenue"), F.max("date_key").alias("last_day"))
    )
    last, day = monthly.agg(F.max("m"), F.max("last_day")).first()
    if last is None:
        last = 0  # no priced lines: the grid below is empty and so is the forecast
    elif day % 100 < calendar.monthrange(last // 12, last % 12 + 1)[1]:
        last -= 1
    first = last - history_months + 1
    grid = monthly.select("category").distinct().select(
        "category", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("m")
    )
    series = grid.join(monthly, ["category", "m"], "left").select(
        "category", (F.col("m") - F.lit(first)).cast("double").alias("x"), F.coalesce("revenue", F.lit(0.0)).alias("y")
    )
    fit = series.groupBy("category").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
    )
    slope = (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / (F.col("n") * F.col("sxx") - F.col("sx") ** 2)
    fit = fit.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    ahead = fit.select(
        "category", "slope", "intercept", F.explode(F.sequence(F.lit(1), F.lit(horizon_months))).alias("step")
    )
    return ahead.select(
        "category",
        F.make_date(
            F.floor((F.lit(last) + F.col("step")) / 12).cast("int"),
            (F.pmod(F.lit(last) + F.col("step"), F.lit(12)) + 1).cast("int"),
            F.lit(1),
        ).alias("forecast_month"),
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * (F.lit(history_months - 1) + F.col("step"))).alias(
            "forecast_revenue"
        ),
        F.col("slope").alias("monthly_trend"),
        (F.col("slope") < 0).alias("declining"),
    )
