"""Analytical queries beyond the core reports: cohorts, trends, shares and scorecards.

Every query reads the stored warehouse (and, where the warehouse does not
keep a column, the cleaned raw extract) and is a single declarative plan,
except where a global ordering is needed (seller shares, RFM scores): those
use the range-partitioned running totals of ``operators.ranking``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions import as_of_date, exact_mean, gross, seconds_between, sum_as_double
from emporium.operators.dedup import drop_duplicate_rows
from emporium.operators.ranking import top_k_per_group, with_running_totals
from emporium.plans.cleaning import parse_review_timestamps
from emporium.plans.reports import rfm_values
from emporium.plans.warehouse import Warehouse

AsOf = dt.date | str | None


def _priced(wh: Warehouse) -> DataFrame:
    return wh.fact_orders.where(F.col("price").isNotNull())


def _month_index(year: str = "year", month: str = "month"):
    return F.col(year) * 12 + F.col(month)


def _seconds_between(start: str, end: str):
    return seconds_between(start, end)


# -- revenue over time --------------------------------------------------------
def revenue_running_total(wh: Warehouse) -> DataFrame:
    """Monthly revenue with freight, its running total and cumulative share.

    One row per purchase month: the running window is over a table whose size
    is bounded by the calendar, not by the number of orders.
    """
    months = (
        wh.fact_orders.join(wh.dates(), "date_key")
        .groupBy("year", "month")
        .agg(F.coalesce(F.sum(gross()), F.lit(0)).alias("_rev"))
    )
    upto = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy(F.lit(1))
    return (
        months.withColumn("_run", F.sum("_rev").over(upto))
        .withColumn("_all", F.sum("_rev").over(everything))
        .select(
            "year",
            "month",
            F.col("_rev").cast("double").alias("total_revenue"),
            F.col("_run").cast("double").alias("running_revenue"),
            F.try_divide(F.col("_run").cast("double"), F.nullif(F.col("_all").cast("double"), F.lit(0.0))).alias(
                "cumulative_share"
            ),
        )
        .orderBy("year", "month")
    )


def revenue_rollup(wh: Warehouse) -> DataFrame:
    """Revenue with freight and distinct orders at month, quarter, year and total level.

    Lines are brought together by order once. An order counts at each level in
    the first of its months there, so the levels are plain sums.
    """
    lines = wh.fact_orders.join(wh.dates(), "date_key").select("order_id", "year", "quarter", "month", gross().alias("_gross"))
    months = lines.repartition("order_id").groupBy("order_id", "year", "quarter", "month").agg(F.sum("_gross").alias("_revenue"))

    def counts_in(*period: str) -> Column:
        first = F.row_number().over(Window.partitionBy("order_id", *period).orderBy("year", "quarter", "month")) == 1
        return (first & F.col("order_id").isNotNull()).cast("bigint")

    levels = {"month": ("year", "quarter", "month"), "quarter": ("year", "quarter"), "year": ("year",), "total": ()}
    counted = months.withColumns({f"_{level}": counts_in(*period) for level, period in levels.items()})
    sums = counted.rollup("year", "quarter", "month").agg(
        sum_as_double("_revenue").alias("total_revenue"),
        *[F.sum(f"_{level}").alias(f"_{level}") for level in levels],
        F.grouping_id().alias("_gid"),
    )
    level = F.element_at(F.array(*map(F.lit, levels)), F.bit_count("_gid") + 1)
    orders = F.element_at(F.array(*[f"_{level}" for level in levels]), F.bit_count("_gid") + 1)
    return sums.select(level.alias("level"), "year", "quarter", "month", "total_revenue", orders.alias("total_orders"))


def _month_before(value: str) -> Column:
    """``value`` of the same category in the calendar month just before, or null; rows carry ``_idx``."""
    earlier = Window.partitionBy("category").orderBy("_idx")
    return F.when(F.lag("_idx").over(earlier) == F.col("_idx") - 1, F.lag(value).over(earlier))


def _monthly_categories(wh: Warehouse, *measures: Column) -> DataFrame:
    rows = _priced(wh).join(wh.dim_products, "product_key").join(wh.dates(), "date_key")
    monthly = rows.groupBy(F.col("product_category_name_english").alias("category"), "year", "month").agg(*measures)
    return monthly.withColumn("_idx", _month_index())


def category_month_over_month(wh: Warehouse) -> DataFrame:
    """Monthly revenue per category with the previous calendar month's revenue; null after a gap month."""
    monthly = _monthly_categories(wh, sum_as_double("price").alias("revenue"), F.countDistinct("order_id").alias("total_orders"))
    return monthly.withColumn("prev_revenue", _month_before("revenue")).select(
        "category",
        "year",
        "month",
        "revenue",
        "total_orders",
        "prev_revenue",
        (F.col("revenue") / F.col("prev_revenue") - 1).alias("mom_change"),
    )


def category_price_trend(wh: Warehouse) -> DataFrame:
    """Mean line price and lines sold per category and month, each as a ratio to the calendar month before.

    Ratios are null after a month without lines; the price ratio also after a mean price of 0.
    """
    monthly = _monthly_categories(wh, F.count(F.lit(1)).alias("lines"), (sum_as_double("price") / F.count(F.lit(1))).alias("avg_price"))
    before = monthly.withColumns({"_lines": _month_before("lines"), "_price": _month_before("avg_price")})
    return before.select(
        "category",
        "year",
        "month",
        "lines",
        "avg_price",
        F.when(F.col("_price") != 0, F.col("avg_price") / F.nullif(F.col("_price"), F.lit(0.0))).alias("price_ratio"),
        (F.col("lines") / F.col("_lines")).alias("lines_ratio"),
    )


def seller_delivery_performance(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller and purchase month, lines handed to the carrier and those handed over after their shipping limit.

    ``orders`` has parsed times. Orders without a purchase time are left out; copies of orders and lines count once.
    """
    bought = orders.where(F.col("order_purchase_timestamp").isNotNull()).dropDuplicates(["order_id"])
    lines = items.dropDuplicates(["order_id", "order_item_id"]).select("order_id", "seller_id", "shipping_limit_date")
    handed = F.col("order_delivered_carrier_date")
    late = handed > F.to_timestamp_ntz("shipping_limit_date")
    bought = bought.select("order_id", "order_purchase_timestamp", "order_delivered_carrier_date")
    counted = lines.join(bought, "order_id").groupBy(
        "seller_id", F.year("order_purchase_timestamp").alias("year"), F.month("order_purchase_timestamp").alias("month")
    ).agg(F.count(F.lit(1)).alias("lines"), F.count(handed).alias("handed_over_lines"), F.count_if(late).alias("late_lines"))
    share = F.when(F.col("handed_over_lines") > 0, F.try_divide("late_lines", "handed_over_lines"))
    return counted.withColumn("late_share", share)


def repeat_purchase_interval(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Days between the consecutive purchases of every person with two or more, oldest first, and their summary."""
    bought = orders.where(F.col("order_purchase_timestamp").isNotNull()).dropDuplicates(["order_id"])
    persons = customers.select("customer_id", "customer_unique_id").distinct()
    days = bought.select("customer_id", F.to_date("order_purchase_timestamp").alias("day")).join(persons, "customer_id")
    dates = days.groupBy("customer_unique_id").agg(F.sort_array(F.collect_list("day")).alias("dates"), F.count(F.lit(1)).alias("total_orders"))
    n = F.size("dates")
    between = F.zip_with(F.slice("dates", 2, n - 1), F.slice("dates", 1, n - 1), F.date_diff)
    found = dates.where("total_orders > 1").select("customer_unique_id", "total_orders", between.alias("intervals"))
    ordered, m = F.sort_array("intervals"), F.size("intervals")
    middle = F.get(ordered, F.floor((m - 1) / 2).cast("int")) + F.get(ordered, F.floor(m / 2).cast("int"))
    return found.select(
        "*",
        F.array_min("intervals").alias("min_days"),
        (middle / 2).alias("median_days"),
        (F.aggregate("intervals", F.lit(0), lambda done, x: done + x) / m).alias("avg_days"),
        F.array_max("intervals").alias("max_days"),
    )


def interval_distribution(intervals: DataFrame) -> DataFrame:
    """How many intervals of each length in days occur over all persons."""
    return intervals.select(F.explode("intervals").alias("days")).groupBy("days").agg(F.count(F.lit(1)).alias("intervals"))


def declining_categories(wh: Warehouse, as_of: AsOf = None, window_days: int = 90) -> DataFrame:
    """Categories whose revenue in the latest window fell below the window before it."""
    a = as_of_date(as_of)
    d = F.col("full_date")
    recent = (d > F.date_sub(a, window_days)) & (d <= a)
    prior = (d > F.date_sub(a, 2 * window_days)) & (d <= F.date_sub(a, window_days))
    rows = (
        _priced(wh)
        .join(wh.dates(), "date_key")
        .where((d > F.date_sub(a, 2 * window_days)) & (d <= a))
        .join(wh.dim_products, "product_key")
    )
    sums = rows.groupBy(F.col("product_category_name_english").alias("category")).agg(
        F.coalesce(F.sum(F.when(prior, F.col("price"))), F.lit(0)).cast("double").alias("prior_revenue"),
        F.coalesce(F.sum(F.when(recent, F.col("price"))), F.lit(0)).cast("double").alias("recent_revenue"),
    )
    return (
        sums.where((F.col("prior_revenue") > 0) & (F.col("recent_revenue") < F.col("prior_revenue")))
        .withColumn("change_ratio", F.col("recent_revenue") / F.col("prior_revenue") - 1)
        .orderBy("change_ratio", "category")
    )


# -- customers ------------------------------------------------------------------
def monthly_active_buyers(wh: Warehouse) -> DataFrame:
    """Exact distinct buying persons and distinct orders per purchase month."""
    return (
        wh.fact_orders.join(wh.dim_customers, "customer_key")
        .join(wh.dates(), "date_key")
        .groupBy("year", "month")
        .agg(F.countDistinct("customer_unique_id").alias("buyers"), F.countDistinct("order_id").alias("total_orders"))
        .withColumn("orders_per_buyer", F.col("total_orders") / F.col("buyers"))
    )


def cohort_retention(wh: Warehouse) -> DataFrame:
    """Persons by month of first purchase, and how many of them buy in each later month.

    Activity is first reduced to distinct (person, month) pairs, so the
    per-person window sees at most one row per calendar month.
    """
    activity = (
        wh.fact_orders.join(wh.dim_customers, "customer_key")
        .join(wh.dates(), "date_key")
        .select("customer_unique_id", F.trunc("full_date", "month").alias("_month"))
        .distinct()
    )
    person = Window.partitionBy("customer_unique_id")
    with_cohort = activity.withColumn("cohort_month", F.min("_month").over(person)).withColumn(
        "months_since", F.months_between("_month", "cohort_month").cast("int")
    )
    cells = with_cohort.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_persons"))
    sizes = cells.where(F.col("months_since") == 0).select("cohort_month", F.col("active_persons").alias("cohort_size"))
    return cells.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_persons",
        (F.col("active_persons") / F.col("cohort_size")).alias("retention"),
    )


def revenue_by_customer_state(wh: Warehouse) -> DataFrame:
    """Revenue with freight, distinct orders and distinct persons per customer state."""
    return (
        wh.fact_orders.join(wh.dim_customers, "customer_key")
        .groupBy("customer_state")
        .agg(
            sum_as_double(gross()).alias("total_revenue"),
            F.countDistinct("order_id").alias("total_orders"),
            F.countDistinct("customer_unique_id").alias("persons"),
        )
        .withColumn("revenue_per_order", F.col("total_revenue") / F.col("total_orders"))
        .orderBy(F.desc_nulls_first("total_revenue"), F.asc_nulls_last("customer_state"))
    )


def _count_strictly_worse(values: DataFrame, value_col: str, worse_is_larger: bool) -> DataFrame:
    """For each distinct value, how many rows of ``values`` hold a strictly worse one.

    Values are counted first (a map-side aggregate, so a value shared by a
    third of all rows is one row here); exact running counts over the values
    in "worse first" order then give the number strictly worse.
    """
    counts = values.groupBy(value_col).agg(F.count(F.lit(1)).alias("_n"))
    order = [F.desc(value_col)] if worse_is_larger else [F.asc(value_col)]
    ranked = with_running_totals(counts, order, {"_upto": F.col("_n")})
    return ranked.select(value_col, (F.col("_upto") - F.col("_n")).alias("_worse"))


def customer_rfm_scores(wh: Warehouse, as_of: AsOf = None) -> DataFrame:
    """Score every person 1..5 on recency, frequency and monetary value.

    score = 1 + floor(5 * b / n), where b counts the persons strictly worse on
    that measure (more idle days; fewer orders; less spend, null spend ranking
    as 0) and n counts all persons; ties share a score.
    """
    persons = rfm_values(wh, as_of).withColumn("_money", F.coalesce(F.col("monetary"), F.lit(0.0)))
    persons = persons.checkpoint(eager=True)
    n = persons.count()
    scored = persons
    for measure, col, worse_is_larger in (
        ("r_score", "days_since_last_purchase", True),
        ("f_score", "frequency", False),
        ("m_score", "_money", False),
    ):
        worse = _count_strictly_worse(persons.select(col), col, worse_is_larger)
        scored = scored.join(worse, col).withColumn(
            measure, (F.expr(f"(_worse * 5) div {int(n)}") + 1).cast("int")
        ).drop("_worse")
    return scored.select(
        "customer_unique_id",
        "days_since_last_purchase",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")).alias(
            "rfm_cell"
        ),
    )


def multi_state_persons(customers: DataFrame) -> DataFrame:
    """Persons whose customer rows carry two or more distinct non-null states."""
    return (
        customers.groupBy("customer_unique_id")
        .agg(
            F.countDistinct("customer_state").alias("states"),
            F.countDistinct("customer_id").alias("customer_ids"),
            F.sort_array(F.collect_set("customer_state")).alias("state_list"),
        )
        .where(F.col("states") >= 2)
    )


# -- products and sellers ---------------------------------------------------------
def top_products_per_category(wh: Warehouse, k: int = 3) -> DataFrame:
    """The k best-selling products of every category by revenue without freight."""
    per_product = (
        _priced(wh)
        .join(wh.dim_products, "product_key")
        .groupBy(F.col("product_category_name_english").alias("category"), "product_id")
        .agg(sum_as_double("price").alias("total_revenue"), F.countDistinct("order_id").alias("total_orders"))
    )
    ranked = top_k_per_group(
        per_product,
        ["category"],
        [F.desc("total_revenue"), F.asc("product_id")],
        k,
        salt_cols=["product_id"],
    )
    return ranked.select("category", F.col("rank").cast("int"), "product_id", "total_revenue", "total_orders")


def state_to_state_flows(wh: Warehouse) -> DataFrame:
    """Lines, orders, price and freight from each seller state to each customer state."""
    return (
        _priced(wh)
        .join(wh.dim_customers, "customer_key")
        .join(wh.dim_sellers, "seller_key")
        .groupBy("seller_state", "customer_state")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("order_id").alias("total_orders"),
            sum_as_double("price").alias("total_price"),
            sum_as_double("freight_value").alias("total_freight"),
            exact_mean("freight_value").alias("avg_freight"),
        )
    )


def seller_revenue_share(wh: Warehouse) -> DataFrame:
    """Sellers ranked by revenue with the cumulative share of all revenue."""
    per_seller = (
        _priced(wh).join(wh.dim_sellers, "seller_key").groupBy("seller_id").agg(F.sum("price").alias("_rev"))
    )
    total = per_seller.agg(F.sum("_rev")).first()[0]
    ranked = with_running_totals(
        per_seller, [F.desc("_rev"), F.asc("seller_id")], {"_cum": F.col("_rev")}, row_number_col="rank"
    )
    return ranked.select(
        "seller_id",
        F.col("rank").cast("bigint"),
        F.col("_rev").cast("double").alias("total_revenue"),
        (F.col("_cum").cast("double") / F.lit(float(total) if total else None)).alias("cumulative_share"),
    )


def delivery_flags(orders_parsed: DataFrame) -> DataFrame:
    """Per order id: whether it was delivered (both times known) and whether late."""
    delivered = F.col("order_delivered_customer_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull()
    late = delivered & (
        F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
    )
    return orders_parsed.groupBy("order_id").agg(
        F.max(delivered.cast("int")).alias("_delivered"), F.max(late.cast("int")).alias("_late")
    )


def seller_scorecard(wh: Warehouse, orders_parsed: DataFrame) -> DataFrame:
    """Per seller: orders, revenue, mean review score of its orders and late-delivery share.

    Reviews and delivery facts are first reduced to one row per order, then
    joined to the seller's distinct orders, so no review is counted twice for
    a seller however many lines the order has.
    """
    lines = _priced(wh).join(wh.dim_sellers, "seller_key").select("seller_id", "order_id", "price")
    base = lines.groupBy("seller_id").agg(
        F.countDistinct("order_id").alias("total_orders"), sum_as_double("price").alias("total_revenue")
    )
    seller_orders = lines.select("seller_id", "order_id").distinct()
    reviews = (
        wh.fact_reviews.where(F.col("review_score").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("review_score").alias("_rs"), F.count("review_score").alias("_rc"))
    )
    per_seller = (
        seller_orders.join(reviews, "order_id", "left")
        .join(delivery_flags(orders_parsed), "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.try_divide(F.sum("_rs").cast("double"), F.sum("_rc").cast("double")).alias("avg_review_score"),
            F.coalesce(F.sum("_delivered"), F.lit(0)).cast("bigint").alias("delivered_orders"),
            F.coalesce(F.sum("_late"), F.lit(0)).cast("bigint").alias("_late_orders"),
        )
    )
    return base.join(per_seller, "seller_id").select(
        "seller_id",
        "total_orders",
        "total_revenue",
        "avg_review_score",
        "delivered_orders",
        F.try_divide(F.col("_late_orders").cast("double"), F.col("delivered_orders").cast("double")).alias("late_share"),
    )


def order_categories(wh: Warehouse) -> DataFrame:
    """The distinct English categories of each order's priced lines (order_id, category)."""
    lines = _priced(wh).join(wh.dim_products, "product_key")
    return lines.select("order_id", F.col("product_category_name_english").alias("category")).distinct()


def review_score_distribution(wh: Warehouse, reviews: DataFrame) -> DataFrame:
    """How often each score is given per English category (a review counts once per category)."""
    scored = drop_duplicate_rows(reviews).where(F.col("review_score").isNotNull()).select("order_id", "review_score")
    counts = scored.join(order_categories(wh), "order_id").groupBy("category", "review_score").agg(
        F.count(F.lit(1)).alias("reviews")
    )
    per_category = Window.partitionBy("category")
    return counts.withColumn("share", F.col("reviews") / F.sum("reviews").over(per_category))


# -- operations -------------------------------------------------------------------
def delivery_delay_by_state(orders_parsed: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivery time and late share of delivered orders per customer state.

    An order counts once in each distinct state its customer id carries;
    an order whose customer id has no row falls in the null state.
    """
    orders = (
        orders_parsed.where(
            F.col("order_purchase_timestamp").isNotNull() & F.col("order_delivered_customer_date").isNotNull()
        )
        .select(
            "order_id",
            "customer_id",
            "order_purchase_timestamp",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
        )
        .distinct()
    )
    states = customers.select("customer_id", "customer_state").distinct()
    rows = orders.join(states, "customer_id", "left").select(
        "order_id",
        "customer_state",
        _seconds_between("order_purchase_timestamp", "order_delivered_customer_date").alias("_secs"),
        (
            F.coalesce(
                F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date"), F.lit(False)
            )
        ).alias("_late"),
    ).distinct()
    return (
        rows.groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            (F.sum("_secs").cast("double") / F.count(F.lit(1)) / F.lit(86400.0)).alias("avg_delivery_days"),
            F.sum(F.col("_late").cast("int")).cast("bigint").alias("late_orders"),
        )
        .withColumn("late_share", F.col("late_orders") / F.col("delivered_orders"))
    )


def review_response_times(reviews: DataFrame) -> DataFrame:
    """Per month of review creation: reviews, answered reviews and answer times in hours."""
    parsed = parse_review_timestamps(reviews)
    return (
        parsed.withColumn("_secs", _seconds_between("review_creation_date", "review_answer_timestamp"))
        .groupBy(F.year("review_creation_date").alias("year"), F.month("review_creation_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count("review_answer_timestamp").alias("answered"),
            (F.try_divide(F.sum("_secs").cast("double"), F.count("_secs").cast("double")) / F.lit(3600.0)).alias(
                "avg_response_hours"
            ),
            (F.max("_secs").cast("double") / F.lit(3600.0)).alias("max_response_hours"),
        )
    )


def payment_type_summary(wh: Warehouse) -> DataFrame:
    """Payment mix: rows, orders, value and instalments per payment type."""
    return (
        wh.fact_payments.groupBy("payment_type")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.countDistinct("order_id").alias("total_orders"),
            sum_as_double("payment_value").alias("total_value"),
            exact_mean("payment_installments").alias("avg_installments"),
            F.max("payment_installments").alias("max_installments"),
        )
        .orderBy(F.desc_nulls_first("total_value"), F.asc_nulls_last("payment_type"))
    )


def order_size_distribution(orders: DataFrame, items: DataFrame) -> DataFrame:
    """How many orders have 0, 1, 2, ... distinct lines (lines of unknown orders ignored)."""
    order_ids = orders.select("order_id").distinct()
    line_counts = items.groupBy("order_id").agg(F.countDistinct("order_item_id").alias("_lines"))
    sizes = (
        order_ids.join(line_counts, "order_id", "left")
        .groupBy(F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint").alias("line_count"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return sizes.withColumn("share", F.col("orders") / F.sum("orders").over(Window.partitionBy(F.lit(1))))


def purchase_weekday_hour(orders_parsed: DataFrame) -> DataFrame:
    """Distinct orders by weekday (1 = Monday .. 7 = Sunday) and hour of purchase."""
    ts = F.col("order_purchase_timestamp")
    return (
        orders_parsed.where(ts.isNotNull())
        .select("order_id", (F.weekday(ts) + 1).alias("weekday"), F.hour(ts).alias("hour"))
        .groupBy("weekday", "hour")
        .agg(F.countDistinct("order_id").alias("orders"))
    )
