"""Data-quality jobs over the raw extracts: ingest summaries, integrity, duplicates,
payment reconciliation and rule-based validation with a quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions import valid_timestamp_text
from emporium.session import run_concurrently
from emporium.sources.extracts import RawExtracts


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def ingest_summary(raw: RawExtracts) -> DataFrame:
    """Per extract: rows, null cells over all columns and distinct whole rows.

    One pass per extract: rows are grouped by their whole value (a map-side
    aggregate), and the three counts are read off the grouped rows.
    """
    parts = []
    for name, df in raw.tables().items():
        cols = [F.col(f"`{c}`") for c in df.columns]
        nulls = reduce(lambda a, b: a + b, [c.isNull().cast("bigint") for c in cols])
        grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).withColumn("_nulls", nulls)
        parts.append(
            grouped.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
                F.coalesce(F.sum(F.col("_n") * F.col("_nulls")), F.lit(0)).cast("bigint").alias("null_cells"),
                F.count(F.lit(1)).alias("distinct_rows"),
            ).select(F.lit(name).alias("table_name"), "row_count", "null_cells", "distinct_rows")
        )
    return _union_all(parts)


# Each reference between extracts: (child table, column, parent table, column).
REFERENCES = (
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_payments", "order_id", "order_headers", "order_id"),
    ("order_reviews", "order_id", "order_headers", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("products", "product_category_name", "category_translation", "product_category_name"),
    ("customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
)


def referential_integrity_report(raw: RawExtracts) -> DataFrame:
    """For each reference: non-null child rows, rows pointing to nothing, distinct such keys.

    Child values are counted per distinct value before the join, so a value
    held by a third of all rows is one row in the shuffle.
    """
    tables = raw.tables()
    parts = []
    for child, ccol, parent, pcol in REFERENCES:
        if child not in tables or parent not in tables:
            continue
        counts = (
            tables[child].where(F.col(ccol).isNotNull()).groupBy(F.col(ccol).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        )
        parents = (
            tables[parent].select(F.col(pcol).alias("_v")).where(F.col("_v").isNotNull()).distinct()
            .withColumn("_found", F.lit(True))
        )
        orphan = F.col("_found").isNull()
        summary = counts.join(parents, "_v", "left").agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("child_rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).alias("orphan_rows"),
            F.count(F.when(orphan, 1)).alias("orphan_keys"),
        )
        parts.append(
            summary.select(
                F.lit(f"{child}.{ccol}->{parent}.{pcol}").alias("reference"),
                F.col("child_rows").cast("bigint"),
                F.col("orphan_rows").cast("bigint"),
                F.col("orphan_keys").cast("bigint"),
            )
        )
    return _union_all(parts)


def duplicate_row_report(raw: RawExtracts) -> DataFrame:
    """Per extract: rows, distinct rows, repeats, first-column values and conflicting values.

    Rows are grouped by whole value, then by first column; each level is a
    map-side aggregate, and the row total rides along as a sum.
    """
    parts = []
    for name, df in raw.tables().items():
        key = df.columns[0]
        versions = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
        per_key = versions.groupBy(key).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_versions"))
        parts.append(
            per_key.agg(
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
                F.coalesce(F.sum("_versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
                F.count(key).alias("key_values"),
                F.count(F.when((F.col("_versions") >= 2) & F.col(key).isNotNull(), 1)).alias("conflicting_keys"),
            ).select(
                F.lit(name).alias("table_name"),
                "rows",
                "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
                "key_values",
                "conflicting_keys",
            )
        )
    return _union_all(parts)


def order_payment_reconciliation(raw: RawExtracts) -> DataFrame:
    """Orders whose payments differ from their lines' price plus freight.

    Exact copies count once: lines are distinct (order, line number) rows and
    payments distinct (order, sequence) rows. Nulls count as 0.
    """
    lines = (
        raw.order_items.select("order_id", "order_item_id", "price", "freight_value")
        .distinct()
        .groupBy("order_id")
        .agg(F.sum(F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))).alias("lines_total"))
    )
    paid = (
        raw.order_payments.select("order_id", "payment_sequential", "payment_value")
        .distinct()
        .groupBy("order_id")
        .agg(F.sum(F.coalesce("payment_value", F.lit(0))).alias("paid_total"))
    )
    money = "decimal(22,2)"
    totals = lines.join(paid, "order_id", "full").select(
        "order_id",
        F.coalesce("lines_total", F.lit(0)).cast(money).alias("lines_total"),
        F.coalesce("paid_total", F.lit(0)).cast(money).alias("paid_total"),
    )
    known = raw.order_headers.select("order_id").distinct().withColumn("known_order", F.lit(True))
    return (
        totals.where(F.col("lines_total") != F.col("paid_total"))
        .join(known, "order_id", "left")
        .select(
            "order_id",
            "lines_total",
            "paid_total",
            (F.col("paid_total") - F.col("lines_total")).cast(money).alias("difference"),
            F.coalesce("known_order", F.lit(False)).alias("known_order"),
        )
    )


# -- validation -----------------------------------------------------------------
TIMESTAMP_COLUMNS = {
    "order_headers": (
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    ),
    "order_items": ("shipping_limit_date",),
    "order_reviews": ("review_creation_date", "review_answer_timestamp"),
}
NON_NEGATIVE = ("price", "freight_value", "payment_value", "order_item_id", "payment_sequential", "payment_installments")


def validation_rules(name: str, df: DataFrame) -> list[tuple[str, Column]]:
    """The (rule name, broken-when condition) pairs that apply to one extract."""
    rules: list[tuple[str, Column]] = []
    ids = [c for c in df.columns if c.endswith("_id")]
    if name == "category_translation":
        ids.append("product_category_name")
    for c in ids:
        rules.append((f"{c} is null", F.col(c).isNull()))
    for c in TIMESTAMP_COLUMNS.get(name, ()):
        rules.append((f"{c} is not a yyyy-MM-dd HH:mm:ss time", F.col(c).isNotNull() & ~valid_timestamp_text(c)))
    if "review_score" in df.columns:
        rules.append(("review_score outside 1..5", F.col("review_score").isNotNull() & ~F.col("review_score").between(1, 5)))
    for c in NON_NEGATIVE:
        if c in df.columns:
            rules.append((f"{c} is negative", F.col(c) < 0))
    return rules


def check_rows(name: str, df: DataFrame) -> DataFrame:
    """``df`` plus ``_broken_rule``: the first rule the row breaks, or null."""
    rules = validation_rules(name, df)
    first_broken = F.coalesce(*[F.when(cond, F.lit(rule)) for rule, cond in rules]) if rules else F.lit(None)
    return df.withColumn("_broken_rule", first_broken.cast("string"))


def validate_extracts(raw: RawExtracts, passed_dir: str, quarantine_dir: str) -> DataFrame:
    """Split every extract into good rows and quarantined rows, and count both.

    Good rows are written unchanged (repeats kept) to ``passed_dir/<table>``;
    every bad row of every extract goes, in one write, to ``quarantine_dir``
    with its table, the rule it broke and the row as JSON. Counts are read
    back from what was written.
    """
    names = [name for name in raw.tables() if name != "geolocation"]
    bad_rows = []
    writes = {}
    for name in names:
        df = getattr(raw, name)
        checked = check_rows(name, df)
        good = checked.where(F.col("_broken_rule").isNull()).drop("_broken_rule")
        writes[name] = lambda good=good, name=name: good.write.parquet(f"{passed_dir}/{name}")
        bad_rows.append(
            checked.where(F.col("_broken_rule").isNotNull()).select(
                F.lit(name).alias("table_name"),
                F.col("_broken_rule").alias("rule"),
                F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("row_json"),
            )
        )
    writes["_quarantine"] = lambda: _union_all(bad_rows).write.parquet(quarantine_dir)
    run_concurrently(writes)
    spark = raw.order_headers.sparkSession
    quarantined = spark.read.parquet(quarantine_dir).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows_quarantined")
    )
    passed = _union_all(
        [
            spark.read.parquet(f"{passed_dir}/{name}").agg(F.count(F.lit(1)).alias("rows_passed")).select(
                F.lit(name).alias("table_name"), "rows_passed"
            )
            for name in names
        ]
    )
    out = passed.join(quarantined, "table_name", "left").select(
        "table_name", "rows_passed", F.coalesce("rows_quarantined", F.lit(0)).cast("bigint").alias("rows_quarantined")
    )
    return out.select(
        "table_name",
        (F.col("rows_passed") + F.col("rows_quarantined")).alias("rows_in"),
        "rows_passed",
        "rows_quarantined",
    )
