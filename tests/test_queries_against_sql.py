"""Every query with reference SQL agrees with it on two inputs.

sf0.01 is a regular delivery; ``odd`` carries nulls, repeated rows and
repeated keys in every extract.
"""

from __future__ import annotations

import pytest

from emporium import jobs
from emporium.plans import analytics_sql as A
from emporium.plans.basket_recommendations_sql import PERSONAL_PRODUCT_RECOMMENDATIONS_SQL
from emporium.plans.city_names_sql import STANDARD_CITY_NAMES_SQL
from emporium.plans.review_words_sql import LOW_REVIEW_WORDS_SQL
from emporium.plans import quality_sql as Q
from emporium.plans import warehouse_sql as W
from emporium.streaming import reference_sql as S
from tests.conftest import assert_matches_sql, data_dir

# (query job, reference SQL, whether row order is part of the answer)
CASES = {
    "translate_categories": (jobs.translate_categories, W.TRANSLATE_CATEGORIES_SQL, False),
    "fill_unknown_categories": (jobs.fill_unknown_categories, W.FILL_UNKNOWN_CATEGORIES_SQL, False),
    "drop_duplicate_rows": (jobs.drop_duplicate_rows, W.DROP_DUPLICATE_REVIEWS_SQL, False),
    "parse_order_timestamps": (jobs.parse_order_timestamps, W.PARSE_ORDER_TIMESTAMPS_SQL, False),
    "parse_review_timestamps": (jobs.parse_review_timestamps, W.PARSE_REVIEW_TIMESTAMPS_SQL, False),
    "dim_date": (jobs.dim_date, W.DIM_DATE_SQL, False),
    "fact_payments": (jobs.fact_payments, W.FACT_PAYMENTS_SQL, False),
    "fact_reviews": (jobs.fact_reviews, W.FACT_REVIEWS_SQL, False),
    "warehouse_refresh": (jobs.warehouse_refresh, W.WAREHOUSE_ROW_COUNTS_SQL, False),
    "warehouse_append": (jobs.warehouse_append, W.WAREHOUSE_APPENDED_TWICE_ROW_COUNTS_SQL, False),
    "order_status_counts": (jobs.order_status_counts, W.ORDER_STATUS_COUNTS_SQL, True),
    "table_profile": (jobs.table_profile, W.ORDER_HEADERS_PROFILE_SQL, False),
    "table_preview": (jobs.table_preview, W.DATE_PREVIEW_SQL, True),
    "cohort_retention": (jobs.cohort_retention, A.COHORT_RETENTION_SQL, False),
    "declining_categories": (jobs.declining_categories, A.DECLINING_CATEGORIES_SQL, True),
    "category_month_over_month": (jobs.category_month_over_month, A.CATEGORY_MONTH_OVER_MONTH_SQL, False),
    "revenue_running_total": (jobs.revenue_running_total, A.REVENUE_RUNNING_TOTAL_SQL, True),
    "revenue_rollup": (jobs.revenue_rollup, A.REVENUE_ROLLUP_SQL, False),
    "revenue_by_customer_state": (jobs.revenue_by_customer_state, A.REVENUE_BY_CUSTOMER_STATE_SQL, True),
    "state_to_state_flows": (jobs.state_to_state_flows, A.STATE_TO_STATE_FLOWS_SQL, False),
    "top_products_per_category": (jobs.top_products_per_category, A.TOP_PRODUCTS_PER_CATEGORY_SQL, False),
    "seller_scorecard": (jobs.seller_scorecard, A.SELLER_SCORECARD_SQL, False),
    "monthly_active_buyers": (jobs.monthly_active_buyers, A.MONTHLY_ACTIVE_BUYERS_SQL, False),
    "seller_revenue_share": (jobs.seller_revenue_share, A.SELLER_REVENUE_SHARE_SQL, False),
    "customer_rfm_scores": (jobs.customer_rfm_scores, A.CUSTOMER_RFM_SCORES_SQL, False),
    "review_score_distribution": (jobs.review_score_distribution, A.REVIEW_SCORE_DISTRIBUTION_SQL, False),
    "delivery_delay_by_state": (jobs.delivery_delay_by_state, A.DELIVERY_DELAY_BY_STATE_SQL, False),
    "review_response_times": (jobs.review_response_times, A.REVIEW_RESPONSE_TIMES_SQL, False),
    "payment_type_summary": (jobs.payment_type_summary, A.PAYMENT_TYPE_SUMMARY_SQL, True),
    "order_size_distribution": (jobs.order_size_distribution, A.ORDER_SIZE_DISTRIBUTION_SQL, False),
    "purchase_weekday_hour": (jobs.purchase_weekday_hour, A.PURCHASE_WEEKDAY_HOUR_SQL, False),
    "multi_state_persons": (jobs.multi_state_persons, A.MULTI_STATE_PERSONS_SQL, False),
    "product_pair_counts": (jobs.product_pair_counts, A.PRODUCT_PAIR_COUNTS_SQL, False),
    "personal_product_recommendations": (jobs.personal_product_recommendations, PERSONAL_PRODUCT_RECOMMENDATIONS_SQL, False),
    "standard_city_names": (jobs.standard_city_names, STANDARD_CITY_NAMES_SQL, False),
    "low_review_words": (jobs.low_review_words, LOW_REVIEW_WORDS_SQL, False),
    "zip_prefix_centroids": (jobs.zip_prefix_centroids, Q.ZIP_PREFIX_CENTROIDS_SQL, False),
    "order_line_distance": (jobs.order_line_distance, Q.ORDER_LINE_DISTANCE_SQL, False),
    "freight_by_distance_band": (jobs.freight_by_distance_band, Q.FREIGHT_BY_DISTANCE_BAND_SQL, False),
    "sellers_near_customers": (jobs.sellers_near_customers, Q.SELLERS_NEAR_CUSTOMERS_SQL, False),
    "heavy_hitter_sellers": (jobs.heavy_hitter_sellers, Q.HEAVY_HITTER_SELLERS_SQL, False),
    "order_payment_reconciliation": (jobs.order_payment_reconciliation, Q.ORDER_PAYMENT_RECONCILIATION_SQL, False),
    "referential_integrity_report": (jobs.referential_integrity_report, Q.REFERENTIAL_INTEGRITY_REPORT_SQL, False),
    "duplicate_row_report": (jobs.duplicate_row_report, Q.DUPLICATE_ROW_REPORT_SQL, False),
    "raw_extract_validation": (jobs.raw_extract_validation, Q.RAW_EXTRACT_VALIDATION_SQL, False),
    "warehouse_refresh_restart": (jobs.warehouse_refresh_restart, W.WAREHOUSE_ROW_COUNTS_SQL, False),
    "order_status_stream_counts": (jobs.order_status_stream_counts, S.STREAMED_ORDER_STATUS_COUNTS_SQL, True),
    "daily_revenue_stream": (jobs.daily_revenue_stream, S.DAILY_REVENUE_OF_LINES_SQL, False),
    "order_stream_dedup": (jobs.order_stream_dedup, S.DISTINCT_ORDER_ROWS_SQL, False),
    "order_items_stream_ingest": (jobs.order_items_stream_ingest, S.INGESTED_ORDER_ITEMS_SQL, False),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, folder):
    job, sql, ordered = CASES[name]
    raw_dir = data_dir(folder)
    assert_matches_sql(job(spark, raw_dir), sql, raw_dir, ordered, label=f"{name}@{folder}")
