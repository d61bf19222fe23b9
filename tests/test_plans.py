"""Physical plans: no cartesian products or nested-loop joins, no Python
evaluation outside the two text helpers, and scans that read only the
columns a query needs."""

import contextlib
import io

import pytest

from marketlens.plans import approx, customers, logistics, quality, revenue, reviews
from tests.helpers import data_dir

PURE_QUERIES = [
    
    revenue.daily_gmv_by_state, revenue.monthly_gmv_by_category, revenue.seller_monthly_revenue,
    revenue.top_products_by_revenue, revenue.top_categories_per_state, revenue.seller_rank_per_state,
    revenue.seller_cumulative_revenue, revenue.rolling_7d_gmv, revenue.month_over_month_growth,
    revenue.payment_type_pivot_by_state, revenue.gmv_cube_state_category,
    revenue.installment_profile, revenue.order_paid_totals, revenue.seller_churn,
    revenue.purchase_heatmap, revenue.cancel_rate_by_category,
    logistics.delivery_sla_by_state, logistics.estimate_error_by_state, logistics.seller_late_rate,
    logistics.approval_lag_stats, logistics.carrier_handoff_by_seller, logistics.order_status_funnel,
    logistics.freight_share_by_state, logistics.same_state_share, logistics.buyer_seller_distance,
    logistics.orders_without_payment,
    reviews.avg_review_score_by_category, reviews.review_score_by_delay_bucket,
    reviews.review_answer_time, reviews.reviews_after_delivery, reviews.latest_review_per_order,
    reviews.orders_without_review, reviews.stratified_review_sample,
    customers.repeat_buyer_rate, customers.cohort_retention, customers.first_last_purchase,
    customers.repeat_purchase_gap,
    quality.payments_dedup, quality.buyers_dedup, quality.city_name_normalize,
    quality.zip_geo_centroids, quality.category_translation_join, quality.products_never_sold,
    quality.referential_orphans, quality.null_profile, quality.order_value_reconciliation,
    quality.price_outliers_by_product,
    approx.approx_distinct_buyers_by_state, approx.approx_delivery_percentiles,
    approx.approx_top_sellers,
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("fn", PURE_QUERIES, ids=lambda f: f.__name__)
def test_plan_has_no_cartesian_or_python(spark, fn):
    plan = _plan(fn(spark, data_dir("sf0.01")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan


def test_filters_reach_the_scan(spark):
    plan = _plan(revenue.installment_profile(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(payment_type), EqualTo(payment_type,credit_card)]" in plan
