"""Zone-less timestamps: results must not depend on the session time zone,
including across daylight-saving changes."""

import pytest

from marketlens.plans import customers, events, logistics, revenue, reviews
from tests.helpers import assert_same_rows, data_dir

TIME_QUERIES = [
     logistics.delivery_sla_by_state, logistics.approval_lag_stats,
    logistics.carrier_handoff_by_seller, reviews.review_answer_time, reviews.reviews_after_delivery,
    revenue.purchase_heatmap, revenue.seller_churn, revenue.rolling_7d_gmv,
    customers.repeat_purchase_gap, events.order_status_as_of,
]


@pytest.mark.parametrize("fn", TIME_QUERIES, ids=lambda f: f.__name__)
def test_same_result_in_a_daylight_saving_zone(spark, fn):
    base = data_dir("odd")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = fn(spark, base).toPandas()
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = fn(spark, base).toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert_same_rows(other, utc)
