"""Approximate reports with bounded memory per group: sketches instead of
exact distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.calendar import month_start
from marketlens.plans import common
from marketlens.sources.tables import Tables


def approx_distinct_buyers_by_state(spark, base: str, rsd: float = 0.01) -> DataFrame:
    """Per buyer state and purchase month: estimated distinct persons (a
    HyperLogLog++ sketch per group, relative standard deviation ``rsd``) and
    the exact number of orders."""
    t = Tables(spark, base)
    o = common.orders(t).join(
        common.buyers(t).select("customer_id", "customer_unique_id", "customer_state"),
        "customer_id", "inner")
    return (o.groupBy(F.col("customer_state").alias("state"),
                      month_start("order_purchase_timestamp").alias("month"))
            .agg(F.approx_count_distinct("customer_unique_id", rsd).alias("persons_est"),
                 F.count(F.lit(1)).alias("orders")))


def approx_delivery_percentiles(spark, base: str, accuracy: int = 10000) -> DataFrame:
    """Per buyer state: delivered orders and approximate 50th, 90th and 99th
    percentiles of delivery days (a mergeable quantile summary per group)."""
    t = Tables(spark, base)
    d = common.delivered_orders(common.order_states(t, common.is_delivered()))
    q = F.percentile_approx("delivery_days", [0.5, 0.9, 0.99], accuracy)
    return (d.groupBy(F.col("customer_state").alias("state"))
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("state", "orders", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99")))


def approx_top_sellers(spark, base: str, report_share: float = 0.0075,
                       tracked: int = 10000) -> DataFrame:
    """Heavy-hitter sellers by line count in one pass.

    A frequent-items sketch (``approx_top_k``, at most ``tracked`` counters
    per task, merged across tasks) estimates counts with an error far below
    0.1% of the lines; sellers whose estimate reaches ``report_share`` of all
    lines are reported, which catches every seller above 1% and none below
    0.5%.  Fewer than ``2 / report_share`` sellers can have an estimate at
    that share (true share plus the sketch's small error), so asking the
    sketch for that many items never drops one that qualifies."""
    t = Tables(spark, base)
    k = math.ceil(2 / report_share)
    agg = t.order_lines.agg(F.count(F.lit(1)).alias("n"),
                            F.expr(f"approx_top_k(seller_id, {k}, {tracked})").alias("top"))
    return (agg.select("n", F.explode("top").alias("e"))
            .where(F.col("e.count") >= F.col("n") * report_share)
            .select(F.col("e.item").alias("seller_id"), F.col("e.count").cast("bigint").alias("lines_est")))
