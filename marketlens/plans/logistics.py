"""Fulfilment reports: approval, carrier hand-off, delivery time, promise
accuracy, freight and distance.

Percentiles are computed with Spark's exact ``percentile`` / ``percentile_disc``
aggregates on day counts: they combine partial value-count maps per task, so
memory follows the number of distinct day values (small) rather than rows,
and a hot state does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.calendar import calendar_days, epoch_micros, hours_between, month_start, seconds_between
from marketlens.functions.geo import haversine_km
from marketlens.functions.text import tidy_state
from marketlens.operators.geo import zip_locations
from marketlens.operators.nearest import nearest_sites
from marketlens.plans import common
from marketlens.plans.common import CANCELED_STATUSES
from marketlens.session import materialize
from marketlens.sources.tables import Tables


def _nearest_rank(col: str, q: float):
    """Smallest value with at least ``q`` of the values at or below it."""
    return F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY {col})")


def delivery_sla_by_state(spark, base: str) -> DataFrame:
    """Per buyer state: delivered orders, on-time rate and delivery-day statistics."""
    t = Tables(spark, base)
    d = common.delivered_orders(common.order_states(t, common.is_delivered()))
    return (d.groupBy(F.col("customer_state").alias("state"))
            .agg(F.count(F.lit(1)).alias("delivered"),
                 F.avg((~F.col("late")).cast("double")).alias("on_time_rate"),
                 F.avg("delivery_days").alias("avg_days"),
                 F.median("delivery_days").cast("double").alias("median_days"),
                 _nearest_rank("delivery_days", 0.9).cast("int").alias("p90_days")))


def estimate_error_by_state(spark, base: str) -> DataFrame:
    """Per buyer state and purchase month: how far promised dates miss delivery."""
    t = Tables(spark, base)
    d = common.delivered_orders(common.order_states(t, common.is_delivered())) \
        .withColumn("error", -F.col("delay_days"))
    return (d.groupBy(F.col("customer_state").alias("state"),
                      month_start("order_purchase_timestamp").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.avg("error").alias("mean_error"),
                 F.avg(F.abs("error")).alias("mean_abs_error"),
                 F.avg(F.col("late").cast("double")).alias("late_share")))


def seller_late_rate(spark, base: str) -> DataFrame:
    """Per seller: lines of delivered orders, how many arrived late, and the mean delay."""
    t = Tables(spark, base)
    d = common.delivered_orders(common.orders(t, common.is_delivered())) \
        .select("order_id", "late", "delay_days")
    return (common.lines(t).join(d, "order_id", "inner").groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("delivered_lines"),
                 F.count(F.when(F.col("late"), 1)).alias("late_lines"),
                 F.avg("delay_days").alias("avg_delay_days"))
            .select("seller_id", "delivered_lines", "late_lines",
                    (F.col("late_lines") / F.col("delivered_lines")).alias("late_rate"),
                    "avg_delay_days"))


def approval_lag_stats(spark, base: str) -> DataFrame:
    """Approval lag by the type of the order's first payment ('none' without one)."""
    t = Tables(spark, base)
    first_pay = (common.payments(t, F.col("payment_sequential") == 1)
                 .select("order_id", "payment_type"))
    o = (common.orders(t, F.col("order_approved_at").isNotNull())
         .join(first_pay, "order_id", "left")
         .select(F.coalesce("payment_type", F.lit("none")).alias("payment_type"),
                 seconds_between("order_approved_at", "order_purchase_timestamp").alias("lag")))
    return (o.groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("orders"),
                 (F.avg("lag") / 3600).alias("avg_hours"),
                 (F.max("lag") / 3600).alias("max_hours"),
                 F.avg((F.col("lag") <= 3600).cast("double")).alias("within_1h")))


def carrier_handoff_by_seller(spark, base: str) -> DataFrame:
    """Per seller: lines handed to the carrier, late hand-offs and mean slack."""
    t = Tables(spark, base)
    o = (common.orders(t, F.col("order_delivered_carrier_date").isNotNull())
         .select("order_id", "order_delivered_carrier_date"))
    rows = common.lines(t).join(o, "order_id", "inner").select(
        "seller_id",
        (F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")).alias("late"),
        hours_between("shipping_limit_date", "order_delivered_carrier_date").alias("slack"))
    return (rows.groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("late"), 1)).alias("late_handoffs"),
                 F.avg("slack").alias("avg_slack_hours"))
            .select("seller_id", "lines", "late_handoffs",
                    (F.col("late_handoffs") / F.col("lines")).alias("late_share"),
                    "avg_slack_hours"))


def order_status_funnel(spark, base: str) -> DataFrame:
    """Per purchase month: orders placed, approved, shipped, delivered and canceled."""
    t = Tables(spark, base)
    return (common.orders(t).groupBy(month_start("order_purchase_timestamp").alias("month"))
            .agg(F.count(F.lit(1)).alias("placed"),
                 F.count("order_approved_at").alias("approved"),
                 F.count("order_delivered_carrier_date").alias("shipped"),
                 F.count("order_delivered_customer_date").alias("delivered"),
                 F.count(F.when(F.col("order_status").isin(*CANCELED_STATUSES), 1)).alias("canceled")))


def freight_share_by_state(spark, base: str) -> DataFrame:
    """Freight against item price per buyer state and seller state."""
    t = Tables(spark, base)
    o = (common.orders(t).join(common.buyers(t).select("customer_id", "customer_state"),
                               "customer_id", "inner").select("order_id", "customer_state"))
    m = t.merchants.select("seller_id", "seller_state")
    rows = common.lines(t).join(o, "order_id", "inner").join(m, "seller_id", "inner")
    return (rows.groupBy("customer_state", "seller_state")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("freight_value").cast("decimal(22,2)").alias("freight"),
                 F.sum("price").cast("decimal(22,2)").alias("price"),
                 F.count(F.when(F.col("freight_value") == 0, 1)).alias("zero_freight"))
            .withColumn("freight_ratio", F.when(F.col("price") == 0, F.lit(None).cast("double"))
                        .otherwise(F.col("freight").cast("double") / F.col("price").cast("double")))
            .select("customer_state", "seller_state", "lines", "freight", "price",
                    "freight_ratio", "zero_freight"))


def _lines_with_parties(t: Tables) -> DataFrame:
    """Distinct lines joined to their order, the order's buyer and the seller
    (inner joins: lines missing any of them drop out)."""
    o = common.orders(t).select("order_id", "order_status", "customer_id", "order_purchase_timestamp",
                                "order_delivered_customer_date")
    b = common.buyers(t).select("customer_id", "customer_zip_code_prefix", "customer_state")
    m = t.merchants.select("seller_id", "seller_zip_code_prefix", "seller_state")
    return (common.lines(t).join(o, "order_id", "inner").join(b, "customer_id", "inner")
            .join(m, "seller_id", "inner")
            .withColumn("delivery_days", calendar_days("order_delivered_customer_date",
                                                       "order_purchase_timestamp")))


def same_state_share(spark, base: str) -> DataFrame:
    """Per buyer state: share of items shipped from the same state, and the
    delivery time of delivered same-state and other items."""
    t = Tables(spark, base)
    rows = (_lines_with_parties(t)
            .withColumn("state", tidy_state("customer_state"))
            .where(F.col("state").isNotNull())
            .withColumn("same", F.col("state") == tidy_state("seller_state")))
    return (rows.groupBy("state")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("same"), 1)).alias("same_state"),
                 F.avg(F.when(F.col("same") & common.is_delivered(), F.col("delivery_days"))).alias("avg_days_same"),
                 F.avg(F.when(~F.col("same") & common.is_delivered(), F.col("delivery_days"))).alias("avg_days_other"))
            .select("state", "lines", "same_state",
                    (F.col("same_state") / F.col("lines")).alias("same_share"),
                    "avg_days_same", "avg_days_other"))


def buyer_seller_distance(spark, base: str) -> DataFrame:
    """Great-circle distance from seller to buyer for each line whose parties
    and both zip locations are known, with the delivery time in days."""
    t = Tables(spark, base)
    loc = zip_locations(t.zip_geo)
    buyer_loc = loc.select(F.col("zip_prefix").alias("customer_zip_code_prefix"),
                           F.col("lat").alias("b_lat"), F.col("lng").alias("b_lng"))
    seller_loc = loc.select(F.col("zip_prefix").alias("seller_zip_code_prefix"),
                            F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))
    rows = (_lines_with_parties(t).join(buyer_loc, "customer_zip_code_prefix", "inner")
            .join(seller_loc, "seller_zip_code_prefix", "inner"))
    return rows.select("order_id", "order_item_id",
                       haversine_km("s_lat", "s_lng", "b_lat", "b_lng").alias("distance_km"),
                       "delivery_days")


def nearest_sellers_by_zip(spark, base: str, sellers: int = 5) -> DataFrame:
    """The sellers nearest to each zip prefix, to show buyers what ships from close by."""
    t = Tables(spark, base)
    places = materialize(zip_locations(t.zip_geo), "zip-locations")
    sites = (t.merchants.select("seller_id", F.col("seller_zip_code_prefix").alias("zip_prefix"))
             .join(places, "zip_prefix").select(F.col("seller_id").alias("site"), "lat", "lng"))
    return (nearest_sites(places.withColumnRenamed("zip_prefix", "place"), sites, sellers)
            .withColumnsRenamed({"place": "zip_prefix", "site": "seller_id"}))


def orders_without_payment(spark, base: str) -> DataFrame:
    """Orders with no payment row at all (an anti join)."""
    t = Tables(spark, base)
    return (common.orders(t).join(t.order_payments.select("order_id"), "order_id", "left_anti")
            .select("order_id", "order_status", "order_purchase_timestamp"))


LEAD_TIMES = {"approval": ("order_purchase_timestamp", "order_approved_at"),
              "handoff": ("order_approved_at", "order_delivered_carrier_date"),
              "last_mile": ("order_delivered_carrier_date", "order_delivered_customer_date"),
              "total": ("order_purchase_timestamp", "order_delivered_customer_date")}


def order_lead_time_breakdown(spark, base: str) -> DataFrame:
    """Days that each delivered order spent on approval, hand-off to the carrier and
    the last mile, and their shares of the whole time.  A part is NULL when one of
    its times is missing; shares are NULL when the whole time is 0."""
    o = common.orders(Tables(spark, base), common.is_delivered())
    days = o.select("order_id", *[((epoch_micros(end) - epoch_micros(start)) / 86_400_000_000.0).alias(f"{part}_days")
                                  for part, (start, end) in LEAD_TIMES.items()])
    whole = F.nullif(F.col("total_days"), F.lit(0.0))
    return days.select("*", *[(F.col(f"{part}_days") / whole).alias(f"{part}_share")
                              for part in LEAD_TIMES if part != "total"])


# Reference SQL (DuckDB dialect) for the tests.

_DISTINCT = """
WITH o AS (SELECT DISTINCT * FROM market_orders),
     l AS (SELECT DISTINCT * FROM order_lines),
     b AS (SELECT DISTINCT * FROM buyers),
     pay AS (SELECT DISTINCT * FROM order_payments),
     os AS (SELECT o.*, b.customer_state FROM o LEFT JOIN b USING (customer_id)),
     d AS (SELECT *, CAST(CAST(order_delivered_customer_date AS DATE) - CAST(order_purchase_timestamp AS DATE) AS INT) AS days,
                  CAST(CAST(order_delivered_customer_date AS DATE) - CAST(order_estimated_delivery_date AS DATE) AS INT) AS delay
           FROM os WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL)
"""

DELIVERY_SLA_BY_STATE_SQL = _DISTINCT + """
, ranked AS (SELECT customer_state, days, row_number() OVER (PARTITION BY customer_state ORDER BY days) AS rn,
                    count(*) OVER (PARTITION BY customer_state) AS n FROM d)
SELECT d.customer_state AS state, count(*) AS delivered, avg(CASE WHEN delay > 0 THEN 0.0 ELSE 1.0 END) AS on_time_rate,
       avg(days) AS avg_days, CAST(median(days) AS DOUBLE) AS median_days,
       (SELECT min(days) FROM ranked r WHERE r.customer_state IS NOT DISTINCT FROM d.customer_state
                                          AND r.rn >= ceil(0.9 * r.n)) AS p90_days
FROM d GROUP BY d.customer_state
"""

ESTIMATE_ERROR_BY_STATE_SQL = _DISTINCT + """
SELECT customer_state AS state, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
       count(*) AS orders, avg(-delay) AS mean_error, avg(abs(delay)) AS mean_abs_error,
       avg(CASE WHEN delay > 0 THEN 1.0 ELSE 0.0 END) AS late_share
FROM d GROUP BY 1, 2
"""

SELLER_LATE_RATE_SQL = _DISTINCT + """
SELECT l.seller_id, count(*) AS delivered_lines, count(*) FILTER (WHERE delay > 0) AS late_lines,
       (count(*) FILTER (WHERE delay > 0)) / count(*) AS late_rate, avg(delay) AS avg_delay_days
FROM l JOIN d USING (order_id) GROUP BY 1
"""

APPROVAL_LAG_STATS_SQL = _DISTINCT + """
, x AS (SELECT coalesce(pay.payment_type, 'none') AS payment_type,
               epoch_us(o.order_approved_at) / 1e6 - epoch_us(o.order_purchase_timestamp) / 1e6 AS lag
        FROM o LEFT JOIN pay ON o.order_id = pay.order_id AND pay.payment_sequential = 1
        WHERE o.order_approved_at IS NOT NULL)
SELECT payment_type, count(*) AS orders, avg(lag) / 3600 AS avg_hours, max(lag) / 3600 AS max_hours,
       avg(CASE WHEN lag <= 3600 THEN 1.0 ELSE 0.0 END) AS within_1h
FROM x GROUP BY 1
"""

CARRIER_HANDOFF_BY_SELLER_SQL = _DISTINCT + """
SELECT l.seller_id, count(*) AS lines,
       count(*) FILTER (WHERE o.order_delivered_carrier_date > l.shipping_limit_date) AS late_handoffs,
       (count(*) FILTER (WHERE o.order_delivered_carrier_date > l.shipping_limit_date)) / count(*) AS late_share,
       avg((epoch_us(l.shipping_limit_date) - epoch_us(o.order_delivered_carrier_date)) / 3600e6) AS avg_slack_hours
FROM l JOIN o USING (order_id) WHERE o.order_delivered_carrier_date IS NOT NULL GROUP BY 1
"""

ORDER_STATUS_FUNNEL_SQL = _DISTINCT + """
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, count(*) AS placed,
       count(order_approved_at) AS approved, count(order_delivered_carrier_date) AS shipped,
       count(order_delivered_customer_date) AS delivered,
       count(*) FILTER (WHERE order_status IN ('canceled', 'unavailable')) AS canceled
FROM o GROUP BY 1
"""

FREIGHT_SHARE_BY_STATE_SQL = _DISTINCT + """
SELECT b.customer_state, m.seller_state, count(*) AS lines,
       CAST(sum(l.freight_value) AS DECIMAL(22,2)) AS freight, CAST(sum(l.price) AS DECIMAL(22,2)) AS price,
       CASE WHEN sum(l.price) = 0 THEN NULL ELSE CAST(sum(l.freight_value) AS DOUBLE) / CAST(sum(l.price) AS DOUBLE) END AS freight_ratio,
       count(*) FILTER (WHERE l.freight_value = 0) AS zero_freight
FROM l JOIN o USING (order_id) JOIN b USING (customer_id) JOIN merchants m ON l.seller_id = m.seller_id
GROUP BY 1, 2
"""

SAME_STATE_SHARE_SQL = _DISTINCT + """
, x AS (SELECT upper(trim(b.customer_state)) AS state, upper(trim(m.seller_state)) AS s_state,
               CASE WHEN o.order_status = 'delivered' THEN
               CAST(CAST(o.order_delivered_customer_date AS DATE) - CAST(o.order_purchase_timestamp AS DATE) AS INT) END AS days
        FROM l JOIN o USING (order_id) JOIN b USING (customer_id) JOIN merchants m ON l.seller_id = m.seller_id)
SELECT state, count(*) AS lines, count(*) FILTER (WHERE state = s_state) AS same_state,
       (count(*) FILTER (WHERE state = s_state)) / count(*) AS same_share,
       avg(days) FILTER (WHERE state = s_state) AS avg_days_same,
       avg(days) FILTER (WHERE NOT (state = s_state) OR s_state IS NULL) AS avg_days_other
FROM x WHERE state IS NOT NULL GROUP BY 1
"""

_LOCATED = _DISTINCT + """
, pts AS (SELECT DISTINCT * FROM zip_geo),
  ranked AS (SELECT geolocation_zip_code_prefix AS z,
                    geolocation_lat AS lat, geolocation_lng AS lng,
                    row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY geolocation_lat) AS rlat,
                    row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY geolocation_lng) AS rlng,
                    count(*) OVER (PARTITION BY geolocation_zip_code_prefix) AS n FROM pts),
  med AS (SELECT z, max(lat) FILTER (WHERE rlat = ceil(n / 2.0)) AS mlat,
                    max(lng) FILTER (WHERE rlng = ceil(n / 2.0)) AS mlng FROM ranked GROUP BY z),
  loc AS (SELECT r.z, avg(r.lat) AS lat, avg(r.lng) AS lng FROM ranked r JOIN med USING (z)
          WHERE abs(r.lat - med.mlat) <= 1 AND abs(r.lng - med.mlng) <= 1 GROUP BY r.z)
"""

BUYER_SELLER_DISTANCE_SQL = _LOCATED + """
SELECT l.order_id, l.order_item_id,
       2 * 6371 * asin(least(1, sqrt(pow(sin(radians(bl.lat - sl.lat) / 2), 2)
           + cos(radians(sl.lat)) * cos(radians(bl.lat)) * pow(sin(radians(bl.lng - sl.lng) / 2), 2)))) AS distance_km,
       CAST(CAST(o.order_delivered_customer_date AS DATE) - CAST(o.order_purchase_timestamp AS DATE) AS INT) AS delivery_days
FROM l JOIN o USING (order_id) JOIN b USING (customer_id) JOIN merchants m ON l.seller_id = m.seller_id
JOIN loc bl ON b.customer_zip_code_prefix = bl.z JOIN loc sl ON m.seller_zip_code_prefix = sl.z
"""

NEAREST_SELLERS_BY_ZIP_SQL = _LOCATED + """
, pairs AS (SELECT p.z AS zip_prefix, m.seller_id,
                   2 * 6371 * asin(least(1, sqrt(pow(sin(radians(p.lat - s.lat) / 2), 2)
                       + cos(radians(s.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lng - s.lng) / 2), 2)))) AS distance_km
            FROM merchants m JOIN loc s ON m.seller_zip_code_prefix = s.z, loc p)
SELECT zip_prefix, CAST(row_number() OVER (PARTITION BY zip_prefix ORDER BY distance_km, seller_id) AS INT) AS rank,
       seller_id, distance_km
FROM pairs QUALIFY rank <= 5
"""

ORDERS_WITHOUT_PAYMENT_SQL = _DISTINCT + """
SELECT order_id, order_status, order_purchase_timestamp FROM o
WHERE order_id NOT IN (SELECT order_id FROM order_payments)
"""

ORDER_LEAD_TIME_BREAKDOWN_SQL = _DISTINCT + """
, t AS (SELECT order_id, epoch_us(order_purchase_timestamp) AS bought, epoch_us(order_approved_at) AS approved,
               epoch_us(order_delivered_carrier_date) AS sent, epoch_us(order_delivered_customer_date) AS arrived
        FROM d)
SELECT order_id, (approved - bought) / 86400e6 AS approval_days, (sent - approved) / 86400e6 AS handoff_days,
       (arrived - sent) / 86400e6 AS last_mile_days, (arrived - bought) / 86400e6 AS total_days,
       (approved - bought) / nullif(arrived - bought, 0) AS approval_share,
       (sent - approved) / nullif(arrived - bought, 0) AS handoff_share,
       (arrived - sent) / nullif(arrived - bought, 0) AS last_mile_share
FROM t
"""
