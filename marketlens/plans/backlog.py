"""Orders on their way: how many a seller has in flight each day, and how long they stay open."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.calendar import calendar_days
from marketlens.plans import common
from marketlens.sources.tables import Tables

PLACED, DELIVERED = "order_purchase_timestamp", "order_delivered_customer_date"


def _open_or_delivered(t: Tables) -> DataFrame:
    """Distinct orders that are delivered or still to come."""
    undated = (F.col("order_status") == "delivered") & F.col(DELIVERED).isNull()
    return common.orders(t, common.not_canceled() & ~undated)


def daily_overlaps(spans: DataFrame, key: str, counts: dict[str, tuple[str, str]]) -> DataFrame:
    """How many spans of each ``key`` cover each day.

    ``counts`` names for every output column the first day of a span and the day after its
    last; a span that doesn't end after it starts covers nothing.  Each span adds one row
    where it starts and one where it ends, and running totals over the days with changes
    give the rest, so neither a long span nor a busy key makes a row per span and day.
    The first count must cover the others: days on which it is 0 are left out.
    """
    zero = {name: F.lit(0) for name in counts}
    steps = F.array(*[F.struct(F.col(day).alias("day"), *[F.lit(step if c == name else 0).alias(c) for c in zero],
                               (F.col(start) < F.col(end)).alias("real"))
                      for name, (start, end) in counts.items() for day, step in ((start, 1), (end, -1))])
    changes = (spans.select(key, F.explode(steps).alias("s")).where("s.real").groupBy(key, "s.day")
               .agg(*[F.sum(f"s.{name}").alias(name) for name in counts]))
    days = Window.partitionBy(key).orderBy("day")
    totals = changes.select(key, "day", F.lead("day").over(days).alias("until"), *[F.sum(name).over(days).alias(name) for name in counts])
    return (totals.where(F.col(next(iter(counts))) > 0)
            .select(key, F.explode(F.sequence("day", F.date_sub("until", 1))).alias("day"), *counts))


def seller_orders_in_flight(spark: SparkSession, base: str) -> DataFrame:
    """Orders in flight and overdue ones per seller and day, up to the day of the latest purchase."""
    t = Tables(spark, base)
    after_last = F.date_add(F.to_date(t.market_orders.agg(F.max(PLACED)).scalar()), 1)
    placed, promised = F.to_date(PLACED), F.to_date("order_estimated_delivery_date")
    orders = _open_or_delivered(t).select(
        "order_id", placed.alias("placed"), F.greatest(placed, F.date_add(promised, 1)).alias("overdue_from"),
        F.least(F.coalesce(F.to_date(DELIVERED), after_last), after_last).alias("closed"))
    spans = common.lines(t).select("order_id", "seller_id").distinct().join(orders, "order_id")
    return daily_overlaps(spans, "seller_id", {"in_flight": ("placed", "closed"), "overdue": ("overdue_from", "closed")})


def delivery_time_survival(spark: SparkSession, base: str) -> DataFrame:
    """Kaplan-Meier estimate, per buyer state, of the share of orders still open after each number of days."""
    t = Tables(spark, base)
    seen = [PLACED, "order_approved_at", "order_delivered_carrier_date", DELIVERED]
    today = t.market_orders.agg(F.max(F.greatest(*seen))).scalar()
    state = common.buyers(t).select("customer_id", "customer_state")
    days = calendar_days(F.coalesce(F.col(DELIVERED), today), F.col(PLACED))
    observed = (_open_or_delivered(t).join(state, "customer_id", "left")
                .select("customer_state", days.alias("day"), F.col(DELIVERED).isNotNull().cast("bigint").alias("delivered"))
                .where("day >= 0"))
    per_day = observed.groupBy("customer_state", "day").agg(F.count(F.lit(1)).alias("ended"), F.sum("delivered").alias("delivered"))
    by_day = Window.partitionBy("customer_state")
    risk = per_day.withColumn("at_risk", F.sum("ended").over(by_day.orderBy(F.col("day").desc())))
    open_ = F.product(1 - F.col("delivered") / F.col("at_risk")).over(by_day.orderBy("day"))
    return (risk.where("delivered > 0").select("customer_state", F.col("day").cast("int").alias("day"), "at_risk", "delivered",
                                               open_.alias("share_open")))


# Reference SQL (DuckDB dialect) for the tests.

_KNOWN = """
WITH o AS (SELECT DISTINCT * FROM market_orders
           WHERE order_status NOT IN ('canceled', 'unavailable')
             AND NOT (order_status = 'delivered' AND order_delivered_customer_date IS NULL)),
"""

SELLER_ORDERS_IN_FLIGHT_SQL = _KNOWN + """
e AS (SELECT max(order_purchase_timestamp)::DATE AS last FROM market_orders),
s AS (SELECT DISTINCT seller_id, o.* FROM order_lines JOIN o USING (order_id)),
d AS (SELECT seller_id, order_estimated_delivery_date::DATE AS promised, unnest(generate_series(
             order_purchase_timestamp::DATE,
             least(coalesce(order_delivered_customer_date::DATE - 1, last), last), INTERVAL 1 DAY))::DATE AS day
      FROM s, e)
SELECT seller_id, day, count(*) AS in_flight, count(*) FILTER (promised < day) AS overdue FROM d GROUP BY 1, 2
"""

DELIVERY_TIME_SURVIVAL_SQL = _KNOWN + """
e AS (SELECT greatest(max(order_purchase_timestamp), max(order_approved_at), max(order_delivered_carrier_date),
                      max(order_delivered_customer_date))::DATE AS last FROM market_orders),
d AS (SELECT customer_state, order_delivered_customer_date IS NOT NULL AS done,
             coalesce(order_delivered_customer_date::DATE, last) - order_purchase_timestamp::DATE AS day
      FROM o LEFT JOIN (SELECT DISTINCT customer_id, customer_state FROM buyers) b USING (customer_id), e),
k AS (SELECT customer_state, day, count(*) AS delivered,
             (SELECT count(*) FROM d r WHERE r.customer_state IS NOT DISTINCT FROM d.customer_state AND r.day >= d.day) AS at_risk
      FROM d WHERE done AND day >= 0 GROUP BY 1, 2)
SELECT customer_state, CAST(day AS INT) AS day, at_risk, delivered,
       product(1 - delivered / at_risk) OVER (PARTITION BY customer_state ORDER BY day) AS share_open
FROM k
"""
