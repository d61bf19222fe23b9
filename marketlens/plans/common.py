"""Cleaned relations shared by many queries.

The extracts repeat some rows as exact copies; most reports count each order,
line, payment, review or buyer record once.  These helpers give the
deduplicated relations, and the derived facts several reports share.

Because repeated rows are exact copies, a row filter gives the same result
before or after deduplication.  The helpers take it as ``where`` and apply it
first, so it reaches the Parquet scan (Catalyst cannot move a filter on a
non-key column below the deduplicating aggregate by itself).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.calendar import calendar_days
from marketlens.operators.dedup import distinct_on, first_by
from marketlens.sources.tables import Tables

CANCELED_STATUSES = ("canceled", "unavailable")


def _filtered(df: DataFrame, where: Column | None) -> DataFrame:
    return df if where is None else df.where(where)


def orders(t: Tables, where: Column | None = None) -> DataFrame:
    """Distinct orders (one row per ``order_id``)."""
    return distinct_on(_filtered(t.market_orders, where), ["order_id"])


def lines(t: Tables, where: Column | None = None) -> DataFrame:
    """Distinct order lines (one row per ``order_id, order_item_id``), hash
    partitioned by ``order_id`` so joins to orders reuse the partitioning."""
    return distinct_on(_filtered(t.order_lines, where), ["order_id", "order_item_id"],
                       cluster_by="order_id")


def buyers(t: Tables) -> DataFrame:
    """Distinct buyer records (one row per ``customer_id``)."""
    return distinct_on(t.buyers, ["customer_id"])


def payments(t: Tables, where: Column | None = None) -> DataFrame:
    """Distinct payments (one row per ``order_id, payment_sequential``)."""
    return distinct_on(_filtered(t.order_payments, where), ["order_id", "payment_sequential"],
                       cluster_by="order_id")


def reviews(t: Tables, where: Column | None = None) -> DataFrame:
    """Distinct reviews (one row per ``review_id, order_id``)."""
    return distinct_on(_filtered(t.order_reviews, where), ["review_id", "order_id"])


def events(t: Tables) -> DataFrame:
    """The event feed with each redelivered ``event_id`` kept once: the copy
    with the earliest ``ingest_time``."""
    return first_by(t.order_events, ["event_id"], [F.col("ingest_time")],
                    ["order_id", "order_status", "event_time", "ingest_time"])


def is_delivered() -> Column:
    """Status delivered with a delivery date."""
    return (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()


def not_canceled() -> Column:
    return ~F.col("order_status").isin(*CANCELED_STATUSES)


def order_states(t: Tables, where: Column | None = None) -> DataFrame:
    """Distinct orders with the state of their buyer record (NULL when unknown)."""
    b = buyers(t).select("customer_id", "customer_state")
    return orders(t, where).join(b, "customer_id", "left")


def delivered_orders(o: DataFrame) -> DataFrame:
    """Delivered orders (status delivered, delivery date present) with
    ``delivery_days`` (purchase to delivery), ``delay_days`` (promise to
    delivery, negative when early) and ``late`` (delivered after the promise)."""
    return (o.where(is_delivered())
             .withColumns({
                 "delivery_days": calendar_days("order_delivered_customer_date",
                                                "order_purchase_timestamp"),
                 "delay_days": calendar_days("order_delivered_customer_date",
                                             "order_estimated_delivery_date"),
             })
             .withColumn("late", F.col("delay_days") > 0))


def order_values(t: Tables) -> DataFrame:
    """``order_id, value``: sum of price plus freight over the order's distinct lines."""
    return (lines(t).groupBy("order_id")
                    .agg(F.sum(F.col("price") + F.col("freight_value")).alias("value")))


def person_orders(t: Tables, exclude_canceled: bool = False, with_value: bool = True) -> DataFrame:
    """Distinct orders of known buyers with the buyer's person
    (``customer_unique_id``), state and, with ``with_value``, the order's
    ``value`` (0 without lines)."""
    o = orders(t, not_canceled() if exclude_canceled else None)
    b = buyers(t).select("customer_id", "customer_unique_id", "customer_state")
    po = o.join(b, "customer_id", "inner")
    if not with_value:
        return po
    return (po.join(order_values(t), "order_id", "left")
              .withColumn("value", F.coalesce(F.col("value"), F.lit(0).cast("decimal(23,2)"))))
