"""Batch jobs over the order-status event feed: current status merge, status
history (type-2 slowly changing dimension) and status as of a date.

The feed redelivers some events; every job first keeps one copy per
``event_id`` (the earliest ingested, see :func:`marketlens.plans.common.events`).
An order's latest event is the one with the greatest ``event_time``, ties by
the greatest ``event_id``, so the order in which events arrive never matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.calendar import epoch_micros, hours_between
from marketlens.operators.medians import exact_medians
from marketlens.operators.sequence import previous_in_key
from marketlens.plans import common
from marketlens.session import materialize
from marketlens.sources.tables import Tables
from marketlens.sources.warehouse import replace_table, stored_table


def latest_status(events: DataFrame) -> DataFrame:
    """``order_id, order_status, event_time, event_id`` of each order's latest event."""
    return (events.groupBy("order_id")
            .agg(F.max_by(F.struct("order_status", "event_time", "event_id"),
                          F.struct("event_time", "event_id")).alias("_l"))
            .select("order_id", "_l.*"))


CURRENT_ORDERS = "orders_current"


def init_current_orders(spark, base: str, database: str | None = None) -> None:
    """(Re)create the current-orders table from the distinct raw orders."""
    t = Tables(spark, base)
    target = common.orders(t).select(
        "order_id", "order_status", "order_purchase_timestamp",
        F.lit(None).cast("timestamp_ntz").alias("status_updated_at"),
        F.lit(None).cast("bigint").alias("status_event_id"))
    replace_table(target, CURRENT_ORDERS, database)


def merge_order_status(events: DataFrame, database: str | None = None, table: str = CURRENT_ORDERS) -> None:
    """Upsert each order's latest event status into the stored table.

    Orders known to the table take the event's status when the event is later
    than the stored one (by time, then id); orders only in the events are
    inserted.  Neither the order of merges nor a repeat changes the table.  The new
    contents replace the old ones as a whole."""
    current = stored_table(events.sparkSession, table, database)
    latest = latest_status(events).select(
        "order_id", F.col("order_status").alias("_ev_status"), F.col("event_time").alias("_ev_time"),
        F.col("event_id").alias("_ev_id"))
    take = F.col("_ev_time").isNotNull() & (
        F.col("status_updated_at").isNull() |
        (F.struct("_ev_time", "_ev_id") > F.struct("status_updated_at", "status_event_id")))
    merged = current.join(latest, "order_id", "full").select(
        "order_id",
        F.when(take, F.col("_ev_status")).otherwise(F.col("order_status")).alias("order_status"),
        "order_purchase_timestamp",
        F.when(take, F.col("_ev_time")).otherwise(F.col("status_updated_at")).alias("status_updated_at"),
        F.when(take, F.col("_ev_id")).otherwise(F.col("status_event_id")).alias("status_event_id"))
    replace_table(merged, table, database)


def order_status_merge(spark, base: str, database: str | None = None) -> DataFrame:
    """Current orders table after merging the event feed's latest statuses."""
    init_current_orders(spark, base, database)
    merge_order_status(common.events(Tables(spark, base)), database)
    return stored_table(spark, CURRENT_ORDERS, database).drop("status_event_id")


def status_stays(events: DataFrame) -> DataFrame:
    """Consecutive events of an order with the same status merged into one stay, with
    the start (``_next_valid_from``), position and status of the order's next one.

    A period starts where the status differs from the previous event's.  Both
    the previous event and the next period start are found with
    :func:`previous_in_key` (per order and day, the second pass in reverse
    time order), and event counts come from positions, so an order with a
    very long history is not sequenced in one task.
    """
    ev = events.select("order_id", "event_id", "order_status", "event_time")
    seq = previous_in_key(ev, "order_id", ["event_time", "event_id"], ["order_status"],
                          F.to_date("event_time"), position="_pos")
    starts = (seq.where(F.col("previous_order_status").isNull() |
                        (F.col("previous_order_status") != F.col("order_status")))
              .select("order_id", "order_status", F.col("event_time").alias("valid_from"),
                      "_pos", (-epoch_micros("event_time")).alias("_rt"),
                      (-F.col("event_id")).alias("_rid")))
    return previous_in_key(starts, "order_id", ["_rt", "_rid"], ["valid_from", "_pos", "order_status"],
                           -F.unix_date(F.to_date("valid_from")), prefix="_next_", position="_rpos")


def status_history(events: DataFrame) -> DataFrame:
    """Status periods per order: ``valid_to`` is the start of the next period (NULL for
    the current one) and ``events`` counts the merged events."""
    totals = events.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))
    return (status_stays(events).join(totals, "order_id", "inner")
            .select("order_id", "valid_from", "order_status",
                    F.col("_next_valid_from").alias("valid_to"),
                    F.col("_next_valid_from").isNull().alias("is_current"),
                    (F.coalesce(F.col("_next__pos"), F.col("_n") + 1) - F.col("_pos"))
                    .cast("bigint").alias("events")))


def order_status_history_scd2(spark, base: str, database: str | None = None) -> DataFrame:
    """Store the status history (one current row per order) and return it."""
    return replace_table(status_history(common.events(Tables(spark, base))), "order_status_history", database)


def status_transition_times(spark, base: str) -> DataFrame:
    """Which status follows which, how often, and how many hours orders stay before it."""
    change = ["from_status", "to_status"]
    stays = materialize(status_stays(common.events(Tables(spark, base))).select(
        "order_id", F.col("order_status").alias("from_status"), F.col("_next_order_status").alias("to_status"),
        hours_between("_next_valid_from", "valid_from").alias("hours")), "status-stays")
    counts = stays.groupBy(*change).agg(F.count(F.lit(1)).alias("stays"), F.avg("hours").alias("avg_hours"))
    orders = stays.select(*change, "order_id").distinct().groupBy(*change).agg(F.count(F.lit(1)).alias("orders"))
    medians = exact_medians(stays.where("to_status IS NOT NULL"), change, "hours", "median_hours")
    same = F.col("c.from_status").eqNullSafe(F.col("o.from_status")) & F.col("c.to_status").eqNullSafe(F.col("o.to_status"))
    share = F.col("stays") / F.sum("stays").over(Window.partitionBy("from_status"))
    return (counts.alias("c").join(orders.alias("o"), same).select("c.*", "orders").join(medians, change, "left")
            .select(*change, "stays", "orders", share.alias("share"), "avg_hours", "median_hours"))


def order_status_as_of(spark, base: str) -> DataFrame:
    """Each order's status at its promised delivery date (orders with events).
    An order has one promise, so its events are joined to it once and the latest
    one up to the promise is an aggregate."""
    t = Tables(spark, base)
    o = common.orders(t).select("order_id", "order_estimated_delivery_date")
    in_time = F.when(F.col("event_time") <= F.col("order_estimated_delivery_date"), F.struct("event_time", "event_id"))
    return (common.events(t).join(o, "order_id").groupBy("order_id", "order_estimated_delivery_date")
            .agg(F.max_by("order_status", in_time).alias("status_at_promise"))
            .withColumn("delivered_by_promise", F.coalesce(F.col("status_at_promise") == "delivered", F.lit(False))))


# Reference SQL (DuckDB dialect) for the tests.

_EVENTS = """
WITH ev AS (SELECT event_id, arg_min(order_id, ingest_time) AS order_id,
                   arg_min(order_status, ingest_time) AS order_status,
                   arg_min(event_time, ingest_time) AS event_time
            FROM order_events GROUP BY event_id),
     o AS (SELECT DISTINCT * FROM market_orders)
"""

ORDER_STATUS_MERGE_SQL = _EVENTS + """
, latest AS (SELECT order_id, arg_max(order_status, (event_time, event_id)) AS s, max(event_time) AS t
             FROM ev GROUP BY 1)
SELECT coalesce(o.order_id, latest.order_id) AS order_id, coalesce(latest.s, o.order_status) AS order_status,
       o.order_purchase_timestamp, latest.t AS status_updated_at
FROM o FULL JOIN latest ON o.order_id = latest.order_id
"""

ORDER_STATUS_HISTORY_SCD2_SQL = _EVENTS + """
, s AS (SELECT *, coalesce(lag(order_status) OVER w <> order_status, true) AS st
        FROM ev WINDOW w AS (PARTITION BY order_id ORDER BY event_time, event_id)),
  n AS (SELECT *, sum(CAST(st AS INT)) OVER (PARTITION BY order_id ORDER BY event_time, event_id) AS period FROM s),
  p AS (SELECT order_id, period, arg_min(order_status, (event_time, event_id)) AS order_status,
               min(event_time) AS valid_from, count(*) AS events FROM n GROUP BY 1, 2)
SELECT order_id, valid_from, order_status, lead(valid_from) OVER w AS valid_to,
       lead(valid_from) OVER w IS NULL AS is_current, events
FROM p WINDOW w AS (PARTITION BY order_id ORDER BY period)
"""

ORDER_STATUS_AS_OF_SQL = _EVENTS + """
, x AS (SELECT o.order_id, o.order_estimated_delivery_date,
               (SELECT arg_max(ev.order_status, (ev.event_time, ev.event_id)) FROM ev
                WHERE ev.order_id = o.order_id AND ev.event_time <= o.order_estimated_delivery_date) AS status_at_promise
        FROM (SELECT DISTINCT order_id, order_estimated_delivery_date FROM o) o
        WHERE o.order_id IN (SELECT order_id FROM ev))
SELECT *, coalesce(status_at_promise = 'delivered', false) AS delivered_by_promise FROM x
"""

STATUS_TRANSITION_TIMES_SQL = _EVENTS + """
, s AS (SELECT *, coalesce(lag(order_status) OVER w <> order_status, true) AS st
        FROM ev WINDOW w AS (PARTITION BY order_id ORDER BY event_time, event_id)),
  p AS (SELECT order_id, order_status, event_time, lead(order_status) OVER w AS to_status, lead(event_time) OVER w AS until
        FROM s WHERE st WINDOW w AS (PARTITION BY order_id ORDER BY event_time, event_id)),
  h AS (SELECT *, (epoch_us(until) - epoch_us(event_time)) / 3600e6 AS hours FROM p)
SELECT order_status AS from_status, to_status, count(*) AS stays, count(DISTINCT order_id) AS orders,
       count(*) / sum(count(*)) OVER (PARTITION BY order_status) AS share, avg(hours) AS avg_hours, median(hours) AS median_hours
FROM h GROUP BY 1, 2
"""
