"""Bursts of new orders per seller, to warn sellers of sudden demand.

The stream sorts ``created`` events into those that arrived in time and late ones.  An
event shows by itself whether it is late, and a redelivered one adds nothing to a set of
orders, so the stream keeps no state and takes events in any order.

Bursts are joined from hours: orders of one seller within an hour always belong
together, which leaves one small row per seller and hour to be compared in order, however
many orders a seller has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.calendar import hour_start, seconds_between
from marketlens.session import shared_dir
from marketlens.sources.tables import read_table
from marketlens.streaming.feed import LATE_AFTER_HOURS, read_event_stream, run_available
from marketlens.streaming.sinks import BatchFolderSink, read_all

GAP_HOURS = 6
CREATED_SCHEMA = "event_id bigint, order_id string, event_time timestamp_ntz, ingest_time timestamp_ntz, late boolean"


def follow_created(events: DataFrame, root: str) -> None:
    """Write the new ``created`` events of a stream under ``root``, late ones to folders of their own."""
    late = seconds_between("ingest_time", "event_time") > LATE_AFTER_HOURS * 3600
    created = (events.where(F.col("order_status") == "created")
               .select("event_id", "order_id", "event_time", "ingest_time", late.alias("late")))
    run_available(created, BatchFolderSink(f"{root}/table", ["late"]), f"{root}/checkpoint", "append")


def created_in_time(spark: SparkSession, root: str) -> DataFrame:
    """``order_id, event_time`` of the created events that arrived in time."""
    return read_all(spark, f"{root}/table", CREATED_SCHEMA).where(~F.col("late")).select("order_id", "event_time")


def created_too_late(spark: SparkSession, root: str) -> DataFrame:
    """Created events of which no copy arrived in time, each with its first arrival."""
    events = read_all(spark, f"{root}/table", CREATED_SCHEMA)
    return (events.where("late").join(events.where(~F.col("late")), "event_id", "left_anti")
            .groupBy("event_id", "order_id", "event_time").agg(F.min("ingest_time").alias("ingest_time")))


def order_bursts(created: DataFrame, lines: DataFrame, gap_hours: int = GAP_HOURS, least: int = 2) -> DataFrame:
    """Per seller, runs of at least ``least`` orders, each created less than ``gap_hours``
    (1 or more) after the one before.

    ``orders`` and ``items`` count the distinct orders of a run and the seller's lines in them.
    """
    shipped = (lines.select("order_id", "order_item_id", "seller_id").distinct()
               .groupBy("order_id", "seller_id").agg(F.count(F.lit(1)).alias("items")))
    orders = created.distinct().join(shipped, "order_id").withColumn("hour", hour_start("event_time"))
    hours = orders.groupBy("seller_id", "hour").agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    in_turn = Window.partitionBy("seller_id").orderBy("hour")
    pause = seconds_between("first", F.lag("last").over(in_turn))
    starts = F.when(pause.isNull() | (pause >= gap_hours * 3600), F.col("first"))
    hours = (hours.withColumn("starts", starts)
             .withColumn("burst_start", F.last("starts", ignorenulls=True).over(in_turn)))
    # orders first: an order created twice in a burst counts once, and a busy seller's orders spread over tasks
    return (orders.join(hours.select("seller_id", "hour", "burst_start"), ["seller_id", "hour"])
            .groupBy("seller_id", "burst_start", "order_id")
            .agg(F.max("event_time").alias("last"), F.max("items").alias("items"))
            .groupBy("seller_id", "burst_start")
            .agg(F.max("last").alias("burst_end"), F.count(F.lit(1)).alias("orders"), F.sum("items").alias("items"))
            .where(F.col("orders") >= least))


def stream_seller_order_bursts(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Bursts of new orders per seller, from the event feed."""
    root = root or shared_dir(spark, "order-bursts")
    follow_created(read_event_stream(spark, base), root)
    return order_bursts(created_in_time(spark, root), read_table(spark, base, "order_lines"))


# Reference SQL (DuckDB dialect) for the tests.

STREAM_SELLER_ORDER_BURSTS_SQL = """
WITH ev AS (SELECT event_id, arg_min(order_id, ingest_time) AS order_id, arg_min(order_status, ingest_time) AS order_status,
                   arg_min(event_time, ingest_time) AS event_time, min(ingest_time) AS ingest_time
            FROM order_events GROUP BY event_id),
     l AS (SELECT order_id, seller_id, count(DISTINCT order_item_id) AS items FROM order_lines GROUP BY ALL),
     e AS (SELECT seller_id, event_time, order_id, items FROM ev JOIN l USING (order_id)
           WHERE order_status = 'created' AND ingest_time <= event_time + INTERVAL 6 HOUR),
     marked AS (SELECT *, CASE WHEN event_time < lag(event_time) OVER w + INTERVAL 6 HOUR THEN 0 ELSE 1 END AS fresh
                FROM e WINDOW w AS (PARTITION BY seller_id ORDER BY event_time, order_id)),
     runs AS (SELECT *, sum(fresh) OVER (PARTITION BY seller_id ORDER BY event_time, order_id) AS run FROM marked),
     once AS (SELECT seller_id, run, order_id, min(event_time) AS first, max(event_time) AS last, max(items) AS items
              FROM runs GROUP BY ALL)
SELECT seller_id, min(first) AS burst_start, max(last) AS burst_end, count(*) AS orders, CAST(sum(items) AS BIGINT) AS items
FROM once GROUP BY seller_id, run HAVING count(*) >= 2
"""
