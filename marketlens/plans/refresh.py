"""Bringing the stored delivery table up to date from a newer extract.

The table is stored by purchase month.  Orders whose delivery rows differ from the
stored ones are found by comparing one short summary per order, and only the months
that hold such orders are written again.  Most changes concern recent orders, so most
of the table stays untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.plans import marts
from marketlens.session import materialize
from marketlens.sources.warehouse import full_name, replace_partitions, stored_table

DELIVERIES, MONTH = "delivery_by_month", "purchase_month"


def deliveries_by_month(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """The delivery table with the month of purchase."""
    month = orders.groupBy("order_id").agg(
        F.coalesce(F.date_format(F.min("order_purchase_timestamp"), "yyyy-MM"), F.lit("unknown")).alias(MONTH))
    return marts.delivery_table(orders, lines).join(month, "order_id")


def _summary(deliveries: DataFrame, side: str) -> DataFrame:
    """One row per order that changes when any of its delivery rows does, whatever their order."""
    row = [F.col(c) for c in marts.DELIVERY_OUTPUT]

    def total(*columns: Column) -> Column:
        return F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))

    return deliveries.groupBy("order_id").agg(
        F.struct(F.count(F.lit(1)), total(*row, *[c.isNull() for c in row]), total(F.lit(1), *row)).alias(side),
        F.min(MONTH).alias(f"{side}_month"))


def refresh_deliveries(orders: DataFrame, lines: DataFrame, database: str | None = None) -> DataFrame:
    """Bring the stored delivery table in line with an extract.

    Returns ``order_id, change`` of every order in the extract's delivery table or the
    stored one: 'inserted', 'updated', 'removed' or 'unchanged'.  All new rows are
    written before the stored table changes, and a repeated refresh changes nothing.
    """
    spark = orders.sparkSession
    fresh = deliveries_by_month(orders, lines)
    known = spark.catalog.tableExists(full_name(database, DELIVERIES))
    stored = stored_table(spark, DELIVERIES, database) if known else fresh.limit(0)
    both = _summary(fresh, "new").join(_summary(stored, "old"), "order_id", "full")
    change = (F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "removed")
              .when(F.col("old") != F.col("new"), "updated").otherwise("unchanged"))
    changes = materialize(both.select("order_id", change.alias("change"), "new_month", "old_month"), "delivery-changes")
    months = (changes.where("change <> 'unchanged'").select(F.explode(F.array("new_month", "old_month")).alias("m"))
              .where("m IS NOT NULL").distinct().orderBy("m"))
    stale = [r.m for r in months.collect()]
    if stale:
        replace_partitions(fresh, DELIVERIES, MONTH, stale, database)
    return changes.select("order_id", "change")
