"""Whole jobs: read the raw extracts, build the marts, publish them.

Every job resolves all of its inputs (files and declared columns) before any
work starts and builds every result plan before the first write, so a missing
input fails the run without touching the published tables.  Each table is
replaced as a whole (see :mod:`marketlens.sources.warehouse`) in the catalog
database ``database``; errors propagate so a failed run exits non-zero.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans import marts
from marketlens.session import warehouse_dir
from marketlens.sources.tables import load_tables
from marketlens.sources.warehouse import (
    add_load, last_load, point_table, replace_table, stored_table, write_contents, write_overwrite,
)

SALES_INPUTS = ("market_orders", "order_lines", "catalog_products", "order_payments", "buyers")
DELIVERY_INPUTS = ("market_orders", "order_lines")
BUSINESS_INPUTS = ("buyers", "market_orders", "order_payments", "order_lines",
                   "catalog_products", "order_reviews")

Published = Callable[[str], None]


def build_sales(spark: SparkSession, base: str) -> DataFrame:
    t = load_tables(spark, base, SALES_INPUTS)
    return marts.sales_table(t.market_orders, t.order_lines, t.catalog_products,
                             t.order_payments, t.buyers)


def build_delivery(spark: SparkSession, base: str) -> DataFrame:
    t = load_tables(spark, base, DELIVERY_INPUTS)
    return marts.delivery_table(t.market_orders, t.order_lines)


def build_business(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    t = load_tables(spark, base, BUSINESS_INPUTS)
    return {
        "state_customers": marts.state_customer_counts_of(t.buyers),
        "state_payment": marts.state_top_payment_type_of(t.buyers, t.market_orders,
                                                         t.order_payments),
        "category_reviews": marts.category_review_counts_of(t.order_lines, t.catalog_products,
                                                            t.order_reviews),
    }


def run_sales_job(spark: SparkSession, base: str, database: str | None = None,
                  on_published: Published | None = None) -> None:
    """Build the sales table and replace it."""
    replace_table(build_sales(spark, base), "sales", database)
    if on_published:
        on_published("sales")


def run_delivery_job(spark: SparkSession, base: str, database: str | None = None,
                     on_published: Published | None = None) -> None:
    """Build the delivery table and replace it."""
    replace_table(build_delivery(spark, base), "delivery", database)
    if on_published:
        on_published("delivery")


def run_business_job(spark: SparkSession, base: str, database: str | None = None,
                     on_published: Published | None = None) -> None:
    """Build and write the three business tables, then replace each, so an error in any of them leaves all three as they were."""
    written = {name: write_contents(df, name, database) for name, df in build_business(spark, base).items()}
    for name, path in written.items():
        point_table(spark, name, path, database)
        if on_published:
            on_published(name)


def run_all_marts(spark: SparkSession, base: str, database: str | None = None,
                  on_published: Published | None = None) -> None:
    """Sales, delivery and business jobs in sequence."""
    run_sales_job(spark, base, database, on_published)
    run_delivery_job(spark, base, database, on_published)
    run_business_job(spark, base, database, on_published)


MART_TABLES = ("sales", "delivery", "state_customers", "state_payment", "category_reviews")


def sales_mart_job(spark: SparkSession, base: str, database: str | None = None) -> DataFrame:
    """Run the sales job and return the published sales table."""
    run_sales_job(spark, base, database)
    return stored_table(spark, "sales", database)


def delivery_mart_job(spark: SparkSession, base: str, database: str | None = None) -> DataFrame:
    """Run the delivery job and return the published delivery table."""
    run_delivery_job(spark, base, database)
    return stored_table(spark, "delivery", database)


def stored_row_counts(spark: SparkSession, database: str | None, names) -> DataFrame:
    """``table_name, rows`` for stored tables, counted by Spark."""
    named = [stored_table(spark, n, database).select(F.lit(n).alias("table_name")) for n in names]
    return reduce(DataFrame.unionByName, named).groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))


def business_marts_job(spark: SparkSession, base: str, database: str | None = None) -> DataFrame:
    """Run the business job; one row per table written with its row count,
    read back after the write."""
    run_business_job(spark, base, database)
    return stored_row_counts(spark, database, ["state_customers", "state_payment", "category_reviews"])


def sales_mart_partitioned_write(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write the sales table partitioned by purchase month (one folder per
    month, replaced as a whole) and report rows and revenue per partition,
    read back from the folders."""
    path = path or f"{warehouse_dir(spark)}/sales_by_month"
    s = build_sales(spark, base).withColumn("month", F.trunc("date", "month"))
    s.write.mode("overwrite").partitionBy("month").parquet(path)
    return (spark.read.parquet(path).groupBy(F.col("month").cast("date").alias("month"))
                .agg(F.count(F.lit(1)).alias("rows"), F.sum("revenue").alias("revenue")))


LOAD_FORMAT = "%Y-%m-%d %H.%M.%S.%f"  # partition names can't hold colons everywhere
SALES_LOADS = "sales_incremental"


def new_sales(spark: SparkSession, base: str, database: str | None = None,
              upto: dt.datetime | None = None) -> tuple[DataFrame, str] | None:
    """Sales rows of the orders purchased after the last load and up to ``upto`` (all later
    ones when None), and the mark of the load: the last purchase time that it covers.
    None when there are no such orders."""
    mark = last_load(spark, SALES_LOADS, database)
    t = load_tables(spark, base, SALES_INPUTS)
    o, ts = t.market_orders, F.col("order_purchase_timestamp")
    if mark is not None:
        o = o.where(ts > F.lit(str(dt.datetime.strptime(mark, LOAD_FORMAT))).cast("timestamp_ntz"))
    if upto is not None:
        o = o.where(ts <= F.lit(str(upto)).cast("timestamp_ntz"))
    last = o.agg(F.max(ts)).first()[0]
    if last is None:
        return None
    rows = marts.sales_table(o, t.order_lines, t.catalog_products, t.order_payments, t.buyers)
    return rows, last.strftime(LOAD_FORMAT)


def append_sales_increment(spark: SparkSession, base: str, database: str | None = None,
                           upto: dt.datetime | None = None) -> bool:
    """Add the sales rows of new orders up to ``upto`` to the stored ones; True when there were any."""
    found = new_sales(spark, base, database, upto)
    if found:
        add_load(found[0], SALES_LOADS, found[1], database)
    return found is not None


def table_overwrite(spark: SparkSession, base: str, path: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Replace a table through a Spark data source (here a file format) twice with the
    delivery table and read it back: the second write replaces the first rather than
    adding to it."""
    path = path or f"{warehouse_dir(spark)}/delivery_export"
    table = build_delivery(spark, base)
    write_overwrite(table, fmt, path=path)
    write_overwrite(table, fmt, path=path)
    return spark.read.format(fmt).load(path)


# Reference SQL (DuckDB dialect) for the tests.

SALES_MART_JOB_SQL = marts.SALES_SQL

DELIVERY_MART_JOB_SQL = marts.DELIVERY_SQL

TABLE_OVERWRITE_SQL = marts.DELIVERY_SQL

SALES_MART_PARTITIONED_WRITE_SQL = """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS rows, sum(revenue) AS revenue
FROM (""" + marts.SALES_SQL + """) GROUP BY 1
"""

BUSINESS_MARTS_JOB_SQL = """
SELECT 'state_customers' AS table_name, count(*) AS rows
FROM (SELECT DISTINCT customer_state FROM buyers)
UNION ALL
SELECT 'state_payment', count(DISTINCT b.customer_state) + max(CASE WHEN b.customer_state IS NULL THEN 1 ELSE 0 END)
FROM buyers b JOIN market_orders o ON b.customer_id = o.customer_id JOIN order_payments p ON o.order_id = p.order_id
UNION ALL
SELECT 'category_reviews', count(*)
FROM (SELECT DISTINCT cp.product_category_name FROM order_lines l JOIN catalog_products cp ON l.product_id = cp.product_id)
"""
