"""A sales table whose revenue can be summed.

The plain sales table repeats every payment on every line of its order, so its revenue
counts money several times.  Here each order's payments are split over its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.allocation import split_amount
from marketlens.plans import common
from marketlens.plans.jobs import SALES_INPUTS
from marketlens.sources.tables import Tables, load_tables
from marketlens.sources.warehouse import replace_table


def additive_sales(t: Tables) -> DataFrame:
    """One row per line of each distinct order, or one without a line; ``revenue`` adds up to the money paid."""
    paid = common.payments(t).groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    lines = common.lines(t).select("order_id", "order_item_id", "product_id", "seller_id",
                                   (F.col("price") + F.col("freight_value")).alias("value"))
    orders = common.orders(t).select("order_id", "customer_id", "order_purchase_timestamp")
    sold = orders.join(lines, "order_id", "left").join(paid, "order_id", "left")
    sold = split_amount(sold, "order_id", "paid", "value", "order_item_id", "revenue")
    products = t.catalog_products.select("product_id", F.col("product_category_name").alias("product_category"))
    buyers = common.buyers(t).select("customer_id", F.col("customer_city").alias("city"), F.col("customer_state").alias("state"))
    return (sold.join(products, "product_id", "left").join(buyers, "customer_id", "left")
            .select(F.col("order_id").alias("sales_id"), "order_item_id", "customer_id", "seller_id", "product_category",
                    F.to_date("order_purchase_timestamp").alias("date"), "revenue", "city", "state"))


def additive_sales_job(spark: SparkSession, base: str, database: str | None = None) -> DataFrame:
    """Replace the stored additive sales table and return it."""
    return replace_table(additive_sales(load_tables(spark, base, SALES_INPUTS)), "additive_sales", database)


# Reference SQL (DuckDB dialect) for the tests.

ADDITIVE_SALES_JOB_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, order_purchase_timestamp FROM market_orders),
     l AS (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, CAST((price + freight_value) * 100 AS HUGEINT) AS w FROM order_lines),
     p AS (SELECT order_id, CAST(sum(payment_value) * 100 AS HUGEINT) AS paid
           FROM (SELECT DISTINCT order_id, payment_sequential, payment_value FROM order_payments) GROUP BY order_id),
     b AS (SELECT DISTINCT customer_id, customer_city, customer_state FROM buyers),
     s AS (SELECT o.*, l.* EXCLUDE (order_id), coalesce(paid, 0) AS cents, coalesce(sum(w) OVER k, 0) AS total, count(*) OVER k AS n
           FROM o LEFT JOIN l ON o.order_id = l.order_id LEFT JOIN p ON o.order_id = p.order_id
           WINDOW k AS (PARTITION BY o.order_id)),
     c AS (SELECT *, CASE WHEN total = 0 THEN cents // n ELSE cents * w // total END AS part,
                  CASE WHEN total = 0 THEN cents % n ELSE cents * w % total END AS rest FROM s),
     r AS (SELECT *, part + CASE WHEN row_number() OVER (PARTITION BY order_id ORDER BY rest DESC, order_item_id)
                                      <= cents - sum(part) OVER (PARTITION BY order_id) THEN 1 ELSE 0 END AS share FROM c)
SELECT r.order_id AS sales_id, order_item_id, r.customer_id, seller_id, product_category_name AS product_category,
       CAST(order_purchase_timestamp AS DATE) AS date, CAST(share AS DECIMAL(22, 2)) / 100 AS revenue,
       customer_city AS city, customer_state AS state
FROM r LEFT JOIN catalog_products cp ON r.product_id = cp.product_id LEFT JOIN b ON r.customer_id = b.customer_id
"""
