"""Removing the personal data of persons who stopped buying."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans import common
from marketlens.session import materialize
from marketlens.sources.tables import load_tables
from marketlens.sources.warehouse import DATABASE, full_name, stored_table

KEEP_DAYS = 730
PERSONAL = ("customer_unique_id", "customer_zip_code_prefix", "customer_city")
WRITTEN = ("review_comment_title", "review_comment_message")


def expired_buyers(buyers: DataFrame, orders: DataFrame, days: int = KEEP_DAYS) -> DataFrame:
    """``customer_id`` of all buyer records of persons whose last order is more than ``days``
    days older than the latest order of all.  Persons without orders don't expire."""
    last = (buyers.join(orders, "customer_id").groupBy("customer_unique_id")
            .agg(F.max("order_purchase_timestamp").alias("last")))
    today = orders.agg(F.max("order_purchase_timestamp")).scalar()
    gone = last.where(F.col("last") < today - F.expr(f"INTERVAL {days} DAYS"))
    return buyers.join(gone, "customer_unique_id", "left_semi").select("customer_id")


def _store(df: DataFrame, name: str, database: str | None) -> None:
    """Overwrite a table in place.  Other jobs keep the earlier files of a table for queries
    that still read them; these must not outlive the run."""
    home = df.sparkSession.catalog.getDatabase(database or DATABASE).locationUri
    df.write.mode("overwrite").format("parquet").option("path", f"{home}/{name}").saveAsTable(full_name(database, name))


def personal_data_retention_job(spark: SparkSession, base: str, database: str | None = None) -> DataFrame:
    """Store buyers and reviews without the personal data and texts of expired persons.

    Returns the stored buyer table, one row per buyer record, with the number of
    reviews that lost their text (``texts_removed``).
    """
    t = load_tables(spark, base, ("buyers", "market_orders", "order_reviews"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database or DATABASE}`")
    buyers, orders = common.buyers(t), common.orders(t).select("order_id", "customer_id", "order_purchase_timestamp")
    expired = materialize(expired_buyers(buyers, orders).withColumn("expired", F.lit(True)), "expired-buyers")
    silenced = orders.join(expired, "customer_id").select("order_id", "customer_id", "expired")
    reviews = common.reviews(t)
    had_text = F.coalesce(*WRITTEN).isNotNull()
    removed = reviews.where(had_text).join(silenced, "order_id").groupBy("customer_id").agg(F.count(F.lit(1)).alias("texts_removed"))

    def without(columns: tuple[str, ...]) -> dict:
        return {c: F.when(F.col("expired").isNull(), F.col(c)) for c in columns}

    _store(reviews.join(silenced.drop("customer_id"), "order_id", "left").withColumns(without(WRITTEN))
           .select(reviews.columns), "reviews_retained", database)
    _store(buyers.join(expired, "customer_id", "left").withColumns(without(PERSONAL)).join(removed, "customer_id", "left")
           .select(*buyers.columns, F.coalesce("texts_removed", F.lit(0)).alias("texts_removed")), "buyers_retained", database)
    return stored_table(spark, "buyers_retained", database)


# Reference SQL (DuckDB dialect) for the tests.

PERSONAL_DATA_RETENTION_JOB_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, order_purchase_timestamp AS bought FROM market_orders),
     b AS (SELECT DISTINCT * FROM buyers),
     x AS (SELECT customer_unique_id FROM b JOIN o USING (customer_id) GROUP BY 1
           HAVING max(bought) < (SELECT max(bought) FROM o) - INTERVAL 730 DAY),
     r AS (SELECT customer_id, count(DISTINCT (review_id, order_id)) AS n FROM order_reviews JOIN o USING (order_id)
           WHERE review_comment_title IS NOT NULL OR review_comment_message IS NOT NULL GROUP BY 1)
SELECT b.customer_id, CASE WHEN x.customer_unique_id IS NULL THEN b.customer_unique_id END AS customer_unique_id,
       CASE WHEN x.customer_unique_id IS NULL THEN customer_zip_code_prefix END AS customer_zip_code_prefix,
       CASE WHEN x.customer_unique_id IS NULL THEN customer_city END AS customer_city, customer_state,
       CASE WHEN x.customer_unique_id IS NULL THEN 0 ELSE coalesce(r.n, 0) END AS texts_removed
FROM b LEFT JOIN x ON b.customer_unique_id = x.customer_unique_id LEFT JOIN r ON b.customer_id = r.customer_id
"""
