"""Orders as nested documents, for customer service to look up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans import common
from marketlens.session import shared_dir
from marketlens.sources.tables import Tables
from marketlens.sources.warehouse import write_overwrite

# microseconds, which the JSON writer leaves out by itself
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _listed(rows: DataFrame, name: str, order: list[str], fields: list[str]) -> DataFrame:
    """Per order, the ``fields`` of its rows as a list ascending by the columns ``order``."""
    row = F.struct(*[F.col(c).alias(f"by_{c}") for c in order], F.struct(*fields).alias("row"))
    return rows.groupBy("order_id").agg(F.sort_array(F.collect_list(row)).getField("row").alias(name))


def order_documents(t: Tables) -> DataFrame:
    """One document per order with its buyer, lines, payments, reviews and status history.

    Lists are empty when an order has no such rows; an unknown buyer is NULL.
    """
    buyers = common.buyers(t).select("customer_id", F.struct(
        "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state").alias("buyer"))
    categories = t.catalog_products.select("product_id", "product_category_name")
    lists = {
        "lines": _listed(common.lines(t).join(categories, "product_id", "left"), "lines", ["order_item_id"],
                         ["order_item_id", "product_id", "product_category_name", "seller_id", "price", "freight_value"]),
        "payments": _listed(common.payments(t), "payments", ["payment_sequential"],
                            ["payment_sequential", "payment_type", "payment_installments", "payment_value"]),
        "reviews": _listed(common.reviews(t), "reviews", ["review_id"],
                           ["review_id", "review_score", "review_comment_title", "review_comment_message"]),
        "history": _listed(common.events(t), "history", ["event_time", "event_id"],
                           ["event_id", "order_status", "event_time"]),
    }
    found = common.orders(t).join(buyers, "customer_id", "left")
    for rows in lists.values():
        found = found.join(rows, "order_id", "left")
    return found.select("order_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date",
                        "order_estimated_delivery_date", "buyer",
                        *[F.coalesce(name, F.array().cast(found.schema[name].dataType)).alias(name) for name in lists])


def order_documents_job(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Export the documents as JSON lines to ``path``, in place of an earlier export, and read them back."""
    path = path or shared_dir(spark, "order-documents")
    documents = order_documents(Tables(spark, base))
    write_overwrite(documents, "json", JSON_OPTIONS, path=path)
    return spark.read.schema(documents.schema).options(**JSON_OPTIONS).json(path)
