"""Order documents hold every row of their orders once, in order and unchanged."""

from pyspark.sql import functions as F

from marketlens.plans.documents import order_documents, order_documents_job
from marketlens.session import shared_dir
from marketlens.sources.tables import Tables
from tests.helpers import assert_same_rows, data_dir, duck

LISTS = {
    "lines": "SELECT DISTINCT l.order_id, order_item_id, product_id, product_category_name, seller_id, price, freight_value "
             "FROM order_lines l LEFT JOIN catalog_products USING (product_id)",
    "payments": "SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value FROM order_payments",
    "reviews": "SELECT DISTINCT order_id, review_id, review_score, review_comment_title, review_comment_message FROM order_reviews",
    "history": "SELECT DISTINCT order_id, event_id, order_status, event_time FROM order_events",
}


def test_export_holds_each_row_once_and_replaces_the_earlier_one(spark):
    base, path = data_dir("odd"), shared_dir(spark, "test-documents")
    order_documents_job(spark, base, path)
    docs = order_documents_job(spark, base, path).cache()
    con = duck(base)
    assert docs.count() == con.execute("SELECT count(DISTINCT order_id) FROM market_orders").fetchone()[0]
    for name, sql in LISTS.items():
        assert docs.where(F.col(name).isNull()).count() == 0
        rows = docs.select("order_id", F.explode(name).alias("r")).select("order_id", "r.*").toPandas()
        assert_same_rows(rows, con.execute(f"SELECT * FROM ({sql}) WHERE order_id IN (SELECT order_id FROM market_orders)").df())
    history = [[(e.event_time, e.event_id) for e in r.history] for r in docs.select("history").collect()]
    assert all(h == sorted(h) for h in history)
    assert docs.exceptAll(order_documents(Tables(spark, base))).count() == 0
