"""Whole jobs: partitioned output, replacement on rerun, failures raise."""

import os

import pytest
from pyspark.errors import AnalysisException

from marketlens.plans import jobs
from marketlens.session import shared_dir
from marketlens.sources.warehouse import stored_table
from marketlens.sources.tables import MissingColumnError
from tests.helpers import data_dir


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_missing_input_fails_before_any_write(spark):
    database = "test_missing"
    with pytest.raises(Exception):
        jobs.run_sales_job(spark, shared_dir(spark, "no-such-input"), database)
    with pytest.raises(AnalysisException):
        stored_table(spark, "sales", database)


def test_missing_column_fails(spark):
    database = "test_missing_column"
    src = shared_dir(spark, "narrow-input")
    base = data_dir("sf0.001")
    for name in jobs.DELIVERY_INPUTS:
        df = spark.read.parquet(f"{base}/{name}.parquet")
        if name == "order_lines":
            df = df.drop("seller_id")
        df.write.parquet(f"{src}/{name}.parquet")
    with pytest.raises(MissingColumnError):
        jobs.run_delivery_job(spark, src, database)


def test_status_merge_is_idempotent_and_inserts_unknown_orders(spark):
    from marketlens.plans import common, events
    from marketlens.sources.tables import Tables
    database = "test_merge"
    base = data_dir("odd")
    events.init_current_orders(spark, base, database)
    ev = common.events(Tables(spark, base))
    events.merge_order_status(ev, database)
    once = stored_table(spark, events.CURRENT_ORDERS, database)
    events.merge_order_status(ev, database)
    twice = stored_table(spark, events.CURRENT_ORDERS, database)
    assert _same(once, twice)
    known = common.orders(Tables(spark, base)).select("order_id")
    event_orders = ev.select("order_id").distinct()
    expected = known.union(event_orders).distinct().count()
    assert once.count() == expected == once.select("order_id").distinct().count()


def test_quarantine_and_clean_tables_split_the_orders(spark):
    from marketlens.plans import common, quality
    from marketlens.sources.tables import Tables
    database = "test_quarantine"
    base = data_dir("odd")
    bad = quality.raw_orders_quarantine(spark, base, database)
    good = stored_table(spark, "orders_valid", database)
    orders = common.orders(Tables(spark, base))
    assert good.count() + bad.count() == orders.count()
    assert good.join(bad, "order_id", "inner").isEmpty()
    assert bad.where("reasons IS NULL OR reasons = ''").isEmpty()


def test_review_word_counts_ignore_case_and_unicode_form(spark):
    import datetime as dt
    import unicodedata

    from marketlens.plans import reviews
    from marketlens.schemas import RAW_TABLES, ddl
    # review texts made up for the test
    text = "Ótimo produto, ÓTIMO preço... entrega rápida!"
    rows = [("r1", "o1", 5, None, text), ("r2", "o2", 5, None, text.upper()),
            ("r3", "o3", 5, None, unicodedata.normalize("NFD", text.lower())),
            ("r3", "o3", 5, None, unicodedata.normalize("NFD", text.lower())), ("r4", "o4", 1, None, None)]
    t0 = dt.datetime(2023, 1, 1)
    df = spark.createDataFrame([r + (t0, t0) for r in rows], ddl(RAW_TABLES["order_reviews"]))
    base = shared_dir(spark, "test-words")
    df.write.parquet(f"{base}/order_reviews.parquet")
    got = {(r.word, r.occurrences, r.reviews) for r in reviews.review_word_counts(spark, base).collect()}
    assert got == {("ótimo", 6, 3), ("produto", 3, 3), ("preço", 3, 3), ("entrega", 3, 3),
                   ("rápida", 3, 3)}
