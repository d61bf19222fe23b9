"""CSV ingest: binding by header name, quoting, rejects and missing inputs.
The CSV rows below are made up for the test."""

import os

import pytest

from marketlens.session import shared_dir
from marketlens.sources.csv_ingest import ingest_csv_table
from marketlens.sources.tables import read_table
from marketlens.sources.tables import MissingColumnError

PAYMENTS_CSV = (
    'payment_value,order_id,payment_type,payment_sequential,payment_installments,extra\n'
    '10.50,o1,credit_card,1,3,x\n'
    '"1,000.00",o2,voucher,1,1,y\n'
    '7.25,o3,"debit, card",2,1,z\n'
    'abc,o4,voucher,1,1,w\n'
)

REVIEWS_CSV = (
    'order_id,review_id,review_score,review_comment_title,review_comment_message,'
    'review_creation_date,review_answer_timestamp\n'
    'o1,r1,5,,"line one\nline two, with ""quotes""",2023-01-01 00:00:00.000000,2023-01-02 10:00:00.000000\n'
)


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_ingest_binds_by_name_and_quarantines_bad_values(spark):
    root = shared_dir(spark, "test-ingest")
    _write(f"{root}/payments.csv", PAYMENTS_CSV)
    counts = ingest_csv_table(spark, f"{root}/payments.csv", "order_payments",
                              f"{root}/out", f"{root}/q").first()
    assert (counts.rows_read, counts.rows_loaded, counts.rows_rejected) == (4, 2, 2)
    loaded = {r.order_id: r for r in read_table(spark, f"{root}/out", "order_payments").collect()}
    assert set(loaded) == {"o1", "o3"}
    assert float(loaded["o1"].payment_value) == 10.5 and loaded["o3"].payment_type == "debit, card"
    rejected = spark.read.parquet(f"{root}/q/order_payments").collect()
    assert {r.order_id for r in rejected} == {"o2", "o4"}
    assert all("payment_value" in r.reason for r in rejected)


def test_ingest_keeps_multiline_quoted_text(spark):
    root = shared_dir(spark, "test-ingest-ml")
    _write(f"{root}/reviews.csv", REVIEWS_CSV)
    counts = ingest_csv_table(spark, f"{root}/reviews.csv", "order_reviews", f"{root}/out", f"{root}/q").first()
    assert (counts.rows_read, counts.rows_loaded) == (1, 1)
    r = read_table(spark, f"{root}/out", "order_reviews").first()
    assert r.review_comment_message == 'line one\nline two, with "quotes"'
    assert r.review_comment_title is None and r.review_score == 5


def test_ingest_fails_on_missing_column_or_file(spark):
    root = shared_dir(spark, "test-ingest-missing")
    _write(f"{root}/payments.csv", "order_id,payment_value\no1,1.00\n")
    with pytest.raises(MissingColumnError):
        ingest_csv_table(spark, f"{root}/payments.csv", "order_payments", f"{root}/out", f"{root}/q")
    with pytest.raises(Exception):
        ingest_csv_table(spark, f"{root}/absent.csv", "order_payments", f"{root}/out", f"{root}/q")
