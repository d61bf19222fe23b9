"""Hand-built cases for the three marts: the step functions on narrow
inputs, and the edge cases their semantics must keep."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from marketlens.functions.calendar import calendar_date

D = dt.datetime


ORDERS = ("order_id string, customer_id string, order_status string, "
          "order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
          "order_estimated_delivery_date timestamp_ntz")


def _orders(spark, rows):
    return spark.createDataFrame(rows, ORDERS)


def test_calendar_date_accepts_both_text_shapes_and_rejects_junk(spark):
    df = spark.createDataFrame([("2023-03-04",), ("2023-03-04 23:59:59",)], "s string")
    kind = df.schema["s"].dataType
    assert {r.d for r in df.select(calendar_date("s", kind).alias("d")).collect()} == {dt.date(2023, 3, 4)}
    junk = spark.createDataFrame([("junk",)], "s string")
    with pytest.raises(PySparkException):
        junk.select(calendar_date("s", kind)).collect()
