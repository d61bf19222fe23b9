"""Rules that the test tables don't exercise, on a few rows made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.functions.text import canonical_city
from marketlens.plans import customers, events
from marketlens.session import shared_dir
from marketlens.sources.warehouse import replace_table, stored_table
from tests.helpers import data_dir

T = dt.datetime(2023, 6, 1, 10)


def test_city_ignores_accents_unicode_form_and_padding(spark):
    cities = ["\u1ebdden", "e\u0303den", "\u00a0EDEN ", "eden\u2003/ sp"]
    df = spark.createDataFrame([(c,) for c in cities], "city string")
    assert {r[0] for r in df.select(canonical_city("city")).collect()} == {"eden"}


@pytest.mark.parametrize("turn", [1, -1])
def test_merge_does_not_depend_on_the_order_of_tied_events(spark, turn):
    database = f"test_tied_{turn % 3}"
    target = spark.createDataFrame([("o1", "created", T, None, None)], "order_id string, order_status string, "
                                   "order_purchase_timestamp timestamp_ntz, status_updated_at timestamp_ntz, "
                                   "status_event_id bigint")
    replace_table(target, events.CURRENT_ORDERS, database)
    for row in [(1, "o1", "approved", T), (2, "o1", "invoiced", T)][::turn]:
        one = spark.createDataFrame([row], "event_id bigint, order_id string, order_status string, event_time timestamp_ntz")
        events.merge_order_status(one, database)
    assert stored_table(spark, events.CURRENT_ORDERS, database).first().order_status == "invoiced"


def test_states_count_buyer_records_without_orders(spark):
    base, source = data_dir("sf0.001"), shared_dir(spark, "test-states")
    person = customers.first_last_purchase(spark, base).orderBy("customer_unique_id").first()
    for name in ("market_orders", "order_lines", "buyers"):
        df = spark.read.parquet(f"{base}/{name}.parquet")
        if name == "buyers":
            extra = df.where(F.col("customer_unique_id") == person.customer_unique_id).limit(1)
            df = df.unionByName(extra.withColumns({"customer_id": F.lit("no-order"), "customer_state": F.lit("ZZ")}))
        df.write.parquet(f"{source}/{name}.parquet")
    after = customers.first_last_purchase(spark, source).where(F.col("customer_unique_id") == person.customer_unique_id)
    assert after.first().states == person.states + 1
