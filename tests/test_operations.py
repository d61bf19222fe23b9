"""Jobs that keep stored tables right over time, on small inputs made up for the tests."""

import datetime as dt
import os
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators.allocation import split_amount
from marketlens.operators.medians import exact_medians
from marketlens.plans import baskets, refresh, retention
from marketlens.schemas import RAW_TABLES, ddl
from marketlens.sources.tables import read_table
from marketlens.sources.warehouse import stored_table
from tests.helpers import data_dir


def at(day, hour=0):
    return dt.datetime(2023, 5, 1) + dt.timedelta(days=day, hours=hour)


def test_amounts_are_split_to_the_last_cent(spark):
    rng = random.Random(4)
    rows = [(k, i, rng.choice([0, 1, 1, 250, 999999]), rng.choice([0, 1, 100, 123457])) for k in range(60) for i in range(rng.randint(1, 7))]
    paid = {k: p for k, _, _, p in rows}
    df = spark.createDataFrame([(k, i, w / 100, paid[k] / 100 if k else None) for k, i, w, _ in rows], "k int, i int, w double, paid double")
    df = df.withColumns({"w": F.col("w").cast("decimal(12,2)"), "paid": F.col("paid").cast("decimal(12,2)")})
    found = {(r.k, r.i): int(r.part * 100) for r in split_amount(df, "k", "paid", "w", "i", "part").collect()}
    for k in paid:
        mine = {i: w for j, i, w, _ in rows if j == k}
        total, cents = sum(mine.values()), paid[k] if k else 0
        exact = {i: Fraction(cents * w, total) if total else Fraction(cents, len(mine)) for i, w in mine.items()}
        parts = {i: int(e) for i, e in exact.items()}
        for i in sorted(mine, key=lambda i: (parts[i] - exact[i], i))[:cents - sum(parts.values())]:
            parts[i] += 1
        assert {i: found[k, i] for i in mine} == parts


@pytest.mark.parametrize("few", [3, 10_000])
def test_medians_of_groups_with_outliers_and_ties(spark, few):
    rng = np.random.default_rng(3)
    groups = {"wide": [*rng.exponential(5, 500), 1e12], "even": [1.0, 2.0, 3.0, 10.0], "tied": [4.0] * 9 + [5.0] * 9,
              "one": [7.0], "far": [0.0] * 50 + [1e9] * 50, "many": list(rng.integers(0, 40, 999).astype(float))}
    rows = [(k, float(v)) for k, values in groups.items() for v in values] + [("one", None), (None, 1.0), ("none", None)]
    found = {r.k: r.m for r in exact_medians(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", "m", few).collect()}
    assert found == pytest.approx({k: float(np.median(v)) for k, v in groups.items()})


def test_a_refresh_writes_only_the_months_with_changes(spark):
    orders = [(k, f"c{k}", "shipped", at(30 * k), None, None, None, at(30 * k + 20)) for k in range(5)]
    lines = [(k, i, "p", "s", at(0), 1, 1) for k in range(5) for i in range(1 + k % 2)]

    def run(orders, lines):
        o = spark.createDataFrame([(str(r[0]), *r[1:]) for r in orders], ddl(RAW_TABLES["market_orders"]))
        li = spark.createDataFrame([(str(r[0]), *r[1:5]) for r in lines], "order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_date timestamp_ntz")
        changes = {r.order_id: r.change for r in refresh.refresh_deliveries(o, li, "test_refresh").collect()}
        stored = stored_table(spark, refresh.DELIVERIES, "test_refresh")
        fresh = refresh.deliveries_by_month(o, li).select(stored.columns)
        assert stored.exceptAll(fresh).isEmpty() and fresh.exceptAll(stored).isEmpty()
        return changes, {
            r.purchase_month: r.folder for r in stored.select(
                "purchase_month", F.regexp_extract(F.input_file_name(), "(.*)/", 1).alias("folder")).distinct().collect()}

    changes, files = run(orders, lines)
    assert set(changes.values()) == {"inserted"}
    assert run(orders, lines) == ({str(k): "unchanged" for k in range(5)}, files)
    orders[2] = (*orders[2][:6], at(70), orders[2][7])
    lines = [li for li in lines if li[0] != 3] + [lines[0]]
    changes, after = run(orders, lines)
    assert changes == {"0": "updated", "1": "unchanged", "2": "updated", "3": "removed", "4": "unchanged"}
    assert {month for month in files if after.get(month) == files[month]} == {"2023-08"}
    assert set(files) - set(after) == {"2023-07"}


def test_a_stopped_refresh_leaves_the_stored_table(spark):
    o = spark.createDataFrame([("1", "c", "shipped", at(0), None, None, None, at(9))], ddl(RAW_TABLES["market_orders"]))
    li = spark.createDataFrame([("1", 1, "p", "s")], "order_id string, order_item_id int, product_id string, seller_id string")
    refresh.refresh_deliveries(o, li, "test_stopped")
    broken = li.withColumn("seller_id", F.when(F.spark_partition_id() >= 0, F.raise_error(F.lit("unreadable"))).cast("string"))
    with pytest.raises(Exception, match="unreadable"):
        refresh.refresh_deliveries(o, broken, "test_stopped")
    assert stored_table(spark, refresh.DELIVERIES, "test_stopped").first().seller_id == "s"


def test_no_file_keeps_what_retention_removed(spark):
    base = data_dir("odd")
    for _ in range(2):
        kept = retention.personal_data_retention_job(spark, base, "test_retention")
    gone = kept.where("customer_unique_id IS NULL").select("customer_id")
    erased = read_table(spark, base, "buyers").join(gone, "customer_id").select("customer_unique_id").distinct()
    home = spark.catalog.getDatabase("test_retention").locationUri
    everything = spark.read.option("recursiveFileLookup", "true").parquet(f"{home}/buyers_retained")
    assert gone.count() and everything.join(erased, "customer_unique_id").isEmpty()
    texts = stored_table(spark, "reviews_retained", "test_retention")
    silenced = read_table(spark, base, "market_orders").join(gone, "customer_id").select("order_id")
    assert texts.join(silenced, "order_id").where("review_comment_message IS NOT NULL OR review_comment_title IS NOT NULL").isEmpty()
    reviews = read_table(spark, base, "order_reviews").distinct()
    assert texts.count() == reviews.count() and texts.where("review_score IS NULL").isEmpty()
    assert os.path.isdir(home.removeprefix("file:"))


def test_products_bought_together_with_one_that_everybody_buys(spark):
    rng = random.Random(8)
    bought = {(p, f"i{rng.randrange(30):02d}") for p in range(80) for _ in range(3)} | {(p, "all") for p in range(80)}
    buyers = {}
    for person, item in bought:
        buyers.setdefault(item, set()).add(person)
    expected = set()
    for a in buyers:
        near = sorted((-len(buyers[a] & buyers[b]) / len(buyers[a] | buyers[b]), b) for b in buyers if b != a and buyers[a] & buyers[b])
        expected |= {(a, n + 1, b, len(buyers[a] & buyers[b])) for n, (_, b) in enumerate(near[:4])}
    df = spark.createDataFrame([*bought, *list(bought)[:50]], "person int, product_id string")
    assert {tuple(r)[:4] for r in baskets.also_bought(df, 4).collect()} == expected
