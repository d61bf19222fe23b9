"""Customer reports over persons.

A person is a ``customer_unique_id``: every order carries a fresh buyer record
(``customer_id``), and the buyers table links records to persons.  Orders
whose buyer record is unknown are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.calendar import epoch_micros, month_start
from marketlens.operators.ranking import value_ranks
from marketlens.operators.sequence import previous_in_key
from marketlens.plans import common
from marketlens.sources.tables import Tables


def repeat_buyer_rate(spark, base: str) -> DataFrame:
    """Per state of a person's first order: persons, repeat persons (two or
    more orders), the repeat rate and their orders.  Canceled and unavailable
    orders are left out."""
    t = Tables(spark, base)
    po = common.person_orders(t, exclude_canceled=True, with_value=False)
    persons = (po.groupBy("customer_unique_id")
               .agg(F.min_by("customer_state", F.struct("order_purchase_timestamp", "order_id"))
                    .alias("state"), F.count(F.lit(1)).alias("orders")))
    return (persons.groupBy("state")
            .agg(F.count(F.lit(1)).alias("persons"),
                 F.count(F.when(F.col("orders") >= 2, 1)).alias("repeat_persons"),
                 F.sum("orders").alias("orders"))
            .select("state", "persons", "repeat_persons",
                    (F.col("repeat_persons") / F.col("persons")).alias("repeat_rate"), "orders"))


def _quintile(rank_col: str, persons) -> F.Column:
    return (F.lit(5) - F.floor(F.lit(5) * (F.col(rank_col) - 1) / persons)).cast("int")


def customer_rfm(spark, base: str) -> DataFrame:
    """Recency, frequency and monetary value per person with 1-5 quintile
    scores (5 best; equal values share a score).  Canceled and unavailable
    orders are left out; recency counts from the day after the last order of all.

    The scores need each person's rank among all persons.  Ranks come from
    :func:`value_ranks`, which counts persons per distinct value and sums
    those counts in range buckets, so no single task sorts all persons.
    """
    t = Tables(spark, base)
    po = common.person_orders(t, exclude_canceled=True).withColumn(
        "pdate", F.to_date("order_purchase_timestamp"))
    per_person = (po.groupBy("customer_unique_id")
                  .agg(F.max("pdate").alias("last"), F.count(F.lit(1)).alias("frequency"),
                       F.sum("value").cast("decimal(33,2)").alias("monetary")))
    # one row per person, read several times below: cut the lineage once
    per_person = per_person.checkpoint(eager=True)
    ref = t.market_orders.agg(F.date_add(F.to_date(F.max("order_purchase_timestamp")), 1)).scalar()
    rfm = per_person.select("customer_unique_id", F.datediff(ref, F.col("last")).alias("recency_days"),
                            "frequency", "monetary")
    rfm = (rfm.join(value_ranks(rfm, "recency_days", ascending=True, out="r_rank"), "recency_days")
              .join(value_ranks(rfm, "frequency", ascending=False, out="f_rank"), "frequency")
              .join(value_ranks(rfm, "monetary", ascending=False, out="m_rank"), "monetary"))
    persons = per_person.agg(F.count(F.lit(1))).scalar()
    return rfm.select("customer_unique_id", "recency_days", "frequency", "monetary",
                      _quintile("r_rank", persons).alias("r_score"),
                      _quintile("f_rank", persons).alias("f_score"),
                      _quintile("m_rank", persons).alias("m_score"))


def cohort_retention(spark, base: str) -> DataFrame:
    """Monthly cohorts of first purchases and how many persons of each cohort
    buy in each later month."""
    t = Tables(spark, base)
    pm = (common.person_orders(t, with_value=False)
          .select("customer_unique_id", month_start("order_purchase_timestamp").alias("month"))
          .distinct())
    first = pm.groupBy("customer_unique_id").agg(F.min("month").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (pm.join(first, "customer_unique_id", "inner")
              .withColumn("months_since", F.months_between("month", "cohort").cast("int"))
              .groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("active")))
    return (active.join(sizes, "cohort", "inner")
            .select("cohort", "months_since", "active", "cohort_size",
                    (F.col("active") / F.col("cohort_size")).alias("retention")))


def first_last_purchase(spark, base: str) -> DataFrame:
    """Per person: first and last purchase, orders, lifetime value and the
    number of distinct states over all buyer records of the person."""
    t = Tables(spark, base)
    po = common.person_orders(t)
    states = t.buyers.groupBy("customer_unique_id").agg(F.count_distinct("customer_state").alias("states"))
    return (po.groupBy("customer_unique_id")
            .agg(F.min("order_purchase_timestamp").alias("first_purchase"),
                 F.max("order_purchase_timestamp").alias("last_purchase"),
                 F.count(F.lit(1)).alias("orders"),
                 F.sum("value").cast("decimal(33,2)").alias("lifetime_value"))
            .join(states, "customer_unique_id"))


def repeat_purchase_gap(spark, base: str) -> DataFrame:
    """Every repeat order with the previous order of the same person and the
    gap between them in days.  Orders are sequenced per person and purchase
    day, so a person with very many orders is spread over many tasks."""
    t = Tables(spark, base)
    po = common.person_orders(t, with_value=False).select(
        "customer_unique_id", "order_id", "order_purchase_timestamp",
        epoch_micros("order_purchase_timestamp").alias("_us"))
    seq = previous_in_key(po, "customer_unique_id", ["order_purchase_timestamp", "order_id"],
                          ["order_id", "_us"], F.to_date("order_purchase_timestamp"),
                          position="order_number")
    return (seq.where(F.col("previous_order_id").isNotNull())
            .select("customer_unique_id", "order_id", "previous_order_id",
                    ((F.col("_us") - F.col("previous__us")) / F.lit(86_400_000_000.0)).alias("gap_days"),
                    "order_number"))


# Reference SQL (DuckDB dialect) for the tests.

_PERSON_ORDERS = """
WITH o AS (SELECT DISTINCT * FROM market_orders),
     l AS (SELECT DISTINCT * FROM order_lines),
     b AS (SELECT DISTINCT * FROM buyers),
     v AS (SELECT order_id, sum(price + freight_value) AS value FROM l GROUP BY 1),
     po_all AS (SELECT o.*, b.customer_unique_id, b.customer_state, coalesce(v.value, 0) AS value
                FROM o JOIN b USING (customer_id) LEFT JOIN v USING (order_id)),
     po AS (SELECT * FROM po_all WHERE order_status NOT IN ('canceled', 'unavailable'))
"""

REPEAT_BUYER_RATE_SQL = _PERSON_ORDERS + """
, persons AS (SELECT customer_unique_id, arg_min_null(customer_state, (order_purchase_timestamp, order_id)) AS state,
                     count(*) AS orders FROM po GROUP BY 1)
SELECT state, count(*) AS persons, count(*) FILTER (WHERE orders >= 2) AS repeat_persons,
       (count(*) FILTER (WHERE orders >= 2)) / count(*) AS repeat_rate, sum(orders) AS orders
FROM persons GROUP BY 1
"""

CUSTOMER_RFM_SQL = _PERSON_ORDERS + """
, ref AS (SELECT max(CAST(order_purchase_timestamp AS DATE)) + 1 AS d FROM o),
  rfm AS (SELECT customer_unique_id, CAST((SELECT d FROM ref) - max(CAST(order_purchase_timestamp AS DATE)) AS INT) AS recency_days,
                 count(*) AS frequency, CAST(sum(value) AS DECIMAL(33,2)) AS monetary FROM po GROUP BY 1),
  ranked AS (SELECT *, rank() OVER (ORDER BY recency_days) AS rr, rank() OVER (ORDER BY frequency DESC) AS fr,
                    rank() OVER (ORDER BY monetary DESC) AS mr, count(*) OVER () AS n FROM rfm)
SELECT customer_unique_id, recency_days, frequency, monetary,
       CAST(5 - floor(5 * (rr - 1) / n) AS INT) AS r_score, CAST(5 - floor(5 * (fr - 1) / n) AS INT) AS f_score,
       CAST(5 - floor(5 * (mr - 1) / n) AS INT) AS m_score
FROM ranked
"""

COHORT_RETENTION_SQL = _PERSON_ORDERS + """
, pm AS (SELECT DISTINCT customer_unique_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month FROM po_all),
  f AS (SELECT customer_unique_id, min(month) AS cohort FROM pm GROUP BY 1),
  sizes AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT f.cohort, CAST(date_diff('month', f.cohort, pm.month) AS INT) AS months_since, count(*) AS active,
       max(sizes.cohort_size) AS cohort_size, count(*) / max(sizes.cohort_size) AS retention
FROM pm JOIN f USING (customer_unique_id) JOIN sizes USING (cohort) GROUP BY 1, 2
"""

FIRST_LAST_PURCHASE_SQL = _PERSON_ORDERS + """
SELECT customer_unique_id, min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase,
       count(*) AS orders, CAST(sum(value) AS DECIMAL(33,2)) AS lifetime_value,
       (SELECT count(DISTINCT b.customer_state) FROM b WHERE b.customer_unique_id = po_all.customer_unique_id) AS states
FROM po_all GROUP BY customer_unique_id
"""

REPEAT_PURCHASE_GAP_SQL = _PERSON_ORDERS + """
SELECT * FROM (
  SELECT customer_unique_id, order_id, lag(order_id) OVER w AS previous_order_id,
         (epoch_us(order_purchase_timestamp) - epoch_us(lag(order_purchase_timestamp) OVER w)) / 86400e6 AS gap_days,
         CAST(row_number() OVER w AS INT) AS order_number
  FROM po_all WINDOW w AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id))
WHERE previous_order_id IS NOT NULL
"""
