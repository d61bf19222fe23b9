"""Review reports: scores by category and delivery outcome, answer times,
words, and samples for manual reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.calendar import calendar_days, hours_between
from marketlens.functions.text import words
from marketlens.operators.ranking import value_ranks
from marketlens.operators.sampling import bernoulli_keep
from marketlens.operators.topk import top_n_per_group
from marketlens.operators.medians import exact_medians
from marketlens.plans import common
from marketlens.session import materialize
from marketlens.sources.tables import Tables


def _share(cond) -> F.Column:
    return F.avg(F.when(cond, 1.0).otherwise(0.0))


def avg_review_score_by_category(spark, base: str) -> DataFrame:
    """Mean score per display category; a review counts once for every
    category among its order's lines ('unknown' when product, category or
    translation is missing)."""
    t = Tables(spark, base)
    names = t.category_names.dropDuplicates(["product_category_name"])
    cats = (common.lines(t).select("order_id", "product_id")
            .join(t.catalog_products.select("product_id", "product_category_name"), "product_id", "left")
            .join(names, "product_category_name", "left")
            .select("order_id", F.coalesce("product_category_name_english", F.lit("unknown"))
                    .alias("category"))
            .distinct())
    r = common.reviews(t).select("order_id", "review_score")
    return (r.join(cats, "order_id", "inner").groupBy("category")
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_score"),
                 _share(F.col("review_score") == 5).alias("share_5"),
                 _share(F.col("review_score") == 1).alias("share_1")))


def delay_bucket(delay) -> F.Column:
    """Name of the delivery-delay bucket of a day count (negative = early)."""
    return (F.when(delay <= -8, "early_8_plus").when(delay <= -1, "early_1_7")
             .when(delay == 0, "on_time").when(delay <= 3, "late_1_3")
             .when(delay <= 10, "late_4_10").otherwise("late_11_plus"))


def review_score_by_delay_bucket(spark, base: str) -> DataFrame:
    """Mean review score by how early or late the order was delivered."""
    t = Tables(spark, base)
    o = common.orders(t)
    is_delivered = ((F.col("order_status") == "delivered") &
                    F.col("order_delivered_customer_date").isNotNull())
    buckets = o.select(
        "order_id",
        F.when(is_delivered, delay_bucket(calendar_days("order_delivered_customer_date",
                                                        "order_estimated_delivery_date")))
         .otherwise("not_delivered").alias("bucket"))
    r = common.reviews(t).select("order_id", "review_score")
    return (r.join(buckets, "order_id", "inner").groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_score"),
                 _share(F.col("review_score") <= 2).alias("share_low")))


def _has_text(c) -> F.Column:
    return c.isNotNull() & (F.length(F.regexp_replace(c, r"^\s+|\s+$", "")) > 0)


def review_answer_time(spark, base: str) -> DataFrame:
    """Per score: how many hours buyers take to answer the review survey."""
    t = Tables(spark, base)
    r = common.reviews(t).withColumn(
        "hours", hours_between("review_answer_timestamp", "review_creation_date"))
    r = materialize(r.select("review_score", "hours", _has_text(F.col("review_comment_message")).alias("commented")),
                    "answer-hours")
    facts = r.groupBy("review_score").agg(F.count(F.lit(1)).alias("reviews"), F.avg("hours").alias("avg_hours"),
                                          _share(F.col("commented")).alias("with_comment"))
    return (facts.join(exact_medians(r, ["review_score"], "hours", "median_hours"), "review_score")
            .select("review_score", "reviews", "avg_hours", "median_hours", "with_comment"))


def reviews_after_delivery(spark, base: str, days: int = 7) -> DataFrame:
    """Reviews whose survey was sent from the delivery day up to ``days``
    after the delivery time: an equi-join on the order plus a time-interval
    condition, evaluated inside the join."""
    t = Tables(spark, base)
    o = (common.orders(t, F.col("order_delivered_customer_date").isNotNull())
         .select("order_id", F.col("order_delivered_customer_date").alias("delivered")))
    r = common.reviews(t).select("review_id", "order_id", "review_score", "review_creation_date")
    cond = ((r["order_id"] == o["order_id"]) &
            (r["review_creation_date"] >= F.to_date(o["delivered"]).cast("timestamp_ntz")) &
            (r["review_creation_date"] <= o["delivered"] + F.expr(f"INTERVAL {days} DAYS")))
    return (r.join(o, cond, "inner")
            .select("review_id", r["order_id"], "review_score",
                    calendar_days("review_creation_date", "delivered").alias("days_after")))


def latest_review_per_order(spark, base: str) -> DataFrame:
    """One review per order: the latest answered (then latest sent, then
    greatest id), with the order's number of distinct reviews."""
    t = Tables(spark, base)
    r = common.reviews(t)
    best = (r.groupBy("order_id")
            .agg(F.max_by(F.struct("review_id", "review_score", "review_answer_timestamp"),
                          F.struct("review_answer_timestamp", "review_creation_date", "review_id"))
                 .alias("_b"), F.count(F.lit(1)).alias("reviews")))
    return best.select("order_id", "_b.review_id", "_b.review_score", "_b.review_answer_timestamp",
                       "reviews")


def orders_without_review(spark, base: str) -> DataFrame:
    """Per buyer state: delivered orders and those that received no review."""
    t = Tables(spark, base)
    o = common.order_states(t, F.col("order_status") == "delivered")
    reviewed = t.order_reviews.select("order_id").distinct().withColumn("_r", F.lit(True))
    return (o.join(reviewed, "order_id", "left")
            .groupBy(F.col("customer_state").alias("state"))
            .agg(F.count(F.lit(1)).alias("delivered"),
                 F.count(F.when(F.col("_r").isNull(), 1)).alias("unreviewed"))
            .withColumn("unreviewed_share", F.col("unreviewed") / F.col("delivered")))


def review_word_counts(spark, base: str, n: int = 50) -> DataFrame:
    """The ``n`` most frequent words of review comments for each score, with
    how often they occur and in how many reviews.  Words are counted per review
    first, so a review is one row per distinct word before the shuffle."""
    t = Tables(spark, base)
    r = common.reviews(t, F.col("review_comment_message").isNotNull())
    per_review = (r.select("review_score", "review_id", "order_id",
                           F.explode(words("review_comment_message")).alias("word"))
                  .groupBy("review_score", "review_id", "order_id", "word")
                  .agg(F.count(F.lit(1)).alias("n")))
    totals = (per_review.groupBy("review_score", "word")
              .agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("reviews")))
    top = top_n_per_group(totals, ["review_score"], [F.col("occurrences").desc(), F.col("word")], n)
    return top.select("review_score", "rank", "word", "occurrences", "reviews")


def stratified_review_sample(spark, base: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """About ``fraction`` of the distinct reviews, drawn independently with
    the same probability for every score.  The draw is a hash of the review key
    and the seed, so it is repeatable and does not depend on partitioning."""
    t = Tables(spark, base)
    r = common.reviews(t)
    return (r.where(bernoulli_keep(fraction, seed, "review_id", "order_id"))
             .select("review_id", "order_id", "review_score", "review_comment_message"))


def seller_review_scores(spark, base: str) -> DataFrame:
    """Mean review score and share of late orders per seller, with the seller's rank.

    An order and its reviews count once for each seller among its lines.  A higher
    score ranks first, then a lower late share; sellers without a value come last.
    Ranks come from counts per distinct score and per late share within a score,
    so no task sorts all sellers."""
    t = Tables(spark, base)
    scores = (common.reviews(t).groupBy("order_id")
              .agg(F.count(F.lit(1)).alias("reviews"), F.count("review_score").alias("scored"),
                   F.sum("review_score").alias("points")))
    delay = calendar_days("order_delivered_customer_date", "order_estimated_delivery_date")
    facts = (common.orders(t).join(scores, "order_id", "left")
             .select("order_id", "reviews", "scored", "points", common.is_delivered().cast("int").alias("delivered"),
                     (common.is_delivered() & (delay > 0)).cast("int").alias("late")))
    sellers = (t.order_lines.select("order_id", "seller_id").distinct().join(facts, "order_id").groupBy("seller_id")
               .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("reviews", "scored", "points", "delivered", "late")])
               .select("seller_id", "reviews", F.try_divide("points", "scored").alias("avg_score"),
                       F.col("delivered").alias("delivered_orders"), F.col("late").alias("late_orders"),
                       F.try_divide("late", "delivered").alias("late_share"))
               .withColumns({"_score": F.coalesce("avg_score", F.lit(-1.0)), "_late": F.coalesce("late_share", F.lit(2.0))}))
    ties = sellers.groupBy("_score", "_late").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_score").orderBy("_late").rowsBetween(Window.unboundedPreceding, -1)
    ties = ties.select("_score", "_late", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return (sellers.join(ties, ["_score", "_late"])
            .join(value_ranks(sellers, "_score", ascending=False, out="_rank"), "_score")
            .select("seller_id", "reviews", "avg_score", "delivered_orders", "late_orders", "late_share",
                    (F.col("_rank") + F.col("_before")).cast("int").alias("rank")))


# Reference SQL (DuckDB dialect) for the tests.

_DISTINCT = """
WITH o AS (SELECT DISTINCT * FROM market_orders),
     l AS (SELECT DISTINCT * FROM order_lines),
     b AS (SELECT DISTINCT * FROM buyers),
     r AS (SELECT DISTINCT * FROM order_reviews)
"""

AVG_REVIEW_SCORE_BY_CATEGORY_SQL = _DISTINCT + """
, cats AS (SELECT DISTINCT l.order_id, coalesce(n.product_category_name_english, 'unknown') AS category
           FROM l LEFT JOIN catalog_products cp ON l.product_id = cp.product_id
           LEFT JOIN category_names n ON cp.product_category_name = n.product_category_name)
SELECT category, count(*) AS reviews, avg(review_score) AS avg_score,
       avg(CASE WHEN review_score = 5 THEN 1.0 ELSE 0.0 END) AS share_5,
       avg(CASE WHEN review_score = 1 THEN 1.0 ELSE 0.0 END) AS share_1
FROM r JOIN cats USING (order_id) GROUP BY 1
"""

REVIEW_SCORE_BY_DELAY_BUCKET_SQL = _DISTINCT + """
, x AS (SELECT r.review_score,
               CASE WHEN o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL THEN
                 CASE WHEN d <= -8 THEN 'early_8_plus' WHEN d <= -1 THEN 'early_1_7' WHEN d = 0 THEN 'on_time'
                      WHEN d <= 3 THEN 'late_1_3' WHEN d <= 10 THEN 'late_4_10' ELSE 'late_11_plus' END
               ELSE 'not_delivered' END AS bucket
        FROM r JOIN (SELECT *, CAST(CAST(order_delivered_customer_date AS DATE)
                                    - CAST(order_estimated_delivery_date AS DATE) AS INT) AS d FROM o) o USING (order_id))
SELECT bucket, count(*) AS reviews, avg(review_score) AS avg_score,
       avg(CASE WHEN review_score <= 2 THEN 1.0 ELSE 0.0 END) AS share_low
FROM x GROUP BY 1
"""

REVIEW_ANSWER_TIME_SQL = _DISTINCT + """
SELECT review_score, count(*) AS reviews,
       avg((epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 3600e6) AS avg_hours,
       median((epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 3600e6) AS median_hours,
       avg(CASE WHEN review_comment_message IS NOT NULL
                 AND length(regexp_replace(review_comment_message, '^\\s+|\\s+$', '', 'g')) > 0
                THEN 1.0 ELSE 0.0 END) AS with_comment
FROM r GROUP BY 1
"""

REVIEWS_AFTER_DELIVERY_SQL = _DISTINCT + """
SELECT r.review_id, r.order_id, r.review_score,
       CAST(CAST(r.review_creation_date AS DATE) - CAST(o.order_delivered_customer_date AS DATE) AS INT) AS days_after
FROM r JOIN o ON r.order_id = o.order_id
WHERE o.order_delivered_customer_date IS NOT NULL
  AND r.review_creation_date >= CAST(CAST(o.order_delivered_customer_date AS DATE) AS TIMESTAMP)
  AND r.review_creation_date <= o.order_delivered_customer_date + INTERVAL 7 DAY
"""

LATEST_REVIEW_PER_ORDER_SQL = _DISTINCT + """
SELECT order_id, review_id, review_score, review_answer_timestamp, reviews FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC,
                                 review_creation_date DESC, review_id DESC) AS rn,
            count(*) OVER (PARTITION BY order_id) AS reviews FROM r)
WHERE rn = 1
"""

ORDERS_WITHOUT_REVIEW_SQL = _DISTINCT + """
SELECT b.customer_state AS state, count(*) AS delivered,
       count(*) FILTER (WHERE o.order_id NOT IN (SELECT order_id FROM order_reviews)) AS unreviewed,
       (count(*) FILTER (WHERE o.order_id NOT IN (SELECT order_id FROM order_reviews))) / count(*) AS unreviewed_share
FROM o LEFT JOIN b USING (customer_id) WHERE o.order_status = 'delivered' GROUP BY 1
"""

REVIEW_WORD_COUNTS_SQL = _DISTINCT + """
, w AS (SELECT review_score, review_id, order_id,
               unnest(regexp_split_to_array(lower(nfc_normalize(review_comment_message)), '[^\\p{L}]+')) AS word
        FROM r WHERE review_comment_message IS NOT NULL),
  c AS (SELECT review_score, word, count(*) AS occurrences, count(DISTINCT (review_id, order_id)) AS reviews
        FROM w WHERE word <> '' GROUP BY 1, 2)
SELECT review_score, rank, word, occurrences, reviews FROM (
  SELECT *, row_number() OVER (PARTITION BY review_score ORDER BY occurrences DESC, word) AS rank FROM c)
WHERE rank <= 50
"""

SELLER_REVIEW_SCORES_SQL = _DISTINCT + """
, so AS (SELECT DISTINCT l.seller_id, o.* FROM l JOIN o USING (order_id)),
  rv AS (SELECT seller_id, count(*) AS reviews, avg(review_score) AS avg_score FROM so JOIN r USING (order_id) GROUP BY 1),
  dl AS (SELECT seller_id, count(*) FILTER (WHERE done) AS delivered_orders, count(*) FILTER (WHERE done AND late) AS late_orders
         FROM (SELECT seller_id, order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AS done,
                      CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) AS late FROM so)
         GROUP BY 1)
SELECT seller_id, coalesce(reviews, 0) AS reviews, avg_score, delivered_orders, late_orders,
       late_orders / nullif(delivered_orders, 0) AS late_share,
       rank() OVER (ORDER BY avg_score DESC NULLS LAST, late_orders / nullif(delivered_orders, 0) NULLS LAST) AS rank
FROM dl LEFT JOIN rv USING (seller_id)
"""
