"""Revenue reports: merchandise value over time, by place, category and seller.

Merchandise value (GMV) is the sum of item prices over distinct order lines.
Line-level facts are first reduced per order (the lines are already clustered
by ``order_id``, so this costs no extra shuffle), and only the per-order
results are joined to orders, buyers and products.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.calendar import month_start
from marketlens.operators.ranking import rank_by_value
from marketlens.operators.topk import top_n_per_group
from marketlens.plans import common
from marketlens.plans.common import CANCELED_STATUSES
from marketlens.sources.tables import Tables



def _zero():
    """A DECIMAL(22,2) zero (the type of a sum of prices)."""
    return F.lit(0).cast("decimal(22,2)")


def _category_english(t: Tables) -> DataFrame:
    """``product_id, category``: display name of each product's category."""
    names = t.category_names.dropDuplicates(["product_category_name"])
    return (t.catalog_products.select("product_id", "product_category_name")
             .join(names, "product_category_name", "left")
             .select("product_id", F.col("product_category_name_english").alias("category")))


def daily_gmv_by_state(spark, base: str) -> DataFrame:
    """Per purchase date and buyer state: orders with lines, items, GMV and freight."""
    t = Tables(spark, base)
    per_order = (common.lines(t).groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("gmv"),
                      F.sum("freight_value").alias("freight")))
    return (common.order_states(t).join(per_order, "order_id", "inner")
            .groupBy(F.to_date("order_purchase_timestamp").alias("date"),
                     F.col("customer_state").alias("state"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("items").alias("items"),
                 F.sum("gmv").cast("decimal(22,2)").alias("gmv"),
                 F.sum("freight").cast("decimal(22,2)").alias("freight")))


def monthly_gmv_by_category(spark, base: str) -> DataFrame:
    """Per purchase month and display category: GMV, items and orders, without
    canceled or unavailable orders."""
    t = Tables(spark, base)
    o = (common.orders(t, common.not_canceled())
         .select("order_id", month_start("order_purchase_timestamp").alias("month")))
    per_order_cat = (common.lines(t).join(_category_english(t), "product_id", "left")
                     .withColumn("category", F.coalesce("category", F.lit("unknown")))
                     .groupBy("order_id", "category")
                     .agg(F.sum("price").alias("gmv"), F.count(F.lit(1)).alias("items")))
    return (per_order_cat.join(o, "order_id", "inner")
            .groupBy("month", "category")
            .agg(F.sum("gmv").cast("decimal(22,2)").alias("gmv"), F.sum("items").alias("items"),
                 F.count(F.lit(1)).alias("orders")))


def seller_monthly_revenue(spark, base: str) -> DataFrame:
    """Per seller and purchase month: items, orders, revenue and freight."""
    t = Tables(spark, base)
    o = common.orders(t).select("order_id", month_start("order_purchase_timestamp").alias("month"))
    per_order_seller = (common.lines(t).groupBy("order_id", "seller_id")
                        .agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"),
                             F.sum("freight_value").alias("freight")))
    return (per_order_seller.join(o, "order_id", "inner")
            .groupBy("seller_id", "month")
            .agg(F.sum("items").alias("items"), F.count(F.lit(1)).alias("orders"),
                 F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
                 F.sum("freight").cast("decimal(22,2)").alias("freight")))


def top_products_by_revenue(spark, base: str, n: int = 100) -> DataFrame:
    """The ``n`` products with the highest item revenue (ties by product id).

    ``orderBy(...).limit(n)`` plans as a top-k: each task keeps its best ``n``
    and only those are merged."""
    t = Tables(spark, base)
    per_product = (common.lines(t).groupBy("product_id")
                   .agg(F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("items")))
    top = per_product.orderBy(F.col("revenue").desc(), "product_id").limit(n)
    w = Window.orderBy(F.col("revenue").desc(), "product_id")
    return top.select(F.row_number().over(w).alias("rank"), "product_id", "revenue", "items")


def top_categories_per_state(spark, base: str, n: int = 3) -> DataFrame:
    """Per buyer state, the ``n`` product categories with most items."""
    t = Tables(spark, base)
    o = (common.orders(t).join(common.buyers(t).select("customer_id", "customer_state"),
                               "customer_id", "inner")
         .where(F.col("customer_state").isNotNull()).select("order_id", "customer_state"))
    p = t.catalog_products.select("product_id", "product_category_name") \
        .where(F.col("product_category_name").isNotNull())
    counts = (common.lines(t).join(o, "order_id", "inner").join(p, "product_id", "inner")
              .groupBy(F.col("customer_state").alias("state"), "product_category_name")
              .agg(F.count(F.lit(1)).alias("items")))
    top = top_n_per_group(counts, ["state"], [F.col("items").desc(), F.col("product_category_name")], n)
    return top.select("state", "rank", "product_category_name", "items")


def seller_revenue(t: Tables) -> DataFrame:
    """``seller_id, revenue``: item revenue per seller over distinct lines."""
    return common.lines(t).groupBy("seller_id").agg(F.sum("price").alias("revenue"))


def seller_rank_per_state(spark, base: str) -> DataFrame:
    """Dense rank of sellers by revenue within their own state, with their
    share of the state's revenue."""
    t = Tables(spark, base)
    m = t.merchants.select("seller_id", "seller_state")
    r = seller_revenue(t).join(m, "seller_id", "inner")
    by_state = Window.partitionBy("seller_state")
    return r.select(
        "seller_state", "seller_id", "revenue",
        F.dense_rank().over(by_state.orderBy(F.col("revenue").desc())).alias("rank"),
        (F.col("revenue").cast("double") /
         F.nullif(F.sum("revenue").over(by_state).cast("double"), F.lit(0.0))).alias("share"))


PARETO_PERCENTS = (1, 5, 10, 20, 50)


def seller_pareto_share(spark, base: str) -> DataFrame:
    """Share of revenue earned by the top 1, 5, 10, 20 and 50 percent of sellers.

    Sellers are ranked by revenue with :func:`rank_by_value` (no single-task
    sort).  Per distinct revenue value ``v`` held by ``c`` sellers starting at
    rank ``r``, the first ``k`` sellers take ``min(c, max(0, k - r + 1))``
    of them, so ties at the boundary are split exactly."""
    t = Tables(spark, base)
    r = rank_by_value(seller_revenue(t), "revenue", ascending=False, out="r")
    per_value = r.groupBy("revenue", "r").agg(F.count(F.lit(1)).alias("c"))
    n = per_value.agg(F.sum("c")).scalar()
    aggs = [F.sum(F.col("revenue") * F.col("c")).cast("double").alias("total")]
    for p in PARETO_PERCENTS:
        k = F.ceil(F.lit(p) * n / F.lit(100))
        taken = F.least(F.col("c"), F.greatest(F.lit(0), k - F.col("r") + 1))
        aggs.append(F.sum(F.col("revenue") * taken).cast("double").alias(f"top_{p}"))
    totals = per_value.agg(*aggs)
    stack = ", ".join(f"{p}, top_{p}" for p in PARETO_PERCENTS)
    return (totals.selectExpr("total", f"stack({len(PARETO_PERCENTS)}, {stack}) AS (top_percent, top)")
            .select(F.col("top_percent").cast("int"),
                    F.ceil(F.col("top_percent") * n / F.lit(100)).cast("bigint").alias("sellers"),
                    (F.col("top") / F.nullif(F.col("total"), F.lit(0.0))).alias("share")))


def seller_cumulative_revenue(spark, base: str) -> DataFrame:
    """Per seller and purchase date: the day's revenue and the running total."""
    t = Tables(spark, base)
    o = common.orders(t).select("order_id", F.to_date("order_purchase_timestamp").alias("date"))
    daily = (common.lines(t).join(o, "order_id", "inner")
             .groupBy("seller_id", "date").agg(F.sum("price").alias("day_revenue")))
    w = (Window.partitionBy("seller_id").orderBy("date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("cumulative_revenue", F.sum("day_revenue").over(w))


def _calendar(o: DataFrame, unit: str) -> DataFrame:
    """Every day (``unit="day"``) or month between the first and last purchase."""
    if unit == "day":
        first, last, step = (F.min(F.to_date("order_purchase_timestamp")),
                             F.max(F.to_date("order_purchase_timestamp")), F.expr("INTERVAL 1 DAY"))
        name = "date"
    else:
        first, last, step = (F.min(month_start("order_purchase_timestamp")),
                             F.max(month_start("order_purchase_timestamp")), F.expr("INTERVAL 1 MONTH"))
        name = "month"
    return o.agg(first.alias("a"), last.alias("b")).select(
        F.explode(F.sequence("a", "b", step)).alias(name))


def rolling_7d_gmv(spark, base: str) -> DataFrame:
    """Daily GMV for every date between the first and last purchase, with the
    trailing seven-day total and average.  The window runs over the calendar
    (one row per day), not over lines."""
    t = Tables(spark, base)
    o = common.orders(t)
    per_order = common.lines(t).groupBy("order_id").agg(F.sum("price").alias("gmv"))
    daily = (o.join(per_order, "order_id", "inner")
             .groupBy(F.to_date("order_purchase_timestamp").alias("date"))
             .agg(F.sum("gmv").alias("gmv")))
    days = _calendar(o, "day").join(daily, "date", "left") \
        .withColumn("gmv", F.coalesce(F.col("gmv"), _zero()).cast("decimal(22,2)"))
    w = Window.orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    return (days.withColumn("gmv_7d", F.sum("gmv").over(w))
                .withColumn("avg_7d", F.col("gmv_7d").cast("double") / 7))


def month_over_month_growth(spark, base: str) -> DataFrame:
    """Orders and GMV per purchase month (empty months included) with growth
    against the previous month."""
    t = Tables(spark, base)
    o = common.orders(t)
    per_order = common.lines(t).groupBy("order_id").agg(F.sum("price").alias("gmv"))
    monthly = (o.join(per_order, "order_id", "left")
               .groupBy(month_start("order_purchase_timestamp").alias("month"))
               .agg(F.count(F.lit(1)).alias("orders"), F.sum("gmv").alias("gmv")))
    months = (_calendar(o, "month").join(monthly, "month", "left")
              .select("month", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                      F.coalesce("gmv", _zero()).cast("decimal(22,2)").alias("gmv")))
    w = Window.orderBy("month")

    def growth(c):
        prev = F.lag(c).over(w)
        return F.when(prev.isNull() | (prev == 0), F.lit(None).cast("double")) \
                .otherwise(F.col(c).cast("double") / prev.cast("double") - 1)

    return months.select("month", "orders", "gmv", growth("orders").alias("orders_growth"),
                         growth("gmv").alias("gmv_growth"))


PAYMENT_TYPES = ("credit_card", "bank_slip", "debit_card", "voucher", "not_defined")


def payment_type_pivot_by_state(spark, base: str) -> DataFrame:
    """Per buyer state, each payment type's share of the payment value."""
    t = Tables(spark, base)
    o = common.orders(t).select("order_id", "customer_id")
    b = common.buyers(t).select("customer_id", F.col("customer_state").alias("state"))
    joined = common.payments(t).join(o, "order_id", "inner").join(b, "customer_id", "inner")
    pivoted = (joined.groupBy("state")
               .agg(*[F.sum(F.when(F.col("payment_type") == p, F.col("payment_value"))).alias(p)
                      for p in PAYMENT_TYPES],
                    F.sum("payment_value").cast("decimal(22,2)").alias("total_value")))
    share = {p: F.when(F.col("total_value") == 0, F.lit(None).cast("double"))
                 .otherwise(F.coalesce(F.col(p), _zero()).cast("double") /
                            F.col("total_value").cast("double"))
             for p in PAYMENT_TYPES}
    return pivoted.select("state", *[share[p].alias(p) for p in PAYMENT_TYPES], "total_value")


def gmv_cube_state_category(spark, base: str) -> DataFrame:
    """GMV and items by buyer state and product category with every subtotal
    (``level`` 0 pair, 1 state, 2 category, 3 total): a ``cube`` over the sums per pair."""
    t = Tables(spark, base)
    o = common.order_states(t).select("order_id", "customer_state")
    p = t.catalog_products.select("product_id", "product_category_name")
    rows = (common.lines(t).join(o, "order_id", "inner").join(p, "product_id", "left")
            .select(F.coalesce("customer_state", F.lit("unknown")).alias("state"),
                    F.coalesce("product_category_name", F.lit("unknown")).alias("category"),
                    "price")
            .groupBy("state", "category").agg(F.sum("price").alias("price"), F.count(F.lit(1)).alias("items")))
    return (rows.cube("state", "category")
            .agg(F.grouping_id("state", "category").cast("int").alias("level"),
                 F.sum("price").cast("decimal(22,2)").alias("gmv"),
                 F.sum("items").alias("items"))
            .select("state", "category", "level", "gmv", "items"))


def installment_profile(spark, base: str) -> DataFrame:
    """Credit-card payments per number of instalments, with value per instalment."""
    t = Tables(spark, base)
    p = common.payments(t, F.col("payment_type") == "credit_card")
    return (p.groupBy("payment_installments")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.sum("payment_value").cast("decimal(22,2)").alias("total_value"),
                 F.avg(F.col("payment_value").cast("double")).alias("avg_value"),
                 F.avg(F.when(F.col("payment_installments") > 0,
                              F.col("payment_value").cast("double") /
                              F.col("payment_installments"))).alias("avg_per_installment")))


def order_paid_totals(spark, base: str) -> DataFrame:
    """Money paid per order (payments counted once), number of payments and the
    type of the largest payment (ties to the lowest payment number)."""
    t = Tables(spark, base)
    per_order = (common.payments(t).groupBy("order_id")
                 .agg(F.sum("payment_value").alias("paid"), F.count(F.lit(1)).alias("payments"),
                      F.min_by("payment_type", F.struct(-F.col("payment_value"),
                                                        F.col("payment_sequential"))).alias("main_type")))
    return (common.orders(t).select("order_id").join(per_order, "order_id", "left")
            .select("order_id", F.coalesce("paid", _zero()).cast("decimal(22,2)").alias("paid"),
                    F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"), "main_type"))


def seller_churn(spark, base: str, days: int = 90) -> DataFrame:
    """Sellers with sales before the last ``days`` days of data and none in them."""
    t = Tables(spark, base)
    o = common.orders(t).select("order_id", "order_purchase_timestamp")
    per_seller = (common.lines(t).join(o, "order_id", "inner").groupBy("seller_id")
                  .agg(F.max("order_purchase_timestamp").alias("last_sale"),
                       F.min("order_purchase_timestamp").alias("_first"),
                       F.count(F.lit(1)).alias("lines"),
                       F.sum("price").cast("decimal(22,2)").alias("revenue")))
    cutoff = o.agg(F.max("order_purchase_timestamp") - F.expr(f"INTERVAL {days} DAYS")).scalar()
    m = t.merchants.select("seller_id", "seller_state")
    return (per_seller.where((F.col("_first") < cutoff) & (F.col("last_sale") <= cutoff))
            .join(m, "seller_id", "left")
            .select("seller_id", "seller_state", "last_sale", "lines", "revenue"))


def purchase_heatmap(spark, base: str) -> DataFrame:
    """Orders by ISO weekday (1 = Monday) and hour of purchase, with shares."""
    t = Tables(spark, base)
    ts = F.col("order_purchase_timestamp")
    counts = (common.orders(t)
              .groupBy((F.weekday(ts) + 1).alias("weekday"), F.hour(ts).alias("hour"))
              .agg(F.count(F.lit(1)).alias("orders")))
    return counts.withColumn(
        "share", F.col("orders") / F.sum("orders").over(Window.partitionBy()))


def cancel_rate_by_category(spark, base: str) -> DataFrame:
    """Per product category: orders touching it, canceled ones and the rate."""
    t = Tables(spark, base)
    p = t.catalog_products.select("product_id", "product_category_name")
    order_cats = (common.lines(t).join(p, "product_id", "left")
                  .select("order_id", F.coalesce("product_category_name", F.lit("unknown"))
                          .alias("category")).distinct())
    o = common.orders(t).select(
        "order_id", F.col("order_status").isin(*CANCELED_STATUSES).alias("is_canceled"))
    return (order_cats.join(o, "order_id", "inner").groupBy("category")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(F.col("is_canceled"), 1)).alias("canceled"))
            .withColumn("cancel_rate", F.col("canceled") / F.col("orders")))


# Reference SQL (DuckDB dialect) for the tests.

_DISTINCT = """
WITH o AS (SELECT DISTINCT * FROM market_orders),
     l AS (SELECT DISTINCT * FROM order_lines),
     b AS (SELECT DISTINCT * FROM buyers),
     pay AS (SELECT DISTINCT * FROM order_payments)
"""

DAILY_GMV_BY_STATE_SQL = _DISTINCT + """
SELECT CAST(o.order_purchase_timestamp AS DATE) AS date, b.customer_state AS state,
       count(DISTINCT o.order_id) AS orders, count(*) AS items,
       CAST(sum(l.price) AS DECIMAL(22,2)) AS gmv, CAST(sum(l.freight_value) AS DECIMAL(22,2)) AS freight
FROM l JOIN o USING (order_id) LEFT JOIN b USING (customer_id)
GROUP BY 1, 2
"""

MONTHLY_GMV_BY_CATEGORY_SQL = _DISTINCT + """
SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month,
       coalesce(n.product_category_name_english, 'unknown') AS category,
       sum(l.price) AS gmv, count(*) AS items, count(DISTINCT o.order_id) AS orders
FROM l JOIN o USING (order_id)
LEFT JOIN catalog_products cp ON l.product_id = cp.product_id
LEFT JOIN category_names n ON cp.product_category_name = n.product_category_name
WHERE o.order_status NOT IN ('canceled', 'unavailable')
GROUP BY 1, 2
"""

SELLER_MONTHLY_REVENUE_SQL = _DISTINCT + """
SELECT l.seller_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month,
       count(*) AS items, count(DISTINCT o.order_id) AS orders,
       sum(l.price) AS revenue, sum(l.freight_value) AS freight
FROM l JOIN o USING (order_id) GROUP BY 1, 2
"""

TOP_PRODUCTS_BY_REVENUE_SQL = _DISTINCT + """
SELECT row_number() OVER (ORDER BY revenue DESC, product_id) AS rank, product_id, revenue, items
FROM (SELECT product_id, sum(price) AS revenue, count(*) AS items FROM l GROUP BY 1)
ORDER BY revenue DESC, product_id LIMIT 100
"""

TOP_CATEGORIES_PER_STATE_SQL = _DISTINCT + """
SELECT state, rank, product_category_name, items FROM (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY items DESC, product_category_name) AS rank
  FROM (SELECT b.customer_state AS state, cp.product_category_name, count(*) AS items
        FROM l JOIN o USING (order_id) JOIN b USING (customer_id)
        JOIN catalog_products cp ON l.product_id = cp.product_id
        WHERE b.customer_state IS NOT NULL AND cp.product_category_name IS NOT NULL
        GROUP BY 1, 2))
WHERE rank <= 3
"""

SELLER_RANK_PER_STATE_SQL = _DISTINCT + """
SELECT m.seller_state, r.seller_id, r.revenue,
       dense_rank() OVER (PARTITION BY m.seller_state ORDER BY r.revenue DESC) AS rank,
       CAST(r.revenue AS DOUBLE) / sum(r.revenue) OVER (PARTITION BY m.seller_state) AS share
FROM (SELECT seller_id, sum(price) AS revenue FROM l GROUP BY 1) r
JOIN merchants m USING (seller_id)
"""

SELLER_PARETO_SHARE_SQL = _DISTINCT + """
, r AS (SELECT seller_id, sum(price) AS revenue FROM l GROUP BY 1),
  ranked AS (SELECT revenue, row_number() OVER (ORDER BY revenue DESC, seller_id) AS rn,
                    count(*) OVER () AS n FROM r),
  pct AS (SELECT unnest([1, 5, 10, 20, 50]) AS top_percent)
SELECT CAST(top_percent AS INT) AS top_percent, CAST(ceil(top_percent * max(n) / 100.0) AS BIGINT) AS sellers,
       CAST(sum(revenue) FILTER (WHERE rn <= ceil(top_percent * n / 100.0)) AS DOUBLE)
         / CAST(sum(revenue) AS DOUBLE) AS share
FROM ranked, pct GROUP BY top_percent
"""

SELLER_CUMULATIVE_REVENUE_SQL = _DISTINCT + """
SELECT seller_id, date, day_revenue,
       sum(day_revenue) OVER (PARTITION BY seller_id ORDER BY date) AS cumulative_revenue
FROM (SELECT l.seller_id, CAST(o.order_purchase_timestamp AS DATE) AS date, sum(l.price) AS day_revenue
      FROM l JOIN o USING (order_id) GROUP BY 1, 2)
"""

ROLLING_7D_GMV_SQL = _DISTINCT + """
, days AS (SELECT CAST(unnest(generate_series(min(CAST(order_purchase_timestamp AS DATE)),
                                          max(CAST(order_purchase_timestamp AS DATE)),
                                          INTERVAL 1 DAY)) AS DATE) AS date FROM o),
  daily AS (SELECT CAST(o.order_purchase_timestamp AS DATE) AS date, sum(l.price) AS gmv
            FROM l JOIN o USING (order_id) GROUP BY 1),
  filled AS (SELECT date, CAST(coalesce(gmv, 0) AS DECIMAL(22,2)) AS gmv FROM days LEFT JOIN daily USING (date))
SELECT date, gmv, sum(gmv) OVER (ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS gmv_7d,
       CAST(sum(gmv) OVER (ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS DOUBLE) / 7 AS avg_7d
FROM filled
"""

MONTH_OVER_MONTH_GROWTH_SQL = _DISTINCT + """
, months AS (SELECT CAST(unnest(generate_series(min(date_trunc('month', order_purchase_timestamp)),
                                            max(date_trunc('month', order_purchase_timestamp)),
                                            INTERVAL 1 MONTH)) AS DATE) AS month FROM o),
  per_order AS (SELECT order_id, sum(price) AS gmv FROM l GROUP BY 1),
  monthly AS (SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month,
                     count(*) AS orders, sum(per_order.gmv) AS gmv
              FROM o LEFT JOIN per_order USING (order_id) GROUP BY 1),
  filled AS (SELECT month, coalesce(orders, 0) AS orders, CAST(coalesce(gmv, 0) AS DECIMAL(22,2)) AS gmv
             FROM months LEFT JOIN monthly USING (month))
SELECT month, orders, gmv,
       CASE WHEN lag(orders) OVER w IS NULL OR lag(orders) OVER w = 0 THEN NULL
            ELSE orders / lag(orders) OVER w - 1 END AS orders_growth,
       CASE WHEN lag(gmv) OVER w IS NULL OR lag(gmv) OVER w = 0 THEN NULL
            ELSE CAST(gmv AS DOUBLE) / CAST(lag(gmv) OVER w AS DOUBLE) - 1 END AS gmv_growth
FROM filled WINDOW w AS (ORDER BY month)
"""

PAYMENT_TYPE_PIVOT_BY_STATE_SQL = _DISTINCT + """
, j AS (SELECT b.customer_state AS state, pay.payment_type, pay.payment_value
        FROM pay JOIN o USING (order_id) JOIN b USING (customer_id)),
  s AS (SELECT state, sum(payment_value) AS total_value,
               sum(payment_value) FILTER (WHERE payment_type = 'credit_card') AS credit_card,
               sum(payment_value) FILTER (WHERE payment_type = 'bank_slip') AS bank_slip,
               sum(payment_value) FILTER (WHERE payment_type = 'debit_card') AS debit_card,
               sum(payment_value) FILTER (WHERE payment_type = 'voucher') AS voucher,
               sum(payment_value) FILTER (WHERE payment_type = 'not_defined') AS not_defined
        FROM j GROUP BY state)
SELECT state,
  CASE WHEN total_value = 0 THEN NULL ELSE CAST(coalesce(credit_card, 0) AS DOUBLE) / CAST(total_value AS DOUBLE) END AS credit_card,
  CASE WHEN total_value = 0 THEN NULL ELSE CAST(coalesce(bank_slip, 0) AS DOUBLE) / CAST(total_value AS DOUBLE) END AS bank_slip,
  CASE WHEN total_value = 0 THEN NULL ELSE CAST(coalesce(debit_card, 0) AS DOUBLE) / CAST(total_value AS DOUBLE) END AS debit_card,
  CASE WHEN total_value = 0 THEN NULL ELSE CAST(coalesce(voucher, 0) AS DOUBLE) / CAST(total_value AS DOUBLE) END AS voucher,
  CASE WHEN total_value = 0 THEN NULL ELSE CAST(coalesce(not_defined, 0) AS DOUBLE) / CAST(total_value AS DOUBLE) END AS not_defined,
  total_value
FROM s
"""

GMV_CUBE_STATE_CATEGORY_SQL = _DISTINCT + """
, rows AS (SELECT coalesce(b.customer_state, 'unknown') AS state,
                  coalesce(cp.product_category_name, 'unknown') AS category, l.price
           FROM l JOIN o USING (order_id) LEFT JOIN b USING (customer_id)
           LEFT JOIN catalog_products cp ON l.product_id = cp.product_id)
SELECT state, category, CAST(grouping(state, category) AS INT) AS level, sum(price) AS gmv, count(*) AS items
FROM rows GROUP BY CUBE (state, category)
"""

INSTALLMENT_PROFILE_SQL = _DISTINCT + """
SELECT payment_installments, count(*) AS payments, sum(payment_value) AS total_value,
       avg(CAST(payment_value AS DOUBLE)) AS avg_value,
       avg(CASE WHEN payment_installments > 0 THEN CAST(payment_value AS DOUBLE) / payment_installments END)
         AS avg_per_installment
FROM pay WHERE payment_type = 'credit_card' GROUP BY 1
"""

ORDER_PAID_TOTALS_SQL = _DISTINCT + """
SELECT o.order_id, CAST(coalesce(sum(pay.payment_value), 0) AS DECIMAL(22,2)) AS paid,
       count(pay.order_id) AS payments,
       arg_min(pay.payment_type, (-pay.payment_value, pay.payment_sequential)) AS main_type
FROM (SELECT DISTINCT order_id FROM o) o LEFT JOIN pay USING (order_id) GROUP BY 1
"""

SELLER_CHURN_SQL = _DISTINCT + """
, lo AS (SELECT l.seller_id, l.price, o.order_purchase_timestamp AS ts FROM l JOIN o USING (order_id)),
  t AS (SELECT max(order_purchase_timestamp) - INTERVAL 90 DAY AS cutoff FROM o)
SELECT s.seller_id, m.seller_state, s.last_sale, s.lines, s.revenue
FROM (SELECT seller_id, max(ts) AS last_sale, min(ts) AS first_sale, count(*) AS lines,
             sum(price) AS revenue FROM lo GROUP BY 1) s
CROSS JOIN t LEFT JOIN merchants m ON s.seller_id = m.seller_id
WHERE s.first_sale < t.cutoff AND s.last_sale <= t.cutoff
"""

PURCHASE_HEATMAP_SQL = _DISTINCT + """
SELECT CAST(isodow(order_purchase_timestamp) AS INT) AS weekday, CAST(hour(order_purchase_timestamp) AS INT) AS hour,
       count(*) AS orders, count(*) / sum(count(*)) OVER () AS share
FROM o GROUP BY 1, 2
"""

CANCEL_RATE_BY_CATEGORY_SQL = _DISTINCT + """
, oc AS (SELECT DISTINCT l.order_id, coalesce(cp.product_category_name, 'unknown') AS category
         FROM l LEFT JOIN catalog_products cp ON l.product_id = cp.product_id)
SELECT category, count(*) AS orders,
       count(*) FILTER (WHERE o.order_status IN ('canceled', 'unavailable')) AS canceled,
       count(*) FILTER (WHERE o.order_status IN ('canceled', 'unavailable')) / count(*) AS cancel_rate
FROM oc JOIN o USING (order_id) GROUP BY 1
"""
