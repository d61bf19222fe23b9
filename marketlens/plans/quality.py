"""Data-quality jobs: deduplication, tidy names, referential checks,
profiles, validation with quarantine, and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import canonical_city, fold_name, tidy_state
from marketlens.operators.geo import zip_points
from marketlens.plans import common
from marketlens.sources.tables import Tables
from marketlens.sources.warehouse import replace_table


def orders_dedup(spark, base: str, database: str | None = None) -> DataFrame:
    """Write the orders with each ``order_id`` once, and return the written table."""
    t = Tables(spark, base)
    return replace_table(common.orders(t), "orders_clean", database)


def payments_dedup(spark, base: str) -> DataFrame:
    """Payments with each ``(order_id, payment_sequential)`` once."""
    return common.payments(Tables(spark, base))


def buyers_dedup(spark, base: str) -> DataFrame:
    """One row per buyer record with a folded city name and a tidy state code."""
    b = common.buyers(Tables(spark, base))
    return b.select("customer_id", "customer_unique_id", "customer_zip_code_prefix",
                    fold_name("customer_city").alias("city"),
                    tidy_state("customer_state").alias("state"))


def city_name_normalize(spark, base: str) -> DataFrame:
    """Every raw (city, state) spelling seen in buyers, merchants and zip_geo,
    with its canonical city name and how many rows use it."""
    t = Tables(spark, base)
    raw = (t.buyers.select(F.col("customer_city").alias("raw_city"), F.col("customer_state").alias("state"))
           .unionByName(t.merchants.select(F.col("seller_city").alias("raw_city"),
                                           F.col("seller_state").alias("state")))
           .unionByName(t.zip_geo.select(F.col("geolocation_city").alias("raw_city"),
                                         F.col("geolocation_state").alias("state")))
           .where(F.col("raw_city").isNotNull()))
    return (raw.groupBy("raw_city", "state").agg(F.count(F.lit(1)).alias("uses"))
            .select("raw_city", "state", canonical_city("raw_city").alias("canonical_city"), "uses"))


def zip_geo_centroids(spark, base: str) -> DataFrame:
    """One coordinate per zip prefix: the mean of its distinct points within
    a degree of the prefix's median, with the commonest state among them."""
    t = Tables(spark, base)
    pts = zip_points(t.zip_geo)
    kept = pts.where(~F.col("outlier"))
    state = (kept.groupBy("zip_prefix", "state").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("zip_prefix")
             .agg(F.min_by("state", F.struct(-F.col("n"), F.col("state"))).alias("state")))
    stats = (pts.groupBy("zip_prefix")
             .agg(F.avg(F.when(~F.col("outlier"), F.col("lat"))).alias("lat"),
                  F.avg(F.when(~F.col("outlier"), F.col("lng"))).alias("lng"),
                  F.count(F.when(~F.col("outlier"), 1)).alias("points"),
                  F.count(F.when(F.col("outlier"), 1)).alias("outliers")))
    return stats.join(state, "zip_prefix", "left").select(
        "zip_prefix", "lat", "lng", "state", "points", "outliers")


def category_translation_join(spark, base: str) -> DataFrame:
    """Each product with the display name of its category, flagged when
    the category has no translation."""
    t = Tables(spark, base)
    names = t.category_names.dropDuplicates(["product_category_name"])
    return (t.catalog_products.select("product_id", "product_category_name")
            .join(names, "product_category_name", "left")
            .select("product_id", F.col("product_category_name").alias("category"),
                    F.col("product_category_name_english").alias("category_english"),
                    F.col("product_category_name_english").isNotNull().alias("translated")))


def products_never_sold(spark, base: str) -> DataFrame:
    """Catalog products that no order line sold (an anti join)."""
    t = Tables(spark, base)
    return (t.catalog_products.select("product_id", "product_category_name")
            .join(t.order_lines.select("product_id"), "product_id", "left_anti"))


def _orphans(child: DataFrame, key: str, parent_keys: DataFrame, name: str) -> DataFrame:
    """Rows of ``child`` whose ``key`` is NULL or missing from ``parent_keys``."""
    flagged = child.select(key).join(
        parent_keys.select(F.col(key).alias("_k")).distinct().withColumn("_hit", F.lit(True)),
        F.col(key) == F.col("_k"), "left")
    return flagged.agg(F.lit(name).alias("check"),
                       F.count(F.when(F.col("_hit").isNull(), 1)).alias("orphans"),
                       F.count(F.lit(1)).alias("total"))


def referential_orphans(spark, base: str) -> DataFrame:
    """Counts of references that point to nothing across the order tables."""
    t = Tables(spark, base)
    order_ids = t.market_orders.select("order_id")
    distinct_orders = common.orders(t).select("order_id", "customer_id")
    checks = [
        _orphans(t.order_lines, "order_id", order_ids, "line_without_order"),
        _orphans(t.order_lines, "product_id", t.catalog_products, "line_without_product"),
        _orphans(t.order_lines, "seller_id", t.merchants, "line_without_seller"),
        _orphans(distinct_orders, "customer_id", t.buyers, "order_without_buyer"),
        _orphans(t.order_payments, "order_id", order_ids, "payment_without_order"),
        _orphans(t.order_reviews, "order_id", order_ids, "review_without_order"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


PROFILED_TABLES = ("market_orders", "order_lines", "catalog_products", "merchants", "buyers",
                   "order_payments", "order_reviews", "order_events", "zip_geo", "category_names")


def _value_pairs(df: DataFrame, table: str) -> DataFrame:
    """``table_name, column_name, value`` for every cell (values as text)."""
    return df.select(F.lit(table).alias("table_name"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in df.columns])).alias("p")).select("table_name", "p.column_name", "p.value")


def null_profile(spark, base: str) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values of every column of every
    raw table, in one pass: all tables are unpivoted to (table, column, value)
    cells, counted per distinct cell (combined map-side), then per column.
    An empty table has zeros.
    Repeated rows count; strings compare byte for byte."""
    t = Tables(spark, base)
    cells = None
    for name in PROFILED_TABLES:
        part = _value_pairs(t[name], name)
        cells = part if cells is None else cells.unionByName(part)
    per_value = cells.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    found = (per_value.groupBy("table_name", "column_name")
             .agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
                  F.count("value").alias("distinct_values")))
    columns = spark.createDataFrame([(name, c) for name in PROFILED_TABLES for c in t[name].columns],
                                    "table_name string, column_name string")
    return columns.join(found, ["table_name", "column_name"], "left").na.fill(0)


def _quarantine_rules():
    c = F.col
    return (
        ("approved_before_purchase", c("order_approved_at") < c("order_purchase_timestamp")),
        ("carrier_before_approval", c("order_delivered_carrier_date") < c("order_approved_at")),
        ("delivered_before_carrier",
         c("order_delivered_customer_date") < c("order_delivered_carrier_date")),
        ("delivered_without_date",
         (c("order_status") == "delivered") & c("order_delivered_customer_date").isNull()),
        ("date_without_delivery",
         c("order_delivered_customer_date").isNotNull() & (c("order_status") != "delivered")),
    )


def order_rule_violations(orders: DataFrame) -> DataFrame:
    """Orders with ``reasons``: the broken milestone rules joined by ',' in a
    fixed order, or NULL for a valid order.  Comparisons with NULL never fail."""
    reasons = F.concat_ws(",", *[F.when(rule, F.lit(name)) for name, rule in _quarantine_rules()])
    return orders.withColumn("reasons", F.when(reasons != "", reasons))


def raw_orders_quarantine(spark, base: str, database: str | None = None) -> DataFrame:
    """Split distinct orders into a clean table and a quarantine table with
    reasons; returns the quarantine as written."""
    t = Tables(spark, base)
    checked = order_rule_violations(common.orders(t)).checkpoint(eager=True)
    replace_table(checked.where(F.col("reasons").isNull()).drop("reasons"), "orders_valid", database)
    return replace_table(checked.where(F.col("reasons").isNotNull()).select("order_id", "order_status", "reasons"),
                         "orders_quarantine", database)


def order_value_reconciliation(spark, base: str) -> DataFrame:
    """Orders whose payments do not add up to their lines' price plus freight."""
    t = Tables(spark, base)
    charged = (common.lines(t).groupBy("order_id")
               .agg(F.sum(F.col("price") + F.col("freight_value")).alias("charged")))
    paid = common.payments(t).groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    both = charged.join(paid, "order_id", "full").select(
        "order_id", F.coalesce("charged", F.lit(0).cast("decimal(23,2)")).alias("charged"),
        F.coalesce("paid", F.lit(0).cast("decimal(22,2)")).alias("paid"))
    return (both.withColumn("difference", (F.col("paid") - F.col("charged")).cast("decimal(24,2)"))
            .where(F.col("difference") != 0))


def price_outliers_by_product(spark, base: str, min_lines: int = 5, k: float = 5.0) -> DataFrame:
    """Lines priced far from their product's median: more than ``k`` median
    absolute deviations away (or anything off the median when that is 0).

    Exact medians come from the ``percentile`` aggregate, which merges partial
    value-count maps, so a best-selling product is combined map-side."""
    t = Tables(spark, base)
    li = common.lines(t).select("order_id", "order_item_id", "product_id", "price")
    med = (li.groupBy("product_id")
           .agg(F.count(F.lit(1)).alias("n"), F.median("price").cast("double").alias("median_price"))
           .where(F.col("n") >= min_lines))
    dev = li.join(med, "product_id", "inner").withColumn(
        "dev", F.abs(F.col("price").cast("double") - F.col("median_price")))
    mad = dev.groupBy("product_id").agg(F.median("dev").alias("mad"))
    flagged = dev.join(mad, "product_id", "inner").where(
        ((F.col("mad") > 0) & (F.col("dev") > k * F.col("mad"))) |
        ((F.col("mad") == 0) & (F.col("dev") != 0)))
    return flagged.select("order_id", "order_item_id", "product_id", "price", "median_price")


# Reference SQL (DuckDB dialect) for the tests.

ORDERS_DEDUP_SQL = "SELECT DISTINCT * FROM market_orders"

PAYMENTS_DEDUP_SQL = "SELECT DISTINCT * FROM order_payments"

BUYERS_DEDUP_SQL = """
SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix,
       regexp_replace(regexp_replace(lower(strip_accents(nfc_normalize(customer_city))), '\\s+', ' ', 'g'), '^ | $', '', 'g') AS city,
       upper(trim(customer_state)) AS state
FROM buyers
"""

CITY_NAME_NORMALIZE_SQL = """
WITH raw AS (SELECT customer_city AS raw_city, customer_state AS state FROM buyers
             UNION ALL SELECT seller_city, seller_state FROM merchants
             UNION ALL SELECT geolocation_city, geolocation_state FROM zip_geo),
     folded AS (SELECT raw_city, state,
                       regexp_replace(regexp_replace(lower(strip_accents(nfc_normalize(raw_city))), '\\s+', ' ', 'g'), '^ | $', '', 'g') AS f
                FROM raw WHERE raw_city IS NOT NULL)
SELECT raw_city, state,
       regexp_replace(regexp_replace(regexp_replace(f, '/.*$', ''), '\\s+', ' ', 'g'), '^ | $', '', 'g') AS canonical_city,
       count(*) AS uses
FROM folded GROUP BY raw_city, state, f
"""

ZIP_GEO_CENTROIDS_SQL = """
WITH pts AS (SELECT DISTINCT * FROM zip_geo),
  ranked AS (SELECT geolocation_zip_code_prefix AS z, geolocation_lat AS lat, geolocation_lng AS lng,
                    geolocation_state AS state,
                    row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY geolocation_lat) AS rlat,
                    row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY geolocation_lng) AS rlng,
                    count(*) OVER (PARTITION BY geolocation_zip_code_prefix) AS n FROM pts),
  med AS (SELECT z, max(lat) FILTER (WHERE rlat = ceil(n / 2.0)) AS mlat,
                    max(lng) FILTER (WHERE rlng = ceil(n / 2.0)) AS mlng FROM ranked GROUP BY z),
  flagged AS (SELECT r.*, abs(r.lat - med.mlat) > 1 OR abs(r.lng - med.mlng) > 1 AS outlier
              FROM ranked r JOIN med USING (z)),
  st AS (SELECT z, arg_min(state, (-n, state)) AS state
         FROM (SELECT z, state, count(*) AS n FROM flagged WHERE NOT outlier GROUP BY 1, 2) GROUP BY z)
SELECT f.z AS zip_prefix, avg(lat) FILTER (WHERE NOT outlier) AS lat, avg(lng) FILTER (WHERE NOT outlier) AS lng,
       max(st.state) AS state, count(*) FILTER (WHERE NOT outlier) AS points, count(*) FILTER (WHERE outlier) AS outliers
FROM flagged f LEFT JOIN st USING (z) GROUP BY f.z
"""

CATEGORY_TRANSLATION_JOIN_SQL = """
SELECT p.product_id, p.product_category_name AS category, n.product_category_name_english AS category_english,
       n.product_category_name_english IS NOT NULL AS translated
FROM catalog_products p LEFT JOIN category_names n ON p.product_category_name = n.product_category_name
"""

PRODUCTS_NEVER_SOLD_SQL = """
SELECT product_id, product_category_name FROM catalog_products
WHERE product_id NOT IN (SELECT product_id FROM order_lines WHERE product_id IS NOT NULL)
"""

REFERENTIAL_ORPHANS_SQL = """
SELECT 'line_without_order' AS "check", count(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM market_orders)) AS orphans, count(*) AS total FROM order_lines
UNION ALL SELECT 'line_without_product', count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM catalog_products WHERE product_id IS NOT NULL)), count(*) FROM order_lines
UNION ALL SELECT 'line_without_seller', count(*) FILTER (WHERE seller_id IS NULL OR seller_id NOT IN (SELECT seller_id FROM merchants WHERE seller_id IS NOT NULL)), count(*) FROM order_lines
UNION ALL SELECT 'order_without_buyer', count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM buyers WHERE customer_id IS NOT NULL)), count(*)
          FROM (SELECT DISTINCT order_id, customer_id FROM market_orders)
UNION ALL SELECT 'payment_without_order', count(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM market_orders)), count(*) FROM order_payments
UNION ALL SELECT 'review_without_order', count(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM market_orders)), count(*) FROM order_reviews
"""

RAW_ORDERS_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT order_id, order_status, nullif(concat_ws(',',
    CASE WHEN order_approved_at < order_purchase_timestamp THEN 'approved_before_purchase' END,
    CASE WHEN order_delivered_carrier_date < order_approved_at THEN 'carrier_before_approval' END,
    CASE WHEN order_delivered_customer_date < order_delivered_carrier_date THEN 'delivered_before_carrier' END,
    CASE WHEN order_status = 'delivered' AND order_delivered_customer_date IS NULL THEN 'delivered_without_date' END,
    CASE WHEN order_delivered_customer_date IS NOT NULL AND order_status <> 'delivered' THEN 'date_without_delivery' END), '') AS reasons
  FROM (SELECT DISTINCT * FROM market_orders))
WHERE reasons IS NOT NULL
"""

ORDER_VALUE_RECONCILIATION_SQL = """
WITH c AS (SELECT order_id, sum(price + freight_value) AS charged FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1),
     p AS (SELECT order_id, sum(payment_value) AS paid FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1)
SELECT * FROM (
  SELECT coalesce(c.order_id, p.order_id) AS order_id, coalesce(charged, 0) AS charged, coalesce(paid, 0) AS paid,
         coalesce(paid, 0) - coalesce(charged, 0) AS difference
  FROM c FULL JOIN p ON c.order_id = p.order_id)
WHERE difference <> 0
"""

PRICE_OUTLIERS_BY_PRODUCT_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
     med AS (SELECT product_id, CAST(median(price) AS DOUBLE) AS median_price FROM l GROUP BY 1 HAVING count(*) >= 5),
     dev AS (SELECT l.*, med.median_price, abs(CAST(l.price AS DOUBLE) - med.median_price) AS dev FROM l JOIN med USING (product_id)),
     mad AS (SELECT product_id, median(dev) AS mad FROM dev GROUP BY 1)
SELECT order_id, order_item_id, product_id, price, median_price FROM dev JOIN mad USING (product_id)
WHERE (mad > 0 AND dev > 5 * mad) OR (mad = 0 AND dev <> 0)
"""
