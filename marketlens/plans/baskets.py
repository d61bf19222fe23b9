"""Basket and graph analyses: category pairs and association rules from order
baskets, product centrality in the co-purchase graph, and connected groups of
sellers and persons."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.graph import (
    connected_components, cooccurrence_degree, incidence_pagerank,
)
from marketlens.plans import common
from marketlens.session import materialize
from marketlens.sources.tables import Tables


def category_baskets(t: Tables) -> DataFrame:
    """``order_id, category``: the distinct known categories of each order's
    lines (lines of unknown products and NULL categories left out)."""
    p = (t.catalog_products.select("product_id", F.col("product_category_name").alias("category"))
         .where(F.col("category").isNotNull()))
    return common.lines(t).join(p, "product_id", "inner").select("order_id", "category").distinct()


def basket_category_pairs(spark, base: str, min_baskets: int = 5) -> DataFrame:
    """Pairs of categories bought together in at least ``min_baskets`` orders,
    with support and lift.  A basket holds distinct categories, so the pairs
    of one basket are bounded by the number of categories, not by its lines."""
    t = Tables(spark, base)
    b = category_baskets(t).checkpoint(eager=True)
    n = b.select("order_id").distinct().count()
    single = b.groupBy("category").agg(F.count(F.lit(1)).alias("c"))
    pairs = (b.alias("x").join(b.alias("y"), "order_id")
             .where(F.col("x.category") < F.col("y.category"))
             .groupBy(F.col("x.category").alias("category_a"), F.col("y.category").alias("category_b"))
             .agg(F.count(F.lit(1)).alias("together"))
             .where(F.col("together") >= min_baskets))
    sa = single.select(F.col("category").alias("category_a"), F.col("c").alias("ca"))
    sb = single.select(F.col("category").alias("category_b"), F.col("c").alias("cb"))
    return (pairs.join(sa, "category_a").join(sb, "category_b")
            .select("category_a", "category_b", "together",
                    (F.col("together") / F.lit(n)).alias("support"),
                    ((F.col("together") / F.lit(n)) /
                     ((F.col("ca") / F.lit(n)) * (F.col("cb") / F.lit(n)))).alias("lift")))


def association_rules(spark, base: str, min_support: float = 0.0005,
                      min_confidence: float = 0.05) -> DataFrame:
    """Rules 'baskets with categories A also contain category B' mined with
    Spark's parallel FP-growth over the order baskets."""
    t = Tables(spark, base)
    baskets = category_baskets(t).groupBy("order_id").agg(F.collect_set("category").alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support,
                     minConfidence=min_confidence).fit(baskets)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.col("support").cast("double"), F.col("confidence").cast("double"),
        F.col("lift").cast("double"))


def copurchase_product_rank(spark, base: str) -> DataFrame:
    """PageRank of products in the graph of products bought in the same order
    (edge weight = number of such orders), with each product's number of
    distinct co-purchased products."""
    t = Tables(spark, base)
    inc = common.lines(t).select(F.col("order_id").alias("group"), F.col("product_id").alias("item")) \
        .distinct()
    scores = incidence_pagerank(inc)
    degree = cooccurrence_degree(inc)
    return (scores.join(degree, "item", "left")
            .select(F.col("item").alias("product_id"), "score",
                    F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree")))


def seller_buyer_components(spark, base: str) -> DataFrame:
    """Connected groups of sellers ('s:' + id) and persons ('p:' + id) linked
    by purchases, labelled by their smallest node, with group sizes."""
    t = Tables(spark, base)
    persons = t.buyers.select(F.concat(F.lit("p:"), "customer_unique_id").alias("node"))
    sellers = t.order_lines.select(F.concat(F.lit("s:"), "seller_id").alias("node"))
    nodes = persons.unionByName(sellers).distinct()
    person_of = t.buyers.select("customer_id", "customer_unique_id").distinct()
    edges = (t.order_lines.select("order_id", "seller_id").distinct()
             .join(t.market_orders.select("order_id", "customer_id").distinct(), "order_id")
             .join(person_of, "customer_id")
             .select(F.concat(F.lit("p:"), "customer_unique_id").alias("u"),
                     F.concat(F.lit("s:"), "seller_id").alias("v")).distinct())
    comp = connected_components(nodes, edges).checkpoint(eager=True)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("node", "component", "size")


# Reference SQL (DuckDB dialect) for the tests.

BASKET_CATEGORY_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT l.order_id, p.product_category_name AS category
           FROM (SELECT DISTINCT * FROM order_lines) l JOIN catalog_products p ON l.product_id = p.product_id
           WHERE p.product_category_name IS NOT NULL),
     n AS (SELECT count(DISTINCT order_id) AS n FROM b),
     s AS (SELECT category, count(*) AS c FROM b GROUP BY 1),
     pr AS (SELECT x.category AS category_a, y.category AS category_b, count(*) AS together
            FROM b x JOIN b y ON x.order_id = y.order_id AND x.category < y.category GROUP BY 1, 2
            HAVING count(*) >= 5)
SELECT category_a, category_b, together, together / n.n AS support,
       (together / n.n) / ((sa.c / n.n) * (sb.c / n.n)) AS lift
FROM pr CROSS JOIN n JOIN s sa ON sa.category = pr.category_a JOIN s sb ON sb.category = pr.category_b
"""


def also_bought(bought: DataFrame, n: int = 10) -> DataFrame:
    """For each product, the ``n`` others whose buyers overlap most with its own.

    ``bought`` has rows of ``person, product_id``.  Similarity is Jaccard: persons who bought
    both over persons who bought either.  Only products of the same person meet, so the work
    doesn't depend on how many persons bought a product.  Counts combine before they are
    shuffled, and every task ranks its own part first, so a product that everybody
    bought sends few rows to the task that ranks it.
    """
    bought = materialize(bought.select("person", "product_id").distinct(), "persons-products")
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    a, b = (bought.join(buyers, "product_id").select("person", F.struct("product_id", "buyers").alias(side)) for side in "ab")
    pairs = (a.join(b, "person").where("a.product_id < b.product_id").groupBy("a", "b")
             .agg(F.count(F.lit(1)).alias("common")))
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"), "common")
    order = Window.partitionBy("product_id").orderBy(F.col("similarity").desc(), "other_product_id")
    return (both.select(F.col("p.a.product_id"), F.col("p.b.product_id").alias("other_product_id"), "common",
                        (F.col("common") / (F.col("p.a.buyers") + F.col("p.b.buyers") - F.col("common"))).alias("similarity"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select("product_id", "rank", "other_product_id", "common", "similarity"))


def also_bought_products(spark, base: str) -> DataFrame:
    """The ten products that share most buyers with each product."""
    t = Tables(spark, base)
    persons = common.person_orders(t, with_value=False).select("order_id", F.col("customer_unique_id").alias("person"))
    return also_bought(t.order_lines.select("order_id", "product_id").join(persons, "order_id"))


ALSO_BOUGHT_PRODUCTS_SQL = """
WITH b AS (SELECT DISTINCT customer_unique_id AS person, product_id
           FROM order_lines JOIN market_orders USING (order_id) JOIN buyers USING (customer_id)),
     n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
     p AS (SELECT x.product_id, y.product_id AS other_product_id, count(*) AS common
           FROM b x JOIN b y ON x.person = y.person AND x.product_id <> y.product_id GROUP BY 1, 2),
     s AS (SELECT p.*, common / (n1.n + n2.n - common) AS similarity
           FROM p JOIN n n1 ON p.product_id = n1.product_id JOIN n n2 ON p.other_product_id = n2.product_id),
     r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, other_product_id) AS rank FROM s)
SELECT product_id, CAST(rank AS INT) AS rank, other_product_id, common, similarity FROM r WHERE rank <= 10
"""
