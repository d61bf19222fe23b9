"""Graph algorithms on edge DataFrames.

Both algorithms run as a loop of DataFrame joins and aggregates; the state of
each round is checkpointed (to the session's checkpoint folder), so lineage
stays short and a lost executor only costs the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlens.session import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _named_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """:func:`connected_components` of nodes named by strings."""
    edges = materialize(edges.where(F.col("u") != F.col("v")).select("u", "v").distinct(), "named-edges")
    names = materialize(edges.select(F.col("u").alias("node")).union(edges.select("v")).distinct().sort("node")
                        .select("node", F.monotonically_increasing_id().alias("number")), "node-numbers")
    u, v = (names.select(F.col("node").alias(c), F.col("number").alias(f"n{c}")) for c in "uv")
    numbered = edges.join(u, "u").join(v, "v").select(F.col("nu").alias("u"), F.col("nv").alias("v"))
    found = materialize(connected_components(names.select(F.col("number").alias("node")), numbered), "numbered-components")
    roots = (found.where("node = component").select(F.col("node").alias("number")).join(names, "number")
             .select(F.col("number").alias("root"), F.col("node").alias("component")))
    labels = (found.select(F.col("node").alias("number"), F.col("component").alias("root"))
              .join(names, "number").join(roots, "root").select("node", "component"))
    return (nodes.select("node").distinct().join(labels, "node", "left")
            .withColumn("component", F.coalesce("component", "node")))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``nodes`` has a column ``node``; ``edges`` has ``u, v`` (undirected, same
    type as ``node``).  Uses the alternating large-star / small-star rounds of
    Kiveris et al. (SoCC 2014): each round is linear in the edges (a hub's
    neighbours are re-pointed one row at a time, never paired with each
    other), and O(log^2 n) rounds reach stars rooted at each component's
    minimum.  Returns ``node, component``.

    Nodes named by strings are numbered in their order first, so the rounds move
    numbers only.
    """
    if edges.schema["u"].dataType == StringType():
        return _named_components(nodes, edges)
    e = materialize(edges.where(F.col("u") != F.col("v")).select("u", "v").distinct(), "components")
    while True:
        # large star: every neighbour larger than u points to min(N(u) + u)
        both = _both_ways(e)
        m = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = (both.join(m, "u").where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        # small star: u and its smaller neighbours point to min(smaller N(u) + u)
        down = _both_ways(large).where(F.col("v") < F.col("u"))
        m2 = down.groupBy("u").agg(F.min("v").alias("m"))
        small = (down.join(m2, "u").select(F.col("v").alias("u"), "m")
                 .unionByName(m2.select("u", "m"))
                 .where(F.col("u") != F.col("m"))
                 .select("u", F.col("m").alias("v")).distinct())
        small = materialize(small, "components")
        changed = (small.exceptAll(e).limit(1).count() + e.exceptAll(small).limit(1).count())
        e = small
        if changed == 0:
            break
    # converged: every edge points from a node to its component's root
    roots = (_both_ways(e).groupBy("u").agg(F.min("v").alias("m"))
             .select(F.col("u").alias("node"), F.least("u", "m").alias("component")))
    return (nodes.select("node").distinct().join(roots, "node", "left")
            .withColumn("component", F.coalesce("component", "node")))


def incidence_pagerank(incidence: DataFrame, damping: float = 0.85, tol: float = 1e-10,
                       steps_per_stage: int = 3) -> DataFrame:
    """PageRank on the co-occurrence graph of ``incidence`` (``group, item``
    rows): two items are linked with weight = number of groups holding both.

    The weighted graph is never materialised.  With ``c = x / weighted
    degree``, an item receives ``sum over its groups of (sum of c in the
    group - its own c)``, so an iteration is one join and two shuffles over
    the incidence rows and a group of any size costs linear work.

    Items without links (all their groups hold only them) spread their score
    evenly and all have the same score, so the dangling mass follows a scalar
    recurrence computed on the driver; each iteration then uses the previous
    scores exactly once, and ``steps_per_stage`` iterations are chained into
    one plan before the scores are written out (cutting lineage).  Groups of a
    single item pass on no score and take no part.  Iterates until the L1 change
    is below ``tol``, which the damping guarantees.  Returns ``item, score``.
    """
    inc = materialize(incidence.select("group", "item").distinct(), "pagerank-incidence")
    # groups and items are numbered, so the iterations move numbers only
    sizes = materialize(inc.groupBy("group").agg(F.count(F.lit(1)).alias("k"))
                        .withColumn("g", F.monotonically_increasing_id()), "pagerank-groups")
    sized = inc.join(sizes, "group")
    deg = (sized.groupBy("item")
           .agg(F.sum(F.col("k") - 1).alias("wdeg"))
           .withColumn("i", F.monotonically_increasing_id()))
    deg = materialize(deg, "pagerank-degree")
    n = deg.count()
    alone = deg.where(F.col("wdeg") == 0)
    n_dangling = alone.count()
    inc = materialize(sized.where(F.col("k") > 1).join(deg, "item").select("g", "i"), "pagerank-linked")
    x = deg.where(F.col("wdeg") > 0).select("i", "wdeg", F.lit(1.0 / max(1, n)).alias("x"), F.lit(0.0).alias("x_prev"))
    mass = n_dangling / max(1, n)
    while n > n_dangling:
        for _ in range(steps_per_stage):
            c = F.when(F.col("wdeg") > 0, F.col("x") / F.col("wdeg")).otherwise(F.lit(0.0))
            rows = inc.join(x.select("i", "wdeg", "x"), "i").withColumn("c", c)
            rows = rows.withColumn("recv", F.sum("c").over(Window.partitionBy("g")) - F.col("c"))
            x = (rows.groupBy("i")
                 .agg(F.first("wdeg").alias("wdeg"), F.first("x").alias("x_prev"),
                      F.sum("recv").alias("recv"))
                 .select("i", "wdeg", "x_prev",
                         (F.lit((1 - damping) / n) + F.lit(damping) *
                          (F.col("recv") + F.lit(mass / n))).alias("x")))
            mass = n_dangling * ((1 - damping) / n + damping * mass / n)
        x = materialize(x, "pagerank")
        change = x.agg(F.sum(F.abs(F.col("x") - F.col("x_prev")))).first()[0]
        if change < tol:
            break
    # an item without links has what the jumps give it
    rest = alone.select("item", F.lit(1.0 / max(1, n) if n == n_dangling else mass / max(1, n_dangling)).alias("score"))
    return x.join(deg.select("i", "item"), "i").select("item", F.col("x").alias("score")).unionByName(rest)


def cooccurrence_degree(incidence: DataFrame) -> DataFrame:
    """``item, degree``: the number of distinct other items sharing at least
    one group with the item (``incidence`` has ``group, item`` rows).

    Every pair of linked items is made once and counted at both ends.  The pairs
    are the edges that a degree counts, so a group of ``k`` items costs ``k**2 / 2``.
    """
    inc = incidence.select("group", "item").distinct()
    pairs = (inc.alias("a").join(inc.alias("b"), "group").where(F.col("a.item") < F.col("b.item"))
             .select(F.col("a.item").alias("u"), F.col("b.item").alias("v")).distinct())
    degree = (pairs.select(F.explode(F.array("u", "v")).alias("item")).groupBy("item")
              .agg(F.count(F.lit(1)).alias("degree")))
    return (inc.select("item").distinct().join(degree, "item", "left")
            .select("item", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree")))
