"""Queries without reference SQL, checked against brute-force computations
in plain Python over the same tables."""

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from marketlens.plans import approx, baskets, quality, reviews
from tests.helpers import data_dir

SF = "sf0.01"


def _pd(name, sf=SF):
    return pd.read_parquet(f"{data_dir(sf)}/{name}.parquet")


def _baskets(sf=SF):
    lines = _pd("order_lines", sf).drop_duplicates()
    prods = _pd("catalog_products", sf)[["product_id", "product_category_name"]]
    j = lines.merge(prods, on="product_id").dropna(subset=["product_category_name"])
    return [frozenset(g) for _, g in j.groupby("order_id")["product_category_name"]]


def test_association_rules_match_brute_force(spark):
    bs = _baskets()
    n = len(bs)
    min_count = math.ceil(0.0005 * n)
    count = Counter()
    items = sorted({c for b in bs for c in b})
    frequent = {frozenset([i]) for i in items if sum(i in b for b in bs) >= min_count}
    level = frequent
    while level:
        for s in level:
            count[s] = sum(s <= b for b in bs)
        cand = {a | b for a in level for b in level if len(a | b) == len(a) + 1}
        level = {c for c in cand if sum(c <= b for b in bs) >= min_count}
        frequent |= level
    for s in frequent:
        count[s] = sum(s <= b for b in bs)
    expected = {}
    for s in frequent:
        if len(s) < 2:
            continue
        for c in s:
            a = s - {c}
            conf = count[s] / count[a]
            if conf >= 0.05:
                expected[(tuple(sorted(a)), c)] = (count[s] / n, conf, conf / (count[frozenset([c])] / n))
    got = baskets.association_rules(spark, data_dir(SF)).toPandas()
    actual = {(tuple(r.antecedent), r.consequent): (r.support, r.confidence, r.lift)
              for r in got.itertuples()}
    assert set(actual) == set(expected)
    for k, v in expected.items():
        assert np.allclose(actual[k], v, rtol=1e-9)


def test_copurchase_rank_is_the_pagerank_fixed_point(spark):
    lines = _pd("order_lines").drop_duplicates()
    inc = lines[["order_id", "product_id"]].drop_duplicates()
    prods = sorted(inc.product_id.unique())
    idx = {p: i for i, p in enumerate(prods)}
    n = len(prods)
    w = np.zeros((n, n))
    nbrs = defaultdict(set)
    for _, g in inc.groupby("order_id"):
        ps = sorted(g.product_id)
        for a, b in itertools.permutations(ps, 2):
            w[idx[a], idx[b]] += 1
            nbrs[a].add(b)
    deg = w.sum(axis=1)
    x = np.full(n, 1.0 / n)
    for _ in range(1000):
        share = np.divide(x, deg, out=np.zeros(n), where=deg > 0)
        nx = 0.15 / n + 0.85 * (w.T @ share + x[deg == 0].sum() / n)
        if np.abs(nx - x).sum() < 1e-14:
            x = nx
            break
        x = nx
    got = baskets.copurchase_product_rank(spark, data_dir(SF)).toPandas().set_index("product_id")
    assert len(got) == n
    assert abs(got.score.sum() - 1) < 1e-8
    for p in prods:
        assert abs(got.score[p] - x[idx[p]]) < 1e-8
        assert got.degree[p] == len(nbrs[p])


def test_seller_buyer_components_match_union_find(spark):
    buyers = _pd("buyers")
    lines = _pd("order_lines")
    orders = _pd("market_orders")
    parent = {}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for p in buyers.customer_unique_id.unique():
        parent["p:" + p] = "p:" + p
    for s in lines.seller_id.unique():
        parent["s:" + s] = "s:" + s
    j = (lines[["order_id", "seller_id"]].merge(orders[["order_id", "customer_id"]], on="order_id")
         .merge(buyers[["customer_id", "customer_unique_id"]], on="customer_id"))
    for r in j.drop_duplicates(["seller_id", "customer_unique_id"]).itertuples():
        a, b = find("p:" + r.customer_unique_id), find("s:" + r.seller_id)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for node in parent:
        groups[find(node)].append(node)
    expected = {node: (min(g), len(g)) for g in groups.values() for node in g}
    got = baskets.seller_buyer_components(spark, data_dir(SF)).toPandas()
    assert len(got) == len(expected)
    for r in got.itertuples():
        assert expected[r.node] == (r.component, r.size)


def _persons_by_state_month(sf=SF):
    o = _pd("market_orders", sf).drop_duplicates("order_id")
    b = _pd("buyers", sf).drop_duplicates("customer_id")
    j = o.merge(b, on="customer_id")
    j["month"] = j.order_purchase_timestamp.dt.to_period("M").dt.to_timestamp().dt.date
    return j.groupby(["customer_state", "month"], dropna=False).agg(
        persons=("customer_unique_id", "nunique"), orders=("order_id", "count")).reset_index()


@pytest.mark.parametrize("sf", [SF, "odd"])
def test_approx_distinct_buyers_within_bounds(spark, sf):
    exact = _persons_by_state_month(sf)
    got = approx.approx_distinct_buyers_by_state(spark, data_dir(sf)).toPandas()
    assert len(got) == len(exact)
    e = {(None if pd.isna(r.customer_state) else r.customer_state, r.month): r
         for r in exact.itertuples()}
    for r in got.itertuples():
        x = e[(r.state, r.month)]
        assert r.orders == x.orders
        assert abs(r.persons_est - x.persons) <= (2 if x.persons < 40 else 0.05 * x.persons)


def test_approx_delivery_percentiles_within_rank_bounds(spark):
    o = _pd("market_orders").drop_duplicates("order_id")
    b = _pd("buyers").drop_duplicates("customer_id")
    d = o[(o.order_status == "delivered") & o.order_delivered_customer_date.notna()]
    d = d.merge(b[["customer_id", "customer_state"]], on="customer_id", how="left")
    d["days"] = (d.order_delivered_customer_date.dt.normalize()
                 - d.order_purchase_timestamp.dt.normalize()).dt.days
    got = approx.approx_delivery_percentiles(spark, data_dir(SF)).toPandas()
    for r in got.itertuples():
        vals = np.sort(d[d.customer_state.isna() if r.state is None else d.customer_state == r.state].days)
        n = len(vals)
        assert r.orders == n
        tol = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = np.nonzero(vals == v)[0] + 1
            assert len(ranks) and (abs(ranks - target) <= tol).any()


def test_approx_top_sellers_heavy_hitter_guarantees(spark):
    lines = _pd("order_lines")
    n = len(lines)
    counts = lines.seller_id.value_counts()
    got = approx.approx_top_sellers(spark, data_dir(SF)).toPandas().set_index("seller_id")
    for s, c in counts.items():
        if c >= 0.01 * n:
            assert s in got.index
        if c < 0.005 * n:
            assert s not in got.index
    for s, r in got.iterrows():
        assert abs(r.lines_est - counts[s]) <= 0.001 * n


def test_stratified_sample_bounds_and_repeatability(spark):
    r = _pd("order_reviews").drop_duplicates(["review_id", "order_id"])
    got = reviews.stratified_review_sample(spark, data_dir(SF)).toPandas()
    again = reviews.stratified_review_sample(spark, data_dir(SF)).toPandas()
    assert sorted(got.review_id) == sorted(again.review_id)
    keys = set(zip(r.review_id, r.order_id))
    assert all(k in keys for k in zip(got.review_id, got.order_id))
    for score, g in r.groupby("review_score"):
        n = len(g)
        kept = (got.review_score == score).sum()
        assert abs(kept - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1


@pytest.mark.parametrize("sf", [SF, "odd"])
def test_null_profile_matches_pandas(spark, sf):
    got = quality.null_profile(spark, data_dir(sf)).toPandas()
    by_key = {(r.table_name, r.column_name): r for r in got.itertuples()}
    assert len(by_key) == len(got)
    for table in quality.PROFILED_TABLES:
        df = _pd(table, sf)
        for col in df.columns:
            r = by_key[(table, col)]
            assert (r.rows, r.nulls, r.distinct_values) == (len(df), df[col].isna().sum(),
                                                           df[col].dropna().nunique())
