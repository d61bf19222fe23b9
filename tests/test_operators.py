"""Operators on small hand-built inputs, against brute force."""

import datetime as dt
import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens import session
from marketlens.operators import graph
from marketlens.operators.asof import asof_join
from marketlens.operators.graph import connected_components
from marketlens.operators.nearest import nearest_sites
from marketlens.operators.ranking import rank_by_value


def test_asof_join_latest_at_or_before_with_ties(spark):
    t = dt.datetime
    left = spark.createDataFrame([("a", t(2023, 1, 5)), ("a", t(2023, 1, 1)), ("b", t(2023, 1, 3)),
                                  ("c", t(2023, 1, 3))], "k string, ts timestamp_ntz")
    right = spark.createDataFrame(
        [("a", t(2023, 1, 2), 1, "x"), ("a", t(2023, 1, 5), 2, "y"), ("a", t(2023, 1, 5), 3, "z"),
         ("b", t(2023, 1, 4), 4, "w")], "k string, rt timestamp_ntz, id int, v string")
    got = {(r.k, r.ts): r.v for r in asof_join(left, right, ["k"], "ts", "rt", ["v"], ["id"]).collect()}
    assert got == {("a", t(2023, 1, 5)): "z", ("a", t(2023, 1, 1)): None,
                   ("b", t(2023, 1, 3)): None, ("c", t(2023, 1, 3)): None}


@pytest.mark.parametrize("ascending", [True, False])
def test_rank_by_value_matches_sql_rank(spark, ascending):
    rng = random.Random(3)
    vals = [rng.choice([rng.randint(0, 50), rng.random() * 1e6]) for _ in range(500)]
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(vals)], "id int, v double")
    got = {r.id: r.rank for r in rank_by_value(df, "v", ascending, buckets=16).collect()}
    expected = pd.Series(vals).rank(method="min", ascending=ascending).astype(int)
    assert all(got[i] == expected[i] for i in range(len(vals)))


def test_connected_components_on_a_path_a_star_and_singletons(spark):
    edges = [(f"n{i:02d}", f"n{i + 1:02d}") for i in range(20)] + \
            [("h", f"x{i}") for i in range(10)] + [("x3", "y")]
    nodes = spark.createDataFrame([(n,) for e in edges for n in e] + [("alone",)], "node string")
    e = spark.createDataFrame(edges, "u string, v string")
    got = {r.node: r.component for r in connected_components(nodes, e).collect()}
    assert all(got[f"n{i:02d}"] == "n00" for i in range(21))
    assert all(got[n] == "h" for n in ["h", "y"] + [f"x{i}" for i in range(10)])
    assert got["alone"] == "alone"


@pytest.mark.parametrize("run", [
    lambda rows: graph.connected_components(rows.selectExpr("item node"), rows.selectExpr("group u", "item v")),
    graph.incidence_pagerank])
def test_graph_rounds_move_numbers_instead_of_names(spark, monkeypatch, run):
    stored = {}

    def materialize(df, purpose):
        stored[purpose] = {f.dataType.simpleString() for f in df.schema}
        return session.materialize(df, purpose)

    monkeypatch.setattr(graph, "materialize", materialize)
    run(spark.createDataFrame([("g1", "a"), ("g1", "b"), ("g2", "b"), ("g3", "c")], "group string, item string")).collect()
    rounds = [kinds for purpose, kinds in stored.items() if purpose in ("components", "pagerank-linked", "pagerank")]
    assert rounds and all("string" not in kinds for kinds in rounds)


def test_long_chain_is_one_component(spark):
    chain = spark.range(1, 700).selectExpr("id u", "id - 1 v")
    nodes = spark.range(702).selectExpr("id node")
    got = {r.node: r.component for r in connected_components(nodes, chain).collect()}
    assert got == {**dict.fromkeys(range(700), 0), 700: 700, 701: 701}


def test_pagerank_with_unlinked_items_matches_power_iteration(spark):
    from marketlens.operators.graph import incidence_pagerank
    groups = [("a", "b", "c"), ("c", "d"), ("e",), ("a", "c"), ("f",)]
    items = "abcdef"
    weight = {(x, y): sum(x in g and y in g for g in groups) for x in items for y in items if x != y}
    out = {x: sum(weight[x, y] for y in items if y != x) for x in items}
    score = dict.fromkeys(items, 1 / 6)
    for _ in range(300):
        idle = sum(score[x] for x in items if not out[x])
        score = {x: 0.15 / 6 + 0.85 * (idle / 6 + sum(score[y] * weight[y, x] / out[y] for y in items if y != x and out[y]))
                 for x in items}
    rows = [(k, i) for k, g in enumerate(groups) for i in g]
    got = {r.item: r.score for r in incidence_pagerank(spark.createDataFrame(rows, "group int, item string")).collect()}
    assert got == pytest.approx(score, abs=1e-8)


def test_cooccurrence_degree_matches_pairs_with_a_very_large_order(spark):
    from marketlens.operators.graph import cooccurrence_degree
    rng = random.Random(5)
    rows = set()
    for g in range(40):
        size = rng.choice([1, 2, 3, 5, 8])
        for item in rng.sample(range(30), size):
            rows.add((f"g{g}", f"i{item:02d}"))
    rows |= {("large", f"i{item:02d}") for item in range(20, 420)}
    groups = {}
    for g, i in rows:
        groups.setdefault(g, set()).add(i)
    nbrs = {}
    for members in groups.values():
        for i in members:
            nbrs.setdefault(i, set()).update(members - {i})
    inc = spark.createDataFrame(sorted(rows), "group string, item string")
    got = {r.item: r.degree for r in cooccurrence_degree(inc).collect()}
    assert got == {i: len(n) for i, n in nbrs.items()}


def test_previous_in_key_matches_a_plain_window_with_a_hot_key(spark):
    from marketlens.operators.sequence import previous_in_key
    rng = random.Random(9)
    rows = []
    for i in range(600):
        key = "hot" if i % 3 else f"k{rng.randint(0, 40)}"
        ts = dt.datetime(2023, 1, 1) + dt.timedelta(hours=rng.randint(0, 24 * 20))
        rows.append((key, ts, f"o{i:04d}"))
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, id string")
    got = {r.id: (r.previous_id, r.position) for r in
           previous_in_key(df, "k", ["ts", "id"], ["id"], F.to_date("ts")).collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        for pos, r in enumerate(seq):
            expected[r[2]] = (seq[pos - 1][2] if pos else None, pos + 1)
    assert got == expected


def test_dataset_summary_counts_every_table(spark):
    from marketlens.schemas import RAW_TABLES
    from marketlens.sources.tables import dataset_summary
    from tests.helpers import data_dir
    base = data_dir("odd")
    got = {r.table_name: (r.columns, r.rows) for r in dataset_summary(spark, base).collect()}
    for name, cols in RAW_TABLES.items():
        assert got[name] == (len(cols), len(pd.read_parquet(f"{base}/{name}.parquet")))


def test_status_history_matches_brute_force_with_a_long_order(spark):
    from marketlens.plans.events import status_history
    rng = random.Random(21)
    rows, eid = [], 0
    for order in ["hot"] * 300 + [f"o{i}" for i in range(60)]:
        eid += 1
        ts = dt.datetime(2023, 5, 1) + dt.timedelta(hours=rng.randint(0, 24 * 15))
        rows.append((eid, order, rng.choice(["created", "approved", "shipped"]), ts))
    df = spark.createDataFrame(rows, "event_id bigint, order_id string, order_status string, "
                                     "event_time timestamp_ntz")
    expected = set()
    for order in {r[1] for r in rows}:
        seq = sorted((r for r in rows if r[1] == order), key=lambda r: (r[3], r[0]))
        periods = []
        for r in seq:
            if periods and periods[-1][1] == r[2]:
                periods[-1][2] += 1
            else:
                periods.append([r[3], r[2], 1])
        for i, (start, status, n) in enumerate(periods):
            nxt = periods[i + 1][0] if i + 1 < len(periods) else None
            expected.add((order, start, status, nxt, nxt is None, n))
    got = {tuple(r) for r in status_history(df).collect()}
    assert got == expected


def test_asof_join_matches_brute_force_across_days(spark):
    rng = random.Random(33)
    start = dt.datetime(2023, 1, 1)
    right = [(rng.choice(["hot", "hot", "a", "b"]), start + dt.timedelta(hours=rng.randint(0, 24 * 30)), i,
              f"v{i}") for i in range(400)]
    left = [(rng.choice(["hot", "a", "b", "c"]), start + dt.timedelta(hours=rng.randint(0, 24 * 30)), j)
            for j in range(200)]
    ldf = spark.createDataFrame(left, "k string, ts timestamp_ntz, lid int")
    rdf = spark.createDataFrame(right, "k string, rt timestamp_ntz, id int, v string")
    got = {r.lid: r.v for r in asof_join(ldf, rdf, ["k"], "ts", "rt", ["v"], ["id"]).collect()}
    expected = {}
    for k, ts, lid in left:
        cands = [r for r in right if r[0] == k and r[1] <= ts]
        expected[lid] = max(cands, key=lambda r: (r[1], r[2]))[3] if cands else None
    assert got == expected


def _km(a, b):
    (lat1, lng1), (lat2, lng2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("count", [0, 2, 300])
def test_nearest_sites_match_all_distances(spark, count):
    rng = random.Random(count)
    # a dense town, the whole globe, the 180th meridian and the poles
    def anywhere(i):
        return [(-23.5 + rng.gauss(0, 0.05), -46.6 + rng.gauss(0, 0.05)), (rng.uniform(-90, 90), rng.uniform(-180, 180)),
                (rng.uniform(-20, 20), rng.choice([-1, 1]) * rng.uniform(179.9, 180)), (rng.choice([-90, 90]), 0.0)][i % 4]
    sites = {f"s{i:03d}": anywhere(i) for i in range(count)}
    places = {f"p{i:03d}": anywhere(i) for i in range(120)}
    schema = "string, lat double, lng double"
    found = nearest_sites(
        spark.createDataFrame([(p, float(a), float(b)) for p, (a, b) in places.items()] + [("lost", None, None)], f"place {schema}"),
        spark.createDataFrame([(s, float(a), float(b)) for s, (a, b) in sites.items()] + [("lost", None, None)], f"site {schema}"), 5)
    got = {}
    for r in found.orderBy("place", "rank").collect():
        got.setdefault(r.place, []).append((r.rank, r.distance_km))
    for place, at in places.items():
        nearest = sorted(_km(at, s) for s in sites.values())[:5]
        assert [rank for rank, _ in got.get(place, [])] == list(range(1, len(nearest) + 1))
        assert [km for _, km in got.get(place, [])] == pytest.approx(nearest, abs=1e-3)


def test_nearest_sites_at_one_spot_rank_by_name(spark):
    sites = spark.createDataFrame([(f"s{i}", 1.0, 1.0) for i in range(9, 0, -1)], "site string, lat double, lng double")
    place = spark.createDataFrame([("p", 1.0, 1.1)], "place string, lat double, lng double")
    assert [r.site for r in nearest_sites(place, sites, 5).orderBy("rank").collect()] == ["s1", "s2", "s3", "s4", "s5"]
