import unicodedata
from collections import defaultdict

import numpy as np
import pytest

from shoplake.operators import graph
from shoplake.operators.graph import connected_components
from shoplake.plans import baskets as b
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_pairs_and_rules_match_sql(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    assert_same_rows(b.products_bought_together_job(spark, root), b.PRODUCTS_BOUGHT_TOGETHER_SQL, root, ordered=True)
    assert_same_rows(b.association_rules_job(spark, root), b.ASSOCIATION_RULES_SQL, root)


def _edges(items_pdf, min_orders=2):
    baskets = defaultdict(set)
    for o, p in zip(items_pdf.order_id, items_pdf.product_id):
        baskets[o].add(p)
    counts = defaultdict(int)
    for prods in baskets.values():
        s = sorted(prods)
        for i, x in enumerate(s):
            for y in s[i + 1 :]:
                counts[(x, y)] += 1
    return {k: v for k, v in counts.items() if v >= min_orders}


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for x, y in pairs:
        rx, ry = find(x), find(y)
        if rx != ry:
            parent[max(rx, ry)] = min(rx, ry)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_components_brute_force(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    items = spark.read.parquet(f"{root}/order_items.parquet").toPandas()
    expected = _components(_edges(items))
    got = {r.product_id: (r.component_id, r.component_size) for r in b.copurchase_components_job(spark, root).collect()}
    assert got == expected


def test_pagerank_brute_force(spark, sf001):
    items = spark.read.parquet(f"{sf001}/order_items.parquet").toPandas()
    edges = _edges(items)
    nodes = sorted({x for e in edges for x in e})
    idx = {x: i for i, x in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for (x, y), c in edges.items():
        w[idx[x], idx[y]] = w[idx[y], idx[x]] = c
    m = w / w.sum(axis=0)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(1000):
        r = 0.15 / len(nodes) + 0.85 * m @ r
    got = {row.product_id: row.rank for row in b.product_rank_copurchase_job(spark, sf001).collect()}
    assert set(got) == set(nodes)
    for x in nodes:
        assert abs(got[x] - r[idx[x]]) <= 1e-4 * r[idx[x]]


def _fold(v):
    d = unicodedata.normalize("NFKD", v.strip())
    return "".join(c for c in d if not unicodedata.combining(c)).casefold()


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_identity_clusters_brute_force(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    users = spark.read.parquet(f"{root}/shop_users.parquet").toPandas()
    keys = defaultdict(set)
    for row in users.itertuples(index=False):
        if row.id is None:
            continue
        if isinstance(row.email, str):
            keys[("e", _fold(row.email))].add(row.id)
        if isinstance(row.name, str) and isinstance(row.created_at, str) and row.created_at != "":
            keys[("n", _fold(row.name), row.created_at)].add(row.id)
    links = [(min(ids), i) for ids in keys.values() for i in ids if i != min(ids)]
    expected = _components(links)
    got = {r.user_id: (r.cluster_id, r.cluster_size) for r in b.user_identity_clusters_job(spark, root).collect()}
    assert got == expected


def test_pair_counts_with_chunked_baskets(spark):
    # Made-up baskets: one order far larger than the chunk size, plus small ones.
    rows = [(1, p) for p in range(1, 40)] + [(2, 3), (2, 5), (2, 5), (3, 3), (3, 5), (3, 39)]
    items = spark.createDataFrame(rows, "order_id long, product_id long")
    got = {(r.product_a, r.product_b): r.orders for r in b.pair_counts(items, max_chunk=7).collect()}
    import pandas as pd

    expected = _edges(pd.DataFrame(rows, columns=["order_id", "product_id"]), min_orders=1)
    assert got == expected


@pytest.mark.parametrize("links_per_task", [100, 10_000])
def test_long_chains_and_loops_fold_into_components(spark, links_per_task):
    ids = np.random.default_rng(3).permutation(600).tolist()
    pairs = list(zip(ids[:400], ids[1:401])) + list(zip(ids[401:], ids[402:])) + [(ids[0], ids[0]), (ids[1], ids[0])]
    edges = spark.createDataFrame([*pairs, (None, 5)], "src long, dst long").repartition(4)
    found = dict(map(tuple, connected_components(edges, links_per_task).collect()))
    assert found == {x: min(part) for part in (ids[:401], ids[401:]) for x in part}


def test_ranks_are_never_broadcast(spark, monkeypatch):
    joins, keep = [], graph.checkpointed

    def watched(df):
        plan = df._jdf.queryExecution().analyzed().toString()
        joins.extend([plan] if "Join" in plan and "rank#" in plan else [])
        return keep(df)

    monkeypatch.setattr(graph, "checkpointed", watched)
    edges = spark.createDataFrame([(1, 2, 3), (2, 3, 1)], "src long, dst long, weight long")
    ranks = {r.node: r["rank"] for r in graph.weighted_pagerank(edges).collect()}
    assert abs(sum(ranks.values()) - 1) < 1e-6 and ranks[2] > ranks[1] > ranks[3]
    assert joins and all(plan.count("Join Inner") == plan.count("strategy=merge") == 2 for plan in joins)
