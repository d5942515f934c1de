"""Graph reports against brute-force computations in plain Python and numpy."""

from __future__ import annotations

import random
from collections import defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.operators.graph import bipartite_pagerank, split_edges
from reelhouse.plans import graphs

from conftest import data_dir


def random_pairs(seed: int, actors: int = 60, movies: int = 40, edges: int = 90):
    rng = random.Random(seed)
    pairs = {(rng.randrange(movies) + 1, rng.randrange(actors) + 1) for _ in range(edges)}
    # a crowded title shared by many actors, and an actor id equal to a movie id
    pairs |= {(7, a) for a in range(1, actors, 3)}
    pairs |= {(1000, 1000)}
    return sorted(pairs)


def brute_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for m, a in pairs:
        ra, rm = find(("a", a)), find(("m", m))
        if ra != rm:
            parent[ra] = rm
    groups = defaultdict(list)
    for _, a in pairs:
        groups[find(("a", a))].append(a)
    return {a: min(members) for members in groups.values() for a in members}


def brute_hops(pairs, source):
    by_movie, by_actor = defaultdict(set), defaultdict(set)
    for m, a in pairs:
        by_movie[m].add(a)
        by_actor[a].add(m)
    dist = {source: 0}
    queue = deque([source])
    while queue:
        a = queue.popleft()
        for m in by_actor[a]:
            for b in by_movie[m]:
                if b not in dist:
                    dist[b] = dist[a] + 1
                    queue.append(b)
    return dist


def brute_pagerank(pairs, damping=0.85):
    nodes = sorted({("a", a) for _, a in pairs} | {("m", m) for m, _ in pairs})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    adj = np.zeros((n, n))
    for m, a in pairs:
        adj[index[("a", a)], index[("m", m)]] = 1
        adj[index[("m", m)], index[("a", a)]] = 1
    trans = adj / adj.sum(axis=0, keepdims=True)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = (1 - damping) / n + damping * trans @ r
    return {node[1]: r[i] for node, i in index.items() if node[0] == "a"}


def frame(spark, pairs):
    return spark.createDataFrame(pairs, "id bigint, actor_id bigint")


@pytest.mark.parametrize("seed", [1, 2])
def test_components(spark, seed):
    pairs = random_pairs(seed)
    got = {r.actor_id: r.component for r in graphs.costar_components(frame(spark, pairs)).collect()}
    assert got == brute_components(pairs)


def test_components_join_all_edges_in_the_first_round_only(spark, monkeypatch):
    pairs = random_pairs(1)
    edges = frame(spark, pairs)
    join, joined = type(edges).join, []

    def counted(self, *args, **kwargs):
        joined.append(self.count())
        return join(self, *args, **kwargs)

    monkeypatch.setattr(type(edges), "join", counted)
    graphs.costar_components(edges).collect()
    assert len(joined) > 2
    assert [n for n in joined if n >= len(pairs)] == [len(pairs)] * 2


def test_components_of_a_long_chain_and_of_no_edges(spark):
    chain = [(n, a) for n in range(1, 12) for a in (n, n + 1)] + [(50, 90), (51, 90)]
    got = {r.actor_id: r.component for r in graphs.costar_components(frame(spark, chain * 2)).collect()}
    assert got == {**dict.fromkeys(range(1, 13), 1), 90: 90}
    assert graphs.costar_components(frame(spark, [])).collect() == []


@pytest.mark.parametrize("seed", [1, 3])
def test_hops(spark, seed):
    pairs = random_pairs(seed)
    counts = defaultdict(int)
    for _, a in pairs:
        counts[a] += 1
    source = min(counts, key=lambda a: (-counts[a], a))
    got = {r.actor_id: r.hops for r in graphs.degrees_of_separation(frame(spark, pairs)).collect()}
    assert got == brute_hops(pairs, source)


def test_pagerank(spark):
    pairs = random_pairs(4)
    got = {r.actor_id: r.rank for r in graphs.actor_pagerank(frame(spark, pairs)).collect()}
    expected = brute_pagerank(pairs)
    assert got.keys() == expected.keys()
    for a, r in expected.items():
        assert abs(got[a] - r) <= 1e-3 * r


def test_graph_reports_on_generated_tables(spark):
    root = data_dir("sf0.001")
    pairs = [(r.id, r.actor_id) for r in jobs.cast_pairs(spark, root).collect()]
    comps = {r.actor_id: r.component for r in jobs.costar_components(spark, root).collect()}
    assert comps == brute_components(pairs)
    counts = defaultdict(int)
    for _, a in pairs:
        counts[a] += 1
    source = min(counts, key=lambda a: (-counts[a], a))
    hops = {r.actor_id: r.hops for r in jobs.degrees_of_separation(spark, root).collect()}
    assert hops == brute_hops(pairs, source)


def test_empty_graph(spark):
    empty = spark.createDataFrame([], "id bigint, actor_id bigint")
    assert graphs.actor_pagerank(empty).count() == 0
    assert graphs.costar_components(empty).count() == 0
    assert graphs.degrees_of_separation(empty).count() == 0


def test_pagerank_splits_crowded_nodes(spark):
    """A movie with 300 actors is spread over several partitions, and the ranks stay right."""
    pairs = random_pairs(5) + [(500, a) for a in range(1, 301)]
    edges = frame(spark, pairs).selectExpr("actor_id AS left", "id AS right")
    split = split_edges(edges, "right", "left", max_edges=20)
    most = split.where("right = 500").groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert split.count() == len(pairs) and most <= 150
    ranks, _ = bipartite_pagerank(edges, max_edges=20)
    expected = brute_pagerank(pairs)
    got = {r.left: r.rank for r in ranks.collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[a] - r) <= 1e-3 * r for a, r in expected.items())


def test_pagerank_needs_few_passes(spark):
    """A long chain of shared movies settles in 15 passes, and the ranks are right."""
    pairs = [(m, a) for m in range(1, 40) for a in (m, m + 1)] + [(1, a) for a in range(50, 80)]
    ranks, _ = bipartite_pagerank(frame(spark, pairs).selectExpr("actor_id AS left", "id AS right"), max_iterations=15)
    expected = brute_pagerank(pairs)
    got = {r.left: r.rank for r in ranks.collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[a] - r) <= 1e-4 * r for a, r in expected.items())
