import heapq
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.operators import graph as G
from quarry.plans import graphs as Q
from tests.conftest import assert_same_rows, duck

SQL_CASES = [
    (Q.follower_suggestions, Q.FOLLOWER_SUGGESTIONS_SQL),
    (Q.follower_pagerank, Q.FOLLOWER_PAGERANK_SQL),
    (Q.follower_link_rank, Q.FOLLOWER_LINK_RANK_SQL),
    (Q.follower_triangles, Q.FOLLOWER_TRIANGLES_SQL),
    (Q.older_follower_mean_age, Q.OLDER_FOLLOWER_MEAN_AGE_SQL),
    (Q.follower_degree_histogram, Q.FOLLOWER_DEGREE_HISTOGRAM_SQL),
    (Q.follower_adjacency_lists, Q.FOLLOWER_ADJACENCY_LISTS_SQL),
    (Q.follower_subgraph_top_rank, Q.FOLLOWER_SUBGRAPH_TOP_RANK_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(root, sql), rel=1e-9)


def _edges(root):
    return duck(root, "SELECT src_id, dst_id, weight FROM follows")


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_components_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    e = _edges(root)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in zip(e.src_id, e.dst_id):
        a, b = find(int(s)), find(int(d))
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    expected = {v: min(vs) for vs in groups.values() for v in vs}
    got = {r["member_id"]: r["component"] for r in Q.follower_components(spark, root).collect()}
    assert got == expected


def test_components_long_chain(spark):
    # a path 0-1-2-...-40 plus a separate pair: labels must travel the whole chain
    rows = [(i + 1, i) for i in range(40)] + [(100, 101)]
    e = spark.createDataFrame(rows, "src long, dst long")
    got = {r["id"]: r["component"] for r in G.connected_components(e).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_shortest_paths_dijkstra(spark, request, folder):
    root = request.getfixturevalue(folder)
    e = _edges(root)
    adj = defaultdict(dict)
    verts = set()
    for s, d, w in zip(e.src_id, e.dst_id, e.weight):
        verts |= {int(s), int(d)}
        if w == w and w is not None:
            adj[int(s)][int(d)] = min(adj[int(s)].get(int(d), float("inf")), float(w))
    source = max(adj, key=lambda v: len(adj[v]))  # follows the most others
    dist = {v: float("inf") for v in verts}
    if source in dist:
        dist[source] = 0.0
        heap = [(0.0, source)]
        while heap:
            d0, u = heapq.heappop(heap)
            if d0 > dist[u]:
                continue
            for v, w in adj[u].items():
                if d0 + w < dist[v]:
                    dist[v] = d0 + w
                    heapq.heappush(heap, (dist[v], v))
    got = {r["member_id"]: r["distance"] for r in Q.follower_shortest_paths(spark, root, source).collect()}
    assert sum(d < float("inf") for d in dist.values()) > 2
    assert set(got) == set(dist)
    for v in dist:
        assert got[v] == pytest.approx(dist[v], rel=1e-9) or got[v] == dist[v]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_reachability_bfs(spark, request, folder):
    root = request.getfixturevalue(folder)
    e = _edges(root)
    adj = defaultdict(set)
    for s, d in zip(e.src_id, e.dst_id):
        adj[int(s)].add(int(d))
    expected = set()
    for s in list(adj):
        seen, stack = set(), list(adj[s])
        while stack:
            v = stack.pop()
            if v in seen:
                continue
            seen.add(v)
            stack.extend(adj.get(v, ()))
        expected |= {(s, v) for v in seen}
    got = {(r[0], r[1]) for r in Q.follower_reachability(spark, root).collect()}
    assert got == expected


def test_pagerank_tolerance_close_to_many_rounds(spark, small):
    a = {r[0]: r[1] for r in Q.follower_pagerank(spark, small, iterations=None, tol=1e-4).collect()}
    b = {r[0]: r[1] for r in Q.follower_pagerank(spark, small, iterations=30).collect()}
    assert a.keys() == b.keys()
    assert max(abs(a[k] - b[k]) for k in a) < 1e-2


def test_power_iteration_clusters(spark, small):
    out = Q.member_power_iteration_clusters(spark, small)
    rows = out.collect()
    ids = [r["member_id"] for r in rows]
    assert len(ids) == len(set(ids))
    assert all(0 <= r["cluster"] < 2 for r in rows)
    verts = duck(small, "SELECT src_id AS id FROM follows WHERE src_id <> dst_id UNION "
                        "SELECT dst_id FROM follows WHERE src_id <> dst_id")
    assert set(ids) == set(int(x) for x in verts.id)


def test_neighbor_aggregate(spark):
    v = spark.createDataFrame([(1, 30), (2, 40), (3, 50), (4, 20)], "id long, age long")
    e = spark.createDataFrame([(2, 1), (3, 1), (4, 1), (3, 2)], "src long, dst long")
    from pyspark.sql import functions as F
    out = G.neighbor_aggregate(v, e, F.col("src.age") > F.col("dst.age"), F.col("src.age"),
                               {"n": F.count, "mean": F.avg})
    got = {r["id"]: (r["n"], r["mean"]) for r in out.collect()}
    assert got == {1: (2, 45.0), 2: (1, 50.0)}
