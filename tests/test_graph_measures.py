import itertools
from pathlib import Path

import pytest

from corvid.operators import graph_measures as M
from corvid.plans import graph_jobs as J
from corvid.session import checkpoint_root


def _graph(spark, data_dir):
    edges = [tuple(r) for r in J._edges(spark, data_dir).select("src", "dst").collect()]
    return edges, {r[0] for r in J._nodes(spark, data_dir).collect()}


def _small(spark, edges, nodes=()):
    e = spark.createDataFrame(edges, "src long, dst long")
    return e, spark.createDataFrame([(n,) for n in {*itertools.chain(*edges), *nodes}], "node_id long")


def test_influence_solves_its_equation(spark, sf001):
    edges, nodes = _graph(spark, sf001)
    got = {r["node_id"]: r["influence"] for r in J.hero_influence(spark, sf001).collect()}
    assert set(got) == nodes and abs(sum(got.values()) - 1) < 1e-6
    entries, incoming = {}, dict.fromkeys(nodes, 0.0)
    for u, _ in edges:
        entries[u] = entries.get(u, 0) + 1
    for u, v in edges:
        incoming[v] += got[u] / entries[u]
    idle = sum(x for u, x in got.items() if u not in entries)
    for v, x in got.items():
        assert abs(x - (0.15 + 0.85 * idle) / len(nodes) - 0.85 * incoming[v]) <= 1e-4 * x


def test_clustering_counts_triangles(spark, sf001):
    edges, nodes = _graph(spark, sf001)
    near = {n: set() for n in nodes}
    for u, v in edges:
        if u != v:
            near[u].add(v)
            near[v].add(u)
    for r in J.hero_clustering(spark, sf001).collect():
        own = near[r["node_id"]]
        triangles = sum(len(near[v] & own) for v in own) // 2
        pairs = len(own) * (len(own) - 1) / 2
        assert (r["neighbors"], r["triangles"]) == (len(own), triangles)
        assert r["clustering"] == (pytest.approx(triangles / pairs) if pairs else None)


def test_measures_of_odd_graphs(spark):
    # Made-up graph: a triangle listed twice over, a self-loop, and a node without links.
    e, n = _small(spark, [(1, 2), (2, 1), (2, 3), (3, 1), (3, 1), (4, 4)], nodes=[5])
    assert sorted(tuple(r) for r in M.clustering(e, n).collect()) == [
        (1, 2, 1, 1.0), (2, 2, 1, 1.0), (3, 2, 1, 1.0), (4, 0, 0, None), (5, 0, 0, None)]
    assert M.influence(e, n).count() == 5
    assert M.influence(e.limit(0), n.limit(0)).count() == M.clustering(e.limit(0), n.limit(0)).count() == 0


def test_shortest_chain_prefers_small_ids(spark):
    # Made-up graph: three chains of three edges from 1 to 9; 2 leads nowhere in time.
    e, n = _small(spark, [(1, 5), (1, 3), (1, 2), (3, 8), (3, 7), (5, 4), (4, 9), (7, 9), (8, 9), (2, 6), (6, 7), (9, 1), (1, 1)])
    chain = lambda *ends, depth=10: [tuple(r) for r in M.shortest_chain(e, n, *ends, max_depth=depth).orderBy("step").collect()]
    assert chain(1, 9) == [(0, 1), (1, 3), (2, 7), (3, 9)]
    assert chain(1, 9, depth=2) == [] and chain(9, 9) == [(0, 9)] and chain(9, 1) == [(0, 9), (1, 1)]
    with pytest.raises(ValueError):
        chain(1, 99)


def test_separation_path_has_the_distance(spark, sf01):
    path = J.separation_path(spark, sf01).collect()
    assert [r["step"] for r in path] == list(range(len(path)))
    assert path[-1]["step"] == J.degrees_of_separation(spark, sf01).first()["distance"]


def _pairs_by_distance(edges, nodes):
    onward = {}
    for u, v in edges:
        onward.setdefault(u, set()).add(v)
    found = {}
    for start in nodes:
        seen, layer, distance = {start}, {start}, 0
        while layer := {v for u in layer for v in onward.get(u, ())} - seen:
            distance, seen = distance + 1, seen | layer
            found[distance] = found.get(distance, 0) + len(layer)
    return list(itertools.accumulate(found[d] for d in sorted(found)))


def test_separation_spread_is_close_to_breadth_first(spark, sf001):
    got = [r["pairs_within"] for r in J.separation_spread(spark, sf001).orderBy("distance").collect()]
    assert got == pytest.approx(_pairs_by_distance(*_graph(spark, sf001)), rel=0.05)


def test_pairs_within_of_odd_graphs(spark):
    # Made-up graph: a chain of 1 to 4 listed one way, a repeat, a self-loop, and a node without links.
    e, n = _small(spark, [(1, 2), (1, 2), (2, 3), (3, 4), (4, 4)], nodes=[5])
    assert [tuple(r) for r in M.pairs_within(e, n).collect()] == [(1, 3.0), (2, 5.0), (3, 6.0)]
    assert M.pairs_within(e.limit(0), n).count() == M.pairs_within(e.limit(0), n.limit(0)).count() == 0


def test_pairs_within_writes_little_for_each_node(spark):
    # Made-up graph: a ring of 1,500 nodes, each also linked to one or two far ones, and one that a third of them lists.
    n = 1500
    links = [(i, (i + 1) % n) for i in range(n)] + [(i, i * i * 7 % n) for i in range(n)] + [(i, 5) for i in range(0, n, 3)]
    e, nodes = _small(spark, links)
    folder = Path(checkpoint_root(spark).removeprefix("file:"))
    written = lambda: sum(f.stat().st_size for f in folder.rglob("*.parquet"))
    before = written()
    got = [r["pairs_within"] for r in M.pairs_within(e, nodes).orderBy("distance").collect()]
    assert written() - before < 1000 * n * len(got) / 4
    true = _pairs_by_distance(links, range(n))
    assert len(got) <= len(true) and got == pytest.approx(true[:len(got)], rel=0.05) and got[-1] == pytest.approx(true[-1], rel=0.05)


def test_influence_needs_few_rounds_where_links_go_both_ways(spark):
    # Made-up graph: two hubs with 30 and 5 neighbours, joined by a chain; plain rounds take 40 or more.
    pairs = [(0, i) for i in range(1, 31)] + [(30, 31), (31, 32), (32, 40)] + [(40, i) for i in range(41, 46)]
    e, n = _small(spark, pairs + [(v, u) for u, v in pairs])
    got = dict(M.influence(e, n, max_rounds=28).collect())
    entries = {u: sum(u in p for p in pairs) for u in got}
    for v, x in got.items():
        assert x == pytest.approx(0.15 / len(got) + 0.85 * sum(got[a if b == v else b] / entries[a if b == v else b] for a, b in pairs if v in (a, b)), rel=2e-4)
