"""Communities and cores of the co-appearance graph against their definitions."""

import itertools
import os
from collections import Counter, defaultdict

import pytest

from corvid.operators.communities import communities
from corvid.operators.graph_measures import core_numbers
from corvid.plans import graph_jobs as J
from tests.test_graph_measures import _graph, _small


def _neighbours(edges, nodes):
    near = {n: set() for n in nodes}
    for u, v in edges:
        if u != v:
            near[u].add(v)
            near[v].add(u)
    return near


def modularity_parts(near, group):
    """Links in all, links between groups (inside ones under one id twice), and weights."""
    m = sum(map(len, near.values())) // 2
    between, weight = Counter(), Counter()
    for u, own in near.items():
        weight[group[u]] += len(own)
        for v in own:
            if u < v:
                between[tuple(sorted((group[u], group[v])))] += 1
    return m, between, weight


def quality(near, group):
    m, between, weight = modularity_parts(near, group)
    return sum(between[g, g] / m - (w / (2 * m)) ** 2 for g, w in weight.items()) if m else 0.0


def tied_groups(near):
    root = {n: n for n in near}

    def find(x):
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for u, own in near.items():
        if own:
            root[find(u)] = find(min(own, key=lambda v: (-len(near[v] & own), v)))
    return {n: find(n) for n in near}


def _check(near, found):
    assert set(found) == set(near)
    members = defaultdict(list)
    for n, g in found.items():
        members[g].append(n)
    assert all(g == min(ns) for g, ns in members.items())
    assert all(found[n] == n for n, own in near.items() if not own)
    m, between, weight = modularity_parts(near, found)
    assert all(2 * m * links <= weight[a] * weight[b] for (a, b), links in between.items() if a != b)
    assert quality(near, found) >= quality(near, tied_groups(near)) - 1e-12


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_no_merger_helps_and_ties_are_beaten(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    edges, nodes = _graph(spark, data_dir)
    _check(_neighbours(edges, nodes), {r["node_id"]: r["community_id"] for r in J.hero_communities(spark, data_dir).collect()})


def test_cliques_are_found(spark):
    # Made-up graph: four cliques of six in a ring, a star, and a node alone.
    edges = [(10 * c + a, 10 * c + b) for c in range(4) for a, b in itertools.combinations(range(6), 2)]
    edges += [(10 * c, 10 * ((c + 1) % 4) + 1) for c in range(4)] + [(100, 100 + i) for i in range(1, 9)]
    e, n = _small(spark, edges, nodes=[500])
    found = {r["node_id"]: r["community_id"] for r in communities(e, n).collect()}
    _check(_neighbours(edges, set(found)), found)
    assert {found[10 * c + i] for i in range(6) for c in range(4)} == {0, 10, 20, 30} and len({found[100 + i] for i in range(9)}) == 1
    assert communities(*_small(spark, [], nodes=[3])).collect() == [(3, 3)]


def plain_cores(near):
    near, core, k = {n: set(own) for n, own in near.items()}, {}, 0
    while near:
        weak = [n for n, own in near.items() if len(own) <= k]
        for n in weak:
            core[n] = k
            for v in near.pop(n):
                near[v].discard(n)
        k += not weak
    return core


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cores_equal_peeling(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    edges, nodes = _graph(spark, data_dir)
    assert dict(J.hero_core(spark, data_dir).collect()) == plain_cores(_neighbours(edges, nodes))


def test_core_of_a_hub_is_small(spark):
    edges = [(0, i) for i in range(1, 50)] + [(1, 2), (2, 3), (1, 3), (7, 7)]
    e, n = _small(spark, edges, nodes=[99])
    assert dict(core_numbers(e, n).collect()) == plain_cores(_neighbours(edges, {*range(50), 99}))
