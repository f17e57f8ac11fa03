"""Suggested links and groups of mutual reach against plain searches."""

import math
import os
import random

import pytest

from corvid.operators.mutual_reach import mutual_groups
from corvid.operators.suggestions import suggested_links
from corvid.plans import graph_jobs as J


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src long, dst long")


def _suggestions(edges, k):
    near = {}
    for u, v in edges:
        if u != v:
            near.setdefault(u, set()).add(v)
            near.setdefault(v, set()).add(u)
    out = {}
    for u in near:
        shared = {v: near[u] & near[v] for w in near[u] for v in near[w] if v != u and v not in near[u]}
        ranked = sorted((-round(sum(1 / math.log(len(near[w])) for w in sorted(ws)), 6), v, len(ws)) for v, ws in shared.items())
        out |= {(u, place): (v, n, pytest.approx(-score, abs=1.5e-6)) for place, (score, v, n) in enumerate(ranked[:k], 1)}
    return out


def _found(df):
    return {(r["node_id"], r["place"]): (r["suggested_id"], r["shared"], r["score"]) for r in df.collect()}


@pytest.mark.parametrize("hubs", [0, 1, 5])
def test_suggestions_do_not_depend_on_hubs(spark, hubs):
    # Made-up graph: three nodes linked to most others, some links listed twice, and self-loops.
    r = random.Random(3)
    pairs = [(h, n) for h in (1, 2, 3) for n in range(1, 90) if r.random() < 0.7]
    pairs += [(r.randrange(100), r.randrange(100)) for _ in range(60)]
    assert _found(suggested_links(_edges(spark, pairs + pairs[:9]), 4, hubs)) == _suggestions(pairs, 4)


def test_team_ups_equal_plain_search(spark, data_root):
    for folder in ("sf0.001", "odd"):
        data_dir = os.path.join(data_root, folder)
        edges = [tuple(r) for r in J._edges(spark, data_dir).select("src", "dst").collect()]
        got = J.hero_team_ups(spark, data_dir)
        assert _found(got) == _suggestions(edges, J.K)
        names = {r["node_id"]: r["name"] for r in J.G.first_names(J._names(spark, data_dir)).collect()}
        assert all(r["name"] == names.get(r["suggested_id"]) for r in got.collect())


def test_no_links_no_suggestions(spark):
    assert suggested_links(_edges(spark, []), 3).count() == suggested_links(_edges(spark, [(1, 1), (2, 3)]), 3).count() == 0


def _groups(edges, nodes):
    onward = {}
    for u, v in edges:
        onward.setdefault(u, set()).add(v)
    reach = {}
    for start in nodes:
        seen, todo = {start}, [start]
        while todo:
            new = onward.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        reach[start] = seen
    return {u: min(v for v in reach[u] if u in reach[v]) for u in nodes}


def test_mutual_groups_equal_plain_search(spark):
    # Made-up graph: random edges, a ring, a one-way chain out of it, a self-loop, repeats and a node without edges.
    r = random.Random(8)
    pairs = [(r.randrange(40), r.randrange(40)) for _ in range(50)]
    pairs += [(100 + i, 100 + (i + 1) % 5) for i in range(5)] + [(103 + i, 104 + i) for i in range(1, 9)] + [(7, 7)] + pairs[:5]
    nodes = {n for p in pairs for n in p} | {999}
    frame = spark.createDataFrame([(n,) for n in nodes], "node_id long")
    assert {tuple(x) for x in mutual_groups(_edges(spark, pairs), frame).collect()} == set(_groups(pairs, nodes).items())
    assert [tuple(x) for x in mutual_groups(_edges(spark, []), frame.filter("node_id = 999")).collect()] == [(999, 999)]


def test_mutual_groups_of_heroes(spark, sf001):
    edges = [tuple(r) for r in J._edges(spark, sf001).select("src", "dst").collect()]
    nodes = {r[0] for r in J._nodes(spark, sf001).collect()}
    assert {tuple(r) for r in J.hero_mutual_groups(spark, sf001).collect()} == set(_groups(edges, nodes).items())
