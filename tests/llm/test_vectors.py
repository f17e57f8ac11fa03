"""Vector search, vector copies and URL verdicts against brute force."""

import random

import numpy as np

from corvid.llm.embedding_dedup import near_duplicate_vectors
from corvid.llm.exact_topk import build_index, search
from corvid.llm.host_reputation import Rule, _levels, judge_urls

SCHEMA = "vec_id long, embedding array<float>, score string"
ODD = [(900, None), (901, [float("nan")] * 8), (902, [None] * 8), (903, [0.0] * 8), (904, [float("inf")] + [0.0] * 7)]


def _vectors(n, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, 8))
    rows = centres[rng.integers(0, 12, n)] + rng.normal(scale=0.25, size=(n, 8))
    return [(i, v.astype(np.float32).tolist()) for i, v in enumerate(rows)]


def _frame(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)


def test_top_rows_equal_brute_force_with_ties(spark):
    rows = _vectors(300) + [(500 + i, [0.5] * 8) for i in range(30)] + ODD
    frame = _frame(spark, rows)
    index = build_index(frame, scale=4, block_rows=100)
    got = {}
    for r in search(index, frame.filter("vec_id % 20 = 0"), k=7, scale=4, batch_queries=5).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    usable = {i: np.floor(np.array(v, float) * 4).astype(int) for i, v in rows if i < 900 or i == 903}
    assert set(got) == {i for i in usable if i % 20 == 0}
    for q, found in got.items():
        best = sorted((-int(v @ usable[q]), i) for i, v in usable.items() if i != q)[:7]
        assert sorted(found) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert search(build_index(_frame(spark, [])), frame, k=3).count() == 0


def test_vector_links_equal_brute_force(spark):
    rows = _vectors(400) + [(600 + i, [1.0] * 8) for i in range(40)] + ODD
    got = {r["vec_id"]: r for r in near_duplicate_vectors(_frame(spark, rows), cell_rows=20, block_rows=16).collect()}
    assert len(got) == len(rows)
    ids = [i for i, v in rows if i < 900]
    x = np.array([v for i, v in rows if i < 900])
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = x @ x.T >= 0.9
    links = linked.sum(axis=1) - 1
    found = np.array([got[i]["n_links"] for i in ids])
    assert (found <= links).all() and found.sum() >= 0.97 * links.sum()
    assert all(got[i]["n_links"] >= 39 for i in range(600, 640))
    for r in got.values():
        assert r["kept"] == (r["vec_id"] == r["component_id"]) and r["component_id"] <= r["vec_id"]
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i, _ in ODD)
    assert near_duplicate_vectors(_frame(spark, [])).count() == 0


def test_rare_copies_are_found_in_a_large_grid(spark):
    # Made-up vectors without any neighbour, but for 150 pairs at a cosine of 0.91.
    rng = np.random.default_rng(4)
    x = rng.normal(size=(6000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    away = rng.normal(size=(150, 64))
    away -= (away * x[-150:]).sum(axis=1)[:, None] * x[-150:]
    near = 0.91 * x[-150:] + np.sqrt(1 - 0.91 ** 2) * away / np.linalg.norm(away, axis=1)[:, None]
    frame = _frame(spark, [(i, v.tolist()) for i, v in enumerate(np.concatenate([x, near]))])
    links = {r["vec_id"]: r["n_links"] for r in near_duplicate_vectors(frame, cell_rows=16).collect()}
    assert sum(links[6000 + i] for i in range(150)) >= 0.97 * 150


def test_url_rules_and_reputation(spark):
    r = random.Random(2)
    # Made-up pages: half of each host's pages lie under /bad or /good, which rules judge.
    urls = [f"http://{host}/{r.choice([word, 'other'])}/{i}" for i in range(600)
            for host, word in (("spam.example.org", "bad"), ("www.fine.example", "good"))]
    special = ["HTTPS://News.Example.ORG?x=://y", None, "no scheme", "a://b://c/d#e", "://Ünï.ORG/bad", "http://new.fine.example/x",
               "http://badexample.org/bad/1", "http://spam.example.org/bad/ok/1"]
    rules = [Rule("block", "example.org", "/bad"), Rule("allow", "example.org", "/bad/ok"), Rule("allow", "example", "/good")]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(special + urls)], "page_id long, url string, host string")
    got = {x["page_id"]: x for x in judge_urls(pages, rules).collect()}
    assert [(got[i]["host"], got[i]["path"]) for i in range(5)] == [
        ("news.example.org", ""), ("", ""), ("", ""), ("b:", "//c/d"), ("Ünï.org", "/bad")]
    assert got[7]["rule"] == "example.org/bad/ok" and got[7]["verdict"] == "allow" and got[6]["rule"] is None
    for i, url in enumerate(urls, len(special)):
        assert got[i]["verdict"] == ("block" if "spam" in url else "allow")
    assert got[5]["verdict"] == "allow"
    assert judge_urls(pages.filter("false"), rules).count() == 0


def test_public_suffixes_are_a_parameter(spark):
    # Made-up hosts: under the suffix "city.example" each name is a site of its own.
    hosts = spark.createDataFrame([("a.city.example",), ("x.b.city.example",), ("city.example",), ("c.example",), ("10.0.0.1",)], "host string")
    levels = lambda *suffixes: [(r["suffix"], r["domain"]) for r in _levels(hosts, suffixes).collect()]
    assert levels("city.example", "town.city.example") == [("city.example", "a.city.example"), ("city.example", "b.city.example"),
                                                           ("city.example", "city.example"), ("example", "c.example"), ("", "10.0.0.1")]
    assert levels()[:2] == [("example", "city.example")] * 2


def test_vectors_without_an_id_harm_no_others(spark):
    r = np.random.default_rng(6)
    rows = [(i, r.normal(size=8).tolist()) for i in range(40)]
    rows += [(40, rows[0][1]), (None, rows[0][1]), (None, [9.0] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    some = vectors.filter("vec_id is not null")
    assert sorted(search(build_index(vectors), vectors, k=5).collect()) == sorted(search(build_index(some), some, k=5).collect())
    judged = near_duplicate_vectors(vectors)
    assert sorted(judged.filter("vec_id is not null").collect()) == sorted(near_duplicate_vectors(some).collect())
    assert [tuple(x) for x in judged.filter("vec_id is null").collect()] == [(None, 0, None, True)] * 2
