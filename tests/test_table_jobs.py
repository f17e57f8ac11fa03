"""Table-level jobs checked against plain Python over the whole sf0.01 tables."""

import json
import re

from pyspark.sql import functions as F

from corvid.plans import graph_jobs as G
from corvid.plans import inventory_jobs as I
from corvid.sources.tables import read_table
from tests.sequential_model import parse_time

LONG = re.compile(r"^[+-]?[0-9]+$")


def _is_long(t):
    return bool(LONG.match(t)) and -(2**63) <= int(t) < 2**63


def _names(spark, d):
    out = []
    for no, line in read_table(spark, d, "hero_names").select("line_no", "line").collect():
        pieces = line.split('"')
        while pieces and pieces[-1] == "":
            pieces.pop()
        if len(pieces) >= 2 and _is_long(pieces[0].strip()):
            out.append((no, int(pieces[0].strip()), pieces[1]))
    return out


def _adjacency(spark, d):
    out = {}
    for no, line in read_table(spark, d, "hero_links").select("line_no", "line").collect():
        toks = line.split()
        if toks and all(_is_long(t) for t in toks):
            out[no] = (int(toks[0]), [int(t) for t in toks[1:]])
    return out


def test_names_lookup_and_quarantine(spark, sf01):
    names = _names(spark, sf01)
    assert sorted(tuple(r) for r in G.hero_name_directory(spark, sf01).collect()) == sorted(names)
    first = {}
    for no, node, name in sorted(names):
        first.setdefault(node, name)
    heads = {n for n, _ in _adjacency(spark, sf01).values()}
    got = {r["node_id"]: r["name"] for r in G.name_lookup(spark, sf01).collect()}
    assert got == {n: first.get(n) for n in heads}
    rejected = {(r["source"], r["line_no"]) for r in G.graph_line_quarantine(spark, sf01).collect()}
    n_links = read_table(spark, sf01, "hero_links").count()
    n_names = read_table(spark, sf01, "hero_names").count()
    assert len([s for s in rejected if s[0] == "links"]) == n_links - len(_adjacency(spark, sf01))
    assert len([s for s in rejected if s[0] == "names"]) == n_names - len(names)


def test_frontier_expansion(spark, sf01):
    adj = _adjacency(spark, sf01)
    want = sorted(d for n, ds in adj.values() if n in G.FRONTIER for d in ds)
    got = sorted(r["node_id"] for r in G.frontier_expansion(spark, sf01).collect())
    assert got == want
    assert {r["distance"] for r in G.frontier_expansion(spark, sf01).collect()} <= {1}


def _bodies(spark, d, endpoint):
    reqs = {}
    for seq, ts, ep, body in read_table(spark, d, "inventory_requests").select(
        "seq", F.unix_millis("received_at"), "endpoint", "body"
    ).collect():
        if ep == endpoint:
            reqs[seq] = (ts, body)
    out = {}
    for seq, (ts, body) in reqs.items():
        try:
            v = json.loads(body)
        except Exception:
            v = None
        out[seq] = (ts, v if isinstance(v, dict) else None)
    return out


def test_time_text_round_trip_job(spark, sf01):
    rows = I.time_text_roundtrip(spark, sf01).collect()
    gpus = {r["id"]: r["installedAt"] for r in read_table(spark, sf01, "gpus").collect()}
    for r in rows:
        if r["source"] == "gpus":
            assert r["ms"] == gpus[r["ref"]] and not r["bad"]
    req = {int(r["ref"]): r for r in rows if r["source"] == "requests"}
    want = {s: v["installedAt"] for s, (_, v) in _bodies(spark, sf01, "/api/racks").items()
            if v is not None and isinstance(v.get("installedAt"), str)}
    assert set(req) == set(want)
    for s, text in want.items():
        assert req[s]["text"] == text and req[s]["ms"] == parse_time(text)


def _num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def test_rack_patches_refresh_and_append(spark, sf01):
    import numpy as np

    racks = {r["id"]: (r["produced"], r["currentHour"]) for r in read_table(spark, sf01, "racks").collect()}
    setups = {s: (ts, v) for s, (ts, v) in _bodies(spark, sf01, "/api/setup").items()
              if v is not None and isinstance(v.get("id"), str)}
    want = dict(racks)
    for s in sorted(setups):
        ts, v = setups[s]
        if v["id"] in want:
            p, h = want[v["id"]]
            if _num(v.get("produced")):
                p = float(np.float32(v["produced"]))
            t = parse_time(v.get("currentHour"))
            if t is not None:
                h = t
            want[v["id"]] = (p, h)
    got = {r["id"]: (r["produced"], r["currentHour"]) for r in I.update_racks(spark, sf01).collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k][1] == want[k][1] and abs(got[k][0] - want[k][0]) <= 1e-6 * max(1, abs(want[k][0]))

    gpus = read_table(spark, sf01, "gpus").collect()
    now = read_table(spark, sf01, "inventory_requests").agg(F.max(F.unix_millis("received_at"))).first()[0]
    chosen = {v["id"] for _, v in setups.values()}
    refreshed = {r["id"]: (r["produced"], r["currentHour"]) for r in I.refresh_racks(spark, sf01).collect()}
    for k, (p, h) in racks.items():
        if k in chosen:
            total = sum(g["produced"] for g in gpus if g["rackId"] == k)
            assert refreshed[k][1] == now and abs(refreshed[k][0] - total) <= 1e-3 * max(1, total)
        else:
            assert refreshed[k] == (p, h)

    appended = {r["id"]: (r["produced"], r["currentHour"]) for r in I.append_racks(spark, sf01).collect()}
    expect = dict(racks)
    for s in sorted(setups):
        ts, v = setups[s]
        if v["id"] not in expect:
            p = v.get("produced")
            expect[v["id"]] = (float(np.float32(p)) if _num(p) else 0.0, ts)
    assert set(appended) == set(expect)
    for k in expect:
        assert appended[k][1] == expect[k][1] and abs(appended[k][0] - expect[k][0]) <= 1e-6 * max(1, abs(expect[k][0]))


def test_append_gpus_job(spark, sf01):
    import numpy as np

    table = {r["id"]: tuple(r) for r in read_table(spark, sf01, "gpus").collect()}
    want = dict(table)
    for s, (_, v) in sorted(_bodies(spark, sf01, "/api/racks").items()):
        if v is None or not isinstance(v.get("id"), str) or not isinstance(v.get("rackId"), str):
            continue
        at = parse_time(v.get("installedAt"))
        if at is None or v["id"] in want:
            continue
        p = v.get("produced")
        want[v["id"]] = (v["id"], v["rackId"], float(np.float32(p)) if _num(p) else 0.0, at)
    got = {r["id"]: tuple(r) for r in I.append_gpus(spark, sf01).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert (g[1], g[3]) == (w[1], w[3]) and abs(g[2] - w[2]) <= 1e-6 * max(1, abs(w[2]))
