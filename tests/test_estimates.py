import math
import random

import pandas as pd
import pytest

from corvid.operators import near_duplicates as N
from corvid.operators import sketches as K


def test_heavy_hitters_are_exact_while_few_movies_are_rated(spark):
    # Made-up log; a null movie id is no movie.
    data = [(1,)] * 50 + [(2,)] * 30 + [(i,) for i in range(3, 23)] + [(None,)] * 70
    df = spark.createDataFrame(data, "movie_id long").repartition(3)
    assert [tuple(r) for r in K.heavy_hitters(df, k=2).collect()] == [(1, 50), (2, 30)]
    assert K.heavy_hitters(df.filter("false")).count() == 0


def test_near_duplicates_find_planted_copies(spark):
    # Made-up audiences: movie 2 copies movie 1, movie 3 shares 19 of 20 raters, movie 4 is unrelated.
    rows = [(u, 1) for u in range(20)] + [(u, 2) for u in range(20)] + [(u, 3) for u in range(19)] + [(100, 3)]
    rows += [(u, 4) for u in range(200, 240)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long")
    got = {(r["movie_a"], r["movie_b"]): r["similarity"] for r in N.near_duplicate_movies(df).collect()}
    assert got[(1, 2)] == 1.0
    assert (1, 3) in got and abs(got[(1, 3)] - 19 / 21) < 1e-9
    assert not any(4 in k for k in got)


def test_equal_audiences_are_all_paired(spark):
    # Made-up audiences: three movies share one, a fourth lacks one of its raters.
    rows = [(u, m) for m in (1, 2, 3) for u in range(100)] + [(u, 4) for u in range(99)]
    got = N.near_duplicate_movies(spark.createDataFrame(rows, "user_id long, movie_id long")).collect()
    assert sorted((r["movie_a"], r["movie_b"], round(r["similarity"], 9)) for r in got) == [
        (1, 2, 1.0), (1, 3, 1.0), (1, 4, 0.99), (2, 3, 1.0), (2, 4, 0.99), (3, 4, 0.99)]


def _alike(sets, at_least):
    """All pairs of sets by comparison of those that share a member."""
    holders = {}
    for m, users in sets.items():
        for u in users:
            holders.setdefault(u, set()).add(m)
    near = {m: {x for u in users for x in holders[u] if x > m} for m, users in sets.items()}
    index = lambda a, b: len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    return {(a, b): pytest.approx(index(a, b)) for a, others in near.items() for b in others if index(a, b) >= at_least}


def _pairs(df):
    rows = df.collect()
    found = {(r["movie_a"], r["movie_b"]): r["similarity"] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("at_least", [0.3, 0.5, 0.8, 1.0])
def test_every_pair_at_the_threshold_is_found(spark, at_least):
    # Made-up audiences: pairs that share exactly half of their union, others drawn around that, and one that all users belong to.
    r, sets = random.Random(7), {}
    for i in range(0, 300, 2):
        k = r.randint(1, 12)
        users = r.sample(range(600), 4 * k)
        sets[i], sets[i + 1] = set(users[:3 * k]), set(users[k:])
    for i in range(300, 400):
        sets[i] = set(r.sample(sorted(sets[i - 300]), r.randint(1, len(sets[i - 300])))) | set(r.sample(range(600), r.randint(0, 3)))
    sets[500] = set(range(600))
    log = spark.createDataFrame([(u, m) for m, users in sets.items() for u in users for _ in range(1 + (u + m) % 2)], "user_id long, movie_id long")
    want = _alike(sets, at_least)
    assert sum(v == 0.5 for v in want.values()) >= 150 or at_least > 0.5
    assert _pairs(N.near_duplicate_movies(log, at_least)) == want


def test_sizes_that_rule_a_pair_out_keep_the_others(spark):
    # Made-up audiences: 1 and 2 are equal; 3 holds 1's raters plus as many again, so its
    # Jaccard index with 1 is exactly 0.5 (the bound); 4 is four times 1's size.
    rows = [(u, 1) for u in range(10)] + [(u, 2) for u in range(10)] + [(u, 3) for u in range(20)]
    rows += [(u, 4) for u in range(40)] + [(3, 4)]
    got = _pairs(N.near_duplicate_movies(spark.createDataFrame(rows, "user_id long, movie_id long")))
    assert got == {(1, 2): 1.0, (1, 3): 0.5, (2, 3): 0.5, (3, 4): 0.5}


def test_a_few_common_raters_make_no_candidates(spark):
    # Two movies of 40 raters each that share three, who rated nothing else.
    members = [(m, u, 40) for m, first in ((1, 0), (2, 37)) for u in range(first, first + 40)]
    assert N._candidates(spark.createDataFrame(members, "profile long, user_id long, n long"), 0.5).isEmpty()
