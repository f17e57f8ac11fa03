"""Fair movie scores against a direct solution of their equations."""

import numpy as np
import pytest

from corvid.operators.fair_scores import fair_scores
from corvid.operators.ratings import latest_ratings
from corvid.plans import ratings_jobs as J

SCHEMA = "user_id long, movie_id long, rating double"


def _solve(rows):
    """{movie: score} from the equations of all users and movies, solved as one dense system."""
    users, movies = (sorted({r[i] for r in rows}) for i in (0, 1))
    place = {("u", u): i for i, u in enumerate(users)} | {("m", m): len(users) + i for i, m in enumerate(movies)}
    mean = np.mean([r[2] for r in rows])
    system, right = np.eye(len(place)) * 10, np.zeros(len(place))
    for u, m, rating in rows:
        a, b = place["u", u], place["m", m]
        system[[a, b, a, b], [a, b, b, a]] += 1
        right[[a, b]] += rating - mean
    solved = np.linalg.solve(system, right)
    return {m: mean + solved[place["m", m]] for m in movies}


def test_scores_solve_their_equations(spark, sf001):
    got = J.fair_movie_scores(spark, sf001).collect()
    rows = [tuple(r) for r in latest_ratings(J._ratings(spark, sf001)).filter("rating is not null").select("user_id", "movie_id", "rating").collect()]
    want = _solve(rows)
    assert {r["movie_id"]: pytest.approx(r["score"], abs=1e-3) for r in got} == want
    assert [(-r["score"], r["movie_id"]) for r in got] == sorted((-r["score"], r["movie_id"]) for r in got)
    assert sum(r["raters"] for r in got) == len(rows)


def test_strict_raters_do_not_lower_a_score(spark):
    # Made-up ratings: users 0-19 are strict, 20-39 generous; each group rates one of two equal movies and all of the others.
    rows = [(u, m, (1.0 if u < 20 else 4.0)) for u in range(40) for m in [100 + (u >= 20), *range(30)]]
    score = {r["movie_id"]: r["score"] for r in fair_scores(spark.createDataFrame(rows + [(99, 7, None)], SCHEMA)).collect()}
    assert score == {m: pytest.approx(s, abs=1e-3) for m, s in _solve(rows).items()}
    assert abs(score[100] - score[101]) < 1.5
    alike = spark.createDataFrame([(1, 1, 3.0), (2, 2, 3.0)], SCHEMA)
    assert [r["score"] for r in fair_scores(alike).collect()] == [3.0, 3.0]
    assert fair_scores(spark.createDataFrame([(1, 1, None)], SCHEMA)).count() == 0
