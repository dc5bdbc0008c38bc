"""Reasons for recommendations, against vectors solved again without each rating. Ratings are made up for the tests."""

import numpy as np
import pytest

from cinerank.operators.explain import contributions, strongest_reasons
from cinerank.operators.scoring import FactorModel
from cinerank.plans.explanations import explain_recommendations
from cinerank.sources.tables import read_table

RANK, REG = 3, 0.1


@pytest.fixture(scope="module")
def made():
    draw = np.random.default_rng(3)
    vectors = {m: draw.normal(size=RANK).astype(np.float32) for m in range(30)}
    rated = [(u, int(m), float(draw.integers(1, 11)) / 2) for u in range(6)
             for m in draw.choice(20, size=1 + 3 * u, replace=False)]
    rated += [(5, rated[-1][1], 0.5), (5, 99, 5.0)]  # a movie rated twice, and one without a vector
    return vectors, rated, [(u, m) for u in range(6) for m in range(20, 30)] + [(77, 20)]


def solved(vectors, rows, left_out=None):
    y = np.array([vectors[m] for m, _ in rows], dtype=np.float64)
    r = np.array([0.0 if i == left_out else x for i, (_, x) in enumerate(rows)])
    return np.linalg.solve(y.T @ y + REG * len(rows) * np.eye(RANK), y.T @ r)


def test_contributions_are_what_a_rating_adds(spark, made):
    vectors, rated, listed = made
    items = spark.createDataFrame([(m, v.tolist()) for m, v in vectors.items()], "id long, features array<float>")
    terms = contributions(spark.createDataFrame(listed, "user_id long, movie_id long"),
                          spark.createDataFrame(rated, "user_id long, movie_id long, rating double"),
                          FactorModel.from_tables(items, items, RANK), RANK, REG).checkpoint()
    want = []
    for user, movie in listed:
        rows = [(m, x) for u, m, x in rated if u == user and m in vectors]
        whole = vectors[movie] @ solved(vectors, rows) if rows else 0
        own = [(user, movie, m, whole - vectors[movie] @ solved(vectors, rows, i)) for i, (m, _) in enumerate(rows)]
        assert sum(x[3] for x in own) == pytest.approx(whole)
        want += own
    got = sorted(map(tuple, terms.collect()))
    assert [x[:3] for x in got] == [x[:3] for x in sorted(want)]
    assert [x[3] for x in got] == pytest.approx([x[3] for x in sorted(want)])

    top = {}
    for user, movie, because, share in sorted(want, key=lambda x: (-x[3], x[2])):
        if share > 0 and len(top.setdefault((user, movie), [])) < 3:
            top[user, movie].append(because)
    reasons = {}
    for r in strongest_reasons(terms).orderBy("position").collect():
        reasons.setdefault((r.user_id, r.movie_id), []).append(r.because_movie_id)
    assert reasons == {key: found for key, found in top.items() if found}


def test_reasons_are_rated_movies_that_are_not_listed(spark, sf001):
    got = explain_recommendations(spark, sf001).toPandas()
    known = read_table(spark, sf001, "movie_ratings").unionByName(
        read_table(spark, sf001, "new_profiles"), allowMissingColumns=True).select("user_id", "movie_id").toPandas()
    reasons, listed = set(zip(got.user_id, got.because_movie_id)), set(zip(got.user_id, got.movie_id))
    assert reasons and reasons <= set(zip(known.user_id, known.movie_id)) and not reasons & listed
    assert (got.contribution > 0).all() and got.position.between(1, 3).all()
    assert got.groupby("user_id").movie_id.nunique().max() <= 15
