"""Scoring, RMSE and lists on a small hand-computed case."""


import pytest

from cinerank.operators import recommend as rec
from cinerank.operators.current import current_ratings
from cinerank.operators.scoring import FactorModel, choose_best, rmse_summary

RATINGS = [(1, 10, 4.0), (1, 20, 3.0), (2, 10, 5.0), (2, 30, 2.5), (3, 10, 3.0), (3, 20, 0.5),
           (3, 40, 5.0)]
USERS = [(1, [1.0, 2.0]), (2, [2.0, 1.0]), (3, [1.0, 0.5])]
ITEMS = [(10, [2.0, 1.0]), (20, [1.0, 1.0]), (30, [0.5, 1.0]), (40, [1.0, 0.75])]
MOVIES = [(10, "Harbor Lights (1995)"), (20, "Lantern, The (2001)"), (30, 'Say "Hi", Bo (2010)'),
          (40, "Café Étoilé (1988)"), (50, "Untitled Reel")]


@pytest.fixture(scope="module")
def case(spark):
    ratings = spark.createDataFrame(RATINGS, "user_id long, movie_id long, rating double")
    model = FactorModel.from_tables(spark.createDataFrame(USERS, "id long, features array<float>"),
                                    spark.createDataFrame(ITEMS, "id long, features array<float>"))
    movies = spark.createDataFrame(MOVIES, "movie_id long, title string")
    return ratings, model, movies


def test_predictions_in_order(case):
    ratings, model, _ = case
    got = {(r.user_id, r.movie_id): r.prediction for r in model.score(ratings).collect()}
    want = [4, 3, 5, 2, 2.5, 1.5, 1.375]
    assert [got[(u, m)] for u, m, _ in RATINGS] == pytest.approx(want)


def test_rmse_and_counts(case, spark):
    ratings, model, _ = case
    extra = spark.createDataFrame([(9, 10, 3.0), (1, 50, 2.0)], ratings.schema)
    row = rmse_summary(ratings.unionByName(extra), model).first()
    assert row.n_ratings == 9 and row.n_scored == 7 and row.n_dropped == 2
    assert row.rmse == pytest.approx(1.446208, abs=1e-6)


def test_rmse_null_when_nothing_scorable(case, spark):
    _, model, _ = case
    cold = spark.createDataFrame([(9, 99, 3.0)], "user_id long, movie_id long, rating double")
    row = rmse_summary(cold, model).first()
    assert row.n_scored == 0 and row.rmse is None


def test_cold_pairs_are_dropped(case, spark):
    _, model, _ = case
    pairs = spark.createDataFrame([(9, 10), (1, 50)], "user_id long, movie_id long")
    assert model.score(pairs).count() == 0


def _lists(case, spark, min_ratings):
    ratings, model, movies = case
    cand = rec.eligible_movies(ratings, movies, min_ratings)
    users = ratings.select("user_id").distinct()
    out = rec.recommend_for_users(model, users, cand, rec.rated_pairs(ratings), k=15)
    return [(r.user_id, r.position, r.movie_id, r.prediction)
            for r in out.orderBy("user_id", "position").collect()]


def test_lists_min_support_one(case, spark):
    assert _lists(case, spark, 1) == [(1, 1, 30, 2.5), (1, 2, 40, 2.5), (2, 1, 20, 3.0),
                                      (2, 2, 40, 2.75), (3, 1, 30, 1.0)]


def test_lists_min_support_two(case, spark):
    assert _lists(case, spark, 2) == [(2, 1, 20, 3.0)]


def test_single_user_thresholds_score_once(case, spark):
    ratings, model, movies = case
    cand = rec.eligible_movies(ratings, movies, 1)
    out = rec.recommend_for_user(model, 1, cand, rec.rated_pairs(ratings), 15, [1, 2])
    rows = [(r.min_ratings, r.position, r.movie_id) for r in
            out.orderBy("min_ratings", "position").collect()]
    assert rows == [(1, 1, 30), (1, 2, 40)]


def test_choose_best_first_wins_ties(spark):
    metrics = spark.createDataFrame([(2, 1.0), (4, 0.5), (8, 0.5), (16, None)],
                                    "rank int, rmse double")
    flags = {r["rank"]: r.is_best for r in choose_best(metrics, "rank").collect()}
    assert flags == {2: False, 4: True, 8: False, 16: False}


def test_current_ratings_pick_latest(spark):
    import datetime as dt
    t0 = dt.datetime(2020, 1, 1)
    rows = [(1, 10, 3.0, 100, t0), (1, 10, 4.0, 200, t0), (1, 10, 5.0, 200, t0),
            (1, 10, 9.0, 300, t0),
            (2, None, 3.0, 100, t0), (3, 10, None, 100, t0), (4, 10, 2.0, 50, t0),
            (4, 10, 1.0, 50, t0 + dt.timedelta(seconds=1))]
    raw = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long, "
                                      "logged_at timestamp")
    got = {(r.user_id, r.movie_id): (r.rating, r.ts) for r in current_ratings(raw).collect()}
    assert got == {(1, 10): (5.0, 200), (4, 10): (1.0, 50)}
