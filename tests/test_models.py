"""ALS training laws, save and reload, tuning and holdout evaluation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.operators import als
from cinerank.operators.current import current_ratings
from cinerank.operators.scoring import rmse_summary
from cinerank.plans import models
from cinerank.sources.tables import read_table


@pytest.fixture(scope="module")
def current(spark, sf001):
    return current_ratings(read_table(spark, sf001, "movie_ratings")).select(
        "user_id", "movie_id", "rating").checkpoint()


@pytest.fixture(scope="module")
def fitted(current):
    return als.fit(current, als.AlsParams(rank=4))


def test_ids_are_exactly_the_rated_ones(fitted, current):
    model, _ = fitted
    users = {r[0] for r in current.select("user_id").distinct().collect()}
    movies = {r[0] for r in current.select("movie_id").distinct().collect()}
    assert {r[0] for r in model.user_factors.select("id").collect()} == users
    assert {r[0] for r in model.item_factors.select("id").collect()} == movies
    assert model.user_factors.where(F.size("features") != 4).count() == 0


def test_user_vectors_solve_regularised_least_squares(fitted, current):
    model, _ = fitted
    items = {r.id: np.array(r.features, dtype=np.float64) for r in model.item_factors.collect()}
    users = {r.id: np.array(r.features, dtype=np.float64) for r in model.user_factors.collect()}
    by_user = current.groupBy("user_id").agg(F.collect_list(F.struct("movie_id", "rating"))
                                             .alias("r")).limit(200).collect()
    worst = 0.0
    for row in by_user:
        y = np.stack([items[m] for m, _ in row.r])
        r = np.array([v for _, v in row.r])
        n = len(row.r)
        x = np.linalg.solve(y.T @ y + 0.1 * n * np.eye(4), y.T @ r)
        worst = max(worst, np.linalg.norm(x - users[row.user_id]) / max(np.linalg.norm(x), 1e-9))
    assert worst < 1e-4


def test_same_seed_same_vectors(fitted, current):
    model, _ = fitted
    again, _ = als.fit(current, als.AlsParams(rank=4))
    a = {r.id: r.features for r in model.user_factors.collect()}
    b = {r.id: r.features for r in again.user_factors.collect()}
    assert a == b


def test_session_setting_sizes_the_blocks(spark, fitted, current):
    def vectors(model):
        return {r.id: r.features for r in model.user_factors.collect()}

    explicit, _ = als.fit(current, als.AlsParams(rank=4, user_blocks=32, item_blocks=32))
    spark.conf.set("cinerank.als.blocks", "32")
    try:
        by_setting, _ = als.fit(current, als.AlsParams(rank=4))
    finally:
        spark.conf.unset("cinerank.als.blocks")
    assert vectors(by_setting) == vectors(explicit) != vectors(fitted[0])


def test_beats_global_mean(fitted, current):
    model, _ = fitted
    fit_rmse = rmse_summary(current, model).first().rmse
    mean_rmse = current.agg(F.stddev_pop("rating")).first()[0]
    assert fit_rmse < mean_rmse


def test_rejects_null_ratings(spark):
    bad = spark.createDataFrame([(1, 2, None)], "user_id long, movie_id long, rating double")
    with pytest.raises(ValueError):
        als.fit(bad)


def test_save_reload_identical_and_refuses_overwrite(spark, sf001, tmp_path):
    path = str(tmp_path / "model")
    out = models.save_and_reload_model(spark, sf001, path=path)
    assert out.where(~F.col("identical")).count() == 0
    assert out.where(F.col("n_factors") != 4).count() == 0
    _, model = als.fit(spark.createDataFrame([(1, 1, 3.0), (2, 1, 4.0)],
                                             "user_id long, movie_id long, rating double"))
    with pytest.raises(Exception):
        models.save_model(model, path)
    models.save_model(model, path, overwrite=True)


def test_implicit_prefers_rated_movies(spark, sf001):
    factors = models.als_implicit(spark, sf001)
    users = {r.id: np.array(r.features) for r in factors.where("kind = 'user'").collect()}
    items = {r.id: np.array(r.features) for r in factors.where("kind = 'movie'").collect()}
    cur = current_ratings(read_table(spark, sf001, "movie_ratings"))
    rated = cur.groupBy("user_id").agg(F.collect_set("movie_id").alias("m")).limit(300).collect()
    ids = np.array(list(items))
    mat = np.stack([items[i] for i in ids])
    wins = 0
    for row in rated:
        s = mat @ users[row.user_id]
        mask = np.isin(ids, row.m)
        if mask.all():
            continue
        wins += s[mask].mean() > s[~mask].mean()
    assert wins > 0.5 * len(rated)


def test_tuning_flags_one_best_rank(spark, sf001):
    rows = models.tune_rank_small_set(spark, sf001).collect()
    assert [r["rank"] for r in rows] == [4, 8, 12]
    assert sum(r.is_best for r in rows) == 1
    best = min(rows, key=lambda r: (r.validation_rmse, r["rank"]))
    assert best.is_best and best.test_rmse is not None
    assert all(r.test_rmse is None for r in rows if not r.is_best)


def test_holdout_counts(spark, sf001):
    row = models.evaluate_full_set(spark, sf001).first()
    total = current_ratings(read_table(spark, sf001, "movie_ratings")).count()
    assert row.n_train + row.n_test == total
    assert abs(row.n_train / total - 0.7) < 0.01
    assert row.n_dropped == row.n_test - row.n_scored


def test_new_user_lists_obey_laws(spark, sf001):
    profiles = read_table(spark, sf001, "new_profiles")
    user = profiles.agg(F.min("user_id")).first()[0]
    lists = models.recommend_new_user(spark, sf001).toPandas()
    raw = read_table(spark, sf001, "movie_ratings")
    seen = {r.movie_id for r in raw.where(F.col("user_id") == user).select("movie_id").collect()}
    seen |= {r.movie_id for r in profiles.where(F.col("user_id") == user).select("movie_id").collect()}
    assert not set(lists.movie_id) & seen
    assert (lists.n_ratings >= lists.min_ratings).all()
    for _, grp in lists.groupby("min_ratings"):
        grp = grp.sort_values("position")
        assert list(grp.position) == list(range(1, len(grp) + 1))
        assert grp.prediction.is_monotonic_decreasing


def test_written_lists_support_lookup(spark, sf001):
    lists = models.recommend_all_users_learned(spark, sf001)
    path = lists.inputFiles()[0].rsplit("/user_bucket=", 1)[0]
    some = lists.select("user_id").limit(1).first()[0]
    got = [(r.position, r.movie_id) for r in models.lookup_user_list(spark, path, some).collect()]
    want = [(r.position, r.movie_id) for r in
            lists.where(F.col("user_id") == some).orderBy("position").collect()]
    assert got == want and 0 < len(got) <= 15
    pdf = lists.toPandas().sort_values(["user_id", "position"])
    assert (pdf.groupby("user_id").prediction.apply(lambda s: s.is_monotonic_decreasing)).all()


def test_a_fit_leaves_no_shuffle_files(spark):
    import time

    from cinerank.operators import als
    from cinerank.session import release_unused

    def files():
        found = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {found.apply(i).getName() for i in range(found.size())}

    ratings = spark.createDataFrame([(u, m, float(1 + (u * m) % 5)) for u in range(40) for m in range(u % 3, 30, 3)],
                                    "user_id long, movie_id long, rating double")
    before = files()
    model = als.fit_vectors(ratings, als.AlsParams(rank=2))
    for _ in range(20):
        left = {name for name in files() - before if name.startswith("shuffle")}
        if not left:
            break
        release_unused(spark)
        time.sleep(0.5)
    assert not left
    assert model.user_factors.count() == 40 and model.item_factors.count() == 30


def test_blocks_do_not_grow_with_the_ratings():
    assert als.block_count(700_000) == 10
    assert 400_000_000 / als.block_count(400_000_000) <= als.BLOCK_RATINGS
