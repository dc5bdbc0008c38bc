"""Published models, cross-validation, supplied ratings and movies liked together."""

import pytest
from pyspark.sql import functions as F

from cinerank.operators import als
from cinerank.operators.scoring import rmse_summary
from cinerank.plans import models
from cinerank.sources.tables import load_current_ratings
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def current(spark, sf001):
    return load_current_ratings(spark, sf001).checkpoint()


def test_every_rating_is_predicted_unseen(spark, sf001, current):
    rows = models.cross_validate_model(spark, sf001).orderBy("fold").collect()
    total = current.count()
    assert [r.fold for r in rows] == [1, 2, 3, 4, 5]
    assert all(r.n_train + r.n_test == total and r.n_scored <= r.n_test for r in rows)
    assert sum(r.n_test for r in rows) == total
    if total >= 10_000:
        assert all(abs(r.n_test / total - 0.2) < 0.01 for r in rows)
    folded = models.with_fold(current)
    again = models.with_fold(current.repartition(3)).join(
        folded.select("user_id", "movie_id", F.col("fold").alias("before")), ["user_id", "movie_id"])
    assert again.where("fold != before").count() == 0
    # The third fold by hand: a model of the other four scores what it knows.
    model, _ = als.fit(folded.where("fold != 3"), als.AlsParams(rank=4))
    own = rmse_summary(folded.where("fold = 3"), model).first()
    assert (own.n_scored, own.n_ratings) == (rows[2].n_scored, rows[2].n_test)
    assert abs(own.rmse - rows[2].rmse) < 1e-3


def test_folds_without_ratings(spark, tmp_path):
    one = spark.createDataFrame([(1, 2, 4.0, 1)], "user_id long, movie_id long, rating double, ts long")
    for n, table in ((0, one.limit(0)), (1, one)):
        path = str(tmp_path / str(n))
        table.write.parquet(path)
        spark.conf.set("cinerank.current.table", path)
        try:
            rows = models.cross_validate_model(spark, "").collect()
        finally:
            spark.conf.unset("cinerank.current.table")
        assert len(rows) == 5 and sum(r.n_test for r in rows) == n
        assert all(r.n_scored == 0 and r.rmse is None for r in rows)


def test_supplied_ratings_are_checked(spark, sf001, current):
    used = current.first().user_id
    for user, ratings, reason in ((used, [(1, 4.0)], "in use"), (-7, [(1, 4.2)], "half stars"),
                                  (-7, [(1, None)], "half stars"), (-7, [], "at least one"),
                                  (-7, [(1, 4.0), (1, 3.0)], "only once")):
        with pytest.raises(ValueError, match=reason):
            models.recommend_supplied_ratings(spark, sf001, user, ratings)
