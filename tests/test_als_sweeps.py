"""Fits whose popular movies are shared out give the vectors that pyspark.ml gives."""

import numpy as np
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from cinerank.operators import als
from cinerank.operators.als_sweeps import rating_sums, solved


def test_vectors_equal_those_of_one_task_a_movie(spark, monkeypatch):
    """Everyone rates movie 7, some pairs come twice, and ids may be negative."""
    users = spark.range(-200, 1800).withColumnRenamed("id", "user_id")
    some = users.select("user_id", F.explode(F.sequence(F.lit(1), F.lit(4))).alias("n")).select(
        "user_id", (F.pmod(F.hash("user_id", "n"), F.lit(60)) - 20).cast("long").alias("movie_id"))
    pairs = some.unionByName(users.select("user_id", F.lit(7).cast("long").alias("movie_id")))
    ratings = pairs.withColumn("rating", (F.pmod(F.hash("movie_id", "user_id"), F.lit(10)) + 1) / 2).checkpoint()
    monkeypatch.setattr(als, "SHARED_FROM", 0)
    model = als.fit(ratings, als.AlsParams(rank=3, max_iter=5))[0]
    plain = ALS(rank=3, maxIter=5, regParam=0.1, seed=5, userCol="user_id", itemCol="movie_id").fit(ratings)
    for ours, theirs in ((model.user_factors, plain.userFactors), (model.item_factors, plain.itemFactors)):
        ours, theirs = ({r.id: r.features for r in side.collect()} for side in (ours, theirs))
        assert ours.keys() == theirs.keys()
        assert max(np.abs(np.subtract(ours[i], theirs[i])).max() for i in ours) < 1e-5


def test_shares_of_a_movie_add_up_to_its_vector():
    """A block sends one line a movie, however many of its ratings it holds."""
    random = np.random.default_rng(0)
    y, r = random.normal(size=(3000, 3)).astype(np.float32), random.integers(1, 11, 3000) / 2
    shares = [rating_sums(np.zeros(1000, int), 1, r[part], np.arange(3000)[part], y)
              for part in (slice(0, 1000), slice(1000, 2000), slice(2000, 3000))]
    assert {share.shape for share in shares} == {(1, 10)}
    wide = y.astype(np.float64)
    expected = np.linalg.solve(wide.T @ wide + 0.1 * 3000 * np.eye(3), wide.T @ r)
    assert np.allclose(solved(sum(shares), 3, 0.1)[0], expected, rtol=1e-5)


def test_blocks_stay_few():
    """Each block sends sums for all of its movies, so more blocks shuffle more."""
    assert als.block_count(70_000_000) == 10
