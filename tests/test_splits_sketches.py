"""Split properties and sketch error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.operators import recommend, sketches
from cinerank.operators.current import current_ratings
from cinerank.plans import approx
from cinerank.sources.tables import read_table


@pytest.fixture(scope="module")
def current(spark, sf001):
    return current_ratings(read_table(spark, sf001, "movie_ratings")).select(
        "user_id", "movie_id", "rating", "ts").checkpoint()


def test_distinct_raters_error(spark, sf001):
    rows = read_table(spark, sf001, "movie_ratings").where(
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    exact = {r.movie_id: r.n for r in
             rows.groupBy("movie_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    got = {r.movie_id: r.approx_raters for r in sketches.distinct_raters(rows).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[m] - n) / n for m, n in exact.items()]
    assert all(got[m] == n for m, n in exact.items() if n <= 100)
    assert np.quantile(errors, 0.95) <= 0.05


def test_quantile_rank_error(spark, sf001, current):
    out = {r.movie_id: r for r in approx.approx_rating_quantiles(spark, sf001).collect()}
    per_movie = current.groupBy("movie_id").agg(F.collect_list("rating").alias("r")).collect()
    for row in per_movie:
        values = sorted(row.r)
        n = len(values)
        got = out[row.movie_id]
        assert got.n_ratings == n
        for q, v in ((0.5, got.median), (0.9, got.p90)):
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = q * n
            gap = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert gap <= max(0.01 * n, 1)


def test_heavy_hitters_bounds(spark, sf001):
    ids = read_table(spark, sf001, "movie_ratings").where(F.col("movie_id").isNotNull())
    n = ids.count()
    true = {r.movie_id: r["count"] for r in ids.groupBy("movie_id").count().collect()}
    got = {r.movie_id: r.approx_count for r in sketches.heavy_hitters(ids, 100).collect()}
    assert len(got) == min(100, len(true))
    for m, c in got.items():
        assert abs(c - true[m]) <= 0.001 * n
    hundredth = sorted(true.values(), reverse=True)[min(99, len(true) - 1)]
    for m, c in true.items():
        if c > hundredth + 0.002 * n:
            assert m in got


def test_misra_gries_small_capacity():
    counters = {1: 10, 2: 5, 3: 1, 4: 1}
    assert sketches._misra_gries(counters, 2) == {1: 9, 2: 4}


def test_approx_neighbours_recall(spark):
    from cinerank.operators import similarity
    from tests.conftest import sf
    scores = read_table(spark, sf("sf0.1"), "genome_scores")
    profiles, n_tags = similarity.genome_profiles(scores)
    exact = similarity.similar_movies(profiles, 10).select("movie_id", "neighbour_id")
    found = similarity.approx_similar_movies(profiles, n_tags, 10).select("movie_id", "neighbour_id")
    assert found.join(exact, ["movie_id", "neighbour_id"]).count() >= 0.85 * exact.count()


def test_profiles_are_sent_per_block_not_per_pair(spark):
    from cinerank.functions.vectors import dot
    from cinerank.operators import similarity
    profiles = spark.range(30).select(F.col("id").alias("movie_id"), F.transform(
        F.sequence(F.lit(1), F.lit(5)), lambda i: F.rand(3) / i).alias("features")).checkpoint()
    pairs = profiles.select("movie_id").join(profiles.select(F.col("movie_id").alias("neighbour_id")), F.expr(
        "movie_id != neighbour_id and (movie_id + neighbour_id) % 3 = 0"))
    got = similarity.pair_similarities(pairs, profiles, 4)
    want = (pairs.join(profiles, "movie_id").join(profiles.toDF("neighbour_id", "other"), "neighbour_id")
            .select("movie_id", "neighbour_id", F.least(dot(F.col("features"), F.col("other")), F.lit(1.0))))
    assert sorted(got.collect()) == sorted(want.collect()) and got.count() > 200


def test_approx_lists_obey_laws(spark, sf001):
    lists = approx.approx_recommend_all_users(spark, sf001).toPandas()
    raw = read_table(spark, sf001, "movie_ratings").select("user_id", "movie_id").toPandas()
    seen = set(zip(raw.user_id, raw.movie_id))
    assert not any((u, m) in seen for u, m in zip(lists.user_id, lists.movie_id))
    for _, grp in lists.sort_values(["user_id", "position"]).groupby("user_id"):
        assert list(grp.position) == list(range(1, len(grp) + 1)) and len(grp) <= 15
        assert grp.prediction.is_monotonic_decreasing


def test_approx_lists_are_full_beyond_the_shortlist(spark, sf001, current):
    """Many users have rated part of a shortlist that is no longer than a list."""
    lists = approx.approx_recommend_all_users(spark, sf001, shortlist=15)
    candidates = recommend.eligible_movies(current, read_table(spark, sf001, "movies"), 25, extra_cols=())
    rated = (recommend.rated_pairs(read_table(spark, sf001, "movie_ratings")).distinct()
             .join(candidates.select("movie_id"), "movie_id").groupBy("user_id").agg(F.count("*").alias("rated")))
    users = current.select("user_id").distinct().join(rated, "user_id", "left")
    wanted = F.least(F.lit(15), F.lit(candidates.count()) - F.coalesce("rated", F.lit(0)))
    sizes = lists.groupBy("user_id").agg(F.count("*").alias("n"), F.countDistinct("movie_id").alias("different"))
    short = users.join(sizes, "user_id", "left").where(
        (F.coalesce("n", F.lit(0)) != wanted) | (F.col("n") != F.col("different")))
    assert short.count() == 0


def test_quantiles_exact_below_accuracy(spark, sf001):
    from tests.oracle import assert_same
    assert_same(approx.approx_rating_quantiles(spark, sf001), sf001,
                approx.APPROX_RATING_QUANTILES_SQL)
