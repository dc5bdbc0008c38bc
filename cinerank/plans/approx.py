"""Approximate jobs: distinct raters, rating quantiles, popular movies, fast top-N lists."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.vectors import dot
from cinerank.operators import als, sketches
from cinerank.operators import recommend as rec
from cinerank.operators.topk import top_k_dot
from cinerank.plans.sql import CURRENT_RATINGS_CTE
from cinerank.sources.tables import load_current_ratings, read_table
from cinerank.session import cut_lineage


def approx_distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct raters per movie, exact for small movies."""
    rows = read_table(spark, tables_dir, "movie_ratings").where(
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    return sketches.distinct_raters(rows)


def approx_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of each movie's current ratings."""
    return sketches.rating_quantiles(load_current_ratings(spark, tables_dir))


APPROX_RATING_QUANTILES_SQL = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT movie_id, count(*) AS n_ratings, quantile_disc(rating, 0.5) AS median,
       quantile_disc(rating, 0.9) AS p90
FROM current GROUP BY movie_id
"""


def approx_popular_movies(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k most-rated movies of the raw log from one pass of mergeable summaries."""
    ids = read_table(spark, tables_dir, "movie_ratings").where(F.col("movie_id").isNotNull())
    return sketches.heavy_hitters(ids, k)


def approx_recommend_all_users(spark: SparkSession, tables_dir: str, k: int = 15,
                               min_ratings: int = 25, rank: int = 4, n_bits: int = 4,
                               shortlist: int = 300, seed: int = 11) -> DataFrame:
    """Top-k lists for every user by bucketed maximum-inner-product search.

    Users are bucketed by the signs of their ALS vectors against ``n_bits``
    random hyperplanes (one pass, no iterative clustering); each bucket's
    mean vector gets an exact shortlist of its ``shortlist`` best items from
    the blocked engine, and each user then ranks only its bucket's shortlist,
    excluding movies it rated. Work per user drops from the whole catalogue
    to the shortlist; a user far from its bucket's centre may miss items the
    exact search would list. Users who rated so much of their shortlist that
    fewer than ``k`` movies are left get the exact search over the catalogue.
    """
    raw = read_table(spark, tables_dir, "movie_ratings")
    current = load_current_ratings(spark, tables_dir).transform(cut_lineage)
    model, _ = als.fit(current, als.AlsParams(rank=rank), validate=False)
    planes = np.random.default_rng(seed).standard_normal((n_bits, rank))
    bucket = F.lit(0)
    for b, plane in enumerate(planes):
        side = dot(F.col("features"), F.array(*[F.lit(float(x)) for x in plane])) > 0
        bucket = bucket + F.when(side, F.lit(1 << b)).otherwise(F.lit(0))
    users = (model.users().select("user_id", F.col("_u").alias("features"))
             .withColumn("bucket", bucket.cast("long")).transform(cut_lineage))
    centres = users.groupBy("bucket").agg(
        F.array(*[F.avg(F.col("features")[j]) for j in range(rank)]).alias("features"))
    candidates = rec.eligible_movies(current, read_table(spark, tables_dir, "movies"), min_ratings,
                                     extra_cols=())
    item_vecs = candidates.select("movie_id").join(model.items(), "movie_id").select(
        "movie_id", F.col("_v").alias("features"))
    short = top_k_dot(centres.withColumnRenamed("bucket", "user_id"), item_vecs, shortlist).select(
        F.col("user_id").alias("bucket"), "movie_id")
    shortlisted = short.join(item_vecs, "movie_id")
    rated = rec.rated_pairs(raw)
    lists = top_k_dot(users, shortlisted, k, rated, group_col="bucket").transform(cut_lineage)
    full = lists.where(F.col("position") == k).select("user_id")
    rest = users.join(full, "user_id", "left_anti")
    return (lists.join(full, "user_id", "left_semi")
            .unionByName(top_k_dot(rest, item_vecs, k, rated)))
