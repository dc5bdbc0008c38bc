"""Top-N lists of unrated, well-supported movies.

Filter first, then rank: candidates are narrowed by support, genre, recency
or release year before any score is computed, rated movies are excluded
before ranking, and lists keep exactly min(k, candidates) rows. Ties go to
the smaller movie id, so lists are reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.vectors import dot
from cinerank.operators.scoring import FactorModel
from cinerank.operators.topk import top_k_dot


def support_counts(current: DataFrame) -> DataFrame:
    """movie_id, n_ratings over current ratings."""
    return current.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))


def eligible_movies(current: DataFrame, movies: DataFrame, min_ratings: int = 25,
                    extra_cols: tuple[str, ...] = ("title",)) -> DataFrame:
    """Catalogue movies with at least ``min_ratings`` current ratings: movie_id, n_ratings, ..."""
    counts = support_counts(current).where(F.col("n_ratings") >= F.lit(min_ratings))
    return movies.select("movie_id", *extra_cols).join(counts, "movie_id")


def rated_pairs(*tables: DataFrame) -> DataFrame:
    """user_id, movie_id of every row with both ids in any of ``tables`` (a bag)."""
    out = None
    for t in tables:
        pairs = t.select("user_id", "movie_id").where(
            F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
        out = pairs if out is None else out.unionByName(pairs)
    return out


def recommend_for_users(model: FactorModel, users: DataFrame, candidates: DataFrame,
                        exclude: DataFrame | None, k: int = 15, **blocks) -> DataFrame:
    """user_id, position, movie_id, prediction plus the candidates' other columns.

    ``users`` holds user_id; ``candidates`` holds movie_id and any attributes
    to carry (title, n_ratings...). Users or movies without vectors get no
    list or no place in one.
    """
    user_vecs = (users.select("user_id").distinct()
                 .join(model.users(), "user_id").select("user_id", F.col("_u").alias("features")))
    item_vecs = (candidates.select("movie_id").distinct()
                 .join(model.items(), "movie_id").select("movie_id", F.col("_v").alias("features")))
    lists = top_k_dot(user_vecs, item_vecs, k, exclude, **blocks)
    extra = [c for c in candidates.columns if c != "movie_id"]
    if extra:
        lists = lists.join(candidates.select("movie_id", *extra), "movie_id")
    return lists.select("user_id", "position", "movie_id", "prediction", *extra)


def score_user(model: FactorModel, user_id: int, candidates: DataFrame,
               exclude: DataFrame | None) -> DataFrame:
    """One user's candidates with a prediction each; rated and unscorable ones removed.

    The user's vector is one row, matched to the candidates by an equi-join
    on the user id.
    """
    user_vec = model.users().where(F.col("user_id") == F.lit(user_id))
    cand = candidates.join(model.items(), "movie_id")
    if exclude is not None:
        seen = exclude.where(F.col("user_id") == F.lit(user_id)).select("movie_id")
        cand = cand.join(seen, "movie_id", "left_anti")
    scored = cand.withColumn("user_id", F.lit(user_id).cast("bigint")).join(
        F.broadcast(user_vec), "user_id")  # one row
    scored = scored.withColumn("prediction", F.when(F.size("_u") == F.size("_v"),
                                                    dot(F.col("_u"), F.col("_v"))))
    return scored.where(F.col("prediction").isNotNull()).drop("_u", "_v")


def rank_within(scored: DataFrame, k: int, partition_cols: list[str]) -> DataFrame:
    """Keep positions 1..k per partition by prediction desc, movie_id asc.

    A single list is a distributed take-ordered of k rows. Partitioned lists
    use ``row_number() <= k``, which Spark plans with a group limit on the
    map side, so no task ever holds more than k rows per list from each
    input partition.
    """
    order = [F.col("prediction").desc(), F.col("movie_id").asc()]
    if not partition_cols:
        top = scored.orderBy(*order).limit(k)
        return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    w = Window.partitionBy(*partition_cols).orderBy(*order)
    ranked = scored.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("position") <= k)


def recommend_for_user(model: FactorModel, user_id: int, candidates: DataFrame,
                       exclude: DataFrame | None, k: int = 15,
                       thresholds: list[int] | None = None) -> DataFrame:
    """One user's top-k list, or one list per support threshold from a single scoring.

    With ``thresholds`` each scored candidate is repeated once per threshold
    its n_ratings meets, and a window ranks each threshold's list, so the
    candidates are scored once however many lists are cut.
    """
    scored = score_user(model, user_id, candidates, exclude)
    if not thresholds:
        return rank_within(scored, k, [])
    levels = F.filter(F.array(*[F.lit(int(t)) for t in thresholds]),
                      lambda t: F.col("n_ratings") >= t)
    per_level = scored.withColumn("min_ratings", F.explode(levels))
    return rank_within(per_level, k, ["min_ratings"])
