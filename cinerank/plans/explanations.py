"""Lists for new users with the reasons for each movie."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import als
from cinerank.operators import recommend as rec
from cinerank.operators.explain import contributions, strongest_reasons
from cinerank.operators.topk import top_k_dot
from cinerank.plans.models import valid_profile_rows
from cinerank.session import cut_lineage
from cinerank.sources.tables import load_current_ratings, read_table
from cinerank.streaming.onboarding import fold_in


def explain_recommendations(spark: SparkSession, tables_dir: str, k: int = 15, reasons: int = 3,
                            min_ratings: int = 25, rank: int = 4, reg: float = 0.1) -> DataFrame:
    """For each movie on a profile user's list, the movies they rated that raised its prediction most.

    Vectors and lists are those that streamed onboarding arrives at once all profiles are in:
    movie factors trained on current ratings, and each user's vector solved against them.
    """
    raw, profiles = read_table(spark, tables_dir, "movie_ratings"), read_table(spark, tables_dir, "new_profiles")
    current = cut_lineage(load_current_ratings(spark, tables_dir).select("user_id", "movie_id", "rating"))
    model, _ = als.fit(current, als.AlsParams(rank=rank, reg_param=reg), validate=False)
    rows = valid_profile_rows(profiles)
    known = current.join(rows.select("user_id").distinct(), "user_id", "left_semi")
    ratings = cut_lineage(rows.unionByName(known))
    candidates = rec.eligible_movies(current, read_table(spark, tables_dir, "movies"), min_ratings, extra_cols=())
    items = candidates.join(model.items(), "movie_id").select("movie_id", F.col("_v").alias("features"))
    lists = top_k_dot(fold_in(ratings, model, rank, reg), items, k, rec.rated_pairs(raw, profiles))
    return strongest_reasons(contributions(lists, ratings, model, rank, reg), reasons)
