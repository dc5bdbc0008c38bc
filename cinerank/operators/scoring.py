"""Factor models and pair scoring.

A ``FactorModel`` is two tables of vectors, ``id BIGINT, features
ARRAY<FLOAT>``, one for users and one for movies. It comes from an ALS fit,
from disk or from any table of vectors, so every job scores through the same
code. A pair is scorable only when both vectors exist, are complete and have
the same length; the prediction is their dot product in double, unclipped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.vectors import dot, is_complete_vector


@dataclass
class FactorModel:
    user_factors: DataFrame
    item_factors: DataFrame
    rank: int | None = None

    @classmethod
    def from_tables(cls, user_factors: DataFrame, item_factors: DataFrame,
                    rank: int | None = None) -> "FactorModel":
        """Build from two ``id, features`` tables; incomplete vectors are dropped."""
        def clean(df: DataFrame) -> DataFrame:
            out = df.select(F.col("id").cast("bigint").alias("id"),
                            F.col("features").cast("array<float>").alias("features"))
            keep = is_complete_vector(F.col("features"))
            if rank is not None:
                keep = keep & (F.size("features") == F.lit(rank))
            return out.where(keep)
        return cls(clean(user_factors), clean(item_factors), rank)

    def users(self, user_col: str = "user_id") -> DataFrame:
        return self.user_factors.select(F.col("id").alias(user_col), F.col("features").alias("_u"))

    def items(self, item_col: str = "movie_id") -> DataFrame:
        return self.item_factors.select(F.col("id").alias(item_col), F.col("features").alias("_v"))

    def score(self, pairs: DataFrame, user_col: str = "user_id", item_col: str = "movie_id",
              how: str = "inner") -> DataFrame:
        """``pairs`` plus ``prediction``; unscorable pairs vanish (or get null with how='left').

        Both joins are equi-joins on the id; AQE broadcasts a factor table
        only when its measured size allows and splits a hot id's partition
        otherwise.
        """
        joined = (pairs.join(self.users(user_col), user_col, how)
                  .join(self.items(item_col), item_col, how))
        prediction = F.when(F.size("_u") == F.size("_v"), dot(F.col("_u"), F.col("_v")))
        out = joined.withColumn("prediction", prediction).drop("_u", "_v")
        if how == "inner":
            out = out.where(F.col("prediction").isNotNull())
        return out.select(*pairs.columns, "prediction")


def rmse_summary(rated: DataFrame, model: FactorModel) -> DataFrame:
    """n_ratings, n_scored, n_dropped, rmse of ``model`` over rated pairs.

    One left-joined pass: every rated pair counts in n_ratings, scorable ones
    in n_scored and the error. rmse is null when nothing is scorable.
    """
    scored = model.score(rated.select("user_id", "movie_id", "rating"), how="left")
    sq = F.pow(F.col("rating") - F.col("prediction"), 2)
    agg = scored.agg(F.count(F.lit(1)).alias("n_ratings"),
                     F.count("prediction").alias("n_scored"),
                     F.sqrt(F.avg(sq)).alias("rmse"))
    return agg.select("n_ratings", "n_scored",
                      (F.col("n_ratings") - F.col("n_scored")).alias("n_dropped"), "rmse")


def actual_vs_predicted(rated: DataFrame, model: FactorModel) -> DataFrame:
    """user_id, movie_id, rating, prediction, error for every scorable rating."""
    scored = model.score(rated.select("user_id", "movie_id", "rating"))
    return scored.withColumn("error", F.col("rating") - F.col("prediction"))


def choose_best(metrics: DataFrame, order_col: str, metric_col: str = "rmse") -> DataFrame:
    """Flag the row with the smallest non-null metric, the earliest ``order_col`` winning ties.

    ``metrics`` holds one row per candidate model, so the whole-table window
    runs over a handful of rows.
    """
    key = F.when(F.col(metric_col).isNotNull(), F.struct(metric_col, order_col))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    best = F.min_by(F.col(order_col), key).over(everything)
    return metrics.withColumn("is_best", F.coalesce(F.col(order_col) == best, F.lit(False)))
