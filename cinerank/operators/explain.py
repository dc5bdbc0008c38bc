"""Why a movie is on a user's list: the user's own ratings that raised its prediction most.

A folded-in user vector solves (Y'Y + reg * n * I) x = Y'r, so a prediction v'x is a sum
with one term per rating: the rating times y'(Y'Y + reg * n * I)^-1 v.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank._shipping import ship_with_tasks
from cinerank.functions.vectors import dot
from cinerank.operators.scoring import FactorModel

ship_with_tasks(__name__)


def contributions(lists: DataFrame, ratings: DataFrame, model: FactorModel, rank: int, reg: float = 0.1) -> DataFrame:
    """user_id, movie_id, because_movie_id, contribution: one row per listed movie and rating of its user.

    ``lists`` has user_id and movie_id, ``ratings`` user_id, movie_id and rating, those that
    the user vectors were solved from with ``reg``. A user's contributions to a movie add up to
    its prediction. Each user's Y'Y is summed before the shuffle, so a user with very many
    ratings isn't gathered in one task.
    """
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def pull(products: pd.Series, n: pd.Series, listed: pd.Series) -> pd.Series:
        if not len(n):
            return pd.Series([], dtype=object)
        square = np.stack(products.to_numpy()).reshape(-1, rank, rank)
        square = square + reg * n.to_numpy()[:, None, None] * np.eye(rank)
        vectors = np.stack(listed.to_numpy()).astype(np.float64)
        return pd.Series(list(np.linalg.solve(square, vectors[:, :, None])[:, :, 0]))

    rated = ratings.join(model.items(), "movie_id")
    y = [F.col("_v")[i].cast("double") for i in range(rank)]
    users = rated.groupBy("user_id").agg(F.array(*[F.sum(a * b) for a in y for b in y]).alias("products"),
                                         F.count(F.lit(1)).alias("n"))
    listed = (lists.select("user_id", "movie_id").join(model.items(), "movie_id").join(users, "user_id")
              .select("user_id", "movie_id", pull("products", "n", "_v").alias("pull")))
    return listed.join(rated.withColumnRenamed("movie_id", "because_movie_id"), "user_id").select(
        "user_id", "movie_id", "because_movie_id", (F.col("rating") * dot(F.col("pull"), F.col("_v"))).alias("contribution"))


def strongest_reasons(terms: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest contributions above 0 to each listed movie, equal ones by movie id."""
    order = Window.partitionBy("user_id", "movie_id").orderBy(F.col("contribution").desc(), "because_movie_id")
    return (terms.where("contribution > 0").withColumn("position", F.row_number().over(order).cast("int"))
            .where(F.col("position") <= k)
            .select("user_id", "movie_id", "position", "because_movie_id", "contribution"))
