"""Alternating Least Squares fits on ``pyspark.ml``, and for many ratings on ``als_sweeps``, with the same vectors.

The seed and both block counts are always pinned: ALS factors depend on the
block layout, so pinning them makes a rerun on the same data reproduce the
same vectors. Fits checkpoint every ``checkpoint_interval`` iterations into the
session's checkpoint folder. That lets a lost executor cost a re-read instead of a
replay of every iteration, and Spark then deletes the shuffle files of the
iterations before, so a fit's disk doesn't grow with their number.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.operators.als_sweeps import fit_sweeps
from cinerank.operators.scoring import FactorModel, rmse_summary
from cinerank.session import checkpoint_dir, cut_lineage, release_unused


BLOCK_RATINGS = 16_000_000  # in one block, on average
SHARED_FROM = 5_000_000  # ratings; from here on those of a popular movie are shared out over tasks


@dataclass
class AlsParams:
    """ALS settings.

    Block counts decide how the rating matrix is split across tasks; they
    must stay fixed between runs for the factors to be reproducible. Where
    they are not given, the session setting ``cinerank.als.blocks`` holds for
    both. Without it the number of ratings decides, so that a block doesn't
    grow with them: 10 blocks, and more above 160 million ratings. All ratings of one
    user share a block, and in implicit fits those of a movie too.
    """

    rank: int = 4
    max_iter: int = 10
    reg_param: float = 0.1
    seed: int = 5
    implicit: bool = False
    alpha: float = 1.0
    user_blocks: int | None = None
    item_blocks: int | None = None
    checkpoint_interval: int = 2


def block_count(n_ratings: int) -> int:
    return max(10, math.ceil(n_ratings / BLOCK_RATINGS))


def check_ratings(ratings: DataFrame) -> None:
    """Refuse input with a null id or rating: ALS would fail or silently skew."""
    bad = ratings.where(F.col("user_id").isNull() | F.col("movie_id").isNull()
                        | F.col("rating").isNull() | F.isnan("rating")).limit(1).count()
    if bad:
        raise ValueError("ratings contain a null user_id, movie_id or rating")


def fit(ratings: DataFrame, params: AlsParams | None = None, validate: bool = True
        ) -> tuple[FactorModel, ALSModel]:
    """Fit ALS on user_id, movie_id, rating; return the factor model and the ALS model."""
    p = params or AlsParams()
    if validate:
        check_ratings(ratings)
    checkpoint_dir(ratings.sparkSession)
    n_ratings = ratings.count()
    blocks = int(ratings.sparkSession.conf.get("cinerank.als.blocks", None) or block_count(n_ratings))
    rated = ratings.select("user_id", "movie_id", F.col("rating").cast("float").alias("rating"))
    als = ALS(rank=p.rank, maxIter=p.max_iter, regParam=p.reg_param, seed=p.seed,
              implicitPrefs=p.implicit, alpha=p.alpha, numUserBlocks=p.user_blocks or blocks,
              numItemBlocks=p.item_blocks or blocks, userCol="user_id", itemCol="movie_id",
              ratingCol="rating", coldStartStrategy="drop",
              checkpointInterval=p.checkpoint_interval)
    shared = n_ratings >= SHARED_FROM and p.max_iter > 0 and not p.implicit
    model = _fit_shared(als, rated, p) if shared else als.fit(rated)
    return factor_model(model), model


def _fit_shared(als: ALS, rated: DataFrame, p: AlsParams) -> ALSModel:
    """The model that ``als`` would fit, with a popular movie's ratings shared out over all tasks.

    For few ratings ``als`` itself is faster. The vectors that it starts from only depend on the
    users, so it draws them from one rating of each.
    """
    first = rated.groupBy("user_id").agg(F.min("movie_id").alias("movie_id"), F.min("rating").alias("rating"))
    start = als.copy({als.maxIter: 0}).fit(first)
    ids = [F.col(c).cast("int").alias(c) for c in ("user_id", "movie_id")]
    users, movies = fit_sweeps(rated.select(*ids, "rating"), start.userFactors, p.rank, p.max_iter, p.reg_param,
                               als.getNumUserBlocks(), p.checkpoint_interval)
    java = rated.sparkSession.sparkContext._jvm.org.apache.spark.ml.recommendation.ALSModel(
        start.uid, p.rank, users._jdf, movies._jdf)
    return ALSModel(java).setUserCol("user_id").setItemCol("movie_id").setColdStartStrategy("drop")


def fit_vectors(ratings: DataFrame, params: AlsParams | None = None) -> FactorModel:
    """Fit on checked ratings and keep only the vectors, in the checkpoint folder.

    Nothing refers to the fit afterwards, so its shuffle files and cached ratings go
    before the next step needs the disk.
    """
    model = fit(ratings, params, validate=False)[0]
    kept = FactorModel(cut_lineage(model.user_factors), cut_lineage(model.item_factors), model.rank)
    del model
    release_unused(ratings.sparkSession)
    return kept


def factor_model(model: ALSModel) -> FactorModel:
    return FactorModel.from_tables(model.userFactors, model.itemFactors, model.rank)


def factor_rows(model: FactorModel) -> DataFrame:
    """kind ('user' or 'movie'), id, features: both factor tables stacked."""
    users = model.user_factors.select(F.lit("user").alias("kind"), "id", "features")
    items = model.item_factors.select(F.lit("movie").alias("kind"), "id", "features")
    return users.unionByName(items)


def search_ranks(train: DataFrame, validation: DataFrame, ranks: list[int],
                 params: AlsParams | None = None, parallelism: int = 1
                 ) -> tuple[list[dict], FactorModel, int]:
    """Fit one model per rank on ``train`` and measure RMSE on ``validation``.

    Fits run one after another, so that the disk holds one at a time; with
    ``parallelism`` that many share the cluster, which is faster on small data.
    Each fit is seeded, so the outcome does not depend on the order they finish in.
    Returns one metrics dict per rank (rank, rmse, n_scored) in ``ranks``
    order, the best model and its rank: the smallest non-null RMSE, the
    earliest rank winning ties. Only these metrics reach the driver.
    """
    base = params or AlsParams()

    def one(rank: int):
        p = AlsParams(**{**base.__dict__, "rank": rank})
        model = fit_vectors(train, p)
        row = rmse_summary(validation, model).first()
        return {"rank": rank, "rmse": row["rmse"], "n_scored": row["n_scored"]}, model

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(one, ranks))
    metrics = [m for m, _ in results]
    best, best_model = None, None
    for m, model in results:
        if m["rmse"] is not None and (best is None or m["rmse"] < best["rmse"]):
            best, best_model = m, model
    return metrics, best_model, (best["rank"] if best else None)
