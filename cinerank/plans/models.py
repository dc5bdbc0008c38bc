"""Jobs that train ALS models: fits, tuning, evaluation, onboarding and lists.

Training inputs are checkpointed into the session's checkpoint folder before
the first fit, so repeated fits and the scoring that follows read a stable,
short-lineage table, and a lost executor never forces the raw log to be
deduplicated again.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.hashing import BUCKETS, key_bucket
from cinerank.functions.ratings import HALF_STARS, valid_row_filter
from cinerank.operators import als
from cinerank.operators import recommend as rec
from cinerank.operators.published import load_published, publish_model
from cinerank.operators.scoring import FactorModel, rmse_summary
from cinerank.operators.splits import split_three_way, split_two_way
from cinerank.session import cut_lineage, output_dir
from cinerank.sources.sinks import materialize, write_table
from cinerank.sources.tables import load_current_ratings, read_table

RANKS = (4, 8, 12)

# Session setting naming the published model that rank tuning chose last.
TUNED_MODEL_CONF = "cinerank.tuned.model"


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ratings, checkpointed for repeated use."""
    return load_current_ratings(spark, tables_dir).transform(cut_lineage)


def valid_profile_rows(profiles: DataFrame, user_id: int | None = None) -> DataFrame:
    """Profile rows with both ids and a half-star rating, exact repeats counted once."""
    rows = profiles.where(valid_row_filter(F.col("user_id"), F.col("movie_id"), F.col("rating")))
    if user_id is not None:
        rows = rows.where(F.col("user_id") == F.lit(user_id))
    return rows.dropDuplicates(["user_id", "movie_id", "rating", "submitted_at"]).select(
        "user_id", "movie_id", "rating")


def save_model(model: ALSModel, path: str, overwrite: bool = False) -> str:
    """Save an ALS model; an existing folder is refused unless ``overwrite``."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    return path


def load_model(path: str) -> tuple[FactorModel, ALSModel]:
    model = ALSModel.load(path)
    return als.factor_model(model), model


def _fit_and_keep(spark: SparkSession, ratings: DataFrame, params: als.AlsParams,
                  name: str) -> FactorModel:
    """Fit, save the model to a fresh folder and score from the saved factors."""
    _, model = als.fit(ratings, params)
    path = save_model(model, output_dir(spark, name))
    return load_model(path)[0]


# ---------------------------------------------------------------- fits

def als_train(spark: SparkSession, tables_dir: str, rank: int = 4) -> DataFrame:
    """Explicit ALS on current ratings; the saved model's user and movie vectors."""
    model = _fit_and_keep(spark, _current(spark, tables_dir), als.AlsParams(rank=rank), "als_model")
    return als.factor_rows(model)


def als_implicit(spark: SparkSession, tables_dir: str, rank: int = 4, alpha: float = 1.0,
                 blocks: int = 10) -> DataFrame:
    """Implicit-preference ALS: every current rating is a preference of confidence 1 + alpha*r."""
    params = als.AlsParams(rank=rank, implicit=True, alpha=alpha, user_blocks=blocks,
                           item_blocks=blocks)
    model = _fit_and_keep(spark, _current(spark, tables_dir), params, "als_implicit_model")
    return als.factor_rows(model)


def save_and_reload_model(spark: SparkSession, tables_dir: str, path: str | None = None,
                          overwrite: bool = False, rank: int = 4) -> DataFrame:
    """Train, save, reload and compare factors: kind, id, n_factors, identical."""
    trained, model = als.fit(_current(spark, tables_dir), als.AlsParams(rank=rank))
    path = save_model(model, path or output_dir(spark, "als_model"), overwrite)
    loaded, _ = load_model(path)
    saved = als.factor_rows(trained).withColumnRenamed("features", "saved")
    back = als.factor_rows(loaded)
    joined = back.join(saved, ["kind", "id"], "left")
    return joined.select("kind", "id", F.size("features").cast("int").alias("n_factors"),
                         F.coalesce(F.col("features") == F.col("saved"), F.lit(False))
                         .alias("identical"))


def retrain_new_user(spark: SparkSession, tables_dir: str, rank: int = 4) -> DataFrame:
    """Retrain on current ratings plus valid profile ratings; one vector per user."""
    profiles = valid_profile_rows(read_table(spark, tables_dir, "new_profiles"))
    union = (_current(spark, tables_dir).select("user_id", "movie_id", "rating")
             .unionByName(profiles))
    model = _fit_and_keep(spark, union, als.AlsParams(rank=rank), "als_model")
    profile_users = profiles.select("user_id").distinct().withColumn("is_profile_user", F.lit(True))
    users = model.user_factors.select(F.col("id").alias("user_id"), "features")
    return users.join(profile_users, "user_id", "left").select(
        "user_id", F.coalesce(F.col("is_profile_user"), F.lit(False)).alias("is_profile_user"),
        "features")


# ---------------------------------------------------------------- tuning and evaluation

def tune_ranks(ratings: DataFrame, ranks=RANKS, seed: int = 0,
               params: als.AlsParams | None = None):
    """Split 60/20/20, fit each rank on train, pick by validation RMSE, test the best.

    Returns (metrics rows, best model, best rank, test summary row). The
    split is checkpointed once and reused by every fit.
    """
    parts = split_three_way(ratings.select("user_id", "movie_id", "rating"), seed).transform(cut_lineage)
    train = parts.where(F.col("part") == "train")
    validation = parts.where(F.col("part") == "validation")
    test = parts.where(F.col("part") == "test")
    metrics, best_model, best_rank = als.search_ranks(train, validation, list(ranks), params)
    test_row = rmse_summary(test, best_model).first() if best_model is not None else None
    return metrics, best_model, best_rank, test_row


def tune_rank_small_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """rank, validation_rmse, n_scored, is_best, test_rmse (best row only).

    The chosen model is published to a fresh folder, which the session setting
    ``cinerank.tuned.model`` names afterwards.
    """
    metrics, best_model, best_rank, test_row = tune_ranks(load_current_ratings(spark, tables_dir))
    if best_model is not None:
        rmse = next(m["rmse"] for m in metrics if m["rank"] == best_rank)
        path = publish_model(best_model, als.AlsParams(rank=best_rank), output_dir(spark, "tuned_model"), rmse)
        spark.conf.set(TUNED_MODEL_CONF, path)
    rows = [(int(m["rank"]), m["rmse"], int(m["n_scored"]), m["rank"] == best_rank,
             test_row["rmse"] if (test_row is not None and m["rank"] == best_rank) else None)
            for m in metrics]
    return spark.createDataFrame(rows, "rank int, validation_rmse double, n_scored bigint, "
                                       "is_best boolean, test_rmse double")


def holdout_rmse(ratings: DataFrame, rank: int, seed: int = 0,
                 params: als.AlsParams | None = None) -> dict:
    """Fit on a 70% split, measure on the 30%: n_train, n_test, n_scored, n_dropped, rmse."""
    parts = split_two_way(ratings.select("user_id", "movie_id", "rating"), seed).transform(cut_lineage)
    train = parts.where(F.col("part") == "train")
    test = parts.where(F.col("part") == "test")
    base = params or als.AlsParams()
    model = als.fit_vectors(train, als.AlsParams(**{**base.__dict__, "rank": rank}))
    summary = rmse_summary(test, model).first()
    n_train = train.count()
    return {"rank": rank, "n_train": n_train, "n_test": summary["n_ratings"],
            "n_scored": summary["n_scored"], "n_dropped": summary["n_dropped"],
            "rmse": summary["rmse"]}


def evaluate_full_set(spark: SparkSession, tables_dir: str, rank: int | None = None) -> DataFrame:
    """Train at ``rank`` on 70% of current ratings and report RMSE on the other 30%.

    Without ``rank``, that of the model tuned last in this session holds, else 4.
    """
    if rank is None:
        tuned = spark.conf.get(TUNED_MODEL_CONF, None)
        rank = load_published(spark, tuned).params.rank if tuned else RANKS[0]
    r = holdout_rmse(_current(spark, tables_dir), rank)
    return spark.createDataFrame(
        [(r["rank"], r["n_train"], r["n_test"], r["n_scored"], r["n_dropped"], r["rmse"])],
        "rank int, n_train bigint, n_test bigint, n_scored bigint, n_dropped bigint, rmse double")


def tune_small_train_full(spark: SparkSession, tables_dir: str, user_modulus: int = 20
                          ) -> DataFrame:
    """Tune the rank on users with user_id % ``user_modulus`` = 0, then train on all ratings.

    Tuning on a slice of users is the cheap step; the chosen rank is then
    trained and measured on a 70/30 split of every current rating.
    """
    current = _current(spark, tables_dir)
    small = current.where(F.col("user_id") % F.lit(user_modulus) == 0)
    metrics, _, best_rank, _ = tune_ranks(small)
    best_rmse = next((m["rmse"] for m in metrics if m["rank"] == best_rank), None)
    chosen = best_rank if best_rank is not None else RANKS[0]
    r = holdout_rmse(current, chosen)
    return spark.createDataFrame(
        [(chosen, best_rmse, r["n_test"], r["n_scored"], r["rmse"])],
        "chosen_rank int, small_validation_rmse double, n_test bigint, n_scored bigint, "
        "test_rmse double")


def train_publish_and_score(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Choose the rank by validation, publish a model of all ratings, and score every request with it.

    The model goes to the new folder ``model_path`` (a fresh one by default) with its rank,
    settings and validation RMSE. Scores come from the published copy and are written as a
    table. Requests for a user or movie without current ratings get no row.
    """
    current = _current(spark, tables_dir)
    metrics, _, best_rank, _ = tune_ranks(current)
    params = als.AlsParams(rank=best_rank or RANKS[0])
    model = als.fit_vectors(current, params)
    path = publish_model(model, params, model_path or output_dir(spark, "published_model"),
                         next((m["rmse"] for m in metrics if m["rank"] == best_rank), None))
    published = load_published(spark, path)
    scores = published.factors.score(read_table(spark, tables_dir, "score_requests").select(
        "request_id", "user_id", "movie_id"))
    return materialize(spark, scores.select("request_id", "user_id", "movie_id",
                                            F.lit(published.params.rank).cast("int").alias("rank"), "prediction"),
                       "published_scores")


def with_fold(ratings: DataFrame, folds: int = 5, seed: int = 0) -> DataFrame:
    """Add ``fold``, 1 to ``folds``, decided by the pair and the seed alone."""
    bucket = key_bucket(seed, F.col("user_id"), F.col("movie_id"))
    return ratings.withColumn("fold", (F.floor(bucket * folds / BUCKETS) + 1).cast("int"))


def predict_unseen(folded: DataFrame, folds: int, params: als.AlsParams) -> DataFrame:
    """Every rating of ``folded`` with ``prediction``, from a model fitted on the other folds.

    The prediction is null where the others lack the user or the movie. A fold's predictions
    are written before the next fit, so that the disk holds one fit at a time.
    """
    path = output_dir(folded.sparkSession, "unseen_predictions")
    for fold in range(1, folds + 1):
        rest, own = folded.where(F.col("fold") != fold), folded.where(F.col("fold") == fold)
        if rest.isEmpty():
            predicted = own.withColumn("prediction", F.lit(None).cast("double"))
        else:
            predicted = als.fit_vectors(rest, params).score(own, how="left")
        write_table(predicted, path, mode="append")
    return folded.sparkSession.read.parquet(path)


def cross_validate_model(spark: SparkSession, tables_dir: str, rank: int = 4, folds: int = 5, seed: int = 0
                         ) -> DataFrame:
    """fold, n_train, n_test, n_scored, rmse: each current rating predicted by a model that hasn't seen it."""
    ratings = load_current_ratings(spark, tables_dir).select("user_id", "movie_id", "rating")
    folded = cut_lineage(with_fold(ratings, folds, seed))
    predicted = predict_unseen(folded, folds, als.AlsParams(rank=rank))
    found = predicted.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n_test"), F.count("prediction").alias("n_scored"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse"))
    total = folded.count()
    every = spark.range(1, folds + 1).select(F.col("id").cast("int").alias("fold"))
    n_test = F.coalesce("n_test", F.lit(0))
    return every.join(found, "fold", "left").select(
        "fold", (F.lit(total) - n_test).alias("n_train"), n_test.alias("n_test"),
        F.coalesce("n_scored", F.lit(0)).alias("n_scored"), "rmse")


# ---------------------------------------------------------------- lists from trained models

def recommend_all_users_learned(spark: SparkSession, tables_dir: str, k: int = 15,
                                min_ratings: int = 25, rank: int = 4, user_buckets: int = 16,
                                files_per_bucket: int = 4) -> DataFrame:
    """Train on current ratings and write a top-k list for every user.

    The lists are written partitioned by a hash bucket of user_id, each
    bucket spread over about ``files_per_bucket`` tasks by a second hash and
    sorted by user within files: a lookup of one user prunes to one bucket
    folder and, through Parquet min/max statistics on user_id, to few row
    groups, while no single task writes a whole bucket and no sampling pass
    recomputes the lists.
    """
    raw = read_table(spark, tables_dir, "movie_ratings")
    current = _current(spark, tables_dir)
    model = als.fit_vectors(current, als.AlsParams(rank=rank))
    candidates = rec.eligible_movies(current, read_table(spark, tables_dir, "movies"),
                                     min_ratings, extra_cols=())
    lists = rec.recommend_for_users(model, current.select("user_id"), candidates.select("movie_id"),
                                    rec.rated_pairs(raw), k)
    spread = F.pmod(F.hash(F.col("user_id")), F.lit(files_per_bucket))
    table = (lists.select("user_id", "position", "movie_id", "prediction",
                          user_bucket(F.col("user_id"), user_buckets))
             .repartition(user_buckets * files_per_bucket, "user_bucket", spread)
             .sortWithinPartitions("user_bucket", "user_id", "position"))
    written = materialize(spark, table, "user_lists", partition_by=["user_bucket"])
    return written.select("user_id", "position", "movie_id", "prediction")


def user_bucket(user_id, user_buckets: int):
    """The folder bucket of a user in written list tables."""
    return F.pmod(F.xxhash64(user_id.cast("bigint")), F.lit(user_buckets)).cast("int").alias(
        "user_bucket")


def lookup_user_list(spark: SparkSession, lists_path: str, user_id: int,
                     user_buckets: int = 16) -> DataFrame:
    """Read one user's list from a table written by ``recommend_all_users_learned``.

    The bucket is a literal filter on the partition column, so only that
    bucket's folder is listed and read.
    """
    bucket = spark.range(1).select(user_bucket(F.lit(user_id), user_buckets)).first()[0]
    table = spark.read.parquet(lists_path)
    return (table.where((F.col("user_bucket") == F.lit(bucket)) & (F.col("user_id") == user_id))
            .select("user_id", "position", "movie_id", "prediction").orderBy("position"))


def _lists_for_users(model: FactorModel, users: DataFrame, current: DataFrame, movies: DataFrame,
                     exclude: DataFrame, thresholds: tuple[int, ...], k: int) -> DataFrame:
    out = None
    for t in thresholds:
        cand = rec.eligible_movies(current, movies, t, extra_cols=("title",))
        lists = rec.recommend_for_users(model, users, cand, exclude, k)
        lists = lists.withColumn("min_ratings", F.lit(int(t)))
        out = lists if out is None else out.unionByName(lists)
    return out


def recommend_new_user(spark: SparkSession, tables_dir: str, user_id: int | None = None,
                       k: int = 15, thresholds: tuple[int, ...] = (25, 100),
                       rank: int = 4) -> DataFrame:
    """Add one user's profile, retrain, and list their best unrated movies per threshold."""
    raw = read_table(spark, tables_dir, "movie_ratings")
    profiles = read_table(spark, tables_dir, "new_profiles")
    if user_id is None:
        user_id = profiles.agg(F.min("user_id")).first()[0]
    current = _current(spark, tables_dir)
    profile = valid_profile_rows(profiles, user_id)
    training = current.select("user_id", "movie_id", "rating").unionByName(profile)
    model, _ = als.fit(training, als.AlsParams(rank=rank))
    movies = read_table(spark, tables_dir, "movies")
    candidates = rec.eligible_movies(current, movies, min(thresholds))
    lists = rec.recommend_for_user(model, user_id, candidates, rec.rated_pairs(raw, profiles), k,
                                   list(thresholds))
    return lists.select("min_ratings", "position", "movie_id", "title", "prediction", "n_ratings")


# How the default newcomer rates the ten most rated movies.
DEFAULT_RATINGS = (4, 4.5, 4, 5, 4, 4, 5, 4, 3.5, 4)


def check_supplied_ratings(raw: DataFrame, user_id: int, ratings: list[tuple[int, float]]) -> None:
    """Refuse an id that the log already holds, and ratings that are no half stars or repeat a movie."""
    bad = [r for _, r in ratings if r not in HALF_STARS]
    if bad:
        raise ValueError(f"ratings must be half stars from 0.5 to 5.0, not {bad}")
    if not ratings or len({movie for movie, _ in ratings}) < len(ratings):
        raise ValueError("rate at least one movie, and each only once")
    if not raw.where(F.col("user_id") == user_id).isEmpty():
        raise ValueError(f"user_id {user_id} is already in use")


def recommend_supplied_ratings(spark: SparkSession, tables_dir: str, user_id: int | None = None,
                               ratings: list[tuple[int, float]] | None = None, k: int = 15,
                               thresholds: tuple[int, ...] = (25, 100), rank: int = 4,
                               model_path: str | None = None) -> DataFrame:
    """Retrain with the (movie_id, rating) list of a new person and list their best unrated movies.

    By default the person has the first free id below all others and rates the ten most rated
    catalogue movies. The retrained model is published to the new folder ``model_path``, from
    which single ratings can be predicted later.
    """
    raw, movies = read_table(spark, tables_dir, "movie_ratings"), read_table(spark, tables_dir, "movies")
    current = _current(spark, tables_dir)
    if user_id is None:
        user_id = min(raw.agg(F.min("user_id")).first()[0] or 0, 0) - 1
    if ratings is None:
        most = rec.eligible_movies(current, movies, 1, ()).orderBy(F.desc("n_ratings"), "movie_id")
        ratings = [(r.movie_id, float(x)) for r, x in zip(most.take(len(DEFAULT_RATINGS)), DEFAULT_RATINGS)]
    check_supplied_ratings(raw, user_id, ratings)
    supplied = spark.createDataFrame([(user_id, m, float(r)) for m, r in ratings],
                                     "user_id long, movie_id long, rating double")
    params = als.AlsParams(rank=rank)
    model, _ = als.fit(current.select("user_id", "movie_id", "rating").unionByName(supplied), params)
    path = publish_model(model, params, model_path or output_dir(spark, "supplied_model"))
    lists = rec.recommend_for_user(load_published(spark, path).factors, user_id,
                                   rec.eligible_movies(current, movies, min(thresholds)), supplied, k, list(thresholds))
    return lists.select("min_ratings", "position", "movie_id", "title", "prediction", "n_ratings")


def onboard_profiles_and_recommend(spark: SparkSession, tables_dir: str, k: int = 15,
                                   thresholds: tuple[int, ...] = (25, 100),
                                   rank: int = 4) -> DataFrame:
    """Append every valid profile, retrain, and write each profile user's lists per threshold."""
    raw = read_table(spark, tables_dir, "movie_ratings")
    profiles = read_table(spark, tables_dir, "new_profiles")
    current = _current(spark, tables_dir)
    training = current.select("user_id", "movie_id", "rating").unionByName(
        valid_profile_rows(profiles))
    model, _ = als.fit(training, als.AlsParams(rank=rank))
    users = profiles.where(F.col("user_id").isNotNull()).select("user_id")
    movies = read_table(spark, tables_dir, "movies")
    lists = _lists_for_users(model, users, current, movies, rec.rated_pairs(raw, profiles),
                             thresholds, k)
    table = lists.select("user_id", F.col("min_ratings").cast("int"), "position", "movie_id",
                         "title", "prediction", "n_ratings")
    return materialize(spark, table, "profile_lists")


def ranking_metrics_at_k(spark: SparkSession, tables_dir: str, k: int = 10, rank: int = 4,
                         relevant_rating: float = 4.0) -> DataFrame:
    """Precision and recall at k of ALS lists against held-out highly rated movies.

    Precision is hits / k and recall hits / relevant per user, averaged over
    users with at least one relevant held-out movie; a user the model cannot
    score gets an empty list and counts with zero hits.
    """
    parts = split_two_way(load_current_ratings(spark, tables_dir), 0).transform(cut_lineage)
    train = parts.where(F.col("part") == "train").select("user_id", "movie_id", "rating")
    test = parts.where(F.col("part") == "test")
    model = als.fit_vectors(train, als.AlsParams(rank=rank))
    relevant = test.where(F.col("rating") >= relevant_rating).select("user_id", "movie_id")
    users = relevant.select("user_id").distinct()
    lists = rec.recommend_for_users(model, users, train.select("movie_id").distinct(),
                                    train.select("user_id", "movie_id"), k)
    hits = (lists.join(relevant, ["user_id", "movie_id"])
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("hits")))
    per_user = (relevant.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_relevant"))
                .join(hits, "user_id", "left")
                .select("user_id", F.coalesce("hits", F.lit(0)).alias("hits"), "n_relevant"))
    return per_user.agg(F.lit(k).cast("int").alias("k"), F.count(F.lit(1)).alias("n_users"),
                        F.avg(F.col("hits") / F.lit(k)).alias("precision_at_k"),
                        F.avg(F.col("hits") / F.col("n_relevant")).alias("recall_at_k"))
