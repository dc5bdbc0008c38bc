"""Per-movie, per-user, per-genre and per-period summaries of current ratings.

Summaries that end up keyed by something coarser than the movie (genre,
release year) first aggregate per movie and only then join the catalogue, so
the join carries one row per movie rather than one per rating and a hot movie
never skews it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.text import canonical_genres, release_year


def item_stats(current: DataFrame) -> DataFrame:
    """movie_id, n_ratings, avg_rating over current ratings."""
    return current.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"),
                                           F.avg("rating").alias("avg_rating"))


def item_sums(current: DataFrame) -> DataFrame:
    """movie_id, n_ratings, sum_rating: mergeable partial statistics."""
    return current.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"),
                                           F.sum("rating").alias("sum_rating"))


def min_support(current: DataFrame, min_ratings: int = 25) -> DataFrame:
    """movie_id, n_ratings for movies with at least ``min_ratings`` current ratings."""
    counts = current.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    return counts.where(F.col("n_ratings") >= F.lit(min_ratings))


def user_stats(current: DataFrame) -> DataFrame:
    """user_id, n_ratings, avg_rating, first_ts, last_ts."""
    return current.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"),
                                          F.avg("rating").alias("avg_rating"),
                                          F.min("ts").alias("first_ts"),
                                          F.max("ts").alias("last_ts"))


def movie_genres(movies: DataFrame) -> DataFrame:
    """movie_id, genre: one row per distinct canonical genre of each catalogue movie."""
    return movies.select("movie_id", F.explode(canonical_genres(F.col("genres"))).alias("genre"))


def genre_stats(movies: DataFrame, current: DataFrame) -> DataFrame:
    """genre, n_movies, n_ratings, avg_rating; ratings of uncatalogued movies are ignored."""
    per_movie = item_sums(current)
    joined = movie_genres(movies).join(per_movie, "movie_id", "left")
    return joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.coalesce(F.sum("n_ratings"), F.lit(0)).cast("bigint").alias("n_ratings"),
        (F.sum("sum_rating") / F.sum("n_ratings")).alias("avg_rating"))


def user_genre_preferences(movies: DataFrame, current: DataFrame) -> DataFrame:
    """user_id, genre, n_ratings, avg_rating; a rating counts once per genre of its movie."""
    genres = movies.select("movie_id", canonical_genres(F.col("genres")).alias("genres"))
    rated = current.select("user_id", "movie_id", "rating").join(genres, "movie_id")
    exploded = rated.select("user_id", "rating", F.explode("genres").alias("genre"))
    return exploded.groupBy("user_id", "genre").agg(F.count(F.lit(1)).alias("n_ratings"),
                                                    F.avg("rating").alias("avg_rating"))


def movies_by_year(movies: DataFrame, current: DataFrame) -> DataFrame:
    """year (null included), n_movies, n_ratings, avg_rating."""
    years = movies.select("movie_id", release_year(F.col("title")).alias("year"))
    joined = years.join(item_sums(current), "movie_id", "left")
    return joined.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.coalesce(F.sum("n_ratings"), F.lit(0)).cast("bigint").alias("n_ratings"),
        (F.sum("sum_rating") / F.sum("n_ratings")).alias("avg_rating"))


def utc_month(epoch_seconds) -> F.Column:
    """'YYYY-MM' of an epoch-seconds column, independent of the session time zone."""
    day = F.date_from_unix_date(F.floor(epoch_seconds / F.lit(86400)).cast("int"))
    return F.date_format(day, "yyyy-MM")


def monthly_volume(current: DataFrame) -> DataFrame:
    """month, n_ratings, n_users, n_movies, avg_rating by UTC month of ts."""
    with_month = current.select(utc_month(F.col("ts")).alias("month"), "user_id", "movie_id",
                                "rating")
    return with_month.groupBy("month").agg(F.count(F.lit(1)).alias("n_ratings"),
                                           F.count_distinct("user_id").alias("n_users"),
                                           F.count_distinct("movie_id").alias("n_movies"),
                                           F.avg("rating").alias("avg_rating"))


def orphan_ratings(current: DataFrame, movies: DataFrame) -> DataFrame:
    """movie_id, n_ratings, n_users for rated movies missing from the catalogue.

    Current ratings hold one row per pair, so the number of users of a movie
    is its row count and no distinct count is needed.
    """
    per_movie = current.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    orphans = per_movie.join(movies.select("movie_id"), "movie_id", "left_anti")
    return orphans.select("movie_id", "n_ratings", F.col("n_ratings").alias("n_users"))


def baseline_rmse(current: DataFrame) -> DataFrame:
    """RMSE of the global-mean and per-movie-mean predictors.

    The squared error of predicting a group's mean is its population
    variance times its size, so both baselines come from variance aggregates
    without joining the means back to the ratings.
    """
    per_movie = current.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"),
                                                F.var_pop("rating").alias("v"))
    movie_mean = per_movie.agg(F.sum("n").cast("bigint").alias("n"),
                               F.sqrt(F.sum(F.col("v") * F.col("n")) / F.sum("n")).alias("rmse"))
    global_mean = current.agg(F.count(F.lit(1)).alias("n"),
                              F.sqrt(F.var_pop("rating")).alias("rmse"))
    return (global_mean.select(F.lit("global_mean").alias("baseline"), "n", "rmse")
            .unionByName(movie_mean.select(F.lit("movie_mean").alias("baseline"), "n", "rmse")))


def numbered(df: DataFrame, order: list, position: str = "position") -> DataFrame:
    """Number the rows of a small, already limited result 1..n in ``order``."""
    return df.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def first_rows(current: DataFrame, n: int = 3) -> DataFrame:
    """position, user_id, movie_id, rating: the first n current ratings by user then movie."""
    order = [F.col("user_id").asc(), F.col("movie_id").asc()]
    top = current.select("user_id", "movie_id", "rating").orderBy(*order).limit(n)
    return numbered(top, order).select("position", "user_id", "movie_id", "rating")


def cold_start_popular(current: DataFrame, movies: DataFrame, k: int = 15,
                       min_ratings: int = 25) -> DataFrame:
    """The k best-rated catalogue movies with enough current ratings."""
    stats = item_stats(current).where(F.col("n_ratings") >= F.lit(min_ratings))
    stats = stats.join(movies.select("movie_id", "title"), "movie_id")
    order = [F.col("avg_rating").desc(), F.col("n_ratings").desc(), F.col("movie_id").asc()]
    top = stats.orderBy(*order).limit(k)
    return numbered(top, order).select("position", "movie_id", "title", "n_ratings", "avg_rating")


def catalogue_stats(current: DataFrame, movies: DataFrame) -> DataFrame:
    """movie_id, title, n_ratings (0 if none), avg_rating for every catalogue movie."""
    stats = item_stats(current)
    joined = movies.select("movie_id", "title").join(stats, "movie_id", "left")
    return joined.select("movie_id", "title",
                         F.coalesce(F.col("n_ratings"), F.lit(0)).cast("bigint").alias("n_ratings"),
                         "avg_rating")


def top_movies_by_genre(movies: DataFrame, current: DataFrame, k: int = 10,
                        min_ratings: int = 25) -> DataFrame:
    """genre, position, movie_id, title, n_ratings, avg_rating: each genre's best-rated movies.

    Per-movie statistics are aggregated first, so the genre window sees one
    row per (genre, movie); ``row_number() <= k`` is limited per genre
    before the shuffle.
    """
    stats = item_stats(current).where(F.col("n_ratings") >= F.lit(min_ratings))
    per_genre = movie_genres(movies).join(movies.select("movie_id", "title"), "movie_id").join(
        stats, "movie_id")
    w = Window.partitionBy("genre").orderBy(F.col("avg_rating").desc(), F.col("n_ratings").desc(),
                                            F.col("movie_id").asc())
    ranked = per_genre.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("position") <= k).select("genre", "position", "movie_id", "title",
                                                       "n_ratings", "avg_rating")
