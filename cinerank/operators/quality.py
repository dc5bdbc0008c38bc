"""Data-quality reports over the raw ratings log and the side tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.ratings import is_half_star


def rating_histogram(raw: DataFrame) -> DataFrame:
    """rating (null is one value), n_rows, valid."""
    counts = raw.groupBy("rating").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("rating", "n_rows",
                         F.coalesce(is_half_star(F.col("rating")), F.lit(False)).alias("valid"))


# Arrival-lag bands: name and exclusive upper bound in seconds, in order.
LAG_BANDS = [("under_1m", 60), ("under_1h", 3600), ("under_1d", 86400), ("under_7d", 604800)]


def arrival_lag(raw: DataFrame) -> DataFrame:
    """band, n_rows, max_lag_seconds for rows with ts > 0; lag = logged_at - ts."""
    lag = (F.unix_seconds(F.col("logged_at")) - F.col("ts")).alias("lag")
    rows = raw.where(F.col("ts") > 0).select(lag)
    band = F.when(F.col("lag") < 0, F.lit("negative"))
    for name, bound in LAG_BANDS:
        band = band.when(F.col("lag") < bound, F.lit(name))
    band = band.otherwise(F.lit("over_7d"))
    return rows.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("n_rows"),
                                                F.max("lag").alias("max_lag_seconds"))


def quality_reasons(raw: DataFrame, movies: DataFrame) -> DataFrame:
    """reason, n_rows: each raw row's first failing check, or 'kept'.

    Row-level checks are a filter-free projection. Among rows passing them,
    every pair keeps exactly one row and the rest are 'superseded', so the
    report needs only per-pair counts, never a per-row ranking. The surviving
    row of each pair is then checked against the catalogue per movie.
    """
    row_reason = (F.when(F.col("user_id").isNull() | F.col("movie_id").isNull(), F.lit("null_id"))
                  .when(F.col("rating").isNull(), F.lit("null_rating"))
                  .when(~is_half_star(F.col("rating")), F.lit("bad_rating"))
                  .when(F.col("ts") <= 0, F.lit("bad_time")))
    tagged = raw.select("user_id", "movie_id", row_reason.alias("reason"))
    early = (tagged.where(F.col("reason").isNotNull())
             .groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows")))
    pairs = (tagged.where(F.col("reason").isNull())
             .groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n")))
    per_movie = pairs.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_pairs"),
                                              F.sum(F.col("n") - 1).alias("n_superseded"))
    known = per_movie.join(movies.select("movie_id").distinct().withColumn("_known", F.lit(True)),
                           "movie_id", "left")
    late = known.select(
        F.explode(F.array(
            F.struct(F.lit("superseded").alias("reason"), F.col("n_superseded").alias("n_rows")),
            F.struct(F.when(F.col("_known"), F.lit("kept")).otherwise(F.lit("unknown_movie"))
                     .alias("reason"), F.col("n_pairs").alias("n_rows")))).alias("r")
    ).select("r.*").groupBy("reason").agg(F.sum("n_rows").cast("bigint").alias("n_rows"))
    return early.unionByName(late).where(F.col("n_rows") > 0)


def links_check(movies: DataFrame, links: DataFrame) -> DataFrame:
    """movie_id, imdb_id, tmdb_id, issue for every catalogue movie."""
    per_movie = (links.where(F.col("movie_id").isNotNull())
                 .groupBy("movie_id")
                 .agg(F.min(F.struct("imdb_id", "tmdb_id")).alias("_link")))
    sharing = (links.where(F.col("imdb_id").isNotNull() & F.col("movie_id").isNotNull())
               .groupBy("imdb_id").agg(F.count_distinct("movie_id").alias("_movies")))
    joined = (movies.select("movie_id")
              .join(per_movie, "movie_id", "left")
              .select("movie_id", F.col("_link.imdb_id").alias("imdb_id"),
                      F.col("_link.tmdb_id").alias("tmdb_id"),
                      F.col("_link").isNotNull().alias("_has_link"))
              .join(sharing, "imdb_id", "left"))
    issue = (F.when(~F.col("_has_link"), F.lit("no_link"))
             .when(F.col("_movies") > 1, F.lit("shared_imdb"))
             .when(~F.col("imdb_id").rlike(r"\A[0-9]{7,8}\z"), F.lit("bad_imdb"))
             .when(F.col("tmdb_id").isNull(), F.lit("no_tmdb")))
    return joined.select("movie_id", "imdb_id", "tmdb_id", issue.alias("issue"))


def _count_rejects(df: DataFrame, name: str, rejected) -> DataFrame:
    return df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"),
                  F.count(F.when(rejected, F.lit(1))).alias("n_rejected"))


def side_table_counts(tags: DataFrame, links: DataFrame, scores: DataFrame,
                      genome_tags: DataFrame) -> DataFrame:
    """table_name, n_rows, n_rejected for the tags, links and tag-genome tables."""
    c = F.col
    tag_bad = (c("user_id").isNull() | c("movie_id").isNull() | c("tag").isNull()
               | (F.trim(c("tag")) == ""))
    link_bad = c("movie_id").isNull() | F.coalesce(~c("imdb_id").rlike(r"\A[0-9]+\z"), F.lit(True))
    score_bad = (c("movie_id").isNull() | c("tag_id").isNull() | c("relevance").isNull()
                 | (c("relevance") < 0) | (c("relevance") > 1))
    gtag_bad = c("tag_id").isNull() | c("tag").isNull()
    parts = [_count_rejects(tags, "movie_tags", tag_bad),
             _count_rejects(links, "movie_links", link_bad),
             _count_rejects(scores, "genome_scores", score_bad),
             _count_rejects(genome_tags, "genome_tags", gtag_bad)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
