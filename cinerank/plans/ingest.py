"""Ingest jobs: CSV landing lines, zip exports, catalogue refresh, profile upserts.

Accepted rows and quarantined lines are written as separate tables; the
jobs return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.ratings import valid_row_filter
from cinerank.plans.sql import CURRENT_RATINGS_CTE, HALF_STAR_LIST
from cinerank.session import cut_lineage, output_dir
from cinerank.sources import archives, csv_lines
from cinerank.sources.merged_tables import MergedTable
from cinerank.sources.sinks import write_table
from cinerank.sources.tables import load_current_ratings, read_table


RATING_COLS = ["path", "line_no", "user_id", "movie_id", "rating", "ts", "reason"]
MOVIE_COLS = ["path", "line_no", "movie_id", "title", "genres", "year", "reason"]


def _lines(spark: SparkSession, tables_dir: str, suffix: str) -> DataFrame:
    return read_table(spark, tables_dir, "csv_lines").where(F.col("path").endswith(suffix))


def _split_write(spark: SparkSession, parsed: DataFrame, name: str) -> DataFrame:
    """Write accepted rows and quarantined lines as two tables; return both read back."""
    parsed = parsed.transform(cut_lineage)
    accepted = write_table(parsed.where(F.col("reason").isNull()), output_dir(spark, name))
    rejected = write_table(parsed.where(F.col("reason").isNotNull()),
                           output_dir(spark, name + "_quarantine"))
    return spark.read.parquet(accepted).unionByName(spark.read.parquet(rejected))


def ingest_ratings_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rating rows from landing CSV lines, bad lines quarantined with a reason."""
    parsed = csv_lines.parse_ratings(_lines(spark, tables_dir, "/ratings.csv"))
    return _split_write(spark, parsed.select(*RATING_COLS), "landing_ratings")


def ingest_movies_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows from landing CSV lines with genre lists and years."""
    parsed = csv_lines.parse_movies(_lines(spark, tables_dir, "/movies.csv"))
    return _split_write(spark, parsed.select(*MOVIE_COLS), "landing_movies")


def ingest_zipped_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted rating rows of every ratings.csv member of every readable archive.

    Unreadable archives and members are written to an errors table with the
    error text, rejected lines to a quarantine table, accepted rows to the
    ratings table, which is returned.
    """
    exports = read_table(spark, tables_dir, "export_archives")
    lines = archives.archive_lines(exports, "/ratings.csv").transform(cut_lineage)
    write_table(lines.where(F.col("error").isNotNull()).select("path", "member", "error"),
                output_dir(spark, "export_errors"))
    parsed = csv_lines.parse_ratings(lines.where(F.col("error").isNull()),
                                     keys=("path", "member", "line_no"))
    parsed = parsed.transform(cut_lineage)
    write_table(parsed.where(F.col("reason").isNotNull()), output_dir(spark, "export_quarantine"))
    accepted = write_table(
        parsed.where(F.col("reason").isNull()).select("path", "member", "line_no", "user_id",
                                                      "movie_id", "rating", "ts"),
        output_dir(spark, "export_ratings"))
    return spark.read.parquet(accepted)


def correct_catalogue(movies: DataFrame, corrections: DataFrame) -> DataFrame:
    """movie_id, title, genres, changed: ``movies`` with the latest correction of each movie applied.

    The correction with the greatest path, then line number, is the latest. ``changed`` stays
    true once a correction has altered or added the movie.
    """
    latest = (corrections.groupBy("movie_id")
              .agg(F.max(F.struct("path", "line_no", "title", "genres_field")).alias("c"))
              .select("movie_id", F.col("c.title").alias("new_title"), F.col("c.genres_field").alias("new_genres")))
    corrected = F.col("new_title").isNotNull()
    differs = corrected & ~(F.col("title").eqNullSafe(F.col("new_title")) & F.col("genres").eqNullSafe(F.col("new_genres")))
    return movies.join(latest, "movie_id", "full_outer").select(
        "movie_id", F.when(corrected, F.col("new_title")).otherwise(F.col("title")).alias("title"),
        F.when(corrected, F.col("new_genres")).otherwise(F.col("genres")).alias("genres"),
        (F.coalesce("changed", F.lit(False)) | differs).alias("changed"))


def refresh_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge catalogue corrections from landing movies CSV lines into a catalogue table, in place.

    Rejected lines go to a quarantine table.
    """
    parsed = csv_lines.parse_movies(_lines(spark, tables_dir, "/movies.csv")).transform(cut_lineage)
    write_table(parsed.where(F.col("reason").isNotNull()).select(*MOVIE_COLS),
                output_dir(spark, "catalogue_quarantine"))
    movies = read_table(spark, tables_dir, "movies").withColumn("changed", F.lit(False))
    catalogue = MergedTable(spark, "catalogue", movies, ["movie_id"])
    catalogue.merge(parsed.where(F.col("reason").isNull()), correct_catalogue)
    return catalogue.read()


def merge_profile_ratings(current: DataFrame, profiles: DataFrame) -> DataFrame:
    """user_id, movie_id, rating, ts: current ratings with valid profile rows merged in.

    A profile row's time is its submitted_at in whole epoch seconds. Per pair
    the later time wins and a tie goes to the profile row; among profile rows
    the latest submitted_at, then the highest rating, wins. Applying the same
    profile rows again leaves the result unchanged.
    """
    valid = profiles.where(valid_row_filter(F.col("user_id"), F.col("movie_id"), F.col("rating")))
    best_profile = (valid.groupBy("user_id", "movie_id")
                    .agg(F.max(F.struct("submitted_at", "rating")).alias("p"))
                    .select("user_id", "movie_id", F.col("p.rating").alias("p_rating"),
                            F.floor(F.unix_micros(F.col("p.submitted_at")) / F.lit(1_000_000))
                            .cast("bigint").alias("p_ts")))
    base = current.select("user_id", "movie_id", F.col("rating").alias("c_rating"),
                          F.col("ts").alias("c_ts"))
    merged = base.join(best_profile, ["user_id", "movie_id"], "full_outer")
    take_profile = F.col("p_ts").isNotNull() & (F.col("c_ts").isNull() | (F.col("p_ts") >= F.col("c_ts")))
    return merged.select("user_id", "movie_id",
                         F.when(take_profile, F.col("p_rating")).otherwise(F.col("c_rating"))
                         .alias("rating"),
                         F.when(take_profile, F.col("p_ts")).otherwise(F.col("c_ts")).alias("ts"))


def upsert_profile_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current ratings as a table, and merge the profile ratings into it in place."""
    table = MergedTable(spark, "current_ratings", load_current_ratings(spark, tables_dir), ["user_id", "movie_id"])
    table.merge(read_table(spark, tables_dir, "new_profiles"), merge_profile_ratings)
    return table.read()


UPSERT_PROFILE_RATINGS_SQL = f"""
WITH {CURRENT_RATINGS_CTE},
prof AS (
  SELECT user_id, movie_id, rating, CAST(floor(epoch_us(submitted_at) / 1000000) AS BIGINT) AS ts,
         row_number() OVER (PARTITION BY user_id, movie_id
                            ORDER BY submitted_at DESC, rating DESC) AS rn
  FROM new_profiles
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IN ({HALF_STAR_LIST})
),
p AS (SELECT * FROM prof WHERE rn = 1)
SELECT coalesce(c.user_id, p.user_id) AS user_id, coalesce(c.movie_id, p.movie_id) AS movie_id,
       CASE WHEN p.ts IS NOT NULL AND (c.ts IS NULL OR p.ts >= c.ts) THEN p.rating ELSE c.rating END
         AS rating,
       CASE WHEN p.ts IS NOT NULL AND (c.ts IS NULL OR p.ts >= c.ts) THEN p.ts ELSE c.ts END AS ts
FROM current c FULL OUTER JOIN p ON c.user_id = p.user_id AND c.movie_id = p.movie_id
"""
