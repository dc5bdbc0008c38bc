"""Jobs on whole datasets: load a folder of CSV files, publish one, and merge duplicate films."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators.anonymous import anonymous_ids
from cinerank.operators.duplicates import canonical_ids, merged_ratings
from cinerank.operators.stats import item_stats
from cinerank.plans.sql import CURRENT_RATINGS_CTE, HALF_STAR_LIST
from cinerank.session import cut_lineage, output_dir
from cinerank.sources import csv_lines
from cinerank.sources.sinks import materialize, write_table
from cinerank.sources.tables import load_current_ratings, read_table


def load_dataset_files(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ratings with titles from ``ratings.csv`` and ``movies.csv`` in ``folder``.

    Many tasks share a large ratings file. Accepted ratings and movies are written as
    tables, and rejected records as quarantine tables with the reason. One row comes back
    per accepted rating; its title is null if the catalogue file lacks the movie. Of
    several records for one movie id, the first title in alphabetical order holds.
    """
    ratings = cut_lineage(csv_lines.parse_ratings(
        csv_lines.read_large_file(spark, f"{folder}/ratings.csv"), keys=("line",)))
    movies = cut_lineage(csv_lines.read_movie_records(spark, f"{folder}/movies.csv"))
    write_table(ratings.where("reason is not null").select("line", "reason"), output_dir(spark, "ratings_quarantine"))
    write_table(movies.where("reason is not null").select("record", "reason"), output_dir(spark, "movies_quarantine"))
    rated = materialize(spark, ratings.where("reason is null").select("user_id", "movie_id", "rating", "ts"),
                        "dataset_ratings")
    catalogue = materialize(spark, movies.where("reason is null").select("movie_id", "title", "genres"), "dataset_movies")
    # Read from a table, titles are shuffled for the join alone, and Spark then splits a movie with very many ratings.
    titles = materialize(spark, catalogue.groupBy("movie_id").agg(F.min("title").alias("title")), "dataset_titles")
    return rated.join(titles, "movie_id", "left").select("user_id", "movie_id", "rating", "ts", "title")


def merge_duplicate_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalogue movie with its film's canonical id and the film's rating count and mean.

    The ratings are also written as a table under canonical ids, for training and support
    counts that see each film once.
    """
    movies = read_table(spark, tables_dir, "movies")
    canonical = cut_lineage(canonical_ids(movies, read_table(spark, tables_dir, "movie_links")))
    ratings = materialize(spark, merged_ratings(read_table(spark, tables_dir, "movie_ratings"), canonical),
                          "canonical_ratings")
    films = item_stats(ratings).withColumnRenamed("movie_id", "canonical_id")
    return canonical.join(films, "canonical_id", "left").select(
        "movie_id", "canonical_id", F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"), "avg_rating")


MERGE_DUPLICATE_MOVIES_SQL = f"""
WITH RECURSIVE keys AS (
  SELECT movie_id, trim(regexp_replace(lower(nfc_normalize(title)), '\\s+', ' ', 'g')) AS key FROM movies
  WHERE regexp_matches(trim(regexp_replace(title, '\\s+', ' ', 'g')), '\\([0-9]{{4}}\\)$')
  UNION ALL
  SELECT movie_id, imdb_id FROM movie_links
  WHERE regexp_full_match(imdb_id, '[0-9]{{7,8}}') AND movie_id IN (SELECT movie_id FROM movies)
),
linked AS (SELECT DISTINCT a.movie_id AS a, b.movie_id AS b FROM keys a JOIN keys b USING (key)),
reached AS (
  SELECT movie_id, movie_id AS other FROM movies
  UNION
  SELECT r.movie_id, l.b FROM reached r JOIN linked l ON r.other = l.a
),
canonical AS (SELECT movie_id, min(other) AS canonical_id FROM reached GROUP BY movie_id),
latest AS (
  SELECT user_id, canonical_id, rating,
         row_number() OVER (PARTITION BY user_id, canonical_id ORDER BY ts DESC, logged_at DESC, rating DESC) AS rn
  FROM movie_ratings JOIN canonical USING (movie_id)
  WHERE user_id IS NOT NULL AND rating IN ({HALF_STAR_LIST})
),
films AS (SELECT canonical_id, count(*) AS n, avg(rating) AS mean FROM latest WHERE rn = 1 GROUP BY canonical_id)
SELECT movie_id, canonical_id, coalesce(n, 0) AS n_ratings, mean AS avg_rating
FROM canonical LEFT JOIN films USING (canonical_id)
"""


def publish_release(spark: SparkSession, tables_dir: str, path: str, private_path: str,
                    salt: str | None = None) -> dict[str, DataFrame]:
    """Write a dataset release below the new folder ``path`` and return the rows of each file.

    A file is a folder of parts that make it up in order of name. User ids are replaced by
    anonymous ones, and the table that maps them goes to ``private_path``, outside the release.
    Without ``salt`` a new secret one is drawn, so two releases can't be matched by user.
    """
    movies = read_table(spark, tables_dir, "movies")
    ratings = cut_lineage(load_current_ratings(spark, tables_dir).join(movies, "movie_id", "left_semi"))
    write_table(anonymous_ids(ratings, "user_id", salt or secrets.token_hex(16)), private_path)
    people = spark.read.parquet(private_path)
    tags = (read_table(spark, tables_dir, "movie_tags").where(F.trim("tag") != "").distinct()
            .join(movies, "movie_id", "left_semi").join(people, "user_id"))
    ratings, tags = cut_lineage(ratings.join(people, "user_id")), cut_lineage(tags)
    used = cut_lineage(ratings.select("movie_id").unionByName(tags.select("movie_id")).distinct())

    def of_used(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name).join(used, "movie_id", "left_semi")

    person, movie = {"userId": "anonymous_id"}, {"movieId": "movie_id"}
    files = {
        "ratings.csv": (ratings, person | movie | {"rating": "rating", "timestamp": "ts"}, ["anonymous_id", "movie_id"]),
        "tags.csv": (tags, person | movie | {"tag": "tag", "timestamp": "ts"}, ["anonymous_id", "movie_id", "ts", "tag"]),
        "movies.csv": (of_used("movies"), movie | {"title": "title", "genres": "genres"}, ["movie_id"]),
        "links.csv": (of_used("movie_links"), movie | {"imdbId": "imdb_id", "tmdbId": "tmdb_id"}, ["movie_id"]),
        "genome-scores.csv": (of_used("genome_scores"), movie | {"tagId": "tag_id", "relevance": "relevance"},
                              ["movie_id", "tag_id"]),
        "genome-tags.csv": (read_table(spark, tables_dir, "genome_tags"), {"tagId": "tag_id", "tag": "tag"}, ["tag_id"]),
    }
    for name, (rows, columns, order) in files.items():
        csv_lines.write_ordered_csv(rows, f"{path}/{name}", columns, order)
    return {name: rows.select(*columns.values()) for name, (rows, columns, _) in files.items()}


def publish_dataset_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a release to a fresh folder: records, users and movies in each of its files."""
    files = publish_release(spark, tables_dir, output_dir(spark, "release"), output_dir(spark, "release_people"))
    report = None
    for name, rows in files.items():
        counts = [F.count_distinct(c).alias(n) if c in rows.columns else F.lit(None).cast("bigint").alias(n)
                  for n, c in (("n_users", "anonymous_id"), ("n_movies", "movie_id"))]
        own = rows.agg(F.count(F.lit(1)).alias("n_rows"), *counts).select(F.lit(name).alias("file"), "*")
        report = own if report is None else report.unionByName(own)
    return report


PUBLISH_DATASET_RELEASE_SQL = f"""
WITH {CURRENT_RATINGS_CTE},
ratings AS (SELECT * FROM current WHERE movie_id IN (SELECT movie_id FROM movies)),
tags AS (
  SELECT DISTINCT * FROM movie_tags
  WHERE trim(tag) <> '' AND movie_id IN (SELECT movie_id FROM movies) AND user_id IN (SELECT user_id FROM ratings)
),
used AS (SELECT movie_id FROM ratings UNION SELECT movie_id FROM tags)
SELECT 'ratings.csv' AS file, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies FROM ratings
UNION ALL SELECT 'tags.csv', count(*), count(DISTINCT user_id), count(DISTINCT movie_id) FROM tags
UNION ALL SELECT 'movies.csv', count(*), NULL, count(DISTINCT movie_id) FROM movies SEMI JOIN used USING (movie_id)
UNION ALL SELECT 'links.csv', count(*), NULL, count(DISTINCT movie_id) FROM movie_links SEMI JOIN used USING (movie_id)
UNION ALL SELECT 'genome-scores.csv', count(*), NULL, count(DISTINCT movie_id)
          FROM genome_scores SEMI JOIN used USING (movie_id)
UNION ALL SELECT 'genome-tags.csv', count(*), NULL, NULL FROM genome_tags
"""
