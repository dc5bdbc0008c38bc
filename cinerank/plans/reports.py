"""Summary and data-quality jobs over the ratings log and the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import quality, splits, stats
from cinerank.operators.current import latest_per_pair, valid_ratings
from cinerank.plans.sql import (CURRENT_RATINGS_CTE, HALF_STAR_LIST, MOVIE_GENRES_CTE,
                                RELEASE_YEAR_SQL)
from cinerank.sources.sinks import materialize
from cinerank.sources.tables import load_current_ratings, read_table


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_current_ratings(spark, tables_dir)


# ---------------------------------------------------------------- counts

def dataset_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the ratings log and catalogue, raw and after validation."""
    raw = read_table(spark, tables_dir, "movie_ratings")
    movies = read_table(spark, tables_dir, "movies")
    cur = _current(spark, tables_dir).agg(F.count(F.lit(1)).alias("c"),
                                   F.count_distinct("user_id").alias("u"),
                                   F.count_distinct("movie_id").alias("m"))
    cur_rows = cur.select(F.explode(F.array(
        F.struct(F.lit("ratings_current").alias("name"), F.col("c").alias("n")),
        F.struct(F.lit("raters").alias("name"), F.col("u").alias("n")),
        F.struct(F.lit("rated_movies").alias("name"), F.col("m").alias("n")))).alias("r")
    ).select("r.*")
    raw_rows = raw.agg(F.lit("ratings_raw").alias("name"), F.count(F.lit(1)).alias("n"))
    movie_rows = movies.agg(F.lit("movies").alias("name"), F.count(F.lit(1)).alias("n"))
    return raw_rows.unionByName(cur_rows).unionByName(movie_rows)


DATASET_COUNTS_SQL = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT 'ratings_raw' AS name, count(*) AS n FROM movie_ratings
UNION ALL SELECT 'ratings_current', count(*) FROM current
UNION ALL SELECT 'raters', count(DISTINCT user_id) FROM current
UNION ALL SELECT 'rated_movies', count(DISTINCT movie_id) FROM current
UNION ALL SELECT 'movies', count(*) FROM movies
"""


def item_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and mean of current ratings per movie."""
    return stats.item_stats(_current(spark, tables_dir))


ITEM_STATS_SQL = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM current GROUP BY movie_id
"""


def user_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and time range of current ratings per user."""
    return stats.user_stats(_current(spark, tables_dir))


USER_STATS_SQL = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT user_id, count(*) AS n_ratings, avg(rating) AS avg_rating,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM current GROUP BY user_id
"""


def min_support(spark: SparkSession, tables_dir: str, min_ratings: int = 25) -> DataFrame:
    """Movies with at least ``min_ratings`` current ratings."""
    return stats.min_support(_current(spark, tables_dir), min_ratings)


MIN_SUPPORT_SQL = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT movie_id, count(*) AS n_ratings FROM current GROUP BY movie_id HAVING count(*) >= 25
"""


def preview(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The first n current ratings by user then movie."""
    return stats.first_rows(_current(spark, tables_dir), n)


PREVIEW_SQL = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT CAST(row_number() OVER (ORDER BY user_id, movie_id) AS INTEGER) AS position,
       user_id, movie_id, rating
FROM current ORDER BY user_id, movie_id LIMIT 3
"""


def dedupe_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current ratings, with their number of valid versions, as a table."""
    valid = valid_ratings(read_table(spark, tables_dir, "movie_ratings"))
    deduped = latest_per_pair(valid, with_versions=True)
    return materialize(spark, deduped.select("user_id", "movie_id", "rating", "ts", "n_versions"),
                       "current_ratings")


DEDUPE_RATINGS_SQL = f"""
WITH {CURRENT_RATINGS_CTE},
versions AS (
  SELECT user_id, movie_id, count(*) AS n_versions FROM movie_ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IN ({HALF_STAR_LIST})
  GROUP BY user_id, movie_id
)
SELECT c.user_id, c.movie_id, c.rating, c.ts, v.n_versions
FROM current c JOIN versions v USING (user_id, movie_id)
"""


def append_profile_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bag union of base ratings and profile ratings, tagged by source."""
    base = read_table(spark, tables_dir, "movie_ratings").select(
        "user_id", "movie_id", "rating", F.lit("base").alias("source"))
    profile = read_table(spark, tables_dir, "new_profiles").select(
        "user_id", "movie_id", "rating", F.lit("profile").alias("source"))
    return base.unionByName(profile)


APPEND_PROFILE_RATINGS_SQL = """
SELECT user_id, movie_id, rating, 'base' AS source FROM movie_ratings
UNION ALL
SELECT user_id, movie_id, rating, 'profile' AS source FROM new_profiles
"""


# ---------------------------------------------------------------- splits

def split_three_way(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Current ratings labelled train / validation / test at 60/20/20."""
    cur = _current(spark, tables_dir).select("user_id", "movie_id", "rating", "ts")
    return splits.split_three_way(cur, seed)


_BUCKET_SQL = ("(('0x' || substr(md5(concat_ws(':', '{seed}', CAST(user_id AS VARCHAR), "
               "CAST(movie_id AS VARCHAR))), 1, 8))::BIGINT % 10000)")

SPLIT_THREE_WAY_SQL = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT user_id, movie_id, rating, ts,
       CASE WHEN {_BUCKET_SQL.format(seed=0)} < 6000 THEN 'train'
            WHEN {_BUCKET_SQL.format(seed=0)} < 8000 THEN 'validation'
            ELSE 'test' END AS part
FROM current
"""


def split_two_way(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Current ratings labelled train / test at 70/30."""
    cur = _current(spark, tables_dir).select("user_id", "movie_id", "rating", "ts")
    return splits.split_two_way(cur, seed)


SPLIT_TWO_WAY_SQL = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT user_id, movie_id, rating, ts,
       CASE WHEN {_BUCKET_SQL.format(seed=0)} < 7000 THEN 'train' ELSE 'test' END AS part
FROM current
"""


def sample_ratings(spark: SparkSession, tables_dir: str, fraction: float = 0.7,
                   seed: int = 42) -> DataFrame:
    """A reproducible sample of current ratings, kept per pair by the seed."""
    cur = _current(spark, tables_dir).select("user_id", "movie_id", "rating", "ts")
    return splits.sample(cur, fraction, seed)


SAMPLE_RATINGS_SQL = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT user_id, movie_id, rating, ts FROM current WHERE {_BUCKET_SQL.format(seed=42)} < 7000
"""


# ---------------------------------------------------------------- quality

def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of raw rating values, marking the valid ones."""
    return quality.rating_histogram(read_table(spark, tables_dir, "movie_ratings"))


RATING_HISTOGRAM_SQL = f"""
SELECT rating, count(*) AS n_rows, coalesce(rating IN ({HALF_STAR_LIST}), false) AS valid
FROM movie_ratings GROUP BY rating
"""


def arrival_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of rows per band of lag between event time and log time."""
    return quality.arrival_lag(read_table(spark, tables_dir, "movie_ratings"))


ARRIVAL_LAG_REPORT_SQL = """
WITH lags AS (
  SELECT CAST(floor(epoch_us(logged_at) / 1000000) AS BIGINT) - ts AS lag
  FROM movie_ratings WHERE ts > 0
)
SELECT CASE WHEN lag < 0 THEN 'negative' WHEN lag < 60 THEN 'under_1m'
            WHEN lag < 3600 THEN 'under_1h' WHEN lag < 86400 THEN 'under_1d'
            WHEN lag < 604800 THEN 'under_7d' ELSE 'over_7d' END AS band,
       count(*) AS n_rows, max(lag) AS max_lag_seconds
FROM lags GROUP BY 1
"""


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw rating row classified as kept or by its first failing check."""
    return quality.quality_reasons(read_table(spark, tables_dir, "movie_ratings"),
                                   read_table(spark, tables_dir, "movies"))


DATA_QUALITY_REPORT_SQL = f"""
WITH tagged AS (
  SELECT *, CASE WHEN user_id IS NULL OR movie_id IS NULL THEN 'null_id'
                 WHEN rating IS NULL THEN 'null_rating'
                 WHEN rating NOT IN ({HALF_STAR_LIST}) THEN 'bad_rating'
                 WHEN ts <= 0 THEN 'bad_time' END AS early
  FROM movie_ratings
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY ts DESC, logged_at DESC, rating DESC) AS rn
  FROM tagged WHERE early IS NULL
),
reasons AS (
  SELECT early AS reason FROM tagged WHERE early IS NOT NULL
  UNION ALL
  SELECT CASE WHEN rn > 1 THEN 'superseded'
              WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie'
              ELSE 'kept' END FROM ranked
)
SELECT reason, count(*) AS n_rows FROM reasons GROUP BY reason
"""


def orphan_ratings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ratings of movies missing from the catalogue, per movie."""
    return stats.orphan_ratings(_current(spark, tables_dir), read_table(spark, tables_dir, "movies"))


ORPHAN_RATINGS_REPORT_SQL = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users FROM current
WHERE movie_id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL)
GROUP BY movie_id
"""


def movie_links_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalogue movie's external ids with the first issue found."""
    return quality.links_check(read_table(spark, tables_dir, "movies"),
                               read_table(spark, tables_dir, "movie_links"))


MOVIE_LINKS_CHECK_SQL = """
WITH chosen AS (
  SELECT movie_id, min(imdb_id) AS imdb_id FROM movie_links
  WHERE movie_id IS NOT NULL GROUP BY movie_id
),
link AS (
  SELECT c.movie_id, c.imdb_id, min(l.tmdb_id) AS tmdb_id FROM chosen c
  JOIN movie_links l ON l.movie_id = c.movie_id AND l.imdb_id IS NOT DISTINCT FROM c.imdb_id
  GROUP BY c.movie_id, c.imdb_id
),
sharing AS (
  SELECT imdb_id, count(DISTINCT movie_id) AS n FROM movie_links
  WHERE imdb_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY imdb_id
)
SELECT m.movie_id, l.imdb_id, l.tmdb_id,
       CASE WHEN l.movie_id IS NULL THEN 'no_link'
            WHEN s.n > 1 THEN 'shared_imdb'
            WHEN NOT regexp_full_match(l.imdb_id, '[0-9]{7,8}') THEN 'bad_imdb'
            WHEN l.tmdb_id IS NULL THEN 'no_tmdb' END AS issue
FROM movies m LEFT JOIN link l ON l.movie_id = m.movie_id
LEFT JOIN sharing s ON s.imdb_id = l.imdb_id
"""


def read_side_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and reject counts of the tags, links and tag-genome tables."""
    t = {n: read_table(spark, tables_dir, n)
         for n in ("movie_tags", "movie_links", "genome_scores", "genome_tags")}
    return quality.side_table_counts(t["movie_tags"], t["movie_links"], t["genome_scores"],
                                     t["genome_tags"])


READ_SIDE_TABLES_SQL = """
SELECT 'movie_tags' AS table_name, count(*) AS n_rows,
       count(*) FILTER (WHERE user_id IS NULL OR movie_id IS NULL OR tag IS NULL
                        OR trim(tag) = '') AS n_rejected FROM movie_tags
UNION ALL
SELECT 'movie_links', count(*),
       count(*) FILTER (WHERE movie_id IS NULL OR imdb_id IS NULL
                        OR NOT regexp_full_match(imdb_id, '[0-9]+')) FROM movie_links
UNION ALL
SELECT 'genome_scores', count(*),
       count(*) FILTER (WHERE movie_id IS NULL OR tag_id IS NULL OR relevance IS NULL
                        OR relevance < 0 OR relevance > 1) FROM genome_scores
UNION ALL
SELECT 'genome_tags', count(*), count(*) FILTER (WHERE tag_id IS NULL OR tag IS NULL)
FROM genome_tags
"""


# ---------------------------------------------------------------- breakdowns

def monthly_rating_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings, users, movies and mean rating per UTC month of ts."""
    return stats.monthly_volume(_current(spark, tables_dir))


MONTHLY_RATING_VOLUME_SQL = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT strftime(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER), '%Y-%m') AS month,
       count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, avg(rating) AS avg_rating
FROM current GROUP BY 1
"""


def baseline_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of the global-mean and per-movie-mean predictors."""
    return stats.baseline_rmse(_current(spark, tables_dir))


BASELINE_RMSE_SQL = f"""
WITH {CURRENT_RATINGS_CTE},
means AS (SELECT movie_id, avg(rating) AS m FROM current GROUP BY movie_id)
SELECT 'global_mean' AS baseline, count(*) AS n,
       sqrt(avg(power(rating - (SELECT avg(rating) FROM current), 2))) AS rmse FROM current
UNION ALL
SELECT 'movie_mean', count(*), sqrt(avg(power(rating - m, 2)))
FROM current JOIN means USING (movie_id)
"""


def genre_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies, current ratings and mean rating per genre."""
    return stats.genre_stats(read_table(spark, tables_dir, "movies"), _current(spark, tables_dir))


GENRE_STATS_SQL = f"""
WITH {CURRENT_RATINGS_CTE}, {MOVIE_GENRES_CTE}
SELECT g.genre, count(DISTINCT g.movie_id) AS n_movies, count(c.rating) AS n_ratings,
       avg(c.rating) AS avg_rating
FROM movie_genres g LEFT JOIN current c ON c.movie_id = g.movie_id
GROUP BY g.genre
"""


def user_genre_preferences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's count and mean of current ratings per genre."""
    return stats.user_genre_preferences(read_table(spark, tables_dir, "movies"),
                                        _current(spark, tables_dir))


USER_GENRE_PREFERENCES_SQL = f"""
WITH {CURRENT_RATINGS_CTE}, {MOVIE_GENRES_CTE}
SELECT c.user_id, g.genre, count(*) AS n_ratings, avg(c.rating) AS avg_rating
FROM current c JOIN movie_genres g ON g.movie_id = c.movie_id
GROUP BY c.user_id, g.genre
"""


def movies_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies and current ratings per release year parsed from titles."""
    return stats.movies_by_year(read_table(spark, tables_dir, "movies"),
                                _current(spark, tables_dir))


MOVIES_BY_YEAR_SQL = f"""
WITH {CURRENT_RATINGS_CTE},
years AS (SELECT movie_id, {RELEASE_YEAR_SQL} AS year FROM movies)
SELECT y.year, count(DISTINCT y.movie_id) AS n_movies, count(c.rating) AS n_ratings,
       avg(c.rating) AS avg_rating
FROM years y LEFT JOIN current c ON c.movie_id = y.movie_id
GROUP BY y.year
"""


def cold_start_popular(spark: SparkSession, tables_dir: str, k: int = 15,
                       min_ratings: int = 25) -> DataFrame:
    """The best-rated well-supported movies, for users no model can score."""
    return stats.cold_start_popular(_current(spark, tables_dir),
                                    read_table(spark, tables_dir, "movies"), k, min_ratings)


COLD_START_POPULAR_SQL = f"""
WITH {CURRENT_RATINGS_CTE},
s AS (
  SELECT c.movie_id, m.title, count(*) AS n_ratings, avg(c.rating) AS avg_rating
  FROM current c JOIN movies m ON m.movie_id = c.movie_id
  GROUP BY c.movie_id, m.title HAVING count(*) >= 25
)
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, n_ratings DESC, movie_id) AS INTEGER)
       AS position, movie_id, title, n_ratings, avg_rating
FROM s ORDER BY avg_rating DESC, n_ratings DESC, movie_id LIMIT 15
"""


def persist_item_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write per-movie statistics with titles to a table and read it back."""
    table = stats.catalogue_stats(_current(spark, tables_dir), read_table(spark, tables_dir, "movies"))
    return materialize(spark, table, "item_stats")


PERSIST_ITEM_STATS_SQL = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT m.movie_id, m.title, count(c.rating) AS n_ratings, avg(c.rating) AS avg_rating
FROM movies m LEFT JOIN current c ON c.movie_id = m.movie_id
GROUP BY m.movie_id, m.title
"""


def top_movies_by_genre(spark: SparkSession, tables_dir: str, k: int = 10,
                        min_ratings: int = 25) -> DataFrame:
    """Each genre's best-rated catalogue movies with enough current ratings."""
    return stats.top_movies_by_genre(read_table(spark, tables_dir, "movies"),
                                     _current(spark, tables_dir), k, min_ratings)


TOP_MOVIES_BY_GENRE_SQL = f"""
WITH {CURRENT_RATINGS_CTE}, {MOVIE_GENRES_CTE},
s AS (
  SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM current
  GROUP BY movie_id HAVING count(*) >= 25
),
ranked AS (
  SELECT g.genre, g.movie_id, m.title, s.n_ratings, s.avg_rating,
         row_number() OVER (PARTITION BY g.genre
                            ORDER BY s.avg_rating DESC, s.n_ratings DESC, g.movie_id) AS rn
  FROM movie_genres g JOIN movies m ON m.movie_id = g.movie_id JOIN s ON s.movie_id = g.movie_id
)
SELECT genre, CAST(rn AS INTEGER) AS position, movie_id, title, n_ratings, avg_rating
FROM ranked WHERE rn <= 10
"""
