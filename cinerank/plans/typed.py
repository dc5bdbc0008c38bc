"""Ratings that people typed in by film title."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.ratings import is_half_star
from cinerank.operators.recommend import support_counts
from cinerank.operators.titles import match_titles
from cinerank.plans.sql import CURRENT_RATINGS_CTE
from cinerank.session import cut_lineage, output_dir
from cinerank.sources.sinks import write_table
from cinerank.sources.tables import load_current_ratings, read_table


def import_ratings_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The movie that each typed rating means, despite typing errors, missing years and moved articles.

    Entries with a movie and a half-star rating are written as a table of ratings, all
    others as a quarantine table with the reason. Every entry comes back, with a null
    movie_id if no title fits.
    """
    typed = read_table(spark, tables_dir, "typed_ratings")
    found = match_titles(typed, read_table(spark, tables_dir, "movies"),
                         support_counts(load_current_ratings(spark, tables_dir)))
    reason = (F.when(F.col("title").isNull(), "no_title").when(F.col("movie_id").isNull(), "unknown_title")
              .when(~F.coalesce(is_half_star(F.col("rating")), F.lit(False)), "bad_rating"))
    entries = cut_lineage(typed.join(found, "title", "left").withColumn("reason", reason))
    write_table(entries.where("reason is null").select("entry_id", "user_id", "movie_id", "rating", "entered_at"),
                output_dir(spark, "typed_ratings"))
    write_table(entries.where("reason is not null").select(*typed.columns, "reason"),
                output_dir(spark, "typed_quarantine"))
    return entries.select("entry_id", "user_id", "movie_id", "edits", "rating")


def _short_form_sql(table: str, columns: str) -> str:
    # DuckDB counts edits in bytes, so letters of several bytes become capitals, which no short form has.
    cut = r"regexp_replace(regexp_replace(title, '^\s+|\s+$', '', 'g'), '\([0-9]{4}\)$', '')"
    words = rf"string_split(trim(regexp_replace(lower(strip_accents({cut})), '[^\p{{L}}\p{{N}}]+', ' ', 'g')), ' ')"
    return rf"""
  SELECT {columns}, year, translate(array_to_string(CASE
           WHEN words[1] IN ('the', 'a', 'an') THEN words[2:]
           WHEN words[-1] IN ('the', 'a', 'an') THEN words[:-2] ELSE words END, ''), 'łø海星光川夜', 'LOABCDE') AS form
  FROM (SELECT {columns}, {words} AS words,
               nullif(regexp_extract(title, '\(([0-9]{{4}})\)\s*$', 1), '') AS year FROM {table})"""


IMPORT_RATINGS_BY_TITLE_SQL = f"""
WITH {CURRENT_RATINGS_CTE},
support AS (SELECT movie_id, count(*) AS n FROM current GROUP BY movie_id),
typed AS ({_short_form_sql("(SELECT DISTINCT title FROM typed_ratings WHERE title IS NOT NULL)", "title")}),
films AS ({_short_form_sql("movies", "movie_id")}),
fits AS (
  SELECT t.title, f.movie_id, levenshtein(t.form, f.form) AS edits
  FROM typed t JOIN films f
    ON abs(length(t.form) - length(f.form)) <= 2 AND (t.year = f.year OR t.year IS NULL OR f.year IS NULL)
  WHERE t.form <> '' AND f.form <> ''
    AND levenshtein(t.form, f.form) <= least(2, length(t.form) // 5)
),
best AS (
  SELECT title, movie_id, edits FROM fits LEFT JOIN support USING (movie_id)
  QUALIFY row_number() OVER (PARTITION BY title ORDER BY edits, coalesce(n, 0) DESC, movie_id) = 1
)
SELECT entry_id, user_id, movie_id, CAST(edits AS INTEGER) AS edits, rating
FROM typed_ratings LEFT JOIN best USING (title)
"""
