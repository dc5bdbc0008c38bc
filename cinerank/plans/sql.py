"""SQL building blocks for the reference statements kept beside each job.

The statements restate a job's result in plain SQL over the input tables so
tests can compare the Spark plan with an independent engine.
"""

from cinerank.functions.ratings import HALF_STARS
from cinerank.functions.text import GENRES

HALF_STAR_LIST = ", ".join(str(x) for x in HALF_STARS)

# Common table expression: one current rating per (user_id, movie_id).
CURRENT_RATINGS_CTE = f"""
current AS (
  SELECT user_id, movie_id, rating, ts, logged_at FROM (
    SELECT user_id, movie_id, rating, ts, logged_at,
           row_number() OVER (PARTITION BY user_id, movie_id
                              ORDER BY ts DESC, logged_at DESC, rating DESC) AS rn
    FROM movie_ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IN ({HALF_STAR_LIST})
  ) WHERE rn = 1
)"""

_GENRE_CASE = " ".join(f"WHEN '{g.lower().replace(chr(39), chr(39) * 2)}' THEN "
                       f"'{g.replace(chr(39), chr(39) * 2)}'" for g in GENRES)

# Common table expression: distinct canonical genres of each catalogue movie.
MOVIE_GENRES_CTE = f"""
genre_entries AS (
  SELECT movie_id,
         unnest(CASE WHEN genres IS NULL THEN ['(no genres listed)']
                     ELSE list_filter(list_transform(string_split(genres, '|'), lambda g: trim(g)),
                                      lambda g: g <> '') END) AS entry
  FROM movies
),
movie_genres AS (
  SELECT DISTINCT movie_id, CASE lower(entry) {_GENRE_CASE} ELSE lower(entry) END AS genre
  FROM genre_entries
)"""

# Expression: the release year of a title column named title.
RELEASE_YEAR_SQL = (r"CAST(NULLIF(regexp_extract(regexp_replace(title, '\s+$', ''), "
                    r"'\((\d{4})\)$', 1), '') AS INTEGER)")
