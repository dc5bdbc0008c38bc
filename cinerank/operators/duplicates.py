"""Films that the catalogue holds under several movie ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.text import is_ascii, normal_ascii_tag, normal_tag
from cinerank.operators.components import connected_components
from cinerank.operators.current import latest_per_pair, valid_ratings


def film_keys(movies: DataFrame, links: DataFrame) -> DataFrame:
    """movie_id, key: what two rows of one film share, a title with its year or an IMDb id.

    Titles count in Unicode NFC, lower case and with single spaces. Plain-ASCII titles
    are brought to that form with built-in expressions, only others need Python.
    """
    title = F.col("title")
    plain = movies.where(is_ascii(title)).select("movie_id", normal_ascii_tag(title).alias("key"))
    other = movies.where(~is_ascii(title)).select("movie_id", normal_tag(title).alias("key"))
    titles = plain.unionByName(other).where(F.col("key").rlike(r"\([0-9]{4}\)\z"))
    ids = links.where(F.col("imdb_id").rlike(r"\A[0-9]{7,8}\z")).join(movies, "movie_id", "left_semi")
    return titles.unionByName(ids.select("movie_id", F.concat(F.lit("imdb "), F.col("imdb_id")).alias("key")))


def canonical_ids(movies: DataFrame, links: DataFrame) -> DataFrame:
    """movie_id, canonical_id: every catalogue movie with the smallest id of its film.

    Every row of a key is linked with the smallest id that has the key, so a key that
    many rows share gives one link a row and no pairs. Chains over several keys join
    rows that share none themselves.
    """
    keys = film_keys(movies, links)
    smallest = keys.groupBy("key").agg(F.min("movie_id").alias("first_id"))
    linked = keys.join(smallest, "key").where("movie_id != first_id").select("movie_id", "first_id")
    found = connected_components(linked).withColumnRenamed("id", "movie_id")
    return movies.select("movie_id").join(found, "movie_id", "left").select(
        "movie_id", F.coalesce("component_id", "movie_id").alias("canonical_id"))


def merged_ratings(raw: DataFrame, canonical: DataFrame) -> DataFrame:
    """Current ratings under canonical ids: a user's latest valid row for any id of a film."""
    rows = valid_ratings(raw).join(canonical, "movie_id").drop("movie_id").withColumnRenamed("canonical_id", "movie_id")
    return latest_per_pair(rows)
