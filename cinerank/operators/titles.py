"""Find the catalogue movie that a title typed from memory means.

Titles are compared in a short form without accents, articles, spaces and year.
Two forms are alike within k edits only if one of k + 1 pieces of the first stands
unchanged in the second, moved by a few places at most. Joining on such pieces finds
every pair within reach and compares few others.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank._shipping import ship_with_tasks

ship_with_tasks(__name__)

MOST_EDITS = 2
LENGTH_PER_EDIT = 5  # a typed form of ten signs may hold two edits
ARTICLES = ("the", "a", "an")
ANY_YEAR, NO_YEAR = "any", "none"


def short_form(title: str | None) -> tuple[str | None, str | None]:
    """A title's letters and digits without accents, case and article, and its year if it ends with one."""
    if title is None:
        return None, None
    title = title.strip()
    year = re.search(r"\(([0-9]{4})\)\Z", title)
    plain = unicodedata.normalize("NFD", title[:year.start()] if year else title)
    plain = "".join(c for c in plain if unicodedata.category(c)[0] != "M").lower()
    words = "".join(c if c.isalnum() else " " for c in plain).split()
    if words and words[0] in ARTICLES:
        words = words[1:]
    elif words and words[-1] in ARTICLES:
        words = words[:-1]
    return "".join(words), year and year[1]


@F.pandas_udf(T.StructType([T.StructField("form", T.StringType()), T.StructField("year", T.StringType())]))
def _short_forms(titles: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([short_form(t) for t in titles], columns=["form", "year"])


def with_short_form(titles: DataFrame) -> DataFrame:
    """Add ``form`` and ``year`` to rows with a ``title``; those without any letter or digit go."""
    found = titles.where(F.col("title").isNotNull()).withColumn("_short", _short_forms("title"))
    return found.select(*titles.columns, "_short.form", "_short.year").where("form != ''")


def _piece(edits: Column, length: Column, part: Column) -> tuple[Column, Column]:
    """Where piece ``part`` of a form of ``length`` begins (from 0), and how long it is."""
    begin = F.floor(part * length / (edits + 1)).cast("int")
    return begin, F.floor((part + 1) * length / (edits + 1)).cast("int") - begin


def _moves(edits: int) -> list[tuple[int, int, int]]:
    """(typed length less the other's, piece, places moved) that so many edits can bring about."""
    reach = range(-edits, edits + 1)
    return [(longer, part, moved) for longer in reach for part in range(edits + 1) for moved in reach
            if abs(moved) + abs(longer - moved) <= edits]


def alike_forms(typed: DataFrame, known: DataFrame) -> DataFrame:
    """typed_form, form, edits: pairs of forms within the edits that the typed one's length allows.

    Both tables have distinct values of ``form``.
    """
    allowed = F.least(F.lit(MOST_EDITS), F.floor(F.length("form") / LENGTH_PER_EDIT)).cast("int")
    levels = range(MOST_EDITS + 1)
    pieces = known.select("form", F.length("form").alias("length"), F.explode(F.array(*[
        F.struct(F.lit(e).alias("allowed"), F.lit(p).alias("part")) for e in levels for p in range(e + 1)])).alias("p"))
    begin, size = _piece(F.col("p.allowed"), F.col("length"), F.col("p.part"))
    pieces = pieces.select("form", "length", "p.*", F.substring("form", begin + 1, size).alias("piece"))

    moves = F.create_map(*[x for e in levels for x in (F.lit(e), F.array(*[
        F.struct(F.lit(d).alias("longer"), F.lit(p).alias("part"), F.lit(m).alias("moved"))
        for d, p, m in _moves(e)]))])
    tried = typed.select(F.col("form").alias("typed_form"), allowed.alias("allowed"),
                         F.explode(moves[allowed]).alias("m"))
    length = F.length("typed_form") - F.col("m.longer")
    begin, size = _piece(F.col("allowed"), length, F.col("m.part"))
    begin = begin + F.col("m.moved")
    tried = (tried.where((begin >= 0) & (begin + size <= F.length("typed_form")))
             .select("typed_form", "allowed", length.alias("length"), "m.part",
                     F.substring("typed_form", begin + 1, size).alias("piece")))
    edits = F.levenshtein("typed_form", "form")
    return (tried.join(pieces, ["allowed", "length", "part", "piece"]).where(edits <= F.col("allowed"))
            .select("typed_form", "form", edits.alias("edits")).distinct())


def match_titles(typed: DataFrame, movies: DataFrame, support: DataFrame) -> DataFrame:
    """title, movie_id, edits: the catalogue movie that each distinct typed title fits best.

    Years must be equal unless one is missing. Fewest edits win, then most ratings
    (``support``: movie_id, n_ratings), then the smallest id. Films of one form and
    year are first cut to the best of them, so a name that very many share stays one row.
    """
    titles = with_short_form(typed.select("title").distinct())
    best = F.max(F.struct("n_ratings", (-F.col("movie_id")).alias("order"))).alias("best")
    films = (with_short_form(movies.select("movie_id", "title"))
             .join(support.select("movie_id", "n_ratings"), "movie_id", "left").fillna(0, ["n_ratings"])
             .withColumn("year", F.explode(F.array(F.lit(ANY_YEAR), F.coalesce("year", F.lit(NO_YEAR)))))
             .groupBy("form", "year").agg(best))
    alike = alike_forms(titles.select("form").distinct(), films.select("form").distinct())
    years = F.when(F.col("year").isNull(), F.array(F.lit(ANY_YEAR))).otherwise(F.array("year", F.lit(NO_YEAR)))
    wanted = titles.select("title", F.col("form").alias("typed_form"), F.explode(years).alias("year"))
    fits = wanted.join(alike, "typed_form").join(films, ["form", "year"])
    first = F.max(F.struct((-F.col("edits")).alias("edits"), "best")).alias("first")
    return fits.groupBy("title").agg(first).select(
        "title", (-F.col("first.best.order")).alias("movie_id"), (-F.col("first.edits")).alias("edits"))
