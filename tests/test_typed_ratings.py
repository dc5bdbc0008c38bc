"""Titles typed from memory. All titles are made up for the tests."""

import random

from pyspark.sql import functions as F

from cinerank.operators import titles
from cinerank.plans import typed
from tests.conftest import sf
from tests.oracle import assert_same


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_short_forms():
    assert titles.short_form(" The Été, 2 (1990) ") == ("ete2", "1990")
    assert titles.short_form("Eté 2, A") == ("ete2", None)
    assert titles.short_form("The A (1990) x") == ("a1990x", None)
    assert titles.short_form("An") == ("", None)
    assert titles.short_form("(1990)") == ("", "1990")
    assert titles.short_form(None) == (None, None)


def test_alike_forms_equal_brute_force(spark):
    draw = random.Random(5)
    known = {"".join(draw.choices("abø", k=draw.randint(1, 14))) for _ in range(400)}
    made = set(draw.sample(sorted(known), 100))
    for form in sorted(known):
        signs = list(form)
        for _ in range(draw.randint(1, 3)):
            place = draw.randrange(len(signs) + 1)
            signs[place:place + draw.randint(0, 1)] = draw.choices("abø", k=draw.randint(0, 1))
        made.add("".join(signs) or "a")
    rows = [spark.createDataFrame([(x,) for x in sorted(s)], "form string") for s in (made, known)]
    got = {tuple(r) for r in titles.alike_forms(*rows).collect()}
    want = {(t, k, edit_distance(t, k)) for t in made for k in known}
    assert got == {(t, k, e) for t, k, e in want if e <= min(2, len(t) // 5)}


def test_best_movie_by_edits_year_support_and_id(spark):
    movies = spark.createDataFrame(
        [(1, "Long Night, The (1990)"), (2, "Long Night (1991)"), (3, "The long night"), (4, "Long Nights (1990)"),
         (5, "Up"), (6, "Same Name"), (7, "Same Name"), (8, None), (9, "!!!")], "movie_id long, title string")
    support = spark.createDataFrame([(2, 50), (3, 10), (4, 99)], "movie_id long, n_ratings long")
    entered = ["long night (1990)", "Lnog Night", "LONG NIGHT (1991)", "long nights", "Uo", "up (2001)", "a same-name",
               "Nothing like it", "", "!!!", None]
    got = {r.title: (r.movie_id, r.edits) for r in titles.match_titles(
        spark.createDataFrame([(t,) for t in entered], "title string"), movies, support).collect()}
    assert got == {"long night (1990)": (3, 0), "LONG NIGHT (1991)": (2, 0), "long nights": (4, 0), "up (2001)": (5, 0),
                   "a same-name": (6, 0)}
    assert titles.match_titles(movies.limit(0), movies, support).count() == 0
    assert titles.match_titles(movies, movies.limit(0), support).count() == 0


def test_typed_ratings_equal_sql(spark):
    for folder in ("sf0.01", "odd"):
        found = typed.import_ratings_by_title(spark, sf(folder))
        assert_same(found, sf(folder), typed.IMPORT_RATINGS_BY_TITLE_SQL)
        assert found.where(F.col("movie_id").isNotNull()).count() > found.count() / 2
