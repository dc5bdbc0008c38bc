"""Merging rows into a table in place. All rows are made up for the tests."""

import glob

from pyspark.sql import functions as F

from cinerank.operators.quality import side_table_counts
from cinerank.plans.ingest import correct_catalogue, merge_profile_ratings
from cinerank.sources.merged_tables import MergedTable
from cinerank.sources.tables import load_current_ratings, read_table


def files(table):
    return {p: open(p, "rb").read() for p in glob.glob(f"{table.path}/bucket=*/*.parquet")}


def test_a_second_merge_changes_nothing(spark, sf001):
    table = MergedTable(spark, "merge_test", load_current_ratings(spark, sf001), ["user_id", "movie_id"])
    profiles = read_table(spark, sf001, "new_profiles")
    expected = sorted(map(tuple, merge_profile_ratings(table.read(), profiles).collect()))
    assert table.merge(profiles, merge_profile_ratings)
    assert sorted(map(tuple, table.read().collect())) == expected
    before = files(table)
    assert table.merge(profiles, merge_profile_ratings) == []
    assert files(table) == before


def test_only_altered_buckets_are_rewritten(spark):
    rows = [(i, f"Film {i}", None, False) for i in range(200)]
    table = MergedTable(spark, "merge_test", spark.createDataFrame(
        rows, "movie_id long, title string, genres string, changed boolean"), ["movie_id"])
    before = files(table)
    corrections = spark.createDataFrame([(7, "p", 1, "Old", None), (7, "p", 2, "New", None), (8, "p", 3, "Film 8", None)],
                                        "movie_id long, path string, line_no long, title string, genres_field string")
    altered = table.merge(corrections, correct_catalogue)
    bucket = table.rows().where("movie_id = 7").first().bucket
    assert altered == [bucket]
    after = files(table)
    assert {p for p in before if f"bucket={bucket}/" not in p} == {p for p in after if f"bucket={bucket}/" not in p}
    assert {(r.movie_id, r.title) for r in table.read().where("changed").collect()} == {(7, "New")}
    assert table.read().count() == 200 and table.merge(corrections, correct_catalogue) == []
    added = corrections.where("movie_id = 8").withColumn("movie_id", F.lit(999).cast("long"))
    assert len(table.merge(added, correct_catalogue)) == 1 and table.read().count() == 201


def test_an_empty_table_takes_rows(spark):
    empty = spark.createDataFrame([], "movie_id long, title string, genres string, changed boolean")
    table = MergedTable(spark, "merge_test", empty, ["movie_id"])
    assert table.read().count() == 0
    table.merge(spark.createDataFrame([(1, "p", 1, "A", "War")],
                                      "movie_id long, path string, line_no long, title string, genres_field string"),
                correct_catalogue)
    assert [tuple(r) for r in table.read().collect()] == [(1, "A", "War", True)]


def test_an_id_that_ends_in_a_line_break_is_rejected(spark, sf001):
    links = spark.createDataFrame([(1, "1234567\n", 1), (2, "1234567", 1)], "movie_id long, imdb_id string, tmdb_id long")
    tables = [read_table(spark, sf001, n) for n in ("movie_tags", "genome_scores", "genome_tags")]
    counts = side_table_counts(tables[0], links, *tables[1:]).where("table_name = 'movie_links'").first()
    assert (counts.n_rows, counts.n_rejected) == (2, 1)
