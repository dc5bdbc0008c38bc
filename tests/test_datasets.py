"""Dataset folders, releases, duplicate films and movies liked together. All rows are made up for the tests."""

import datetime
import glob
import random

import pytest
from pyspark.sql import functions as F

from cinerank.operators import components, duplicates
from cinerank.operators.anonymous import anonymous_ids
from cinerank.plans import datasets
from cinerank.sources import csv_lines
from tests.conftest import sf
from tests.oracle import assert_same

TITLES = ['Plain (1999)', ' Spaced  (2001) ', 'Comma, The (1980)', 'Quote "x" (1970)', 'Two\nlines (1960)',
          'Carriage\r\nreturn', '', '映画 é', 'Back\\slash "', '"', "#1"]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    got = {r.id: r.component_id for r in components.connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 101: 100}
    assert components.connected_components(links.limit(0)).count() == 0


def write_csv(spark, folder, name, header, rows):
    lines = rows.select(csv_lines.csv_record(*map(F.col, rows.columns)).alias("line"))
    spark.createDataFrame([(header,)], "line string").unionByName(lines).coalesce(1).write.text(f"{folder}/{name}")


def test_folder_is_loaded_with_exact_titles(spark, tmp_path):
    folder = str(tmp_path)
    movies = spark.createDataFrame([(i, t, "Drama|War") for i, t in enumerate(TITLES)],
                                   "movie_id long, title string, genres string")
    write_csv(spark, folder, "movies.csv", "movieId,title,genres", movies)
    ratings = [(u, m, 0.5 * (m % 10 + 1), 10 * u) for u in range(30) for m in range(len(TITLES) + 1)]
    bad = [(1, None, 3.0, 5), (1, 2, 7.0, 5), (None, 2, 1.0, 5)]
    write_csv(spark, folder, "ratings.csv", "userId,movieId,rating,timestamp", spark.createDataFrame(
        ratings + bad + ratings[:3], "user_id long, movie_id long, rating double, ts long"))
    got = datasets.load_dataset_files(spark, folder)
    want = [(*r, TITLES[r[1]] if r[1] < len(TITLES) else None) for r in ratings + ratings[:3]]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_ratings_of_one_movie_can_be_split_where_titles_are_joined(spark, tmp_path, capsys):
    """Spark splits a join's large partitions only where each side is shuffled for the join itself."""
    folder = str(tmp_path)
    write_csv(spark, folder, "movies.csv", "movieId,title,genres", spark.createDataFrame(
        [(1, "A (2001)", "Drama")], "movie_id long, title string, genres string"))
    write_csv(spark, folder, "ratings.csv", "userId,movieId,rating,timestamp", spark.range(9).selectExpr(
        "id", "1 AS movie_id", "4.5D AS rating", "7 AS ts"))
    datasets.load_dataset_files(spark, folder).explain()
    assert "Aggregate" not in capsys.readouterr().out


def test_large_file_is_read_by_several_tasks(spark, tmp_path):
    rows = spark.range(20_000).selectExpr("id", "1 AS movie_id", "4.5D AS rating", "7 AS ts")
    write_csv(spark, str(tmp_path), "ratings.csv", "userId,movieId,rating,timestamp", rows)
    file, = glob.glob(f"{tmp_path}/ratings.csv/part-*")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40000")
    try:
        lines = csv_lines.read_large_file(spark, file)
        assert lines.select(F.spark_partition_id()).distinct().count() > 4
        assert csv_lines.parse_ratings(lines, keys=()).where("reason is null").count() == 20_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_broken_catalogue_records_are_set_aside(spark, tmp_path):
    (tmp_path / "movies.csv").write_text(
        '﻿movieId,title,genres\n1,"A, ""b""\nc",War\nx,Bad id,War\n2,Short\n3,Long,War,more\nmovieId,title,genres\n4,,\n')
    got = csv_lines.read_movie_records(spark, str(tmp_path / "movies.csv")).collect()
    assert [(r.movie_id, r.title, r.genres) for r in got if r.reason is None] == [(1, 'A, "b"\nc', "War"), (4, "", None)]
    assert {(r.record, r.reason) for r in got if r.reason} == {
        ("x,Bad id,War", "bad_number"), ("2,Short", "field_count"), ("3,Long,War,more", "field_count")}


def made_films(spark):
    movies = [(1, "A Film (1990)"), (2, " a  FILM (1990)"), (3, "Other (1991)"), (4, "Third"), (5, "Third"),
              (6, "Été (1992)"), (7, "ÉTÉ (1992)"), (8, "No year (19901)")]
    movies += [(100 + i, "Common (2000)") for i in range(3000)]
    links = [(2, "1234567"), (3, "1234567"), (4, "123456"), (5, "123456"), (8, "1234567\n"), (999999, "1234567")]
    return (spark.createDataFrame(movies, "movie_id long, title string"),
            spark.createDataFrame(links, "movie_id long, imdb_id string"))


def test_films_are_joined_by_chains_of_keys(spark):
    movies, links = made_films(spark)
    got = {r.movie_id: r.canonical_id for r in duplicates.canonical_ids(movies, links).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8} | {100 + i: 100 for i in range(3000)}


def test_merged_ratings_keep_a_users_latest_row_of_a_film(spark):
    movies, links = made_films(spark)
    late = datetime.datetime(2020, 1, 1)
    raw = spark.createDataFrame([(1, 1, 2.0, 5, late), (1, 3, 4.0, 6, late), (1, 2, 9.0, 7, late), (2, 4, 1.0, 1, late),
                                 (2, 5, 1.5, 1, late), (3, 77, 1.0, 1, late)],
                                "user_id long, movie_id long, rating double, ts long, logged_at timestamp")
    got = duplicates.merged_ratings(raw, duplicates.canonical_ids(movies, links)).collect()
    assert sorted((r.user_id, r.movie_id, r.rating) for r in got) == [(1, 1, 4.0), (2, 4, 1.0), (2, 5, 1.5)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duplicate_films_match_sql(spark, scale):
    assert_same(datasets.merge_duplicate_movies(spark, sf(scale)), sf(scale), datasets.MERGE_DUPLICATE_MOVIES_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_release_matches_sql(spark, scale):
    assert_same(datasets.publish_dataset_release(spark, sf(scale)), sf(scale), datasets.PUBLISH_DATASET_RELEASE_SQL)


def test_release_reads_back(spark, sf001, tmp_path):
    release, people = str(tmp_path / "release"), str(tmp_path / "people")
    files = datasets.publish_release(spark, sf001, release, people, salt="s")
    lines = {}
    for name in files:
        parts = [open(p, newline="").read() for p in sorted(glob.glob(f"{release}/{name}/part-*"))]
        lines[name] = "".join(parts).split("\n")
    assert lines["ratings.csv"][0] == "userId,movieId,rating,timestamp"
    assert sum(line.startswith("userId") for line in lines["ratings.csv"]) == 1
    keys = [tuple(map(int, line.split(",")[:2])) for line in lines["ratings.csv"][1:-1]]
    assert keys == sorted(keys) and len(keys) == files["ratings.csv"].count()
    ids = {user for user, _ in keys}
    assert ids == set(range(1, len(ids) + 1))
    back = datasets.load_dataset_files(spark, release)
    mapping = spark.read.parquet(people)
    assert mapping.count() == len(ids)
    titles = spark.read.parquet(f"{sf001}/movies.parquet").select("movie_id", F.col("title").alias("want"))
    assert back.join(titles, "movie_id").where("title = want").count() == len(keys)
    tag_users = {int(line.split(",")[0]) for line in lines["tags.csv"][1:-1] if line.split(",")[0].isdigit()}
    assert tag_users <= ids


def test_anonymous_ids_are_dense_and_stable(spark):
    rows = spark.range(5000).select((F.col("id") * 7 % 3000).alias("user_id"))
    ids = {r.user_id: r.anonymous_id for r in anonymous_ids(rows, "user_id", "a").collect()}
    assert sorted(ids.values()) == list(range(1, len(ids) + 1))
    assert ids == {r.user_id: r.anonymous_id for r in anonymous_ids(rows.repartition(3), "user_id", "a").collect()}
    assert ids != {r.user_id: r.anonymous_id for r in anonymous_ids(rows, "user_id", "b").collect()}
