"""CSV and archive ingest against a plain-Python parser, plus catalogue refresh."""

import csv
import io
import re
import zipfile

import pytest
from pyspark.sql import functions as F

from cinerank.plans import ingest
from cinerank.sources import archives, csv_lines
from cinerank.sources.tables import read_table
from tests.conftest import sf

HALF = {x / 2 for x in range(1, 11)}
INT = re.compile(r"^[+-]?[0-9]+$")
DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def _clean(line):
    if line.endswith("\r"):
        line = line[:-1]
    if line.startswith("﻿"):
        line = line[1:]
    return line


def _int(text):
    if INT.match(text):
        v = int(text)
        if -2**63 <= v < 2**63:
            return v
    return None


def plain_rating(line):
    text = _clean(line)
    if not text.strip() or text == "userId,movieId,rating,timestamp":
        return "skip"
    f = next(csv.reader([text]))
    if len(f) != 4:
        return (None, None, None, None, "field_count")
    if any(x == "" for x in f):
        return (None, None, None, None, "missing")
    u, m, t = _int(f[0]), _int(f[1]), _int(f[3])
    r = float(f[2]) if DEC.match(f[2]) else None
    if None in (u, m, t, r):
        return (None, None, None, None, "bad_number")
    if r not in HALF:
        return (None, None, None, None, "bad_rating")
    return (u, m, r, t, None)


def plain_movie(line):
    text = _clean(line)
    if not text.strip() or text == "movieId,title,genres":
        return "skip"
    f = next(csv.reader([text]))
    if len(f) != 3:
        return (None, None, None, None, "field_count")
    m = _int(f[0])
    if m is None:
        return (None, None, None, None, "bad_number")
    genres = [g.strip() for g in f[2].split("|") if g.strip() and g.strip() != "(no genres listed)"]
    year = re.search(r"\((\d{4})\)$", f[1].rstrip(" "))
    return (m, f[1], genres, int(year.group(1)) if year else None, None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ratings_lines_match_plain_parser(spark, scale):
    lines = read_table(spark, sf(scale), "csv_lines").where(F.col("path").endswith("/ratings.csv"))
    got = {(r.path, r.line_no): (r.user_id, r.movie_id, r.rating, r.ts, r.reason)
           for r in csv_lines.parse_ratings(lines).collect()}
    want = {}
    for r in lines.collect():
        out = plain_rating(r.line)
        if out != "skip":
            want[(r.path, r.line_no)] = out
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_movie_lines_match_plain_parser(spark, scale):
    lines = read_table(spark, sf(scale), "csv_lines").where(F.col("path").endswith("/movies.csv"))
    got = {(r.path, r.line_no): (r.movie_id, r.title, r.genres, r.year, r.reason)
           for r in csv_lines.parse_movies(lines).collect()}
    want = {}
    for r in lines.collect():
        out = plain_movie(r.line)
        if out != "skip":
            want[(r.path, r.line_no)] = out
    assert got == want


def test_hand_cases(spark):
    rows = [("/a/ratings.csv", 1, "﻿userId,movieId,rating,timestamp\r"),
            ("/a/ratings.csv", 2, "1,10,4.0,946684800\r"),
            ("/a/ratings.csv", 3, "userId,movieId,rating,timestamp"),
            ("/a/ratings.csv", 4, ""),
            ("/a/ratings.csv", 5, "1,10,4.0"),
            ("/a/ratings.csv", 6, "1,,4.0,5"),
            ("/a/ratings.csv", 7, "x,10,4.0,5"),
            ("/a/ratings.csv", 8, "1,10,3.7,5"),
            ("/a/ratings.csv", 9, "+2,-3,.5,7"),
            ("/a/ratings.csv", 10, "1,10,4.0,5,extra")]
    lines = spark.createDataFrame(rows, "path string, line_no long, line string")
    got = {r.line_no: r.reason for r in csv_lines.parse_ratings(lines).collect()}
    assert got == {2: None, 5: "field_count", 6: "missing", 7: "bad_number", 8: "bad_rating",
                   9: None, 10: "field_count"}
    movies = [("/m/movies.csv", 1, 'movieId,title,genres'),
              ("/m/movies.csv", 2, '20,"Lantern, The (2001)",Comedy'),
              ("/m/movies.csv", 3, '30,"Say ""Hi"", Bo (2010)",Comedy| Sci-Fi |'),
              ("/m/movies.csv", 4, '50,Untitled Reel,(no genres listed)'),
              ("/m/movies.csv", 5, 'x,Bad,Drama'),
              ("/m/movies.csv", 6, '60,Two Fields')]
    mdf = spark.createDataFrame(movies, "path string, line_no long, line string")
    got = {r.line_no: (r.movie_id, r.title, r.genres, r.year, r.reason)
           for r in csv_lines.parse_movies(mdf).collect()}
    assert got == {2: (20, "Lantern, The (2001)", ["Comedy"], 2001, None),
                   3: (30, 'Say "Hi", Bo (2010)', ["Comedy", "Sci-Fi"], 2010, None),
                   4: (50, "Untitled Reel", [], None, None),
                   5: (None, None, None, None, "bad_number"),
                   6: (None, None, None, None, "field_count")}


def _zip(files):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in files.items():
            z.writestr(name, text)
    return buf.getvalue()


def test_archives(spark):
    ratings = "userId,movieId,rating,timestamp\n1,10,4.0,5\n2,20,9.0,6\n"
    good = _zip({"e1/ratings.csv": ratings, "e1/README.txt": "hello"})
    copy = _zip({"e2/ratings.csv": ratings})
    # A deliberately cut-off archive, made up for this test.
    broken = good[: len(good) // 2]
    df = spark.createDataFrame([("/x/a.zip", bytearray(good)), ("/x/b.zip", bytearray(copy)),
                                ("/x/c.zip", bytearray(broken))], "path string, content binary")
    lines = archives.archive_lines(df)
    errors = lines.where(F.col("error").isNotNull()).select("path").collect()
    assert [r.path for r in errors] == ["/x/c.zip"]
    parsed = csv_lines.parse_ratings(lines.where(F.col("error").isNull()),
                                     keys=("path", "member", "line_no"))
    ok = sorted((r.path, r.member, r.line_no, r.user_id) for r in
                parsed.where(F.col("reason").isNull()).collect())
    assert ok == [("/x/a.zip", "e1/ratings.csv", 2, 1), ("/x/b.zip", "e2/ratings.csv", 2, 1)]


def test_zipped_exports_job(spark, sf001):
    out = ingest.ingest_zipped_exports(spark, sf001)
    assert out.count() > 0
    assert out.where(F.col("rating").isNull() | F.col("user_id").isNull()).count() == 0


def test_refresh_catalogue(spark, sf001):
    out = {r.movie_id: r for r in ingest.refresh_catalogue(spark, sf001).collect()}
    movies = {r.movie_id: r for r in read_table(spark, sf001, "movies").collect()}
    lines = read_table(spark, sf001, "csv_lines").where(F.col("path").endswith("/movies.csv"))
    latest = {}
    for r in sorted(lines.collect(), key=lambda r: (r.path, r.line_no)):
        parsed = plain_movie(r.line)
        if parsed == "skip" or parsed[4] is not None:
            continue
        f = next(csv.reader([_clean(r.line)]))
        latest[parsed[0]] = (f[1], f[2])
    assert set(out) == set(movies) | set(latest)
    for mid, row in out.items():
        if mid in latest:
            assert (row.title, row.genres) == latest[mid]
            old = movies.get(mid)
            assert row.changed == (old is None or (old.title, old.genres) != latest[mid])
        else:
            assert (row.title, row.genres, row.changed) == (movies[mid].title, movies[mid].genres,
                                                            False)


def test_profile_merge_is_idempotent(spark, sf001):
    from cinerank.operators.current import current_ratings
    current = current_ratings(read_table(spark, sf001, "movie_ratings")).select(
        "user_id", "movie_id", "rating", "ts")
    profiles = read_table(spark, sf001, "new_profiles")
    once = ingest.merge_profile_ratings(current, profiles).checkpoint()
    twice = ingest.merge_profile_ratings(once, profiles)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_landing_files_numbered_per_file(spark, tmp_path):
    a = tmp_path / "drop-1"
    a.mkdir()
    (a / "ratings.csv").write_bytes("﻿userId,movieId,rating,timestamp\r\n1,10,4.0,5\r\n"
                                    "userId,movieId,rating,timestamp\r\n2,20,0.5,6\r\n"
                                    .encode("utf-8"))
    b = tmp_path / "drop-2"
    b.mkdir()
    (b / "movies.csv").write_text('movieId,title,genres\n20,"Lantern, The (2001)",Comedy\n',
                                  encoding="utf-8")
    lines = csv_lines.read_landing_lines(spark, [str(a / "ratings.csv"), str(b / "movies.csv")])
    ratings = csv_lines.parse_ratings(lines.where(F.col("path").endswith("/ratings.csv")))
    got = sorted((r.line_no, r.user_id, r.reason) for r in ratings.collect())
    assert got == [(2, 1, None), (4, 2, None)]
    movies = csv_lines.parse_movies(lines.where(F.col("path").endswith("/movies.csv")))
    assert [(r.line_no, r.title) for r in movies.collect()] == [(2, "Lantern, The (2001)")]


def test_odd_csv_lines(spark):
    from cinerank.sources.csv_lines import parse_movies, parse_ratings
    long_title = "x" * 100_000
    ratings = spark.createDataFrame(
        [("r", 1, ",10,4.0,5"), ("r", 2, "1,10,4.0,5\r\r"), ("r", 3, "1,10,4.0,5\r")],
        "path string, line_no long, line string")
    reasons = {r.line_no: r.reason for r in parse_ratings(ratings).collect()}
    assert reasons[1] == "missing" and reasons[2] is not None and reasons[3] is None
    movies = spark.createDataFrame([("m", 1, f'7,"{long_title}",Drama'), ("m", 2, ",Title (1999),Drama")],
                                   "path string, line_no long, line string")
    rows = {r.line_no: r for r in parse_movies(movies).collect()}
    assert rows[1].title == long_title and rows[2].reason == "bad_number"
