"""Quote-aware parsing of raw CSV lines into typed rows plus a quarantine.

Lines arrive as (path, line_no, line) rows, whether read from a landing
folder with ``spark.read.text`` or unpacked from archives. Parsing is pure
column expressions: fields are cut with one regular expression that honours
RFC 4180 quoting (a quoted field may hold commas, and a doubled quote inside
stands for one quote), so it stays inside whole-stage codegen and scales with
the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.ratings import is_half_star
from cinerank.functions.text import NO_GENRES, genre_entries

RATINGS_HEADER = "userId,movieId,rating,timestamp"
MOVIES_HEADER = "movieId,title,genres"

# Possessive repetition: a quoted field of any length is read without recursion.
_FIELD = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*)'
_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def clean_line(line: Column) -> Column:
    """Drop one trailing carriage return and a leading byte-order mark."""
    return F.regexp_replace(F.regexp_replace(line, r"\r\z", ""), "^\ufeff", "")


def split_fields(line: Column) -> Column:
    """The line's fields, still quoted as written. A comma is put before the first, so each has one."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """Remove surrounding quotes and undouble inner quotes; other fields stay as written."""
    quoted = field.rlike(r'(?s)^".*"$') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def csv_record(*fields: Column) -> Column:
    """The fields as one CSV record. A null is an empty field, and quotes surround text that needs them."""
    def written(field: Column) -> Column:
        text = field.cast("string")
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(F.when(text.rlike('[",\\r\\n]'), quoted).otherwise(text), F.lit(""))

    return F.concat_ws(",", *map(written, fields))


def parse_integer(text: Column) -> Column:
    """A base-10 integer with an optional sign, or null (also on overflow)."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def content_lines(lines: DataFrame, header: str) -> DataFrame:
    """Cleaned lines without blanks or header lines: the lines that must parse."""
    cleaned = lines.withColumn("_text", clean_line(F.col("line")))
    return cleaned.where((F.trim(F.col("_text")) != "") & (F.col("_text") != F.lit(header)))


def parse_ratings(lines: DataFrame, keys: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """keys..., user_id, movie_id, rating, ts, reason (null when accepted)."""
    rows = content_lines(lines, RATINGS_HEADER)
    f = split_fields(F.col("_text"))
    fields = [unquote(F.get(f, i)) for i in range(4)]
    user, movie, rating, ts = (parse_integer(fields[0]), parse_integer(fields[1]),
                               parse_decimal(fields[2]), parse_integer(fields[3]))
    reason = (F.when(F.size(f) != 4, F.lit("field_count"))
              .when(F.exists(f, lambda x: unquote(x) == ""), F.lit("missing"))
              .when(user.isNull() | movie.isNull() | rating.isNull() | ts.isNull(),
                    F.lit("bad_number"))
              .when(~is_half_star(rating), F.lit("bad_rating")))
    parsed = rows.select(*keys, reason.alias("reason"), user.alias("user_id"),
                         movie.alias("movie_id"), rating.alias("rating"), ts.alias("ts"))
    ok = F.col("reason").isNull()
    return parsed.select(*keys, *[F.when(ok, F.col(c)).alias(c)
                                  for c in ("user_id", "movie_id", "rating", "ts")], "reason")


def _year(title: Column) -> Column:
    trimmed = F.regexp_replace(title, " +$", "")
    digits = F.regexp_extract(trimmed, r"\((\d{4})\)$", 1)
    return F.when(digits != "", digits.cast("int"))


def parse_movies(lines: DataFrame, keys: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """keys..., movie_id, title, genres (array), year, genres_field (raw), reason."""
    rows = content_lines(lines, MOVIES_HEADER)
    f = split_fields(F.col("_text"))
    movie_id = parse_integer(unquote(F.get(f, 0)))
    title = unquote(F.get(f, 1))
    genres_field = unquote(F.get(f, 2))
    genres = F.filter(genre_entries(genres_field), lambda g: g != F.lit(NO_GENRES))
    reason = (F.when(F.size(f) != 3, F.lit("field_count"))
              .when(movie_id.isNull(), F.lit("bad_number")))
    parsed = rows.select(*keys, reason.alias("reason"), movie_id.alias("movie_id"),
                         title.alias("title"), genres.alias("genres"), _year(title).alias("year"),
                         genres_field.alias("genres_field"))
    ok = F.col("reason").isNull()
    return parsed.select(*keys, *[F.when(ok, F.col(c)).alias(c)
                                  for c in ("movie_id", "title", "genres", "year", "genres_field")],
                         "reason")


def read_landing_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(path, line_no, line) from text files; numbering restarts at 1 in each file.

    Each file is read whole by one task (``wholetext``), which keeps line
    numbers exact; landing files are expected to be many and moderate in
    size rather than few and huge.
    """
    files = spark.read.text(paths, wholetext=True).select(
        F.input_file_name().alias("path"), F.col("value"))
    lines = files.select("path", F.posexplode(F.split(F.col("value"), "\n")).alias("i", "line"))
    return lines.select("path", (F.col("i") + 1).cast("bigint").alias("line_no"), "line")


def read_large_file(spark: SparkSession, path: str) -> DataFrame:
    """The lines of one file as ``line``. Any number of tasks share a large file, so lines have no numbers."""
    return spark.read.text(path, lineSep="\n").select(F.col("value").alias("line"))


def read_movie_records(spark: SparkSession, path: str) -> DataFrame:
    """movie_id, title, record, reason from a catalogue file whose quoted titles may span lines.

    ``record`` is the text of a record that was rejected. Titles come back as written,
    outer spaces and line breaks included.
    """
    names = MOVIES_HEADER.split(",")
    rows = spark.read.csv(path, schema=", ".join(f"{n} string" for n in [*names, "_bad"]), multiLine=True,
                          lineSep="\n", quote='"', escape='"', columnNameOfCorruptRecord="_bad",
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    first = F.regexp_replace(F.coalesce(names[0], F.lit("")), "^\ufeff", "")
    header = (first == names[0]) & F.coalesce(F.col(names[1]) == names[1], F.lit(False))
    movie_id = parse_integer(first)
    reason = F.when(F.col("_bad").isNotNull(), "field_count").when(movie_id.isNull(), "bad_number")
    record = F.when(reason.isNotNull(), F.coalesce("_bad", csv_record(*map(F.col, names))))
    return rows.where(~header).select(
        F.when(reason.isNull(), movie_id).alias("movie_id"),
        F.when(reason.isNull(), F.coalesce(names[1], F.lit(""))).alias("title"),
        F.when(reason.isNull(), F.col(names[2])).alias("genres"), record.alias("record"), reason.alias("reason"))


def write_ordered_csv(table: DataFrame, path: str, columns: dict[str, str], order_by: list[str]) -> str:
    """Write a CSV file as a new folder of parts, which in order of name make up the file.

    ``columns`` maps the names in the header to columns of ``table``. The header stands
    once, at the top of the first part. Rows are sorted over all parts by range, so no
    single task writes them all.
    """
    rows = table.select(F.lit(1).alias("_rank"), *order_by, csv_record(*map(F.col, columns.values())).alias("_line"))
    header = table.sparkSession.createDataFrame([(0, ",".join(columns))], "_rank int, _line string")
    (rows.unionByName(header, allowMissingColumns=True).orderBy("_rank", *order_by).select("_line")
     .write.text(path, lineSep="\n"))
    return path
