"""Declared schemas and readers for the Parquet tables the jobs consume.

Every table is read with its schema stated up front, so a drifted file fails
at the scan instead of deep inside a job, and Catalyst prunes columns and
pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, D, S, TS = T.LongType(), T.DoubleType(), T.StringType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "movies": _schema(("movie_id", L), ("title", S), ("genres", S)),
    "movie_links": _schema(("movie_id", L), ("imdb_id", S), ("tmdb_id", L)),
    "movie_ratings": _schema(("user_id", L), ("movie_id", L), ("rating", D), ("ts", L),
                             ("logged_at", TS)),
    "movie_tags": _schema(("user_id", L), ("movie_id", L), ("tag", S), ("ts", L)),
    "genome_tags": _schema(("tag_id", L), ("tag", S)),
    "genome_scores": _schema(("movie_id", L), ("tag_id", L), ("relevance", D)),
    "new_profiles": _schema(("user_id", L), ("movie_id", L), ("rating", D),
                            ("submitted_at", TS)),
    "score_requests": _schema(("request_id", L), ("user_id", L), ("movie_id", L),
                              ("requested_at", TS)),
    "typed_ratings": _schema(("entry_id", L), ("user_id", L), ("title", S), ("rating", D),
                             ("entered_at", TS)),
    "csv_lines": _schema(("path", S), ("line_no", L), ("line", S)),
    "export_archives": _schema(("path", S), ("modification_time", TS), ("length", L),
                               ("content", T.BinaryType())),
    "embeddings": _schema(("vec_id", L), ("embedding", T.ArrayType(T.FloatType(), True)),
                          ("label", T.IntegerType())),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Open one named table as a streaming source with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_path(tables_dir, name))


# Session setting naming a maintained current-ratings table (Parquet with
# user_id, movie_id, rating, ts), such as the one ``dedupe_ratings`` writes.
CURRENT_TABLE_CONF = "cinerank.current.table"


def load_current_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """user_id, movie_id, rating, ts: one current rating per pair.

    When the session names a maintained table in ``cinerank.current.table``
    it is read as is, so a fleet of jobs shares one deduplication of the log
    instead of repeating it; otherwise the current ratings are derived from
    ``movie_ratings`` under ``tables_dir``.
    """
    path = spark.conf.get(CURRENT_TABLE_CONF, None)
    if path:
        return spark.read.parquet(path).select("user_id", "movie_id", "rating", "ts")
    from cinerank.operators.current import current_ratings
    raw = read_table(spark, tables_dir, "movie_ratings")
    return current_ratings(raw).select("user_id", "movie_id", "rating", "ts")


class Tables:
    """Lazy accessors for the tables under one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.dir, name)
        raise AttributeError(name)
