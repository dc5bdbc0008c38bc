"""From the raw ratings log to current ratings.

The log repeats rows and re-rates pairs. A current rating is the one valid row
per (user_id, movie_id) with the greatest ts, then logged_at, then rating.
The choice is a hash-partitioned aggregate on the pair key: pairs are tiny
groups, so even a movie holding a tenth of all rows spreads over every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.ratings import valid_row_filter

PAIR = ["user_id", "movie_id"]
TASK_ROWS = 500_000  # that one task reduces to current ratings


def valid_ratings(raw: DataFrame) -> DataFrame:
    """Rows with both ids and a half-star rating."""
    return raw.where(valid_row_filter(F.col("user_id"), F.col("movie_id"), F.col("rating")))


def latest_per_pair(rows: DataFrame, with_versions: bool = False) -> DataFrame:
    """Keep one row per pair: greatest ts, then logged_at, then rating.

    Few rows repeat a pair, so they are dealt out as they are. Aggregating them before that
    would sort all that a task reads and save next to nothing. The number of tasks follows
    the number of rows, which bounds their memory.
    """
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // TASK_ROWS)
    aggs = [F.max(F.struct("ts", "logged_at", "rating")).alias("_best")]
    if with_versions:
        aggs.append(F.count(F.lit(1)).alias("n_versions"))
    out = rows.repartition(tasks, *PAIR).groupBy(*PAIR).agg(*aggs)
    cols = [*PAIR, "_best.rating", "_best.ts", "_best.logged_at"]
    if with_versions:
        cols.append("n_versions")
    return out.select(*cols)


def current_ratings(raw: DataFrame) -> DataFrame:
    """user_id, movie_id, rating, ts, logged_at: one current rating per pair."""
    return latest_per_pair(valid_ratings(raw))
