"""Mergeable sketches: distinct counts, quantiles and heavy hitters.

Each sketch is built per partition and merged in a final aggregate, so a
movie holding a large share of all rows costs one small sketch per task
rather than a hot shuffle partition.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank._shipping import ship_with_tasks

ship_with_tasks(__name__)


def distinct_raters(rows: DataFrame, lg_k: int = 12) -> DataFrame:
    """movie_id, approx_raters from an HLL sketch per movie.

    lg_k = 12 gives a relative standard error of about 1.6%, and the sketch
    keeps exact coupon lists while a movie has few raters.
    """
    return rows.groupBy("movie_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("user_id"), lg_k)).cast("bigint")
        .alias("approx_raters"))


def rating_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """movie_id, n_ratings, median, p90 from Greenwald-Khanna summaries per movie.

    The rank error is at most n / accuracy; below ``accuracy`` ratings the
    summary holds every value and the answer is exact: the value at rank
    ceil(q * n), as SQL's discrete quantile gives.
    """
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return current.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"),
                                           q.alias("_q")).select(
        "movie_id", "n_ratings", F.col("_q")[0].alias("median"), F.col("_q")[1].alias("p90"))


def _misra_gries(counters: dict, capacity: int) -> dict:
    """Shrink a counter map to at most ``capacity`` entries, Misra-Gries style."""
    if len(counters) <= capacity:
        return counters
    values = sorted(counters.values(), reverse=True)
    cut = values[capacity]
    return {key: c - cut for key, c in counters.items() if c > cut}


def _summaries(capacity: int):
    def run(batches):
        counters: dict = {}
        seen = 0
        for pdf in batches:
            seen += len(pdf)
            for key, c in pdf["movie_id"].value_counts().items():
                counters[key] = counters.get(key, 0) + int(c)
            counters = _misra_gries(counters, capacity)
        yield pd.DataFrame({"movie_id": list(counters.keys()),
                            "approx_count": list(counters.values()),
                            "n_rows": [seen] * len(counters)})
    return run


def heavy_hitters(ids: DataFrame, k: int = 100, capacity: int = 2000) -> DataFrame:
    """movie_id, approx_count: the k most frequent ids in one pass over ``ids``.

    Each task keeps a Misra-Gries summary of at most ``capacity`` counters
    (memory and shuffle bounded per task); summaries are merged by adding
    counts. A count is underestimated by at most N / (capacity + 1), where N
    is the number of rows, and every id more frequent than that is kept.
    """
    summaries = ids.select("movie_id").mapInPandas(
        _summaries(capacity), "movie_id long, approx_count long, n_rows long")
    merged = summaries.groupBy("movie_id").agg(F.sum("approx_count").alias("approx_count"))
    return merged.orderBy(F.col("approx_count").desc(), F.col("movie_id").asc()).limit(k)
