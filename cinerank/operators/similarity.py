"""Movie-to-movie similarity over tag-genome relevance profiles.

A profile is a dense vector over the genome's tag vocabulary, which is
bounded (hundreds of tags) and does not grow with the catalogue. Profiles are
L2-normalised so a dot product is a cosine, and neighbours come from the
blocked top-k engine: no movie x movie pair is ever emitted as a row.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank._shipping import ship_with_tasks
from cinerank.operators.tags import genome_cells
from cinerank.operators.topk import top_k_dot
from cinerank.session import cut_lineage

ship_with_tasks(__name__)

BLOCK_PROFILES = 10_000  # that a task compares with as many others


def genome_profiles(scores: DataFrame) -> tuple[DataFrame, int]:
    """(movie_id, features) unit vectors over all tag ids, and the vocabulary size.

    Missing cells count 0, repeated cells take their highest value, and
    all-zero profiles are dropped (they have no direction, so no neighbours).
    """
    cells = genome_cells(scores)
    vocab = (cells.select("tag_id").distinct()
             .withColumn("idx", (F.row_number().over(Window.orderBy("tag_id")) - 1).cast("int")))
    n_tags = vocab.count()
    indexed = cells.join(vocab, "tag_id")
    per_movie = indexed.groupBy("movie_id").agg(
        F.map_from_entries(F.collect_list(F.struct("idx", "relevance"))).alias("cells"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(n_tags - 1)),
                        lambda i: F.coalesce(F.col("cells")[i], F.lit(0.0)))
    vectors = per_movie.select("movie_id", dense.alias("v"))
    norm = F.sqrt(F.aggregate(F.col("v"), F.lit(0.0), lambda acc, x: acc + x * x))
    unit = vectors.select("movie_id", norm.alias("norm"), "v").where(F.col("norm") > 0).select(
        "movie_id", F.transform("v", lambda x: x / F.col("norm")).alias("features"))
    return unit, n_tags


def similar_movies(profiles: DataFrame, k: int = 10, **blocks) -> DataFrame:
    """movie_id, position, neighbour_id, similarity: each movie's k most similar others."""
    items = profiles.select("movie_id", "features")
    users = profiles.select(F.col("movie_id").alias("user_id"), "features")
    itself = profiles.select(F.col("movie_id").alias("user_id"), "movie_id")
    lists = top_k_dot(users, items, k, itself, **blocks)
    return lists.select(F.col("user_id").alias("movie_id"), "position",
                        F.col("movie_id").alias("neighbour_id"),
                        F.least(F.col("prediction"), F.lit(1.0)).alias("similarity"))


def _projector(n_in: int, n_out: int, seed: int):
    matrix = np.random.default_rng(seed).standard_normal((n_in, n_out))

    def project(batches):
        for pdf in batches:
            if pdf.empty:
                yield pd.DataFrame({"movie_id": [], "features": []})
                continue
            v = np.stack(pdf["features"].to_numpy()).astype(np.float64)
            p = v @ matrix
            p /= np.maximum(np.linalg.norm(p, axis=1, keepdims=True), 1e-300)
            yield pd.DataFrame({"movie_id": pdf["movie_id"].to_numpy(), "features": list(p)})
    return project


def _block_similarities(key, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """Cosines of the pairs between two blocks, added up in the order of the tags as ``dot`` does."""
    if left.empty or right.empty:
        return pd.DataFrame({"movie_id": [], "neighbour_id": [], "similarity": []})
    ids = right["near_id"].to_numpy()
    order = np.argsort(ids)
    near = np.concatenate(left["near"].to_numpy())
    rows = np.repeat(np.arange(len(left)), left["near"].map(len))
    cols = order[np.searchsorted(ids, near, sorter=order)]
    a, b = (np.stack(side.to_numpy()).T.copy() for side in (left["features"], right["near_features"]))
    total = np.zeros(len(rows))
    for x, y in zip(a, b):
        total += x[rows] * y[cols]
    return pd.DataFrame({"movie_id": left["movie_id"].to_numpy()[rows], "neighbour_id": near,
                         "similarity": np.minimum(total, 1.0)})


def pair_similarities(pairs: DataFrame, profiles: DataFrame, n_blocks: int) -> DataFrame:
    """movie_id, neighbour_id, similarity of each of ``pairs``, whose movies all have a profile.

    Profiles are long and a movie is in many pairs, so a profile is sent once to each
    block of movies that it is compared with, not once per pair.
    """
    def block(column: str):
        return F.pmod(F.xxhash64(column), F.lit(n_blocks))

    every = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)).cast("array<long>"))
    near = pairs.groupBy("movie_id", block("neighbour_id").alias("other")).agg(F.collect_list("neighbour_id").alias("near"))
    left = near.join(profiles, "movie_id").select(block("movie_id").alias("own"), "other", "movie_id", "features", "near")
    right = profiles.select(every.alias("own"), block("movie_id").alias("other"), F.col("movie_id").alias("near_id"),
                            F.col("features").alias("near_features"))
    return left.groupBy("own", "other").cogroup(right.groupBy("own", "other")).applyInPandas(
        _block_similarities, "movie_id long, neighbour_id long, similarity double")


def approx_similar_movies(profiles: DataFrame, n_dims: int, k: int = 10, sketch_dims: int = 32,
                          oversample: int = 8, seed: int = 7, **blocks) -> DataFrame:
    """Approximate neighbours: shortlist in a random projection, then rank exactly.

    Profiles are projected to ``sketch_dims`` Gaussian random directions
    (Johnson-Lindenstrauss), which preserves cosines approximately at a
    fraction of the cost; each movie's ``k * oversample`` best sketch matches
    are then re-scored with the full profiles and the best k kept. Cost drops
    by about n_dims / sketch_dims for the all-movies search, and the exact
    re-score touches only the shortlist.
    """
    profiles = cut_lineage(profiles)
    sketches = profiles.select("movie_id", "features").mapInPandas(
        _projector(n_dims, sketch_dims, seed), "movie_id long, features array<double>")
    shortlist = similar_movies(sketches, k * oversample, **blocks).select(
        "movie_id", "neighbour_id")
    exact = pair_similarities(shortlist, profiles, max(1, math.ceil(profiles.count() / BLOCK_PROFILES)))
    w = Window.partitionBy("movie_id").orderBy(F.col("similarity").desc(), F.col("neighbour_id"))
    ranked = exact.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("position") <= k).select("movie_id", "position", "neighbour_id",
                                                       "similarity")
