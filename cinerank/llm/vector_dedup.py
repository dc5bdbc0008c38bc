"""Near-duplicate embeddings by counting collisions on projections.

Vectors that are close lie close on every one-dimensional projection. In a cell
of vectors, each of many projections is sorted, and for every pair the windows
are counted in which one vector finds the other. Pairs that meet often enough are
verified by their cosine in double precision. Cells come from the signs of a few
more projections, drawn anew as often as a close pair needs to share a cell at
least once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank._shipping import ship_with_tasks
from cinerank.llm.components import local_components
from cinerank.operators.components import connected_components
from cinerank.session import cut_lineage

LEAST_COSINE = 0.95
PROJECTIONS = 32
WINDOW = 2.0  # half a window, in standard deviations of what parts a pair at the least cosine
# Such a pair meets in 95.4% of windows. It meets in fewer than 21 of 32 once in
# ten million times, a pair at right angles in 21 or more once in a thousand.
COLLISIONS = 21
CELL = 512  # vectors that a cell should hold
BLOCK = 1024  # a cell with more is compared block by block
MISSED = 1e-4  # share of pairs at the least cosine that never share a cell


def cell_plan(vectors: int) -> tuple[int, int]:
    """Signs per cell, and how often cells are drawn, for so many vectors."""
    signs = max(0, math.ceil(math.log2(max(1, vectors) / CELL)))
    together = (1 - math.acos(LEAST_COSINE) / math.pi) ** signs
    return signs, 1 if together == 1 else math.ceil(math.log(MISSED) / math.log(1 - together))


def _directions(size: int, number: int, seed: int) -> np.ndarray:
    drawn = np.random.default_rng([seed, size]).standard_normal((size, number))
    return drawn / np.linalg.norm(drawn, axis=0)


def _with_cells(vectors: DataFrame, signs: int, draws: int) -> DataFrame:
    """Add a digest of each usable vector and its cell in every draw; both are null for others."""
    @F.arrow_udf("struct<digest:binary,cells:array<int>>")
    def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = []
            for values in batch:
                vector = np.array(values.as_py() or [], np.float64)  # a null component becomes nan
                if not len(vector) or not np.isfinite(vector).all() or not vector.any():
                    found.append(None)
                    continue
                side = vector @ _cached_directions(len(vector), signs * draws) > 0
                cells = side.reshape(draws, signs) @ (1 << np.arange(signs))
                found.append({"digest": xxhash.xxh3_128_digest(vector.tobytes()), "cells": cells})
            yield pa.array(found, pa.struct([("digest", pa.binary()), ("cells", pa.list_(pa.int32()))]))

    kept: dict = {}

    def _cached_directions(size: int, number: int) -> np.ndarray:
        if size not in kept:
            kept[size] = _directions(size, number, seed=1)
        return kept[size]

    return vectors.withColumn("_place", place("embedding")).select("*", "_place.*").drop("_place")


def _meeting(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Pairs (row of ``own``, row of ``other``) that meet in enough windows."""
    size = own.shape[1]
    axes = _directions(size, PROJECTIONS, seed=2)
    half = WINDOW * math.sqrt((2 - 2 * LEAST_COSINE) / size)
    met = np.zeros((len(own), len(other)), np.uint8)
    for mine, theirs in zip((own @ axes).T, (other @ axes).T):
        order = np.argsort(theirs)
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        low = np.searchsorted(theirs[order], mine - half).astype(np.int32)
        high = np.searchsorted(theirs[order], mine + half, "right").astype(np.int32)
        met += (place >= low[:, None]) & (place < high[:, None])
    return np.argwhere(met >= COLLISIONS)


def _links_in_cell(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Links found in one pair of blocks of a cell: per vector how many others it links
    to, copies counted, and the smallest vector it reaches here.

    A pair counts in the first draw that gives both the same cell, so in one only.
    """
    draw, _, _, left, right = key
    vectors = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
    cells = np.stack(rows["cells"].to_numpy())
    in_left, in_right = (np.flatnonzero(rows["block"].to_numpy() == b) for b in (left, right))
    pairs = _meeting(vectors[in_left], vectors[in_right])
    a, b = in_left[pairs[:, 0]], in_right[pairs[:, 1]]
    if left == right:
        a, b = a[a < b], b[a < b]
    links = np.zeros(len(rows), np.int64)
    all_a, all_b = [np.zeros(0, int)], [np.zeros(0, int)]
    for first in range(0, len(a), 100_000):
        x, y = a[first:first + 100_000], b[first:first + 100_000]
        good = np.einsum("ij,ij->i", vectors[x], vectors[y]) >= LEAST_COSINE
        good &= (cells[x, :draw] != cells[y, :draw]).all(axis=1)
        x, y = x[good], y[good]
        np.add.at(links, x, copies[y])
        np.add.at(links, y, copies[x])
        all_a.append(x)
        all_b.append(y)
    order = np.argsort(ids)  # the smallest index is then the smallest id
    place = np.argsort(order)
    reached = order[local_components(len(ids), place[np.concatenate(all_a)],
                                     place[np.concatenate(all_b)])][place]
    some = links > 0
    return pd.DataFrame({"id": ids[some], "links": links[some], "to": ids[reached][some]})


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Per vector: ``n_links`` (others at a cosine of at least 0.95), ``component_id`` (the
    smallest vec_id reachable, itself included) and ``kept`` (it is that one).

    ``vectors`` has vec_id and embedding. A null, empty or zero vector, and one with a
    null or non-finite component, links with nothing; so do vectors of different
    length. Equal vectors are one class from the start, whose copies are counted.
    """
    signs, draws = cell_plan(vectors.count())
    placed = cut_lineage(_with_cells(vectors.select("vec_id", "embedding"), signs, draws))
    classes = cut_lineage(placed.where("digest is not null").groupBy("digest").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"),
        F.first("embedding").alias("embedding"), F.first("cells").alias("cells")))

    rows = classes.select("id", "copies", "embedding", "cells", F.size("embedding").alias("size"),
                          F.posexplode("cells").alias("draw", "cell"))
    cell = ["draw", "cell", "size"]
    blocks = (rows.groupBy(*cell).count().where("count > 1")
              .select(*cell, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    rows = rows.join(blocks, cell).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    # A block meets itself and every other block of its cell once.
    rows = (rows.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"left": F.least("block", "met"), "right": F.greatest("block", "met")}))
    found = cut_lineage(rows.select(*cell, "left", "right", "block", "id", "copies", "embedding", "cells")
                        .groupBy(*cell, "left", "right")
                        .applyInPandas(_links_in_cell, "id bigint, links bigint, to bigint"))

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("id", "to"))
    classes = (classes.select("digest", "id", "copies").join(links, "id", "left")
               .join(components, "id", "left"))
    component = F.coalesce("component_id", "id", "vec_id")
    return (placed.select("vec_id", "digest").join(classes, "digest", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long")
        .alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept")))


ship_with_tasks(__name__)
