"""Alternating least squares in which a very popular movie is shared out over all tasks.

Ratings are dealt out into blocks of users once. A user's vector is solved where the user's
ratings are and stays there. What a movie's vector is solved from are sums over its ratings,
so each block adds up its own share and sends one row of sums a movie. No task
ever holds all ratings of a movie, and what is shuffled follows the number of movies and
blocks, not of ratings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank._shipping import ship_with_tasks
from cinerank.session import cut_lineage, release_unused

ship_with_tasks(__name__)

SLICE = 1 << 20  # ratings whose products a task holds at a time
SOLVED = 1 << 16  # equations that a task solves at a time


def rating_sums(rows: np.ndarray, n_rows: int, ratings: np.ndarray, cols: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """One line per row: the sums of y y' (upper triangle) and of r y over its ratings, and their number."""
    rank = vectors.shape[1]
    first, second = np.triu_indices(rank)
    out = np.zeros((len(first) + rank + 1, n_rows))
    for start in range(0, len(rows), SLICE):
        part = slice(start, start + SLICE)
        low = rows[part].min()
        row, y = rows[part] - low, vectors.T.astype(np.float64)[:, cols[part]]
        own = out[:, low:low + row.max() + 1]
        for k, (i, j) in enumerate(zip(first, second)):
            own[k] += np.bincount(row, y[i] * y[j])
        for i in range(rank):
            own[len(first) + i] += np.bincount(row, y[i] * ratings[part])
        own[-1] += np.bincount(row)
    return out.T


def solved(sums: np.ndarray, rank: int, reg: float) -> np.ndarray:
    """The vectors that minimise squared error plus ``reg`` times the number of ratings times squared length."""
    first, second = np.triu_indices(rank)
    out = np.empty((len(sums), rank), dtype=np.float32)
    for start in range(0, len(sums), SOLVED):
        part = sums[start:start + SOLVED]
        square = np.empty((len(part), rank, rank))
        square[:, first, second] = square[:, second, first] = part[:, :len(first)]
        square[:, range(rank), range(rank)] += reg * part[:, -1:]
        out[start:start + SOLVED] = np.linalg.solve(square, part[:, len(first):-1, None])[:, :, 0]
    return out


def _packed(table: DataFrame, blocks: int, key: str) -> RDD:
    """(block, columns): the numbers of ``table`` as arrays, dealt out by ``key``."""
    def pack(batches):
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= SLICE:
                yield from cut(held)
                held, n = [], 0
        if n:
            yield from cut(held)

    def cut(held):
        rows = pa.Table.from_batches(held).combine_chunks()
        block = rows[key].to_numpy() % blocks
        for b in np.unique(block):
            own = rows.filter(pa.array(block == b)).combine_chunks()
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, own.schema) as writer:
                writer.write_table(own)
            yield pa.record_batch([pa.array([b], pa.int32()), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                                  names=["block", "rows"])

    pieces = table.mapInArrow(pack, "block int, rows binary").rdd.map(lambda r: (r[0], bytes(r[1])))
    return pieces.groupByKey(blocks).mapValues(
        lambda found: pa.concat_tables(pa.ipc.open_stream(piece).read_all() for piece in found).combine_chunks())


def _block(rated: pa.Table) -> tuple[np.ndarray, ...]:
    """User ids, movie ids, and for each rating, in order of users, the places of both and its value."""
    users, row = np.unique(rated["user_id"].to_numpy(), return_inverse=True)
    movies, col = np.unique(rated["movie_id"].to_numpy(), return_inverse=True)
    value = rated["rating"].to_numpy()
    order = np.lexsort((value, col, row))
    return users, movies, row[order].astype(np.int32), col[order].astype(np.int32), value[order]


def _in_order(pieces) -> tuple[np.ndarray, np.ndarray]:
    ids, vectors = (np.concatenate(part) for part in zip(*pieces))
    order = np.argsort(ids)
    return ids[order], vectors[order]


def _rows(packed: RDD, session) -> DataFrame:
    """id, features of packed vectors."""
    def unpack(batches):
        for batch in batches:
            for ids, vectors, rank in zip(*(c.to_pylist() for c in batch.columns)):
                ids, vectors = np.frombuffer(ids, np.int32), np.frombuffer(vectors, np.float32)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1, dtype=np.int32) * rank), pa.array(vectors))
                yield from pa.table({"id": pa.array(ids), "features": lists}).to_batches(max_chunksize=SOLVED)

    data = packed.map(lambda v: (v[0].astype(np.int32).tobytes(), v[1].astype(np.float32).tobytes(), v[1].shape[1]))
    return session.createDataFrame(data, "ids binary, vectors binary, rank int").mapInArrow(
        unpack, "id int, features array<float>")


def fit_sweeps(ratings: DataFrame, start: DataFrame, rank: int, max_iter: int, reg: float, blocks: int,
               checkpoint_interval: int) -> tuple[DataFrame, DataFrame]:
    """id, features of users and of movies after ``max_iter`` sweeps from the user vectors ``start``.

    ``ratings`` has int ids and a float rating. Only movie vectors pass between sweeps. Every
    ``checkpoint_interval`` sweeps they are checkpointed, and the shuffle files before are released.
    """
    spark = ratings.sparkSession
    dealt = _packed(ratings, blocks, "user_id").mapValues(_block).persist(StorageLevel.MEMORY_AND_DISK)

    def user_vectors(block, pieces):
        users, movies, row, col, value = block
        ids, vectors = _in_order(pieces)
        return solved(rating_sums(row, len(users), value, col, vectors[np.searchsorted(ids, movies)]), rank, reg)

    def share(block, vectors):
        """The block's sums for each movie, by the block that solves it."""
        users, movies, row, col, value = block
        sums, target = rating_sums(col, len(movies), value, row, vectors), movies % blocks
        return [(int(b), (users[0], movies[target == b], sums[target == b])) for b in np.unique(target)]

    def movie_vectors(pieces):
        pieces = sorted(pieces, key=lambda piece: piece[0])  # the same order gives the same rounding
        ids, place = np.unique(np.concatenate([own for _, own, _ in pieces]), return_inverse=True)
        total, done = np.zeros((len(ids), rank * (rank + 3) // 2 + 1)), 0
        for _, own, sums in pieces:
            total[place[done:done + len(own)]] += sums
            done += len(own)
        return ids, solved(total, rank, reg)

    def first_share(found):
        (block,), (given,) = (list(side) for side in found)
        ids, vectors = _in_order([(given["id"].to_numpy(), np.stack(given["features"].to_numpy()))])
        return share(block, vectors[np.searchsorted(ids, block[0])])

    def next_share(found):
        own, pieces = (list(side) for side in found)
        return [part for block in own for part in share(block, user_vectors(block, pieces))]

    shares = dealt.cogroup(_packed(start, blocks, "id"), blocks).values().flatMap(first_share)
    for sweep in range(1, max_iter + 1):
        movies = shares.groupByKey(blocks).values().map(movie_vectors)
        if sweep % checkpoint_interval == 0 or sweep == max_iter:
            movies = movies.persist(StorageLevel.MEMORY_AND_DISK)
            movies.checkpoint()
            movies.count()
            del shares
            release_unused(spark)
        sent = movies.flatMap(lambda found: [(b, found) for b in range(blocks)]).partitionBy(blocks)
        found = dealt.cogroup(sent, blocks).values()
        shares = found.flatMap(next_share)
    users = found.flatMap(lambda both: [(block[0], user_vectors(block, list(both[1]))) for block in both[0]])
    out = cut_lineage(_rows(users, spark)), cut_lineage(_rows(movies, spark))
    movies.unpersist()
    dealt.unpersist()
    return out
