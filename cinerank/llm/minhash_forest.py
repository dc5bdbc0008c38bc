"""Near-duplicate documents by an LSH forest of MinHash signatures and full comparison.

Every distinct set of five-word shingles gets a MinHash signature. The signatures are
sorted in several orders, each by other values first. In every order, documents with the
longest common prefixes are neighbours: two common values are enough in most regions, and
crowded regions go on by further values until they are small. Neighbours compare whole
signatures. Those connected by like signatures form a neighbourhood, and inside it the
full sets are compared. Tasks return only links that connect what they hold, so rows grow
with the documents of a dense region and not with its pairs, and no document has a limit
on whom it is compared with.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank._shipping import ship_with_tasks
from cinerank.operators.components import connected_components
from cinerank.session import cut_lineage

WORDS = 5
LEAST_PERCENT = 75
HASHES = 128
ORDERS = 16  # ways in which signatures are sorted; each begins with other values
# Values by which one order sorts at most. Two sets that share 75 % have so long a common
# prefix in at least one of the orders in 99.8 % of cases, and one of two values in nearly all.
DEEPEST = 4
CROWDED = 4096  # rows of a region from which it is told apart by a further value
LIKELY = 0.6  # estimated similarity from which full sets are compared
TOGETHER = 256  # rows of a group that one task compares without dividing it

SIGNED = "struct<n:bigint,digest:binary,sketch:binary,prefixes:array<bigint>>"
_MULTIPLIERS = np.random.default_rng(7).integers(1, 1 << 63, HASHES, np.uint64) | np.uint64(1)


def shingles(text: str) -> np.ndarray:
    """Sorted hashes of a text's distinct runs of five words, A-Z in lower case. Fewer
    words are one run; a text without words has none."""
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    length = min(WORDS, len(words))
    run = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        run = (run ^ (run >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        run += hashes[i:len(words) - length + 1 + i]
    run = (run ^ (run >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return np.unique(run ^ (run >> np.uint64(31)))


def signature(own: np.ndarray) -> np.ndarray:
    """The least value of the set under each hash function."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for first in range(0, len(own), 4096):
        np.minimum(least, (own[first:first + 4096, None] * _MULTIPLIERS).min(axis=0), out=least)
    return least >> np.uint64(32)


def _signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Size and digest of a text's set, one byte of each signature value, and its first two values in each order."""
    for batch in batches:
        sizes, digests, sketches, prefixes = [], [], [], []
        for text in batch:
            own = shingles(text.as_py() or "")
            least = signature(own)
            sizes.append(len(own))
            digests.append(xxhash.xxh3_128_digest(own.tobytes()))
            sketches.append((least & 255).astype(np.uint8).tobytes())
            two = (least[:ORDERS] << np.uint64(32)) | least[ORDERS:2 * ORDERS]
            prefixes.append((two * _MULTIPLIERS[:ORDERS]).view(np.int64))
        yield pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.binary()),
             pa.array(prefixes, pa.list_(pa.int64()))], ["n", "digest", "sketch", "prefixes"])


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by ``cell``, cut only between cells, and where cells begin and end."""
    kept = []

    def joined(parts):
        table = pa.Table.from_batches(parts)
        cell = table["cell"].to_numpy()
        return table, np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1], [True]]))

    for batch in batches:
        if not len(batch):
            continue
        cell = batch["cell"].to_numpy()
        last = int(np.searchsorted(cell, cell[-1]))  # where the cell begins that may go on
        if last:
            kept.append(batch.slice(0, last))
        if kept and (last or kept[-1]["cell"][-1].as_py() != cell[0]):
            yield joined(kept)
            kept = []
        kept.append(batch.slice(last))
    if kept:
        yield joined(kept)


def _connecting(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> tuple[list[int], list[int]]:
    """Links that connect each of n rows with all it reaches. ``near`` tells which of some
    rows are linked with one. Rows that are reached already are not compared again."""
    a, b, reached, left = [], [], [0], np.arange(1, n)
    while len(left):
        if not reached:
            reached, left = [int(left[0])], left[1:]
            continue
        row = reached.pop()
        linked = near(row, left)
        found = left[linked].tolist()
        if found:
            a += [row] * len(found)
            b += found
            reached += found
            left = left[~linked]
    return a, b


def _pairs(ids: np.ndarray, a: list[int], b: list[int]) -> pa.RecordBatch:
    a, b = ids[np.array(a, int)], ids[np.array(b, int)]
    return pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["a", "b"])


def _like_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Connecting links between rows of a cell with like signatures."""
    least = HASHES * (LIKELY + (1 - LIKELY) / 256)  # bytes are the same by chance, too
    for table, borders in _whole_cells(batches):
        sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, HASHES)
        a, b = [], []
        for first, end in zip(borders[:-1], borders[1:]):
            if end - first > 1:
                own = sketch[first:end]
                x, y = _connecting(end - first, lambda row, others: np.count_nonzero(
                    own[others] == own[row], axis=1) >= least)
                a += [first + i for i in x]
                b += [first + i for i in y]
        yield _pairs(table["id"].to_numpy(), a, b)


def _connecting_sets(sets: list[np.ndarray]) -> tuple[list[int], list[int]]:
    """Connecting links between sets that share at least 75 of 100 of their union."""
    sizes = np.array([len(x) for x in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    codes = np.split(codes, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(values), np.uint8)

    def near(row: int, others: np.ndarray) -> np.ndarray:
        least, most = np.minimum(sizes[others], sizes[row]), np.maximum(sizes[others], sizes[row])
        linked = 100 * least >= LEAST_PERCENT * most
        some = others[linked]
        if len(some):
            marked[codes[row]] = 1
            begin = np.cumsum(sizes[some]) - sizes[some]
            shared = np.add.reduceat(marked[np.concatenate([codes[i] for i in some])], begin, dtype=np.int64)
            marked[codes[row]] = 0
            linked[linked] = 100 * shared >= LEAST_PERCENT * (sizes[some] + sizes[row] - shared)
        return linked

    return _connecting(len(sets), near)


def _like_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Connecting links between rows of a cell whose texts are near duplicates."""
    for table, borders in _whole_cells(batches):
        text, a, b = table["text"], [], []
        for first, end in zip(borders[:-1].tolist(), borders[1:].tolist()):
            if end - first > 1:
                sets = [shingles(t or "") for t in text.slice(first, end - first).to_pylist()]
                full = [i for i, own in enumerate(sets) if len(own)]
                x, y = _connecting_sets([sets[i] for i in full]) if full else ([], [])
                a += [first + full[i] for i in x]
                b += [first + full[i] for i in y]
        yield _pairs(table["id"].to_numpy(), a, b)


def in_cells(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Deal out rows with ``id`` and ``group`` so that any two of a group share a ``cell``.

    ``groups`` holds the ``group`` of every row. A large group is divided into blocks,
    and each two blocks are a cell. Blocks grow with the root of the group's size, and
    so does the number of cells that a row goes to.
    """
    large = (groups.groupBy("group").agg(F.count("*").alias("_rows")).where(F.col("_rows") > TOGETHER)
             .select("group", F.ceil(2 * F.sqrt(F.col("_rows") / TOGETHER)).alias("_blocks")))
    own = F.pmod(F.xxhash64("id"), F.col("_blocks"))
    others = F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1), own)
    cells = F.transform(others, lambda other: F.xxhash64("group", F.least(own, other), F.greatest(own, other)))
    cells = F.when(F.col("_blocks").isNull(), F.array("group")).otherwise(cells)
    return (rows.join(large, "group", "left").withColumn("cell", F.explode(cells)).drop("group", "_blocks")
            .repartition("cell").sortWithinPartitions("cell"))


def regions(sorted_by: DataFrame) -> DataFrame:
    """Rows of ``id``, ``sketch`` and ``group``, the region of one order that a signature lies in.

    ``sorted_by`` has a row per signature and ``order``, and its group is the prefix of two
    values. Rows of a crowded region are told apart by the next value of their order, again
    and again. What is still crowded after the last value is compared in blocks, not cut.
    """
    settled = []
    for depth in range(2, DEEPEST):
        crowded = cut_lineage(sorted_by.groupBy("group").agg(F.count("*").alias("_rows"))
                              .where(F.col("_rows") > CROWDED).select("group"))
        if crowded.isEmpty():
            break
        settled.append(sorted_by.join(crowded, "group", "left_anti"))
        further = F.substring("sketch", F.col("order") + depth * ORDERS + 1, F.lit(1))
        sorted_by = cut_lineage(sorted_by.join(crowded, "group", "left_semi")
                                .withColumn("group", F.xxhash64("group", further)))
    return reduce(DataFrame.unionByName, [*settled, sorted_by]).drop("order")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` (smallest doc_id reachable by links,
    itself included) and ``kept`` (it is that smallest one).

    Texts with the same set are one class from the start, however many there are.
    Texts without words link with nothing. Rows that share a doc_id count as one
    document; a null doc_id links with nothing and is kept.
    """
    signed = cut_lineage(docs.select("doc_id", F.arrow_udf(_signatures, SIGNED)("text").alias("s")).select("doc_id", "s.*"))
    # Signatures follow from the set, so any row of a class has the right one.
    classes = cut_lineage(signed.where("n > 0 and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.first("sketch").alias("sketch"), F.first("prefixes").alias("prefixes")))
    near_by = regions(classes.select("id", "sketch", F.posexplode("prefixes").alias("order", "group")))
    likely = in_cells(near_by, near_by.select("group")).mapInArrow(_like_signatures, "a bigint, b bigint")
    near = connected_components(likely)

    hoods = near.select("id", F.col("component_id").alias("group"))
    hoods = cut_lineage(hoods.unionByName(near.select(F.col("component_id").alias("id"),
                                                      F.col("component_id").alias("group")).distinct()))
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(hoods, "id").distinct()
    found = connected_components(in_cells(texts, hoods).mapInArrow(_like_texts, "a bigint, b bigint"))

    member = signed.select("doc_id", F.col("n").alias("n_shingles"), "digest").join(
        classes.select("digest", "id"), "digest", "left")
    member = member.withColumn("id", F.when(F.col("n_shingles") > 0, F.col("id")))
    component = F.coalesce("component_id", "id", "doc_id")
    return (member.join(found, "id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    component.eqNullSafe(F.col("doc_id")).alias("kept")))


ship_with_tasks(__name__)
