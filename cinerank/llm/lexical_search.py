"""Ranked lexical search over documents with a K2-treap index.

Each block of documents is a grid with a row per term and a column per document. A
quadtree over the grid keeps, for every cell with an entry, the largest impact inside
it. Cells that hold a single entry are not divided any further. A search follows the
rows of all its terms through the tree at once: it halves the range of documents whose
terms' cells promise the most, and stops when no range can reach the best documents found.

The index is a table with one row per block, so it is built, stored and searched
by as many tasks as there are blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank._shipping import ship_with_tasks
from cinerank.session import output_dir

BEST = 10
SCALE = 1000
FLAT, BY_LENGTH = 10, 90  # what a document's length norm consists of, in percent
BLOCK_ENTRIES = 1 << 20  # a block of so many takes about 20 MB once it is unpacked
PIECE = 1 << 20  # a long text is taken apart in pieces of so many bytes
WAVE = 256  # ranges that are halved together
ITEMS_TOGETHER = 1000

INDEX = ("doc_ids array<bigint>, terms array<bigint>, holders array<int>, peaks binary, masks binary, "
         "rows binary, columns binary")
# Letters, digits and all signs beyond ASCII make up terms. Only A-Z change to lower case.
_SIGNS = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
_CHILDREN = np.array([bin(mask).count("1") for mask in range(16)], np.int32)


def _pieces(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text, a limited number at a time."""
    signs = (text or "").encode().translate(_SIGNS)
    first = 0
    while first < len(signs):
        end = signs.find(b" ", first + PIECE)
        end = len(signs) if end < 0 else end
        yield signs[first:end].split()
        first = end


def term_hashes(text: str | None) -> np.ndarray:
    """A hash of every term of the text, in order."""
    return np.concatenate([np.zeros(0, np.int64), *(np.fromiter(
        map(xxhash.xxh3_64_intdigest, piece), np.uint64, len(piece)).view(np.int64) for piece in _pieces(text))])


def _spread(numbers: np.ndarray) -> np.ndarray:
    """Put a zero bit before each bit of numbers below 2^32."""
    spread = numbers.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        spread |= spread << np.uint64(shift)
        spread &= np.uint64(mask)
    return spread


@dataclass
class Treap:
    """Cells in breadth-first order: each one's largest impact and which quarters it has.

    A cell without quarters holds one entry, whose row and column are listed apart.
    """

    height: int
    peaks: np.ndarray
    masks: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    first: np.ndarray = field(init=False)
    entry: np.ndarray = field(init=False)

    def __post_init__(self):
        children = _CHILDREN[self.masks]
        self.first = (1 + np.cumsum(children) - children).astype(np.int32)
        self.entry = np.cumsum(self.masks == 0, dtype=np.int32) - 1


def height_of(n_rows: int, n_columns: int) -> int:
    return max(n_rows - 1, n_columns - 1, 1).bit_length()


def build_treap(rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray, height: int) -> Treap:
    """The tree over entries (row, column, impact) of a grid with sides of 2^height."""
    codes = _spread(rows) << np.uint64(1)
    codes |= _spread(columns)
    order = np.argsort(codes).astype(np.int32)
    codes, rows, columns, impacts = codes[order], rows[order], columns[order], impacts[order]
    peaks, masks, single_rows, single_columns = [], [], [], []
    for level in range(height + 1):
        if not len(codes):
            break
        cell = codes >> np.uint64(2 * (height - level))
        begins = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
        if level:  # the cells above learn which quarters they have
            quarter, above = cell[begins], cell[begins] >> np.uint64(2)
            parents = np.flatnonzero(np.concatenate([[True], above[1:] != above[:-1]]))
            bits = (1 << (quarter & np.uint64(3)).astype(np.int64)).astype(np.uint8)
            masks[-1][divided] = np.bitwise_or.reduceat(bits, parents)
        sizes = np.diff(np.append(begins, len(codes)))
        peaks.append(np.maximum.reduceat(impacts, begins))
        masks.append(np.zeros(len(begins), np.uint8))
        divided = sizes > 1
        alone = begins[~divided]
        single_rows.append(rows[alone])
        single_columns.append(columns[alone])
        left = np.repeat(divided, sizes)
        codes, rows, columns, impacts = codes[left], rows[left], columns[left], impacts[left]
    return Treap(height, *(np.concatenate(x) if x else np.zeros(0, t) for x, t in (
        (peaks, np.int32), (masks, np.uint8), (single_rows, np.int32), (single_columns, np.int32))))


def best_documents(tree: Treap, rows: np.ndarray, weights: np.ndarray, best: int, floor: int = 1
                   ) -> list[tuple[int, int]]:
    """The ``best`` columns with the highest sums of weight times impact over ``rows``.

    Returns (score, column), the highest first and equal ones by column. Scores below
    ``floor`` are left out.
    """
    found: list[tuple[int, int]] = []  # (-score, column), sorted
    rows = rows.astype(np.int32)
    levels, begins = np.zeros(1, np.int32), np.zeros(1, np.int32)
    cells = np.zeros((1, len(rows)), np.int32)
    bounds = np.full(1, np.iinfo(np.int64).max)
    while len(bounds):
        if len(bounds) > WAVE:
            order = np.argsort(-bounds, kind="stable")
            levels, begins, cells, bounds = levels[order], begins[order], cells[order], bounds[order]
        level, begin, cell = levels[:WAVE, None], begins[:WAVE], cells[:WAVE]
        shift = tree.height - 1 - level
        row_bit, valid = (rows >> shift) & 1, cell >= 0
        masks = np.where(valid, tree.masks[cell], np.uint8(0)).astype(np.int32)
        single = valid & (masks == 0)
        column = tree.columns[tree.entry[cell]]
        halves = []
        for half in (0, 1):
            quarter = 2 * row_bit + half
            below = tree.first[cell] + _CHILDREN[masks & ((1 << quarter) - 1)]
            child = np.where((masks >> quarter) & 1 == 1, below, np.int32(-1))
            # A single entry counts as long as it lies in the term's row and this half.
            child = np.where(single & ((column >> shift) & 1 == half), cell, child)
            entry = tree.entry[child]
            other = (child >= 0) & (tree.masks[child] == 0) & (tree.rows[entry] != rows)
            child[other] = -1
            bound = np.where(child >= 0, tree.peaks[child] * weights, 0).sum(axis=1)
            halves.append((levels[:WAVE] + 1, 2 * begin + half, child, bound))
        new_levels, new_begins, new_cells, new_bounds = (np.concatenate(x) for x in zip(*halves))
        ended = new_levels == tree.height
        reached = ended & (new_bounds >= floor)
        if reached.any():
            found = sorted(found + list(zip((-new_bounds[reached]).tolist(), new_begins[reached].tolist())))[:best]
            if len(found) == best:
                floor = max(floor, -found[-1][0])
        levels, begins = np.concatenate([levels[WAVE:], new_levels[~ended]]), np.concatenate([
            begins[WAVE:], new_begins[~ended]])
        cells = np.concatenate([cells[WAVE:], new_cells[~ended]])
        bounds = np.concatenate([bounds[WAVE:], new_bounds[~ended]])
        good = bounds >= floor
        if len(found) == best:  # an equal score counts only for an earlier column
            good &= (bounds > -found[-1][0]) | (begins << (tree.height - levels) < found[-1][1])
        levels, begins, cells, bounds = levels[good], begins[good], cells[good], bounds[good]
    return [(-score, column) for score, column in found]


def corpus_lengths(docs: DataFrame) -> tuple[int, int]:
    """Documents with at least one term, and the terms of all together."""
    @F.arrow_udf("long")
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([sum(map(len, _pieces(t.as_py()))) for t in batch], pa.int64())

    return tuple(docs.select(count("text").alias("n")).agg(
        F.count(F.when(F.col("n") > 0, True)), F.coalesce(F.sum("n"), F.lit(0))).first())


def _entries(text: str | None, documents: int, terms: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of a text and the impact of each."""
    hashes = term_hashes(text)
    own, times = np.unique(hashes, return_counts=True)
    norm = FLAT + BY_LENGTH * len(hashes) * documents // max(terms, 1)
    return own, (1_000_000_000 * times // (1000 * times + 8 * norm)).astype(np.int32)


def _block(doc_ids: list[int], entries: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Index one block of documents, given the entries of each."""
    order = sorted(range(len(doc_ids)), key=doc_ids.__getitem__)
    columns = np.repeat(np.arange(len(order), dtype=np.int32), [len(entries[i][0]) for i in order])
    vocabulary, rows, holders = np.unique(np.concatenate([entries[i][0] for i in order]), return_inverse=True,
                                          return_counts=True)
    tree = build_treap(rows.astype(np.int32), columns, np.concatenate([entries[i][1] for i in order]),
                       height_of(len(vocabulary), len(order)))
    values = [pa.array([[doc_ids[i] for i in order]], pa.list_(pa.int64())),
              pa.array([vocabulary], pa.list_(pa.int64())), pa.array([holders.astype(np.int32)], pa.list_(pa.int32())),
              *(pa.array([zstandard.compress(x.tobytes())], pa.binary())
                for x in (tree.peaks, tree.masks, tree.rows, tree.columns))]
    return pa.RecordBatch.from_arrays(values, [part.split()[0] for part in INDEX.split(", ")])


def build_index(docs: DataFrame, path: str) -> str:
    """Write the index of ``docs`` (``doc_id``, ``text``) as a new table at ``path``.

    Documents without a term, or without an id, can't be found and are left out.
    """
    documents, terms = corpus_lengths(docs)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, entries, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = _entries(text.as_py(), documents, terms)
                if len(own[0]):
                    doc_ids.append(doc_id)
                    entries.append(own)
                    size += len(own[0])
                if size >= BLOCK_ENTRIES:
                    yield _block(doc_ids, entries)
                    doc_ids, entries, size = [], [], 0
        if doc_ids:
            yield _block(doc_ids, entries)

    docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(index, INDEX).write.parquet(path)
    return path


def _places(terms: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``terms`` a sorted vocabulary has, and where."""
    at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
    own = np.flatnonzero(vocabulary[at] == terms)
    return own, at[own]


def term_weight(documents: int, holders: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))


def _holders(index: DataFrame, wanted: np.ndarray) -> dict[int, int]:
    """In how many documents each of the ``wanted`` terms (sorted hashes) occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for terms, holders in zip(*batch.columns):
                ours, theirs = _places(wanted, terms.values.to_numpy())
                total[ours] += holders.values.to_numpy()[theirs]
        yield pa.RecordBatch.from_arrays([pa.array(wanted[total > 0]), pa.array(total[total > 0])], ["term", "n"])

    counted = index.select("terms", "holders").mapInArrow(count, "term long, n long")
    return {r.term: r.n for r in counted.groupBy("term").agg(F.sum("n").alias("n")).collect()}


def _search(index: DataFrame, documents: int, items: list, best: int) -> DataFrame:
    """Each item's ``best`` documents among those of every task's blocks."""
    asked = [(item.item_id, np.unique(term_hashes(item.text))) for item in items]
    holders = _holders(index, np.unique(np.concatenate([np.zeros(0, np.int64), *(terms for _, terms in asked)])))
    queries = []
    for item_id, terms in asked:
        terms = np.array([t for t in terms.tolist() if t in holders], np.int64)
        queries.append((item_id, terms, np.array([term_weight(documents, holders[t]) for t in terms.tolist()], np.int64)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [[] for _ in queries]  # (-score, doc_id), sorted
        for batch in batches:
            for row in range(len(batch)):
                doc_ids, vocabulary = (batch.column(i)[row].values.to_numpy() for i in (0, 1))
                peaks, masks, rows, columns = (
                    np.frombuffer(zstandard.decompress(batch.column(i)[row].as_buffer()), t)
                    for i, t in zip(range(3, 7), (np.int32, np.uint8, np.int32, np.int32)))
                tree = Treap(height_of(len(vocabulary), len(doc_ids)), peaks, masks, rows, columns)
                for i, (_, terms, weights) in enumerate(queries):
                    own, at = _places(terms, vocabulary)
                    if len(own):
                        floor = -found[i][-1][0] if len(found[i]) == best else 1
                        more = best_documents(tree, at, weights[own], best, floor)
                        found[i] = sorted(found[i] + [(-s, int(doc_ids[c])) for s, c in more])[:best]
        rows = [(item_id, doc_id, -score) for (item_id, _, _), own in zip(queries, found) for score, doc_id in own]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)],
                                         ["item_id", "doc_id", "score"])

    return index.mapInArrow(search, "item_id long, doc_id long, score long")


def search_index(index: DataFrame, documents: int, items: DataFrame, best: int = BEST) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id``, ``score``: the highest-scoring documents of every item.

    ``items`` has ``item_id`` and ``text``; rows that share an id are asked as one text.
    Only scores above 0 count, and equal ones go by ``doc_id``. Many items are asked in parts.
    """
    items = items.groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_list("text")), " ").alias("text"))
    parts = -(-items.count() // ITEMS_TOGETHER) or 1
    results = None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()
        found = _search(index, documents, own, best)
        results = found if results is None else results.unionByName(found)
    highest = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (results.withColumn("rank", F.row_number().over(highest)).where(F.col("rank") <= best)
            .select("item_id", "rank", "doc_id", "score"))


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """Index ``docs`` and search them for every item."""
    spark = docs.sparkSession
    index = spark.read.parquet(build_index(docs, output_dir(spark, "lexical-index")))
    documents = index.agg(F.coalesce(F.sum(F.size("doc_ids")), F.lit(0))).first()[0]
    return search_index(index, documents, items, best)


ship_with_tasks(__name__)
