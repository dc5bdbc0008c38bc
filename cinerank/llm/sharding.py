"""Shards of near-equal bytes whose groups of equal texts stay whole.

Sizes are balanced by Karmarkar-Karp differencing: every item starts as a partition of
its own, and the two partitions with the largest spread are combined again and again,
the heaviest part of one with the lightest of the other. Only a bounded number of
items takes part, however many texts there are: groups that are large against the
whole stand alone, all others are dealt into bundles by a hash of their text.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.session import cut_lineage

SHARDS = 40
BUNDLES = 1 << 14
ROW_BYTES = 16  # what a document takes besides its text
NUMBERED_TOGETHER = 100_000  # rows that one task sorts to number them


def difference(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item, so that the shards' sums lie close together."""
    same = np.arange(len(sizes))  # each item points at another of its shard, one at itself
    heap = []
    for i, size in enumerate(sizes.tolist()):
        sums, heads = np.zeros(shards, np.int64), np.full(shards, -1)
        sums[0], heads[0] = size, i
        heap.append((-size if shards > 1 else 0, i, sums, heads))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, first, a, heads = heapq.heappop(heap)
        _, _, b, others = heapq.heappop(heap)
        sums, others = a + b[::-1], others[::-1]
        both = (heads >= 0) & (others >= 0)
        same[others[both]] = heads[both]
        order = np.argsort(-sums, kind="stable")
        sums, heads = sums[order], np.where(heads < 0, others, heads)[order]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), first, sums, heads))
    shard = np.zeros(len(sizes), np.int64)
    if heap:
        while not np.array_equal(same, same[same]):
            same = same[same]
        heads = heap[0][3]
        shard[heads[heads >= 0]] = np.flatnonzero(heads >= 0)
    return shard[same]


def balance(sizes: np.ndarray, shards: int) -> np.ndarray:
    """As ``difference``, but an item above its fair share of what is left has a shard of its own."""
    shard = np.zeros(len(sizes), np.int64)
    order = np.argsort(-sizes, kind="stable")
    left, alone = int(sizes.sum()), 0
    while alone < min(shards - 1, len(order)) and int(sizes[order[alone]]) * (shards - alone) >= left:
        left -= int(sizes[order[alone]])
        alone += 1
    shard[order[:alone]] = np.arange(alone)
    shard[order[alone:]] = alone + difference(sizes[order[alone:]], shards - alone)
    return shard


@dataclass(frozen=True)
class ShardPlan:
    """Where texts go: ``large`` groups by their hash, all others by their bundle."""

    shards: int
    rows: int
    large: DataFrame
    bundles: DataFrame


def size_of(text: Column) -> Column:
    """Bytes of a document; a null text has none of its own."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def _group(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def plan_shards(docs: DataFrame, shards: int = SHARDS) -> ShardPlan:
    """Balance the texts of ``docs`` over ``shards``. Null and empty texts are one group."""
    groups = cut_lineage(docs.select(_group(F.col("text")).alias("group"), size_of(F.col("text")).alias("size"))
                         .groupBy("group").agg(F.sum("size").alias("size"), F.count("*").alias("rows")))
    total, rows = groups.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.sum("rows"), F.lit(0))).first()
    large = F.col("size") >= total / BUNDLES  # so there are at most as many as bundles
    items = (groups.groupBy(large.alias("large"),
                            F.when(large, F.col("group")).otherwise(F.pmod("group", F.lit(BUNDLES))).alias("item"))
             .agg(F.sum("size").alias("size")).orderBy("large", "item").toPandas())
    items["shard"] = balance(items["size"].to_numpy(np.int64), shards)
    spark = docs.sparkSession

    def lookup(chosen, key: str) -> DataFrame:
        return spark.createDataFrame([(int(i), int(s)) for i, s in zip(chosen["item"], chosen["shard"])],
                                     f"{key} long, {key}_shard int")

    is_large = items["large"].astype(bool)
    return ShardPlan(shards, rows, lookup(items[is_large], "_group"), lookup(items[~is_large], "_bundle"))


def with_shards(docs: DataFrame, plan: ShardPlan) -> DataFrame:
    """``docs`` with a column ``shard``. Both lookups hold at most ``BUNDLES`` rows."""
    keyed = docs.withColumns({"_group": _group(F.col("text")),
                              "_bundle": F.pmod(_group(F.col("text")), F.lit(BUNDLES))})
    found = keyed.join(F.broadcast(plan.large), "_group", "left").join(F.broadcast(plan.bundles), "_bundle", "left")
    return found.select(*[F.col(c) for c in docs.columns if c != "shard"],
                        F.coalesce("_group_shard", "_bundle_shard").alias("shard"))


def with_slots(placed: DataFrame, rows: int) -> DataFrame:
    """Number the rows of each shard from 0 without a gap, as ``slot``.

    Rows are sorted in blocks. A small table of the blocks' sizes tells where each begins.
    """
    blocks = -(-rows // NUMBERED_TOGETHER) or 1
    placed = placed.withColumn("_block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    begins = (placed.groupBy("shard", "_block").agg(F.count("*").alias("_rows"))
              .select("shard", "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_begin")))
    within = Window.partitionBy("shard", "_block").orderBy("doc_id")
    return (placed.withColumn("_place", F.row_number().over(within)).join(begins, ["shard", "_block"])
            .withColumn("slot", F.col("_begin") + F.col("_place") - 1).drop("_block", "_place", "_begin"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> str:
    """Write ``docs`` below the new folder ``path``, one folder per shard, with each row's ``slot``."""
    plan = plan_shards(docs, shards)
    placed = with_slots(with_shards(docs.drop("slot"), plan), plan.rows)
    placed.write.partitionBy("shard").parquet(path)
    return path


def shard_table(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Per document: its ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Shards hold near-equal bytes, and equal texts share one. ``grown_shard`` is null, as
    the balance is struck anew for another number of shards.
    """
    plan = plan_shards(docs, shards)
    text = F.coalesce("text", F.lit(""))
    placed = with_shards(docs.select("doc_id", "text"), plan).select(
        "doc_id", size_of(F.col("text")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), "shard")
    return with_slots(cut_lineage(placed), plan.rows).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
