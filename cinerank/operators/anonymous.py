"""Anonymous ids for data that leaves the house."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.session import cut_lineage

NUMBERED_TOGETHER = 100_000  # ids that one task sorts to number them


def anonymous_ids(rows: DataFrame, column: str, salt: str) -> DataFrame:
    """``column`` and ``anonymous_id``: numbers from 1 without a gap, one per distinct id.

    Ids are numbered in the order of a salted digest, which says nothing about the ids
    themselves without the salt. Digests are sorted in blocks, and a small table of the
    blocks' sizes tells where each begins, so no task numbers them all.
    """
    digest = F.sha2(F.concat(F.lit(salt), F.col(column).cast("string")), 256)
    ids = cut_lineage(rows.select(column).where(F.col(column).isNotNull()).distinct().withColumn("_digest", digest))
    blocks = -(-ids.count() // NUMBERED_TOGETHER) or 1
    ids = ids.withColumn("_block", F.pmod(F.xxhash64("_digest"), F.lit(blocks)))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)  # one row per block
    begins = (ids.groupBy("_block").agg(F.count("*").alias("_rows"))
              .select("_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_begin")))
    within = Window.partitionBy("_block").orderBy("_digest")
    return (ids.withColumn("_place", F.row_number().over(within)).join(begins, "_block")
            .select(column, (F.col("_begin") + F.col("_place")).alias("anonymous_id")))
