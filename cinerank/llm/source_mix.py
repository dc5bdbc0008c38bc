"""Mix sources to target weights by apportioning equal blocks of words.

Every source has a target number of words. Its target is cut into blocks of
equal size, and the blocks go to shards of its documents by the highest
Sainte-Lague quotients, which gives each shard an integer quota. Within a shard
documents stand in a seeded order, and the quota is read off from the front,
beginning again as often as needed. The whole plan is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.session import cut_lineage

BLOCK_WORDS = 16
SHARD_WORDS = 250_000
MOST_SHARDS = 10_000  # of one source; beyond that, shards grow
MOST_REPEATS = 3
WEIGHTS = (1, 2, 3)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for a null one."""
    for blank in "\t\n\v\f\r":
        text = F.replace(text, F.lit(blank), F.lit(" "))
    words = F.array_remove(F.split(text, " "), "")
    return F.when(text.isNull(), 0).otherwise(F.size(words)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most: int = MOST_REPEATS) -> DataFrame:
    """Target words of each source, from rows of ``source`` and ``size``.

    Sources in code-point order, null last, take the weights in turn and share
    the words of all. A target stops at ``most`` times the words of its source;
    what is above goes to the other sources by weight, until none is above. So a
    target is the smaller of that limit and weight times one common level.
    Windows here run over one row per source, not over documents.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights) + 1
    totals = totals.withColumn("weight", F.element_at(F.lit(list(weights)), place).cast("double"))
    # Sources reach their limit in the order of limit per weight. The level is
    # right if it lies below the next source's limit per weight.
    limit = F.lit(most) * F.col("source_size")
    everything = Window.partitionBy()
    before = Window.orderBy(limit / F.col("weight"), "source").rowsBetween(
        Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    levels = totals.withColumn("level", level).withColumn(
        "level", F.max(F.when(F.col("level") * F.col("weight") <= limit, F.col("level")))
        .over(everything))
    return levels.select("source", "source_size",
                         F.least(limit, F.col("level") * F.col("weight")).cast("double")
                         .alias("target"))


def shard_quotas(shards: DataFrame, block: int = BLOCK_WORDS, most: int = MOST_REPEATS) -> DataFrame:
    """Words that each shard gives, from rows of source, shard, shard_size, source_size and target.

    A source has round(target / block) blocks. Whole blocks of a shard's exact
    share are certain to be won, so only quotients around that share are ranked.
    """
    blocks = F.round(F.col("target") / block)
    share = F.when(F.col("source_size") > 0, blocks * F.col("shard_size") / F.col("source_size")).otherwise(0.0)
    sure = F.greatest(F.floor(share) - 1, F.lit(0))
    of_source = Window.partitionBy("source")
    shards = shards.withColumns({"blocks": blocks, "sure": sure})
    shards = shards.withColumn("open", F.col("blocks") - F.sum("sure").over(of_source))
    seats = shards.select("source", "shard", "shard_size", "sure", "open",
                          F.explode(F.sequence(F.lit(0), F.lit(3))).alias("more"))
    quotient = F.col("shard_size") / (2 * (F.col("sure") + F.col("more")) + 1)
    ranked = seats.withColumn("rank", F.row_number().over(
        of_source.orderBy(quotient.desc(), "shard", "more")))
    won = F.sum(F.when(F.col("rank") <= F.col("open"), 1).otherwise(0))
    return (ranked.groupBy("source", "shard", "shard_size", "sure").agg(won.alias("won"))
            .select("source", "shard", "shard_size",
                    F.least((F.col("sure") + F.col("won")) * block, most * F.col("shard_size"))
                    .cast("long").alias("quota")))


def with_sizes(docs: DataFrame) -> DataFrame:
    """Add the number of words of each text as ``size``."""
    return docs.withColumn("size", word_count(F.col("text")))


def mix_sources(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 17,
                most: int = MOST_REPEATS) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` (words the mix takes) to documents with a ``size``.

    ``taken`` is 0 for documents that the mix leaves out, at most ``most`` times
    the size, and not a multiple of the size where a quota ends inside a document.
    Repeated rows count each on its own. Reruns give the same mix.
    """
    targets = source_targets(sized.select("source", "size"), weights, most)
    # A source of any size is spread over shards, so none is ordered in one task.
    n_shards = F.least(F.ceil((F.col("source_size") + 1) / SHARD_WORDS), F.lit(MOST_SHARDS))
    key = F.xxhash64(F.lit(seed), "doc_id")
    placed = (sized.join(targets.withColumnRenamed("source", "_source"),
                         F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
              .withColumns({"_order": key, "_shard": F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), n_shards)}))
    shards = placed.groupBy("source", F.col("_shard").alias("shard")).agg(
        F.sum("size").alias("shard_size"), F.first("source_size").alias("source_size"),
        F.first("target").alias("target"))
    quotas = shard_quotas(shards, most=most).withColumnRenamed("source", "_source")
    in_order = Window.partitionBy("source", "_shard").orderBy("_order", "doc_id", "size")
    before = F.coalesce(F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    times = F.when(F.col("shard_size") > 0, F.floor(F.col("quota") / F.col("shard_size"))).otherwise(0)
    rest = F.col("quota") - times * F.col("shard_size")
    taken = times * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("_before")))
    return (placed.withColumn("_before", before)
            .join(quotas, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_shard") == F.col("shard")))
            .withColumn("taken", taken.cast("long"))
            .select(*sized.columns, "source_size", "target", "taken"))


def document_mix(docs: DataFrame) -> DataFrame:
    """How many words the mix takes of each document, and its source's size and target."""
    sized = cut_lineage(with_sizes(docs).select("doc_id", "source", "size"))
    return mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken")


def take_mix(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The documents that a mix takes, each as often as it is taken.

    Documents stay whole: one that begins inside a quota is taken to its end, so a
    shard gives more than its quota by less than one document.
    """
    copies = F.when(F.col("size") > 0, F.ceil(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies))).select(*columns)
