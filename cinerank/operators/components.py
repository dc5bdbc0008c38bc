"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Rows of ``id`` and ``component_id``, the smallest id reachable, for all ids in ``links``
    that are not the smallest of their component.

    ``links`` has two columns of ids. Large-star and small-star steps take turns:
    each points neighbours at the smallest id nearby, until every id points at the
    smallest of all. Steps use sums and joins by id, never a collected group.
    """
    a, b = links.columns
    stars = links.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("to")).where("id != to")
    stars = cut_lineage(stars.distinct())
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("to").alias("id"), F.col("id").alias("to")))
        least = both.groupBy("id").agg(F.least(F.min("to"), F.col("id")).alias("least"))
        larger = (both.where("to > id").join(least, "id")
                  .select(F.col("to").alias("id"), F.col("least").alias("to")).distinct())
        nearest = larger.groupBy("id").agg(F.min("to").alias("least"))
        stars = cut_lineage(
            larger.join(nearest, "id").select(F.explode(F.array(
                F.struct("id", F.col("least").alias("to")),
                F.struct(F.col("to").alias("id"), F.col("least").alias("to")))).alias("s"))
            .select("s.id", "s.to").where("id != to").distinct())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("id", "to").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return stars.withColumnRenamed("to", "component_id")
        state = now
