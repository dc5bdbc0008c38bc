"""Tables that later rows are merged into, in place.

A table is partitioned by a hash of its key. A merge reads only the buckets that its
changes fall in and rewrites only those that it alters, so its cost follows the changes
and not the table, and merging the same rows again writes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.session import cut_lineage, output_dir

FILES_PER_BUCKET = 4


class MergedTable:
    """A table in a fresh folder, with rows identified by ``key``."""

    def __init__(self, spark: SparkSession, name: str, rows: DataFrame, key: list[str], buckets: int = 16):
        self.spark, self.key, self.buckets, self.columns = spark, key, buckets, rows.columns
        self.schema = T.StructType([*rows.schema.fields, T.StructField("bucket", T.IntegerType())])
        self.path = output_dir(spark, name)
        self._write(self._with_bucket(rows), "errorifexists")

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int"))

    def _write(self, rows: DataFrame, mode: str) -> None:
        """Write whole buckets; with ``overwrite``, those in ``rows`` are replaced and the others stay."""
        spread = F.pmod(F.hash(*self.key), F.lit(FILES_PER_BUCKET))
        (rows.repartition(self.buckets * FILES_PER_BUCKET, "bucket", spread).write.partitionBy("bucket")
         .option("partitionOverwriteMode", "dynamic").mode(mode).parquet(self.path))

    def _state(self, rows: DataFrame) -> DataFrame:
        """One row per bucket that differs as soon as any of its rows does."""
        digest = F.xxhash64(*self.columns, *[F.col(c).isNull() for c in self.columns])
        return rows.groupBy("bucket").agg(F.count("*"), F.sum(digest.cast("decimal(38,0)")))

    def rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def read(self) -> DataFrame:
        return self.rows().select(*self.columns)

    def merge(self, changes: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> list[int]:
        """Merge ``changes``, which have the key columns, and return the rewritten buckets.

        ``combine`` gets the present rows of the touched buckets and the changes, and returns
        these buckets' new rows. It may add and alter rows but not remove all of a bucket.
        """
        changes = cut_lineage(changes)
        touched = [r.bucket for r in self._with_bucket(changes).select("bucket").distinct().collect()]
        present = self.rows().where(F.col("bucket").isin(touched))
        merged = cut_lineage(self._with_bucket(combine(present.select(*self.columns), changes).select(*self.columns)))
        altered = sorted(r.bucket for r in self._state(merged).subtract(self._state(present)).select("bucket").collect())
        if altered:
            self._write(merged.where(F.col("bucket").isin(altered)), "overwrite")
        return altered
