"""Writing tables and reading them back.

A written table is also how long plans cut their lineage: a lost executor
then costs a re-read of the table, not a recomputation from the raw log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.session import output_dir


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path``; refuses an existing path unless ``mode`` says so."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def materialize(spark: SparkSession, df: DataFrame, name: str,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a fresh table folder and return the table read back."""
    path = write_table(df, output_dir(spark, name), partition_by=partition_by)
    return spark.read.parquet(path)
