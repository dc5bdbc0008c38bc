"""From raw documents to a tokenised training mix.

Each stage takes the documents that the stage before it kept, written as Parquet
and read again, and returns documents with the same columns. The last returns
token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import byte_bpe, language_id, minhash_forest, secret_scan, source_mix
from cinerank.session import output_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter, and fill in the language where it is missing.

    It stays undetermined (``und``) if no document has a language to learn from.
    """
    model = language_id.train(docs.where(~language_id.held_out(F.col("doc_id"))))
    found = language_id.predict(F.col("text"), model)
    # Rows are chosen without the prediction, so each text is predicted once.
    return (docs.where(language_id.has_letters(F.col("text")))
            .withColumn("lang", F.coalesce("lang", found["lang"])))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once."""
    groups = minhash_forest.near_duplicates(docs)
    per_id = groups.where("doc_id is not null").groupBy("doc_id").agg(
        F.min("kept").alias("kept"), F.count("*").alias("rows"))
    kept = docs.join(per_id.where("not kept or rows > 1"), "doc_id", "left_anti")
    repeated = docs.join(per_id.where("kept and rows > 1"), "doc_id", "left_semi")
    return kept.unionByName(repeated.dropDuplicates(["doc_id"])).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets inside texts by a mask; all documents stay."""
    return secret_scan.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source, some more than once, until its target weight is met."""
    mixed = source_mix.mix_sources(source_mix.with_sizes(docs))
    return source_mix.take_mix(mixed, docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, where each ends, and whether they decode to the same text."""
    encoded = docs.withColumn("_encoded", byte_bpe.encode(F.col("text"), decoded=True))
    same = F.col("_encoded.decoded_sha256") == F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return encoded.select("doc_id", "lang", "source", F.size("_encoded.ids").cast("long").alias("n_tokens"),
                          "_encoded.ids", "_encoded.ends", same.alias("decodes_exactly"))


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
