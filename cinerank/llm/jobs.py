"""Runnable jobs over a folder of tables: ``(spark, tables_dir) -> DataFrame``.

They read ``documents``, ``embeddings`` or ``pages`` whole and apply one operator
with its production settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.llm import (byte_bpe, language_id, lexical_search, minhash_forest, page_text, secret_scan,
                          sharding, source_mix, token_counts, vector_dedup, whitening)


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 75 % of their five-word shingles."""
    return minhash_forest.near_duplicates(_read(spark, tables_dir, "documents"))


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    return byte_bpe.round_trip_digests(_read(spark, tables_dir, "documents"))


def mix_of_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of sources takes from each document."""
    return source_mix.document_mix(_read(spark, tables_dir, "documents"))


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.document_token_counts(_read(spark, tables_dir, "documents"))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, as spans."""
    return secret_scan.secret_report(_read(spark, tables_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors linked by a cosine of at least 0.95."""
    return vector_dedup.near_duplicate_vectors(_read(spark, tables_dir, "embeddings"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones."""
    return language_id.document_languages(_read(spark, tables_dir, "documents"))


def extract_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.page_texts(_read(spark, tables_dir, "pages"))


def balance_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shard for every document, so that shards take near-equal bytes."""
    return sharding.shard_table(_read(spark, tables_dir, "documents"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's first whitened components."""
    return whitening.whitened_embeddings(_read(spark, tables_dir, "embeddings"))


def search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return lexical_search.rank_documents(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))
