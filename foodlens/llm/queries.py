"""Corpus queries over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession, functions as F

from foodlens.llm.exact_dedup import find_exact_copies
from foodlens.llm.mixing import mix_sources, rotating_weights
from foodlens.llm.near_dedup import find_near_copies
from foodlens.llm.packing import pack_documents
from foodlens.llm.pseudonyms import pseudonymize
from foodlens.llm.quality import score_quality
from foodlens.llm.repeated_passages import drop_repeated_passages
from foodlens.llm.source_divergence import audit_sources
from foodlens.llm.token_shards import document_tokens, read_token_shards, write_token_shards
from foodlens.llm.tokens import default_tokenizer
from foodlens.llm.vector_links import link_vectors
from foodlens.workspace import location


def _read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents repeat another one's text, white space aside, and which of them stay."""
    return find_exact_copies(_read(spark, tables, "documents"))


def pseudonymous_texts(spark: SparkSession, tables: str, key: str | None = None) -> DataFrame:
    """All texts with personal numbers, dates and e-mail names replaced by keyed pseudonyms.

    Without a ``key`` each call draws one of its own, so its pseudonyms match no other call's.
    """
    return pseudonymize(_read(spark, tables, "documents"), key or secrets.token_hex(32)).select("doc_id", "text", "n_replaced")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 1, 2, 3, repeating."""
    documents = _read(spark, tables, "documents")
    return mix_sources(documents, rotating_weights(documents))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of all texts, learned from labels; a fifth of the ids is held out to test it."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = score_quality(_read(spark, tables, "documents"), _read(spark, tables, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def token_index(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts and checksums of all documents, read back from the shards they are written to."""
    path = location(spark, "token_index", "shards")
    write_token_shards(_read(spark, tables, "documents"), path, default_tokenizer())
    return document_tokens(read_token_shards(spark, path))


def texts_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without 50-word passages known from earlier ones."""
    kept = drop_repeated_passages(_read(spark, tables, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "utf-8"), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4,096 tokens."""
    return pack_documents(_read(spark, tables, "documents"), default_tokenizer())


def embedding_links(spark: SparkSession, tables: str) -> DataFrame:
    """Embeddings that nearly coincide: links per vector and the one of each group that stays."""
    return link_vectors(_read(spark, tables, "embeddings"))


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 80% of their 4-word shingles, and which one of each stays."""
    return find_near_copies(_read(spark, tables, "documents"), shingle_words=4)


def source_audit(spark: SparkSession, tables: str) -> DataFrame:
    """How far the sources of each language differ from one another, and the terms typical of each."""
    return audit_sources(_read(spark, tables, "documents"))
