"""Corpus jobs: each reads its tables from a landing folder and returns one result."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe
from strata.llm.contamination import find_leaks
from strata.llm.language import identify, learn
from strata.llm.licences import find_licences, known_licences
from strata.llm.pseudonyms import pseudonymise
from strata.llm.quality import judge_quality
from strata.llm.repeats import remove_repeats
from strata.llm.search import top_matches
from strata.llm.similarity_join import similar_groups


def near_copies(spark: SparkSession, source: str) -> DataFrame:
    """Groups of documents linked by at least 90 % equal three-word sequences."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    groups = similar_groups(docs.select(F.col("doc_id").alias("id"), "text"), length=3, percent=90)
    return groups.select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("group_id").alias("component_id"), "class_id"
    )


def token_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Encodes and decodes every document; digests of its token ids and decoded text."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    encoded = bpe.encode(docs, tokenizer).drop("text")
    ids = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return bpe.decode(encoded, tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def leaked_documents(spark: SparkSession, source: str) -> DataFrame:
    """What each document shares with the test items, at ten words in a row."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    found = find_leaks(docs, spark.read.parquet(f"{source}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def languages(spark: SparkSession, source: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn(docs.where(~held_out))
    return identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def pseudonym_key() -> str:
    """The secret in PSEUDONYM_KEY. Without one, a new key for this run, which nobody can repeat."""
    return os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)


def pseudonymised_documents(spark: SparkSession, source: str) -> DataFrame:
    """All documents with pseudonyms in place of personal values."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    return pseudonymise(docs, pseudonym_key())


def judged_documents(spark: SparkSession, source: str) -> DataFrame:
    """Quality measures of all documents, which to keep, and a digest of each without its host's shared lines."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text", "source")
    judged = judge_quality(docs)
    return judged.withColumn("cleaned_sha256", F.sha2("text", 256)).drop("text", "source")


def licensed_documents(spark: SparkSession, source: str) -> DataFrame:
    """The licences that each document states."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    return find_licences(docs, known_licences(spark))


def without_repeats(spark: SparkSession, source: str) -> DataFrame:
    """What is left of each document without passages that occur elsewhere."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    lengths = F.transform("removed", lambda r: r["stop"] - r["start"])
    return remove_repeats(docs).select(
        F.col("id").alias("doc_id"), "n_bytes",
        F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    vectors = spark.read.parquet(f"{source}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = top_matches(vectors, F.col("id") % 50 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
