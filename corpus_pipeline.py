"""A training corpus from raw documents, in stages that can be run one by one.

Each stage takes (spark, documents, landing folder) and returns documents in the same
columns; the last one adds their token ids. ``run`` stores every stage's result, so a
lost executor or a stopped run never repeats earlier stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe
from strata.llm.contamination import remove_leaks
from strata.llm.jobs import pseudonym_key
from strata.llm.language import identify, learn
from strata.llm.pseudonyms import pseudonymise
from strata.llm.similarity_join import keep_one_of_each
from strata.llm.tables import stored

#: Share of a text's letters that its main language must hold.
MAIN_LANGUAGE_SHARE = 0.5


def _measured(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with the number of characters of the present text."""
    length = F.length("text").cast("long")
    return docs.select(*(length.alias(c) if c == "n_chars" else c for c in columns))


def known_language(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keeps documents that have letters and one main language."""
    found = identify(docs, learn(docs))
    return found.where((F.col("lang_pred") != "und") & (F.col("score") >= MAIN_LANGUAGE_SHARE)).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its five-word sequences."""
    return keep_one_of_each(docs)


def without_test_items(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Removes passages of ten words or more that stand in a benchmark item."""
    return _measured(remove_leaks(docs, spark.read.parquet(f"{source}/benchmark.parquet")), docs.columns)


def with_pseudonyms(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Replaces personal values, keyed by PSEUDONYM_KEY or, without it, a key for this run alone."""
    return _measured(pseudonymise(docs, pseudonym_key()), docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Adds the token ids; the tokenizer file lies in the folder TOKENIZER_DIR."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near copies", without_near_copies),
    ("test items", without_test_items),
    ("personal data", with_pseudonyms),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """All stages over the documents of a landing folder."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source), f"corpus-{name.replace(' ', '-')}")
    return docs
