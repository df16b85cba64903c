"""From raw documents to encoded training texts, stage by stage.

Every stage takes all documents that its predecessor kept, as a table on disk.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from surveylake.llm import byte_bpe, language_id, secret_scan, simhash_neardup, source_mixing
from surveylake.llm.work import read_corpus, written


def keep_known_languages(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without letters or in no language that the corpus names."""
    return language_id.with_known_language(documents, language_id.train(documents))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash_neardup.drop_near_duplicates(documents)


def redact_secrets(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces passwords, keys and other secrets in the texts."""
    ratios = secret_scan.train_ratios(secret_scan.labelled_strings(documents))
    return secret_scan.redact(documents, ratios)


def mix_domains(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats documents of domains that are short of tokens."""
    return source_mixing.mix(documents, read_corpus(spark, tables_dir, "labels", "doc_id", "quality", "toxic"))


def encode_texts(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Adds the token ids of each text."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))
    return byte_bpe.encode_texts(documents, ranks)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_domains),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stages applied to ``<tables_dir>/documents.parquet``, each written and read again."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        documents = written(stage(spark, documents, tables_dir))
    return documents
