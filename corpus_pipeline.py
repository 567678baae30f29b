"""Prepares training sequences from a folder of tables.

Low-quality documents go, one document of each group of near copies stays, secrets are
masked, sources are mixed to their target weights, and the result is packed into
sequences. Each stage reads what the stage before it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.llm import ngram_join, packing, quality_rules, secret_scan, source_mixing
from linkrank.llm.token_ids import tokenizer_file
from linkrank.session import work_path


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the fixed rules and those learned from ``labels``."""
    return quality_rules.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def different_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is linked by a similarity of 0.8 on five-word shingles."""
    return ngram_join.keep_one_of_each(docs)


def masked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced in their texts."""
    return secret_scan.mask_secrets(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return source_mixing.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents with their places in sequences."""
    return packing.pack(docs, tokenizer_file(), with_ids=True)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", different_documents),
    ("secrets", masked_documents),
    ("source mix", mixed_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder."""
    path = work_path(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
