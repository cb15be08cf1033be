"""From raw documents to packed training sequences.

The stages drop documents that the quality rules reject, keep one document of each group of
near-copies, blank out secrets, and pack what is left into sequences with a steady mixture of
sources. Each stage's result is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.llm import jobs, mixture_packing, quality_rules, secret_ledger, simhash
from ordermart.llm.storage import stored

#: Workers stay alive between stages, so the packing stage's words take memory from all others.
WORD_CACHE = 48 << 20


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that pass the quality rules, whose cutoffs are fitted on the table labels."""
    return quality_rules.without_poor_documents(docs, jobs.table(spark, data_dir, "labels"))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return simhash.without_near_copies(docs)


def secrets_hidden(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with asterisks in place of secrets."""
    return secret_ledger.without_secrets(docs)


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of documents that make up the training sequences, with their token ids."""
    return mixture_packing.pack_documents(docs, jobs.tokenizer(jobs.WORD_TOKENIZER), end_id=1, cache_bytes=WORD_CACHE)


STAGES = [
    ("quality rules", good_documents),
    ("near-copies", one_of_each),
    ("secrets", secrets_hidden),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table documents of a data folder."""
    docs = jobs.table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
