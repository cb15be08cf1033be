"""Ready-made runs of the corpus operators over the tables of one data folder.

Every function takes (spark, data_dir) and reads whole Parquet tables from that folder. The
tokenizer files lie in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import (centroids, contiguous_shards, fill_in_middle, hidden_markov, mixture_packing, piece_encoding, pseudonyms,
                           quality_rules, secret_ledger, shared_lines, simhash, token_blocks, vector_links)
from ordermart.llm.storage import new_folder

WORD_TOKENIZER, PIECE_MODEL = "word_bpe_49k.json", "piece_bpe_32k.model"
SHARDS = 16


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as packed blocks, read them back and digest them."""
    path = new_folder(spark)
    token_blocks.write_token_table(table(spark, data_dir, "documents"), path, tokenizer(WORD_TOKENIZER), end_id=2)
    return token_blocks.read_token_table(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents by word shares and by a hidden Markov model."""
    return hidden_markov.score_texts(table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with nearly equal SimHash fingerprints."""
    return simhash.near_copies(table(spark, data_dir, "documents"))


def pseudonyms_for_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms of the same format.

    The key comes from the environment variable PSEUDONYM_KEY; the fallback suits trials only.
    """
    key = os.environ.get("PSEUDONYM_KEY", "trial key")
    return pseudonyms.pseudonymized(table(spark, data_dir, "documents").select("doc_id", "text"), key)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where secrets lie in all documents: counts by kind, and the spans."""
    found = secret_ledger.find_secrets(table(spark, data_dir, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in secret_ledger.BASE]
    base = F.filter("spans", lambda s: s["kind"].isin(*secret_ledger.BASE))
    return found.select("doc_id", *counts, F.sha2(secret_ledger.described(base).cast("binary"), 256).alias("base_sha256"),
                        secret_ledger.described(F.col("spans")).alias("spans"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return vector_links.linked_vectors(table(spark, data_dir, "embeddings"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of all documents, and which of them to keep."""
    return quality_rules.judged(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens with a steady mixture of sources."""
    packed = mixture_packing.pack_documents(table(spark, data_dir, "documents"), tokenizer(WORD_TOKENIZER), end_id=1)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in shards of nearly equal bytes, equal texts together."""
    placed = contiguous_shards.write_shards(table(spark, data_dir, "documents").select("doc_id", "text"), SHARDS)
    return placed.select("doc_id", contiguous_shards.row_bytes().alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The piece ids of all documents, and whether they decode to the same text."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return piece_encoding.with_round_trip(docs, tokenizer(PIECE_MODEL))


def infill_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with a part from the middle moved to the end, digested, and restored as a check."""
    return fill_in_middle.round_trip_digests(fill_in_middle.output_pieces(table(spark, data_dir, "documents")))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in 40 clusters, with their distance to the cluster's centroid."""
    return centroids.clustered(table(spark, data_dir, "embeddings")).withColumn("centroid_sha256", centroids.digest()).drop("centroid")


def unshared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the long lines that three or more of them share."""
    left = shared_lines.without_shared_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
