"""The operators applied to a folder of tables, as named queries.

Each takes ``(spark, tables)``, where ``tables`` is a folder with
``documents.parquet``, ``labels.parquet``, ``benchmark.parquet`` and
``embeddings.parquet``, and works on the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (alignment, embeddings, language_model, leaks, lines, mixing, neighbours, passages, quality, sharding,
               simhash, toxicity)


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The documents as a training mixture in which small sources are lifted."""
    return mixing.mix_sources(_table(spark, tables, "documents"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's probability of being toxic, learned outside one fold of three."""
    held_out = F.coalesce(quality.label_fold(3), F.lit(-1)) == 1
    found = toxicity.score_toxicity(_table(spark, tables, "documents"), _table(spark, tables, "labels"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_log_probability(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is under a language model of those outside one fold of seven."""
    held_out = F.coalesce(quality.label_fold(7), F.lit(-1)) == 2
    found = language_model.score_texts(_table(spark, tables, "documents"), learn=~held_out)
    return found.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")


def documents_without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, how many words it has and how many an earlier document has too, and a digest of what is left."""
    found = passages.drop_repeated_passages(_table(spark, tables, "documents"), length=13)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, how many lines it has and how many are boilerplate, and a digest of what is left."""
    found = lines.drop_repeated_lines(_table(spark, tables, "documents"), min_documents=10)
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's fingerprint and the group of near-duplicates it belongs to."""
    return simhash.simhash_groups(_table(spark, tables, "documents"), words=4, radius=4)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's probability of being good text."""
    return quality.score_quality(_table(spark, tables, "documents"), _table(spark, tables, "labels"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's shard of eight with nearly equal bytes, and its place in it."""
    found = sharding.shard_documents(_table(spark, tables, "documents"), shards=8)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """The benchmark items that each document contains, and with how many edits."""
    return leaks.find_leaks(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def similar_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Each vector's number of near-duplicates and the group it belongs to."""
    return embeddings.similar_vectors(_table(spark, tables, "embeddings"), cosine=0.9)


def token_alignment(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer cover each document, and how usual their links are.

    ``tokenizers`` is the folder of their files, by default that in the environment variable ``TOKENIZER_DIR``.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    found = alignment.align_tokens(_table(spark, tables, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                   os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return neighbours.nearest_vectors(_table(spark, tables, "embeddings"), F.col("vec_id") % 100 == 0, k=10)
