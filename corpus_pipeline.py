"""From raw documents to training shards: keep good text, once, without benchmark leaks, mixed and sharded.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, tables)`` and
returns a DataFrame; :func:`run` writes every result as Parquet to the shared
checkpoint folder and reads it again as the next step's ``docs``, so a lost
executor never repeats more than one step.  ``tables`` is the folder of the
``documents``, ``labels`` and ``benchmark`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.llm import leaks, mixing, quality, sharding, simhash
from loglens.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labelled rows among ``docs``."""
    return quality.keep_good_documents(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each_group(docs, words=4, radius=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return leaks.drop_leaking_documents(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target shares."""
    return mixing.mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with their shard of eight and their place in it."""
    return sharding.shard_documents(docs, shards=8)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the sharded corpus."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
