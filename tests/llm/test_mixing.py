from collections import Counter

import pytest
from pyspark.sql import functions as F

from loglens.llm.mixing import mix_sources, poisson


@pytest.mark.parametrize("mean", [0.0, 0.3, 4.0, 100.0])
def test_poisson_moments(spark, mean):
    counts = spark.range(20_000).select(poisson(F.lit(mean), F.col("id")).alias("n"))
    got = counts.agg(F.avg("n"), F.var_samp("n")).first()
    assert abs(got[0] - mean) <= 5 * (mean / 20_000) ** 0.5
    assert abs(got[1] - mean) <= 0.05 * mean + 1e-9


def test_shares_follow_the_weights(spark):
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.lit("x" * 9).alias("text"),
        F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"))
    mixed = Counter(r["source"] for r in mix_sources(docs, {"small": 1, "large": 1}).select("source").collect())
    assert abs(mixed["small"] - 15_000) < 1000 and abs(mixed["large"] - 15_000) < 1000
    lifted = Counter(r["source"] for r in mix_sources(docs, smoothing=0.5).select("source").collect())
    assert abs(lifted["small"] / sum(lifted.values()) - 0.25) < 0.02


def test_rows_stay_whole_and_runs_repeat(odd_docs, odd_rows):
    once, again = (Counter(map(tuple, mix_sources(odd_docs).collect())) for _ in range(2))
    assert once == again
    assert set(once) <= set(map(tuple, odd_rows))
    assert mix_sources(odd_docs).columns == odd_docs.columns


def test_no_documents(no_docs):
    assert mix_sources(no_docs).count() == 0
