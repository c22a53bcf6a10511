import numpy as np
from pyspark.sql import functions as F

from loglens.llm.quality import isotonic, keep_good_documents, score_quality


def test_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    rows = score_quality(docs, labels).where("held_out").join(labels, "doc_id").collect()
    good = [r["predicted"] for r in rows if r["quality"] == 1]
    bad = [r["predicted"] for r in rows if r["quality"] == 0]
    assert np.mean(good) > 0.98 and np.mean(bad) < 0.08


def test_isotonic_regression_is_monotone_and_pools():
    scores, values = isotonic(np.arange(5.0), np.array([0, 9, 2, 8, 10.0]), np.full(5, 10.0))
    assert (np.diff(values) >= 0).all() and len(scores) == 4
    assert values[1] == (11 + 0.5) / 21


def test_odd_rows_are_scored_and_stay_whole(spark, odd_docs, odd_rows, no_docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(3, None), (None, 1)], "doc_id long, quality int")
    rows = score_quality(odd_docs, labels).collect()
    assert len(rows) == len(odd_rows) and all(0 <= r["score"] <= 1 for r in rows)
    assert keep_good_documents(odd_docs, labels, threshold=0.0).columns == odd_docs.columns
    assert keep_good_documents(odd_docs, labels, threshold=0.0).count() == len(odd_rows)
    assert score_quality(no_docs, labels).count() == 0
    unlabelled = score_quality(odd_docs, labels.limit(0)).agg(F.min("score"), F.max("score")).first()
    assert tuple(unlabelled) == (0.5, 0.5)
