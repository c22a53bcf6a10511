import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.llm import exchange
from loglens.llm.language_model import Interpolation, score_texts


def tokens(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


@pytest.mark.parametrize("size", [exchange.BATCH_BYTES, 20_000])
def test_counts_match_brute_force(odd_docs, odd_rows, monkeypatch, size):
    monkeypatch.setattr(exchange, "BATCH_BYTES", size)
    seen = Counter(t for doc, text, *_ in odd_rows if doc % 3 for t in tokens(text))
    total = sum(seen.values())
    got = score_texts(odd_docs, F.col("doc_id") % 3 != 0).collect()
    assert len(got) == len(odd_rows)
    want = {doc: tokens(text) for doc, text, *_ in odd_rows}
    for r in got:
        words = want[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(seen[w] > 0 for w in words), total)
        assert r["learn"] == (r["doc_id"] % 3 != 0)
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9) and r["score"] < 0


def test_probabilities_add_up_to_one():
    # Two documents to learn from: "a b" and "a".
    model = Interpolation(tokens=5, vocabulary=3, documents=2)
    words, after_a = {"a": 2, "b": 1, None: 2, "unknown": 0}, {"a": 0, "b": 1, None: 1, "unknown": 0}
    total = 0.0
    for word, count in words.items():
        bucket, estimates = model.estimates(exchange.pack_counts(np.array([2, count, 2, after_a[word]])))
        total += (model.weights[bucket] * estimates).sum(axis=1)[1]
    assert math.isclose(total, 1)


def test_model_beats_single_words_on_held_out_text(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    rows = score_texts(docs, F.col("doc_id") % 7 != 2).where("not learn")
    base, score, count = rows.agg(F.sum("base_score"), F.sum("score"), F.sum("n_tokens")).first()
    assert (score - base) / count > 0.05


def test_no_documents(no_docs, odd_docs):
    assert score_texts(no_docs, F.lit(True)).count() == 0
    assert score_texts(odd_docs, F.lit(False)).agg(F.max("n_known"), F.max("score")).first() == (0, 0.0)
