import numpy as np
from pyspark.sql import functions as F

from loglens.llm.neighbours import nearest_vectors


def test_recall_against_brute_force(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(40, 32))
    vectors = (centres[random.integers(0, 40, 3000)] + random.normal(size=(3000, 32)) * 0.6).astype(np.float32)
    vectors[100:160] = vectors[40]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] + [1.0] * 31, [1.0, 2.0], [1.5, 2.0]]
    rows = [(i, v, 1) for i, v in enumerate([*vectors.tolist(), *odd])] + [(None, vectors[0].tolist(), 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, node int")
    exact = vectors.astype(np.float64)
    queries = range(0, 3000, 20)
    for tile, hot in ((32_768, 1_000_000), (100, 2)):
        got = {}
        for r in nearest_vectors(table, F.col("vec_id") % 20 == 0, tile=tile, hot_rows=hot).collect():
            got.setdefault(r["query_id"], {})[r["rank"]] = (r["score"], r["vec_id"])
        met = 0
        for q in queries:
            apart = np.sqrt(((exact - exact[q]) ** 2).sum(1))
            want = sorted((d, i) for i, d in enumerate(apart.tolist()) if i != q)[:10]
            found = [got[q][rank] for rank in range(1, 11)]
            assert len(got[q]) == 10 and found == sorted(found)
            assert all(abs(apart[i] - d) < 1e-12 and i != q for d, i in found)
            met += len({i for _, i in found} & {i for _, i in want})
        assert met >= 0.95 * 10 * len(queries)
        # Sixty equal vectors: the smallest ids come first.
        assert [i for _, i in (got[120][rank] for rank in range(1, 11))] == [40, *range(100, 109)]
        assert set(got) == set(queries) and len(got) == len(queries)


def test_few_and_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_vectors(none, F.lit(True)).count() == 0
    rows = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [3.0, 4.0]), (4, None), (5, [1.0])]
    few = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(few, F.col("vec_id").isin(1, 5)).collect()
    assert [tuple(r) for r in found] == [(1, 1, 2, 2**0.5), (1, 2, 3, 20**0.5)]
