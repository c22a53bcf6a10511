import numpy as np

from loglens.llm.embeddings import cells_of, similar_vectors


def test_links_match_brute_force(spark):
    random = np.random.default_rng(4)
    centres = random.normal(size=(25, 8))
    vectors = np.concatenate([centres + random.normal(size=(25, 8)) * s for s in (0.1, 0.3, 0.5, 0.0, 0.0)])
    vectors = [v.tolist() for v in vectors.astype(np.float32)]
    odd = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7,
           [1.0, 2.0], [2.0, 4.0], [3e38] * 8, [1e-38] * 8]
    rows = list(enumerate(vectors + odd))
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, links int")
    near = {i: {i} for i, _ in rows}
    for i, v in rows:
        for j, w in rows:
            a, b = (np.array([np.nan if x is None else x for x in (u or [])], float) for u in (v, w))
            if i != j and len(a) == len(b) > 0 and np.isfinite(a + b).all() and a.any() and b.any():
                a, b = a / np.abs(a).max(), b / np.abs(b).max()
                if a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.9:
                    near[i].add(j)
    labels = {i: i for i in near}
    for _ in rows:
        labels = {i: min(labels[j] for j in near[i]) for i in near}
    for tile, hot in ((8192, 1_000_000), (16, 1)):
        got = similar_vectors(table, tile=tile, hot_rows=hot).collect()
        assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got} == {
            i: (len(near[i]) - 1, labels[i], labels[i] == i) for i in near}
        assert len(got) == len(rows)


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert similar_vectors(none).count() == 0
    assert similar_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")).collect() == [
        (1, 0, 1, True)]


def test_pairs_of_cells_meet_once(spark):
    vectors = np.random.default_rng(5).normal(size=(200, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "node long, vector array<float>")
    pivots = vectors[:5] / np.linalg.norm(vectors[:5], axis=1, keepdims=True)
    dealt = cells_of(table, pivots, 0.4).collect()
    homes = {r["node"]: r["cell"] for r in dealt if r["home"]}
    assert len(homes) == len(vectors) < len(dealt)
    assert all(r["cell"] < homes[r["node"]] for r in dealt if not r["home"])


def test_different_vectors_with_one_id(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.1]), (3, [0.1, 1.0]), (3, [0.1, 1.0]), (4, [-1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    for tile in (8192, 1):
        assert sorted(map(tuple, similar_vectors(table, tile=tile).collect())) == [
            (1, 3, 1, True), (1, 3, 1, True), (2, 1, 1, False), (3, 2, 1, False), (3, 2, 1, False), (4, 0, 4, True)]
