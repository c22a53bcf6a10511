from math import exp, tanh

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.llm.recurrent import Network
from loglens.llm.toxicity import STRIDE, WINDOW, score_toxicity, windows


def test_gradients_match_differences():
    random = np.random.default_rng(0)
    network = Network(3)
    network.parts = {name: part.astype(np.float64) for name, part in network.parts.items()}
    rows, labels = random.normal(size=(9, 3)), np.array([0.0, 1.0, 1.0])
    rows[0] = 0
    places = random.integers(1, 9, (3, 5))
    places[1, 3:] = 0

    def loss():
        p = network.forward(network.project(rows), places, places > 0)[0]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    slopes = network.gradients(rows, places, places > 0, labels)
    for name, part in network.parts.items():
        spot = tuple(random.integers(0, n) for n in part.shape)
        kept = part[spot]
        part[spot] = kept + 1e-2
        high = loss()
        part[spot] = kept - 1e-2
        low = loss()
        part[spot] = kept
        assert abs((high - low) / 2e-2 - slopes[name][spot]) < 1e-4, name


def test_forward_pass_by_hand():
    network, random = Network(3), np.random.default_rng(4)
    rows = random.normal(size=(6, 3)).astype(np.float32)
    rows[0] = 0
    places = np.array([[1, 4, 2, 5], [3, 1, 0, 0]])
    parts = {name: part.tolist() for name, part in network.parts.items()}

    def times(vector, matrix):
        return [sum(v * line[j] for v, line in zip(vector, matrix)) for j in range(len(matrix[0]))]

    def logistic(x):
        return 1 / (1 + exp(-x))

    def read(way, sequence):
        n = len(parts[f"{way}_state"])
        state, states = [0.0] * n, []
        for row in sequence:
            given = [a + b for a, b in zip(times(row, parts[f"{way}_in"]), parts[f"{way}_bias"])]
            gates = [logistic(a + b) for a, b in zip(given, times(state, parts[f"{way}_gates"]))]
            held = times([r * s for r, s in zip(gates[n:], state)], parts[f"{way}_state"])
            state = [(1 - u) * s + u * tanh(a + b) for u, s, a, b in zip(gates, state, given[2 * n:], held)]
            states.append(state)
        return states

    found = network.forward(network.project(rows), places, places > 0)[0]
    for sequence, score in zip(places, found):
        read_rows = rows[sequence].tolist()
        states = [a + b for a, b in zip(read("on", read_rows), reversed(read("back", read_rows[::-1])))]
        weights = [exp(sum(a * b for a, b in zip(s, parts["attend"]))) if place else 0.0 for s, place in zip(states, sequence)]
        pooled = [sum(w * s[j] for w, s in zip(weights, states)) / sum(weights) for j in range(len(states[0]))]
        assert abs(logistic(sum(a * b for a, b in zip(pooled, parts["judge"])) + parts["level"][0]) - score) < 1e-5


def test_windows_cover_whole_texts():
    for n in (0, 1, WINDOW, WINDOW + 1, WINDOW + STRIDE, 500):
        found = windows(np.arange(1, n + 1))
        assert set(found.ravel()) - {0} == set(range(1, n + 1)) and found.shape[1] == WINDOW


# About 30 toxic documents teach the smaller table's model, about 300 the larger one's.
@pytest.mark.parametrize("size, least_found, most_flagged", [("sf0.01", 0.5, 0.05), ("sf0.1", 0.75, 0.02)])
def test_held_out_documents(spark, data_dir, size, least_found, most_flagged):
    docs, labels = (spark.read.parquet(f"{data_dir}/{size}/{name}.parquet") for name in ("documents", "labels"))
    rows = score_toxicity(docs, labels, F.col("doc_id") % 3 != 1).where("doc_id % 3 = 1").join(labels, "doc_id").collect()
    toxic = [r["predicted"] for r in rows if r["toxic"] == 1]
    clean = [r["predicted"] for r in rows if r["toxic"] == 0]
    assert np.mean(toxic) > least_found and np.mean(clean) < most_flagged


def test_odd_rows_are_scored(spark, odd_docs, odd_rows, no_docs):
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(60)] + [(3, None), (None, 1)], "doc_id long, toxic int")
    rows = score_toxicity(odd_docs, labels, F.lit(True)).collect()
    assert len(rows) == len(odd_rows) and all(0 <= r["score"] <= 1 for r in rows)
    assert score_toxicity(no_docs, labels, F.lit(True)).count() == 0
    assert score_toxicity(odd_docs, labels.where("toxic = 0"), F.lit(True)).agg(F.max("score")).first()[0] == 0
