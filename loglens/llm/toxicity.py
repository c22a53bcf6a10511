"""Scoring texts for toxicity with a recurrent network over all their windows, learned from labelled documents."""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterable
from math import copysign, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .recurrent import Network

WINDOW, STRIDE = 32, 24
GRAM = 4
LONGEST_START = 6
INPUTS = 6
# Labelled documents that the model is fitted to, of either label.
SAMPLE_TOXIC, SAMPLE_CLEAN = 1500, 3000
LEAST_DOCUMENTS = 4
# Updates of the network after each selection of windows, however few documents there are.
LEAST_UPDATES = 120
CACHED_WORDS = 1 << 17
WINDOWS_AT_ONCE = 1024


def grams(word: str) -> list[str]:
    """The word's runs of characters, with its start and end marked, and its first few characters."""
    marked = f"^{word}$"
    return [marked[i:i + GRAM] for i in range(max(len(marked) - GRAM + 1, 1))] + [
        marked[:n] for n in range(GRAM + 1, min(LONGEST_START + 1, len(marked)))]


class Evidence:
    """How much more often words and character runs occur in toxic documents, as the network's inputs."""

    def __init__(self, texts: list[list[str]], labels: np.ndarray) -> None:
        found = {True: Counter(), False: Counter()}
        for words, label in zip(texts, labels):
            distinct = set(words)
            found[bool(label)].update({g for w in distinct for g in grams(w)} | {f" {w}" for w in distinct})
        toxic, clean = max(int(labels.sum()), 1), max(int((1 - labels).sum()), 1)
        self.odds = {}
        for name in found[True].keys() | found[False].keys():
            a, b = found[True][name], found[False][name]
            if a + b >= LEAST_DOCUMENTS:
                odds = log((a + 1) / (toxic + 2)) - log((b + 1) / (clean + 2))
                doubt = 0.7 * sqrt(1 / (a + 1) + 1 / (b + 1))  # few documents prove little
                if abs(odds) > doubt:
                    self.odds[name] = (odds - copysign(doubt, odds)) / 4

    def of(self, word: str) -> tuple[float, ...]:
        """Inputs for one word: its own evidence, then the highest, mean and lowest of its character runs."""
        odds = self.odds.get
        known = [odds(g, 0.0) for g in grams(word)]
        return odds(f" {word}", 0.0), max(known), sum(known) / len(known), min(known), min(len(word), 20) / 10, 1.0


class WordInputs:
    """The inputs of the words met so far, as rows of a table; row 0 stands for no word."""

    def __init__(self, evidence: Evidence) -> None:
        self.evidence, self.places = evidence, {}
        self.values = array("f", [0.0] * INPUTS)

    def place(self, words: list[str]) -> np.ndarray:
        for word in set(words).difference(self.places):
            self.places[word] = len(self.places) + 1
            self.values.extend(self.evidence.of(word))
        return np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))

    def table(self) -> np.ndarray:
        return np.array(self.values, np.float32).reshape(-1, INPUTS)


def windows(places: np.ndarray) -> np.ndarray:
    """All windows of a text, each overlapping the next; a short last one is filled up with 0."""
    count = max(-(-(len(places) - WINDOW) // STRIDE), 0) + 1
    padded = np.zeros((count - 1) * STRIDE + WINDOW, np.int64)
    padded[:len(places)] = places
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]


class ToxicityModel:
    def __init__(self, evidence: Evidence, network: Network) -> None:
        self.evidence, self.network = evidence, network

    def window_scores(self, table: np.ndarray, every: np.ndarray) -> np.ndarray:
        projected = self.network.project(table)
        parts = [self.network.forward(projected, part, part > 0)[0]
                 for part in np.split(every, range(WINDOWS_AT_ONCE, len(every), WINDOWS_AT_ONCE))]
        return np.concatenate(parts)

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        """Each text's score: that of its most toxic window."""
        out: list[np.ndarray] = []
        inputs, waiting, held = WordInputs(self.evidence), [], 0

        def finish() -> None:
            sizes = [len(w) for w in waiting]
            found = self.window_scores(inputs.table(), np.concatenate(waiting))
            out.append(np.maximum.reduceat(found, np.cumsum([0, *sizes[:-1]])))

        for text in texts:
            waiting.append(windows(inputs.place((text or "").lower().split())))
            held += len(waiting[-1])
            if held > 64 * WINDOWS_AT_ONCE or len(inputs.places) > CACHED_WORDS:
                finish()
                waiting, held = [], 0
                if len(inputs.places) > CACHED_WORDS:
                    inputs = WordInputs(self.evidence)
        if waiting:
            finish()
        return np.concatenate(out) if out else np.zeros(0)


def fit_toxicity_model(texts: list[str | None], labels: np.ndarray, selections: int = 3, rounds: int = 6) -> ToxicityModel:
    """Fit to labelled texts, of which only a few words may make a text toxic.

    The network sees one window of each text: first the one with the most
    evidence, then, in each further selection, the one it finds most toxic itself.
    """
    split = [(text or "").lower().split() for text in texts]
    evidence = Evidence(split, labels)
    inputs = WordInputs(evidence)
    found = [windows(inputs.place(words)) for words in split]
    table, every = inputs.table(), np.concatenate(found)
    ends = np.cumsum([len(w) for w in found])
    starts = ends - [len(w) for w in found]
    model = ToxicityModel(evidence, Network(INPUTS))
    likely = table[:, :2].sum(axis=1)
    scores = np.concatenate([likely[part].max(axis=1) for part in np.array_split(every, 64)])
    random = np.random.default_rng(1)
    for _ in range(selections):
        top = np.array([a + scores[a:b].argmax() for a, b in zip(starts, ends)])
        other = random.integers(starts, ends)[labels == 0]
        chosen = np.concatenate([top, other])
        known = np.concatenate([labels, np.zeros(len(other))]).astype(np.float32)
        model.network.train(table, every[chosen], every[chosen] > 0, known, rounds, LEAST_UPDATES)
        scores = model.window_scores(table, every)
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, toxic: int = SAMPLE_TOXIC,
                   clean: int = SAMPLE_CLEAN) -> ToxicityModel | None:
    """A model of ``labels.toxic`` from a sample of the labelled documents whose ``doc_id`` satisfies ``learn``.

    The sample has at most ``toxic`` documents of label 1 and ``clean`` of label
    0, picked by a hash of ``doc_id``; only those texts reach the driver.
    Returns None if either label is missing.
    """
    known = labels.where(learn & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic").distinct()
    order = F.xxhash64(F.lit("sample"), "doc_id")
    sample = None
    for label, most in ((1, toxic), (0, clean)):
        part = known.where(F.col("toxic") == label).orderBy(order, "doc_id").limit(most)
        sample = part if sample is None else sample.union(part)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "toxic")
    rows = sorted(rows.collect(), key=lambda r: (r[0], r[1] or "", r[2]))
    marks = np.array([r[2] for r in rows], float)
    if len(set(marks)) < 2:
        return None
    return fit_toxicity_model([r[1] for r in rows], marks)


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` for every row of ``docs`` (``doc_id``, ``text``).

    ``score`` is the probability that the text is toxic: that of the most toxic
    of its windows of ``WINDOW`` words, which start every ``STRIDE`` words and cover
    the whole text.  The model learns from labelled documents that satisfy ``learn`` (see
    :func:`learn_toxicity`).  ``predicted`` is 1 from ``threshold`` on.

    Null texts count as empty and get a score too.  If one label is missing
    among the labelled documents, every score is 0.  Repeated rows are scored
    each; other columns are ignored.
    """
    model = learn_toxicity(docs, labels, learn)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(t.as_py() for t in texts).astype(np.float64))

    scored = docs.select("doc_id", (F.lit(0.0) if model is None else score(F.col("text"))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
