"""Scoring text quality with a kernel classifier over document statistics, learned from labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ..session import checkpoint_root

# Kinds of bytes whose share in a text tells prose from junk.
BYTE_KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "blank": b" \t\r\x0b\x0c",
    "line": b"\n",
    "sentence": b".,;:?'\"-()",
    "shout": b"!",
    "markup": b"|<>{}[]=/\\_",
    "symbol": b"#$%&*+@^~`",
    "other": bytes(range(128, 256)),
}
N_STATISTICS = len(BYTE_KINDS) + 5
SCORE_BINS = 1000


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of numbers between 0 and about 1 for each text: shares of bytes by kind, lengths and repetition.

    Null texts count as empty.
    """
    kinds = np.zeros((256, len(BYTE_KINDS)))
    for column, members in enumerate(BYTE_KINDS.values()):
        kinds[list(members), column] = 1
    out = np.zeros((len(texts), N_STATISTICS))
    for row, text in enumerate(texts.cast(pa.binary())):
        body = text.as_py() or b""
        counts = np.bincount(np.frombuffer(body, np.uint8), minlength=256) @ kinds
        lines = body.split(b"\n")
        words = counts[3] + counts[4] + 1
        tokens = body.split()
        stutter = sum(map(eq, tokens, tokens[1:])) / max(len(tokens), 1)  # words that repeat the one before
        out[row, :-5] = np.sqrt(counts / max(len(body), 1))
        out[row, -5:] = (np.log1p(len(body)) / 16, min(len(body) / words / 16, 2), 1 - len(set(lines)) / len(lines),
                         np.log1p(len(body) / len(lines)) / 16, np.sqrt(stutter))
    return out


@F.arrow_udf(ArrayType(DoubleType()))
def statistics_of(texts: pa.Array) -> pa.Array:
    found = statistics(texts)
    return pa.ListArray.from_arrays(np.arange(0, found.size + 1, N_STATISTICS, dtype=np.int32), pa.array(found.ravel()))


@dataclass(frozen=True)
class QualityModel:
    """Random Fourier features, their ridge weights, and the calibration from raw score to probability."""

    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    probability: np.ndarray

    def score(self, found: np.ndarray) -> np.ndarray:
        return np.interp(fourier(found, self.directions, self.phases) @ self.weights, self.raw, self.probability)


def fourier(found: np.ndarray, directions: np.ndarray, phases: np.ndarray) -> np.ndarray:
    """Features whose inner product approximates a Gaussian kernel of the statistics, and a constant."""
    waves = np.cos(found @ directions + phases) * np.sqrt(2 / len(phases))
    return np.hstack([waves, np.ones((len(found), 1))])


def isotonic(scores: np.ndarray, positives: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing fit of positives / totals over increasing scores: block centres and their values.

    Each block is smoothed by half a case of either label, so no probability is 0 or 1.
    """
    blocks: list[list[float]] = []  # weighted score, positives, total
    for s, p, n in zip(scores, positives, totals):
        blocks.append([s * n, p, n])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    found = np.array(blocks)
    return found[:, 0] / found[:, 2], np.maximum.accumulate((found[:, 1] + 0.5) / (found[:, 2] + 1))


def fit_quality_model(labelled: DataFrame, features: int = 256, gamma: float = 4.0, ridge: float = 1e-3,
                      seed: int = 7) -> QualityModel:
    """Fit to all rows of ``labelled``: ``statistics`` (see :func:`statistics_of`) and ``label`` (0 or 1).

    Every partition sums its part of the normal equations, and Spark adds the
    parts up cell by cell, so the driver receives one matrix whatever the
    number of rows.  The ridge scores are then counted in ``SCORE_BINS`` bins by
    label, and isotonic regression turns them into probabilities.

    Rows with a null label are ignored.  Without any labelled row every text
    scores 0.5.
    """
    checkpoint_root(labelled.sparkSession)
    random = np.random.default_rng(seed)
    directions = random.normal(0, np.sqrt(2 * gamma), (N_STATISTICS, features))
    phases = random.uniform(0, 2 * np.pi, features)
    rows = labelled.where(F.col("label").isNotNull()).select("statistics", F.col("label").cast("double").alias("label"))
    rows = rows.checkpoint()
    width = features + 2  # the features, the constant and the label

    def arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        found = batch.column("statistics").flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)
        return fourier(found, directions, phases), batch.column("label").to_numpy(zero_copy_only=False)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            joined = np.column_stack(arrays(batch))
            total += joined.T @ joined
        if total.any():
            cells = np.arange(width * width, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel())], names=["cell", "value"])

    parts = rows.mapInArrow(sums, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect()
    if not parts:
        return QualityModel(directions, phases, np.zeros(features + 1), np.zeros(1), np.array([0.5]))
    total = np.zeros(width * width)
    total[[r[0] for r in parts]] = [r[1] for r in parts]
    total = total.reshape(width, width)
    penalty = ridge * total[-2, -2] * np.eye(width - 1)
    penalty[-1, -1] = 1e-9
    weights = np.linalg.solve(total[:-1, :-1] + penalty, total[:-1, -1])

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, label = arrays(batch)
            places = np.clip((found @ weights + 0.5) / 2, 0, 1) * SCORE_BINS
            yield pa.RecordBatch.from_arrays([pa.array(places.astype(np.int64)), pa.array(label)], names=["bin", "label"])

    bins = rows.mapInArrow(binned, "bin long, label double").groupBy("bin").agg(
        F.sum("label"), F.count(F.lit(1))).orderBy("bin").collect()
    places, positives, totals = (np.array([r[i] for r in bins], float) for i in range(3))
    return QualityModel(directions, phases, weights, *isotonic((places + 0.5) / SCORE_BINS * 2 - 0.5, positives, totals))


def quality_score(model: QualityModel, found: Column) -> Column:
    """The probability, by ``model``, that a text with the statistics ``found`` is of good quality."""
    @F.arrow_udf("double")
    def score(rows: pa.Array) -> pa.Array:
        return pa.array(model.score(rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)))

    return score(found)


def label_fold(folds: int) -> Column:
    """A document's fold, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def learn_quality(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2) -> tuple[QualityModel, DataFrame]:
    """Learn ``labels.quality`` from all labelled documents outside the fold ``held_out``.

    Returns the model and the statistics of all documents (``doc_id``,
    ``statistics``), written to the checkpoint folder, so that each text is read
    once.  Texts are not shuffled.  A repeated ``doc_id`` counts each time.
    """
    checkpoint_root(docs.sparkSession)
    found = docs.select("doc_id", statistics_of(F.coalesce("text", F.lit(""))).alias("statistics")).checkpoint()
    known = labels.select("doc_id", F.col("quality").alias("label")).where(label_fold(folds) != held_out)
    return fit_quality_model(found.join(known, "doc_id")), found


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2,
                  threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``docs`` (``doc_id``, ``text``).

    ``score`` is the probability of good quality, learned from the labelled
    documents outside the fold ``held_out``; it depends on the text alone.
    ``predicted`` is 1 from ``threshold`` on.  Null texts count as empty and
    get a score too; repeated rows are scored each; other columns are ignored.
    """
    model, found = learn_quality(docs, labels, folds, held_out)
    scored = found.select("doc_id", (F.coalesce(label_fold(folds), F.lit(-1)) == held_out).alias("held_out"),
                          quality_score(model, F.col("statistics")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose quality score is at least ``threshold``, with all their columns.

    Texts are scored where they are read; no text is shuffled.
    """
    model, _ = learn_quality(docs, labels)
    return docs.where(quality_score(model, statistics_of(F.coalesce("text", F.lit("")))) >= threshold)
