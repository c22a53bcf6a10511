"""Scoring texts with a word-pair language model smoothed by deleted interpolation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .exchange import (WordNumbers, answer, ask, in_batches, ordered, pack_counts, totals_for, unpack_counts, unpacked,
                       without_no_id)

START, END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
STEP = np.uint64(0x9E3779B97F4A7C15)
ONE = np.uint64(1)
# Contexts are told apart by the bits of their count; weights for pair, word and uniform estimates.
BUCKETS = 64
PRIOR = np.array([0.4, 0.5, 0.1])
LEVELS_PER_DECADE = 20
ROUNDS = 100


class Batch:
    """The tokens of a batch of documents: each text's words and one end, and the pairs they end."""

    def __init__(self, rows: pd.DataFrame, numbers: WordNumbers) -> None:
        texts = [numbers.of(text.lower().split()) for text in unpacked(rows["packed"])]
        chain = np.concatenate([part for words in texts for part in ([START], words, [END])]).astype(np.uint64)
        sizes = np.array([len(words) + 1 for words in texts])
        self.ends = np.cumsum(sizes)
        token = np.ones(len(chain), bool)
        token[np.append(0, self.ends[:-1]) + np.arange(len(sizes))] = False
        place = np.flatnonzero(token)
        pairs = chain[place - 1] * STEP + chain[place]
        # Words have odd keys and pairs even ones.
        every = np.concatenate([chain[place] | ONE, (pairs ^ (pairs >> np.uint64(29))) & ~ONE])
        order = np.argsort(every)
        ranked = every[order]
        new = np.append(True, ranked[1:] != ranked[:-1])
        self.keys = ranked[new]
        self.key_of = np.empty(len(every), np.int32)
        self.key_of[order] = np.cumsum(new) - 1
        learn = np.repeat(rows["learn"].to_numpy(bool), sizes)
        self.counts = np.bincount(self.key_of, np.tile(learn, 2), len(self.keys)).astype(np.int64)


def words_seen(keys: np.ndarray, totals: np.ndarray) -> int:
    return int(np.count_nonzero((keys & ONE).astype(bool) & (totals > 0)))


def token_counts(docs: DataFrame, learn: Column, tune: Column) -> DataFrame:
    """How often each token and the pair it ends occur in the texts to learn from, packed for every document.

    ``counts`` holds the words' counts, then the pairs'.  Documents that
    ``tune`` marks also have ``rest``: the same without their own share.
    ``vocabulary`` adds up to the number of distinct tokens learned.
    """
    rows, batches = in_batches(docs, learn=learn, tune=learn & tune)

    def questions(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        found = Batch(batch, WordNumbers())
        return found.keys, found.counts

    answers = answer(ask(rows, batches, questions), np.add, words_seen)

    def looked_up(batch: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        batch = ordered(batch)
        found = Batch(batch, WordNumbers())
        totals, tokens = totals_for(found.keys, replies, batches), len(found.key_of) // 2
        out, start = [], 0
        for end, tune in zip(found.ends, batch["tune"]):
            keys = np.concatenate([found.key_of[start:end], found.key_of[tokens + start:tokens + end]])
            counts = totals[keys]
            rest = None
            if tune:
                _, number, own = np.unique(keys, return_inverse=True, return_counts=True)
                rest = pack_counts(counts - own[number])
            out.append((end - start, int(np.count_nonzero(counts[:end - start])), pack_counts(counts), rest))
            start = end
        table = pd.DataFrame(out, columns=["n_tokens", "n_known", "counts", "rest"])
        table["vocabulary"] = [int(replies["tally"].sum())] + [0] * (len(table) - 1)
        return pd.concat([batch[["doc_id", "learn"]], table], axis=1)

    return without_no_id(rows.groupBy("batch").cogroup(answers.groupBy("batch")).applyInPandas(
        looked_up, "doc_id long, learn boolean, n_tokens long, n_known long, counts binary, rest binary, vocabulary long"))


class Interpolation:
    """P(word | context) from three estimates, mixed by weights that depend on how often the context was seen."""

    def __init__(self, tokens: int, vocabulary: int, documents: int) -> None:
        self.tokens, self.vocabulary, self.documents = tokens, vocabulary, documents
        prior = np.tile(PRIOR, (BUCKETS, 1))
        prior[0, 0] = 0  # nothing follows a context never seen
        if not tokens:
            prior[:, :2] = 0
        self.prior = prior / prior.sum(axis=1, keepdims=True)
        self.weights = self.prior

    def estimates(self, packed: bytes, left_out: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Each token's context bucket and its three estimates; ``left_out`` documents are missing in the counts."""
        words, pairs = unpack_counts(packed).reshape(2, -1)
        context = np.append(self.documents - left_out, words[:-1])
        return np.frexp(context.astype(float))[1], np.column_stack([
            pairs / np.maximum(context, 1), words / max(self.tokens, 1), np.full(len(words), 1 / (self.vocabulary + 1))])

    def learn(self, bucket: np.ndarray, estimates: np.ndarray, times: np.ndarray) -> None:
        """Expectation-maximisation of the weights on held-out tokens; the prior counts as one token a bucket."""
        for _ in range(ROUNDS):
            parts = self.weights[bucket] * estimates
            parts *= (times / parts.sum(axis=1))[:, None]
            sums = self.prior + np.column_stack([np.bincount(bucket, part, BUCKETS) for part in parts.T])
            self.weights = sums / sums.sum(axis=1, keepdims=True)

    def score(self, packed: bytes) -> tuple[float, float]:
        """The log10 probability of a text by this model, and by single words counted once more than seen."""
        bucket, estimates = self.estimates(packed)
        base = np.log10((unpack_counts(packed)[:len(bucket)] + 1) / (self.tokens + self.vocabulary + 1)).sum()
        return float(np.log10((self.weights[bucket] * estimates).sum(axis=1)).sum()), float(base)


def level(estimate: np.ndarray) -> np.ndarray:
    """A probability's place on a logarithmic scale; 0 has a place of its own."""
    logs = np.log10(np.where(estimate > 0, estimate, 1))
    return np.where(estimate > 0, np.rint(-logs * LEVELS_PER_DECADE), -1).astype(np.int64)


def fit(counted: DataFrame) -> Interpolation:
    """The model of :func:`token_counts`'s learned texts, with weights from the held-out counts of all tuning texts.

    Held-out tokens are counted by context bucket and rounded estimates, so
    the driver receives a table whose size does not depend on the corpus.
    """
    learned = F.col("learn")
    tokens, documents, vocabulary = counted.agg(
        F.sum(F.when(learned, F.col("n_tokens"))), F.sum(learned.cast("long")), F.sum("vocabulary")).first()
    model = Interpolation(tokens or 0, vocabulary or 0, documents or 0)

    def held_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column("rest"):
                bucket, estimates = model.estimates(packed.as_py(), left_out=1)
                cells, times = np.unique(np.column_stack([bucket, level(estimates[:, 0]), level(estimates[:, 1])]),
                                         axis=0, return_counts=True)
                yield pa.RecordBatch.from_arrays([*map(pa.array, cells.T.astype(np.int64)), pa.array(times)],
                                                 names=["bucket", "pair", "word", "times"])

    cells = counted.where(F.col("rest").isNotNull()).select("rest").mapInArrow(
        held_out, "bucket long, pair long, word long, times long")
    cells = cells.groupBy("bucket", "pair", "word").agg(F.sum("times")).toPandas().to_numpy(np.int64)
    if len(cells):
        rounded = [np.where(cells[:, i] < 0, 0, 10.0 ** (-cells[:, i] / LEVELS_PER_DECADE)) for i in (1, 2)]
        model.learn(cells[:, 0], np.column_stack([*rounded, np.full(len(cells), 1 / (model.vocabulary + 1))]), cells[:, 3])
    return model


def score_texts(docs: DataFrame, learn: Column, tune: Column | None = None) -> DataFrame:
    """The log10 probability of every text of ``docs`` (``doc_id``, ``text``) by a model of the texts that ``learn`` marks.

    A-Z count as lower case.  Tokens are the words between ASCII blanks and one
    end.  A token's probability mixes its share after the word before it, its
    share in all text, and a uniform share for the unknown.  The weights depend
    on how often the word before was seen; they are learned on the texts that
    ``tune`` marks (an eighth of those to learn from, unless given), whose own
    counts are deleted for that.

    Returns ``doc_id``, ``learn``, ``n_tokens``, ``n_known`` (tokens seen in the
    texts to learn from), ``train_tokens`` (tokens in those), ``base_score`` (by
    single words with one added to every count) and ``score``.

    Null texts count as empty: one end.  Repeated rows count each time.  Where
    ``learn`` is null a row is only scored.  Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    if tune is None:
        tune = F.pmod(F.xxhash64(F.lit("tune"), "doc_id"), F.lit(8)) == 0
    counted = token_counts(docs, F.coalesce(learn, F.lit(False)), tune).checkpoint()
    model = fit(counted)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([model.score(packed.as_py()) for packed in batch.column("counts")]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(np.full(len(scores), model.tokens)), pa.array(scores[:, 1]),
                 pa.array(scores[:, 0])],
                names=["doc_id", "learn", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return counted.select("doc_id", "learn", "n_tokens", "n_known", "counts").mapInArrow(
        score, "doc_id long, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
