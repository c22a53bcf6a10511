"""Removing passages that an earlier document already has."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ..session import checkpoint_root
from .exchange import WordNumbers, answer, ask, in_batches, ordered, totals_for, unpacked, without_no_id

STEP = np.uint64(0x9E3779B97F4A7C15)


def windows(words: np.ndarray, length: int) -> np.ndarray:
    """A number for every run of ``length`` words, made of the words' numbers."""
    count = max(len(words) - length + 1, 0)
    found = np.zeros(count, np.uint64)
    for shift in range(length if count else 0):
        found = found * STEP + words[shift:shift + count]
    return found ^ (found >> np.uint64(32))


class Batch:
    """The windows of a batch of documents, each distinct one with the smallest id that has it."""

    def __init__(self, rows: pd.DataFrame, length: int, numbers: WordNumbers) -> None:
        self.ids = rows["doc_id"].to_numpy()
        found = [windows(numbers.of(text.split()), length) for text in unpacked(rows["packed"])]
        self.ends = np.cumsum([len(f) for f in found])
        every = np.concatenate(found)
        order = np.argsort(every, kind="stable")  # rows are in the order of their ids, so the first has the smallest
        ranked = every[order]
        new = np.append(True, ranked[1:] != ranked[:-1])[:len(ranked)]
        first = order[new]
        # Distinct windows in the order of the text, so that neighbours share their id and pack well.
        place = np.argsort(first)
        self.keys = every[first[place]]
        self.owners = self.ids[np.searchsorted(self.ends, first[place], "right")]
        rank = np.empty(len(first), np.int64)
        rank[place] = np.arange(len(first))
        self.key_of = np.empty(len(every), np.int64)
        self.key_of[order] = rank[np.cumsum(new) - 1]


def drop_repeated_passages(docs: DataFrame, length: int = 13) -> DataFrame:
    """``doc_id``, cleaned ``text``, ``n_words`` and ``n_removed`` for every row of ``docs`` (``doc_id``, ``text``).

    Words are separated by ASCII blanks and compared unchanged.  A run of
    ``length`` words that also occurs in a document with a smaller ``doc_id`` is
    removed, as are longer runs, being chains of such runs; what is left is
    joined by single spaces.  Runs are judged on the texts as given, so the result does not
    depend on any order of work.  They are compared by a 64-bit hash.

    Null texts count as empty.  Rows with the same ``doc_id`` are one document
    and take nothing from each other.  Rows without a ``doc_id`` count as later
    than all others.  Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    rows, batches = in_batches(docs)
    questions = ask(rows, batches, lambda batch: (lambda b: (b.keys, b.owners))(Batch(batch, length, WordNumbers())))
    owners = answer(questions, np.minimum)

    def clean(batch: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        batch = ordered(batch)
        found = Batch(batch, length, WordNumbers())
        first = totals_for(found.keys, answers, batches)[found.key_of]
        texts, counts, removed, start = [], [], [], 0
        for own, end, text in zip(found.ids, found.ends, unpacked(batch["packed"])):
            words = text.split()
            late = np.flatnonzero(first[start:end] < own)
            start = end
            change = np.zeros(len(words) + 1, np.int64)
            change[late] += 1
            change[late + length] -= 1
            gone = np.cumsum(change[:-1]) > 0
            texts.append(b" ".join([words[i] for i in np.flatnonzero(~gone)] if len(late) else words).decode())
            counts.append(len(words))
            removed.append(int(gone.sum()))
        return pd.DataFrame({"doc_id": batch["doc_id"], "text": texts, "n_words": counts,
                             "n_removed": removed})

    return without_no_id(rows.groupBy("batch").cogroup(owners.groupBy("batch")).applyInPandas(
        clean, "doc_id long, text string, n_words long, n_removed long"))
