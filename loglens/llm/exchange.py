"""Looking up corpus-wide totals of many small keys, without a row for each occurrence.

Word sequences are far too many to shuffle as rows.  Documents are therefore
taken in batches.  Each batch asks once for every distinct key in it, adding
its own value; the questions are packed into one array for each range of keys.
Spark brings the questions about one range together, where the values of equal
keys are combined, and every question goes back answered to its batch.  A key that
is in every document costs one entry a batch, so no range outgrows a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

BATCH_BYTES = 8 << 20
MOST_BATCH_BYTES = 192 << 20
MOST_BUCKETS = 1 << 16
CACHED_WORDS = 1 << 18
# Stands for the id of rows without one, which pandas could not keep as a whole number.
NO_ID = 2**63 - 1

Keys = tuple[np.ndarray, np.ndarray]


class WordNumbers(dict):
    """A 64-bit number for each word (a hash of its bytes), remembered for the words met most recently."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        number = self[word] = xxhash.xxh3_64_intdigest(word)
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


@F.arrow_udf(BinaryType())
def _packed(texts: pa.Array) -> pa.Array:
    pack = zstandard.ZstdCompressor(3).compress
    return pa.array([pack(t.as_py()) for t in texts.cast(pa.binary())], pa.binary())


def pack_counts(counts: np.ndarray) -> bytes:
    """Whole numbers, compressed byte by byte of equal weight, since most of them are small."""
    return zstandard.ZstdCompressor(1).compress(counts.astype("<i8", copy=False).view(np.uint8).reshape(-1, 8).T.tobytes())


def unpack_counts(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Keys by the steps between them, which are short where the keys are in order."""
    return pack_counts(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack_counts(packed).view(np.uint64), dtype=np.uint64)


def unpacked(packed: pd.Series) -> Iterator[bytes]:
    return map(zstandard.ZstdDecompressor().decompress, packed)


def in_batches(docs: DataFrame, **also: Column) -> tuple[DataFrame, int]:
    """``batch``, ``doc_id``, the compressed text (``packed``) and ``also`` of every row, and the number of batches.

    A null ``doc_id`` becomes ``NO_ID``; :func:`without_no_id` turns it back.
    A batch has about ``BATCH_BYTES`` of text.  In a very large corpus batches
    grow, up to ``MOST_BATCH_BYTES``, so that questions stay worth their packing.
    """
    text = F.coalesce("text", F.lit(""))
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    size = min(max(BATCH_BYTES, int((total * 1024) ** 0.5)), MOST_BATCH_BYTES)
    batches = total // size + 1
    batch = F.pmod(F.xxhash64("doc_id", text), F.lit(batches))
    known = F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id")
    return docs.select(batch.alias("batch"), known, _packed(text).alias("packed"),
                       *[column.alias(name) for name, column in also.items()]), batches


def without_no_id(rows: DataFrame) -> DataFrame:
    return rows.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def _by_bucket(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts keys of one bucket together, and where each bucket begins in it."""
    bucket = (keys >> np.uint64(48)) * np.uint64(buckets) >> np.uint64(16)
    order = np.argsort(bucket.astype(np.uint16), kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))


def ask(docs: DataFrame, batches: int, keys_of: Callable[[pd.DataFrame], Keys]) -> DataFrame:
    """The questions of all batches; ``keys_of`` gives a batch's distinct keys and their values.

    It must give the same keys in the same order whenever it sees the same rows.
    """
    buckets = min(batches, MOST_BUCKETS)

    def questions(rows: pd.DataFrame) -> pd.DataFrame:
        keys, values = keys_of(ordered(rows))
        order, starts = _by_bucket(keys, buckets)
        keys, values = keys[order], values[order]
        parts = [(b, slice(starts[b], starts[b + 1])) for b in range(buckets) if starts[b] < starts[b + 1]]
        return pd.DataFrame({"batch": rows["batch"].iloc[0], "bucket": [b for b, _ in parts],
                             "keys": [pack_keys(keys[p]) for _, p in parts],
                             "values": [pack_counts(values[p]) for _, p in parts]})

    return docs.groupBy("batch").applyInPandas(questions, "batch long, bucket int, keys binary, values binary")


def answer(questions: DataFrame, combine: np.ufunc,
           tally: Callable[[np.ndarray, np.ndarray], int] = lambda keys, totals: len(keys)) -> DataFrame:
    """Every question with, instead of its own values, those of all batches combined by ``combine``.

    ``tally`` is a number taken from each range's distinct keys and combined
    values; its sum over all rows is that number for the whole corpus.
    """
    def answers(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [unpack_keys(packed) for packed in rows["keys"]]
        keys, ends = np.concatenate(parts), np.cumsum([len(part) for part in parts])
        values = np.concatenate([unpack_counts(packed) for packed in rows["values"]])
        order = np.argsort(keys)
        ranked = keys[order]
        starts = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
        totals = combine.reduceat(values[order], starts)
        found = np.empty(len(keys), np.int64)
        found[order] = np.repeat(totals, np.diff(np.append(starts, len(keys))))
        return pd.DataFrame({"batch": rows["batch"], "bucket": rows["bucket"],
                             "found": [pack_counts(part) for part in np.split(found, ends[:-1])],
                             "tally": [tally(ranked[starts], totals)] + [0] * (len(rows) - 1)})

    return questions.groupBy("bucket").applyInPandas(answers, "batch long, bucket int, found binary, tally long")


def totals_for(keys: np.ndarray, answers: pd.DataFrame, batches: int) -> np.ndarray:
    """The combined values of a batch's keys, which must be in the order in which they were asked for."""
    order, _ = _by_bucket(keys, min(batches, MOST_BUCKETS))
    found = np.empty(len(keys), np.int64)
    if len(keys):
        found[order] = np.concatenate([unpack_counts(part) for part in answers.sort_values("bucket")["found"]])
    return found


def ordered(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows of a batch in an order that does not depend on how they arrived."""
    return rows.sort_values(["doc_id", "packed"], kind="stable", ignore_index=True)
