"""Near-duplicate documents by SimHash fingerprints, compared exactly."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..operators.joins import HOT_KEY_ROWS, skew_aware_join
from ..session import checkpoint_root
from .forest import Forest

HASH_SEED = 42
TILE = 4096
STRIP = 256
# Bytes of eight lanes can add up this many ones before they overflow.
LANE_ROWS = 255
LANES = np.uint64(0x0101010101010101)
HASH_BLOCK = 1 << 16


def fingerprint(text: bytes, words: int = 4) -> int:
    """The 64-bit SimHash of a UTF-8 text: a bit is set if it is set in over half the hashes of its shingles.

    A-Z count as lower case.  Words are separated by ASCII blanks; a shingle is
    ``words`` of them joined by one space, repeats included, hashed with XXH64.
    A text with fewer words is one shingle; one without words gives 0.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1
    stops = np.cumsum(lengths)
    shingles = max(len(tokens) - words + 1, 1)
    starts, stops = (stops - lengths)[:shingles], stops[-shingles:] - 1
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for block in range(0, shingles, HASH_BLOCK):
        places = zip(starts[block:block + HASH_BLOCK].tolist(), stops[block:block + HASH_BLOCK].tolist())
        ones += bit_counts(np.array([digest(joined[a:b], HASH_SEED) for a, b in places], np.uint64))
    return int((2 * ones > shingles) @ (np.uint64(1) << np.arange(64, dtype=np.uint64)))


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit numbers have each bit set, lowest bit first."""
    ones = np.zeros((8, 8), np.int64)  # by byte, by bit in the byte
    groups = np.arange(0, len(hashes), LANE_ROWS)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & LANES, groups)
        ones[:, bit] = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return ones.ravel()


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed number) of every row; null texts count as empty."""
    @F.arrow_udf("long")
    def bits(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t.as_py(), words) for t in texts.cast(pa.binary())], np.uint64)
        return pa.array(found.view(np.int64))

    return docs.select("doc_id", bits(F.coalesce("text", F.lit(""))).alias("fingerprint"))


def near_pairs(left: np.ndarray, right: np.ndarray, radius: int, forest: Forest, offset: int) -> None:
    """Merge the items of ``left`` with those of ``right`` (numbered from ``offset``) at most ``radius`` bits away.

    Both are in order of their number of set bits.  Two fingerprints differ in
    at least as many bits as those numbers do, so strips further apart are
    skipped.
    """
    left_ones, right_ones = np.bitwise_count(left).astype(int), np.bitwise_count(right).astype(int)
    for start in range(0, len(left), STRIP):
        strip = left[start:start + STRIP]
        low = np.searchsorted(right_ones, left_ones[start] - radius, "left")
        high = np.searchsorted(right_ones, left_ones[start + len(strip) - 1] + radius, "right")
        near = np.bitwise_count(strip[:, None] ^ right[None, low:high]) <= radius
        a, b = np.nonzero(near)
        forest.add(a + start, b + low + offset)


def near_links(classes: DataFrame, radius: int = 4, tile: int = TILE) -> DataFrame:
    """Links ``a``, ``b`` between rows of ``classes`` that join all fingerprints at most ``radius`` bits apart.

    ``classes`` has a distinct ``fingerprint`` and an id (``node``) in each row.
    Fingerprints within the radius agree in at least one of ``radius + 1`` bands
    of bits, so each band deals them into groups that are compared on their
    own, every pair in them exactly.  Groups get narrower as rows grow; one with more
    than ``tile`` rows is cut into tiles, and each pair of tiles is a task of
    its own.  Links that add nothing to a pair of tiles are left out.
    """
    rows = classes.count()
    bands = radius + 1
    width = 64 // bands
    bits = min(width, max(0, int(np.ceil(np.log2(max(rows, 1) / tile)))))
    band = F.explode(F.sequence(F.lit(0), F.lit(radius))).alias("band")
    key = F.expr(f"shiftrightunsigned(fingerprint, cast(band * {width} as int)) & {(1 << bits) - 1}")
    keyed = classes.select("node", "fingerprint", band).withColumn("key", key)
    tiles = keyed.groupBy("band", "key").agg(F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("tiles"))
    # At most (radius + 1) * 2 ** (64 // (radius + 1)) groups.
    keyed = keyed.join(F.broadcast(tiles), ["band", "key"])
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    dealt = keyed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    dealt = dealt.select("band", "key", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"),
                         (F.col("own") > F.col("other")).alias("late"), "node", "fingerprint")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ones = np.bitwise_count(rows["fingerprint"].to_numpy().view(np.uint64))
        rows = rows.iloc[np.lexsort((ones, rows["late"]))]
        prints, nodes = rows["fingerprint"].to_numpy().view(np.uint64), rows["node"].to_numpy()
        early = int((~rows["late"]).sum())
        forest = Forest(len(rows))
        if rows["first"].iloc[0] == rows["second"].iloc[0]:
            near_pairs(prints, prints, radius, forest, 0)
        else:
            near_pairs(prints[:early], prints[early:], radius, forest, early)
        a, b = forest.pairs()
        return pd.DataFrame({"a": nodes[a], "b": nodes[b]})

    return dealt.groupBy("band", "key", "first", "second").applyInPandas(compare, "a long, b long")


def simhash_groups(docs: DataFrame, words: int = 4, radius: int = 4, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents whose fingerprints (see :func:`fingerprint`) differ in at most
    ``radius`` bits are linked; ``component_id`` is the smallest ``doc_id`` that
    links reach, itself included.  Texts without words have fingerprint 0 and
    are linked like any other.

    Copies meet once: fingerprints are compared as distinct values.  Null texts
    count as empty.  Rows without a ``doc_id`` link nothing and have a null
    ``component_id``.  Repeated rows each stay.  Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, words).checkpoint()
    classes = (prints.where(F.col("doc_id").isNotNull()).groupBy("fingerprint")
               .agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("rows"))).checkpoint()
    links = near_links(classes.select("node", "fingerprint"), radius)
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "_node")
    labelled = classes.join(groups, classes["node"] == groups["_node"], "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    hot = classes.where(F.col("rows") > hot_rows).select(F.col("fingerprint").alias("_hot"))
    found = skew_aware_join(prints, labelled, "fingerprint", "fingerprint", "left", hot=hot)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the document with the smallest ``doc_id`` stays.

    Of repeated rows one stays.  Rows without a ``doc_id`` are in no group and
    all stay.
    """
    groups = simhash_groups(docs, words, radius)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    order = Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    named = docs.join(kept, "doc_id", "left_semi").withColumn("_copy", F.row_number().over(order))
    return named.where(F.col("_copy") == 1).drop("_copy").unionByName(docs.where(F.col("doc_id").isNull()))
