"""Approximate nearest neighbours: lists of vectors, scanned block of dimensions by block of dimensions.

Vectors are dealt to the list of their nearest centre, and a query looks only
into the lists nearest to it.  Inside a list all vectors are turned by the same
random rotation, so that a few dimensions already tell how far away a vector
lies.  After each block of dimensions a test abandons the vectors whose partial
distance makes it unlikely that they are among the nearest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import HOT_KEY_ROWS, skew_aware_join
from ..session import checkpoint_root
from .embeddings import linkable

SAMPLE = 10_000       # rows from which centres and the number of lists to look into are learned
MOST_LISTS = 128
LIST_ROWS = 256       # a smaller table gets fewer lists
TILE = 32_768         # rows of a list, and queries, that one task compares
BLOCK = 16            # dimensions between two tests
STRIP = 64
# The test is wrong for about one vector in a hundred that it abandons at a distance just below the limit.
DOUBT = 2.1


def squared(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``left`` to all rows of ``right``, up to rounding."""
    return (left**2).sum(1)[:, None] + (right**2).sum(1) - 2 * left @ right.T


def rotation(width: int) -> np.ndarray:
    """A random rotation, the same for every table of this width."""
    return np.linalg.qr(np.random.default_rng(width).normal(size=(width, width)))[0]


def find_centres(sample: np.ndarray, lists: int, passes: int = 10) -> np.ndarray:
    """Centres of ``lists`` groups of the sample's rows (k-means)."""
    centres = sample[:lists]
    for _ in range(passes):
        nearest = squared(sample, centres).argmin(1)
        sizes = np.bincount(nearest, minlength=lists)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def lists_needed(sample: np.ndarray, centres: np.ndarray, k: int, recall: float) -> int:
    """How many of its nearest lists a query must look into to meet ``recall`` of its ``k`` nearest rows of the sample.

    The whole table is denser than the sample, so its nearest rows lie closer and are met at least as often.
    """
    queries = sample[:500]
    apart = squared(queries, sample)
    np.fill_diagonal(apart, np.inf)
    nearest = np.argsort(apart, axis=1)[:, :min(k, len(sample) - 1)]
    place = np.argsort(np.argsort(squared(queries, centres), axis=1), axis=1)
    home = squared(sample, centres).argmin(1)
    met = np.sort(np.take_along_axis(place, home[nearest], axis=1).ravel())
    return int(met[min(int(recall * len(met)), len(met) - 1)]) + 1 if len(met) else len(centres)


def scan(queries: np.ndarray, rows: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Query, row and distance of the likely ``k`` nearest ``rows`` of each query; ties at the limit are all kept."""
    width = rows.shape[1]
    turn = rotation(width)
    turned, columns = rows @ turn, range(0, width, BLOCK)
    longest = (rows**2).sum(1).max()
    for start in range(0, len(queries), STRIP):
        strip = queries[start:start + STRIP]
        seen = strip @ turn
        rounding = 1e-12 * ((strip**2).sum(1, keepdims=True) + longest)
        partial = np.zeros((len(strip), len(rows)))
        alive, limit = np.ones(partial.shape, bool), None
        for first in columns:
            block = slice(first, first + BLOCK)
            if alive.mean() > 0.1:
                partial += squared(seen[:, block], turned[:, block])
            else:
                q, r = np.nonzero(alive)
                partial[q, r] += ((seen[q, block] - turned[r, block]) ** 2).sum(1)
            if limit is None:  # the k nearest so far, measured in full, bound the distance of the k nearest
                some = np.argpartition(partial, min(k, len(rows)) - 1, axis=1)[:, :k]
                limit = ((strip[:, None] - rows[some]) ** 2).sum(2).max(1, keepdims=True)
            known = min(first + BLOCK, width)
            slack = 1.0 if known == width else (1 + DOUBT / known**0.5) ** 2 * known / width
            alive &= partial <= limit * slack + rounding
        q, r = np.nonzero(alive)
        distance = np.sqrt(((strip[q] - rows[r]) ** 2).sum(1))
        order = np.lexsort((distance, q))
        q, r, distance = q[order], r[order], distance[order]
        last = np.minimum(np.searchsorted(q, q) + k, np.searchsorted(q, q, "right")) - 1
        near = distance <= distance[last]
        yield q[near] + start, r[near], distance[near]


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def _near_lists(rows: DataFrame, centres: np.ndarray, lists: int) -> DataFrame:
    """Each row once for each of the ``lists`` lists nearest to it, in column ``list``."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = squared(_matrix(batch.column("vector"), centres.shape[1]), centres)
            found = np.argsort(apart, axis=1, kind="stable")[:, :lists].astype(np.int32)
            dealt = batch.take(pa.array(np.repeat(np.arange(len(found)), lists)))
            yield pa.RecordBatch.from_arrays([pa.array(found.ravel()), *dealt.columns], names=["list", *batch.schema.names])

    return rows.mapInArrow(deal, "list int, " + ", ".join(f"{name} {kind}" for name, kind in rows.dtypes))


def _search(rows: DataFrame, queries: DataFrame, width: int, k: int, recall: float, tile: int) -> DataFrame:
    """The ``k`` nearest ``rows`` (``vec_id``, ``vector``) found for each of ``queries`` (``node``, ``vector``)."""
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()
    sample = _matrix(chosen.column("vector"), width)
    centres = find_centres(sample, min(MOST_LISTS, len(sample) // LIST_ROWS + 1))
    dealt = _near_lists(rows, centres, 1)
    asking = _near_lists(queries, centres, lists_needed(sample, centres, k, recall))
    # Large lists, and lists that many queries look into, are cut into tiles; every tile of one meets every tile of the other.
    sizes = [side.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / tile).cast("int").alias(name))
             for side, name in ((dealt, "tiles"), (asking, "blocks"))]
    sizes = F.broadcast(sizes[0].join(sizes[1], "list"))  # at most MOST_LISTS rows
    dealt = dealt.join(sizes, "list").select(
        "list", F.pmod(F.xxhash64("vec_id"), "tiles").cast("int").alias("tile"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "vec_id", "vector")
    asking = asking.join(sizes, "list").select(
        "list", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"),
        F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"), "node", "vector")
    schema = pa.schema([("node", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def compare(rows: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(rows) or not len(queries):
            return schema.empty_table()
        ids, nodes = rows["vec_id"].to_numpy(), queries["node"].to_numpy()
        found = [pa.RecordBatch.from_arrays([pa.array(nodes[q]), pa.array(ids[r]), pa.array(score)], schema=schema)
                 for q, r, score in scan(_matrix(queries["vector"], width), _matrix(rows["vector"], width), k)]
        return pa.Table.from_batches(found, schema)

    keys = ["list", "tile", "block"]
    return dealt.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInArrow(compare, "node long, vec_id long, score double")


def nearest_vectors(vectors: DataFrame, asks: Column, k: int = 10, recall: float = 0.97, tile: int = TILE,
                    hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """The ``k`` nearest other rows found for every row of ``vectors`` (``vec_id``, ``embedding``) where ``asks`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    Euclidean distance in double precision; equal distances rank by ``vec_id``.
    Queries look into as many lists as hold ``recall`` of the nearest rows in a
    sample of ``SAMPLE`` rows, from which the centres are learned too.  Every row
    is in a list.

    Of equal vectors only the ``k + 1`` with the smallest ids can be among the
    nearest, so only they are compared, and equal queries search once.  Vectors
    that are null, empty, zero, or hold a null or non-finite part take no part,
    nor do rows without a ``vec_id``; vectors of different lengths do not meet.
    A table without usable vectors gives no rows.  Other columns are ignored.
    """
    checkpoint_root(vectors.sparkSession)
    same = F.struct(F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding").alias("h2"))
    usable = vectors.where(linkable("embedding") & F.col("vec_id").isNotNull()).select(
        "vec_id", F.col("embedding").alias("vector"), same.alias("same"), F.coalesce(asks, F.lit(False)).alias("asks"))
    by_id = Window.partitionBy("same").orderBy("vec_id")
    rows = usable.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k + 1).select(
        "vec_id", "vector", F.size("vector").alias("width")).checkpoint()
    asking = usable.where("asks").groupBy("same").agg(
        F.min("vec_id").alias("node"), F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies")).checkpoint()
    found = None
    for (width,) in asking.select(F.size("vector")).distinct().collect():
        more = _search(rows.where(F.col("width") == width).select("vec_id", "vector"),
                       asking.where(F.size("vector") == width).select("node", "vector"), width, k + 1, recall, tile)
        found = more if found is None else found.union(more)
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    nearest = Window.partitionBy("node").orderBy("score", "vec_id")
    found = found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1)
    found = found.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("score", "vec_id"))).alias("near"))
    found = asking.select("same", "node").join(found, "node").select("same", "near")
    hot = asking.where(F.col("copies") > hot_rows).select(F.col("same").alias("_hot"))
    queries = usable.where("asks").select(F.col("vec_id").alias("query_id"), "same")
    queries = skew_aware_join(queries, found, "same", "same", hot=hot)
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return queries.select("query_id", F.posexplode(others).alias("place", "other")).select(
        "query_id", (F.col("place") + 1).cast("int").alias("rank"), "other.vec_id", "other.score")
