"""Near-duplicate vectors: an exact join of all pairs above a cosine, cell by cell."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..operators.joins import HOT_KEY_ROWS, skew_aware_join
from ..session import checkpoint_root
from .forest import Forest

TILE = 8192
MOST_PIVOTS = 1024
STRIP = 512
# Single precision settles all pairs but those this close to the limit.
DOUBT = 1e-4


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, first by their largest part so that no square overflows."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def matrix(column: pd.Series | pa.Array) -> np.ndarray:
    """The vectors of one length as rows in double precision."""
    rows = column.to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column.to_numpy()
    return np.stack(rows).astype(np.float64)


def linkable(column: str) -> Column:
    """Whether a vector has a direction: not null, not zero, and all parts finite numbers."""
    finite = F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(column, lambda x: x != 0), F.lit(False))


def cells_of(classes: DataFrame, pivots: np.ndarray, radius: float) -> DataFrame:
    """Deal vectors to the cells of their nearest pivots: ``cell``, ``home`` and the columns of ``classes``.

    A vector's home is its nearest pivot's cell.  By the triangle inequality a
    vector within ``radius`` of it can only have a home whose pivot is at most
    two radii further away than its own.  The same holds the other way round, so
    the vector is a guest only in those of these cells that come before its own.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = unit(matrix(batch.column("vector"))) @ pivots.T
            far = np.sqrt(np.maximum(2 - 2 * near, 0))
            nearest = far.argmin(axis=1)
            near_enough = far <= far.min(axis=1, keepdims=True) + 2 * radius + 1e-9
            rows, cells = np.nonzero(near_enough & (np.arange(len(pivots)) <= nearest[:, None]))
            dealt = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(cells.astype(np.int32)), pa.array(cells == nearest[rows]), *dealt.columns],
                names=["cell", "home", *batch.schema.names])

    schema = ", ".join(f"{name} {kind}" for name, kind in classes.dtypes)
    return classes.mapInArrow(deal, f"cell int, home boolean, {schema}")


def near_vectors(classes: DataFrame, cosine: float, tile: int = TILE) -> tuple[DataFrame, DataFrame]:
    """All links between distinct vectors of one length: counts (``node``, ``links``), and thinned links (``a``, ``b``).

    ``classes`` has ``node``, ``copies`` and ``vector``.  ``links`` adds up the
    copies of all linked vectors.  The cells of :func:`cells_of` are joined
    independently: the vectors at home in a cell meet all its vectors, in pairs
    of tiles of about ``tile`` rows, so no task receives a whole cell.  A link
    with a guest is met once and counts for both ends; one between two vectors at
    home is met from either side.  Links that add nothing to the groups of a pair
    of tiles are counted but not returned.
    """
    rows = classes.count()
    wanted = min(MOST_PIVOTS, -(-rows // tile))
    chosen = classes.orderBy(F.xxhash64("node")).limit(max(wanted, 1)).select("vector").toPandas()
    pivots = unit(matrix(chosen["vector"]))
    dealt = cells_of(classes, pivots, float(np.sqrt(2 - 2 * cosine))).checkpoint()
    sizes = dealt.groupBy("cell").agg(  # at most MOST_PIVOTS rows
        F.ceil(F.sum(F.col("home").cast("int")) / tile).cast("int").alias("homes"),
        F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("members"))
    dealt = dealt.join(F.broadcast(sizes), "cell")
    spread = F.xxhash64("node")
    home = dealt.where("home").withColumn("first", F.pmod(spread, "homes").cast("int")).withColumn(
        "second", F.explode(F.sequence(F.lit(0), F.col("members") - 1)))
    member = dealt.where("homes > 0").withColumn("second", F.pmod(spread, "members").cast("int")).withColumn(
        "first", F.explode(F.sequence(F.lit(0), F.col("homes") - 1)))
    columns = ["cell", "first", "second", "home", "node", "copies", "vector"]
    paired = home.select(F.lit(True).alias("left"), *columns).union(member.select(F.lit(False), *columns))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        nodes, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
        vectors = unit(matrix(rows["vector"]))
        small = vectors.astype(np.float32)
        left, right = np.flatnonzero(rows["left"]), np.flatnonzero(~rows["left"])
        guest = ~rows["home"].to_numpy()[right]
        # A vector may stand on both sides; its group must be one.
        _, number = np.unique(nodes, return_inverse=True)
        forest, links = Forest(int(number.max()) + 1), np.zeros(len(rows), np.int64)
        for start in range(0, len(left), STRIP):
            strip = left[start:start + STRIP]
            near = small[strip] @ small[right].T
            # Few pairs are near, and np.nonzero is slow to pass over the others in two dimensions.
            a, b = np.divmod(np.flatnonzero(near >= cosine - DOUBT), len(right))
            doubtful = np.flatnonzero(near[a, b] < cosine + DOUBT)
            exact = np.einsum("ij,ij->i", vectors[strip[a[doubtful]]], vectors[right[b[doubtful]]])
            keep = np.ones(len(a), bool)
            keep[doubtful] = exact >= cosine
            a, b = a[keep], b[keep]
            other = nodes[strip[a]] != nodes[right[b]]
            a, b = a[other], b[other]
            links[strip] += np.bincount(a, copies[right[b]], len(strip)).astype(np.int64)
            links[right] += np.where(guest, np.bincount(b, copies[strip[a]], len(right)), 0).astype(np.int64)
            forest.add(number[strip[a]], number[right[b]])
        name = np.unique(nodes)
        a, b = forest.pairs()
        linked = links > 0
        return pd.DataFrame({
            "a": np.concatenate([nodes[linked], name[a]]),
            "b": pd.array(np.concatenate([np.zeros(linked.sum(), np.int64), name[b]]), dtype="Int64"),
            "links": np.concatenate([links[linked], np.zeros(len(a), np.int64)]),
        })

    found = paired.groupBy("cell", "first", "second").applyInPandas(compare, "a long, b long, links long").checkpoint()
    counts = found.where("links > 0").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    return counts, found.where("links = 0").select("a", "b")


def similar_vectors(vectors: DataFrame, cosine: float = 0.9, tile: int = TILE, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors`` (``vec_id``, ``embedding``).

    Two rows are linked if the cosine of their vectors, in double precision, is
    at least ``cosine``.  ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest ``vec_id`` that links reach, itself included,
    and ``kept`` marks the rows that are their own ``component_id``.

    Equal vectors are compared once and count as often as they occur.  Vectors
    that are null, empty, zero, or hold a null or non-finite part link with
    nothing, and neither do vectors of different lengths or rows without a
    ``vec_id``.  Other columns are ignored.
    """
    checkpoint_root(vectors.sparkSession)
    # Two 64-bit hashes stand for the vector where only equality matters.
    same = F.struct(F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding").alias("h2"))
    usable = linkable("embedding") & F.col("vec_id").isNotNull()
    rows = vectors.select("vec_id", "embedding", usable.alias("usable"), same.alias("same"))
    classes = rows.where("usable").groupBy("same").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"),
        F.first("embedding").alias("vector")).withColumn("width", F.size("vector")).checkpoint()
    counts, links = None, None
    for (width,) in classes.select("width").distinct().collect():
        part = classes.where(F.col("width") == width).select("node", "copies", "vector")
        more, pairs = near_vectors(part, cosine, tile)
        counts = more if counts is None else counts.union(more)
        links = pairs if links is None else links.union(pairs)
    if counts is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                              F.col("vec_id").isNotNull().alias("kept"))
    groups = connected_components(links, "a", "b").select(F.col("node").alias("_node"), "component")
    known = classes.select("same", "node", "copies").join(counts, "node", "left")
    known = known.join(groups, known["node"] == groups["_node"], "left").select(
        "same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "node").alias("component"))
    hot = classes.where(F.col("copies") > hot_rows).select(F.col("same").alias("_hot"))
    found = skew_aware_join(rows.drop("embedding"), known, "same", "same", "left", hot=hot)
    component = F.when(F.col("usable"), F.col("component")).otherwise(F.col("vec_id"))
    return found.select(
        "vec_id",
        F.when(F.col("usable"), F.col("links")).otherwise(F.lit(0)).cast("long").alias("n_links"),
        component.cast("long").alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )
