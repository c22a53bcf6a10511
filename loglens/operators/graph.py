"""Graph operators over address-to-address traffic, as iterated DataFrame joins.

Each iteration is a join of the edge table with the current per-node values
followed by an aggregation per node; both shuffle on node keys, and adaptive
execution splits the partitions of very busy nodes.  Every iteration's
result is checkpointed to the session's shared checkpoint folder, which cuts
the lineage so that a lost executor never replays earlier iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .joins import HOT_KEY_ROWS, hot_keys, skew_aware_join


def _checkpointed(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def _joined_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every node of the links ``a``-``b`` with one common node of its group (union-find)."""
    above: dict = {}

    def top(node):
        while above.setdefault(node, node) != node:
            above[node] = node = above[above[node]]
        return node

    for links in batches:
        for a, b in zip(links["a"], links["b"]):
            above[top(a)] = top(b)
    yield pd.DataFrame({"node": list(above), "pick": [top(node) for node in above]})


def connected_components(edges: DataFrame, src: str, dst: str, hot_rows: int = HOT_KEY_ROWS,
                         last_links: int = 0) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``edges`` holds one row per link; links are undirected, and a link whose
    ends are equal only adds its node.  Links with a null end are ignored.
    Returns ``node`` and ``component``.

    The graph is contracted until no link is left.  In each pass every node
    picks the first of itself and its neighbours in a pseudo-random order that
    changes from pass to pass, and every link is replaced by the link between
    its ends' picks.  The number of links shrinks geometrically whatever the
    shape of the graph, so long chains finish in a logarithmic number of
    passes.  The picks are then followed from the last pass back to the first.

    Keys with more than ``hot_rows`` rows (hubs, and the pick shared by a
    giant component) are joined by broadcasting their few partner rows (see
    :func:`loglens.operators.joins.skew_aware_join`), so no task receives all
    rows of one hub or one component.

    Once at most ``last_links`` links are left, one task joins them into groups,
    which saves the last passes; choose a number that fits one task's memory.
    """
    checkpoint_root(edges.sparkSession)
    given = _checkpointed(
        edges.select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b"))
        .where(F.col(src).isNotNull() & F.col(dst).isNotNull()).distinct())
    links = given.where(F.col("a") != F.col("b"))
    n_links = links.count()
    passes: list[tuple[DataFrame, int]] = []
    while n_links:
        if n_links <= last_links:
            node = links.schema["a"].dataType.simpleString()
            groups = links.coalesce(1).mapInPandas(_joined_groups, f"node {node}, pick {node}")
            passes.append((_checkpointed(groups), 2 * n_links))
            break

        def place(column: str, turn: int = len(passes)) -> Column:
            return F.struct(F.xxhash64(F.lit(turn), F.col(column)).alias("place"), F.col(column).alias("node"))

        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        picks = _checkpointed(
            both.groupBy("a").agg(F.min(place("b")).alias("_first"))
            .select(F.col("a").alias("node"), F.least("_first", place("a"))["node"].alias("pick")))
        passes.append((picks, 2 * n_links))
        for end in ("a", "b"):
            links = skew_aware_join(links, picks, end, "node", "inner", min_rows=hot_rows, large_rows=n_links)
            links = links.drop(end).withColumnRenamed("pick", end)
        links = _checkpointed(
            links.where(F.col("a") != F.col("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct())
        n_links = links.count()

    nodes = given.select(F.col("a").alias("node")).union(given.select(F.col("b").alias("node"))).distinct()
    if not passes:
        return nodes.select("node", F.col("node").alias("component"))
    groups, _ = passes.pop()
    while passes:
        picks, n_picks = passes.pop()
        later = groups.select(F.col("node").alias("_node"), F.col("pick").alias("_last"))
        groups = skew_aware_join(picks, later, "pick", "_node", "left", min_rows=hot_rows, large_rows=n_picks)
        groups = _checkpointed(groups.select("node", F.coalesce("_last", "pick").alias("pick")))
    smallest = groups.groupBy(F.col("pick").alias("_pick")).agg(F.min("node").alias("component"))
    labelled = skew_aware_join(groups, smallest, "pick", "_pick", "inner", min_rows=hot_rows)
    return nodes.join(labelled.select("node", "component"), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))


def pagerank(weighted_edges: DataFrame, src: str, dst: str, weight: str, damping: float = 0.85,
             tolerance: float = 1e-10, max_iterations: int = 200, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Stationary PageRank over a weighted directed graph.

    ``rank(b) = (1-d)/n + d * (sum_a rank(a) * w(a,b) / out(a) + dangling / n)``
    where ``dangling`` is the rank held by nodes without outgoing weight.
    Iterates until the L1 change is below ``tolerance``.  Returns ``node``
    and ``rank``; ranks sum to 1.  Raises an error when ``max_iterations`` rounds do not
    suffice.  Sources with more than ``hot_rows``
    out-links receive their rank by broadcast, not through one task.
    """
    spark = weighted_edges.sparkSession
    checkpoint_root(spark)
    e = weighted_edges.select(F.col(src).alias("a"), F.col(dst).alias("b"), F.col(weight).cast("double").alias("w"))
    e = _checkpointed(e.groupBy("a", "b").agg(F.sum("w").alias("w")))
    out = e.groupBy("a").agg(F.sum("w").alias("out"))
    transitions = _checkpointed(
        e.join(out, "a").select("a", "b", (F.col("w") / F.col("out")).alias("p")))
    nodes = e.select(F.col("a").alias("node")).union(e.select(F.col("b").alias("node"))).distinct()
    nodes = nodes.join(out.select(F.col("a").alias("node"), F.lit(True).alias("has_out")), "node", "left")
    nodes = nodes.select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"))
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    ranks = _checkpointed(nodes.withColumn("rank", F.lit(1.0 / n)))
    dangling = ranks.agg(F.sum(F.when(~F.col("has_out"), F.col("rank")))).first()[0] or 0.0
    n_transitions = transitions.count()
    hubs = _checkpointed(hot_keys(transitions, "a", hot_rows)) if n_transitions > hot_rows else None
    for _ in range(max_iterations):
        flow = (
            skew_aware_join(transitions, ranks.select("node", "rank"), "a", "node", "inner", hot=hubs,
                            min_rows=hot_rows, large_rows=n_transitions)
            .groupBy(F.col("b").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        updated = _checkpointed(
            ranks.join(flow, "node", "left").select(
                "node", "has_out",
                (F.lit(base) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("rank"),
                F.col("rank").alias("_prev"),
            )
        )
        stats = updated.agg(
            F.sum(F.abs(F.col("rank") - F.col("_prev"))).alias("delta"),
            F.sum(F.when(~F.col("has_out"), F.col("rank"))).alias("dangling"),
        ).first()
        ranks = updated.drop("_prev")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] < tolerance:
            return ranks.select("node", "rank")
    raise RuntimeError(f"PageRank has not converged after {max_iterations} iterations; raise max_iterations")
