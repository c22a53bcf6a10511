"""Joins against small tables, broadcast only behind a checked size.

A side is broadcast only when it is proven small: its rows are counted first
and compared with a bound.  Beyond the bound the join falls back to Spark's
own planning (a shuffle join, with adaptive execution splitting skewed
partitions), so a table that grows never turns into an oversized broadcast.

Counting costs a pass over the side, so this is for stored tables such as the
device inventory.  A side derived from the logs is left to adaptive
execution, which measures it after its shuffle and broadcasts it only when
it is small, without a second pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a side may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def join_small(large: DataFrame, small: DataFrame, on: str | Sequence[str], how: str = "inner",
               max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``large`` with ``small``, broadcasting ``small`` only when it has at most ``max_rows`` rows."""
    if small.limit(max_rows + 1).count() <= max_rows:
        small = F.broadcast(small)
    return large.join(small, on=on, how=how)


# Rows of one key on the large side above which the key is joined by broadcast.
HOT_KEY_ROWS = 1_000_000


def hot_keys(df: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Values of ``key`` that cover more than ``min_rows`` rows of ``df`` (column ``_hot``).

    A partial aggregation, so it is cheap even when one key holds most rows.
    There are at most ``rows(df) / min_rows`` such values.
    """
    return (
        df.groupBy(F.col(key).alias("_hot")).agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > min_rows).select("_hot")
    )


def skew_aware_join(large: DataFrame, small: DataFrame, large_key: str, small_key: str,
                    how: str = "inner", hot: DataFrame | None = None,
                    min_rows: int = HOT_KEY_ROWS, max_hot_keys: int = BROADCAST_ROW_LIMIT,
                    large_rows: int | None = None) -> DataFrame:
    """Join ``large`` to ``small`` on ``large_key == small_key`` when a few keys cover most of ``large``.

    ``small`` must hold at most one row per key (a per-node or per-label
    table).  Returns the columns of ``large`` and the other columns of
    ``small``.  Keys of ``large`` with more than ``min_rows`` rows (or the
    given ``hot`` keys, a column ``_hot``) are joined against a broadcast of
    their ``small`` rows, so their rows are never shuffled to one task; the
    other keys join as usual.  The hot keys are counted first; beyond
    ``max_hot_keys`` the join is left to Spark's planning.  ``how`` is
    ``inner`` or ``left``.  When ``large_rows`` (the row count of ``large``,
    if known) is at most ``min_rows``, no key can be hot and the search is
    skipped.
    """
    small = small.withColumnRenamed(small_key, "_small_key")

    def joined(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right, left[large_key] == right["_small_key"], how).drop("_small_key")

    if large_rows is not None and large_rows <= min_rows:
        return joined(large, small)
    hot = hot_keys(large, large_key, min_rows) if hot is None else hot
    n_hot = hot.count()
    if n_hot == 0 or n_hot > max_hot_keys:
        return joined(large, small)
    hot_b = F.broadcast(hot)
    large_hot = large.join(hot_b, large[large_key] == hot_b["_hot"], "left_semi")
    large_cold = large.join(hot_b, large[large_key] == hot_b["_hot"], "left_anti")
    small_hot = small.join(hot_b, small["_small_key"] == hot_b["_hot"], "left_semi")
    return joined(large_hot, F.broadcast(small_hot)).unionByName(joined(large_cold, small))
