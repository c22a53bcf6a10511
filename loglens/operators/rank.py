"""Counting, ranking and running totals.

Counts are plain ``groupBy().count()``: Spark aggregates partially on the map
side before the shuffle, so a hot key (one endpoint in a tenth of all rows)
costs one partial row per partition, not a skewed task.

Top-k without groups is ``orderBy().limit()``, which Spark plans as
``TakeOrderedAndProject``: each partition keeps its own k best rows and one
task merges k rows per partition, with no range shuffle.  Top-k per group is a
``row_number`` filter, which Spark plans with a partial ``WindowGroupLimit``
before the shuffle, so no group ships more than k rows per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.firewall import endpoint
from ..session import checkpoint_root
from .joins import skew_aware_join

OrderSpec = Sequence[str | Column]


def count_lines(lines: DataFrame) -> DataFrame:
    """Global count of rows: blank and malformed lines and copies all count."""
    return lines.agg(F.count(F.lit(1)).alias("line_count"))


def count_by(df: DataFrame, *keys: str | Column, name: str = "count") -> DataFrame:
    """Rows per distinct key (null keys form their own group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def _order(order: OrderSpec) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def top_k(df: DataFrame, order: OrderSpec, k: int) -> DataFrame:
    """The first ``k`` rows by ``order``; ties at rank k do not extend the list."""
    return df.orderBy(*_order(order)).limit(k)


def top_k_per_group(df: DataFrame, by: Sequence[str], order: OrderSpec, k: int,
                    rank_col: str | None = None, salt_buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, optionally with their 1-based rank.

    Spark limits each group partially before the shuffle only while ``k`` is
    within ``spark.sql.optimizer.windowGroupLimitThreshold``.  For larger k
    the rows are first cut to the top k within (group, salt) sub-groups, so
    that no task receives more than ``salt_buckets * k`` rows of one group.
    """
    cols = _order(order)
    threshold = int(df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    if k > threshold:
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(salt_buckets))
        sub = Window.partitionBy(*by, "_salt").orderBy(*cols)
        df = (
            df.withColumn("_salt", salt)
            .withColumn("_sub", F.row_number().over(sub))
            .where(F.col("_sub") <= k)
            .drop("_salt", "_sub")
        )
    w = Window.partitionBy(*by).orderBy(*cols)
    ranked = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
    if rank_col:
        return ranked.withColumnRenamed("_rank", rank_col)
    return ranked.drop("_rank")


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` rows for inspection; which rows is not specified."""
    return df.limit(n)


def dense_rank_by_count(counts: DataFrame, by: Sequence[str], count_col: str = "count",
                        rank_col: str = "rank", hot_rows: int | None = None) -> DataFrame:
    """Rank rows within ``by`` groups so that equal counts share a rank, with no gaps.

    A rank is 1 plus the number of distinct larger counts in the group.  The
    distinct count values of a group are few (at most about sqrt(2N) for N
    counted rows), so they are ranked on their own and joined back; no single
    task ever sorts all rows of a large group.  Low counts (a count of 1 in
    particular) are shared by most rows, so the join back broadcasts the rank
    of such hot levels instead of sending all their rows to one task.
    """
    checkpoint_root(counts.sparkSession)
    counts = counts.checkpoint(eager=True)
    levels = counts.select(*by, count_col).distinct()
    w = Window.partitionBy(*by).orderBy(F.col(count_col).desc())
    ranked_levels = levels.select(
        F.struct(*by, count_col).alias("_level"), F.dense_rank().over(w).cast("bigint").alias(rank_col))
    keyed = counts.withColumn("_level", F.struct(*by, count_col))
    options = {} if hot_rows is None else {"min_rows": hot_rows}
    return skew_aware_join(keyed, ranked_levels, "_level", "_level", "inner", **options).drop("_level")


def running_total(df: DataFrame, order: OrderSpec, value_col: str, total_col: str,
                  partitions: int | None = None) -> DataFrame:
    """Add the running sum of ``value_col`` in the global order ``order``.

    A distributed prefix sum: rows are range-partitioned and sorted by
    ``order``; each partition sums its own rows, the per-partition totals (one
    row per partition) give each partition its offset, and a window inside
    each partition adds the local running sum.  No task holds more than one
    range partition.  ``order`` must be a total order for a unique answer.
    """
    cols = _order(order)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written once: planned twice, the ranges could differ between the totals and the running sums.
    checkpoint_root(spark)
    ranged = df.repartitionByRange(n, *cols).withColumn("_part", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy("_part").agg(F.sum(value_col).alias("_part_total"))
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_part_total").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    local = Window.partitionBy("_part").orderBy(*cols).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.withColumn("_local", F.sum(value_col).over(local))
    return (
        summed.join(F.broadcast(offsets), on="_part")
        .withColumn(total_col, F.col("_offset") + F.col("_local"))
        .drop("_part", "_offset", "_local")
    )


def endpoint_counts(records: DataFrame, direction: str) -> DataFrame:
    """Valid records per ``ip:port`` endpoint in one direction (``source`` or ``destination``)."""
    prefix = {"source": "source", "destination": "dest"}[direction]
    key = endpoint(F.col(f"{prefix}ip"), F.col(f"{prefix}port")).alias("ipandport")
    return count_by(records, key)


def combine_endpoint_reports(source: DataFrame, destination: DataFrame) -> DataFrame:
    """Stack a source and a destination ranking with a ``direction`` column (never summed)."""
    return source.select(F.lit("source").alias("direction"), "ipandport", "count").unionByName(
        destination.select(F.lit("destination").alias("direction"), "ipandport", "count"))


def pareto_head(counts: DataFrame, key: str, count_col: str = "count", share: float = 0.8) -> DataFrame:
    """The keys that, taken by count descending then key, first reach ``share`` of all counts.

    Adds ``cum_count`` (running total in that order) and ``cum_share``.  Only
    keys whose count is at least the count at the crossing can be in the
    answer, so that cut-off is found first from the histogram of count values
    (a handful of rows: there are at most about sqrt(2N) distinct counts) and
    only the keys above it are sorted for the running total.  The counts are
    checkpointed once, since the total, the histogram and the head read them.
    """
    checkpoint_root(counts.sparkSession)
    counts = counts.checkpoint(eager=True)
    total = counts.agg(F.sum(count_col)).first()[0] or 0
    if total == 0:
        return counts.select(key, count_col, F.lit(0).cast("bigint").alias("cum_count"),
                             F.lit(0.0).alias("cum_share")).limit(0)
    target = share * total
    levels = counts.groupBy(F.col(count_col).alias("_level")).agg(F.sum(count_col).alias("_mass"))
    # The histogram has at most about sqrt(2N) rows, so one ordered window over it is cheap.
    above = Window.orderBy(F.col("_level").desc()).rowsBetween(Window.unboundedPreceding, 0)
    levels = levels.withColumn("_cum", F.sum("_mass").over(above))
    cut = levels.where(F.col("_cum") >= F.lit(target)).agg(F.max("_level")).first()[0]
    head = counts.where(F.col(count_col) >= F.lit(cut)) if cut is not None else counts
    ordered = running_total(head, [F.col(count_col).desc(), F.col(key).asc()], count_col, "cum_count")
    return (
        ordered.where((F.col("cum_count") - F.col(count_col)) < F.lit(target))
        .select(key, count_col, "cum_count", (F.col("cum_count") / F.lit(float(total))).alias("cum_share"))
    )
