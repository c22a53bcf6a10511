"""Operators over stretches of time: runs, windows around an instant, the last state before it, overlaps and gaps.

All of them cut time into buckets.  Rows are ordered inside one bucket of one
key only, and what crosses the borders is settled on one or two rows a bucket,
so a key that holds a third of all rows never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .joins import join_small

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS


def _bucket(ms: str | Column, width: int) -> Column:
    return F.floor((F.col(ms) if isinstance(ms, str) else ms) / F.lit(width))


def value_runs(rows: DataFrame, key: str, value: str, ms: str, bucket_ms: int = MINUTE_MS) -> DataFrame:
    """Runs of neighbouring rows with the same ``value``, in the order of ``ms`` and ``value`` within each ``key``.

    One row a run: ``key``, ``value``, ``first_ms``, ``last_ms`` and ``records``.
    Runs are found inside each bucket.  Only the first and the last run of a
    bucket can go on in another one, so only these are ordered across buckets.
    """
    times = rows.groupBy(key, _bucket(ms, bucket_ms).alias("_bucket"), ms, value).agg(F.count(F.lit(1)).alias("_n"))
    inside = Window.partitionBy(key, "_bucket").orderBy(ms, value)
    changed = F.when(F.col(value) == F.lag(value).over(inside), 0).otherwise(1)
    numbered = times.withColumn("_new", changed).withColumn(
        "_run", F.sum("_new").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    runs = numbered.groupBy(key, "_bucket", "_run").agg(
        F.first(value).alias(value), F.min(ms).alias("_first"), F.max(ms).alias("_last"), F.sum("_n").alias("_n"))
    last_run = F.max("_run").over(Window.partitionBy(key, "_bucket"))
    # Null for runs at the edge of their bucket; the others are complete and stay with their bucket.
    runs = runs.withColumn("_within", F.when((F.col("_run") > 1) & (F.col("_run") < last_run), F.col("_bucket")))
    across = Window.partitionBy(key, "_within").orderBy("_bucket", "_run")
    goes_on = (F.col("_run") == 1) & (F.col(value) == F.lag(value).over(across))
    merged = runs.withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn(
        "_run", F.sum("_new").over(across.rowsBetween(Window.unboundedPreceding, 0)))
    return merged.groupBy(key, "_within", "_run").agg(
        F.first(value).alias(value), F.min("_first").alias("first_ms"), F.max("_last").alias("last_ms"),
        F.sum("_n").alias("records")).drop("_within", "_run")


def counts_around(instants: DataFrame, rows: DataFrame, key: str, ms: str, counts: Sequence[str],
                  width_ms: int = HOUR_MS) -> DataFrame:
    """For each of ``instants``, the sums of ``counts`` over ``rows`` of its ``key`` just before and just after it.

    Before is ``[ms - width, ms)`` and after is ``[ms, ms + width)``; both tables
    have the columns ``key`` and ``ms``.  Returns the columns of ``instants``
    with ``<count>_before`` and ``<count>_after``, 0 where there are no rows.

    Buckets are as wide as the windows, so a window is the end of one bucket and
    the start of the next.  An instant therefore looks into three buckets, at one
    place in each, and never meets single rows.
    """
    columns = instants.columns
    looks = instants.withColumn("_step", F.explode(F.array(*map(F.lit, (-1, 0, 1))))).withColumns({
        "_at": F.col(ms) + F.col("_step") * width_ms, "_bucket": _bucket(ms, width_ms) + F.col("_step")})
    rows = rows.select(key, F.col(ms).alias("_at"), _bucket(ms, width_ms).alias("_bucket"), *counts)
    wanted = looks.where(F.col(key).isNotNull()).select(key, "_bucket").distinct()
    rows = join_small(rows, wanted, [key, "_bucket"], "left_semi").groupBy(key, "_bucket", "_at").agg(
        *[F.sum(c).alias(c) for c in counts])
    both = looks.select(key, "_bucket", "_at", F.struct("_step", *columns).alias("_look")).unionByName(
        rows, allowMissingColumns=True)
    whole = Window.partitionBy(key, "_bucket")
    # At equal times the instant comes first: rows at its own time lie after it.
    before = whole.orderBy("_at", F.col("_look").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    sums = {f"_below_{c}": F.coalesce(F.sum(c).over(before), F.lit(0)) for c in counts}
    sums |= {f"_all_{c}": F.coalesce(F.sum(c).over(whole), F.lit(0)) for c in counts}
    seen = both.withColumns(sums).where("_look IS NOT NULL")
    step, totals = F.col("_look._step"), []
    for c in counts:
        below, above = F.col(f"_below_{c}"), F.col(f"_all_{c}") - F.col(f"_below_{c}")
        totals.append(F.sum(F.when(step == -1, above).when(step == 0, below).otherwise(0)).alias(f"{c}_before"))
        totals.append(F.sum(F.when(step == 0, above).when(step == 1, below).otherwise(0)).alias(f"{c}_after"))
    return seen.groupBy(*[F.col(f"_look.{c}").alias(c) for c in columns]).agg(*totals)


def last_state(rows: DataFrame, states: DataFrame, key: str, ms: str, state: Sequence[str],
               bucket_ms: int = HOUR_MS) -> DataFrame:
    """``rows`` with the columns ``state`` of the last of ``states`` with the same ``key`` at or before their ``ms``.

    ``states`` has ``key`` and ``state``; the first of ``state`` is its time in
    milliseconds, and of states at the same time the one with the largest other
    columns counts.  Rows without an earlier state keep nulls.

    A row finds its state in its own bucket, or else takes the newest one that
    earlier buckets hand on.  ``rows`` are checkpointed, because they are read twice.
    """
    checkpoint_root(rows.sparkSession)
    rows = rows.withColumn("_bucket", _bucket(ms, bucket_ms)).checkpoint()
    columns = [c for c in rows.columns if c not in (key, "_bucket")]
    states = states.where(F.col(key).isNotNull()).select(
        key, _bucket(state[0], bucket_ms).alias("_bucket"), F.col(state[0]).alias("_at"), F.struct(*state).alias("_state"))
    newest = rows.select(key, "_bucket").distinct().unionByName(
        states.select(key, "_bucket", "_state"), allowMissingColumns=True).groupBy(key, "_bucket").agg(F.max("_state").alias("_state"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = newest.select(key, "_bucket", F.max("_state").over(earlier).alias("_earlier"))
    both = rows.select(key, "_bucket", F.col(ms).alias("_at"), F.struct(*columns).alias("_row")).unionByName(
        states, allowMissingColumns=True)
    so_far = Window.partitionBy(key, "_bucket").orderBy("_at", F.col("_row").isNotNull()).rowsBetween(
        Window.unboundedPreceding, 0)
    found = both.withColumn("_state", F.max("_state").over(so_far)).where("_row IS NOT NULL")
    found = found.join(handed_on, [key, "_bucket"], "left").withColumn("_state", F.coalesce("_state", "_earlier"))
    return found.select(key, "_row.*", "_state.*")


def overlapping(left: DataFrame, right: DataFrame, key: str, left_span: tuple[Column, Column],
                right_span: tuple[Column, Column], bucket_ms: int = HOUR_MS) -> DataFrame:
    """Each pair of rows with the same ``key`` whose spans (first and last millisecond) share an instant, once.

    Rows stand in every bucket that their span touches.  A pair counts in the
    bucket where the later of the two spans starts, which both touch.
    """
    def spread(rows: DataFrame, span: tuple[Column, Column], side: str) -> DataFrame:
        rows = rows.withColumns({f"_{side}_first": span[0], f"_{side}_last": span[1]})
        first, last = _bucket(f"_{side}_first", bucket_ms), _bucket(f"_{side}_last", bucket_ms)
        return rows.withColumn("_bucket", F.explode(F.sequence(first, last)))

    pairs = spread(left, left_span, "left").join(spread(right, right_span, "right"), [key, "_bucket"])
    later = F.greatest("_left_first", "_right_first")
    shared = pairs.where((later <= F.least("_left_last", "_right_last")) & (_bucket(later, bucket_ms) == F.col("_bucket")))
    return shared.drop("_bucket", "_left_first", "_left_last", "_right_first", "_right_last")


def missing_runs(present: DataFrame, keys: Sequence[str], step: str, group: str) -> DataFrame:
    """Runs of whole numbers that ``step`` never takes for ``keys``, between its smallest and largest value in ``group``.

    ``group`` is one of ``keys``.  One row a run: ``keys``, ``first_missing`` and ``last_missing``.
    """
    present = present.where(F.col(step).isNotNull()).select(*keys, step).distinct()
    limits = present.groupBy(group).agg(F.min(step).alias("_low"), F.max(step).alias("_high"))
    # One more row behind the end of the calendar closes the last gap of each key.
    known = present.join(limits, group)
    closed = known.union(known.select(*keys, "_low", "_high").distinct().select(
        *[F.col("_high") + 1 if c == step else F.col(c) for c in known.columns]))
    before = F.lag(step).over(Window.partitionBy(*keys).orderBy(step))
    gaps = closed.withColumn("first_missing", F.coalesce(before + 1, F.col("_low"))).withColumn(
        "last_missing", F.col(step) - 1)
    return gaps.where("first_missing <= last_missing").select(*keys, "first_missing", "last_missing")
