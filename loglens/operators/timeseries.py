"""Time-series operators over event times.

Per-key orderings (sessions, gaps between records) are computed without ever
sorting all rows of one key in one task.  Rows are first reduced to time
bins per key, with partial aggregation, and only the bins (bounded by the
time span, not the row count) are ordered per key.  A key that holds a third
of all rows therefore costs no more in its largest task than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def sessionize(df: DataFrame, key: str, ts: str, gap_seconds: int = 1800) -> DataFrame:
    """Split each key's rows into sessions broken by more than ``gap_seconds`` of silence.

    Returns one row per session: ``key``, ``session_start``, ``session_end``
    and ``requests``.  Rows are binned into gap-wide bins per key: within a
    bin no two rows are more than the gap apart, so a session can break only
    between bins, and the bins alone decide the sessions.
    """
    gap_us = gap_seconds * 1_000_000
    us = F.unix_micros(F.col(ts))
    bins = (
        df.where(F.col(ts).isNotNull())
        .groupBy(key, F.floor(us / F.lit(gap_us)).alias("_bin"))
        .agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count(F.lit(1)).alias("_n"))
    )
    w = Window.partitionBy(key).orderBy("_bin")
    prev_last = F.lag("_last").over(w)
    starts = bins.withColumn(
        "_new",
        F.when(prev_last.isNull(), 1)
        .when(F.unix_micros(F.col("_first")) - F.unix_micros(prev_last) > gap_us, 1)
        .otherwise(0),
    )
    numbered = starts.withColumn(
        "_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(key, "_session").agg(
        F.min("_first").alias("session_start"),
        F.max("_last").alias("session_end"),
        F.sum("_n").alias("requests"),
    ).drop("_session")


def inter_arrival(df: DataFrame, key: str, ms: str, bucket_ms: int = 60_000) -> DataFrame:
    """Per key with two or more rows: records and smallest, largest and mean gap in ms.

    Gaps are between neighbours in time order; copies and equal times give 0.
    Distinct times are ordered only within (key, bucket) groups, and the gaps
    that cross buckets come from each bucket's first and last time, so no
    task sorts more than one bucket of one key.
    """
    times = df.groupBy(key, ms).agg(F.count(F.lit(1)).alias("_n"))
    times = times.withColumn("_bucket", F.floor(F.col(ms) / F.lit(bucket_ms)))
    w_in = Window.partitionBy(key, "_bucket").orderBy(ms)
    gaps = times.withColumn("_gap", F.col(ms) - F.lag(ms).over(w_in))
    buckets = gaps.groupBy(key, "_bucket").agg(
        F.sum("_n").alias("_records"),
        F.min(ms).alias("_first"),
        F.max(ms).alias("_last"),
        F.min("_gap").alias("_min_in"),
        F.max("_gap").alias("_max_in"),
        F.max("_n").alias("_max_copies"),
    )
    w_out = Window.partitionBy(key).orderBy("_bucket")
    buckets = buckets.withColumn("_cross", F.col("_first") - F.lag("_last").over(w_out))
    dup_gap: Column = F.when(F.col("_max_copies") >= 2, F.lit(0))
    per_key = buckets.groupBy(key).agg(
        F.sum("_records").alias("records"),
        F.least(F.min("_min_in"), F.min("_cross"), F.min(dup_gap)).alias("min_gap_ms"),
        F.greatest(F.max("_max_in"), F.max("_cross"), F.max(dup_gap)).alias("max_gap_ms"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
    )
    return (
        per_key.where(F.col("records") >= 2)
        .withColumn("mean_gap_ms", (F.col("_last") - F.col("_first")) / (F.col("records") - 1))
        .select(key, "records", F.col("min_gap_ms").cast("bigint"), F.col("max_gap_ms").cast("bigint"),
                "mean_gap_ms")
    )


def hourly_spikes(hourly: DataFrame, key: str, hour_ms: str, count: str,
                  sigmas: float = 3.0, min_count: int = 10) -> DataFrame:
    """Hours in which a key's count exceeds its mean plus ``sigmas`` standard deviations.

    ``hourly`` has one row per (key, hour) with a positive count.  Mean and
    population standard deviation are over every hour from the earliest to
    the latest hour of the whole table, hours without rows counting 0; they
    come from per-key sums of counts and squared counts, so empty hours are
    never materialised.  The hourly counts are checkpointed once, because
    the table-wide hour range and the per-key statistics both read them.
    """
    checkpoint_root(hourly.sparkSession)
    hourly = hourly.checkpoint(eager=True)
    bounds = hourly.agg(F.min(hour_ms).alias("lo"), F.max(hour_ms).alias("hi")).first()
    if bounds["lo"] is None:
        return hourly.select(key, F.lit(None).cast("timestamp").alias("hour_start"), count,
                             F.lit(0.0).alias("mean"), F.lit(0.0).alias("stddev")).limit(0)
    n_hours = (bounds["hi"] - bounds["lo"]) // 3_600_000 + 1
    w = Window.partitionBy(key)
    c = F.col(count).cast("decimal(38,0)")
    s1 = F.sum(c).over(w)
    s2 = F.sum(c * c).over(w)
    h = F.lit(n_hours).cast("decimal(38,0)")
    stats = hourly.withColumns({
        "mean": s1.cast("double") / F.lit(float(n_hours)),
        "_var": ((h * s2 - s1 * s1).cast("double") / float(n_hours * n_hours)),
    }).withColumn("stddev", F.sqrt(F.greatest(F.col("_var"), F.lit(0.0))))
    return stats.where(
        (F.col(count) > F.col("mean") + sigmas * F.col("stddev")) & (F.col(count) >= min_count)
    ).select(key, F.timestamp_millis(F.col(hour_ms)).alias("hour_start"), count, "mean", "stddev")


def linear_trend(points: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line ``y = intercept + slope * x'`` with ``x'`` measured from the smallest ``x``.

    One row: ``slope``, ``intercept`` and ``points``.  With a single point the
    slope is 0 and the intercept that point's ``y``.  ``x`` and ``y`` are
    integers (hours and counts); the sums are exact decimals, shifted to the
    smallest ``x`` algebraically within the same single aggregation, so only
    the final divisions round.
    """
    dx = F.col(x).cast("decimal(38,0)")
    dy = F.col(y).cast("decimal(38,0)")
    raw = points.agg(
        F.count(F.lit(1)).cast("decimal(38,0)").alias("n"), F.min(dx).alias("x0"),
        F.sum(dx).alias("sx"), F.sum(dy).alias("sy"),
        F.sum(dx * dx).alias("sxx"), F.sum(dx * dy).alias("sxy"),
    )
    n, x0, sy = F.col("n"), F.col("x0"), F.col("sy")
    sx = F.col("sx") - n * x0
    sxx = F.col("sxx") - F.lit(2) * x0 * F.col("sx") + n * x0 * x0
    sxy = F.col("sxy") - x0 * sy
    denominator = n * sxx - sx * sx
    slope = F.when(denominator != 0,
                   (n * sxy - sx * sy).cast("double") / denominator.cast("double")).otherwise(F.lit(0.0))
    return raw.where(F.col("n") > 0).select(
        slope.alias("slope"),
        ((sy.cast("double") - slope * sx.cast("double")) / n.cast("double")).alias("intercept"),
        n.cast("bigint").alias("points"),
    )


def seasonal_forecast(hourly: DataFrame, key: str, hour_ms: str, count: str) -> DataFrame:
    """Next-day hourly forecast per key: the mean count of each hour of day over the history.

    Hours without rows count as 0, so a key seen on one day of seven gets a
    seventh of that day's counts.  The history runs from the first to the last
    hour of the table, and each hour of day is divided by how often it occurs
    in it, so days that are only partly covered do not lower the forecast.  The
    forecast is for the day after the last.
    Keys and hours of day that never had a row are omitted (forecast 0).
    The hourly counts are checkpointed once and read twice.
    """
    day_ms = 86_400_000
    checkpoint_root(hourly.sparkSession)
    hourly = hourly.checkpoint(eager=True)
    bounds = hourly.agg(F.min(hour_ms).alias("lo"), F.max(hour_ms).alias("hi")).first()
    if bounds["lo"] is None:
        return hourly.select(key, F.lit(None).cast("timestamp").alias("hour_start"),
                             F.lit(0.0).alias("forecast"), F.lit(0).alias("history_days")).limit(0)
    first_day, last_day = bounds["lo"] // day_ms, bounds["hi"] // day_ms
    days = last_day - first_day + 1
    next_day_ms = (last_day + 1) * day_ms
    hod = F.floor((F.col(hour_ms) % day_ms) / F.lit(3_600_000))
    first_hour, last_hour = bounds["lo"] // 3_600_000, bounds["hi"] // 3_600_000
    times = F.floor((F.lit(last_hour) - F.col("_hod")) / 24) - F.floor((F.lit(first_hour - 1) - F.col("_hod")) / 24)
    profile = hourly.groupBy(key, hod.alias("_hod")).agg(F.sum(count).alias("_total"))
    return profile.select(
        key,
        F.timestamp_millis(F.lit(next_day_ms) + F.col("_hod") * F.lit(3_600_000)).alias("hour_start"),
        (F.col("_total") / times).alias("forecast"),
        F.lit(days).alias("history_days"),
    )
