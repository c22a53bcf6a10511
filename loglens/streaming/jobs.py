"""Structured Streaming jobs over landed log files.

Each job reads line files as they land (Parquet line tables or raw text),
structures them with the same column expressions as the batch jobs, and keeps
its progress and state in a checkpoint folder, so a stopped job restarts where
it left off without losing or repeating input.  Aggregation state lives in the
configured state store (RocksDB in :data:`loglens.session.RECOMMENDED_CONF`),
which spills to local disk and snapshots to the checkpoint folder.

Sinks are idempotent: file sinks commit each micro-batch once through their
metadata log, and ``foreachBatch`` sinks write each micro-batch to a partition
that a replay of the same batch writes again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions import firewall as FW
from ..operators import parse as P
from ..operators import rank as R
from ..plans import firewall as fw

REPORT_SIZE = 500


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ------------------------------------------------------------------ stream transformations


def visits_stream(lines: DataFrame) -> DataFrame:
    """Typed visits with their file and line number, from a stream of firewall lines.

    Raw text carries no line numbers, so ``line_no`` is null for text streams.
    """
    if "line_no" not in lines.columns:
        lines = lines.withColumn("line_no", F.lit(None).cast("bigint"))
    return P.to_visits(P.valid_firewall_records(lines)).select(
        "source_file", "line_no", *P.VISIT_SCHEMA.fieldNames())


def url_counts_stream(lines: DataFrame) -> DataFrame:
    """Running request counts per URL."""
    return R.count_by(P.valid_requests(lines), "url")


def endpoint_counts_stream(lines: DataFrame) -> DataFrame:
    """Running record counts per (direction, endpoint)."""
    return R.count_by(fw.endpoint_roles(P.valid_firewall_records(lines)), "direction", "ipandport")


def hourly_destination_counts_stream(lines: DataFrame) -> DataFrame:
    """Running counts per (hour, destination endpoint); late lines update their own hour."""
    v = P.valid_firewall_records(lines)
    return R.count_by(
        v,
        FW.hour_start(F.col("time").cast("bigint")).alias("hour_start"),
        FW.endpoint(F.col("destip"), F.col("destport")).alias("ipandport"),
    )


def windowed_destination_counts_stream(lines: DataFrame, watermark: str = "2 hours") -> DataFrame:
    """Hourly destination counts finalised once the event-time watermark passes the hour.

    Lines whose time is older than the watermark when they arrive are dropped.
    """
    v = P.valid_firewall_records(lines).withColumn(
        "event_time", F.timestamp_millis(F.col("time").cast("bigint")))
    return (
        v.withWatermark("event_time", watermark)
        .groupBy(F.window("event_time", "1 hour").alias("w"),
                 FW.endpoint(F.col("destip"), F.col("destport")).alias("ipandport"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("w.start").alias("hour_start"), "ipandport", "count")
    )


def collapse_copies(lines: DataFrame) -> DataFrame:
    """Drop exact copies of (source_file, line_no) within each Arrow batch, before any shuffle.

    A stateless map-side step: when one file line is re-landed very many
    times, each batch forwards it once, so the stateful de-duplication that
    follows never receives all copies of one key in one task.  Rows are picked
    by their place, so the text of lines stays in Arrow's buffers.
    """
    rows = lines.select("source_file", "line_no", "value")

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table({"source_file": batch.column(0), "line_no": batch.column(1),
                             "row": np.arange(batch.num_rows)})
            first = keys.group_by(["source_file", "line_no"]).aggregate([("row", "min")])
            yield batch.take(pa.array(first["row_min"].to_numpy(), pa.int64()))

    return rows.mapInArrow(per_batch, rows.schema)


def dedup_lines_stream(lines: DataFrame, retain: str | None = None, collapse: bool = True) -> DataFrame:
    """Each (source_file, line_no) once.

    By default every key seen is remembered, so copies are dropped whatever
    the order or delay of their arrival (state grows with the distinct file
    lines).  With ``retain`` (for example ``"48 hours"``) a key is remembered
    only until the event-time watermark, taken from the hour in the file
    name, has passed it by that much, which bounds the state; copies that
    re-land later than that are kept again.  With ``collapse`` (the default)
    copies are first dropped within each input batch (see
    :func:`collapse_copies`), a map-side step that costs little and keeps a
    line landed millions of times from reaching one task whole.

    Streams without line numbers (raw text) are refused: nothing tells a
    copy of a line from an equal line elsewhere in the file.
    """
    key = ["source_file", "line_no"]
    if "line_no" not in lines.columns:
        raise ValueError("de-duplication needs the line_no column, which raw text streams do not have")
    if collapse:
        lines = collapse_copies(lines)
    if retain is None:
        return lines.dropDuplicates(key).select("source_file", "line_no", "value")
    timed = lines.withColumn("_file_hour", F.timestamp_millis(FW.file_hour_millis(F.col("source_file"))))
    return (
        timed.withWatermark("_file_hour", retain).dropDuplicatesWithinWatermark(key)
        .select("source_file", "line_no", "value")
    )


# ------------------------------------------------------------------ started queries


def start_visit_conversion(lines: DataFrame, out: str, checkpoint: str,
                           available_now: bool = False) -> StreamingQuery:
    """Convert landed firewall lines into Parquet visits at ``out``, exactly once per input row."""
    writer = (
        visits_stream(lines).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint).outputMode("append")
        .option("path", out)
    )
    return _run(writer, available_now)


def _publish_snapshot(batch: DataFrame, batch_id: int, out: str) -> None:
    """Write the result as of a micro-batch under ``out``, over the one from two batches before.

    The previous result stays, for readers and for a replay of this batch.
    """
    (
        batch.withColumns({"batch_id": F.lit(batch_id).cast("bigint"), "slot": F.lit(batch_id % 2)}).coalesce(1)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("slot").parquet(out)
    )


def latest_snapshot(spark, out: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The newest result written by :func:`start_line_count`, :func:`start_top_urls` or
    :func:`start_top_endpoints` (no rows when none was written), or the newest from batches ``before`` one.

    Its files are replaced two micro-batches later, so a reader beside a running stream should read it at once.
    """
    added = [T.StructField("batch_id", T.LongType()), T.StructField("slot", T.IntegerType())]
    snapshots = spark.read.schema(T.StructType([*schema.fields, *added])).parquet(out)
    if before is not None:
        snapshots = snapshots.where(F.col("batch_id") < before)
    newest = snapshots.agg(F.max("batch_id")).first()[0]
    return snapshots.where(F.col("batch_id") == F.lit(newest)).drop("batch_id", "slot")


def _publish_ranking(changed: DataFrame, batch_id: int, out: str, keys: Sequence[str], k: int,
                     top: Callable[[DataFrame, int], DataFrame]) -> None:
    """Publish the ``k`` largest counts, from the counts that a micro-batch ``changed`` and the previous ranking.

    Counts only grow, so a key that is in neither cannot have entered the
    ranking.  ``top(rows, n)`` gives the first n rows in the ranking's order.
    """
    rows = changed
    if batch_id:
        rows = rows.unionByName(latest_snapshot(changed.sparkSession, out, changed.schema, before=batch_id))
    # A key has at most two rows, its old and its new count, so the first 2k rows hold the new ones of the first k keys.
    newest = top(rows, 2 * k).groupBy(*keys).agg(F.max("count").alias("count"))
    _publish_snapshot(top(newest, k), batch_id, out)


LINE_COUNT_SCHEMA = T.StructType([T.StructField("line_count", T.LongType())])
TOP_URLS_SCHEMA = T.StructType([T.StructField("url", T.StringType()), T.StructField("count", T.LongType())])
TOP_ENDPOINTS_SCHEMA = T.StructType([
    T.StructField("direction", T.StringType()),
    T.StructField("ipandport", T.StringType()),
    T.StructField("count", T.LongType()),
])


def start_line_count(lines: DataFrame, out: str, checkpoint: str,
                     available_now: bool = False) -> StreamingQuery:
    """Keep the running line count under ``out`` (one row, written by every micro-batch)."""
    counts = R.count_lines(lines)

    def publish(batch: DataFrame, batch_id: int) -> None:
        _publish_snapshot(batch, batch_id, out)

    writer = (
        counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    return _run(writer, available_now)


def start_top_urls(lines: DataFrame, out: str, checkpoint: str, k: int = REPORT_SIZE,
                   available_now: bool = False) -> StreamingQuery:
    """Keep the ``k`` most requested URLs under ``out``, brought up to date by every micro-batch."""
    counts = url_counts_stream(lines)

    def top(rows: DataFrame, n: int) -> DataFrame:
        return R.top_k(rows, [F.col("count").desc(), F.col("url").asc()], n)

    def publish(batch: DataFrame, batch_id: int) -> None:
        _publish_ranking(batch, batch_id, out, ["url"], k, top)

    writer = (
        counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    return _run(writer, available_now)


def start_top_endpoints(lines: DataFrame, out: str, checkpoint: str, k: int = REPORT_SIZE,
                        available_now: bool = False) -> StreamingQuery:
    """Keep the top ``k`` endpoints of each direction under ``out``, brought up to date by every micro-batch."""
    counts = endpoint_counts_stream(lines)

    def top(rows: DataFrame, n: int) -> DataFrame:
        return R.top_k_per_group(rows, ["direction"], [F.col("count").desc(), F.col("ipandport").asc()], n)

    def publish(batch: DataFrame, batch_id: int) -> None:
        _publish_ranking(batch, batch_id, out, ["direction", "ipandport"], k, top)

    writer = (
        counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    return _run(writer, available_now)


def start_hourly_destination_counts(lines: DataFrame, out: str, checkpoint: str,
                                    available_now: bool = False) -> StreamingQuery:
    """Append the counts that changed in each micro-batch to ``out``, tagged with the batch id.

    The current count of a (hour, endpoint) is its row with the largest
    ``batch_id`` (see :func:`latest_hourly_destination_counts`).  A replayed
    batch overwrites its own ``batch_id`` partition, so replays add nothing.
    """
    counts = hourly_destination_counts_stream(lines)

    def publish(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(out)
        )

    writer = (
        counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    return _run(writer, available_now)


HOURLY_UPDATES_SCHEMA = T.StructType([
    T.StructField("hour_start", T.TimestampType()),
    T.StructField("ipandport", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def latest_hourly_destination_counts(spark, out: str) -> DataFrame:
    """The current (hour, endpoint) counts from the update log written at ``out``."""
    log = spark.read.schema(HOURLY_UPDATES_SCHEMA).parquet(out)
    return log.groupBy("hour_start", "ipandport").agg(
        F.max_by("count", "batch_id").alias("count"))


def start_windowed_destination_counts(lines: DataFrame, out: str, checkpoint: str,
                                      watermark: str = "2 hours",
                                      available_now: bool = False) -> StreamingQuery:
    """Append each finalised (hour, endpoint) count to Parquet at ``out`` once."""
    writer = (
        windowed_destination_counts_stream(lines, watermark).writeStream.format("parquet")
        .outputMode("append").option("checkpointLocation", checkpoint).option("path", out)
    )
    return _run(writer, available_now)


def start_dedup_lines(lines: DataFrame, out: str, checkpoint: str, available_now: bool = False,
                      retain: str | None = None, collapse: bool = True) -> StreamingQuery:
    """Append each file line to Parquet at ``out`` once, dropping re-landed copies (see :func:`dedup_lines_stream`)."""
    writer = (
        dedup_lines_stream(lines, retain, collapse).writeStream.format("parquet")
        .outputMode("append").option("checkpointLocation", checkpoint).option("path", out)
    )
    return _run(writer, available_now)
