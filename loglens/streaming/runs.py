"""Runs of events that go on while a stream does: port scans and client sessions.

A run ends after a silence longer than a given gap.  Lines may arrive in any
order, so an event can start a run, make one longer or join two.  The state
holds the runs of each key in a form in which two of them can always be merged,
and that does not grow with the number of their events.  Many keys share an
entry of the state, since most keys have few events and each entry costs a call.

Each micro-batch writes the runs that it changed, and a row without values for
each run that another one took in.  The current runs are the newest rows; a replay
of a micro-batch writes its own partition again.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions import access as A
from ..functions import firewall as FW
from ..operators import parse as P
from .jobs import _run

HOUR_MS = 3_600_000

# Entries of the state, over which the keys are spread.  A stream must go on with the number that it began with.
STATE_ENTRIES = 4_096

# A run: its first and last millisecond, then what is known of its events.
Run = list


def merge_runs(runs: list[Run], gap_ms: int, join: Callable[[Run, Run], list]) -> list[Run]:
    """``runs`` in the order of their start, after those no more than ``gap_ms`` apart have become one.

    ``join(a, b)`` gives what is known of two runs together; ``a`` starts first.
    """
    merged: list[Run] = []
    for run in sorted(runs, key=lambda r: r[:2]):
        if merged and run[0] - merged[-1][1] <= gap_ms:
            last = merged[-1]
            merged[-1] = [last[0], max(last[1], run[1]), *join(last, run)]
        else:
            merged.append(run)
    return merged


def run_updates(events: DataFrame, keys: Sequence[str], gap_ms: int, start: Callable[[tuple], Run],
                join: Callable[[Run, Run], list], show: Callable[[Run], tuple | None], shown: str) -> DataFrame:
    """Changes of the runs of each of ``keys`` in a stream of ``events``.

    ``start`` makes a run of one event (its columns without the keys), ``show``
    the columns ``shown`` of a run, the first being its start, or None for a run
    that does not count.  A run that no longer exists gives its start and nulls.
    """
    kinds = {f.name: f.dataType.simpleString() for f in events.schema.fields}
    schema = ", ".join([f"{k} {kinds[k]}" for k in keys] + [shown])
    names = [*keys, *[column.split()[0] for column in shown.split(", ")]]
    width = len(keys)

    def visible(runs: list[Run]) -> dict:
        return {row[0]: row for row in map(show, runs) if row}

    def update(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        runs = {tuple(key): of_key for key, of_key in json.loads(state.get[0])} if state.exists else {}
        before: dict[tuple, dict] = {}
        for batch in batches:
            new = defaultdict(list)
            for row in batch.drop(columns="entry").itertuples(index=False, name=None):
                new[row[:width]].append(start(row[width:]))
            for key, started in new.items():
                known = runs.get(key, [])
                if key not in before:
                    before[key] = visible(known)
                runs[key] = merge_runs(known + started, gap_ms, join)
        state.update((json.dumps(list(runs.items())),))
        rows = []
        for key, old in before.items():
            after = visible(runs[key])
            rows += [(*key, *row) for at, row in after.items() if old.get(at) != row]
            rows += [(*key, at, *[None] * (len(row) - 1)) for at, row in old.items() if at not in after]
        if rows:
            yield pd.DataFrame(rows, columns=names, dtype=object)

    entry = F.pmod(F.xxhash64(*keys), F.lit(STATE_ENTRIES)).alias("entry")
    events = events.select(entry, *keys, *[c for c in events.columns if c not in keys])
    return events.groupBy("entry").applyInPandasWithState(
        update, schema, "runs string", "update", GroupStateTimeout.NoTimeout)


def _combined(events: DataFrame, keys: list[str], values: list[tuple[str, str]]) -> DataFrame:
    """One row for equal ``keys`` of each Arrow batch, with ``values`` (column and aggregate), before any shuffle.

    A busy client or scanner then reaches the task that keeps its state as a few rows.
    """
    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.Table.from_batches([batch]).group_by(keys).aggregate(values)
            found = found.rename_columns([*keys, *[name for name, _ in values]])
            yield from found.select(batch.schema.names).cast(batch.schema).combine_chunks().to_batches()

    return events.mapInArrow(per_batch, events.schema)


def _start(updates: DataFrame, out: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out)

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _run(writer, available_now)


def _current(spark: SparkSession, out: str, schema: str, keys: Sequence[str], value: str) -> DataFrame:
    rows = spark.read.schema(f"{schema}, batch_id long").parquet(out)
    newest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    rows = rows.withColumn("_place", F.row_number().over(newest))
    return rows.where((F.col("_place") == 1) & F.col(value).isNotNull()).drop("_place", "batch_id")


# ------------------------------------------------------------------ port scans

SCAN_COLUMNS = "scan_start long, alert_at long"


def port_scan_updates(lines: DataFrame, ports: int = 20, gap_ms: int = HOUR_MS) -> DataFrame:
    """Scans in a stream of firewall lines: ``ports`` or more distinct destination ports of one address in one run.

    A run keeps its ``ports`` ports seen first: the last of them tells when the alert was due, and stays
    right when late lines bring earlier ports.
    """
    hour = F.floor(F.col("time").cast("bigint") / F.lit(HOUR_MS))
    events = P.valid_firewall_records(lines).select(
        "sourceip", "destip", "destport", hour.alias("hour"), F.col("time").cast("bigint").alias("first"),
        F.col("time").cast("bigint").alias("last"))
    if gap_ms >= HOUR_MS:  # records of one hour belong to one run
        events = _combined(events, ["sourceip", "destip", "destport", "hour"], [("first", "min"), ("last", "max")])

    def start(event: tuple) -> Run:
        port, _, first, last = event
        return [first, last, {port: first}]

    def join(a: Run, b: Run) -> list:
        seen = dict(a[2])
        for port, first in b[2].items():
            seen[port] = min(first, seen.get(port, first))
        if len(seen) > ports:
            seen = dict(sorted(seen.items(), key=lambda item: item[::-1])[:ports])
        return [seen]

    def show(run: Run) -> tuple | None:
        return (run[0], max(run[2].values())) if len(run[2]) == ports else None

    return run_updates(events, ["sourceip", "destip"], gap_ms, start, join, show, SCAN_COLUMNS)


def start_port_scan_alerts(lines: DataFrame, out: str, checkpoint: str, ports: int = 20, gap_ms: int = HOUR_MS,
                           available_now: bool = False) -> StreamingQuery:
    """Write each scan to ``out`` as soon as its lines show it, and again only if late lines move its start or alert."""
    return _start(port_scan_updates(lines, ports, gap_ms), out, checkpoint, available_now)


def port_scan_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The scans found so far by :func:`start_port_scan_alerts`, one row each."""
    rows = _current(spark, out, f"sourceip string, destip string, {SCAN_COLUMNS}", ["sourceip", "destip", "scan_start"], "alert_at")
    return rows.withColumns({c: F.timestamp_millis(c) for c in ("scan_start", "alert_at")})


# ------------------------------------------------------------------ client journeys

JOURNEY_COLUMNS = ("session_start long, session_end long, requests long, entry_url string, exit_url string, errors long")


def journey_updates(lines: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Client sessions in a stream of access-log lines, with the URLs where they began and ended and their errors."""
    status = A.status(F.col("value")).cast("int")
    requests = P.access_valid(P.with_access_fields(lines)).select(
        A.client(F.col("value")).alias("client"), F.unix_millis(A.logged_instant(F.col("value"))).alias("ms"),
        F.col("url").alias("first_url"), F.lit(1).cast("long").alias("requests"),
        F.coalesce(status.between(400, 599), F.lit(False)).cast("long").alias("errors")).where("ms IS NOT NULL")
    requests = _combined(requests, ["client", "ms"], [("first_url", "min"), ("requests", "sum"), ("errors", "sum")])

    def start(event: tuple) -> Run:
        ms, url, count, errors = event
        return [ms, ms, count, url, url, errors]

    def join(a: Run, b: Run) -> list:
        entry = min(a[3], b[3]) if a[0] == b[0] else a[3]
        leave = min(a[4], b[4]) if a[1] == b[1] else max(a, b, key=lambda run: run[1])[4]
        return [a[2] + b[2], entry, leave, a[5] + b[5]]

    return run_updates(requests, ["client"], gap_minutes * 60_000, start, join, tuple, JOURNEY_COLUMNS)


def start_client_journeys(lines: DataFrame, out: str, checkpoint: str, gap_minutes: int = 30,
                          available_now: bool = False) -> StreamingQuery:
    """Write each client session to ``out`` whenever a micro-batch changes it."""
    return _start(journey_updates(lines, gap_minutes), out, checkpoint, available_now)


def client_journeys(spark: SparkSession, out: str) -> DataFrame:
    """The sessions found so far by :func:`start_client_journeys`, one row each."""
    rows = _current(spark, out, f"client string, {JOURNEY_COLUMNS}", ["client", "session_start"], "requests")
    return rows.withColumns({c: F.timestamp_millis(c) for c in ("session_start", "session_end")})
