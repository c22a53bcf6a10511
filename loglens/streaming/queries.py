"""Streaming jobs run over the landed line tables until all available files are read.

Each function starts the stream with an ``availableNow`` trigger, waits for
it to drain the files that have landed, and returns the job's output as a
DataFrame.  Checkpoints and outputs go to new folders under the session's
shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import access as web
from ..plans import firewall as fw
from ..plans.sql import ACCESS_VALID_SQL, FIREWALL_VALID_SQL
from ..session import scratch_path
from ..sources import LINES_SCHEMA, stream_table
from . import jobs as J
from . import runs


def _lines(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return stream_table(spark, tables, name, LINES_SCHEMA)


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    return scratch_path(spark, f"{name}-out"), scratch_path(spark, f"{name}-checkpoint")


def restartable_firewall_conversion(spark: SparkSession, tables: str) -> DataFrame:
    """Visits of every landed firewall line, written exactly once to Parquet."""
    out, checkpoint = _folders(spark, "stream-visits")
    J.start_visit_conversion(_lines(spark, tables, "fw_lines"), out, checkpoint, available_now=True) \
        .awaitTermination()
    return spark.read.parquet(out)


def streaming_line_count(spark: SparkSession, tables: str) -> DataFrame:
    """Running count of landed firewall lines."""
    out, checkpoint = _folders(spark, "stream-line-count")
    J.start_line_count(_lines(spark, tables, "fw_lines"), out, checkpoint, available_now=True) \
        .awaitTermination()
    return J.latest_snapshot(spark, out, J.LINE_COUNT_SCHEMA)


def streaming_top_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Current most requested URLs of the landed access-log lines."""
    out, checkpoint = _folders(spark, "stream-top-urls")
    J.start_top_urls(_lines(spark, tables, "web_lines"), out, checkpoint, available_now=True) \
        .awaitTermination()
    return J.latest_snapshot(spark, out, J.TOP_URLS_SCHEMA)


def streaming_top_endpoints(spark: SparkSession, tables: str) -> DataFrame:
    """Current top source and destination endpoints of the landed firewall lines."""
    out, checkpoint = _folders(spark, "stream-top-endpoints")
    J.start_top_endpoints(_lines(spark, tables, "fw_lines"), out, checkpoint, available_now=True) \
        .awaitTermination()
    return J.latest_snapshot(spark, out, J.TOP_ENDPOINTS_SCHEMA)


def streaming_hourly_destination_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Current hourly destination counts after streaming every landed line."""
    out, checkpoint = _folders(spark, "stream-hourly-destinations")
    J.start_hourly_destination_counts(
        _lines(spark, tables, "fw_lines"), out, checkpoint, available_now=True).awaitTermination()
    return J.latest_hourly_destination_counts(spark, out)


def streaming_windowed_counts_watermark(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly destination counts finalised by an event-time watermark."""
    out, checkpoint = _folders(spark, "stream-windowed-destinations")
    J.start_windowed_destination_counts(
        _lines(spark, tables, "fw_lines"), out, checkpoint, available_now=True).awaitTermination()
    return spark.read.parquet(out)


def streaming_dedup_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Each landed firewall file line once, re-landed copies dropped."""
    out, checkpoint = _folders(spark, "stream-dedup")
    J.start_dedup_lines(_lines(spark, tables, "fw_lines"), out, checkpoint, available_now=True) \
        .awaitTermination()
    return spark.read.parquet(out)


def streaming_port_scan_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """One alert per port scan after streaming every landed firewall line."""
    out, checkpoint = _folders(spark, "stream-port-scans")
    runs.start_port_scan_alerts(_lines(spark, tables, "fw_lines"), out, checkpoint, available_now=True).awaitTermination()
    return runs.port_scan_alerts(spark, out)


def streaming_client_journeys(spark: SparkSession, tables: str) -> DataFrame:
    """Each client session with its first and last URL and its errors after streaming every landed access-log line."""
    out, checkpoint = _folders(spark, "stream-journeys")
    runs.start_client_journeys(_lines(spark, tables, "web_lines"), out, checkpoint, available_now=True).awaitTermination()
    return runs.client_journeys(spark, out)


STREAMING_PORT_SCAN_ALERTS_SQL = f"""
WITH g AS (SELECT sourceip, destip, destport, ms, ms - lag(ms) OVER w > 3600000 AS new FROM ({FIREWALL_VALID_SQL})
           WINDOW w AS (PARTITION BY sourceip, destip ORDER BY ms)),
r AS (SELECT *, count(*) FILTER (new) OVER (PARTITION BY sourceip, destip ORDER BY ms) AS run FROM g),
p AS (SELECT sourceip, destip, run, destport, min(ms) AS first FROM r GROUP BY ALL),
n AS (SELECT *, row_number() OVER (PARTITION BY sourceip, destip, run ORDER BY first) AS place FROM p)
SELECT sourceip, destip, make_timestamp(min(first) * 1000) AS scan_start,
       make_timestamp(max(first) FILTER (place = 20) * 1000) AS alert_at
FROM n GROUP BY sourceip, destip, run HAVING count(*) >= 20
"""

STREAMING_CLIENT_JOURNEYS_SQL = f"""
WITH r AS (SELECT split_part(value, ' ', 1) AS client, url, coalesce(CAST(status AS INT) BETWEEN 400 AND 599, false) AS error,
                  CAST(try_strptime(regexp_extract(value, '\\[([^\\]]*)\\]', 1), '%d/%b/%Y:%H:%M:%S %z') AS TIMESTAMP) AS t
           FROM ({ACCESS_VALID_SQL})),
g AS (SELECT *, t - lag(t) OVER (PARTITION BY client ORDER BY t) > INTERVAL 30 MINUTE AS new FROM r WHERE t IS NOT NULL),
s AS (SELECT *, count(*) FILTER (new) OVER (PARTITION BY client ORDER BY t) AS session FROM g),
e AS (SELECT *, min(t) OVER w AS low, max(t) OVER w AS high FROM s WINDOW w AS (PARTITION BY client, session))
SELECT client, low AS session_start, high AS session_end, count(*) AS requests, min(url) FILTER (t = low) AS entry_url,
       min(url) FILTER (t = high) AS exit_url, count(*) FILTER (error) AS errors
FROM e GROUP BY client, session, low, high
"""

RESTARTABLE_FIREWALL_CONVERSION_SQL = f"""
SELECT source_file, line_no, sourceip, TRY_CAST(sourceport AS INTEGER) AS sourceport, destip,
       TRY_CAST(destport AS INTEGER) AS destport, protocol, time
FROM ({FIREWALL_VALID_SQL})
"""

STREAMING_LINE_COUNT_SQL = fw.LINE_COUNT_SQL
STREAMING_TOP_URLS_SQL = web.TOP_URLS_SQL
STREAMING_TOP_ENDPOINTS_SQL = fw.ENDPOINT_REPORT_UNION_SQL
STREAMING_DEDUP_LINES_SQL = fw.DEDUP_FIREWALL_LINES_SQL

STREAMING_HOURLY_DESTINATION_COUNTS_SQL = f"""
SELECT make_timestamp((ms // 3600000) * 3600000 * 1000) AS hour_start,
       destip || ':' || destport AS ipandport, count(*) AS count
FROM ({FIREWALL_VALID_SQL}) GROUP BY 1, 2
"""
