"""Analyses over the log tables: sessions, gaps, spikes, trends, graphs and profiles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import access as A
from ..functions import firewall as FW
from ..operators import graph as G
from ..operators import profiles as PR
from ..operators import rank as R
from ..operators import timeseries as TS
from . import access as web
from . import firewall as fw
from .sql import ACCESS_VALID_SQL, FIREWALL_VALID_SQL

# Links between addresses that one task may hold when it finishes their groups.
LAST_LINKS = 500_000


def _event_ms():
    return F.col("time").cast("bigint")


def access_sessions(spark: SparkSession, tables: str, gap_minutes: int = 30) -> DataFrame:
    """Each client's valid requests split into sessions by more than ``gap_minutes`` of silence."""
    v = web.valid_requests(spark, tables).select(
        A.client(F.col("value")).alias("client"), A.logged_instant(F.col("value")).alias("t"))
    return TS.sessionize(v, "client", "t", gap_minutes * 60).select(
        "client", "session_start", "session_end", "requests")


ACCESS_SESSIONS_SQL = f"""
WITH r AS (
  SELECT split_part(value, ' ', 1) AS client,
         try_strptime(regexp_extract(value, '\\[([^\\]]*)\\]', 1), '%d/%b/%Y:%H:%M:%S %z') AS t
  FROM ({ACCESS_VALID_SQL})),
g AS (SELECT client, t, lag(t) OVER (PARTITION BY client ORDER BY t) AS prev FROM r WHERE t IS NOT NULL),
s AS (SELECT client, t, sum(CASE WHEN prev IS NULL OR t - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
        OVER (PARTITION BY client ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT client, CAST(min(t) AS TIMESTAMP) AS session_start, CAST(max(t) AS TIMESTAMP) AS session_end,
       count(*) AS requests
FROM s GROUP BY client, sid
"""


def source_inter_arrival(spark: SparkSession, tables: str) -> DataFrame:
    """Per source address: records and smallest, largest and mean gap between records."""
    v = fw.valid_records(spark, tables).select("sourceip", _event_ms().alias("ms"))
    return TS.inter_arrival(v, "sourceip", "ms")


SOURCE_INTER_ARRIVAL_SQL = f"""
WITH g AS (SELECT sourceip, ms, ms - lag(ms) OVER (PARTITION BY sourceip ORDER BY ms) AS gap
           FROM ({FIREWALL_VALID_SQL}))
SELECT sourceip, count(*) AS records, min(gap) AS min_gap_ms, max(gap) AS max_gap_ms,
       (max(ms) - min(ms)) / (count(*) - 1) AS mean_gap_ms
FROM g GROUP BY sourceip HAVING count(*) >= 2
"""


def _hourly_destinations(spark: SparkSession, tables: str) -> DataFrame:
    v = fw.valid_records(spark, tables)
    hour = F.floor(_event_ms() / F.lit(FW.HOUR_MS)) * F.lit(FW.HOUR_MS)
    return R.count_by(v, FW.endpoint(F.col("destip"), F.col("destport")).alias("ipandport"),
                      hour.alias("hour_ms"))


def hourly_destination_spikes(spark: SparkSession, tables: str) -> DataFrame:
    """Hours in which a destination endpoint gets far more records than its hourly norm."""
    return TS.hourly_spikes(_hourly_destinations(spark, tables), "ipandport", "hour_ms", "count")


HOURLY_DESTINATION_SPIKES_SQL = f"""
WITH v AS ({FIREWALL_VALID_SQL}),
c AS (SELECT destip || ':' || destport AS ipandport, ms // 3600000 AS h, count(*) AS n FROM v GROUP BY 1, 2),
hours AS (SELECT range AS h FROM range((SELECT min(ms) // 3600000 FROM v), (SELECT max(ms) // 3600000 FROM v) + 1)),
grid AS (SELECT e.ipandport, hours.h, coalesce(c.n, 0) AS n
         FROM (SELECT DISTINCT ipandport FROM c) e CROSS JOIN hours
         LEFT JOIN c ON c.ipandport = e.ipandport AND c.h = hours.h),
st AS (SELECT ipandport, avg(n) AS mean, stddev_pop(n) AS sd FROM grid GROUP BY 1)
SELECT c.ipandport, make_timestamp(c.h * 3600000000) AS hour_start, c.n AS count, st.mean, st.sd AS stddev
FROM c JOIN st USING (ipandport) WHERE c.n > st.mean + 3 * st.sd AND c.n >= 10
"""


def hourly_volume_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Least-squares trend of hourly valid record counts (x in hours from the first hour)."""
    v = fw.valid_records(spark, tables)
    hourly = R.count_by(v, F.floor(_event_ms() / F.lit(FW.HOUR_MS)).alias("hour"))
    return TS.linear_trend(hourly, "hour", "count")


HOURLY_VOLUME_TREND_SQL = f"""
WITH c AS (SELECT ms // 3600000 AS h, count(*) AS y FROM ({FIREWALL_VALID_SQL}) GROUP BY 1),
p AS (SELECT h - (SELECT min(h) FROM c) AS x, y FROM c)
SELECT coalesce(regr_slope(y, x), 0.0) AS slope,
       avg(y) - coalesce(regr_slope(y, x), 0.0) * avg(x) AS intercept, count(*) AS points
FROM p
"""


def traffic_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Next-day hourly record forecast per destination endpoint (hour-of-day means)."""
    return TS.seasonal_forecast(_hourly_destinations(spark, tables), "ipandport", "hour_ms", "count")


def ip_component_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Each address with the smallest address of its connected component of traffic."""
    v = fw.valid_records(spark, tables).select("sourceip", "destip")
    return G.connected_components(v, "sourceip", "destip", last_links=LAST_LINKS).select(
        F.col("node").alias("address"), "component")


def endpoint_pagerank(spark: SparkSession, tables: str) -> DataFrame:
    """PageRank of every address over the traffic graph weighted by record counts."""
    v = fw.valid_records(spark, tables)
    weights = v.groupBy("sourceip", "destip").agg(F.count(F.lit(1)).alias("w"))
    return G.pagerank(weights, "sourceip", "destip", "w").select(
        F.col("node").alias("address"), "rank")


def approx_top_urls(spark: SparkSession, tables: str, support: float = 0.01) -> DataFrame:
    """Heavy-hitter URLs (at least ``support`` of valid requests) from bounded-memory summaries.

    At most ``1 / support`` URLs can have that share; twice as many are asked of a
    summary that tracks 100 times as many.
    """
    most = math.ceil(1 / support)
    summary = web.valid_requests(spark, tables).agg(
        F.expr(f"approx_top_k(url, {2 * most}, {100 * most})").alias("top"), F.count(F.lit(1)).alias("requests"))
    found = summary.select("requests", F.explode("top").alias("hit"))
    return found.select(F.col("hit.item").alias("url"), F.col("hit.count").alias("count"), "requests").where(
        F.col("count") >= F.lit(support) * F.col("requests")).select("url", "count")


def _source_profiles(spark: SparkSession, tables: str) -> DataFrame:
    v = fw.valid_records(spark, tables).withColumn(
        "denied", FW.keyed_text(F.col("value"), "Event") == "Deny")
    return PR.source_profiles(v)


def source_host_clusters(spark: SparkSession, tables: str, k: int = 6) -> DataFrame:
    """Source addresses grouped by k-means over their traffic profiles."""
    return PR.cluster_profiles(_source_profiles(spark, tables), k)


def source_anomaly_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Source addresses scored by how far their traffic profile lies from the typical host."""
    return PR.anomaly_scores(_source_profiles(spark, tables))
