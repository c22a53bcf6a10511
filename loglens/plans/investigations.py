"""Queries that trace who was behind an address, what a change did, and what is missing or in conflict.

Every query takes ``(spark, tables)``, where ``tables`` is the folder holding
``fw_lines`` and ``web_lines``, and returns a DataFrame.  Constants named
``*_SQL`` state the same result in DuckDB's dialect for testing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import access as A
from ..functions import firewall as FW
from ..operators import intervals as I
from ..operators import parse as P
from ..operators.templates import line_templates
from . import access as web
from . import analytics
from . import firewall as fw
from .sql import ACCESS_VALID_SQL, FIREWALL_PARSED_SQL, FIREWALL_VALID_SQL

CONFIG_CHANGED = "CFGMAN_CFGCHANGED"


def _event() -> Column:
    return FW.keyed_text(F.col("value"), "Event")


def _event_ms() -> Column:
    return F.col("time").cast("bigint")


# ---------------------------------------------------------------- address translation

def nat_leases(spark: SparkSession, tables: str) -> DataFrame:
    """Leases of translated endpoints with ``first_ms`` and ``last_ms``."""
    fields = {name: FW.whole_keyed_text(F.col("value"), name) for name in ("NATSrcIPAddr", "NATSrcPort", "SrcIPAddr", "SrcPort")}
    # A line without both keys holds no lease and is dropped before its fields are searched for.
    translated = F.contains("value", F.lit("NATSrcIPAddr(")) & F.contains("value", F.lit("NATSrcPort("))
    rows = fw.valid_records(spark, tables).where(translated).select(_event_ms().alias("ms"), F.inline(F.array(F.struct(
        *[value.alias(name) for name, value in fields.items()]))))
    rows = rows.where(FW.is_valid_record(*map(F.col, fields))).select(
        "ms", FW.endpoint(F.col("NATSrcIPAddr"), F.col("NATSrcPort")).alias("public_endpoint"),
        FW.endpoint(F.col("SrcIPAddr"), F.col("SrcPort")).alias("inside_endpoint"))
    return I.value_runs(rows, "public_endpoint", "inside_endpoint", "ms")


def nat_lease_history(spark: SparkSession, tables: str) -> DataFrame:
    """Which inside endpoint stood behind each translated endpoint, and from when to when."""
    return nat_leases(spark, tables).select(
        "public_endpoint", "inside_endpoint", F.timestamp_millis("first_ms").alias("first_seen"),
        F.timestamp_millis("last_ms").alias("last_seen"), "records")


def _whole_key(name: str) -> str:
    return f"regexp_extract(value, '(?:^|[^\\pL\\pN]){name}\\([0-9]*\\)=([^;]*)', 1)"


NAT_LEASE_HISTORY_SQL = f"""
WITH n AS (
  SELECT ms, {_whole_key('NATSrcIPAddr')} AS ni, {_whole_key('NATSrcPort')} AS np,
         {_whole_key('SrcIPAddr')} AS si, {_whole_key('SrcPort')} AS sp
  FROM ({FIREWALL_VALID_SQL})),
r AS (SELECT ms, ni || ':' || np AS public_endpoint, si || ':' || sp AS inside_endpoint
      FROM n WHERE ni <> '' AND np <> '' AND si <> '' AND sp <> ''),
c AS (SELECT *, inside_endpoint IS DISTINCT FROM lag(inside_endpoint) OVER w AS new FROM r
      WINDOW w AS (PARTITION BY public_endpoint ORDER BY ms, inside_endpoint)),
l AS (SELECT *, count(*) FILTER (new) OVER (PARTITION BY public_endpoint ORDER BY ms, inside_endpoint, new DESC
                                          ROWS UNBOUNDED PRECEDING) AS lease FROM c)
SELECT public_endpoint, inside_endpoint, make_timestamp(min(ms) * 1000) AS first_seen,
       make_timestamp(max(ms) * 1000) AS last_seen, count(*) AS records
FROM l GROUP BY public_endpoint, inside_endpoint, lease
"""


def nat_web_sessions(spark: SparkSession, tables: str, held_minutes: int = 30) -> DataFrame:
    """Web sessions from translated addresses with the inside endpoints that used the address meanwhile.

    A translation stays open for ``held_minutes`` after its last record.
    """
    sessions = analytics.access_sessions(spark, tables).drop("requests")
    leases = nat_lease_history(spark, tables).drop("records").withColumn(
        "client", F.regexp_extract("public_endpoint", "(?s)^(.*):", 1))
    held = F.unix_millis("last_seen") + held_minutes * I.MINUTE_MS
    pairs = I.overlapping(sessions, leases, "client", (F.unix_millis("session_start"), F.unix_millis("session_end")),
                          (F.unix_millis("first_seen"), held))
    return pairs.select("client", "session_start", "session_end", "public_endpoint", "inside_endpoint", "first_seen",
                        "last_seen")


NAT_WEB_SESSIONS_SQL = f"""
SELECT client, session_start, session_end, public_endpoint, inside_endpoint, first_seen, last_seen
FROM ({analytics.ACCESS_SESSIONS_SQL}) s JOIN ({NAT_LEASE_HISTORY_SQL}) l
  ON client = regexp_extract(public_endpoint, '(?s)^(.*):', 1)
 AND first_seen <= session_end AND last_seen + INTERVAL 30 MINUTE >= session_start
"""


# ---------------------------------------------------------------- configuration changes

def config_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Configuration changes of firewalls, each line once: ``source_file``, ``line_no``, ``device_ip`` and ``ms``."""
    lines = fw.firewall_lines(spark, tables).where(F.contains("value", F.lit(CONFIG_CHANGED)))
    changes = lines.select("source_file", "line_no", FW.device_ip(F.col("value")).alias("device_ip"),
                           FW.event_millis(F.col("value")).alias("ms"))
    return changes.where("ms IS NOT NULL").dropDuplicates(["source_file", "line_no"])


def config_change_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Each configuration change with its device's records and denials in the hour before and after."""
    traffic = fw.valid_records(spark, tables).select(
        FW.device_ip(F.col("value")).alias("device_ip"), _event_ms().alias("ms"), F.lit(1).alias("records"),
        (_event() == "Deny").cast("int").alias("denied"))
    found = I.counts_around(config_changes(spark, tables), traffic, "device_ip", "ms", ["records", "denied"])
    return found.select("source_file", "line_no", "device_ip", F.timestamp_millis("ms").alias("changed_at"),
                        "records_before", "denied_before", "records_after", "denied_after")


_DEVICE_SQL = "NULLIF(split_part(ltrim(value, ' '), ' ', 2), '')"
_EVENT_SQL = "regexp_extract(value, 'Event\\([0-9]*\\)=([^;]*)', 1)"
_CHANGES_SQL = f"""
SELECT DISTINCT source_file, line_no, {_DEVICE_SQL} AS device_ip, ms
FROM ({FIREWALL_PARSED_SQL}) WHERE contains(value, '{CONFIG_CHANGED}') AND ms IS NOT NULL
"""

CONFIG_CHANGE_IMPACT_SQL = f"""
WITH t AS (SELECT {_DEVICE_SQL} AS device_ip, ms, {_EVENT_SQL} = 'Deny' AS denied FROM ({FIREWALL_VALID_SQL}))
SELECT source_file, line_no, c.device_ip, make_timestamp(c.ms * 1000) AS changed_at,
       count(t.ms) FILTER (t.ms < c.ms) AS records_before, count(t.ms) FILTER (t.ms < c.ms AND denied) AS denied_before,
       count(t.ms) FILTER (t.ms >= c.ms) AS records_after, count(t.ms) FILTER (t.ms >= c.ms AND denied) AS denied_after
FROM ({_CHANGES_SQL}) c LEFT JOIN t
  ON t.device_ip = c.device_ip AND t.ms >= c.ms - 3600000 AND t.ms < c.ms + 3600000
GROUP BY source_file, line_no, c.device_ip, c.ms
"""


def denial_last_change(spark: SparkSession, tables: str) -> DataFrame:
    """Each denied connection with the last configuration change on its firewall before it."""
    denials = fw.valid_records(spark, tables).where(_event() == "Deny").dropDuplicates(["source_file", "line_no"]).select(
        "source_file", "line_no", FW.device_ip(F.col("value")).alias("device_ip"), _event_ms().alias("ms"), "sourceip",
        FW.endpoint(F.col("destip"), F.col("destport")).alias("ipandport"))
    changes = config_changes(spark, tables).select(
        "device_ip", F.col("ms").alias("changed_ms"), F.col("source_file").alias("change_file"),
        F.col("line_no").alias("change_line"))
    found = I.last_state(denials, changes, "device_ip", "ms", ["changed_ms", "change_file", "change_line"])
    return found.select("source_file", "line_no", "device_ip", F.timestamp_millis("ms").alias("denied_at"), "sourceip",
                        "ipandport", F.timestamp_millis("changed_ms").alias("changed_at"), "change_file", "change_line")


DENIAL_LAST_CHANGE_SQL = f"""
WITH d AS (SELECT DISTINCT source_file, line_no, {_DEVICE_SQL} AS device_ip, ms, sourceip, destip || ':' || destport AS ipandport
           FROM ({FIREWALL_VALID_SQL}) WHERE {_EVENT_SQL} = 'Deny'),
p AS (SELECT d.*, c.ms AS changed_ms, c.source_file AS change_file, c.line_no AS change_line,
             row_number() OVER (PARTITION BY d.source_file, d.line_no
                                ORDER BY c.ms DESC NULLS LAST, c.source_file DESC, c.line_no DESC) AS place
      FROM d LEFT JOIN ({_CHANGES_SQL}) c ON c.device_ip = d.device_ip AND c.ms <= d.ms)
SELECT source_file, line_no, device_ip, make_timestamp(ms * 1000) AS denied_at, sourceip, ipandport,
       make_timestamp(changed_ms * 1000) AS changed_at, change_file, change_line
FROM p WHERE place = 1
"""


# ---------------------------------------------------------------- deliveries

def _hour_text(hour: Column) -> Column:
    """An hour, counted from 1970, as yyyymmddhh whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(hour / 24).cast("int"))
    return F.concat(F.date_format(day, "yyyyMMdd"), F.lpad((hour % 24).cast("string"), 2, "0"))


def delivery_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Runs of hours in which a device's folder received no log file."""
    files = [lines.select(F.lit(log).alias("log"), "source_file").distinct() for log, lines in
             (("firewall", fw.firewall_lines(spark, tables)), ("web", web.access_lines(spark, tables)))]
    hour = F.floor(FW.file_hour_millis(F.col("source_file")) / F.lit(FW.HOUR_MS))
    delivered = files[0].union(files[1]).select(
        "log", F.regexp_extract("source_file", "(?s)^(.*)/", 1).alias("folder"), hour.alias("hour"))
    gaps = I.missing_runs(delivered, ["log", "folder"], "hour", "log")
    return gaps.select(
        "log", "folder", _hour_text(F.col("first_missing")).alias("first_missing"),
        _hour_text(F.col("last_missing")).alias("last_missing"),
        (F.col("last_missing") - F.col("first_missing") + 1).alias("hours"))


DELIVERY_GAPS_SQL = """
WITH f AS (SELECT DISTINCT 'firewall' AS log, source_file FROM fw_lines
           UNION ALL SELECT DISTINCT 'web', source_file FROM web_lines),
h AS (SELECT DISTINCT log, regexp_extract(source_file, '^(.*)/', 1) AS folder,
             epoch(strptime(regexp_extract(source_file, '([0-9]{10})[^0-9/]*$', 1), '%Y%m%d%H'))::BIGINT // 3600 AS hour FROM f),
calendar AS (SELECT log, unnest(range(min(hour), max(hour) + 1)) AS hour FROM h GROUP BY log),
m AS (SELECT log, folder, hour FROM (SELECT DISTINCT log, folder FROM h) JOIN calendar USING (log)
      EXCEPT SELECT log, folder, hour FROM h),
g AS (SELECT *, hour - row_number() OVER (PARTITION BY log, folder ORDER BY hour) AS run FROM m)
SELECT log, folder, strftime(make_timestamp(min(hour) * 3600000000), '%Y%m%d%H') AS first_missing,
       strftime(make_timestamp(max(hour) * 3600000000), '%Y%m%d%H') AS last_missing, count(*) AS hours
FROM g GROUP BY log, folder, run
"""


# ---------------------------------------------------------------- unknown formats

def rejected_line_templates(spark: SparkSession, tables: str) -> DataFrame:
    """Firewall lines that fail validation with the message format behind each, to discover formats not yet described.

    :func:`loglens.operators.templates.template_counts` gives the number of lines of each format.
    """
    rejected = P.firewall_invalid(P.with_firewall_fields(fw.firewall_lines(spark, tables)))
    return line_templates(rejected.select("source_file", "line_no", "value")).drop("value")


# ---------------------------------------------------------------- rules and links to mend

def policy_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Connections that one firewall permits and another denies, with the records of each firewall."""
    connection = ["sourceip", "ipandport", "protocol"]
    rows = fw.valid_records(spark, tables).select(
        "sourceip", FW.endpoint(F.col("destip"), F.col("destport")).alias("ipandport"), "protocol",
        FW.device_ip(F.col("value")).alias("device_ip"), _event().alias("event")).where(F.col("event").isin("Permit", "Deny"))
    devices = rows.groupBy(*connection, "device_ip").agg(
        F.count_if(F.col("event") == "Permit").alias("permitted"), F.count_if(F.col("event") == "Deny").alias("denied"))
    # At most one row a firewall: two firewalls, a permit and a denial make a conflict.
    all_devices = Window.partitionBy(*connection)
    conflict = ((F.count(F.lit(1)).over(all_devices) > 1) & (F.max("permitted").over(all_devices) > 0)
                & (F.max("denied").over(all_devices) > 0))
    return devices.withColumn("conflict", conflict).where("conflict").drop("conflict")


POLICY_CONFLICTS_SQL = f"""
WITH d AS (SELECT sourceip, destip || ':' || destport AS ipandport, protocol, {_DEVICE_SQL} AS device_ip,
                  count(*) FILTER ({_EVENT_SQL} = 'Permit') AS permitted, count(*) FILTER ({_EVENT_SQL} = 'Deny') AS denied
           FROM ({FIREWALL_VALID_SQL}) GROUP BY ALL HAVING permitted + denied > 0)
SELECT * FROM d WHERE (sourceip, ipandport, protocol) IN (
  SELECT (a.sourceip, a.ipandport, a.protocol) FROM d a JOIN d b USING (sourceip, ipandport, protocol)
  WHERE a.device_ip <> b.device_ip AND a.permitted > 0 AND b.denied > 0)
"""


def broken_links(spark: SparkSession, tables: str) -> DataFrame:
    """Requested URLs that were not found and the pages that link to them."""
    missing = web.valid_requests(spark, tables).select(
        "url", A.client(F.col("value")).alias("client"), A.status(F.col("value")).alias("status"),
        A.referer(F.col("value")).alias("referer"))
    missing = missing.where((F.col("status") == "404") & ~F.col("referer").isin("", "-"))
    return missing.groupBy("url", "referer", "client").agg(F.count(F.lit(1)).alias("requests")).groupBy("url", "referer").agg(
        F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("clients"))


BROKEN_LINKS_SQL = f"""
SELECT url, referer, count(*) AS requests, count(DISTINCT split_part(value, ' ', 1)) AS clients
FROM (SELECT *, regexp_extract(value, '" [0-9]{{3}} [^"]*"([^"]*)"', 1) AS referer FROM ({ACCESS_VALID_SQL}))
WHERE status = '404' AND referer NOT IN ('', '-') GROUP BY url, referer
"""
