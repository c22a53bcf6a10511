"""Queries over the firewall line table ``fw_lines``.

Every query takes ``(spark, tables)``, where ``tables`` is the folder holding
the Parquet tables, and returns a DataFrame.  Each query is one scan of
``fw_lines`` followed by built-in expressions and aggregations; constants
named ``*_SQL`` state the same result in DuckDB's dialect for testing.

Counting queries count valid records with exact copies included, as the logs
land; the quality queries at the end find and remove copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import access as A
from ..functions import firewall as FW
from ..operators import parse as P
from ..operators import rank as R
from ..operators.joins import join_small
from ..sources import read_table
from .sql import FIREWALL_PARSED_SQL, FIREWALL_VALID_SQL

REPORT_SIZE = 500


def firewall_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The landed firewall line table under ``tables``."""
    return read_table(spark, tables, "fw_lines")


def valid_records(spark: SparkSession, tables: str) -> DataFrame:
    """Valid records of ``fw_lines`` with the raw line kept for extra fields."""
    return P.firewall_valid(P.with_firewall_fields(firewall_lines(spark, tables)))


def _event_ms():
    return F.col("time").cast("bigint")


def endpoint_roles(valid: DataFrame) -> DataFrame:
    """Two rows per record: its source and its destination endpoint, with the role."""
    return valid.select(
        F.inline(
            F.array(
                F.struct(F.lit("source").alias("direction"),
                         FW.endpoint(F.col("sourceip"), F.col("sourceport")).alias("ipandport")),
                F.struct(F.lit("destination").alias("direction"),
                         FW.endpoint(F.col("destip"), F.col("destport")).alias("ipandport")),
            )
        )
    )


# ---------------------------------------------------------------- structuring

def firewall_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Every line as six text fields, with its file and line number."""
    return P.parse_firewall_log(firewall_lines(spark, tables))


FIREWALL_PARSE_SQL = f"""
SELECT source_file, line_no, sourceip, sourceport, destip, destport, protocol, time
FROM ({FIREWALL_PARSED_SQL})
"""


def firewall_valid_records(spark: SparkSession, tables: str) -> DataFrame:
    """Records whose six fields are all non-empty."""
    return P.valid_firewall_records(firewall_lines(spark, tables)).select(*FW.RECORD_FIELDS)


FIREWALL_VALID_RECORDS_SQL = f"""
SELECT sourceip, sourceport, destip, destport, protocol, time FROM ({FIREWALL_VALID_SQL})
"""


def firewall_visits(spark: SparkSession, tables: str) -> DataFrame:
    """Valid records as typed visits (integer ports, time as text)."""
    return P.to_visits(firewall_valid_records(spark, tables))


FIREWALL_VISITS_SQL = f"""
SELECT sourceip, TRY_CAST(sourceport AS INTEGER) AS sourceport, destip,
       TRY_CAST(destport AS INTEGER) AS destport, protocol, time
FROM ({FIREWALL_VALID_SQL})
"""


def firewall_compact_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Valid records as compact space-separated lines."""
    return P.format_firewall_records(firewall_valid_records(spark, tables))


FIREWALL_COMPACT_LINES_SQL = f"""
SELECT concat_ws(' ', sourceip, sourceport, destip, destport, protocol, time) AS value
FROM ({FIREWALL_VALID_SQL})
"""


def visits_preview(spark: SparkSession, tables: str) -> DataFrame:
    """Ten typed visits for inspection."""
    return R.preview(firewall_visits(spark, tables), 10)


def line_count(spark: SparkSession, tables: str) -> DataFrame:
    """Number of lines in the firewall log, blank and malformed lines included."""
    return R.count_lines(firewall_lines(spark, tables))


LINE_COUNT_SQL = "SELECT count(*) AS line_count FROM fw_lines"


# ---------------------------------------------------------------- endpoint reports

def source_endpoint_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Valid records per source endpoint ``sourceip:sourceport`` (port text as written)."""
    return R.endpoint_counts(valid_records(spark, tables), "source")


SOURCE_ENDPOINT_COUNTS_SQL = f"""
SELECT sourceip || ':' || sourceport AS ipandport, count(*) AS count
FROM ({FIREWALL_VALID_SQL}) GROUP BY 1
"""


def destination_endpoint_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Valid records per destination endpoint ``destip:destport`` (port text as written)."""
    return R.endpoint_counts(valid_records(spark, tables), "destination")


DESTINATION_ENDPOINT_COUNTS_SQL = f"""
SELECT destip || ':' || destport AS ipandport, count(*) AS count
FROM ({FIREWALL_VALID_SQL}) GROUP BY 1
"""



def _rank_order():
    return [F.col("count").desc(), F.col("ipandport").asc()]


def top_sources(spark: SparkSession, tables: str, k: int = REPORT_SIZE) -> DataFrame:
    """The ``k`` busiest source endpoints, count descending then ipandport."""
    return R.top_k(source_endpoint_counts(spark, tables), _rank_order(), k)


TOP_SOURCES_SQL = f"""
SELECT * FROM ({SOURCE_ENDPOINT_COUNTS_SQL}) ORDER BY count DESC, ipandport LIMIT 500
"""


def top_destinations(spark: SparkSession, tables: str, k: int = REPORT_SIZE) -> DataFrame:
    """The ``k`` busiest destination endpoints, count descending then ipandport."""
    return R.top_k(destination_endpoint_counts(spark, tables), _rank_order(), k)


TOP_DESTINATIONS_SQL = f"""
SELECT * FROM ({DESTINATION_ENDPOINT_COUNTS_SQL}) ORDER BY count DESC, ipandport LIMIT 500
"""


def endpoint_report(valid: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """The top ``k`` endpoints of each direction, from one scan of the records.

    Both roles of every record are counted in one aggregation, then ranked per
    direction.  An endpoint in both lists gives two rows.
    """
    counts = R.count_by(endpoint_roles(valid), "direction", "ipandport")
    return R.top_k_per_group(counts, ["direction"], _rank_order(), k).select(
        "direction", "ipandport", "count")


def endpoint_report_union(spark: SparkSession, tables: str) -> DataFrame:
    """Top source and top destination endpoints stacked, with a direction column."""
    return endpoint_report(valid_records(spark, tables))


ENDPOINT_REPORT_UNION_SQL = f"""
SELECT 'source' AS direction, * FROM ({TOP_SOURCES_SQL})
UNION ALL
SELECT 'destination' AS direction, * FROM ({TOP_DESTINATIONS_SQL})
"""


def _role_presence(spark: SparkSession, tables: str) -> DataFrame:
    roles = endpoint_roles(valid_records(spark, tables))
    return roles.groupBy("ipandport").agg(
        F.count_if(F.col("direction") == "source").alias("source_count"),
        F.count_if(F.col("direction") == "destination").alias("destination_count"),
    )


def endpoints_both_directions(spark: SparkSession, tables: str) -> DataFrame:
    """Endpoints seen both as a source and as a destination, with both counts."""
    return _role_presence(spark, tables).where(
        (F.col("source_count") > 0) & (F.col("destination_count") > 0))


_ROLE_COUNTS_SQL = f"""
WITH v AS ({FIREWALL_VALID_SQL}),
s AS (SELECT sourceip || ':' || sourceport AS ipandport, count(*) AS n FROM v GROUP BY 1),
d AS (SELECT destip || ':' || destport AS ipandport, count(*) AS n FROM v GROUP BY 1)
"""

ENDPOINTS_BOTH_DIRECTIONS_SQL = _ROLE_COUNTS_SQL + """
SELECT s.ipandport, s.n AS source_count, d.n AS destination_count
FROM s JOIN d ON s.ipandport = d.ipandport
"""


def source_only_endpoints(spark: SparkSession, tables: str) -> DataFrame:
    """Source endpoints that never occur as a destination endpoint."""
    return (
        _role_presence(spark, tables)
        .where((F.col("source_count") > 0) & (F.col("destination_count") == 0))
        .select("ipandport", F.col("source_count").alias("count"))
    )


SOURCE_ONLY_ENDPOINTS_SQL = _ROLE_COUNTS_SQL + """
SELECT s.ipandport, s.n AS count FROM s ANTI JOIN d ON s.ipandport = d.ipandport
"""


def distinct_endpoints(spark: SparkSession, tables: str) -> DataFrame:
    """Every endpoint seen in either role, with the roles it plays."""
    return _role_presence(spark, tables).select(
        "ipandport",
        (F.col("source_count") > 0).alias("is_source"),
        (F.col("destination_count") > 0).alias("is_destination"),
    )


DISTINCT_ENDPOINTS_SQL = _ROLE_COUNTS_SQL + """
SELECT coalesce(s.ipandport, d.ipandport) AS ipandport,
       s.ipandport IS NOT NULL AS is_source, d.ipandport IS NOT NULL AS is_destination
FROM s FULL OUTER JOIN d ON s.ipandport = d.ipandport
"""


def endpoint_direction_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """Every endpoint ranked within its direction; equal counts share a rank."""
    counts = R.count_by(endpoint_roles(valid_records(spark, tables)), "direction", "ipandport")
    return R.dense_rank_by_count(counts, ["direction"]).select("direction", "ipandport", "count", "rank")


ENDPOINT_DIRECTION_RANKS_SQL = _ROLE_COUNTS_SQL + """
, r AS (SELECT 'source' AS direction, ipandport, n AS count FROM s
        UNION ALL SELECT 'destination', ipandport, n FROM d)
SELECT direction, ipandport, count,
       dense_rank() OVER (PARTITION BY direction ORDER BY count DESC) AS rank
FROM r
"""


# ---------------------------------------------------------------- breakdowns

def protocol_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Valid records per protocol text (case matters)."""
    return R.count_by(valid_records(spark, tables), "protocol")


PROTOCOL_COUNTS_SQL = f"SELECT protocol, count(*) AS count FROM ({FIREWALL_VALID_SQL}) GROUP BY 1"


def destination_port_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Valid records per destination port text (``0443`` and ``443`` differ)."""
    return R.count_by(valid_records(spark, tables), "destport")


DESTINATION_PORT_COUNTS_SQL = f"SELECT destport, count(*) AS count FROM ({FIREWALL_VALID_SQL}) GROUP BY 1"


def hourly_record_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Valid records per UTC hour of their shifted time."""
    return R.count_by(valid_records(spark, tables), FW.hour_start(_event_ms()).alias("hour_start"))


HOURLY_RECORD_COUNTS_SQL = f"""
SELECT make_timestamp((ms // 3600000) * 3600000 * 1000) AS hour_start, count(*) AS count
FROM ({FIREWALL_VALID_SQL}) GROUP BY 1
"""


def site_record_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Valid records per site of the sending device (null when not in service or unknown).

    Records are first counted per device address, which leaves one row per
    device, and only then joined to the inventory: the join never sees the
    record stream, and the inventory is broadcast only behind a size check.
    """
    per_device = R.count_by(valid_records(spark, tables), FW.device_ip(F.col("value")).alias("device_ip"))
    devices = (
        read_table(spark, tables, "log_devices")
        .where(F.col("retired_at").isNull())
        .groupBy("device_ip")
        .agg(F.min(F.lower(F.trim(F.col("site")))).alias("site"))
    )
    return (
        join_small(per_device, devices, "device_ip", "left")
        .groupBy("site")
        .agg(F.sum("count").alias("count"))
    )


SITE_RECORD_COUNTS_SQL = f"""
WITH v AS (SELECT split_part(ltrim(value, ' '), ' ', 2) AS device_ip FROM ({FIREWALL_VALID_SQL})),
d AS (SELECT device_ip, min(lower(trim(site))) AS site FROM log_devices
      WHERE retired_at IS NULL GROUP BY device_ip)
SELECT d.site, count(*) AS count FROM v LEFT JOIN d ON v.device_ip = d.device_ip GROUP BY d.site
"""


def top_destinations_per_device(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest destination endpoints seen by each firewall."""
    v = valid_records(spark, tables)
    counts = R.count_by(
        v,
        FW.device_ip(F.col("value")).alias("device_ip"),
        FW.endpoint(F.col("destip"), F.col("destport")).alias("ipandport"),
    )
    return R.top_k_per_group(counts, ["device_ip"], _rank_order(), k, rank_col="rank")


TOP_DESTINATIONS_PER_DEVICE_SQL = f"""
WITH c AS (
  SELECT split_part(ltrim(value, ' '), ' ', 2) AS device_ip, destip || ':' || destport AS ipandport,
         count(*) AS count
  FROM ({FIREWALL_VALID_SQL}) GROUP BY 1, 2)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY device_ip ORDER BY count DESC, ipandport) AS INTEGER) AS rank
  FROM c) WHERE rank <= 10
"""


def source_fanout(spark: SparkSession, tables: str) -> DataFrame:
    """Per source address: records, distinct destination endpoints and hosts.

    Distinct counts are taken in stages (per endpoint, then per host, then per
    source), each a partial aggregation, so a busy source never lands whole in
    one task.
    """
    v = valid_records(spark, tables)
    per_endpoint = v.groupBy("sourceip", "destip", "destport").agg(F.count(F.lit(1)).alias("n"))
    per_host = per_endpoint.groupBy("sourceip", "destip").agg(
        F.sum("n").alias("records"), F.count(F.lit(1)).alias("endpoints"))
    return per_host.groupBy("sourceip").agg(
        F.sum("records").alias("records"),
        F.sum("endpoints").alias("endpoints"),
        F.count(F.lit(1)).alias("hosts"),
    )


SOURCE_FANOUT_SQL = f"""
SELECT sourceip, count(*) AS records, count(DISTINCT destip || ':' || destport) AS endpoints,
       count(DISTINCT destip) AS hosts
FROM ({FIREWALL_VALID_SQL}) GROUP BY 1
"""


def port_scan_suspects(spark: SparkSession, tables: str, threshold: int = 20) -> DataFrame:
    """Sources touching ``threshold`` or more distinct ports of one address in one hour."""
    v = valid_records(spark, tables).withColumn("hour_start", FW.hour_start(_event_ms()))
    ports = v.groupBy("sourceip", "destip", "hour_start", "destport").agg(F.count(F.lit(1)).alias("n"))
    return (
        ports.groupBy("sourceip", "destip", "hour_start")
        .agg(F.count(F.lit(1)).alias("ports"))
        .where(F.col("ports") >= threshold)
    )


PORT_SCAN_SUSPECTS_SQL = f"""
SELECT sourceip, destip, make_timestamp((ms // 3600000) * 3600000 * 1000) AS hour_start,
       count(DISTINCT destport) AS ports
FROM ({FIREWALL_VALID_SQL}) GROUP BY 1, 2, 3 HAVING count(DISTINCT destport) >= 20
"""


def top_conversations(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """The ``k`` busiest (source address, destination endpoint) pairs."""
    v = valid_records(spark, tables)
    counts = R.count_by(v, "sourceip", FW.endpoint(F.col("destip"), F.col("destport")).alias("destination"))
    return R.top_k(counts, [F.col("count").desc(), "sourceip", "destination"], k)


TOP_CONVERSATIONS_SQL = f"""
SELECT sourceip, destip || ':' || destport AS destination, count(*) AS count
FROM ({FIREWALL_VALID_SQL}) GROUP BY 1, 2 ORDER BY count DESC, sourceip, destination LIMIT 100
"""


def top_denied_destinations(spark: SparkSession, tables: str, k: int = REPORT_SIZE) -> DataFrame:
    """The ``k`` destination endpoints most often denied."""
    v = valid_records(spark, tables).where(FW.keyed_text(F.col("value"), "Event") == "Deny")
    counts = R.count_by(v, FW.endpoint(F.col("destip"), F.col("destport")).alias("ipandport"))
    return R.top_k(counts, _rank_order(), k)


TOP_DENIED_DESTINATIONS_SQL = f"""
SELECT destip || ':' || destport AS ipandport, count(*) AS count
FROM ({FIREWALL_VALID_SQL}) WHERE regexp_extract(value, 'Event\\([0-9]*\\)=([^;]*)', 1) = 'Deny'
GROUP BY 1 ORDER BY count DESC, ipandport LIMIT 500
"""


def protocol_port_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Counts by (protocol, destport), per-protocol subtotals and a grand total.

    The records are first aggregated to one row per (protocol, destport); the
    rollup then expands only that small table.
    """
    base = R.count_by(valid_records(spark, tables), "protocol", "destport")
    return base.rollup("protocol", "destport").agg(F.sum("count").alias("count"))


PROTOCOL_PORT_ROLLUP_SQL = f"""
SELECT protocol, destport, count(*) AS count FROM ({FIREWALL_VALID_SQL})
GROUP BY ROLLUP (protocol, destport)
"""


def policy_rule_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Valid records per (security policy, rule id)."""
    v = valid_records(spark, tables)
    value = F.col("value")
    return R.count_by(v, FW.keyed_text(value, "SecurityPolicy").alias("policy"),
                      FW.keyed_text(value, "RuleID").alias("rule_id"))


POLICY_RULE_HITS_SQL = f"""
SELECT regexp_extract(value, 'SecurityPolicy\\([0-9]*\\)=([^;]*)', 1) AS policy,
       regexp_extract(value, 'RuleID\\([0-9]*\\)=([^;]*)', 1) AS rule_id, count(*) AS count
FROM ({FIREWALL_VALID_SQL}) GROUP BY 1, 2
"""


def _records_and_sources(df: DataFrame, key: str) -> DataFrame:
    per_source = df.groupBy(key, "sourceip").agg(F.count(F.lit(1)).alias("n"))
    return per_source.groupBy(key).agg(F.sum("n").alias("records"), F.count(F.lit(1)).alias("sources"))


def application_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Valid records and distinct source addresses per application."""
    v = valid_records(spark, tables).withColumn("application", FW.keyed_text(F.col("value"), "Application"))
    return _records_and_sources(v, "application")


APPLICATION_COUNTS_SQL = f"""
SELECT regexp_extract(value, 'Application\\([0-9]*\\)=([^;]*)', 1) AS application,
       count(*) AS records, count(DISTINCT sourceip) AS sources
FROM ({FIREWALL_VALID_SQL}) GROUP BY 1
"""


def nat_translation_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Valid records and distinct source addresses per translated source address."""
    v = (
        valid_records(spark, tables)
        .withColumn("nat_ip", FW.keyed_text(F.col("value"), "NATSrcIPAddr"))
        .where(F.col("nat_ip") != "")
    )
    return _records_and_sources(v, "nat_ip")


NAT_TRANSLATION_COUNTS_SQL = f"""
SELECT * FROM (
  SELECT regexp_extract(value, 'NATSrcIPAddr\\([0-9]*\\)=([^;]*)', 1) AS nat_ip,
         count(*) AS records, count(DISTINCT sourceip) AS sources
  FROM ({FIREWALL_VALID_SQL}) GROUP BY 1) WHERE nat_ip <> ''
"""


def daily_unique_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct source addresses and records per UTC day."""
    v = valid_records(spark, tables).withColumn("day", FW.utc_day(_event_ms()))
    per_source = v.groupBy("day", "sourceip").agg(F.count(F.lit(1)).alias("n"))
    return per_source.groupBy("day").agg(F.count(F.lit(1)).alias("sources"), F.sum("n").alias("records"))


DAILY_UNIQUE_SOURCES_SQL = f"""
SELECT CAST(make_timestamp(ms * 1000) AS DATE) AS day, count(DISTINCT sourceip) AS sources,
       count(*) AS records
FROM ({FIREWALL_VALID_SQL}) GROUP BY 1
"""


def approx_distinct_sources_per_destination(spark: SparkSession, tables: str,
                                            lg_buckets: int = 14) -> DataFrame:
    """Estimated distinct source addresses per destination endpoint.

    The sketches hold a list of values while there are few, so an endpoint
    with one source costs a few bytes; the largest have ``2 ** lg_buckets`` buckets.
    """
    v = valid_records(spark, tables)
    return v.groupBy(FW.endpoint(F.col("destip"), F.col("destport")).alias("ipandport")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("sourceip", lg_buckets)).alias("sources"))


EXACT_SOURCES_PER_DESTINATION_SQL = f"""
SELECT destip || ':' || destport AS ipandport, count(DISTINCT sourceip) AS sources
FROM ({FIREWALL_VALID_SQL}) GROUP BY 1
"""


def firewall_line_sample(spark: SparkSession, tables: str, fraction: float = 0.01,
                         seed: int = 20240506) -> DataFrame:
    """A reproducible Bernoulli sample: each row is kept with probability ``fraction``.

    A row is kept when a hash of the seed and of its place in the stored table
    is small enough, so the same seed and files give the same rows however
    the files are split, and copies are sampled independently.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    uniform = F.shiftrightunsigned(place, 11) / F.lit(float(2**53))
    return firewall_lines(spark, tables).where(uniform < fraction)


# ---------------------------------------------------------------- quality

def firewall_rejects(lines: DataFrame) -> DataFrame:
    """Invalid lines with the first field that fails, in record order."""
    parsed = P.first_failing_field(P.with_firewall_fields(lines))
    return parsed.where(F.col("reason").isNotNull()).select(
        *[c for c in lines.columns], "reason")


def firewall_reject_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Every invalid line, unchanged, with the first reason it fails."""
    return firewall_rejects(firewall_lines(spark, tables)).select(
        "source_file", "line_no", "value", "reason")


_REASON_SQL = """
CASE WHEN sourceip = '' THEN 'sourceip' WHEN sourceport = '' THEN 'sourceport'
     WHEN destip = '' THEN 'destip' WHEN destport = '' THEN 'destport'
     WHEN protocol = '' THEN 'protocol' WHEN time = '' THEN 'time' END
"""

FIREWALL_REJECT_QUARANTINE_SQL = f"""
SELECT * FROM (SELECT source_file, line_no, value, {_REASON_SQL} AS reason FROM ({FIREWALL_PARSED_SQL}))
WHERE reason IS NOT NULL
"""


def firewall_reject_reasons(spark: SparkSession, tables: str) -> DataFrame:
    """Invalid lines per first failing field."""
    return R.count_by(firewall_rejects(firewall_lines(spark, tables)), "reason")


FIREWALL_REJECT_REASONS_SQL = f"""
SELECT reason, count(*) AS count FROM ({FIREWALL_REJECT_QUARANTINE_SQL}) GROUP BY 1
"""


def dedup_lines(lines: DataFrame) -> DataFrame:
    """One row per (source_file, line_no): re-landed copies of a file line are dropped."""
    return lines.dropDuplicates(["source_file", "line_no"])


def dedup_firewall_lines(spark: SparkSession, tables: str) -> DataFrame:
    """One row per (source_file, line_no) of the firewall lines, with its text."""
    return dedup_lines(firewall_lines(spark, tables)).select("source_file", "line_no", "value")


DEDUP_FIREWALL_LINES_SQL = "SELECT DISTINCT source_file, line_no, value FROM fw_lines"


def duplicate_line_report(spark: SparkSession, tables: str) -> DataFrame:
    """File lines that landed more than once, with how often."""
    return (
        R.count_by(firewall_lines(spark, tables), "source_file", "line_no", name="copies")
        .where(F.col("copies") >= 2)
    )


DUPLICATE_LINE_REPORT_SQL = """
SELECT source_file, line_no, count(*) AS copies FROM fw_lines GROUP BY 1, 2 HAVING count(*) >= 2
"""


def late_line_report(spark: SparkSession, tables: str) -> DataFrame:
    """Lines stamped before the hour of the file they landed in, with the lag."""
    lines = firewall_lines(spark, tables)
    written = FW.stamp_millis(F.col("value"))
    file_hour = FW.file_hour_millis(F.col("source_file"))
    return (
        lines.select("source_file", "line_no", (file_hour - written).alias("lag_ms"))
        .where(F.col("lag_ms") > 0)
    )


LATE_LINE_REPORT_SQL = f"""
SELECT source_file, line_no, f - (ms + 28800000) AS lag_ms FROM (
  SELECT source_file, line_no, ms,
    epoch_ms(try_strptime(regexp_extract(source_file, '([0-9]{{10}})[^0-9/]*$', 1), '%Y%m%d%H')) AS f
  FROM ({FIREWALL_PARSED_SQL}) WHERE ms IS NOT NULL)
WHERE ms + 28800000 < f
"""


def file_line_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per landed file: rows, distinct line numbers, valid records and the last line number."""
    parsed = P.with_firewall_fields(firewall_lines(spark, tables))
    valid = FW.is_valid_record(*[F.col(c) for c in FW.RECORD_FIELDS])
    per_line = parsed.groupBy("source_file", "line_no").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(valid).alias("valid"))
    return per_line.groupBy("source_file").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("valid").alias("valid"),
        F.max("line_no").alias("max_line_no"),
    )


FILE_LINE_COUNTS_SQL = f"""
SELECT source_file, count(*) AS rows, count(DISTINCT line_no) AS lines,
  count(*) FILTER (WHERE sourceip <> '' AND sourceport <> '' AND destip <> '' AND destport <> ''
                   AND protocol <> '' AND time <> '') AS valid,
  max(line_no) AS max_line_no
FROM ({FIREWALL_PARSED_SQL}) GROUP BY 1
"""


def unregistered_device_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per (device address, name) from devices missing from the inventory.

    Lines are counted per device first; the anti-join then compares one row
    per device with the inventory.
    """
    tokens = FW.header_tokens(F.col("value"))
    lines = firewall_lines(spark, tables).where(F.size(tokens) >= 3)
    per_device = R.count_by(
        lines, FW.device_ip(F.col("value")).alias("device_ip"), FW.device_name(F.col("value")).alias("device_name"))
    known = read_table(spark, tables, "log_devices").select("device_ip").distinct()
    return join_small(per_device, known, "device_ip", "left_anti")


UNREGISTERED_DEVICE_LINES_SQL = """
WITH t AS (SELECT string_split(ltrim(value, ' '), ' ') AS tok FROM fw_lines)
SELECT tok[2] AS device_ip, tok[3] AS device_name, count(*) AS count FROM t
WHERE len(tok) >= 3 AND tok[2] NOT IN (SELECT device_ip FROM log_devices WHERE device_ip IS NOT NULL)
GROUP BY 1, 2
"""


def device_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Per sending device (header address and name): lines, valid records and first and last event time.

    Lines with fewer than three header tokens are skipped; event times come
    from lines whose stamp parses, valid or not.
    """
    lines = firewall_lines(spark, tables).where(F.size(FW.header_tokens(F.col("value"))) >= 3)
    parsed = P.with_firewall_fields(lines)
    ms = F.when(F.col("time") != "", F.col("time").cast("bigint"))
    valid = FW.is_valid_record(*[F.col(c) for c in FW.RECORD_FIELDS])
    return parsed.groupBy(
        FW.device_ip(F.col("value")).alias("device_ip"), FW.device_name(F.col("value")).alias("device_name")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(valid).alias("valid"),
        F.timestamp_millis(F.min(ms)).alias("first_seen"),
        F.timestamp_millis(F.max(ms)).alias("last_seen"),
    )


DEVICE_ACTIVITY_SQL = f"""
WITH p AS (SELECT *, string_split(ltrim(value, ' '), ' ') AS tok FROM ({FIREWALL_PARSED_SQL}))
SELECT tok[2] AS device_ip, tok[3] AS device_name, count(*) AS lines,
  count(*) FILTER (WHERE sourceip <> '' AND sourceport <> '' AND destip <> '' AND destport <> ''
                   AND protocol <> '' AND time <> '') AS valid,
  make_timestamp(min(ms) * 1000) AS first_seen, make_timestamp(max(ms) * 1000) AS last_seen
FROM p WHERE len(tok) >= 3 GROUP BY 1, 2
"""


def silent_devices(spark: SparkSession, tables: str) -> DataFrame:
    """In-service inventory devices that sent no line at all.

    A firewall is known by the address in its log headers, a web server by
    its host name (trimmed, lower case) in the landed file paths.  Lines are
    reduced to one row per sender before they meet the inventory.
    """
    fw_senders = firewall_lines(spark, tables).select(
        FW.device_ip(F.col("value")).alias("sender")).distinct()
    web_senders = read_table(spark, tables, "web_lines").select(
        F.lower(A.server_name(F.col("source_file"))).alias("sender")).distinct()
    devices = read_table(spark, tables, "log_devices").where(F.col("retired_at").isNull())
    firewalls = devices.where(F.col("kind") == "firewall").withColumn("sender", F.col("device_ip"))
    webs = devices.where(F.col("kind") == "web").withColumn("sender", F.lower(F.trim(F.col("hostname"))))
    silent = firewalls.join(fw_senders, "sender", "left_anti").unionByName(
        webs.join(web_senders, "sender", "left_anti"))
    return silent.select("device_id", "hostname", "kind", F.lower(F.trim(F.col("site"))).alias("site"))


SILENT_DEVICES_SQL = """
WITH fw AS (SELECT DISTINCT string_split(ltrim(value, ' '), ' ')[2] AS sender FROM fw_lines),
web AS (SELECT DISTINCT lower(string_split(source_file, '/')[len(string_split(source_file, '/')) - 1]) AS sender
        FROM web_lines)
SELECT device_id, hostname, kind, lower(trim(site)) AS site FROM log_devices d
WHERE retired_at IS NULL AND (
  (kind = 'firewall' AND NOT EXISTS (SELECT 1 FROM fw WHERE fw.sender = d.device_ip)) OR
  (kind = 'web' AND NOT EXISTS (SELECT 1 FROM web WHERE web.sender = lower(trim(d.hostname)))))
"""


def top_denied_sources(spark: SparkSession, tables: str, k: int = REPORT_SIZE) -> DataFrame:
    """The ``k`` source addresses whose records are most often denied, with their denied share."""
    v = valid_records(spark, tables).withColumn("denied", FW.keyed_text(F.col("value"), "Event") == "Deny")
    per_source = v.groupBy("sourceip").agg(
        F.count_if("denied").alias("denied"), F.count(F.lit(1)).alias("records"))
    ranked = per_source.where(F.col("denied") > 0).withColumn(
        "denied_share", F.col("denied") / F.col("records"))
    return R.top_k(ranked, [F.col("denied").desc(), F.col("sourceip").asc()], k)


TOP_DENIED_SOURCES_SQL = f"""
SELECT sourceip, count(*) FILTER (WHERE ev = 'Deny') AS denied, count(*) AS records,
       (count(*) FILTER (WHERE ev = 'Deny')) / count(*) AS denied_share
FROM (SELECT sourceip, regexp_extract(value, 'Event\\([0-9]*\\)=([^;]*)', 1) AS ev FROM ({FIREWALL_VALID_SQL}))
GROUP BY 1 HAVING count(*) FILTER (WHERE ev = 'Deny') > 0
ORDER BY denied DESC, sourceip LIMIT 500
"""


def hourly_deny_share(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC hour of event time: valid records, denied records and the denied share."""
    v = valid_records(spark, tables)
    denied = FW.keyed_text(F.col("value"), "Event") == "Deny"
    return (
        v.groupBy(FW.hour_start(_event_ms()).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("records"), F.count_if(denied).alias("denied"))
        .withColumn("denied_share", F.col("denied") / F.col("records"))
    )


HOURLY_DENY_SHARE_SQL = f"""
SELECT make_timestamp((ms // 3600000) * 3600000 * 1000) AS hour_start, count(*) AS records,
       count(*) FILTER (WHERE regexp_extract(value, 'Event\\([0-9]*\\)=([^;]*)', 1) = 'Deny') AS denied,
       (count(*) FILTER (WHERE regexp_extract(value, 'Event\\([0-9]*\\)=([^;]*)', 1) = 'Deny')) / count(*)
         AS denied_share
FROM ({FIREWALL_VALID_SQL}) GROUP BY 1
"""
