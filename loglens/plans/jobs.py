"""End-to-end jobs: read logs, structure them, and write files or report tables.

The jobs read raw log text (a file, directory or glob, gzip included) or take
a line table that is already loaded.  Reports are computed in full before a
database is touched, and report tables are replaced or merged in one
transaction (see :mod:`loglens.sources.jdbc`).
"""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import access as A
from ..functions import firewall as FW
from ..functions.pseudonyms import pseudonymiser
from ..operators import parse as P
from ..operators import rank as R
from ..session import scratch_path
from ..sources import files, jdbc, read_log_lines, read_table
from . import access as web
from . import firewall as fw
from .sql import ACCESS_VALID_SQL, FIREWALL_VALID_SQL

# ------------------------------------------------------------------ line count


def line_count_job(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Count every line of the logs at ``paths``, blank and malformed lines included."""
    return R.count_lines(read_log_lines(spark, paths))


# ------------------------------------------------------------------ conversion


def convert_firewall_lines(lines: DataFrame, out: str, format: str = "json",
                           show_preview: bool = False) -> DataFrame:
    """Write the typed visits of a line table to the new folder ``out``.

    Invalid lines are dropped without error.  The write fails when ``out``
    already exists.  With ``show_preview`` ten visits and the schema are
    printed first.  Returns the visits DataFrame that was written.
    """
    visits = P.to_visits(P.valid_firewall_records(lines)).select(*P.VISIT_SCHEMA.fieldNames())
    if show_preview:
        R.preview(visits).show(truncate=False)
        visits.printSchema()
    files.write_records(visits, out, format=format)
    return visits


def convert_firewall_log(spark: SparkSession, paths: str | Iterable[str], out: str,
                         format: str = "json", show_preview: bool = True) -> DataFrame:
    """Convert firewall syslog text into visit records written as JSON lines to ``out``."""
    return convert_firewall_lines(read_log_lines(spark, paths), out, format, show_preview)


def read_visits(spark: SparkSession, path: str, format: str = "json") -> DataFrame:
    """Read visits written by :func:`convert_firewall_log` back with the visit schema."""
    return files.read_records(spark, path, P.VISIT_SCHEMA, format)


def firewall_log_conversion(spark: SparkSession, tables: str) -> DataFrame:
    """Convert ``fw_lines`` to JSON visits in a new folder, print ten of them, and read them back."""
    out = scratch_path(spark, "visits-json")
    convert_firewall_lines(fw.firewall_lines(spark, tables), out, "json", show_preview=True)
    return read_visits(spark, out, "json")


def visits_parquet_export(spark: SparkSession, tables: str) -> DataFrame:
    """Write typed visits as Parquet to a new folder and read them back."""
    out = scratch_path(spark, "visits-parquet")
    convert_firewall_lines(fw.firewall_lines(spark, tables), out, "parquet")
    return spark.read.parquet(out)


def export_shareable_visits(lines: DataFrame, out: str, key: bytes) -> None:
    """Write typed visits to the new folder ``out`` with every address replaced by its pseudonym under ``key``."""
    pseudonym = pseudonymiser(lines.sparkSession, key)
    visits = P.to_visits(P.valid_firewall_records(lines)).select(*P.VISIT_SCHEMA.fieldNames())
    files.write_records(visits.withColumns({ip: pseudonym(F.col(ip)) for ip in ("sourceip", "destip")}), out, "parquet")


def shareable_visits_export(spark: SparkSession, tables: str, key: bytes | None = None) -> DataFrame:
    """Write visits without addresses to a new folder for outside analysts, and read them back.

    Exports under the same ``key`` use the same pseudonyms.  Without one a new key is
    drawn and forgotten, so that nobody can link the export to another.
    """
    out = scratch_path(spark, "visits-shareable")
    export_shareable_visits(fw.firewall_lines(spark, tables), out, key or secrets.token_bytes(32))
    return spark.read.parquet(out)


def export_compact_lines(lines: DataFrame, out: str) -> None:
    """Write valid firewall records as compact text lines to the new folder ``out``."""
    files.write_records(P.format_firewall_records(P.valid_firewall_records(lines)), out, "text")


def firewall_compact_text_export(spark: SparkSession, tables: str) -> DataFrame:
    """Write compact firewall lines as text to a new folder and read them back."""
    out = scratch_path(spark, "compact-text")
    export_compact_lines(fw.firewall_lines(spark, tables), out)
    return spark.read.text(out)


def convert_access_lines(lines: DataFrame, out: str) -> None:
    """Write the valid requests of a line table as Parquet to the new folder ``out``."""
    requests = P.valid_requests(lines).select("source_file", "line_no", "method", "url")
    files.write_records(requests, out, "parquet")


def convert_access_log(spark: SparkSession, paths: str | Iterable[str], out: str) -> None:
    """Convert access-log text into request records written as Parquet to ``out``.

    Raw text carries no line numbers, so ``line_no`` is null for text input.
    """
    lines = read_log_lines(spark, paths).withColumn("line_no", F.lit(None).cast("bigint"))
    convert_access_lines(lines, out)


def access_log_conversion(spark: SparkSession, tables: str) -> DataFrame:
    """Convert ``web_lines`` to Parquet requests in a new folder and read them back."""
    out = scratch_path(spark, "requests-parquet")
    convert_access_lines(web.access_lines(spark, tables), out)
    return spark.read.parquet(out)


def export_visits_by_day(lines: DataFrame, out: str) -> None:
    """Write typed visits partitioned by UTC day, replacing only the days this run has."""
    visits = P.to_visits(P.valid_firewall_records(lines)).select(*P.VISIT_SCHEMA.fieldNames())
    dated = visits.withColumn("day", FW.utc_day(F.col("time").cast("bigint")))
    files.write_partitioned_by_day(dated, out)


VISITS_BY_DAY_SCHEMA = T.StructType([*P.VISIT_SCHEMA.fields, T.StructField("day", T.DateType())])


def read_visits_by_day(spark: SparkSession, out: str) -> DataFrame:
    """Visits written by :func:`export_visits_by_day`; no rows when no day was written."""
    return spark.read.schema(VISITS_BY_DAY_SCHEMA).parquet(out)


def visits_partitioned_export(spark: SparkSession, tables: str) -> DataFrame:
    """Write visits partitioned by day to a new folder and read them back."""
    out = scratch_path(spark, "visits-by-day")
    export_visits_by_day(fw.firewall_lines(spark, tables), out)
    return read_visits_by_day(spark, out)


# ------------------------------------------------------------------ daily summaries

DAILY_SOURCES_SCHEMA = T.StructType([T.StructField("sources", T.BinaryType()), T.StructField("day", T.DateType())])
SUMMARY_BITS = 14  # a summary of at most 16 KB, off by less than 1% in two of three cases


def store_daily_sources(lines: DataFrame, out: str) -> None:
    """Store one small summary of the source addresses of each day under ``out``, replacing only days that this run has."""
    days = P.valid_firewall_records(lines).groupBy(FW.utc_day(F.col("time").cast("bigint")).alias("day")).agg(
        F.hll_sketch_agg("sourceip", F.lit(SUMMARY_BITS)).alias("sources"))
    files.write_partitioned_by_day(days, out)


def distinct_sources(spark: SparkSession, summaries: str) -> DataFrame:
    """Distinct source addresses of every range of stored days, from the summaries alone.

    A range is the one that ends a stored day earlier and one more summary, so each costs one merge.
    """
    stored = spark.read.schema(DAILY_SOURCES_SCHEMA).parquet(summaries)
    days = stored.select("day", "sources", F.collect_list("day").over(
        Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)).alias("first_days"))
    ranges = days.select(F.explode("first_days").alias("first_day"), F.col("day").alias("last_day"), "sources")
    so_far = Window.partitionBy("first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, 0)
    return ranges.select("first_day", "last_day", F.hll_sketch_estimate(F.hll_union_agg("sources").over(so_far)).alias("sources"))


def distinct_sources_any_days(spark: SparkSession, tables: str) -> DataFrame:
    """Store daily summaries of ``fw_lines`` in a new folder and answer every range of days from them."""
    out = scratch_path(spark, "daily-sources")
    store_daily_sources(fw.firewall_lines(spark, tables), out)
    return distinct_sources(spark, out)


EXACT_SOURCES_ANY_DAYS = f"""
WITH d AS (SELECT DISTINCT CAST(make_timestamp(ms * 1000) AS DATE) AS day, sourceip FROM ({FIREWALL_VALID_SQL})),
r AS (SELECT a.day AS first_day, b.day AS last_day FROM (SELECT DISTINCT day FROM d) a JOIN (SELECT DISTINCT day FROM d) b ON a.day <= b.day)
SELECT first_day, last_day, count(DISTINCT sourceip) AS sources FROM r JOIN d ON day BETWEEN first_day AND last_day GROUP BY 1, 2
"""


# ------------------------------------------------------------------ event table

def _event_rows(firewall_lines: DataFrame, web_lines: DataFrame) -> DataFrame:
    """All lines of both logs in the columns of the event table; ``event_time`` is null for lines to reject."""
    parsed = P.with_firewall_fields(firewall_lines)
    valid = FW.is_valid_record(*[F.col(c) for c in FW.RECORD_FIELDS])
    firewall = parsed.select(
        F.lit("firewall").alias("log"), "source_file", "line_no", "value",
        F.when(valid, F.timestamp_millis(F.col("time").try_cast("bigint"))).alias("event_time"),
        F.col("sourceip").alias("address"), FW.endpoint(F.col("destip"), F.col("destport")).alias("target"),
        F.nullif(FW.keyed_text(F.col("value"), "Event"), F.lit("")).alias("outcome"))
    requests = P.with_access_fields(web_lines)
    valid = A.is_valid_request(F.col("method"), F.col("url"))
    return firewall.union(requests.select(
        F.lit("web"), "source_file", "line_no", "value", F.when(valid, A.logged_instant(F.col("value"))),
        A.client(F.col("value")), "url", A.status(F.col("value"))))


def _stored_texts(rows: DataFrame) -> DataFrame:
    """``rows`` with only the texts that the event table keeps: the line if it is rejected, otherwise its fields.

    Lines are sorted and shuffled to find copies, and most of their bytes are in texts that are not stored.
    """
    rejected = F.col("event_time").isNull()
    return rows.select(
        "log", "source_file", "line_no", F.when(rejected, F.col("value")).alias("value"), "event_time",
        *[F.when(~rejected, F.col(c)).alias(c) for c in ("address", "target", "outcome")])


EVENT_SCHEMA = T.StructType([
    *[T.StructField(name, kind) for name, kind in (
        ("source_file", T.StringType()), ("line_no", T.LongType()), ("value", T.StringType()),
        ("event_time", T.TimestampType()), ("address", T.StringType()), ("target", T.StringType()),
        ("outcome", T.StringType()), ("copies", T.LongType()), ("log", T.StringType()), ("rejected", T.BooleanType()),
        ("load", T.StringType()))]])


def load_events(firewall_lines: DataFrame, web_lines: DataFrame, store: str, load: str) -> None:
    """Add the lines of both logs that the event table at ``store`` does not hold yet, each once.

    Lines are known by ``log``, ``source_file`` and ``line_no``.  Lines without a
    valid record or time are set aside unchanged, as ``rejected``.  ``load`` names the run
    and its partition, so a run that failed can be repeated under its name.
    """
    key = ["log", "source_file", "line_no"]
    counted = _stored_texts(_event_rows(firewall_lines, web_lines)).groupBy(*key).agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in ("value", "event_time", "address", "target", "outcome")])
    try:
        known = read_event_store(firewall_lines.sparkSession, store).where(F.col("load") != load)
        counted = counted.join(known.select(*key), key, "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    counted = counted.select(
        "source_file", "line_no", "value", "event_time", "address", "target", "outcome", "copies", "log",
        F.col("event_time").isNull().alias("rejected"), F.lit(load).alias("load"))
    counted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load", "log", "rejected").parquet(store)


def read_event_store(spark: SparkSession, store: str) -> DataFrame:
    """Everything that :func:`load_events` has stored: events, rejected lines, and how often each line was read."""
    return spark.read.schema(EVENT_SCHEMA).parquet(store)


def events(spark: SparkSession, store: str) -> DataFrame:
    """The events stored at ``store``, one row a line."""
    return read_event_store(spark, store).where("NOT rejected").select(
        "log", "source_file", "line_no", "event_time", "address", "target", "outcome")


def event_load_report(spark: SparkSession, store: str) -> DataFrame:
    """Per file: lines read, copies among them, and lines loaded and rejected, which add up to the first."""
    rows = F.count(F.lit(1))
    return read_event_store(spark, store).groupBy("log", "source_file").agg(
        F.sum("copies").alias("read"), (F.sum("copies") - rows).alias("copied"),
        F.count_if(~F.col("rejected")).alias("loaded"), F.count_if("rejected").alias("rejected"))


def log_event_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load both logs into a new event table and return its events."""
    store = scratch_path(spark, "events")
    load_events(fw.firewall_lines(spark, tables), web.access_lines(spark, tables), store, "first")
    return events(spark, store)


LOG_EVENT_LOAD_SQL = f"""
SELECT DISTINCT 'firewall' AS log, source_file, line_no, make_timestamp(ms * 1000) AS event_time, sourceip AS address,
       destip || ':' || destport AS target, NULLIF(regexp_extract(value, 'Event\\([0-9]*\\)=([^;]*)', 1), '') AS outcome
FROM ({FIREWALL_VALID_SQL})
UNION ALL
SELECT * FROM (
  SELECT DISTINCT 'web', source_file, line_no,
         CAST(try_strptime(regexp_extract(value, '\\[([^\\]]*)\\]', 1), '%d/%b/%Y:%H:%M:%S %z') AS TIMESTAMP) AS event_time,
         split_part(value, ' ', 1), url, status
  FROM ({ACCESS_VALID_SQL})) WHERE event_time IS NOT NULL
"""


# ------------------------------------------------------------------ quarantine


def quarantine_firewall_lines(lines: DataFrame, out: str) -> None:
    """Split a line table into good visits and rejected lines in one pass.

    Writes Parquet under ``out``: ``outcome=valid`` holds the visits with their
    file and line number, ``outcome=rejected`` the unchanged invalid lines with
    the first field that fails.  Every input row lands in exactly one folder.
    """
    parsed = P.first_failing_field(P.with_firewall_fields(lines))
    valid = F.col("reason").isNull()
    out_df = P.to_visits(parsed).select(
        "source_file",
        "line_no",
        F.when(~valid, F.col("value")).alias("value"),
        "reason",
        *[F.when(valid, F.col(c)).alias(c) for c in P.VISIT_SCHEMA.fieldNames()],
        F.when(valid, F.lit("valid")).otherwise(F.lit("rejected")).alias("outcome"),
    )
    out_df.write.mode("errorifexists").partitionBy("outcome").parquet(out)


_QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
        *P.VISIT_SCHEMA.fields,
        T.StructField("outcome", T.StringType()),
    ]
)


def _quarantine_part(spark: SparkSession, out: str, outcome: str) -> DataFrame:
    # Reading the whole folder with its schema prunes to one partition and
    # gives no rows (not an error) when a run produced none of that outcome.
    return spark.read.schema(_QUARANTINE_SCHEMA).parquet(out).where(F.col("outcome") == outcome)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The rejected lines written by :func:`quarantine_firewall_lines` or :func:`quarantine_access_lines`."""
    return _quarantine_part(spark, out, "rejected").select("source_file", "line_no", "value", "reason")


def read_quarantined_visits(spark: SparkSession, out: str) -> DataFrame:
    """The visits written by :func:`quarantine_firewall_lines`."""
    return _quarantine_part(spark, out, "valid").select(
        "source_file", "line_no", *P.VISIT_SCHEMA.fieldNames())


def quarantine_access_lines(lines: DataFrame, out: str) -> None:
    """Split access-log lines into valid requests and rejected lines in one pass."""
    parsed = P.access_reject_reason(P.with_access_fields(lines))
    valid = F.col("reason").isNull()
    (
        parsed.select(
            "source_file", "line_no",
            F.when(~valid, F.col("value")).alias("value"), "reason",
            F.when(valid, F.col("method")).alias("method"), F.when(valid, F.col("url")).alias("url"),
            F.when(valid, F.lit("valid")).otherwise(F.lit("rejected")).alias("outcome"),
        )
        .write.mode("errorifexists").partitionBy("outcome").parquet(out)
    )


# ------------------------------------------------------------------ report tables


def publish_endpoint_report(lines: DataFrame, url: str, table: str, properties: Mapping[str, str],
                            k: int = fw.REPORT_SIZE) -> DataFrame:
    """Rank endpoints of a firewall line table and replace the endpoint report table.

    A table without a ``direction`` column (the old shape) receives the rows
    without it.  Returns the report that was loaded.
    """
    report = fw.endpoint_report(P.firewall_valid(P.with_firewall_fields(lines)), k)
    columns = jdbc.table_columns(lines.sparkSession, url, table, properties)
    if "direction" not in columns:
        report = report.drop("direction")
    jdbc.replace_report(report, url, table, properties)
    return report


def top_endpoints_job(spark: SparkSession, paths: str | Iterable[str], url: str, table: str,
                      properties: Mapping[str, str], k: int = fw.REPORT_SIZE) -> DataFrame:
    """Rank the busiest source and destination endpoints of firewall logs into a report table."""
    return publish_endpoint_report(read_log_lines(spark, paths), url, table, properties, k)


def publish_url_report(lines: DataFrame, url: str, table: str, properties: Mapping[str, str],
                       k: int = web.REPORT_SIZE, url_width: int = web.REPORT_URL_WIDTH) -> DataFrame:
    """Rank the most requested URLs of an access-log line table and replace the URL report table.

    Refuses (raising ``ReportTooWideError``, table untouched) when a URL is
    longer than ``url_width`` or the table's column.
    """
    report = web.url_ranking(lines, k)
    jdbc.replace_report(report, url, table, properties, max_lengths={"url": url_width})
    return report


def top_urls_job(spark: SparkSession, paths: str | Iterable[str], url: str, table: str,
                 properties: Mapping[str, str], k: int = web.REPORT_SIZE) -> DataFrame:
    """Rank the most requested URLs of access logs into the URL report table."""
    return publish_url_report(read_log_lines(spark, paths), url, table, properties, k)


def append_url_report(lines: DataFrame, url: str, table: str, properties: Mapping[str, str],
                      k: int = web.REPORT_SIZE) -> None:
    """Append a fresh URL ranking to the URL report table; the database assigns ids."""
    jdbc.append_report(web.url_ranking(lines, k), url, table, properties)


def merge_url_counts(lines: DataFrame, url: str, table: str, properties: Mapping[str, str]) -> None:
    """Add this period's per-URL counts to the URL report table, inserting new URLs."""
    counts = web.url_counts_of(P.valid_requests(lines))
    jdbc.merge_counts(counts, url, table, properties, key="url")


def merge_endpoint_counts(lines: DataFrame, url: str, table: str, properties: Mapping[str, str]) -> None:
    """Add this period's record count of every endpoint to the endpoint report table.

    The report table has no direction column, so an endpoint's records as a
    source and as a destination are added up.
    """
    records = P.firewall_valid(P.with_firewall_fields(lines))
    ends = F.array(FW.endpoint(F.col("sourceip"), F.col("sourceport")),
                   FW.endpoint(F.col("destip"), F.col("destport")))
    per_endpoint = records.select(F.explode(ends).alias("ipandport")).groupBy("ipandport").count()
    jdbc.merge_counts(per_endpoint, url, table, properties, key="ipandport")


def firewall_reject_quarantine_job(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine the invalid lines of ``fw_lines`` apart from the visits and read them back."""
    out = scratch_path(spark, "fw-quarantine")
    quarantine_firewall_lines(read_table(spark, tables, "fw_lines"), out)
    return read_quarantine(spark, out)


def access_reject_quarantine_job(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine the lines of ``web_lines`` without a valid request and read them back."""
    out = scratch_path(spark, "web-quarantine")
    quarantine_access_lines(read_table(spark, tables, "web_lines"), out)
    return read_quarantine(spark, out)


ACCESS_LOG_CONVERSION_SQL = f"""
SELECT source_file, line_no, method, url FROM ({ACCESS_VALID_SQL})
"""

VISITS_PARTITIONED_EXPORT_SQL = f"""
SELECT sourceip, TRY_CAST(sourceport AS INTEGER) AS sourceport, destip,
       TRY_CAST(destport AS INTEGER) AS destport, protocol, time,
       CAST(make_timestamp(ms * 1000) AS DATE) AS day
FROM ({FIREWALL_VALID_SQL})
"""
