"""Queries over the web access-log line table ``web_lines``.

Every query takes ``(spark, tables)`` and returns a DataFrame; constants named
``*_SQL`` state the same result in DuckDB's dialect for testing.  Counts
include exact copies of landed lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import access as A
from ..operators import parse as P
from ..operators import rank as R
from ..sources import read_table
from .sql import ACCESS_PARSED_SQL, ACCESS_VALID_SQL

REPORT_SIZE = 500
# Width of the URL column of the report table.
REPORT_URL_WIDTH = 500


def access_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The landed access-log line table under ``tables``."""
    return read_table(spark, tables, "web_lines")


def valid_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Valid requests of ``web_lines`` with the raw line kept for extra fields."""
    return P.access_valid(P.with_access_fields(access_lines(spark, tables)))


def _url_order():
    return [F.col("count").desc(), F.col("url").asc()]


def access_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Every line as request method and URL, with its file and line number."""
    return P.parse_access_log(access_lines(spark, tables))


ACCESS_PARSE_SQL = f"SELECT source_file, line_no, method, url FROM ({ACCESS_PARSED_SQL})"


def access_valid_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Method and URL of every valid request, copies included."""
    return P.valid_requests(access_lines(spark, tables)).select("method", "url")


ACCESS_VALID_REQUESTS_SQL = f"SELECT method, url FROM ({ACCESS_VALID_SQL})"


def access_compact_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Valid requests as compact ``METHOD url`` lines."""
    return P.format_requests(P.valid_requests(access_lines(spark, tables)))


ACCESS_COMPACT_LINES_SQL = f"SELECT method || ' ' || url AS value FROM ({ACCESS_VALID_SQL})"


def url_counts_of(requests: DataFrame) -> DataFrame:
    """Requests per URL of a table of valid requests."""
    return R.count_by(requests, "url")


def url_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Valid requests per URL, over all methods and statuses."""
    return url_counts_of(valid_requests(spark, tables))


URL_COUNTS_SQL = f"SELECT url, count(*) AS count FROM ({ACCESS_VALID_SQL}) GROUP BY 1"


def url_ranking(lines: DataFrame, k: int = REPORT_SIZE) -> DataFrame:
    """The ``k`` most requested URLs of a line table, count descending then url."""
    return R.top_k(url_counts_of(P.valid_requests(lines)), _url_order(), k)


def top_url_ranking(spark: SparkSession, tables: str, k: int = REPORT_SIZE) -> DataFrame:
    """The ``k`` most requested URLs of ``web_lines``."""
    return url_ranking(access_lines(spark, tables), k)


TOP_URLS_SQL = f"SELECT * FROM ({URL_COUNTS_SQL}) ORDER BY count DESC, url LIMIT 500"


def top_urls_per_method(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` most requested URLs of each method, with their rank."""
    counts = R.count_by(valid_requests(spark, tables), "method", "url")
    return R.top_k_per_group(counts, ["method"], _url_order(), k, rank_col="rank")


TOP_URLS_PER_METHOD_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY method ORDER BY count DESC, url) AS INTEGER) AS rank
  FROM (SELECT method, url, count(*) AS count FROM ({ACCESS_VALID_SQL}) GROUP BY 1, 2))
WHERE rank <= 10
"""


def status_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per HTTP status, invalid and blank lines included (status null)."""
    return R.count_by(access_lines(spark, tables), A.status(F.col("value")).alias("status"))


STATUS_COUNTS_SQL = f"SELECT status, count(*) AS count FROM ({ACCESS_PARSED_SQL}) GROUP BY 1"


def url_path_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Valid requests per URL path (the URL before its first '?')."""
    return R.count_by(valid_requests(spark, tables), A.url_path(F.col("url")).alias("path"))


URL_PATH_COUNTS_SQL = f"""
SELECT split_part(url, '?', 1) AS path, count(*) AS count FROM ({ACCESS_VALID_SQL}) GROUP BY 1
"""


def top_clients(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """The ``k`` client addresses sending the most valid requests."""
    counts = R.count_by(valid_requests(spark, tables), A.client(F.col("value")).alias("client"))
    return R.top_k(counts, [F.col("count").desc(), F.col("client").asc()], k)


TOP_CLIENTS_SQL = f"""
SELECT split_part(value, ' ', 1) AS client, count(*) AS count FROM ({ACCESS_VALID_SQL})
GROUP BY 1 ORDER BY count DESC, client LIMIT 100
"""


def url_error_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Per URL: requests, server errors (5xx) and their share."""
    v = valid_requests(spark, tables).withColumn("status", A.status(F.col("value")))
    is_error = F.col("status").between("500", "599")
    return (
        v.groupBy("url")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(is_error).alias("errors"))
        .withColumn("error_rate", F.col("errors") / F.col("requests"))
    )


URL_ERROR_RATES_SQL = f"""
SELECT url, count(*) AS requests,
       count(*) FILTER (WHERE CAST(status AS INTEGER) BETWEEN 500 AND 599) AS errors,
       (count(*) FILTER (WHERE CAST(status AS INTEGER) BETWEEN 500 AND 599)) / count(*) AS error_rate
FROM ({ACCESS_VALID_SQL}) GROUP BY 1
"""


def url_bytes_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per URL: requests and total response bytes (null bytes count as nothing)."""
    v = valid_requests(spark, tables).withColumn("bytes", A.response_bytes(F.col("value")))
    return v.groupBy("url").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
    )


URL_BYTES_TOTALS_SQL = f"""
SELECT url, count(*) AS requests, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes
FROM ({ACCESS_VALID_SQL}) GROUP BY 1
"""


def user_agent_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Valid requests per user agent (text between the last two quotes; null without them)."""
    return R.count_by(valid_requests(spark, tables), A.user_agent(F.col("value")).alias("agent"))


USER_AGENT_COUNTS_SQL = f"""
SELECT CASE WHEN len(string_split(value, '"')) >= 3
            THEN string_split(value, '"')[len(string_split(value, '"')) - 1] END AS agent,
       count(*) AS count
FROM ({ACCESS_VALID_SQL}) GROUP BY 1
"""


def server_request_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per web server: lines, valid requests and invalid lines."""
    lines = P.with_access_fields(access_lines(spark, tables))
    valid = A.is_valid_request(F.col("method"), F.col("url"))
    return (
        lines.groupBy(A.server_name(F.col("source_file")).alias("server"))
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if(valid).alias("requests"))
        .withColumn("invalid", F.col("lines") - F.col("requests"))
    )


SERVER_REQUEST_COUNTS_SQL = f"""
SELECT string_split(source_file, '/')[len(string_split(source_file, '/')) - 1] AS server,
       count(*) AS lines, count(*) FILTER (WHERE method <> '' AND url <> '') AS requests,
       count(*) - count(*) FILTER (WHERE method <> '' AND url <> '') AS invalid
FROM ({ACCESS_PARSED_SQL}) GROUP BY 1
"""


def web_line_count(spark: SparkSession, tables: str) -> DataFrame:
    """Number of lines in the access log, blank and malformed lines included."""
    return R.count_lines(access_lines(spark, tables))


WEB_LINE_COUNT_SQL = "SELECT count(*) AS line_count FROM web_lines"


def access_rejects(lines: DataFrame) -> DataFrame:
    """Lines without a valid request, unchanged, with the reason."""
    parsed = P.access_reject_reason(P.with_access_fields(lines))
    return parsed.where(F.col("reason").isNotNull()).select(*lines.columns, "reason")


def access_reject_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Lines without a valid request, unchanged, with the reason."""
    return access_rejects(access_lines(spark, tables)).select("source_file", "line_no", "value", "reason")


ACCESS_REJECT_QUARANTINE_SQL = f"""
SELECT source_file, line_no, value, CASE WHEN method = '' THEN 'no_request' ELSE 'empty_url' END AS reason
FROM ({ACCESS_PARSED_SQL}) WHERE method = '' OR url = ''
"""


def dedup_access_lines(spark: SparkSession, tables: str) -> DataFrame:
    """One row per (source_file, line_no) of the access-log lines, with its text."""
    return access_lines(spark, tables).dropDuplicates(["source_file", "line_no"]).select(
        "source_file", "line_no", "value")


DEDUP_ACCESS_LINES_SQL = "SELECT DISTINCT source_file, line_no, value FROM web_lines"


def urls_too_long(spark: SparkSession, tables: str, width: int = REPORT_URL_WIDTH) -> DataFrame:
    """Requested URLs longer than the report column, with length and request count."""
    v = valid_requests(spark, tables).where(F.length("url") > width)
    return v.groupBy("url").agg(F.first(F.length("url")).alias("length"), F.count(F.lit(1)).alias("count"))


URLS_TOO_LONG_SQL = f"""
SELECT url, CAST(length(url) AS INTEGER) AS length, count(*) AS count FROM ({ACCESS_VALID_SQL})
WHERE length(url) > 500 GROUP BY 1
"""


def web_hourly_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Valid requests per UTC hour of their logged local time."""
    v = valid_requests(spark, tables).withColumn("t", A.logged_instant(F.col("value")))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("t") / F.lit(3600)) * F.lit(3600))
    return R.count_by(v.where(F.col("t").isNotNull()), hour.alias("hour_start"))


_LOGGED_TIME_SQL = """
try_strptime(regexp_extract(value, '\\[([^\\]]*)\\]', 1), '%d/%b/%Y:%H:%M:%S %z')
"""

WEB_HOURLY_REQUESTS_SQL = f"""
SELECT make_timestamp(epoch_us(t) // 3600000000 * 3600000000) AS hour_start, count(*) AS count
FROM (SELECT {_LOGGED_TIME_SQL} AS t FROM ({ACCESS_VALID_SQL})) WHERE t IS NOT NULL GROUP BY 1
"""


def url_traffic_pareto(spark: SparkSession, tables: str, share: float = 0.8) -> DataFrame:
    """The most requested URLs that together make up ``share`` of valid requests.

    The head of the distribution is found from the histogram of counts and
    only it is sorted for the running totals (see
    :func:`loglens.operators.rank.pareto_head`).
    """
    return R.pareto_head(url_counts(spark, tables), "url", "count", share)


URL_TRAFFIC_PARETO_SQL = f"""
WITH c AS ({URL_COUNTS_SQL}),
r AS (SELECT url, count, sum(count) OVER (ORDER BY count DESC, url ROWS UNBOUNDED PRECEDING) AS cum_count,
             sum(count) OVER () AS n FROM c)
SELECT url, count, CAST(cum_count AS BIGINT) AS cum_count, cum_count / n AS cum_share FROM r
WHERE cum_count - count < 0.8 * n
"""


def approx_distinct_urls(spark: SparkSession, tables: str, rsd: float = 0.005) -> DataFrame:
    """Estimated number of distinct requested URLs (HyperLogLog++)."""
    return valid_requests(spark, tables).agg(F.approx_count_distinct("url", rsd).alias("distinct_urls"))


EXACT_DISTINCT_URLS_SQL = f"SELECT count(DISTINCT url) AS distinct_urls FROM ({ACCESS_VALID_SQL})"


def approx_bytes_quantiles(spark: SparkSession, tables: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of response bytes over valid requests."""
    v = valid_requests(spark, tables).select(A.response_bytes(F.col("value")).alias("bytes"))
    q = F.percentile_approx("bytes", [0.5, 0.9, 0.99], accuracy)
    return v.where(F.col("bytes").isNotNull()).agg(q.alias("q")).select(
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def url_report_drift(spark: SparkSession, tables: str, k: int = REPORT_SIZE) -> DataFrame:
    """A fresh top-k URL ranking against the ranking stored in the URL report table."""
    fresh = top_url_ranking(spark, tables, k).select("url", F.col("count").alias("new_count"))
    stored = (
        read_table(spark, tables, "url_report")
        .where(F.col("url").isNotNull())
        .groupBy("url")
        .agg(F.sum(F.col("count").cast("bigint")).alias("old_count"))
    )
    status = (
        F.when(F.col("old_count").isNull() & F.col("new_count").isNotNull(), "new")
        .when(F.col("old_count").isNotNull() & F.col("new_count").isNotNull(), "kept")
        .otherwise("dropped")
    )
    return fresh.join(stored, on="url", how="full_outer").select(
        "url", "old_count", "new_count", status.alias("status"))


URL_REPORT_DRIFT_SQL = f"""
WITH f AS (SELECT url, count AS new_count FROM ({TOP_URLS_SQL})),
o AS (SELECT url, CAST(sum(count) AS BIGINT) AS old_count FROM url_report WHERE url IS NOT NULL GROUP BY 1)
SELECT coalesce(f.url, o.url) AS url, o.old_count, f.new_count,
  CASE WHEN o.old_count IS NULL AND f.new_count IS NOT NULL THEN 'new'
       WHEN o.old_count IS NOT NULL AND f.new_count IS NOT NULL THEN 'kept' ELSE 'dropped' END AS status
FROM f FULL OUTER JOIN o ON f.url = o.url
"""


def access_reject_reasons(spark: SparkSession, tables: str) -> DataFrame:
    """Access-log lines without a valid request, per reason."""
    return R.count_by(access_rejects(access_lines(spark, tables)), "reason")


ACCESS_REJECT_REASONS_SQL = f"""
SELECT reason, count(*) AS count FROM ({ACCESS_REJECT_QUARANTINE_SQL}) GROUP BY 1
"""
