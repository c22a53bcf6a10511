"""Structuring operators: raw line tables in, typed record tables out.

Each operator is one projection, generator or filter of built-in expressions, so a chain
of them compiles into a single whole-stage-generated stage with no shuffle.
Input is any DataFrame with a ``value`` column of log lines; other columns
(``source_file``, ``line_no``) are carried through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import access as A
from ..functions import firewall as FW

# Typed visit: a valid firewall record with integer ports and time kept as text.
VISIT_SCHEMA = T.StructType(
    [
        T.StructField("sourceip", T.StringType(), True),
        T.StructField("sourceport", T.IntegerType(), True),
        T.StructField("destip", T.StringType(), True),
        T.StructField("destport", T.IntegerType(), True),
        T.StructField("protocol", T.StringType(), True),
        T.StructField("time", T.StringType(), True),
    ]
)


def _computed_once(lines: DataFrame, fields: dict) -> DataFrame:
    """Add ``fields`` to every row through a one-row generator.

    Projected fields would be copied by Catalyst into any filter pushed below
    the projection (the validity filter always is), so each regular
    expression would run twice per line.  A generator's output is not
    substituted into filters, so each field is computed exactly once.
    """
    row = F.struct(*[col.alias(name) for name, col in fields.items()])
    return lines.select("*", F.inline(F.array(row)))


def with_firewall_fields(lines: DataFrame, utc_offset_hours: int = FW.DEFAULT_UTC_OFFSET_HOURS) -> DataFrame:
    """Add the six record fields to a line table, keeping every input column."""
    return _computed_once(lines, FW.record_fields(F.col("value"), utc_offset_hours))


def parse_firewall_log(lines: DataFrame, utc_offset_hours: int = FW.DEFAULT_UTC_OFFSET_HOURS) -> DataFrame:
    """Lines -> the six text fields, one row out per row in; ``value`` is dropped."""
    return with_firewall_fields(lines, utc_offset_hours).drop("value")


def firewall_valid(df: DataFrame) -> DataFrame:
    """Keep records whose six fields are all non-empty; others are dropped silently."""
    return df.where(FW.is_valid_record(*[F.col(c) for c in FW.RECORD_FIELDS]))


def firewall_invalid(df: DataFrame) -> DataFrame:
    """Records with at least one empty field."""
    return df.where(~FW.is_valid_record(*[F.col(c) for c in FW.RECORD_FIELDS]))


def valid_firewall_records(lines: DataFrame, utc_offset_hours: int = FW.DEFAULT_UTC_OFFSET_HOURS) -> DataFrame:
    """Valid firewall records with the six text fields (and any carried columns)."""
    return firewall_valid(parse_firewall_log(lines, utc_offset_hours))


def to_visits(records: DataFrame) -> DataFrame:
    """Typed visits: ports read as 32-bit integers (null when they do not fit)."""
    return records.select(
        *[c for c in records.columns if c not in FW.RECORD_FIELDS],
        "sourceip",
        F.col("sourceport").try_cast("int").alias("sourceport"),
        "destip",
        F.col("destport").try_cast("int").alias("destport"),
        "protocol",
        "time",
    )


def format_firewall_records(records: DataFrame) -> DataFrame:
    """Compact lines: the six fields joined by single spaces, ports as written."""
    return records.select(F.concat_ws(" ", *FW.RECORD_FIELDS).alias("value"))


def first_failing_field(df: DataFrame) -> DataFrame:
    """Add ``reason``: the first empty field in record order (null when valid)."""
    reason = None
    for name in reversed(FW.RECORD_FIELDS):
        reason = F.when(F.col(name) == "", F.lit(name)).otherwise(reason if reason is not None else F.lit(None))
    return df.withColumn("reason", reason)


def with_access_fields(lines: DataFrame) -> DataFrame:
    """Add ``method`` and ``url`` to a line table, keeping every input column."""
    return _computed_once(lines, A.request_fields(F.col("value")))


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Lines -> ``method``, ``url``, one row out per row in; ``value`` is dropped."""
    return with_access_fields(lines).drop("value")


def access_valid(df: DataFrame) -> DataFrame:
    """Keep requests with a non-empty method and URL."""
    return df.where(A.is_valid_request(F.col("method"), F.col("url")))


def valid_requests(lines: DataFrame) -> DataFrame:
    """Valid requests with ``method`` and ``url`` (and any carried columns)."""
    return access_valid(parse_access_log(lines))


def format_requests(requests: DataFrame) -> DataFrame:
    """Compact request lines: ``METHOD url``."""
    return requests.select(F.concat_ws(" ", "method", "url").alias("value"))


def access_reject_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``: 'no_request' without a method, 'empty_url' without a URL."""
    reason = (
        F.when(F.col("method") == "", F.lit("no_request"))
        .when(F.col("url") == "", F.lit("empty_url"))
    )
    return df.withColumn("reason", reason)
