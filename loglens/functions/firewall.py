"""Column expressions that read fields out of firewall syslog lines.

A firewall line looks like::

    <time> <device ip> <device name> <tag>: Key(n)=value;Key(n)=value;...

Every field is an independent, case-sensitive search for ``Key(digits)=``
followed by a value of the field's form.  The first place that matches wins,
so field order does not matter and a longer key that ends in the wanted key
(``NATSrcIPAddr`` for ``SrcIPAddr``) counts when it comes first.  A field that
is not found is the empty string, never null.

All expressions are built from Spark's own functions, so they run inside
whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One IPv4 octet: the first alternative that fits wins, leading zeros stay.
OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
IPV4 = OCTET + r"(?:\." + OCTET + r"){3}"
PORT = r"[0-9]*"
PROTOCOL = r"[A-Za-z0-9_]*"

# The stamp must be yyyy-MM-ddTHH:mm:ss, a dot, 1 to 9 fraction digits and Z.
STAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,9}Z$"
STAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSSSSX"

# Device clocks write local wall time (UTC+8) but mark it with Z.
DEFAULT_UTC_OFFSET_HOURS = 8

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

# The six record fields, in the order used by compact lines and reject reasons.
RECORD_FIELDS = ("sourceip", "sourceport", "destip", "destport", "protocol", "time")


def keyed_value(value: Column, key: str, form: str) -> Column:
    """Text of the first ``key(digits)=<form>`` in ``value``; '' when absent."""
    return F.regexp_extract(value, key + r"\([0-9]*\)=(" + form + ")", 1)


def keyed_text(value: Column, key: str) -> Column:
    """Text after the first ``key(digits)=`` up to the next ';' or the end."""
    return keyed_value(value, key, "[^;]*")


def whole_keyed_text(value: Column, key: str) -> Column:
    """Like :func:`keyed_text`, but never inside a longer key: no letter or digit stands before ``key``.

    The pattern starts with the key and then looks back over it, because Java
    skips through a line only for patterns that start with plain text.
    """
    return keyed_text(value, key + r"(?<![\p{L}\p{N}]" + key + ")")


def source_ip(value: Column) -> Column:
    """Source IPv4 address text (a NAT key that comes first counts); '' when absent."""
    return keyed_value(value, "SrcIPAddr", IPV4)


def dest_ip(value: Column) -> Column:
    """Destination IPv4 address text; '' when absent."""
    return keyed_value(value, "DstIPAddr", IPV4)


def source_port(value: Column) -> Column:
    """Source port digits; '' when absent."""
    return keyed_value(value, "SrcPort", PORT)


def dest_port(value: Column) -> Column:
    """Destination port digits; '' when absent."""
    return keyed_value(value, "DstPort", PORT)


def protocol(value: Column) -> Column:
    """Protocol: letters, digits and underscores; '' when absent."""
    return keyed_value(value, "Protocol", PROTOCOL)


def stamp_token(value: Column) -> Column:
    """The text before the first space (the whole line when it has none)."""
    return F.substring_index(value, " ", 1)


def stamp_instant(value: Column) -> Column:
    """The line's stamp as a timestamp, read as UTC; null when malformed."""
    tok = stamp_token(value)
    return F.when(tok.rlike(STAMP_SHAPE), F.try_to_timestamp(tok, F.lit(STAMP_FORMAT)))


def stamp_millis(value: Column) -> Column:
    """The stamp as written, in epoch milliseconds (truncated); null when malformed."""
    return F.unix_millis(stamp_instant(value))


def event_millis(value: Column, utc_offset_hours: int = DEFAULT_UTC_OFFSET_HOURS) -> Column:
    """Epoch milliseconds of the event: the stamp shifted back by the device offset."""
    return stamp_millis(value) - F.lit(utc_offset_hours * HOUR_MS)


def event_time_text(value: Column, utc_offset_hours: int = DEFAULT_UTC_OFFSET_HOURS) -> Column:
    """The shifted time as decimal text, '' when the stamp is malformed."""
    return F.coalesce(event_millis(value, utc_offset_hours).cast("string"), F.lit(""))


def record_fields(value: Column, utc_offset_hours: int = DEFAULT_UTC_OFFSET_HOURS) -> dict[str, Column]:
    """The six text fields of a firewall record, keyed by output column name."""
    return {
        "sourceip": source_ip(value),
        "sourceport": source_port(value),
        "destip": dest_ip(value),
        "destport": dest_port(value),
        "protocol": protocol(value),
        "time": event_time_text(value, utc_offset_hours),
    }


def is_valid_record(*fields: Column) -> Column:
    """True when every given field is non-empty."""
    cond = None
    for c in fields:
        term = c != F.lit("")
        cond = term if cond is None else (cond & term)
    return cond


def endpoint(ip: Column, port: Column) -> Column:
    """``ip:port`` key of an endpoint, port text unchanged."""
    return F.concat_ws(":", ip, port)


def header_tokens(value: Column) -> Column:
    """The line split on single spaces after leading spaces are removed."""
    return F.split(F.ltrim(value), " ")


def device_ip(value: Column) -> Column:
    """Second header token: the management address of the sending device."""
    return F.try_element_at(header_tokens(value), F.lit(2))


def device_name(value: Column) -> Column:
    """Third header token: the device name as the log writes it."""
    return F.try_element_at(header_tokens(value), F.lit(3))


def millis_to_timestamp(ms: Column) -> Column:
    """Timestamp of an epoch-millisecond instant."""
    return F.timestamp_millis(ms)


def hour_start(ms: Column) -> Column:
    """Start of the UTC hour holding the epoch-millisecond instant ``ms``."""
    return F.timestamp_millis(F.floor(ms / F.lit(HOUR_MS)) * F.lit(HOUR_MS))


def utc_day(ms: Column) -> Column:
    """UTC calendar date of the epoch-millisecond instant ``ms``."""
    return F.date_from_unix_date(F.floor(ms / F.lit(DAY_MS)).cast("int"))


def file_hour_millis(source_file: Column) -> Column:
    """Start of the hour named by the last ten digits (yyyymmddhh, UTC) of the file name."""
    digits = F.regexp_extract(source_file, r"([0-9]{10})[^0-9/]*$", 1)
    ts = F.try_to_timestamp(F.concat(digits, F.lit("Z")), F.lit("yyyyMMddHHX"))
    return F.when(digits != "", F.unix_millis(ts))
