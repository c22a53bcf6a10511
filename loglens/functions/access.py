"""Column expressions that read fields out of web access-log lines.

Lines are in combined log format::

    ip - user [dd/Mon/yyyy:HH:MM:SS +zzzz] "METHOD url PROTO" status bytes "referer" "agent"

but only a quoted request is required.  The request is found at the first
double quote followed by one of eight upper-case methods and one space,
anywhere in the line (even inside the agent field).  The URL runs to the next
space or Unicode line separator.  Missing method and URL are empty strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Request methods that count as a request; TRACE and lower case never match.
METHODS = ("CONNECT", "DELETE", "GET", "HEAD", "OPTIONS", "PATCH", "POST", "PUT")

STATUS = r'" ([0-9]{3}) '
STATUS_AND_BYTES = r'" [0-9]{3} ([0-9]+)'
REFERER = r'" [0-9]{3} [^"]*"([^"]*)"'
LOGGED_TIME = r"\[([^\]]*)\]"
LOGGED_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


# The request as Java's regex engine finds it fastest: a quote, a method, one
# space and the run of non-space characters.  The URL is then cut at the first
# line separator with plain string functions (a negated class holding those
# characters makes the search many times slower).
REQUEST_RUN = '"(' + "|".join(METHODS) + ") [^ ]*"
# A URL ends at a space, NEL (U+0085), LINE SEPARATOR or PARAGRAPH SEPARATOR.
LINE_SEPARATORS = ("\u0085", "\u2028", "\u2029")


def request_fields(value: Column) -> dict[str, Column]:
    """``method`` and ``url`` from one search for the request.

    The matched text is a quote, the method, one space and the run of
    non-space characters; the URL is that run up to its first line separator.
    """
    found = F.regexp_substr(value, F.lit(REQUEST_RUN))
    run = F.substring_index(found, " ", -1)
    for sep in LINE_SEPARATORS:
        run = F.substring_index(run, sep, 1)
    return {
        "method": F.coalesce(F.substring(F.substring_index(found, " ", 1), 2, 16), F.lit("")),
        "url": F.coalesce(run, F.lit("")),
    }


def method(value: Column) -> Column:
    """Request method of the first request in the line; '' when none."""
    return request_fields(value)["method"]


def url(value: Column) -> Column:
    """URL of the first request in the line; '' when none."""
    return request_fields(value)["url"]


def is_valid_request(method_col: Column, url_col: Column) -> Column:
    """True when both method and URL are non-empty."""
    return (method_col != F.lit("")) & (url_col != F.lit(""))


def status(value: Column) -> Column:
    """Three-digit status after the request's closing quote; null when absent."""
    return F.nullif(F.regexp_extract(value, STATUS, 1), F.lit(""))


def referer(value: Column) -> Column:
    """Text between the first two double quotes after the status; '' when absent."""
    return F.regexp_extract(value, REFERER, 1)


def response_bytes(value: Column) -> Column:
    """Bytes sent, as an integer; null when absent or too large for BIGINT."""
    return F.nullif(F.regexp_extract(value, STATUS_AND_BYTES, 1), F.lit("")).try_cast("bigint")


def client(value: Column) -> Column:
    """Client address: the text before the first space."""
    return F.substring_index(value, " ", 1)


def user_agent(value: Column) -> Column:
    """Text between the last two double quotes; null with fewer than two quotes."""
    parts = F.split(value, '"')
    return F.when(F.size(parts) >= 3, F.try_element_at(parts, F.lit(-2)))


def url_path(url_col: Column) -> Column:
    """The URL up to, not including, its first '?'."""
    return F.substring_index(url_col, "?", 1)


def logged_instant(value: Column) -> Column:
    """The bracketed local time converted to a UTC instant; null when it does not parse."""
    text = F.regexp_extract(value, LOGGED_TIME, 1)
    return F.try_to_timestamp(text, F.lit(LOGGED_TIME_FORMAT))


def server_name(source_file: Column) -> Column:
    """The second-to-last '/'-separated segment of the landed file path."""
    return F.try_element_at(F.split(source_file, "/"), F.lit(-2))
