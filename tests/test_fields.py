"""Field extraction edge cases for firewall and access-log lines."""

import pytest
from pyspark.sql import functions as F

from loglens.functions import firewall as FW
from loglens.operators import parse as P

BASE = ("2024-03-01T10:00:00.250Z 192.0.2.1 fw-a FILTER: Protocol(1001)=TCP;SrcIPAddr(1003)=10.0.0.5;"
        "SrcPort(1004)=40001;DstIPAddr(1007)=198.51.100.7;DstPort(1008)=443;MatchCount(1069)=1;"
        "Event(1048)=Permit;")
BASE_FIELDS = {"sourceip": "10.0.0.5", "sourceport": "40001", "destip": "198.51.100.7",
               "destport": "443", "protocol": "TCP", "time": "1709258400250"}

# (replace, with, expected field changes, valid)
FIREWALL_CASES = {
    "unchanged": (None, None, {}, True),
    "last octet too large is cut": ("10.0.0.5", "10.0.0.256", {"sourceip": "10.0.0.25"}, True),
    "four-digit last octet is cut": ("10.0.0.5", "10.0.0.1234", {"sourceip": "10.0.0.123"}, True),
    "first octet too large": ("10.0.0.5", "300.0.0.5", {"sourceip": ""}, False),
    "leading zeros kept": ("10.0.0.5", "010.0.0.005", {"sourceip": "010.0.0.005"}, True),
    "ipv6 source": ("10.0.0.5", "2001:db8::5", {"sourceip": ""}, False),
    "nat key first wins": ("FILTER: ", "FILTER: NATSrcIPAddr(1005)=203.0.113.9;", {"sourceip": "203.0.113.9"}, True),
    "empty key number": ("(1004)", "()", {}, True),
    "lower-case key": ("SrcPort", "srcport", {"sourceport": ""}, False),
    "port leading zero": ("=443", "=0443", {"destport": "0443"}, True),
    "port above range": ("=443", "=70000", {"destport": "70000"}, True),
    "eleven-digit port": ("=443", "=99999999999", {"destport": "99999999999"}, True),
    "empty port": ("=443", "=", {"destport": ""}, False),
    "empty protocol": ("=TCP", "=", {"protocol": ""}, False),
    "protocol ends at dash": ("=TCP", "=IPv6-ICMP", {"protocol": "IPv6"}, True),
    "match count ignored": ("=1;Event(1048)=Permit", "=9;Event(1048)=Deny", {}, True),
    "no fraction": (".250Z", "Z", {"time": ""}, False),
    "numeric offset": (".250Z", ".250+08:00", {"time": ""}, False),
    "leading space": ("2024-03", " 2024-03", {"time": ""}, False),
    "one fraction digit": (".250Z", ".5Z", {"time": "1709258400500"}, True),
    "six fraction digits": (".250Z", ".123456Z", {"time": "1709258400123"}, True),
    "impossible date": ("03-01T", "02-30T", {"time": ""}, False),
    "trailing comma": (".250Z", ".250Z,", {"time": ""}, False),
    "impossible month": ("2024-03", "2024-13", {"time": ""}, False),
    "nine fraction digits": (".250Z", ".123456789Z", {"time": "1709258400123"}, True),
    "ten fraction digits": (".250Z", ".1234567891Z", {"time": ""}, False),
}


def _line(replace, with_):
    return BASE if replace is None else BASE.replace(replace, with_, 1)


def test_firewall_fields(spark):
    names = list(FIREWALL_CASES)
    rows = [(i, _line(*FIREWALL_CASES[n][:2])) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "line_no long, value string")
    parsed = {r["line_no"]: r.asDict() for r in P.parse_firewall_log(df).collect()}
    valid = {r["line_no"] for r in P.valid_firewall_records(df).collect()}
    for i, name in enumerate(names):
        _, _, changes, is_valid = FIREWALL_CASES[name]
        want = {**BASE_FIELDS, **changes}
        got = {k: parsed[i][k] for k in BASE_FIELDS}
        assert got == want, name
        assert (i in valid) == is_valid, name


def test_firewall_never_null_and_keeps_rows(spark):
    # Made-up lines: blank, header only, other message types and cut-off records.
    lines = ["", "   ", "x", "2024-05-06T00:27:08.634Z 10.255.0.1 fw %%10SESSION/6/SESSION_STAT: Sessions=370;",
             BASE[:60], None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_no long, value string")
    out = P.parse_firewall_log(df).collect()
    assert len(out) == len(lines)
    for r in out[:-1]:
        assert all(r[k] is not None for k in BASE_FIELDS)
        assert any(r[k] == "" for k in BASE_FIELDS)
    assert P.valid_firewall_records(df).count() == 0


def test_time_independent_of_session_zone(spark):
    df = spark.createDataFrame([(1, BASE)], "line_no long, value string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = P.parse_firewall_log(df).first()["time"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert other == P.parse_firewall_log(df).first()["time"] == "1709258400250"


def test_visits_types(spark):
    df = spark.createDataFrame([(1, BASE.replace("=443", "=0443")), (2, BASE.replace("=443", "=99999999999"))],
                               "line_no long, value string")
    got = {r["line_no"]: r for r in P.to_visits(P.valid_firewall_records(df)).collect()}
    assert got[1]["destport"] == 443 and got[1]["sourceport"] == 40001
    assert got[2]["destport"] is None and got[2]["time"] == "1709258400250"


ACCESS_PREFIX = "10.0.0.5 - - [01/Mar/2024:10:00:00 +0800] "

# tail -> (method, url, valid)
ACCESS_CASES = {
    '"GET /a HTTP/1.1" 200 5': ("GET", "/a", True),
    '"POST /a?x=1%202 HTTP/1.1" 404 0': ("POST", "/a?x=1%202", True),
    '"TRACE /a HTTP/1.1" 405 0': ("", "", False),
    '"get /a HTTP/1.1" 400 0': ("", "", False),
    '"GET  /a HTTP/1.1" 400 0': ("GET", "", False),
    '"GET /a" 200 5': ("GET", '/a"', True),
    '"-" 400 0 "-" "GET /ua x"': ("GET", "/ua", True),
    '"GET ': ("GET", "", False),
    '"CONNECT example.org:443 HTTP/1.1" 200 0': ("CONNECT", "example.org:443", True),
    '"GET /a\tb HTTP/1.1" 200 5': ("GET", "/a\tb", True),
    '"GET /a b HTTP/1.1" 200 5': ("GET", "/a", True),
    '"GET /a\u0085b HTTP/1.1" 200 5': ("GET", "/a", True),
    '"GET /a\u2028b HTTP/1.1" 200 5': ("GET", "/a", True),
    '"GET /a\u2029b HTTP/1.1" 200 5': ("GET", "/a", True),
    '"GET /A%2Fb?q=caf\u00e9 HTTP/1.1" 200 5': ("GET", "/A%2Fb?q=caf\u00e9", True),
    '"-" 400 0': ("", "", False),
}


def test_access_fields(spark):
    tails = list(ACCESS_CASES)
    df = spark.createDataFrame([(i, ACCESS_PREFIX + t) for i, t in enumerate(tails)], "line_no long, value string")
    parsed = {r["line_no"]: r for r in P.parse_access_log(df).collect()}
    valid = {r["line_no"] for r in P.valid_requests(df).collect()}
    for i, tail in enumerate(tails):
        method, url, is_valid = ACCESS_CASES[tail]
        assert (parsed[i]["method"], parsed[i]["url"]) == (method, url), tail
        assert (i in valid) == is_valid, tail


def test_access_extras(spark):
    from pyspark.sql import functions as F

    from loglens.functions import access as A

    rows = [
        (1, ACCESS_PREFIX + '"GET /a HTTP/1.1" 503 1234 "-" "agent/1.0"'),
        (2, ACCESS_PREFIX + '"GET /a HTTP/1.1" 200 - "-" "agent/1.0"'),
        (3, "no quotes here"),
        (4, '2001:db8::1 - - [06/May/2024:00:00:04 -0130] "GET /b HTTP/1.1" 200 5 "r" "a"'),
    ]
    df = spark.createDataFrame(rows, "line_no long, value string")
    v = F.col("value")
    got = {r["line_no"]: r for r in df.select(
        "line_no", A.status(v).alias("status"), A.response_bytes(v).alias("bytes"),
        A.user_agent(v).alias("agent"), A.client(v).alias("client"),
        A.logged_instant(v).cast("long").alias("t")).collect()}
    assert (got[1]["status"], got[1]["bytes"], got[1]["agent"]) == ("503", 1234, "agent/1.0")
    assert (got[2]["status"], got[2]["bytes"]) == ("200", None)
    assert (got[3]["status"], got[3]["agent"], got[3]["t"]) == (None, None, None)
    assert got[1]["t"] == 1709258400  # 10:00 at +0800 is 02:00 UTC
    assert got[4]["client"] == "2001:db8::1"
    assert got[4]["t"] == 1714953604 + 90 * 60


@pytest.mark.parametrize("offset,expected", [(8, "1709258400250"), (0, "1709287200250")])
def test_offset_parameter(spark, offset, expected):
    df = spark.createDataFrame([(1, BASE)], "line_no long, value string")
    assert P.parse_firewall_log(df, utc_offset_hours=offset).first()["time"] == expected


def test_whole_key_is_found_by_plain_text(spark):
    # Texts made up for this test; a letter beyond the first 65,536 characters does not count as one.
    texts = {"SrcPort(1)=a;": "a", "xSrcPort(1)=a;SrcPort()=b": "b", "NATSrcPort(1)=a": "", "\u00e9SrcPort(1)=a": "", "7SrcPort(1)=a": "",
             "_SrcPort(1)=a": "a", "SrcPortSrcPort(1)=a": "", "SrcPort(x)=a;SrcPort(2)=b": "b", "\U00010400SrcPort(1)=a": "a",
             "SrcPort(1)=;SrcPort(1)=b": "", "srcport(1)=a": "", "": "", None: None}
    found = spark.createDataFrame([(t,) for t in texts], "value string").select(
        "value", FW.whole_keyed_text(F.col("value"), "SrcPort").alias("port"))
    assert {r["value"]: r["port"] for r in found.collect()} == texts
    assert ", SrcPort(" in found._jdf.queryExecution().toString()
