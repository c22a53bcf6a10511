"""Properties of the parsers over generated lines: no errors, no nulls, one row out per row in."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglens.operators import parse as P

FRAGMENTS = st.sampled_from([
    "SrcIPAddr(1003)=", "DstIPAddr()=", "SrcPort(1004)=", "DstPort(1008)=", "Protocol(1001)=",
    "NATSrcIPAddr(1005)=", "10.0.0.5", "256.1.1.1", "1.2.3.4567", ";", " ", "=", "(", ")", "TCP", "IPv6-ICMP",
    "2024-03-01T10:00:00.250Z", "2024-02-30T10:00:00.1Z", " ", "é", '"GET ', '"POST /x', "HTTP/1.1",
    "[06/May/2024:00:00:04 +0800]", "", "0443", "99999999999",
])
LINES = st.lists(st.lists(st.one_of(FRAGMENTS, st.text(max_size=6)), max_size=14).map("".join), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(LINES)
def test_parsers_total(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_no long, value string")
    fw = P.parse_firewall_log(df)
    web = P.parse_access_log(df)
    fw_rows = fw.collect()
    web_rows = web.collect()
    assert len(fw_rows) == len(web_rows) == len(lines)
    assert all(v is not None for r in fw_rows for v in r)
    assert all(v is not None for r in web_rows for v in r)
    visits = P.to_visits(P.valid_firewall_records(df)).where(
        F.col("sourceport").isNull() | F.col("destport").isNull()).collect()
    for r in visits:
        assert r["sourceip"] != "" and r["time"] != ""


KEYS = st.sampled_from(["hub", "k1", "k2", "k3", "k4", None])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(KEYS, st.integers(0, 9)), min_size=0, max_size=60),
       st.sets(st.sampled_from(["hub", "k1", "k2", "zz"])), st.integers(0, 12), st.sampled_from(["inner", "left"]))
def test_skew_aware_join_matches_join(spark, large_rows, small_keys, min_rows, how):
    from collections import Counter

    from loglens.operators.joins import skew_aware_join

    large = spark.createDataFrame(large_rows, "a string, b int")
    small = spark.createDataFrame([(k, i) for i, k in enumerate(sorted(small_keys))], "a string, label int")
    want = Counter(map(tuple, large.join(small, "a", how).select("a", "b", "label").collect()))
    got = Counter(map(tuple, skew_aware_join(large, small, "a", "a", how, min_rows=min_rows)
                      .select("a", "b", "label").collect()))
    assert got == want
