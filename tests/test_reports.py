"""Endpoint and URL report building blocks agree with each other."""

from pyspark.sql import functions as F

from loglens.operators import parse as P
from loglens.operators import rank as R
from loglens.plans import access, firewall
from tests.conftest import as_bag


def test_one_scan_report_equals_union_of_rankings(spark, odd_tables):
    records = P.valid_firewall_records(firewall.firewall_lines(spark, odd_tables))
    order = [F.col("count").desc(), F.col("ipandport").asc()]
    combined = R.combine_endpoint_reports(
        R.top_k(R.endpoint_counts(records, "source"), order, 500),
        R.top_k(R.endpoint_counts(records, "destination"), order, 500))
    one_scan = firewall.endpoint_report_union(spark, odd_tables)
    assert as_bag(map(tuple, combined.collect())) == as_bag(map(tuple, one_scan.collect()))


def test_one_scan_report_reads_the_table_once(spark, small_tables):
    plan = firewall.endpoint_report_union(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_counts_sum_to_valid_rows(spark, odd_tables):
    valid = firewall.firewall_valid_records(spark, odd_tables).count()
    for counts in (firewall.source_endpoint_counts(spark, odd_tables),
                   firewall.destination_endpoint_counts(spark, odd_tables),
                   firewall.protocol_counts(spark, odd_tables)):
        assert counts.agg(F.sum("count")).first()[0] == valid
    requests = access.access_valid_requests(spark, odd_tables).count()
    assert access.url_counts(spark, odd_tables).agg(F.sum("count")).first()[0] == requests


def test_no_python_in_core_plans(spark, small_tables):
    for df in (firewall.firewall_parse(spark, small_tables), access.top_url_ranking(spark, small_tables),
               firewall.endpoint_report_union(spark, small_tables)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_top_urls_plan_is_take_ordered(spark, small_tables):
    plan = access.top_url_ranking(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_results_independent_of_partitioning(spark, odd_tables):
    a = as_bag(map(tuple, firewall.top_destinations_per_device(spark, odd_tables).collect()))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        b = as_bag(map(tuple, firewall.top_destinations_per_device(spark, odd_tables).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b


def test_hours_independent_of_session_zone(spark, small_tables):
    from loglens.plans import analytics

    queries = (access.web_hourly_requests, firewall.hourly_record_counts, analytics.access_sessions,
               firewall.daily_unique_sources)
    utc = [as_bag(map(tuple, q(spark, small_tables).collect())) for q in queries]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = [as_bag((tuple(r) for r in q(spark, small_tables).select(
            *[F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in q(spark, small_tables).dtypes]
        ).collect())) for q in queries]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    again = [as_bag((tuple(r) for r in q(spark, small_tables).select(
        *[F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in q(spark, small_tables).dtypes]
    ).collect())) for q in queries]
    assert other == again
    assert all(len(u) > 0 for u in utc)


def test_join_small_broadcasts_only_under_the_bound(spark):
    from loglens.operators.joins import join_small

    large = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.createDataFrame([(i, f"v{i}") for i in range(5)], "k long, v string")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        hinted = join_small(large, small, "k", max_rows=10)
        plain = join_small(large, small, "k", max_rows=4)
        assert "Broadcast" in hinted._jdf.queryExecution().executedPlan().toString()
        assert "Broadcast" not in plain._jdf.queryExecution().executedPlan().toString()
        assert hinted.count() == plain.count() == 5
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_endpoint_in_both_directions_gives_two_rows(spark):
    from tests.test_fields import BASE

    # Made-up lines: the same endpoint is the source of one record and the destination of another.
    back = BASE.replace("SrcIPAddr(1003)=10.0.0.5;SrcPort(1004)=40001", "SrcIPAddr(1003)=198.51.100.7;SrcPort(1004)=443")
    back = back.replace("DstIPAddr(1007)=198.51.100.7;DstPort(1008)=443", "DstIPAddr(1007)=10.0.0.9;DstPort(1008)=53")
    lines = spark.createDataFrame([("f", 1, BASE), ("f", 2, back), ("f", 3, back)],
                                  "source_file string, line_no long, value string")
    report = firewall.endpoint_report(P.valid_firewall_records(lines))
    rows = sorted(tuple(r) for r in report.collect())
    assert ("destination", "198.51.100.7:443", 1) in rows and ("source", "198.51.100.7:443", 2) in rows
    assert len(rows) == 4


def test_skew_aware_join_equals_plain_join(spark):
    from loglens.operators.joins import hot_keys, skew_aware_join

    # Made-up skew: one key holds most rows of the large side.
    large = spark.createDataFrame([("hub", i) for i in range(500)] + [(f"n{i}", i) for i in range(50)],
                                  "a string, b long")
    small = spark.createDataFrame([("hub", 1)] + [(f"n{i}", i) for i in range(0, 50, 2)], "a string, label long")
    for how in ("inner", "left"):
        plain = large.join(small, "a", how)
        skewed = skew_aware_join(large, small, "a", "a", how, min_rows=100)
        assert sorted(map(tuple, skewed.select(*plain.columns).collect()), key=str) == \
            sorted(map(tuple, plain.collect()), key=str)
    assert [r["_hot"] for r in hot_keys(large, "a", 100).collect()] == ["hub"]


def test_scans_read_only_the_columns_they_use(spark, small_tables):
    checks = {
        firewall.endpoint_report_union: "struct<value:string>",
        firewall.protocol_counts: "struct<value:string>",
        access.url_counts: "struct<value:string>",
        firewall.duplicate_line_report: "struct<source_file:string,line_no:bigint>",
        access.server_request_counts: "struct<source_file:string,value:string>",
    }
    for query, schema in checks.items():
        plan = query(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
        assert f"ReadSchema: {schema}" in plan, (query.__name__, plan[:2000])
