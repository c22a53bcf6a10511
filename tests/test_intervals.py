"""Operators over stretches of time against plain loops, with one key that holds most rows and with very short buckets."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from loglens.operators import intervals as I
from loglens.plans import investigations

BUCKETS = (7, 50, 10_000)


def made(seed, rows, span=400, keys="hhhhhab", values="xyz"):
    rnd = random.Random(seed)
    return [(rnd.choice(keys), rnd.randrange(span), rnd.choice(values)) for _ in range(rows)]


@pytest.mark.parametrize("bucket", BUCKETS)
def test_value_runs(spark, bucket):
    rows = made(1, 300) + [("long", t, "same") for t in range(0, 400, 3)] + [("one", 5, "x")]
    want = []
    for key, of_key in groupby(sorted((k, t, v) for k, t, v in rows), key=lambda r: r[0]):
        for value, run in groupby(of_key, key=lambda r: r[2]):
            times = [t for _, t, _ in run]
            want.append((key, value, times[0], times[-1], len(times)))
    table = spark.createDataFrame(rows, "k string, ms long, v string")
    got = I.value_runs(table, "k", "v", "ms", bucket).select("k", "v", "first_ms", "last_ms", "records").collect()
    assert sorted(map(tuple, got)) == sorted(want)


@pytest.mark.parametrize("width", BUCKETS)
def test_counts_around(spark, width):
    rows = made(2, 300) + [(None, 10, "x")]
    instants = [(n, k, t) for n, (k, t, _) in enumerate(made(3, 40))] + [(90, None, 10), (91, "unseen", 10), (92, "h", 5), (93, "h", 5)]
    want = {(n, k, t, *[sum(a == k is not None and low <= b < low + width and (v == "x" or every) for a, b, v in rows)
                       for every in (True, False) for low in (t - width, t)]) for n, k, t in instants}
    table = spark.createDataFrame(rows, "k string, ms long, v string").select(
        "k", "ms", F.lit(1).alias("n"), (F.col("v") == "x").cast("int").alias("x"))
    probes = spark.createDataFrame(instants, "id long, k string, ms long")
    found = I.counts_around(probes, table, "k", "ms", ["n", "x"], width)
    got = found.select("id", "k", "ms", "n_before", "n_after", "x_before", "x_after").collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)


@pytest.mark.parametrize("bucket", BUCKETS)
def test_last_state(spark, bucket):
    rows = [(n, k, t) for n, (k, t, _) in enumerate(made(4, 300))] + [(900, None, 50), (901, "unseen", 50)]
    states = made(5, 25, keys="ha") + [("h", 100, "x"), ("h", 100, "z"), (None, 1, "x")]
    want = {(n, k, t, *max(((a, v) for key, a, v in states if key == k is not None and a <= t), default=(None, None)))
            for n, k, t in rows}
    found = I.last_state(spark.createDataFrame(rows, "id long, k string, ms long"),
                         spark.createDataFrame(states, "k string, at long, v string"), "k", "ms", ["at", "v"], bucket)
    got = found.select("id", "k", "ms", "at", "v").collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)


@pytest.mark.parametrize("bucket", BUCKETS)
def test_overlapping_spans_meet_once(spark, bucket):
    rnd = random.Random(6)
    left, right = ([(n, rnd.choice("hhha"), start := rnd.randrange(400), start + rnd.choice([0, 3, 60, 5000]))
                    for n in range(60)] for _ in range(2))
    want = sorted((a, b) for a, k, s, e in left for b, q, f, g in right if k == q and s <= g and f <= e)
    tables = [spark.createDataFrame(rows, f"{name} long, k string, {name}_s long, {name}_e long")
              for name, rows in (("a", left), ("b", right))]
    got = I.overlapping(*tables, "k", (F.col("a_s"), F.col("a_e")), (F.col("b_s"), F.col("b_e")), bucket)
    assert sorted(tuple(r) for r in got.select("a", "b").collect()) == want


def test_missing_runs(spark):
    rows = [("fw", "a", h) for h in (3, 4, 8, 8)] + [("fw", "b", h) for h in (5, 6)] + [("web", "a", 20), ("web", "a", None)]
    got = I.missing_runs(spark.createDataFrame(rows, "log string, folder string, hour long"), ["log", "folder"], "hour", "log")
    assert sorted(map(tuple, got.collect())) == [("fw", "a", 5, 7), ("fw", "b", 3, 4), ("fw", "b", 7, 8)]


def test_change_impact_needs_no_cross_join(spark, small_tables):
    plan = investigations.config_change_impact(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_leases_parse_translated_lines_only(spark, small_tables):
    plan = investigations.nat_lease_history(spark, small_tables)._jdf.queryExecution().optimizedPlan().toString()
    below_parsing = plan[plan.rindex("Generate"):]
    assert "Contains(value" in below_parsing and "NATSrcIPAddr(" in below_parsing


def test_leases_of_odd_lines(spark, scratch):
    # Log lines made up for this test.
    line = ("2024-05-06T08:00:0{}Z 10.9.9.9 fw: SrcIPAddr(1)=10.0.0.1;SrcPort(2)={};DstIPAddr(3)=10.0.0.2;DstPort(4)=80;"
            "Protocol(5)=TCP;{}")
    nat = "NATSrcIPAddr({})=192.0.2.1;NATSrcPort({})=7;"
    lines = [line.format("1.0", 5, nat.format(1, 2)), line.format("1.0", 5, nat.format(1, 2)), line.format("2.0", 5, nat.format("", "")),
             line.format("3.0", 6, nat.format(1, 2)), line.format("4.0", 5, nat.format(1, 2)), line.format("5.0", 5, ""),
             line.format("5.0", 5, "NATSrcIPAddr(1)=192.0.2.1;"), line.format("5.0", 5, nat.format("x", 2)),
             line.format("5.0", 5, "NATSrcIPAddr(1)=;NATSrcPort(2)=7;"), "NATSrcIPAddr(1)=192.0.2.1;NATSrcPort(2)=7", "", None]
    rows = spark.createDataFrame([("f", n, v) for n, v in enumerate(lines)], "source_file string, line_no long, value string")
    rows.write.parquet(f"{scratch}/fw_lines.parquet")
    found = investigations.nat_leases(spark, scratch).select("public_endpoint", "inside_endpoint", "records").collect()
    assert sorted(map(tuple, found)) == [
        ("192.0.2.1:7", "10.0.0.1:5", 1), ("192.0.2.1:7", "10.0.0.1:5", 3), ("192.0.2.1:7", "10.0.0.1:6", 1)]
