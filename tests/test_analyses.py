"""Graph, time-series and ranking operators against brute-force versions on small built inputs."""

import random
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.operators import graph, profiles, rank, timeseries
from loglens.plans import analytics


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


@pytest.mark.parametrize("last_links", [0, 20, 1000])
def test_connected_components_brute_force(spark, last_links):
    rnd = random.Random(3)
    names = [f"10.0.{i // 10}.{i % 10}" for i in range(60)]
    edges = [(rnd.choice(names), rnd.choice(names)) for _ in range(45)]
    # A long chain and a self-link, which must still be nodes of their own.
    edges += [(f"172.16.0.{i}", f"172.16.0.{i + 1}") for i in range(30)] + [("9.9.9.9", "9.9.9.9")]
    edges += edges[:5]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["component"] for r in graph.connected_components(df, "src", "dst", last_links=last_links).collect()}
    assert got == _components(edges)


@pytest.mark.parametrize("last_links", [0, 20, 1000])
def test_connected_components_follow_a_long_chain(spark, last_links):
    # Numbered so that the smallest node sits at the far end of the chain.
    chain = [0, *range(400, 0, -1)]
    df = spark.createDataFrame([*zip(chain, chain[1:]), (900, None)], "src long, dst long")
    rows = graph.connected_components(df, "src", "dst", last_links=last_links).collect()
    assert {r["node"] for r in rows} == set(chain)
    assert {r["component"] for r in rows} == {0}


def _pagerank(edges, d=0.85):
    nodes = sorted({n for a, b, _ in edges for n in (a, b)})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[idx[a], idx[b]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        flow = np.zeros(n)
        nz = out > 0
        flow += (r[nz, None] * w[nz] / out[nz, None]).sum(axis=0)
        r_new = (1 - d) / n + d * (flow + dangling / n)
        if np.abs(r_new - r).sum() < 1e-14:
            r = r_new
            break
        r = r_new
    return dict(zip(nodes, r))


def test_pagerank_brute_force(spark):
    rnd = random.Random(11)
    names = [f"n{i}" for i in range(25)]
    edges = [(rnd.choice(names), rnd.choice(names), rnd.randint(1, 9)) for _ in range(70)]
    edges.append(("n1", "n1", 3))
    df = spark.createDataFrame(edges, "a string, b string, w long")
    got = {r["node"]: r["rank"] for r in graph.pagerank(df, "a", "b", "w").collect()}
    want = _pagerank(edges)
    assert got.keys() == want.keys()
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-8)


def test_pagerank_table_sums_to_one(spark, small_tables):
    total = analytics.endpoint_pagerank(spark, small_tables).agg(F.sum("rank")).first()[0]
    assert total == pytest.approx(1.0, abs=1e-8)


def _sessions(rows, gap):
    out = []
    by_client = {}
    for c, t in rows:
        by_client.setdefault(c, []).append(t)
    for c, ts in by_client.items():
        ts.sort()
        start = prev = ts[0]
        n = 0
        for t in ts:
            if t - prev > gap:
                out.append((c, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((c, start, prev, n))
    return sorted(out)


def test_sessionize_brute_force(spark):
    rnd = random.Random(7)
    base = datetime(2024, 5, 6, tzinfo=timezone.utc)
    rows = []
    for client in ["a", "b", "hot"]:
        t = base
        for _ in range(400 if client == "hot" else 40):
            t += timedelta(seconds=rnd.choice([5, 60, 1799, 1800, 1801, 3600, 0]))
            rows.append((client, t))
    rows += rows[:10]
    df = spark.createDataFrame(rows, "client string, t timestamp")
    got = sorted((r["client"], r["session_start"].replace(tzinfo=timezone.utc),
                  r["session_end"].replace(tzinfo=timezone.utc), r["requests"])
                 for r in timeseries.sessionize(df, "client", "t", 1800).collect())
    assert got == _sessions(rows, timedelta(seconds=1800))


def test_inter_arrival_brute_force(spark):
    rnd = random.Random(9)
    rows = [(k, rnd.choice([0, 1, 59_999, 60_000, 60_001]) + rnd.randint(0, 600_000))
            for k in ["a", "b", "c"] for _ in range(50)]
    rows += [("a", rows[0][1]), ("single", 5)]
    df = spark.createDataFrame(rows, "k string, ms long")
    got = {r["k"]: (r["records"], r["min_gap_ms"], r["max_gap_ms"], r["mean_gap_ms"])
           for r in timeseries.inter_arrival(df, "k", "ms").collect()}
    want = {}
    for k in {k for k, _ in rows}:
        ts = sorted(t for kk, t in rows if kk == k)
        if len(ts) < 2:
            continue
        gaps = [b - a for a, b in zip(ts, ts[1:])]
        want[k] = (len(ts), min(gaps), max(gaps), (ts[-1] - ts[0]) / (len(ts) - 1))
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:3] == want[k][:3]
        assert got[k][3] == pytest.approx(want[k][3])


def test_hourly_spikes_brute_force(spark):
    hour = 3_600_000
    counts = {("e1", h): 2 for h in range(48)}
    counts[("e1", 20)] = 40
    counts[("e2", 5)] = 12
    counts[("e3", 47)] = 9
    df = spark.createDataFrame([(k, h * hour, c) for (k, h), c in counts.items()], "k string, h long, c long")
    got = {(r["k"], r["c"]) for r in timeseries.hourly_spikes(df, "k", "h", "c").collect()}
    want = set()
    for key in {"e1", "e2", "e3"}:
        series = np.array([counts.get((key, h), 0) for h in range(48)], dtype=float)
        mean, sd = series.mean(), series.std()
        want |= {(key, int(c)) for c in series if c > mean + 3 * sd and c >= 10}
    assert got == want == {("e1", 40), ("e2", 12)}


def test_linear_trend(spark):
    df = spark.createDataFrame([(100 + x, 3.0 + 2.0 * x) for x in range(10)], "x long, y double")
    row = timeseries.linear_trend(df, "x", "y").first()
    assert (row["slope"], row["intercept"], row["points"]) == (pytest.approx(2.0), pytest.approx(3.0), 10)
    one = timeseries.linear_trend(spark.createDataFrame([(5, 7.0)], "x long, y double"), "x", "y").first()
    assert (one["slope"], one["intercept"]) == (0.0, 7.0)


def test_running_total_matches_sequential(spark):
    rnd = random.Random(1)
    rows = [(f"u{i:04d}", rnd.randint(1, 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "url string, count long")
    got = {r["url"]: r["cum"] for r in rank.running_total(
        df, [F.col("count").desc(), F.col("url").asc()], "count", "cum", partitions=7).collect()}
    total = 0
    for url, c in sorted(rows, key=lambda r: (-r[1], r[0])):
        total += c
        assert got[url] == total


def test_dense_rank_by_count(spark):
    rows = [("s", "a", 5), ("s", "b", 5), ("s", "c", 3), ("s", "d", 1), ("d", "a", 2)]
    df = spark.createDataFrame(rows, "direction string, ipandport string, count long")
    want = {("s", "a"): 1, ("s", "b"): 1, ("s", "c"): 2, ("s", "d"): 3, ("d", "a"): 1}
    for hot_rows in (None, 1):
        got = {(r["direction"], r["ipandport"]): r["rank"]
               for r in rank.dense_rank_by_count(df, ["direction"], hot_rows=hot_rows).collect()}
        assert got == want


def test_top_k_per_group_ties(spark):
    rows = [("g", f"k{i}", 1) for i in range(5)] + [("h", "x", 3)]
    df = spark.createDataFrame(rows, "g string, k string, count long")
    got = rank.top_k_per_group(df, ["g"], [F.col("count").desc(), F.col("k").asc()], 3, "rank").collect()
    assert sorted((r["g"], r["k"], r["rank"]) for r in got) == [
        ("g", "k0", 1), ("g", "k1", 2), ("g", "k2", 3), ("h", "x", 1)]


def test_profiles_clusters_and_scores(spark, small_tables):
    clusters = analytics.source_host_clusters(spark, small_tables)
    scores = analytics.source_anomaly_scores(spark, small_tables)
    n = clusters.count()
    assert n == scores.count() == clusters.select("sourceip").distinct().count()
    assert clusters.where(F.col("cluster").isNull()).count() == 0
    assert scores.where(F.col("score").isNull() | (F.col("score") < 0)).count() == 0
    assert set(profiles.PROFILE_FEATURES) <= set(clusters.columns)


def test_forecast_shape(spark, small_tables):
    fc = analytics.traffic_forecast(spark, small_tables)
    hours = {r["hour_start"] for r in fc.select("hour_start").distinct().collect()}
    assert 0 < len(hours) <= 24
    assert fc.where(F.col("forecast") <= 0).count() == 0


def test_forecast_beats_zero_on_held_out_day(spark, data_dir):
    import os

    from loglens.functions import firewall as FW
    from loglens.operators import rank as R
    from loglens.plans import firewall

    tables = os.path.join(data_dir, "sf0.01")
    v = firewall.valid_records(spark, tables)
    hour = F.floor(F.col("time").cast("bigint") / F.lit(FW.HOUR_MS)) * F.lit(FW.HOUR_MS)
    hourly = R.count_by(v, FW.endpoint(F.col("destip"), F.col("destport")).alias("ipandport"),
                        hour.alias("hour_ms")).cache()
    last_day = hourly.agg(F.max("hour_ms")).first()[0] // 86_400_000
    train = hourly.where(F.col("hour_ms") < (last_day - 1) * 86_400_000)
    held = hourly.where((F.col("hour_ms") >= (last_day - 1) * 86_400_000) & (F.col("hour_ms") < last_day * 86_400_000))
    fc = timeseries.seasonal_forecast(train, "ipandport", "hour_ms", "count").select(
        "ipandport", (F.unix_millis("hour_start")).alias("hour_ms"), "forecast")
    actual = held.select("ipandport", "hour_ms", F.col("count").cast("double").alias("actual"))
    joined = fc.join(actual, ["ipandport", "hour_ms"], "full_outer").fillna(0.0, ["forecast", "actual"])
    # The forecast is a mean, so it is judged by squared error against forecasting zero.
    row = joined.agg(F.avg((F.col("forecast") - F.col("actual")) ** 2).alias("mse"),
                     F.avg(F.col("actual") ** 2).alias("zero_mse")).first()
    hourly.unpersist()
    assert row["mse"] < row["zero_mse"]


def test_anomaly_score_finds_planted_scanner(spark):
    from pyspark.sql import Row

    rnd = random.Random(2)
    rows = []
    for i in range(60):
        for _ in range(rnd.randint(20, 40)):
            rows.append(Row(sourceip=f"10.1.0.{i}", destip=f"10.9.0.{rnd.randint(1, 3)}",
                            destport=rnd.choice(["80", "443"]), protocol="TCP", denied=rnd.random() < 0.05))
    # A made-up scanner: many ports on many hosts, mostly denied.
    for p in range(300):
        rows.append(Row(sourceip="10.66.6.6", destip=f"10.9.{p % 7}.{p % 50}", destport=str(p),
                        protocol=rnd.choice(["TCP", "UDP"]), denied=True))
    df = spark.createDataFrame(rows)
    scores = profiles.anomaly_scores(profiles.source_profiles(df))
    top = scores.orderBy(F.desc("score")).first()
    assert top["sourceip"] == "10.66.6.6"
    clustered = profiles.cluster_profiles(profiles.source_profiles(df), k=3)
    again = profiles.cluster_profiles(profiles.source_profiles(df), k=3)
    a = {r["sourceip"]: r["cluster"] for r in clustered.collect()}
    b = {r["sourceip"]: r["cluster"] for r in again.collect()}
    assert a == b and len(a) == 61
    assert sum(1 for v in a.values() if v == a["10.66.6.6"]) < 10


def test_pareto_head_brute_force(spark):
    rnd = random.Random(4)
    rows = [(f"k{i:03d}", max(1, int(1000 / (i + 1)) + rnd.randint(0, 2))) for i in range(300)]
    rows += [("tie-a", 7), ("tie-b", 7), ("tie-c", 7)]
    df = spark.createDataFrame(rows, "url string, count long")
    for share in (0.1, 0.5, 0.8, 0.99, 1.0):
        got = [tuple(r) for r in rank.pareto_head(df, "url", "count", share).orderBy("cum_count").collect()]
        total = sum(c for _, c in rows)
        want, cum = [], 0
        for url, c in sorted(rows, key=lambda r: (-r[1], r[0])):
            if cum >= share * total:
                break
            cum += c
            want.append((url, c, cum, cum / total))
        assert [g[:3] for g in got] == [w[:3] for w in want], share
        assert all(abs(g[3] - w[3]) < 1e-12 for g, w in zip(got, want))


def test_top_k_per_group_above_group_limit_threshold(spark):
    rnd = random.Random(8)
    rows = [("g", f"k{i:05d}", rnd.randint(0, 50)) for i in range(3000)] + [("h", "x", 1)]
    df = spark.createDataFrame(rows, "g string, k string, count long")
    order = [F.col("count").desc(), F.col("k").asc()]
    got = rank.top_k_per_group(df, ["g"], order, 1500, "rank")
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan
    want = sorted(rows[:3000], key=lambda r: (-r[2], r[1]))[:1500]
    got_rows = sorted((r["k"], r["count"], r["rank"]) for r in got.where("g = 'g'").collect())
    assert got_rows == sorted((k, c, i + 1) for i, (_, k, c) in enumerate(want))
    assert got.where("g = 'h'").count() == 1


def test_graph_results_same_with_hot_key_paths(spark, small_tables):
    from loglens.plans import firewall

    v = firewall.valid_records(spark, small_tables)
    plain = {r["node"]: r["component"] for r in graph.connected_components(v, "sourceip", "destip").collect()}
    forced = {r["node"]: r["component"] for r in
              graph.connected_components(v, "sourceip", "destip", hot_rows=5).collect()}
    assert plain == forced
    w = v.groupBy("sourceip", "destip").count()
    a = {r["node"]: r["rank"] for r in graph.pagerank(w, "sourceip", "destip", "count").collect()}
    b = {r["node"]: r["rank"] for r in graph.pagerank(w, "sourceip", "destip", "count", hot_rows=5).collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-12 for k in a)


def test_running_total_with_other_columns(spark):
    rows = spark.range(50_000).select("id", F.lit(1).alias("one"), F.sha2(F.col("id").cast("string"), 256).alias("more"))
    got = rank.running_total(rows, ["id"], "one", "total", partitions=7)
    assert got.where(F.col("total") != F.col("id") + 1).count() == 0


def test_forecast_of_a_constant_rate(spark):
    # From the middle of one day to the middle of another: five records in every hour.
    hours = spark.range(30, 30 + 60).select(F.lit("a").alias("k"), (F.col("id") * 3_600_000).alias("ms"), F.lit(5).alias("n"))
    rows = timeseries.seasonal_forecast(hours, "k", "ms", "n").collect()
    assert len(rows) == 24 and {r["forecast"] for r in rows} == {5.0}
