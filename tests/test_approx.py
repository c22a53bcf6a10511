"""Approximate queries stay within their stated error bounds; sampling is reproducible."""

import math
import os
import random

from loglens.plans import access, analytics, firewall, jobs
from tests.conftest import duck


def test_distinct_sources_per_destination(spark, odd_tables):
    got = {r[0]: r[1] for r in firewall.approx_distinct_sources_per_destination(spark, odd_tables).collect()}
    want = dict(duck(odd_tables).sql(firewall.EXACT_SOURCES_PER_DESTINATION_SQL).fetchall())
    assert got.keys() == want.keys()
    for key, exact in want.items():
        assert abs(got[key] - exact) <= max(0.05 * exact, 2), key


def test_distinct_urls(spark, odd_tables):
    got = access.approx_distinct_urls(spark, odd_tables).first()[0]
    exact = duck(odd_tables).sql(access.EXACT_DISTINCT_URLS_SQL).fetchall()[0][0]
    assert abs(got - exact) <= 0.02 * exact


def test_bytes_quantiles_ranks(spark, odd_tables):
    row = access.approx_bytes_quantiles(spark, odd_tables).first()
    from loglens.plans.sql import ACCESS_VALID_SQL
    values = sorted(v for (v,) in duck(odd_tables).sql(
        f"SELECT bytes FROM ({ACCESS_VALID_SQL}) WHERE bytes IS NOT NULL").fetchall())
    n = len(values)
    for q, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
        lo = values.index(got) + 1
        hi = n - values[::-1].index(got)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (q, got)


def test_distinct_sources_of_any_days(spark, odd_tables, data_dir):
    for tables in (odd_tables, os.path.join(data_dir, "sf0.01")):
        exact = {(a, b): n for a, b, n in duck(tables).sql(jobs.EXACT_SOURCES_ANY_DAYS).fetchall()}
        rows = jobs.distinct_sources_any_days(spark, tables).collect()
        assert {(r[0], r[1]) for r in rows} == set(exact) and len(rows) == len(exact)
        assert all(abs(r[2] - exact[r[0], r[1]]) <= max(0.05 * exact[r[0], r[1]], 2) for r in rows)


def test_approx_top_urls_on_table(spark, odd_tables):
    from loglens.plans.sql import ACCESS_VALID_SQL
    rows = duck(odd_tables).sql(f"SELECT url, count(*) FROM ({ACCESS_VALID_SQL}) GROUP BY 1").fetchall()
    exact = dict(rows)
    n = sum(exact.values())
    got = {r["url"]: r["count"] for r in analytics.approx_top_urls(spark, odd_tables).collect()}
    assert {u for u, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert not {u for u, c in exact.items() if c < 0.005 * n} & set(got)
    assert all(abs(c - exact[u]) <= 0.005 * n for u, c in got.items())


def test_line_sample(spark, odd_tables):
    lines = firewall.firewall_lines(spark, odd_tables)
    n = lines.count()
    a = firewall.firewall_line_sample(spark, odd_tables)
    b = firewall.firewall_line_sample(spark, odd_tables)
    rows_a = sorted(map(tuple, a.collect()), key=str)
    assert rows_a == sorted(map(tuple, b.collect()), key=str)
    assert abs(len(rows_a) - 0.01 * n) <= 5 * math.sqrt(0.0099 * n) + 1
    assert a.exceptAll(lines).count() == 0
    other = firewall.firewall_line_sample(spark, odd_tables, seed=1)
    assert sorted(map(tuple, other.collect()), key=str) != rows_a
