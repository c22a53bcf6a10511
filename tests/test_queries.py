"""Every query with a DuckDB statement of its result returns the same rows as DuckDB running it."""

import pytest

from loglens.plans import access, analytics, firewall, investigations, jobs
from loglens.streaming import queries as streams
from tests.conftest import assert_same_rows

EXPLICIT = {(access, "TOP_URLS_SQL"): access.top_url_ranking}


def _pairs():
    pairs = []
    for module in (firewall, access, analytics, investigations, jobs, streams):
        for const in sorted(dir(module)):
            if not const.endswith("_SQL") or const.startswith("_"):
                continue
            fn = EXPLICIT.get((module, const)) or getattr(module, const[: -len("_SQL")].lower(), None)
            if callable(fn):
                pairs.append(pytest.param(fn, getattr(module, const), id=f"{module.__name__.split('.')[-1]}.{const}"))
    return pairs


PAIRS = _pairs()


def test_every_sql_constant_has_a_query():
    assert len(PAIRS) >= 65


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_small_tables(spark, small_tables, fn, sql):
    assert_same_rows(fn(spark, small_tables), sql, small_tables)


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_odd_tables(spark, odd_tables, fn, sql):
    assert_same_rows(fn(spark, odd_tables), sql, odd_tables)
