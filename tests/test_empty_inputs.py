"""Every named query runs on tables without rows and on logs without a single valid line."""

import inspect
import os

import pytest

from loglens.plans import access, analytics, firewall, jobs
from loglens.streaming import queries as streams

SCHEMAS = {
    "fw_lines": "source_file string, line_no long, value string",
    "web_lines": "source_file string, line_no long, value string",
    "log_devices": "device_id long, device_ip string, hostname string, kind string, model string, "
                   "site string, installed_at timestamp_ntz, retired_at timestamp_ntz",
    "endpoint_report": "id long, ipandport string, count int",
    "url_report": "id long, url string, count int",
}


def _named_queries():
    out = []
    for module in (firewall, access, analytics, jobs, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables"] and all(
                    p.default is not inspect.Parameter.empty for p in inspect.signature(fn).parameters.values()
                    if p.name not in ("spark", "tables")):
                out.append(pytest.param(fn, id=f"{module.__name__.split('.')[-1]}.{name}"))
    return out


QUERIES = _named_queries()


def _tables(spark, root, rows):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.parquet(
            os.path.join(root, f"{name}.parquet"))
    return root


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    return _tables(spark, str(tmp_path_factory.mktemp("empty")), {})


@pytest.fixture(scope="module")
def junk_tables(spark, tmp_path_factory):
    # Made-up junk lines: nothing in them is a valid record or request.
    junk = [("/landing/x/h/2024050600.log", i, v) for i, v in
            enumerate(["", "   ", "garbage", "2024-05-06T00:00:00Z a b c: SrcIPAddr(1)=1.2.3.4;", '"TRACE / HTTP/1.1"'])]
    return _tables(spark, str(tmp_path_factory.mktemp("junk")), {"fw_lines": junk, "web_lines": junk})


def test_queries_found():
    assert len(QUERIES) >= 80


@pytest.mark.parametrize("fn", QUERIES)
def test_empty_tables(spark, empty_tables, fn):
    df = fn(spark, empty_tables)
    assert df.count() >= 0


@pytest.mark.parametrize("fn", QUERIES)
def test_junk_lines(spark, junk_tables, fn):
    df = fn(spark, junk_tables)
    assert df.count() >= 0
