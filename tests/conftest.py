import glob
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from loglens.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="loglens-test-checkpoints-")
    session = build_session(
        "loglens-tests",
        master="local[4]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": checkpoints,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_tables(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="loglens-test-")


def duck(tables):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def as_bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df, sql, tables):
    rel = duck(tables).sql(sql)
    assert [c.lower() for c in rel.columns] == [c.lower() for c in df.columns]
    got, want = as_bag(tuple(r) for r in df.collect()), as_bag(rel.fetchall())
    assert got == want, (list((got - want).elements())[:5], list((want - got).elements())[:5])
