"""The command line runs the jobs in a fresh Spark process."""

import os
import subprocess
import sys

from tests.test_fields import BASE


def _run(*args, cwd):
    env = {**os.environ, "PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))}
    settings = ["--master", "local[2]", "--conf", "spark.ui.enabled=false",
                "--conf", "spark.ui.showConsoleProgress=false"]
    return subprocess.run([sys.executable, "-m", "loglens", *settings, *args], cwd=cwd, env=env,
                          capture_output=True, text=True, timeout=600)


def test_line_count_and_convert(scratch):
    logs = os.path.join(scratch, "logs")
    os.makedirs(logs)
    with open(os.path.join(logs, "fw.log"), "w") as fh:
        fh.write(BASE + "\n\nnot a record\n" + BASE + "\n")
    done = _run("line-count", logs, cwd=scratch)
    assert done.returncode == 0, done.stderr[-2000:]
    assert done.stdout.strip().splitlines()[-1] == "4"
    out = os.path.join(scratch, "visits")
    done = _run("convert", os.path.join(logs, "*.log"), out, "--no-preview", cwd=scratch)
    assert done.returncode == 0, done.stderr[-2000:]
    lines = [ln for name in os.listdir(out) if name.endswith(".json") for ln in open(os.path.join(out, name))]
    assert len(lines) == 2 and '"destport":443' in lines[0]


def test_named_query_to_folder(scratch, small_tables):
    out = os.path.join(scratch, "protocols")
    done = _run("query", "protocol_counts", small_tables, "--out", out, "--format", "json", cwd=scratch)
    assert done.returncode == 0, done.stderr[-2000:]
    assert any(name.endswith(".json") for name in os.listdir(out))
    bad = _run("query", "no_such_query", small_tables, cwd=scratch)
    assert bad.returncode != 0
