"""Text scans, file sinks and the conversion jobs."""

import gzip
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from loglens.operators import parse as P
from loglens.plans import jobs
from loglens.sources import read_log_lines
from tests.test_fields import BASE


def _write(path, data: bytes):
    with open(path, "wb") as fh:
        fh.write(data)


def test_line_endings(spark, scratch):
    path = os.path.join(scratch, "a.log")
    _write(path, b"a\r\n\nb\rc")
    assert jobs.line_count_job(spark, path).first()["line_count"] == 4


def test_directory_gzip_hidden_and_empty(spark, scratch):
    _write(os.path.join(scratch, "a.log"), b"a\r\n\nb\rc")
    with gzip.open(os.path.join(scratch, "b.log.gz"), "wb") as fh:
        fh.write(b"x\ny\n")
    _write(os.path.join(scratch, "empty.log"), b"")
    _write(os.path.join(scratch, "_h"), b"hidden\n")
    _write(os.path.join(scratch, ".dot"), b"hidden\n")
    assert jobs.line_count_job(spark, scratch).first()["line_count"] == 6
    files = {r["source_file"].rsplit("/", 1)[-1] for r in read_log_lines(spark, scratch).collect()}
    assert files == {"a.log", "b.log.gz"}


def test_glob_matching_nothing_fails(spark, scratch):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        jobs.line_count_job(spark, os.path.join(scratch, "nothing*.log")).collect()


def _firewall_text(scratch, lines):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    _write(os.path.join(src, "fw.log"), "\n".join(lines).encode("utf-8"))
    return src


def test_json_conversion_round_trip(spark, scratch):
    lines = [BASE, BASE.replace("=443", "=0443"), "", BASE.replace("=443", "=99999999999"),
             BASE.replace(".250Z", "Z")]
    src = _firewall_text(scratch, lines)
    out = os.path.join(scratch, "out")
    written = jobs.convert_firewall_log(spark, src, out, show_preview=False)
    back = jobs.read_visits(spark, out)
    assert back.schema == P.VISIT_SCHEMA
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, written.collect()), key=str)
    assert sorted((r["destport"] for r in back.collect()), key=str) == [443, 443, None]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        jobs.convert_firewall_log(spark, src, out, show_preview=False)


def test_preview_prints_ten_and_schema(spark, scratch, capsys):
    src = _firewall_text(scratch, [BASE] * 12)
    jobs.convert_firewall_log(spark, src, os.path.join(scratch, "out"), show_preview=True)
    printed = capsys.readouterr().out
    assert printed.count("1709258400250") == 10 and "root" in printed


def test_text_and_parquet_exports(spark, scratch):
    df = spark.createDataFrame([(1, BASE), (2, ""), (3, BASE)], "line_no long, value string")
    out = os.path.join(scratch, "text")
    jobs.export_compact_lines(df, out)
    assert [r["value"] for r in spark.read.text(out).collect()] == [
        "10.0.0.5 40001 198.51.100.7 443 TCP 1709258400250"] * 2
    pq = os.path.join(scratch, "pq")
    jobs.convert_firewall_lines(df, pq, "parquet")
    assert spark.read.parquet(pq).schema == P.VISIT_SCHEMA


def test_partitioned_export_replaces_only_touched_days(spark, scratch):
    out = os.path.join(scratch, "by-day")
    day1 = BASE.replace("2024-03-01T10", "2024-03-01T10")
    day2 = BASE.replace("2024-03-01T10", "2024-03-03T10")
    first = spark.createDataFrame([(1, day1), (2, day2)], "line_no long, value string")
    jobs.export_visits_by_day(first, out)
    second = spark.createDataFrame([(1, day2), (2, day2)], "line_no long, value string")
    jobs.export_visits_by_day(second, out)
    rows = spark.read.parquet(out).groupBy("day").count().collect()
    got = {str(r["day"]): r["count"] for r in rows}
    assert got == {"2024-03-01": 1, "2024-03-03": 2}


def test_quarantine_accounts_for_every_row(spark, scratch):
    lines = [BASE, "", BASE.replace("=TCP", "="), BASE.replace("SrcPort", "srcport"), BASE]
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)],
                               "source_file string, line_no long, value string")
    out = os.path.join(scratch, "q")
    jobs.quarantine_firewall_lines(df, out)
    rejected = {r["line_no"]: r["reason"] for r in jobs.read_quarantine(spark, out).collect()}
    assert rejected == {1: "sourceip", 2: "protocol", 3: "sourceport"}
    visits = jobs.read_quarantined_visits(spark, out)
    assert sorted(r["line_no"] for r in visits.collect()) == [0, 4]
    assert visits.where(F.col("destport") != 443).count() == 0


def test_quarantine_with_no_rejects_or_no_rows(spark, scratch):
    clean = spark.createDataFrame([("f", 1, BASE)], "source_file string, line_no long, value string")
    out = os.path.join(scratch, "clean")
    jobs.quarantine_firewall_lines(clean, out)
    assert jobs.read_quarantine(spark, out).count() == 0
    assert jobs.read_quarantined_visits(spark, out).count() == 1
    empty = os.path.join(scratch, "empty")
    jobs.quarantine_firewall_lines(clean.limit(0), empty)
    assert jobs.read_quarantine(spark, empty).count() == 0


def test_access_text_conversion(spark, scratch):
    from tests.test_fields import ACCESS_PREFIX

    src = os.path.join(scratch, "web")
    os.makedirs(src)
    _write(os.path.join(src, "access.log"), "\n".join([
        ACCESS_PREFIX + '"GET /a HTTP/1.1" 200 5', ACCESS_PREFIX + '"TRACE /a HTTP/1.1" 405 0', "",
        ACCESS_PREFIX + '"POST /b?x=1 HTTP/1.1" 201 7']).encode("utf-8"))
    out = os.path.join(scratch, "requests")
    jobs.convert_access_log(spark, src, out)
    rows = sorted((r["method"], r["url"]) for r in spark.read.parquet(out).collect())
    assert rows == [("GET", "/a"), ("POST", "/b?x=1")]
    assert spark.read.parquet(out).columns == ["source_file", "line_no", "method", "url"]
