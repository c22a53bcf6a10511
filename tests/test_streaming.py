"""Streaming jobs: restarts lose and repeat nothing, and drained streams equal the batch results."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loglens.sources import LINES_SCHEMA, stream_landed_files
from loglens.streaming import jobs as J
from tests.test_fields import ACCESS_PREFIX, BASE


def _land(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    table = pa.table({
        "source_file": [r[0] for r in rows],
        "line_no": pa.array([r[1] for r in rows], pa.int64()),
        "value": [r[2] for r in rows],
    })
    pq.write_table(table, os.path.join(folder, name))


def _fw_rows(file, n, start=1):
    return [(file, i, BASE.replace("=40001", f"={40000 + i}")) for i in range(start, start + n)]


def test_visit_conversion_restarts_exactly_once(spark, scratch):
    landing, out, ck = (os.path.join(scratch, d) for d in ("landing", "out", "ck"))
    _land(landing, "a.parquet", _fw_rows("a", 5) + [("a", 6, "")])
    lines = stream_landed_files(spark, landing, LINES_SCHEMA)
    J.start_visit_conversion(lines, out, ck, available_now=True).awaitTermination()
    assert spark.read.parquet(out).count() == 5
    # Re-running with nothing new adds nothing; newly landed files (with a copy) are added once.
    J.start_visit_conversion(stream_landed_files(spark, landing), out, ck, available_now=True).awaitTermination()
    _land(landing, "b.parquet", _fw_rows("b", 3) + [("a", 1, _fw_rows("a", 1)[0][2])])
    J.start_visit_conversion(stream_landed_files(spark, landing), out, ck, available_now=True).awaitTermination()
    got = spark.read.parquet(out)
    assert got.count() == 9
    assert got.groupBy("source_file", "line_no").count().where("count > 1").count() == 1


def test_dedup_stream_any_arrival_order(spark, scratch):
    landing, out, ck = (os.path.join(scratch, d) for d in ("landing", "out", "ck"))
    _land(landing, "1.parquet", _fw_rows("x", 3) + _fw_rows("x", 1))
    J.start_dedup_lines(stream_landed_files(spark, landing), out, ck, available_now=True).awaitTermination()
    _land(landing, "2.parquet", _fw_rows("x", 2, start=2) + [("y", 1, "")])
    J.start_dedup_lines(stream_landed_files(spark, landing), out, ck, available_now=True).awaitTermination()
    rows = sorted((r["source_file"], r["line_no"]) for r in spark.read.parquet(out).collect())
    assert rows == [("x", 1), ("x", 2), ("x", 3), ("y", 1)]


def test_running_counts_across_batches(spark, scratch):
    landing, out, ck = (os.path.join(scratch, d) for d in ("landing", "out", "ck"))
    _land(landing, "1.parquet", _fw_rows("f", 4) + [("f", 9, "")])
    J.start_line_count(stream_landed_files(spark, landing), out, ck, available_now=True).awaitTermination()
    assert J.latest_snapshot(spark, out, J.LINE_COUNT_SCHEMA).first()["line_count"] == 5
    _land(landing, "2.parquet", _fw_rows("g", 2))
    J.start_line_count(stream_landed_files(spark, landing), out, ck, available_now=True).awaitTermination()
    assert J.latest_snapshot(spark, out, J.LINE_COUNT_SCHEMA).first()["line_count"] == 7


def req(url):
    return ACCESS_PREFIX + f'"GET {url} HTTP/1.1" 200 5'


def test_top_urls_stream(spark, scratch):
    landing, out, ck = (os.path.join(scratch, d) for d in ("landing", "out", "ck"))
    _land(landing, "1.parquet", [("w", 1, req("/a")), ("w", 2, req("/b")), ("w", 3, req("/b"))])
    J.start_top_urls(stream_landed_files(spark, landing), out, ck, k=2, available_now=True).awaitTermination()
    _land(landing, "2.parquet", [("w", 4, req("/c")), ("w", 5, req("/c")), ("w", 6, req("/c"))])
    J.start_top_urls(stream_landed_files(spark, landing), out, ck, k=2, available_now=True).awaitTermination()
    latest = J.latest_snapshot(spark, out, J.TOP_URLS_SCHEMA)
    assert [tuple(r) for r in latest.orderBy(F.desc("count")).collect()] == [("/c", 3), ("/b", 2)]


def test_hourly_counts_late_lines_update(spark, scratch):
    landing, out, ck = (os.path.join(scratch, d) for d in ("landing", "out", "ck"))
    _land(landing, "1.parquet", _fw_rows("f", 2))
    J.start_hourly_destination_counts(stream_landed_files(spark, landing), out, ck,
                                      available_now=True).awaitTermination()
    _land(landing, "2.parquet", _fw_rows("g", 3))
    J.start_hourly_destination_counts(stream_landed_files(spark, landing), out, ck,
                                      available_now=True).awaitTermination()
    rows = J.latest_hourly_destination_counts(spark, out).collect()
    assert [(r["ipandport"], r["count"]) for r in rows] == [("198.51.100.7:443", 5)]


def test_raw_text_stream(spark, scratch):
    landing = os.path.join(scratch, "text")
    os.makedirs(landing)
    with open(os.path.join(landing, "fw.log"), "w") as fh:
        fh.write(BASE + "\n\n" + BASE + "\n")
    lines = stream_landed_files(spark, landing, file_format="text")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    J.start_line_count(lines, out, ck, available_now=True).awaitTermination()
    assert J.latest_snapshot(spark, out, J.LINE_COUNT_SCHEMA).first()["line_count"] == 3


def _at(hour, minute, port=443):
    stamp = f"2024-03-01T{hour:02d}:{minute:02d}:00.000Z"
    return BASE.replace("2024-03-01T10:00:00.250Z", stamp).replace("=443", f"={port}")


def test_watermark_finalises_hours_and_drops_too_late_lines(spark, scratch):
    landing, out, ck = (os.path.join(scratch, d) for d in ("landing", "out", "ck"))
    # Stamps are device wall time (UTC+8): 10:xx is 02:xx UTC.
    _land(landing, "1.parquet", [("f", 1, _at(10, 5)), ("f", 2, _at(10, 50)), ("f", 3, _at(11, 10))])
    run = J.start_windowed_destination_counts
    run(stream_landed_files(spark, landing, max_files_per_trigger=1), out, ck, "1 hour",
        available_now=True).awaitTermination()
    # The watermark is now 03:10 - 1h = 02:10 UTC: hour 02 is still open, so a line for it counts.
    _land(landing, "2.parquet", [("g", 1, _at(10, 30)), ("g", 2, _at(14, 0))])
    run(stream_landed_files(spark, landing, max_files_per_trigger=1), out, ck, "1 hour",
        available_now=True).awaitTermination()
    # The watermark is now 05:00 UTC: hours 02 and 03 are final, and a new line for 02 is dropped.
    _land(landing, "3.parquet", [("h", 1, _at(10, 40)), ("h", 2, _at(16, 0))])
    run(stream_landed_files(spark, landing, max_files_per_trigger=1), out, ck, "1 hour",
        available_now=True).awaitTermination()
    got = sorted((r["hour_start"].hour, r["count"]) for r in spark.read.parquet(out).collect())
    assert got == [(2, 3), (3, 1), (6, 1)]


def test_stream_table_stored_as_file_or_folder(spark, scratch, small_tables):
    from loglens.streaming import queries

    folder = os.path.join(scratch, "tables")
    spark.read.parquet(os.path.join(small_tables, "fw_lines.parquet")).repartition(3) \
        .write.parquet(os.path.join(folder, "fw_lines.parquet"))
    n = spark.read.parquet(os.path.join(small_tables, "fw_lines.parquet")).count()
    assert queries.streaming_line_count(spark, folder).first()["line_count"] == n
    assert queries.streaming_line_count(spark, small_tables).first()["line_count"] == n


def test_dedup_stream_with_bounded_state(spark, scratch):
    landing, out, ck = (os.path.join(scratch, d) for d in ("landing", "out", "ck"))
    f1, f2 = "/landing/fw/c/d/2024050600.log", "/landing/fw/c/d/2024050601.log"
    _land(landing, "1.parquet", [(f1, 1, "a"), (f1, 1, "a"), (f1, 2, "b")])
    J.start_dedup_lines(stream_landed_files(spark, landing), out, ck, available_now=True,
                        retain="48 hours").awaitTermination()
    _land(landing, "2.parquet", [(f1, 2, "b"), (f2, 1, "c")])
    J.start_dedup_lines(stream_landed_files(spark, landing), out, ck, available_now=True,
                        retain="48 hours").awaitTermination()
    rows = sorted((r["source_file"], r["line_no"]) for r in spark.read.parquet(out).collect())
    assert rows == [(f1, 1), (f1, 2), (f2, 1)]


def test_dedup_stream_collapses_many_copies(spark, scratch):
    landing, out, ck = (os.path.join(scratch, d) for d in ("landing", "out", "ck"))
    # Made-up re-landing storm: one file line copied thousands of times across files.
    _land(landing, "1.parquet", [("hot", 1, "x")] * 3000 + [("cold", 1, "y")])
    _land(landing, "2.parquet", [("hot", 1, "x")] * 2000 + [("cold", 2, "z")])
    J.start_dedup_lines(stream_landed_files(spark, landing), out, ck, available_now=True).awaitTermination()
    rows = sorted((r["source_file"], r["line_no"]) for r in spark.read.parquet(out).collect())
    assert rows == [("cold", 1), ("cold", 2), ("hot", 1)]


def test_rankings_over_many_batches_equal_a_full_count(spark, scratch):
    landing, out, ck = (os.path.join(scratch, d) for d in ("landing", "out", "ck"))
    hits = {"/a": [5, 0, 0, 1], "/b": [4, 0, 3, 0], "/c": [1, 4, 0, 0], "/d": [0, 1, 1, 9], "/e": [3, 0, 0, 0]}
    for n in range(4):
        urls = [url for url, counts in hits.items() for _ in range(counts[n])]
        _land(landing, f"{n}.parquet", [(f"w{n}", i, req(url)) for i, url in enumerate(urls)])
        J.start_top_urls(stream_landed_files(spark, landing), out, ck, k=2, available_now=True).awaitTermination()
        totals = sorted(((-sum(c[:n + 1]), url) for url, c in hits.items()))[:2]
        got = [tuple(r) for r in J.latest_snapshot(spark, out, J.TOP_URLS_SCHEMA).collect()]
        assert sorted(got) == sorted((url, -count) for count, url in totals)
    assert len([d for d in os.listdir(out) if "=" in d]) == 2


def test_replayed_batch_gives_the_same_ranking(spark, scratch):
    landing, out, ck = (os.path.join(scratch, d) for d in ("landing", "out", "ck"))
    for n, rows in enumerate([_fw_rows("a", 3), _fw_rows("b", 2, start=2), _fw_rows("c", 1, start=3)]):
        _land(landing, f"{n}.parquet", rows)
        J.start_top_endpoints(stream_landed_files(spark, landing), out, ck, k=2, available_now=True).awaitTermination()
    want = [("destination", "198.51.100.7:443", 6), ("source", "10.0.0.5:40002", 2), ("source", "10.0.0.5:40003", 3)]

    def latest():
        return sorted(tuple(r) for r in J.latest_snapshot(spark, out, J.TOP_ENDPOINTS_SCHEMA).collect())

    assert latest() == want
    # As after a crash between writing the result and noting that the batch is done.
    os.remove(os.path.join(ck, "commits", "2"))
    os.remove(os.path.join(ck, "commits", ".2.crc"))
    J.start_top_endpoints(stream_landed_files(spark, landing), out, ck, k=2, available_now=True).awaitTermination()
    assert latest() == want


def test_raw_text_converts_across_a_restart_but_cannot_be_deduplicated(spark, scratch):
    landing, out, ck = (os.path.join(scratch, d) for d in ("text", "out", "ck"))
    os.makedirs(landing)
    for name in ("1.log", "2.log"):
        with open(os.path.join(landing, name), "w") as fh:
            fh.write(BASE + "\n\n" + BASE + "\n")
        lines = stream_landed_files(spark, landing, file_format="text")
        J.start_visit_conversion(lines, out, ck, available_now=True).awaitTermination()
    visits = spark.read.parquet(out)
    assert visits.count() == 4 and visits.where("line_no is not null").count() == 0
    with pytest.raises(ValueError, match="line_no"):
        J.start_dedup_lines(lines, out, ck)
