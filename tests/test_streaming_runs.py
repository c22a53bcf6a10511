"""Scans and sessions found in a stream are those of the whole table, whatever the order of arrival and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from loglens.sources import stream_landed_files
from loglens.streaming import queries as streams
from loglens.streaming import runs
from tests.conftest import assert_same_rows

JOBS = [
    ("fw_lines", runs.start_port_scan_alerts, runs.port_scan_alerts, streams.STREAMING_PORT_SCAN_ALERTS_SQL),
    ("web_lines", runs.start_client_journeys, runs.client_journeys, streams.STREAMING_CLIENT_JOURNEYS_SQL),
]


@pytest.mark.parametrize("table,start,read,sql", JOBS)
def test_lines_out_of_order_and_restarts(spark, odd_tables, scratch, table, start, read, sql):
    lines = spark.read.parquet(os.path.join(odd_tables, f"{table}.parquet"))
    landing, out, checkpoint = (os.path.join(scratch, d) for d in ("landing", "out", "checkpoint"))
    for part in range(3):
        some = lines.where(F.pmod(F.xxhash64("source_file", "line_no"), F.lit(3)) == part)
        some.repartition(2).write.mode("append").parquet(landing)
        start(stream_landed_files(spark, landing, lines.schema, max_files_per_trigger=1), out, checkpoint,
              available_now=True).awaitTermination()
    assert_same_rows(read(spark, out), sql, odd_tables)


def test_one_alert_while_the_scan_goes_on(spark, scratch):
    landing, out, checkpoint = (os.path.join(scratch, d) for d in ("landing", "out", "checkpoint"))

    def land(name, minutes_and_ports):
        # A made-up scan of one host.
        rows = [(name, n, f"2024-05-06T{8 + m // 60:02}:{m % 60:02}:00.0Z 10.255.0.1 fw x: Protocol(1)=TCP;SrcIPAddr(1)=10.0.0.1;"
                          f"SrcPort(1)=1;DstIPAddr(1)=10.0.0.2;DstPort(1)={port};") for n, (m, port) in enumerate(minutes_and_ports)]
        spark.createDataFrame(rows, "source_file string, line_no long, value string").coalesce(1).write.mode("append").parquet(landing)
        runs.start_port_scan_alerts(stream_landed_files(spark, landing), out, checkpoint, ports=3,
                                    available_now=True).awaitTermination()
        return [(str(r["scan_start"])[11:16], str(r["alert_at"])[11:16]) for r in runs.port_scan_alerts(spark, out).collect()]

    assert land("a", [(0, 1), (50, 2)]) == []
    assert land("b", [(100, 3)]) == [("00:00", "01:40")]
    written = spark.read.parquet(out).count()
    assert land("c", [(150, 4), (200, 4)]) == [("00:00", "01:40")]
    assert spark.read.parquet(out).count() == written
    # A second scan, then a late line that joins both.
    assert sorted(land("d", [(265, 1), (266, 2), (267, 3)])) == [("00:00", "01:40"), ("04:25", "04:27")]
    assert land("e", [(230, 9), (10, 8)]) == [("00:00", "00:50")]


def test_many_addresses_share_few_state_entries(spark, scratch, monkeypatch):
    monkeypatch.setattr(runs, "STATE_ENTRIES", 4)
    landing, out, checkpoint = (os.path.join(scratch, d) for d in ("landing", "out", "checkpoint"))
    # Made-up hosts: each of 40 reaches two ports, then every tenth a third one.
    for name, reached in (("a", [(h, p) for h in range(40) for p in (1, 2)]), ("b", [(h, 3) for h in range(0, 40, 10)])):
        rows = [(name, n, f"2024-05-06T08:0{port}:00.0Z 10.255.0.1 fw x: Protocol(1)=TCP;SrcIPAddr(1)=10.0.0.{host};"
                          f"SrcPort(1)=1;DstIPAddr(1)=10.0.1.1;DstPort(1)={port};") for n, (host, port) in enumerate(reached)]
        spark.createDataFrame(rows, "source_file string, line_no long, value string").coalesce(1).write.mode("append").parquet(landing)
        stream = runs.start_port_scan_alerts(stream_landed_files(spark, landing), out, checkpoint, ports=3, available_now=True)
        stream.awaitTermination()
        assert 0 < max(p["stateOperators"][0]["numRowsTotal"] for p in stream.recentProgress) <= 4
    alerts = [(r["sourceip"], str(r["alert_at"])[11:16]) for r in runs.port_scan_alerts(spark, out).collect()]
    assert sorted(alerts) == [(f"10.0.0.{h}", "00:03") for h in range(0, 40, 10)]
