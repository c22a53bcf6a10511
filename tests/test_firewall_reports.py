"""Firewall reports on a few made-up lines, against rows worked out by hand."""

from loglens.plans import firewall
from loglens.sources import LINES_SCHEMA

DEVICES = "device_id long, device_ip string, hostname string, kind string, site string, retired_at timestamp_ntz"
FILE = "/landing/fw/c1/fw-a/2024030110.log"
SERVER = "198.51.100.7:443"


def line(source="10.0.0.5:40001", dest=SERVER, more="", at="10:00:00.250", device="192.0.2.1 fw-a"):
    """A made-up session record; ``at`` is the device's wall time, eight hours ahead of UTC."""
    (sip, sport), (dip, dport) = source.split(":"), dest.split(":")
    return (f"2024-03-01T{at}Z {device} FILTER: Protocol(1001)=TCP;SrcIPAddr(1003)={sip};SrcPort(1004)={sport};"
            f"DstIPAddr(1007)={dip};DstPort(1008)={dport};{more}")


def report(spark, folder, query, values, *columns, file=FILE):
    rows = [(file, i, value) for i, value in enumerate(values, 1)]
    spark.createDataFrame(rows, LINES_SCHEMA).write.parquet(f"{folder}/fw_lines.parquet")
    found = query(spark, folder)
    return {tuple(r) for r in found.selectExpr(*(columns or found.columns)).collect()}


def test_endpoints_in_both_directions(spark, scratch):
    a, b, c = "10.0.0.1:1000", "10.0.0.2:2000", "10.0.0.3:3000"
    values = [line(a, b), line(b, a), line(b, c)]
    assert report(spark, scratch, firewall.endpoints_both_directions, values) == {(a, 1, 1), (b, 2, 1)}


def test_port_scans_start_at_twenty_ports_of_one_address_in_one_hour(spark, scratch):
    values = [line(f"10.0.0.{n}:5000", f"198.51.100.7:{port}") for n in (19, 20, 21) for port in range(1, n + 1)]
    values += [line("10.0.0.19:5001", "198.51.100.7:1")]  # a port seen before
    values += [line("10.0.0.30:5000", f"198.51.100.{port % 2}:{port}") for port in range(1, 31)]
    values += [line("10.0.0.40:5000", f"198.51.100.7:{port}", at=f"{10 + port % 2}:00:00.000") for port in range(1, 31)]
    got = report(spark, scratch, firewall.port_scan_suspects, values, "sourceip", "destip", "string(hour_start)", "ports")
    hour = "2024-03-01 02:00:00"
    assert got == {("10.0.0.20", "198.51.100.7", hour, 20), ("10.0.0.21", "198.51.100.7", hour, 21)}


def test_sites_come_from_devices_in_service(spark, scratch):
    spark.createDataFrame([(1, "192.0.2.1", "fw-a", "firewall", " North ", None)], DEVICES).unionByName(
        spark.sql("SELECT 2L device_id, '192.0.2.1' device_ip, 'fw-old' hostname, 'firewall' kind, 'east' site, "
                  "timestamp_ntz'2020-01-01' retired_at")).write.parquet(f"{scratch}/log_devices.parquet")
    values = [line(), line(), line(device="192.0.2.9 fw-x"), "blank"]
    assert report(spark, scratch, firewall.site_record_counts, values) == {("north", 2), (None, 1)}


def test_late_lines(spark, scratch):
    file = "/landing/fw/c1/fw-a/2024030112.log"
    values = [line(at="10:00:00.250"), line(at="12:00:00.000"), line(at="12:30:00.000"), ""]
    assert report(spark, scratch, firewall.late_line_report, values, file=file) == {(file, 1, 2 * 3_600_000 - 250)}


def test_policy_rules(spark, scratch):
    rule = "SecurityPolicy(1002)=web out;RuleID(1006)=7;"
    values = [line(more=rule), line(more=rule), line(more=rule.replace("7", "8")), line(), "SecurityPolicy(1002)=no record"]
    assert report(spark, scratch, firewall.policy_rule_hits, values) == {("web out", "7", 2), ("web out", "8", 1), ("", "", 1)}


def test_translated_addresses(spark, scratch):
    nat = "NATSrcIPAddr(1005)=203.0.113.9;"
    values = [line(more=nat), line(more=nat), line("10.0.0.6:1", more=nat), line("10.0.0.7:1")]
    assert report(spark, scratch, firewall.nat_translation_counts, values) == {("203.0.113.9", 3, 2)}


def test_device_activity(spark, scratch):
    values = [line(), "2024-03-01T11:30:00.000Z 192.0.2.1 fw-a LOGIN: admin", "two words",
              line(device="192.0.2.2 fw-b", at="23:00:00.000")]
    got = report(spark, scratch, firewall.device_activity, values,
                 "device_ip", "device_name", "lines", "valid", "string(first_seen)", "string(last_seen)")
    assert got == {("192.0.2.1", "fw-a", 2, 1, "2024-03-01 02:00:00.25", "2024-03-01 03:30:00"),
                   ("192.0.2.2", "fw-b", 1, 1, "2024-03-01 15:00:00", "2024-03-01 15:00:00")}


def test_silent_devices(spark, scratch):
    spark.createDataFrame([
        (1, "192.0.2.1", "fw-a", "firewall", "north", None), (2, "192.0.2.2", "fw-b", "firewall", "North ", None),
        (3, "192.0.2.3", "web-a", "web", "east", None), (4, "192.0.2.4", "Web-B ", "web", "east", None),
    ], DEVICES).unionByName(
        spark.sql("SELECT 5L device_id, '192.0.2.5' device_ip, 'fw-old' hostname, 'firewall' kind, 'east' site, "
                  "timestamp_ntz'2020-01-01' retired_at")).write.parquet(f"{scratch}/log_devices.parquet")
    spark.createDataFrame([("/landing/web/c1/web-a/access.log-2024030110", 1, "")], LINES_SCHEMA) \
        .write.parquet(f"{scratch}/web_lines.parquet")
    got = report(spark, scratch, firewall.silent_devices, [line()])
    assert got == {(2, "fw-b", "firewall", "north"), (4, "Web-B ", "web", "east")}
