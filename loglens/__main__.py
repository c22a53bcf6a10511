"""Command line for the log jobs: ``python -m loglens ...`` or, on a cluster,
``spark-submit --py-files loglens.zip loglens/__main__.py ...``.

Examples::

    python -m loglens line-count '/logs/fw/*.log'
    python -m loglens convert '/logs/fw/2024-05-*' /out/visits
    python -m loglens top-endpoints '/logs/fw/*' --jdbc-url jdbc:... --table endpoint_report \\
        --user report --password-env REPORT_PASSWORD --driver com.example.Driver
    python -m loglens top-urls '/logs/web/*' --jdbc-url jdbc:... --table url_report ...
    python -m loglens query top_destinations_per_device /warehouse/logs --out /out/top --format parquet
"""

from __future__ import annotations

import argparse
import os
import sys


def _jdbc_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--jdbc-url", required=True)
    parser.add_argument("--table", required=True)
    parser.add_argument("--user")
    parser.add_argument("--password-env", help="name of the environment variable holding the password")
    parser.add_argument("--driver", help="JDBC driver class")
    parser.add_argument("--k", type=int, default=500)


def _properties(args: argparse.Namespace) -> dict[str, str]:
    props = {}
    if args.user:
        props["user"] = args.user
    if args.password_env:
        props["password"] = os.environ[args.password_env]
    if args.driver:
        props["driver"] = args.driver
    return props


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loglens", description="Firewall and web-server log jobs on Spark.")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE",
                        help="extra Spark setting; may be repeated")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("line-count", help="count every line of the logs")
    p.add_argument("paths", nargs="+", help="files, directories or globs")

    p = sub.add_parser("convert", help="firewall log to typed visits in a new folder")
    p.add_argument("paths", nargs="+")
    p.add_argument("out")
    p.add_argument("--format", choices=["json", "parquet"], default="json")
    p.add_argument("--no-preview", action="store_true", help="do not print ten visits and the schema")

    p = sub.add_parser("top-endpoints", help="replace the endpoint report table with the top endpoints")
    p.add_argument("paths", nargs="+")
    _jdbc_args(p)

    p = sub.add_parser("top-urls", help="replace the URL report table with the most requested URLs")
    p.add_argument("paths", nargs="+")
    _jdbc_args(p)

    p = sub.add_parser("query", help="run a named query over a folder of line tables")
    p.add_argument("name", help="a query of loglens.plans.firewall, .access or .analytics")
    p.add_argument("tables", help="folder holding fw_lines.parquet, web_lines.parquet, ...")
    p.add_argument("--out", help="write the result here instead of printing it")
    p.add_argument("--format", choices=["json", "parquet", "csv"], default="parquet")
    p.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    return parser


def find_query(name: str):
    """The named query ``name`` from the plan modules."""
    from loglens.plans import access, analytics, firewall

    for module in (firewall, access, analytics):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query {name!r}")


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    from loglens.plans import jobs
    from loglens.session import build_session

    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(f"loglens {args.command}", master=args.master, conf=conf)
    try:
        if args.command == "line-count":
            print(jobs.line_count_job(spark, args.paths).first()["line_count"])
        elif args.command == "convert":
            jobs.convert_firewall_log(spark, args.paths, args.out, args.format, not args.no_preview)
        elif args.command == "top-endpoints":
            jobs.top_endpoints_job(spark, args.paths, args.jdbc_url, args.table, _properties(args), args.k)
        elif args.command == "top-urls":
            jobs.top_urls_job(spark, args.paths, args.jdbc_url, args.table, _properties(args), args.k)
        elif args.command == "query":
            df = find_query(args.name)(spark, args.tables)
            if args.out:
                df.write.mode("errorifexists").format(args.format).save(args.out)
            else:
                df.show(args.show, truncate=False)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
