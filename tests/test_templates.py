"""Templates learned from lines give the lines back and keep message formats apart."""

import os
import re
from collections import Counter, defaultdict

from loglens.operators.templates import line_templates, template_counts
from loglens.plans import investigations


def fits(template, value):
    return re.fullmatch("(.*)".join(map(re.escape, template.split("<*>"))), value, re.S)


def test_made_up_formats(spark):
    # Made-up messages of kinds that no parser knows.
    lines = [f"2024-05-0{n % 9 + 1}T01:{n:02}:{n:02}Z 10.0.0.{n} fw-{'abc'[n % 3]} %%10FAN/4/{kind}: {text}"
             for n in range(30) for kind, text in (
                 ("FAN_SPEED", f"Fan {n} of slot-{n % 4}/x runs at {n * 70} rpm"), ("FAN_LOST", f"Fan {n} is gone"),
                 ("FAN_SET", f"Speed(1)={'low high' if n % 2 else 'high'};By(2)=user{n};Mode(3)=auto;"))]
    table = spark.createDataFrame([(v,) for v in [*lines, "", " ", "\n", "a <*> b", "a <*> b"]], "value string")
    found = line_templates(table)
    rows = found.collect()
    assert len(rows) == len(lines) + 5 and all(fits(r["template"], r["value"]) for r in rows)
    assert {r["template"]: r["lines"] for r in template_counts(found).collect()} == {
        "<*> <*> fw-<*> %%10FAN/4/FAN_SPEED: Fan <*> of slot-<*>/x runs at <*> rpm": 30,
        "<*> <*> fw-<*> %%10FAN/4/FAN_LOST: Fan <*> is gone": 30,
        "<*> <*> fw-<*> %%10FAN/4/FAN_SET: Speed(1)=<*>;By(2)=<*>;Mode(3)=auto;": 30,
        "": 1, "<*>": 2, "a <*> b": 2}


def test_formats_of_rejected_lines(spark, odd_tables, data_dir):
    for tables in (odd_tables, os.path.join(data_dir, "sf0.01")):
        values = {(r["source_file"], r["line_no"], r["value"]) for r in
                  spark.read.parquet(os.path.join(tables, "fw_lines.parquet")).collect()}
        by_line = defaultdict(set)
        for file, line, value in values:
            by_line[file, line].add(value)
        rows = investigations.rejected_line_templates(spark, tables).collect()
        formats, covered = Counter(), Counter()
        for r in rows:
            value = next(v for v in by_line[r["source_file"], r["line_no"]] if fits(r["template"], v))
            kind = re.search("(%%[^ :]*):", value)
            if kind:
                form = kind[1], tuple(re.findall(r"(\w+)\(\d*\)=", value))
                formats[form] += 1
                covered[r["template"], form] += 1
        kinds = defaultdict(set)
        for template, (kind, _) in covered:
            kinds[template].add(kind)
        assert all(len(k) == 1 for k in kinds.values())
        common = {form: n for form, n in formats.items() if n >= 20}
        good = sum(n for (_, form), n in covered.items() if form in common and n >= 0.9 * common[form])
        assert common and good >= 0.95 * sum(common.values())
