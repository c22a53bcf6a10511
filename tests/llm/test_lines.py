import time
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from loglens.llm.lines import drop_repeated_lines

BLANKS = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def expected(rows, least, chars=1):
    seen = defaultdict(set)
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            seen[key(line)].add(doc)
    out = []
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < chars or len(seen[key(x)]) < least]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return Counter(out)


def test_lines_match_brute_force(spark, odd_docs, odd_rows):
    for least in (2, 10):
        assert Counter(map(tuple, drop_repeated_lines(odd_docs, least).collect())) == expected(odd_rows, least)


def test_hot_lines_take_another_way_to_the_same_rows(odd_docs, odd_rows):
    assert Counter(map(tuple, drop_repeated_lines(odd_docs, 2, hot_rows=3).collect())) == expected(odd_rows, 2)


def test_case_folding_touches_only_ascii(spark):
    rows = [(1, "ÉTÉ\na"), (2, "été\n A\t"), (None, "x"), (None, "x")]
    got = {r["doc_id"]: r["text"] for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()}
    assert got == {1: "ÉTÉ", 2: "été", None: "x"}


def test_texts_of_very_many_lines(spark):
    rows = spark.range(12).select(F.col("id").alias("doc_id"), F.expr(
        "array_join(transform(sequence(1, 200000), i -> if(i % 50000 = 0, concat('own ', id, ' ', i), concat('line ', i % 70000))), '\n')"
    ).alias("text"))
    start = time.monotonic()
    found = drop_repeated_lines(rows).collect()
    assert time.monotonic() - start < 60
    assert sorted(map(tuple, found)) == [
        (d, "\n".join(f"own {d} {i}" for i in range(50_000, 200_001, 50_000)), 200_000, 199_996) for d in range(12)]


def test_no_documents(no_docs):
    assert drop_repeated_lines(no_docs).count() == 0
