import re
from collections import Counter

import pytest

from loglens.llm import exchange
from loglens.llm.passages import drop_repeated_passages


def expected(rows, length):
    split = [(doc, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc, text, *_ in rows]
    first = {}
    for doc, words in split:
        for i in range(len(words) - length + 1):
            run = tuple(words[i:i + length])
            first[run] = min(doc, first.get(run, doc))
    out = []
    for doc, words in split:
        gone = set()
        for i in range(len(words) - length + 1):
            if first[tuple(words[i:i + length])] < doc:
                gone |= set(range(i, i + length))
        out.append((doc, " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)))
    return Counter(out)


@pytest.mark.parametrize("size", [exchange.BATCH_BYTES, 20_000])
def test_passages_match_brute_force(spark, odd_docs, odd_rows, monkeypatch, size):
    monkeypatch.setattr(exchange, "BATCH_BYTES", size)
    passage = " ".join(odd_rows[4][1].split()[:15])
    more = [(500, f"x {passage} y {passage}", *odd_rows[0][2:]), (501, passage, *odd_rows[0][2:])]
    docs = odd_docs.union(spark.createDataFrame(more, odd_docs.schema))
    assert Counter(map(tuple, drop_repeated_passages(docs).collect())) == expected(odd_rows + more, 13)


def test_rows_without_an_id_come_last(spark):
    text = " ".join(map(str, range(20)))
    rows = drop_repeated_passages(spark.createDataFrame([(None, text), (7, text)], "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["n_removed"] for r in rows} == {7: 0, None: 20}


def test_no_documents(no_docs):
    assert drop_repeated_passages(no_docs).count() == 0
