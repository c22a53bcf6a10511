import gc
import random
import time
import tracemalloc
import weakref

import numpy as np
import pytest

from loglens.llm.leaks import EDIT_SHARE_LIMIT, GRAM, LeakIndex, banded_edits, drop_leaking_documents, find_leaks, folded

from .conftest import sentence


def fewest_edits(item, body):
    """Edit distance of ``item`` to the nearest stretch of ``body``, by the full table."""
    row = [0] * (len(body) + 1)
    for i, letter in enumerate(item, 1):
        last, row = row, [i]
        for j, other in enumerate(body, 1):
            row.append(min(last[j - 1] + (letter != other), last[j] + 1, row[-1] + 1))
    return min(row)


def edited(rnd, text, edits):
    letters = list(text)
    for _ in range(edits):
        place = rnd.randrange(len(letters))
        rnd.choice([lambda: letters.__setitem__(place, "#"), lambda: letters.insert(place, "#"),
                    lambda: letters.pop(place)])()
    return "".join(letters)


def test_search_agrees_with_the_full_table():
    rnd = random.Random(2)
    items = [sentence(rnd, rnd.randrange(6, 14)) for _ in range(12)]
    index = LeakIndex.of([(i, t.encode()) for i, t in enumerate(items)], 0.05)
    for n in range(60):
        item = rnd.randrange(12)
        text = f"{sentence(rnd, 20)} {edited(rnd, items[item], n % 9)} {sentence(rnd, 20)}"
        want = fewest_edits(folded(items[item].encode()).tolist(), folded(text.encode()).tolist())
        found = dict(index.leaks(text.encode()))
        assert found == ({item: want} if want <= int(len(folded(items[item].encode())) * 0.05) else {})


def test_items_with_all_the_edits_allowed():
    rnd = random.Random(4)
    for size in (24, 40, 81, 119, 394):
        item = "".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=size))
        index = LeakIndex.of([(1, item.encode())], 0.05)
        for edits, found in ((int(size * 0.05), True), (int(size * 0.05) + 1, False)):
            letters = list(item)
            for n in range(edits):
                letters[(2 * n + 1) * size // (2 * edits)] = "#"
            text = f"{sentence(rnd, 20)} {''.join(letters)} {sentence(rnd, 20)}"
            assert list(index.leaks(text.encode())) == ([(1, edits)] if found else [])


def test_edits_packed_into_one_part_of_an_item():
    rnd = random.Random(6)
    short, item = ("".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=size)) for size in (81, 394))
    index = LeakIndex.of([(1, short.encode()), (2, item.encode())], 0.05)
    for first in (GRAM, len(item) - 19 * (GRAM + 1)):
        letters = list(item)
        letters[first:first + 19 * (GRAM + 1):GRAM + 1] = "#" * 19
        text = f"{sentence(rnd, 20)} {''.join(letters)} {sentence(rnd, 20)}"
        assert list(index.leaks(text.encode())) == [(2, 19)]


def test_edit_shares_that_runs_cannot_find_are_refused():
    for size in range(2 * GRAM, 2000):
        assert size - GRAM + 1 - GRAM * int(size * (EDIT_SHARE_LIMIT - 1e-9)) >= 1
    with pytest.raises(ValueError):
        LeakIndex.of([(1, b"x" * 35)], EDIT_SHARE_LIMIT)


def test_short_items_are_found_as_whole_words(spark):
    items = [(1, "Paris"), (2, "42"), (3, "the red fox"), (4, "PARIS "), (5, "-1"), (6, "  "), (7, "été")]
    texts = {1: "It is paris.", 2: "comparisons, 421 and x42", 3: "42", 4: "see The  red\nfox!", 5: "the red foxes", 6: "is -1", 7: "",
             8: "étés", 9: "en été"}
    index = LeakIndex.of([(i, t.encode()) for i, t in items], 0.05)
    found = {d: sorted(index.leaks(t.encode())) for d, t in texts.items()}
    assert found == {1: [(1, 0), (4, 0)], 2: [], 3: [(2, 0)], 4: [(3, 0)], 5: [], 6: [(5, 0)], 7: [], 8: [], 9: [(7, 0)]}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert drop_leaking_documents(docs, benchmark).count() == len(texts)
    kept = drop_leaking_documents(docs, benchmark, shortest=5).collect()
    assert {r["doc_id"] for r in kept} == {2, 3, 5, 6, 7, 8}


def test_items_that_share_a_phrase():
    rnd = random.Random(8)
    opening = "which of these answers best describes the text"
    items = [f"{opening} {sentence(rnd, 16)}" for _ in range(8000)]
    index = LeakIndex.of([(i, t.encode()) for i, t in enumerate(items)], 0.05)
    text = " ".join([f"{opening} {sentence(rnd, 16)}" for _ in range(80)] + [edited(rnd, items[77], 1), items[5]])
    tracemalloc.start()
    start = time.process_time()
    found = dict(index.leaks(text.encode()))
    took, memory = time.process_time() - start, tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert {5, 77} <= set(found) and len(found) < 10
    assert took < 5 and memory < 100e6


def test_alignment_at_the_ends_of_a_text():
    item, body = (np.frombuffer(t, np.uint8) for t in (b"abcdefgh", b"abcdxefg"))
    assert banded_edits(item, body, -3, 4, 4) == 2


def test_documents(spark, odd_docs, no_docs):
    rows = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    items = [(1, rows[3].upper().replace(" ", "\n ")), (2, rows[3]), (3, None), (None, rows[4]), (4, ""), (5, "x" * GRAM),
             (6, rows[69][-300:])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = {(3, 1, 0), (3, 2, 0), (69, 6, 0)}
    for size in (1 << 24, 500):  # in one pass and in several
        assert set(map(tuple, find_leaks(odd_docs, benchmark, pass_bytes=size).collect())) == want
    kept = drop_leaking_documents(odd_docs, benchmark)
    assert kept.columns == odd_docs.columns
    assert kept.count() == odd_docs.count() - 2
    assert find_leaks(no_docs, benchmark).count() == 0
    assert find_leaks(odd_docs, benchmark.limit(0)).count() == 0


def test_one_part_of_the_benchmark_is_in_memory_at_a_time(spark, odd_docs, monkeypatch):
    docs = odd_docs.limit(20)
    texts = [r["text"] for r in docs.collect()]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(texts[:10])], "item_id long, text string")
    build, built, held = LeakIndex.of, [], []

    def watched(rows, edit_share):
        gc.collect()
        held.append(sum(index() is not None for index in built))
        index = build(rows, edit_share)
        built.append(weakref.ref(index))
        return index

    monkeypatch.setattr(LeakIndex, "of", watched)
    size = sum(len(t) for t in texts[:10]) // 3
    assert find_leaks(docs, benchmark, pass_bytes=size).count() == 10
    assert drop_leaking_documents(docs, benchmark, pass_bytes=size).count() == 10
    assert len(held) >= 6 and not any(held)
