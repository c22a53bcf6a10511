import random
import zlib
from collections import defaultdict

import pytest

from loglens.llm.sharding import CELL_BITS, KEY_BITS, shard_bounds, shard_documents


def smallest_largest(sizes, shards):
    """By dynamic programming: the smallest possible largest run when sizes are cut into ``shards`` runs."""
    before = [0]
    for s in sizes:
        before.append(before[-1] + s)
    best = before[:]
    for _ in range(shards - 1):
        best = [0] + [min(max(best[j], before[i] - before[j]) for j in range(i + 1)) for i in range(1, len(before))]
    return best[-1]


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_bounds_are_optimal(spark, shards):
    rnd = random.Random(shards)
    near = 5 << (KEY_BITS - CELL_BITS)  # many groups in one cell force a closer look
    keys = {rnd.randrange(1 << KEY_BITS) for _ in range(60)} | {near + rnd.randrange(1 << 30) for _ in range(60)}
    groups = sorted((k, rnd.choice([1, 5, 40, 300])) for k in keys)
    bounds = shard_bounds(spark.createDataFrame(groups, "key long, size long"), shards)
    loads = defaultdict(int)
    for k, size in groups:
        loads[sum(k >= b for b in bounds)] += size
    assert max(loads.values()) == smallest_largest([s for _, s in groups], shards)
    assert max(loads) < shards


def test_documents(odd_docs, odd_rows):
    rows = shard_documents(odd_docs, 4).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(r[0] for r in odd_rows)
    slots, shards = defaultdict(list), defaultdict(set)
    for r in rows:
        text = (r["text"] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        slots[r["shard"]].append(r["slot"])
        shards[text].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())


def test_large_groups_leave_no_shard_empty(spark):
    small = [(i, f"{i:0999}") for i in range(1000)]
    for copies in ([1000], [1000, 400, 90]):
        texts = small + [(-i, name * 999) for name, n in zip("xyz", copies) for i in range(n)]
        loads = defaultdict(int)
        for r in shard_documents(spark.createDataFrame(texts, "doc_id long, text string"), 8).collect():
            loads[r["shard"]] += r["size"]
        large = [1000 * n for n in copies if 1000 * n > 150_000]
        rest = (sum(loads.values()) - sum(large)) / (8 - len(large))
        assert len(loads) == 8 and sorted(loads.values())[-len(large):] == sorted(large)
        assert all(abs(size - rest) <= 0.1 * rest for size in sorted(loads.values())[:-len(large)])


def test_no_documents(no_docs):
    assert shard_documents(no_docs).count() == 0
