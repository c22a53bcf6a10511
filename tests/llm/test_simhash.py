import re

import numpy as np
import xxhash

from loglens.llm.simhash import keep_one_of_each_group, near_links, simhash_groups


def slow_fingerprint(text, n=4):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    hashes = [xxhash.xxh64(" ".join(words[i:i + n]).encode(), 42).intdigest() for i in range(max(1, len(words) - n + 1))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(ids, prints, radius=4):
    """The smallest id that links reach, by spreading labels until nothing changes."""
    prints, labels = np.array(prints, np.uint64), np.array(ids)
    near = [np.flatnonzero(np.bitwise_count(prints ^ p) <= radius) for p in prints]
    while True:
        spread = np.array([labels[n].min() for n in near])
        if (spread == labels).all():
            return dict(zip(ids, labels.tolist()))
        labels = spread


def test_groups_match_brute_force(odd_docs, odd_rows):
    prints = {r[0]: slow_fingerprint(r[1]) for r in odd_rows}
    groups = components(list(prints), list(prints.values()))
    for hot in (1_000_000, 1):
        rows = simhash_groups(odd_docs, hot_rows=hot).collect()
        assert len(rows) == len(odd_rows)
        assert {r["doc_id"]: int(r["fingerprint"], 16) for r in rows} == prints
        assert {r["doc_id"]: r["component_id"] for r in rows} == groups


def test_tiles_find_every_link(spark):
    random = np.random.default_rng(3)
    base = random.integers(0, 1 << 63, 60, dtype=np.uint64)
    flips = np.uint64(1) << random.integers(0, 64, (60, 5, 3)).astype(np.uint64)
    prints = np.unique(np.concatenate([base, (base[:, None] ^ np.bitwise_xor.reduce(flips, axis=2)).ravel()]))
    rows = [(i, int(p)) for i, p in enumerate(prints.view(np.int64))]
    links = near_links(spark.createDataFrame(rows, "node long, fingerprint long"), tile=7).collect()
    groups = components(list(range(len(rows))), prints)
    assert all(groups[a] == groups[b] for a, b in links)
    parent = dict.fromkeys(range(len(rows)))
    for node in parent:
        parent[node] = node
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(parent[a], parent[b])
            changed |= parent[a] != low or parent[b] != low
            parent[a] = parent[b] = low
    assert parent == groups


def test_one_document_of_each_group_stays(spark, odd_docs, odd_rows):
    groups = components([r[0] for r in odd_rows], [slow_fingerprint(r[1]) for r in odd_rows])
    kept = keep_one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups.values()))
    unnamed = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (1, "a b c d")], "doc_id long, text string")
    assert keep_one_of_each_group(unnamed).count() == 3


def test_no_documents(no_docs):
    assert simhash_groups(no_docs).count() == 0
