import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from loglens.llm.alignment import align_tokens, byte_ends

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
needs_files = pytest.mark.skipif(not all(map(os.path.isfile, FILES)), reason="needs the tokenizer files")

# Made-up texts with characters, spaces and strings that the two tokenizers cut differently.
ODD = ["日本語 の テスト 😀😀 end", "a  b\n\tc   d ", "  lead", " ", "\n", "<|endoftext|> <s> <0x0A>", "x▁y is not spelled",
       "é é ﬁ ｆ", "a b 　 c", "﻿x", "=" * 700, "a\0b", "don't we'll 12345 67,8", "\U0001F469‍\U0001F4BB ok"]


def slow(texts):
    """The same result from whole texts and decoded bytes alone."""
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(c): c for c in shown} | {chr(256 + n): c for n, c in enumerate(c for c in range(256) if c not in shown)}
    aligned, holders = [], Counter()
    for text in texts:
        whole, groups = (" " + (text or "")).encode(), []
        left = [(i, bytes(shown[c] for c in a.id_to_token(i))) for i in a.encode(whole.decode(), add_special_tokens=False).ids]
        right = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                 for i in b.encode(text or "")]
        if text and all(b"".join(t for _, t in side) == whole for side in (left, right)):
            ends = [[sum(len(t) for _, t in side[:k + 1]) for k in range(len(side))] for side in (left, right)]
            start = 0
            for cut in sorted(set(ends[0]) & set(ends[1])):
                groups.append([[i for (i, _), end in zip(side, at) if start < end <= cut] for side, at in zip((left, right), ends)])
                start = cut
        aligned.append(groups)
        holders.update({(x, y) for xs, ys in groups for x in xs for y in ys})
    highest = defaultdict(int)
    for (x, _), n in holders.items():
        highest[x] = max(highest[x], n)
    rows = []
    for groups in aligned:
        links = [(x, y) for xs, ys in groups for x in xs for y in ys]
        rows.append((sum(len(xs) for xs, _ in groups), sum(len(ys) for _, ys in groups), len(groups), len(links),
                     sum(holders[link] == highest[link[0]] for link in links), sum(holders[link] for link in links),
                     ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)))
    return rows


@needs_files
def test_equals_alignment_of_whole_texts(spark, odd_docs, odd_rows):
    texts = [r[1] for r in odd_rows if len(r[1] or "") < 10_000] + ODD
    docs = spark.createDataFrame([(n, text, 7) for n, text in enumerate(texts)], "doc_id long, text string, chunk int")
    want = {n: row for n, row in enumerate(slow(texts))}
    assert want[texts.index("x▁y is not spelled")] == (0, 0, 0, 0, 0, 0, "")
    for size in (8 << 20, 2000):
        got = align_tokens(docs, *FILES, chunk_bytes=size).collect()
        assert {r[0]: tuple(r)[1:] for r in got} == want and len(got) == len(want)


@needs_files
def test_every_row_is_kept(spark, odd_docs, no_docs):
    found = align_tokens(odd_docs, *FILES)
    assert found.count() == odd_docs.count()
    assert align_tokens(no_docs, *FILES).count() == 0


def test_ends_inside_a_character_come_from_bytes():
    # A space and the first byte of a character of three, its second and third byte, one letter.
    spans = np.array([(0, 4), (1, 4), (1, 4), (4, 5)])
    assert byte_ends(*spans.T, np.array([2, 1, 1, 1])).tolist() == [2, 3, 4, 5]
    # Byte pieces of which only the last spans the character.
    spans = np.array([(0, 1), (1, 1), (1, 1), (1, 4)])
    assert byte_ends(*spans.T, np.array([1, 1, 1, 1])).tolist() == [1, 2, 3, 4]
