"""Which tokens of two tokenizers cover the same text, and how usual each pairing is in the corpus.

Both tokenizers cut a text into tokens of whole bytes.  Where a token of either
ends at the same byte, the text falls into groups: the shortest stretches that
both spell with whole tokens.  Tokens of one group are linked with each other.

No token of either vocabulary reaches over a single space between two words, so
texts are cut there and each distinct part is encoded and aligned once.  Tasks
take documents in chunks.  A chunk asks once for each distinct pair of tokens
how many documents link it; Spark brings the questions about one range of
pairs together.
"""

from __future__ import annotations

import functools
import gc
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import checkpoint_root
from .exchange import pack_counts, pack_keys, unpack_counts, unpack_keys

CHUNK_BYTES = 24 << 20
RANGE_BYTES = 64 << 20  # text for which one more range of pairs is opened
ALIGNED_AT_ONCE = 20_000     # parts
DOCUMENTS_AT_ONCE = 256
PIECE_FIELDS = attrgetter("id"), attrgetter("begin"), attrgetter("end")
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")

# Spreads pairs evenly over 64 bits; the second number turns it back.
SPREAD = np.uint64(0x9E3779B97F4A7C15)
GATHER = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

NUMBERS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
CHUNK = ("doc_id array<long>, counts binary, parts binary, lengths binary, groups binary, links binary, link_ends binary, "
         "questions array<struct<range: int, pairs: binary, documents: binary>>")


@functools.cache
def byte_characters() -> dict[int, int]:
    """The byte behind each character of a byte-level token: unprintable bytes are written as characters from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return {0x100 + k: b for k, b in enumerate(b for b in range(0x100) if b not in shown)}


def byte_ends(starts: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where tokens end, from their spans; those that end inside a character, by the bytes they decode to.

    A span tells its token's end only if it is not empty and the next one starts
    behind it: tokens that share a character all span it, or only the last does.
    """
    whole = (ends > starts) & np.append(starts[1:] >= ends[:-1], True)
    spelled = np.cumsum(sizes)
    last = np.maximum.accumulate(np.where(whole, np.arange(len(ends)), -1))
    return spelled + np.where(last >= 0, (ends - spelled)[last], 0)


def _numbers(values: Iterable[int]) -> np.ndarray:
    return np.fromiter(values, np.int64)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


class Parts(NamedTuple):
    """Aligned parts of texts: the groups of each as text ('' if its tokens do not spell it), counts, and links."""

    groups: list[str]
    counts: np.ndarray  # n_a, n_b, n_groups, n_links
    links: np.ndarray   # pairs of token ids, part by part


class Aligner:
    """Both tokenizers, and the bytes behind their tokens."""

    def __init__(self, byte_tokenizer: str, piece_tokenizer: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(byte_tokenizer)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_tokenizer)
        vocabulary = self.a.get_vocab(with_added_tokens=False)
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self.a_bytes[number] = token.translate(byte_characters()).encode("latin-1")
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(k) else piece.replace("▁", " ").encode()
                        for k, piece in enumerate(pieces)]
        self.a_sizes, self.b_sizes = _numbers(map(len, self.a_bytes)), _numbers(map(len, self.b_bytes))
        self.by_word = not any("▁" in piece.lstrip("▁") for piece in pieces)
        # Ids as text, each with what may follow it: another of its side, the other side, a group or a part.
        self.written = [f"{k}{after}" for k in range(max(len(self.a_bytes), len(pieces))) for after in ",|;\n"]

    def split(self, text: str) -> list[str]:
        return BETWEEN_WORDS.split(text) if self.by_word else [text]

    def _encoded(self, parts: list[str]) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
        """For both tokenizers: tokens of each part, ids, and the starts and ends of spans (characters, bytes)."""
        found = self.a.encode_batch([" " + part for part in parts], add_special_tokens=False)
        spans = _numbers(chain.from_iterable(chain.from_iterable(e.offsets for e in found))).reshape(-1, 2)
        left = _numbers(map(len, found)), _numbers(chain.from_iterable(e.ids for e in found)), *spans.T
        found = [proto.pieces for proto in self.b.encode(parts, return_type="proto", num_threads=1)]
        pieces = list(chain.from_iterable(found))
        return left, (_numbers(map(len, found)), *[_numbers(map(get, pieces)) for get in PIECE_FIELDS])

    def align(self, parts: list[str]) -> Parts:
        """Align ``parts``, some at a time."""
        found = [self._align(parts[k:k + ALIGNED_AT_ONCE]) for k in range(0, max(len(parts), 1), ALIGNED_AT_ONCE)]
        return Parts(list(chain.from_iterable(some.groups for some in found)),
                     np.concatenate([some.counts for some in found]), np.concatenate([some.links for some in found]))

    def _align(self, parts: list[str]) -> Parts:
        """Align all ``parts``, laid end to end, each with a space before it."""
        wholes = [(" " + part).encode() for part in parts]
        sizes = _numbers(map(len, wholes))
        first = np.cumsum(sizes) - sizes
        (a_tokens, a, a_starts, a_ends), (b_tokens, b, b_starts, b_ends) = self._encoded(parts)
        a_part, b_part = np.repeat(np.arange(len(parts)), a_tokens), np.repeat(np.arange(len(parts)), b_tokens)
        characters = np.append(np.flatnonzero(np.frombuffer(b"".join(wholes), np.uint8) & 0xC0 != 0x80), sizes.sum())
        letters = _numbers(map(len, parts)) + 1
        before = (np.cumsum(letters) - letters)[a_part]
        a_starts, a_ends = characters[before + a_starts], characters[before + a_ends]
        # Spans of pieces leave out the space that the tokenizer puts before the text.
        b_starts = b_starts + first[b_part] + np.append(False, b_part[1:] == b_part[:-1])[:len(b)]
        b_ends = b_ends + first[b_part] + 1

        a_sizes, b_sizes = self.a_sizes[a], self.b_sizes[b]
        exact = np.ones(len(parts), bool)
        for ids, size, tokens, spelled in ((a, a_sizes, a_tokens, self.a_bytes), (b, b_sizes, b_tokens, self.b_bytes)):
            text = b"".join([spelled[k] for k in ids.tolist()])
            ends = np.append(0, np.cumsum(size))[np.append(0, np.cumsum(tokens))].tolist()
            exact &= np.fromiter((text[s:e] == whole for s, e, whole in zip(ends, ends[1:], wholes)), bool, len(parts))
        a_at, b_at = byte_ends(a_starts, a_ends, a_sizes), byte_ends(b_starts, b_ends, b_sizes)
        keep = exact[a_part]
        a, a_part, a_at = a[keep], a_part[keep], a_at[keep]
        keep = exact[b_part]
        b, b_part, b_at = b[keep], b_part[keep], b_at[keep]

        a_cut, b_cut = np.isin(a_at, b_at, assume_unique=True), np.isin(b_at, a_at, assume_unique=True)
        a_group, b_group = np.cumsum(a_cut) - a_cut, np.cumsum(b_cut) - b_cut
        in_b = np.bincount(b_group, minlength=int(a_cut.sum()))
        links = in_b[a_group]
        other = np.arange(links.sum()) + np.repeat((np.cumsum(in_b) - in_b)[a_group] - (np.cumsum(links) - links), links)
        counts = [np.bincount(part, weight, len(parts)).astype(np.int64) for part, weight in
                  ((a_part, None), (b_part, None), (a_part, a_cut), (a_part, links))]
        part_ends = b_cut & np.append(b_part[1:] != b_part[:-1], True)[:len(b)]
        codes = np.concatenate([4 * a + a_cut, 4 * b + 2 * b_cut + part_ends])
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        groups = "".join([self.written[k] for k in codes[order].tolist()]).split("\n")
        spelled = iter(groups)
        return Parts([next(spelled) if good else "" for good in exact.tolist()], np.stack(counts, 1),
                     np.repeat(a, links) << 32 | b[other])


@functools.lru_cache(maxsize=1)
def _aligner(byte_tokenizer: str, piece_tokenizer: bytes) -> Aligner:
    """The aligner of this process, kept for its next task."""
    return Aligner(byte_tokenizer, piece_tokenizer)


class _Numbers(dict):
    """A number for each part, from 0 in the order in which they are met."""

    def __missing__(self, part: str) -> int:
        number = self[part] = len(self)
        return number


def _chunk(aligner: Aligner, ids: list, number: _Numbers, split: list[np.ndarray], ranges: int) -> dict:
    """A chunk of documents as a row of ``CHUNK``: lists of aligned parts, and its question about each pair of tokens.

    ``split`` has the numbers of each document's parts.
    """
    aligned = aligner.align(list(number))
    # A text with a part that its tokens do not spell has no tokens.
    good = aligned.counts[:, 0] > 0
    split = [parts if good[parts].all() else parts[:0] for parts in split]
    lengths, parts = _numbers(map(len, split)), np.concatenate(split)
    sums = np.append(0, np.cumsum(lengths))
    counts = [np.diff(np.append(0, np.cumsum(column[parts]))[sums]) for column in aligned.counts.T]

    pairs = aligned.links.astype(np.uint64) * SPREAD
    order = np.argsort(pairs)
    new = np.append(True, np.diff(pairs[order]) > 0)[:len(pairs)]
    link = np.empty(len(pairs), np.int64)
    link[order] = np.cumsum(new) - 1
    pairs = pairs[order[new]]
    sizes = aligned.counts[:, 3]
    starts = np.cumsum(sizes) - sizes
    documents = np.zeros(len(pairs), np.int64)
    for first in range(0, len(ids), DOCUMENTS_AT_ONCE):  # a document counts once for a pair, however often it links it
        some = split[first:first + DOCUMENTS_AT_ONCE]
        once = _distinct(np.repeat(np.arange(len(some)), [len(row) for row in some]) * len(sizes) + np.concatenate(some))
        doc, part = np.divmod(once, max(len(sizes), 1))
        items = sizes[part]
        places = np.arange(items.sum()) + np.repeat(starts[part] - (np.cumsum(items) - items), items)
        linked = _distinct(np.repeat(doc, items) * len(pairs) + link[places])
        documents += np.bincount(linked % max(len(pairs), 1), minlength=len(pairs))

    place = (pairs >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    starts = np.flatnonzero(np.append(True, place[1:] != place[:-1])[:len(place)])
    packed = zstandard.ZstdCompressor(3).compress("\n".join(aligned.groups).encode())
    return {
        "doc_id": ids, "counts": pack_counts(np.concatenate(counts)), "parts": pack_counts(parts),
        "lengths": pack_counts(lengths), "groups": packed, "links": pack_counts(link),
        "link_ends": pack_counts(np.cumsum(aligned.counts[:, 3])),
        "questions": [{"range": int(place[start]), "pairs": pack_keys(keys), "documents": pack_counts(seen)}
                      for start, keys, seen in zip(starts, np.split(pairs, starts[1:]), np.split(documents, starts[1:]))],
    }


def _answers(rows: pd.DataFrame) -> pd.DataFrame:
    """In how many documents each pair of one range is linked, for every chunk that asked.

    The last row holds, for each token of the first tokenizer, the highest of these counts.
    """
    asked = [unpack_keys(packed) for packed in rows["pairs"]]
    pairs, inverse = np.unique(np.concatenate(asked), return_inverse=True)
    documents = np.concatenate([unpack_counts(packed) for packed in rows["documents"]])
    total = np.bincount(inverse, documents).astype(np.int64)
    token = ((pairs * GATHER) >> np.uint64(32)).astype(np.int64)
    order = np.lexsort((total, token))
    last = order[np.diff(token[order], append=-1) != 0]
    ends = np.cumsum([len(keys) for keys in asked])[:-1]
    return pd.DataFrame({
        "chunk": pd.array([*rows["chunk"], None], "Int64"), "range": rows["range"].iloc[0],
        "found": [*map(pack_counts, np.split(total[inverse], ends)), None],
        "token": [None] * len(rows) + [token[last]], "highest": [None] * len(rows) + [total[last]]})


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Aligned tokens of every text of ``docs`` (``doc_id``, ``text``) and how usual their links are.

    ``byte_tokenizer`` is the file of a byte-level tokenizer (A, ``tokenizers``),
    which gets each text with a space before it; ``piece_tokenizer`` that of a
    piece tokenizer (B, ``sentencepiece``), which adds the space itself.
    Both are read once, by the caller.

    Returns ``doc_id``; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``n_best``,
    the links that no other link of the same A token beats in the number of
    documents that hold it; ``count_sum``, these numbers summed over all links;
    and ``groups``, the ids of both tokenizers written ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that the tokens of either tokenizer do not
    spell exactly, have zeros and an empty ``groups``.  Rows are never merged, so
    repeated rows count as documents of their own.  Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    with open(byte_tokenizer, encoding="utf-8") as file:
        a_model = file.read()
    with open(piece_tokenizer, "rb") as file:
        b_model = file.read()
    ranges = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES + 1

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(a_model, b_model)
        ids, number, split, size = [], _Numbers(), [], 0
        schema = pa.schema([
            ("doc_id", pa.list_(pa.int64())), *[(name, pa.binary()) for name in
                                                ("counts", "parts", "lengths", "groups", "links", "link_ends")],
            ("questions", pa.list_(pa.struct([("range", pa.int32()), ("pairs", pa.binary()), ("documents", pa.binary())])))])

        def row() -> pa.RecordBatch:
            gc.disable()  # millions of small tuples, none of them in a cycle
            try:
                return pa.RecordBatch.from_pylist([_chunk(aligner, ids, number, split, ranges)], schema)
            finally:
                gc.enable()

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                ids.append(doc_id)
                split.append(_numbers(map(number.__getitem__, aligner.split(text) if text else ())))
                size += len(text)
                if size >= chunk_bytes:
                    yield row()
                    ids, number, split, size = [], _Numbers(), [], 0
        if ids:
            yield row()

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        answers = sorted((row["range"], row["found"]) for row in rows if row["found"] is not None)
        chunk = next(row for row in rows if row["found"] is None)
        del rows
        counts = unpack_counts(chunk["counts"]).reshape(4, -1)
        parts, lengths = unpack_counts(chunk["parts"]), unpack_counts(chunk["lengths"])
        groups = zstandard.ZstdDecompressor().decompress(chunk["groups"]).decode().split("\n")
        found = np.concatenate([np.zeros(0, np.int64), *[unpack_counts(packed) for _, packed in answers]])
        pairs = np.concatenate([np.zeros(0, np.uint64), *[unpack_keys(q["pairs"]) for q in chunk["questions"]]])
        best = found == highest[((pairs * GATHER) >> np.uint64(32)).astype(np.int64)]
        link, link_ends = unpack_counts(chunk["links"]), np.append(0, unpack_counts(chunk["link_ends"]))
        ends = np.append(0, np.cumsum(lengths))
        for value in (best, found):
            of_part = np.diff(np.append(0, np.cumsum(value[link], dtype=np.int64))[link_ends])
            counts = np.vstack([counts, np.diff(np.append(0, np.cumsum(of_part[parts]))[ends])])
        for first in range(0, len(lengths), DOCUMENTS_AT_ONCE):
            some = range(first, min(first + DOCUMENTS_AT_ONCE, len(lengths)))
            spelled = [";".join([groups[k] for k in parts[ends[d]:ends[d + 1]].tolist()]) for d in some]
            yield pa.RecordBatch.from_arrays(
                [pa.array(chunk["doc_id"][some.start:some.stop], pa.int64()),
                 *[pa.array(column[some.start:some.stop]) for column in counts], pa.array(spelled, pa.string())],
                names=["doc_id", *NUMBERS, "groups"])

    aligned = docs.select("doc_id", "text").mapInArrow(chunks, CHUNK)
    aligned = aligned.withColumn("chunk", F.monotonically_increasing_id()).checkpoint()
    questions = aligned.select("chunk", F.inline("questions"))
    answers = questions.groupBy("range").applyInPandas(
        _answers, "chunk long, range int, found binary, token array<long>, highest array<long>").checkpoint()
    # One row for each token of the vocabulary at most.
    usual = answers.where("chunk IS NULL").select(F.explode(F.arrays_zip("token", "highest")).alias("t")).groupBy(
        "t.token").agg(F.max("t.highest").alias("highest")).toPandas()
    highest = np.zeros(int(usual["token"].max()) + 1 if len(usual) else 1, np.int64)
    highest[usual["token"]] = usual["highest"]
    answers = answers.where("chunk IS NOT NULL").select("chunk", "range", "found")
    rows = aligned.unionByName(answers, allowMissingColumns=True)
    numbers = ", ".join(f"{name} long" for name in NUMBERS)
    return rows.groupBy("chunk").applyInArrow(finish, f"doc_id long, {numbers}, groups string")
