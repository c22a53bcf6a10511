"""Finding benchmark items that leaked into training documents, small edits included."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from ..session import checkpoint_root

GRAM = 12
WORD = 8
EDIT_SHARE = 0.05
# From this share on, an item of 3 * GRAM - 1 bytes may be edited twice and then share no run with its leak.
EDIT_SHARE_LIMIT = 2 / (3 * GRAM - 1)
# Benchmark text that one pass over the documents looks for; more text takes more passes.
PASS_BYTES = 16 << 20
# Runs that more places of the benchmark share say little about which item a text holds.
COMMON = 64
FILTER_BITS = 20
BLOCK = 1 << 22
LEAK = ArrayType(StructType([StructField("item_id", LongType()), StructField("edits", IntegerType())]))

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = 32

_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def folded(text: bytes) -> np.ndarray:
    """The text's bytes with A-Z in lower case and every run of blanks as one space, none at the ends."""
    found = _FOLD[np.frombuffer(text, np.uint8)]
    blank = found == 32
    keep = ~blank
    keep[1:] |= ~blank[:-1]
    found = found[keep]
    return found[int(len(found) > 0 and found[0] == 32):len(found) - int(len(found) > 1 and found[-1] == 32)]


def grams(text: np.ndarray) -> np.ndarray:
    """A number for every run of ``GRAM`` bytes, made of the 8-byte words at its start and its end."""
    count = len(text) - GRAM + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    words = np.empty(len(text) - WORD + 1, np.uint64)
    for shift in range(min(WORD, len(words))):
        words[shift::WORD] = text[shift:shift + (len(text) - shift) // WORD * WORD].view(np.uint64)
    return words[:count] * np.uint64(0x9E3779B97F4A7C15) ^ words[GRAM - WORD:]


def _slots(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(64 - FILTER_BITS)


class ShortItems:
    """Items that are searched for exactly, and only where no letter, digit or part of one touches them."""

    def __init__(self, items: list[tuple[int, bytes]]) -> None:
        self.ids = defaultdict(list)
        for number, text in items:
            self.ids[text].append(number)
        # Items are looked up by their length and the text behind each place where a word starts.
        self.sizes = sorted({len(text) for text in self.ids})

    def within(self, body: bytes) -> Iterator[int]:
        """The items that ``body`` contains, each once."""
        if not self.ids:
            return
        letters = _IN_WORD[np.frombuffer(body, np.uint8)]
        joined = np.concatenate([[False], letters[1:] & letters[:-1], [False]])  # places inside a word
        found = set()
        for size in self.sizes:
            starts = np.flatnonzero(~joined[:len(body) - size + 1] & ~joined[size:]) if size <= len(body) else ()
            found.update(self.ids.keys() & {body[start:start + size] for start in starts})
        for text in found:
            yield from self.ids[text]


@dataclass(frozen=True)
class LeakIndex:
    """The q-grams of benchmark items, with where they stand, in the order of their codes; short items whole."""

    short: ShortItems
    ids: np.ndarray
    items: list[np.ndarray]
    budgets: np.ndarray
    needed: np.ndarray
    codes: np.ndarray
    item_of: np.ndarray
    place_of: np.ndarray
    present: np.ndarray
    span: int
    least: int
    longest: int

    @classmethod
    def of(cls, rows: list[tuple[int, bytes]], edit_share: float) -> LeakIndex:
        """Index items by their q-grams, or whole if they are too short for the q-gram lemma to say anything.

        The lemma holds for any choice of an item's q-grams: an edit destroys at most ``GRAM`` of them.  So
        common ones are left out, as long as enough others are there.
        """
        if not 0 <= edit_share < EDIT_SHARE_LIMIT:
            raise ValueError(f"edit_share must be from 0 to below {EDIT_SHARE_LIMIT:.4f}, not {edit_share}")
        texts = [(i, folded(t)) for i, t in rows]
        kept = [(i, t) for i, t in texts if len(t) >= 2 * GRAM]
        sizes = np.array([len(t) for _, t in kept], np.int64)
        budgets = (sizes * edit_share).astype(np.int64)
        codes = np.concatenate([grams(t) for _, t in kept]) if kept else np.zeros(0, np.uint64)
        item_of = np.repeat(np.arange(len(kept)), sizes - GRAM + 1)
        place_of = np.concatenate([np.arange(n - GRAM + 1) for n in sizes]) if kept else np.zeros(0, np.int64)
        _, inverse, counts = np.unique(codes, return_inverse=True, return_counts=True)
        usual = counts[inverse]
        rank = np.empty(len(codes), np.int64)
        rank[np.lexsort((usual, item_of))] = np.arange(len(codes)) - np.repeat(np.cumsum(sizes - GRAM + 1) - (sizes - GRAM + 1),
                                                                               sizes - GRAM + 1)
        chosen = (usual <= COMMON) | (rank <= GRAM * budgets[item_of])
        codes, item_of, place_of = codes[chosen], item_of[chosen], place_of[chosen]
        needed = np.bincount(item_of, minlength=len(kept)) - GRAM * budgets  # q-grams that survive so many edits
        order = np.argsort(codes, kind="stable")
        present = np.zeros(1 << FILTER_BITS, bool)
        present[_slots(codes)] = True
        # Any region that holds an item has, in some stretch of ``span`` places, at least ``least`` known q-grams.
        span = int(sizes.min()) if kept else 1
        pieces = -(-(sizes + budgets) // span)
        least = int((-(-needed // pieces)).min()) if kept else 1
        short = ShortItems([(i, t.tobytes()) for i, t in texts if 0 < len(t) < 2 * GRAM])
        return cls(short, np.array([i for i, _ in kept], np.int64), [t for _, t in kept], budgets, needed, codes[order],
                   item_of[order], place_of[order], present, span, least, int(sizes.max(initial=0)))

    def leaks(self, text: bytes) -> Iterator[tuple[int, int]]:
        """Each item that ``text`` contains with at most its budget of edits, and the fewest edits."""
        body = folded(text)
        for item in self.short.within(body.tobytes()):
            yield item, 0
        if not self.items:
            return
        best: dict[int, int] = {}
        overlap = 2 * self.longest
        for start in range(0, max(len(body) - overlap, 1), BLOCK):
            for item, edits in self._search(body[start:start + BLOCK + overlap]):
                best[item] = min(edits, best.get(item, edits))
        for item, edits in best.items():
            yield int(self.ids[item]), edits

    def _search(self, body: np.ndarray) -> Iterator[tuple[int, int]]:
        codes = grams(body)
        if not len(codes):
            return
        known = self.present[_slots(codes)]
        # A stretch lies in two neighbouring pieces of its length at most, so most texts are done here.
        pieces = np.add.reduceat(known, np.arange(0, len(known), self.span), dtype=np.int32)
        if (pieces + np.append(pieces[1:], 0)).max() < self.least:
            return
        # Stretches with enough known q-grams, then the exact places in the items of all q-grams that an item
        # reaching into such a stretch can have: its other parts may be edited more.
        sums = np.concatenate([[0], np.cumsum(known, dtype=np.int32)])
        tops = np.minimum(np.arange(len(codes)) + self.span, len(codes))
        dense = np.flatnonzero(sums[tops] - sums[:-1] >= self.least)
        if not len(dense):
            return
        cover = np.zeros(len(codes) + 1, np.int32)
        reach = self.longest + int(self.budgets.max())
        np.add.at(cover, np.maximum(dense - reach, 0), 1)
        np.add.at(cover, np.minimum(tops[dense] + reach, len(codes)), -1)
        places = np.flatnonzero(known & (np.cumsum(cover[:-1]) > 0))
        low, high = np.searchsorted(self.codes, codes[places], "left"), np.searchsorted(self.codes, codes[places], "right")
        counts = high - low
        hits = np.repeat(low - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
        items, diagonals = self.item_of[hits], np.repeat(places, counts) - self.place_of[hits]
        yield from self._bands(body, items, diagonals)

    def _bands(self, body: np.ndarray, items: np.ndarray, diagonals: np.ndarray) -> Iterator[tuple[int, int]]:
        """Count q-grams in bands of diagonals that overlap by half, and align where enough meet."""
        widths = 2 * (self.budgets[items] + 1)
        tried: set[tuple[int, int]] = set()
        for shift in (0, 1):
            bands = (diagonals + len(body) + shift * widths // 2) // widths
            keys, counts = np.unique(items * np.int64(1 << 40) + bands, return_counts=True)
            enough = counts >= self.needed[keys >> 40]
            for key in keys[enough].tolist():
                item, band = key >> 40, key & ((1 << 40) - 1)
                budget = int(self.budgets[item])
                width = 2 * (budget + 1)
                first = band * width - len(body) - shift * width // 2
                if (item, first) not in tried:
                    tried.add((item, first))
                    edits = banded_edits(self.items[item], body, first - budget, first + width + budget, budget)
                    if edits <= budget:
                        yield item, edits


def banded_edits(item: np.ndarray, body: np.ndarray, low: int, high: int, budget: int) -> int:
    """The fewest edits that turn ``item`` into a stretch of ``body``, on diagonals from ``low`` up to ``high``.

    Stops early, with a number above ``budget``, once no alignment can keep to it.
    """
    region = body[max(low, 0):max(high + len(item), 0)].tobytes()
    if item.tobytes() in region:
        return 0
    lanes = np.arange(low, high)
    big = len(item) + 1
    costs = np.where((lanes >= 0) & (lanes <= len(body)), 0, big)
    steps = np.arange(len(lanes))
    for row, letter in enumerate(item):
        at = lanes + row
        inside = (at >= 0) & (at < len(body))
        same = inside & (body[np.clip(at, 0, len(body) - 1)] == letter)
        matched = np.where(inside, costs + ~same, big)
        skipped = np.append(costs[1:], big) + 1
        costs = np.minimum(matched, skipped)
        costs = np.minimum(np.minimum.accumulate(costs - steps) + steps, big)
        if costs.min() > budget:
            return int(costs.min())
    return int(costs.min())


def benchmark_parts(benchmark: DataFrame, pass_bytes: int) -> list[DataFrame]:
    """The items of ``benchmark``, dealt so that a part has about ``pass_bytes`` of text."""
    texts = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select("item_id", "text").distinct()
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // pass_bytes + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    return [texts.where(part == n) for n in range(parts)]


def leaks_in(text: Column, items: DataFrame, edit_share: float) -> Column:
    """The ``items`` (``item_id``, ``text``) that ``text`` contains, each with its number of edits."""
    index = LeakIndex.of([(r[0], r[1].encode()) for r in items.collect()], edit_share)

    @F.arrow_udf(LEAK)
    def search(texts: pa.Array) -> pa.Array:
        found = [[{"item_id": i, "edits": e} for i, e in index.leaks(t.as_py())] for t in texts.cast(pa.binary())]
        return pa.array(found, pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())])))

    return search(F.coalesce(text, F.lit("")))


def _written(result: DataFrame) -> DataFrame:
    """``result`` from the checkpoint folder, where it no longer needs the index it was found with."""
    checkpoint_root(result.sparkSession)
    return result.checkpoint()


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE,
               pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``doc_id``, ``item_id`` and ``edits`` for every benchmark item that a document contains.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  An item is contained if at most ``edit_share`` of its bytes must
    be changed, put in or left out to find it as a stretch of the document,
    letter case (A-Z) and the kind and number of blanks aside.  Regions are
    found by counting shared runs of ``GRAM`` bytes on neighbouring diagonals,
    and verified by banded alignment.  An ``edit_share`` of ``EDIT_SHARE_LIMIT``
    or more is refused, as a leak could then share no run with its item.

    Whole texts are searched.  Items shorter than two runs are only found
    unedited and as whole words.  Null and blank items are left out; null texts contain
    nothing; repeated documents and items with several ids each give their
    rows.  The benchmark is sent to all tasks in parts of bounded size, with
    one pass over the documents for each part.  Only one part is in memory at a
    time: the results of all passes but the last are written to the checkpoint
    folder.
    """
    def search(items: DataFrame) -> DataFrame:
        found = docs.select("doc_id", F.explode(leaks_in(F.col("text"), items, edit_share)).alias("leak"))
        return found.select("doc_id", "leak.item_id", "leak.edits")

    *earlier, last = benchmark_parts(benchmark, pass_bytes)
    found = [_written(search(items)) for items in earlier]
    return reduce(DataFrame.unionByName, [*found, search(last)])


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE,
                           pass_bytes: int = PASS_BYTES, shortest: int = GRAM) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item (see :func:`find_leaks`), with all their columns.

    Items of fewer than ``shortest`` bytes drop nothing: a number or a single
    name is in clean texts too.

    No text is shuffled.  If the benchmark takes several passes, each but the
    last writes the rows it keeps to the checkpoint folder.
    """
    def search(docs: DataFrame, items: DataFrame) -> DataFrame:
        return docs.where(F.size(leaks_in(F.col("text"), items, edit_share)) == 0)

    telling = benchmark.where(F.octet_length(F.trim("text")) >= shortest)
    *earlier, last = benchmark_parts(telling, pass_bytes)
    for items in earlier:
        docs = _written(search(docs, items))
    return search(docs, last)
