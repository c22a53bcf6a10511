"""Cutting a corpus into shards of nearly equal size without splitting groups of equal texts."""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

# Groups are ordered by a hash of this many bits, looked at CELL_BITS at a time.
KEY_BITS = 60
CELL_BITS = 12
SLOT_BUCKETS = 1024


@dataclass(frozen=True)
class Cell:
    """Neighbouring groups: keys from ``start`` up to the next cell, their bytes, and the largest group."""

    start: int
    bits: int
    size: int
    largest: int
    groups: int


def group_key() -> Column:
    """The place of a text's group in the order of groups; equal texts share it."""
    return F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 64 - KEY_BITS)


def text_size() -> Column:
    """UTF-8 bytes of the text plus one, so that empty documents count too."""
    return (F.octet_length(F.coalesce("text", F.lit(""))) + F.lit(1)).cast("long")


def _cuts(ends: list[int], capacity: int, shards: int) -> list[int] | None:
    """Fill shards one after the other up to ``capacity``; where each ends, or None if the last leaves a rest."""
    cuts, filled = [], 0
    for _ in range(shards):
        place = bisect_right(ends, filled + capacity) - 1
        filled = ends[place]
        cuts.append(place)
    return cuts if filled == ends[-1] else None


def _smallest_capacity(ends: list[int], least: int, shards: int) -> int:
    low, high = least, ends[-1]
    while low < high:
        middle = (low + high) // 2
        if _cuts(ends, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    return high


def _undecided(cells: list[Cell], ends: list[int], least: int, most: int, shards: int) -> list[Cell]:
    """Cells of several groups in which a cut may fall for some capacity between ``least`` and ``most``."""
    found, early, late = {}, 0, 0
    for _ in range(shards - 1):
        early = ends[bisect_right(ends, early + least) - 1]
        late = min(ends[-1], late + most)
        first = bisect_right(ends, early) - 1
        for place in range(first, len(cells)):
            if ends[place] >= late:
                break
            if cells[place].groups > 1:
                found[place] = cells[place]
    return list(found.values())


def shard_bounds(groups: DataFrame, shards: int) -> list[int]:
    """The first key of every shard but the first, for the smallest possible largest shard (see :func:`smallest_shards`)."""
    return smallest_shards(groups, shards)[0]


def smallest_shards(groups: DataFrame, shards: int) -> tuple[list[int], int]:
    """The first key of every shard but the first, and the smallest possible size of the largest shard.

    ``groups`` has a row for each atomic group: ``key`` (its place in the
    order) and ``size``.  The smallest feasible capacity is found by binary
    search, checking each candidate by filling shards greedily.  The search
    runs over summaries: sums of neighbouring groups, at most
    ``2 ** CELL_BITS`` of them at first.  Only the few cells in which a cut may
    fall are looked at more closely, until they are single groups; so the
    result is exact and what reaches the driver does not grow with the corpus.
    """
    def summaries(rows: DataFrame, bits: int) -> list[Cell]:
        cell = F.shiftright("key", KEY_BITS - bits)
        found = rows.groupBy(cell.alias("cell")).agg(F.sum("size"), F.max("size"), F.count(F.lit(1))).collect()
        return [Cell(r[0] << (KEY_BITS - bits), bits, r[1], r[2], r[3]) for r in found]

    cells = sorted(summaries(groups, CELL_BITS), key=lambda c: c.start)
    while cells:
        ends = [0]
        for cell in cells:
            ends.append(ends[-1] + cell.size)
        least = max(max(c.largest for c in cells), -(-ends[-1] // shards))
        capacity = _smallest_capacity(ends, least, shards)
        open_cells = _undecided(cells, ends, least, capacity, shards)
        if not open_cells:
            cuts = _cuts(ends, capacity, shards)
            return [cells[place].start if place < len(cells) else 1 << KEY_BITS for place in cuts[:-1]], capacity
        for bits in {c.bits for c in open_cells}:
            places = [c.start >> (KEY_BITS - bits) for c in open_cells if c.bits == bits]
            inside = groups.where(F.shiftright("key", KEY_BITS - bits).isin(places))
            cells = [c for c in cells if c not in open_cells or c.bits != bits] + summaries(inside, bits + CELL_BITS)
        cells.sort(key=lambda c: c.start)
    return [], 0


def balanced_shards(groups: DataFrame, shards: int) -> tuple[list[int], list[int]]:
    """Groups that get a shard of their own, by key, and the bounds of the other shards.

    Where a single group is as large as the largest shard must be, all others
    could be packed up to its size and leave shards empty.  It is taken out, and
    the rest is cut again into the shards that are left.
    """
    alone: list[int] = []
    while True:
        bounds, capacity = smallest_shards(groups, shards - len(alone))
        if len(alone) == shards - 1 or not capacity:
            return alone, bounds
        full = groups.where(F.col("size") == capacity).agg(F.min("key")).first()[0]
        if full is None:
            return alone, bounds
        alone.append(full)
        groups = groups.where(F.col("key") != full)


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``docs`` with the columns ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Equal texts go to one shard.  Groups of equal texts are ordered by a hash
    and cut into ``shards`` runs whose largest has as few bytes as possible; a
    group that fills a shard gets one of its own (see :func:`balanced_shards`).  ``slot`` numbers the rows of a shard from 0 without gaps.

    Null texts count as empty.  Repeated rows each get a slot.  Columns of
    ``docs`` with the names of the new ones are replaced.  An empty table gives
    an empty result.
    """
    checkpoint_root(docs.sparkSession)
    key, size = group_key(), text_size()
    groups = docs.select(key.alias("key"), size.alias("size")).groupBy("key").agg(F.sum("size").alias("size"))
    alone, bounds = balanced_shards(groups.checkpoint(), shards)
    shard = F.lit(0)
    for bound in bounds:
        shard = shard + (key >= F.lit(bound)).cast("int")
    for place, full in enumerate(alone, shards - len(alone)):
        shard = F.when(key == F.lit(full), F.lit(place)).otherwise(shard)

    # Slots: rows are numbered inside small buckets, and each bucket starts where the ones before it end.
    spread = F.pmod(F.xxhash64(F.lit("slot"), "doc_id"), F.lit(SLOT_BUCKETS))
    counts = docs.groupBy(shard.alias("_shard"), spread.alias("_bucket")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("_shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_shard", "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    new = {"size": size, "text_crc32": F.crc32(F.coalesce("text", F.lit("")).cast("binary")),
           "_shard": shard, "_bucket": spread}
    inside = Window.partitionBy("_shard", "_bucket").orderBy("doc_id", "text_crc32", "size")
    return (
        docs.withColumns(new)
        .withColumn("_place", F.row_number().over(inside) - 1)
        .join(F.broadcast(starts), ["_shard", "_bucket"])  # at most shards * SLOT_BUCKETS rows
        .withColumns({"shard": F.col("_shard"), "slot": (F.col("_start") + F.col("_place")).cast("long")})
        .drop("_shard", "_bucket", "_place", "_start")
    )
