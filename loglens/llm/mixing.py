"""Mixing sources to target weights by repeating or leaving out whole documents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import join_small
from ..session import checkpoint_root

# A Poisson variable is drawn as a sum of parts with at most this mean, each by inversion.
PART_MEAN = 16
# No uniform number with 53 bits reaches further than this into a part's distribution.
PART_MOST = 80


def poisson(mean: Column, *seed: Column) -> Column:
    """A Poisson-distributed count with the given mean, fixed by the ``seed`` columns.

    Inverts the distribution function at a uniform number made from a hash of
    the seed.  Means above ``PART_MEAN`` are split into equal parts with a
    uniform number each, since the sum of Poisson variables is one again.
    """
    parts = F.greatest(F.ceil(mean / PART_MEAN), F.lit(1)).cast("int")

    def part(number: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64(*seed, number), 11) / F.lit(float(2**53))
        share = mean / parts
        start = F.struct(F.lit(0).alias("count"), F.exp(-share).alias("term"), F.exp(-share).alias("below"))

        def step(state: Column, k: Column) -> Column:
            term = state["term"] * share / k
            return F.struct((state["count"] + (state["below"] <= uniform).cast("int")).alias("count"),
                            term.alias("term"), (state["below"] + term).alias("below"))

        return F.aggregate(F.sequence(F.lit(1), F.lit(PART_MOST)), start, step, lambda state: state["count"])

    return F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), lambda total, number: total + part(number))


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, smoothing: float = 0.5,
                 epochs: float = 1.0) -> DataFrame:
    """How often to repeat the documents of each source: ``source_key``, ``bytes`` and ``rate``.

    A source's size is the UTF-8 bytes of its texts, plus one a document.
    ``weights`` gives each source's share of the mixture (others get none);
    without it, shares are in proportion to ``size ** smoothing``, which lifts
    small sources.  The mixture is ``epochs`` times as large as ``docs``.
    """
    size = F.octet_length(F.coalesce("text", F.lit(""))) + F.lit(1)
    sizes = docs.groupBy(source_key().alias("source_key")).agg(F.sum(size).cast("double").alias("bytes"))
    if weights is None:
        weight = F.pow("bytes", F.lit(smoothing))
    else:
        given = [F.when(F.col("source_key") == "=" + name, F.lit(float(w))) for name, w in weights.items()]
        weight = F.coalesce(*given, F.lit(0.0))
    sizes = sizes.withColumn("weight", weight).checkpoint()
    total = sizes.agg(F.sum("bytes"), F.sum("weight")).first()
    share = F.col("weight") / F.lit(total[1] or 1.0)
    return sizes.select("source_key", "bytes", (share * F.lit(epochs * (total[0] or 0.0)) / F.col("bytes")).alias("rate"))


def source_key() -> Column:
    """The source as a text that is never null, so that documents without a source form one of their own."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, smoothing: float = 0.5,
                epochs: float = 1.0, seed: int = 1) -> DataFrame:
    """``docs`` with every row repeated so that sources reach their target shares, in random order.

    Each row is kept a Poisson-distributed number of times (possibly none),
    with its source's rate from :func:`source_rates` as the mean, so the
    expected bytes of each source are exact.  The count depends on ``doc_id``,
    the text and ``seed`` alone: a repeated run gives the same rows, and equal
    rows get equal counts.  Rows go to a random partition and are ordered at
    random within it.

    The result has the columns of ``docs``, which must include ``doc_id``,
    ``text`` and ``source``; null texts count as empty and null sources form a
    source of their own.
    """
    checkpoint_root(docs.sparkSession)
    rates = source_rates(docs, weights, smoothing, epochs).select(F.col("source_key").alias("_mix_key"),
                                                                  F.col("rate").alias("_mix_rate"))
    identity = F.xxhash64(F.lit(seed), "doc_id", "text")
    rows = join_small(docs.withColumns({"_mix_key": source_key(), "_mix_id": identity}), rates, "_mix_key")
    copies = rows.withColumn("_mix_n", poisson(F.col("_mix_rate"), F.col("_mix_id"))).where(F.col("_mix_n") > 0)
    copies = copies.withColumn("_mix_copy", F.explode(F.sequence(F.lit(1), F.col("_mix_n"))))
    place = F.xxhash64(F.lit("place"), "_mix_id", "_mix_copy")
    mixed = copies.withColumn("_mix_place", place).repartition("_mix_place").sortWithinPartitions("_mix_place")
    return mixed.select(*[F.col(f"`{name}`") for name in docs.columns])
