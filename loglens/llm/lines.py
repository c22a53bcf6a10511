"""Removing boilerplate lines: lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import HOT_KEY_ROWS, skew_aware_join
from ..session import checkpoint_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """The line without blanks at its ends and with A-Z in lower case; other letters keep their case."""
    bare = F.btrim(line, F.lit(BLANKS))
    plain = F.octet_length(bare) == F.char_length(bare)  # lower() is the faster way where it changes A-Z alone
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def drop_repeated_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1,
                        hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """``doc_id``, cleaned ``text``, ``n_lines`` and ``n_dropped`` of every row of ``docs`` (``doc_id``, ``text``).

    Lines end at ``\\n``.  A line whose key (see :func:`line_key`) has at least
    ``min_chars`` characters and occurs in at least ``min_documents`` documents
    is dropped from all documents, wherever it stands and however often; the
    others stay in order, joined by ``\\n``.  Lines are compared by a 64-bit
    hash of their key.

    A null text counts as an empty one, which has one empty line.  Repeated
    rows count as one document and each stay in the result; rows without a
    ``doc_id`` count as one document together.  Other columns are ignored.

    Only hashes are shuffled to find the lines; each text is shuffled once, to
    meet the positions of its dropped lines.
    """
    checkpoint_root(docs.sparkSession)
    body = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", body.alias("text"), F.xxhash64(body).alias("text_hash"))
    key = line_key(F.col("line"))
    lines = (
        texts.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n", -1)).alias("position", "line"))
        .select("doc_id", "text_hash", "position", key.alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("doc_id", "text_hash", "position", F.xxhash64("key").alias("line_hash"))
    ).checkpoint()
    shared = (
        lines.select("line_hash", "doc_id").distinct()
        .groupBy("line_hash").agg(F.count(F.lit(1)).alias("documents"))
        .where(F.col("documents") >= min_documents)
    ).checkpoint()
    hot = shared.where(F.col("documents") > hot_rows).select(F.col("line_hash").alias("_hot"))
    dropped = (
        skew_aware_join(lines, shared.select("line_hash"), "line_hash", "line_hash", hot=hot)
        .groupBy(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"))
        .agg(F.collect_set("position").alias("dropped"))
    )
    found = texts.join(dropped, texts["doc_id"].eqNullSafe(dropped["_doc"]) & (texts["text_hash"] == dropped["_hash"]),
                       "left")
    # A generator's row is computed once; as plain columns the lines would be split anew for each one that stays.
    split = F.inline(F.array(F.struct(F.split("text", "\n", -1).alias("lines"))))
    found = found.select("doc_id", "text", "dropped", split)
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    kept = F.transform(places, lambda place: F.get("lines", place))
    return found.select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
