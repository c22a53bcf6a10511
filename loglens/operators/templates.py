"""Message formats of log lines, learned from the lines: what all lines of a format share, and where they vary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .joins import join_small

VARIES = "<*>"
# The word that names the kind of a message, up to its colon.
TAG = "(%%[^ :]*):"
KEYS = r"([^;=( ]+)\([0-9]*\)="
# The first word with any spaces before it, a value behind key(digits), whatever it holds, another word, or one of
# the characters between words.
TOKENS = r"^ +[^ =;]*|(?<=\))=[^;]*|[^ =;]+|[ =;]"


def _common_start(a: Column, b: Column) -> Column:
    """What two texts share at their start, as far as whole words go that hold a letter."""
    size = F.array_max(F.filter(F.sequence(F.lit(0), F.least(F.length(a), F.length(b))),
                                lambda n: F.substr(a, F.lit(1), n) == F.substr(b, F.lit(1), n)))
    return F.regexp_extract(F.substr(a, F.lit(1), size), r"(?s)^(.*\p{L}.*[^\p{L}\p{N}_]|=)", 1)


def line_templates(lines: DataFrame) -> DataFrame:
    """``lines`` with ``template``, the pattern behind their ``value``.

    Lines are of one format if they have the same tag, the same keys and as many
    words.  What all of them share stays in the template and every other word
    becomes ``<*>``, but for the parts at its start and end that never change.  With
    texts in place of each ``<*>`` a template gives all of its lines.

    Only the smallest and the largest word in each place are gathered, since what
    these two share at their start all words between them share too; the same
    holds for the ends of words when they are read backwards.
    """
    value = F.col("value")
    tokens = F.regexp_extract_all(value, F.lit(TOKENS), F.lit(0))
    shape = F.struct(F.regexp_extract(value, TAG, 1).alias("tag"), F.size(tokens).alias("words"),
                     F.array_join(F.regexp_extract_all(value, F.lit(KEYS), F.lit(1)), ";").alias("keys"))
    shaped = lines.withColumn("_shape", shape)
    words = shaped.select("_shape", F.posexplode(tokens).alias("place", "word"))
    back = F.reverse("word")
    places = words.groupBy("_shape", "place").agg(
        F.min("word").alias("low"), F.max("word").alias("high"), F.min(back).alias("low_back"),
        F.max(back).alias("high_back"), F.min(F.length("word")).alias("shortest"))
    start = _common_start(F.col("low"), F.col("high"))
    end = F.reverse(_common_start(F.col("low_back"), F.col("high_back")))
    places = places.select("_shape", "place", "low", "high", "shortest", start.alias("start"), end.alias("end"))
    end = F.when(F.length("start") + F.length("end") <= F.col("shortest"), F.col("end")).otherwise("")
    word = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(F.concat("start", F.lit(VARIES), end))
    templates = places.groupBy("_shape").agg(F.sort_array(F.collect_list(F.struct("place", word.alias("word")))).alias("words"))
    templates = templates.select("_shape", F.array_join("words.word", "").alias("template"))
    # A line without any character is its own template.
    return join_small(shaped, templates, "_shape", "left").withColumn("template", F.coalesce("template", F.lit(""))).drop("_shape")


def template_counts(templated: DataFrame) -> DataFrame:
    """Each template with its number of lines."""
    return templated.groupBy("template").agg(F.count(F.lit(1)).alias("lines"))
