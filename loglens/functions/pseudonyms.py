"""Pseudonyms for texts: a keyed one-way function built from Spark's own hashes."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BLOCK = 64
LEAST_KEY_BYTES = 16


def pseudonymiser(spark: SparkSession, key: bytes):
    """A function from a text column to its pseudonyms under ``key`` (HMAC-SHA-256 in hexadecimal).

    Equal texts get equal pseudonyms and different texts different ones; without
    the key none can be traced back, not even by trying out all addresses, so the
    key must be long and random.  It enters the plan as data, read by a
    subquery, and is written to no plan, log or output.
    """
    if len(key) < LEAST_KEY_BYTES:
        raise ValueError(f"the key needs at least {LEAST_KEY_BYTES} bytes")
    padded = (hashlib.sha256(key).digest() if len(key) > BLOCK else key).ljust(BLOCK, b"\0")
    pads = [bytearray(b ^ mask for b in padded) for mask in (0x36, 0x5C)]
    secret = spark.createDataFrame([tuple(pads)], "inner_pad binary, outer_pad binary")
    inner, outer = (secret.select(name).scalar() for name in ("inner_pad", "outer_pad"))

    def pseudonym(text: Column) -> Column:
        digest = F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))
        return F.sha2(F.concat(outer, digest), 256)

    return pseudonym
