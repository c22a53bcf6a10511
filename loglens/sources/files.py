"""File sinks: JSON lines, Parquet and plain text, plus day-partitioned output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FORMATS = ("json", "parquet", "text")


def write_records(df: DataFrame, path: str, format: str = "json", mode: str = "errorifexists") -> None:
    """Write ``df`` to the folder ``path``.

    The default mode fails when the folder already exists.  ``text`` needs a
    single string column (see the compact-line operators).
    """
    if format not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, not {format!r}")
    if format == "text" and len(df.columns) != 1:
        raise ValueError("text output takes exactly one string column")
    df.write.mode(mode).format(format).save(path)


def read_records(spark: SparkSession, path: str, schema: T.StructType, format: str = "json") -> DataFrame:
    """Read records written by :func:`write_records` back with their schema."""
    return spark.read.schema(schema).format(format).load(path)


def write_partitioned_by_day(df: DataFrame, path: str, day_col: str = "day") -> None:
    """Write Parquet partitioned by ``day_col``, replacing only the days present in ``df``.

    Days of earlier runs that this run has no rows for stay as they were.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_col)
        .parquet(path)
    )
