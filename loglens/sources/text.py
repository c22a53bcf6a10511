"""Reading raw log text and landed line tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Schema of a landed line table: one row per line of a collected log file.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)


def _as_list(paths: str | Iterable[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_log_lines(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """One row per line of the text files at ``paths``.

    Paths may be files, directories or globs, local or on a cluster file
    system; gzip and other Hadoop codecs are decoded by extension.  Lines end
    at \\n, \\r or \\r\\n.  Files whose names start with '_' or '.' are skipped,
    and a path that matches nothing fails with PATH_NOT_FOUND.  Columns:
    ``source_file`` (the file a line came from) and ``value`` (the line).
    """
    return spark.read.text(_as_list(paths)).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("value")
    )


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet table ``name`` under ``folder`` as a stream of landed files.

    A table stored as a directory streams its part files as they land; a table
    stored as one file streams that file from its parent folder.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_single_file(spark, path):
        parent, base = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", base).parquet(parent or "/")
    return reader.parquet(path)


def stream_landed_files(spark: SparkSession, path: str, schema: T.StructType = LINES_SCHEMA,
                        file_format: str = "parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files that land under the folder ``path``.

    ``file_format`` is ``parquet`` for landed line tables or ``text`` for raw
    log files (then ``source_file`` is taken from the file path).
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_format == "text":
        return reader.text(path).select(
            F.col("_metadata.file_path").alias("source_file"), F.col("value")
        )
    return reader.schema(schema).format(file_format).load(path)


def _is_single_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


__all__ = [
    "LINES_SCHEMA",
    "read_log_lines",
    "read_table",
    "stream_landed_files",
    "stream_table",
    "table_path",
]
