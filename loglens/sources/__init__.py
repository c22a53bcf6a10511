"""Sources and sinks: log text, landed line tables, files and JDBC report tables."""

from .files import read_records, write_partitioned_by_day, write_records
from .text import LINES_SCHEMA, read_log_lines, read_table, stream_landed_files, stream_table, table_path

__all__ = [
    "LINES_SCHEMA",
    "read_log_lines",
    "read_records",
    "read_table",
    "stream_landed_files",
    "stream_table",
    "table_path",
    "write_partitioned_by_day",
    "write_records",
]
