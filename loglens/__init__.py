"""loglens: batch and streaming analysis of firewall and web-server logs on Spark.

Raw log lines become validated, typed records; the records feed counts,
rankings, quality reports, graph and time-series analyses, and are written to
JSON, Parquet, text or a JDBC database.  Every operator is a DataFrame function
built from Spark's own expressions.
"""

__version__ = "0.1.0"
