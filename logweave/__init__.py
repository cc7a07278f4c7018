"""logweave: log ETL and event metrics on Spark.

Flattens JSON app logs by a field list, loads Apache and nginx access logs,
and computes batch and streaming event metrics with DataFrame, SQL and
Structured Streaming built-ins. See README.md.
"""

__version__ = "0.1.0"
