"""Access-log queries over a folder of tables.

Each function takes ``(spark, root)``, where ``root`` holds
``access_log_lines.parquet``. Rows that are equal in (file_name, line_no) are
copies of one line, so per-line outputs keep one row per that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.cookies import cookie_keys, cookie_values, identity_sql, last_pair_rows
from logweave.operators import access
from logweave.sources.tables import read_table

LINE_KEY = ["file_name", "line_no"]


def access_lines(spark: SparkSession, root: str, *extra: str) -> DataFrame:
    return read_table(spark, root, "access_log_lines").select(*extra, "line")


def parsed_lines(spark: SparkSession, root: str, types: tuple[str, ...] = ("apache", "nginx")) -> DataFrame:
    """Parsed access lines of ``types``, one row per (file_name, line_no)."""
    routed = access.routed_lines(access_lines(spark, root, *LINE_KEY), LINE_KEY, types)
    return access.parse_access(routed, LINE_KEY).dropDuplicates(LINE_KEY)


def access_apache(spark: SparkSession, root: str) -> DataFrame:
    """Apache lines parsed into their ten fields."""
    return parsed_lines(spark, root, ("apache",)).select(*LINE_KEY, *access.FIELDS)


def access_nginx(spark: SparkSession, root: str) -> DataFrame:
    """nginx lines parsed into their ten fields (timing in bytes, forwarded address in refer)."""
    return parsed_lines(spark, root, ("nginx",)).select(*LINE_KEY, *access.FIELDS)


def cookie_pairs(spark: SparkSession, root: str) -> DataFrame:
    """One row per parsed line and cookie key, with the value of the key's last pair."""
    return last_pair_rows(parsed_lines(spark, root).select(*LINE_KEY, "cookie"), LINE_KEY)


def cookie_identity(spark: SparkSession, root: str) -> DataFrame:
    """The six visitor identity columns of each parsed line."""
    lines = parsed_lines(spark, root).select(
        *LINE_KEY, cookie_keys("cookie").alias("_keys"), cookie_values("cookie").alias("_values")
    )
    return lines.selectExpr(*LINE_KEY, *identity_sql())


def access_type_routing(spark: SparkSession, root: str) -> DataFrame:
    """JSON lines per envelope type and the parser each type goes to ('dropped' otherwise)."""
    return access.type_routing(access_lines(spark, root))


def access_unparsed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Routed lines whose message is missing, not text, or off its layout."""
    out = access.unparsed(access_lines(spark, root, *LINE_KEY), LINE_KEY)
    return out.dropDuplicates(LINE_KEY).select(*LINE_KEY, "type", "message")


def access_etl_daily(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the unified 18-column access table, each file_date being one run."""
    return access.unified_rows(access_lines(spark, root, "file_date"))


def access_domain_daily_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Requests, distinct client addresses and distinct cookie users per date, source, domain."""
    rows = access_etl_daily(spark, root)
    return rows.groupBy("dt", "source", "domain").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("client_ip").alias("clients"),
        F.count_distinct(F.when(F.col("uid") != "-", F.col("uid"))).alias("users"),
    )


def access_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests per date, domain and HTTP status."""
    rows = access_etl_daily(spark, root)
    return rows.groupBy("dt", "domain", "status").agg(F.count(F.lit(1)).alias("requests"))


def top_paths(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested paths (request without its query string) per domain.

    Ties go to the smaller path in code-point order. Counting per
    (domain, path) first, then ranking, lets Spark cut each domain to its top
    ``k`` inside every task before the shuffle by domain (window group limit),
    so a domain with many paths does not move them all to one task.
    """
    path = F.substring_index(F.col("request"), "?", 1)
    counts = rows.select("domain", path.alias("path")).groupBy("domain", "path").agg(
        F.count(F.lit(1)).alias("requests")
    )
    w = Window.partitionBy("domain").orderBy(F.col("requests").desc(), F.col("path").asc())
    ranked = counts.select("domain", "path", "requests", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k)


def access_top_paths(spark: SparkSession, root: str) -> DataFrame:
    """The ten most requested paths per domain over all dates."""
    return top_paths(access_etl_daily(spark, root))


def access_hourly_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests, server errors (5xx) and client errors (4xx) per date, domain and hour.

    The hour is the first two characters of ``hourkey`` ('HH:mm:ss'); it shows
    the day's traffic shape and when errors spike.
    """
    rows = access_etl_daily(spark, root).select(
        "dt", "domain", F.substring("hourkey", 1, 2).alias("hour"), "status"
    )
    return rows.groupBy("dt", "domain", "hour").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("status").startswith("5"), 1)).alias("server_errors"),
        F.count(F.when(F.col("status").startswith("4"), 1)).alias("client_errors"),
    )
