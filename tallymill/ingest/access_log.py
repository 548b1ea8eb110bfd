"""Parsing and aggregation of web server logs in the combined log format."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    lit,
    nullif,
    regexp_replace,
    split,
    try_sum,
    when,
    zeroifnull,
)

from tallymill.functions.generators import eval_once
from tallymill.functions.text import empty_to_null

# Matches the start of a line: IP address, identity, user, [time], "request", status, bytes, "referrer", "user agent".
COMBINED_LOG_PATTERN = r'([\d.]+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(.+?)" (\d{3}) ([\d\-]+) "([^"]+)" "([^"]+)"'
ANONYMOUS_USER = "-"


def parse_access_log(lines_df: DataFrame) -> DataFrame:
    """Replace ``line`` with the parsed ``ip``, ``user_name``, ``request``, ``status`` and ``bytes_sent``.

    All five are null for malformed lines. ``bytes_sent`` is also null if it is not a 64-bit integer.
    """
    # Extract all five fields in one regex match. Only the request can contain spaces, so it goes last.
    joined_fields = regexp_replace(
        "line", rf"(?d)\A(?:{COMBINED_LOG_PATTERN})?(?s:.*)", "$1 $3 $6 $7 $5"
    )
    ip, user_name, status, bytes_sent, request = (
        empty_to_null(col("fields")[i]) for i in range(5)
    )
    return lines_df.withColumn(
        "fields", eval_once(split(joined_fields, " ", 5))
    ).select(
        *lines_df.drop("line").columns,
        ip.alias("ip"),
        user_name.alias("user_name"),
        request.alias("request"),
        status.try_cast("int").alias("status"),
        nullif(bytes_sent, lit("-")).try_cast("bigint").alias("bytes_sent"),
    )


def aggregate_requests(requests_df: DataFrame) -> DataFrame:
    """Aggregate ``hits`` and ``total_bytes`` by IP address, user and request.

    Anonymous requests and unparsed lines share one group with all-null keys, so that every line is counted.
    """
    is_authenticated = col("user_name") != ANONYMOUS_USER
    group_keys = [
        when(is_authenticated, col(name)).alias(name)
        for name in ("ip", "user_name", "request")
    ]
    return requests_df.groupBy(*group_keys).agg(
        count("*").alias("hits"), try_sum(zeroifnull("bytes_sent")).alias("total_bytes")
    )
