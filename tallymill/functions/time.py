"""Date and time arithmetic that does not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    lit,
    lpad,
    month,
    pmod,
    substring_index,
    timestamp_add,
    unix_micros,
)

SECONDS_PER_DAY = 86_400
EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), expr(EPOCH))


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to epoch seconds, rounding down."""
    return floor((timestamp - expr(EPOCH)).cast("decimal(18, 6)")).cast("bigint")


def from_epoch_seconds(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz``."""
    return timestamp_add("SECOND", epoch_seconds, expr(EPOCH))


def floor_to_interval(timestamp: Column, interval_seconds: int) -> Column:
    """Round a ``timestamp_ntz`` down to the start of its epoch-aligned interval."""
    epoch_seconds = to_epoch_seconds(timestamp)
    return from_epoch_seconds(
        epoch_seconds - pmod(epoch_seconds, lit(interval_seconds))
    )


def format_timestamp(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` as 'yyyy-MM-dd HH:mm:ss'. ``date_format`` would shift times in a DST gap."""
    return substring_index(timestamp.cast("string"), ".", 1)


def format_month_day(epoch_seconds: Column) -> Column:
    """Format epoch seconds as 'MMdd' in UTC."""
    utc_date = date_from_unix_date(floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))
    return lpad((month(utc_date) * 100 + dayofmonth(utc_date)).cast("string"), 4, "0")
