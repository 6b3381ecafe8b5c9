"""Time expressions that treat simulation time as Unix epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two timestamp formats used in result messages.
_UTC_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_EPOCH_MILLIS_PATTERN = r"^-?\d+\z"


def floor_to(seconds: Column, size_s: int | Column) -> Column:
    """Round a time down to the start of its epoch-aligned interval. Return null on BIGINT overflow."""
    return F.try_multiply(F.floor(seconds / size_s), F.lit(size_s))


def utc_text(whole_seconds: Column) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (epoch + whole_seconds.cast("interval second")).cast("string")


def parse_instant(text: Column) -> Column:
    """Parse a UTC timestamp or an integer millisecond string into epoch milliseconds. Return null for other input."""
    return F.when(text.rlike(_EPOCH_MILLIS_PATTERN), text.try_cast("bigint")).when(
        text.rlike(_UTC_TIMESTAMP_PATTERN),
        F.unix_millis(F.concat(text, F.lit("Z")).try_cast("timestamp")),
    )
