"""Parsing and arithmetic for timezone-naive timestamps.

Log timestamps have no time zone. Spark's `date_trunc`, `date_format` and `unix_timestamp` would convert them
through the session time zone, which shifts values that fall in a DST gap, so none of them is used here.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    collect_set,
    concat,
    concat_ws,
    expr,
    find_in_set,
    flatten,
    floor,
    lit,
    lower,
    sequence,
    substring,
    when,
)

from vigilog.functions.text import as_column

MINUTE, HOUR, DAY = 60, 3600, 86400

_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_ISO_SECONDS = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (as_column(end) - as_column(start)).cast("long")


def epoch_seconds(timestamp: Column | str) -> Column:
    return seconds_between(expr(_EPOCH), timestamp)


def from_epoch_seconds(seconds: Column | str) -> Column:
    return expr(_EPOCH) + as_column(seconds).cast("interval second")


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of width `bucket_seconds` that contains the timestamp."""
    return floor(epoch_seconds(timestamp) / bucket_seconds)


def time_bucket_start(bucket: Column | str, bucket_seconds: int) -> Column:
    return from_epoch_seconds(as_column(bucket) * bucket_seconds)


def format_hour_bucket(hour_bucket: Column | str) -> Column:
    """Format an hourly bucket index as `yyyy-MM-dd HH:00:00`."""
    return time_bucket_start(hour_bucket, HOUR).cast("string")


def event_date(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")


def collect_days_within(timestamp: Column | str, seconds: int = 0) -> Column:
    """Aggregate timestamps into an array of the distinct epoch days within `seconds` of any of them."""
    first_day, last_day = (
        floor((epoch_seconds(timestamp) + offset) / DAY)
        for offset in (-seconds, seconds)
    )
    return array_distinct(flatten(collect_set(sequence(first_day, last_day))))


def parse_timestamp_parts(
    year: Column, month_name: Column, day: Column, time_of_day: Column
) -> Column:
    """Build a timestamp from `yyyy`, `Mon`, `d[d]` and `H[H]:m[m]:s[s]` strings, or null if it is invalid."""
    month = find_in_set(lower(month_name), lit(_MONTHS))
    timestamp_str = concat(concat_ws("-", year, month, day), lit(" "), time_of_day)
    return when(year != "0000", timestamp_str.try_cast("timestamp_ntz"))


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse a leading `yyyy-MM-dd HH:mm:ss`, dropping any fractional seconds or offset. Return null if invalid."""
    text = as_column(text)
    return when(
        text.rlike(_ISO_SECONDS), substring(text, 1, 19).try_cast("timestamp_ntz")
    )


def offset_minutes(offset: Column) -> Column:
    """Convert an offset such as `+0545`, `-07:00` or `Z` to minutes ahead of UTC."""
    minutes = substring(offset, 2, 2).try_cast("int") * 60 + substring(
        offset, -2, 2
    ).try_cast("int")
    return (
        when(offset == "Z", 0).when(offset.startswith("-"), -minutes).otherwise(minutes)
    )
