"""Timestamp and interval arithmetic.

All timestamps are UTC, stored as TIMESTAMP_NTZ. Several built-ins (``date_trunc``, ``timestampdiff``,
``lit(datetime)``) depend on the session or system time zone; these expressions do not, so results are
the same in every time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

EPOCH = datetime(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_POSITIVE_INTERVAL_OFFSET = timedelta(days=10_000_000)


def naive_utc(moment: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def instant(moment: datetime | Column) -> Column:
    """Convert a datetime to a UTC TIMESTAMP_NTZ literal. Columns are returned unchanged."""
    if isinstance(moment, Column):
        return moment
    return F.lit(naive_utc(moment).isoformat(sep=" ")).cast("timestamp_ntz")


def utc_column(df: DataFrame, col_name: str) -> Column:
    """Convert a date or timestamp column of ``df`` to TIMESTAMP_NTZ in UTC."""
    if isinstance(df.schema[col_name].dataType, TimestampType):
        return F.timestamp_add("MICROSECOND", F.unix_micros(col_name), instant(EPOCH))
    return F.col(col_name).cast("timestamp_ntz")


def elapsed(start: datetime | Column, end: datetime | Column) -> Column:
    """Return the interval from ``start`` to ``end``, which can be compared with a ``timedelta``."""
    return instant(end) - instant(start)


def interval_to_seconds(interval: Column) -> Column:
    """Floor an interval to seconds. Spark's cast truncates towards zero, so an offset first makes it positive."""
    return (interval + _POSITIVE_INTERVAL_OFFSET).cast("long") - int(
        _POSITIVE_INTERVAL_OFFSET.total_seconds()
    )


def interval_to_micros(interval: Column) -> Column:
    """Convert an interval to exact microseconds with integer arithmetic; a decimal cast is several times slower."""
    seconds = interval.cast("long")
    fraction = interval - seconds.cast("interval second")
    return seconds * MICROS_PER_SECOND + (fraction * MICROS_PER_SECOND).cast("long")


def epoch_seconds(moment: datetime | Column) -> Column | int:
    """Return seconds since the Unix epoch, rounded down."""
    if isinstance(moment, Column):
        return interval_to_seconds(elapsed(EPOCH, moment))
    return (naive_utc(moment) - EPOCH) // timedelta(seconds=1)


def whole_days_between(start: datetime | Column, end: datetime | Column) -> Column:
    """Count complete 24-hour days from ``start`` to ``end``, using full timestamp precision."""
    return F.floor(interval_to_seconds(elapsed(start, end)) / SECONDS_PER_DAY)


def days_since(moment: Column, as_of: datetime | Column) -> Column:
    """Return the age used by the features: complete 24-hour days, after truncating both timestamps to seconds.

    Calendar day boundaries are ignored. Timestamps after ``as_of`` have a negative age.
    """
    return F.floor((epoch_seconds(as_of) - epoch_seconds(moment)) / SECONDS_PER_DAY)


def in_time_range(moment: Column, start: datetime, end: datetime) -> Column:
    """Check whether ``start < moment <= end``."""
    return (moment > instant(start)) & (moment <= instant(end))


def month_start(moment: Column) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return F.trunc(moment.cast("date"), "month")


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(moment), moment.cast("date").cast("timestamp_ntz")
    )


def time_bucket(moment: Column, bucket_size: timedelta) -> Column:
    """Return the fixed-width bucket index. Timestamps in the same bucket are less than ``bucket_size`` apart."""
    return F.floor(epoch_seconds(moment) / int(bucket_size.total_seconds()))
