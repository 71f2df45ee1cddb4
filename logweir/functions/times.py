"""Timestamp arithmetic. Buckets are in UTC, aligned to the epoch and identified by their start time."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.functions import ColumnOrName, as_column
from logweir.functions.numbers import floor_div

SECOND = 1
MINUTE = 60
HOUR = 3_600
DAY = 86_400

# Event timestamp formats used by producers.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_DATETIME_PATTERN = rf"{_DATE_PATTERN}[T ]{_TIME_PATTERN}(?:\.\d{{1,9}})?"
_TIMEZONE_PATTERN = r"(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))"
_US_DATETIME_PATTERN = rf"(\d\d)/(\d\d)/((?!0000)\d{{4}}) ({_TIME_PATTERN})"


def as_utc(dt: datetime) -> datetime:
    """Convert `dt` to UTC. A naive datetime is assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime | None = None) -> Column:
    """Return a timestamp literal for `dt`, defaulting to the current time.

    The time is fixed when the plan is built, so every action and every retried task sees the same value.
    """
    return F.lit(as_utc(dt or datetime.now(UTC)))


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the millisecond boundaries crossed: 00.9999 to 01.0001 gives 1, whereas `timestampdiff` gives 0."""
    return F.unix_millis(end) - F.unix_millis(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the second boundaries crossed between `start` and `end`."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def add_seconds(timestamp: ColumnOrName, seconds: Column | int) -> Column:
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("long") * 1_000_000
    )


def bucket_start(timestamp: ColumnOrName, bucket_seconds: float) -> Column:
    """Round `timestamp` down to the start of its bucket."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(round(bucket_seconds * 1_000_000)))
    )


def bucket_number(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the bucket containing `timestamp`, counted from the epoch."""
    return floor_div(F.unix_seconds(timestamp), bucket_seconds)


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(bucket_number(timestamp, DAY).cast("int"))


def is_on_date(timestamp: ColumnOrName, day: date) -> Column:
    """Check `utc_date(timestamp) == day` using a range predicate that can be pushed down to Parquet."""
    midnight = datetime(day.year, day.month, day.day)
    return (as_column(timestamp) >= timestamp_literal(midnight)) & (
        as_column(timestamp) < timestamp_literal(midnight + timedelta(days=1))
    )


def parse_time(text: ColumnOrName) -> Column:
    """Parse ISO 8601 or `MM/DD/YYYY hh:mm:ss`, assuming UTC if no time zone is given; null for any other format.

    The format is validated first because Spark's cast would also accept a bare year or a padded string.
    """
    text = as_column(text)

    def matches_format(pattern: str) -> Column:
        return text.rlike(rf"\A{pattern}\z")

    text_with_tz = (
        F.when(matches_format(_DATETIME_PATTERN + _TIMEZONE_PATTERN), text)
        .when(matches_format(_DATETIME_PATTERN), F.concat(text, F.lit("Z")))
        .when(matches_format(_DATE_PATTERN), F.concat(text, F.lit("T00:00:00Z")))
        .when(
            matches_format(_US_DATETIME_PATTERN),
            F.regexp_replace(text, _US_DATETIME_PATTERN, "$3-$1-$2T$4Z"),
        )
    )
    return text_with_tz.try_cast("timestamp_ltz")
