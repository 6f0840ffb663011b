"""Reading event times and taking them apart in UTC, whatever the session's time zone is."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

# Shapes of a readable time. The cast that follows checks the calendar and the clock ranges.
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,9})?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"

_NULL_TIME_SORT_KEY = 2**63 - 1


def parse_time(text: Column | str) -> Column:
    """The instant named by ``YYYY-MM-DD HH:MM:SS`` text, or null if it cannot be read.

    A ``T`` may stand for the space, and a fraction and a zone may follow; no zone means UTC.
    A plain cast is too lenient here: it would also read a bare year or a bare time of day.
    """
    trimmed = F.trim(text)
    return (
        F.when(trimmed.rlike(_TIMESTAMP_PATTERN + r"\z"), F.concat(trimmed, F.lit("Z")))
        .when(trimmed.rlike(_TIMESTAMP_PATTERN + _TIMEZONE_PATTERN + r"\z"), trimmed)
        .try_cast(TimestampType())
    )


def event_timestamp(events: DataFrame) -> Column:
    """``event_time`` as an instant, whether the log holds text, instants or UTC wall clocks."""
    if isinstance(events.schema["event_time"].dataType, TimestampType):
        return F.col("event_time")
    return parse_time(F.expr("string(event_time)"))


def utc_date(instant: Column | str) -> Column:
    """The calendar date in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86_400))


def utc_hour(instant: Column | str) -> Column:
    """The hour of the day in UTC, 0 to 23."""
    return (F.pmod(F.unix_seconds(instant), 86_400) / 3_600).cast("int")


def utc_hour_start(instant: Column | str) -> Column:
    """The instant at which the UTC clock hour began."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(instant) / 3_600) * 3_600)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed seconds, fraction kept."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def time_sort_key(instant: Column | str) -> Column:
    """A number that sorts like the instant, with unknown times last."""
    return F.coalesce(F.unix_micros(instant), F.lit(_NULL_TIME_SORT_KEY))
