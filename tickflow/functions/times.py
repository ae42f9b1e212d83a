"""UTC time arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Date, T, time with seconds, up to six fractional digits, and a UTC offset.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"
)


def duration_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_micros(ts: datetime) -> int:
    """Convert a timezone-aware datetime to microseconds since the epoch."""
    return duration_micros(ts - datetime.fromtimestamp(0, UTC))


def floor_multiple(number: Column, step: int) -> Column:
    """Round an integer down to a multiple of `step`."""
    return number - F.pmod(number, F.lit(step))


def floor_to(ts: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned bucket."""
    return F.timestamp_micros(
        floor_multiple(F.unix_micros(ts), duration_micros(interval))
    )


def ceil_to(ts: Column | str, interval: timedelta) -> Column:
    """Return the first bucket boundary at or after `ts`."""
    return F.timestamp_micros(
        -floor_multiple(-F.unix_micros(ts), duration_micros(interval))
    )


def event_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts) / DAY.total_seconds()).cast("int")
    )


def format_utc_hour(ts: Column | str) -> Column:
    """Format a timestamp's UTC hour as `2025-01-31T08`."""
    hour = F.pmod(F.floor(F.unix_seconds(ts) / HOUR.total_seconds()), F.lit(24))
    return F.concat(event_date(ts).cast("string"), F.lit("T"), F.lpad(hour, 2, "0"))


def seconds_between(end: Column | str, start: Column | str) -> Column:
    """Return `end - start` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / duration_micros(SECOND)


def whole_seconds_between(end: Column | str, start: Column | str) -> Column:
    """Return `end - start` after truncating both to whole seconds: 0.9 s to 1.1 s gives 1."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp; null if invalid. A plain cast accepts a bare year or date."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def format_iso_utc(ts: Column | str) -> Column:
    """Format a timestamp as `2025-01-31T08:05:09.250000+00:00`, omitting a zero fraction."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc_ntz = epoch + F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(ts)
    fraction = F.pmod(F.unix_micros(ts), F.lit(duration_micros(SECOND)))
    return F.concat(
        F.translate(F.substring(utc_ntz.cast("string"), 1, 19), " ", "T"),
        F.when(fraction == 0, "").otherwise(
            F.concat(F.lit("."), F.lpad(fraction, 6, "0"))
        ),
        F.lit("+00:00"),
    )
