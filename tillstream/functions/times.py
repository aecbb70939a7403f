"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    timestamp_seconds,
    to_date,
    trunc,
    unix_micros,
    unix_seconds,
)

GRAINS = ("day", "week", "month", "quarter", "year")


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def time_bucket_index(ts: Column | str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size `duration` that contains `ts`."""
    return floor(unix_seconds(ts) / int(duration.total_seconds()))


def time_bucket_start(ts: Column | str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned bucket of size `duration` that contains `ts`."""
    return timestamp_seconds(
        time_bucket_index(ts, duration) * int(duration.total_seconds())
    )


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket_index(ts, timedelta(days=1)))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour (0-23) of a timestamp."""
    return pmod(time_bucket_index(ts, timedelta(hours=1)), 24)


def format_utc_time(ts: Column | str) -> Column:
    """The instant's time of day in UTC, like `07:05:09.000120`."""
    minute = pmod(time_bucket_index(ts, timedelta(minutes=1)), 60)
    second = pmod(unix_seconds(ts), 60)
    micros = pmod(unix_micros(ts), 1_000_000)
    hms = [lpad(part.cast("string"), 2, "0") for part in (utc_hour(ts), minute, second)]
    return concat(concat_ws(":", *hms), lit("."), lpad(micros.cast("string"), 6, "0"))


def period_start(day: Column | str, grain: str) -> Column:
    """Truncate a date to the start of its period at the given grain. Weeks start on Monday."""
    return to_date(day) if grain == "day" else trunc(day, grain)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from `start` to `end`, truncated toward zero."""
    return call_function("div", micros_between(start, end), lit(1_000_000))
