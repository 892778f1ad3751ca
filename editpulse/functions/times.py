"""Time arithmetic on epoch seconds, which no session time zone or clock change can disturb."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Live counts cover five minutes, advance by one, and wait 30 seconds for late records.
WINDOW_SECONDS = 5 * MINUTE
SLIDE_SECONDS = MINUTE
LATENESS_SECONDS = 30

# Event times above this are in a wrong unit, and those below 1 are stand-ins for "unknown".
LATEST_EVENT_SECOND = 4_000_000_000


def has_event_time() -> Column:
    """Whether the record's `timestamp` is a plausible time in epoch seconds."""
    return F.col("timestamp").between(1, LATEST_EVENT_SECOND)


def event_time() -> Column:
    """The instant of the record's `timestamp`, or null where that is not plausible."""
    return F.when(has_event_time(), F.timestamp_seconds("timestamp"))


def event_time_in_range(start: int, end: int) -> Column:
    """Whether the record's `timestamp` lies in [start, end)."""
    return (F.col("timestamp") >= start) & (F.col("timestamp") < end)


def timestamp_literal(seconds: int) -> Column:
    """A constant timestamp."""
    return F.timestamp_seconds(F.lit(seconds))


def date_to_epoch_seconds(day: date) -> int:
    """The epoch second at which a UTC date begins."""
    return (day - date(1970, 1, 1)).days * DAY


def epoch_seconds_to_date(second: int) -> date:
    """The UTC date that holds an epoch second."""
    return date(1970, 1, 1) + timedelta(days=second // DAY)


def floor_to(seconds: Column | str, step: int) -> Column:
    """The greatest multiple of `step` that is not above `seconds`."""
    seconds = F.col(seconds) if isinstance(seconds, str) else seconds
    return seconds - F.pmod(seconds, F.lit(step))


def utc_date(seconds: Column | str) -> Column:
    """The UTC calendar date of a time in epoch seconds."""
    return F.date_from_unix_date((floor_to(seconds, DAY) / DAY).cast("int"))


def utc_hour_of_day(seconds: Column | str) -> Column:
    """The UTC hour, 0 to 23, of a time in epoch seconds."""
    return (F.pmod(seconds, F.lit(DAY)) / HOUR).cast("int")


def event_date() -> Column:
    """The UTC date of the record's `timestamp`, or null where that is not plausible."""
    return F.when(has_event_time(), utc_date("timestamp"))


def arrival_second() -> Column:
    """The whole epoch second in which the record reached the stream."""
    return F.unix_seconds("arrived_at")


def arrival_date() -> Column:
    """The UTC date on which the record reached the stream."""
    return utc_date(arrival_second())


def arrival_lag_micros() -> Column:
    """Microseconds from the edit to its arrival, or null without a plausible event time."""
    return F.unix_micros("arrived_at") - F.unix_micros(event_time())


def sliding_window() -> Column:
    """Grouping key `window` that puts an `event_time` into each live window that holds it."""
    return F.window(
        "event_time", f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds"
    )


def window_bounds() -> tuple[Column, Column]:
    """The two ends of a `window` grouping key as flat columns."""
    return F.col("window.start").alias("window_start"), F.col("window.end").alias(
        "window_end"
    )
