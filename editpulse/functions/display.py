"""Column expressions that format values for display."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from editpulse.functions.times import HOUR, MINUTE, utc_date, utc_hour_of_day

DASHBOARD_ZONE = "Europe/Dublin"


def as_text(col_name: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def with_thousands(col_name: str) -> Column:
    """Format an integer with commas as thousands separators."""
    return F.format_number(col_name, 0)


def bar_percent(value: Column, max_value: Column) -> Column:
    """Return the bar width as a truncated percentage of `max_value`, at least 1 to stay visible."""
    width = F.when(max_value > 0, value / max_value * 100)
    return F.greatest(width, F.lit(1.0)).cast("int")


def _local_epoch_seconds(ts: Column, zone: str) -> Column:
    # Labels are built from epoch seconds because formatting a timestamp would depend on the
    # session time zone and its daylight saving gaps.
    return F.unix_seconds(F.from_utc_timestamp(ts, zone))


def offset_minutes(ts: Column, zone: str) -> Column:
    """Return the UTC offset of `zone` at `ts` in minutes, positive when ahead of UTC."""
    return ((_local_epoch_seconds(ts, zone) - F.unix_seconds(ts)) / MINUTE).cast("int")


def local_day_label(ts: Column, zone: str) -> Column:
    """Format a timestamp as a date in `zone`, e.g. `05 March 2026`."""
    return F.date_format(utc_date(_local_epoch_seconds(ts, zone)), "dd MMMM yyyy")


def local_time_label(ts: Column, zone: str) -> Column:
    """Format a timestamp as a date and time in `zone`, e.g. `05 Mar 2026 14:07`."""
    seconds = _local_epoch_seconds(ts, zone)
    minute = (F.pmod(seconds, F.lit(HOUR)) / MINUTE).cast("int")
    time_suffix = F.format_string(" %02d:%02d", utc_hour_of_day(seconds), minute)
    return F.concat(F.date_format(utc_date(seconds), "dd MMM yyyy"), time_suffix)
