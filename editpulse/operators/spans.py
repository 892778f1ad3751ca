"""The time range covered by a table, which many jobs use as their reference for "now"."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.functions.times import DAY, MICROS_PER_SECOND, MINUTE


class TimeRange(NamedTuple):
    """The earliest and latest values of a timestamp column. Properties are in epoch seconds."""

    first_micros: int
    last_micros: int

    @property
    def first_minute(self) -> int:
        """The earliest timestamp, truncated to the minute."""
        return self.first_micros // (MINUTE * MICROS_PER_SECOND) * MINUTE

    @property
    def last_second(self) -> int:
        """The latest timestamp, truncated to the second."""
        return self.last_micros // MICROS_PER_SECOND

    @property
    def last_minute(self) -> int:
        """The latest timestamp, truncated to the minute."""
        return self.last_second // MINUTE * MINUTE

    @property
    def last_midnight(self) -> int:
        """The latest timestamp, truncated to the UTC day."""
        return self.last_second // DAY * DAY


def get_time_range(df: DataFrame, column: str = "arrived_at") -> TimeRange:
    """Return the minimum and maximum of a timestamp column; both are 0 for an empty table.

    The bounds are collected as integers so that filters on them are pushed down to the file scan.
    """
    bounds = df.agg(F.unix_micros(F.min(column)), F.unix_micros(F.max(column))).first()
    return TimeRange(*(bound or 0 for bound in bounds))
